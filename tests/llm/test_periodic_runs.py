"""Runs of repeated words against a search of every period and stretch, on texts made up here."""

import hashlib
import random

import numpy as np
import pytest

from tidemark.llm.periodic_runs import collapse_runs, run_digests, word_runs


def _plain_runs(words, least_words=6, least_repeats=4):
    found = {}
    for period in range(1, len(words) // least_repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least_words, least_repeats * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


@pytest.mark.parametrize("letters", [1, 2, 3, 8])
def test_equals_plain_search(letters):
    rng = random.Random(letters)
    for size in (0, 1, 5, 6, 7, 30, 90):
        for _ in range(12):
            words = [rng.randrange(letters) for _ in range(size)]
            for _ in range(3):
                at, period = rng.randrange(size + 1), rng.randrange(1, 6)
                for i in range(at + period, min(size, at + period * rng.randrange(1, 9))):
                    words[i] = words[i - period]
            found = word_runs(np.array([*words, -1]))
            assert list(zip(*(x.tolist() for x in found), strict=True)) == _plain_runs(words)


def test_texts_share_an_array_but_no_runs(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randrange(40))) for _ in range(200)]
    texts += ["ha ha ha", "ha ha ha", "x" + " ha" * 7 + "\n\ty", "one  two\none two one two one two one"]
    found = collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        words = texts[row.doc_id].split()
        runs = _plain_runs(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(run) for run in row.runs] == runs and row.n_words == len(words)
        assert row.text == " ".join(word for i, word in enumerate(words) if i not in gone)
    assert found[-2].text == "x ha y" and found[-1].text == "one two"


def test_long_runs_take_no_quadratic_time():
    words = np.zeros(400_001, np.int64)
    words[-1] = 1
    assert [x.tolist() for x in word_runs(words)] == [[0], [400_000], [1]]


def test_odd_input(spark, odd_docs):
    found = {(row.doc_id, row.n_words, len(row.runs), row.text) for row in collapse_runs(odd_docs).collect()}
    assert {(0, 0, 0, ""), (1, 0, 0, ""), (2, 0, 0, ""), (3, 1, 0, "one"), (6, 30_000, 1, "word"), (7, 60, 1, "same")} <= found
    assert len(found) == odd_docs.count()
    assert collapse_runs(odd_docs.limit(0)).count() == 0
    assert collapse_runs(odd_docs.unionByName(odd_docs)).count() == 2 * len(found)


def test_digests(spark):
    texts = [(1, "b a a a a a a c"), (2, "x y z"), (3, None), (4, "a a a a a a b b b b b b b b"), (5, "a a a a a a b b b b b b")]
    found = {row.doc_id: tuple(row)[1:] for row in run_digests(collapse_runs(spark.createDataFrame(texts, "doc_id long, text string"))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (1, 1, 6, 1, 6000, sha("1,6,1\n"), sha("b a c")),
        2: (0, None, None, None, None, sha(""), sha("x y z")),
        3: (0, None, None, None, None, sha(""), sha("")),
        4: (2, 6, 8, 1, 8000, sha("0,6,1\n6,8,1\n"), sha("a b")),
        5: (2, 0, 6, 1, 6000, sha("0,6,1\n6,6,1\n"), sha("a b")),
    }
