"""Fingerprints and their links against plain versions, on texts and numbers made up here."""

import random
import re

import numpy as np
import pytest
import xxhash

from tidemark.llm.simhash import fingerprint, gray_rank, linked_entries, similar_fingerprints


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(values, most=3):
    """The smallest key that each key reaches, by comparing all pairs."""
    found = {key: key for key in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= most and found[a] > found[b]:
                    found[a], changed = found[b], True
    return found


def _texts():
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)]
    bases = [rng.choices(words, k=rng.choice([1, 2, 3, 40, 400])) for _ in range(25)]
    rows = []
    for i in range(120):
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(text).upper()))
    return [*rows, (300, None), (301, ""), (302, " \n"), (303, "É ü")]


def test_equals_all_pairs(spark):
    rows = _texts()
    prints = {i: _plain_fingerprint(text) for i, text in rows}
    expected = {(i, f"{prints[i]:016x}", root) for i, root in _components(prints).items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(row) for row in similar_fingerprints(docs).collect()} == expected
    assert len({root for _, _, root in expected}) < len(rows) - 10


def test_crowded_nodes_are_split(spark):
    texts = [(i, text) for i, text in _texts() if text]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    whole, split = (similar_fingerprints(docs, most_different=12, crowded=n).collect() for n in (1 << 20, 8))
    assert sorted(whole) == sorted(split)


@pytest.mark.parametrize("spread", [6, 12, 40])
def test_index_links_what_all_pairs_link(spread):
    rng = random.Random(spread)
    groups = np.sort(np.array([rng.randrange(4) for _ in range(260)]))
    flip = lambda: sum(1 << rng.randrange(64) for _ in range(rng.randrange(4)))
    centres = [rng.getrandbits(spread) * 0x10001 % (1 << 64) for _ in range(40)]
    bits = np.array([rng.choice(centres) ^ flip() & (1 << 64) - 1 for _ in groups], np.uint64)
    order = np.lexsort((gray_rank(bits), groups))
    bits = bits[order]
    found = linked_entries(groups, bits, 3)
    for group in range(4):
        own = {int(i): int(bits[i]) for i in np.flatnonzero(groups == group)}
        assert {i: int(found[i]) for i in own} == _components(own)


def test_gray_neighbours_differ_in_one_bit():
    values = np.arange(256, dtype=np.uint64)
    ordered = values[np.argsort(gray_rank(values))]
    assert (np.bitwise_count(ordered[1:] ^ ordered[:-1]) == 1).all()


def test_odd_input(spark, odd_docs):
    found = similar_fingerprints(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {row.component_id for row in found if row.fingerprint == "0" * 16} == {0}
    assert similar_fingerprints(odd_docs.limit(0)).count() == 0
    assert similar_fingerprints(odd_docs.unionByName(odd_docs)).count() == 2 * len(found)
    # Made up: documents without an id take the component of their fingerprint, if it has one.
    nameless = spark.createDataFrame([(None, "a b c"), (None, "other"), (5, "a b c")], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in similar_fingerprints(nameless).collect()} == {(5, 5), (None, 5), (None, None)}
