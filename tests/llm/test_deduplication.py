"""Near-duplicates and repeated passages against brute force, on texts made up here."""

import random
import re

from tidemark.llm.components import connected_components
from tidemark.llm.near_duplicates import COUNTERS, estimated_similarity, minhashes, near_duplicates, odd_sketches, rarest
from tidemark.llm.passages import remove_repeated_passages, sentences

import numpy as np


def _variants():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows, base = [], [rng.choices(words, k=60) for _ in range(12)]
    for i in range(150):
        text = list(base[i % 12]) if i % 3 else rng.choices(words, k=rng.choice([0, 2, 3, 40]))
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
            if text:
                text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, rng.choice([" ", "\n"]).join(text).upper() if i % 5 == 0 else " ".join(text)))
    return [*rows, (900, None), (901, "")]


def _sets(rows, n):
    found = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        found[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    return found


def test_groups_equal_all_pairs(spark):
    rows = _variants()
    sets = _sets(rows, 4)
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), root(i), root(i) == i) for i, s in sets.items()
    }


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(3)
    common, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (900, 50, 50))
    one, two = odd_sketches(np.stack([minhashes(np.concatenate((common, x))) for x in (a, b)]))
    different = sum(int(x).bit_count() for x in (one ^ two).view(np.uint64))
    assert abs(estimated_similarity(different) - 0.9) < 0.12


def test_similar_sets_share_one_of_their_rarest_shingles():
    rng = np.random.default_rng(8)
    counts = rng.integers(0, 4, COUNTERS)
    for _ in range(300):
        size = int(rng.integers(1, 60))
        common = rng.integers(-(2**63), 2**63, size)
        a, b = (np.concatenate((common, rng.integers(-(2**63), 2**63, int(rng.integers(0, size // 4 + 1))))) for _ in "ab")
        if 100 * size >= 80 * (len(a) + len(b) - size):
            assert np.intersect1d(rarest(a, counts, 0.8), rarest(b, counts, 0.8)).size


def test_pages_of_one_template_are_told_apart(spark):
    template = [f"t{i}" for i in range(150)]
    own = lambda page: [f"p{page}w{i}" for i in range(50)]
    rows = [(i, " ".join(template + own(i - i % 2 if i >= 280 else i))) for i in range(300)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 if i >= 280 else i for i in range(300)}


def test_components_of_paths_and_cycles(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_repeated_passage_stays_in_the_first_document(spark):
    passage = " ".join(f"p{i}." if i % 9 == 8 else f"p{i}" for i in range(54)) + " "
    own = lambda name: " ".join(f"{name}{i}" for i in range(45)) + ". "
    rows = [(3, own("x") + passage + own("y")), (1, own("z") + passage), (2, passage.upper() + own("q") + passage), (4, own("only")), (5, None), (6, "")]
    found = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[1][1], 2: own("q"), 3: own("x") + own("y"), 4: own("only"), 5: None, 6: ""}


def test_passage_inside_sentences_is_found(spark):
    passage, own = [" ".join(f"{name}{i}" for i in range(n)) for name, n in (("p", 90), ("x", 20))]
    rows = [(1, f"One {passage} ends here."), (2, f"{own} {passage} {own}. Last one."), (3, "ha " * 60)]
    found = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    left = found[2].text.split()
    assert found[1].text == rows[0][1] and found[2].n_removed == 0
    assert left[:20] == own.split() and " ".join(left[-22:]) == f"{own}. Last one." and len(left) <= 42 + 2 * 20
    assert len(found[3].text.split()) >= 30


def test_space_between_sentences_is_no_repeat(spark):
    own = lambda name: " ".join(f"{name}{i}" for i in range(40)) + "."
    texts = ["\n" + own("a"), f"Title\n \n{own('b')}", f"Title\r\n\r\n{own('c')}\r\n\r\n", f" \n\t\n{own('d')}\n \n{own('e')}\n \n"]
    found = remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == {i: (text, 0) for i, text in enumerate(texts)}
    copies = remove_repeated_passages(spark.createDataFrame([(i, texts[3]) for i in range(2)], "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.n_sentences - r.n_removed) for r in copies} == {0: (texts[3], 2), 1: ("", 0)}


def test_sentences_keep_every_character():
    for text in ("", "a", "A b. C?! d\n\ne.f  ", "\n\n", ". . .", " \n a\r\n\r\n b"):
        assert "".join(sentences(text)) == text


def test_odd_input(spark, odd_docs):
    for found in (near_duplicates(odd_docs), remove_repeated_passages(odd_docs)):
        assert found.select("doc_id").distinct().count() == odd_docs.count()
    assert near_duplicates(odd_docs.limit(0)).count() == remove_repeated_passages(odd_docs.limit(0)).count() == 0
    repeated = near_duplicates(odd_docs.unionByName(odd_docs))
    assert repeated.count() == odd_docs.count()
