"""Hard negatives against a comparison of all pairs, on vectors made up here."""

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm.hard_negatives import Boxes, hard_negatives, tile_order

SCHEMA = "vec_id long, embedding array<double>, label int, score int"


def _plain(rows, positives=5, negatives=3, window=(50, 95)):
    whole = {i: (label, [int(np.floor(256 * x)) for x in vector]) for i, vector, label in rows}
    found = set()
    for anchor, (label, vector) in whole.items():
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other, strict=True)), i) for i, (_, other) in whole.items() if i != anchor)
        for positive_score, positive in [s for s in scored if whole[s[1]][0] == label][:positives]:
            fits = [s for s in scored if whole[s[1]][0] != label and window[0] * -positive_score <= -100 * s[0] <= window[1] * -positive_score]
            found |= {(anchor, positive, n, i, -positive_score, -score) for n, (score, i) in enumerate(fits[:negatives], 1)}
    return found


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    vectors = np.round(centres[rng.integers(0, 6, 900)] + rng.normal(size=(900, 8)) * 0.4, 1)
    vectors[::9] = vectors[0]
    rows = [(i, vector.tolist(), int(rng.integers(0, 4))) for i, vector in enumerate(vectors)]
    table = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA).repartition(5)
    found = [tuple(row) for row in hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == _plain(rows)


def test_boxes_hold_their_products():
    rng = np.random.default_rng(5)
    vectors, anchors = rng.integers(-50, 50, (3000, 6)).astype(float), rng.integers(-9, 9, (20, 6)).astype(float)
    order = tile_order(vectors)
    assert sorted(order) == list(range(3000))
    boxes = Boxes(vectors[order])
    low, high = boxes.products(anchors)
    products = anchors @ vectors[order].T
    for leaf in range(boxes.leaves):
        own = products[:, leaf * 128 : (leaf + 1) * 128]
        assert (low[:, leaf] <= own.min(axis=1)).all() and (own.max(axis=1) <= high[:, leaf]).all()
    assert (low[:, -1] <= products.min(axis=1)).all() and (products.max(axis=1) <= high[:, -1]).all()


def test_odd_input(spark):
    nan, inf = float("nan"), float("inf")
    # Made up: rows that take no part, a repeated row, and vectors of another length.
    odd = [(5, None, 1), (10, [], 1), (15, [1.0, None], 1), (20, [nan, 1.0], 1), (25, [inf, 1.0], 1), (30, [1.0, 1.0], None), (None, [1.0, 1.0], 1)]
    plain = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.75, 0.0], 2), (3, [-1.0, 0.0], 1), (4, [0.0, 0.0], 2)]
    table = spark.createDataFrame([(*row, 7) for row in [*odd, *plain, plain[1], (35, [1.0], 1)]], SCHEMA)
    found = {tuple(row) for row in hard_negatives(table, F.col("vec_id") % 5 == 0).collect()}
    assert found == _plain(plain) == {(0, 1, 1, 2, 65536, 49152)}
    assert hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0
