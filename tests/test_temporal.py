"""Joins in time against comparisons of all pairs, on rows made up here."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.operators.temporal import as_of_join, overlap_join, successive_times

START = datetime(2024, 3, 1)


def _times(rng, n, hours=200):
    return [START + timedelta(hours=rng.randrange(hours)) for _ in range(n)]


def test_as_of_join(spark):
    rng = random.Random(3)
    events = [(i, rng.choice(["a", "a", "a", "b", "c", None]), at) for i, at in enumerate(_times(rng, 300))] + [(900, "a", None)]
    versions = [(rng.choice(["a", "b", None]), at, n) for n, at in enumerate(_times(rng, 60))] + [("b", None, 99)]
    tables = spark.createDataFrame(events, "id int, k string, at timestamp"), spark.createDataFrame(versions, "k string, at timestamp, n int")
    found = as_of_join(*tables, "k", "at", timedelta(hours=12)).collect()
    assert sorted(row.id for row in found) == sorted(row[0] for row in events)
    for row in found:
        known = [(at, n) for k, at, n in versions if k is not None and k == row.k and at and row["at"] and at <= row["at"]]
        assert sorted(v.n for v in row.in_force) == sorted(n for at, n in known if at == max(known)[0])
    assert as_of_join(tables[0].limit(0), tables[1], "k", "at").count() == 0
    assert as_of_join(tables[0], tables[1].limit(0), "k", "at").where("size(in_force) = 0").count() == len(events)


def test_successive_times(spark):
    rng = random.Random(5)
    rows = [(rng.choice("ab"), at) for at in _times(rng, 150)] + [("a", None), ("c", START)]
    found = successive_times(spark.createDataFrame(rows, "k string, t timestamp"), "k", "t", timedelta(hours=10)).collect()
    expected = []
    for key in "abc":
        own = sorted({at for k, at in rows if k == key and at})
        expected += zip([key] * (len(own) + 1), [None, *own], [*own, None], strict=True)
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_overlap_join(spark):
    rng = random.Random(7)
    interval = lambda start: (start, start + timedelta(hours=rng.choice([1, 5, 90])))
    left = sorted({(rng.choice("ab"), *interval(at)) for at in _times(rng, 50)}) + [("z", START, START + timedelta(1))]
    right = sorted({(rng.choice("ab"), *interval(at)) for at in _times(rng, 40)}) + [("a", START + timedelta(3), None), ("b", START + timedelta(400), None)]
    schema = "k string, start timestamp, end timestamp"
    tables = [spark.createDataFrame(rows, schema) for rows in (left, right)]
    pairs = {(a, b) for a in left for b in right if a[0] == b[0] and b[1] < a[2] and (b[2] is None or b[2] > a[1])}
    alone = {(a, None) for a in left} - {(a, None) for a, _ in pairs}
    for how, expected in (("inner", pairs), ("left", pairs | alone)):
        found = [(tuple(row.left), row.right and tuple(row.right)) for row in overlap_join(*tables, "k", how).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_plans_compare_no_all_pairs(spark):
    rows = spark.range(1000).select(F.lit("a").alias("k"), F.timestamp_seconds("id").alias("start"), F.timestamp_seconds(F.col("id") + 5).alias("end"))
    plan = overlap_join(rows, rows, "k")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
