"""Summaries of days, multiset differences and deliveries against plain counts."""

import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.operators import medallion
from tidemark.operators.difference import row_differences
from tidemark.operators.heavy_hitters import daily_summaries, frequent_values
from tidemark.plans import bronze_history
from tidemark.plans.medallion import bronze
from tidemark.streaming import jobs, orders


def test_estimates_keep_their_bound(spark):
    rng, size = random.Random(1), 20
    rows = [(day, int(rng.paretovariate(0.7)) + day * rng.choice([0, 0, 1])) for day in range(12) for _ in range(rng.randrange(1, 1500))]
    summaries = daily_summaries(spark.createDataFrame([*rows, (None, 1), (3, None)], "d int, v long"), "v", "d", size).cache()
    assert summaries.groupBy("day").count().agg(F.max("count")).first()[0] <= size
    for first, last in ((0, 11), (3, 3), (2, 7)):
        exact = Counter(v for day, v in rows if first <= day <= last)
        total = exact.total()
        found = frequent_values(summaries, F.when(F.col("day").between(first, last), "p"), 0.07).collect()
        assert all(0 <= exact[r.value] - r.estimate <= total / (size + 1) for r in found)
        values = {r.value for r in found}
        assert {v for v, n in exact.items() if n >= (0.07 + 1 / (size + 1)) * total} <= values <= {v for v, n in exact.items() if n >= 0.07 * total}


def test_commented_posts_by_month(spark, sf001):
    exact = Counter()
    for row in pq.read_table(os.path.join(sf001, "api_comments.parquet"), columns=["postId", "ingested_at"]).to_pylist():
        if row["postId"] is not None:
            exact[(datetime.fromisoformat(row["ingested_at"]).astimezone(timezone.utc).strftime("%Y-%m"), row["postId"])] += 1
    totals = Counter()
    for (month, _), n in exact.items():
        totals[month] += n
    found = {(r.month, r.postId): r.comment_count_estimate for r in bronze_history.commented_posts_by_period(spark, sf001).collect()}
    assert {key for key, n in exact.items() if n >= 0.002 * totals[key[0]]} <= found.keys()
    assert all(exact[key] >= 0.001 * totals[key[0]] and abs(exact[key] - n) <= 0.0005 * totals[key[0]] for key, n in found.items())


def test_row_differences(spark):
    left, right = [(1, "a"), (1, "a"), (None, "b"), (2, None), (3, "c")], [(1, "a"), (None, "b"), (2, None), (2, None), (4, "")]
    found = row_differences(*(spark.createDataFrame(rows, "n int, s string") for rows in (left, right))).collect()
    expected = {(*row, Counter(left)[row], Counter(right)[row]) for row in {*left, *right} if Counter(left)[row] != Counter(right)[row]}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_silver_rebuild_diff(spark, sf001):
    tables = bronze(spark, sf001)
    before, after = (Counter(map(tuple, medallion.build_silver(*t).collect())) for t in (tables, map(bronze_history.latest_rows, tables)))
    found = {tuple(row)[:9]: tuple(row)[9:] for row in bronze_history.silver_rebuild_diff(spark, sf001).collect()}
    assert found == {row: (before[row], after[row]) for row in {*before, *after} if before[row] != after[row]} and found


def _plain_deliveries(rows):
    """``rows``: file, landing time, records, rejected records."""
    found = []
    for file, at, records, errors in sorted(rows, key=lambda row: row[1]):
        if not found or at - found[-1][1] >= timedelta(hours=1):
            found.append([at, at, set(), 0, 0])
        found[-1][1] = at
        found[-1][2].add(file)
        found[-1][3] += records
        found[-1][4] += errors
    return [(first, last, len(files), records, errors) for first, last, files, records, errors in found]


def test_deliveries(spark):
    rng, start = random.Random(2), datetime(2024, 5, 1)
    rows = [(f"f{rng.randrange(60)}", start + timedelta(minutes=20 * rng.randrange(400)), rng.randrange(9), rng.randrange(3)) for _ in range(120)]
    found = orders.deliveries(spark.createDataFrame(rows, "source_file string, landed_at timestamp, records long, error_records long"))
    assert sorted(map(tuple, found.collect())) == _plain_deliveries(rows)


def test_streamed_deliveries_hold_every_record(spark, sf001):
    found = jobs.order_deliveries_stream(spark, sf001).collect()
    records = spark.read.parquet(os.path.join(sf001, "order_records.parquet"))
    files = records.groupBy("source_file", "landed_at").count().collect()
    expected = _plain_deliveries([(r.source_file, r.landed_at, r["count"], 0) for r in files])
    assert sorted(tuple(r)[:4] for r in found) == [row[:4] for row in expected]
    assert sum(r.error_records for r in found) == jobs.orders.validation.annotate(records).where("size(issues) > 0").count()
