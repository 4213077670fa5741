"""Streaming jobs: restarts over several landed files, late data, once-only landing."""

import json
import os
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tidemark.operators import medallion as m
from tidemark.streaming import bronze, comments, gold, orders
from tidemark.streaming.common import stream_files

RECORDS = ("source_file string, line_no bigint, landed_at timestamp, order_id string, customer_name string, "
           "amount string, order_date string, status string, note string")
T0 = datetime(2025, 1, 1, 10, 30, tzinfo=timezone.utc)


def _land(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _records(file, landed, n, bad_every=3):
    return [(file, i, landed, "" if i % bad_every == 0 else str(i), "Name", "5", "2026-01-01", "ok", None)
            for i in range(1, n + 1)]


def test_validation_stream_restarts_without_loss_or_repeats(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    ck = os.path.join(out, "_checkpoint")
    _land(spark, _records("f1", T0, 6), RECORDS, src, "b1")
    q = orders.start_validation(stream_files(spark, src, schema=RECORDS), out, ck)
    q.awaitTermination()
    # A late file: landed earlier than the first one, arriving after the restart.
    _land(spark, _records("f0", T0 - timedelta(days=30), 4), RECORDS, src, "b2")
    q = orders.start_validation(stream_files(spark, src, schema=RECORDS), out, ck)
    q.awaitTermination()
    clean = sorted((r.source_file, r.line_no) for r in spark.read.parquet(os.path.join(out, "clean")).collect())
    quarantine = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert clean == [("f0", 1), ("f0", 2), ("f0", 4), ("f1", 1), ("f1", 2), ("f1", 4), ("f1", 5)]
    assert sorted((r.source_file, r.line_no) for r in quarantine) == [("f0", 3), ("f1", 3), ("f1", 6)]
    assert all(list(r.issues) == ["Missing order_id"] for r in quarantine)


def test_quality_windows_count_late_rows_in_their_own_hour(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    ck = os.path.join(out, "_checkpoint")
    _land(spark, _records("f1", T0, 6), RECORDS, src, "b1")
    orders.start_quality_windows(stream_files(spark, src, schema=RECORDS), out, ck).awaitTermination()
    _land(spark, _records("f2", T0 - timedelta(hours=5), 3) + _records("f3", T0 + timedelta(minutes=20), 3),
          RECORDS, src, "b2")
    orders.start_quality_windows(stream_files(spark, src, schema=RECORDS), out, ck).awaitTermination()
    rows = orders.current_windows(spark.read.parquet(os.path.join(out, "windows"))).orderBy("window_start").collect()
    assert [(r.total_records, r.error_records, r.error_rate) for r in rows] == [(3, 1, 33.3), (9, 3, 33.3)]


def test_late_file_joins_two_deliveries_after_a_restart(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    found = []
    for batch, rows in enumerate((
        _records("f1", T0, 6) + _records("f2", T0 + timedelta(minutes=100), 3) + _records("f3", T0 + timedelta(minutes=160), 3),
        _records("f0", T0 + timedelta(minutes=50), 4),
    )):
        _land(spark, rows, RECORDS, src, f"b{batch}")
        orders.start_file_counts(stream_files(spark, src, schema=RECORDS), out, os.path.join(out, "_checkpoint")).awaitTermination()
        now = orders.deliveries(spark.read.parquet(os.path.join(out, "files"))).orderBy("first_landed_at").collect()
        found.append([(r.files, r.records, r.error_records) for r in now])
    # The last file lands an hour after the second one, which is a delivery of its own.
    assert found == [[(1, 6, 2), (1, 3, 1), (1, 3, 1)], [(3, 13, 4), (1, 3, 1)]]


def test_comment_counts_stream_continues_after_restart(spark, scratch):
    schema = "postId bigint, id bigint"
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    ck = os.path.join(out, "_checkpoint")
    _land(spark, [(1, 1), (1, 2), (2, 3), (None, 4)], schema, src, "b1")
    comments.start_comment_counts(stream_files(spark, src, schema=schema), out, ck).awaitTermination()
    _land(spark, [(1, 2), (3, 5)], schema, src, "b2")
    comments.start_comment_counts(stream_files(spark, src, schema=schema), out, ck).awaitTermination()
    got = {r.postId: r.comment_count for r in comments.current_counts(spark.read.parquet(os.path.join(out, "counts"))).collect()}
    assert got == {1: 3, 2: 1, 3: 1}


LOG = ("response_id bigint, batch_id bigint, entity string, url string, attempt int, requested_at timestamp, "
       "http_status int, error string, payload string")


def test_rounds_land_once_when_complete(spark, scratch):
    # Made-up API payloads for the test.
    arr = json.dumps([{"id": 1, "userId": 1, "postId": 1, "name": "n", "email": "e", "title": "t", "body": "b"}])
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "bronze")
    ck = os.path.join(scratch, "_checkpoint")

    def row(rid, batch, entity, attempt, status, payload):
        return (rid, batch, entity, "u", attempt, T0, status, None, payload)

    first = [row(1, 1, "users", 1, 200, arr), row(2, 1, "posts", 1, 503, None),
             row(3, 2, "users", 1, 500, None), row(4, 2, "users", 3, None, None)]
    second = [row(5, 1, "posts", 2, 200, arr), row(6, 1, "comments", 1, 200, arr), row(7, 2, "users", 2, 200, "[1, ")]
    third = [row(8, 1, "comments", 2, 200, arr), row(9, 2, "posts", 1, 200, arr), row(10, 2, "comments", 1, 200, arr)]
    for i, rows in enumerate([first, second, third]):
        _land(spark, rows, LOG, src, f"b{i}")
        bronze.start_bronze_landing(stream_files(spark, src, schema=LOG), out, ck).awaitTermination()
        if i == 0:
            assert not os.path.exists(os.path.join(out, "landed_rounds"))
    landed = {(r.batch_id, r.entity): r.rows_written for r in bronze.landed_rounds(spark, out).collect()}
    assert landed == {(1, "users"): 1, (1, "posts"): 1, (1, "comments"): 1}
    assert spark.read.parquet(os.path.join(out, "comments")).count() == 1


def test_incremental_gold_equals_full_rebuild(spark, sf001, scratch):
    users = spark.read.parquet(os.path.join(sf001, "api_users.parquet"))
    posts = spark.read.parquet(os.path.join(sf001, "api_posts.parquet"))
    comments_t = spark.read.parquet(os.path.join(sf001, "api_comments.parquet"))
    expected = sorted(tuple(r) for r in m.gold_summary(m.build_silver(users, posts, comments_t)).collect())
    dirs = {n: os.path.join(scratch, n) for n in ("users", "posts", "comments")}
    for d in dirs.values():
        os.makedirs(d)
    root, ck = os.path.join(scratch, "tables"), os.path.join(scratch, "_checkpoint")
    # Split each table into three files and land them in an interleaving where
    # comments and posts arrive before their authors.
    order = [("comments", 0), ("posts", 0), ("comments", 1), ("users", 0), ("posts", 1), ("users", 1),
             ("posts", 2), ("comments", 2), ("users", 2)]
    tables = {"users": users, "posts": posts, "comments": comments_t}
    for step, (name, part) in enumerate(order):
        part_rows = tables[name].where(F.pmod(F.xxhash64("id"), F.lit(3)) == part)
        part_rows.coalesce(1).write.mode("overwrite").parquet(os.path.join(dirs[name], f"p{part}"))
        streams = [stream_files(spark, dirs[n], schema=tables[n].schema) for n in ("users", "posts", "comments")]
        state, q = gold.start_refresh(*streams, root, ck, merge_every=3)
        q.awaitTermination()
    silver = m.build_silver(users, posts, comments_t)
    assert silver.exceptAll(state.silver()).count() == state.silver().exceptAll(silver).count() == 0
    assert len(os.listdir(os.path.join(root, "pointers"))) == 2
    got = sorted(tuple(r) for r in state.gold().collect())
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:3] == e[:3] and abs(g[3] - e[3]) < 1e-9


def test_refresh_writes_touched_authors_only_and_survives_a_replay(spark, scratch):
    state = gold.IncrementalGold(spark, scratch, merge_every=2)
    columns = [c.split()[0] for c in gold.CHANGE_SCHEMA.split(", ")]

    def batch(*rows):
        return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], gold.CHANGE_SCHEMA)

    user = lambda i, name: {"entity": "users", "id": i, "name": name, "email": "e"}
    post = lambda i, author, body: {"entity": "posts", "id": i, "userId": author, "title": "t", "body": body}
    comment = lambda i, on: {"entity": "comments", "id": i, "postId": on}
    state.apply(batch(user(1, "A"), user(2, "B"), user(3, "A"), post(10, 1, "a b"), post(20, 2, "a"), post(30, 3, "a b c d")), 0)
    state.apply(batch(comment(1, 10), comment(2, 10), comment(3, None), comment(4, 99)), 1)
    changed = state.tables.rows("silver").where("epoch = 1").select("userId").collect()
    assert [r.userId for r in changed] == [1]
    for _ in range(2):  # The second time is the replay after a stop; epochs 0 and 1 have been merged by then.
        state.apply(batch(comment(5, 30), post(11, 1, "a b c")), 2)
        assert sorted(map(tuple, state.gold().collect())) == [("A", 3, 3, 3.0), ("B", 1, 0, 1.0)]
        ranks = {r.post_id: (r.user_post_rank, r.comment_count) for r in state.silver().collect()}
        assert ranks == {10: (2, 2), 11: (1, 0), 20: (1, 0), 30: (1, 1)}
    state.apply(batch(), 3)
    state.apply(batch(user(2, "C")), 4)
    assert sorted(map(tuple, state.gold().collect())) == [("A", 3, 3, 3.0), ("B", 1, 0, 1.0), ("C", 1, 0, 1.0)]
