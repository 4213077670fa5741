"""The per-round medallion job against a plain-Python rebuild of each fetch round."""

import collections
import datetime
import glob
import json
import os

import pyarrow.parquet as pq
import pytest

from tidemark.plans import ingest, medallion_runs
from tidemark.sources.published import current_version, read_published
from tidemark.sources.sinks import NEW_PARTS, replace_keys, write_parquet


def _ok(row):
    if row["http_status"] is None or not 200 <= row["http_status"] <= 299:
        return False
    try:
        return isinstance(json.loads(row["payload"]), list)
    except (TypeError, ValueError):
        return False


def _words(text):
    return None if text is None else len(text.split())


def _rounds(path):
    """Gold rows by round and name, and a report by round, from plain loops over the log."""
    requests = collections.defaultdict(list)
    for row in pq.read_table(path).to_pylist():
        requests[(row["batch_id"], row["entity"])].append(row)
    out, report = {}, {}
    for batch in sorted({b for b, _ in requests}):
        data = {}
        for entity in ("users", "posts", "comments"):
            good = sorted((r for r in requests.get((batch, entity), []) if _ok(r)), key=lambda r: r["attempt"])
            if good:
                data[entity] = json.loads(good[0]["payload"])
        if len(data) < 3:
            failed = next(e for e in ("users", "posts", "comments") if e not in data)
            report[batch] = ("fetch_failed", failed, 0, 0, 0, 0, 0, 0)
            continue
        landed = tuple(len(data[e]) for e in ("users", "posts", "comments"))
        counts = collections.Counter(c.get("postId") for c in data["comments"] if c.get("postId") is not None)
        silver = []
        for post in data["posts"]:
            for user in data["users"]:
                if post.get("userId") is None or post.get("userId") != user.get("id"):
                    continue
                if post.get("title") in (None, "") or post.get("body") in (None, ""):
                    continue
                silver.append((user.get("name"), user.get("email"), _words(post["body"]), counts.get(post.get("id"), 0)))
        nulls = sum(name is None or email is None for name, email, _, _ in silver)
        if nulls:
            report[batch] = ("gate_failed", None, *landed, nulls, 0, 0)
            continue
        report[batch] = ("published", None, *landed, 0, len(silver), len({name for name, *_ in silver}))
        per_name = collections.defaultdict(list)
        for name, _, body_words, comments in silver:
            per_name[name].append((body_words, comments))
        for name, rows in per_name.items():
            out[(batch, name)] = (len(rows), sum(c for _, c in rows), sum(w for w, _ in rows) / len(rows))
    return out, report


def test_rounds_match_plain_python(spark, sf001):
    expected, _ = _rounds(os.path.join(sf001, "api_responses.parquet"))
    got = {(r.batch_id, r.user_name): (r.total_posts, r.total_comments_received, r.avg_body_length)
           for r in ingest.medallion_job(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for key, (posts, comments, mean) in expected.items():
        assert got[key][:2] == (posts, comments) and abs(got[key][2] - mean) < 1e-9


def test_report_matches_plain_python(spark, sf001):
    _, expected = _rounds(os.path.join(sf001, "api_responses.parquet"))
    found = medallion_runs.medallion_run_report(spark, sf001).collect()
    assert len(found) == len(expected) and {row.batch_id: tuple(row)[1:] for row in found} == expected


def test_rounds_are_published_in_pairs(spark, data_root, scratch, monkeypatch):
    path = os.path.join(data_root, "sf0.01", "api_responses.parquet")
    log = spark.read.parquet(path)
    _, expected = _rounds(path)
    times = {}
    for row in pq.read_table(path).to_pylist():
        times[row["batch_id"]] = max(times.get(row["batch_id"], row["requested_at"]), row["requested_at"])
    order = sorted((time, batch) for batch, time in times.items() if expected[batch][0] == "published")
    with pytest.raises(FileNotFoundError):
        read_published(spark, scratch, "silver")
    found = medallion_runs.publish_rounds(log, scratch).collect()
    clear = lambda time: time and time.replace(tzinfo=None)
    assert sorted((clear(r.current_from), r.batch_id, clear(r.current_until), r.silver_rows, r.gold_rows) for r in found) == [
        (clear(time), batch, clear(order[i + 1][0]) if i + 1 < len(order) else None, *expected[batch][6:])
        for i, (time, batch) in enumerate(order)
    ]

    # A run that stops before its tables are complete leaves readers with the earlier pair.
    before = current_version(scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(medallion_runs, "switch_to", stop)
        with pytest.raises(RuntimeError):
            medallion_runs.publish_rounds(log.limit(0), scratch)
    silver, gold = read_published(spark, scratch, "silver", "gold")
    assert current_version(scratch) == before and silver.count() == sum(row.silver_rows for row in found)
    assert gold.count() == sum(row.gold_rows for row in found)
    assert medallion_runs.publish_rounds(log.where("batch_id = 1"), scratch).count() <= 1 and current_version(scratch) != before


def test_many_rounds_share_few_folders(spark, scratch):
    # Made up for the test: 100 small rounds, of which every tenth fails.
    payloads = {
        "users": [{"id": 1, "name": "Ann", "email": "a@example.com"}],
        "posts": [{"id": 1, "userId": 1, "title": "t", "body": "b c"}],
        "comments": [{"id": 1, "postId": 1}, {"id": 2, "postId": 1}],
    }
    at = datetime.datetime(2025, 1, 1)
    log = spark.createDataFrame(
        [(n, e, e, 1, at, 500 if n % 10 == 0 and e == "posts" else 200, None, json.dumps(p)) for n in range(100) for e, p in payloads.items()],
        "batch_id long, entity string, url string, attempt int, requested_at timestamp, http_status int, error string, payload string",
    )
    report = {row.batch_id: tuple(row)[1:9] for row in medallion_runs.run_rounds(log, scratch).select(*medallion_runs.REPORT_COLUMNS).collect()}
    failed, published = ("fetch_failed", "posts", 0, 0, 0, 0, 0, 0), ("published", None, 1, 1, 2, 0, 1, 1)
    assert report == {n: published if n % 10 else failed for n in range(100)}
    for table in ("bronze/users", "bronze/posts", "bronze/comments", "bronze/landed_rounds", "silver", "gold"):
        assert 0 < len(glob.glob(f"{scratch}/{table}/*/*.parquet")) <= NEW_PARTS


def test_only_the_given_keys_are_replaced(spark, scratch):
    path, found = f"{scratch}/table", lambda: sorted(tuple(row) for row in spark.read.parquet(path).select("k", "v").collect())
    rows = lambda keys, v: spark.createDataFrame([(k, v) for k in keys], "k long, v string")
    replace_keys(rows([*range(100), 7], "old"), path, "k")
    replace_keys(rows([200, 201], "old"), path, "k")
    replace_keys(rows([7, 8, 201, 300, 300], "new"), path, "k")
    kept = [(k, "old") for k in range(100) if k not in (7, 8)] + [(200, "old")]
    assert found() == sorted(kept + [(k, "new") for k in (7, 8, 201, 300, 300)])


def test_a_table_with_a_folder_for_each_key_keeps_its_layout(spark, scratch):
    path, rows = f"{scratch}/table", lambda values: spark.createDataFrame(values, "k long, v string")
    write_parquet(rows([(1, "old"), (2, "old")]), path, partition_by=("k",))
    replace_keys(rows([(2, "new"), (3, "new")]), path, "k")
    assert sorted((r.k, r.v) for r in spark.read.parquet(path).collect()) == [(1, "old"), (2, "new"), (3, "new")]
