"""API responses: attempt outcomes, payload parsing, and the fetch policy."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.plans import ingest
from tidemark.sources import api
from tidemark.sources.http import fetch_requests, fetch_with_retry

LOG = ("response_id bigint, batch_id bigint, entity string, url string, attempt int, requested_at timestamp, "
       "http_status int, error string, payload string")

T0 = datetime(2025, 3, 4, 2, 15, 9, 123456, tzinfo=timezone.utc)

# Made-up API records for the tests.
USERS_OK = json.dumps([
    {"id": 1, "name": "Ann\nLee", "email": "a@x", "company": {"name": "Co", "bs": "b"}, "extra": 5},
    {"id": 2, "name": "Bo", "email": None, "company": "plain text", "address": {"street": "S", "geo": {"lat": "1"}}},
])
POSTS_OK = json.dumps([{"userId": 1, "id": 10, "title": "", "body": "x\ty"}])
COMMENTS_OK = "[\n  {\"postId\": 10, \"id\": 7, \"name\": \"n\", \"body\": \"hi\"}\n]"


def _log(spark, rows):
    full = [(i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, LOG)


def _round(batch, users=USERS_OK, posts=POSTS_OK, comments=COMMENTS_OK):
    return [
        (batch, "users", "u", 1, T0, 200, None, users),
        (batch, "posts", "p", 1, T0, 200, None, posts),
        (batch, "comments", "c", 1, T0, 200, None, comments),
    ]


def test_outcomes_waits_and_final_status(spark):
    rows = _round(1) + [
        (2, "users", "u", 1, T0, None, "timeout", None),
        (2, "users", "u", 2, T0, 503, "HTTP 503", '{"error": "busy"}'),
        (2, "users", "u", 3, T0, 200, None, USERS_OK),
        (2, "posts", "p", 1, T0, 200, None, POSTS_OK[:-5]),
        (2, "posts", "p", 2, T0, 404, "HTTP 404", None),
        (2, "posts", "p", 3, T0, None, "reset", None),
        (2, "comments", "c", 1, T0, 200, None, "[] trailing"),
        (2, "comments", "c", 2, T0, 200, None, COMMENTS_OK),
    ]
    out = {(r.batch_id, r.entity): r for r in api.request_outcomes(_log(spark, rows)).collect()}
    assert (out[(1, "users")].success_attempt, out[(1, "users")].wait_seconds) == (1, 0)
    assert (out[(2, "users")].success_attempt, out[(2, "users")].wait_seconds, out[(2, "users")].final_status) == (3, 3, 200)
    assert (out[(2, "posts")].succeeded, out[(2, "posts")].wait_seconds, out[(2, "posts")].final_status) == (False, 3, None)
    assert (out[(2, "comments")].success_attempt, out[(2, "comments")].wait_seconds) == (2, 1)
    rounds = [tuple(r) for r in api.retry_rounds(_log(spark, rows)).orderBy("round").collect()]
    assert rounds == [(1, 6, 3, 3, 0), (2, 3, 1, 2, 1), (3, 2, 1, 1, 2)]
    status = {(r.entity, r.attempt, r.outcome): r.attempts for r in api.status_counts(_log(spark, rows)).collect()}
    assert status[("posts", 1, "bad payload")] == 1 and status[("posts", 2, "http 404")] == 1
    assert status[("users", 1, "no response")] == 1 and status[("comments", 1, "bad payload")] == 1


def test_user_records_keep_nested_and_null_fields(spark):
    users = {r.position: r for r in api.entity_records(_log(spark, _round(1)), "users").collect()}
    assert users[1].name == "Ann\nLee" and users[1].company.name == "Co" and users[1].company.bs == "b"
    assert users[2].email is None and users[2].company is None
    assert users[2].address.street == "S" and users[2].address.geo.lat == "1" and users[2].address.geo.lng is None
    posts = api.entity_records(_log(spark, _round(1)), "posts").first()
    assert (posts.title, posts.body, posts.userId) == ("", "x\ty", 1)


def test_field_audit(spark):
    audit = {(r.entity, r.field): r for r in api.field_audit(_log(spark, _round(1))).collect()}
    assert audit[("users", "company")].wrong_kind == 1 and audit[("users", "company")].present == 2
    assert audit[("users", "email")].null_values == 1
    assert audit[("users", "extra")].expected is False and audit[("users", "extra")].present == 1
    assert audit[("users", "phone")].present == 0 and audit[("users", "phone")].records == 2
    assert audit[("comments", "email")].present == 0


def test_stamp_is_utc_with_microseconds(spark):
    stamps = {r.entity: r for r in api.ingestion_stamps(_log(spark, _round(1))).collect()}
    assert stamps["users"].ingested_at == "2025-03-04T02:15:09.123456+00:00" and stamps["users"].records == 2


def test_bronze_lands_only_complete_rounds(spark, scratch):
    rows = _round(1) + _round(2)[:2] + [(2, "comments", "c", 1, T0, 500, "HTTP 500", None)]
    paths = ingest.land_bronze(_log(spark, rows), scratch)
    landed = {(r.batch_id, r.entity): r.rows_written for r in spark.read.parquet(f"{scratch}/landed_rounds").collect()}
    assert landed == {(1, "users"): 2, (1, "posts"): 1, (1, "comments"): 1}
    users = spark.read.parquet(paths["users"]).orderBy("id").collect()
    assert users[0].extra_fields == {"extra": "5"} and users[0].ingested_at == "2025-03-04T02:15:09.123456+00:00"


def test_fetch_with_retry_policy():
    waits = []
    replies = iter([OSError("down"), (503, "busy"), (200, "[1]")])

    def transport(url, timeout):
        assert timeout == 30.0
        reply = next(replies)
        if isinstance(reply, Exception):
            raise reply
        return reply

    out = fetch_with_retry("u", transport, waits.append)
    assert (out["attempts"], out["succeeded"], out["payload"], waits) == (3, True, "[1]", [1, 2])
    waits.clear()
    out = fetch_with_retry("u", lambda u, t: (200, "[truncated"), waits.append)
    assert (out["succeeded"], out["attempts"], out["error"], waits) == (False, 3, "unparsable payload", [1, 2])


def test_fetch_runs_on_executors(spark):
    requests = spark.createDataFrame([(1, "users", "https://api.test/users"), (1, "posts", "https://api.test/posts")],
                                     "batch_id bigint, entity string, url string").repartition(2)

    def factory():
        return lambda url, timeout: (200, json.dumps([{"url": url}]))

    rows = {r.entity: r for r in fetch_requests(requests, factory, sleep=lambda s: None).collect()}
    assert rows["users"].succeeded and json.loads(rows["posts"].payload) == [{"url": "https://api.test/posts"}]


def test_cut_off_response_is_retried():
    from http.client import IncompleteRead

    replies = iter([IncompleteRead(b"["), (200, "[]")])

    def transport(url, timeout):
        reply = next(replies)
        if isinstance(reply, Exception):
            raise reply
        return reply

    assert fetch_with_retry("u", transport, lambda seconds: None)["attempts"] == 2


def test_payloads_are_one_array_and_keep_every_element(spark):
    texts = ["[1][2]", "[] x", '[{"id":1},7,"{x",{"id":2}]', " [ ] ", "{}", "[1,"]
    rows = spark.createDataFrame([(i, "posts", t) for i, t in enumerate(texts)], "batch_id bigint, entity string, payload string")
    assert [r[0] for r in rows.orderBy("batch_id").select(api.is_json_array(F.col("payload"))).collect()] == [False, False, True, True, False, False]
    found = api.payload_records(rows.where("batch_id = 2")).orderBy("position").collect()
    assert [r.position for r in found] == [1, 2, 3, 4] and found[0].fields == {"id": "1"} and found[3].fields == {"id": "2"}


def test_jobs_without_a_complete_round_return_no_rows(spark, tmp_path):
    # A log whose only request failed; every job over it has nothing to land.
    _log(spark, [(1, "users", "u", 1, T0, 500, "HTTP 500", None)]).write.parquet(str(tmp_path / "api_responses.parquet"))
    from tidemark.streaming import jobs

    for job in (ingest.bronze_ingest, ingest.medallion_job, jobs.bronze_stream_ingest):
        assert job(spark, str(tmp_path)).count() == 0


def test_live_round_with_stub_api(spark, scratch):
    # Made-up API records served by a stub transport; no network is used.
    records = {
        "users": [{"id": 1, "name": "Ann", "email": "a@x", "company": {"name": "Co"}}],
        "posts": [{"userId": 1, "id": 10, "title": "Hi", "body": "one two three"},
                  {"userId": 1, "id": 11, "title": "", "body": "dropped"}],
        "comments": [{"postId": 10, "id": 5, "body": "c"}, {"postId": 10, "id": 6, "body": "d"}],
    }

    def factory():
        def transport(url, timeout):
            return 200, json.dumps(records[url.rsplit("/", 1)[1]])
        return transport

    paths = ingest.run_live_round(spark, "https://api.test/v1", 7, scratch, factory)
    gold = spark.read.parquet(paths["gold"]).collect()
    assert [(r.batch_id, r.user_name, r.total_posts, r.total_comments_received, r.avg_body_length) for r in gold] == [
        (7, "Ann", 1, 2, 3.0)
    ]
    assert spark.read.parquet(paths["posts"]).count() == 2


def test_live_round_with_a_failing_request_lands_nothing(spark, scratch):
    def factory():
        def transport(url, timeout):
            if url.endswith("/comments"):
                raise TimeoutError("read timed out")
            return 200, "[]"
        return transport

    log = ingest.fetch_round(spark, "https://api.test/v1", 8, scratch, factory, sleep=lambda seconds: None)
    outcomes = {r.entity: (r.attempt, r.http_status) for r in log.collect()}
    assert outcomes["comments"] == (3, None) and outcomes["users"] == (1, 200)
    assert ingest.complete_round_payloads(log).count() == 0
    with pytest.raises(ConnectionError, match="comments: TimeoutError"):
        ingest.run_live_round(spark, "https://api.test/v1", 9, scratch, factory, sleep=lambda seconds: None)


def test_bronze_keeps_what_typed_columns_cannot_hold(spark, scratch):
    users = '[{"id": 1, "company": "{not an object}", "address": {"street": "S", "floor": 1.5}}, {"id": 2, "company": {"name": "Co"}}]'
    log = _log(spark, _round(1, users=users))
    first, second = spark.read.parquet(ingest.land_bronze(log, scratch)["users"]).orderBy("id").collect()
    assert first.company is None and first.address.street == "S" and second.company.name == "Co"
    assert json.loads(first.record) == json.loads(users)[0]
    audit = {r.field: r.wrong_kind for r in api.field_audit(log).where("entity = 'users'").collect()}
    assert (audit["company"], audit["address"]) == (1, 0)
