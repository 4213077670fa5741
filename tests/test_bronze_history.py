"""Monthly activity and compaction of Bronze rows, by hand-worked rows."""

from tests.test_plans import _exchanges, plan_text
from tidemark.plans import bronze_history

POSTS = "id bigint, userId bigint, title string, body string, ingested_at string"


def test_activity_counts_repeats_and_months_in_utc(spark):
    users = spark.createDataFrame([(1, "Ann"), (1, "Ann"), (2, None)], "id bigint, name string")
    posts = spark.createDataFrame([
        (10, 1, "t", "b", "2026-01-31T23:30:00-02:00"), (11, 1, "", "b", "2026-01-01T00:00:00+00:00"),
        (12, 2, "t", "b", "2026-01-01T00:00:00+00:00"), (13, None, "t", "b", "2026-01-01T00:00:00+00:00"),
    ], POSTS)
    comments = spark.createDataFrame(
        [(10, "2026-03-01T00:00:00+00:00"), (10, "2026-03-01T00:00:00+00:00"), (11, "2026-03-01T00:00:00+00:00"), (None, "2026-03-01T00:00:00+00:00")],
        "postId bigint, ingested_at string",
    )
    rows = bronze_history.monthly_activity(users, posts, comments).collect()
    assert sorted(map(tuple, rows)) == [("Ann", "2026-02", 2, 0), ("Ann", "2026-03", 0, 4)]


def test_latest_rows_compare_instants(spark):
    old, late, same = "2026-01-01T05:00:00+03:00", "2026-01-01T03:00:00+00:00", "2026-01-01T04:00:00+01:00"
    rows = [(1, 1, "a", None, old), (1, 1, "b", None, late), (1, 1, "b", None, late), (1, 1, "c", None, same), (2, 1, "d", "x", old)]
    table = spark.createDataFrame(rows, POSTS)
    kept = bronze_history.latest_rows(table)
    assert sorted((row.id, row.title) for row in kept.collect()) == [(1, "b"), (1, "c"), (2, "d")]
    assert bronze_history.latest_rows(kept).exceptAll(kept).isEmpty() and kept.count() == 3


def test_latest_rows_shuffle_whole_rows_once(spark, scratch):
    # Made up: an unreadable time, null texts, and a row that comes twice.
    late = "2026-01-01T03:00:00+00:00"
    rows = [(1, 1, None, None, late), (1, 1, None, None, late), (2, None, "a", "", "unknown"), (3, 1, "", "x", late), (3, 1, "", "x", "unknown")]
    spark.createDataFrame(rows, POSTS).write.parquet(f"{scratch}/posts")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = bronze_history.latest_rows(spark.read.parquet(f"{scratch}/posts"))
        assert sum("body#" in columns for columns, _ in _exchanges(plan_text(kept))) == 1
        assert sorted(map(tuple, kept.collect())) == [(1, 1, None, None, late), (3, 1, "", "x", late)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
