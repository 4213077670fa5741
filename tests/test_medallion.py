"""Silver and Gold: basic cases, ranking and filter order, joins, gates, rebuild."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.text import word_count
from tidemark.operators import medallion as m
from tidemark.plans import medallion as plans

USERS = "id bigint, name string, email string, company struct<name:string>"
POSTS = "id bigint, userId bigint, title string, body string"
COMMENTS = "postId bigint, id bigint, body string"


def _tables(spark, users, posts, comments):
    return (spark.createDataFrame(users, USERS), spark.createDataFrame(posts, POSTS),
            spark.createDataFrame(comments, COMMENTS))


def _silver(spark, users, posts, comments):
    return {r.post_id: r for r in m.build_silver(*_tables(spark, users, posts, comments)).collect()}


def test_silver_and_gold_of_one_author(spark):
    tables = _tables(
        spark,
        [(5, "Ottoline Reed", "reed@tide.example", ("Saltmarsh",))],
        [(70, 5, "On eels", "a b\tc\nd"), (71, 5, "Fog", "a b c d e f g")],
        [(71, 1, "x"), (71, 2, "y"), (70, 3, "z")],
    )
    silver = m.build_silver(*tables)
    assert silver.columns == m.SILVER_COLUMNS
    assert sorted(map(tuple, silver.collect())) == [
        (70, "Ottoline Reed", "reed@tide.example", "Saltmarsh", "On eels", 2, 4, 1, 2),
        (71, "Ottoline Reed", "reed@tide.example", "Saltmarsh", "Fog", 1, 7, 2, 1),
    ]
    assert tuple(m.gold_summary(silver).first()) == ("Ottoline Reed", 2, 3, 5.5)


def test_ties_share_rank_and_rank_precedes_filter(spark):
    users = [(1, "U", "u@x", None)]
    posts = [(1, 1, "a", "w w w w w w"), (2, 1, "b", "w w w w w"), (3, 1, "c", "w w w w w"), (4, 1, "d", "w w"),
             (5, 1, "", "w w w w w w w w"), (6, 1, "  ", "w"), (7, 1, "t", None), (8, 1, None, "w w w")]
    silver = _silver(spark, users, posts, [])
    assert {k: v.user_post_rank for k, v in silver.items()} == {1: 2, 2: 3, 3: 3, 4: 5, 6: 6}
    assert silver[6].title_word_count == 0 and silver[1].company_name is None
    assert all(v.comment_count == 0 for v in silver.values())


def test_unknown_and_null_authors_drop_and_duplicates_multiply(spark):
    users = [(1, "A", "a@x", ("Co",)), (1, "A2", "a2@x", ("Co",)), (2, "B", "b@x", ("Co",))]
    posts = [(10, 1, "t", "b"), (11, 3, "t", "b"), (12, None, "t", "b"), (13, 2, "t", "b")]
    comments = [(10, 1, "x"), (10, 2, "x"), (10, 2, "x"), (99, 3, "x"), (None, 4, "x")]
    rows = m.build_silver(*_tables(spark, users, posts, comments)).collect()
    assert sorted((r.post_id, r.user_name, r.comment_count) for r in rows) == [
        (10, "A", 3), (10, "A2", 3), (13, "B", 0)
    ]


def test_shared_names_merge_in_gold(spark):
    users = [(1, "Same", "a@x", None), (2, "Same", "b@x", None)]
    posts = [(10, 1, "t", "one two"), (11, 2, "t", "one two three four")]
    silver = m.build_silver(*_tables(spark, users, posts, []))
    assert {r.post_id: r.user_post_rank for r in silver.collect()} == {10: 1, 11: 1}
    gold = m.gold_summary(silver).collect()
    assert len(gold) == 1 and gold[0].total_posts == 2 and gold[0].avg_body_length == 3.0


def test_company_not_an_object_is_null(spark):
    users = spark.createDataFrame([(1, "A", "a@x", "plain text")], "id bigint, name string, email string, company string")
    assert m.flatten_company(users).first().company_name is None


def test_null_email_fails_gate_and_keeps_previous_silver(spark, scratch):
    users = [(1, "A", None, None)]
    posts = [(10, 1, "t", "b")]
    good = _tables(spark, [(1, "A", "a@x", None)], posts, [])
    path = os.path.join(scratch, "silver")
    assert plans.publish_silver(m.build_silver(*good), path) == 1
    bad = m.build_silver(*_tables(spark, users, posts, []))
    with pytest.raises(m.DataQualityError, match="^Data quality check failed:"):
        plans.publish_silver(bad, path)
    assert spark.read.parquet(path).first().user_email == "a@x"


def test_negative_gate_message(spark):
    silver = spark.createDataFrame([(1, "A", "a@x", None, "t", 1, 1, -1, 1)],
                                   ", ".join(f"{c} {t}" for c, t in zip(m.SILVER_COLUMNS, [
                                       "bigint", "string", "string", "string", "string", "bigint", "bigint",
                                       "bigint", "bigint"])))
    with pytest.raises(m.DataQualityError, match="comment_count must be >= 0"):
        m.check_gates(silver)


def test_rebuild_names_every_missing_table(spark, scratch, sf001):
    paths = {"users": os.path.join(sf001, "api_users.parquet"), "posts": os.path.join(scratch, "no_posts"),
             "comments": os.path.join(scratch, "no_comments")}
    with pytest.raises(FileNotFoundError) as err:
        plans.rebuild_from_bronze(spark, paths, os.path.join(scratch, "s"), os.path.join(scratch, "g"))
    assert "posts" in str(err.value) and "comments" in str(err.value)
    assert not os.path.exists(os.path.join(scratch, "s"))


def test_rebuild_writes_and_replaces(spark, scratch, sf001):
    paths = {e: os.path.join(sf001, f"api_{e}.parquet") for e in ("users", "posts", "comments")}
    silver, gold = os.path.join(scratch, "s"), os.path.join(scratch, "g")
    first = plans.rebuild_from_bronze(spark, paths, silver, gold)
    second = plans.rebuild_from_bronze(spark, paths, silver, gold)
    assert first == second
    assert spark.read.parquet(silver).count() == first["silver_enriched_posts"]
    assert spark.read.parquet(gold).agg(F.sum("total_posts")).first()[0] == first["silver_enriched_posts"]


def test_dense_rank_over_distinct_pairs_equals_window_rank(spark, sf001):
    from pyspark.sql import Window
    ranked = plans.user_post_rank(spark, sf001)
    w = Window.partitionBy("userId").orderBy(F.col("body_word_count").desc_nulls_last())
    direct = plans.join_posts_users(spark, sf001).select(
        "id", "userId", word_count("body").alias("body_word_count"))
    direct = direct.withColumn("r", F.dense_rank().over(w))
    got = sorted((r.id, r.userId, r.user_post_rank) for r in ranked.collect())
    exp = sorted((r.id, r.userId, r.r) for r in direct.collect())
    assert got == exp


def test_reconcile_is_consistent(spark, sf001):
    assert plans.silver_gold_reconcile(spark, sf001).first().consistent


def test_top_commented_posts_bounds(spark, sf001):
    comments = spark.read.parquet(os.path.join(sf001, "api_comments.parquet")).where("postId IS NOT NULL")
    n = comments.count()
    exact = {r.postId: r["count"] for r in comments.groupBy("postId").count().collect()}
    got = {r.postId: r.comment_count_estimate for r in plans.approx_top_commented_posts(spark, sf001).collect()}
    assert all(pid in got for pid, c in exact.items() if c >= 0.002 * n)
    assert all(exact[pid] >= 0.001 * n and abs(est - exact[pid]) <= 0.05 * exact[pid] for pid, est in got.items())


def test_quantiles_within_rank_tolerance(spark, sf001):
    import math
    silver = plans.silver(spark, sf001)
    groups = {}
    for r in silver.select("user_name", "body_word_count").collect():
        groups.setdefault(r.user_name, []).append(r.body_word_count)
    for r in plans.approx_body_word_quantiles(spark, sf001).collect():
        values = sorted(groups[r.user_name])
        n = len(values)
        assert r.posts == n
        for q, got in ((0.5, r.median_words), (0.9, r.p90_words)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
