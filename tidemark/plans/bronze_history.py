"""Jobs over Bronze rows as they built up over time: activity per month, and compaction to the latest versions."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import parse_iso_instant, utc_date
from tidemark.operators import medallion as m
from tidemark.operators.difference import row_differences
from tidemark.operators.heavy_hitters import daily_summaries, frequent_values
from tidemark.plans.medallion import bronze
from tidemark.session import checkpointed, work_dir
from tidemark.sources.sinks import read_written, write_parquet


def _month() -> Column:
    return utc_date(parse_iso_instant(F.col("ingested_at"))).cast("string").substr(1, 7).alias("month")


def monthly_activity(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Posts and comments received per author name and UTC month in which they were ingested.

    Counts the posts that Silver keeps: those of a known author with a title and a body. A post or user
    that was ingested twice counts twice, as it does in Gold. Users without a name are left out.
    """
    kept = posts.where(m.is_non_empty("title") & m.is_non_empty("body")).select("id", "userId", _month())
    names = users.where("name is not null").select(F.col("id").alias("userId"), F.col("name").alias("user_name"))
    authored = checkpointed(kept.join(names, "userId").groupBy("id", "user_name", "month").agg(F.count("*").alias("posts")))
    received = comments.select(F.col("postId").alias("id"), _month()).groupBy("id", "month").agg(F.count("*").alias("comments"))
    per_post = authored.groupBy("id", "user_name").agg(F.sum("posts").alias("pairs")).join(received, "id")
    none = F.lit(0).cast("bigint")
    both = authored.select("user_name", "month", "posts", none.alias("comments")).unionByName(
        per_post.select("user_name", "month", none.alias("posts"), (F.col("pairs") * F.col("comments")).alias("comments"))
    )
    return both.groupBy("user_name", "month").agg(
        F.sum("posts").alias("posts"), F.sum("comments").alias("comments_received")
    )


def author_activity_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and comments received per author name and month, to see who is active when."""
    return monthly_activity(*bronze(spark, data_dir))


def latest_rows(table: DataFrame) -> DataFrame:
    """The rows of each id with its latest ``ingested_at``; equal rows once, different ones all.

    Times are compared as instants, whatever offset they are written with. Equal rows are found while the rows lie by
    id and instant, where the join has put them, so whole rows are shuffled only once.
    """
    timed = table.withColumn("_at", parse_iso_instant(F.col("ingested_at")))
    latest = timed.groupBy("id").agg(F.max("_at").alias("_at"))
    # Hashing the narrow side spares a sort of whole rows, whose memory the search for equal rows needs in the same task.
    return timed.join(latest.hint("shuffle_hash"), ["id", "_at"], "left_semi").distinct().select(*table.columns)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Bronze tables without outdated and repeated rows; return what was kept of each id."""
    out, reports = work_dir(spark, "bronze_compaction"), []
    for entity, table in zip(("users", "posts", "comments"), bronze(spark, data_dir), strict=True):
        path = os.path.join(out, entity)
        write_parquet(latest_rows(table), path)
        kept = read_written(spark, path, table.schema).groupBy("id").agg(
            F.count("*").alias("rows_kept"), F.max(parse_iso_instant(F.col("ingested_at"))).alias("latest_ingested_at")
        )
        before = table.groupBy("id").agg(F.count("*").alias("rows_before"))
        reports.append(before.join(kept, "id").select(
            F.lit(entity).alias("entity"), "id", "rows_before", "rows_kept", "latest_ingested_at"
        ))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def silver_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What would change in Silver if it were rebuilt from compacted Bronze tables: rows, and their copies before and after."""
    tables = bronze(spark, data_dir)
    before, after = m.build_silver(*tables), m.build_silver(*map(latest_rows, tables))
    return row_differences(before, after, "published_copies", "rebuilt_copies")


def write_comment_summaries(comments: DataFrame, path: str) -> DataFrame:
    """Write the most commented posts of each UTC day of ingestion, and return them (see ``heavy_hitters``)."""
    days = comments.select("postId", utc_date(parse_iso_instant(F.col("ingested_at"))).alias("day"))
    summaries = daily_summaries(days, "postId", "day")
    write_parquet(summaries, path, sort_by=("day",))
    return read_written(comments.sparkSession, path, summaries.schema)


def commented_posts_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts that draw a large share of a month's comments, from stored summaries of its days.

    All with 0.2 % of the comments are there, and none with less than 0.15 %; counts fall short by up to 0.025 % of
    the month's comments.
    """
    _, _, comments = bronze(spark, data_dir)
    summaries = write_comment_summaries(comments, os.path.join(work_dir(spark, "comment_summaries"), "days"))
    found = frequent_values(summaries, F.substring(F.col("day").cast("string"), 1, 7), share=0.0015)
    return found.select(F.col("period").alias("month"), F.col("value").alias("postId"), F.col("estimate").alias("comment_count_estimate"))


AUTHOR_ACTIVITY_BY_MONTH_SQL = """
WITH authored AS (
  SELECT p.id, u.name AS user_name, strftime(CAST(p.ingested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m') AS month
  FROM api_posts p JOIN api_users u ON p.userId = u.id
  WHERE u.name IS NOT NULL AND p.title != '' AND p.body != ''),
found AS (
  SELECT user_name, month, 1 AS posts, 0 AS comments FROM authored
  UNION ALL
  SELECT a.user_name, strftime(CAST(c.ingested_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC', '%Y-%m'), 0, 1
  FROM authored a JOIN api_comments c ON c.postId = a.id)
SELECT user_name, month, sum(posts)::BIGINT AS posts, sum(comments)::BIGINT AS comments_received
FROM found GROUP BY user_name, month"""

_COMPACTED_SQL = """
SELECT '{entity}' AS entity, id, any_value(n)::BIGINT AS rows_before, count(*)::BIGINT AS rows_kept,
       max(instant) AT TIME ZONE 'UTC' AS latest_ingested_at
FROM (SELECT DISTINCT * FROM (
        SELECT *, CAST(ingested_at AS TIMESTAMPTZ) AS instant, count(*) OVER (PARTITION BY id) AS n
        FROM api_{entity} QUALIFY instant = max(instant) OVER (PARTITION BY id)))
GROUP BY id"""
BRONZE_COMPACTION_SQL = " UNION ALL ".join(_COMPACTED_SQL.format(entity=e) for e in ("users", "posts", "comments"))
