"""Queries that line up Bronze rows and API attempts in time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import parse_iso_instant
from tidemark.operators.temporal import as_of_join, overlap_join, successive_times
from tidemark.plans.ingest import responses
from tidemark.plans.medallion import bronze
from tidemark.session import checkpointed
from tidemark.sources import api


def with_author_as_of(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Each post with its author's data as ingested last before the post, or at the same instant.

    Several different versions of that instant give a row each; a post without one has nulls. Repeated posts stay.
    """
    versions = users.distinct().select(
        F.col("id").alias("user_id"), "name", "email", F.col("company.name").alias("company_name"), parse_iso_instant(F.col("ingested_at")).alias("at")
    )
    timed = posts.select(F.col("id").alias("post_id"), F.col("userId").alias("user_id"), parse_iso_instant(F.col("ingested_at")).alias("at"))
    found = as_of_join(timed, versions, "user_id", "at")
    found = found.select("post_id", "user_id", F.col("at").alias("post_ingested_at"), F.explode_outer("in_force").alias("author"))
    return found.select(
        "post_id", "user_id", "post_ingested_at", F.col("author.name").alias("user_name"), F.col("author.email").alias("user_email"),
        F.col("author.company_name").alias("company_name"), F.col("author.at").alias("author_ingested_at"),
    )


def posts_with_author_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Bronze post with its author's name, email and company as they were when the post was ingested."""
    users, posts, _ = bronze(spark, data_dir)
    return with_author_as_of(posts, users)


def outages(log: DataFrame) -> DataFrame:
    """Stretches of failed attempts of one entity without a success between them: ``entity``, ``start``, ``end``, ``failed_attempts``.

    ``start`` is the first failure, ``end`` the next success, null if none follows. Failures at the very instant of a
    success don't count.
    """
    attempts = checkpointed(api.with_outcome(log).select("entity", F.col("requested_at").alias("at"), "ok"))
    successes = attempts.where("ok").select("entity", "at").distinct()
    failures = as_of_join(attempts.where("not ok").select("entity", "at"), successes, "entity", "at")
    failures = failures.withColumn("since", F.try_element_at("in_force", F.lit(1))["at"])
    grouped = failures.where("since is null or since < at").groupBy("entity", "since").agg(
        F.min("at").alias("start"), F.count("*").alias("failed_attempts")
    )
    following = successive_times(successes, "entity", "at").select(F.col("key").alias("entity"), F.col("at").alias("since"), F.col("next").alias("end"))
    same = (grouped["entity"] == following["entity"]) & grouped["since"].eqNullSafe(following["since"])
    return grouped.join(following, same, "left").select(grouped["entity"], "start", "end", "failed_attempts")


def explained_gaps(tables: dict[str, DataFrame], log: DataFrame, longer_than: str = "1 hour") -> DataFrame:
    """Gaps in the ingestion of each entity's table, with the outages that overlap them, or nulls."""
    times = [table.select(F.lit(entity).alias("entity"), parse_iso_instant(F.col("ingested_at")).alias("at")) for entity, table in tables.items()]
    steps = successive_times(reduce(DataFrame.unionByName, times), "entity", "at").where(F.col("next") - F.col("at") > F.expr(f"interval {longer_than}"))
    gaps = steps.select(F.col("key").alias("entity"), F.col("at").alias("start"), F.col("next").alias("end"))
    found = overlap_join(checkpointed(gaps), checkpointed(outages(log)), "entity", how="left")
    return found.select(
        "entity", F.col("left.start").alias("gap_start"), F.col("left.end").alias("gap_end"), F.col("right.start").alias("outage_start"),
        F.col("right.end").alias("outage_end"), F.coalesce("right.failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
    )


def ingestion_gap_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of over an hour in Bronze ingestion, each with the API outages that may explain it."""
    return explained_gaps(dict(zip(api.ENTITIES, bronze(spark, data_dir), strict=True)), responses(spark, data_dir))


POSTS_WITH_AUTHOR_AS_OF_SQL = """
WITH users AS (
  SELECT *, CAST(ingested_at AS TIMESTAMPTZ) AS seen FROM (SELECT DISTINCT * FROM api_users)),
posts AS (
  SELECT row_number() OVER () AS n, id, userId, CAST(ingested_at AS TIMESTAMPTZ) AS seen FROM api_posts),
latest AS (
  SELECT p.n, max(u.seen) AS seen FROM posts p JOIN users u ON u.id = p.userId AND u.seen <= p.seen GROUP BY p.n)
SELECT p.id AS post_id, p.userId AS user_id, p.seen AT TIME ZONE 'UTC' AS post_ingested_at, u.name AS user_name,
       u.email AS user_email, u.company.name AS company_name, u.seen AT TIME ZONE 'UTC' AS author_ingested_at
FROM posts p LEFT JOIN latest l ON l.n = p.n LEFT JOIN users u ON u.id = p.userId AND u.seen = l.seen"""

INGESTION_GAP_OUTAGES_SQL = """
WITH times AS (
  SELECT DISTINCT 'users' AS entity, CAST(ingested_at AS TIMESTAMPTZ) AS seen FROM api_users
  UNION SELECT DISTINCT 'posts', CAST(ingested_at AS TIMESTAMPTZ) FROM api_posts
  UNION SELECT DISTINCT 'comments', CAST(ingested_at AS TIMESTAMPTZ) FROM api_comments),
gaps AS (
  SELECT entity, seen AT TIME ZONE 'UTC' AS gap_start, lead(seen) OVER (PARTITION BY entity ORDER BY seen) AT TIME ZONE 'UTC' AS gap_end
  FROM times QUALIFY gap_end - gap_start > INTERVAL 1 HOUR),
attempts AS (
  SELECT entity, requested_at AT TIME ZONE 'UTC' AS tried, coalesce(http_status BETWEEN 200 AND 299, false)
           AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END AS ok
  FROM api_responses),
failures AS (
  SELECT f.entity, f.tried, (SELECT min(s.tried) FROM attempts s WHERE s.ok AND s.entity = f.entity AND s.tried > f.tried) AS outage_end
  FROM attempts f
  WHERE NOT f.ok AND NOT EXISTS (FROM attempts s WHERE s.ok AND s.entity = f.entity AND s.tried = f.tried)),
outages AS (
  SELECT entity, min(tried) AS outage_start, outage_end, count(*) AS failed_attempts FROM failures GROUP BY entity, outage_end)
SELECT g.entity, gap_start, gap_end, outage_start, outage_end, coalesce(failed_attempts, 0)::BIGINT AS failed_attempts
FROM gaps g LEFT JOIN outages o
  ON o.entity = g.entity AND outage_start < gap_end AND (outage_end IS NULL OR outage_end > gap_start)"""
