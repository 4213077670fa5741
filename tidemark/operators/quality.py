"""Data-quality aggregates over annotated order records (see ``validation.annotate``).

Totals, per-message and per-kind issue counts, and error rates overall, per file
and per landing day. All are map-side combined aggregates: one shuffle of at
most one row per group and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import percentage
from tidemark.functions.orders import issue_kind
from tidemark.operators.validation import ISSUES


def _is_valid() -> Column:
    return F.size(ISSUES) == 0


def totals_columns() -> list[Column]:
    """Aggregate columns for total, valid and rejected records."""
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(_is_valid()).alias("valid_records"),
        F.count_if(~_is_valid()).alias("error_records"),
    ]


def with_rate(df: DataFrame) -> DataFrame:
    """Add the error rate (percent, one decimal) from the error and total counts."""
    return df.withColumn("error_rate", percentage(F.col("error_records"), F.col("total_records")))


def quality_totals(annotated: DataFrame) -> DataFrame:
    """One row: total, valid and rejected record counts."""
    return annotated.agg(*totals_columns())


def error_rate(annotated: DataFrame) -> DataFrame:
    """One row: rejected share in percent, one decimal, 0.0 for no rows."""
    return with_rate(quality_totals(annotated)).select("error_rate")


def quality_by(annotated: DataFrame, *group: Column | str) -> DataFrame:
    """Totals and error rate per group (file, landing day, time window...)."""
    return with_rate(annotated.groupBy(*group).agg(*totals_columns()))


def issue_messages(annotated: DataFrame) -> DataFrame:
    """One row per (record, message); a record's messages are distinct by construction.

    ``explode_outer`` plus a filter on its output: a plain ``explode`` makes the
    optimizer infer ``size(issues) > 0`` and push it into the scan, where the
    whole validation would run a second time.
    """
    return annotated.select(F.explode_outer(ISSUES).alias("issue")).where(F.col("issue").isNotNull())


def issue_counts(annotated: DataFrame) -> DataFrame:
    """Rejected records per full message (bad value included)."""
    return issue_messages(annotated).groupBy("issue").agg(F.count(F.lit(1)).alias("count"))


def issue_kind_counts(annotated: DataFrame) -> DataFrame:
    """Records per kind of issue; each message of a record has its own kind."""
    return (
        issue_messages(annotated)
        .select(issue_kind(F.col("issue")).alias("issue_kind"))
        .groupBy("issue_kind")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def issue_cardinality(annotated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per kind: estimated distinct messages (HyperLogLog++) and exact occurrences."""
    return (
        issue_messages(annotated)
        .select(issue_kind(F.col("issue")).alias("issue_kind"), "issue")
        .groupBy("issue_kind")
        .agg(
            F.approx_count_distinct("issue", rsd).cast("double").alias("distinct_messages"),
            F.count(F.lit(1)).alias("messages"),
        )
    )


def quality_report(annotated: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row: totals, error rate and the map of message -> rejected records.

    The map is built from the already aggregated histogram (one row per distinct
    message), never from raw rows.
    """
    counts = issue_counts(annotated) if counts is None else counts
    entry = "struct<issue:string,count:bigint>"
    totals = quality_totals(annotated).select("*", F.lit(None).cast(entry).alias("entry"))
    entries = counts.select(
        *[F.lit(None).cast("bigint").alias(c) for c in ("total_records", "valid_records", "error_records")],
        F.struct(F.col("issue"), F.col("count").cast("bigint").alias("count")).alias("entry"),
    )
    merged = totals.unionByName(entries).agg(
        *[F.max(c).alias(c) for c in ("total_records", "valid_records", "error_records")],
        F.map_from_entries(F.sort_array(F.collect_list("entry"))).alias("error_counts"),
    )
    return with_rate(merged).select("total_records", "valid_records", "error_records", "error_rate", "error_counts")
