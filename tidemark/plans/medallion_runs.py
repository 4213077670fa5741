"""How fetch rounds ended, and publishing their Silver and Gold in pairs.

A round ends in one of three ways: a request failed, a Silver gate failed, or it published Silver and Gold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.ingest import LANDED_SCHEMA, ROUND, build_rounds, land_bronze, responses
from tidemark.session import checkpointed, work_dir
from tidemark.sources import api
from tidemark.sources.published import new_version, read_published, switch_to
from tidemark.sources.sinks import read_written, write_parquet

FETCH_FAILED, GATE_FAILED, PUBLISHED = "fetch_failed", "gate_failed", "published"
REPORT_COLUMNS = [ROUND, "outcome", "failed_entity", *api.ENTITIES, "gate_null_rows", "silver_rows", "gold_rows"]


def failed_requests(attempts: DataFrame) -> DataFrame:
    """Requests whose ``attempts`` are all not ``ok``: round, entity, ``url``, last ``http_status`` and last ``error``."""
    last = F.max_by(F.struct("url", "http_status", "error"), "attempt")
    requests = attempts.groupBy(ROUND, "entity").agg(F.max("ok").alias("ok"), last.alias("last"))
    return requests.where("not ok").select(ROUND, "entity", "last.*")


def run_rounds(log: DataFrame, out_dir: str) -> DataFrame:
    """Run every round of ``log`` into ``out_dir`` and return one row per round: how it ended and what it wrote.

    Writes ``bronze``, ``silver``, ``gold``, ``gates`` (null rows per round), ``failed_requests`` and the ``report``
    itself. ``failed_entity`` is the first request that failed, in the order in which they are sent.
    """
    spark, path = log.sparkSession, lambda name: os.path.join(out_dir, name)
    # Without the payloads, so that those are parsed once for all that needs only the outcome.
    attempts = checkpointed(api.with_outcome(log).drop("payload"))
    write_parquet(failed_requests(attempts), path("failed_requests"))
    bronze = land_bronze(log, path("bronze"))
    gold = build_rounds(spark, bronze, path("silver"), path("gold"), gates_path=path("gates"))
    silver = read_written(spark, path("silver"), f"{ROUND} bigint")
    landed = read_written(spark, os.path.join(path("bronze"), "landed_rounds"), LANDED_SCHEMA)

    fetched = attempts.groupBy(ROUND).agg(
        F.max("requested_at").alias("run_at"), *(F.max(F.col("ok") & (F.col("entity") == entity)).alias(f"{entity}_ok") for entity in api.ENTITIES)
    )
    first_failed = F.coalesce(*(F.when(~F.col(f"{entity}_ok"), F.lit(entity)) for entity in api.ENTITIES))
    report = fetched.select(ROUND, "run_at", first_failed.alias("failed_entity"))
    rows = landed.groupBy(ROUND).agg(*(F.sum(F.when(F.col("entity") == entity, F.col("rows_written"))).alias(entity) for entity in api.ENTITIES))
    counts = [rows, read_written(spark, path("gates"), f"{ROUND} bigint, gate_null_rows bigint")]
    counts += [table.groupBy(ROUND).agg(F.count("*").alias(name)) for table, name in ((silver, "silver_rows"), (gold, "gold_rows"))]
    for table in counts:
        report = report.join(table, ROUND, "left")
    report = report.fillna(0, REPORT_COLUMNS[3:]).withColumn(
        "outcome",
        F.when(F.col("failed_entity").isNotNull(), FETCH_FAILED).when(F.col("gate_null_rows") > 0, GATE_FAILED).otherwise(PUBLISHED),
    )
    write_parquet(report.select(*REPORT_COLUMNS, "run_at"), path("report"))
    return spark.read.parquet(path("report"))


def medallion_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each fetch round ended: which request or gate stopped it, and how many rows each layer received."""
    return run_rounds(responses(spark, data_dir), work_dir(spark, "medallion_run_report")).select(*REPORT_COLUMNS)


def publish_rounds(log: DataFrame, root: str) -> DataFrame:
    """Run the rounds of ``log`` and publish their Silver and Gold in pairs below ``root``; return when which was current.

    Rounds follow one another by the time of their last attempt, then by id. Readers get to the tables, and to the
    times in ``publications``, with :func:`tidemark.sources.published.read_published`; they see those of an earlier call
    until all of this one's are complete. A stop at any step leaves them as they are.
    """
    spark, version = log.sparkSession, new_version(root)
    published = run_rounds(log, version).where(F.col("outcome") == PUBLISHED)
    # One row per round: few enough for one window.
    following = F.lead("run_at").over(Window.orderBy("run_at", ROUND))
    times = published.select(ROUND, F.col("run_at").alias("current_from"), following.alias("current_until"), "silver_rows", "gold_rows")
    write_parquet(times, os.path.join(version, "publications"))
    switch_to(root, version)
    return read_published(spark, root, "publications")[0]


def medallion_atomic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each fetch round's Silver and Gold as one pair; return from when until when each was current."""
    return publish_rounds(responses(spark, data_dir), work_dir(spark, "medallion_atomic_publish"))
