"""Streaming order validation, hourly quality windows and deliveries of landed order records."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.numbers import percentage
from tidemark.operators import validation
from tidemark.operators.temporal import as_of_join, successive_times
from tidemark.streaming.common import latest_per_key, start, write_epoch

KEYS = ["source_file", "line_no"]


def start_validation(records: DataFrame, sink_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Validate streamed records; clean rows to ``clean/``, rejected rows to ``quarantine/``.

    Each micro-batch is validated once (persisted) and written to both sinks
    under its epoch, so a replay after restart neither loses nor repeats rows.
    Late files are ordinary input: nothing is dropped by arrival time.
    """
    clean_path, quarantine_path = os.path.join(sink_dir, "clean"), os.path.join(sink_dir, "quarantine")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        annotated = validation.annotate(batch).persist()
        try:
            write_epoch(validation.clean(annotated, keys=KEYS), clean_path, epoch_id)
            write_epoch(validation.rejected(annotated, keys=KEYS), quarantine_path, epoch_id)
        finally:
            annotated.unpersist()

    return start(records, handle, checkpoint, **trigger)


def quality_windows(records: DataFrame, window: str = "1 hour") -> DataFrame:
    """Record, valid and rejected counts per landing-time window (no watermark: late rows count)."""
    annotated = validation.annotate(records)
    ok = F.size(validation.ISSUES) == 0
    return annotated.groupBy(F.window("landed_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(ok).alias("valid_records"),
        F.count_if(~ok).alias("error_records"),
    ).select(F.col("w.start").alias("window_start"), "total_records", "valid_records", "error_records")


def start_quality_windows(records: DataFrame, sink_dir: str, checkpoint: str, window: str = "1 hour",
                          **trigger) -> StreamingQuery:
    """Keep hourly quality counts current; each micro-batch stores the windows it updated.

    Window state lives in the checkpointed state store. There is no watermark,
    because late files must update their own window; the state holds one small
    row per hour that ever received data.
    """
    path = os.path.join(sink_dir, "windows")
    return start(quality_windows(records, window), lambda b, e: write_epoch(b, path, e), checkpoint,
                 output_mode="update", **trigger)


def current_windows(updates: DataFrame) -> DataFrame:
    """Latest counts per window from the stored updates, with the error rate."""
    latest = latest_per_key(updates, ["window_start"])
    return latest.withColumn("error_rate", percentage(F.col("error_records"), F.col("total_records")))


def start_file_counts(records: DataFrame, sink_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Count the records and rejected records of each landed file as they stream in, for :func:`deliveries`."""
    path = os.path.join(sink_dir, "files")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        counts = validation.annotate(batch).groupBy("source_file", "landed_at").agg(
            F.count("*").alias("records"), F.count_if(F.size(validation.ISSUES) > 0).alias("error_records")
        )
        write_epoch(counts, path, epoch_id)

    return start(records, handle, checkpoint, **trigger)


def deliveries(files: DataFrame, gap: timedelta = timedelta(hours=1)) -> DataFrame:
    """Files that landed less than ``gap`` after another form one delivery: its times, files and records.

    ``files`` has a row or more per file. Since deliveries are formed from all files counted so far, a late one can
    extend a delivery or join two, and nothing has to be kept open while the stream runs.
    """
    files = files.withColumn("all", F.lit(True))
    steps = successive_times(files, "all", "landed_at")
    starts = steps.where(F.col("at").isNull() | (F.col("next") - F.col("at") >= F.lit(gap))).where(F.col("next").isNotNull())
    starts = starts.select(F.col("key").alias("all"), F.col("next").alias("landed_at"))
    found = as_of_join(files, starts, "all", "landed_at").withColumn("first_landed_at", F.col("in_force")[0]["landed_at"])
    return found.groupBy("first_landed_at").agg(
        F.max("landed_at").alias("last_landed_at"), F.count_distinct("source_file").alias("files"),
        F.sum("records").alias("records"), F.sum("error_records").alias("error_records"),
    )
