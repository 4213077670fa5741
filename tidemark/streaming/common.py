"""Shared pieces of the streaming jobs: file-stream sources and exactly-once epoch sinks.

Every sink here is a ``foreachBatch`` writer that stores a micro-batch under its
own ``epoch=<id>`` partition with dynamic partition overwrite. A micro-batch that
is replayed after a restart (same epoch id, same input offsets from the
checkpoint) replaces exactly its own partition, so each row lands once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.sinks import write_parquet

EPOCH = "epoch"


def stream_files(spark: SparkSession, directory: str, glob: str | None = None, schema=None,
                 max_files_per_trigger: int | None = None, recursive: bool = True) -> DataFrame:
    """A Parquet file stream over ``directory`` (optionally only files matching ``glob``).

    The schema is taken from the files present now unless given; new files are
    picked up by later micro-batches. With ``recursive`` files in nested landing
    folders (e.g. one per day) are found too.
    """
    if schema is None:
        reader = spark.read
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        schema = reader.parquet(directory).schema
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", str(recursive).lower())
    if glob:
        stream = stream.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream.parquet(directory)


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir``: a folder of part files, or a single ``name.parquet`` file."""
    path = os.path.join(data_dir, f"{name}.parquet")
    if os.path.isfile(path):
        return stream_files(spark, data_dir, f"{name}.parquet", max_files_per_trigger=max_files_per_trigger,
                            recursive=False)
    return stream_files(spark, path, max_files_per_trigger=max_files_per_trigger)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> int:
    """Store one micro-batch's rows under ``epoch=<epoch_id>``, replacing a replayed epoch."""
    return write_parquet(df.withColumn(EPOCH, F.lit(epoch_id).cast("bigint")), path, partition_by=(EPOCH,))


def start(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint for restarts.

    ``available_now`` processes everything present and stops (a scheduled run);
    otherwise the query keeps running with ``processing_time`` triggers.
    """
    writer = stream.writeStream.foreachBatch(handler).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def latest_per_key(df: DataFrame, keys: list[str], epoch: str = EPOCH) -> DataFrame:
    """For update-mode outputs: each key's row from the latest epoch that updated it."""
    values = [c for c in df.columns if c not in keys and c != epoch]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(epoch)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
