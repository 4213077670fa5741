"""Parquet and JSON sinks that replace earlier outputs and report rows written.

Row counts come from an ``Observation`` attached to the write itself, so
counting costs no second pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Column that names the folder of a row in tables written by :func:`replace_keys`, and how many folders one call adds.
PART, NEW_PARTS = "part", 32


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_parquet(df: DataFrame, path: str, partition_by=(), compression: str = "snappy", sort_by=()) -> int:
    """Write ``df`` as a Parquet table at ``path``, replacing it; return the rows written.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), so other partitions stay intact. ``sort_by``
    orders rows inside each file, so filters on those columns can skip row
    groups by their statistics.
    """
    if sort_by:
        # Partition columns first: the writer needs rows grouped by partition, and
        # keeping that prefix preserves the secondary order inside each file.
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    observed, obs = _observed(df)
    writer = observed.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


def replace_keys(df: DataFrame, path: str, key: str) -> None:
    """Write ``df`` into the Parquet table at ``path``, replacing only the rows of those ``key`` values that it holds.

    The new keys of one call share a few folders, however many keys there are: a folder for each would cost far more
    than its rows. A key stays in the folder where it was first written, so writing it again rewrites that folder with
    its other keys. A table that has a folder for each key keeps that layout.
    """
    new = F.concat(F.lit(f"{uuid.uuid4().hex[:12]}-"), F.pmod(F.hash(key), F.lit(NEW_PARTS)).cast("string"))
    stored, rows = _stored(df.sparkSession, path), df.withColumn(PART, new)
    if stored is not None and PART not in stored.columns:
        write_parquet(df, path, partition_by=(key,))
        return
    if stored is not None:
        again = stored.select(key, PART).distinct().join(df.select(key).distinct(), key, "left_semi")
        parts = [row[PART] for row in again.select(PART).distinct().collect()]
        if parts:
            touched = stored.where(F.col(PART).isin(parts))
            places = touched.select(key, F.col(PART).alias("_place")).distinct()
            rows = rows.join(places, key, "left").withColumn(PART, F.coalesce("_place", PART)).drop("_place")
            rows = rows.unionByName(touched.join(df.select(key).distinct(), key, "left_anti"), allowMissingColumns=True)
    write_parquet(rows.hint("rebalance", PART), path, partition_by=(PART,))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if it has no files."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The columns of ``schema`` from the Parquet table at ``path``: no rows if no job has written any yet."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_json(df: DataFrame, path: str) -> int:
    """Write ``df`` as JSON Lines at ``path``, replacing it; null fields are written too."""
    observed, obs = _observed(df)
    observed.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return int(obs.get["rows"])
