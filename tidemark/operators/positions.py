"""Global 1-based positions in a sort order, computed without a single-task window.

``row_number() OVER (ORDER BY ...)`` moves every row into one task. Here rows are
range-partitioned and sorted within partitions; each row's index inside its
partition comes from ``monotonically_increasing_id`` (whose low 33 bits count
rows within a partition), and per-partition offsets are a prefix sum over one
row per partition, a table whose size is bounded by the partition count and is
therefore safe to broadcast. The range-partitioned rows are checkpointed first: sampled
anew, their boundaries could differ between the rows and the offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpointed


def with_positions(df: DataFrame, order_cols: list[str], out: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row in ascending order of ``order_cols``.

    ``order_cols`` should identify rows (ties get an arbitrary but consistent order).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_part", F.spark_partition_id())
    )
    ranged = ranged.withColumn(
        "_local", F.monotonically_increasing_id() - F.col("_part").cast("bigint") * F.lit(1 << 33)
    )
    ranged = checkpointed(ranged)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
