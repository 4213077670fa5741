"""Which values make up a large share of the rows of any period, from small summaries of its days.

A day's summary holds its ``size`` most frequent values with their counts, and the day's number of rows. A value that
is left out has at most 1 / (size + 1) of the day's rows, since ``size`` others have at least as many. So the counts of
any set of days, added up, fall short of the exact ones by at most that share of all their rows, and never exceed them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_summaries(rows: DataFrame, value: str, day: str, size: int = 4000) -> DataFrame:
    """For each day its most frequent values: ``day``, ``value``, ``count``, and ``day_rows``, those of the whole day.

    Rows with a null value or day are left out. Ties go to the smaller value, so that every run keeps the same ones.
    """
    counts = rows.where(F.col(value).isNotNull() & F.col(day).isNotNull()).groupBy(F.col(day).alias("day"), F.col(value).alias("value")).agg(F.count("*").alias("count"))
    order = Window.partitionBy("day").orderBy(F.desc("count"), "value")
    largest = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size).drop("place")
    return largest.join(counts.groupBy("day").agg(F.sum("count").alias("day_rows")), "day")


def frequent_values(summaries: DataFrame, period: Column, share: float) -> DataFrame:
    """Values that hold at least ``share`` of a period's rows by the summaries: ``period``, ``value``, ``estimate``.

    ``period`` is a function of ``day``; days for which it is null are left out.
    """
    days = summaries.withColumn("period", period).where(F.col("period").isNotNull())
    totals = days.select("period", "day", "day_rows").distinct().groupBy("period").agg(F.sum("day_rows").alias("rows"))
    counts = days.groupBy("period", "value").agg(F.sum("count").cast("double").alias("estimate"))
    return counts.join(totals, "period").where(F.col("estimate") >= share * F.col("rows")).select("period", "value", "estimate")
