"""Joins and gaps in time. None of them needs one task to see all rows of a key.

Time is cut into periods. Within a period, rows of one key are compared in a window; what reaches over its borders is
carried by one row per key and period.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = timedelta(days=1)


def _period(at: Column, length: timedelta) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(length // timedelta(microseconds=1))).cast("long")


def successive_times(times: DataFrame, key: str, at: str, length: timedelta = DAY) -> DataFrame:
    """Each different instant of a key and the one after it: ``key``, ``at``, ``next``; null after the last.

    One more row per key has a null ``at`` and its first instant as ``next``. Null instants are left out.
    """
    own = times.where(F.col(at).isNotNull()).select(F.col(key).alias("key"), F.col(at).alias("at")).distinct()
    own = own.withColumn("period", _period(F.col("at"), length))
    inside = own.withColumn("next", F.lead("at").over(Window.partitionBy("key", "period").orderBy("at")))
    ends = own.groupBy("key", "period").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    order = Window.partitionBy("key").orderBy("period")
    borders = ends.select("key", F.col("last").alias("at"), F.lead("first").over(order).alias("next"))
    start = ends.groupBy("key").agg(F.min("first").alias("next")).select("key", F.lit(None).cast("timestamp").alias("at"), "next")
    # The last instant of a period has no successive one inside it; its border row says what follows.
    return inside.where(F.col("next").isNotNull()).select("key", "at", "next").unionByName(borders).unionByName(start)


def as_of_join(events: DataFrame, versions: DataFrame, key: str, at: str, length: timedelta = DAY) -> DataFrame:
    """Each event with the rows of ``versions`` in force at its time, as the array ``in_force``.

    In force are the rows with the event's ``key`` and their latest time ``at`` that is not later than the event's: one
    row, several if they share that instant, or an empty array. ``in_force`` holds all columns of ``versions``. Events
    with a null key or time, and versions with one, match nothing.
    """
    names = versions.columns
    known = versions.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    known = known.groupBy(F.col(key).alias("_key"), F.col(at).alias("_at")).agg(F.collect_list(F.struct(*names)).alias("_rows"))
    known = known.withColumn("_period", _period(F.col("_at"), length))
    last = known.groupBy("_key", "_period").agg(F.max_by("_rows", "_at").alias("_last"))
    timed = events.select(F.struct(*events.columns).alias("_event"), F.col(key).alias("_key"), F.col(at).alias("_at"))
    timed = timed.withColumn("_period", _period(F.col("_at"), length))
    # What was in force when each period with events began: one row per key and period on both sides.
    asked = timed.where(F.col("_key").isNotNull() & F.col("_at").isNotNull()).select("_key", "_period").distinct()
    marks = last.select("_key", "_period", "_last", F.lit(False).alias("_asked")).unionByName(
        asked.select("_key", "_period", F.lit(None).cast(last.schema["_last"].dataType).alias("_last"), F.lit(True).alias("_asked"))
    )
    before = Window.partitionBy("_key").orderBy("_period").rangeBetween(Window.unboundedPreceding, -1)
    carried = marks.withColumn("_before", F.last("_last", ignorenulls=True).over(before)).where("_asked and _before is not null")
    start = carried.select("_key", "_period", F.lit(None).cast("timestamp").alias("_at"), F.lit(0).alias("_order"), F.col("_before").alias("_rows"))
    rows = start.unionByName(known.withColumn("_order", F.lit(1))).unionByName(timed.withColumn("_order", F.lit(2)), allowMissingColumns=True)
    # At equal times, versions come before events; the carried row has no time and comes first.
    so_far = Window.partitionBy("_key", "_period").orderBy(F.col("_at").asc_nulls_first(), "_order").rowsBetween(Window.unboundedPreceding, 0)
    found = rows.withColumn("_found", F.last("_rows", ignorenulls=True).over(so_far)).where(F.col("_order") == 2)
    none = F.array().cast(last.schema["_last"].dataType)
    return found.select("_event.*", F.coalesce(F.when(F.col("_key").isNotNull() & F.col("_at").isNotNull(), F.col("_found")), none).alias("in_force"))


def overlap_join(left: DataFrame, right: DataFrame, key: str, how: str = "inner", length: timedelta = DAY) -> DataFrame:
    """Pairs of intervals of the same ``key`` that share more than a border: ``key``, ``left`` and ``right``.

    Both tables have ``start`` and ``end``; a null ``end`` of ``right`` means that it goes on. With ``how="left"``,
    intervals of ``left`` without a partner have a null ``right``. Intervals meet in the periods that they touch, and
    each pair is found in the first one that both do.
    """
    # An interval that goes on needs no periods beyond the end of all others.
    latest = left.agg(F.max("end").alias("latest"))
    numbered = left.select(F.col(key).alias("_key"), F.struct(*left.columns).alias("left")).distinct()
    periods = lambda start, end: F.sequence(_period(start, length), F.greatest(_period(start, length), _period(end, length)))
    a = numbered.withColumn("_first", _period(F.col("left.start"), length))
    a = a.withColumn("_period", F.explode(periods(F.col("left.start"), F.col("left.end"))))
    b = right.select(F.col(key).alias("_key"), F.struct(*right.columns).alias("right")).join(F.broadcast(latest))
    b = b.withColumn("_first_right", _period(F.col("right.start"), length))
    b = b.withColumn("_period", F.explode(periods(F.col("right.start"), F.coalesce("right.end", "latest"))))
    meets = (F.col("right.start") < F.col("left.end")) & (F.col("right.end").isNull() | (F.col("right.end") > F.col("left.start")))
    pairs = a.join(b, ["_key", "_period"]).where(meets & (F.col("_period") == F.greatest("_first", "_first_right")))
    pairs = pairs.select("_key", "left", "right")
    if how == "left":
        alone = numbered.join(pairs.select("_key", "left"), ["_key", "left"], "left_anti")
        pairs = pairs.unionByName(alone, allowMissingColumns=True)
    return pairs.withColumnRenamed("_key", key)
