"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis).

Everything here is DataFrame functions. A source's target is filled with complete passes over its documents
first; what is left of it goes to the documents that come first in a random order in which better ones tend
to be earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import saved


def targets(sources: DataFrame, weights: Sequence[float], budget: float, most_passes: float) -> DataFrame:
    """Add ``target`` to ``source``, ``source_size``: each source's share of ``budget`` times the total size.

    Sources in code point order, null last, take the ``weights`` in turn. No target exceeds
    ``most_passes`` times its source's size; what that leaves over goes to the other sources by weight.
    The sources filled up are those with the least size for their weight, so one ordering finds them all.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.array(*map(F.lit, weights))[((F.row_number().over(order) - 1) % len(weights)).cast("int")].cast("double")
    sized = sources.withColumn("weight", weight).withColumn("most", most_passes * F.col("source_size"))
    level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(level.rowsBetween(0, Window.unboundedFollowing))
    rate = (budget * F.sum("source_size").over(whole) - before) / after
    full = F.col("most") <= F.col("weight") * rate
    marked = sized.withColumn("rate", rate).withColumn("full", full)
    # The sources that aren't full take one rate: that of the first of them, after which it only falls.
    shared = F.max(F.when(~F.col("full"), F.col("rate"))).over(whole)
    return marked.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * shared)).select(
        "source", "source_size", "target"
    )


def mix_sources(
    docs: DataFrame,
    size: Column,
    quality: Column,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    most_passes: float = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 17,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How much of each document the mix takes.

    ``keep`` names further columns to return as they are, so that no join on the id has to fetch them.

    ``size`` counts a document's words (or tokens) and ``quality`` is its weight in the draw, above 0. Returns
    ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``. ``taken`` adds up to the
    source's target, rounded: at most one document of a source gives only the words that still fit.
    ``copies`` is the same in whole documents, that one rounded. Empty documents give nothing and have no
    copies. Equal input gives equal results; rows that repeat an id are drawn one after the other.

    Each source's documents are dealt into buckets of the random order, and only the bucket in which the
    target ends is ordered row by row. With as many buckets as the square root of the number of documents,
    neither the buckets of a source nor the rows of a bucket become many.
    """
    chance = (F.xxhash64(F.col(id_col), F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    draw = -F.log(chance) / F.greatest(quality.cast("double"), F.lit(1e-6))
    carried = [F.struct(*keep).alias("kept")] if keep else []
    rows = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.coalesce(draw, F.lit(1e9)).alias("draw"),
            *carried,
        )
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = targets(sources.select("source", "source_size"), weights, budget, most_passes).withColumn("passes", passes)
    goals = saved(goals.withColumn("left", F.round("target").cast("long") - F.col("passes") * F.col("source_size")))
    buckets = int(rows.count() ** 0.5) + 1
    # The draw is exponential, so this spreads it evenly.
    rows = rows.withColumn("bucket", F.floor((1 - F.exp(-F.col("draw"))) * buckets))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("bucket_size").over(running), F.lit(0)))
    sums = sums.join(goals, sums["source"].eqNullSafe(goals["source"])).drop(goals["source"])
    sums = saved(sums.withColumn("room", F.greatest(F.col("left") - F.col("before"), F.lit(0))))
    names = ["source_size", "target", "passes", "bucket_size", "room"]
    other = sums.select(F.col("source").alias("of"), F.col("bucket").alias("at"), *names)
    dealt = rows.join(other, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at"))).drop("of", "at")
    cut = (F.col("room") > 0) & (F.col("room") < F.col("bucket_size"))
    order = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size", *(["kept"] if keep else [])).rowsBetween(Window.unboundedPreceding, -1)
    last = dealt.where(cut).withColumn("room", F.col("room") - F.coalesce(F.sum("size").over(order), F.lit(0)))
    part = F.greatest(F.least("size", "room"), F.lit(0))
    every = dealt.where(~cut).unionByName(last).withColumn("part", part)
    return every.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("passes") * F.col("size") + F.col("part")).cast("long").alias("taken"),
        (F.col("passes") + F.when((F.col("size") > 0) & (2 * F.col("part") >= F.col("size")), 1).otherwise(0)).cast("int").alias("copies"),
        *(F.col("kept")[name].alias(name) for name in keep),
    )
