"""Running comment counts per post over a stream of Bronze comments."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.streaming.common import latest_per_key, start, write_epoch


def start_comment_counts(comments: DataFrame, sink_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Counts per non-null postId, updated as rows arrive (repeats counted each time).

    The running counts live in the checkpointed state store, so a restart
    continues from the last committed micro-batch without counting anything twice.
    """
    counts = (
        comments.where(F.col("postId").isNotNull())
        .groupBy("postId")
        .agg(F.count(F.lit(1)).alias("comment_count"))
    )
    path = os.path.join(sink_dir, "counts")
    return start(counts, lambda b, e: write_epoch(b, path, e), checkpoint, output_mode="update", **trigger)


def current_counts(updates: DataFrame) -> DataFrame:
    """The latest running count of every post from the stored updates."""
    return latest_per_key(updates, ["postId"])
