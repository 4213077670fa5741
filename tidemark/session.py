"""Session settings and the shared work folder for job outputs.

Jobs that write (Bronze/Silver/Gold, JSON outputs, commit logs, streaming
checkpoints) take their output folder as an argument. When a caller has no
folder of its own, :func:`work_dir` places one under the cluster's shared
``spark.checkpoint.dir``. Only a local session may leave that unset: it gets a
fresh local folder. On a cluster executors and driver share no local folder, so
there a missing setting is an error.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs on a cluster: adaptive execution re-plans joins
# and coalesces small shuffles at runtime, and splits skewed join partitions
# (one author or post can hold a large share of rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF`; extra settings override it."""
    builder = SparkSession.builder.master(master).config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; a new local one if unset and the session is local."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    current = sc.getCheckpointDir() if sc is not None else None
    if current:
        return current
    master = sc.master if sc is not None else ""
    if not re.match(r"local($|\[)", master):
        raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="tidemark-checkpoint-")
    if sc is not None:
        sc.setCheckpointDir(root)
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, from which lost tasks can reread it.

    Spark removes the files when the DataFrame is no longer referenced, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    root = checkpoint_root(df.sparkSession)
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return df.checkpoint()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "tidemark", f"{name}-{uuid.uuid4().hex[:12]}")
