"""Session settings the jobs rely on.

The jobs never build a session themselves; a caller hands one in. ``configure`` applies
the few run-time settings whose absence would change answers (the session time zone)
or hurt badly at scale (adaptive execution and its skew handling).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RUNTIME_SETTINGS = {
    # Timestamps are zone-less wall-clock values; truncation and date parts must not shift.
    "spark.sql.session.timeZone": "UTC",
    # Re-plan joins and partition counts from real shuffle sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Split oversized shuffle partitions of a join (one session or customer can be huge).
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the run-time settings above to ``spark`` and return it."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or ``None`` when unset."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    try:
        configured = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        configured = None
    return configured or None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; in local mode one is made when none is set.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (shared storage),
    because a machine-local folder would be lost with its executor.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="larder-checkpoints-")
    spark.sparkContext.setCheckpointDir(root)
    return checkpoint_root(spark)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for several readers."""
    ensure_checkpoint_root(df.sparkSession)
    return df.checkpoint()
