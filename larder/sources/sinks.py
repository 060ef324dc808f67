"""Writing job results as tables.

A table is a folder ``<root>/<name>/`` holding one sub-folder per publication
(``v<UTC time>-<random>``). Each publication is written to a fresh folder, so writers
never delete anything, concurrent writers never collide, and a reader that started on
an older version keeps a consistent view. ``read_latest`` returns the newest complete
version, which is how a publication replaces the previous one.

Spark writes ``_SUCCESS`` last, so a half-written version (a job that died) is skipped.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.session import ensure_checkpoint_root


def _version_name() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def default_table_root(spark: SparkSession) -> str:
    """Tables go beside the cluster's shared checkpoint folder."""
    return ensure_checkpoint_root(spark).rstrip("/") + "/tables"


def publish(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` under ``root``; return its path."""
    path = f"{root.rstrip('/')}/{name}/{_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    done = []
    for status in fs.listStatus(path):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith("v"):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                done.append(child.toString())
    return sorted(done)


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The newest complete version of table ``name``."""
    versions = _versions(spark, f"{root.rstrip('/')}/{name}")
    if not versions:
        raise FileNotFoundError(f"no complete version of table {name} under {root}")
    return spark.read.parquet(versions[-1])


def publish_and_read(df: DataFrame, root: str, name: str) -> DataFrame:
    """Publish ``df`` and return the published rows, read back from storage.

    Reading back also cuts the lineage, so later steps never recompute the job.
    """
    path = publish(df, root, name)
    return df.sparkSession.read.parquet(path)
