"""Small literal relations used as job parameters (watch lists, anchors).

They are tiny by construction, so joining them with a broadcast hint is always safe.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def inline_values(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A relation built from literal rows, with named and typed columns."""
    return spark.createDataFrame([tuple(r) for r in rows], schema)
