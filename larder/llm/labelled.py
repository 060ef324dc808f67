"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int, text: str = "text") -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, always the same ones.

    The sample follows a hash of the id, so it is spread evenly over the labels. Labels that
    are NULL or name no document are passed over. Of several texts with one id, the one with
    the smallest hash is taken, and NULL only if there is no other.
    """
    picked = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    order = F.struct(F.col(text).isNull(), F.xxhash64(text), text)
    return (
        documents.select("doc_id", text)
        .join(F.broadcast(picked), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min_by(text, order).alias(text))
        .select(text, "label")
    )


def held_out_ids() -> Column:
    """A fixed quarter of all document ids, which no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
