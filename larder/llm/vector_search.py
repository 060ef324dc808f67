"""Exact top-k inner products between a query set and all vectors, by a uniform threshold.

The dimensions are split into slices, and vectors into blocks. Three phases bound what moves:

1. Each block lists, for every query, its best vectors on the first slice and their exact
   scores. The k-th best score over all lists is a safe cutoff: the answer is never below it.
2. The cutoff goes to all blocks. A score that reaches it has a slice that reaches an equal
   share of it, so a block collects the entries that pass the share on some slice.
3. Their exact scores are resolved and those that reach the cutoff are ranked.

So a query receives about k entries in all, not k from every block.

Equal vectors have equal scores. Of each distinct vector only the k + 1 smallest ids take
part, which is all that a ranking with ties to the smaller id can need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import Scratch, read_table

SCALE = 256
QUERY_EVERY = 50
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024
SLICES = 4
PACKED = "ids binary, keys binary, cutoffs binary, vectors binary, width int"


def scaled(vector: str) -> Column:
    """Whole-number components; NULL when the vector or a component is NULL or not finite."""
    parts = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, parts)


def matrix(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Ragged vectors as one matrix; missing components are zero."""
    vectors = rows.to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)), dtype=np.int64)
    for at, vector in enumerate(vectors):
        out[at, : len(vector)] = vector
    return out


def pack(rows: DataFrame, block_rows: int) -> DataFrame:
    """One row for each block of vectors, with its ids, keys, cutoffs and matrix."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                part = batch.slice(at, block_rows)
                vectors = matrix(part["vector"])
                numbers = [part[name].to_numpy(zero_copy_only=False) for name in ("vec_id", "key", "cutoff")]
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "ids": numbers[0].astype(np.int64).tobytes(),
                            "keys": numbers[1].astype(np.int64).tobytes(),
                            "cutoffs": numbers[2].astype(np.float64).tobytes(),
                            "vectors": vectors.tobytes(),
                            "width": vectors.shape[1],
                        }
                    ],
                    pa.schema([(n, pa.binary()) for n in ("ids", "keys", "cutoffs", "vectors")] + [("width", pa.int32())]),
                )

    blocks = max(1, -(-rows.count() // block_rows))
    return rows.select("vec_id", "key", "cutoff", "vector").repartition(blocks).mapInArrow(work, PACKED)


def slices_of(queries: np.ndarray, block: np.ndarray) -> list[np.ndarray]:
    """The scores that each slice of the dimensions gives every query and vector."""
    width = min(queries.shape[1], block.shape[1])
    edges = np.linspace(0, width, SLICES + 1).astype(int)
    return [queries[:, a:b] @ block[:, a:b].T for a, b in zip(edges, edges[1:])]


def each_pair(pairs: DataFrame, choose: Callable[..., tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    """Run ``choose`` on every pair of a query block and a vector block.

    It returns the places of the chosen queries and vectors, and their scores.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = (np.frombuffer(row[name], np.int64) for name in ("query_ids", "ids"))
                queries, block = (
                    np.frombuffer(row[vectors], np.int64).reshape(n, row[width])
                    for vectors, width, n in (("query_vectors", "query_width", len(query_ids)), ("vectors", "width", len(ids)))
                )
                # Doubles multiply faster, and are exact as long as no sum can reach 2**53.
                largest = [float(np.abs(side).max(initial=0)) for side in (queries, block)]
                if largest[0] * largest[1] * block.shape[1] < 2**53:
                    queries, block = queries.astype(np.float64), block.astype(np.float64)
                cutoffs = np.frombuffer(row["query_cutoffs"], np.float64)
                of, to, score = choose(queries, block, query_ids[:, None] == ids[None, :], cutoffs)
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": np.frombuffer(row["query_keys"], np.int64)[of],
                        "query_id": query_ids[of],
                        "vec_id": ids[to],
                        "score": score.astype(np.int64),
                    }
                )

    return pairs.mapInArrow(work, "key long, query_id long, vec_id long, score long")


def top_k_by_inner_product(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest scores of each query among all vectors but its own.

    Both tables have ``vec_id`` and ``vector`` (whole numbers). Result: ``query_id``, ``rank``
    from 1, ``vec_id``, ``score``; fewer ranks when there are fewer vectors. Ties go to the
    smaller id. Repeated rows count once. Rows with a NULL id or vector take no part. Vectors
    of different length are compared as if the shorter one went on with zeros.
    """
    scratch = Scratch(vectors.sparkSession, "vector_search")
    key = F.xxhash64("vec_id", "vector").alias("key")
    nothing = F.lit(float("-inf")).alias("cutoff")

    def sound(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "vector", key, nothing).dropna().dropDuplicates(["key"])

    same = Window.partitionBy("vector").orderBy("vec_id")
    candidates = sound(vectors).withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    blocks = scratch.keep(pack(scratch.keep(candidates, "candidates"), BLOCK_ROWS), "blocks")
    asked = scratch.keep(sound(queries), "queries")

    def against_all(rows: DataFrame) -> DataFrame:
        packed = scratch.keep(pack(rows, QUERY_BLOCK_ROWS), "query_blocks")
        named = packed.select(*(F.col(c).alias("query_" + c) for c in packed.columns))
        return blocks.crossJoin(named)

    def local_lists(queries, block, own, cutoffs):
        parts = slices_of(queries, block)
        first = np.where(own, -np.inf, parts[0])
        best = np.argpartition(-first, min(k, len(block)) - 1, axis=1)[:, :k]
        of = np.repeat(np.arange(len(queries)), best.shape[1])
        to = best.ravel()
        theirs = ~own[of, to]
        of, to = of[theirs], to[theirs]
        return of, to, sum(part[of, to] for part in parts)

    def over_cutoff(queries, block, own, cutoffs):
        parts = slices_of(queries, block)
        # A little lower, so that rounding the cutoff to a double loses no entry.
        cutoffs = cutoffs - np.abs(cutoffs) * 2**-50
        share = cutoffs[:, None] / SLICES
        of, to = np.nonzero(np.logical_or.reduce([part >= share for part in parts]) & ~own)
        score = sum(part[of, to] for part in parts)
        reached = score >= cutoffs[of]
        return of[reached], to[reached], score[reached]

    by_score = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
    place = F.row_number().over(by_score)
    lists = each_pair(against_all(asked), local_lists).withColumn("rank", place).where(F.col("rank") <= k)
    cutoffs = lists.where(F.col("rank") == k).select("key", F.col("score").cast("double").alias("found"))
    bounded = asked.join(cutoffs, "key", "left").withColumn("cutoff", F.coalesce("found", "cutoff"))
    entries = each_pair(against_all(scratch.keep(bounded, "cutoffs")), over_cutoff)
    return entries.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by scaled inner product."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", scaled("embedding").alias("vector"))
    return top_k_by_inner_product(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
