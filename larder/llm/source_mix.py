"""Mix sources to target word shares by entropy balancing.

Every document gets a rate: how often the mix takes it. Among all rates that give each source
its target number of words, entropy balancing picks those closest to one copy each. The
answer has the form ``rate = exp(tilt * size)`` with one tilt for each source, bounded by the
most copies allowed. The tilts solve a convex dual problem, by Newton steps on counts of equal
document sizes; each step is one distributed aggregate over all sources.

Rates become whole copies by carrying the rounding error from longer to shorter documents, so
a source misses its target by about the length of its shortest documents. This runs in small
blocks of a source, so a source may hold most of the corpus. Equal rows are rounded as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import Scratch, read_table

WORD = r"[^\x20\x09-\x0D]+"
# Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (5, 2, 1)
# A document is taken this often at most, and so is a source.
MOST_COPIES = 3
BLOCK_ROWS = 500
TOLERANCE = 1e-7
MOST_STEPS = 60


def row_key(documents: DataFrame, text: str = "text") -> Column:
    """The same for rows with the same source, id and text only."""
    return F.xxhash64("source", "doc_id", text)


def number_sources(scratch: Scratch, sources: DataFrame) -> DataFrame:
    """Add ``source_no`` from 0 on: by code point, NULL last."""
    order = F.col("source").asc_nulls_last()
    ranged = scratch.keep(
        sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "ranged_sources"
    )
    sizes = dict(ranged.groupBy("part").count().collect())
    before, offsets = 0, {}
    for part in sorted(sizes):
        offsets[part] = before
        before += sizes[part]
    offset = F.lit(0)
    if offsets:
        offset = F.create_map(*(F.lit(x) for pair in offsets.items() for x in pair))[F.col("part")]
    place = F.row_number().over(Window.partitionBy("part").orderBy(order))
    return ranged.withColumn("source_no", offset + place - 1).drop("part")


def with_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``source_no`` and ``source_size``.

    The targets share the words of all sources by weight. A source stops at ``most`` times its
    own words, and the rest shares the excess by weight until none is above.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    weighed = sources.withColumns({"weight": weight, "most": F.col("source_size") * most})
    level = 0.0
    while True:
        full = F.col("most") < F.col("weight") * level
        total, taken, open_weight = weighed.agg(
            F.sum("source_size"), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if not open_weight:
            break
        raised = (total - (taken or 0)) / open_weight
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighed.withColumn("target", F.least("most", F.col("weight") * level).cast("double")).drop("weight", "most")


def rate(size: Column, most: int = MOST_COPIES) -> Column:
    """How often the mix takes a document; ``tilt`` is that of its source."""
    return F.exp(F.least(F.col("tilt") * size / F.col("mean_size"), F.lit(float(np.log(most)))))


def solve_tilts(scratch: Scratch, sources: DataFrame, sizes: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``tilt`` to each source so that the rates meet its target.

    ``sizes`` counts the documents (``docs``) of each source and positive size. Newton steps
    that leave the bracket around the root are replaced by its middle.
    """
    smallest = F.col("least_size") / F.col("mean_size")
    ceiling = F.log(F.lit(float(most))) / smallest
    floor = F.least(F.lit(0.0), F.log(F.col("target") / F.col("source_size")) / smallest)
    state = scratch.keep(
        sources.where("source_size > 0").withColumns(
            {
                "low": floor,
                "high": ceiling,
                "tilt": F.when(F.col("target") >= F.col("source_size") * most, ceiling).otherwise(
                    F.greatest(floor, F.log(F.col("target") / F.col("source_size")))
                ),
            }
        ),
        "tilts",
    )
    words = F.col("docs") * F.col("size")
    free = F.col("rate") < most
    for _ in range(MOST_STEPS):
        sums = (
            sizes.join(state.select("source_no", "tilt", "mean_size"), "source_no")
            .withColumn("rate", rate(F.col("size"), most))
            .groupBy("source_no")
            .agg(
                F.sum(words * F.col("rate")).alias("taken"),
                F.sum(F.when(free, words * F.col("rate") * F.col("size") / F.col("mean_size"))).alias("slope"),
            )
        )
        miss = F.col("taken") - F.col("target")
        newton = F.col("tilt") - miss / F.col("slope")
        stepped = (
            state.join(sums, "source_no")
            .withColumns(
                {
                    "miss": F.abs(miss) / F.col("target"),
                    "low": F.when(miss < 0, F.col("tilt")).otherwise(F.col("low")),
                    "high": F.when(miss > 0, F.col("tilt")).otherwise(F.col("high")),
                    "newton": newton,
                }
            )
            .withColumn(
                "tilt",
                F.when(F.col("miss") <= TOLERANCE, F.col("tilt"))
                .when((F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high")), F.col("newton"))
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
        )
        following = scratch.keep(stepped.select(*sources.columns, "low", "high", "tilt", "miss"), "tilts")
        scratch.drop(state)
        worst = following.agg(F.max("miss")).first()[0]
        state = following
        if worst is None or worst <= TOLERANCE:
            break
    return state.select("source_no", "tilt")


def round_to_copies(block: pa.Table) -> pa.Table:
    """Whole copies for the documents of one block, from the longest to the shortest.

    What rounding takes too much or too little passes on to the next document. A document
    stands for ``docs`` equal rows, which all get the same copies.
    """
    size = block["size"].to_numpy()
    key = block["row_key"].to_numpy()
    words = size * block["docs"].to_numpy()
    wanted = block["rate"].to_numpy() * words
    copies = np.ones(len(size), dtype=np.int32)
    order = np.lexsort((key, -size))
    carry = 0.0
    for at in order[size[order] > 0].tolist():
        copies[at] = min(MOST_COPIES, max(0, int((wanted[at] + carry) / words[at] + 0.5)))
        carry += wanted[at] - copies[at] * words[at]
    return block.drop_columns(["rate", "block", "size", "docs"]).append_column("copies", pa.array(copies))


def plan_mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, text: str = "text") -> DataFrame:
    """How often to take each document: one row for each row of ``documents``.

    Columns: ``doc_id``, ``row_key``, ``size`` (words), ``source_size``, ``target`` (words of
    the mix from that source) and ``copies``, from 0 to 3. A NULL source is a source of its
    own. NULL texts have no words; documents without words are taken once. The same table
    always gives the same plan.
    """
    scratch = Scratch(documents.sparkSession, "source_mix")
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = scratch.keep(
        documents.select("doc_id", "source", size.alias("size"), row_key(documents, text).alias("row_key")), "sizes"
    )
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.avg(F.when(F.col("size") > 0, F.col("size"))).alias("mean_size"),
        F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least_size"),
    )
    sources = scratch.keep(with_targets(number_sources(scratch, totals), weights), "sources")
    names = sources.select("source_no", F.col("source").alias("name"))
    numbered = scratch.keep(
        sized.join(names, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name"), "numbered"
    )
    scratch.drop(sized)
    keys = scratch.keep(
        numbered.groupBy("source_no", "row_key", "size").agg(F.count(F.lit(1)).alias("docs")), "row_keys"
    )
    sizes = scratch.keep(
        keys.where("size > 0").groupBy("source_no", "size").agg(F.sum("docs").alias("docs")), "size_counts"
    )
    # Kept, so that its true size lets the sources be broadcast below.
    key_counts = scratch.keep(keys.groupBy("source_no").agg(F.count(F.lit(1)).alias("source_keys")), "key_counts")
    tilts = solve_tilts(scratch, sources, sizes)
    rated = (
        keys.join(sources.join(tilts, "source_no", "left").join(key_counts, "source_no").drop("source"), "source_no")
        .withColumn("rate", F.coalesce(rate(F.col("size")), F.lit(1.0)))
        # One key for source and number: grouping by two would keep a whole source in one task.
        .withColumn("block", F.struct("source_no", F.pmod("row_key", F.ceil(F.col("source_keys") / BLOCK_ROWS)).alias("number")))
        .select("source_no", "block", "row_key", "size", "docs", "source_size", "target", "rate")
    )
    rounded = rated.groupBy("block").applyInArrow(
        round_to_copies, "source_no int, row_key long, source_size long, target double, copies int"
    )
    return numbered.join(rounded, ["source_no", "row_key"]).select(
        "source_no", "doc_id", "row_key", "size", "source_size", "target", "copies"
    )


def take_mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, text: str = "text") -> DataFrame:
    """The mix itself: each document as often as the plan takes it, with its own columns."""
    copies = plan_mix(documents, weights, text).select("row_key", "copies").distinct()
    # The columns travel as one, so that none of them can clash with the plan.
    rows = documents.select(F.struct(*documents.columns).alias("document"), row_key(documents, text).alias("row_key"))
    return (
        rows.join(copies, "row_key")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
        .select("document.*")
    )


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document and how many of them the mix takes."""
    plan = plan_mix(read_table(spark, folder, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
