"""Groups of near-duplicate documents by word shingles, with HyperMinHash registers.

A document's set holds the hashes of its distinct shingles. Each hash falls into one of 256
buckets, and a bucket keeps its smallest hash in compressed form: the count of leading zeros
and a few of the bits that follow. Two sets agree on a register about as often as their
Jaccard similarity says. Bands of registers give candidate keys; the share of equal registers,
less the agreement expected by chance, estimates the similarity and sorts out bad candidates;
full sets confirm the rest.

Groups can be large, so pairs within a group are never listed. Documents with equal sets form
one class. In each band key every class is compared with one anchor, the class with the
smallest id, and linked classes merge. Classes that share a key but are still apart meet once
more, by their rarest shingles, so that no link between different texts is lost. A group of n
close copies costs about n comparisons, and texts just under the wanted similarity to it
mostly have too many shingles of their own to be compared at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import ROWS_TOGETHER, Texts, add_text_columns
from larder.llm.storage import Scratch, read_table

BUCKETS = 256
MANTISSA_BITS = 10
# 42 bands of 6 registers miss a pair of similarity 0.8 about 3 times in a million.
BANDS, BAND_ROWS = 42, 6
WORD_MEMO = 400_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def spread(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def borrowing_order() -> np.ndarray:
    """For each bucket a fixed order of all buckets to borrow from when it is empty."""
    numbers = np.arange(BUCKETS * BUCKETS, dtype=np.uint64).reshape(BUCKETS, BUCKETS)
    return np.argsort(spread(numbers * MULTIPLIER), axis=1)


class Shingler:
    """Sorted shingle hashes of texts. Words are runs of anything but ASCII white space."""

    def __init__(self, words_together: int):
        self.words_together = words_together
        self._hash: dict[bytes, int] = {}

    def hashes(self, text: str | None) -> np.ndarray:
        """Distinct shingles; a shorter text is one shingle, and one without words has none."""
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        known = self._hash
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        word = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
        if len(known) > WORD_MEMO:
            known.clear()
        width = min(self.words_together, len(words))
        n = len(words) - width + 1
        shingle = np.full(n, width, dtype=np.uint64)
        for at in range(width):
            shingle = spread(shingle * MULTIPLIER + word[at : at + n])
        return np.unique(shingle)


def registers(hashes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Compressed bucket minima; empty buckets borrow from filled ones in a fixed order."""
    bucket = (hashes >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.append(True, np.diff(bucket) != 0))
    rest = hashes[first] << np.uint64(8)
    # A double's exponent is the place of the leading one, its fraction the bits that follow.
    exponent_and_fraction = np.maximum(rest >> np.uint64(11), np.uint64(1)).astype(np.float64).view(np.uint64)
    out = np.zeros(BUCKETS, dtype=np.uint16)
    filled = np.zeros(BUCKETS, dtype=bool)
    out[bucket[first]] = (exponent_and_fraction >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint16)
    filled[bucket[first]] = True
    empty = np.flatnonzero(~filled)
    if len(empty):
        lender = order[empty]
        out[empty] = out[lender[np.arange(len(empty)), np.argmax(filled[lender], axis=1)]]
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of registers."""
    bands = signature[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for at in range(BAND_ROWS):
        key = spread(key * MULTIPLIER + bands[:, at])
    return key.view(np.int64)


def signed(documents: DataFrame, words_together: int, text: str = "text") -> DataFrame:
    """Add ``n_shingles``, ``set_id`` (a 64-bit hash, equal for equal sets) and ``registers``.

    Sets without a shingle have neither an id nor registers.
    """

    def start():
        shingler, order = Shingler(words_together), borrowing_order()

        def derive(texts: Texts):
            sets = [shingler.hashes(value) for value in texts]
            ids = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64)
            return (
                [len(s) for s in sets],
                [int(i) if len(s) else None for i, s in zip(ids, sets)],
                [registers(s, order).tobytes() if len(s) else None for s in sets],
            )

        return derive

    return add_text_columns(documents, "n_shingles long, set_id long, registers binary", start, text)


def keyed(sets: DataFrame) -> DataFrame:
    """One row (``id``, ``key``) for each band of each set."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [band_keys(np.frombuffer(r, dtype=np.uint16)) for r in batch["registers"].to_pylist()]
            if keys:
                yield pa.RecordBatch.from_pydict({"id": np.repeat(batch["id"].to_numpy(), BANDS), "key": np.concatenate(keys)})

    return sets.select("id", "registers").mapInArrow(work, "id long, key long")


def likely(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """Pairs (``id``, ``other``) whose estimated similarity may reach ``least``.

    Different minima agree on a compressed register about once in 2^10 times, which the
    estimate takes off. The margin is five standard deviations of the estimate, wider for
    small sets, whose registers depend on each other.
    """
    chance = 2.0**-MANTISSA_BITS

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (
                np.frombuffer(b"".join(batch[name].to_pylist()), dtype=np.uint16).reshape(-1, BUCKETS)
                for name in ("registers", "other_registers")
            )
            estimate = ((left == right).mean(axis=1) - chance) / (1 - chance)
            largest = np.maximum(batch["n_shingles"].to_numpy(), batch["other_shingles"].to_numpy())
            margin = 5 * np.sqrt(least * (1 - least) / np.minimum(BUCKETS, largest))
            near = pa.array(estimate >= least - margin)
            yield pa.RecordBatch.from_arrays([batch["id"].filter(near), batch["other"].filter(near)], names=["id", "other"])

    one = sets.select("id", "registers", "n_shingles")
    two = sets.select(
        F.col("id").alias("other"), F.col("registers").alias("other_registers"), F.col("n_shingles").alias("other_shingles")
    )
    return pairs.select("id", "other").join(one, "id").join(two, "other").mapInArrow(work, "id long, other long")


def linked(pairs: DataFrame, shingles: DataFrame, least_percent: int) -> DataFrame:
    """Pairs that share at least ``least_percent`` of their joint shingles, by the full sets."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for left, right in zip(batch["shingles"], batch["other_shingles"]):
                a, b = (np.frombuffer(side.as_buffer(), dtype=np.uint64) for side in (left, right))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * shared >= least_percent * (len(a) + len(b) - shared))
            near = pa.array(near, type=pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["id"].filter(near), batch["other"].filter(near)], names=["id", "other"])

    other = shingles.select(F.col("id").alias("other"), F.col("shingles").alias("other_shingles"))
    return pairs.select("id", "other").join(shingles, "id").join(other, "other").mapInArrow(work, "id long, other long")


def components(scratch: Scratch, links: DataFrame) -> DataFrame:
    """The smallest id (``root``) that links lead to, for every ``id`` with a link.

    Each round hangs every group under its smallest neighbour, follows those steps to their
    end and merges the groups, so the number of groups at least halves.
    """
    edges = scratch.keep(links.select(F.col("id").alias("a"), F.col("other").alias("b")), "edges")
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    roots = scratch.keep(both.select(F.col("a").alias("id"), F.col("a").alias("root")).distinct(), "roots")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = scratch.keep(both.groupBy("a").agg(F.min("b").alias("top")).where("top < a"), "parents")
        if up.isEmpty():
            return roots
        while True:
            step = up.select(F.col("a").alias("top"), F.col("top").alias("next"))
            further = up.select("a", "top").join(step, "top", "left")
            up, lower = scratch.keep(further.select("a", F.coalesce("next", "top").alias("top"), "next"), "parents"), up
            scratch.drop(lower)
            if up.where(F.col("next").isNotNull()).isEmpty():
                break
        raised = roots.join(up.select(F.col("a").alias("root"), "top"), "root", "left")
        roots, old_roots = scratch.keep(raised.select("id", F.coalesce("top", "root").alias("root")), "roots"), roots
        ends = edges
        for end in ("a", "b"):
            ends = ends.join(up.select(F.col("a").alias(end), F.col("top").alias("top_" + end)), end, "left")
        merged = ends.select(*(F.coalesce("top_" + end, end).alias(end) for end in ("a", "b"))).where("a <> b").distinct()
        edges, old_edges = scratch.keep(merged, "edges"), edges
        scratch.drop(up, old_roots, old_edges)


# Ids up to this number go to every executor (16 bytes each); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def shingles_of(documents: DataFrame, wanted: DataFrame, words_together: int, text: str = "text") -> DataFrame:
    """``id`` and the full set (``shingles``, sorted hashes) of each wanted ``text_key``."""

    def start():
        shingler = Shingler(words_together)
        return lambda texts: [[shingler.hashes(value).tobytes() for value in texts]]

    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts = documents.select(F.col(text).alias("text"), F.xxhash64(text).alias("text_key")).join(wanted, "text_key")
    return add_text_columns(texts.dropDuplicates(["id"]).select("id", "text"), "shingles binary", start).drop("text")


def early_shingles(scratch: Scratch, sets: DataFrame, shingles: DataFrame, least_percent: int) -> DataFrame:
    """The rarest shingles of each set, one of which every link between two sets starts with.

    All shingles get one order, rarest first. What two sets share starts at their first common
    shingle, so it is bounded by what each of them has from there on (``left``). ``sets`` has
    ``id`` and ``n_shingles``. A row holds both, ``shingle`` and ``left``.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(at, ROWS_TOGETHER)
                held = part["shingles"].to_pylist()
                ids = np.repeat(part["id"].to_numpy(), [len(one) // 8 for one in held])
                yield pa.RecordBatch.from_pydict({"id": ids, "shingle": np.frombuffer(b"".join(held), dtype=np.int64)})

    each = shingles.join(sets.select("id"), "id").select("id", "shingles").mapInArrow(work, "id long, shingle long")
    common = scratch.keep(each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "common_shingles")
    ordered = each.join(common, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    # Shingles that one set alone has are the rarest and come before the common ones.
    return scratch.keep(
        ordered.join(sets, "id")
        .select("id", "n_shingles", F.size("common").alias("size"), F.posexplode("common").alias("at", "held"))
        .select("id", "n_shingles", F.col("held.shingle").alias("shingle"), (F.col("size") - F.col("at")).alias("left"))
        .where(F.col("left") * 100 >= F.col("n_shingles") * least_percent),
        "early_shingles",
    )


def meetings(scratch: Scratch, early: DataFrame, roots: DataFrame) -> DataFrame:
    """Early shingles that several groups have, each with ``largest`` and ``central``.

    These are the largest of the groups and its set with the fewest rarer shingles.
    """
    held = early.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    groups = held.groupBy("shingle", "root").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("left", "id"))["id"].alias("central")
    )
    shared = groups.groupBy("shingle").agg(F.max(F.struct("n", "root", "central")).alias("top"), F.count(F.lit(1)).alias("groups"))
    largest = scratch.keep(
        shared.where("groups > 1").select("shingle", F.col("top.root").alias("largest"), "top.central"), "largest_groups"
    )
    return scratch.keep(held.join(largest, "shingle"), "meetings")


def pairs_across(met: DataFrame, least_percent: int) -> DataFrame:
    """Pairs (``id``, ``other``) of different groups that can share enough shingles; none is lost.

    The largest group of a shingle is never compared with itself.
    """
    one, two = met.where("root <> largest").alias("one"), met.alias("two")
    once = (F.col("two.root") == F.col("two.largest")) | (F.col("one.id") < F.col("two.id"))
    enough = F.least("one.left", "two.left") * (100 + least_percent) >= (
        F.col("one.n_shingles") + F.col("two.n_shingles")
    ) * least_percent
    return (
        one.join(two, (F.col("one.shingle") == F.col("two.shingle")) & (F.col("one.root") != F.col("two.root")) & once & enough)
        .select(F.col("one.id").alias("id"), F.col("two.id").alias("other"))
        .distinct()
    )


def group_near_duplicates(
    documents: DataFrame, words_together: int = 5, least_percent: int = 80, text: str = "text"
) -> DataFrame:
    """Mark groups of documents that share at least ``least_percent`` of their shingles.

    One row for each row of ``documents``: ``doc_id``, ``text_key`` (a hash of the text),
    ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``, true
    where that is the row's own id. Words are lower-cased (A-Z only). A text with fewer words
    than a shingle is one shingle. NULL texts and those without a word are linked with
    nothing and kept. Repeated rows share their group; NULL ids never name a group, unless
    all its ids are NULL.
    """
    scratch = Scratch(documents.sparkSession, "near_duplicates")
    texts = documents.select("doc_id", F.col(text).alias("text"))
    rows = scratch.keep(
        signed(texts.withColumn("text_key", F.xxhash64("text")), words_together).drop("text"), "signed"
    )
    sets = scratch.keep(
        rows.where(F.col("set_id").isNotNull())
        .groupBy(F.col("set_id").alias("id"))
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.min("text_key").alias("text_key"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("registers").alias("registers"),
        ),
        "sets",
    )
    # The smallest id of a key is its anchor, so the keys of a large group mostly agree on one.
    anchors = scratch.keep(
        keyed(sets).groupBy("key").agg(F.min("id").alias("anchor"), F.count(F.lit(1)).alias("n")).where("n > 1"), "anchors"
    )
    keys = scratch.keep(keyed(sets).join(anchors, "key").select("id", "key", "anchor"), "keys")
    members = scratch.keep(keys.select("id").distinct(), "members")
    near_sets = scratch.keep(sets.join(members, "id"), "near_sets")
    shingles = scratch.keep(shingles_of(texts, near_sets.select("id", "text_key"), words_together), "shingles")
    with_anchor = keys.where("id <> anchor").select("id", F.col("anchor").alias("other")).distinct()

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        return scratch.keep(linked(likely(pairs, near_sets, least_percent / 100), shingles, least_percent), name)

    links = confirmed(with_anchor, "links")
    roots = components(scratch, links)

    # Sets that share a key but are in different groups still have to be compared.
    placed = scratch.keep(keys.join(roots, "id", "left").select("id", "key", F.coalesce("root", "id").alias("root")), "placed")
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = scratch.keep(
        near_sets.join(placed.join(split.select("key"), "key").select("id").distinct(), "id").select("id", "n_shingles"), "apart"
    )
    early = early_shingles(scratch, apart, shingles, least_percent)
    # The central set of a large group takes in most that the anchors left out.
    met = meetings(scratch, early, roots)
    with_central = met.where("root <> largest").select("id", F.col("central").alias("other")).distinct()
    links = links.unionByName(confirmed(with_central, "central_links"))
    roots = components(scratch, links)
    across = pairs_across(meetings(scratch, early, roots), least_percent)
    more = confirmed(across, "more_links")
    if not more.isEmpty():
        roots = components(scratch, links.unionByName(more))

    owned = sets.select("id", "first_doc").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    owners = scratch.keep(owned.groupBy("root").agg(F.min("first_doc").alias("component_id")), "owners")
    groups = scratch.keep(owned.join(owners, "root").select(F.col("id").alias("set_id"), "component_id"), "groups")
    return rows.join(groups, "set_id", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.coalesce(F.when(F.col("set_id").isNotNull(), F.col("component_id")), "doc_id").alias("component_id"),
        (F.col("set_id").isNull() | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"),
    )


def keep_one_of_each(documents: DataFrame, words_together: int = 5, least_percent: int = 80, text: str = "text") -> DataFrame:
    """One document of each near-duplicate group, with its own columns.

    Documents without a word all stay. Of rows that repeat an id and text one stays.
    """
    marked = group_near_duplicates(documents, words_together, least_percent, text)
    key = F.xxhash64("doc_id", "text_key").alias("row_key")
    verdicts = Scratch(documents.sparkSession, "near_duplicates").keep(
        marked.groupBy(key).agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("n"), F.max("n_shingles").alias("size")),
        "verdicts",
    )
    # The columns travel as one, so that none of them can clash with the key.
    keyed_rows = documents.select(
        F.struct(*documents.columns).alias("document"), F.xxhash64("doc_id", F.xxhash64(text)).alias("row_key")
    )
    repeated = verdicts.where("kept and n > 1 and size > 0").select("row_key")
    others = verdicts.where("not kept").select("row_key").unionByName(repeated)
    single = keyed_rows.join(others, "row_key", "left_anti")
    first = keyed_rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(first).select("document.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of words."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return group_near_duplicates(documents, words_together=2).drop("text_key")
