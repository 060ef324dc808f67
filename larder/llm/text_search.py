"""Ranked search for words in many texts, by inverted shards with block maxima.

``index_texts`` packs neighbouring texts in shards. A shard lists, for each word, the texts
that hold it and how often. Long lists are cut into compressed blocks of 64 entries, and each
block tells the most that an entry can score: its highest count and its shortest text.

``search_texts`` sends every block of queries to every shard. There, MaxScore orders a query's
lists by their highest possible score. The leading lists are read whole. Once the best k texts
score more than all remaining lists together, no new text can get in: the remaining lists are
only looked up for texts already found, and a block is unpacked only if its maximum could
still lift one of them into the best k. The best of each shard are merged by rank.

The score of a text sums, over the query's words, ``weight * (10**9 * tf div (1000 * tf + 12 * m))``
in whole numbers: ``weight`` falls with the number of texts that hold the word, ``tf`` counts
the word in the text, and ``m`` grows with the length of the text beside the mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.byte_words import ALPHANUMERIC, cut_by_bytes, expand, grouped, squeeze, word_hashes
from larder.llm.storage import Scratch, read_table
from larder.operators.ranking import top_n_per_group

# Bytes of text in a shard.
SHARD_BYTES = 16 << 20
ENTRIES = 64
QUERIES_TOGETHER = 256
# Columns of a block: width of its numbers, place in the numbers of that width, entries,
# first and last text, highest count, shortest text.
WIDTH, PLACE, SIZE, FIRST, LAST, COUNT, LENGTH = range(7)
NUMBERS = (np.uint8, np.uint16, np.uint32)
SHARD = (
    "texts long, spoken long, words_in_all long, ids binary, lengths binary, words binary, holders binary, "
    "short_texts binary, short_counts binary, blocks binary, numbers array<binary>"
)


def pack_shard(ids: pa.Array, texts: pa.Array) -> dict:
    """The inverted lists of some texts, ordered by word and then by text."""
    hashes, row = word_hashes(texts, ALPHANUMERIC)
    lengths = np.bincount(row, minlength=len(texts))
    order = np.argsort(hashes, kind="stable")
    hashes, row = hashes[order], row[order]
    new_word = np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)]
    entry = np.flatnonzero(new_word | np.append(True, row[1:] != row[:-1])[: len(row)])
    counts = np.diff(np.append(entry, len(row)))
    found = row[entry]
    first = np.flatnonzero(new_word[entry])
    holders = np.diff(np.append(first, len(entry)))
    long = np.repeat(holders > ENTRIES, holders)
    shard = {
        "texts": len(texts),
        "spoken": int((lengths > 0).sum()),
        "words_in_all": len(hashes),
        "ids": squeeze(ids.to_numpy(zero_copy_only=False).astype(np.int64)),
        "lengths": squeeze(lengths),
        "words": squeeze(np.diff(hashes[entry[first]], prepend=np.uint64(0))),
        "holders": squeeze(holders),
        "short_texts": squeeze(found[~long].astype(np.uint32)),
        "short_counts": squeeze(counts[~long].astype(np.uint32)),
    }
    found, counts, sizes = found[long], counts[long], holders[holders > ENTRIES]
    list_start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    opens = (np.arange(len(found)) - list_start) % ENTRIES == 0
    starts = np.flatnonzero(opens)
    gaps = np.where(opens, 0, np.diff(found, prepend=0))
    blocks = np.zeros((len(starts), 7), np.int64)
    numbers = [b""] * len(NUMBERS)
    if len(starts):
        blocks[:, SIZE] = np.diff(np.append(starts, len(found)))
        blocks[:, FIRST] = found[starts]
        blocks[:, LAST] = found[starts + blocks[:, SIZE] - 1]
        blocks[:, COUNT] = np.maximum.reduceat(counts, starts)
        blocks[:, LENGTH] = np.minimum.reduceat(lengths[found], starts)
        largest = np.maximum(np.maximum.reduceat(gaps, starts), blocks[:, COUNT])
        blocks[:, WIDTH] = (largest >= 1 << 8).astype(int) + (largest >= 1 << 16)
        for width, kind in enumerate(NUMBERS):
            those = blocks[:, WIDTH] == width
            blocks[those, PLACE] = np.cumsum(blocks[those, SIZE]) - blocks[those, SIZE]
            entries = np.repeat(those, blocks[:, SIZE])
            numbers[width] = np.concatenate([gaps[entries], counts[entries]]).astype(kind).tobytes()
    return shard | {"blocks": squeeze(blocks.ravel()), "numbers": numbers}


class Shard:
    """Searches one shard; ``mean`` is the whole corpus's (texts with a word, their words)."""

    def __init__(self, row: dict, mean: tuple[int, int]):
        self.ids = expand(row["ids"], np.int64)
        lengths = expand(row["lengths"], np.int64)
        self.normal = norms(lengths, mean)
        self.words = np.cumsum(expand(row["words"], np.uint64), dtype=np.uint64)
        holders = expand(row["holders"], np.int64)
        self.is_long = holders > ENTRIES
        self.holders = holders
        self.short_start = np.cumsum(np.where(self.is_long, 0, holders)) - np.where(self.is_long, 0, holders)
        self.short_texts = expand(row["short_texts"], np.uint32)
        self.short_counts = expand(row["short_counts"], np.uint32)
        in_blocks = np.where(self.is_long, -(-holders // ENTRIES), 0)
        self.block_start = np.cumsum(in_blocks) - in_blocks
        self.block_count = in_blocks
        self.blocks = expand(row["blocks"], np.int64).reshape(-1, 7)
        self.most = saturation(self.blocks[:, COUNT], norms(self.blocks[:, LENGTH], mean))
        self.numbers = [np.frombuffer(n, kind).reshape(2, -1) for n, kind in zip(row["numbers"], NUMBERS)]

    def unpack(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Texts and counts of some blocks."""
        texts, counts = [], []
        for width in range(len(NUMBERS)):
            blocks = self.blocks[chosen[self.blocks[chosen, WIDTH] == width]]
            if not len(blocks):
                continue
            sizes = blocks[:, SIZE]
            starts = np.cumsum(sizes) - sizes
            at = np.arange(sizes.sum()) + np.repeat(blocks[:, PLACE] - starts, sizes)
            gaps, count = self.numbers[width][:, at].astype(np.int64)
            run = np.cumsum(gaps)
            texts.append(run + np.repeat(blocks[:, FIRST] - run[starts], sizes))
            counts.append(count)
        return np.concatenate(texts), np.concatenate(counts)

    def best(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best texts above 0, ties to the smaller id."""
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        there = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        score = np.zeros(len(self.ids), np.int64)
        lists = []
        for word, weight in zip(at[there].tolist(), weights[there].tolist()):
            if self.is_long[word]:
                blocks = np.arange(self.block_start[word], self.block_start[word] + self.block_count[word])
                lists.append((weight * int(self.most[blocks].max()), weight, blocks))
            else:
                part = slice(self.short_start[word], self.short_start[word] + self.holders[word])
                texts = self.short_texts[part]
                score[texts] += weight * saturation(self.short_counts[part].astype(np.int64), self.normal[texts])
        lists.sort(key=lambda x: -x[0])
        rest = np.append(np.cumsum([x[0] for x in lists][::-1])[::-1], 0).astype(np.int64)
        cutoff = self._cutoff(score, k)
        read = 0
        while read < len(lists) and rest[read] >= cutoff:
            _, weight, blocks = lists[read]
            texts, counts = self.unpack(blocks)
            score[texts] += weight * saturation(counts, self.normal[texts])
            cutoff = self._cutoff(score, k)
            read += 1
        found = np.flatnonzero(score)
        for i in range(read, len(lists)):
            found = found[score[found] + rest[i] >= cutoff]
            _, weight, blocks = lists[i]
            place = np.searchsorted(self.blocks[blocks, LAST], found)
            inside = place < len(blocks)
            block = blocks[np.where(inside, place, 0)]
            hope = np.where(inside, weight * self.most[block], 0)
            open_ = score[found] + hope + rest[i + 1] >= cutoff
            found, block, inside = found[open_], block[open_], inside[open_]
            if not inside.any():
                continue
            texts, counts = self.unpack(np.unique(block[inside]))
            order = np.argsort(texts)
            texts, counts = texts[order], counts[order]
            spot = np.minimum(np.searchsorted(texts, found), len(texts) - 1)
            holds = texts[spot] == found
            score[found[holds]] += weight * saturation(counts[spot[holds]], self.normal[found[holds]])
            cutoff = max(cutoff, self._cutoff(score[found], k))
        found = found[score[found] >= cutoff]
        found = found[np.lexsort((self.ids[found], -score[found]))][:k]
        return self.ids[found], score[found]

    @staticmethod
    def _cutoff(score: np.ndarray, k: int) -> int:
        """The k-th best score so far; at least 1, as texts without a score are not found."""
        return max(1, int(np.partition(score, -k)[-k])) if len(score) >= k else 1


def norms(lengths: np.ndarray, mean: tuple[int, int]) -> np.ndarray:
    texts, words = mean
    if 25 * texts * int(lengths.max(initial=0)) >= 2**63:
        return np.array([75 + 25 * n * texts // words for n in lengths.tolist()], np.int64)
    return 75 + 25 * texts * lengths // max(words, 1)


def saturation(counts: np.ndarray, normal: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 12 * normal)


def index_texts(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shards of an inverted index over the words of all texts.

    Words are runs of ASCII letters and digits and of all characters from U+0080 on, A-Z
    lower-cased. Rows without an id take no part; a repeated row is one more text.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for at, to in cut_by_bytes(batch["text"], SHARD_BYTES):
                part = batch.slice(at, to - at)
                row = pack_shard(part["id"], part["text"])
                schema = schema or pa.schema(
                    [(n, pa.int64()) for n in ("texts", "spoken", "words_in_all")]
                    + [(n, pa.binary()) for n in list(row)[3:-1]]
                    + [("numbers", pa.list_(pa.binary()))]
                )
                yield pa.RecordBatch.from_pylist([row], schema)

    rows = documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.where(F.col("id").isNotNull()).mapInArrow(work, SHARD)


def words_of(queries: DataFrame) -> DataFrame:
    """``query``, ``word`` and how often the query has it."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, row = word_hashes(batch["text"], ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays(
                [batch["query"].take(pa.array(row)), pa.array(hashes.view(np.int64))], names=["query", "word"]
            )

    spoken = queries.select("query", "text").mapInArrow(work, "query long, word long")
    return spoken.groupBy("query", "word").agg(F.count(F.lit(1)).alias("times"))


def count_holders(index: DataFrame, words: DataFrame) -> DataFrame:
    """``word`` and the number of texts that hold it, for all words asked for."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known = np.cumsum(expand(row["words"], np.uint64), dtype=np.uint64)
                asked = np.array(row["asked"], np.int64).view(np.uint64)
                _, here, _ = np.intersect1d(known, asked, return_indices=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known[here].view(np.int64)), pa.array(expand(row["holders"], np.int64)[here])],
                    names=["word", "holders"],
                )

    distinct = words.select("word").distinct()
    blocks = max(1, -(-distinct.count() // 50_000))
    asked = distinct.groupBy(F.pmod("word", F.lit(blocks)).alias("block")).agg(F.collect_list("word").alias("asked"))
    each = index.select("words", "holders").crossJoin(asked.select("asked"))
    return each.mapInArrow(work, "word long, holders long").groupBy("word").agg(F.sum("holders").alias("holders"))


def search_texts(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best texts for each query: ``item_id, rank, doc_id, score``.

    ``queries`` has ``item_id`` and ``text``; repeated rows count once. Texts that score 0 are
    not found, so a query can have fewer ranks, and none if it is NULL or has no known word.
    Equal scores go to the smaller id.
    """
    scratch = Scratch(index.sparkSession, "text_search")
    totals = index.agg(F.sum("spoken").alias("texts"), F.sum("words_in_all").alias("words")).first()
    texts, words = totals.texts or 0, totals.words or 0
    asked = queries.select(F.xxhash64("item_id", "text").alias("query"), "item_id", "text").dropDuplicates(["query"])
    asked = scratch.keep(asked, "queries")
    spoken = scratch.keep(words_of(asked), "query_words")
    rarity = F.floor(1000 * F.log((F.lit(2.0 * texts + 2)) / (2 * F.col("holders") + 1)))
    weighed = spoken.join(count_holders(index, spoken), "word").select(
        "query", F.struct("word", (F.col("times") * rarity).alias("weight")).alias("word")
    )
    blocks = max(1, -(-asked.count() // QUERIES_TOGETHER))
    whole = weighed.groupBy("query").agg(F.collect_list("word").alias("words"))
    packed = whole.groupBy(F.pmod("query", F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("query", "words")).alias("queries")
    )
    packed = scratch.keep(packed.select("queries"), "query_blocks")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                shard = Shard(row, (texts, words))
                for query in row["queries"]:
                    named = np.array([w["word"] for w in query["words"]], np.int64).view(np.uint64)
                    weights = np.array([w["weight"] for w in query["words"]], np.int64)
                    ids, scores = shard.best(named, weights, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), query["query"])), pa.array(ids), pa.array(scores)],
                        names=["query", "doc_id", "score"],
                    )

    found = index.crossJoin(packed).mapInArrow(work, "query long, doc_id long, score long")
    best = top_n_per_group(found, "query", [F.desc("score"), "doc_id"], k, "rank")
    return best.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def run_text_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents closest in words to each benchmark item."""
    index = Scratch(spark, "text_search").keep(index_texts(read_table(spark, folder, "documents")), "index")
    return search_texts(index, read_table(spark, folder, "benchmark"))
