"""Log probabilities of texts under a bigram model with deleted interpolation.

The model mixes three estimates of a word: its share of the words after the previous word,
its share of all words, and one that is the same for all words. The more often the previous
word occurred, the more its own followers count, so each range of context frequency has its
own weights. They are learned by expectation-maximisation on a tenth of the learning texts,
judged with the counts of the other nine tenths.

Counts of words and pairs grow with the corpus, so no task holds them all. Texts are packed
in blocks. A block asks for each of its distinct words and pairs once; the keys are dealt by
ranges of their hash, added up, and the totals go back to the blocks that asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larder.llm.byte_words import SPACED, cut_by_bytes, expand, grouped, mix, squeeze, word_hashes
from larder.llm.storage import Scratch, read_table

# Bytes of text in a block, and words for which one range of hashes is made.
BLOCK_BYTES = 6 << 20
RANGE_WORDS = 1 << 20
# One learning text in so many teaches the weights instead of the counts.
WEIGHTS_EVERY = 10
# Ratios between the estimates are told apart to a quarter of a doubling.
STEPS = 4
NEVER = -(1 << 15)
ROUNDS = 200
# Stands for the end of a text, and so also for what comes before its first word.
END = np.uint64(0x5BD1E9955BD1E995)
ADDED = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def pack_rows(rows: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.record_batch([rows], names=["row"])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: bytes) -> pa.Array:
    return pa.ipc.open_stream(packed).read_all()["row"].combine_chunks()


class Block:
    """The words of neighbouring texts and the keys to ask for."""

    def __init__(self, texts: pa.Array):
        hashes, row = word_hashes(texts, SPACED)
        sizes = np.bincount(row, minlength=len(texts)) + 1
        words = np.full(int(sizes.sum()), END)
        inner = np.ones(len(words), bool)
        inner[np.cumsum(sizes) - 1] = False
        words[inner] = hashes
        self.row = np.repeat(np.arange(len(texts)), sizes)
        self.texts = len(texts)
        before = np.append(END, words[:-1])
        one = np.uint64(1)
        # The last bit tells pairs from words.
        keys = np.concatenate([words & ~one, mix(before * np.uint64(3) + words) | one])
        self.keys, self._order, self._starts = grouped(keys)
        self._times = np.diff(np.append(self._starts, len(keys)))

    def counts(self, learned: np.ndarray) -> np.ndarray:
        """How often each key occurs in the learned texts."""
        from_text = np.tile(learned[self.row], 2)[self._order]
        return np.add.reduceat(from_text.astype(np.int64), self._starts)

    def each(self, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: the totals of the word, of its pair and of the word before."""
        spread = np.empty(len(self._order), np.int64)
        spread[self._order] = np.repeat(totals, self._times)
        word, pair = np.split(spread, 2)
        opening = np.append(True, self.row[1:] != self.row[:-1])
        before = np.append(0, word[:-1])
        # The end of a text, its last word here, comes before its first.
        before[opening] = word[np.append(opening[1:], True)]
        return word, pair, before


def range_edges(ranges: int) -> np.ndarray:
    return np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)


def context_range(before: np.ndarray) -> np.ndarray:
    """0 for unseen contexts, else one more than the whole part of the count's logarithm to base 2."""
    return np.frexp(before.astype(np.float64))[1]


def in_steps(ratio: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(ratio > 0, np.rint(np.log2(ratio) * STEPS), NEVER).astype(np.int32)


def learn_weights(cells: list[tuple[int, int, int, int]]) -> np.ndarray:
    """Weights of the pair, word and even estimate for each range of context frequency.

    A cell gives a range, the first two estimates relative to the even one, in steps, and how
    many held-out words have them. Each estimate starts with one word of its own, so no
    weight is ever zero. Ranges without words take the weights of all words together.
    """
    weights = np.full((64, 3), 1 / 3)
    table = np.array(cells, dtype=np.int64).reshape(-1, 4)
    ratios = np.where(table[:, 1:3] == NEVER, 0.0, np.exp2(table[:, 1:3] / STEPS))
    estimates = np.column_stack([ratios, np.ones(len(table))])

    def fit(chosen: np.ndarray) -> np.ndarray:
        found = np.full(3, 1 / 3)
        for _ in range(ROUNDS):
            parts = estimates[chosen] * found
            shares = parts / parts.sum(axis=1, keepdims=True)
            found = 1 + (shares * table[chosen, 3:]).sum(axis=0)
            found /= found.sum()
        return found

    if len(table):
        weights[:] = fit(np.ones(len(table), bool))
    for at in np.unique(table[:, 0]):
        weights[at] = fit(table[:, 0] == at)
    # After an unseen word there is no estimate from pairs.
    weights[0] = [0, *weights[0, 1:] / weights[0, 1:].sum()]
    return weights


def estimates_of(word: np.ndarray, pair: np.ndarray, before: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    return pair / np.maximum(before, 1), word / max(total, 1)


def pack_texts(documents: DataFrame, learn_from: Column, text: str) -> DataFrame:
    """Blocks of neighbouring rows; those that teach the weights lie in blocks of their own."""
    learned = F.coalesce(learn_from, F.lit(False))
    teaches = learned & (F.pmod(F.xxhash64(text), F.lit(WEIGHTS_EVERY)) == 0)
    rows = documents.select(
        F.struct(*documents.columns).alias("row"),
        F.col(text).alias("text"),
        learned.alias("learned"),
        teaches.alias("teaches"),
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for teaches in (False, True):
                chosen = batch.filter(pa.compute.equal(batch["teaches"], teaches))
                for at, to in cut_by_bytes(chosen["text"], BLOCK_BYTES):
                    part = chosen.slice(at, to - at)
                    learned = part["learned"].to_numpy(zero_copy_only=False)
                    _, row = word_hashes(part["text"], SPACED)
                    packed = pack_rows(part["row"])
                    values = [block, teaches, len(row) + len(part), int(learned[row].sum() + learned.sum())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v]) for v in values] + [pa.array([squeeze(learned)]), pa.array([packed])],
                        names=["block", "teaches", "words", "learned_words", "learned", "rows"],
                    )
                    block += 1

    return rows.mapInArrow(
        work, "block long, teaches boolean, words long, learned_words long, learned binary, rows binary"
    )


def total_counts(blocks: DataFrame, text: str, ranges: int) -> DataFrame:
    """For each block and range of hashes, the totals of the block's keys in order.

    ``kept`` leaves out the texts that teach the weights and is given to their blocks only.
    ``distinct`` counts the learned words of the range.
    """
    edges = range_edges(ranges)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                block = Block(unpack_rows(row["rows"]).field(text))
                counts = block.counts(expand(row["learned"], np.bool_))
                cuts = [0, *np.searchsorted(block.keys, edges).tolist(), len(block.keys)]
                asked = [(i, a, b) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
                yield pa.RecordBatch.from_pydict(
                    {
                        "range": pa.array([i for i, _, _ in asked], pa.int32()),
                        "block": [row["block"]] * len(asked),
                        "teaches": [row["teaches"]] * len(asked),
                        "keys": [squeeze(np.diff(block.keys[a:b], prepend=np.uint64(0))) for _, a, b in asked],
                        "counts": [squeeze(counts[a:b]) for _, a, b in asked],
                    }
                )

    def add_up(asked: pa.Table) -> pa.Table:
        rows = asked.to_pylist()
        keys = [np.cumsum(expand(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
        counts = np.concatenate([expand(r["counts"], np.int64) for r in rows])
        teaching = np.repeat([r["teaches"] for r in rows], list(map(len, keys)))
        distinct, order, starts = grouped(np.concatenate(keys))
        times = np.diff(np.append(starts, len(order)))
        every = np.add.reduceat(counts[order], starts)
        kept = np.add.reduceat(np.where(teaching, 0, counts)[order], starts)
        both = np.empty((2, len(order)), np.int64)
        both[:, order] = np.repeat([every, kept], times, axis=1)
        ends = np.cumsum([len(k) for k in keys])[:-1]
        words = int(((every > 0) & (distinct & np.uint64(1) == 0)).sum())
        return pa.Table.from_pydict(
            {
                "range": asked["range"],
                "block": asked["block"],
                "teaches": asked["teaches"],
                "distinct": pa.array([words] * len(rows), pa.int64()),
                "totals": pa.array(map(squeeze, np.split(both[0], ends)), pa.binary()),
                "kept": pa.array(
                    [squeeze(k) if r["teaches"] else b"" for r, k in zip(rows, np.split(both[1], ends))], pa.binary()
                ),
            }
        )

    asked = blocks.select("block", "teaches", "learned", "rows").mapInArrow(
        ask, "range int, block long, teaches boolean, keys binary, counts binary"
    )
    return asked.groupBy("range").applyInArrow(
        add_up, "range int, block long, teaches boolean, distinct long, totals binary, kept binary"
    )


def joined_totals(answers: pa.Table, column: str) -> np.ndarray:
    rows = sorted(answers.select(["range", column]).to_pylist(), key=lambda r: r["range"])
    return np.concatenate([expand(r[column], np.int64) for r in rows])


def score_texts(documents: DataFrame, learn_from: Column, text: str = "text") -> DataFrame:
    """Add the log10 probability of each text under a model learned from some of them.

    ``learn_from`` tells which rows to learn from; NULL is no. Words lie between white space,
    A-Z lower-cased, and each text ends with one more word, its end. Added: ``n_tokens``,
    ``n_known`` (words seen in the learned texts), ``train_tokens`` (words learned from),
    ``base_score`` (from word counts alone, each raised by a half) and ``score``.

    Every row is kept, repeated ones too. NULL is an empty text, which has its end only. With
    nothing to learn from every word is as likely as any other, and both scores are 0.
    Columns that already have one of the names are replaced.
    """
    added = StructType.fromDDL(ADDED)
    documents = documents.drop(*(n for n in added.names if n.lower() != text.lower()))
    scratch = Scratch(documents.sparkSession, "language_model")
    blocks = scratch.keep(pack_texts(documents, learn_from, text), "blocks")
    sizes = blocks.agg(
        F.sum("words").alias("words"),
        F.sum("learned_words").alias("learned"),
        F.sum(F.when(~F.col("teaches"), F.col("learned_words"))).alias("kept"),
    ).first()
    ranges = max(1, -(-(sizes.words or 0) // RANGE_WORDS))
    totals = scratch.keep(total_counts(blocks, text, ranges), "totals")
    per_range = totals.groupBy("range").agg(F.max("distinct").alias("distinct"))
    distinct = per_range.agg(F.sum("distinct")).first()[0] or 0
    learned, kept = sizes.learned or 0, sizes.kept or 0

    def held_out_cells(block: pa.Table, answers: pa.Table) -> pa.Table:
        asked = Block(unpack_rows(block["rows"][0].as_py()).field(text))
        word, pair, before = asked.each(joined_totals(answers, "kept"))
        ratios = [in_steps(p * (distinct + 1)) for p in estimates_of(word, pair, before, kept)]
        cells, times = np.unique(np.column_stack([context_range(before), *ratios]), axis=0, return_counts=True)
        return pa.Table.from_arrays(
            [*(pa.array(c.astype(np.int32)) for c in cells.T), pa.array(times)], names=["context", "pair", "word", "times"]
        )

    teaching = blocks.where("teaches").select("block", "rows").groupBy("block")
    cells = (
        teaching.cogroup(totals.where("teaches").select("range", "block", "kept").groupBy("block"))
        .applyInArrow(held_out_cells, "context int, pair int, word int, times long")
        .groupBy("context", "pair", "word")
        .agg(F.sum("times"))
        .collect()
    )
    weights = learn_weights([tuple(c) for c in cells])

    result = StructType([*documents.schema.fields, *added.fields])
    types = to_arrow_schema(result)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = unpack_rows(block["rows"][0].as_py())
        asked = Block(rows.field(text))
        word, pair, before = asked.each(joined_totals(answers, "totals"))
        by_pair, by_word = estimates_of(word, pair, before, learned)
        weight = weights[context_range(before)]
        likely = weight[:, 0] * by_pair + weight[:, 1] * by_word + weight[:, 2] / (distinct + 1)
        if not learned:
            likely = np.ones(len(word))
        base = (word + 0.5) / (learned + 0.5 * (distinct + 1))
        each_text = lambda values: np.bincount(asked.row, values, minlength=asked.texts)
        return pa.Table.from_arrays(
            [
                *rows.flatten(),
                pa.array(np.bincount(asked.row, minlength=asked.texts)),
                pa.array(each_text(word > 0).astype(np.int64)),
                pa.array(np.full(asked.texts, learned, np.int64)),
                pa.array(each_text(np.log10(base))),
                pa.array(each_text(np.log10(likely))),
            ],
            schema=types,
        )

    answers = totals.select("range", "block", "totals").groupBy("block")
    return blocks.select("block", "rows").groupBy("block").cogroup(answers).applyInArrow(score, result)


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that never saw a fixed fifth of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    documents = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(documents, ~held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
