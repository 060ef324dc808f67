"""Heuristic quality rules as a short-circuit cascade.

Every document gets the base measures. Documents that pass the base limits then run through
a cascade of rules, each of which can reject; a rejected document skips the rest. The order
is chosen from a sample: for each rule its cost (seconds a document) and its selectivity
(share rejected) are estimated, and rules with the most rejections per second go first.
The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.llm.batches import Texts, add_text_columns
from larder.llm.storage import read_table

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Rows, on average, that the costs and selectivities are estimated on.
SAMPLE_ROWS = 1000


class Measured:
    """One text with its measures, each computed when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        """Runs of anything but the six ASCII white-space characters, in UTF-8."""
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of five words which the text holds twice or more."""
        n_windows = len(self.words) - WINDOW + 1
        if n_windows < 2:
            return 0
        word = np.fromiter(map(hash, self.words), dtype=np.int64, count=len(self.words)).view(np.uint64)
        window = np.zeros(n_windows, dtype=np.uint64)
        for at in range(WINDOW):
            window = window * np.uint64(0x9E3779B97F4A7C15) + word[at : at + n_windows]
        order = np.argsort(window)
        same = np.diff(window[order]) == 0
        if not same.any():
            return 0
        edges = np.zeros(len(self.words) + 1, dtype=np.int64)
        repeated = np.unique(np.concatenate([order[:-1][same], order[1:][same]]))
        edges[repeated] += 1
        edges[repeated + WINDOW] -= 1
        return int((np.cumsum(edges) > 0).sum())

    @property
    def base_failed(self) -> bool:
        n_words = len(self.words)
        return n_words < MIN_WORDS or 100 * self.n_repeat_words > MAX_REPEAT_PERCENT * n_words


@dataclass(frozen=True)
class Rule:
    """A named test that is true for documents to reject."""

    name: str
    rejects: Callable[[Measured], bool]


def mostly_symbols(doc: Measured) -> bool:
    return 10 * doc.n_symbols > len(doc.words)


def mostly_repeated_lines(doc: Measured) -> bool:
    return 2 * doc.n_dup_lines > len(doc.lines)


def mostly_capitals(doc: Measured) -> bool:
    capitals = sum(word.isupper() for word in doc.words)
    return 2 * capitals > len(doc.words)


def odd_word_length(doc: Measured) -> bool:
    return not 2 * len(doc.words) <= doc.word_chars <= 20 * len(doc.words)


def mostly_without_letters(doc: Measured) -> bool:
    with_letters = sum(any(map(str.isalpha, word)) for word in doc.text.split())
    return 2 * with_letters < len(doc.words)


def stuttering(doc: Measured) -> bool:
    echoes = sum(map(bytes.__eq__, doc.words, doc.words[1:]))
    return 10 * echoes > 3 * len(doc.words)


def shouting(doc: Measured) -> bool:
    return 5 * doc.text.count("!") > len(doc.words)


RULES = (
    Rule("mostly_symbols", mostly_symbols),
    Rule("mostly_repeated_lines", mostly_repeated_lines),
    Rule("mostly_capitals", mostly_capitals),
    Rule("odd_word_length", odd_word_length),
    Rule("mostly_without_letters", mostly_without_letters),
    Rule("stuttering", stuttering),
    Rule("shouting", shouting),
)


def measure_rules(
    documents: DataFrame, rules: Sequence[Rule], text: str = "text", sample_rows: int = SAMPLE_ROWS
) -> dict[str, tuple[float, float]]:
    """Seconds a document and share rejected of each rule, on a sample of the documents.

    The sample is drawn from all parts of the table and tried where its rows are; only the
    sums travel.
    """

    def trial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = [Measured(t) for t in batch.column(0).to_pylist()]
            docs = [doc for doc in docs if not doc.base_failed]
            seconds, rejected = [], []
            for rule in rules:
                began = time.perf_counter()
                rejected.append(sum(map(rule.rejects, docs)))
                seconds.append(time.perf_counter() - began)
            yield pa.RecordBatch.from_pydict(
                {"rule": [r.name for r in rules], "seconds": seconds, "rejected": rejected, "docs": [len(docs)] * len(rules)},
                pa.schema({"rule": pa.string(), "seconds": pa.float64(), "rejected": pa.int64(), "docs": pa.int64()}),
            )

    tried = (
        documents.select(text)
        .sample(min(1.0, sample_rows / max(1, documents.count())), seed=1)
        .mapInArrow(trial, "rule string, seconds double, rejected long, docs long")
        .groupBy("rule")
        .sum("seconds", "rejected", "docs")
    )
    return {name: (s / max(docs, 1), rejected / max(docs, 1)) for name, s, rejected, docs in tried.collect()}


def in_order(rules: Sequence[Rule], measured: dict[str, tuple[float, float]]) -> list[Rule]:
    """Rules by rejections per second, highest first; unmeasured ones stay last."""

    def gain(rule: Rule) -> float:
        seconds, share = measured.get(rule.name, (1.0, 0.0))
        return share / max(seconds, 1e-9)

    return sorted(rules, key=gain, reverse=True)


def apply_quality_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add the base measures, ``base_failed`` and ``kept`` to each row.

    Every row stays. NULL and white space alone count as no words, which fails the base
    limits. Columns that already have one of the new names are replaced.
    """
    cascade = in_order(rules, measure_rules(documents, rules, text))

    def start():
        def derive(texts: Texts):
            rows = []
            for value in texts:
                doc = Measured(value)
                kept = not doc.base_failed and not any(rule.rejects(doc) for rule in cascade)
                rows.append(
                    (len(doc.words), doc.word_chars, doc.n_symbols, doc.n_dup_lines, doc.n_repeat_words, doc.base_failed, kept)
                )
            return list(zip(*rows))

        return derive

    columns = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean"
    )
    return add_text_columns(documents, columns, start, text)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return apply_quality_rules(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
