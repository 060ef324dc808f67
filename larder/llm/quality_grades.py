"""Ordinal regression on graded ratings.

A cumulative-link model explains the grade y of a document with features x by one weight
vector and ordered thresholds t: P(y <= j) = sigmoid(t[j] - w.x). All grades share the
weights, so a model learns from few examples of each. It gives an expected grade, and the
probability of at least a wanted grade, which selects documents.

Features are hashed: triples of neighbouring characters, where letters count by case and
digits as one, so that layout and symbols show and the language doesn't. A few measures of
repetition join them. Fitting uses a bounded sample of ratings; scoring reads whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import Texts, add_text_columns
from larder.llm.labelled import labelled_sample
from larder.llm.quality_rules import Measured
from larder.llm.storage import read_table

HASH_BITS = 11
# Ratings the model is fitted on at most.
SAMPLE_ROWS = 6000
PENALTY = 1e-3
STEPS = 400
# Documents are kept from this probability of at least the wanted grade.
KEEP_FROM = 0.5


def character_classes() -> np.ndarray:
    """A class for each byte: case, digit, white space, or the symbol itself."""
    classes = np.arange(256, dtype=np.uint32)
    classes[128:] = ord("a")
    for alike in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t"):
        classes[list(alike.encode())] = ord(alike[0])
    return classes


CLASSES = character_classes()


def features(text: str | None) -> np.ndarray:
    """Shares of the hashed character triples (as square roots), and measures of repetition."""
    kinds = CLASSES[np.frombuffer((text or "").encode(), dtype=np.uint8)]
    triples = (kinds[:-2] << 16) | (kinds[1:-1] << 8) | kinds[2:]
    slots = (triples * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)
    counts = np.bincount(slots, minlength=2**HASH_BITS)
    doc = Measured(text)
    n_words = max(1, len(doc.words))
    echoes = sum(map(bytes.__eq__, doc.words, doc.words[1:]))
    measures = [
        doc.n_repeat_words / n_words,
        doc.n_dup_lines / max(1, len(doc.lines)),
        echoes / n_words,
        len(set(doc.words)) / n_words,
        1 / n_words,
    ]
    return np.concatenate([np.sqrt(counts / max(1, len(slots))), measures]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass(frozen=True)
class GradeModel:
    """``grades`` in rising order, one threshold between neighbours, and shared weights.

    ``rated`` is false if there was no rating to learn from.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    rated: bool = True

    def at_most(self, x: np.ndarray) -> np.ndarray:
        """P(grade <= g) for each row of ``x`` and every grade but the last."""
        return sigmoid(self.thresholds[None, :] - (x @ self.weights)[:, None])

    def expected_grade(self, x: np.ndarray) -> np.ndarray:
        return self.grades[-1] - self.at_most(x) @ np.diff(self.grades)

    def at_least(self, x: np.ndarray, grade: float) -> np.ndarray:
        """P(grade >= ``grade``)."""
        below = np.searchsorted(self.grades, grade)
        if below == 0:
            return np.ones(len(x))
        if below == len(self.grades):
            return np.zeros(len(x))
        return 1 - self.at_most(x)[:, below - 1]


def fit_grades(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = STEPS) -> GradeModel:
    """Fit by gradient steps with adaptive rates on the penalised likelihood.

    The thresholds stay ordered because their distances are kept as logarithms. Without any
    rating, or with one grade only, the model gives that grade (or 0) to every document.
    """
    grades = np.unique(y).astype(float) if len(y) else np.zeros(1)
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(0), np.zeros(x.shape[1], dtype=np.float32), len(y) > 0)
    level = np.searchsorted(grades, y)
    shares = np.cumsum(np.bincount(level))[:-1] / len(y)
    cuts = np.log(shares / (1 - shares))
    values = np.concatenate([np.zeros(x.shape[1]), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-2))])
    n = x.shape[1]
    first, second = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(y))
    for step in range(1, steps + 1):
        gaps = np.exp(values[n + 1 :])
        thresholds = values[n] + np.concatenate([[0.0], np.cumsum(gaps)])
        logits = thresholds[None, :] - (x @ values[:n].astype(np.float32))[:, None]
        below = np.hstack([np.zeros((len(y), 1)), sigmoid(logits), np.ones((len(y), 1))])
        slope = below * (1 - below)
        chance = np.maximum(below[rows, level + 1] - below[rows, level], 1e-9)
        upper, lower = slope[rows, level + 1] / chance, slope[rows, level] / chance
        by_threshold = np.zeros((len(y), len(grades) + 1))
        by_threshold[rows, level + 1] -= upper
        by_threshold[rows, level] += lower
        by_cut = by_threshold[:, 1:-1].mean(axis=0)
        gradient = np.concatenate(
            [
                x.T @ ((upper - lower) / len(y)).astype(np.float32) + penalty * values[:n],
                [by_cut.sum()],
                gaps * np.cumsum(by_cut[::-1])[::-1][1:],
            ]
        )
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        values = values - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    gaps = np.exp(values[n + 1 :])
    return GradeModel(grades, values[n] + np.concatenate([[0.0], np.cumsum(gaps)]), values[:n].astype(np.float32))


def learn_grades(
    documents: DataFrame, ratings: DataFrame, rating: str = "quality", sample_rows: int = SAMPLE_ROWS, text: str = "text"
) -> GradeModel:
    """Fit the model on at most ``sample_rows`` rated documents."""

    def start():
        return lambda texts: [[features(t).tobytes() for t in texts]]

    sample = labelled_sample(documents, ratings, rating, sample_rows, text)
    rows = add_text_columns(sample, "features binary", start, text).select("features", "label").collect()
    x = np.array([np.frombuffer(row.features, dtype=np.float32) for row in rows] or np.zeros((0, len(features("")))))
    return fit_grades(x, np.array([row.label for row in rows]))


def grade_documents(documents: DataFrame, model: GradeModel, wanted: float = 1.0, text: str = "text") -> DataFrame:
    """Add ``expected_grade``, ``p_wanted`` (probability of at least ``wanted``) and ``kept``.

    Every row stays. NULL and empty texts get the grade that their missing features imply.
    A model without any rating gives grade 0 and rejects nothing.
    Columns that already have one of the three names are replaced.
    """

    def start():
        def derive(texts: Texts):
            x = np.array([features(t) for t in texts])
            likely = model.at_least(x, wanted)
            return pa.array(model.expected_grade(x)), pa.array(likely), pa.array((likely >= KEEP_FROM) | (not model.rated))

        return derive

    return add_text_columns(documents, "expected_grade double, p_wanted double, kept boolean", start, text)


def run_quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_grades(documents, read_table(spark, folder, "labels"))
    return grade_documents(documents, model).drop("text")
