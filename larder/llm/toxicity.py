"""Toxicity scores from a subsequence string kernel.

Two words are alike in this kernel when they share subsequences of letters; each gap costs a
constant factor. So "i.d.i.o.t" or "idxiot" stays close to the plain insult, which a word list
would miss. Comparing all words with all training words would not scale. Nyström's method
compares them with a few landmark words instead, and corrects for how alike those are.

The landmarks are the words of labelled documents that tell toxic from clean ones best. A
passage is described by how much of its vocabulary is close to each landmark. A linear
support vector machine gives its margin. A text of any length counts as its most toxic
passage, so that clean text around it does not hide it; the calibrated output allows for how
many passages there are. Words recur, so each Python worker compares a word once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.batches import Texts, add_text_columns
from larder.llm.labelled import held_out_ids, labelled_sample
from larder.llm.storage import Scratch, read_table

# Letters in a shared subsequence, the most letters it may span, and the factor for each.
ORDER = 3
SPAN = 6
DECAY = 0.6
# Longer words are compared in overlapping pieces of this length.
PIECE = 20
LANDMARKS = 40
# Words this alike are not both landmarks.
TOO_CLOSE = 0.5
# Standard deviations by which a landmark must exceed chance.
SURE = 4.0
# Likeness is raised to this power, so that near words outweigh many distant ones.
POWER = 3
# Words less alike to every landmark than this don't count.
FAINT = 0.35
SAMPLE_ROWS = 8000
MEMO_SIZE = 600_000
TOXIC_FROM = 0.3
# Characters of a section; a passage is two neighbouring sections.
SECTION = 500
# Slots of the table that tells most letter codes without a landmark from the rest.
SLOTS = 1 << 20
SPACE = regex.compile(r"\s")
NOT_LETTERS = regex.compile(r"[^\p{L}\p{N}]+")
# Three or more single letters in a row, as in an insult that is spaced out.
SPACED = regex.compile(r"(?<!\S)(?:\p{L}[^\p{L}\p{N}]{0,2}\s){2,}\p{L}(?!\p{L})")


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words without punctuation, and spaced-out words closed up."""
    lower = (text or "").lower()
    words = set(lower.split())
    plain = {w if w.isalnum() else NOT_LETTERS.sub("", w) for w in words}
    plain.update(NOT_LETTERS.sub("", run) for run in SPACED.findall(lower))
    plain.discard("")
    return plain


def sections_of(text: str | None) -> list[str]:
    """The whole text in equal parts of at most about ``SECTION`` characters, cut at white space."""
    text = text or ""
    count = max(1, -(-len(text) // SECTION))
    parts, start = [], 0
    for number in range(1, count):
        gap = SPACE.search(text, max(start + 1, number * len(text) // count))
        if not gap:
            break
        parts.append(text[start : gap.start()])
        start = gap.start()
    return [*parts, text[start:]]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All subsequences of three letters within ``SPAN``, as word number, code and weight.

    A subsequence weighs ``DECAY`` for each letter it spans. Equal ones of a word are summed.
    """
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    letter = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), size)
    found = []
    for middle, last in combinations(range(1, SPAN), 2):
        first = np.flatnonzero(owner[:-last] == owner[last:])
        code = (letter[first] << 42) | (letter[first + middle] << 21) | letter[first + last]
        found.append((owner[first], code, np.full(len(first), DECAY ** (last + 1))))
    number, code, weight = map(np.concatenate, zip(*found))
    order = np.lexsort((code, number))
    number, code, weight = number[order], code[order], weight[order]
    starts = np.flatnonzero(np.append(True, (np.diff(code) != 0) | (np.diff(number) != 0))[: len(code)])
    return number[starts], code[starts], np.add.reduceat(weight, starts) if len(starts) else weight


def norms(words: list[str]) -> np.ndarray:
    """Square roots of each word's kernel with itself."""
    number, _, weight = subsequences(words)
    return np.sqrt(np.bincount(number, weight**2, minlength=len(words)))


def marked(word: str) -> str:
    """The word with marks for its start and end, so that stems and endings count."""
    return f"<{word}>"


class Landmarks:
    """Kernel values between words and landmark words, 1 for equal words."""

    def __init__(self, words: list[str]):
        self.words = words
        words = [marked(word) for word in words]
        alphabet = sorted(set("".join(words)))
        # Letters outside the landmarks share number 0, which no landmark subsequence has.
        self._letter = np.zeros(0x110000, dtype=np.int64)
        self._letter[[ord(letter) for letter in alphabet]] = np.arange(1, len(alphabet) + 1)
        self._base = len(alphabet) + 1
        number, code, weight = subsequences(words)
        codes, column = np.unique(code, return_inverse=True)
        self._weights = np.zeros((len(codes), len(words)), dtype=np.float32)
        self._weights[column, number] = weight / norms(words)[number]
        parts = [self._letter[codes >> shift & 0x1FFFFF] for shift in (42, 21, 0)]
        # Ascending, as letters are numbered in order.
        self._codes = (parts[0] * self._base + parts[1]) * self._base + parts[2]
        self._used = np.zeros(SLOTS, dtype=bool)
        self._used[self._codes % SLOTS] = True
        self._near: dict[str, np.ndarray | None] = {}

    @cached_property
    def correction(self) -> np.ndarray:
        """Nyström's correction: the square root of the inverse kernel among the landmarks."""
        kernel = self.likeness([marked(word) for word in self.words]).astype(np.float64) ** POWER
        values, vectors = np.linalg.eigh(kernel)
        return vectors @ np.diag(1 / np.sqrt(np.maximum(values, 0.05))) @ vectors.T

    def likeness(self, words: list[str]) -> np.ndarray:
        """Kernel values of marked words; those surely under ``FAINT`` may be given as 0."""
        size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = self._letter[points]
        owner = np.repeat(np.arange(len(words)), size)
        shared = []
        for middle, last in combinations(range(1, SPAN), 2):
            end = len(letter) - last
            if end <= 0:
                continue
            code = (letter[:end] * self._base + letter[middle : end + middle]) * self._base + letter[last:]
            hit = np.flatnonzero(self._used[code & (SLOTS - 1)])
            hit = hit[owner[hit] == owner[hit + last]]
            row = np.searchsorted(self._codes, code[hit])
            same = self._codes[np.minimum(row, len(self._codes) - 1)] == code[hit]
            hit, row = hit[same], row[same]
            shared.append((owner[hit], row, np.full(len(hit), DECAY ** (last + 1), dtype=np.float32)))
        out = np.zeros((len(words), len(self.words)), dtype=np.float32)
        if not shared:
            return out
        number, row, weight = map(np.concatenate, zip(*shared))
        order = np.argsort(number, kind="stable")
        number = number[order]
        starts = np.flatnonzero(np.append(True, np.diff(number) != 0)[: len(number)])
        if len(starts):
            out[number[starts]] = np.add.reduceat(self._weights[row[order]] * weight[order, None], starts)
        # A word's norm is at least that of its letters in a row.
        least = DECAY**3 * np.sqrt(np.maximum(size - 2, 1))
        near = np.flatnonzero(out.max(axis=1, initial=0) >= FAINT * least)
        faint = np.ones(len(words), dtype=bool)
        faint[near] = False
        out[faint] = 0
        if len(near):
            out[near] /= norms([words[at] for at in near])[:, None]
        return out

    def describe(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All passages of the texts, and the number of the first one of each text.

        A passage is the average of its distinct words in the kernel's space, where a power of
        the likeness counts close words fully and chance resemblance hardly. Each coordinate
        then becomes its square root, sign kept, so that one insult among many words still shows.
        """
        parts = [sections_of(text) for text in texts]
        found = [words_of(section) for sections in parts for section in sections]
        if len(self._near) > MEMO_SIZE:
            self._near.clear()
        self._compare(set().union(*found).difference(self._near))
        likeness = np.zeros((len(found), len(self.words)))
        for at, words in enumerate(found):
            near = [like for like in map(self._near.get, words) if like is not None]
            if near:
                likeness[at] = np.sum(near, axis=0)
        size = np.fromiter(map(len, found), dtype=np.float64, count=len(found))
        # Every section joins the next one of its text; the last has none, and stands alone only
        # where it is the whole text.
        count = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
        ends = np.cumsum(count)
        joined = np.ones(len(found), dtype=bool)
        joined[ends - 1] = False
        first = np.flatnonzero(joined)
        likeness[first] += likeness[first + 1]
        size[first] += size[first + 1]
        joined[ends[count == 1] - 1] = True
        mean = likeness[joined] / np.maximum(size[joined], 1)[:, None] @ self.correction
        passages = np.maximum(count - 1, 1)
        return np.sign(mean) * np.sqrt(np.abs(mean)), np.cumsum(passages) - passages

    def _compare(self, words: set[str]) -> None:
        pieces: dict[str, list[str]] = {}
        for word in words:
            self._near[word] = None
            if len(word) >= ORDER:
                whole = marked(word)
                for start in range(0, max(1, len(whole) - PIECE // 2), PIECE // 2):
                    pieces.setdefault(whole[start : start + PIECE], []).append(word)
        ordered = list(pieces)
        for at in range(0, len(ordered), 20_000):
            batch = ordered[at : at + 20_000]
            alike = self.likeness(batch)
            near = np.flatnonzero(alike.max(axis=1, initial=0) >= FAINT)
            alike **= POWER
            for row in near:
                for word in pieces[batch[row]]:
                    before = self._near[word]
                    self._near[word] = alike[row] if before is None else np.maximum(before, alike[row])


@dataclass(frozen=True)
class ToxicityModel:
    """Landmarks, the margin's weights (the last one constant), and its calibration.

    ``many`` is the part of the calibration that goes with the logarithm of a text's passages.
    """

    landmarks: list[str]
    weights: np.ndarray
    slope: float
    offset: float
    many: float = 0.0

    def scores(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Scores of texts from their passages, by the highest margin."""
        margin = np.maximum.reduceat(passages @ self.weights[:-1] + self.weights[-1], first)
        count = np.diff(np.append(first, len(passages)))
        return 0.5 * (1 + np.tanh(0.5 * (self.slope * margin + self.many * np.log(count) + self.offset)))


def fit_margin(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps.

    Both classes weigh the same. The last weight is the constant.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(y > 0, 1.0, -1.0)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y <= 0).sum()))
    ridge = penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-9
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        inside = sign * (x @ w) < 1
        active = x[inside] * weight[inside, None]
        solved = np.linalg.solve(active.T @ x[inside] + ridge, active.T @ sign[inside])
        if np.allclose(solved, w, atol=1e-9):
            break
        w = solved
    return w


def calibrate(margin: np.ndarray, count: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """Slope, offset and weight of the passages' number for probabilities (Platt scaling)."""
    x = np.stack([margin, np.ones(len(margin)), np.log(count)], axis=1)
    positive, negative = (y > 0).sum(), (y <= 0).sum()
    target = np.where(y > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    w = np.zeros(3)
    for _ in range(steps):
        p = 0.5 * (1 + np.tanh(0.5 * (x @ w)))
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(y) + 1e-4 * np.eye(3)
        w = w - np.linalg.solve(bend, x.T @ (p - target) / len(y) + 1e-4 * w)
    return float(w[0]), float(w[1]), float(w[2])


def choose_landmarks(sample: DataFrame, count: int = LANDMARKS) -> list[str]:
    """Words that tell toxic from clean documents best, together with the words like them.

    A normal test compares how often a word occurs in toxic documents with the share of those
    documents. The most telling words are tested again with the counts of all words close to
    them, which favours the stem that many forms share. Of close words only the best is taken.
    The number of words is bounded, as the sample is.
    """

    def start():
        return lambda texts: [[sorted(w for w in words_of(t) if ORDER <= len(w) <= PIECE) for t in texts]]

    counted = (
        add_text_columns(sample.dropDuplicates(["text"]), "words array<string>", start)
        .select("label", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("documents"), F.sum("label").alias("toxic"))
        .where("documents > 1")
        .orderBy("word")
        .collect()
    )
    total, toxic_share = sample.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not counted or not total or not 0 < toxic_share < 1:
        return []
    words = [row.word for row in counted]
    counts = np.array([(row.documents, row.toxic) for row in counted], dtype=np.float64)

    def telling(documents: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        return (toxic - documents * toxic_share) / np.sqrt(documents * toxic_share * (1 - toxic_share))

    first = np.argsort(-telling(*counts.T), kind="stable")[: 5 * count]
    candidates = Landmarks([words[at] for at in first])
    close = np.zeros((len(first), 2))
    for at in range(0, len(words), 5000):
        alike = candidates.likeness([marked(word) for word in words[at : at + 5000]]) > TOO_CLOSE
        close += alike.T.astype(np.float64) @ counts[at : at + 5000]
    alike = candidates.likeness([marked(word) for word in candidates.words])
    strength = telling(*close.T)
    chosen: list[int] = []
    for at in np.argsort(-strength, kind="stable").tolist():
        if len(chosen) < count and strength[at] >= SURE and not any(alike[at, taken] > TOO_CLOSE for taken in chosen):
            chosen.append(at)
    return [candidates.words[at] for at in chosen]


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, none of them held out.

    Without any toxic or any clean example, all scores are 0.
    """
    scratch = Scratch(documents.sparkSession, "toxicity")
    sample = scratch.keep(labelled_sample(documents, labels.where(~held_out_ids()), "toxic", sample_rows), "sample")
    landmarks = choose_landmarks(sample)

    def most_toxic(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's passage with the highest margin, how many it has, and its label."""

        def start():
            near = Landmarks(landmarks)

            def pick(texts: Texts):
                passages, first = near.describe(texts)
                groups = np.split(np.arange(len(passages)), first[1:])
                best = [group[np.argmax(passages[group] @ weights)] for group in groups]
                return [[passages[at].tobytes() for at in best], list(map(len, groups))]

            return pick

        picked = add_text_columns(sample, "passage binary, passages long", start).select("passage", "passages", "label")
        rows = picked.collect()
        x = np.array([np.frombuffer(row.passage) for row in rows])
        return x, np.array([row.passages for row in rows]), np.array([row.label for row in rows])

    if not landmarks:
        scratch.drop(sample)
        return ToxicityModel([], np.zeros(1), 0.0, -50.0)
    # To learn from, the passage that is most like the landmarks stands for a text.
    x, _, y = most_toxic(np.ones(len(landmarks)))
    weights = fit_margin(x, y)
    x, count, y = most_toxic(weights[:-1])
    scratch.drop(sample)
    return ToxicityModel(landmarks, weights, *calibrate(x @ weights[:-1] + weights[-1], count, y))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (0 or 1).

    Texts of all lengths are scored alike, by their most toxic passage. Every row stays. NULL
    and empty texts hold no word and get the lowest evidence. Columns that already have one of
    the two names are replaced.
    """

    def start():
        near = Landmarks(model.landmarks)
        return lambda texts: [model.scores(*near.describe(texts))]

    return add_text_columns(documents, "score double", start, text).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for measuring."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn_toxicity(documents, read_table(spark, folder, "labels"))
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out_ids().alias("held_out"), "score", "predicted")
