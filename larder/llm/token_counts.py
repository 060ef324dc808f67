"""Token counts of a byte-level BPE vocabulary, by merging ragged symbol arrays.

All new pre-tokens of a batch lie end to end in one array of symbol ids. Each round looks
up the rank of every neighbouring pair, takes the lowest rank of each pre-token and merges
that pair everywhere in it at once, until no pair of the vocabulary is left. What remains
are the tokens. The rounds depend on the longest pre-token, not on the number of them.

Most words recur, so each task remembers the count of up to ``MEMO_SIZE`` words.
"""

from __future__ import annotations

import copy
import json
import os
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.batches import Texts, add_text_columns
from larder.llm.storage import read_table

VOCABULARY = "byte_bpe_50k.json"
# Documented split pattern of the vocabulary's pre-tokens.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters whose letter and number classes are the same in every Unicode version in use.
SETTLED = regex.compile(r"[\u0000-\u0377\u0400-\u052f\u2010-\u2027]*")
SPACE_RUN = regex.compile(r" \s|\s ")
MEMO_SIZE = 200_000
# Longer words are seldom met again and are not remembered.
MEMO_WORD = 64
# Pre-tokens merged together: bounds the arrays of one round.
MERGE_BATCH = 100_000
NO_PAIR = np.iinfo(np.int64).max


def printable_bytes() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Bytes that print stand for themselves; the others take the code points from 256 on.
    """
    printing = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printing else next(spare)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary file's own library does.

    Special tokens written out in a text count as one token each. ``vocabulary`` is the
    text of a ``tokenizers`` JSON file with a byte-level BPE model and no normalizer.
    """

    def __init__(self, vocabulary: str):
        parsed = json.loads(vocabulary)
        model = parsed["model"]
        if model["type"] != "BPE" or parsed["normalizer"] or parsed["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("expected a byte-level BPE vocabulary without a normalizer")
        special = [t["content"] for t in parsed["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self._library = Tokenizer.from_str(vocabulary).pre_tokenizer
        ids = model["vocab"]
        self._size = len(ids)
        characters = printable_bytes()
        self._first = np.array([ids[c] for c in characters], dtype=np.int64)
        self._byte_of = {c: b for b, c in enumerate(characters)}
        pairs = np.array(
            [(ids[a] * self._size + ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])],
            dtype=np.int64,
        )
        self._keys, self._ranks, self._merged = pairs[np.argsort(pairs[:, 0])].T.copy()
        self._inner: dict[str, int] = {}

    def fresh(self) -> TokenCounter:
        """The same counter with no word remembered."""
        other = copy.copy(self)
        other._inner = {}
        return other

    def count(self, text: str | None) -> int:
        return self.count_all([text])[0]

    def count_all(self, texts: Texts) -> list[int]:
        """Tokens of each text; ``None`` and empty texts have none."""
        spoken = [self._words(text) for text in texts]
        if len(self._inner) > MEMO_SIZE:
            self._inner.clear()
        fresh = {w for _, words in spoken for w in words}.difference(self._inner)
        self._learn(list(fresh))
        known = self._inner.__getitem__
        counts = [n_special + sum(map(known, words)) for n_special, words in spoken]
        for word in fresh:
            if len(word) > MEMO_WORD:
                del self._inner[word]
        return counts

    def _words(self, text: str | None) -> tuple[int, list[str]]:
        """Special tokens in the text, and pieces that can be split on their own.

        A single space between two visible characters always opens a pre-token, so pieces
        may be cut there. Texts with longer runs of white space stay whole pieces.
        """
        if not text:
            return 0, []
        parts = self._special.split(text) if self._special else [text]
        words: list[str] = []
        for part in parts:
            if not part:
                continue
            if SPACE_RUN.search(part) or part[-1] == " ":
                words += PRE_TOKEN.findall(part) if SETTLED.fullmatch(part) else [part]
                continue
            first, *rest = part.split(" ")
            if first:
                words.append(first)
            words += [" " + word for word in rest]
        return len(parts) - 1, words

    def _pre_tokens(self, word: str) -> list[bytes]:
        if SETTLED.fullmatch(word):
            return [token.encode() for token in PRE_TOKEN.findall(word)]
        return [bytes(map(self._byte_of.get, token)) for token, _ in self._library.pre_tokenize_str(word)]

    def _learn(self, words: list[str]) -> None:
        for at in range(0, len(words), MERGE_BATCH):
            batch = words[at : at + MERGE_BATCH]
            pieces = [self._pre_tokens(word) for word in batch]
            counts = self._merge([token for tokens in pieces for token in tokens])
            ends = np.cumsum([len(tokens) for tokens in pieces])
            totals = np.diff(np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], ends])])
            self._inner.update(zip(batch, totals.tolist()))

    def _merge(self, tokens: list[bytes]) -> np.ndarray:
        """Symbols left of each pre-token when no pair can merge any more."""
        left = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        symbols = self._first[np.frombuffer(b"".join(tokens), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(tokens)), left)
        while len(symbols) > 1:
            key = symbols[:-1] * self._size + symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            rank = np.where((self._keys[at] == key) & (owner[:-1] == owner[1:]), self._ranks[at], NO_PAIR)
            rank = np.append(rank, NO_PAIR)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            chosen = (rank == lowest) & (rank != NO_PAIR)
            # In a run of one symbol pairs overlap: every second one merges, from the left.
            place = np.arange(len(chosen))
            run_start = np.maximum.accumulate(np.where(chosen & ~np.append(False, chosen[:-1]), place, 0))
            chosen &= (place - run_start) % 2 == 0
            merging = np.flatnonzero(chosen)
            symbols[merging] = self._merged[at[merging]]
            np.subtract.at(left, owner[merging], 1)
            # Finished pre-tokens leave the arrays with the merged right-hand symbols.
            keep = lowest != NO_PAIR
            keep[merging + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return left


@lru_cache(maxsize=2)
def counter_for(vocabulary: str) -> TokenCounter:
    """The parsed vocabulary, which a Python worker keeps; count with a ``fresh`` copy of it."""
    return TokenCounter(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file: a fixed file of a few megabytes."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(
    documents: DataFrame, vocabulary_path: str, limit: int = 512, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to each row.

    Every row is kept, repeated ones too. NULL counts as an empty text: no bytes and no
    tokens. Columns that already have one of the three names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def start():
        counter = counter_for(shared.value).fresh()
        return lambda texts: [counter.count_all(texts)]

    return add_text_columns(documents, "n_tokens long", start, text).withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
            "over_limit": F.col("n_tokens") > limit,
        }
    )


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, with a flag for those over one context window."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, path).select("doc_id", "n_bytes", "n_tokens", "over_limit")
