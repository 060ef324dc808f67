"""Token ids of whole documents, with chunks that recur encoded once.

A text is cut where a rolling hash of its last characters hits a fixed pattern. The cuts
depend on the content alone, so a passage that many documents share gives the same chunks
in each, and a task encodes such a chunk once. A cut may split a word and so give
wrong tokens beside it. Each join is therefore encoded again, from the last white space
before the cut to the first one after it, over as many chunks as that takes. The vocabulary
drops white space and never lets a token cross it, so from there on the tokens agree exactly
with those of the uncut text.
"""

from __future__ import annotations

import copy
import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larder.llm.batches import Texts, add_text_columns
from larder.llm.storage import read_table
from larder.llm.token_counts import read_vocabulary

VOCABULARY = "word_bpe_49k.json"
# Characters under the rolling hash, and characters in a chunk on average, as powers of two.
HASH_DOUBLINGS = 4
CHUNK_BITS = 9
# Bytes of chunks and words that a task remembers, and what each of them takes besides.
MEMO_BYTES = 128 << 20
ENTRY_BYTES = 200
# Control characters that str.split() takes for white space and the vocabulary does not.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def chunk_ends(text: str) -> np.ndarray:
    """Where the content-defined chunks of ``text`` end, the end of the text included."""
    rolling = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    width = 1
    factor = 0x9E3779B97F4A7C15
    for _ in range(HASH_DOUBLINGS):
        if len(rolling) <= width:
            return np.array([len(text)])
        rolling = rolling[:-width] * np.uint64(factor) + rolling[width:]
        factor = factor * factor % 2**64
        width *= 2
    mixed = rolling * np.uint64(0xD6E8FEB86659FD93)
    cuts = np.flatnonzero(mixed >> np.uint64(64 - CHUNK_BITS) == 0) + width
    return np.append(cuts[cuts < len(text)], len(text))


class ChunkEncoder:
    """Encodes and decodes texts as the vocabulary file's own library does.

    Special tokens are not added; those written out in a text get their own id, as is the
    library's default. ``vocabulary`` is the text of a ``tokenizers`` JSON file whose split
    rule removes white space.
    """

    def __init__(self, vocabulary: str):
        self._library = Tokenizer.from_str(vocabulary)
        self._library.no_truncation()
        self._library.no_padding()
        probe = self._library.encode("a b\n c", add_special_tokens=False).ids
        apart = [i for w in "abc" for i in self._library.encode(w, add_special_tokens=False).ids]
        if probe != apart:
            raise ValueError("expected a vocabulary that drops white space")
        if self._library.decoder is not None:
            raise ValueError("expected a vocabulary whose tokens are decoded as they are")
        known = self._library.get_vocab(with_added_tokens=True)
        self._tokens = {number: token for token, number in known.items()}
        self._forget()

    def _forget(self) -> None:
        self._words: dict[str, bytes] = {"": b""}
        self._chunks: dict[str, bytes] = {}
        self._held = 0

    def fresh(self) -> ChunkEncoder:
        """The same encoder with nothing remembered."""
        other = copy.copy(self)
        other._forget()
        return other

    def encode_all(self, texts: Texts) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers; none for ``None`` and ``""``."""
        if self._held > MEMO_BYTES:
            self._forget()
        plans = [self._cut(text) if text else [] for text in texts]
        inner = {piece for plan in plans for piece, whole in plan if whole}
        new_chunks = {piece: split_words(piece) for piece in inner.difference(self._chunks)}
        joins = {piece for plan in plans for piece, whole in plan if not whole}
        self._learn(joins.union(*new_chunks.values()).difference(self._words))
        for piece, words in new_chunks.items():
            self._chunks[piece] = ids = b"".join(map(self._words.__getitem__, words))
            self._held += len(piece) + len(ids) + ENTRY_BYTES
        return [b"".join(self._chunks[p] if whole else self._words[p] for p, whole in plan) for plan in plans]

    def decode_all(self, encoded: list[bytes]) -> list[str]:
        """The text of each sequence of ids, special tokens included."""
        token = self._tokens.__getitem__
        return [" ".join(map(token, np.frombuffer(ids, dtype="<u4").tolist())) for ids in encoded]

    def _cut(self, text: str) -> list[tuple[str, bool]]:
        """The text as chunk interiors (``True``) and the words across the joins (``False``)."""
        plan: list[tuple[str, bool]] = []
        start = 0
        across = ""
        for end in chunk_ends(text).tolist():
            chunk = text[start:end]
            start = end
            first, last = white_space_ends(chunk)
            if first < 0:
                across += chunk
                continue
            plan += [(across + chunk[:first], False), (chunk[first : last + 1], True)]
            across = chunk[last + 1 :]
        plan.append((across, False))
        return plan

    def _learn(self, words: set[str]) -> None:
        fresh = list(words)
        for word, encoding in zip(fresh, self._library.encode_batch_fast(fresh, add_special_tokens=False)):
            self._words[word] = ids = np.array(encoding.ids, dtype="<u4").tobytes()
            self._held += len(word) + len(ids) + ENTRY_BYTES


def white_space_ends(chunk: str) -> tuple[int, int]:
    """First and last space or line break of a chunk, or -1 and -1."""
    found = [at for at in (chunk.find(" "), chunk.find("\n")) if at >= 0]
    return (min(found), max(chunk.rfind(" "), chunk.rfind("\n"))) if found else (-1, -1)


def split_words(piece: str) -> list[str]:
    if any(mark in piece for mark in SEPARATORS):
        return piece.replace("\n", " ").split(" ")
    return piece.split()


@lru_cache(maxsize=2)
def encoder_for(vocabulary: str) -> ChunkEncoder:
    """The parsed vocabulary, which a Python worker keeps; encode with a ``fresh`` copy of it."""
    return ChunkEncoder(vocabulary)


def encode_documents(documents: DataFrame, vocabulary_path: str, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``decoded`` to each row.

    ``token_ids`` is binary: ids as little-endian unsigned 32-bit integers, the layout that
    training jobs map into memory. ``decoded`` is the text the ids stand for. Every row is
    kept. NULL and empty texts have no ids and decode to an empty text. Columns that already
    have one of the three names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = encoder_for(shared.value).fresh()

        def derive(texts: Texts):
            encoded = encoder.encode_all(texts)
            return [len(ids) // 4 for ids in encoded], encoded, encoder.decode_all(encoded)

        return derive

    return add_text_columns(documents, "n_tokens long, token_ids binary, decoded string", start, text)


def run_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    encoded = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
