"""Words of many texts at once, as 64-bit hashes, found on the UTF-8 bytes with numpy.

Both word rules in use separate words at ASCII characters only, and only A-Z change case.
Bytes are then enough: no part of a longer UTF-8 sequence is an ASCII byte. Two different
words share a hash about once in 2**64 pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed together: bounds the arrays besides the text itself.
HASHED_TOGETHER = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64 bits (one to one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_codes(separators: bytes) -> np.ndarray:
    """A 64-bit code for each byte: zero for separators, equal for both cases of a letter."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


# Words between white space: U+0020 and U+0009 to U+000D.
SPACED = byte_codes(b" \t\n\v\f\r")
# Words of ASCII letters and digits and of all characters from U+0080 on.
ALPHANUMERIC = byte_codes(bytes(b for b in range(128) if not chr(b).isalnum()))


def word_hashes(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in order, and the place of its text; NULL is empty."""
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    edges = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if not len(filled) or edges[0] == edges[-1]:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    letters = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    inside = (codes != 0)[letters]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = edges[:-1][edges[:-1] < len(letters)]
    opens[first] = inside[first]
    starts = np.flatnonzero(opens)
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + HASHED_TOGETHER)))
        end = starts[to] if to < len(starts) else len(letters)
        begin = starts[at:to] - starts[at]
        part = codes[letters[starts[at] : end]]
        place = np.arange(len(part)) - np.repeat(begin, np.diff(np.append(begin, len(part))))
        powers = np.cumprod(np.full(int(place.max()) + 1, BASE, np.uint64))
        hashes[at:to] = np.add.reduceat(part * powers[place], begin)
        at = to
    return mix(hashes), np.searchsorted(edges, starts, side="right") - 1


def cut_by_bytes(texts: pa.Array, most: int) -> list[tuple[int, int]]:
    """Ranges of neighbouring rows whose texts hold at most ``most`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    ranges, at = [], 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        ranges.append((at, to))
        at = to
    return ranges


def squeeze(values: np.ndarray) -> bytes:
    """An array as compressed bytes, led by its length in bytes.

    The first bytes of all numbers are stored together, then the second ones, and so on, so
    that small numbers take little room.
    """
    if not len(values):
        return b""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def expand(packed: bytes, kind: type) -> np.ndarray:
    """The array that ``squeeze`` packed."""
    if not packed:
        return np.empty(0, kind)
    size = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], decompressed_size=size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, an order that sorts the keys, and where each distinct key starts in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.empty(0, np.int64)
    return ordered[starts], order, starts
