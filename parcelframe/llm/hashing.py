"""Vectorised hashing of texts: words, word shingles and byte windows, without Python loops.

A text is a run of UTF-8 bytes. Each byte value maps to a random 64-bit number and a prefix sum
of these numbers, weighted by powers of an odd base, gives the hash of any byte range in constant
time (all arithmetic is modulo 2**64, where an odd base has an inverse).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_SEED = 20240229
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(_SEED).integers(1, 1 << 63, 256, dtype=np.uint64)
# A-Z hash like a-z, so words can be compared without regard to ASCII case.
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]
# Words are separated by the space and the control characters tab to carriage return.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int, kind: str = "up") -> np.ndarray:
    """``BASE**i`` (or its inverse for ``down``) for i below ``n``; grown by doubling and kept."""
    known = _powers[kind]
    if len(known) < n:
        step = BASE if kind == "up" else BASE_INVERSE
        full = np.full(1 << (n - 1).bit_length(), step, dtype=np.uint64)
        full[0] = 1
        known = _powers[kind] = np.multiply.accumulate(full)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


def prefix_hash(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Prefix sums from which :func:`range_hash` reads the hash of any byte range."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * powers(len(data)), out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(len(prefix), "down")[start])


def text_chunks(texts: list[str | None], limit: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: (index of the first text, bytes, offsets).

    A null text counts as an empty one. A space follows each text, so no word spans two texts.
    """
    first, parts, size = 0, [], 0
    for i, text in enumerate(texts):
        part = (text or "").encode("utf-8", "surrogatepass")
        parts.append(part)
        size += len(part) + 1
        if size >= limit or i == len(texts) - 1:
            data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
            offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
            yield first, data, offsets
            first, parts, size = i + 1, [], 0


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a chunk in order, and for each text the index of its first word."""
    space = IS_SPACE[data]
    word = ~space
    start = np.flatnonzero(word & np.concatenate(([True], space[:-1])))
    end = np.flatnonzero(space & np.concatenate(([False], word[:-1])))
    return range_hash(prefix_hash(data, FOLDED_CODES), start, end), np.searchsorted(start, offsets)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's shingles of ``words`` consecutive words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    weights = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for _, data, offsets in text_chunks(texts):
        hashes, first = word_hashes(data, offsets)
        rolled = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
        for k in range(words):
            rolled += hashes[k:k + len(rolled)] * weights[k]
        rolled = mix(rolled)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                yield mix((hashes[a:b] * weights[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.empty(0, np.uint64)
