"""Hashed words and word n-grams of text columns, computed on whole Arrow batches with numpy.

The text operators compare words, not characters.  A batch's UTF-8 buffer is
cut into words and every word is hashed to 64 bits in a few vector passes, so
no Python object is made per word.  Working memory is bounded by ``SLICE``
bytes of text, or by one document where that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 17
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys, so that any of them can serve as a random number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LETTERS = bytes(b >= 128 or chr(b).isalnum() for b in range(256))
_NOT_BLANK = bytes(b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256))
_LOWER_A_TO_Z = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


@dataclass
class Words:
    """Hashes of consecutive documents' words; document ``i`` has ``keys[bounds[i]:bounds[i + 1]]``."""

    keys: np.ndarray
    bounds: np.ndarray
    first_row: int
    spans: tuple[bytes, np.ndarray, np.ndarray] | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def of(self, i: int) -> np.ndarray:
        return self.keys[self.bounds[i]: self.bounds[i + 1]]

    def prefixes(self, size: int) -> np.ndarray:
        """A hash of each word's first ``size`` bytes."""
        raw, at, sizes = self.spans
        return hash_spans(raw, at, np.minimum(sizes, size))

    def suffixes(self, size: int) -> np.ndarray:
        """A hash of each word's last ``size`` bytes."""
        raw, at, sizes = self.spans
        return hash_spans(raw, at + np.maximum(sizes - size, 0), np.minimum(sizes, size))


def hashed_words(texts: pa.Array, blank_separated: bool = False) -> Iterator[Words]:
    """The words of every text, in slices of whole documents; a null text has none.

    By default words are runs of letters and digits in any case, and each
    Chinese, Japanese or Korean character is a word.  With ``blank_separated``
    they are runs of anything but ASCII white space, with A-Z in lower case.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not blank_separated:
        texts = pc.utf8_lower(texts)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + SLICE, "right")) - 1)
        stop = min(stop, len(texts))
        spans, bounds = _slice_words(data[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row], blank_separated)
        yield Words(hash_spans(*spans), bounds, row, spans)
        row = stop


def _slice_words(data: np.ndarray, ends: np.ndarray, blank_separated: bool) -> tuple[tuple, np.ndarray]:
    raw = data.tobytes()
    if blank_separated:
        raw = raw.translate(_LOWER_A_TO_Z)
    inside = np.frombuffer(bytearray(raw.translate(_NOT_BLANK if blank_separated else _LETTERS) + b"\0"), bool)
    first = np.zeros(len(inside), bool)
    first[ends[:-1]] = True
    if not blank_separated:
        # Characters under the lead bytes C2 and E2 are signs and punctuation of two and three bytes.
        for lead, size in ((0xC2, 2), (0xE2, 3)):
            signs = np.flatnonzero(data == lead)
            for k in range(size):
                inside[signs + k] = False
        first[:-1] |= (data >= 0xE3) & (data <= 0xED)
    first[1:] |= ~inside[:-1]
    first &= inside
    at = np.flatnonzero(first)
    size = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1 - at
    return (raw, at, size), np.searchsorted(at, ends)


def hash_spans(raw: bytes, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of each span of ``raw``, read eight bytes at a time."""
    eight = np.ndarray((len(raw) + 1,), "<u8", raw + bytes(8), strides=(1,))
    keys = size.astype(np.uint64) * _STEP
    rest = slice(None)
    while len(at):
        keys[rest] = mix(keys[rest] ^ (eight[at] & _FIRST_BYTES[np.minimum(size, 8)]))
        more = np.flatnonzero(size > 8)
        rest = more if isinstance(rest, slice) else rest[more]
        at, size = at[more] + 8, size[more] - 8
    return keys


def grams(words: Words, size: int) -> Words:
    """Hashes of every run of ``size`` words; a text with fewer words has one run of all of them."""
    n = len(words.keys)
    counts = np.diff(words.bounds)
    last = np.repeat(words.bounds[1:], counts)
    place = np.arange(n)
    keys = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        keys *= _STEP
        keys[: n - k] += np.where(place[: n - k] + k < last[: n - k], words.keys[k:], np.uint64(0))
    kept = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    within = place - np.repeat(words.bounds[:-1], counts)
    return Words(mix(keys[within < np.repeat(kept, counts)]), np.append(0, np.cumsum(kept)), words.first_row)
