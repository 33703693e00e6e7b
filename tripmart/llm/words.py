"""Word tokens of whole Arrow text columns, as byte ranges and 64-bit hashes.

A text column is one run of UTF-8 bytes, so words of many documents are found at once by
table lookup and hashed with prefix sums. Hashes are equal for equal words (after A-Z is
lower-cased) on every machine. Callers that need certainty compare the bytes of hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes whose hashes are computed together; bounds the memory of the eight-byte sums.
PIECE_BYTES = 1 << 20
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def byte_codes(separators: bytes) -> np.ndarray:
    """A code per byte: 0 for separators, else one more than the byte with A-Z lower-cased."""
    codes = np.arange(1, 257, dtype=np.uint16)
    codes[ord("A") : ord("Z") + 1] += 32
    codes[list(separators)] = 0
    return codes.astype(np.uint8)  # byte 255 never occurs in UTF-8


#: Words between white space.
SPACED = byte_codes(b" \t\n\x0b\x0c\r")
#: Words of digits, letters and all characters beyond ASCII.
ALPHANUMERIC = byte_codes(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_STEP, PIECE_BYTES), _powers(_STEP_INVERSE, PIECE_BYTES)


@dataclass
class Words:
    """Words of some texts: byte ranges in `data`, hashes, and each text's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The index of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; a null text is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, codes: np.ndarray = SPACED) -> Words:
    data, offsets = text_bytes(texts)
    coded = codes[data]
    inside = np.zeros(len(data) + 2, np.bool_)
    inside[1:-1] = coded != 0
    edge = np.zeros(len(data) + 1, np.bool_)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + PIECE_BYTES, "right")))
        a, b = int(starts[i]), int(ends[j - 1])
        fits = b - a <= PIECE_BYTES
        up, down = (_UP, _DOWN) if fits else (_powers(_STEP, b - a), _DOWN)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(coded[a:b] * up[: b - a], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - a] - sums[starts[i:j] - a]) * down[starts[i:j] - a]
        i = j
    return Words(data, starts, ends, mixed(hashes), np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive words, at the run's first word."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    last = len(hashes) - n + 1
    out = hashes[:last].copy()
    for k in range(1, n):
        out *= np.uint64(_STEP)
        out += hashes[k : k + last]
    return mixed(out)


def text_slices(batch: pa.RecordBatch, column: int, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about max_bytes of text each, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    i = 0
    while i < len(batch):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j
