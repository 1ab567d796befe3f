"""Whole texts of Arrow batches as byte arrays, their words and shingles as 64-bit hashes.

Everything here works on bounded blocks: a block holds about `BLOCK_BYTES` of text, or one longer
document. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1_000_000

_random = np.random.default_rng(20240501)
_BYTE_CODE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODE = _random.integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))

#: A-Z to a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Space, tab, line breaks, vertical tab and form feed part words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def text_blocks(batch: pa.RecordBatch, column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into blocks of rows; with each, all its text as UTF-8 bytes and the rows' offsets there."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """Hashes of any spans of one byte array, each in constant time; equal bytes have equal hashes."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        powers = np.full(len(data), _BASE)
        np.cumsum(_BYTE_CODE[data] * np.multiply.accumulate(powers), out=self.sums[1:])
        self.inverse = np.full(len(data) + 1, _BASE_INVERSE)
        self.inverse[:1] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each document the place of its first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(space[data], out=inside[1:-1])
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a document that begins right after another's last word
    starts[cuts] = ends[cuts] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """For each document its distinct shingles of so many lower-cased words, as sorted hashes.

    A document with fewer words has one shingle, all its words; one without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    codes = SpanHash(LOWER[data]).of(starts, ends)
    whole = np.zeros(max(0, len(codes) - words + 1), np.uint64)
    for place in range(words):
        whole += codes[place : place + len(whole)] * _PLACE_CODE[place]
    whole = mix(whole)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= words:
            found.append(np.unique(whole[a : b - words + 1]))
        else:
            found.append(mix((codes[a:b] * _PLACE_CODE[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else codes[:0])
    return found
