"""Vectorised reading of many texts at once, as the UTF-8 bytes Arrow holds them in.

A batch of texts is one byte array and the offsets where each text begins.
Words and their hashes come from a few numpy passes over
the bytes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IS_CONTINUATION = (_BYTES & 0xC0) == 0x80

# odd, so that its powers have inverses modulo 2^64
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODE_OF_BYTE = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for work that makes Python objects of them."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class Texts(NamedTuple):
    """`data[offsets[i]:offsets[i + 1]]` are the bytes of text i."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte ranges of the words of all texts; text i has words `first[i]` to `first[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def chunks(texts: Texts, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Runs of whole texts of at most `limit` bytes, or one longer text, as (first row, past row, texts)."""
    row, n = 0, len(texts)
    while row < n:
        past = max(row + 1, int(np.searchsorted(texts.offsets, texts.offsets[row] + limit, "right")) - 1)
        offsets = texts.offsets[row : past + 1]
        yield row, past, Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0])
        row = past


def words_of(texts: Texts) -> Words:
    """Words are runs of anything but ASCII white space; none crosses from one text to the next."""
    inside = np.empty(len(texts.data) + 1, bool)
    np.logical_not(IS_SPACE[texts.data], out=inside[:-1])
    inside[-1] = False
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = texts.offsets[:-1]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    # a word ends before white space, or where the next word or text begins
    stops = ~inside
    stops[texts.offsets[1:]] = True
    stops = np.flatnonzero(stops)
    ends = stops[np.searchsorted(stops, starts, "right")]
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int = CHUNK_BYTES) -> np.ndarray:
    """64-bit polynomial hash of each byte range, equal for equal bytes; ranges rise and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        past = max(at + 1, int(np.searchsorted(ends, starts[at] + window, "right")))
        begin, end = int(starts[at]), int(ends[past - 1])
        powers = np.full(end - begin, _BASE, np.uint64)
        np.cumprod(powers, out=powers)
        powers *= _CODE_OF_BYTE[data[begin:end]]
        sums = np.zeros(end - begin + 1, np.uint64)
        np.cumsum(powers, out=sums[1:])
        left, right = starts[at:past] - begin, ends[at:past] - begin
        shift = np.full(int(left[-1]) + 1, _BASE_INVERSE, np.uint64)
        shift[0] = 1
        np.cumprod(shift, out=shift)
        hashes[at:past] = (sums[right] - sums[left]) * shift[left] + (right - left).astype(np.uint64)
        at = past
    return mix(hashes)
