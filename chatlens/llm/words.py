"""Vectorised words and rolling hashes over Arrow text columns, shared by the text operators.

Texts are read as UTF-8 bytes straight from Arrow buffers and worked on in slices of
a quarter of a megabyte, so memory does not depend on how many rows a batch holds. Hashes are
64-bit; equal texts give equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 1 << 18
#: Rows of text that go to Python at a time. Spark and the worker each hold a whole batch, for every task that runs.
BATCH_ROWS = 1000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of a word: everything but space, tab, line feed, vertical tab, form feed, carriage return.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[32, 9, 10, 11, 12, 13]] = False
#: Bytes of a word: ASCII letters and digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class TextSlice(NamedTuple):
    """Rows `first` to `last` (exclusive) of a column; row r is data[bounds[r - first]:bounds[r - first + 1]]."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice in order: byte range, row within the slice, and hash of the lower-cased bytes."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to `BATCH_ROWS` rows, as texts are much wider than numbers; smaller ones stay."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def text_slices(texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole rows; a null counts as an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    if len(texts) == 0:
        return
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, last, whole[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: np.uint64) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(_INVERSE)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


class RollingHash:
    """Hashes of any ranges of a sequence of 64-bit codes, each in constant time."""

    def __init__(self, codes: np.ndarray) -> None:
        powers, self._inverse = _powers(1 << max(18, len(codes).bit_length()))
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def range_codes(symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ranges that do not overlap and are not empty, over symbols below 2**21.

    Each symbol is mixed with its place in the range before the sum. Unlike a rolling hash, whose value is a
    polynomial, this gives no two regular sequences the same value by construction.
    """
    size = end - start
    if not len(size):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(size) - size
    place = np.arange(first[-1] + size[-1]) - np.repeat(first, size)
    own = symbols[place + np.repeat(start, size)].astype(np.uint64)
    return mix(np.add.reduceat(mix((place.astype(np.uint64) + np.uint64(1)) << np.uint64(21) | own), first))


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


def words_of(part: TextSlice, word_bytes: np.ndarray = NOT_BLANK) -> Words:
    """Maximal runs of word bytes within each row, hashed with A-Z lower-cased."""
    inside = word_bytes[part.data]
    if not inside.any():
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    edges = np.zeros(len(inside) + 1, dtype=bool)
    edges[1:-1] = inside[1:] != inside[:-1]
    edges[part.bounds] = True
    cuts = np.flatnonzero(edges)
    keep = inside[cuts[:-1]]
    start, end = cuts[:-1][keep], cuts[1:][keep]
    row = np.searchsorted(part.bounds, start, side="right") - 1
    return Words(start, end, row, range_codes(_LOWER[part.data], start, end))


class Shingles(NamedTuple):
    """Hash of each run of words, and the first word and row it belongs to."""

    code: np.ndarray
    word: np.ndarray
    row: np.ndarray


def shingles_of(words: Words, length: int, rows: int) -> Shingles:
    """Every run of `length` consecutive words within a row; a row with fewer words has its whole sequence as one."""
    count = np.bincount(words.row, minlength=rows)
    last = np.cumsum(count)[words.row]
    place = np.arange(len(words.code))
    whole = (place + length <= last) | (place == last - count[words.row])
    word, row = place[whole], words.row[whole]
    return Shingles(RollingHash(words.code).of(word, np.minimum(word + length, last[whole])), word, row)


def lower_bytes(data: np.ndarray) -> bytes:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data].tobytes()
