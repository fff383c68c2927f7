"""Benchmark decontamination: find word windows of benchmark texts in documents and cut them out.

The normalised windows of the benchmark are hashed, sorted and sent to every task. Each
document's windows are looked up there, and every hit is confirmed by comparing the words
themselves. A benchmark larger than one block is sent in several blocks, each scanned in
turn, so what a task holds is bounded and nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.words import ALPHANUMERIC, RollingHash, TextSlice, Words, limit_batches, lower_bytes, text_slices, words_of

#: Bytes of benchmark text held by a task at a time; windows take about four times as much.
BLOCK_BYTES = 16 << 20
_FILTER_BITS = np.uint64(22)
_RUNS = pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())]))
_FOUND = "struct<n_words:bigint, n_hit:bigint, items:array<bigint>, runs:array<struct<first:int, stop:int>>>"
_FOUND_AND_TEXT = f"{_FOUND[:-1]}, text:string>"


class Windows(NamedTuple):
    """Benchmark windows sorted by hash: item, and the window's place in the joined words of all items."""

    lengths: list[int]
    code: np.ndarray
    item: np.ndarray
    start: np.ndarray
    end: np.ndarray
    joined: bytes
    seen: np.ndarray


def _joined_words(part: TextSlice, words: Words) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Lower-cased words with one space between them, and where each starts and ends in that text."""
    length = words.end - words.start
    start = np.cumsum(length + 1) - length - 1
    lower = lower_bytes(part.data)
    return b" ".join(lower[s:e] for s, e in zip(words.start.tolist(), words.end.tolist())), start, start + length


def benchmark_windows(items: list[int | None], texts: list[str | None], length: int) -> Windows:
    """Every run of ``length`` words of each text; the whole text where it has fewer words, but not none."""
    columns: list[tuple[np.ndarray, ...]] = []
    pieces: list[bytes] = []
    shift = 0
    for part in text_slices(pa.array(texts, pa.string())):
        words = words_of(part, ALPHANUMERIC)
        if not len(words.code):
            continue
        joined, start, end = _joined_words(part, words)
        count = np.bincount(words.row, minlength=part.last - part.first)
        last = np.cumsum(count)[words.row]
        place = np.arange(len(words.code))
        first = np.flatnonzero((place + length <= last) | (place == last - count[words.row]))
        stop = np.minimum(first + length, last[first])
        columns.append((RollingHash(words.code).of(first, stop), words.row[first] + part.first, start[first] + shift, end[stop - 1] + shift, stop - first))
        pieces.append(joined)
        shift += len(joined) + 1
    code, item, start, end, size = (np.concatenate(c) for c in zip(*columns)) if columns else (np.zeros(0, np.int64),) * 5
    code = code.astype(np.uint64)
    order = np.argsort(code, kind="stable")
    seen = np.zeros(1 << int(_FILTER_BITS), dtype=bool)
    seen[code >> (np.uint64(64) - _FILTER_BITS)] = True
    ids = np.array([-1 if i is None else k for k, i in enumerate(items)], dtype=np.int64)
    return Windows(sorted(set(size.tolist())), code[order], ids[item[order]], start[order], end[order], b" ".join(pieces), seen)


def _mark(part: TextSlice, words: Words, windows: Windows, change: np.ndarray, found: dict[int, set[int]]) -> None:
    """Open and close a count in ``change`` at the ends of each confirmed window, and note its items by row."""
    rolling = RollingHash(words.code)
    last = np.cumsum(np.bincount(words.row, minlength=part.last - part.first))[words.row]
    joined = None
    for length in windows.lengths:
        first = np.flatnonzero(np.arange(len(words.code)) + length <= last)
        code = rolling.of(first, first + length)
        likely = windows.seen[code >> (np.uint64(64) - _FILTER_BITS)]
        first, code = first[likely], code[likely]
        low, high = np.searchsorted(windows.code, code, "left"), np.searchsorted(windows.code, code, "right")
        for at in np.flatnonzero(high > low).tolist():
            joined = joined or _joined_words(part, words)
            text, start, end = joined
            word = first[at]
            own = text[start[word] : end[word + length - 1]]
            for k in range(low[at], high[at]):
                if windows.joined[windows.start[k] : windows.end[k]] == own:
                    change[word] += 1
                    change[word + length] -= 1
                    found.setdefault(int(words.row[word]), set()).add(int(windows.item[k]))


def _runs(hit: np.ndarray, first_word: np.ndarray) -> dict[int, list[dict[str, int]]]:
    """Maximal runs of hit words by row, counted from each row's first word."""
    edges = np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))
    starts = np.union1d(np.flatnonzero(edges == 1), first_word[:-1][np.append(hit, False)[first_word[:-1]]])
    row = np.searchsorted(first_word, starts, side="right") - 1
    stops = np.minimum(np.flatnonzero(edges == -1)[np.searchsorted(np.flatnonzero(edges == -1), starts, side="right")], first_word[row + 1])
    out: dict[int, list[dict[str, int]]] = {}
    for r, start, stop in zip(row.tolist(), (starts - first_word[row]).tolist(), (stops - first_word[row]).tolist()):
        out.setdefault(r, []).append({"first": start, "stop": stop})
    return out


def _without_runs(part: TextSlice, words: Words, first_word: np.ndarray, runs: dict[int, list[dict[str, int]]]) -> list[bytes | None]:
    """Each row's text with a line break in place of each run; none for rows without runs."""
    out: list[bytes | None] = [None] * (part.last - part.first)
    for row, cut in runs.items():
        at, kept = part.bounds[row], []
        for run in cut:
            kept.append(part.data[at : words.start[first_word[row] + run["first"]]].tobytes())
            at = words.end[first_word[row] + run["stop"] - 1]
        out[row] = b"\n".join([*kept, part.data[at : part.bounds[row + 1]].tobytes()])
    return out


def _scanner(sent, with_text: bool):
    """Column function that adds one block's hits to those found so far, and on request cuts all of them out."""

    @F.arrow_udf(_FOUND_AND_TEXT if with_text else _FOUND)
    def scan(column: pa.Array, before: pa.Array) -> pa.Array:
        ids, windows = sent.value
        n_words, n_hit, items, runs, texts = [], [], [], [], []
        for part in text_slices(column):
            rows = part.last - part.first
            words = words_of(part, ALPHANUMERIC)
            total = np.bincount(words.row, minlength=rows)
            first_word = np.concatenate(([0], np.cumsum(total)))
            change = np.zeros(len(words.code) + 1, dtype=np.int64)
            found: dict[int, set[int]] = {}
            _mark(part, words, windows, change, found)
            earlier = before.slice(part.first, rows).to_pylist()
            for row, old in enumerate(earlier):
                for run in old["runs"] if old else ():
                    change[first_word[row] + run["first"]] += 1
                    change[first_word[row] + run["stop"]] -= 1
            hit = np.cumsum(change[:-1]) > 0
            by_row = _runs(hit, first_word)
            n_words.append(total)
            n_hit.append(np.bincount(words.row[hit], minlength=rows))
            runs += [by_row.get(r, []) for r in range(rows)]
            if with_text:
                texts += _without_runs(part, words, first_word, by_row)
            items += [sorted({ids[i] for i in found.get(r, ()) if i >= 0} | set(old["items"] if old else ())) for r, old in enumerate(earlier)]
        flat = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (n_words, n_hit)]
        fields = {"n_words": pa.array(flat[0]), "n_hit": pa.array(flat[1]), "items": pa.array(items, pa.list_(pa.int64())), "runs": pa.array(runs, _RUNS)}
        if with_text:
            fields["text"] = pa.array(texts, pa.binary()).cast(pa.string())
        return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))

    # Else a filter on the result would scan each text once for itself and once for what follows, in workers of their own.
    return scan.asNondeterministic() if with_text else scan


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[int | None], list[str | None], bool]]:
    """Ids and texts of one block after another, and whether it is the last."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    for block in range(blocks):
        rows = benchmark.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield [r["item"] for r in rows], [r["text"] for r in rows], block == blocks - 1


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 10, item_column: str = "item_id",
    item_text_column: str = "text", block_bytes: int = BLOCK_BYTES, result: str = "overlap",
    with_text: bool = False,
) -> DataFrame:
    """Add to each document what it shares with the benchmark, as a struct column named ``result``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    A word is hit if it lies in an occurrence of ``window`` consecutive words of a benchmark
    text, or of the whole text if that has fewer. Fields: ``n_words``, ``n_hit``, ``items``
    (distinct ids found, in order; a benchmark text with a null id is looked for but not
    listed) and ``runs`` (maximal runs of hit words, as word positions from 0, ``stop``
    exclusive); ``with_text`` adds ``text``, with a line break in place of each run, or null
    where nothing is hit. A null or empty text has no words. An empty benchmark hits nothing. All
    columns of ``docs`` stay, except one already named ``result``, which is replaced.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession
    limit_batches(spark)
    rows = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    found = F.lit(None).cast(_FOUND)
    for items, texts, last in _blocks(rows, block_bytes):
        sent = spark.sparkContext.broadcast((items, benchmark_windows(items, texts, window)))
        found = _scanner(sent, with_text and last)(F.col(text_column), found)
    return docs.withColumn(result, found)


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, most: float = 0.5, text_column: str = "text", **options) -> DataFrame:
    """Cut benchmark passages out of documents; a document with more than ``most`` of its words hit goes.

    Each run of hit words is replaced by one line break. Documents without hits are
    unchanged, null texts included. Options are those of ``benchmark_overlap``.
    """
    overlap = "benchmark_overlap"
    while overlap in docs.columns:
        overlap += "_"
    found = F.col(overlap)
    return (
        benchmark_overlap(docs, benchmark, text_column=text_column, result=overlap, with_text=True, **options)
        .filter(found["n_hit"] <= F.lit(most) * found["n_words"])
        .withColumn(text_column, F.coalesce(found["text"], F.col(text_column)))
        .drop(overlap)
    )
