"""Remove passages that already occur in an earlier document, by refining buckets of equal byte strings.

A bucket's identifier stands for its bytes, so equal identifiers mean equal strings. The first
buckets hold equal q-grams. Each refinement tells a place's bucket apart by the bucket at a
later offset, and the next one reuses the identifiers that came out, until they cover whole
strings (17, 33 and 50 bytes for strings of 50). Three measures keep what is sent far below
one entry for each byte:

* In each string the q-gram with the least identifier is its anchor. Neighbouring strings with
  the same anchor form one segment, and segments with equal bytes are settled at once: all but
  the earliest document's repeat.
* Every string of a segment holds the refined bucket that ends with its anchor or the one that
  begins with it. Strings are refined to their full length only where such a bucket holds
  different segments; the bytes around the anchor travel for that, as they take less than an
  identifier for each string.
* Before entries leave a task, equal ones are reduced to the earliest document, so a passage
  that every document has stays small.

Entries travel in packed arrays, many to a row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.words import RollingHash, TextSlice, byte_codes, limit_batches, mix, text_slices

#: Bytes of text for each group of documents and for each group of buckets.
HOME_BYTES, PART_BYTES = 8 << 20, 16 << 20
#: Slices of text whose entries are reduced and sent together.
SLICES_SENT = 32
_PLACE_BITS = np.uint64(36)
_PLACE = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
_LAST_ID = np.iinfo(np.int64).max
#: What is known of an entry: the segment repeats, its strings up to or from the anchor need refining, the string repeats.
REPEATED, OPEN_BEFORE, OPEN_AFTER, STRING_REPEATED = range(4)
_ENTRIES = "known boolean, target int, kind byte, ids binary, codes binary, sides binary"
#: Bytes that are sent of a refined bucket. Buckets that look alike by chance only cause more refining.
_SIDE_BYTES = 3


class Steps(NamedTuple):
    """Bytes of the first buckets' strings, and the later offsets that refine them in turn."""

    gram: int
    first: int
    second: int


class Segments(NamedTuple):
    """First and last string start, anchor, row, the anchor's bucket, the refined buckets on both sides of it, and the segment's identifier."""

    first: np.ndarray
    last: np.ndarray
    anchor: np.ndarray
    row: np.ndarray
    bucket: np.ndarray
    sides: np.ndarray
    code: np.ndarray


def steps_to(length: int) -> Steps:
    """Two refinements that lead to strings of ``length`` bytes without leaving a gap."""
    gram = -(-length // 3)
    first = (length - gram) // 2
    return Steps(gram, first, length - gram - first)


def refined(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Each place's bucket, told apart by the bucket ``offset`` places later."""
    return mix(buckets[: len(buckets) - offset] * np.uint64(3) + mix(buckets[offset:]))


def _pack_ids(ids: np.ndarray) -> bytes:
    """Differences between neighbours, byte by byte in planes, which compress well."""
    return np.diff(ids, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack_ids(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64)[:, 0])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def identifiers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place, the first bucket, the refined one, and that of the whole string of ``length`` bytes."""
    steps = steps_to(length)
    at = np.arange(len(data) - steps.gram + 1)
    grams = RollingHash(byte_codes(data)).of(at, at + steps.gram)
    pairs = refined(grams, steps.first)
    return grams, pairs, refined(pairs, steps.second)


def segments_of(part: TextSlice, length: int) -> tuple[Segments, np.ndarray]:
    """Cut the strings of ``length`` bytes of every row into segments with a common anchor; also each string's identifier."""
    steps, size = steps_to(length), len(part.data)
    none = np.zeros(0, np.int64)
    nothing = Segments(none, none, none, none, none.astype(np.uint64), np.zeros((0, 2, _SIDE_BYTES), np.uint8), none.astype(np.uint64))
    if size < length:
        return nothing, nothing.code
    grams, pairs, strings = identifiers(part.data, length)
    at = np.arange(len(grams))
    anchors = _sliding_minimum((grams & ~_PLACE) | at.astype(np.uint64), length - steps.gram + 1) & _PLACE
    row_size = np.diff(part.bounds)
    row = np.repeat(np.arange(len(row_size)), row_size)[: len(anchors)]
    start = np.flatnonzero(at[: len(anchors)] + length <= part.bounds[1:][row])
    if not len(start):
        return nothing, strings
    new = np.ones(len(start), dtype=bool)
    new[1:] = (anchors[start[1:]] != anchors[start[:-1]]) | (row[start[1:]] != row[start[:-1]])
    first = start[new]
    last = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1]
    anchor = anchors[first].astype(np.int64)
    code = mix(strings[first] * np.uint64(3) + mix(strings[last] + (last - first).astype(np.uint64)))
    # A side that no string of the segment holds gets the segment's own identifier, which is like no other.
    before = np.where(first <= anchor - steps.first, pairs[np.maximum(anchor - steps.first, 0)], code)
    after = np.where(last > anchor - steps.first, pairs[np.minimum(anchor, len(pairs) - 1)], code)
    sides = np.stack([before, after], axis=1).view(np.uint8).reshape(-1, 2, 8)[:, :, :_SIDE_BYTES]
    return Segments(first, last, anchor, row[first], grams[anchor], sides, code), strings


def _home(ids: np.ndarray, homes: int) -> np.ndarray:
    return (mix(ids.view(np.uint64)) % np.uint64(homes)).astype(np.int32)


def _part(codes: np.ndarray, parts: int) -> np.ndarray:
    return (mix(codes) % np.uint64(parts)).astype(np.int32)


def _rows(
    known: bool, kind: int, target: np.ndarray, ids: np.ndarray, codes: np.ndarray, sides: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    """One row for each target, with its entries packed; entries that are yet to be settled bring their sides or the bytes around their anchor."""
    if not len(ids):
        return
    order = np.argsort(target, kind="stable")
    target, ids, codes = target[order], ids[order], codes[order]
    sides = np.zeros(0, np.uint8) if sides is None else sides[order]
    cuts = np.flatnonzero(np.diff(target, prepend=-1))
    bounds = np.append(cuts, len(target))
    packed = [(_pack_ids(ids[a:b]), codes[a:b].tobytes(), sides[a:b].tobytes()) for a, b in zip(bounds, bounds[1:])]
    size = len(cuts)
    yield pa.record_batch(
        [
            pa.array([known] * size), pa.array(target[cuts].astype(np.int32)), pa.array(np.full(size, kind, np.int8)),
            *(pa.array(column, pa.binary()) for column in zip(*packed)),
        ],
        names=["known", "target", "kind", "ids", "codes", "sides"],
    )


def _first_owners(ids: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by code, then id; marks of each code's first entry, and of entries with a smaller id before them."""
    order = np.lexsort((ids, codes))
    sorted_codes, sorted_ids = codes[order], ids[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = sorted_codes[1:] != sorted_codes[:-1]
    least = sorted_ids[np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else sorted_ids
    return order, new, sorted_ids > least


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.zeros(0, np.int64), *map(_unpack_ids, table.column("ids").to_pylist())]
    codes = [np.zeros(0, np.uint64), *(np.frombuffer(c, np.uint64) for c in table.column("codes").to_pylist())]
    return np.concatenate(ids), np.concatenate(codes)


def _mine(ids: np.ndarray, codes: np.ndarray, own_ids: np.ndarray, own_codes: np.ndarray) -> np.ndarray:
    """Which own (id, code) pairs are among the given ones."""
    pair = lambda i, c: mix(mix(i.view(np.uint64)) + c)
    return np.isin(pair(own_ids, own_codes), pair(ids, codes))


def _told(known: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    return _unpacked(known.filter(pa.compute.equal(known.column("kind"), kind)))


class Ranges(NamedTuple):
    """First and last start of strings that need comparing, with the row and bucket of their segment."""

    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    bucket: np.ndarray

    def starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Every string start, and its row."""
        return _places(self.first, self.last - self.first + 1), np.repeat(self.row, self.last - self.first + 1)


def _places(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``size`` places from each first one on."""
    end = np.cumsum(size)
    return np.arange(end[-1] if len(end) else 0) + np.repeat(first - end + size, size)


def _open_ranges(segments: Segments, before: np.ndarray, after: np.ndarray, length: int) -> Ranges:
    """The strings that hold the refined bucket before or after the anchor, of the segments marked for each."""
    edge = segments.anchor - steps_to(length).first
    first = np.where(before, segments.first, np.maximum(segments.first, edge + 1))
    last = np.where(after, segments.last, np.minimum(segments.last, edge))
    some = (before | after) & (first <= last)
    return Ranges(first[some], last[some], segments.row[some], segments.bucket[some])


def _remains(part: TextSlice, covered: np.ndarray) -> list[tuple[int, int, int, bytes]]:
    """Size, removed bytes, removed runs and what is left of each row."""
    out = []
    for a, b in zip(part.bounds.tolist(), part.bounds[1:].tolist()):
        gone = covered[a:b]
        runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)) if b > a else 0
        out.append((b - a, int(gone.sum()), runs, part.data[a:b][~gone].tobytes() if runs else part.data[a:b].tobytes()))
    return out


def remove_repeated_passages(
    docs: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text", keep_bytes: bool = True
) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes which a document with a smaller id has too.

    Returns ``(id_column, n_bytes, n_removed, n_spans, kept_sha256)``, one row for each row of
    ``docs``, and ``kept`` (binary, as a cut may fall within a character) unless
    ``keep_bytes`` is off. Strings are compared in the texts as they come, so chains of copies
    all point to the first. A null text is empty. A null id counts as larger than any other;
    rows with the same id do not cut each other. Other columns are not read. An empty table
    gives an empty result.
    """
    if length < 2:
        raise ValueError("length must be at least 2")
    limit_batches(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST_ID)).alias("id"), F.col(text_column).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    homes, parts = int(total // HOME_BYTES) + 1, int(total // PART_BYTES) + 1

    @F.arrow_udf("int")
    def home_of(ids: pa.Array) -> pa.Array:
        return pa.array(_home(ids.to_numpy(zero_copy_only=False).astype(np.int64), homes))

    def claim_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> Iterator[pa.RecordBatch]:
            ids, codes, buckets, sides = map(np.concatenate, zip(*found))
            order, new, repeated = _first_owners(ids, codes)
            late, first = order[repeated], np.sort(order[new])
            yield from _rows(True, REPEATED, _home(ids[late], homes), ids[late], codes[late])
            yield from _rows(False, REPEATED, _part(buckets[first], parts), ids[first], codes[first], sides[first])

        found = []
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for part in text_slices(batch.column("text")):
                segments, _ = segments_of(part, length)
                found.append((ids[part.first : part.last][segments.row], segments.code, segments.bucket, segments.sides))
                if len(found) == SLICES_SENT:
                    yield from sent()
                    found.clear()
        if found:
            yield from sent()

    def settle_segments(table: pa.Table) -> pa.Table:
        ids, codes = _unpacked(table)
        order, new, repeated = _first_owners(ids, codes)
        late, different = order[repeated], order[new]
        found = [*_rows(True, REPEATED, _home(ids[late], homes), ids[late], codes[late])]
        sides = np.frombuffer(b"".join(table.column("sides").to_pylist()), np.uint8).reshape(-1, 2, _SIDE_BYTES)[different]
        for side, kind in enumerate((OPEN_BEFORE, OPEN_AFTER)):
            _, bucket, kinds = np.unique(sides[:, side] @ (1 << 8 * np.arange(_SIDE_BYTES)), return_inverse=True, return_counts=True)
            open_ = different[kinds[bucket] > 1]
            found += _rows(True, kind, _home(ids[open_], homes), ids[open_], codes[open_])
        return pa.Table.from_batches(found, schema=_schema())

    def settle_strings(table: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for owner, size, around in zip(*(table.column(name).to_pylist() for name in ("ids", "codes", "sides"))):
            size = np.frombuffer(size, np.uint64).astype(np.int64)
            start = _places(np.arange(len(size)) * width, size)
            found.append((np.repeat(_unpack_ids(owner), size), identifiers(np.frombuffer(around, np.uint8), length)[2][start]))
        ids, codes = map(np.concatenate, zip(*found))
        order, _, repeated = _first_owners(ids, codes)
        late = order[repeated]
        # Of a group of documents, the earliest is told; the group finds the string's later copies itself.
        _, told = np.unique(mix(codes[late]) + _home(ids[late], homes).astype(np.uint64), return_index=True)
        late = np.sort(late[told])
        return pa.Table.from_batches(_rows(True, STRING_REPEATED, _home(ids[late], homes), ids[late], codes[late]), schema=_schema())

    def undecided(texts: pa.Table, known: pa.Table) -> Iterator[tuple[TextSlice, np.ndarray, Segments, np.ndarray, Ranges]]:
        """Each slice with its rows' ids, its segments, all strings' identifiers, and the strings that need comparing."""
        ids, before, after = texts.column("id").to_numpy(), _told(known, OPEN_BEFORE), _told(known, OPEN_AFTER)
        for part in text_slices(texts.column("text")):
            segments, strings = segments_of(part, length)
            own = ids[part.first : part.last]
            marked = (_mine(*flags, own[segments.row], segments.code) for flags in (before, after))
            yield part, own, segments, strings, _open_ranges(segments, *marked, length)

    def claim_strings(texts: pa.Table, known: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros((0, width), np.uint8))]
        for part, own, _, _, ranges in undecided(texts, known):
            if len(ranges.row):
                size, step = ranges.last - ranges.first + 1, np.arange(width)
                around = part.data[np.minimum(ranges.first[:, None] + step, len(part.data) - 1)]
                around[step >= (size + length - 1)[:, None]] = 0
                found.append((own[ranges.row], size.astype(np.uint64), ranges.bucket, around))
        ids, sizes, buckets, around = map(np.concatenate, zip(*found))
        return pa.Table.from_batches(_rows(False, STRING_REPEATED, _part(buckets, parts), ids, sizes, around), schema=_schema())

    def cut(texts: pa.Table, known: pa.Table) -> pa.Table:
        rows, slices = [], list(undecided(texts, known))
        repeated, strings = _told(known, REPEATED), _told(known, STRING_REPEATED)
        compared = [ranges.starts() for *_, ranges in slices]
        owner = np.concatenate([np.zeros(0, np.int64), *(own[row] for (_, own, *_), (_, row) in zip(slices, compared))])
        codes = np.concatenate([np.zeros(0, np.uint64), *(codes[start] for (_, _, _, codes, _), (start, _) in zip(slices, compared))])
        late = _mine(*strings, owner, codes)
        order, _, after_own = _first_owners(owner, codes)
        late[order[after_own]] = True
        done = 0
        for (part, own, segments, *_), (start, _) in zip(slices, compared):
            change = np.zeros(len(part.data) + 1, dtype=np.int32)
            whole = _mine(*repeated, own[segments.row], segments.code)
            np.add.at(change, segments.first[whole], 1)
            np.add.at(change, segments.last[whole] + length, -1)
            start, done = start[late[done : done + len(start)]], done + len(start)
            np.add.at(change, start, 1)
            np.add.at(change, start + length, -1)
            rows += _remains(part, np.cumsum(change[:-1]) > 0)
        columns = list(zip(*rows)) or [[]] * 4
        digests = [hashlib.sha256(kept).hexdigest() for kept in columns[3]]
        arrays = [texts.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(digests, pa.string())]
        names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
        return pa.table([*arrays, pa.array(columns[3], pa.binary())] if keep_bytes else arrays, names=names + ["kept"] * keep_bytes)

    width = 2 * length - steps_to(length).gram
    texts = docs.withColumn("target", home_of("id"))
    claims = _kept(docs.mapInArrow(claim_segments, _ENTRIES))
    # Kept apart from the union, as a union of a kept union is computed anew.
    settled = _kept(claims.filter("not known").groupBy("target").applyInArrow(settle_segments, _ENTRIES))
    # Both steps over whole texts belong to one query, so that Spark shuffles the texts once.
    both = lambda flags: texts.groupBy("target").cogroup(flags.groupBy("target"))
    strings = both(settled.filter(F.col("kind") != REPEATED)).applyInArrow(claim_strings, _ENTRIES)
    known = claims.filter("known").unionByName(settled).unionByName(strings.groupBy("target").applyInArrow(settle_strings, _ENTRIES))
    result = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_bytes
    found = both(known).applyInArrow(cut, result)
    return found.withColumn("id", F.when(F.col("id") != _LAST_ID, F.col("id"))).withColumnRenamed("id", id_column)


def _kept(entries: DataFrame) -> DataFrame:
    """Compute a table once, before anything reads it, and keep it; lost parts are computed again."""
    entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
    entries.count()
    return entries


def _schema() -> pa.Schema:
    return pa.schema([("known", pa.bool_()), ("target", pa.int32()), ("kind", pa.int8()), ("ids", pa.binary()), ("codes", pa.binary()), ("sides", pa.binary())])
