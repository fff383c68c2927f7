"""N-gram Jaccard join: find texts whose word n-gram sets overlap, filtered by several token orders.

Two sets with Jaccard similarity of at least t share a token among the first
(1 - t) * size + 1 of each, whichever order the tokens are put in. A candidate pair
must therefore meet this under every one of several orders. All orders put rare
n-grams first, by frequency classes counted over the whole table, so passages that
many texts share do not make candidates; they differ in how equally rare ones are put.

Groups of copies never become pairs: equal sets are one node from the start, and each
posting list is first linked to a single hub. Only texts that these links leave in
different components are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.counting import packed, sum_counts
from chatlens.llm.groups import connected_components
from chatlens.llm.words import Shingles, limit_batches, mix, shingles_of, text_slices, words_of

#: Frequency counters; a fixed size, whatever the table's (4 MB as classes).
COUNTERS = 1 << 22
_COUNTER_PARTS = 64
_COUNTER_SHIFT = np.uint64(42)
#: Posting lists of n-grams in a higher frequency class (a power of two of rows) are spread by salt.
_WIDE_CLASS = 14
_SALTS = 64
_PLACES = 1 << 31
#: First tokens that one task sorts, about.
TASK_POSTINGS = 1 << 19
#: A set of this many n-grams is tried with a hub for each list they share.
_LISTS_PER_HUB = 40
#: Ids sent to every executor at most when texts are fetched; larger sets of ids are shuffled.
BROADCAST_IDS = 1_000_000


def _distinct_shingles(shingles: Shingles) -> Shingles:
    order = np.lexsort((shingles.code, shingles.row))
    code, row = shingles.code[order], shingles.row[order]
    new = np.ones(len(code), dtype=bool)
    new[1:] = (code[1:] != code[:-1]) | (row[1:] != row[:-1])
    return Shingles(code[new], shingles.word[order][new], row[new])


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, int, Shingles, np.ndarray]]:
    """Per slice of rows: first row, row count, distinct shingles by row then code, and set sizes."""
    for part in text_slices(texts):
        rows = part.last - part.first
        shingles = _distinct_shingles(shingles_of(words_of(part), words, rows))
        yield part.first, rows, shingles, np.bincount(shingles.row, minlength=rows)


def _set_by_set(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of one row after another."""
    for _, _, shingles, size in _sets(texts, words):
        yield from np.split(shingles.code, np.cumsum(size)[:-1])


def _set_codes(shingles: Shingles, rows: int) -> np.ndarray:
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles.code))))
    ends = np.searchsorted(shingles.row, np.arange(rows + 1))
    return mix(sums[ends[1:]] - sums[ends[:-1]] + (ends[1:] - ends[:-1]).astype(np.uint64)).view(np.int64)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """Set size and set code of each row; rows with equal sets have equal codes."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, shingles, size in _sets(batch.column("text"), words):
                yield pa.record_batch(
                    [batch.column("id").slice(first, rows), pa.array(size), pa.array(_set_codes(shingles, rows))],
                    names=["id", "size", "code"],
                )

    return docs.mapInArrow(profile, "id long, size long, code long")


def _frequency_classes(docs: DataFrame, words: int) -> np.ndarray:
    """Power of two of how many rows have an n-gram that falls on each counter."""
    width = COUNTERS // _COUNTER_PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for _, _, shingles, _ in _sets(batch.column("text"), words):
                spots, times = np.unique((shingles.code >> _COUNTER_SHIFT).astype(np.int64), return_counts=True)
                counts[spots] += times.astype(np.uint32)
        if counts.any():
            parts = counts.reshape(_COUNTER_PARTS, width)
            yield pa.record_batch(
                [pa.array(map(str, range(_COUNTER_PARTS)), pa.string()), pa.array([packed(p) for p in parts], pa.binary())],
                names=["part", "counts"],
            )

    def as_classes(total: np.ndarray) -> bytes:
        return np.ceil(np.log2(np.maximum(total, 1))).astype(np.uint8).tobytes()

    classes = np.zeros((_COUNTER_PARTS, width), dtype=np.uint8)
    for row in sum_counts(docs.mapInArrow(count, "part string, counts binary"), width, _COUNTER_PARTS, as_classes).collect():
        classes[int(row["part"])] = np.frombuffer(row["counts"], dtype=np.uint8)
    return classes.reshape(-1)


def _ranks(codes: np.ndarray, order: int) -> np.ndarray:
    """How one order puts n-grams of the same frequency class."""
    return mix(codes ^ np.uint64(0x5851F42D4C957F2D * (order + 1) % (1 << 64)))


def _prefix_length(size: np.ndarray, threshold: float) -> np.ndarray:
    return (size - np.ceil(threshold * size - 1e-9)).astype(np.int64) + 1


def _prefix(codes: np.ndarray, classes: np.ndarray, order: int, threshold: float) -> np.ndarray:
    """First tokens of one set under one order."""
    by = np.lexsort((_ranks(codes, order), classes[(codes >> _COUNTER_SHIFT).astype(np.int64)]))
    return codes[by[: _prefix_length(np.array(len(codes)), threshold)]]


def _postings(docs: DataFrame, words: int, threshold: float, sent) -> DataFrame:
    """The first tokens of every set under the first order, with set code, set size and place in the order.

    Size and place share a number, as this is the largest table that is shuffled.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = sent.value
        for batch in batches:
            for _, rows, shingles, size in _sets(batch.column("text"), words):
                codes = _set_codes(shingles, rows)
                rarity = classes[(shingles.code >> _COUNTER_SHIFT).astype(np.int64)]
                by = np.lexsort((_ranks(shingles.code, 0), rarity, shingles.row))
                row = shingles.row[by]
                place = np.arange(len(by)) - (np.cumsum(size) - size)[row]
                keep = place < _prefix_length(size, threshold)[row]
                token, row, place = by[keep], row[keep], place[keep]
                wide = rarity[token] > _WIDE_CLASS
                yield pa.record_batch(
                    [
                        pa.array(shingles.code[token].view(np.int64)),
                        pa.array(codes[row]),
                        pa.array(np.where(wide, -1, 1) * (size[row] * _PLACES + place + 1)),
                    ],
                    names=["token", "code", "spot"],
                )

    return docs.mapInArrow(prefixes, "token long, code long, spot long")


def _shared_postings(postings: DataFrame, tasks: int) -> DataFrame:
    """Postings whose token another set has too, once per set. Very long lists are spread and kept whole.

    They are dealt to a number of tasks that follows theirs, so that each sorts a few of them at a time.
    """
    wide, spot = F.col("spot") < 0, F.abs("spot") - 1
    by_code = Window.partitionBy("token", "salt").orderBy("code")
    return (
        postings.withColumn("salt", F.when(wide, F.pmod("code", F.lit(_SALTS))).otherwise(0)).repartition(tasks, "token", "salt")
        .withColumn("before", F.first("code").over(by_code.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("after", F.lead("code").over(by_code))
        .filter((F.col("after").isNull() | (F.col("after") != F.col("code"))) & (wide | (F.col("before") != F.col("code")) | F.col("after").isNotNull()))
        .select("token", "code", F.floor(spot / _PLACES).alias("size"), (spot % _PLACES).alias("place"))
    )


def _can_reach(threshold: float):
    """Whether what follows the shared token in both sets is enough for the overlap they need."""
    need = F.lit(threshold / (1 + threshold)) * (F.col("a.size") + F.col("b.size")) - F.lit(1e-6)
    return F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place")) >= need


def _hub_pairs(shared: DataFrame, threshold: float) -> DataFrame:
    """Each list's sets paired with one hub of the list, where several lists say so.

    The hub is the set with the fewest rarer n-grams of its own, such as the original of a group
    of changed copies. These pairs only serve to join up groups early, so chance meetings in
    single lists are left out.
    """
    hubs = shared.groupBy("token").agg(F.min(F.struct("place", "code", "size")).alias("hub")).select("token", "hub.*")
    return (
        shared.alias("a").join(hubs.alias("b"), "token")
        .filter(F.col("a.code") != F.col("b.code"))
        .filter(F.least("a.size", "b.size") >= F.lit(threshold) * F.greatest("a.size", "b.size") - F.lit(1e-6))
        .groupBy(F.least("a.code", "b.code").alias("a"), F.greatest("a.code", "b.code").alias("b"))
        .agg(F.count("*").alias("lists"), F.max("a.size").alias("size"))
        .filter(F.col("lists") * _LISTS_PER_HUB >= F.col("size"))
        .select("a", "b")
    )


def _open_pairs(shared: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets that share a prefix token but are in different components."""
    labelled = shared.join(labels.withColumnRenamed("node", "code"), "code", "left").withColumn("label", F.coalesce("label", "code"))
    mixed = labelled.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low != high").select("token")
    lists = labelled.join(mixed, "token").checkpoint()
    return (
        lists.alias("a").join(lists.alias("b"), F.col("a.token") == F.col("b.token"))
        .filter("a.code < b.code and a.label != b.label").filter(_can_reach(threshold))
        .select(F.col("a.code").alias("a"), F.col("b.code").alias("b"))
        .distinct()
    )


def _verified(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, words: int, threshold: float, orders: int, sent) -> DataFrame:
    """The pairs that share a prefix token under the other orders too and whose exact overlap reaches the threshold."""
    pairs = pairs.checkpoint()
    wanted = pairs.select(F.col("a").alias("code")).union(pairs.select("b")).distinct()
    ids = profiles.join(wanted, "code").groupBy("code").agg(F.min("id").alias("id")).select("id").distinct().checkpoint()
    texts = docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id", "left_semi")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, shingles, _ in _sets(batch.column("text"), words):
                yield pa.record_batch([pa.array(_set_codes(shingles, rows)), batch.column("text").slice(first, rows)], names=["code", "text"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(*(_set_by_set(batch.column(side), words) for side in ("left", "right"))):
                likely = all(
                    np.isin(_prefix(x, sent.value, order, threshold), _prefix(y, sent.value, order, threshold)).any()
                    for order in range(1, orders)
                )
                both = len(np.intersect1d(x, y, assume_unique=True)) if likely else 0
                keep.append(likely and both >= threshold * (len(x) + len(y) - both) - 1e-9)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Texts travel, not their sets: hashes do not compress.
    sets = texts.mapInArrow(coded, "code long, text string").dropDuplicates(["code"])
    return (
        pairs.join(sets.select(F.col("code").alias("a"), F.col("text").alias("left")), "a")
        .join(sets.select(F.col("code").alias("b"), F.col("text").alias("right")), "b")
        .select("a", "b", "left", "right")
        .mapInArrow(similar, "a long, b long")
        .checkpoint()
    )


def similar_text_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, threshold: float = 0.8, orders: int = 3
) -> DataFrame:
    """Group texts that are linked by word n-gram Jaccard similarity of at least ``threshold``.

    Returns ``(id_column, n_shingles, component_id)``, one row for each row of ``docs``:
    the number of distinct ``words``-grams (A-Z lower-cased; a text with fewer words has
    its whole sequence as one), and the smallest id reachable over links, its own included.
    A null, empty or blank text has no n-grams and stands alone. Rows that repeat an id
    count as one document having all their texts. A null id gets a null component.
    Other columns of ``docs`` are not read. An empty table gives an empty result.
    """
    if not 0 < threshold <= 1 or words < 1 or orders < 1:
        raise ValueError("threshold must be in (0, 1], words and orders at least 1")
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    profiles = _profiles(docs, words).persist()
    sent = docs.sparkSession.sparkContext.broadcast(_frequency_classes(docs, words))
    tokens, rows = profiles.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    tasks = int(((1 - threshold) * tokens + rows) // TASK_POSTINGS) + 1
    # The largest table by far: on disk it leaves the executors' memory to the joins over it.
    shared = _shared_postings(_postings(docs, words, threshold, sent), tasks).persist(StorageLevel.DISK_ONLY)
    verified = lambda pairs: _verified(pairs, docs, profiles, words, threshold, orders, sent)
    links = verified(_hub_pairs(shared, threshold))
    links = links.unionByName(verified(_open_pairs(shared, connected_components(links), threshold)))
    shared.unpersist()
    sent.unpersist()

    filled = profiles.filter("size > 0 and id is not null")
    several = filled.groupBy("id").agg(F.min("code").alias("b"), F.max("code").alias("last")).filter("b != last")
    labels = connected_components(links.unionByName(filled.join(several, "id").select(F.col("code").alias("a"), "b")))
    labelled = filled.join(labels.withColumnRenamed("node", "code"), "code", "left").withColumn("label", F.coalesce("label", "code"))
    least = labelled.groupBy("label").agg(F.min("id").alias("least"))
    found = labelled.join(least, "label").groupBy("id").agg(F.min("least").alias("least"))
    return profiles.join(found, "id", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id")
    )


def drop_similar_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """Keep the document with the smallest id of every group of similar texts.

    Options are those of ``similar_text_groups``. Documents without words stay. Of rows that
    repeat an id and its text one is kept. A row without an id takes part under a large id
    made from its text, so it only stays where no document of its group has a smaller one.
    """
    key = "document"
    while key in docs.columns:
        key += "_"
    made = F.shiftrightunsigned(F.xxhash64(text_column), 2).bitwiseOR(F.lit(1 << 62))
    keyed = docs.withColumn(key, F.coalesce(F.col(id_column).cast("long"), made))
    groups = similar_text_groups(keyed, key, text_column, **options).groupBy(key)
    marked = groups.agg((F.min("component_id") != F.col(key)).alias("other"), F.count("*").alias("rows")).filter("other or rows > 1").checkpoint()
    sized = lambda ids: F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    kept = keyed.join(sized(marked.filter("other").select(key)), key, "left_anti")
    repeated = marked.filter("not other").select(key)
    if not repeated.isEmpty():
        repeated = sized(repeated)
        once = kept.join(repeated, key, "left_semi").dropDuplicates([key, text_column])
        kept = kept.join(repeated, key, "left_anti").unionByName(once)
    return kept.select(docs.columns)
