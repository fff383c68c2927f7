"""Nearest neighbours by cosine: an inverted-list index scanned with adaptive dimension sampling.

Vectors are scaled to length one and turned by a random rotation, after which the distance
over the first d of D dimensions, times D/d, estimates the whole. Within a probed list the
dimensions are read in column blocks, and a candidate is given up as soon as a test says
that its whole distance is very unlikely to be below that of the k-th best so far.
What survives is scored on the original vectors in double precision.

Only the centroids are fitted on a sample. Lists are cut into chunks by their size, so a
vector that occurs very often does not fill one task.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the centroids are fitted on, at most.
TRAINING_ROWS = 20_000
LIST_ROWS, CHUNK_ROWS = 1024, 4096
BLOCK = 16
#: Width of the test in standard deviations of the partial distance; larger gives up later.
CONFIDENCE = 2.1


class VectorIndex(NamedTuple):
    """A random rotation and the centroids of the rotated unit vectors."""

    rotation: np.ndarray
    centroids: np.ndarray


def _rows(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimensions)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T


def _k_means(vectors: np.ndarray, lists: int, seed: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(seed)
    distinct = np.unique(vectors, axis=0)
    centroids = distinct[rng.permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        near = _nearest_centroids(vectors, centroids).argmin(axis=1)
        count = np.bincount(near, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, vectors)
        centroids = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], centroids)
    return centroids


def _probes_needed(vectors: np.ndarray, centroids: np.ndarray, k: int, recall: float, tried: int = 500) -> int:
    """Lists to search so that sampled vectors find this share of their nearest others in the sample.

    Neighbours within a sample are farther away than those in the whole table, which errs on the safe side.
    """
    asked = vectors[:tried]
    closeness = asked @ vectors.T
    closeness[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    nearest = np.argsort(-closeness, axis=1)[:, :k]
    home = _nearest_centroids(vectors, centroids).argmin(axis=1)[nearest]
    rank = np.argsort(np.argsort(_nearest_centroids(asked, centroids), axis=1), axis=1)
    return int(np.quantile(np.take_along_axis(rank, home, axis=1), recall)) + 1


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of vectors that have a direction: no null or non-finite component and not all zero.

    Vectors of another length than the most frequent one have no angle to the others and are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).filter(F.col("id").isNotNull() & finite)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.filter(F.size("vector") == (sizes["size"] if sizes else 0))


def _scan(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of one chunk for each query."""
    ids, turned, whole = rows["id"].to_numpy(), np.stack(rows["turned"]), np.stack(rows["vector"])
    length = np.sqrt((whole * whole).sum(axis=1))
    dimensions = turned.shape[1]
    found: list[tuple[int, int, float]] = []
    for query, aim, original in zip(queries["id"], queries["turned"], queries["vector"]):
        others = np.flatnonzero(ids != query)
        head = others[: 8 * k]
        radius = np.sort(((turned[head] - aim) ** 2).sum(axis=1))[:k]
        limit = radius[-1] if len(radius) == k else np.inf
        alive, partial = others, np.zeros(len(others))
        for first in range(0, dimensions, BLOCK):
            last = min(first + BLOCK, dimensions)
            partial = partial + ((turned[alive, first:last] - aim[first:last]) ** 2).sum(axis=1)
            slack = (1 + CONFIDENCE / np.sqrt(last)) ** 2 if last < dimensions else 1
            keep = partial * (dimensions / last) <= limit * slack + 1e-5
            alive, partial = alive[keep], partial[keep]
        if len(alive) > k:
            alive = alive[partial <= np.partition(partial, k - 1)[k - 1] + 1e-5]
        score = (whole[alive] * original).sum(axis=1) / (length[alive] * np.sqrt((original * original).sum()))
        best = np.lexsort((ids[alive], -score))[:k]
        found += zip([query] * len(best), ids[alive][best].tolist(), score[best].tolist())
    return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97, id_column: str = "vec_id",
    vector_column: str = "embedding", max_training_rows: int = TRAINING_ROWS, seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest found of ``vectors`` for every query: ``(query_id, rank, vec_id, score)``.

    A row never finds a row of its own id. Score is the cosine; equal scores go to the smaller
    id. So many lists are searched that sampled vectors reach ``recall`` within the sample, and
    more until they hold ``k`` other rows, so a query gets fewer than ``k`` only if there are
    fewer candidates. See ``usable_vectors`` for
    rows that take no part. No vectors or no queries give an empty result.
    """
    rows = usable_vectors(vectors, id_column, vector_column)
    spark, total = rows.sparkSession, rows.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    sample = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(max_training_rows).collect()])
    dimensions = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]
    lists = max(1, min(total // LIST_ROWS, len(sample) // 8))
    turned = _unit(sample) @ rotation
    centroids = _k_means(turned, lists, seed)
    probes = _probes_needed(turned, centroids, k, recall)
    sent = spark.sparkContext.broadcast(VectorIndex(rotation, centroids))

    @F.arrow_udf("struct<turned:array<double>, list:int>")
    def place(column: pa.Array) -> pa.Array:
        turned = _unit(_rows(column, dimensions)) @ sent.value.rotation
        near = _nearest_centroids(turned, sent.value.centroids).argmin(axis=1).astype(np.int32)
        offsets = pa.array(np.arange(len(turned) + 1, dtype=np.int32) * dimensions)
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(turned.reshape(-1))), pa.array(near)], names=["turned", "list"])

    placed = rows.withColumn("at", place("vector")).select("id", "vector", "at.*").persist()
    sizes = np.zeros(len(centroids), dtype=np.int64)
    for row in placed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    filled = spark.sparkContext.broadcast(sizes)

    @F.arrow_udf("array<int>")
    def probed(column: pa.Array) -> pa.Array:
        near = np.argsort(_nearest_centroids(_rows(column, dimensions), sent.value.centroids), axis=1, kind="stable")
        enough = (np.cumsum(filled.value[near], axis=1) > k).argmax(axis=1)
        enough = np.where(filled.value.sum() > k, enough + 1, near.shape[1])
        return pa.array([row[: max(probes, n)].astype(np.int32) for row, n in zip(near, enough)], pa.list_(pa.int32()))

    asked = usable_vectors(queries, id_column, vector_column).filter(F.size("vector") == dimensions)
    asked = asked.withColumn("turned", place("vector")["turned"]).withColumn("list", F.explode(probed("turned"))).persist()
    asking = {row["list"]: row["count"] for row in asked.groupBy("list").count().collect()}
    pieces = [(i, max(1, -(-int(n) // CHUNK_ROWS)), max(1, -(-asking.get(i, 0) // CHUNK_ROWS))) for i, n in enumerate(sizes)]
    layout = lambda: F.broadcast(spark.createDataFrame(pieces, "list int, chunks int, parts int"))
    spread = lambda column: F.explode(F.sequence(F.lit(0), F.col(column) - 1))
    pick = lambda column: F.pmod(F.xxhash64("id"), F.col(column)).cast("int")
    near = placed.join(layout(), "list").withColumn("chunk", pick("chunks")).withColumn("part", spread("parts"))
    far = asked.join(layout(), "list").withColumn("part", pick("parts")).withColumn("chunk", spread("chunks"))
    keys, columns = ["list", "chunk", "part"], ["id", "turned", "vector"]

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return _scan(queries, rows, k) if len(rows) and len(queries) else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = near.select(*keys, *columns).groupBy(*keys).cogroup(far.select(*keys, *columns).groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
