"""Exact k-means over integer vectors that skips most distances.

Every vector remembers its nearest and second-nearest centroid and a bound on both distances.
Centroids move little between rounds, so for most vectors the bounds prove that nothing changed.
The others start from the closer of the two remembered centroids and look at its neighbours, nearest first.
A neighbour can matter only within a ball around the start that the two best distances so far
span, so the ball shrinks while they look. Bounds use floating point with a margin; distances that
decide are compared as integers, so results do not depend on rounding or on the order of rows.

Vectors travel in blocks with their bounds. A block depends on its own predecessor alone, so a lost
executor costs the replay of its blocks and no shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARGIN = 1e-9
#: Largest absolute component: squared distances of up to 64 such components fit into a long.
LARGEST = 1 << 27
_BLOCK = "ids binary, points binary, near binary, second binary, upper binary, lower binary, sums array<long>"


class Bounds(NamedTuple):
    """Nearest and second-nearest centroid of each vector, and bounds on its distances to the first and to all others."""

    near: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray


def _squares(points: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = points - centroid
    return np.einsum("ij,ij->i", apart, apart)


def no_bounds(rows: int, centroids: int) -> Bounds:
    """Bounds that say nothing yet."""
    return Bounds(np.zeros(rows, np.int32), np.full(rows, min(1, centroids - 1), np.int32), np.full(rows, np.inf), np.zeros(rows))


def moved(bounds: Bounds, before: np.ndarray, after: np.ndarray) -> Bounds:
    """Bounds that still hold after the centroids have moved."""
    way = np.sqrt(((after - before).astype(np.float64) ** 2).sum(axis=1)) * (1 + MARGIN)
    others = np.array([np.delete(way, place).max(initial=0) for place in range(len(way))])
    return bounds._replace(upper=bounds.upper + way[bounds.near], lower=bounds.lower - others[bounds.near])


def assign(points: np.ndarray, bounds: Bounds, centroids: np.ndarray) -> Bounds:
    """The nearest centroid of every vector; equal distances go to the smaller number."""
    near, second, upper, lower = (column.copy() for column in bounds)
    if len(centroids) == 1:
        return Bounds(near, second, upper, np.full(len(near), np.inf))
    open_rows = np.flatnonzero(upper * (1 + MARGIN) >= lower)
    first = _squares(points[open_rows], centroids[near[open_rows]])
    upper[open_rows] = np.sqrt(first)
    still = upper[open_rows] * (1 + MARGIN) >= lower[open_rows]
    open_rows, first = open_rows[still], first[still]
    own, runner = near[open_rows], second[open_rows]
    other = _squares(points[open_rows], centroids[runner])
    swap = (other < first) | ((other == first) & (runner < own))
    own, runner = np.where(swap, runner, own), np.where(swap, own, runner)
    first, other = np.where(swap, other, first), np.where(swap, first, other)
    gaps = np.sqrt(((centroids[:, None] - centroids[None]).astype(np.float64) ** 2).sum(axis=2))
    start, known = own.copy(), runner.copy()
    reach = np.sqrt(first)
    for centre in np.unique(start):
        alive = np.flatnonzero(start == centre)
        for neighbour in np.argsort(gaps[centre], kind="stable"):
            if neighbour == centre:
                continue
            alive = alive[gaps[centre, neighbour] <= (reach[alive] + np.sqrt(other[alive])) * (1 + MARGIN)]
            if not len(alive):
                break
            asked = alive[known[alive] != neighbour]
            found = _squares(points[open_rows[asked]], centroids[neighbour])
            best = (found < first[asked]) | ((found == first[asked]) & (neighbour < own[asked]))
            next_best = ~best & (found < other[asked])
            won, placed = asked[best], asked[next_best]
            other[won], runner[won] = first[won], own[won]
            first[won], own[won] = found[best], neighbour
            other[placed], runner[placed] = found[next_best], neighbour
    near[open_rows], second[open_rows] = own, runner
    upper[open_rows], lower[open_rows] = np.sqrt(first), np.sqrt(other)
    return Bounds(near, second, upper, lower)


def _totals(points: np.ndarray, near: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each centroid: its number of vectors, their squared distances, and their sum."""
    out = np.zeros((len(centroids), 2 + centroids.shape[1]), dtype=np.int64)
    distance = _squares(points, centroids[near])
    for place in np.unique(near):
        own = near == place
        out[place] = own.sum(), distance[own].sum(), *points[own].sum(axis=0)
    return out


def _block(ids: bytes, points: np.ndarray, bounds: Bounds, centroids: np.ndarray) -> pa.RecordBatch:
    columns = [ids, points.astype(np.int32).tobytes(), *(column.tobytes() for column in bounds)]
    sums = _totals(points, bounds.near, centroids).ravel()
    return pa.record_batch([*(pa.array([c], pa.binary()) for c in columns), pa.array([sums], pa.list_(pa.int64()))], names=["ids", "points", "near", "second", "upper", "lower", "sums"])


def _unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[bytes, np.ndarray, Bounds]]:
    for batch in batches:
        for ids, points, near, second, upper, lower in zip(*(column.to_pylist() for column in batch.columns[:6])):
            whole = np.frombuffer(points, np.int32).astype(np.int64).reshape(-1, width)
            yield ids, whole, Bounds(*(np.frombuffer(n, np.int32) for n in (near, second)), *(np.frombuffer(x, np.float64) for x in (upper, lower)))


def _first_round(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = batch.column("point").flatten().to_numpy().reshape(batch.num_rows, -1)
                yield _block(batch.column("id").to_numpy().tobytes(), points, assign(points, no_bounds(len(points), len(centroids)), centroids), centroids)

    return place


def _next_round(before: np.ndarray, after: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points, bounds in _unpacked(batches, after.shape[1]):
            yield _block(ids, points, assign(points, moved(bounds, before, after), after), after)

    return place


def _sums(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    out = np.zeros(shape[0] * (shape[1] + 2), dtype=np.int64)
    for place, total in blocks.select(F.posexplode("sums").alias("place", "part")).groupBy("place").agg(F.sum("part")).collect():
        out[place] = total
    return out.reshape(shape[0], -1)


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, dimensions: int, scale: int) -> DataFrame:
    """``(id, point)`` of vectors with exactly ``dimensions`` components, all finite, as ``floor(scale * x)``.

    Raises while it runs if a component is beyond `LARGEST`, as distances would not fit into a long.
    """
    vector = F.col(vector_column).cast("array<double>")
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    far = F.raise_error(F.lit(f"a component is beyond {LARGEST} after scaling"))
    component: Callable[[Column], Column] = lambda x: F.when(F.abs(x * scale) < LARGEST, F.floor(x * scale)).otherwise(far.cast("long"))
    kept = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).filter((F.size("vector") == dimensions) & whole)
    return kept.filter("id is not null").select("id", F.transform("vector", component).alias("point"))


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: str = "3",
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """Cluster of every vector after ``rounds`` of k-means: ``(id, cluster, distance, ...)``.

    The first centroids are the vectors with the least SHA-256 of ``<seed>:<id>``. A round assigns every
    vector and moves each centroid to the floor of its vectors' mean; one without vectors stays. Vectors
    are then assigned once more. Also returned, the same for all rows of a cluster: ``cluster_inertia`` (sum of
    squared distances), ``inertia`` (of all clusters) and ``centroid`` (its components). Vectors that
    ``integer_vectors`` leaves out and rows without an id take no part. Repeated rows all count. With fewer vectors than
    clusters each is a centroid; no vectors give an empty result.
    """
    rows = integer_vectors(vectors, id_column, vector_column, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = rows.orderBy(order, "point").limit(clusters).collect()
    schema = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    result = lambda found: found.withColumnRenamed("id", id_column)
    if not chosen:
        return result(rows.sparkSession.createDataFrame([], schema))
    centroids = np.array([row["point"] for row in chosen], dtype=np.int64)
    blocks = rows.mapInArrow(_first_round(centroids), _BLOCK).persist()
    sums = _sums(blocks, centroids.shape)
    for _ in range(rounds):
        count = sums[:, :1]
        after = np.where(count > 0, sums[:, 2:] // np.maximum(count, 1), centroids)
        following = blocks.mapInArrow(_next_round(centroids, after), _BLOCK).persist()
        sums, centroids = _sums(following, after.shape), after
        blocks.unpersist()
        blocks = following

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points, bounds in _unpacked(batches, centroids.shape[1]):
            distance = _squares(points, centroids[bounds.near])
            yield pa.record_batch([pa.array(np.frombuffer(ids, np.int64)), pa.array(bounds.near), pa.array(distance)], names=["id", "cluster", "distance"])

    found = blocks.mapInArrow(rows_of, "id long, cluster int, distance long").checkpoint()
    blocks.unpersist()
    own = rows.sparkSession.createDataFrame(
        [(place, int(sums[place, 1]), int(sums[:, 1].sum()), centroids[place].tolist()) for place in range(len(centroids))],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>",
    )
    return result(found.join(F.broadcast(own), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def centroid_digest(centroid: Column | str) -> Column:
    """SHA-256 of a centroid's components as decimal integers joined by commas."""
    column = F.col(centroid) if isinstance(centroid, str) else centroid
    return F.sha2(F.array_join(F.transform(column, lambda x: x.cast("string")), ","), 256)
