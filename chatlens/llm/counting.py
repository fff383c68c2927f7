"""Sums of large count arrays that tasks produce, added up by Spark instead of the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def packed(counts: np.ndarray) -> bytes:
    """Counts in the smallest unsigned type that holds them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0)))).tobytes()


def sum_counts(rows: DataFrame, width: int, partitions: int, finish: Callable[[np.ndarray], bytes]) -> DataFrame:
    """Add up ``(part, counts)`` rows of packed arrays of ``width`` by part, keeping one array per part in memory."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                raw = counts.as_buffer()
                totals[part] = totals.get(part, np.zeros(width, np.uint64)) + np.frombuffer(raw, dtype=f"u{raw.size // width}")
        if totals:
            yield pa.record_batch([pa.array(list(totals), pa.string()), pa.array([finish(t) for t in totals.values()], pa.binary())], names=["part", "counts"])

    return rows.repartition(partitions, "part").mapInArrow(add, "part string, counts binary")
