"""Language identification as a mixture: which languages a text holds, and how much of each.

Byte 4-grams have a likelihood under every language, learned from labelled texts. A text
is cut into short stretches, and expectation-maximisation estimates the proportion of
stretches each language wrote. The set of languages is the one whose likelihood, less a
penalty for each language in it, is best.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.counting import packed, sum_counts
from chatlens.llm.words import TextSlice, limit_batches, lower_bytes, text_slices

GRAM_BITS = 16
STRETCH = 64
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages and the log-likelihood of every hashed 4-gram under each."""

    names: tuple[str, ...]
    log_likelihood: np.ndarray


def _grams(part: TextSlice) -> np.ndarray:
    """Hashed 4-gram that begins at each byte, as if blanks followed every row."""
    data = np.frombuffer(lower_bytes(part.data), dtype=np.uint8).astype(np.uint32)
    word = data.copy()
    for ahead in (1, 2, 3):
        following = np.append(data[ahead:], np.full(min(ahead, len(data)), 32, dtype=np.uint32))
        for back in range(1, ahead + 1):
            last = part.bounds[1:] - back
            following[last[last >= part.bounds[:-1]]] = 32
        word |= following << np.uint32(8 * ahead)
    return (word * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)


def fit_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count the 4-grams of every labelled text. Rows without text or language are left out."""
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("part")).filter("text is not null and part is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("part").to_pylist(), dtype=object)
            for part in text_slices(batch.column("text")):
                grams, own = _grams(part), np.repeat(names[part.first : part.last], np.diff(part.bounds))
                for name in set(names[part.first : part.last].tolist()):
                    totals[name] = totals.get(name, 0) + np.bincount(grams[own == name], minlength=1 << GRAM_BITS)
        if totals:
            yield pa.record_batch([pa.array(list(totals), pa.string()), pa.array([packed(t) for t in totals.values()], pa.binary())], names=["part", "counts"])

    counted = sum_counts(rows.mapInArrow(count, "part string, counts binary"), 1 << GRAM_BITS, 8, lambda total: total.astype(np.float64).tobytes())
    found = sorted((r["part"], np.frombuffer(r["counts"], dtype=np.float64)) for r in counted.collect())
    if not found:
        return LanguageModel((), np.zeros((1 << GRAM_BITS, 0), dtype=np.float32))
    counts = np.stack([c for _, c in found], axis=1) + smoothing
    return LanguageModel(tuple(n for n, _ in found), np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _proportions(stretch: np.ndarray, first: np.ndarray, row: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Share of each allowed language per row, and the rows' log-likelihood."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    top = stretch.max(axis=1, keepdims=True)
    likelihood = np.exp(stretch - top)
    size = np.diff(np.append(first, len(stretch)))[:, None]
    for _ in range(rounds):
        joint = likelihood * share[row]
        total = joint.sum(axis=1, keepdims=True) + 1e-300
        share = np.add.reduceat(joint / total, first, axis=0) / size
    return share, np.add.reduceat((np.log((likelihood * share[row]).sum(axis=1, keepdims=True) + 1e-300) + top)[:, 0], first)


def mixture(part: TextSlice, model: LanguageModel, penalty: float, rounds: int) -> np.ndarray:
    """Proportion of every language in each row of a slice; zeros for empty rows."""
    size = np.diff(part.bounds)
    out = np.zeros((len(size), len(model.names)))
    filled = np.flatnonzero(size)
    if not len(filled) or not model.names:
        return out
    stretches = -(-size[filled] // STRETCH)
    first = np.cumsum(stretches) - stretches
    row = np.repeat(np.arange(len(filled)), stretches)
    start = part.bounds[filled][row] + (np.arange(len(row)) - first[row]) * STRETCH
    stretch = np.add.reduceat(model.log_likelihood[_grams(part)], start, axis=0).astype(np.float64)
    full, _ = _proportions(stretch, first, row, np.ones((len(filled), len(model.names))), rounds)
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    best, kept = np.full(len(filled), -np.inf), full
    for languages in range(1, len(model.names) + 1):
        share, fit = _proportions(stretch, first, row, (rank < languages).astype(float), rounds)
        fit = fit - penalty * languages
        kept = np.where((fit > best)[:, None], share, kept)
        best = np.maximum(best, fit)
    out[filled] = kept
    return out


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text", result: str = "languages", penalty: float = 12.0, rounds: int = 12
) -> DataFrame:
    """Add a struct of ``main`` (language with the largest share), ``share`` and ``mixture`` (share by language).

    A text that is null or has no letter, or a model without languages, gives ``und``, a share
    of 0 and an empty mixture. Equal shares go to the language first in the alphabet.
    """
    limit_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def shares(column: pa.Array) -> pa.Array:
        found = [mixture(part, sent.value, penalty, rounds) for part in text_slices(column)]
        size = len(sent.value.names)
        flat = np.concatenate([np.zeros((0, size)), *found])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1, dtype=np.int32) * size), pa.array(flat.reshape(-1)))

    names = F.array(*map(F.lit, model.names)).cast("array<string>")
    known = F.col(text_column).rlike(r"\p{L}") & F.lit(bool(model.names))
    share = F.col(result)
    mixed = F.map_filter(F.map_from_arrays(names, share), lambda _, value: value > 0)
    return docs.withColumn(result, shares(F.col(text_column))).withColumn(
        result,
        F.when(known, F.struct(
            F.element_at(names, F.array_position(share, F.array_max(share)).cast("int")).alias("main"),
            F.array_max(share).alias("share"), mixed.alias("mixture"),
        )).otherwise(F.struct(F.lit(UNKNOWN).alias("main"), F.lit(0.0).alias("share"), F.create_map().cast("map<string,double>").alias("mixture"))),
    )
