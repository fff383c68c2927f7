"""Text quality learned from trusted good texts and unlabelled ones, without any bad examples.

The unlabelled texts are a mixture: a share of them, the class prior, is good too. With that
share, the loss on bad texts can be written as the loss on all texts minus that on the good
ones, an estimate that must not fall below zero. For a linear model under squared loss all of it
depends on the texts only through sums of products of their features. So one pass over every text
gathers these sums, and the minimum is found from them exactly. The prior is estimated from how
much rarer high scores are among all texts than among the good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.words import limit_batches, text_slices, words_of

#: Classes of bytes: other control signs, letters, capitals, digits, plain punctuation, other signs.
LETTER, CAPITAL, DIGIT, PLAIN, SIGN = range(1, 6)
_KIND = np.zeros(256, dtype=np.int64)
_KIND[33:127] = SIGN
_KIND[[ord(c) for c in ",.'-;:?()\""]] = PLAIN
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = DIGIT, CAPITAL, LETTER, LETTER
#: Eight rates, each as its root and cut off at a small value, then three measures of length and variety, and a constant.
FEATURES = 20
SMALL_RATE = 0.02
#: Texts with at least this score are taken to be good.
ACCEPT_FROM = 0.7
_BINS = 400


class QualityModel(NamedTuple):
    """Weights of the features, and the estimated share of good texts."""

    weights: tuple[float, ...]
    prior: float


def _per_row(rows: np.ndarray, count: int) -> np.ndarray:
    return np.bincount(rows, minlength=count).astype(np.float64)


def text_features(texts: pa.Array) -> np.ndarray:
    """Measures of the writing in each text, whatever its language; a null counts as an empty text."""
    out = [np.zeros((0, FEATURES))]
    for part in text_slices(texts):
        count, size = part.last - part.first, np.diff(part.bounds)
        row = np.repeat(np.arange(count), size)
        kinds = _per_row(row * 6 + _KIND[part.data], count * 6).reshape(count, 6)
        words = words_of(part)
        order = np.lexsort((words.code, words.row))
        code, owner = words.code[order], words.row[order]
        seen = (code[1:] == code[:-1]) & (owner[1:] == owner[:-1])
        again = (words.code[1:] == words.code[:-1]) & (words.row[1:] == words.row[:-1])
        double = (part.data[1:] == part.data[:-1]) & (_KIND[part.data[1:]] >= PLAIN) & (row[1:] == row[:-1])
        last = _KIND[part.data[words.end - 1]]
        n_words, n_bytes = np.maximum(_per_row(words.row, count), 1), np.maximum(size, 1)
        rates = np.stack((
            kinds[:, CAPITAL] / np.maximum(kinds[:, LETTER] + kinds[:, CAPITAL], 1),
            kinds[:, DIGIT] / n_bytes,
            kinds[:, SIGN] / n_bytes,
            kinds[:, PLAIN] / n_bytes,
            _per_row(words.row[1:][again], count) / n_words,
            _per_row(row[1:][double], count) / n_words,
            _per_row(words.row[last == SIGN], count) / n_words,
            _per_row(words.row[(words.end - words.start == 1) & (last >= PLAIN)], count) / n_words,
        ), axis=1)
        whole = np.stack((np.log(n_words) / 5, _per_row(owner[1:][seen], count) / n_words, np.log1p(n_bytes / n_words) / 2, np.ones(count)), axis=1)
        out.append(np.concatenate((np.sqrt(rates), np.minimum(rates, SMALL_RATE) / SMALL_RATE, whole), axis=1))
    return np.concatenate(out)


def _feature_lists(column: pa.Array) -> pa.Array:
    found = text_features(column)
    return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * FEATURES, pa.array(found.ravel()))


def _weighed(weights: tuple[float, ...]) -> Column:
    return reduce(add, (F.col("features")[place] * float(weight) for place, weight in enumerate(weights)))


def _products(rows: DataFrame) -> np.ndarray:
    """Mean product of each two features over all rows; the last feature is constant, so means are included."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES))
        for batch in batches:
            own = batch.column("features").flatten().to_numpy().reshape(-1, FEATURES)
            total += own.T @ own
        yield pa.record_batch([pa.array([total.ravel()], pa.list_(pa.float64()))], names=["products"])

    summed = rows.select("features").mapInArrow(multiply, "products array<double>").select(F.posexplode("products").alias("place", "product"))
    total = np.zeros(FEATURES * FEATURES)
    for place, value in summed.groupBy("place").agg(F.sum("product")).collect():
        total[place] = value
    return total.reshape(FEATURES, FEATURES) / max(total[-1], 1)


def least_risk(good: np.ndarray, every: np.ndarray, prior: float, ridge: float = 1e-3) -> np.ndarray:
    """Weights of least non-negative unbiased risk, from the mean products over good texts and over all.

    The risk is ``f + max(0, h)``, where h stands for the loss on bad texts. Its minimum is that of
    ``f + t * h`` for the largest t up to 1 at which h is not negative, found by halving.
    """

    def solve(t: float) -> tuple[np.ndarray, float]:
        curve = (prior * (1 - t) * good + t * every) / 2 + ridge * np.eye(len(good))
        weights = np.linalg.solve(curve, (prior * (1 + t) * good[-1] - t * every[-1]) / 2)
        loss = [(1 + 2 * products[-1] @ weights + weights @ products @ weights) / 4 for products in (every, good)]
        return weights, loss[0] - prior * loss[1]

    weights, bad = solve(1.0)
    low, high = 0.0, 1.0
    while bad < 0 and high - low > 1e-6:
        middle = (low + high) / 2
        tried, own = solve(middle)
        if own >= 0:
            low, weights = middle, tried
        else:
            high = middle
    return weights if bad >= 0 or low else solve(0.0)[0]


def _good_share(good: np.ndarray, every: np.ndarray) -> float:
    """Share of good texts, from counts of both by score: the least ratio of their upper tails, allowing for chance."""
    tails = [np.cumsum(count[::-1]) / count.sum() for count in (good, every)]
    chance = sum(np.sqrt(np.log(40) / 2 / count.sum()) for count in (good, every))
    seen = tails[0] > 0
    ratio = tails[1][seen] / tails[0][seen]
    return float(np.clip(ratio[np.argmin(ratio + chance / tails[0][seen])], 0.01, 0.99))


def fit_quality(
    docs: DataFrame, good_ids: DataFrame, id_column: str = "doc_id", text_column: str = "text", rounds: int = 4,
) -> QualityModel:
    """Learn from all of ``docs`` as unlabelled texts and those named by ``good_ids`` as trusted good ones.

    Prior and weights are estimated in turn for ``rounds`` rounds. Repeated ids in ``good_ids`` count
    once and null ids never. Without good texts every weight is 0 and the prior too.
    """
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.arrow_udf(_feature_lists, "array<double>")(F.col(text_column)).alias("features")).persist()
    try:
        chosen = good_ids.select(F.col(id_column).alias("id")).filter("id is not null").distinct()
        good = rows.join(chosen, "id", "left_semi").select("features").persist()
        try:
            if good.isEmpty():
                return QualityModel((0.0,) * FEATURES, 0.0)
            of_good, of_all, prior = _products(good), _products(rows), 0.5
            for _ in range(rounds):
                weights = tuple(least_risk(of_good, of_all, prior).tolist())
                place = F.floor((F.greatest(F.lit(-2.0), F.least(F.lit(1.999), _weighed(weights))) + 2) * (_BINS / 4)).cast("int")
                counts = np.zeros((2, _BINS))
                both = good.select(F.lit(0).alias("kind"), place.alias("bin")).unionAll(rows.select(F.lit(1), place))
                for kind, place, count in both.groupBy("kind", "bin").count().collect():
                    counts[kind, place] = count
                prior = _good_share(*counts)
            return QualityModel(tuple(least_risk(of_good, of_all, prior).tolist()), prior)
        finally:
            good.unpersist()
    finally:
        rows.unpersist()


def score_quality(docs: DataFrame, model: QualityModel, text_column: str = "text", result: str = "quality") -> DataFrame:
    """Add the chance from 0 to 1 that each text is good.

    Under squared loss the best model's value is twice that chance less one. A null counts as an empty
    text, which is scored like any other. Without good texts to learn from every score is 0. A column
    named like ``result`` is replaced; an empty table stays empty.
    """
    limit_batches(docs.sparkSession)
    weights, known = np.array(model.weights), model.prior > 0

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.clip((1 + text_features(column) @ weights) / 2, 0, 1) * known)

    return docs.withColumn(result, score(F.col(text_column)))
