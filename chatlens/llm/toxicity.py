"""Toxicity scores from a weighted lexicon that is learned from labelled texts.

Texts are folded (case, accents, look-alike letters, digits and signs standing for
letters), then one Aho-Corasick pass finds every lexicon entry at the start of a word.
Entries are word beginnings, so inflected forms count. Words or two-word phrases that
begin with an entry but occur in harmless texts are exceptions and cancel the match they
cover. The matched weight, in all and per length of text, gives the score by a logistic fit.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.words import limit_batches

#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {"а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t",
               "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ɡ": "g", "ӏ": "l", "α": "a", "ε": "e",
               "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
#: Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
SHORTEST, LONGEST = 4, 12
#: Labelled rows that the lexicon and the fit are learned from, at most.
TRAINING_ROWS = 8000
#: Texts with at least this score are taken to be toxic.
REJECT_FROM = 0.3


class ToxicityModel(NamedTuple):
    """Entries and exceptions with a leading space each, and the logistic coefficients."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    coefficients: tuple[float, ...]


class _Folding(dict):
    """Character map filled on demand: letters fold to plain lower-case ones, everything else to a space."""

    def __missing__(self, point: int) -> str:
        char = chr(point)
        if char in SUBSTITUTES:
            out = SUBSTITUTES[char]
        else:
            base = "".join(c for c in unicodedata.normalize("NFKD", char.lower()) if not unicodedata.combining(c))
            out = "".join(LOOK_ALIKES.get(c, c if c.isalpha() else " ") for c in base) if base else ""
        self[point] = out
        return out


_FOLDING = _Folding()


def fold(text: str | None) -> str:
    """The folded text between single leading and trailing spaces."""
    if not text:
        return " "
    return f" {text.translate(_FOLDING)} "


@lru_cache(maxsize=4)
def _matcher(weights: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in weights:
        found.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), 0.0))
    found.make_automaton()
    return found


def matched_weight(text: str, model: ToxicityModel) -> float:
    """Sum of the longest entry's weight at each word start, without those an exception covers."""
    if not model.weights:
        return 0.0
    best: dict[int, tuple[int, float]] = {}
    for end, (length, weight) in _matcher(tuple(model.weights.items()), model.exceptions).iter(text):
        start = end - length
        if length > best.get(start, (0, 0.0))[0]:
            best[start] = (length, weight)
    return sum(weight for _, weight in best.values())


def _features(weight: np.ndarray, length: np.ndarray) -> np.ndarray:
    return np.stack((np.ones(len(weight)), np.log1p(weight), np.log1p(1000 * weight / (length + 100))), axis=1)


def _word_counts(rows: DataFrame) -> DataFrame:
    """Toxic and other texts having each word beginning, word or two-word phrase."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = fold(text).split()
                found = {" " + w[:n] for w in set(words) for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
                found |= {f" {w} " for w in words} | {f" {a} {b} " for a, b in zip(words, words[1:]) if label == 0}
                yield pa.record_batch([pa.array(sorted(found), pa.string()), pa.array([label] * len(found), pa.int32())], names=["entry", "toxic"])

    return rows.mapInArrow(parts, "entry string, toxic int").groupBy("entry").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")
    )


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    fit = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(fit)), x.T @ (y - p) - ridge * fit)
        fit += step
        if np.abs(step).max() < 1e-6:
            break
    return fit


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", toxic_column: str = "toxic",
    max_rows: int = TRAINING_ROWS, least_texts: int = 4, least_weight: float = 2.0,
) -> ToxicityModel:
    """Learn a lexicon and its scale from labelled texts, at most ``max_rows`` of them, drawn by hash of the id.

    An entry must begin words in ``least_texts`` toxic texts and be e**``least_weight`` times as
    likely there as in others. A longer entry is kept only if it says clearly more than a
    shorter one. Without toxic or without other rows the lexicon is empty and every score
    is the share of toxic rows (0 for no rows).
    """
    limit_batches(docs.sparkSession)
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(toxic_column).cast("int").alias("toxic"))
        .filter("id is not null and toxic in (0, 1)").orderBy(F.xxhash64("id"), "id", "toxic").limit(max_rows)
    )
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), "id").select("text", "toxic").persist()
    try:
        sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        bad, good = sizes.get(1, 0), sizes.get(0, 0)
        if not bad or not good:
            share = min(max(bad / max(bad + good, 1), 1e-6), 1 - 1e-6)
            return ToxicityModel({}, (), (float(np.log(share / (1 - share))), 0.0, 0.0))
        weight = F.log((F.col("bad") + 0.5) / (bad + 1)) - F.log((F.col("good") + 0.5) / (good + 1))
        counts = _word_counts(rows).withColumn("weight", weight).persist()
        kept: dict[str, float] = {}
        for row in counts.filter((F.col("bad") >= least_texts) & (F.col("weight") >= least_weight)).orderBy(F.length("entry"), "entry").collect():
            shorter = max((kept[row["entry"][:n]] for n in range(SHORTEST, len(row["entry"])) if row["entry"][:n] in kept), default=0.0)
            if row["weight"] > shorter + 1:
                kept[row["entry"]] = row["weight"]
        harmless = counts.filter("bad = 0 and good >= 2 and entry like '% '")
        stems = {len(entry) for entry in kept}
        covered = [F.substring("entry", 1, n).isin([e for e in kept if len(e) == n]) for n in sorted(stems)]
        exceptions = tuple(sorted(r["entry"] for r in harmless.filter(_any(covered)).select("entry").collect())) if kept else ()
        counts.unpersist()
        model = ToxicityModel(kept, exceptions, (0.0, 0.0, 0.0))
        seen = rows.select(_matches(model)(F.col("text")).alias("found"), "toxic").select("found.*", "toxic").collect()
        x = _features(np.array([r["weight"] for r in seen]), np.array([r["length"] for r in seen]))
        return model._replace(coefficients=tuple(_logistic(x, np.array([r["toxic"] for r in seen], dtype=float)).tolist()))
    finally:
        rows.unpersist()


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for condition in conditions:
        out = out | condition
    return out


def _measures(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, np.ndarray]:
    """Matched weight and length of each text, folded one at a time."""
    out = np.zeros((2, len(texts)))
    for row, text in enumerate(texts):
        folded = fold(text.as_py())
        out[:, row] = matched_weight(folded, model), len(folded)
    return out[0], out[1]


def _matches(model: ToxicityModel):
    @F.arrow_udf("struct<weight:double, length:double>")
    def match(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in _measures(column, model)], names=["weight", "length"])

    return match


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", result: str = "toxicity") -> DataFrame:
    """Add each text's toxicity from 0 to 1. A null or empty text scores as one without any match."""
    limit_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        x = _features(*_measures(column, model))
        return pa.array(1 / (1 + np.exp(-np.clip(x @ np.array(model.coefficients), -30, 30))))

    return docs.withColumn(result, score(F.col(text_column)))
