"""What a set of filters removes from a table, under every order in which they can run.

Rows are first counted by the set of filters they fail. For such a set, the orders in which
the row falls at a given step form runs of consecutive ranks when orders are sorted
alphabetically: all orders with the same beginning are neighbours. So each count is added where
a run begins and taken off where it ends, and one running sum over the ranks gives the rows
removed at that step under every order, without going through the orders row by row.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lehmer_rank(beginning: tuple[int, ...], filters: int) -> int:
    """Alphabetical rank of the first order of ``filters`` items that starts with ``beginning``."""
    smaller = (sum(item < own for item in set(range(filters)) - set(beginning[:place])) for place, own in enumerate(beginning))
    return sum(count * factorial(filters - 1 - place) for place, count in enumerate(smaller))


def removal_ends(filters: int) -> np.ndarray:
    """Ends of the rank runs in which a row falls: ``(failed set as bits, step, rank, +1 or -1)`` each."""
    ends = []
    for step in range(filters):
        for beginning in permutations(range(filters), step + 1):
            first = lehmer_rank(beginning, filters)
            passed = sum(1 << item for item in beginning[:-1])
            for failed in range(1 << filters):
                if failed >> beginning[-1] & 1 and not failed & passed:
                    ends += [(failed, step, first, 1), (failed, step, first + factorial(filters - 1 - step), -1)]
    return np.array(ends).reshape(-1, 4)


def audit_filter_orders(
    rows: DataFrame, part: Column, failures: dict[str, Column], flags: dict[str, Column] | None = None,
) -> DataFrame:
    """Removals of each filter at each step of every order, for each part of the table.

    ``failures`` names each filter and says which rows fail it; ``flags`` marks rows whose loss
    is counted apart. A condition that is null counts as false. The result has one row per part,
    ``filter_order`` (names in the order applied) and ``step`` from 1: rows ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fail its filter but fell earlier), ``unique_fails``
    (fail its filter alone), ``<flag>_lost`` (removed and flagged), and ``shapley``, the removals
    of the step's filter summed over all orders. Orders grow with the factorial of the number of
    filters, so a handful of filters is meant. A null part is a part of its own; an empty table
    gives an empty result; columns of ``rows`` never reach it.
    """
    flags = flags or {}
    names, lost = list(failures), [f"{name}_lost" for name in flags]
    orders = list(permutations(range(len(names))))
    bits = [F.when(failed, 1 << place).otherwise(0) for place, failed in enumerate(failures.values())]
    marked = rows.select(
        part.alias("part"), sum(bits, F.lit(0)).alias("failed"), F.lit(1).alias("rows"),
        *[F.when(flag, 1).otherwise(0).alias(name) for name, flag in zip(lost, flags.values())],
    )
    totals = marked.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in marked.columns[2:]])
    ends, by_rank = removal_ends(len(names)), np.array(orders)
    labels = ["".join(names[item] for item in order) for order in orders]

    def audit(sets: pd.DataFrame) -> pd.DataFrame:
        count = np.zeros((1 << len(names), 1 + len(lost)), dtype=np.int64)
        count[sets["failed"]] = sets.iloc[:, 2:].to_numpy(np.int64)
        change = np.zeros((len(orders) + 1, len(names), 1 + len(lost)), dtype=np.int64)
        failed, step, rank, sign = ends.T
        np.add.at(change, (rank, step), count[failed] * sign[:, None])
        removed = np.cumsum(change, axis=0)[:-1]
        fails = np.array([count[[s for s in range(len(count)) if s >> item & 1], 0].sum() for item in range(len(names))])
        alone = count[[1 << item for item in range(len(names))], 0]
        over_all = np.zeros(len(names), dtype=np.int64)
        np.add.at(over_all, by_rank, removed[:, :, 0])
        gone = removed[:, :, 0]
        return pd.DataFrame({
            "part": [sets["part"].iloc[0]] * by_rank.size,
            "filter_order": np.repeat(labels, len(names)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": (count[:, 0].sum() - np.cumsum(gone, axis=1)).ravel(),
            "removed": gone.ravel(),
            "redundant": (fails[by_rank] - gone).ravel(),
            "unique_fails": alone[by_rank].ravel(),
            **{name: removed[:, :, place].ravel() for place, name in enumerate(lost, 1)},
            "shapley": over_all[by_rank].ravel(),
        })

    measures = ["kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    schema = f"part {totals.schema['part'].dataType.simpleString()}, filter_order string, step int, " + ", ".join(f"`{m}` long" for m in measures)
    return totals.groupBy("part").applyInPandas(audit, schema)


BLANKS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column, least_words: int = 200, least_distinct: int = 50, most_capitals: int = 2) -> dict[str, Column]:
    """Four quality rules on a text: too short, too repetitive (per cent), too many capitals (per cent), odd signs."""
    words = F.array_remove(F.split(text, BLANKS), "")
    return {
        "short": F.size(words) < least_words,
        "repetitive": 100 * F.size(F.array_distinct(words)) < least_distinct * F.size(words),
        "capitals": 100 * F.regexp_count(text, F.lit("[A-Z]")) > most_capitals * F.length(text),
        "signs": text.rlike(r"[#$%&*|]"),
    }


def mark_repeats(rows: DataFrame, id_column: str, digest_column: str, result: str) -> DataFrame:
    """Mark rows whose digest also belongs to a smaller id.

    Only the least id of each digest travels, and rows meet it by digest and id together, so the
    copies of one text stay spread over tasks. Rows without an id are no repeats and make none.
    """
    first = rows.filter(F.col(id_column).isNotNull()).groupBy(F.col(digest_column).alias("_digest")).agg(F.min(id_column).alias("_first"))
    joined = rows.join(first, (F.col(digest_column) == F.col("_digest")) & (F.col(id_column) == F.col("_first")), "left")
    return joined.withColumn(result, F.col(id_column).isNotNull() & F.col("_first").isNull()).drop("_digest", "_first")
