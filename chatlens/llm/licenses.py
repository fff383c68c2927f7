"""Licence scan: winnowed fingerprints find candidate templates, banded alignment measures them.

Templates are cut into runs of words whose hashes are winnowed: of every few neighbours the
least is kept. Texts keep all of theirs, so even a notice of three words is met whatever
stands around it. An inverted index from fingerprint to template positions gives candidates,
each with the shift between text and template. A word alignment in a narrow band around that
shift then reports how much of the template is there and where. Where licences share a
wording, the licence and its version are read from the notice itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.license_templates import TEMPLATES, named_license
from chatlens.llm.words import ALPHANUMERIC, RollingHash, TextSlice, Words, limit_batches, text_slices, words_of

GRAM, WINDOW, BAND = 3, 2, 8
#: Words after an aligned notice that may still give its licence's version, such as 'version 2.1'.
NAME_WORDS = 3
_NOTICES = "array<struct<template:string, license:string, coverage:double, start:int, end:int>>"
_NOTICE_TYPE = pa.struct([("template", pa.string()), ("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])


class TemplateIndex(NamedTuple):
    """Word hashes of each template, and the sorted fingerprints with their template and word position."""

    names: tuple[tuple[str, str | None], ...]
    words: list[np.ndarray]
    code: np.ndarray
    template: np.ndarray
    place: np.ndarray


def _grams(words: Words, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Word-gram hashes and the word each begins at."""
    last = np.cumsum(np.bincount(words.row, minlength=rows))[words.row] if len(words.row) else words.row
    first = np.flatnonzero(np.arange(len(words.code)) + GRAM <= last)
    if not len(first):
        return np.zeros(0, np.uint64), first
    return RollingHash(words.code).of(first, first + GRAM), first


def _fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed word-gram hashes of a template and the word each begins at."""
    code, first = _grams(words, 1)
    least = np.ones(len(code), dtype=bool)
    for step in range(1, WINDOW):
        least[:-step] &= code[:-step] <= code[step:]
    kept = least.copy()
    for step in range(1, WINDOW):
        kept[step:] |= code[step:] < code[:-step]
    return code[kept], first[kept]


def index_templates(templates: tuple[tuple[str, str | None, str], ...] = TEMPLATES) -> TemplateIndex:
    words, codes, owners, places = [], [], [], []
    for k, (_, _, text) in enumerate(templates):
        (part,) = text_slices(pa.array([text]))
        found = words_of(part, ALPHANUMERIC)
        code, first = _fingerprints(found)
        words.append(found.code)
        codes.append(code)
        owners.append(np.full(len(code), k))
        places.append(first)
    code, owner, place = map(np.concatenate, (codes, owners, places))
    order = np.argsort(code, kind="stable")
    return TemplateIndex(tuple(t[:2] for t in templates), words, code[order], owner[order], place[order])


def align(text: np.ndarray, template: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Best local alignment whose shift stays within the band: matched words, first and end word in the text.

    A match counts 2, a different, missing or extra word costs 1.
    """
    width = 2 * band + 1
    before: list[tuple[int, int, int]] = [(0, 0, 0)] * (width + 1)  # score, matched words, first word
    best = (0, 0, 0, 0)
    for i, word in enumerate(template.tolist()):
        row: list[tuple[int, int, int]] = []
        for offset in range(width):
            j = i + shift - band + offset
            if not 0 <= j < len(text):
                row.append((0, 0, 0))
                continue
            score, matched, first = before[offset]
            if text[j] == word:
                cell = (score + 2, matched + 1, first if score else j)
            else:
                cell = (score - 1, matched, first)
            score, matched, first = before[offset + 1]
            cell = max(cell, (score - 1, matched, first))
            if row:
                score, matched, first = row[-1]
                cell = max(cell, (score - 1, matched, first))
            row.append(cell if cell[0] > 0 else (0, 0, 0))
            if cell[0] > best[0]:
                best = (cell[0], cell[1], cell[2], j + 1)
        before = [*row, (0, 0, 0)]
    return best[1:]


def _license_of(part: TextSlice, words: Words, first: int, end: int, last: int) -> tuple[str | None, int]:
    """Licence named by the notice from word `first` to `end`, and the notice's end with the version; its row ends at word `last`."""
    begin = words.start[first]
    # One character a byte, so that places in the string are places in the data.
    named = named_license(part.data[begin : words.end[min(end + NAME_WORDS, last) - 1]].tobytes().decode("latin-1"))
    if named is None:
        return None, end
    return named[0], max(end, int(np.searchsorted(words.start[first:last], begin + named[1])) + first)


def _notices(part: TextSlice, index: TemplateIndex, least_coverage: float) -> list[list[dict]]:
    rows = part.last - part.first
    words = words_of(part, ALPHANUMERIC)
    out: list[list[dict]] = [[] for _ in range(rows)]
    code, first = _grams(words, rows)
    low, high = np.searchsorted(index.code, code, "left"), np.searchsorted(index.code, code, "right")
    bounds = np.concatenate(([0], np.cumsum(np.bincount(words.row, minlength=rows))))
    candidates: dict[int, dict[tuple[int, int], int]] = {}  # by row: template and shift, with the last word they meet at
    for at in np.flatnonzero(high > low).tolist():
        row = int(words.row[first[at]])
        for k in range(low[at], high[at]):
            word = int(first[at] - bounds[row])
            candidates.setdefault(row, {})[int(index.template[k]), word - int(index.place[k])] = word
    for row, tried in candidates.items():
        text = words.code[bounds[row] : bounds[row + 1]]
        hits, near, done = [], {}, {}
        for (template, shift), word in sorted(tried.items()):
            after = done.get(template, 0)  # a notice may follow right after the same one
            if word < after or shift - near.get(template, -len(text) - (1 << 30)) <= BAND // 2:
                continue
            near[template] = shift
            matched, start, end = align(text[after:], index.words[template], shift - after)
            start, end = start + after, end + after
            coverage = matched / len(index.words[template])
            if coverage >= least_coverage:
                licence = index.names[template][1]
                if licence is None:
                    licence, end = _license_of(part, words, bounds[row] + start, bounds[row] + end, bounds[row + 1])
                    end -= int(bounds[row])
                if licence:
                    hits.append((matched, coverage, -start, template, end, licence))
                done[template] = end
                del near[template]
        taken: list[tuple[int, int]] = []
        for _, coverage, start, template, end, licence in sorted(hits, reverse=True):
            if all(end <= a or -start >= b for a, b in taken):
                taken.append((-start, end))
                base, data = part.bounds[row], part.data
                span = [words.start[bounds[row] - start], words.end[bounds[row] + end - 1]]
                place = [int(((data[base:at] & 0xC0) != 0x80).sum()) for at in span]
                out[row].append({"template": index.names[template][0], "license": licence, "coverage": round(coverage, 4), "start": place[0], "end": place[1]})
        out[row].sort(key=lambda notice: notice["start"])
    return out


def scan_licenses(
    docs: DataFrame, text_column: str = "text", result: str = "notices", least_coverage: float = 0.8,
    templates: tuple[tuple[str, str | None, str], ...] = TEMPLATES,
) -> DataFrame:
    """Add the licence notices of each text: template, licence, share of the template's words found, and span.

    Spans are code points, end exclusive, in order and without overlaps; where templates
    overlap, the one with more matched words stays. A template without a licence takes the one
    that the notice names, and a notice that names none is not reported. A null or empty text has no notices.
    Other columns stay, except one already named ``result``, which is replaced.
    """
    limit_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(index_templates(templates))

    @F.arrow_udf(_NOTICES)
    def scan(column: pa.Array) -> pa.Array:
        return pa.array([n for part in text_slices(column) for n in _notices(part, sent.value, least_coverage)], pa.list_(_NOTICE_TYPE))

    return docs.withColumn(result, scan(F.col(text_column)))
