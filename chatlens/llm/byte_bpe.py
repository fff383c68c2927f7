"""Byte-level BPE encoding and decoding of text columns, with character offsets.

A rank file lists each token's bytes (base64) and its rank. The merges that the
``tokenizers`` library needs follow from the ranks: a token's last merge joins the two
parts that the lower ranks leave of it.

Texts are cut into pieces (words with a leading space, numbers, other signs, white space)
by character classes over whole batches. The library encodes each distinct piece once per
worker; the ids of a text are then gathered by piece. Offsets follow from the ids: every
token stands for a known number of bytes, so running sums of token lengths give byte
offsets, and running sums of leading bytes turn these into character offsets.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from chatlens.llm.words import TextSlice, limit_batches, range_codes, text_slices

#: How the rank files expect a text to be cut before merging; `piece_starts` does the same to whole arrays.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANK_FILE = "byte_bpe_50k.tiktoken"


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts left of a token when only merges of lower rank are made."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = min(range(len(joined)), key=joined.__getitem__)
        if joined[at] >= ranks[token]:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges single pieces as the ranks say, without special tokens."""
    letters = byte_characters()
    spell = lambda token: "".join(letters[b] for b in token)
    merges = [m for token in sorted(ranks, key=ranks.__getitem__) if (m := _last_merge(token, ranks))]
    model = models.BPE(
        vocab={spell(t): r for t, r in ranks.items()}, merges=[(spell(a), spell(b)) for a, b in merges], ignore_merges=True
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


_SPACE, _LETTER, _NUMBER, _OTHER = range(4)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    everything = "".join(map(chr, range(0xD800))) + "?" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    classes = np.full(0x110000, _OTHER, dtype=np.uint8)
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        for found in regex.finditer(pattern, everything):
            classes[found.start() : found.end()] = kind
    return classes


def piece_starts(points: np.ndarray, row_start: np.ndarray) -> np.ndarray:
    """Where pieces of `SPLIT_PATTERN` begin, given code points and a mark at each row's first one."""
    kind = character_classes()[points]
    blank = kind == _SPACE
    last = np.append(row_start[1:], True)
    changed = row_start | np.append(True, kind[1:] != kind[:-1])
    led = np.append(False, points[:-1] == 32) & ~row_start
    before_word = ~last & ~np.append(blank[1:], True)
    start = np.where(blank, changed | before_word, changed & ~led)

    mark = np.flatnonzero((points == 39) & start & ~last)
    second = points[mark + 1]
    short = mark[np.isin(second, [ord(c) for c in "stmd"])]
    long = mark[~last[mark + 1]]
    pair = np.stack((points[long + 1], points[np.minimum(long + 2, len(points) - 1)]))
    long = long[np.any([(pair[0] == ord(a)) & (pair[1] == ord(b)) for a, b in ("re", "ve", "ll")], axis=0)]
    for found, length in ((short, 2), (long, 3)):
        start[found + 1] = False
        after = found + length
        start[after[after < len(start)]] = True
    return start


class TokenTable:
    """Bytes of every token id, joined, so that a run of ids is decoded without a loop over tokens."""

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.size = max(tokens, default=-1) + 1
        listed = [tokens.get(i, b"") for i in range(self.size)]
        self.length = np.array([len(t) for t in listed], dtype=np.int64)
        self._start = np.cumsum(self.length) - self.length
        self._data = np.frombuffer(b"".join(listed), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of the ids, one after another; characters split over tokens come out whole."""
        length = self.length[ids]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ids) else 0
        return self._data[np.arange(total) + np.repeat(self._start[ids] - ends + length, length)]


class ByteBpe:
    """Encodes and decodes; made once per Python worker from a text that is sent to it."""

    #: Distinct pieces remembered at a time; beyond it the memory starts anew.
    MOST_PIECES = 1 << 18
    #: Pieces encoded at a time, as the tokenizer's own results take far more room than their ids.
    PIECES_AT_ONCE = 1 << 11

    def __init__(self, serialized: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(serialized)
        self._forget()

    @cached_property
    def table(self) -> TokenTable:
        """Only decoding and offsets need the tokens' bytes."""
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        return TokenTable({i: bytes(byte_of[c] for c in t) for t, i in self._tokenizer.get_vocab(False).items()})

    def _forget(self) -> None:
        self._codes = np.zeros(0, dtype=np.uint64)
        self._first = self._count = np.zeros(0, dtype=np.int64)
        self._ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, codes: np.ndarray, pieces: list[str]) -> None:
        """Encode new pieces and merge them into the sorted memory."""
        lots = (pieces[k : k + self.PIECES_AT_ONCE] for k in range(0, len(pieces), self.PIECES_AT_ONCE))
        encoded = [e.ids for lot in lots for e in self._tokenizer.encode_batch_fast(lot, add_special_tokens=False)]
        count = np.array([len(ids) for ids in encoded], dtype=np.int64)
        first = np.cumsum(count) - count + len(self._ids)
        self._ids = np.concatenate((self._ids, np.array([i for ids in encoded for i in ids], dtype=np.uint32)))
        all_codes = np.concatenate((self._codes, codes))
        order = np.argsort(all_codes, kind="stable")
        self._codes = all_codes[order]
        self._first = np.concatenate((self._first, first))[order]
        self._count = np.concatenate((self._count, count))[order]

    def _places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self._codes, codes)
        known = at < len(self._codes)
        known[known] = self._codes[at[known]] == codes[known]
        return at, known

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows of a slice one after another, and where each row's begin and end."""
        text = part.data.tobytes().decode()
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        bounds = np.concatenate(([0], np.cumsum((part.data & 0xC0) != 0x80)))[part.bounds]
        if not len(points):
            return np.zeros(0, dtype=np.uint32), np.zeros(len(bounds), dtype=np.int64)
        row_start = np.zeros(len(points) + 1, dtype=bool)
        row_start[bounds] = True
        start = np.flatnonzero(piece_starts(points, row_start[:-1]))
        end = np.append(start[1:], len(points))
        codes, first, piece = np.unique(range_codes(points, start, end), return_index=True, return_inverse=True)
        if not self._places(codes)[1].all():
            if len(self._codes) + len(codes) > self.MOST_PIECES:
                self._forget()
            new = np.flatnonzero(~self._places(codes)[1])
            self._learn(codes[new], [text[a:b] for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())])
        at = self._places(codes)[0][piece]
        count = self._count[at]
        stop = np.cumsum(count)
        ids = self._ids[np.arange(stop[-1]) + np.repeat(self._first[at] - stop + count, count)]
        return ids, np.append(0, stop)[np.searchsorted(start, bounds)]

    def offsets(self, ids: np.ndarray, part: TextSlice, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character and end of each token within its row; tokens that split a character all cover it."""
        end = np.cumsum(self.table.length[ids])
        start = end - self.table.length[ids]
        inside = (part.data & 0xC0) == 0x80
        begun = np.concatenate(([0], np.cumsum(~inside)))
        base = np.repeat(begun[part.bounds[:-1]], np.diff(rows))
        return begun[start] - inside[start] - base, begun[end] - base


@lru_cache(maxsize=4)
def worker_bpe(serialized: str) -> ByteBpe:
    return ByteBpe(serialized)


def load_bpe(spark: SparkSession, rank_file: str | None = None) -> str:
    """Read a rank file, local to the driver, into the serialized form that tasks are sent."""
    limit_batches(spark)
    with open(rank_file or default_rank_file(), "rb") as lines:
        return tokenizer_from_ranks(read_ranks(lines)).to_str()


def encode_texts(docs: DataFrame, text_column: str = "text", result: str = "tokens", rank_file: str | None = None, with_offsets: bool = False) -> DataFrame:
    """Add the token ids of each text as an array column, and on request each token's character range.

    ``result`` is a struct of ``ids`` and, with offsets, ``start`` and ``end`` (characters, end
    exclusive). A null text counts as empty and gives empty arrays. Special tokens have no
    meaning here: their names are encoded as ordinary text. Other columns stay, except one
    already named ``result``, which is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(load_bpe(docs.sparkSession, rank_file))
    fields = ["ids", "start", "end"] if with_offsets else ["ids"]

    # One slice's tokens leave before the next slice is encoded, so memory does not follow the batch.
    # The encoder and its memory of pieces end with the task, as workers live on and run other jobs' tasks.
    @F.arrow_udf("struct<" + ", ".join(f"{f}:array<int>" for f in fields) + ">")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = ByteBpe(sent.value)
        for column in columns:
            for part in text_slices(column):
                ids, ends = bpe.encode(part)
                values = (ids, *(bpe.offsets(ids, part, ends) if with_offsets else ()))
                bounds = pa.array(ends.astype(np.int32))
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(bounds, v.astype(np.int32)) for v in values], names=fields)

    return docs.withColumn(result, encode(F.col(text_column)))


def _binary_array(bounds: np.ndarray, data: np.ndarray, valid: pa.Array | None = None) -> pa.Array:
    """A binary column over bytes that lie one row after another, without copying them."""
    parts = [valid.buffers()[1] if valid is not None else None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, parts)


def decode_tokens(docs: DataFrame, ids_column: str, result: str = "decoded", rank_file: str | None = None) -> DataFrame:
    """Add the bytes that an array of token ids stands for; a null array gives null.

    The result is binary, as ids cut off anywhere may end within a character.
    """
    sent = docs.sparkSession.sparkContext.broadcast(load_bpe(docs.sparkSession, rank_file))

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        table = worker_bpe(sent.value).table
        bounds, ids = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
        rows = [table.decode(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
        return _binary_array(np.cumsum([0, *map(len, rows)]), np.concatenate([np.zeros(0, np.uint8), *rows]), column.is_valid())

    return docs.withColumn(result, decode(F.col(ids_column)))


def ids_digest(ids: str) -> Column:
    """SHA-256 of token ids as little-endian unsigned 32-bit integers, in lower-case hex."""

    @F.arrow_udf("binary")
    def as_bytes(column: pa.Array) -> pa.Array:
        ids = column.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        return _binary_array(column.offsets.to_numpy().astype(np.int64) * 4, ids)

    return F.sha2(as_bytes(F.col(ids)), 256)
