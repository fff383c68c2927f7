"""Chat formatting on token level: turns become token ids with reserved marks and a loss mask.

Every turn is ``<|turn|>`` role ``<|text|>`` content ``<|end|>``. The marks are ids above
the vocabulary, put between separately encoded segments, so no text can produce them.
In the readable form, a control string that occurs in a role or text gets a backslash
after its first character (one more for each that is there already), which reading back
removes. The mask covers what an assistant said and nothing else.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.byte_bpe import load_bpe, worker_bpe
from chatlens.llm.words import text_slices

MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: Strings with a meaning in this template or in other common ones.
CONTROL_STRINGS = (
    *MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<|startoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
)
_TAILS = "|".join(
    re.escape(first) + r"{}(?=\\*(?:" + "|".join(re.escape(c[1:]) for c in CONTROL_STRINGS if c[0] == first) + "))" for first in "<["
)
_PLAIN = re.compile(_TAILS.replace("{}", ""))
_ESCAPED = re.compile(_TAILS.replace("{}", r"\\"))
_FORMATTED = "struct<ids:array<int>, loss:array<boolean>, formatted:string>"
_READ = "struct<turns:array<struct<role:string, text:string>>, loss_texts:array<string>>"


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][0], text)


def format_chats(
    turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role",
    text_column: str = "text", assistant: str = "assistant", rank_file: str | None = None,
) -> DataFrame:
    """One row per conversation: ``(id_column, ids, loss, formatted)``.

    ``loss`` marks each token that belongs to a text of the ``assistant`` role. Turns come in
    the order of ``order_column``, those without a place first; turns in the same place are
    ordered by role, then text, and repeated turns all stay. A null role or text is empty.
    A null id is a conversation of its own. Other columns are not read. An empty table gives
    an empty result.
    """
    sent = turns.sparkSession.sparkContext.broadcast(load_bpe(turns.sparkSession, rank_file))

    @F.arrow_udf(_FORMATTED)
    def assemble(column: pa.Array) -> pa.Array:
        bpe = worker_bpe(sent.value)
        said = column.flatten()
        roles, texts = ([escape(t or "") for t in said.field(k).to_pylist()] for k in (0, 1))
        segments = [s for pair in zip(roles, texts) for s in pair]
        encoded = [ids[a:b] for part in text_slices(pa.array(segments, pa.string())) for ids, ends in [bpe.encode(part)] for a, b in zip(ends, ends[1:])]
        marks = [np.array([bpe.table.size + k], dtype=np.uint32) for k in range(len(MARKS))]
        rows, turn = [], 0
        for length in np.diff(column.offsets.to_numpy()).tolist():
            pieces, learned = [], []
            for k in range(turn, turn + length):
                pieces += [marks[0], encoded[2 * k], marks[1], encoded[2 * k + 1], marks[2]]
                learned += [0, 0, 0, int(roles[k] == assistant), 0]
            size = np.array([len(p) for p in pieces])
            end = np.cumsum(size)
            change = np.zeros(int(end[-1]) + 1, dtype=np.int64)
            np.add.at(change, end - size, learned)
            np.add.at(change, end, np.negative(learned))
            text = "".join(MARKS[0] + roles[k] + MARKS[1] + texts[k] + MARKS[2] for k in range(turn, turn + length))
            rows.append({"ids": np.concatenate(pieces).astype(np.int32), "loss": np.cumsum(change[:-1]) > 0, "formatted": text})
            turn += length
        return pa.array(rows, pa.struct([("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_())), ("formatted", pa.string())]))

    turn = F.struct(*[F.col(c).alias(n) for c, n in ((order_column, "place"), (role_column, "role"), (text_column, "text"))])
    said = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return (
        turns.groupBy(F.col(id_column).alias("conversation")).agg(said.alias("said"))
        .select(F.col("conversation").alias(id_column), assemble("said").alias("chat"))
        .select(id_column, "chat.*")
    )


def read_chats(chats: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Add what token ids and mask say: ``turns`` with role and text, and ``loss_texts``, all unescaped."""
    sent = chats.sparkSession.sparkContext.broadcast(load_bpe(chats.sparkSession, rank_file))

    @F.arrow_udf(_READ)
    def read(ids: pa.Array, loss: pa.Array) -> pa.Array:
        table = worker_bpe(sent.value).table
        plain = lambda part: unescape(table.decode(part).tobytes().decode())
        rows = []
        for tokens, mask in zip(ids, loss):
            tokens, mask = tokens.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            at = [np.flatnonzero(tokens == table.size + k).tolist() for k in range(len(MARKS))]
            turns = [{"role": plain(tokens[a + 1 : b]), "text": plain(tokens[b + 1 : c])} for a, b, c in zip(*at)]
            edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
            rows.append({"turns": turns, "loss_texts": [plain(tokens[a:b]) for a, b in zip(edges[::2], edges[1::2])]})
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("loss_texts", pa.list_(pa.string()))]))

    return chats.withColumn("read_back", read("ids", "loss")).select(*chats.columns, "read_back.*")
