"""Copies of chat exports that can leave the house."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig

#: Columns that name a person or a conversation.
NAMING_COLUMNS = ("user_id", "room_code", "closed_by")


def _pseudonym(secret: str, column: str):
    """Keyed digests of a client's texts.

    This is Python on purpose: as part of a Spark expression, the secret would be readable in query plans and event logs.
    """
    key = hmac.digest(secret.encode(), column.encode(), "sha256")

    @F.arrow_udf("string")
    def pseudonym(client: pa.Array, text: pa.Array) -> pa.Array:
        def one(owner: str | None, value: str | None) -> str | None:
            if value is None:
                return None
            scope = b"-" if owner is None else b"%d:%b" % (len(owner.encode()), owner.encode())
            return f"p-{hmac.digest(key, scope + value.encode(), 'sha256').hex()[:40]}"

        return pa.array(map(one, client.to_pylist(), text.to_pylist()), pa.string())

    return pseudonym


def pseudonymous_copy(raw: DataFrame, secret: str, config: ReportConfig = DEFAULT) -> DataFrame:
    """The same rows and columns, with pseudonyms for users, rooms and agents, and without comments that people wrote.

    A text has one pseudonym within its client and column, whatever file it is in, and another with
    any other client. Nulls and the closers that reports treat apart stay, so all reports stay the same. Without the
    secret, nobody can find an original by trying out likely ones.
    """
    if not secret:
        raise ValueError("a secret is needed")
    closer = F.col("closed_by")
    changed = {name: _pseudonym(secret, name)("client_id", name) for name in NAMING_COLUMNS}
    changed["closed_by"] = F.when(closer.isin(config.bot_closer, *config.excluded_agent_closers), closer).otherwise(changed["closed_by"])
    changed["closing_comment"] = F.when(closer == config.bot_closer, F.col("closing_comment"))
    return raw.select(*[changed[name].alias(name) if name in changed else F.col(name) for name in raw.columns])
