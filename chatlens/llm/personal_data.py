"""Find and mask personal data with Spark's own functions: patterns, checksums and context words.

A pattern proposes spans, a check on the matched text confirms them, and words just before
a span raise or lower its score. E-mail and IP addresses, card numbers (Luhn) and phone
numbers are reported whenever they are confirmed; IBANs (mod 97) and secrets only when
their score reaches the asked level.

Spark returns matches without their positions. Splitting a text by the same pattern gives
what lies between the matches, so running sums of lengths give the positions. Every pattern
scans a text once: its possible starts are anchored to where a run of its first characters
begins or where the match before it ended.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """One kind of personal data: its pattern, quick sign that a text may have it, base score and context words."""

    name: str
    pattern: str
    sign: str
    score: float
    context: str


#: Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_COUNTRIES = "|".join(IBAN_LENGTHS.values()).replace(" ", "|")
#: The country's length, so that capitals or digits after a number are not taken for a part of it; other countries may have any.
_IBAN = "|".join(
    [rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items()]
    + [rf"(?!{_COUNTRIES})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}"]
)
_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++", "@", 0.9, r"(?i)mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, r"(?i)\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", 0.7, r"(?i)card|visa|payment|credit"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.7, r"(?i)phone|call|mobile|\btel"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", r"[A-Z]{2}[0-9]{2}", 0.8, r"(?i)iban|account|bank"),
    Kind("secret", r"""(?i)(?<![A-Za-z0-9])(?:password|passwd|secret|token|api_?key)\x20?[=:]\x20?["']?[A-Za-z0-9_+/.-]{8,}+""", r"[=:]", 0.6, r"(?i)login|credential|auth"),
)
#: Cards within a longer run of digits, such as one before its expiry date: whole groups as cards have them, from an issuer's first digits.
_CARD_GROUPS = (
    r"[0-9]{4}(?:[\x20-][0-9]{4}){3}[\x20-][0-9]{3}", r"[0-9]{4}(?:[\x20-][0-9]{4}){3}",
    r"[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{5}", r"[0-9]{4}[\x20-][0-9]{6}[\x20-][0-9]{4}", r"[0-9]{13,19}",
)
BASE_KINDS = ("email", "ip", "card", "phone")
#: Words that speak for an example rather than a person's data.
DOUBTFUL_CONTEXT = r"(?i)example|sample|dummy|version|\btest"
CONTEXT_CHARACTERS = 40
_SPAN = "array<struct<kind:string, start:bigint, end:bigint, score:double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _mod_97(text: Column) -> Column:
    """Remainder of an IBAN's number: first four characters last, letters as 10 to 35."""
    letters = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substring(letters, 5, 64), F.substring(letters, 1, 4))
    return F.aggregate(
        F.filter(F.split(turned, ""), lambda c: c != ""), F.lit(0),
        lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )


def _confirmed(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|\z)){4}\z")
    if kind == "card":
        return F.length(_digits(text)).between(13, 19) & F.call_function("luhn_check", _digits(text))
    if kind == "phone":
        return F.length(_digits(text)).between(9, 15)
    if kind == "iban":
        return F.length(F.regexp_replace(text, " ", "")).between(15, 34) & (_mod_97(text) == 1)
    return F.lit(True)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind in order, by code points, with their scores."""
    pieces = F.zip_with(
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda between, match: F.struct(between.alias("between"), match.alias("match")),
    )
    placed = F.aggregate(
        F.filter(pieces, lambda p: p["match"].isNotNull()),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_SPAN).alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["between"]) + F.length(p["match"])).alias("at"),
            F.when(_confirmed(kind.name, p["match"]), F.concat(done["spans"], F.array(F.struct(
                F.lit(kind.name).alias("kind"),
                (done["at"] + F.length(p["between"])).alias("start"),
                (done["at"] + F.length(p["between"]) + F.length(p["match"])).alias("end"),
                _score(kind, F.right(p["between"], F.lit(CONTEXT_CHARACTERS))).alias("score"),
            )))).otherwise(done["spans"]).alias("spans"),
        ),
    )["spans"]
    return F.when(text.rlike(kind.sign), placed).otherwise(F.array().cast(_SPAN))


def _score(kind: Kind, before: Column) -> Column:
    raised = F.when(before.rlike(kind.context), 0.2).otherwise(0.0)
    lowered = F.when(before.rlike(DOUBTFUL_CONTEXT), 0.3).otherwise(0.0)
    return F.round(F.least(F.lit(kind.score) + raised - lowered, F.lit(1.0)), 2)


def find_personal_data(docs: DataFrame, text_column: str = "text", result: str = "personal_data", least_score: float = 0.5) -> DataFrame:
    """Add the spans of personal data of each text: kind, start, end (code points, end exclusive) and score.

    Spans are in order of kind, then start; spans of different kinds may overlap. Confirmed
    e-mail addresses, IP addresses, card and phone numbers are always listed, other kinds from
    ``least_score`` on. A null or empty text has no spans. Other columns stay, except one
    already named ``result``, which is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = [_spans(text, kind) if kind.name in BASE_KINDS else F.filter(_spans(text, kind), lambda s: s["score"] >= least_score) for kind in KINDS]
    return docs.withColumn(result, F.concat(*found))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace confirmed personal data by its kind in brackets, such as ``[EMAIL]``.

    Kinds are masked one after another, longest forms first, so overlapping spans are masked
    by the first of them. Card numbers are also found among the groups of a longer run of digits. Texts without personal data, null ones included, are unchanged.
    """
    order = ("secret", "iban", "phone", "card", "email", "ip")
    text = F.col(text_column)
    for kind in sorted(KINDS, key=lambda k: order.index(k.name)):
        docs = docs.withColumn(text_column, F.when(text.rlike(kind.sign), _masked(text, kind)).otherwise(text))
    return docs


def _cards_masked(run: Column) -> Column:
    """A run of digits that is no card number as a whole, with the card numbers among its groups masked."""
    tried = [F.regexp_extract_all(run, F.lit(rf"(?<![0-9])(?=[3-6]|2[2-7])(?=({groups})(?![0-9]))"), F.lit(1)) for groups in _CARD_GROUPS]
    cards = F.array_join(F.filter(F.array_distinct(F.concat(*tried)), lambda c: _confirmed("card", c)), "|")
    return F.when(cards == "", run).otherwise(F.regexp_replace(run, F.concat(F.lit("(?<![0-9])(?:"), cards, F.lit(")(?![0-9])")), F.lit("[CARD]")))


def _masked(text: Column, kind: Kind) -> Column:
    rest = _cards_masked if kind.name == "card" else lambda match: match
    pieces = F.zip_with(
        F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)),
        lambda between, match: F.concat(
            between, F.when(match.isNull(), "").when(_confirmed(kind.name, match), f"[{kind.name.upper()}]").otherwise(rest(match))
        ),
    )
    return F.array_join(pieces, "")
