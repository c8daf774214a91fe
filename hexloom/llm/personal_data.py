"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust their score.

Every kind has a pattern, an optional validator (Luhn for payment cards, mod-97
for bank accounts, value ranges for addresses) and words that make a span more
credible when they stand next to it.  Patterns use possessive quantifiers and
look-behinds, so no text, however long, makes them back-track.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEAR = 40
"""Characters on either side of a span in which context words count."""

KEEP_FROM = 0.5
"""Spans that score less are dropped."""


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(match: Column) -> Column:
    """Whether the digits of ``match`` pass the Luhn check."""
    values = F.transform(
        F.split(F.reverse(_digits(match)), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10 == 0


def passes_mod97(match: Column) -> Column:
    """Whether ``match`` is a bank account number whose check digits are right."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, 5, 64), F.left(plain, F.lit(4)))
    # A letter counts as a two-digit number: A is 10, Z is 35.

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data."""

    name: str
    pattern: str
    only_if: Callable[[Column], Column]
    """A cheap test that every text holding such data passes."""
    valid: Callable[[Column], Column] = lambda match: F.lit(True)
    score: float = 0.6
    context: str = ""
    """Words that add 0.3 to the score when they stand near."""


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

BASE_KINDS = (
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda t: t.contains("@"),
        context="e-?mail|contact|write to",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda t: t.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
        lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        context=r"\bip\b|address|host|server",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda t: t.rlike(r"[0-9](?:[\x20-]?[0-9]){15}"),
        lambda m: F.length(_digits(m)).between(16, 19) & passes_luhn(m),
        context="card|visa|credit|payment",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda t: t.contains("+"),
        lambda m: F.length(_digits(m)).between(8, 15),
        context="phone|call|tel|mobile|fax",
    ),
)

MORE_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
        lambda t: t.rlike(r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}"),
        passes_mod97,
        context="iban|account|bank",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda t: t.rlike("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        lambda m: ~m.rlike("^(?:000|666|9)|-00-|-0000$"),
        score=0.3,  # no checksum: only context makes it credible
        context="ssn|social security",
    ),
)

BLOCK = 400
"""Matches that are gone through at once."""

SPANS = "array<struct<start:int,end:int,score:double>>"


def spans_of(text: Column, kind: Kind) -> Column:
    """Array of the spans of one kind: start, end (exclusive) in code points, and score.

    Matches are leftmost and do not overlap; one that fails its check is
    dropped and not tried again.  The text between matches gives both their
    places and their context, so each character is looked at a fixed number of
    times.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)
    parts = F.arrays_zip(found.alias("match"), between.alias("before"), F.slice(between, 2, 2**31 - 1).alias("after"))

    def size(part: Column) -> Column:
        return F.length(part["before"]) + F.coalesce(F.length(part["match"]), F.lit(0))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = state["at"] + size(part)
        near = F.concat_ws("\n", F.right(part["before"], F.lit(NEAR)), F.left(part["after"], F.lit(NEAR)))
        score = F.lit(kind.score) + F.when(F.lower(near).rlike(kind.context), 0.3).otherwise(0.0)
        span = F.struct(start.alias("start"), end.alias("end"), score.alias("score"))
        good = part["match"].isNotNull() & kind.valid(part["match"]) & (score >= KEEP_FROM)
        spans = F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def starts(blocks: Column) -> Column:
        def skip(state: Column, block: Column) -> Column:
            end = F.aggregate(block, state["at"], lambda at, part: at + size(part))
            return F.struct(end.alias("at"), F.array_append(state["starts"], state["at"]).alias("starts"))

        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts")), skip, lambda s: s["starts"])

    def spans_in(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.struct(start.alias("at"), F.array().cast(SPANS).alias("spans")), add, lambda s: s["spans"])

    # Appending copies an array, so matches are gone through in blocks: the work grows little faster than their number.
    blocks = _bound(parts, lambda p: F.transform(F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda i: F.slice(p, i, F.lit(BLOCK))))
    spans = _bound(blocks, lambda b: F.flatten(F.zip_with(b, starts(b), spans_in)))
    return F.when(kind.only_if(text), spans).otherwise(F.array().cast(SPANS))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> DataFrame:
    """``doc_id`` and one array of spans per kind, named after the kind, for every row of ``docs``.

    A null or empty text has no spans; repeated rows are answered each; other
    columns are ignored, whatever their names.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", *[spans_of(text, k).alias(k.name) for k in kinds])


def spans_as_text(kinds: tuple[Kind, ...]) -> Column:
    """``kind:start:end`` of all spans, comma-joined, kind by kind."""
    return F.array_join(F.concat(*[_labelled(k.name) for k in kinds]), ",")


def _labelled(name: str) -> Column:
    return F.transform(name, lambda s: F.concat_ws(":", F.lit(name), s["start"], s["end"]))
