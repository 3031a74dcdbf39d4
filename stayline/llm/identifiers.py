"""Finding e-mail and IP addresses, card numbers and phone numbers with built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayline.llm.arrays import let, prefix_scan

# What each digit counts in every second place of the Luhn checksum.
_LUHN_DOUBLED = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _normalise_ip(match: Column) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda part: part.try_cast("int"))
    return F.when(F.forall(parts, lambda part: part <= 255), F.concat_ws(".", parts))


def _normalise_card(match: Column) -> Column:
    def checked(digits: Column) -> Column:
        counted = F.transform(
            F.split(F.reverse(digits), "").cast("array<int>"),
            lambda digit, i: F.when(i % 2 == 1, F.lit(_LUHN_DOUBLED)[digit]).otherwise(
                digit
            ),
        )
        checksum = F.aggregate(counted, F.lit(0), lambda total, digit: total + digit)
        return F.when(F.length(digits).between(12, 19) & (checksum % 10 == 0), digits)

    return let(_extract_digits(match), checked)


def _normalise_phone(match: Column) -> Column:
    return let(
        _extract_digits(match),
        lambda digits: F.when(F.length(digits).between(9, 15), digits),
    )


class IdentifierType(NamedTuple):
    """A text without the ``sign`` has no match. ``value`` normalises a match, or rejects it."""

    name: str
    sign: str
    pattern: str
    value: Callable[[Column], Column]


# A match may only start where a run of its characters does, and gives nothing back. That changes
# no match, but keeps a long run from taking quadratic time or overflowing the stack.
IDENTIFIER_TYPES = (
    IdentifierType(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.lower,
    ),
    IdentifierType(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _normalise_ip
    ),
    IdentifierType("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _normalise_card),
    IdentifierType("phone", "[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _normalise_phone),
)


def find_match_spans(text: Column, pattern: str) -> Column:
    """A pattern's matches as ``start``, ``end`` and ``match``, in code points from 0."""

    def with_places(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(gaps, matches, lambda gap, one: F.length(gap) + F.length(one))
        )

        def span(match: Column, end: Column) -> Column:
            start = end - F.length(match)
            return F.struct(
                start.alias("start"), end.alias("end"), match.alias("match")
            )

        return F.when(F.size(matches) > 0, F.zip_with(matches, ends, span)).otherwise(
            F.array()
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_places)


def find_identifiers(text: Column) -> Column:
    """Spans of ``start``, ``rank``, ``end``, ``kind`` and ``value``, by start and order of kind.

    Each kind takes its leftmost matches that do not overlap, and drops those that fail its check.
    Spans of different kinds may overlap.
    """

    def spans_of(rank: int, kind: IdentifierType) -> Column:
        spans = F.transform(
            find_match_spans(text, kind.pattern),
            lambda found: F.struct(
                found.start.alias("start"),
                F.lit(rank).alias("rank"),
                found.end.alias("end"),
                F.lit(kind.name).alias("kind"),
                kind.value(found.match).alias("value"),
            ),
        )
        return F.filter(spans, lambda span: span.value.isNotNull())

    by_sign: dict[str, list[Column]] = {}
    for rank, kind in enumerate(IDENTIFIER_TYPES):
        by_sign.setdefault(kind.sign, []).append(spans_of(rank, kind))
    found = (
        F.when(text.rlike(sign), F.concat(*spans)).otherwise(F.array())
        for sign, spans in by_sign.items()
    )
    return F.sort_array(F.concat(*found))
