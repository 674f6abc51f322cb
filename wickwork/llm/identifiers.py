"""Detect personal identifiers (PII) using strict formats and looser candidate patterns."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from wickwork.llm.rows import evaluate_once
from wickwork.llm.spans import find_matches

# Quantifiers are possessive, and matches are anchored to the start of a character run or the end of
# the previous match. This keeps matching linear and avoids stack overflows on very long runs.
_EMAIL_PATTERN = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"

_HEX_GROUPS_PATTERN = r"\p{XDigit}{1,4}+(?::{1,2}\p{XDigit}{1,4}+){2,}+"
_DIGIT_GROUP_PATTERN = r"[0-9]++(?![\p{L}@_])"
_NUMBER_PATTERN = rf"[+(]{{0,2}}{_DIGIT_GROUP_PATTERN}(?:(?:[\x20.-]|\)\x20?|\x20?\(){_DIGIT_GROUP_PATTERN})*+"
_CODE_PATTERN = r"(?=[\p{L}._%+-]*+[0-9@])[\p{L}0-9]++(?:[._%+@-][\p{L}0-9]++)*+"
_CANDIDATE_PATTERN = rf"(?<![\p{{L}}0-9._%+@-])(?:{_HEX_GROUPS_PATTERN}|{_NUMBER_PATTERN}|{_CODE_PATTERN})"


class IdentifierFormat(NamedTuple):
    """Matching rules for one kind of identifier.

    `pattern` and `is_valid` define the strict format; `shape` is a loose regex that every variant
    matches. `hint` is a cheap prefilter: a text that does not match it cannot match `pattern`.
    """

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    shape: str


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        checksum = aggregate(terms, lit(0), lambda acc, x: acc + x)
        return length(digits).between(16, 19) & (checksum % 10 == 0)

    return evaluate_once(_extract_digits(value), is_valid_number)


def _is_valid_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


FORMATS = {
    "email": IdentifierFormat("@", _EMAIL_PATTERN, lambda _: lit(True), shape="@"),
    "ip": IdentifierFormat(
        r"[0-9]\.",
        _IP_PATTERN,
        _is_valid_ip,
        shape=r"^\p{XDigit}++(?:[.:]++\p{XDigit}++){2,7}$",
    ),
    "card": IdentifierFormat(
        "[0-9]", _CARD_PATTERN, _is_valid_card, shape=r"^(?:[0-9Xx][\x20.-]?){12,19}$"
    ),
    "phone": IdentifierFormat(
        r"\+", _PHONE_PATTERN, _is_valid_phone, shape=r"^(?:[\x20+().-]*+[0-9]){6,15}$"
    ),
}


def extract_formatted_identifiers(text: Column) -> Column:
    """Extract the valid matches of each format, tagged with `kind`, ordered by kind then start."""

    def extract_kind(kind: str, fmt: IdentifierFormat) -> Column:
        valid = F.filter(
            find_matches(text, fmt.pattern), lambda m: fmt.is_valid(m["value"])
        )
        tagged = transform(valid, lambda match: match.withField("kind", lit(kind)))
        return when(text.rlike(fmt.hint), tagged).otherwise(array())

    all_matches = concat(*(extract_kind(kind, fmt) for kind, fmt in FORMATS.items()))
    return when(may_contain_identifiers(text), all_matches).otherwise(array())


def extract_candidate_identifiers(text: Column) -> Column:
    """Extract numbers, addresses and codes of any length that may be PII, with a null `kind`."""
    matches = find_matches(text, _CANDIDATE_PATTERN)
    return transform(
        matches, lambda match: match.withField("kind", lit(None).cast("string"))
    )


def may_contain_identifiers(text: Column) -> Column:
    """Check for a digit or `@`, as a cheap prefilter that rules out most prose."""
    return text.rlike("[0-9@]")


def matches_kind_shape(value: Column, kind: Column) -> Column:
    """Check `value` against the `shape` regex for `kind`. Kinds with no format accept any value."""
    is_match = lit(True)
    for name, fmt in FORMATS.items():
        is_match = when(kind == name, value.rlike(fmt.shape)).otherwise(is_match)
    return is_match
