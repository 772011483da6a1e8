"""Detect PII in known formats, and other identifier-like tokens, within a single text.

The patterns use possessive quantifiers and only start matching at the beginning of a character
run. They match the same text as their backtracking equivalents, but in linear time and without
recursion, regardless of the run's length.
"""

import codecs
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_sort,
    coalesce,
    concat,
    decode,
    encode,
    exists,
    forall,
    format_string,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from rollcall.llm.expressions import let, prefix_scan

WORD = r"\p{L}+"
_CONTEXT_CHARS = 60
_MENTIONS_SCHEMA = (
    "array<struct<start: int, end: int, kind: string, value: string,"
    " before: array<string>, after: array<string>>>"
)


@dataclass(frozen=True)
class IdentifierFormat:
    """A regex `pattern` whose leftmost, non-overlapping matches are filtered by `is_valid`."""

    pattern: str
    is_valid: Callable[[Column], Column] = lambda _: lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(octets, lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True))


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    reversed_digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    checksum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda a, b: a + b
    )
    return when(
        length(_extract_digits(value)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


FORMATS = {
    "email": IdentifierFormat(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": IdentifierFormat(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": IdentifierFormat(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": IdentifierFormat(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

# Candidates are digit groups, or tokens containing a digit, an at sign or an underscore.
_TOKEN_CHAR = r"[\p{L}0-9_./@+-]"
_CANDIDATE = IdentifierFormat(
    rf"(?<!{_TOKEN_CHAR})(?:[(+]?[0-9]++(?:(?:[ .-]|\) ?| \()[0-9]++)*+"
    rf"|(?={_TOKEN_CHAR}*?[0-9@_])[@\p{{L}}])"
    rf"(?:{_TOKEN_CHAR}*[\p{{L}}0-9])?",
    lambda value: length(value) >= 6,
)


def mentions(text: Column) -> Column:
    """Return all `FORMATS` matches, plus candidates (null `kind`) that do not overlap a match.

    Each mention has a `value`, `start` and exclusive `end` offsets in code points, and up to two
    lowercase context words `before` and `after` it. Mentions are sorted by position.
    """
    matches = [
        _matches(text, kind, fmt)
        for kind, fmt in [*FORMATS.items(), (None, _CANDIDATE)]
    ]

    def drop_overlapping_candidates(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            overlaps = (get(max_ends, i - 1) > span["start"]) | (
                get(spans, i + 1)["start"] < span["end"]
            )
            return span["kind"].isNotNull() | ~overlaps.eqNullSafe(True)

        return F.filter(spans, should_keep)

    def resolve_overlaps(spans: Column) -> Column:
        return let(
            prefix_scan(spans["end"], greatest),
            lambda max_ends: drop_overlapping_candidates(spans, max_ends),
        )

    may_contain_id = text.rlike("[0-9@_]")
    return when(
        may_contain_id, let(sort_array(concat(*matches)), resolve_overlaps)
    ).otherwise(_empty_mentions())


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`, merging overlaps."""
    spans_by_start = array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )

    def replace_spans(
        utf32_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def offset_after(num_spans: Column) -> Column:
            return coalesce(get(max_ends, num_spans - 1), lit(0))

        def render_span(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            with_prefix = concat(
                slice_text(offset_after(i), span["start"]), placeholder
            )
            return when(offset_after(i) <= span["start"], with_prefix)

        suffix = slice_text(offset_after(size(sorted_spans)), length(text))
        return concat(array_join(transform(sorted_spans, render_span), ""), suffix)

    # UTF-32 uses four bytes per character, so slicing does not require scanning the text.
    def encode_and_replace(sorted_spans: Column, max_ends: Column) -> Column:
        return let(
            encode(text, "UTF-32"),
            lambda utf32_text: replace_spans(utf32_text, sorted_spans, max_ends),
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: encode_and_replace(sorted_spans, max_ends),
        )

    return when(size(spans) > 0, let(spans_by_start, redact_sorted)).otherwise(text)


def _empty_mentions() -> Column:
    return array().cast(_MENTIONS_SCHEMA)


def _matches(text: Column, kind: str | None, fmt: IdentifierFormat) -> Column:
    """Return the valid matches of `fmt`, with offsets from cumulative match and gap lengths."""

    def tokenize(gap: Column) -> Column:
        return regexp_extract_all(lower(gap), lit(WORD), 0)

    def build_mentions(values: Column, gaps: Column, ends: Column) -> Column:
        def build_mention(value: Column, i: Column) -> Column:
            before = tokenize(substring(gaps[i], -_CONTEXT_CHARS, _CONTEXT_CHARS))
            after = tokenize(substring(gaps[i + 1], 1, _CONTEXT_CHARS))
            mention = struct(
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                lit(kind).cast("string").alias("kind"),
                value.alias("value"),
                reverse(F.slice(reverse(before), 1, 2)).alias("before"),
                F.slice(after, 1, 2).alias("after"),
            )
            return when(fmt.is_valid(value), mention)

        return array_compact(transform(values, build_mention))

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return let(
            prefix_scan(lengths, operator.add),
            lambda ends: build_mentions(values, gaps, ends),
        )

    def locate_if_any_valid(values: Column) -> Column:
        spans = let(split(text, fmt.pattern), lambda gaps: locate_matches(values, gaps))
        return when(exists(values, fmt.is_valid), spans).otherwise(_empty_mentions())

    return let(regexp_extract_all(text, lit(fmt.pattern), 0), locate_if_any_valid)
