"""Column expressions that find and replace spans of text.

A span is a struct with `start` and `end` as zero-based code point offsets; `end` is exclusive.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from wickwork.llm.rows import evaluate_once


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as spans with a `value` field.

    Each span also has the text `before` and `after` it, up to the neighbouring match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = evaluate_once(
            split(text, pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(F.array())

    return evaluate_once(
        regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty
    )


def drop_overlapping_spans(spans: Column, reserved: Column) -> Column:
    """Return the `spans` that do not overlap any span in `reserved`.

    A single sweep over the ends of `spans` and the starts of `reserved` tracks the running maximum
    end offset of the reserved spans.
    """

    def make_event(position: Column, reserved_end: Column, index: Column) -> Column:
        return struct(
            position.alias("at"), reserved_end.alias("reach"), index.alias("index")
        )

    def sweep(candidates: Column, events: Column) -> Column:
        def keep_if_disjoint(index: Column, max_end: Column) -> Column:
            return when(
                get(candidates, index)["start"] >= max_end, get(candidates, index)
            )

        max_ends = prefix_scan(events["reach"], greatest)
        return F.filter(
            zip_with(events["index"], max_ends, keep_if_disjoint),
            lambda s: s.isNotNull(),
        )

    def filter_spans(candidates: Column) -> Column:
        ends = transform(candidates, lambda span, i: make_event(span["end"], lit(0), i))
        starts = transform(
            reserved, lambda span: make_event(span["start"], span["end"], lit(-1))
        )
        return evaluate_once(
            sort_array(concat(ends, starts)), lambda events: sweep(candidates, events)
        )

    return evaluate_once(spans, filter_spans)


def replace_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Replace each span with `label(span)`. Overlapping spans are merged and use the first label.

    The text is sliced as UTF-32, where seeking to a code point needs no scan from the start.
    """

    def rewrite(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            part = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), part), "UTF-32")

        def render_gap_and_label(span: Column, i: Column) -> Column:
            is_disjoint = span["start"] >= max_ends[i]
            return when(
                is_disjoint,
                concat(slice_text(max_ends[i], span["start"]), span["label"]),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(
            array_join(transform(sorted_spans, render_gap_and_label), ""), suffix
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(concat(F.array(lit(0)), sorted_spans["end"]), greatest)
        encoded = encode(text, "UTF-32")
        return evaluate_once(
            max_ends,
            lambda ends: evaluate_once(
                encoded, lambda utf32: rewrite(utf32, sorted_spans, ends)
            ),
        )

    def add_label(span: Column) -> Column:
        return struct(
            *(span[n].alias(n) for n in ("start", "end")), label(span).alias("label")
        )

    labelled_spans = sort_array(transform(spans, add_label))
    return when(
        size(spans) > 0, evaluate_once(labelled_spans, apply_replacements)
    ).otherwise(text)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n), doubling the stride on each pass."""

    def scan_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(exponents, array, scan_pass)

    return evaluate_once(values, scan)
