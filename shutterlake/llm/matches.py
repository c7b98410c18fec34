"""Column expressions that find, extract and replace text spans in time linear in the text length.

Positions are zero-based code point offsets, and end positions are exclusive.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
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

# Prefix scans are built in chunks of this size, because appending to an array copies it.
CHUNK_SIZE = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does not guarantee this in higher-order functions."""
    return transform(array(value), func)[0]


def matches(text: Column, pattern: str) -> Column:
    """Return the ``value`` and ``end`` offset of every regex match.

    Spark does not expose these offsets, so they are computed as the cumulative length of the matches and gaps.
    """

    def add_end_offsets(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, pattern), 1, size(values))
        ).otherwise(values)
        ends = prefix_scan(
            zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value)),
            add,
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_end_offsets)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of ``numbers`` under ``combine``, with an initial value of zero."""

    def append_next(acc: Column, x: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), x)))

    def scan_in_chunks(numbers: Column) -> Column:
        def append_chunk(acc: Column, start: Column) -> Column:
            chunk_scan = aggregate(
                F.slice(numbers, start, CHUNK_SIZE), F.slice(acc, -1, 1), append_next
            )
            return concat(acc, F.slice(chunk_scan, 2, CHUNK_SIZE))

        values = aggregate(
            sequence(lit(1), size(numbers) + 1, lit(CHUNK_SIZE)),
            array(lit(0)),
            append_chunk,
        )
        return F.slice(values, 2, size(numbers))

    return bind_once(numbers, scan_in_chunks)


def make_text_range(start: Column, length: Column) -> Column:
    return struct(start.alias("first"), length.alias("size"))


def extract_substrings(text: Column, ranges: Column) -> Column:
    """Return the substring for each :func:`make_text_range` range, or an empty string if its size is not positive."""

    # UTF-32 is fixed-width, so indexing takes constant time. Prepend a byte-order mark (BOM) to each slice so that
    # decoding does not strip a leading BOM that belongs to the text.
    def extract_all(encoded: Column) -> Column:
        def decode_range(text_range: Column) -> Column:
            content = substring(
                encoded, 4 * text_range["first"] + 1, 4 * text_range["size"]
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), content), "UTF-32")

        return transform(ranges, decode_range)

    return bind_once(encode(text, "UTF-32"), extract_all)


def outermost_spans(spans: Column) -> Column:
    """Return the spans not contained in another, sorted by ``start``. Of spans with equal bounds, keep the first."""

    def add_sort_key(span: Column, index: Column) -> Column:
        sort_key = (
            span["start"].alias("start"),
            (-span["end"]).alias("back"),
            index.alias("place"),
        )
        return struct(*sort_key, span.alias("span"))

    def drop_nested(sorted_spans: Column) -> Column:
        def filter_by_max_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, i: span["end"] > coalesce(get(max_ends, i - 1), lit(0)),
            )

        return bind_once(prefix_scan(sorted_spans["end"], greatest), filter_by_max_end)

    return bind_once(sort_array(transform(spans, add_sort_key))["span"], drop_nested)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the :func:`outermost_spans` in the text with its ``replacement``."""

    def apply_replacements(sorted_spans: Column) -> Column:
        starts = array_prepend(sorted_spans["end"], 0)
        ends = array_append(sorted_spans["start"], F.length(text))
        gaps = extract_substrings(
            text,
            zip_with(
                starts, ends, lambda start, end: make_text_range(start, end - start)
            ),
        )
        return array_join(
            zip_with(
                gaps,
                sorted_spans["replacement"],
                lambda gap, repl: concat_ws("", gap, repl),
            ),
            "",
        )

    return bind_once(outermost_spans(spans), apply_replacements)
