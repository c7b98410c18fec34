"""Grouping keys and display values for reports: tag sets, image sizes and heatmap colors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat_ws,
    floor,
    format_string,
    greatest,
    least,
    lit,
    sort_array,
    when,
)

# Tags added by the blog platform that are unrelated to a post's subject.
SERVICE_TAGS = ("p-news",)

# Heatmap color scale: red is constant; as the value rises, green falls from 255 and blue rises from 0, by up to 250.
HEAT_RED, HEAT_GREEN, HEAT_RANGE = 0x30, 255, 250


def is_subject_tag(tag: Column, excluded: Sequence[str] = SERVICE_TAGS) -> Column:
    """Return whether a tag should be included in reports, i.e. it is neither null nor excluded."""
    return tag.isNotNull() & ~tag.isin(list(excluded))


def distinct_subject_tags(
    tags: Column | str, excluded: Sequence[str] = SERVICE_TAGS
) -> Column:
    """Return a post's distinct subject tags sorted by code point, or an empty array if ``tags`` is null."""
    excluded_array = lit([*excluded, None]).cast("array<string>")
    return sort_array(array_except(coalesce(tags, array()), excluded_array))


def size_label(width: Column | str, height: Column | str) -> Column:
    """Format a size as ``900 x 600``, longer side first. A null side copies the other; two nulls give `` x ``."""
    longer = greatest(width, height)
    shorter = least(width, height)
    return concat_ws("", longer.cast("string"), lit(" x "), shorter.cast("string"))


def heatmap_color(value: Column, max_value: Column) -> Column:
    """Return the hex color of a heatmap cell, from ``#30ff00`` at zero to ``#3005fa`` at ``max_value``."""
    shift = when(max_value > 0, value / max_value * HEAT_RANGE).otherwise(0.0)
    return format_string(
        "#%02x%02x%02x", lit(HEAT_RED), floor(HEAT_GREEN - shift), floor(shift)
    )
