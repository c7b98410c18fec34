"""Render heatmap cells as standalone SVG images."""

from __future__ import annotations

import html
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    format_string,
    lit,
    regexp_replace,
    replace,
    sort_array,
    stack,
    struct,
)

from shutterlake.reports.yearly import YEARS
from shutterlake.sources.folders import Folder

LABEL_WIDTH, CELL_WIDTH, ROW_HEIGHT = 280, 80, 24

_SVG_OPEN_TEMPLATE = (
    '<svg xmlns="http://www.w3.org/2000/svg" width="%d" height="%d" font-family="monospace" font-size="13" '
    'text-anchor="end"><rect width="100%%" height="100%%" fill="white"/>'
)
_ROW_TEMPLATE = (
    f'<g transform="translate(0 %d)"><text x="{LABEL_WIDTH - 8}" y="17">%s</text>%s</g>'
)
_CELL_TEMPLATE = (
    f'<svg x="%d"><rect width="{CELL_WIDTH - 1}" height="{ROW_HEIGHT - 1}" fill="%s"/>'
    f'<text x="{CELL_WIDTH - 8}" y="17">%d</text></svg>'
)


def render_svg_lines(cells: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Render each ``report`` as numbered ``svg`` lines: the header, one line per label, and the closing tag."""
    column_index = array_position(lit(list(years)), col("year")) - 1
    cell = struct(
        column_index,
        format_string(
            _CELL_TEMPLATE, LABEL_WIDTH + column_index * CELL_WIDTH, "color", "value"
        ).alias("svg"),
    )
    row_svg = array_join(sort_array(collect_list(cell))["svg"], "")
    rows = (
        cells.groupBy("report", "position", "label")
        .agg(row_svg.alias("cells"))
        .select(
            "report",
            col("position").alias("line"),
            format_string(
                _ROW_TEMPLATE,
                col("position") * ROW_HEIGHT,
                _escape_xml("label"),
                "cells",
            ).alias("svg"),
        )
    )

    header_cells = "".join(
        _CELL_TEMPLATE % (LABEL_WIDTH + index * CELL_WIDTH, "white", year)
        for index, year in enumerate(years)
    )
    width = lit(LABEL_WIDTH + len(years) * CELL_WIDTH)
    end_line = col("last") + 1
    header = concat(
        format_string(_SVG_OPEN_TEMPLATE, width, end_line * ROW_HEIGHT),
        lit(header_cells),
    )
    last_positions = cells.groupBy("report").agg(F.max("position").alias("last"))
    return rows.union(
        last_positions.select(
            "report", stack(lit(2), lit(0), header, end_line, lit("</svg>"))
        )
    )


def write_heatmaps(lines: DataFrame, folder: str) -> None:
    """Write each report's lines to ``report=<name>/heatmap.svg`` under ``folder``, which must not already exist."""
    sorted_lines = lines.repartition("report").sortWithinPartitions("report", "line")
    sorted_lines.drop("line").write.partitionBy("report").text(
        folder, compression="none"
    )
    for partition_name in Folder(lines.sparkSession, folder).names("report=*"):
        partition_folder = Folder(lines.sparkSession, f"{folder}/{partition_name}")
        (part_file,) = partition_folder.names("part-*")
        partition_folder.rename(part_file, "heatmap.svg")


def _escape_xml(column_name: str) -> Column:
    """Escape arbitrary EXIF text for XML, replacing control characters and Unicode noncharacters with spaces."""
    escaped = regexp_replace(column_name, r"[\p{Cc}\p{IsNoncharacter_Code_Point}]", " ")
    for character in "&<>":
        escaped = replace(escaped, lit(character), lit(html.escape(character)))
    return escaped
