"""Expose a stored table as a plain Spark SQL query that resolves the published files each time it is analysed."""

from __future__ import annotations

from collections.abc import Sequence

from shutterlake.session import empty_dataframe
from shutterlake.sources.folders import Folder
from shutterlake.sources.schemas import INT, columns
from shutterlake.sources.table import MARKERS_FOLDER, SNAPSHOT, Table, Version

# Commit markers are listed before the data files, so every version the query reads is complete. The snapshot version
# filter is pushed down to the scan, which skips superseded files using Parquet footer statistics.
_PUBLISHED_ROWS_SQL = """WITH published AS (
    SELECT int(substring_index(value, '-', 1)) AS number, value RLIKE '^[0-9]+-{snapshot}' AS whole FROM text.{markers}
), written AS (
    SELECT * FROM parquet.{files} WITH ('recursiveFileLookup' = 'true')
), base AS (
    SELECT * FROM written WHERE _version = (SELECT max(number) FROM published WHERE whole)
), deltas AS (
    SELECT * FROM written
    WHERE _version > (SELECT max(number) FROM published WHERE whole) AND _version IN (SELECT number FROM published)
)
"""


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def build_live_query(table: Table, column_names: Sequence[str]) -> str:
    """Build a query that selects the given columns from a bucketed table whose deltas contain no deletes."""
    if table.has_older_layout():
        raise ValueError(
            f"SQL cannot tell which files of {table.path} are published; call Table.compact() once."
        )
    folder = Folder(table.spark, table.path)
    _ensure_snapshot_exists(table, folder)
    markers_glob, files_glob = (
        quote_identifier(f"{folder.uri()}/{prefix}[0-9]*")
        for prefix in (f"{MARKERS_FOLDER}/", "")
    )
    ctes = _PUBLISHED_ROWS_SQL.format(
        snapshot=SNAPSHOT, markers=markers_glob, files=files_glob
    )
    select_list = ", ".join(column_names)
    if not table.key:
        return f"{ctes}SELECT {select_list} FROM base\nUNION ALL SELECT {select_list} FROM deltas"
    key_list = ", ".join(table.key)
    latest_values = ", ".join(
        name if name in table.key else f"max_by({name}, _version)"
        for name in column_names
    )
    return (
        f"{ctes}SELECT {select_list} FROM base LEFT ANTI JOIN deltas USING ({key_list})\n"
        f"UNION ALL SELECT {latest_values} FROM deltas GROUP BY {key_list}"
    )


def _ensure_snapshot_exists(table: Table, folder: Folder) -> None:
    """Publish an empty snapshot so Spark can infer the schema. It uses version 0, which never conflicts with writers."""
    empty_snapshot = Version(0, SNAPSHOT)
    if not folder.holds(f"{MARKERS_FOLDER}/{empty_snapshot.name}"):
        empty_df = empty_dataframe(table.spark, columns(table.schema, _version=INT))
        empty_df.write.mode("append").parquet(f"{table.path}/{empty_snapshot.name}")
        empty_snapshot.mark_published(folder)
