"""Persistent SQL views of the standard reports that always reflect the latest data.

A view stores only its SQL text, which resolves the store's files at query time. Long-running sessions therefore see
later writes, and readers need Spark but not this library. The definitions can be saved to a folder, as a script that
each session runs once, or to a database in the session's metastore, where they are available without any setup.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shutterlake.functions.dates import SECONDS_PER_DAY
from shutterlake.reports.views import (
    CAMERAS_VIEW,
    DIMENSIONS_VIEW,
    ISO_VIEW,
    POSTS_VIEW,
)
from shutterlake.reports.yearly import (
    MIN_CAMERA_IMAGES,
    MIN_SETTING_IMAGES,
    POSTS_LABEL,
    YEARS,
)
from shutterlake.sources.dataset import JDBC_PREFIX
from shutterlake.sources.folders import Folder
from shutterlake.sources.live_sql import build_live_query, quote_identifier
from shutterlake.sources.schemas import IMAGES, POSTS
from shutterlake.sources.store import Store
from shutterlake.sources.table import Table

STORED_POSTS_VIEW = "stored_posts"
STORED_IMAGES_VIEW = "stored_images"

_STATEMENT_SEPARATOR = ";\n\n"
_YEAR_SQL = f"year(date_from_unix_date(int(floor(unix_seconds(date_published) / {SECONDS_PER_DAY}))))"
_YEAR_COLUMNS_SQL = ",\n       ".join(
    f"sum(if(year = {year}, counted, 0)) AS `{year}`" for year in YEARS
)

# Images are pre-aggregated per post, which leaves only a few rows per post before the join.
_POST_YEAR_JOIN_SQL = (
    f"JOIN (SELECT id AS post_id, {_YEAR_SQL} AS year FROM {{posts}}) USING (post_id)"
)
_REPORT_QUERIES = {
    CAMERAS_VIEW: f"""SELECT exif_camera_model,
       {_YEAR_COLUMNS_SQL},
       sum(counted) AS total
FROM (
    SELECT post_id, exif_camera_model, count(*) AS counted, min(exif_date_time) AS first_capture
    FROM {{images}} WHERE exif_camera_model IS NOT NULL GROUP BY ALL
) {_POST_YEAR_JOIN_SQL}
GROUP BY exif_camera_model HAVING total >= {MIN_CAMERA_IMAGES}
ORDER BY min(first_capture) NULLS LAST, exif_camera_model""",
    ISO_VIEW: rf"""SELECT exif_iso,
       {_YEAR_COLUMNS_SQL},
       sum(counted) AS total
FROM (SELECT post_id, exif_iso, count(*) AS counted FROM {{images}} WHERE exif_iso IS NOT NULL GROUP BY ALL)
{_POST_YEAR_JOIN_SQL}
GROUP BY exif_iso HAVING total >= {MIN_SETTING_IMAGES}
ORDER BY if(exif_iso RLIKE r'\A *[-+]?\d+ *\z', try_cast(exif_iso AS INT), NULL) NULLS LAST, exif_iso""",
    POSTS_VIEW: f"""SELECT metric,
       {_YEAR_COLUMNS_SQL}
FROM (SELECT '{POSTS_LABEL}' AS metric, {_YEAR_SQL} AS year, 1 AS counted FROM {{posts}})
GROUP BY metric""",
    DIMENSIONS_VIEW: f"""SELECT timestamp_seconds({SECONDS_PER_DAY}L * unix_date(make_date(year, 1, 1)))
           AS date_published,
       min(struct(-images, image_size)).image_size AS image_size, max(images) AS count, 1L AS row_number
FROM (
    SELECT year, concat_ws('', string(longer), ' x ', string(shorter)) AS image_size, sum(counted) AS images
    FROM (
        SELECT post_id, greatest(width, height) AS longer, least(width, height) AS shorter, count(*) AS counted
        FROM {{images}} GROUP BY ALL
    ) {_POST_YEAR_JOIN_SQL}
    GROUP BY year, longer, shorter
)
GROUP BY year""",
}


def install_views(spark: SparkSession, data_dir: str, catalog: str) -> str:
    """Write the view definitions for a store, or a folder of Parquet tables, as a versioned script in ``catalog``.

    Return the script's path, which can be passed directly to ``spark-sql -i``. An unchanged script is not rewritten.
    """
    script = "".join(
        statement + _STATEMENT_SEPARATOR
        for statement in _build_view_statements(spark, data_dir, "TEMPORARY VIEW")
    )
    folder = Folder(spark, catalog)
    script_names = _list_view_scripts(folder)
    if not script_names or folder.read(script_names[-1]) != script:
        latest_version = (
            int(script_names[-1].removeprefix("views-").removesuffix(".sql"))
            if script_names
            else 0
        )
        script_names.append(f"views-{latest_version + 1:06d}.sql")
        folder.write(script_names[-1], script)
    return f"{catalog}/{script_names[-1]}"


def attach_views(spark: SparkSession, catalog: str) -> None:
    """Register the views installed in ``catalog`` as temporary views. Only needs to be called once per session."""
    folder = Folder(spark, catalog)
    script_names = _list_view_scripts(folder)
    if not script_names:
        raise FileNotFoundError(f"No views are installed in {catalog}.")
    for statement in folder.read(script_names[-1]).split(_STATEMENT_SEPARATOR)[:-1]:
        spark.sql(statement)


def create_views(spark: SparkSession, data_dir: str, database: str) -> None:
    """Create permanent views in a catalog database, visible to all sessions that share the metastore."""
    statements = _build_view_statements(
        spark, data_dir, "VIEW", f"{quote_identifier(database)}."
    )
    for statement in (
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}",
        *statements,
    ):
        spark.sql(statement)


def _build_view_statements(
    spark: SparkSession, data_dir: str, view_type: str, prefix: str = ""
) -> list[str]:
    if data_dir.startswith(JDBC_PREFIX):
        raise ValueError(
            "A JDBC URL may hold a password, so it is not written into a view."
        )
    store = Store(spark, data_dir)
    folder = Folder(spark, data_dir)

    def build_source_query(table: Table, schema: StructType) -> str:
        parquet_name = f"{table.path.rpartition('/')[2]}.parquet"
        if folder.holds(parquet_name) and not table.exists():
            return f"SELECT {', '.join(schema.names)} FROM parquet.{quote_identifier(f'{folder.uri()}/{parquet_name}')}"
        return build_live_query(table, schema.names)

    queries = {
        STORED_POSTS_VIEW: build_source_query(store.posts, POSTS),
        STORED_IMAGES_VIEW: build_source_query(store.images, IMAGES),
    }
    for name, template in _REPORT_QUERIES.items():
        queries[name] = template.format(
            posts=prefix + STORED_POSTS_VIEW, images=prefix + STORED_IMAGES_VIEW
        )
    return [
        f"CREATE OR REPLACE {view_type} {prefix}{name} AS\n{query}"
        for name, query in queries.items()
    ]


def _list_view_scripts(folder: Folder) -> list[str]:
    return sorted(folder.names(f"views-{'[0-9]' * 6}.sql"))
