"""Parallel JDBC reads and writes of the post and image tables in a relational database.

The schema is lossless in any database. Timestamps are stored as epoch microseconds, which are independent of time
zone; tags are a JSON array; and unique keys use a SHA-256 digest of the URL, because databases differ in maximum
key length and in whether case and trailing spaces are significant. Existing tables of the same names with native
timestamp and array columns are read and written without conversion. JDBC writes the JVM's local time to timestamp
columns without a time zone, so run Spark's JVMs in UTC for those.

Each batch is loaded into a staging table and merged inside the database, so its cost scales with the batch size.
Writing requires permission to create tables, and only SELECT, INSERT and UPDATE privileges on post and image.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, element_at
from pyspark.sql.types import DataType, IntegralType, StructType

from shutterlake.operators.keys import IdRange, unique_row_id, with_fresh_ids
from shutterlake.sources import schemas
from shutterlake.sources.dialects import get_dialect
from shutterlake.sources.folders import materialize

log = logging.getLogger(__name__)

POST_TABLE, IMAGE_TABLE = "post", "image"
MAX_WRITE_ATTEMPTS = 3
MAX_CONNECTIONS = 8
# URLs stored as CLOBs cannot be compared directly, so they are matched on a prefix of this length.
URL_PREFIX_LENGTH = 1000

_CONSTRAINTS = (
    f"ALTER TABLE {POST_TABLE} ADD UNIQUE (url_key)",
    f"ALTER TABLE {IMAGE_TABLE} ADD UNIQUE (post_id, url_key)",
    f"ALTER TABLE {IMAGE_TABLE} ADD FOREIGN KEY (post_id) REFERENCES {POST_TABLE} (id)",
)
_REQUIRED_COLUMNS = ("id", "post_id", "url")
_SQL_TYPES = {
    schemas.LONG: "BIGINT",
    schemas.INT: "INTEGER",
    schemas.TIMESTAMP: "BIGINT",
}
_ENCODERS = {schemas.TIMESTAMP: "unix_micros({})", schemas.STRING_ARRAY: "to_json({})"}
_DECODERS = {
    schemas.TIMESTAMP: "timestamp_micros({})",
    schemas.STRING_ARRAY: "from_json({}, 'array<string>')",
}


class Database:
    """Client for the database at a JDBC ``url``, using at most ``connections`` concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = MAX_CONNECTIONS,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.dialect = get_dialect(url)

    def export(self, posts: DataFrame, images: DataFrame) -> None:
        """Like :meth:`load`, but also update posts that have changed since a previous export."""
        if self._exists(POST_TABLE):
            self.update_posts(
                materialize(
                    posts.select(schemas.POSTS.names).subtract(self.read_posts())
                )
            )
        self.load(posts, images)

    def load(self, posts: DataFrame, images: DataFrame) -> None:
        """Create the tables if needed and insert missing rows, posts first. Idempotent."""
        self._create(POST_TABLE, schemas.POSTS)
        self._create(IMAGE_TABLE, schemas.IMAGES)
        self.insert_posts(posts)
        self.insert_images(images)
        # Building indexes in bulk is much faster than row by row, so the initial load adds the constraints last.
        if not self._has_foreign_key(IMAGE_TABLE):
            self.execute(*_CONSTRAINTS)

    def read_posts(self, post_ids: DataFrame | None = None) -> DataFrame:
        """Read all posts lazily, or snapshot those in ``post_ids``, whose ``id`` values must be distinct."""
        return self._read(POST_TABLE, schemas.POSTS, "id", post_ids)

    def read_images(self, post_ids: DataFrame | None = None) -> DataFrame:
        """Read all images lazily, or snapshot those of the posts in ``post_ids`` (distinct ``id`` values)."""
        return self._read(IMAGE_TABLE, schemas.IMAGES, "post_id", post_ids)

    def find_posts(self, df: DataFrame) -> DataFrame:
        """Return a snapshot of the posts whose ``url`` exactly matches one in ``df``.

        The database matches the URLs, using an index if it has one. Its comparison may be inexact, so Spark rechecks.
        """
        urls = df.select("url").dropna().distinct()
        url_template = self._address(POST_TABLE)
        lookup_urls = materialize(urls.withColumn("id", unique_row_id(["url"])))
        with (
            self._staged(
                POST_TABLE, self._encode(POST_TABLE, lookup_urls.schema, lookup_urls)
            ) as staging,
            self._derived(
                "address",
                f"SELECT DISTINCT {url_template.format(staging)} AS address FROM {staging}",
            ) as url_table,
            self._derived(
                "id",
                f"SELECT id FROM {POST_TABLE} WHERE {url_template.format(POST_TABLE)} IN (SELECT address FROM {url_table})",
            ) as id_table,
        ):
            posts = self._read_named(POST_TABLE, schemas.POSTS, "id", id_table)
        return posts.join(lookup_urls, "url", "left_semi").select(schemas.POSTS.names)

    def query(self, statement: str, schema: StructType) -> DataFrame:
        """Run a query in the database and materialize the ``schema`` columns of its result."""
        options = {**self.properties, "fetchsize": "5000"}
        if self.dialect.exact_session:
            options["sessionInitStatement"] = self.dialect.exact_session
        result = self.spark.read.jdbc(
            self.url, f"({statement}) answer", properties=options
        )
        return materialize(_decode_rows(result, schema))

    def add_posts(self, posts: DataFrame, existing_ids: IdRange) -> bool:
        """Assign new ids to and insert posts that were missing when the table's id range was ``existing_ids``.

        Return False if some were skipped because a concurrent writer has since inserted a possible duplicate.
        """
        return self._add(POST_TABLE, schemas.POSTS, ["url"], posts, existing_ids)

    def add_images(self, images: DataFrame, existing_ids: IdRange) -> bool:
        """Like :meth:`add_posts`, for images."""
        return self._add(
            IMAGE_TABLE, schemas.IMAGES, schemas.IMAGE_KEY, images, existing_ids
        )

    def insert_posts(self, posts: DataFrame) -> None:
        """Insert the posts whose ids are not already in the table."""
        self._insert(POST_TABLE, schemas.POSTS, posts)

    def insert_images(self, images: DataFrame) -> None:
        """Insert the images whose ids are not already in the table."""
        self._insert(IMAGE_TABLE, schemas.IMAGES, images)

    def update_posts(self, posts: DataFrame) -> None:
        """Update posts by id: stage the new values in parallel, then apply them in a single statement."""
        with self._staged(
            POST_TABLE, self._encode(POST_TABLE, schemas.POSTS, posts)
        ) as staging:
            new_value = f"(SELECT changed.{{0}} FROM {staging} changed WHERE changed.id = {POST_TABLE}.id)"
            assignments = ", ".join(
                f"{name} = {new_value.format(name)}"
                for name in schemas.POST_VALUES.names
            )
            self.execute(
                f"UPDATE {POST_TABLE} SET {assignments} WHERE id IN (SELECT id FROM {staging})"
            )

    def restart_counter(self, table: str, next_id: int) -> None:
        """Restart the table's auto-increment counter at ``next_id``, if it has one."""
        if self._numbers_itself(table):
            self.execute(
                self.dialect.restart_counter.format(table=table, first=next_id)
            )

    def column_type(self, table: str, name: str) -> DataType:
        """Return the Spark data type of a column."""
        return _column_types(self._schema(table))[name]

    def qualified(self, table: str) -> str:
        """Return the schema-qualified table name."""
        with self._catalog(table) as (_, (_, schema, _)):
            return f'"{schema}".{table}' if schema else table

    def id_range(self, table: str) -> IdRange:
        """Return the minimum and maximum id, queried separately so that each is a single index lookup."""
        return self._value(f"SELECT MIN(id) FROM {table}"), self._value(
            f"SELECT MAX(id) FROM {table}"
        )

    def execute(self, *statements: str) -> int:
        """Run the statements in one transaction and return the number of rows affected by the last one."""
        with self._transaction() as connection:
            for statement in statements:
                jdbc_statement = connection.createStatement()
                jdbc_statement.execute(statement)
            return jdbc_statement.getUpdateCount()

    def _add(
        self,
        table: str,
        schema: StructType,
        key: Sequence[str],
        df: DataFrame,
        existing_ids: IdRange,
    ) -> bool:
        """Insert rows with new ids. Auto-increment tables assign their own, and only they allow concurrent writers."""
        if not self._numbers_itself(table):
            self._insert(table, schema, with_fresh_ids(df, key, existing_ids))
            return True
        df = materialize(
            self._encode(table, schema, df.withColumn("id", unique_row_id(key)))
        )
        column_list = ", ".join(name for name in df.columns if name != "id")
        key_templates = (
            self._address(table) if name == "url" else f"{{}}.{name}" for name in key
        )
        conflict_conditions = [
            f"{template.format('kept')} = {template.format('added')}"
            for template in key_templates
        ]
        conflict_conditions += (
            [] if existing_ids[1] is None else [f"kept.id > {existing_ids[1]}"]
        )
        with self._staged(table, df) as staging:
            inserted_count = self.execute(
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging} added "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} kept WHERE {' AND '.join(conflict_conditions)})"
            )
        return inserted_count == df.count()

    def _insert(self, table: str, schema: StructType, df: DataFrame) -> None:
        """Write directly to an empty table. Otherwise the database skips existing ids, so Spark need not read them."""
        df = self._encode(table, schema, df)
        if self._is_empty(table):
            self._fill(table, df)
            return
        column_list = ", ".join(df.columns)
        with self._staged(table, df) as staging:
            self.execute(
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging} added "
                f"WHERE NOT EXISTS (SELECT 1 FROM {table} kept WHERE kept.id = added.id)"
            )

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table with the column types of ``table``, yield its name and drop it on exit."""
        staging = f"{table}_staging_{uuid.uuid4().hex}"
        self.execute(
            f"CREATE TABLE {staging} AS SELECT {', '.join(df.columns)} FROM {table} WITH NO DATA",
            f"ALTER TABLE {staging} ADD PRIMARY KEY (id)",
        )
        try:
            self._fill(staging, df)
            yield staging
        finally:
            self.execute(f"DROP TABLE {staging}")

    @contextmanager
    def _derived(self, column: str, query: str) -> Iterator[str]:
        """Create an indexed table from a single-column query, yield its name and drop it on exit."""
        table = f"derived_{uuid.uuid4().hex}"
        self.execute(
            f"CREATE TABLE {table} AS {query} WITH NO DATA",
            f"INSERT INTO {table} {query}",
            f"CREATE INDEX {table}_index ON {table} ({column})",
        )
        try:
            yield table
        finally:
            self.execute(f"DROP TABLE {table}")

    def _fill(self, table: str, df: DataFrame) -> None:
        """Write the rows to an empty table, one transaction per connection.

        If a task is lost after it commits, Spark's retry violates the primary key and fails the write. The next
        attempt then writes only the rows that are still missing.
        """
        options = {**self.properties, "batchsize": "5000"}
        for attempt in range(1, MAX_WRITE_ATTEMPTS + 1):
            missing = (
                df
                if attempt == 1
                else materialize(df.join(self._scan(table), "id", "left_anti"))
            )
            try:
                # Range-partition by id so each task writes its own range of the index, which reduces lock contention.
                partitioned = missing.repartitionByRange(
                    self.connections, "id"
                ).sortWithinPartitions("id")
                partitioned.write.jdbc(
                    self.url, table, mode="append", properties=options
                )
                return
            except Py4JJavaError:
                if attempt == MAX_WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "Attempt %d to write table %s failed; sending the missing rows again",
                    attempt,
                    table,
                )

    def _encode(self, table: str, schema: StructType, df: DataFrame) -> DataFrame:
        """Convert ``df`` to the table's column types, adding ``url_key`` if the table has that column."""
        table_schema = self._schema(table)
        digest_exprs = (
            ["sha2(url, 256) AS url_key"]
            if "url_key" in _column_types(table_schema)
            else []
        )
        return df.selectExpr(
            *_build_conversion_exprs(schema, table_schema, _ENCODERS), *digest_exprs
        )

    def _schema(self, table: str) -> StructType:
        return self.spark.read.jdbc(self.url, table, properties=self.properties).schema

    def _address(self, table: str) -> str:
        """Return the SQL expression used to compare URLs, with a ``{}`` placeholder for the table alias."""
        if "url_key" in _column_types(self._schema(table)):
            return "{}.url_key"
        is_clob = "CLOB" in self._about_column(table, "url", "TYPE_NAME").upper()
        return (
            f"CAST({{}}.url AS VARCHAR({URL_PREFIX_LENGTH}))" if is_clob else "{}.url"
        )

    def _numbers_itself(self, table: str) -> bool:
        return self._about_column(table, "id", "IS_AUTOINCREMENT") == "YES"

    def _about_column(self, table: str, column: str, attribute: str) -> str:
        with self._catalog(table) as (metadata, table_ref):
            result = metadata.getColumns(
                *table_ref,
                column.upper() if metadata.storesUpperCaseIdentifiers() else column,
            )
            return result.getString(attribute) if result.next() else ""

    def _read(
        self, table: str, schema: StructType, join_key: str, post_ids: DataFrame | None
    ) -> DataFrame:
        if post_ids is None:
            return _decode_rows(self._scan(table), schema)
        with self._staged(POST_TABLE, post_ids.select("id")) as id_table:
            return self._read_named(table, schema, join_key, id_table)

    def _read_named(
        self, table: str, schema: StructType, join_key: str, id_table: str
    ) -> DataFrame:
        subquery = f"(SELECT kept.* FROM {table} kept JOIN {id_table} wanted ON kept.{join_key} = wanted.id) chosen"
        return materialize(_decode_rows(self._scan(subquery), schema))

    def _scan(self, table: str) -> DataFrame:
        """Read a table in parallel, allowing predicate pushdown only on integer columns.

        A database may compare text inexactly, be unable to compare long text, or compare timestamps in its own time
        zone. Non-integer columns are therefore wrapped in a no-op expression that Spark cannot push down.
        """
        options = {**self.properties, "fetchsize": "5000"}
        df = self.spark.read.jdbc(
            self.url, table, predicates=self._slices(table), properties=options
        )
        non_integer_columns = (
            field.name
            for field in df.schema
            if not isinstance(field.dataType, IntegralType)
        )
        return df.withColumns(
            {name: element_at(array(f"`{name}`"), 1) for name in non_integer_columns}
        )

    def _slices(self, table: str) -> list[str]:
        """Return one id-range predicate per connection, balanced by row count despite id skew, in one index pass."""
        rows_per_partition = (
            self._value(f"SELECT COUNT(*) FROM {table}") // self.connections + 1
        )
        predicates, lower_predicate = [], "id IS NOT NULL"
        while True:
            remaining_ids_query = (
                f"SELECT id FROM {table} WHERE {lower_predicate} ORDER BY id"
            )
            upper_bound = self._value(
                f"{remaining_ids_query} OFFSET {rows_per_partition} ROWS FETCH NEXT ROW ONLY"
            )
            if upper_bound is None:
                return [*predicates, lower_predicate]
            predicates.append(f"{lower_predicate} AND id < {upper_bound}")
            lower_predicate = f"id >= {upper_bound}"

    def _create(self, table: str, schema: StructType) -> None:
        if self._exists(table):
            return
        text_type = "CLOB" if self.url.startswith("jdbc:derby:") else "TEXT"
        definitions = [
            f"{field.name} {_SQL_TYPES.get(field.dataType, text_type)}"
            + (" NOT NULL" if field.name in _REQUIRED_COLUMNS else "")
            for field in schema
        ]
        definitions += ["url_key CHAR(64) NOT NULL", "PRIMARY KEY (id)"]
        self.execute(f"CREATE TABLE {table} ({', '.join(definitions)})")

    def _exists(self, table: str) -> bool:
        with self._catalog(table) as (metadata, table_ref):
            return metadata.getTables(*table_ref, None).next()

    def _has_foreign_key(self, table: str) -> bool:
        with self._catalog(table) as (metadata, table_ref):
            return metadata.getImportedKeys(*table_ref).next()

    @contextmanager
    def _catalog(self, table: str) -> Iterator[tuple]:
        """Yield the JDBC ``DatabaseMetaData`` and the ``(catalog, schema, name)`` that identifies the table in it."""
        with self._transaction() as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            yield metadata, (None, connection.getSchema(), name)

    def _is_empty(self, table: str) -> bool:
        return self._value(f"SELECT MIN(id) FROM {table}") is None

    def _value(self, query: str) -> int | None:
        with self._transaction() as connection:
            result = connection.createStatement().executeQuery(query)
            return result.getObject(1) if result.next() else None

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def _column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in schema}


def _decode_rows(df: DataFrame, schema: StructType) -> DataFrame:
    return df.selectExpr(*_build_conversion_exprs(schema, df.schema, _DECODERS)).to(
        schema
    )


def _build_conversion_exprs(
    schema: StructType, table_schema: StructType, converters: Mapping
) -> list[str]:
    """Build select expressions for ``schema``, converting the columns whose type differs in ``table_schema``."""
    table_types = _column_types(table_schema)
    return [
        (
            field.name
            if table_types[field.name] == field.dataType
            else f"{converters.get(field.dataType, '{}').format(field.name)} AS {field.name}"
        )
        for field in schema
    ]
