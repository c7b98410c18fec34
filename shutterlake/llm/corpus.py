"""Corpus table I/O and document keys.

All operators handle edge cases the same way. A null text is treated as empty, and a null ``doc_id`` sorts last. IDs
need not be unique, so a document is identified by ``DOC_KEY``: its ID (``owner``) and a hash of its text
(``version``). Rows with the same key are duplicates, and each gets its own result row. Other columns are ignored
regardless of their names, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from shutterlake.session import overriding
from shutterlake.sources.folders import materialize

DOC_KEY = ["owner", "version"]
MAX_OWNER_ID = (1 << 63) - 1

# Maximum number of document keys to broadcast. The resulting hash table takes about 40 MB.
MAX_BROADCAST_DOCUMENTS = 500_000

# A job's shuffle files are unused once its table is written, so delete them then instead of at the next full GC.
WORKING_TABLE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def write_working_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a compressed table in shared storage, where it survives executor loss."""
    with overriding(df.sparkSession, WORKING_TABLE_SETTINGS):
        return materialize(df)


def text_or_empty(docs: DataFrame) -> Column:
    return coalesce(docs["text"], lit(""))


def doc_key_columns(docs: DataFrame) -> list[Column]:
    owner = coalesce(docs["doc_id"].cast("long"), lit(MAX_OWNER_ID))
    return [owner.alias("owner"), xxhash64(text_or_empty(docs)).alias("version")]


def select_keyed_docs(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, the document key, ``extra_cols`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        docs["doc_id"].cast("long"),
        *doc_key_columns(docs),
        *extra_cols,
        text_or_empty(docs).alias("text"),
    )


def exclude_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``keys_df``, preserving all columns."""
    return _join_on_keys(docs, keys_df, "left_anti")


def select_one_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key in ``keys_df``, chosen deterministically regardless of row order."""
    matched_df = _join_on_keys(docs, keys_df, "left_semi")
    keyed_df = matched_df.select(*doc_key_columns(matched_df), struct("*").alias("row"))
    return (
        keyed_df.groupBy(*DOC_KEY)
        .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        .select("row.*")
    )


def _join_on_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on the document key. The texts are shuffled only if the key count exceeds the broadcast limit."""
    keys_df = write_working_table(keys_df.select(*DOC_KEY).distinct())
    join_condition = [
        key_col == keys_df[name]
        for key_col, name in zip(doc_key_columns(docs), DOC_KEY)
    ]
    return docs.join(
        broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_DOCUMENTS else keys_df,
        join_condition,
        how,
    )
