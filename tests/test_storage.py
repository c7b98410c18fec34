"""Tests for versioned tables, scratch directories and the download cache."""

from __future__ import annotations

import hashlib
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from shutterlake.extract.charsets import decode_page
from shutterlake.operators.concurrency import run_concurrently
from shutterlake.sources import table as tables
from shutterlake.sources.folders import materialize, get_shared_folder, working_space
from shutterlake.sources.schemas import INT, STRING, columns
from shutterlake.sources.table import Table, publish, read_published
from tests.support.compare import collect_sorted_tuples

SCHEMA = columns(key=STRING, value=INT)


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


def test_new_table_returns_initial_rows_or_is_empty(spark, tmp_path, rows):
    assert Table(spark, str(tmp_path), SCHEMA).read().schema == SCHEMA
    assert collect_sorted_tuples(Table(spark, str(tmp_path), SCHEMA).read()) == []
    assert collect_sorted_tuples(
        Table(spark, str(tmp_path), SCHEMA, initial=rows(a=1).drop("value")).read()
    ) == [("a", None)]


def test_add_appends_without_key_and_upserts_with_key(spark, tmp_path, rows):
    append_table = Table(spark, f"{tmp_path}/log", SCHEMA, initial=rows(a=1, b=1))
    keyed_table = Table(
        spark, f"{tmp_path}/keyed", SCHEMA, key=["key"], initial=rows(a=1, b=1)
    )
    for batch in (rows(a=2), rows(a=3, c=3), rows(), rows(c=None)):
        append_table.add(batch)
        keyed_table.add(batch)

    assert collect_sorted_tuples(append_table.read()) == [
        ("a", 1),
        ("a", 2),
        ("a", 3),
        ("b", 1),
        ("c", None),
        ("c", 3),
    ]
    assert collect_sorted_tuples(
        Table(spark, keyed_table.path, SCHEMA, key=["key"]).read()
    ) == [("a", 3), ("b", 1), ("c", None)]


def test_readers_are_isolated_from_staged_failed_and_later_writes(
    spark, tmp_path, rows
):
    table = Table(spark, str(tmp_path), SCHEMA, key=["key"])
    first_snapshot = table.replace(rows(a=1))

    staged_write = table.draft_addition(rows(b=2))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            rows(c=3).withColumn("value", raise_error("made-up failure").cast("int"))
        )

    assert collect_sorted_tuples(staged_write.rows) == [("a", 1), ("b", 2)]
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    assert collect_sorted_tuples(table.add(rows(a=4))) == [("a", 4)]
    assert collect_sorted_tuples(first_snapshot) == [("a", 1)]


def test_label_is_visible_only_after_publish(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    staged_write = table.draft_addition(rows(a=1), "batch-1")
    assert not table.has("batch-1")

    staged_write.publish()
    table.replace(rows())

    assert table.has("batch-1") and not table.has("batch")


@pytest.mark.parametrize("limit", ["COMPACT_DELTAS", "MAX_DELTAS"])
def test_deltas_are_compacted_into_snapshot_without_deleting_old_versions(
    spark, tmp_path, rows, monkeypatch, limit
):
    monkeypatch.setattr(tables, limit, 2)
    table = Table(spark, str(tmp_path), SCHEMA, key=["key"])
    for value, key in enumerate("abac"):
        table.add(rows(**{key: value}))

    assert collect_sorted_tuples(read_published(spark, table.path)) == [
        ("a", 2),
        ("b", 1),
        ("c", 3),
    ]
    assert [Path(version_dir).name for version_dir in table.superseded()] == [
        "000001-snapshot",
        "000002-delta",
        "000003-delta",
    ]
    assert all(Path(version_dir).exists() for version_dir in table.superseded())


def test_publish_preserves_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "notes.txt").write_text("keep")

    publish(rows(a=1), str(tmp_path))
    publish(rows(b=2), str(tmp_path))

    assert collect_sorted_tuples(read_published(spark, str(tmp_path))) == [("b", 2)]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows(a=1)).inputFiles()

    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_working_space_cleans_up_only_tables_created_in_scope(spark, rows):
    outer_df = materialize(rows(a=1))
    with working_space(spark):
        (inner_df,) = run_concurrently(spark, lambda: materialize(rows(b=2)))

    assert collect_sorted_tuples(outer_df) == [("a", 1)]
    assert not any(Path(urlsplit(file).path).exists() for file in inner_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)


# The malformed byte sequences are synthetic.
@pytest.mark.parametrize(
    ("content", "charset", "text"),
    [
        (
            "<meta charset=koi8-r>Ёж\r\n".encode("cp1251"),
            "windows-1251",
            "<meta charset=koi8-r>Ёж\r\n",
        ),
        (
            "\ufeff\ufeff<meta charset=koi8-r>😀".encode("utf-16-be"),
            None,
            "\ufeff<meta charset=koi8-r>😀",
        ),
        ("\ufeff\0Ёж".encode("utf-16-le"), None, "\0Ёж"),
        ("\ufeffЁж".encode(), None, "Ёж"),
        ("\ufeffЁж".encode(), "UTF-8", "\ufeffЁж"),
        ("яюЁж".encode("cp1251"), "windows-1251", "яюЁж"),
        (
            "<META content='a; Charset=KOI8-R'>Ёж".encode("koi8-r"),
            "unheard-of",
            "<META content='a; Charset=KOI8-R'>Ёж",
        ),
        ("<meta charset=utf-16>Ёж".encode(), "zlib", "<meta charset=utf-16>Ёж"),
        (b"a\xff\x98", None, "a\ufffd\ufffd"),
        (b"+2AA-", "utf-7", "?"),
        (b"", "\0", ""),
    ],
)
def test_decode_page_prefers_charset_then_bom_then_meta_tag(content, charset, text):
    assert decode_page(content, charset) == text
