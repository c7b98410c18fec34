"""Small synthetic corpora for tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

SYLLABLES = "ka to mi ra lo ne su vi da pe or un el is ña ße".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "owner version row before slice code count start end spans kept doc term x pool shard size score".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(num_words: int, seed) -> str:
    """Generate ``num_words`` words of random text, split into sentences and paragraphs."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for word in words(num_words, seed):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts += [word.capitalize() if is_sentence_start else word, separator]
        is_sentence_start = "." in separator
    return "".join(parts[:-1]) + "."


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_docs() -> list[Doc]:
    """Return documents with nulls in each column, empty and very long texts, unusual characters, and duplicate rows and ids."""
    return [
        Doc(9001, None),
        Doc(9002, ""),
        Doc(9003, " \t\r\n\x0b\x0c "),
        Doc(9004, "One"),
        Doc(9005, "two  WORDS\n"),
        Doc(None, None, None, None),
        Doc(None, generate_text(90, "no id")),
        Doc(None, generate_text(90, "shared with no id")),
        Doc(9006, generate_text(90, "shared with no id"), None),
        Doc(9007, generate_text(90, "no source"), "en", None),
        *[Doc(9008, generate_text(90, "repeated row"))] * 3,
        Doc(9009, generate_text(90, "first of one id")),
        Doc(9009, generate_text(90, "second of one id")),
        Doc(
            -7,
            "\ufeffÉcole ÉCOLE İ 😀 a\xa0 b\u2003\nc\x00d\x1c e\u0085 f 漢字。"
            + "  <|endoftext|> it's \n\n",
        ),
        Doc(9010, generate_text(70_000, "very long")),
        Doc(9011, "z" * 5_000),
        Doc(2**62, "la " * 3_000),
    ]


def load_sample_docs(data_dir: str) -> list[Doc]:
    return [
        Doc(**row)
        for row in pq.read_table(
            f"{data_dir}/documents.parquet", columns=list(Doc._fields)
        ).to_pylist()
    ]


def create_docs_df(
    spark: SparkSession, docs: Iterable[Doc], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names conflict with the operators' internal columns."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], schema)
    df = spark.createDataFrame(table).repartition(partitions)
    return df.withColumns(
        {
            "n_chars": length("text").cast("long"),
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")),
        }
    )


class Vector(NamedTuple):
    vec_id: int | None
    embedding: list[float | None] | None
    label: int | None = 0


def make_invalid_vectors(dimensions: int) -> list[Vector]:
    """Return a null vector and vectors with a null, non-finite or extremely large component."""
    invalid_components = [None, math.nan, math.inf, -math.inf, 1e30]
    vectors = [
        None,
        *([0.5] * (dimensions - 1) + [component] for component in invalid_components),
    ]
    return [Vector(9_000 + 100 * i, vector) for i, vector in enumerate(vectors)]


def create_embeddings_df(
    spark: SparkSession, vectors: Iterable[Vector], partitions: int = 3
) -> DataFrame:
    """Create an embeddings DataFrame with extra columns whose names conflict with the operators' internal columns."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([vector._asdict() for vector in vectors], schema)
    )
    conflicting_columns = (
        "id query vector cell shard window score position whitened deviation".split()
    )
    return df.repartition(partitions).withColumns(
        dict.fromkeys(conflicting_columns, lit("extra"))
    )


def tally(df: DataFrame, *cols: str) -> Counter:
    return Counter(map(tuple, df.select(*cols).collect()))
