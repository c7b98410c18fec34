"""End-to-end tests for the corpus jobs and pipeline, run against data directories."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from shutterlake.llm.corpus import read_table
from shutterlake.llm.secret_scan import MASK
from shutterlake.llm.tokens import default_tokenizer
from tests.llm.corpora import (
    Doc,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    tally,
    create_embeddings_df,
)


def write_input_tables(spark, data_dir, docs=(), benchmark_items=()) -> str:
    create_docs_df(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(
        f"{data_dir}/pages.parquet"
    )
    spark.createDataFrame([], "url string, blocked boolean").write.parquet(
        f"{data_dir}/url_labels.parquet"
    )
    create_embeddings_df(spark, []).write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_input_tables(spark, tmp_path_factory.mktemp("empty_corpus"))


def test_pipeline_applies_every_stage(spark, tmp_path):
    question = generate_text(30, "question")
    clean_docs = [Doc(i, generate_text(60 + 5 * i, i)) for i in range(40)]
    # The junk text and the password are synthetic test data.
    dirty_docs = [
        Doc(100, generate_text(80, "junk").replace(" ", "### ")),
        Doc(101, clean_docs[7].text.replace(" ", "  ").replace("K", "k")),
        Doc(102, f"{generate_text(100, 'leak')} {question}"),
        Doc(103, f"{generate_text(100, 'secret')} password: correct-horse-battery"),
    ]
    edge_case_docs = make_edge_case_docs()
    data_dir = write_input_tables(
        spark, tmp_path, clean_docs + dirty_docs + edge_case_docs, [(1, question)]
    )

    chunks_df = corpus_pipeline.run(spark, data_dir)

    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids_by_doc = defaultdict(list)
    for chunk in chunks_df.orderBy("sequence_id", "offset").collect():
        ids_by_doc[
            chunk.doc_id, chunk.sequence_id + chunk.offset - chunk.start
        ] += np.frombuffer(chunk.ids, "<u4").tolist()
    actual = [
        (doc_id, tokenizer.decode(token_ids[:-1]))
        for (doc_id, _), token_ids in ids_by_doc.items()
        if doc_id != -7
    ]
    expected = {
        doc[:2]
        for doc in clean_docs + edge_case_docs
        if doc in clean_docs or doc.doc_id in (9006, 9007, 9008, 9009, 9010)
    }
    expected |= {
        (None, generate_text(90, "no id")),
        (103, f"{generate_text(100, 'secret')} password: {MASK}"),
    }
    assert len(actual) == len(expected) and set(actual) == expected
    assert tally(chunks_df, crc32("ids") == col("ids_crc32")).keys() == {(True,)}
