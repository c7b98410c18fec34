"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve the input schema, including any
extra columns. The first stage filters out null, empty and very short texts, and the second removes duplicate rows.
Null ids, languages and sources are passed through, very long texts are never truncated, and empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from shutterlake.llm.corpus import read_table
from shutterlake.llm.decontamination import drop_contaminated
from shutterlake.llm.packing import pack_documents
from shutterlake.llm.quality import drop_low_quality
from shutterlake.llm.secret_scan import mask_secrets
from shutterlake.llm.simhash import drop_near_duplicates
from shutterlake.llm.tokens import default_tokenizer
from shutterlake.sources.folders import tidy


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and other high-entropy strings."""
    return mask_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into chunks, each with its position in a sequence and a checksum."""
    return pack_documents(docs, default_tokenizer()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = _run_stage(docs, stage, sf_dir)
    return docs


@tidy
def _run_stage(
    docs: DataFrame, stage: Callable[..., DataFrame], sf_dir: str
) -> DataFrame:
    """Run a stage, materialize its output as Parquet in the shared directory, and drop its intermediate tables."""
    return stage(docs.sparkSession, docs, sf_dir)
