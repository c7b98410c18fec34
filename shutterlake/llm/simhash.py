"""Near-duplicate document detection with SimHash (Charikar, 2002).

Fingerprints are deduplicated before the search, so any number of exact copies collapses to one code. Similar codes are
paired by :mod:`shutterlake.llm.hamming` and clustered into connected components.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from shutterlake.llm.batches import Columns, map_slices
from shutterlake.llm.corpus import (
    DOC_KEY,
    select_keyed_docs,
    select_one_per_key,
    exclude_by_keys,
    write_working_table,
)
from shutterlake.llm.hamming import CODE_BITS, unpack_bits, find_hamming_pairs
from shutterlake.operators.graph import connected_components
from shutterlake.operators.joins import skew_safe_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Bit votes are summed as uint16, in batches of this size to avoid overflow.
VOTES_PER_BATCH = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of the XXH64 hashes of a text's word shingles, as a signed 64-bit integer.

    Tied bits are zero. Only ASCII letters are lower-cased. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    votes = np.zeros(CODE_BITS, np.int64)
    for start in range(0, len(hashes), VOTES_PER_BATCH):
        votes += unpack_bits(hashes[start : start + VOTES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes), bitorder="little"), "little", signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, document key, ``fingerprint``, ``component_id`` and ``leads`` flag.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a group. ``leads``
    marks the group's representative, and ``component_id`` is its smallest id, or null if all its ids are null. Texts
    without words, including nulls, share the fingerprint zero. Duplicate rows get identical results, and rows that
    share only an id are treated as separate documents.
    """

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return {"code": [compute_simhash(text, shingle_words) for text in texts]}

    fingerprints = write_working_table(
        map_slices(
            select_keyed_docs(docs),
            compute_fingerprints,
            "code long",
            ["doc_id", *DOC_KEY],
        )
    )
    codes = write_working_table(
        fingerprints.groupBy("code").agg(
            F.min("doc_id").alias("component_id"),
            F.min(struct(*DOC_KEY)).alias("leader"),
        )
    )
    components = connected_components(find_hamming_pairs(codes, max_distance))
    members = write_working_table(
        codes.join(components, col("code") == col("node"), "left").select(
            "code",
            "component_id",
            "leader",
            coalesce("component", "code").alias("component"),
        )
    )
    groups = members.groupBy("component").agg(
        *(F.min(name).alias(name) for name in ("component_id", "leader"))
    )
    return skew_safe_join(
        fingerprints,
        skew_safe_join(members.select("code", "component"), groups, ["component"]),
        ["code"],
    ).select(
        "doc_id",
        *DOC_KEY,
        col("code").alias("fingerprint"),
        "component_id",
        (struct(*DOC_KEY) == col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, with all columns: the row with the smallest id, even if that row is duplicated."""
    key_counts = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy(*DOC_KEY, "leads")
        .count()
    )
    duplicate_keys = write_working_table(key_counts.filter("NOT leads OR count > 1"))
    unique_docs = exclude_by_keys(docs, duplicate_keys)
    repeated_leader_keys = duplicate_keys.filter("leads")
    return (
        unique_docs
        if repeated_leader_keys.isEmpty()
        else unique_docs.union(select_one_per_key(docs, repeated_leader_keys))
    )
