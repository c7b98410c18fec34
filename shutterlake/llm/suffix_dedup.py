"""Remove every long byte string that occurs more than once, by merging per-shard Burrows-Wheeler transforms.

A window is a substring of the minimum match length. Its anchor is its minimizer, the smallest hash among its shorter
substrings (Roberts et al., 2004), so identical windows have the same anchor. Texts are split into excerpts whose
windows share an anchor, and each window belongs to exactly one excerpt. Anchors are hash-partitioned into buckets,
which can be searched independently without missing a match. A bucket's excerpts are partitioned into shards, each shard
is transformed, and the bucket's transforms are merged to find its duplicate windows.

Occurrences are counted before any text is shuffled. An anchor whose substring occurs only once needs no search.
Identical excerpts are already known to be full duplicates and are searched only once. The excerpts of a skewed anchor,
one that would fill a bucket, are split again using longer anchors to tell them apart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from shutterlake.llm.arrays import (
    sizes_to_offsets,
    mix,
    concat_ranges,
    find_runs,
    sliding_reduce,
    unpack_binary,
)
from shutterlake.llm.batches import Columns, map_groups, map_slices, slice_batches
from shutterlake.llm.burrows_wheeler import MergedBWT, transform
from shutterlake.llm.corpus import DOC_KEY, select_keyed_docs, write_working_table
from shutterlake.llm.spans import remove_spans
from shutterlake.operators.joins import skew_safe_join, prefilter_by_keys

MIN_BYTES = 400

# Maximum number of windows per excerpt, and per hashing pass so that a pass fits in the CPU cache.
EXCERPT_WINDOWS = 1024
HASHED_WINDOWS = 1 << 15
# Each time skewed excerpts are split again, the number of candidate anchors per window is divided by this factor.
NARROWING = 20

EXCERPT_KEY = ["anchor", "digest"]
OCCURRENCE_SCHEMA = "owner long, version long, copies long, start long, size long, anchor long, digest long, recurs boolean"
TEXT_SCHEMA = (
    "anchor long, digest long, copies long, size long, crowded boolean, text binary"
)
SHARD_SCHEMA = "bucket long, anchor array<long>, digest array<long>, size array<long>, symbols binary"
REPEAT_SCHEMA = "anchor long, digest long, skip long, length long"


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which do not affect results. Merging uses about 100 times a bucket's size in memory."""

    bucket_bytes: int = 1 << 18
    shards_per_bucket: int = 4
    max_shard_bytes: int = 1 << 17
    max_anchor_bytes: int = 1 << 18


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in UTF-8 bytes, ``removed`` count, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it is in a substring of ``min_bytes`` that also occurs at any other position, including in the
    same text. All occurrences are removed, so duplicate rows all lose their text, and a span boundary may fall inside
    a multi-byte character. Ids do not affect the result and may be null. Null and empty texts have no bytes.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    texts = select_keyed_docs(docs).select(
        *DOC_KEY, lit(1).cast("long").alias("copies"), col("text").cast("binary")
    )
    spans = write_working_table(
        _find_repeated_spans(texts, min_bytes, max(1, min_bytes * 5 // 6), config)
    )
    return remove_spans(docs, spans, lambda text, byte_spans: (len(text), byte_spans))


def _find_repeated_spans(
    texts: DataFrame, length: int, choices: int, config: PartitionConfig
) -> DataFrame:
    """Return spans covering exactly the duplicate windows, counting each text as ``copies`` occurrences."""
    occurrences = write_working_table(
        map_slices(
            texts, partial(_extract_excerpts, length, choices), OCCURRENCE_SCHEMA
        )
    )
    shared_anchors = (
        occurrences.groupBy("anchor")
        .agg(expr("sum(copies) > 1 OR bool_or(recurs) AS shared"))
        .filter("shared")
    )
    occurrences = write_working_table(
        skew_safe_join(
            occurrences.drop("recurs"), shared_anchors, ["anchor"], "left_semi"
        )
    )
    first_occurrence = F.min(struct(*DOC_KEY, "start")).alias("at")
    excerpts = write_working_table(
        occurrences.groupBy(*EXCERPT_KEY, "size").agg(
            F.sum("copies").alias("copies"), first_occurrence
        )
    )

    # With a single candidate the anchor is the whole window, so an anchor's excerpts can only differ in size.
    is_skewed = (F.sum("size") > config.max_anchor_bytes) & lit(choices > 1)
    anchor_stats = excerpts.groupBy("anchor").agg(
        is_skewed.alias("crowded"), F.min("copies").alias("fewest")
    )
    candidates = write_working_table(
        _with_excerpt_text(
            skew_safe_join(excerpts, anchor_stats.filter("fewest = 1"), ["anchor"]),
            texts,
        )
    )
    bytes_by_skew = dict(candidates.groupBy("crowded").sum("size").collect())

    repeats = excerpts.filter("copies > 1").selectExpr(
        *EXCERPT_KEY, "0L AS skip", "size AS length"
    )
    if False in bytes_by_skew:
        num_buckets = bytes_by_skew[False] // config.bucket_bytes + 1
        repeats = repeats.union(
            _find_repeats(candidates.filter("NOT crowded"), length, num_buckets, config)
        )
    if True in bytes_by_skew:
        skewed_texts = candidates.filter("crowded").selectExpr(
            "anchor AS owner", "digest AS version", "copies", "text"
        )
        skewed_spans = _find_repeated_spans(
            skewed_texts, length, max(1, choices // NARROWING), config
        )
        repeats = repeats.union(
            skewed_spans.selectExpr(*DOC_KEY, "start", "end - start")
        )
    occurrence_spans = skew_safe_join(
        occurrences, _merge_repeat_spans(repeats), EXCERPT_KEY
    )
    return occurrence_spans.selectExpr(
        *DOC_KEY, "start + skip AS start", "start + reach AS end"
    )


def _merge_repeat_spans(repeats: DataFrame) -> DataFrame:
    """Merge each excerpt's overlapping or adjacent repeats, to limit fan-out when joining to its occurrences."""
    preceding_rows = (
        Window.partitionBy(*EXCERPT_KEY)
        .orderBy("skip", "reach")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = repeats.withColumn("reach", col("skip") + col("length"))
    is_group_start = coalesce(
        col("skip") > F.max("reach").over(preceding_rows), lit(True)
    )
    group_start = F.max(when(col("opens"), col("skip"))).over(
        Window.partitionBy(*EXCERPT_KEY).orderBy("skip")
    )
    grouped_spans = spans.withColumn("opens", is_group_start).select(
        *EXCERPT_KEY, group_start.alias("skip"), "reach"
    )
    return grouped_spans.groupBy(*EXCERPT_KEY, "skip").agg(
        F.max("reach").alias("reach")
    )


def _extract_excerpts(length: int, choices: int, part: pa.RecordBatch) -> Columns:
    data, offsets = unpack_binary(part["text"])
    anchor_starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    recurring_hashes = [np.zeros(0, np.uint64)]
    for pass_start in range(0, len(data) - length + 1, HASHED_WINDOWS):
        # Passes overlap so that any two windows of the same excerpt appear together in one pass.
        symbols = data[
            pass_start : pass_start + HASHED_WINDOWS + EXCERPT_WINDOWS + length - 1
        ].astype(np.uint64)
        hashes = sliding_reduce(symbols, length - choices + 1, mix)
        minimizers = sliding_reduce(hashes, choices, np.minimum)[:HASHED_WINDOWS]
        recurring_hashes.append(_find_recurring_hashes(hashes, minimizers.max()))
        run_starts, _ = find_runs(minimizers)
        anchor_starts.append(pass_start + run_starts)
        anchors.append(minimizers[run_starts])
    anchor_starts = np.concatenate(anchor_starts)
    anchors = np.concatenate(anchors)

    # Windows between consecutive boundaries share an anchor, and either all or none of them fit within a single text.
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.unique(
        np.concatenate([anchor_starts[find_runs(anchors)[0]], offsets, window_ends])
    )
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    excerpt_counts = np.where(
        boundaries[:-1] < window_ends[rows],
        -(-np.diff(boundaries) // EXCERPT_WINDOWS),
        0,
    )
    starts = (
        boundaries[:-1].repeat(excerpt_counts)
        + concat_ranges(0, excerpt_counts) * EXCERPT_WINDOWS
    )
    ends = (
        np.minimum(starts + EXCERPT_WINDOWS, boundaries[1:].repeat(excerpt_counts))
        + length
        - 1
    )
    rows, anchors = (
        rows.repeat(excerpt_counts),
        anchors[np.searchsorted(anchor_starts, starts, "right") - 1],
    )

    view = data.data
    digests = [
        xxhash.xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return {
        **{name: part[name].take(rows) for name in (*DOC_KEY, "copies")},
        "start": starts - offsets[rows],
        "size": ends - starts,
        "anchor": anchors.view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "recurs": np.isin(anchors, np.concatenate(recurring_hashes)),
    }


def _find_recurring_hashes(hashes: np.ndarray, max_hash: np.uint64) -> np.ndarray:
    """Return hashes up to ``max_hash`` that recur within one excerpt's range, indicating a possible internal repeat."""
    positions = np.flatnonzero(hashes <= max_hash)
    positions = positions[np.argsort(hashes[positions], kind="stable")]
    is_recurring = (np.diff(hashes[positions]) == 0) & (
        np.diff(positions) < EXCERPT_WINDOWS
    )
    return np.unique(hashes[positions[1:][is_recurring]])


def _with_excerpt_text(excerpts: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each excerpt's bytes, read from the source text that its ``at`` column points to."""
    request = struct(*EXCERPT_KEY, "copies", "size", "crowded", "at.start")
    requests = write_working_table(
        excerpts.groupBy("at.owner", "at.version").agg(
            collect_list(request).alias("requests")
        )
    )
    source_texts = prefilter_by_keys(
        texts.select(*DOC_KEY, "text"), requests, DOC_KEY
    ).dropDuplicates(DOC_KEY)

    def extract_text(part: pa.RecordBatch) -> Columns:
        flat_requests = part["requests"].flatten()
        columns = {
            field.name: flat_requests.field(field.name) for field in flat_requests.type
        }
        data, offsets = unpack_binary(part["text"])
        starts = (
            offsets[pc.list_parent_indices(part["requests"]).to_numpy()]
            + columns["start"].to_numpy()
        )
        ends = starts + columns["size"].to_numpy()
        return columns | {
            "text": [
                data[start:end].tobytes()
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
        }

    return map_slices(source_texts.join(requests, DOC_KEY), extract_text, TEXT_SCHEMA)


def _find_repeats(
    excerpts: DataFrame, length: int, num_buckets: int, config: PartitionConfig
) -> DataFrame:
    bucketed_excerpts = excerpts.select(
        pmod(xxhash64("anchor"), num_buckets).alias("bucket"),
        pmod("digest", config.shards_per_bucket).alias("shard"),
        *EXCERPT_KEY,
        "size",
        "text",
    )
    shards = map_groups(
        bucketed_excerpts,
        ["bucket", "shard"],
        partial(_transform_shard, config.max_shard_bytes),
        SHARD_SCHEMA,
    )
    return map_groups(shards, ["bucket"], partial(_merge_bucket, length), REPEAT_SCHEMA)


def _transform_shard(max_bytes: int, excerpts: pa.Table) -> Columns:
    shards = list(
        slice_batches(excerpts.combine_chunks().to_batches(), "text", max_bytes)
    )
    return {
        "bucket": [shard["bucket"][0] for shard in shards],
        **{
            name: [shard[name].to_numpy() for shard in shards]
            for name in (*EXCERPT_KEY, "size")
        },
        "symbols": [
            transform(*unpack_binary(shard["text"])).tobytes() for shard in shards
        ],
    }


def _merge_bucket(length: int, shards: pa.Table) -> Columns:
    anchors, digests, sizes = (
        pc.list_flatten(shards[name]).to_numpy() for name in (*EXCERPT_KEY, "size")
    )
    symbols, shard_offsets = unpack_binary(shards["symbols"], np.uint16)
    window_starts = MergedBWT(np.split(symbols, shard_offsets[1:-1]), length).repeats(
        sizes
    )

    offsets = sizes_to_offsets(sizes)
    excerpt_indices = np.searchsorted(offsets, window_starts, "right") - 1
    run_starts, run_lengths = find_runs(
        window_starts - np.arange(len(window_starts)), excerpt_indices
    )
    excerpt_indices = excerpt_indices[run_starts]
    return {
        "anchor": anchors[excerpt_indices],
        "digest": digests[excerpt_indices],
        "skip": window_starts[run_starts] - offsets[excerpt_indices],
        "length": run_lengths + length - 1,
    }
