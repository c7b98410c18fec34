"""Remove passages that also appear in an earlier document, doubling the window length at each level.

A word window can only be a duplicate if all the shorter windows inside it are. Each level therefore finds the duplicate
windows of one length, keeps only the text segments they cover, and passes those to a level with twice the length. The
search stops at the full window length, or as soon as no candidates remain.

Segments are stored in compressed blocks, whose windows are compared through :mod:`shutterlake.llm.exchange`. Prefilter
levels use short hashes, since a false positive only keeps a segment for longer. The final level uses 128-bit hashes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from shutterlake.llm.arrays import (
    sizes_to_offsets,
    mix,
    concat_ranges,
    find_runs,
    sliding_reduce,
)
from shutterlake.llm.batches import Columns, TokenizedTexts, map_slices
from shutterlake.llm.corpus import DOC_KEY, select_keyed_docs, write_working_table
from shutterlake.llm.exchange import (
    EarlierOwnerCheck,
    DuplicateHashCheck,
    RecordAggregator,
    exchange_flags,
)
from shutterlake.llm.spans import Spans, remove_spans

WINDOW_WORDS = 13
# In a large corpus nearly all shorter windows are duplicates, so their levels would filter out very little.
INITIAL_WINDOW_WORDS = 4

WORD_PATTERN = re.compile(rb"[^\x20\x09-\x0D]+")

BLOCK_SCHEMA = "bytes long, payload binary"
SPAN_SCHEMA = "owner long, version long, start long, end long"


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings, which do not affect results. A task uses about 30 times a block's text size in memory."""

    block_bytes: int = 4 << 20
    # Maximum number of buckets a block sends to directly. A level has as many buckets as blocks needed for its text.
    fan_out: int = 1024


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    initial_window_words: int = INITIAL_WINDOW_WORDS,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``removed`` word count, removed ``spans`` and ``kept`` text.

    A word and its trailing whitespace are removed if the word is in a window that also appears in a document with a
    smaller id. Rows with the same id are therefore not deduplicated against each other, and null ids rank last. Null
    and empty texts have no words.
    """
    if min(window_words, initial_window_words) < 1:
        raise ValueError("A window has at least one word.")
    eligible_docs = select_keyed_docs(docs).filter(
        col("text").rlike(rf"^(?:\s*+\S++){{{window_words}}}+")
    )
    segments = eligible_docs.select(
        *DOC_KEY, lit(0).cast("long").alias("first"), "text"
    )
    blocks, num_buckets = _write_blocks(
        map_slices(segments, _serialize_block, BLOCK_SCHEMA, size=config.block_bytes),
        config,
    )

    length = initial_window_words
    while num_buckets and length < window_words:
        read_block = partial(_PrefilterWindows, length=length, min_words=window_words)
        blocks, num_buckets = _write_blocks(
            exchange_flags(
                blocks,
                read_block,
                DuplicateHashCheck,
                num_buckets,
                config.fan_out,
                BLOCK_SCHEMA,
            ),
            config,
        )
        length *= 2

    read_block = partial(_FullWindows, length=window_words, min_words=window_words)
    spans = write_working_table(
        exchange_flags(
            blocks,
            read_block,
            EarlierOwnerCheck,
            num_buckets,
            config.fan_out,
            SPAN_SCHEMA,
        )
    )
    return remove_spans(docs, spans, _locate_words).withColumn(
        "kept", col("kept").cast("string")
    )


class _BlockWindows:
    """Sliding windows of ``length`` words over a block of text segments, each at least ``min_words`` long."""

    def __init__(self, payload: pa.Scalar, length: int, min_words: int):
        self.length, self.min_words = length, min_words
        self.stretches = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        self.words = TokenizedTexts(self.stretches["text"])
        self.starts = self.words.window_starts(length)

    def hashes(self, seed: int) -> np.ndarray:
        word_bytes = self.words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes, repeat(seed)), np.uint64
        )
        return sliding_reduce(word_hashes[self.words.codes], self.length, mix)[
            self.starts
        ]

    def cover(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and word count of each run of selected windows that spans at least ``min_words``."""
        starts = self.starts[mask]
        run_starts, run_lengths = find_runs(
            starts - np.arange(len(starts)), self.words.rows[starts]
        )
        sizes = run_lengths + self.length - 1
        return (
            starts[run_starts][sizes >= self.min_words],
            sizes[sizes >= self.min_words],
        )

    def whereabouts(
        self, word_indices: np.ndarray
    ) -> tuple[dict[str, pa.Array], np.ndarray]:
        """Map word indices in the block to their document keys and their positions within those documents."""
        rows = self.words.rows[word_indices]
        positions = (
            self.stretches["first"].to_numpy()[rows]
            + word_indices
            - self.words.bounds[rows]
        )
        return {name: self.stretches[name].take(rows) for name in DOC_KEY}, positions


class _PrefilterWindows(_BlockWindows):
    """Prefilter level: outputs a block of the segments that may still contain duplicates."""

    def tally(self) -> RecordAggregator:
        return DuplicateHashCheck(self.hashes(seed=0))

    def conclude(self, flags: np.ndarray) -> Columns:
        starts, sizes = self.cover(flags)
        words = self.words.vocabulary.take(
            self.words.codes[concat_ranges(starts, sizes)]
        )
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), words),
            pa.scalar(" ", words.type),
        )
        keys, positions = self.whereabouts(starts)
        return _serialize_block(
            pa.record_batch(keys | {"first": positions, "text": texts})
        )


class _FullWindows(_BlockWindows):
    """Final level: outputs the word spans to remove."""

    def tally(self) -> RecordAggregator:
        records = np.empty(len(self.starts), EarlierOwnerCheck.RECORD)
        records["high"], records["low"] = self.hashes(seed=1), self.hashes(seed=2)
        records["owner"] = self.stretches["owner"].to_numpy()[
            self.words.rows[self.starts]
        ]
        return EarlierOwnerCheck(records)

    def conclude(self, flags: np.ndarray) -> Columns:
        starts, sizes = self.cover(flags)
        keys, positions = self.whereabouts(starts)
        return keys | {"start": positions, "end": positions + sizes}


def _serialize_block(stretches: pa.RecordBatch) -> Columns:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, stretches.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(stretches)
    text_bytes = pc.sum(pc.binary_length(stretches["text"]), min_count=0).as_py()
    return {"bytes": [text_bytes], "payload": [sink.getvalue().to_pybytes()]}


def _write_blocks(blocks: DataFrame, config: PartitionConfig) -> tuple[DataFrame, int]:
    """Write the non-empty blocks with unique ids, and return them with the number of buckets their windows need."""
    stored_blocks = write_working_table(
        blocks.filter("bytes > 0").withColumn("sender", monotonically_increasing_id())
    )
    return stored_blocks, -(
        -(stored_blocks.agg(F.sum("bytes")).first()[0] or 0) // config.block_bytes
    )


def _locate_words(text: bytes, spans: Spans) -> tuple[int, Spans]:
    if not spans:
        return len(text.split()), []
    word_offsets = [*map(re.Match.start, WORD_PATTERN.finditer(text)), len(text)]
    return len(word_offsets) - 1, [
        (word_offsets[start], word_offsets[end]) for start, end in spans
    ]
