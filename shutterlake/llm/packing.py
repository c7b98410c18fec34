"""Order-preserving sequence packing of documents, using dynamic programming.

Tokens are concatenated into one stream in document id order. The stream is split at document boundaries into runs of
about a million tokens, and each run is cut into sequences at the positions that minimise padding plus split penalties.
Cuts are planned from sentence lengths alone, so the text is tokenised once and the token ids are shuffled once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from shutterlake.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from shutterlake.llm.batches import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    map_groups,
    map_slices,
    slice_batches,
)
from shutterlake.llm.corpus import DOC_KEY, select_keyed_docs, write_working_table
from shutterlake.llm.ordering import with_running_total
from shutterlake.llm.tokens import TextEncoder

TOKEN_SCHEMA = "doc_id long, owner long, version long, doc_tokens long, sentences binary, ids binary"
PLAN_SCHEMA = "row long, pieces array<struct<start long, length long, sequence_id long, offset long>>"
PIECE_SCHEMA = "doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are measured in padding tokens; cuts between documents have no penalty."""

    capacity: int = 1024
    end_id: int = 0
    between_sentences_penalty: int = 8
    within_sentence_penalty: int = 32
    # Token interval between candidate cuts inside a sentence, so that sentences of any length can be packed.
    within_sentence_step: int = 16
    run_tokens: int = 1 << 20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per piece (the part of a document within one sequence).

    A piece holds ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start`` and stored in ``ids`` as
    little-endian 32-bit integers. ``offset`` is its position in the sequence, and ``sequence_id`` is the stream
    position of that sequence's first token. Every document ends with ``end_id``, the only token of a null or empty
    text. Duplicate rows are each packed, ties on id are broken by text hash, and null ids sort last. The tokenizer file
    is read only by the calling process.
    """
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    id_type = np.min_scalar_type(max(encoder.vocabulary_size, packing.end_id))
    encode = partial(
        _encode, encoder, packing.end_id, id_type, arrow_schema(TOKEN_SCHEMA)
    )
    encoded = select_keyed_docs(docs).mapInArrow(encode, TOKEN_SCHEMA)
    tokens = write_working_table(
        encoded.withColumn("row", monotonically_increasing_id())
    )

    with_offsets = with_running_total(
        tokens.drop("doc_id", "ids"), [*DOC_KEY, "row"], col("doc_tokens")
    )
    with_runs = with_offsets.selectExpr(
        "row", "before", "sentences", f"before div {packing.run_tokens} AS run"
    )
    plan = map_groups(with_runs, ["run"], partial(_plan_run, packing), PLAN_SCHEMA)
    with_plan = tokens.select("row", "doc_id", "doc_tokens", "ids").join(
        plan.hint("shuffle_hash"), "row"
    )
    return map_slices(
        with_plan, partial(_cut_pieces, id_type), PIECE_SCHEMA, column="ids"
    )


def assemble_sequences(
    pieces: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded ``length`` and piece ``offsets``.

    Sequences are padded to capacity with ``end_id``, unless their length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("length") == 1, col("length")).otherwise(
        packing.capacity
    )
    padded = rpad(
        ids, (4 * padded_length).cast("int"), lit(packing.end_id.to_bytes(4, "little"))
    )
    return grouped.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the minimum-cost cuts among ascending ``positions``, with no gap larger than ``capacity``.

    The first and last positions are always included. Ending a sequence at ``j`` costs
    ``penalties[j] + capacity - positions[j]`` plus the minimum ``cost[i] + positions[i]`` over reachable ``i``. The
    reachable positions form a sliding window, so a monotonic queue gives that minimum in amortised constant time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > capacity:
            queue.popleft()
        value, _, predecessors[index] = queue[0]
        value += capacity + penalties[index]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, index))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _encode(
    encoder: TextEncoder,
    end_id: int,
    id_type: np.dtype,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for part in slice_batches(batches, "text", SLICE_BYTES):
        ids, bounds = encoder.encode(part["text"])
        is_sentence_start = np.insert(encoder.sentence_starts(ids), bounds[1:], False)
        ids = np.insert(ids.astype(id_type), bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        is_sentence_start[bounds[:-1]] = True
        starts = np.flatnonzero(is_sentence_start)
        sentences = pack_binary(
            np.diff(starts, append=len(ids)).astype(np.int32),
            np.searchsorted(starts, bounds),
        )
        columns = {
            "doc_tokens": np.diff(bounds),
            "sentences": sentences,
            "ids": pack_binary(ids, bounds),
        }
        yield pa.record_batch(
            {name: part[name] for name in ("doc_id", *DOC_KEY)} | columns, schema
        )
        pa.default_memory_pool().release_unused()


def _plan_run(packing: PackingConfig, run: pa.Table) -> Columns:
    run = run.sort_by("before")
    sentence_lengths, first_sentence_indices = unpack_binary(run["sentences"], np.int32)
    sentence_bounds = sizes_to_offsets(sentence_lengths)
    doc_bounds = sentence_bounds[first_sentence_indices]

    step = min(packing.within_sentence_step, packing.capacity)
    candidate_counts = (sentence_lengths + step - 1) // step
    local_offsets = concat_ranges(0, candidate_counts) * step
    positions = np.append(
        sentence_bounds[:-1].repeat(candidate_counts) + local_offsets, doc_bounds[-1]
    )
    penalties = np.append(
        np.where(
            local_offsets,
            packing.within_sentence_penalty,
            packing.between_sentences_penalty,
        ),
        0,
    )
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), packing.capacity)
    )

    piece_bounds = np.union1d(cuts, doc_bounds)
    starts = piece_bounds[:-1]
    doc_starts, sequence_starts = (
        bounds[np.searchsorted(bounds, starts, "right") - 1]
        for bounds in (doc_bounds, cuts)
    )
    pieces = pa.StructArray.from_arrays(
        [
            starts - doc_starts,
            np.diff(piece_bounds),
            run["before"][0].as_py() + sequence_starts,
            starts - sequence_starts,
        ],
        ["start", "length", "sequence_id", "offset"],
    )
    return {
        "row": run["row"],
        "pieces": pa.LargeListArray.from_arrays(
            np.searchsorted(piece_bounds, doc_bounds), pieces
        ),
    }


def _cut_pieces(id_type: np.dtype, part: pa.RecordBatch) -> Columns:
    pieces = part["pieces"].flatten()
    row_indices = pc.list_parent_indices(part["pieces"])
    ids, _ = unpack_binary(part["ids"], id_type)
    return {
        **{name: part[name].take(row_indices) for name in ("doc_id", "doc_tokens")},
        **{field.name: pieces.field(field.name) for field in pieces.type},
        "ids": pack_binary(
            ids.astype("<u4"), sizes_to_offsets(pieces.field("length").to_numpy())
        ),
    }
