"""Removal of detected spans from their source documents."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct

from shutterlake.llm.batches import Columns, map_slices
from shutterlake.llm.corpus import DOC_KEY, select_keyed_docs, write_working_table
from shutterlake.operators.joins import sparse_left_join

Spans = list[tuple[int, int]]

SPAN_REMOVAL_SCHEMA = (
    "size long, removed long, spans array<struct<start long, end long>>, kept binary"
)


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    to_byte_spans: Callable[[bytes, Spans], tuple[int, Spans]],
) -> DataFrame:
    """Remove spans and return each row's ``doc_id``, ``size``, amount ``removed``, merged ``spans`` and ``kept`` bytes.

    The input ``spans`` has the document key, ``start`` and an exclusive ``end``; overlapping or adjacent spans are
    merged. Offsets may be in any unit: ``to_byte_spans`` returns a text's size in that unit and the spans as byte
    offsets. Texts without spans are not shuffled.
    """
    spans_by_doc = spans.groupBy(*DOC_KEY).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    spans_by_doc = spans_by_doc.select(
        *DOC_KEY, col("spans.start").alias("starts"), col("spans.end").alias("ends")
    )
    with_spans = sparse_left_join(
        select_keyed_docs(docs), write_working_table(spans_by_doc), DOC_KEY
    )

    def remove_from_text(
        text: bytes, starts: list[int] | None, ends: list[int] | None
    ) -> tuple[int, int, Spans, bytes]:
        merged = _merge(zip(starts or (), ends or ()))
        size, byte_spans = to_byte_spans(text, merged)
        bounds = [0, *(offset for span in byte_spans for offset in span), len(text)]
        remaining_bytes = b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        return size, sum(end - start for start, end in merged), merged, remaining_bytes

    def remove_from_batch(batch: pa.RecordBatch) -> Columns:
        results = map(
            remove_from_text,
            *(batch[name].to_pylist() for name in ("text", "starts", "ends")),
        )
        return dict(zip(("size", "removed", "spans", "kept"), zip(*results)))

    texts = with_spans.select("doc_id", col("text").cast("binary"), "starts", "ends")
    return map_slices(texts, remove_from_batch, SPAN_REMOVAL_SCHEMA, ["doc_id"])


def _merge(sorted_spans: Iterable[tuple[int, int]]) -> Spans:
    merged: Spans = []
    for start, end in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged
