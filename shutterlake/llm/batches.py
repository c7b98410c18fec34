"""Helpers for running vectorized text processing inside Spark tasks, on Arrow batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shutterlake.llm.arrays import sizes_to_offsets, find_runs

Columns = Mapping[str, Any]

SLICE_BYTES = 2 << 20


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``size`` bytes of ``column``, not counting each slice's last row."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, num_rows in zip(*find_runs(byte_offsets // size)):
            yield batch.slice(start, num_rows)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    passthrough_cols: Sequence[str] = (),
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch slice to produce the columns in ``schema_ddl``.

    ``passthrough_cols`` are copied to the output, which requires ``func`` to return one row per input row, in order.
    """
    schema = StructType(
        [
            *(df.schema[name] for name in passthrough_cols),
            *StructType.fromDDL(schema_ddl),
        ]
    )
    output_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, size):
            yield from pa.table(
                {**{name: batch[name] for name in passthrough_cols}, **func(batch)},
                output_schema,
            ).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to each group to produce the columns in ``schema_ddl``. The caller must bound the group size."""
    output_schema = arrow_schema(schema_ddl)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(func(group), output_schema), schema_ddl
    )


class TokenizedTexts:
    """Texts split on ASCII whitespace into dictionary-encoded tokens.

    Token ``i`` is ``vocabulary[codes[i]]`` and belongs to text ``rows[i]``. Computing on the vocabulary processes each
    distinct token once, however often it occurs.
    """

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        non_empty = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(non_empty).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.rows = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
        self.bounds = np.searchsorted(self.rows, np.arange(len(texts) + 1))
        self.counts = np.diff(self.bounds)

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, one integer per vocabulary entry, over the tokens of each text."""
        return np.diff(
            sizes_to_offsets(np.asarray(vocab_values)[self.codes])[self.bounds]
        )

    def count_matches(self, pattern: str) -> np.ndarray:
        """Count the regex matches in each text. Matches do not cross token boundaries."""
        return self.total(pc.count_substring_regex(self.vocabulary, pattern))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` tokens that lies within a single text."""
        end_rows = self.rows[length - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)
