"""Parse page and file payloads into small records within the task that reads them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maximum number of records a task holds as Python objects before yielding them as an Arrow batch.
RECORDS_PER_SLICE = 256


def parse_payloads(
    df: DataFrame, payload_col: str, parser: Callable[[Any], tuple], schema: StructType
) -> DataFrame:
    """Replace ``payload_col`` with the ``schema`` fields returned by ``parser``; a null payload yields all nulls.

    ``mapInArrow`` is opaque to the optimiser, so filters on the new fields never trigger a second parse. Payloads are
    converted to Python objects one at a time, since converting a whole batch of pages would multiply its memory use.
    """
    passthrough_schema = StructType(
        [field for field in df.schema if field.name != payload_col]
    )
    output_cols = passthrough_schema.names + schema.names
    arrow_types = [to_arrow_type(field.dataType) for field in schema]
    null_record = (None,) * len(schema)

    def parse_slice(batch_slice: pa.RecordBatch) -> pa.RecordBatch:
        records = [
            parser(value.as_py()) if value.is_valid else null_record
            for value in batch_slice[payload_col]
        ]
        parsed_arrays = [
            pa.array(column, arrow_type)
            for column, arrow_type in zip(zip(*records), arrow_types)
        ]
        return pa.record_batch(
            batch_slice.drop_columns(payload_col).columns + parsed_arrays, output_cols
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), RECORDS_PER_SLICE):
                yield parse_slice(batch.slice(offset, RECORDS_PER_SLICE))

    return df.mapInArrow(parse_batches, StructType([*passthrough_schema, *schema]))
