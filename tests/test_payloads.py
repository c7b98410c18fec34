"""Tests that peak memory when parsing pages and files scales with one payload rather than the whole batch."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from shutterlake.operators.payloads import parse_payloads
from shutterlake.sources.schemas import INT, columns


@pytest.mark.parametrize(("kind", "unit"), [("string", "я"), ("binary", b"x")])
def test_parse_payloads_does_not_copy_entire_batch(spark, monkeypatch, kind, unit):
    sizes = [None if i % 7 == 3 else 10 * i for i in range(2_000)]
    payloads = [None if size is None else unit * size for size in sizes]
    batch = pa.record_batch({"id": range(len(sizes)), "payload": payloads})
    df = spark.createDataFrame([], f"id long, payload {kind}")
    monkeypatch.setattr(type(df), "mapInArrow", lambda _, func, schema: func)
    parse_batches = parse_payloads(
        df, "payload", lambda payload: (len(payload),), columns(size=INT)
    )

    tracemalloc.start()
    try:
        results = list(parse_batches(iter([batch.slice(0, 0), batch])))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert pa.Table.from_batches(results).to_pydict() == {
        "id": list(range(len(sizes))),
        "size": sizes,
    }
    assert peak_bytes < batch.nbytes / 10
