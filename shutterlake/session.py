"""Spark session setup and performance tuning. Job results do not depend on these settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shutterlake.sources.folders import is_local, materialize

# A Python worker holds several Arrow batches at once, and by default Spark fills each with up to 64 MB.
SMALL_ARROW_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)
}

DEFAULT_SETTINGS = {
    **SMALL_ARROW_BATCH_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every sort and aggregation allocates one page up front; the default of up to 64 MB dominates a small task.
    "spark.buffer.pageSize": "2m",
    # Graph iterations and streaming micro-batches repeat the same stages, so let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # AQE regenerates the plan description after every stage, and the default explain mode is the slowest.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression makes planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a cluster, streaming state can outgrow the heap, so keep it in RocksDB. Locally that only slows startup.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark's Parquet reader decodes 4,096 rows per batch by default, and that many photos overflow its 2 GB buffer.
PAYLOADS_PER_BATCH = 32

# Target size of a task that sorts or groups wide rows, which take at least ten times their shuffle size in memory.
ROWS_PER_TASK, BYTES_PER_TASK = 200_000, 16 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the one passed to ``spark-submit`` applies."""
    builder = SparkSession.builder.appName("shutterlake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    if not is_local(spark):
        for name, value in CLUSTER_SETTINGS.items():
            spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings for the actions run inside the ``with`` block."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def materialize_in_small_tasks(rows: DataFrame, input_row_count: int) -> DataFrame:
    """Materialize a DataFrame, scaling the number of tasks with ``input_row_count`` to keep each task small.

    Unlike ``repartition``, this adds no shuffle, and Spark can still split the rows of a hot key.
    """
    spark = rows.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    settings = {
        **SMALL_ARROW_BATCH_SETTINGS,
        partitions_key: max(
            int(spark.conf.get(partitions_key)), -(-input_row_count // ROWS_PER_TASK)
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK,
        "spark.sql.files.maxPartitionBytes": BYTES_PER_TASK,
    }
    with overriding(spark, {name: str(value) for name, value in settings.items()}):
        return materialize(rows)


def materialize_in_small_batches(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame computed from page or photo payloads, keeping each Arrow batch small."""
    spark = rows.sparkSession
    return rebind_to_session(
        spark,
        materialize(
            rebind_to_session(clone_session(spark, SMALL_ARROW_BATCH_SETTINGS), rows)
        ),
    )


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind a DataFrame to ``spark`` so it runs with that session's settings. The optimizer removes the union."""
    return empty_dataframe(spark, rows.schema).union(rows)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session and apply ``settings``. A scan keeps the settings of the session that created it."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def get_payload_session(spark: SparkSession) -> SparkSession:
    """Return a session with a small Parquet reader batch size, for scanning page and photo payloads."""
    return clone_session(
        spark, {"spark.sql.parquet.columnarReaderBatchSize": str(PAYLOADS_PER_BATCH)}
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
