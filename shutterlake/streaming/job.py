"""Shared streaming infrastructure: a Parquet file source, checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shutterlake.session import get_payload_session
from shutterlake.sources.folders import working_space
from shutterlake.sources.schemas import FILES, PAGES


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that arrive under ``folder`` as a stream, oldest first."""
    session = get_payload_session(spark) if schema in (PAGES, FILES) else spark
    reader = session.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


class StreamJob(ABC):
    """Base class for streaming jobs. Tables and the checkpoint are stored in ``folder``, so a new process can resume the job.

    Spark replays a micro-batch after a failure, so :meth:`apply` must be idempotent, even after a partial run.
    """

    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run inside the streaming query."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the transformed stream. A replayed batch has the same ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without an interval, process the available input and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_numbered)
            .option(
                "checkpointLocation", f"{self.folder}/checkpoints/{type(self).__name__}"
            )
            .trigger(**trigger)
            .start()
        )

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its result."""
        self.start(stream, interval).awaitTermination()
        return self.result()

    def _apply_numbered(self, batch: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint, so include the query id to keep labels unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with working_space(batch.sparkSession):
            self.apply(batch, f"{query_id[:8]}-batch{batch_id}")
