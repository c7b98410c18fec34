"""File-level access to the downloaded images table, to which a crawler continuously appends Parquet files."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from shutterlake.session import empty_dataframe, get_payload_session, clone_session
from shutterlake.sources.schemas import FILES, LONG, STRING, columns

# ``written`` is the file's modification time, in microseconds since the epoch.
LISTING = columns(path=STRING, written=LONG, length=LONG)


@dataclass(frozen=True)
class Downloads:
    spark: SparkSession
    path: str

    def listing(self) -> DataFrame:
        """List the current Parquet files. No file is opened, so a few tasks suffice regardless of file size."""
        conf = {
            "spark.sql.files.maxPartitionNum": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        files_df = (
            clone_session(self.spark, conf).read.format("binaryFile").load(self.path)
        )
        return empty_dataframe(self.spark, LISTING).union(
            files_df.select("path", unix_micros("modificationTime"), "length")
        )

    def written_at(self, modification_times: Iterable[int]) -> DataFrame:
        """Read images from the files with the given modification times. Spark prunes other files at planning time."""
        df = get_payload_session(self.spark).read.schema(FILES).parquet(self.path)
        filtered_df = df.filter(
            f"unix_micros(_metadata.file_modification_time) IN ({', '.join(map(str, modification_times))})"
        )
        return empty_dataframe(self.spark, FILES).union(filtered_df.select(FILES.names))
