"""Hash-bucketed Parquet layout in which lookup cost scales with the number of keys, not the size of the table.

A key's slot is the leading bits of its hash, and its bucket is the leading bits of the slot. Rows are partitioned by
bucket, so Spark prunes partitions that hold none of a batch's keys. Within a bucket, rows are sorted by slot and
written in small pages, so Parquet reads about one page per pushed-down slot from the remaining files. A small table
uses a single bucket, which needs neither a slot column nor a partition directory.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, count, expr, shiftrightunsigned, xxhash64
from pyspark.sql.types import StructType

from shutterlake.operators.membership import KeyFilter, key_filter
from shutterlake.session import rebind_to_session, empty_dataframe, clone_session
from shutterlake.sources.schemas import INT, columns

BUCKET, SLOT = "bucket", "_slot"
BUCKET_ROWS = 1 << 19
MAX_BUCKETS = 1 << 12
SLOTS_PER_BUCKET = 1 << 16
ROWS_PER_PAGE = 256

# Each scan filters only on the slots of its own buckets, in IN lists short enough for Parquet to test value by value.
SLOTS_PER_LIST = 256
SLOTS_PER_SCAN = 1024
MAX_SCANS = 64

_PAGE_OPTIONS = {"parquet.page.row.count.limit": ROWS_PER_PAGE}
# Concurrent file writers avoid an initial sort by bucket. Sorting by slot gives the same order and is much faster.
_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}
# Parquet would otherwise decode a file's whole dictionary once for each slot.
_LOOKUP_OPTIONS = {"parquet.filter.dictionary.enabled": "false"}


def bucket_count(row_count: int) -> int:
    """Choose the bucket count: a power of two, so a key's slot for fewer buckets can be derived from a finer slot."""
    return min(1 << (max(row_count - 1, 0) // BUCKET_ROWS).bit_length(), MAX_BUCKETS)


def bucket_writer(df: DataFrame, order: Sequence[str], buckets: int) -> DataFrameWriter:
    """Return a writer that buckets rows and sorts them by ``order``, whose first column is the bucketing key.

    A bucket with a hot key is split into several files. Buckets are also split when there are too few to keep the
    cores busy, in which case each file covers its own range of slots.
    """
    if buckets == 1:
        return df.sortWithinPartitions(*order).write.options(**_PAGE_OPTIONS)
    spark = clone_session(df.sparkSession, _WRITER_SETTINGS)
    bucketed = _with_slot_and_bucket(rebind_to_session(spark, df), order[0], buckets)
    too_few_buckets = 2 * buckets <= spark.sparkContext.defaultParallelism
    repartitioned = (
        bucketed.repartitionByRange(SLOT, *order)
        if too_few_buckets
        else bucketed.hint("rebalance", BUCKET)
    )
    return (
        repartitioned.sortWithinPartitions(SLOT, *order)
        .write.options(**_PAGE_OPTIONS)
        .partitionBy(BUCKET)
    )


def read_folders(
    spark: SparkSession, schema: StructType, folders: Mapping[str, int]
) -> DataFrame:
    """Read all rows from ``folders``, a mapping of path to bucket count."""
    scans = (
        (spark.read.schema(schema).parquet(*paths), buckets)
        for paths, buckets in _group_folders_into_scans(folders)
    )
    return reduce(
        DataFrame.union,
        (df if buckets == 1 else df.drop(BUCKET) for df, buckets in scans),
    )


class BucketLookup:
    """Looks up the values of a batch's ``key`` column in folders with up to ``max_buckets`` buckets."""

    def __init__(self, batch: DataFrame, key: str, max_buckets: int):
        self._spark = batch.sparkSession
        self._key = key
        self._most_buckets = max_buckets
        self._values = batch.select(key)
        self._count = None
        if max_buckets > 1:
            self._values = _with_slot_and_bucket(
                self._values.dropna().distinct(), key, max_buckets
            )
            self._count, self._buckets = self._values.agg(
                count("*"), collect_set(BUCKET)
            ).first()

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter a table of any layout to the batch's keys without shuffling it. False positives may remain."""
        return self._filter.select(df)

    def read_folders(self, schema: StructType, folders: Mapping[str, int]) -> DataFrame:
        """Read the rows in ``folders`` that match the batch's keys, possibly with a few false positives."""
        scans = (
            scan.select(schema.names)
            for group in _group_folders_into_scans(folders)
            for scan in self._read(schema, *group)
        )
        # The empty first operand, which is optimized away, rebinds scans from the cloned session to this one.
        return self.narrow(
            reduce(DataFrame.union, scans, empty_dataframe(self._spark, schema))
        )

    def _read(
        self, schema: StructType, paths: Sequence[str], buckets: int
    ) -> list[DataFrame]:
        if buckets == 1:
            return [self._spark.read.schema(schema).parquet(*paths)]
        df = (
            self._reader.read.schema(columns(schema, **{SLOT: INT}))
            .options(**_LOOKUP_OPTIONS)
            .parquet(*paths)
        )
        bucket_ratio = self._most_buckets // buckets
        # Slot pushdown only pays off while there are fewer slots than pages.
        if self._count > min(
            buckets * BUCKET_ROWS / ROWS_PER_PAGE, SLOTS_PER_SCAN * MAX_SCANS
        ):
            return [
                df.filter(
                    _among(BUCKET, (bucket // bucket_ratio for bucket in self._buckets))
                )
            ]
        chunks = batched(
            sorted({slot // bucket_ratio for slot in self._slots}), SLOTS_PER_SCAN
        )
        return [
            df.filter(
                _among(BUCKET, (s // SLOTS_PER_BUCKET for s in slots))
                & _among(SLOT, slots)
            )
            for slots in chunks
        ]

    @cached_property
    def _filter(self) -> KeyFilter:
        return key_filter(self._values, [self._key], count=self._count)

    @cached_property
    def _slots(self) -> list[int]:
        return [row[SLOT] for row in self._values.select(SLOT).collect()]

    @cached_property
    def _reader(self) -> SparkSession:
        settings = {
            "spark.sql.parquet.pushdown.inFilterThreshold": SLOTS_PER_LIST,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": self._spark.sparkContext.defaultParallelism,
        }
        return clone_session(
            self._spark, {name: str(value) for name, value in settings.items()}
        )


def _with_slot_and_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    slot = shiftrightunsigned(
        xxhash64(key), 64 - (buckets * SLOTS_PER_BUCKET - 1).bit_length()
    ).cast("int")
    return df.withColumn(SLOT, slot).withColumn(
        BUCKET, expr(f"int({SLOT} div {SLOTS_PER_BUCKET})")
    )


def _group_folders_into_scans(
    folders: Mapping[str, int],
) -> list[tuple[list[str], int]]:
    """Group single-bucket folders into one scan. Spark requires a separate scan for each partitioned folder."""
    partitioned = [
        ([path], buckets) for path, buckets in folders.items() if buckets > 1
    ]
    unpartitioned = [path for path, buckets in folders.items() if buckets == 1]
    return [*partitioned, (unpartitioned, 1)] if unpartitioned else partitioned


def _among(column: str, values: Iterable[int]) -> Column:
    """Build an IN predicate from a single SQL string, since creating each literal would cost a JVM call."""
    chunks = batched(map(str, sorted(set(values))), SLOTS_PER_LIST)
    return expr(" OR ".join(f"{column} IN ({', '.join(chunk)})" for chunk in chunks))
