"""Versioned Parquet tables built from immutable snapshots and deltas.

Every write goes to a new version folder, which readers ignore until its commit marker exists::

    blog_posts/000001-snapshot.64/              full snapshot, here in 64 buckets
    blog_posts/000002-delta-batch7/             rows inserted or updated since, with an optional label
    blog_posts/_published/000002-delta-batch7   commit marker for the delta

As a result, readers never see a partial write, a failed job leaves the table unchanged, and staged rows can be
validated before they are published. A table supports one writer at a time, which must publish staged writes in order.
"""

from __future__ import annotations

import copy
import dataclasses
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, max_by
from pyspark.sql.types import StructType

from shutterlake.operators.ranking import latest_per_key
from shutterlake.session import empty_dataframe, clone_session
from shutterlake.sources.buckets import (
    BucketLookup,
    bucket_count,
    bucket_writer,
    read_folders,
)
from shutterlake.sources.folders import NO_SUCCESS_FILE, Folder
from shutterlake.sources.schemas import INT, columns

MARKERS_FOLDER = "_published"
# The legacy layout stores each commit marker inside its version folder.
INNER_MARKER = "_PUBLISHED"
SNAPSHOT, DELTA = "snapshot", "delta"

# Compact deltas into a snapshot once they reach both this count and this fraction of the snapshot's size,
# which keeps the total data rewritten proportional to the data changed.
COMPACT_DELTAS = 16
COMPACTION_RATIO = 0.25
# At this count, compact regardless of size, because too many deltas slow down every read.
MAX_DELTAS = 512

_FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_VERSION_NAME_PATTERN = re.compile(rf"(\d+)-({SNAPSHOT}|{DELTA})(?:\.(\d+))?(?:-(.+))?")


@dataclass(frozen=True, order=True)
class Version:
    number: int
    kind: str
    label: str = ""
    # An empty delta has zero buckets and no data folder.
    buckets: int = 1

    @property
    def name(self) -> str:
        bucket_suffix = f".{self.buckets}" if self.buckets != 1 else ""
        label_suffix = self.label and f"-{self.label}"
        return f"{self.number:06d}-{self.kind}{bucket_suffix}{label_suffix}"

    def mark_published(self, table: Folder) -> None:
        table.write(f"{MARKERS_FOLDER}/{self.name}", self.name)


@dataclass(frozen=True)
class StagedWrite:
    """A completed write that is not yet visible to readers. ``added`` holds the incoming rows."""

    folder: Folder
    version: Version
    added: DataFrame
    read: Callable[[], DataFrame]

    @property
    def rows(self) -> DataFrame:
        """The full contents of the table as they would be after publishing this write."""
        return self.read()

    def publish(self) -> None:
        self.version.mark_published(self.folder)


class Table:
    """A versioned table at ``path``. Until the first publish, reads return the ``initial`` rows, if any.

    With a ``key``, added rows are upserted on that key (null keys never match); otherwise they are appended.
    In a keyed table, a row whose ``required`` column is null is a tombstone that deletes its key. Files are sorted by
    ``order``, which defaults to the key. A ``bucketed`` table is bucketed by the first sort column for :meth:`find`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        initial: DataFrame | None = None,
        order: Sequence[str] = (),
        required: str | None = None,
        split_by: Sequence[str] = (),
        bucketed: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.order = list(order or key)
        self._required = required
        self._split_by = split_by
        self._bucketed = bucketed
        self._initial = initial
        self._disregarded = 0

    def afresh(self) -> Table:
        """Return a copy of this table that ignores existing data, so its first write replaces the current contents."""
        empty_table = copy.copy(self)
        empty_table._initial, empty_table._disregarded = None, self._last_number()
        return empty_table

    def read(self) -> DataFrame:
        """Read the published rows. Later writes do not affect the returned DataFrame."""
        return self._assemble(self._current())

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the published rows that match ``lookup_df`` on the first sort column, plus a few false positives."""
        versions = self._current()
        return self._assemble(versions, self._lookup(versions, lookup_df))

    def find_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Return only the key columns of :meth:`find`, avoiding the sort and join needed to merge versions."""
        versions = self._current()
        if len(versions) < 2:
            return self.find(lookup_df).select(self.key)
        df = self._scan(
            versions,
            columns(self.schema, _version=INT),
            self._lookup(versions, lookup_df),
        )
        is_present = isnotnull(self._required) if self._required else lit(True)
        latest_is_present = max_by(is_present, coalesce("_version", lit(0)))
        return (
            df.groupBy(self.key)
            .agg(latest_is_present.alias("_present"))
            .filter("_present")
            .select(self.key)
        )

    def writes(self) -> list[Version]:
        """Return the published versions that make up the table: the latest snapshot and subsequent deltas."""
        return self._current()

    def written(self, versions: list[Version] | None = None) -> DataFrame:
        """Read some or all :meth:`writes` without merging, so filters are pushed down. Includes superseded rows."""
        versions = versions or self._current()
        return self._scan(versions, self.schema) if versions else self.read()

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return empty_dataframe(self.spark, self.schema)

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._current())

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been published, so a replayed batch can skip the write."""
        return any(version.label == label for version in self._published())

    def bounds(self, column: str) -> tuple:
        """Return a column's min and max across the latest snapshot and its deltas, using only Parquet footers."""
        versions = self._current()
        aggregates = (F.min(column), F.max(column))
        if not versions:
            return tuple(self._assemble(versions).agg(*aggregates).first())
        footer_reader = clone_session(self.spark, _FOOTER_SETTINGS).read.schema(
            self.schema
        )
        return tuple(
            footer_reader.parquet(*self._folders(versions), recursiveFileLookup=True)
            .agg(*aggregates)
            .first()
        )

    def add(self, df: DataFrame, label: str = "") -> DataFrame:
        """Upsert or append ``df``, publish the write, and return the updated table."""
        self.draft_addition(df, label).publish()
        return self.read()

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Publish ``df`` as a new snapshot that replaces all existing rows, and return the updated table."""
        staged_write = self.draft_replacement(df, label)
        staged_write.publish()
        return staged_write.rows

    def draft_addition(self, df: DataFrame, label: str = "") -> StagedWrite:
        """Stage an upsert or append. A bucketed table counts and may sample ``df``, so it should be cheap to re-read."""
        versions = self._current()
        if not versions and self._initial is None:
            return self.draft_replacement(df, label)
        if not versions or self._needs_compaction(versions):
            merged_df = self._merge(self._assemble(versions), df.to(self.schema))
            staged_write = self.draft_replacement(
                self._clustered(merged_df) if versions else merged_df, label
            )
            return dataclasses.replace(staged_write, added=df)
        version = self._write(df, DELTA, label)
        new_versions = [version] if version.buckets else []
        return StagedWrite(
            self._folder,
            version,
            self._scan(new_versions, self.schema),
            lambda: self._assemble(versions + new_versions),
        )

    def draft_replacement(self, df: DataFrame, label: str = "") -> StagedWrite:
        version = self._write(self._without_deleted(df), SNAPSHOT, label)
        snapshot_df = self._scan([version], self.schema)
        return StagedWrite(self._folder, version, snapshot_df, lambda: snapshot_df)

    def compact(self) -> DataFrame:
        """Compact the deltas into a new snapshot immediately, and return the table."""
        return self.replace(self._clustered(self.read()))

    def catch_up(self, leader: Table) -> None:
        """Publish the latest staged write if ``leader`` has published a version with the same label.

        To commit several tables atomically, stage all writes under one label, publish the leader first, and call this
        on the other tables before they are next read.
        """
        for latest in self._versions(self._folder)[-1:]:
            if (
                latest.label
                and latest not in self._published()
                and leader.has(latest.label)
            ):
                latest.mark_published(self._folder)

    def superseded(self) -> list[str]:
        """List the folders older than the current snapshot, which the owner can delete once no reader needs them."""
        versions = self._current()
        return list(
            self._folders(
                [
                    old
                    for old in self._versions(self._folder)
                    if versions and old < versions[0]
                ]
            )
        )

    def has_older_layout(self) -> bool:
        """Return whether the current snapshot uses the legacy marker layout. Call :meth:`compact` to migrate it."""
        return any(map(self._is_marked_inside, self._current()[:1]))

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _versions(self, folder: Folder) -> list[Version]:
        matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, folder.names()))
        versions = (
            Version(int(match[1]), match[2], match[4] or "", int(match[3] or 1))
            for match in matches
        )
        return sorted(
            version for version in versions if version.number > self._disregarded
        )

    def _published(self) -> list[Version]:
        committed = self._versions(Folder(self.spark, f"{self.path}/{MARKERS_FOLDER}"))
        if any(version.kind == SNAPSHOT and version.number for version in committed):
            return committed
        return sorted(
            [*committed, *filter(self._is_marked_inside, self._versions(self._folder))]
        )

    def _is_marked_inside(self, version: Version) -> bool:
        return self._folder.holds(f"{version.name}/{INNER_MARKER}")

    def _last_number(self) -> int:
        versions = self._versions(self._folder) + self._published()
        return max((version.number for version in versions), default=self._disregarded)

    def _current(self) -> list[Version]:
        """Return the latest published snapshot, followed by the non-empty deltas published after it."""
        non_empty = [version for version in self._published() if version.buckets]
        return non_empty[
            max(
                (
                    index
                    for index, version in enumerate(non_empty)
                    if version.kind == SNAPSHOT
                ),
                default=0,
            ) :
        ]

    def _needs_compaction(self, versions: list[Version]) -> bool:
        snapshot, *deltas = versions
        if not COMPACT_DELTAS <= len(deltas) < MAX_DELTAS:
            return len(deltas) >= MAX_DELTAS
        delta_bytes = sum(self._folder.bytes_in(delta.name) for delta in deltas)
        return delta_bytes >= COMPACTION_RATIO * self._folder.bytes_in(snapshot.name)

    def _write(self, df: DataFrame, kind: str, label: str) -> Version:
        version = Version(self._last_number() + 1, kind, label)
        df = df.to(self.schema)
        if self._bucketed or (kind == DELTA and self.key):
            df = df.withColumn("_version", lit(version.number))
        if not self._bucketed:
            writer = (
                df.sortWithinPartitions(self.order) if self.order else df
            ).write.partitionBy(*self._split_by)
        elif (row_count := df.count()) or kind == SNAPSHOT:
            version = dataclasses.replace(version, buckets=bucket_count(row_count))
            writer = bucket_writer(df, self.order, version.buckets)
        else:
            return dataclasses.replace(version, buckets=0)
        writer.options(**NO_SUCCESS_FILE).parquet(f"{self.path}/{version.name}")
        return version

    def _clustered(self, df: DataFrame) -> DataFrame:
        return (
            df.repartitionByRange(*self.order)
            if self.order and not self._bucketed
            else df
        )

    def _without_deleted(self, df: DataFrame) -> DataFrame:
        return df.filter(isnotnull(self._required)) if self._required else df

    def _folders(self, versions: list[Version]) -> dict[str, int]:
        return {f"{self.path}/{version.name}": version.buckets for version in versions}

    def _lookup(self, versions: list[Version], lookup_df: DataFrame) -> BucketLookup:
        key_field = self.schema[self.order[0]]
        num_buckets = max((version.buckets for version in versions), default=1)
        return BucketLookup(
            lookup_df.to(StructType([key_field])), key_field.name, num_buckets
        )

    def _scan(
        self,
        versions: list[Version],
        schema: StructType,
        lookup: BucketLookup | None = None,
    ) -> DataFrame:
        if not versions:
            return empty_dataframe(self.spark, schema)
        folders = self._folders(versions)
        return (
            lookup.read_folders(schema, folders)
            if lookup
            else read_folders(self.spark, schema, folders)
        )

    def _assemble(
        self, versions: list[Version], lookup: BucketLookup | None = None
    ) -> DataFrame:
        if not versions:
            if self._initial is None:
                return self.empty()
            initial_df = lookup.narrow(self._initial) if lookup else self._initial
            return (
                self.empty()
                .unionByName(initial_df, allowMissingColumns=True)
                .select(self.schema.names)
            )
        snapshot, *deltas = versions
        snapshot_df = self._scan([snapshot], self.schema, lookup)
        if not deltas:
            return snapshot_df
        if not self.key:
            return self._merge(snapshot_df, self._scan(deltas, self.schema, lookup))
        changes_df = self._scan(deltas, columns(self.schema, _version=INT), lookup)
        return self._without_deleted(
            self._merge(
                snapshot_df,
                latest_per_key(changes_df, self.key, ["_version"]).drop("_version"),
            )
        )

    def _merge(self, target_df: DataFrame, added: DataFrame) -> DataFrame:
        if self.key:
            target_df = target_df.join(
                added.select(self.key), self.key, "left_anti"
            ).select(self.schema.names)
        return target_df.unionByName(added)


def publish(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` as a new snapshot of the table at ``path``, and read it back.

    The output is partitioned by the ``split_by`` columns, which must come last in the schema.
    """
    return Table(df.sparkSession, path, df.schema, split_by=split_by).replace(df)


def get_published_folder(spark: SparkSession, path: str) -> str:
    """Return the Parquet folder of the latest snapshot that :func:`publish` wrote at ``path``."""
    versions = Table(spark, path, StructType())._current()
    if len(versions) != 1:
        raise ValueError(
            f"{path} does not end in a published snapshot; read it through Table or Store."
        )
    return f"{path}/{versions[0].name}"


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot that :func:`publish` wrote at ``path``."""
    return spark.read.parquet(get_published_folder(spark, path)).drop("_version")
