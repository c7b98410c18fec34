"""Exact inner-product search within score windows, using a distributed inverted multi-index.

The cells from :mod:`shutterlake.llm.cells` are concatenated and split into shards of bounded size, so a hot cell spans
several shards. The search runs in waves. In each wave, a query pops its next cells from the multi-sequence heap and is
routed only to the shards that contain them. Once a window holds ``k`` rows, its floor is raised to the k-th best score.
A window is final when the heap's next bound is below that floor, and a query stops when all its windows are final.

The bounds affect only how much data is scanned, never the results. They prune most cells for clustered vectors, but
very few for uniformly distributed high-dimensional vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from shutterlake.llm.arrays import (
    sizes_to_offsets,
    pack_binary,
    concat_ranges,
    find_runs,
    unpack_binary,
)
from shutterlake.llm.batches import Columns, arrow_schema, map_slices
from shutterlake.llm.boosting import bounded_sample
from shutterlake.llm.cells import Codebooks, cast_for_exact_matmul, multi_sequence
from shutterlake.llm.corpus import write_working_table
from shutterlake.llm.vectors import (
    QuantizationGrid,
    is_within_limit,
    max_abs_component,
    iter_vector_slices,
)
from shutterlake.operators.ranking import earliest_per_key, first_k_per_group

# Maximum vector norm, chosen so that scores and score bounds fit in 64 bits.
MAX_LENGTH = 1 << 30
# Maximum number of scores a task computes, or cell visits it plans, at a time.
TILE = 1 << 18

ROW_SCHEMA = "id long, label long, vector binary, cell long, first_distance double, second_distance double"
PROBE_SCHEMA = "query long, label long, vector binary, floors array<long>, ceilings array<long>, shard long, cells array<int>"
HIT_SCHEMA = "query long, window int, id long, score long"


@dataclass(frozen=True)
class IndexConfig:
    """Tuning parameters for building and searching the index. They do not affect the results."""

    # Maximum number of vector components sampled to fit the codebooks. All rows are still indexed.
    sample_values: int = 1 << 19
    cell_rows: int = 256
    max_words: int = 256
    # Maximum vector components per shard; also the approximate limit on query components plus cell visits per replica.
    shard_values: int = 1 << 22
    first_wave_cells: int = 8
    wave_growth: int = 32

    def waves(self, cells: int) -> list[tuple[int, int]]:
        """Return each wave's start and end offsets in a query's probe order, given the number of ``cells``.

        Each wave pops the earlier waves' cells again, so waves grow geometrically by a factor of up to ``wave_growth``.
        """
        total_growth = max(cells / self.first_wave_cells, 1)
        num_steps = math.ceil(math.log(total_growth, self.wave_growth))
        ends = {
            int(self.first_wave_cells * total_growth ** (wave / num_steps))
            for wave in range(num_steps)
        }
        return list(pairwise(sorted({0, *ends, max(cells, 1)})))


@dataclass(frozen=True)
class CellDirectory:
    """Index metadata sent to every task. Its size is bounded by the number of cells.

    With all cells concatenated, cell ``c`` covers the row offsets from ``starts[c]`` up to ``starts[c + 1]``.
    """

    codebooks: Codebooks
    radii: np.ndarray
    starts: np.ndarray
    shard_rows: int
    dimensions: int
    dtype: np.dtype

    def vectors(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return unpack_binary(packed, self.dtype)[0].reshape(-1, self.dimensions)


@dataclass(frozen=True)
class MultiIndex:
    """A sharded multi-index. ``rows`` has the columns ``id``, ``label``, packed ``vector``, ``cell`` and ``shard``."""

    rows: DataFrame
    directory: CellDirectory
    layout: IndexConfig

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        grid: QuantizationGrid,
        layout: IndexConfig = IndexConfig(),
    ) -> MultiIndex:
        """Index the rows that have a non-null ``vec_id`` and ``label`` and an ``embedding`` of finite numbers.

        A vector is also dropped if its norm would exceed ``MAX_LENGTH`` with every component as large as its largest.
        Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the one that sorts first by label and
        packed vector.
        """
        valid_df = embeddings_df.selectExpr(
            "bigint(vec_id) AS id", "bigint(label) AS label", "embedding"
        ).dropna()
        valid_df = valid_df.filter(
            is_within_limit(
                valid_df.embedding,
                MAX_LENGTH / grid.scale / sqrt(size("embedding") + 1),
            )
        )
        num_rows, max_dimensions, max_component = valid_df.agg(
            F.count("*"),
            F.max(size("embedding")),
            F.max(max_abs_component(valid_df.embedding)),
        ).first()
        dimensions = max_dimensions or 1
        dtype = np.min_scalar_type(
            -math.ceil((max_component or 0) * grid.scale) - abs(grid.offset) - 1
        )

        sample = bounded_sample(
            valid_df, "id", max(1, layout.sample_values // dimensions)
        ).toArrow()["embedding"]
        sample = (
            grid.matrix(sample, dimensions)
            if len(sample)
            else np.zeros((1, dimensions))
        )
        codebooks = Codebooks.fit(
            sample, min(math.isqrt(num_rows // layout.cell_rows) + 1, layout.max_words)
        )
        assigned_df = valid_df.mapInArrow(
            partial(
                _assign_cells,
                grid,
                codebooks,
                dimensions,
                dtype,
                arrow_schema(ROW_SCHEMA),
            ),
            ROW_SCHEMA,
        )
        deduped_df = write_working_table(
            earliest_per_key(assigned_df, ["id"], ["label", "vector"])
        )

        agg_exprs = F.count("*"), F.max("first_distance"), F.max("second_distance")
        cells, *stats = (
            column.to_numpy()
            for column in deduped_df.groupBy("cell").agg(*agg_exprs).toArrow().columns
        )
        counts, first_radii, second_radii = stats_by_cell = np.zeros(
            (3, codebooks.size, codebooks.size)
        )
        stats_by_cell[:, *np.divmod(cells, codebooks.size)] = stats
        radii = np.array([first_radii.max(axis=1), second_radii.max(axis=0)])
        sizes = counts.ravel().astype(np.int64)
        starts = sizes_to_offsets(sizes)

        spark = deduped_df.sparkSession
        shard_rows = max(
            1,
            min(
                layout.shard_values // dimensions,
                num_rows // spark.sparkContext.defaultParallelism + 1,
            ),
        )
        extents_df = spark.createDataFrame(
            pa.table(
                {"cell": np.arange(len(sizes)), "start": starts[:-1], "size": sizes}
            )
        )
        shard = expr(f"(start + pmod(xxhash64(id), size)) div {shard_rows} AS shard")
        sharded_df = deduped_df.join(broadcast(extents_df), "cell").select(
            "id", "label", "vector", "cell", shard
        )
        return cls(
            sharded_df,
            CellDirectory(codebooks, radii, starts, shard_rows, dimensions, dtype),
            layout,
        )

    def search(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the ``id``, ``score`` and ``position`` of the top ``k`` rows for each ``query`` and ``window``.

        Each query has a unique numeric id ``query``, a ``label`` and ``vector`` in the same format as the indexed rows,
        and the inclusive ``floors`` and ``ceilings`` of its windows, which are numbered from 0. A query never matches
        the row with its own id. It matches only rows with its label if ``same_label`` is set, and otherwise only rows
        with a different label. Ties are broken by ascending id.
        """
        queries = write_working_table(queries)
        top_k_df = None
        for first, end in self.layout.waves(
            int(np.count_nonzero(np.diff(self.directory.starts)))
        ):
            wave_queries_df = (
                queries
                if top_k_df is None
                else _raise_score_floors(queries, top_k_df, k)
            )
            probes_df = write_working_table(self.probes(wave_queries_df, first, end))
            if top_k_df is not None and probes_df.isEmpty():
                break
            hits_df = self._scan(probes_df, k, same_label)
            hits_df = (
                hits_df
                if top_k_df is None
                else hits_df.union(top_k_df.select(hits_df.columns))
            )
            top_k_df = write_working_table(
                first_k_per_group(
                    hits_df, ["query", "window"], [desc("score"), "id"], k
                )
            )
        return top_k_df

    def probes(self, queries: DataFrame, first: int, end: int) -> DataFrame:
        """Return the unpruned ``cells`` per query and ``shard``, from offset ``first`` to ``end`` in probe order."""
        directory = self.directory
        slice_bytes = (
            max(1, TILE // end) * directory.dimensions * directory.dtype.itemsize
        )
        partitioned_df = queries.repartition(self._tasks, "query")
        return map_slices(
            partitioned_df,
            partial(_plan_probes, directory, first, end),
            PROBE_SCHEMA,
            column="vector",
            size=slice_bytes,
        )

    @property
    def _tasks(self) -> int:
        """Number of tasks. The work is compute-heavy, so parallelism must not be derived from the size in bytes."""
        return int(self.directory.starts[-1]) // self.directory.shard_rows + 1

    def _scan(self, probes_df: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Scan the probed shards, replicating each by its load and hash-partitioning its queries across replicas."""
        directory = self.directory
        schema = arrow_schema(HIT_SCHEMA)

        def scan_shard(rows: pa.Table, probes: pa.Table) -> pa.Table:
            if not (len(rows) and len(probes)):
                return schema.empty_table()
            return pa.table(_best_hits(directory, k, same_label, rows, probes), schema)

        def group_by_replica(df: DataFrame, replica_id: Column) -> GroupedData:
            with_replica_df = (
                df.join(replica_counts_df, "shard")
                .withColumn("copy", replica_id)
                .drop("copies")
            )
            with_task_df = with_replica_df.withColumn(
                "task", pmod(col("shard") + col("copy"), self._tasks).cast("int")
            )
            return with_task_df.repartitionById(self._tasks, "task").groupBy(
                "task", "shard", "copy"
            )

        load = F.sum(size("cells") + directory.dimensions) / self.layout.shard_values
        replica_counts_df = write_working_table(
            probes_df.groupBy("shard").agg(ceil(load).alias("copies"))
        )
        shards = group_by_replica(
            self.rows, explode(sequence(lit(0), col("copies") - 1))
        )
        return shards.cogroup(
            group_by_replica(probes_df, pmod(xxhash64("query"), "copies"))
        ).applyInArrow(scan_shard, HIT_SCHEMA)


def _assign_cells(
    grid: QuantizationGrid,
    codebooks: Codebooks,
    dimensions: int,
    dtype: np.dtype,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_vector_slices(batches, max(dimensions, codebooks.size)):
        vectors = grid.matrix(batch["embedding"], dimensions)
        cells, distances = codebooks.assign(vectors)
        packed = pack_binary(
            vectors.astype(dtype).ravel(), np.arange(len(batch) + 1) * dimensions
        )
        yield pa.record_batch(
            [batch["id"], batch["label"], packed, cells, *distances], schema=schema
        )


def _raise_score_floors(queries: DataFrame, top_k_df: DataFrame, k: int) -> DataFrame:
    """Raise the floor of every window that already has ``k`` hits to its k-th best score."""
    kth_scores_df = top_k_df.filter(col("position") == k).groupBy("query")
    kth_scores_df = kth_scores_df.agg(
        map_from_entries(collect_list(struct("window", "score"))).alias("lasts")
    )
    floors = transform(
        "floors", lambda floor, window: greatest(floor, col("lasts")[window])
    )
    return (
        queries.join(kth_scores_df, "query", "left")
        .withColumn("floors", floors)
        .drop("lasts")
    )


def _plan_probes(
    directory: CellDirectory, first: int, end: int, queries: pa.RecordBatch
) -> Columns:
    lower_bounds, upper_bounds = directory.codebooks.bounds(
        directory.vectors(queries["vector"]), directory.radii
    )
    cell_sizes = np.diff(directory.starts).tolist()

    def select_cells(row: int, floors: list[int], ceilings: list[int]) -> np.ndarray:
        windows = [
            (floor, ceiling)
            for floor, ceiling in zip(floors, ceilings)
            if floor <= ceiling
        ]
        if not windows:
            return np.zeros(0, np.int32)
        min_score = min(floor for floor, _ in windows)
        max_score = max(ceiling for _, ceiling in windows)
        non_empty_cells = filter(
            cell_sizes.__getitem__, multi_sequence(*upper_bounds[row], min_score)
        )
        cells = np.sort(np.fromiter(islice(non_empty_cells, first, end), np.int32))
        i, j = np.divmod(cells, directory.codebooks.size)
        return cells[lower_bounds[row, 0, i] + lower_bounds[row, 1, j] <= max_score]

    cells_by_query = list(
        map(
            select_cells,
            range(len(queries)),
            queries["floors"].to_pylist(),
            queries["ceilings"].to_pylist(),
        )
    )
    rows = np.arange(len(cells_by_query)).repeat(
        [len(query_cells) for query_cells in cells_by_query]
    )
    cells = np.concatenate([np.zeros(0, np.int32), *cells_by_query])
    first_shards = directory.starts[cells] // directory.shard_rows
    num_shards = (
        (directory.starts[cells + 1] - 1) // directory.shard_rows - first_shards + 1
    )
    rows, cells, shards = (
        rows.repeat(num_shards),
        cells.repeat(num_shards),
        concat_ranges(first_shards, num_shards),
    )

    run_starts, run_lengths = find_runs(rows, shards)
    probes = queries.take(rows[run_starts])
    cell_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(run_lengths).astype(np.int32), cells
    )
    return {
        **dict(zip(probes.column_names, probes.columns)),
        "shard": shards[run_starts],
        "cells": cell_lists,
    }


def _best_hits(
    directory: CellDirectory, k: int, same_label: bool, rows: pa.Table, probes: pa.Table
) -> Columns:
    """Score each cell of a shard against the queries that probe it and return the top ``k`` hits per window."""
    rows = rows.sort_by("cell")
    cells, ids, labels = (rows[name].to_numpy() for name in ("cell", "id", "label"))
    query_ids = probes["query"].to_numpy()
    query_labels = probes["label"].to_numpy()
    vectors, queries = cast_for_exact_matmul(
        directory.vectors(rows["vector"]), directory.vectors(probes["vector"])
    )
    probed_cells = pc.list_flatten(probes["cells"]).to_numpy()
    order = np.argsort(probed_cells, kind="stable")
    probed_cells = probed_cells[order]
    probe_indices = pc.list_parent_indices(probes["cells"].combine_chunks()).to_numpy()[
        order
    ]

    top_k = _TopKWindows(probes, k)
    for start, count in zip(*find_runs(probed_cells)):
        first, end = np.searchsorted(
            cells, [probed_cells[start], probed_cells[start] + 1]
        )
        batch_size = max(1, TILE // max(end - first, 1))
        for probe_batch in np.split(
            probe_indices[start : start + count], range(batch_size, count, batch_size)
        ):
            scores = queries[probe_batch] @ vectors[first:end].T
            i, j = np.divmod(
                np.flatnonzero(top_k.might_take(probe_batch, scores)),
                max(end - first, 1),
            )
            probe_idx, row_idx = probe_batch[i], first + j
            eligible = ((labels[row_idx] == query_labels[probe_idx]) == same_label) & (
                ids[row_idx] != query_ids[probe_idx]
            )
            top_k.offer(
                probe_idx[eligible],
                ids[row_idx[eligible]],
                scores[i[eligible], j[eligible]].astype(np.int64),
            )
    probe_idx, window_idx, hit_ids, hit_scores = top_k.best()
    return {
        "query": query_ids[probe_idx],
        "window": window_idx.astype(np.int32),
        "id": hit_ids,
        "score": hit_scores,
    }


class _TopKWindows:
    """Track the top ``k`` rows per score window for a batch of queries, with all windows stored in flat arrays."""

    def __init__(self, probes: pa.Table, k: int):
        self._k = k
        self._floors, self._ceilings = (
            pc.list_flatten(probes[n]).to_numpy().copy() for n in ("floors", "ceilings")
        )
        self._counts = pc.list_value_length(probes["floors"]).to_numpy()
        self._firsts = sizes_to_offsets(self._counts)[:-1]
        self._highest = np.maximum.reduceat(self._ceilings, self._firsts)
        self._taken = [np.zeros((3, 0), np.int64)]
        self._trim()

    def might_take(self, probe_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
        lower, upper = (
            bounds[probe_indices, None].astype(scores.dtype)
            for bounds in (self._lowest, self._highest)
        )
        return (scores >= lower) & (scores <= upper)

    def offer(
        self, probe_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        counts = self._counts[probe_indices]
        windows = concat_ranges(self._firsts[probe_indices], counts)
        scores = scores.repeat(counts)
        in_window = (self._floors[windows] <= scores) & (
            scores <= self._ceilings[windows]
        )
        self._taken.append(
            np.array(
                [windows[in_window], ids.repeat(counts)[in_window], scores[in_window]]
            )
        )
        self._untrimmed += self._taken[-1].shape[1]
        if self._untrimmed > max(TILE, self._taken[0].shape[1]):
            self._trim()

    def best(self) -> tuple[np.ndarray, ...]:
        """Return the probe index, window index, row id and score of each top-k hit."""
        self._trim()
        windows, ids, scores = self._taken[0]
        probe_indices = np.searchsorted(self._firsts, windows, "right") - 1
        return probe_indices, windows - self._firsts[probe_indices], ids, scores

    def _trim(self) -> None:
        windows, ids, scores = candidates = np.concatenate(self._taken, axis=1)
        windows, ids, scores = candidates = candidates[
            :, np.lexsort([ids, -scores, windows])
        ]
        ranks = concat_ranges(0, find_runs(windows)[1])
        self._floors[windows[ranks == self._k - 1]] = scores[ranks == self._k - 1]
        self._lowest = np.minimum.reduceat(self._floors, self._firsts)
        self._taken, self._untrimmed = [candidates[:, ranks < self._k]], 0
