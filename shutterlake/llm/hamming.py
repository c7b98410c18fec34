"""Find all pairs of 64-bit codes within a given Hamming distance, using the generalised pigeonhole principle.

The bits are split into partitions, each with a threshold of at least -1. If the sum of ``threshold + 1`` exceeds the
distance, any matching pair is within the threshold in at least one partition (Qin et al., "GPH: Similarity Search in
Hamming Space", 2018). Thresholds are allocated per code to minimise its estimated candidate count, which avoids
joining on hot values. Every valid allocation finds all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode

from shutterlake.llm.arrays import mix, concat_ranges

CODE_BITS = 64
# Shuffling one probe costs about as much as checking this many candidates.
PROBE_COST = 16
# A radius that requires more probes than this is never chosen.
MAX_PROBES = 4096
# Maximum number of hot values tracked per partition, and the minimum code count for a value to be considered hot.
MAX_HOT_VALUES = 1 << 16
HOT_VALUE_THRESHOLD = 16
# Hot values are salted into buckets of about this many codes.
SALT_BUCKET_SIZE = 1024
CODES_PER_BATCH = 1024

Postings = Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class BitPartition:
    """A subset of bits and its value frequencies: ``counts`` for hot values (``crowded``), else ``background``."""

    mask: np.int64
    flips: list[np.ndarray]
    crowded: np.ndarray
    counts: np.ndarray
    background: float

    def estimate(self, values: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.full(values.shape, self.background)
        indices = np.searchsorted(self.crowded, values).clip(max=len(self.crowded) - 1)
        return np.where(
            self.crowded[indices] == values, self.counts[indices], self.background
        )

    def lanes(self, values: np.ndarray) -> np.ndarray:
        return (self.estimate(values) // SALT_BUCKET_SIZE).astype(np.int64) + 1

    def costs(self, codes: np.ndarray) -> list[np.ndarray]:
        """Return each code's estimated cost of searching this partition at thresholds -1, 0, 1 and so on."""
        radius_costs = (
            self.estimate((codes & self.mask)[:, None] ^ flips) + PROBE_COST
            for flips in self.flips
        )
        return list(
            accumulate(
                (cost.sum(axis=1) for cost in radius_costs),
                initial=np.zeros(len(codes)),
            )
        )


def find_hamming_pairs(
    codes: DataFrame, distance: int, num_partitions: int | None = None
) -> DataFrame:
    """Return every pair ``src < dst`` of distinct ``code`` values that differ in at most ``distance`` bits.

    The input is scanned several times. By default, ``num_partitions`` is derived from the number of codes.
    """
    if not 0 <= distance < CODE_BITS:
        raise ValueError(f"The distance must be from 0 to {CODE_BITS - 1} bits.")
    num_codes = codes.count()
    groups = group_correlated_bits(
        _bit_correlations(codes, num_codes),
        num_partitions or choose_partition_count(num_codes, distance),
    )
    parts = _build_partition_stats(codes, num_codes, groups, distance)
    if sum(len(part.flips) for part in parts) <= distance:
        raise ValueError(
            f"{len(parts)} partitions are too few for a distance of {distance}."
        )

    probes_df = _explode_postings(
        codes, partial(_probe_postings, parts, distance), "src"
    )
    index_df = _explode_postings(codes, partial(_index_postings, parts), "dst")
    is_match = expr(f"src < dst AND bit_count(src ^ dst) <= {distance}")
    return (
        probes_df.join(index_df, ["part", "value", "lane"])
        .filter(is_match)
        .select("src", "dst")
        .distinct()
    )


def allocate_thresholds(
    costs: list[list[np.ndarray]], distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each code's cheapest per-partition thresholds and their cost, given ``costs[partition][threshold + 1]``.

    Uses dynamic programming over the partitions; the state is how much of the ``distance + 1`` budget is allocated.
    """
    code_indices = np.arange(len(costs[0][0]))
    min_costs = np.full((distance + 2, len(code_indices)), np.inf)
    min_costs[0] = 0
    backpointers = []
    for partition_costs in costs:
        candidate_costs = np.full((len(partition_costs), *min_costs.shape), np.inf)
        for allocation, cost in enumerate(partition_costs):
            candidate_costs[allocation, allocation:] = (
                min_costs[: len(min_costs) - allocation] + cost
            )
        backpointers.append(candidate_costs.argmin(axis=0))
        min_costs = candidate_costs.min(axis=0)

    budget = np.full(len(code_indices), distance + 1)
    thresholds = []
    for backpointer in reversed(backpointers):
        allocations = backpointer[budget, code_indices]
        thresholds.append(allocations - 1)
        budget = budget - allocations
    return np.array(thresholds[::-1]), min_costs[-1]


def choose_partition_count(num_codes: int, distance: int) -> int:
    """Return the cheapest partition count for uniformly distributed codes. More codes favour fewer, wider ones."""

    def estimate_cost(num_partitions: int) -> float:
        width = CODE_BITS // num_partitions
        probe_counts = accumulate(
            (math.comb(width, radius) for radius in _probe_radii(width, distance)),
            initial=0,
        )
        partition_costs = [
            np.array([count * (PROBE_COST + num_codes / 2**width)])
            for count in probe_counts
        ]
        return allocate_thresholds([partition_costs] * num_partitions, distance)[1][0]

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(correlations: np.ndarray, num_groups: int) -> list[list[int]]:
    """Build ``num_groups`` groups of near-equal size by greedily adding the most correlated unassigned bit.

    This concentrates the skew in a few partitions, which threshold allocation can then avoid.
    """
    abs_corr = np.abs(correlations) * (1 - np.eye(CODE_BITS))
    unassigned, groups = list(range(CODE_BITS)), []
    for remaining_groups in range(num_groups, 0, -1):
        group_size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < group_size:
            group.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(sorted(group))
    return groups


def unpack_bits(codes: np.ndarray) -> np.ndarray:
    """Unpack each code into a row of 64 bits, least significant bit first."""
    return np.unpackbits(codes.view(np.uint8), bitorder="little").reshape(-1, CODE_BITS)


def _bit_correlations(codes: DataFrame, num_codes: int) -> np.ndarray:
    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((CODE_BITS, CODE_BITS))
        for batch in batches:
            bits = unpack_bits(batch["code"].to_numpy()).astype(np.float64)
            cooccurrences += bits.T @ bits
        cells = np.flatnonzero(cooccurrences)
        yield pa.record_batch({"cell": cells, "together": cooccurrences.ravel()[cells]})

    counts_df = (
        codes.select("code")
        .mapInArrow(count_cooccurrences, "cell long, together double")
        .groupBy("cell")
        .sum("together")
    )
    joint_probs = np.zeros((CODE_BITS, CODE_BITS))
    for cell, count in counts_df.collect():
        joint_probs.flat[cell] = count / num_codes
    covariances = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    std_devs = np.sqrt(covariances.diagonal().clip(min=1e-12))
    return covariances / np.outer(std_devs, std_devs)


def _build_partition_stats(
    codes: DataFrame, num_codes: int, groups: list[list[int]], distance: int
) -> list[BitPartition]:
    masks = [_bit_mask(bits) for bits in groups]
    masked_codes = array(*(col("code").bitwiseAND(lit(int(mask))) for mask in masks))
    counts_df = (
        codes.select(posexplode(masked_codes).alias("part", "value"))
        .groupBy("part", "value")
        .count()
    )
    hot_rows = counts_df.filter(
        col("count") >= max(HOT_VALUE_THRESHOLD, num_codes / MAX_HOT_VALUES)
    ).collect()
    part_ids, hot_values, hot_counts = (
        np.array(sorted(hot_rows), np.int64).reshape(-1, 3).T
    )
    return [
        BitPartition(
            mask,
            [
                np.array([_bit_mask(subset) for subset in combinations(bits, radius)])
                for radius in _probe_radii(len(bits), distance)
            ],
            hot_values[part_ids == part_id],
            hot_counts[part_ids == part_id],
            num_codes / 2 ** len(bits),
        )
        for part_id, (bits, mask) in enumerate(zip(groups, masks))
    ]


def _probe_radii(width: int, distance: int) -> range:
    probe_counts = accumulate(
        math.comb(width, radius) for radius in range(min(width, distance) + 1)
    )
    return range(sum(count <= MAX_PROBES for count in probe_counts))


def _bit_mask(bits: list[int] | tuple[int, ...]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64)


def _index_postings(parts: list[BitPartition], codes: np.ndarray) -> Postings:
    """Yield one posting per code and partition, assigned to a single salt bucket of its value."""
    salts = (mix(codes.view(np.uint64), np.uint64(0)) >> np.uint64(32)).astype(np.int64)
    for part_id, part in enumerate(parts):
        values = codes & part.mask
        yield part_id, values, salts % part.lanes(values), codes


def _probe_postings(
    parts: list[BitPartition], distance: int, codes: np.ndarray
) -> Postings:
    """Yield a posting for every value within each code's thresholds, replicated across the value's salt buckets."""
    thresholds, _ = allocate_thresholds([part.costs(codes) for part in parts], distance)
    for part_id, part in enumerate(parts):
        for radius, flips in enumerate(part.flips):
            query_codes = codes[thresholds[part_id] >= radius]
            values = ((query_codes & part.mask)[:, None] ^ flips).ravel()
            num_salts = part.lanes(values)
            yield part_id, values.repeat(num_salts), concat_ranges(
                0, num_salts
            ), query_codes.repeat(len(flips)).repeat(num_salts)


def _explode_postings(
    codes: DataFrame, postings_fn: Callable[[np.ndarray], Postings], code_col: str
) -> DataFrame:
    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), CODES_PER_BATCH):
                for part_id, values, salts, source_codes in postings_fn(
                    batch["code"].slice(offset, CODES_PER_BATCH).to_numpy()
                ):
                    part_ids = np.full(len(values), part_id)
                    yield pa.record_batch(
                        {
                            "part": part_ids,
                            "value": values,
                            "lane": salts,
                            code_col: source_codes,
                        }
                    )

    return codes.select("code").mapInArrow(
        generate_postings, f"part long, value long, lane long, {code_col} long"
    )
