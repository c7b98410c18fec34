"""Nearest-neighbour candidate generation for sets that overlap too heavily to be partitioned efficiently by item.

The sets in a dense block (``crowd``) get pseudo-random positions (``seat``) and are compared in batches (waves) of
growing size. The top ``k`` from earlier batches set a similarity threshold that about ``k * (WAVE_GROWTH - 1)`` sets of
the next batch pass, so a set's candidate count is logarithmic in the block size. Other pairs are pruned inside the join
by the Hamming distance of their bitmap signatures (Sandes, Teodoro and Melo, 2020), and are never materialized.

The number of comparisons is still quadratic in the block size, so they are distributed across tasks in bounded tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    explode,
    expr,
    pmod,
    struct,
    when,
    xxhash64,
)

from shutterlake.operators.joins import skew_safe_join
from shutterlake.operators.keys import with_sequential_ids
from shutterlake.sources.folders import materialize

FIRST_WAVE, WAVE_GROWTH = 32, 8
TILE_SIZE = 2048
# Each item in a group gets its own bit while they fit in this many words. Beyond that, collisions loosen the bound.
MAX_WORDS, WORD_BITS = 16, 64


class DenseBuckets:
    """Generates candidate pairs within dense buckets.

    ``members`` has columns ``bucket`` and ``set`` and must not be empty. ``sets`` provides each set's ``group``,
    ``size`` and ``items``, the numeric IDs of all items it shares with another set.
    """

    def __init__(self, members: DataFrame, sets: DataFrame):
        sets = materialize(
            sets.join(members, "set", "left_semi").select(
                "group", "set", "size", "items"
            )
        )
        signatures, self._words = _compute_signatures(sets)
        self._seated = materialize(
            _assign_positions(members.join(sets.select("set", "group"), "set")).join(
                signatures, "set"
            )
        )

    def waves(self) -> Iterator[range]:
        """Yield geometrically growing batches of positions that together cover the largest block."""
        max_block_size = self._seated.agg(F.max("seats")).first()[0]
        batch = range(FIRST_WAVE)
        while batch.start < max_block_size:
            yield batch
            batch = range(batch.stop, batch.stop * WAVE_GROWTH)

    def candidates(self, batch: range, thresholds: DataFrame) -> DataFrame:
        """Pair each ``set`` with the ``other`` sets in the batch that could outrank its current k-th neighbour.

        ``thresholds`` holds that ``neighbour`` and its ``similarity`` for each ``set`` that already has k neighbours.
        Ties go to the smaller ID.
        """
        query_sets = self._seated.filter(col("seats") > batch.start).join(
            thresholds, "set", "left"
        )
        query_sets = query_sets.fillna({"similarity": 0.0}).selectExpr(
            "*",
            f"seat div {TILE_SIZE} AS tile",
            f"{_explode_tiles_sql(batch.start, f'least(seats, {batch.stop})')} AS other_tile",
        )
        batch_sets = self._seated.filter(
            col("seat").between(batch[0], batch[-1])
        ).selectExpr(
            "crowd",
            "set AS other",
            "size AS other_size",
            "signed AS other_signed",
            "signature AS other_signature",
            f"seat div {TILE_SIZE} AS other_tile",
            f"{_explode_tiles_sql(0, 'seats')} AS tile",
        )
        hamming_distance = " + ".join(
            f"bit_count(signature[{word}] ^ other_signature[{word}])"
            for word in range(self._words)
        )
        max_overlap = f"least(signed, other_signed, (signed + other_signed - ({hamming_distance})) div 2)"
        margin = expr(
            f"{max_overlap} / (size + other_size - {max_overlap}) - similarity"
        )
        is_candidate = when(col("other") < col("neighbour"), margin >= 0).otherwise(
            margin > 0
        )
        # Force a sort-merge join: Spark estimates an exploded table's size from its input and would broadcast too many rows.
        pairs = query_sets.join(
            batch_sets.hint("merge"), ["crowd", "tile", "other_tile"]
        )
        return (
            pairs.filter(is_candidate)
            .filter("set != other")
            .select("set", "other")
            .distinct()
        )


def _explode_tiles_sql(start_position: int, end_position: str) -> str:
    return f"explode(sequence({start_position} div {TILE_SIZE}, ({end_position} - 1) div {TILE_SIZE}))"


def _assign_positions(members: DataFrame) -> DataFrame:
    """Assign each set a hashed position (``seat``) within its block (``crowd``) of size ``seats``.

    A block is one bucket, or all buckets of a group if they overlap enough that merging them saves comparisons.
    """
    bucket_sizes = members.groupBy("group", "bucket").agg(count("*").alias("in_bucket"))
    unmerged_costs = bucket_sizes.groupBy("group").agg(
        F.sum(F.pow("in_bucket", 2)).alias("comparisons")
    )
    group_sizes = members.groupBy("group").agg(count_distinct("set").alias("in_group"))
    should_merge = F.pow("in_group", 2) <= col("comparisons")
    blocks = skew_safe_join(
        bucket_sizes, skew_safe_join(unmerged_costs, group_sizes, ["group"]), ["group"]
    ).select(
        "group",
        "bucket",
        xxhash64("group", when(~should_merge, col("bucket"))).alias("crowd"),
        when(should_merge, col("in_group")).otherwise(col("in_bucket")).alias("seats"),
    )
    block_members = (
        skew_safe_join(members, blocks, ["group", "bucket"])
        .select("crowd", "seats", "set")
        .distinct()
    )
    return block_members.withColumn("seat", pmod(xxhash64("set"), col("seats")))


def _compute_signatures(sets: DataFrame) -> tuple[DataFrame, int]:
    """Return each set's bitmap ``signature`` and encoded item count (``signed``), plus the signature length in words.

    Each item flips one bit, so the Hamming distance of two signatures is at most the size of the sets' symmetric difference.
    """
    set_items = sets.select("group", "set", "size", explode("items").alias("item"))
    vocabulary = with_sequential_ids(
        set_items.select(struct("group", "item").alias("entry")).distinct(),
        "entry",
        "bit",
    )
    max_vocabulary_size = (
        vocabulary.groupBy("entry.group").count().agg(F.max("count")).first()[0]
    )
    num_words = min(-(-max_vocabulary_size // WORD_BITS), MAX_WORDS)

    bit_masks = (
        f"if(bit div {WORD_BITS} % {num_words} = {n}, shiftleft(1L, int(bit % {WORD_BITS})), 0)"
        for n in range(num_words)
    )
    signature = array(*(bit_xor(expr(mask)) for mask in bit_masks))
    item_bits = skew_safe_join(
        set_items, vocabulary.select("entry.item", "bit"), ["item"]
    )
    return (
        item_bits.groupBy("set", "size").agg(
            count("*").alias("signed"), signature.alias("signature")
        ),
        num_words,
    )
