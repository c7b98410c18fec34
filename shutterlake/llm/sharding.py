"""Stratified sharding that preserves the corpus's source mix in every shard, using proportional interleaving.

Rows are shuffled by a seeded hash and ranked within their source. Rank ``r`` of ``n`` maps to the fraction
``(r + phase) / n``, which spreads every source evenly over the unit interval. All rows are then sorted by that
fraction and split into equal parts. Each source has its own random phase, so that many small sources do not cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    md5,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from shutterlake.llm.corpus import write_working_table
from shutterlake.llm.ordering import with_running_total
from shutterlake.operators.joins import skew_safe_join

NUM_SHARDS = 16


def assign_shards(
    df: DataFrame, shards: int = NUM_SHARDS, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add 0-based ``shard`` and ``slot`` (position within the shard) columns. Shard sizes differ by at most one row.

    Any contiguous range of a shard contains each stratum in proportion. The result depends only on the rows and the
    seed. Null is its own stratum, nulls in other columns are treated as ordinary values, and duplicate rows each get a
    slot. Existing ``shard`` or ``slot`` columns are replaced. All columns are shuffled, so use :func:`write_shards` for
    large rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    hashed = df.select(struct("*").alias("row"), df[stratum].alias("stratum"))
    hashed = hashed.withColumn(
        "draw", _row_digest(struct(lit(seed).alias("seed"), "row"))
    )
    # Duplicate rows share a hash. A unique tiebreaker lets them span tasks, and their order does not affect the result.
    hashed = write_working_table(
        hashed.withColumn("copy", monotonically_increasing_id())
    )
    ranked = with_running_total(hashed, ["draw", "copy"], lit(1), ["stratum"])

    phase = shiftrightunsigned(xxhash64(lit(seed), "stratum"), 32) / (1 << 32)
    with_fraction = ranked.select(
        "row", "draw", ((col("before") + phase) / col("total")).alias("fraction")
    )
    interleaved = with_running_total(with_fraction, ["fraction", "draw"], lit(1))

    shard_sql = f"(before * {shards} div total)"
    slot = expr(f"before - ({shard_sql} * total + {shards - 1}) div {shards}")
    row = (
        col("row")
        .withField("shard", expr(shard_sql).cast("int"))
        .withField("slot", slot)
    )
    return interleaved.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame,
    output_path: str,
    shards: int = NUM_SHARDS,
    stratum: str = "source",
    seed: int = 0,
) -> None:
    """Write the rows as Parquet to ``output_path``, which must not exist yet, partitioned by ``shard``.

    Within a shard, files sorted by name are in slot order. Assignments are computed on row digests rather than full
    rows. The number of tasks writing a shard scales with its size.
    """
    full_rows = df.select(struct("*").alias("row"), df[stratum].alias("stratum"))
    full_rows = full_rows.withColumn("digest", _row_digest(col("row")))
    assignments = assign_shards(full_rows.drop("row"), shards, "stratum", seed)
    assigned_rows = skew_safe_join(
        assignments,
        full_rows.select("digest", "row").dropDuplicates(["digest"]),
        ["digest"],
    )
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    partitioned = (
        assigned_rows.select(row.alias("row"))
        .select("row.*")
        .repartitionByRange("shard", "slot")
    )
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_path)


def _row_digest(row: Column) -> Column:
    return unhex(md5(to_json(row)))
