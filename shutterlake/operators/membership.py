"""Approximate key membership filters applied at scan time.

The filters have no false negatives but may have false positives, so callers should match keys exactly after reducing
the row size. The implementation is chosen by key count, and every broadcast is bounded in size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import and_
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    expr,
    get,
    pmod,
    shiftright,
    xxhash64,
)

from shutterlake.sources.folders import materialize

# Maximum number of 64-bit keys to broadcast; about 100 MB as a hash table.
MAX_BROADCAST_KEYS = 2_000_000
# Maximum number of keys to push down to a scan as an IN list.
MAX_LISTED_KEYS = 100

# Each key sets BITS_PER_KEY bits in one 64-bit word. At KEYS_PER_WORD, the false positive rate is about 1%.
BITS_PER_KEY, KEYS_PER_WORD = 5, 5
# Words are broadcast in lines (arrays) of LINE_WORDS. One hash table key uses the memory of WORDS_PER_TABLE_KEY words.
LINE_WORDS, WORDS_PER_TABLE_KEY = 32, 4
# Maximum number of Bloom filter parts a task holds in memory at once.
PARTS_PER_SCAN = 8


class KeyFilter(Protocol):
    def select(self, df: DataFrame, passing: bool = True) -> DataFrame:
        """Return the rows whose key may be in the set, or the remaining rows if ``passing`` is False."""


def key_filter(
    wanted: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_KEYS,
    count: int | None = None,
) -> KeyFilter:
    """Build a filter for the non-null keys of ``wanted``, capping each broadcast at the memory of ``limit`` keys.

    Pass the row count of ``wanted``, or an upper bound on it, as ``count`` to avoid counting it here.
    """
    count = wanted.count() if count is None else count
    if count <= min(MAX_LISTED_KEYS, limit):
        key_rows = wanted.select(*keys).collect() if count else []
        return InListKeyFilter(
            reduce(
                and_, (col(key).isin([row[key] for row in key_rows]) for key in keys)
            )
        )
    digest = xxhash64(*keys)
    if count <= limit:
        return HashedKeyFilter(digest, wanted.select(digest.alias("_wanted")))
    return BloomFilter(
        digest,
        wanted,
        count,
        part_lines=max(1, limit * WORDS_PER_TABLE_KEY // LINE_WORDS),
    )


@dataclass(frozen=True)
class InListKeyFilter:
    """Filters on a few keys with an IN predicate, which lets Parquet skip whole row groups."""

    condition: Column

    def select(self, df: DataFrame, passing: bool = True) -> DataFrame:
        return df.filter(
            self.condition if passing else ~self.condition.eqNullSafe(True)
        )


@dataclass(frozen=True)
class HashedKeyFilter:
    """Filters with a broadcast join on the keys' 64-bit hashes."""

    digest: Column
    hashes: DataFrame

    def select(self, df: DataFrame, passing: bool = True) -> DataFrame:
        return df.join(
            broadcast(self.hashes),
            self.digest == col("_wanted"),
            "semi" if passing else "anti",
        )


class BloomFilter:
    """A blocked Bloom filter sized to the key count, so the false positive rate stays constant.

    It is built with an aggregation and broadcast in parts of ``part_lines`` lines, each covering a disjoint subset
    of the hashes. If there are more than ``PARTS_PER_SCAN`` parts (over 320 million keys by default), the input is
    scanned once per batch of parts to bound task memory.
    """

    def __init__(self, digest: Column, wanted: DataFrame, count: int, part_lines: int):
        num_lines = -(-count // (KEYS_PER_WORD * LINE_WORDS))
        self.parts = [
            range(start, min(start + part_lines, num_lines))
            for start in range(0, num_lines, part_lines)
        ]
        self._line = pmod(digest, num_lines)
        second_hash = xxhash64(digest)
        self._place = pmod(shiftright(second_hash, 6 * BITS_PER_KEY), LINE_WORDS).cast(
            "int"
        )
        bit_positions = (
            shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(BITS_PER_KEY)
        )
        self._bits = reduce(
            Column.bitwiseOR,
            (call_function("shiftleft", expr("1L"), pos) for pos in bit_positions),
        )

        bitmasks_df = wanted.select(
            self._line.alias("_line"),
            self._place.alias("place"),
            self._bits.alias("bits"),
        )
        words_sql = ", ".join(
            f"bit_or(if(place = {word_index}, bits, 0L))"
            for word_index in range(LINE_WORDS)
        )
        self._lines = materialize(
            bitmasks_df.groupBy("_line").agg(expr(f"array({words_sql}) AS _words"))
        )

    def select(self, df: DataFrame, passing: bool = True) -> DataFrame:
        filtered_dfs = (
            self._select_by(parts, df, passing)
            for parts in batched(self.parts, PARTS_PER_SCAN)
        )
        return reduce(DataFrame.union, filtered_dfs)

    def _select_by(
        self, parts: Sequence[range], df: DataFrame, passing: bool
    ) -> DataFrame:
        all_bits_set = (
            get("_words", self._place).bitwiseAND(self._bits).eqNullSafe(self._bits)
        )
        df = df.filter(self._line.between(parts[0][0], parts[-1][-1]))
        for part in parts:
            lines_df = broadcast(
                self._lines.filter(col("_line").between(part[0], part[-1]))
            )
            if len(parts) == 1:
                return df.join(
                    lines_df,
                    (self._line == col("_line")) & all_bits_set,
                    "semi" if passing else "anti",
                )
            probed_df = df.join(lines_df, self._line == col("_line"), "left")
            in_other_part = ~self._line.between(part[0], part[-1])
            df = probed_df.filter(in_other_part | (all_bits_set == passing)).drop(
                "_line", "_words"
            )
        return df
