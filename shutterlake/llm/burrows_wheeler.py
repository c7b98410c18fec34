"""Burrows-Wheeler transforms (BWTs) of string shards, merged by iteratively refining an interleave.

Every string ends with a unique terminator, which sorts before all bytes and after the terminators of earlier strings.
A BWT has one row per suffix, in sorted order, holding the preceding symbol: the byte value plus one, or 0 at the start
of a string.

The merge follows Holt and McMillan (2014). Suffixes are already sorted within each shard, so only the interleaving of
the shards has to be computed. The interleave is initially sorted by first symbol, and each pass sorts the rows within
a block of equal prefixes by the block of the suffix that follows the prefix. As in Egidi and Manzini (2017), the pass
that separates two adjacent rows gives their longest common prefix (LCP), and resolved rows are skipped. This
implementation doubles the depth on each pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shutterlake.llm.arrays import sizes_to_offsets, run_start_mask

# A sort key packs two ranks and a position of this many bits each, which limits the number of symbols per shard.
RANK_BITS = 21


def transform(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the BWT of the byte strings in ``data``, delimited by ``offsets``."""
    num_strings = len(offsets) - 1
    ranks = np.insert(
        data.astype(np.int64) + num_strings, offsets[1:], np.arange(num_strings)
    )
    if len(ranks) + 256 >= 1 << RANK_BITS:
        raise ValueError(f"A shard of {len(ranks)} symbols is too large.")
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)[
        _build_suffix_array(ranks) - 1
    ]


def _build_suffix_array(ranks: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the tied suffixes (Larsson and Sadakane, 2007)."""
    suffix_array = np.arange(len(ranks))
    tied = np.arange(len(ranks))
    depth = 1
    while len(tied):
        positions = suffix_array[tied]
        keys = (
            ranks[positions] << RANK_BITS | ranks.take(positions + depth, mode="clip")
        ) << RANK_BITS | positions
        keys.sort()
        suffix_array[tied] = positions = keys & ((1 << RANK_BITS) - 1)
        is_block_start = run_start_mask(keys >> RANK_BITS)
        ranks[positions] = np.maximum.accumulate(tied * is_block_start)
        tied = tied[_non_singleton_mask(is_block_start)]
        depth *= 2
    return suffix_array


def _non_singleton_mask(is_block_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose block has more than one row."""
    return ~(is_block_start & np.append(is_block_start[1:], True))


class MergedBWT:
    """The BWTs of several shards, merged by comparing the first ``depth`` symbols of each suffix.

    Rows are numbered consecutively across shards. ``interleave`` lists them in merged order, so ``symbols[interleave]``
    is the merged BWT. ``common`` is a lower bound on each row's LCP with the previous row, accurate to within a factor
    of two. It equals ``depth`` if and only if the LCP is at least ``depth``.
    """

    def __init__(self, shards: Sequence[np.ndarray], depth: int):
        self.depth = depth
        self.symbols = np.concatenate(shards)
        shard_offsets = sizes_to_offsets([len(shard) for shard in shards])[:-1]
        # Inverse LF mapping: the row of the suffix that starts one symbol later.
        self._next = np.concatenate(
            [
                offset + np.argsort(shard, kind="stable")
                for offset, shard in zip(shard_offsets, shards)
            ]
        )
        first_symbols = self.symbols[self._next]
        self._terminators = np.flatnonzero(first_symbols == 0)

        self.interleave = np.argsort(first_symbols, kind="stable")
        first_symbols = first_symbols[self.interleave]
        is_block_start = run_start_mask(first_symbols) | (first_symbols == 0)
        self.common = (~is_block_start).astype(np.int32)
        self._blocks = np.empty(len(is_block_start), np.int64)
        self._blocks[self.interleave] = np.maximum.accumulate(
            np.arange(len(is_block_start)) * is_block_start
        )
        self._unsettled = np.flatnonzero(_non_singleton_mask(is_block_start))

        prefix_length, jump_table = 1, self._next
        for bit in f"{depth:b}"[1:]:
            prefix_length *= 2
            self._refine(jump_table, prefix_length)
            jump_table = jump_table[jump_table]
            if bit == "1":
                prefix_length += 1
                self._refine(self._next, prefix_length)
                jump_table = self._next[jump_table]

    def repeats(self, string_lengths: np.ndarray) -> np.ndarray:
        """Return the positions in the concatenated strings where a repeated substring of ``depth`` symbols starts.

        These correspond to the rows in intervals whose LCP reaches ``depth``. Rows are mapped to positions by walking
        each string backward from its terminator, so no suffix array is needed.
        """
        has_full_lcp = self.common == self.depth
        is_repeated_row = np.zeros(len(has_full_lcp), bool)
        is_repeated_row[
            self.interleave[has_full_lcp | np.append(has_full_lcp[1:], False)]
        ] = True
        lf_mapping = np.empty_like(self._next)
        lf_mapping[self._next] = np.arange(len(lf_mapping))

        longest_first = np.argsort(-string_lengths)
        rows = self._terminators[longest_first]
        ends = np.cumsum(string_lengths)[longest_first]
        is_repeat_start = np.zeros(string_lengths.sum(), bool)
        for step, num_active in enumerate(
            np.searchsorted(
                -string_lengths[longest_first], -np.arange(string_lengths.max())
            ),
            1,
        ):
            rows = lf_mapping[rows[:num_active]]
            is_repeat_start[ends[:num_active] - step] = is_repeated_row[rows]
        return np.flatnonzero(is_repeat_start)

    def _refine(self, jump_table: np.ndarray, prefix_length: int) -> None:
        unresolved = self._unsettled
        if not len(unresolved):
            return
        rows = self.interleave[unresolved]
        keys = self._blocks[rows] << 32 | self._blocks[jump_table[rows]]
        # Each shard's keys are already sorted within a block, so the stable sort only has to merge those runs.
        merge_order = np.argsort(keys, kind="stable")
        self.interleave[unresolved] = rows = rows[merge_order]
        is_block_start = run_start_mask(keys[merge_order])
        self._blocks[rows] = np.maximum.accumulate(unresolved * is_block_start)
        self.common[unresolved[~is_block_start]] = prefix_length
        self._unsettled = unresolved[_non_singleton_mask(is_block_start)]
