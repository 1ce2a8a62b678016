"""Suffix arrays and Burrows-Wheeler transforms (BWT) for shards that fit in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from lakeward.llm.arrays import (
    changes,
    invert_permutation,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)

END = 0
"""Sentinel that terminates every string in a shard. It sorts before all other symbols."""


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    keys, depth = _pack_leading_symbols(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = suffix_array[tied] = suffix_array[tied][key_order]
        is_group_start = changes(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * (size + 1) + rank[np.minimum(suffixes + depth, size)]
        depth *= 2
    return suffix_array


def _pack_leading_symbols(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading symbols into an integer. Return the keys and symbols per key."""
    keys, depth = symbols.astype(np.uint64) + 1, 1
    bits = int(keys.max(initial=1)).bit_length()
    while 2 * depth * bits <= 64:
        extended_keys = keys << (depth * bits)
        extended_keys[:-depth] |= keys[depth:]
        keys, depth = extended_keys, 2 * depth
    return keys, depth


@dataclass(frozen=True)
class Transform:
    """A shard's Burrows-Wheeler transform, with one row per suffix in sorted order."""

    preceding: np.ndarray
    """The symbol before each row's suffix. This is the only field needed for merging."""

    starts: np.ndarray
    """The suffix array: the start offset of each row's suffix within the shard."""

    @classmethod
    def of(cls, symbols: np.ndarray) -> "Transform":
        """Build the BWT of concatenated strings, each terminated by `END`."""
        starts = build_suffix_array(symbols)
        return cls(symbols[starts - 1], starts)

    @cached_property
    def first_to_last(self) -> np.ndarray:
        """The FL mapping from each row to the row of the suffix starting one symbol later."""
        return np.argsort(self.preceding, kind="stable")

    def last_to_first(self) -> np.ndarray:
        """Map each row to the row of the suffix starting one symbol earlier (the LF mapping)."""
        return invert_permutation(self.first_to_last)

    def prefixes(self, prefix_length: int, bits: int) -> np.ndarray:
        """Pack each row's first ``prefix_length`` symbols into an integer, padded with `END`."""
        keys = self.preceding.take(self.first_to_last).astype(np.uint64)
        packed_length = 1
        next_rows = np.where(keys == END, np.arange(len(keys)), self.first_to_last)
        while packed_length < prefix_length:
            step = min(packed_length, prefix_length - packed_length)
            keys = keys << (step * bits) | keys.take(next_rows) >> (
                (packed_length - step) * bits
            )
            packed_length += step
            if packed_length < prefix_length:
                next_rows = next_rows.take(next_rows)
        return keys


@dataclass(frozen=True)
class Interleave:
    """The merged sort order of several BWTs, with rows indexed consecutively across shards."""

    places: np.ndarray
    """Each row's position in the merged BWT. Tied rows share the first position of their block."""

    common: np.ndarray
    """The longest common prefix (LCP) length of each position's suffix and the previous one."""


def merge_transforms(shards: Sequence[Transform], depth: int) -> Interleave:
    """Interleave BWTs by the first ``depth`` symbols of their suffixes, without the source text.

    Based on Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and Egidi
    and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017). An interleave
    sorted on ``h`` symbols consists of blocks of suffixes that share those symbols. A stable sort
    of its rows by preceding symbol gives an interleave sorted on ``h + 1`` symbols, and each new
    block boundary marks an LCP of exactly ``h``.

    A block can split only if its source block split in the previous pass. One part of each split
    can be skipped, because its rows fill the gaps left by the others. Long repeats therefore cost
    no more than short ones, and separating a variant does not move the many copies it differs from.
    The earliest passes would move nearly all rows, so refinement starts from as many symbols as
    fit in a 64-bit integer. Common prefixes stop at `END` and are capped at ``depth``.
    """
    offsets = lengths_to_offsets([len(shard.preceding) for shard in shards])
    preceding = np.concatenate([shard.preceding for shard in shards])
    lf_mapping = np.concatenate(
        [shard.last_to_first() + offset for shard, offset in zip(shards, offsets)]
    )
    bits = int(preceding.max(initial=1)).bit_length()
    initial_depth = min(64 // bits, depth)
    rows, initial_lcp = _initial_interleave(shards, initial_depth, bits)
    lcp = np.where(initial_lcp < initial_depth, initial_lcp, np.int32(depth))

    is_block_start = initial_lcp < initial_depth - 1
    is_block_start[:1] = True
    blocks = _TiedBlocks(rows, np.flatnonzero(is_block_start))
    blocks_to_split = blocks.of_row.take(
        rows.compress(initial_lcp == initial_depth - 1)
    )
    blocks_to_split = blocks_to_split.compress(changes(blocks_to_split))
    positions = ranges(
        blocks.starts.take(blocks_to_split), blocks.sizes.take(blocks_to_split)
    )
    parts = np.flatnonzero(initial_lcp.take(positions) < initial_depth)
    split_parts = blocks.split(rows.take(positions), parts, np.zeros(len(parts), bool))
    for lcp_length in range(initial_depth, depth):
        symbols = preceding.take(split_parts.rows)
        symbol_order = symbols.argsort(kind="stable")[
            np.count_nonzero(symbols == END) :
        ]
        if not len(symbol_order):
            break
        # Rows with the same source block and preceding symbol form one part of their target block.
        source_parts = split_parts.owners.take(symbol_order)
        parts = np.flatnonzero(
            changes(symbols.take(symbol_order)) | changes(source_parts)
        )
        is_trailing = split_parts.behind.take(source_parts.take(parts))
        split_parts = blocks.split(
            lf_mapping.take(split_parts.rows.take(symbol_order)), parts, is_trailing
        )
        lcp[split_parts.boundaries] = lcp_length
    return Interleave(blocks.starts.take(blocks.of_row), lcp)


class _SplitParts(NamedTuple):
    """The parts split off from their parent blocks in the latest pass, in order."""

    rows: np.ndarray

    owners: np.ndarray
    """The index of the part that contains each row."""

    behind: np.ndarray
    """Whether each part sorts after the rows remaining in its parent block."""

    boundaries: np.ndarray
    """The position of the block boundary created by each split."""


class _TiedBlocks:
    """Tracks the blocks of tied rows in an interleave and the range of positions each covers."""

    def __init__(self, rows: np.ndarray, starts: np.ndarray):
        sizes = np.diff(starts, append=len(rows))
        self.count = len(starts)
        self.of_row, self.starts, self.sizes = np.empty((3, len(rows)), np.int64)
        self.of_row[rows] = lengths_to_parent_indices(sizes)
        self.starts[: self.count], self.sizes[: self.count] = starts, sizes

    def split(
        self, rows: np.ndarray, parts: np.ndarray, is_trailing: np.ndarray
    ) -> _SplitParts:
        """Split runs of rows, starting at offsets ``parts``, off the front or back of their blocks.

        If this would empty a block, its largest part remains in the block.
        """
        sizes = np.append(parts[1:], len(rows)) - parts
        part_indices = np.arange(len(parts))
        parents = self.of_row.take(rows.take(parts))
        is_first_part = changes(parents)
        first_parts = np.flatnonzero(is_first_part)
        group_ids = is_first_part.cumsum() - 1
        gaps = self.sizes.take(parents) - np.add.reduceat(sizes, first_parts).take(
            group_ids
        )
        starts = (
            self.starts.take(parents)
            + parts
            - parts.take(first_parts).take(group_ids)
            + gaps * is_trailing
        )

        largest_parts = np.maximum.reduceat(
            sizes * len(parts) + part_indices, first_parts
        ) % len(parts)
        offset_from_largest = part_indices - largest_parts.take(group_ids)
        split_indices = np.flatnonzero(gaps | offset_from_largest)
        is_trailing = np.where(gaps, is_trailing, offset_from_largest > 0).take(
            split_indices
        )
        parents = parents.take(split_indices)
        starts = starts.take(split_indices)
        sizes = sizes.take(split_indices)
        leading_sizes = sizes * ~is_trailing
        np.add.at(self.starts, parents, leading_sizes)
        np.subtract.at(self.sizes, parents, sizes)

        rows = rows.take(ranges(parts.take(split_indices), sizes))
        row_to_part = lengths_to_parent_indices(sizes)
        new_blocks = slice(self.count, self.count + len(sizes))
        self.of_row[rows], self.starts[new_blocks], self.sizes[new_blocks] = (
            row_to_part + self.count,
            starts,
            sizes,
        )
        self.count = new_blocks.stop
        return _SplitParts(rows, row_to_part, is_trailing, starts + leading_sizes)


def _initial_interleave(
    shards: Sequence[Transform], prefix_length: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all rows sorted by their first ``prefix_length`` symbols, and their LCP array."""
    # Each shard's keys are already sorted, so a stable sort only has to merge them.
    keys = np.concatenate([shard.prefixes(prefix_length, bits) for shard in shards])
    rows = np.argsort(keys, kind="stable")
    keys = keys.take(rows)
    lcp = np.zeros(len(rows), np.uint8)
    mask = (1 << bits) - 1
    for _ in range(prefix_length):
        last_symbols = keys.astype(np.min_scalar_type(mask)) & mask
        lcp += ~changes(keys) & (last_symbols != END)
        keys >>= bits
    return rows, lcp
