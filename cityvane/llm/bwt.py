"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014). Longest common prefix
(LCP) lengths are derived from the passes as in Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap
algorithm" (2017). Those algorithms compare one more symbol per pass; here each pass doubles the prefix length, so
400 symbols take ten passes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cityvane.llm.arrays import is_group_start

# String terminator. It sorts before every byte, and each occurrence is treated as distinct.
END_SYMBOL = 0

_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 7


def encode_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode the strings at ``offsets`` as one array, adding 1 to each byte and ending each with `END_SYMBOL`."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END_SYMBOL)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    padded = np.append(
        symbols.astype(np.int64) + 1, np.zeros(_SYMBOLS_PER_KEY, np.int64)
    )
    keys = np.zeros(size, np.int64)
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[offset : offset + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    rows = np.arange(size)
    suffixes = np.arange(size)
    depth = _SYMBOLS_PER_KEY
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_start = is_group_start(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(rows * is_start) + 1
        is_tied = ~(is_start & np.roll(is_start, -1))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + depth, size)]
        depth *= 2
    return suffix_array


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT and the suffix array of ``symbols``."""
    suffix_array = build_suffix_array(symbols)
    return symbols[suffix_array - 1], suffix_array


def merge(
    transforms: Sequence[np.ndarray], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of several BWTs, ordering them by at least the first ``depth`` symbols of their suffixes.

    Rows are indexed consecutively across all transforms. Returns the row indices in merged order and the LCP
    length of each adjacent pair, capped at ``depth``. Neither the texts nor their suffix arrays are needed.

    A block is a set of rows that share the prefix compared so far. Each pass refines the blocks by the block each
    row reaches after skipping that prefix. These keys are already sorted within each transform, so the stable sort
    only merges one sorted run per transform and preserves each transform's row order.
    """
    offsets = np.cumsum([0, *map(len, transforms)])
    jump_table = np.concatenate(
        [
            np.argsort(bwt, kind="stable") + offset
            for bwt, offset in zip(transforms, offsets)
        ]
    )
    first_column = np.concatenate(transforms)[jump_table].astype(np.int64)
    terminator_rows = np.flatnonzero(first_column == END_SYMBOL)
    jump_table[terminator_rows] = terminator_rows
    keys = first_column + len(terminator_rows)
    keys[terminator_rows] = np.arange(len(terminator_rows))
    interleave = np.argsort(keys, kind="stable")
    passes = []
    for _ in range(depth.bit_length()):
        block_ids = np.empty(len(keys), np.int32)
        block_ids[interleave] = np.cumsum(
            is_group_start(keys[interleave]), dtype=np.int32
        )
        passes.append((block_ids, jump_table))
        keys = block_ids.astype(np.int64) << 32 | block_ids[jump_table]
        jump_table = jump_table[jump_table]
        interleave = np.argsort(keys, kind="stable")

    rows = interleave[:-1].copy()
    next_rows = interleave[1:].copy()
    lcp = np.zeros(len(rows), np.int64)
    for power, (block_ids, jump_table) in reversed(list(enumerate(passes))):
        matches = np.flatnonzero(block_ids[rows] == block_ids[next_rows])
        lcp[matches] += 1 << power
        rows[matches], next_rows[matches] = (
            jump_table[rows[matches]],
            jump_table[next_rows[matches]],
        )
    return interleave, np.minimum(lcp, depth)
