"""Bit-sliced Hamming distance, comparing one fingerprint against 64 others at a time.

Fingerprints are stored as bit planes: one machine word holds the same bit of a block of 64 fingerprints. The distance
counters for a block are also bit-sliced, with one word per counter bit, and are updated with carry-save adders.
"""

from __future__ import annotations

import numpy as np

from cityvane.llm.arrays import concat_ranges

WORD_BITS = 64

_LOW_BIT_MASKS = np.array(
    [(1 << count) - 1 for count in range(WORD_BITS + 1)], np.uint64
)
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, WORD_BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that bit ``j`` of ``planes[p, b]`` is bit ``p`` of fingerprint ``64 * b + j``."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % WORD_BITS)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``i < j < ends[i]`` whose fingerprints are within Hamming distance ``radius``.

    Counters are biased so that they overflow when the distance exceeds the radius. An overflow deactivates the
    lane, and a block is pruned once it has no active lanes.
    """
    planes = to_bit_planes(fingerprints)
    rows = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    block_counts = (ends[rows] - 1) // WORD_BITS - (rows + 1) // WORD_BITS + 1
    row, block = np.repeat(rows, block_counts), concat_ranges(
        (rows + 1) // WORD_BITS, block_counts
    )
    start_mask, end_mask = (
        _LOW_BIT_MASKS[np.clip(bound - WORD_BITS * block, 0, WORD_BITS)]
        for bound in (row + 1, ends[row])
    )
    lane_mask = end_mask & ~start_mask

    counter_width = max(1, radius.bit_length())
    bias = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(row), _LOW_BIT_MASKS[WORD_BITS * (bias >> i & 1)])
        for i in range(counter_width)
    ]
    for first_plane in range(0, WORD_BITS, _PLANES_BETWEEN_CHECKS):
        queries = fingerprints[row]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[bit][block] ^ -(queries >> bit & 1) for bit in (plane, plane + 1)
            )
            partial_sum = diff_a ^ diff_b
            counter_bits[0], carry = (
                counter_bits[0] ^ partial_sum,
                diff_a & diff_b | counter_bits[0] & partial_sum,
            )
            for i in range(1, counter_width):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            lane_mask &= ~carry
        active = np.flatnonzero(lane_mask)
        row, block, lane_mask, *counter_bits = (
            values[active] for values in (row, block, lane_mask, *counter_bits)
        )
    pair, lane = np.nonzero(unpack_bits(lane_mask))
    return row[pair], WORD_BITS * block[pair] + lane
