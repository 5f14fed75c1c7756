"""NumPy helpers for hashes, groups and spans, used inside tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# The golden ratio in 64 bits, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_DIGEST_BATCH_SIZE = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of the result depends on all of theirs."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(values: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """The Karp-Rabin hash of ``width`` 64-bit values, ``stride`` apart, from every place that has that many."""
    if width == 1:
        return values
    half = rolling_hashes(values, width // 2, stride)
    shift = width // 2 * stride
    even = half[:-shift] * pow(GOLDEN_RATIO_64, width // 2, 2**64) + half[shift:]
    return (
        even[:-stride] * GOLDEN_RATIO_64 + values[(width - 1) * stride :]
        if width % 2
        else even
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place of ``data`` as one little-endian number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def _iter_span_bytes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    raw = values.tobytes() if len(starts) else b""
    unit = np.int64(values.itemsize)
    for at in range(0, len(starts), _DIGEST_BATCH_SIZE):
        some = slice(at, at + _DIGEST_BATCH_SIZE)
        yield from map(
            raw.__getitem__,
            map(slice, (starts[some] * unit).tolist(), (ends[some] * unit).tolist()),
        )


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``."""
    return np.fromiter(
        map(xxh3_64_intdigest, _iter_span_bytes(values, starts, ends)),
        np.uint64,
        len(starts),
    )


def span_digests(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The two halves of a 128-bit hash of each span, which is long enough to stand for it in any corpus."""
    digests = np.fromiter(
        map(xxh3_128_digest, _iter_span_bytes(values, starts, ends)), "S16", len(starts)
    )
    return tuple(digests.view(np.uint64).reshape(-1, 2).T)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, end to end."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.repeat(starts - ends + counts, counts) + np.arange(
        ends[-1] if len(ends) else 0
    )


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Whether each row differs in some key from the one before it."""
    differs = np.ones(len(keys[0]), bool)
    differs[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return differs


def groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the size of each run of equal keys."""
    starts = np.flatnonzero(is_group_start(*keys))
    return starts, np.diff(starts, append=len(keys[0]))


def chunk_boundaries(sizes: np.ndarray, limit: int) -> list[int]:
    """Boundaries, from 0 to the end, of stretches whose sizes stay below ``limit`` but for their last item."""
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    return [*np.flatnonzero(is_group_start(before // limit)).tolist(), len(sizes)]


def find_segment_indices(bounds: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each place, the ``i`` with ``bounds[i] <= place < bounds[i + 1]``."""
    return np.searchsorted(bounds, places, "right") - 1


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans, as sorted spans that do not touch."""
    starts = np.sort(starts).astype(np.int64)
    ends = np.sort(ends).astype(np.int64)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Whether each of ``length`` places lies in some span."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=length)
    )


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of true values that crosses none of ``bounds``."""
    joined = np.zeros(len(mask) + 1, bool)
    joined[1:-1] = mask[:-1] & mask[1:]
    joined[bounds] = False
    return np.flatnonzero(mask & ~joined[:-1]), np.flatnonzero(mask & ~joined[1:]) + 1


class HashIndex:
    """Hashes, which may repeat, ready to be joined with many others of which few match."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        self._occupied = np.zeros(16 << len(hashes).bit_length(), bool)
        self._occupied[self._slots(hashes)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.astype(np.int64) & (len(self._occupied) - 1)

    def likely(self, probes: np.ndarray) -> np.ndarray:
        """The places of all probes that match, and of a few that do not."""
        return np.flatnonzero(self._occupied[self._slots(probes)])

    def join(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places in ``probes`` and among the indexed hashes of every equal pair, in the order of the probes."""
        likely = self.likely(probes)
        first = np.searchsorted(self._sorted, probes[likely])
        counts = np.searchsorted(self._sorted, probes[likely], "right") - first
        return np.repeat(likely, counts), self._order[concat_ranges(first, counts)]
