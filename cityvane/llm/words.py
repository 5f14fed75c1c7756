"""Tokenize batches of text into words stored as UTF-8 byte offsets, avoiding a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cityvane.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sliding_uint64,
    find_segment_indices,
    concat_ranges,
    find_true_runs,
    span_hashes,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of `utf8_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lower_case(texts: pa.Array) -> pa.Array:
    """Convert texts to Unicode lowercase, replacing invalid UTF-8 bytes with the replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = pa.array(
            [text.decode(errors="replace") for text in raw], pa.large_string()
        )
    return pc.utf8_lower(texts)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes in ASCII letters, ASCII digits or non-ASCII characters other than punctuation.

    Non-ASCII punctuation is defined as U+0080 to U+00BF and U+2000 to U+203F: quotes, dashes and special spaces.
    """
    mask = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    latin_punct = np.flatnonzero(data[:-1] == 0xC2)
    general_punct = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    mask[
        np.concatenate(
            [
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            ]
        )
    ] = False
    return mask


class Words:
    """A tokenized batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> None:
        self.data, self.offsets = data, offsets
        self.starts, self.ends = find_true_runs(is_word_byte, offsets)
        self.bounds = np.searchsorted(self.starts, offsets)

    @classmethod
    def verbatim(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        """Split texts on ASCII whitespace without normalization."""
        data, offsets = utf8_bytes(texts)
        return cls(data, offsets, (data != 0x20) & (data - 0x09 > 4))

    @classmethod
    def normalized(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphanumeric words."""
        data, offsets = utf8_bytes(lower_case(texts))
        return cls(data, offsets, is_alphanumeric(data))

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lanes = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(
            (lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            lane = (
                lanes[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ lane)
            pending = pending[lengths[pending] > offset + 8]
        hashes[pending] = span_hashes(
            self.data, self.starts[pending], self.ends[pending]
        )
        return hashes

    def spelled(self, positions: np.ndarray) -> pa.Array:
        """Return the bytes of the words at ``positions``."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return byte_strings(self.data, boundaries).take(2 * positions)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return find_segment_indices(self.bounds, positions)

    def windows(self, width: int) -> np.ndarray:
        """Return the start positions of all ``width``-word windows that fit within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )
