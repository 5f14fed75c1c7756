"""Remove all long repeated byte strings by merging per-shard Burrows-Wheeler transforms (BWTs).

The BWT of a corpus is too large for one task, so suffixes are first partitioned by content. A window's anchor is
its minimizer: the lowest-hash substring of about a third of its length. Equal windows have equal anchors.
Consecutive windows around one anchor form a chunk, and only chunks with the same anchor can share a window.

1. Count chunks by anchor. An anchor's only chunk contains no duplicates, and identical chunks are duplicates in
   full, so neither needs to be shuffled.
2. Shuffle distinct chunks with the same anchor to one task. Split them round-robin into shards and merge their
   BWTs by interleave refinement (`bwt.merge`). Rows whose common prefix spans a window give the duplicate ranges.
3. A hot anchor, with more than ``max_pieces`` chunks, is too large to merge. Its windows are distributed across
   all tasks and compared by 128-bit digest. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cityvane.llm import arrays, bwt
from cityvane.llm.arrays import (
    HashIndex,
    spans_to_mask,
    groups,
    is_group_start,
    find_segment_indices,
)
from cityvane.llm.corpus import Columns
from cityvane.llm.shards import (
    SPAN_MESSAGE,
    MessageType,
    Shard,
    ShardedCorpus,
    pack_local_spans,
    build_span_lists,
    remove_masked_bytes,
)
from cityvane.llm.words import utf8_bytes

_COUNT_MESSAGE = MessageType("tally", anchor="u8", pieces="u4", content="u8")
_DECISION_MESSAGE = MessageType("verdict", anchor="u8", verdict="u1")
_CHUNK_MESSAGE = MessageType("piece", anchor="u8", start="u4")
_WINDOW_MESSAGE = MessageType("window", high="u8", low="u8", start="u4")

_ALONE, _COPIES, _DIFFERENT, _CROWDED = range(4)

# Sized so that each step's arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 14
_MERGE_BYTES = 1 << 16

_SHARDS_PER_MERGE = 4


class _Chunks(NamedTuple):
    """A shard's chunks, sorted by anchor and content hash."""

    anchor: np.ndarray
    content: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def where(self, selector: np.ndarray) -> _Chunks:
        return _Chunks(*(values[selector] for values in self))


def _is_duplicate(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of all rows whose key occurs more than once. ``keys`` must be sorted."""
    is_start = is_group_start(*keys)
    return ~(is_start & np.roll(is_start, -1))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def find_repeated_spans(
    strings: pa.Array, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of spans covering all repeated ``length``-byte substrings."""
    shards = [
        np.arange(shard_idx, len(strings), _SHARDS_PER_MERGE)
        for shard_idx in range(_SHARDS_PER_MERGE)
    ]
    texts = [
        bwt.encode_symbols(*utf8_bytes(strings.take(indices))) for indices in shards
    ]
    transforms, starts = zip(*map(bwt.transform, texts))
    interleave, lcp = bwt.merge(transforms, length)

    shard_offsets = np.cumsum([0, *map(len, texts)])
    positions = np.concatenate(
        [local_pos + offset for local_pos, offset in zip(starts, shard_offsets)]
    )[interleave]
    is_repeated = np.zeros(len(positions), bool)
    is_repeated[positions[:-1][lcp == length]] = is_repeated[
        positions[1:][lcp == length]
    ] = True
    bounds = np.append(0, np.flatnonzero(np.concatenate(texts) == bwt.END_SYMBOL) + 1)
    start, end = arrays.find_true_runs(is_repeated, bounds)
    string_idx = find_segment_indices(bounds, start)
    return (
        np.concatenate(shards)[string_idx],
        start - bounds[string_idx],
        end - 1 + length - bounds[string_idx],
    )


@dataclass(frozen=True)
class _RepeatSearch:
    length: int
    max_pieces: int
    shards: int

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> _Chunks:
        lanes = arrays.sliding_uint64(data)
        width = max(1, self.length // 24)
        minimizers = np.empty(max(0, len(data) - self.length + 1), np.uint32)
        for batch_start in range(0, len(minimizers), _WINDOW_BATCH_SIZE):
            batch_end = min(batch_start + _WINDOW_BATCH_SIZE, len(minimizers))
            hashes = arrays.rolling_hashes(
                arrays.mix64(lanes[batch_start : batch_end + self.length - 8].copy()),
                width,
                stride=8,
            )
            hash_and_pos = hashes >> 32 << 32 | np.arange(
                batch_start, batch_start + len(hashes), dtype=np.uint64
            )
            minimizers[batch_start:batch_end] = _sliding_minimum(
                hash_and_pos, self.length - 8 * width + 1
            )
        first, n_windows = groups(minimizers)
        anchor_pos = minimizers[first].astype(np.int64)
        doc_idx = find_segment_indices(offsets, anchor_pos)
        start, end = np.maximum(first, offsets[doc_idx]), np.minimum(
            first + n_windows - 1 + self.length, offsets[doc_idx + 1]
        )
        anchor_pos, start, end = (
            values[end - start >= self.length] for values in (anchor_pos, start, end)
        )
        anchor = arrays.span_hashes(data, anchor_pos, anchor_pos + 8 * width)
        content_hash = arrays.span_hashes(data, start, end)
        return _Chunks(anchor, content_hash, start, end).where(
            np.lexsort((content_hash, anchor))
        )

    def tally(self, shard: Shard) -> Iterator[pa.Table]:
        """Emit one record per anchor with the shard's distinct chunk count and the first chunk's content hash."""
        chunks = self._pieces(*utf8_bytes(shard.texts))
        chunks = chunks.where(is_group_start(chunks.anchor, chunks.content))
        first_idx, counts = groups(chunks.anchor)
        anchor = chunks.anchor[first_idx]
        yield _COUNT_MESSAGE.pack(
            anchor % self.shards,
            anchor=anchor,
            pieces=counts,
            content=chunks.content[first_idx],
        )

    def classify(self, messages: pa.Table) -> Iterator[pa.Table]:
        """Classify anchors by their corpus-wide chunk counts and hashes, and send the decisions to the shards."""
        counts = _COUNT_MESSAGE.unpack(messages)
        _, first_idx, anchor_idx = np.unique(
            counts.anchor, return_index=True, return_inverse=True
        )
        n_chunks = np.bincount(anchor_idx, counts.pieces)
        content_differs = (
            np.bincount(
                anchor_idx,
                (counts.pieces > 1)
                | (counts.content != counts.content[first_idx][anchor_idx]),
            )
            > 0
        )
        conditions = [n_chunks == 1, ~content_differs, n_chunks <= self.max_pieces]
        decision = np.select(conditions, [_ALONE, _COPIES, _DIFFERENT], _CROWDED)[
            anchor_idx
        ]
        should_send = decision != _ALONE
        yield _DECISION_MESSAGE.pack(
            counts.sender[should_send],
            anchor=counts.anchor[should_send],
            verdict=decision[should_send],
        )

    def send_pieces(self, shard: Shard) -> Iterator[pa.Table]:
        """Mark known duplicates and emit one copy of each chunk or hot-anchor window that needs comparison."""
        data, offsets = utf8_bytes(shard.texts)
        chunks = self._pieces(data, offsets)
        responses = _DECISION_MESSAGE.unpack(shard.parcels)
        decision = np.full(len(chunks.anchor), _ALONE)
        chunk_idx, response_idx = HashIndex(responses.anchor).join(chunks.anchor)
        decision[chunk_idx] = responses.verdict[response_idx]
        duplicates = chunks.where(
            (decision == _COPIES) | _is_duplicate(chunks.anchor, chunks.content)
        )
        yield pack_local_spans(shard.address, duplicates.start, duplicates.end)

        is_first = is_group_start(chunks.anchor, chunks.content)
        to_merge = chunks.where(is_first & (decision == _DIFFERENT))
        texts = pa.array(
            [
                data[start:end].tobytes()
                for start, end in zip(to_merge.start, to_merge.end)
            ],
            pa.binary(),
        )
        yield _CHUNK_MESSAGE.pack(
            to_merge.anchor % self.shards,
            texts,
            anchor=to_merge.anchor,
            start=to_merge.start,
        )

        hot_chunks = chunks.where(is_first & (decision == _CROWDED))
        start = arrays.concat_ranges(
            hot_chunks.start, hot_chunks.end - hot_chunks.start - self.length + 1
        )
        high, low = arrays.span_digests(data, start, start + self.length)
        order = np.lexsort((low, high))
        dup_idx = order[_is_duplicate(high[order], low[order])]
        first_idx = order[is_group_start(high[order], low[order])]
        yield pack_local_spans(
            shard.address, start[dup_idx], start[dup_idx] + self.length
        )
        yield _WINDOW_MESSAGE.pack(
            high[first_idx] % self.shards,
            high=high[first_idx],
            low=low[first_idx],
            start=start[first_idx],
        )

    def compare(self, messages: pa.Table) -> Iterator[pa.Table]:
        """Compare this partition's chunks and windows, and return duplicate spans to the sending shards."""
        yield from self._merge_pieces(messages)
        windows = _WINDOW_MESSAGE.unpack(messages)
        order = np.lexsort((windows.low, windows.high))
        dup_idx = order[_is_duplicate(windows.high[order], windows.low[order])]
        yield SPAN_MESSAGE.pack(
            windows.sender[dup_idx],
            start=windows.start[dup_idx],
            end=windows.start[dup_idx] + self.length,
        )
        yield SPAN_MESSAGE.among(messages)

    def _merge_pieces(self, messages: pa.Table) -> Iterator[pa.Table]:
        chunks = _CHUNK_MESSAGE.unpack(messages)
        sizes = pc.binary_length(chunks.texts).to_numpy()
        content_ids = pc.dictionary_encode(chunks.texts).indices.to_numpy()
        dup_idx = np.flatnonzero(np.bincount(content_ids)[content_ids] > 1)
        spans = [(dup_idx, np.zeros_like(dup_idx), sizes[dup_idx])]

        distinct = np.unique(content_ids, return_index=True)[1]
        distinct = distinct[np.argsort(chunks.anchor[distinct])]
        anchor_bounds = np.append(groups(chunks.anchor[distinct])[0], len(distinct))
        bytes_per_anchor = np.diff(
            np.append(0, np.cumsum(sizes[distinct]))[anchor_bounds]
        )
        for batch_start, batch_end in pairwise(
            anchor_bounds[arrays.chunk_boundaries(bytes_per_anchor, _MERGE_BYTES)]
        ):
            batch = distinct[batch_start:batch_end]
            string_idx, start, end = find_repeated_spans(
                chunks.texts.take(batch), self.length
            )
            spans.append((batch[string_idx], start, end))
        chunk_idx, start, end = map(np.concatenate, zip(*spans))
        yield SPAN_MESSAGE.pack(
            chunks.sender[chunk_idx],
            start=chunks.start[chunk_idx] + start,
            end=chunks.start[chunk_idx] + end,
        )

    @staticmethod
    def cut(shard: Shard) -> Columns:
        """Remove duplicate spans from the texts."""
        (data, offsets), spans = utf8_bytes(shard.texts), SPAN_MESSAGE.unpack(
            shard.parcels
        )
        removed = spans_to_mask(spans.start, spans.end, len(data))
        return {
            "kept": remove_masked_bytes(data, offsets, removed),
            "removed_spans": build_span_lists(removed, offsets),
        }


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    max_pieces: int = 512,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first, even if they overlap or are in the same document. Matches
    never cross document boundaries. Adds ``kept`` (the remaining bytes) and ``removed_spans`` (maximal removed
    ranges as half-open byte offsets). ``kept`` is binary because a span may end inside a multibyte character.
    ``text`` is unchanged.

    Null texts produce empty bytes, and texts shorter than ``length`` are kept in full. Ids are ignored and may be
    null; duplicate rows count as duplicate text. Texts are not truncated. Empty input returns an empty DataFrame.
    Existing columns with the same names as the outputs are overwritten.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    shards = ShardedCorpus(docs, shard_bytes)
    search = _RepeatSearch(length, max_pieces, shards.count)
    decisions = shards.answer(shards.scan(search.tally), search.classify)
    duplicates = shards.answer(
        shards.revisit(decisions, search.send_pieces), search.compare
    )
    return shards.annotate(
        duplicates,
        search.cut,
        "kept binary, removed_spans array<struct<start: long, end: long>>",
    )
