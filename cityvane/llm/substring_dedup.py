"""Deduplicate passages across documents using fixed-block anchors, keeping the earliest document's copy.

Each document is split into non-overlapping blocks of half a window, so every window contains a complete block.

1. Index the blocks by hash, and probe the index with the rolling hash at every word position in the corpus.
2. Send each hit on an earlier document's block, with its context, to that block's shard. Extend it word by word in
   both directions to the maximal exact match. Among blocks with identical context, only the earliest is used.
3. A hot anchor, with more than ``max_places`` occurrences, would produce a quadratic number of pairs. Instead,
   every full window that contains it is matched by its 128-bit digest. Both paths produce the same result.

A shard emits a bounded number of records per anchor or window, regardless of how often it occurs in the shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cityvane.llm import arrays
from cityvane.llm.arrays import HashIndex, spans_to_mask, groups, is_group_start
from cityvane.llm.corpus import Columns, columns_except
from cityvane.llm.shards import (
    SPAN_MESSAGE,
    MessageType,
    Shard,
    ShardedCorpus,
    pack_local_spans,
    build_span_lists,
    remove_masked_bytes,
)
from cityvane.llm.words import Words

# An anchor combines an index partition address with a 32-bit key. A hash collision only costs an extra comparison.
_BLOCK_MESSAGE = MessageType("block", key="u4", surroundings="u8", id="i8", place="u4")
_PROBE_MESSAGE = MessageType("probe", key="u4")
_HIT_MESSAGE = MessageType("hit", key="u4", id="i8", shard="u4", place="u4")
_HOT_KEY_MESSAGE = MessageType("crowded", key="u4")
_SEGMENT_MESSAGE = MessageType("stretch", id="i8", place="i8", block_side="i8")
_WINDOW_MESSAGE = MessageType("window", high="u8", low="u8", id="i8", place="u4")
# A duplicate window with the same document id as its first occurrence. It is removed if that occurrence is.
_LOCAL_DUPLICATE_MESSAGE = MessageType("echo", place="u4", first="u4")


def _pack_anchor(address: np.ndarray, key: np.ndarray) -> np.ndarray:
    return address.astype(np.uint64) << 32 | key


def _is_in_first_n_per_key(keys: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of the first ``n`` occurrences of each key. ``keys`` must be sorted."""
    mask = np.ones(len(keys), bool)
    mask[n:] = keys[n:] != keys[:-n]
    return mask


@dataclass(frozen=True)
class _AnchorSearch:
    window: int
    max_places: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _anchors(self, words: Words, positions: np.ndarray) -> np.ndarray:
        hashes = arrays.mix64(
            arrays.rolling_hashes(words.hashes, self.block)[positions]
        )
        return _pack_anchor(
            (hashes >> 32) * self.shards >> 32, hashes.astype(np.uint32)
        )

    def _around(
        self, words: Words, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word range covered by windows containing an anchor that starts from ``first`` to ``last``."""
        doc_idx = words.text_of(first)
        start = np.maximum(first + self.block - self.window, words.bounds[doc_idx])
        return start, np.minimum(last + self.window, words.bounds[doc_idx + 1])

    def index_and_probe(self, shard: Shard) -> Iterator[pa.Table]:
        """Send blocks and rolling-hash probes to the index, skipping redundant occurrences of hot keys."""
        words = Words.verbatim(shard.texts)
        positions = words.windows(self.block)
        anchors = self._anchors(words, positions)
        probes = np.sort(anchors)
        probes = probes[_is_in_first_n_per_key(probes, self.max_places + 1)]
        yield _PROBE_MESSAGE.pack(probes >> 32, key=probes)

        counts = np.diff(words.bounds) // self.block
        blocks = np.repeat(
            words.bounds[:-1], counts
        ) + self.block * arrays.concat_ranges(np.zeros_like(counts), counts)
        anchors = anchors[np.searchsorted(positions, blocks)]
        order = np.argsort(anchors, kind="stable")
        order = order[_is_in_first_n_per_key(anchors[order], self.max_places)]
        blocks, anchors = blocks[order], anchors[order]
        start, end = self._around(words, blocks, blocks)
        context_hashes = arrays.span_hashes(words.hashes, start, end) + (
            blocks - start
        ).astype(np.uint64)
        ids = shard.ids[words.text_of(blocks)]
        yield _BLOCK_MESSAGE.pack(
            anchors >> 32,
            key=anchors,
            surroundings=context_hashes,
            id=ids,
            place=blocks,
        )

    def look_up(self, messages: pa.Table) -> Iterator[pa.Table]:
        """Join probes to blocks and send each shard its hits and hot keys. Skip blocks that only match themselves."""
        blocks = _BLOCK_MESSAGE.unpack(messages)
        probes = _PROBE_MESSAGE.unpack(messages)
        probe_idx, anchor_idx = HashIndex(np.unique(blocks.key)).join(probes.key)
        hit_counts = np.bincount(anchor_idx)[anchor_idx]
        requests = _pack_anchor(probes.sender[probe_idx], probes.key[probe_idx])
        hot_keys = np.unique(requests[hit_counts > self.max_places])
        yield _HOT_KEY_MESSAGE.pack(hot_keys >> 32, key=hot_keys)

        order = np.lexsort(
            (blocks.place, blocks.sender, blocks.id, blocks.surroundings, blocks.key)
        )
        earliest = order[is_group_start(blocks.key[order], blocks.surroundings[order])]
        requests = np.unique(
            requests[(hit_counts > 1) & (hit_counts <= self.max_places)]
        )
        request_idx, hit_idx = HashIndex(blocks.key[earliest]).join(
            requests.astype(np.uint32)
        )
        hit_idx = earliest[hit_idx]
        fields = {
            "key": blocks.key,
            "id": blocks.id,
            "shard": blocks.sender,
            "place": blocks.place,
        }
        yield _HIT_MESSAGE.pack(
            requests[request_idx] >> 32,
            **{name: values[hit_idx] for name, values in fields.items()},
        )

    def send_hits(self, shard: Shard) -> Iterator[pa.Table]:
        """Locate the matched probes and emit their context for match extension."""
        words = Words.verbatim(shard.texts)
        positions = words.windows(self.block)
        anchors = self._anchors(words, positions)
        hot_keys = _HOT_KEY_MESSAGE.unpack(shard.parcels)
        yield self._stretches(shard, words, positions, anchors)
        yield from self._windows(
            shard,
            words,
            positions[
                HashIndex(_pack_anchor(hot_keys.sender, hot_keys.key)).join(anchors)[0]
            ],
        )

    def _stretches(
        self, shard: Shard, words: Words, positions: np.ndarray, anchors: np.ndarray
    ) -> pa.Table:
        """Merge nearby hits on the same diagonal (block position minus probe position) into segments."""
        hits = _HIT_MESSAGE.unpack(shard.parcels)
        probe_idx, hit_idx = HashIndex(_pack_anchor(hits.sender, hits.key)).join(
            anchors
        )
        pos = positions[probe_idx]
        doc_idx = words.text_of(pos)
        pairs = np.stack(
            [pos, doc_idx, hits.place[hit_idx] - pos, hits.shard[hit_idx]]
        )[:, hits.id[hit_idx] < shard.ids[doc_idx]]
        pos, doc_idx, diagonal, address = pairs[:, np.lexsort(pairs)]
        is_start = is_group_start(address, diagonal, doc_idx) | (
            np.diff(pos, prepend=0) > 2 * self.window
        )
        start, end = self._around(words, pos[is_start], pos[np.roll(is_start, -1)])
        spans = zip(words.starts[start].tolist(), words.ends[end - 1].tolist())
        texts = pa.array(
            [
                words.data[byte_start:byte_end].tobytes()
                for byte_start, byte_end in spans
            ],
            pa.binary(),
        )
        ids = shard.ids[doc_idx[is_start]]
        return _SEGMENT_MESSAGE.pack(
            address[is_start],
            texts,
            id=ids,
            place=start,
            block_side=start + diagonal[is_start],
        )

    def _windows(
        self, shard: Shard, words: Words, hot_positions: np.ndarray
    ) -> Iterator[pa.Table]:
        """Deduplicate windows around hot anchors, sending the shard's first copy and resolving the rest locally."""
        start, end = self._around(words, hot_positions, hot_positions)
        fits_window = end - start >= self.window
        positions = np.flatnonzero(
            spans_to_mask(
                start[fits_window], end[fits_window] - self.window + 1, len(words)
            )
        )
        high, low = arrays.span_digests(
            words.hashes, positions, positions + self.window
        )
        order = np.lexsort((low, high))
        positions = positions[order]
        high = high[order]
        low = low[order]
        ids = shard.ids[words.text_of(positions)]
        distinct, sizes = groups(high, low)
        yield _WINDOW_MESSAGE.pack(
            high[distinct] % self.shards,
            high=high[distinct],
            low=low[distinct],
            id=ids[distinct],
            place=positions[distinct],
        )
        first_idx = np.repeat(distinct, sizes)
        in_later_doc = ids > ids[first_idx]
        yield pack_local_spans(
            shard.address,
            positions[in_later_doc],
            positions[in_later_doc] + self.window,
        )
        is_local_dup = ~in_later_doc & (positions != positions[first_idx])
        yield _LOCAL_DUPLICATE_MESSAGE.pack(
            shard.address,
            place=positions[is_local_dup],
            first=positions[first_idx][is_local_dup],
        )

    def extend(self, shard: Shard) -> Iterator[pa.Table]:
        """Extend hits to duplicate spans of at least ``window`` words and return them to the sending shards."""
        yield self._exact_repeats(shard)
        windows = _WINDOW_MESSAGE.unpack(shard.parcels)
        order = np.lexsort((windows.id, windows.low, windows.high))
        first_idx = order[np.repeat(*groups(windows.high[order], windows.low[order]))]
        dup_idx = order[windows.id[order] > windows.id[first_idx]]
        yield SPAN_MESSAGE.pack(
            windows.sender[dup_idx],
            start=windows.place[dup_idx],
            end=windows.place[dup_idx] + self.window,
        )
        yield SPAN_MESSAGE.among(shard.parcels)
        yield _LOCAL_DUPLICATE_MESSAGE.among(shard.parcels)

    def _exact_repeats(self, shard: Shard) -> pa.Table:
        """Align each segment with its matched block and return maximal exact matches of at least ``window`` words."""
        segments = _SEGMENT_MESSAGE.unpack(shard.parcels)
        local = Words.verbatim(shard.texts)
        remote = Words.verbatim(segments.texts)
        local_pos = arrays.concat_ranges(segments.block_side, np.diff(remote.bounds))
        in_bounds = np.flatnonzero((local_pos >= 0) & (local_pos < len(local)))
        is_match = np.zeros(len(remote), bool)
        is_match[in_bounds] = pc.equal(
            remote.spelled(in_bounds), local.spelled(local_pos[in_bounds])
        ).to_numpy(zero_copy_only=False)
        start, end = arrays.find_true_runs(
            is_match,
            np.append(remote.bounds, np.flatnonzero(np.isin(local_pos, local.bounds))),
        )
        segment_idx = remote.text_of(start)
        is_dup = (end - start >= self.window) & (
            shard.ids[local.text_of(local_pos[start])] < segments.id[segment_idx]
        )
        shift = segments.place[segment_idx] - remote.bounds[segment_idx]
        return SPAN_MESSAGE.pack(
            segments.sender[segment_idx][is_dup],
            start=(start + shift)[is_dup],
            end=(end + shift)[is_dup],
        )

    def cut(self, shard: Shard) -> Columns:
        """Remove duplicate spans and their trailing whitespace from the texts."""
        words = Words.verbatim(shard.texts)
        spans = SPAN_MESSAGE.unpack(shard.parcels)
        local_dups = _LOCAL_DUPLICATE_MESSAGE.unpack(shard.parcels)
        dup_starts = local_dups.place[np.isin(local_dups.first, spans.start)]
        removed = spans_to_mask(
            np.append(spans.start, dup_starts),
            np.append(spans.end, dup_starts + self.window),
            len(words),
        )
        start, end = arrays.find_true_runs(removed, words.bounds)
        doc_idx = words.text_of(start)
        byte_end = np.minimum(
            np.append(words.starts, len(words.data))[end], words.offsets[doc_idx + 1]
        )
        deduped = remove_masked_bytes(
            words.data,
            words.offsets,
            spans_to_mask(words.starts[start], byte_end, len(words.data)),
        )
        return {
            "text": pc.if_else(
                shard.texts.is_null(), None, deduped.view(pa.large_string())
            ),
            "n_words": np.diff(words.bounds),
            "n_removed": np.bincount(doc_idx, end - start, len(deduped)).astype(
                np.int64
            ),
            "removed_spans": build_span_lists(removed, words.bounds),
        }


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    max_places: int = 32,
    shard_bytes: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Matches are computed on the input, so the first
    document containing a passage keeps it, and repeats within a single document are kept. Adds ``n_words`` (the
    original word count), ``n_removed`` and ``removed_spans`` (maximal removed ranges as half-open word offsets).

    Texts without duplicates, including nulls, are unchanged. Rows are kept even if all their words are removed.
    Rows with equal ids, or both with null ids, are never deduplicated against each other. Texts are not truncated.
    Empty input returns an empty DataFrame. Existing columns with the same names as the outputs are overwritten.
    """
    if window < 1 or max_places < 1:
        raise ValueError("window and max_places must be positive")
    shards = ShardedCorpus(docs, shard_bytes)
    search = _AnchorSearch(window, max_places, shards.count)
    hits = shards.answer(shards.scan(search.index_and_probe), search.look_up)
    duplicates = shards.revisit(shards.revisit(hits, search.send_hits), search.extend)
    schema = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
    return shards.annotate(duplicates, search.cut, schema)


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Apply `remove_repeated_passages` and drop rows that had all their words removed, keeping the input columns.

    If an ``n_chars`` column exists, it is recomputed for modified texts.
    """
    packed_df = docs.select(
        "doc_id", "text", struct(columns_except(docs, "text")).alias("row")
    )
    is_unchanged = col("n_removed") == 0
    deduped_df = remove_repeated_passages(packed_df, window).where(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(is_unchanged, columns["n_chars"]).otherwise(length)
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))
