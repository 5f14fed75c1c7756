"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Exact duplicates share a fingerprint and are compared once. Fingerprints within ``radius`` bits match on at least one of
``radius + 1`` disjoint bit masks, so each is assigned to one bucket per mask. Oversized buckets are split recursively
on the bits where their members still differ, until all fit. Comparisons within a bucket are bit-sliced
(`bitslice.find_hamming_pairs`), and each task emits only a spanning forest of the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    row_number,
    sequence,
    shiftleft,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cityvane.llm.arrays import groups
from cityvane.llm.bitslice import WORD_BITS, unpack_bits, find_hamming_pairs
from cityvane.llm.corpus import (
    Columns,
    annotate,
    id_order,
    columns_except,
    unique_column_name,
)
from cityvane.operators.joins import join_summary, union_all
from cityvane.session import materialize
from cityvane.spatial.components import find_connected_components, find_component_roots

# Matches the seed of Spark's built-in xxhash64, so fingerprints can be recomputed in SQL.
_SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15
_EDGES_PER_TASK = 500_000


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    majority_bits = np.zeros((len(texts), WORD_BITS), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = np.zeros(WORD_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
                axis=0, dtype=np.uint16
            )
        majority_bits[row] = 2 * bit_counts > len(hashes)
    return {"fingerprint": np.packbits(majority_bits, bitorder="little").view("<i8")}


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in more than half of the text's XXH64 shingle hashes.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``shingle_words`` words forms
    a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return annotate(
        docs, partial(_compute_fingerprints, shingle_words), "fingerprint long"
    )


def _split_bit_mask(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``num_masks`` masks."""
    single_bits = array(
        *(shiftleft(lit(1).cast("long"), position) for position in range(WORD_BITS))
    )
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, i: i % num_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(num_masks - 1)), build_mask)


def _split_buckets(buckets_df: DataFrame) -> DataFrame:
    """Assign each fingerprint in a ``bucket`` to one sub-bucket for each of its ``masks``."""
    exploded_df = buckets_df.withColumn("mask", explode("masks"))
    bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded_df.select(bucket.alias("bucket"), "fingerprint")


def _build_candidate_buckets(
    fingerprints: DataFrame, radius: int, capacity: int
) -> DataFrame:
    """Build buckets of at most ``capacity`` distinct fingerprints, so that any two within ``radius`` share a bucket."""
    masks = [
        sum(1 << bit for bit in range(offset, WORD_BITS, radius + 1))
        for offset in range(radius + 1)
    ]
    signed_masks = lit(np.array(masks, np.uint64).view(np.int64))
    pending = _split_buckets(
        fingerprints.withColumns({"bucket": lit(0), "masks": signed_masks})
    )
    completed = []
    while True:
        differing_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = pending.groupBy("bucket").agg(
            count("*").alias("size"), differing_bits.alias("differing")
        )
        oversized = bucket_stats.where(col("size") > capacity)
        oversized = materialize(
            oversized.select(
                "bucket", _split_bit_mask(col("differing"), radius + 1).alias("masks")
            )
        )
        num_oversized = oversized.count()
        if not num_oversized:
            return union_all([*completed, pending])
        joined_df = materialize(
            join_summary(pending, oversized, ["bucket"], at_most=num_oversized)
        )
        completed.append(joined_df.where(isnull("masks")).drop("masks"))
        pending = _split_buckets(joined_df)


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch (bucket, fingerprint) rows so that no bucket spans two batches. Input must be sorted by bucket."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        complete_buckets, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        yield complete_buckets
    yield buffer


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for buckets, fingerprints in _iter_complete_buckets(batches):
        starts, sizes = groups(buckets)
        pairs = find_hamming_pairs(
            fingerprints.astype(np.uint64), np.repeat(starts + sizes, sizes), radius
        )
        roots = fingerprints[find_component_roots(*pairs, len(fingerprints))]
        yield pa.record_batch(
            {
                "a": fingerprints[roots != fingerprints],
                "b": roots[roots != fingerprints],
            }
        )


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = 3, capacity: int = 2048
) -> DataFrame:
    """Add ``group``, the smallest fingerprint in each row's connected component.

    Input ``fingerprint`` values must be distinct. Two are connected if they differ in at most ``radius`` bits.
    """
    if not 0 <= radius < WORD_BITS or capacity < 2**radius:
        raise ValueError(
            "radius must lie between 0 and 63, and capacity must be at least 2 ** radius"
        )
    buckets_df = _build_candidate_buckets(
        fingerprints.select("fingerprint"), radius, capacity
    )
    sorted_df = buckets_df.repartition("bucket").sortWithinPartitions("bucket")
    edges_df = materialize(
        sorted_df.mapInArrow(partial(_find_spanning_edges, radius), "a long, b long")
    )
    # Contracting more edges locally in each task reduces the number of passes over the full graph.
    roots_df = find_connected_components(
        edges_df.coalesce(edges_df.count() // _EDGES_PER_TASK + 1)
    )
    joined_df = fingerprints.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return joined_df.withColumn("group", coalesce("root", "fingerprint")).drop("root")


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, capacity: int = 2048
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the row's near-duplicate cluster.

    Each input row produces one output row, and duplicates get the same result. Null and empty texts have fingerprint 0
    and are clustered like any other text. Rows with a null id still connect other rows, and a cluster with only null
    ids has a null ``component_id``. Texts are never truncated. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    df = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    distinct_df = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    clustered_df = materialize(cluster_fingerprints(distinct_df, radius, capacity))
    min_ids_df = clustered_df.groupBy("group").agg(
        F.min("doc_id").alias("component_id")
    )
    components_df = join_summary(clustered_df, min_ids_df, ["group"]).select(
        "fingerprint", "component_id"
    )
    return df.join(components_df, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, capacity: int = 2048
) -> DataFrame:
    """Keep exactly one unmodified row per `near_duplicate_classes` cluster: the one with the smallest id.

    Ties are broken by a hash of the text, then by the remaining columns.
    """
    key = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "turn")
    key_expr = struct(id_order().alias("id"), xxhash64("text").alias("content"))
    df = with_fingerprints(docs.select(key_expr.alias(key), "text"), shingle_words)
    distinct_df = materialize(df.groupBy("fingerprint").agg(F.min(key).alias(key)))
    min_keys_df = (
        cluster_fingerprints(distinct_df, radius, capacity)
        .groupBy("group")
        .agg(F.min(key).alias(key))
    )

    window = Window.partitionBy(key).orderBy(
        struct(columns_except(docs, "text")).cast("string")
    )
    deduped_df = (
        docs.withColumn(key, key_expr)
        .withColumn(rank_col, row_number().over(window))
        .where(col(rank_col) == 1)
    )
    return deduped_df.join(min_keys_df, key, "left_semi").drop(key, rank_col)
