import os
import random
from collections import Counter
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cityvane.llm import bwt
from cityvane.llm.suffix_dedup import remove_repeated_bytes
from cityvane.llm.words import utf8_bytes
from tests.llm.corpora import (
    create_corpus_df,
    make_duplicate_heavy_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal

SHARDS = st.lists(
    st.lists(st.text("ab\x00", max_size=24), max_size=3), min_size=1, max_size=4
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[start : start + length])
        for _, text in encoded_docs
        for start in range(len(text) - length + 1)
    )
    results = []
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[hash(text[start : start + length])] > 1:
                removal_mask[start : start + length] = b"\1" * length
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                deduped_bytes,
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
            )
        )
    return results


def make_overlapping_docs(length: int) -> list[tuple]:
    """Generate documents from slices of shared passages, random words and short repeating patterns."""
    rng = random.Random(length)
    passages = [generate_text(seed, length) for seed in range(40)]
    rows = []
    for doc_id in range(150):
        text = ""
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(2 * length)
            passage = passages[min(int(rng.expovariate(0.1)), 39)]
            text += passage[start : start + rng.randint(length // 2, 3 * length)]
            text += rng.choice(
                ["", generate_text(doc_id + 100, 9), f"{doc_id}," * (length // 3)]
            )
        rows.append((doc_id, text))
    at_threshold, below_threshold = (
        rng.randbytes(length).hex()[:size] for size in (length, length - 1)
    )
    return [
        *rows,
        (200, f"<{at_threshold}>"),
        (201, at_threshold),
        (202, f"[{below_threshold}]"),
        (203, below_threshold),
        rows[0],
        *make_edge_case_rows(),
    ]


@settings(deadline=None)
@given(SHARDS, st.integers(1, 20))
def test_bwt_merge_returns_suffix_order_and_lcp_array(shards, depth):
    texts = [
        bwt.encode_symbols(*utf8_bytes(pa.array(strings, pa.string())))
        for strings in shards
    ]
    transforms, suffix_arrays = zip(*map(bwt.transform, texts))
    full_suffixes = [
        text[start:].tolist()
        for text, suffix_array in zip(texts, suffix_arrays)
        for start in suffix_array
    ]
    suffixes = [
        suffix[: suffix.index(bwt.END_SYMBOL)][:depth] for suffix in full_suffixes
    ]
    interleave, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(merged)
    ]


@pytest.mark.parametrize("length, max_pieces", [(400, 512), (50, 4), (8, 0)])
def test_matches_brute_force(spark, length, max_pieces):
    rows = make_overlapping_docs(length)
    docs_df = create_corpus_df(spark, rows).selectExpr(
        "*", "1 AS Kept", "map(1, timestamp'2024-01-01') AS nested"
    )
    actual = remove_repeated_bytes(docs_df, length, max_pieces).collect()
    assert {(row.address, row["a.b"]) for row in actual} == {("address", "a.b")}
    assert_rows_equal(
        [(row.doc_id, bytes(row.kept), len(row.removed_spans)) for row in actual],
        brute_force_dedup(rows, length),
    )


def test_empty_table(spark):
    assert remove_repeated_bytes(create_corpus_df(spark, [])).collect() == []


def test_detects_repeats_when_duplicates_exceed_shard_size(spark):
    docs_df = create_corpus_df(spark, make_duplicate_heavy_rows()).selectExpr(
        "*", "1 AS Kept", "map(1, 2) AS crowd"
    )
    actual = remove_repeated_bytes(docs_df, shard_bytes=2000).collect()
    assert all(row.crowd == {1: 2} for row in actual)
    expected = brute_force_dedup([row[:2] for row in make_duplicate_heavy_rows()], 400)
    assert_rows_equal(
        [(row.doc_id, bytes(row.kept), len(row.removed_spans)) for row in actual],
        expected,
    )
