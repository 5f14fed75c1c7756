import random
import string

import numpy as np
import pytest
import xxhash

from cityvane.llm import simhash
from cityvane.llm.bitslice import find_hamming_pairs
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    id_order,
    make_edge_case_rows,
    generate_text,
    split,
    words,
)
from tests.support import assert_rows_equal


def compute_reference_simhash(text: str | None) -> int:
    tokens = split(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(tokens[i : i + 3])
        for i in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: list[int], radius: int = 3
) -> list[set[int]]:
    components = []
    for fingerprint in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any((fingerprint ^ other).bit_count() <= radius for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{fingerprint}.union(*adjacent)]
    return components


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def flip_random_bits(
    rng: random.Random, value: int, n_bits: int, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64 - among, 64), n_bits))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base_tokens = words(1, 400)
    edited_rows = [
        (10 + i, " ".join([*base_tokens[:i], "edit", *base_tokens[i + 1 :]]))
        for i in range(0, 400, 20)
    ]
    reformatted_row = (5, generate_text(2).replace("a", "A").replace(" ", "\n "))
    return [
        *edited_rows,
        (7, generate_text(2)),
        reformatted_row,
        (6, generate_text(3)),
        (3, "two words"),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def classes(rows) -> list[list[tuple]]:
    hashed_rows = [(*row, compute_reference_simhash(row[1])) for row in rows]
    return [
        [row for row in hashed_rows if row[2] in component]
        for component in find_connected_components([row[2] for row in hashed_rows])
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    rng = random.Random(radius)
    fingerprints = [
        flip_random_bits(rng, 0xFEDCBA9876543210, rng.randint(0, 6)) for _ in range(300)
    ]
    bucket_ends = np.repeat([1, 70, 128, 300], [1, 69, 58, 172])
    pairs = [(i, j) for i in range(300) for j in range(i + 1, bucket_ends[i])]
    expected = {
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    }
    assert (
        set(
            zip(
                *find_hamming_pairs(
                    np.array(fingerprints, np.uint64), bucket_ends, radius
                )
            )
        )
        == expected
        != set()
    )


def test_classes_match_brute_force(spark, rows, classes):
    expected = [
        (doc_id, signed(fingerprint), min((row[0] for row in cluster), key=id_order))
        for cluster in classes
        for doc_id, _, fingerprint in cluster
    ]
    assert max(len({row[2] for row in cluster}) for cluster in classes) > 5
    assert_rows_equal(
        simhash.near_duplicate_classes(create_corpus_df(spark, rows)), expected
    )


def test_dedup_keeps_one_unchanged_row_per_class(spark, rows, classes):
    representatives = [
        min(cluster, key=lambda row: id_order(row[0])) for cluster in classes
    ]
    assert_rows_equal(
        simhash.drop_near_duplicates(create_corpus_df(spark, rows)),
        [(*row[:2], None, *CONFLICTING_COLUMNS) for row in representatives],
    )


def test_splitting_oversized_buckets_preserves_clusters(spark):
    rng = random.Random(0)
    fingerprints = list(
        {flip_random_bits(rng, 12345, rng.randint(0, 9), among=28) for _ in range(400)}
    )
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint long"
    )
    expected = [
        (signed(value), min(map(signed, component)))
        for component in find_connected_components(fingerprints)
        for value in component
    ]
    assert_rows_equal(
        simhash.cluster_fingerprints(fingerprints_df, capacity=96), expected
    )


def test_empty_table(spark):
    assert simhash.near_duplicate_classes(create_corpus_df(spark, [])).collect() == []
