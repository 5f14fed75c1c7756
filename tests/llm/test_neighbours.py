import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cityvane.llm.kdtree import PointIndex
from cityvane.llm.neighbours import (
    build_index,
    chi_square_quantile,
    compute_partition_size,
)
from tests.support import assert_rows_equal


def create_embeddings_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "'x' AS part", "'x' AS vector", "'x' AS score"
    )


@pytest.mark.parametrize(
    "degrees, probability, value",
    [(1, 0.95, 3.8415), (2, 0.5, 1.3863), (12, 0.95, 21.0261)],
)
def test_chi_square_quantiles_match_reference_values(degrees, probability, value):
    assert chi_square_quantile(degrees, probability) == pytest.approx(value, abs=1e-4)


def test_kdtree_incrementally_yields_all_points_in_distance_order():
    points = np.random.default_rng(0).normal(size=(5000, 3)).round(1)
    batches = list(PointIndex(points).nearest_first(points[0]))
    indices, distances = (np.concatenate(arrays) for arrays in list(zip(*batches))[:2])
    assert sorted(indices) == list(range(5000)) and (np.diff(distances) >= 0).all()
    assert np.allclose(distances, np.square(points[indices] - points[0]).sum(axis=1))
    assert (
        0 < len(batches[0][0]) < 500 and batches[0][2] <= distances[len(batches[0][0])]
    )


def test_recall_across_cells_with_one_third_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(20, 24))[np.arange(3000) % 19] + rng.normal(size=(3000, 24))
    ) / 4
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(embeddings_df, part_size=200)
    result = index.search(embeddings_df.where(col("vec_id") % 20 == 0)).collect()
    assert index.directory.parts.max() > 1 and len(result) == 150 * 20

    true_positives = 0
    for query_id in range(0, 3000, 20):
        dot_products = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.lexsort((np.arange(3000), -dot_products))
            if vec_id != query_id
        ][:20]
        neighbours = sorted(row for row in result if row.query_id == query_id)
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            dot_products[[row.vec_id for row in neighbours]], abs=1e-12
        )
        true_positives += len({row.vec_id for row in neighbours} & set(expected_ids))
    assert true_positives >= 0.9 * len(result)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (1, [-9.0, 0.0]),
        (None, [5.0, 5.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark,
        [
            *valid_rows,
            *((20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)),
        ],
    )
    result = build_index(embeddings_df).search(
        embeddings_df.where(col("vec_id") % 20 == 0)
    )
    assert_rows_equal(result, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -9.0)])


def test_query_in_empty_cell_probes_other_cells(spark):
    index = build_index(
        create_embeddings_df(spark, [(vec_id, [1.0, 1.0]) for vec_id in range(40)]),
        part_size=10,
    )
    queries = create_embeddings_df(
        spark, [(100 + i, [math.cos(i), math.sin(i)]) for i in range(6)]
    )
    assert_rows_equal(
        index.search(queries, k=1).select("query_id", "vec_id"),
        [(100 + i, 0) for i in range(6)],
    )


def test_empty_table(spark):
    assert (
        build_index(create_embeddings_df(spark, []))
        .search(create_embeddings_df(spark, [(0, [1.0])]))
        .collect()
        == []
    )


def test_partition_size_scales_with_row_count_up_to_memory_limit():
    assert [
        compute_partition_size(count, 64, cores=8) for count in (0, 320_000, 10**9)
    ] == [8192, 20_000, 65_536]
    assert compute_partition_size(10**9, 4096, cores=8) == 1024
