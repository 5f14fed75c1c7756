"""Tests for the report queries against the sample tables."""

import hashlib
import math
from collections import Counter

import duckdb
import numpy as np
import pytest

from cityvane.llm import importance, queries
from cityvane.llm.corpus import read_table, with_labels
from tests.llm import test_licenses, test_simhash, test_suffix_dedup
from tests.llm.corpora import split
from tests.support import assert_rows_equal, read_rows


@pytest.fixture(scope="module")
def documents(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="module")
def labels(sample_dir) -> dict[int, dict]:
    return {row["doc_id"]: row for row in read_rows(sample_dir, "labels")}


def test_near_duplicate_classes(spark, sample_dir, documents):
    fingerprints = {
        doc_id: test_simhash.compute_reference_simhash(row["text"])
        for doc_id, row in documents.items()
    }
    clusters = [
        [i for i in fingerprints if fingerprints[i] in component]
        for component in test_simhash.find_connected_components(
            list(fingerprints.values())
        )
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(cluster))
        for cluster in clusters
        for doc_id in cluster
    ]
    assert_rows_equal(queries.near_duplicate_classes(spark, sample_dir), expected)


def test_source_mixture(spark, sample_dir, documents):
    actual = queries.source_mixture(spark, sample_dir).collect()
    sampled_words = Counter()
    for row in actual:
        assert (
            row.size == len(split(documents[row.doc_id]["text"]))
            and row.taken <= 3 * row.size
        )
        sampled_words[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_words) == pytest.approx(
        sum(row.size for row in actual)
    )
    assert all(
        word_count == pytest.approx(target, rel=0.01)
        for (_, target), word_count in sampled_words.items()
    )


def test_toxicity_of_held_out_documents(spark, sample_dir, labels):
    held_out = [
        row
        for row in queries.toxicity_scores(spark, sample_dir).collect()
        if row.held_out
    ]
    confusion_matrix = Counter(
        (row.predicted, labels[row.doc_id]["toxic"])
        for row in held_out
        if row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 0] <= 1
        and confusion_matrix[1, 1] >= 4 * confusion_matrix[0, 1]
    )


def test_recall_of_nearest_embeddings(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[query], ids[neighbour])
        for query in query_indices
        for neighbour in np.argsort(-dot_products[query])[:20]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.nearest_embeddings(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_repeated_bytes(spark, sample_dir, documents):
    sizes = {doc_id: len(row["text"].encode()) for doc_id, row in documents.items()}
    results = test_suffix_dedup.brute_force_dedup(
        [(doc_id, row["text"]) for doc_id, row in documents.items()], 400
    )
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_bytes),
            span_count,
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, deduped_bytes, span_count in results
    ]
    assert_rows_equal(queries.repeated_bytes(spark, sample_dir), expected)


def test_quality_selection_prefers_high_quality_documents(spark, sample_dir, labels):
    actual = queries.quality_selection(spark, sample_dir).collect()
    low_quality, high_quality = (
        [r.selected for r in actual if labels.get(r.doc_id, {}).get("quality") == label]
        for label in (0, 1)
    )
    assert sum(row.selected for row in actual) == math.ceil(
        len(actual) * len(high_quality) / len(high_quality + low_quality)
    )
    assert np.mean(high_quality) > 0.95 and np.mean(low_quality) < 0.1


def test_quality_selection_has_no_length_bias_on_held_out_documents(
    spark, sample_dir, labels
):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    target_df = with_labels(
        docs_df, labels_df.where("quality = 1 AND doc_id % 3 != 1"), "quality"
    )
    held_out = (
        importance.resample(
            docs_df, importance.fit_importance(target_df, docs_df), 0.85
        )
        .where("doc_id % 3 = 1")
        .collect()
    )
    low_quality, high_quality = (
        [row for row in held_out if labels.get(row.doc_id, {}).get("quality") == label]
        for label in (0, 1)
    )
    assert (
        np.average(
            [row.selected for row in high_quality],
            weights=[row.n_features for row in high_quality],
        )
        > 0.95
    )
    assert np.mean([row.selected for row in low_quality]) < 0.1


def test_repeated_passages(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    assert_rows_equal(
        queries.repeated_passages(spark, sample_dir),
        connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall(),
    )


def test_languages_of_held_out_documents(spark, sample_dir, documents):
    held_out = [
        row
        for row in queries.predicted_languages(spark, sample_dir).collect()
        if row.held_out
    ]
    assert (
        np.mean([row.lang_pred == documents[row.doc_id]["lang"] for row in held_out])
        > 0.95
    )


def test_benchmark_leaks(spark, sample_dir, documents):
    items = [row["text"] for row in read_rows(sample_dir, "benchmark")]
    verbatim_ids = {
        doc_id
        for doc_id, row in documents.items()
        if any(item in row["text"] for item in items)
    }
    contaminated_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    }
    assert (
        verbatim_ids
        and verbatim_ids <= contaminated_ids
        and len(contaminated_ids) <= 1.25 * len(verbatim_ids)
    )


def test_license_notices(spark, sample_dir, documents):
    expected = []
    for doc_id, row in documents.items():
        count, matches = test_licenses.find_verbatim_matches(row["text"])
        starts = [start for start, _ in matches]
        license_names = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                count,
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                license_names,
            )
        )
    assert_rows_equal(
        queries.license_notices(spark, sample_dir).drop("labels", "score"), expected
    )
