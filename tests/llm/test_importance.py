import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cityvane.llm.importance import (
    ImportanceModel,
    fit_importance,
    kth_largest,
    resample,
)
from tests.llm.corpora import create_corpus_df, make_edge_case_rows, split


def extract_ngrams(text: str) -> list:
    return [*split(text), *pairwise(split(text))]


def test_importance_is_smoothed_likelihood_ratio(spark):
    target_texts = ["a b c", "a b d"]
    other_texts = ["$$ $$ a"]
    num_buckets = 1 << 17
    docs = create_corpus_df(spark, enumerate(target_texts + other_texts))
    model = fit_importance(docs.where("doc_id < 2"), docs, smoothing=1e-6)
    target_counts, raw_counts = (
        Counter(feature for text in texts for feature in extract_ngrams(text))
        for texts in (target_texts, target_texts + other_texts)
    )

    def log_ratio(feature) -> float:
        raw_prob = (raw_counts[feature] + 1e-6) / (
            raw_counts.total() + 1e-6 * num_buckets
        )
        return math.log(
            (target_counts[feature] + 1e-6 * num_buckets * raw_prob)
            / (target_counts.total() + 1e-6 * num_buckets)
            / raw_prob
        )

    scores = model.describe(pa.array(target_texts + other_texts))["log_importance"]
    assert scores.tolist() == pytest.approx(
        [
            sum(map(log_ratio, extract_ngrams(text)))
            for text in target_texts + other_texts
        ]
    )
    assert scores[0] > 0 > scores[2]


def test_long_text_score_is_normalized_to_passage_length():
    model = ImportanceModel(np.full(2, -0.5), passage_words=3)
    scores = model.describe(pa.array(["a b", "a b c", "a b c " * 10_000, None]))[
        "log_importance"
    ]
    assert scores.tolist() == pytest.approx([-1.5, -2.5, -2.5, 0])


def test_samples_documents_in_proportion_to_importance(spark):
    docs = create_corpus_df(
        spark, [(doc_id, "word" if doc_id % 2 else "") for doc_id in range(40_000)]
    )
    sampled = (
        resample(docs, ImportanceModel(np.full(2, math.log(3))), share=0.05)
        .where("selected")
        .collect()
    )
    assert len(sampled) == 2000
    assert sum(row.doc_id % 2 for row in sampled) / 2000 == pytest.approx(
        0.75, abs=0.03
    )


def test_kth_largest_is_exact_with_close_values_and_ties(spark):
    values = [-1e12, 1.0, 1.0, 1.0 + 1e-15, 2.0, 1e12]
    df = spark.createDataFrame(pa.table({"value": values}))
    assert [kth_largest(df, "value", k) for k in (0, 3, 5, 9)] == [
        math.inf,
        1.0 + 1e-15,
        1.0,
        -1e12,
    ]


def test_edge_case_rows_with_empty_target(spark):
    docs = create_corpus_df(spark, make_edge_case_rows())
    model = fit_importance(docs.limit(0), docs)
    result = resample(docs, model, share=0.5).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert {row.log_importance for row in result} == {0.0}
    threshold = sorted(row.priority for row in result)[-6]
    assert all(row.selected == (row.priority >= threshold) for row in result)
    assert resample(docs.limit(0), model, share=0.5).collect() == []
