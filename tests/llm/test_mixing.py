from collections import Counter

import pytest

from cityvane.llm.mixing import mix_sources, plan_mixture
from cityvane.llm.queries import round_robin_weights
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    split,
)
from tests.support import assert_rows_equal

SOURCE_SIZES = {"big": 900, "middle": 60, "small": 10, None: 30}
ROWS = [
    (1000 * source_index + doc_index, generate_text(doc_index, 10), source)
    for source_index, (source, count) in enumerate(SOURCE_SIZES.items())
    for doc_index in range(count)
]


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark):
    # With a 10,000-word budget, "small" and null exceed their caps immediately; "middle" only after redistribution.
    docs = create_corpus_df(spark, ROWS)
    weights = {"big": 3, "middle": 1, "small": 3, None: 3}
    result = plan_mixture(docs, weights).collect()
    targets = {"big": 7000, "middle": 1800, "small": 300, None: 900}
    assert {(row.source, row.source_size, row.target) for row in result} == {
        (source, 10 * SOURCE_SIZES[source], target)
        for source, target in targets.items()
    }
    assert Counter((row.source, row.copies) for row in result) == {
        ("big", 1): 700,
        ("big", 0): 200,
        ("middle", 3): 60,
        ("small", 3): 10,
        (None, 3): 30,
    }
    assert set(plan_mixture(docs.repartition(7), weights).collect()) == set(result)


def test_oversized_budget_is_capped_by_max_epochs(spark):
    result = plan_mixture(
        create_corpus_df(spark, ROWS),
        {"middle": 1, "small": 0},
        budget=10**9,
        max_epochs=1.5,
    ).collect()
    assert Counter((row.source, row.copies) for row in result if row.copies) == {
        ("middle", 1): 30,
        ("middle", 2): 30,
    }


def test_single_source_mixture_includes_all_edge_case_rows(spark):
    docs = create_corpus_df(spark, make_edge_case_rows())
    two_epoch_budget = 2 * sum(len(split(text)) for _, text in make_edge_case_rows())
    mixed_df = mix_sources(
        docs.selectExpr("*", "0 AS epoch", "7 AS size"),
        round_robin_weights(docs),
        budget=two_epoch_budget,
    )
    assert_rows_equal(
        mixed_df,
        [
            (*row, None, *CONFLICTING_COLUMNS, 7, epoch)
            for row in make_edge_case_rows()
            for epoch in (1, 2)
        ],
    )


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "￿", "\U0001f600", None]
    assert_rows_equal(
        round_robin_weights(
            create_corpus_df(spark, [(1, "", source) for source in sources])
        ),
        zip(sources, [1, 2, 3, 1, 2]),
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", "b")]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    assert_rows_equal(
        plan_mixture(create_corpus_df(spark, rows), {"a": 1}).select(
            "size", "target", "copies"
        ),
        [(0, 0, 0)] * len(rows),
    )
