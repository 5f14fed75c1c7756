import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cityvane.llm.arrays import mix64
from cityvane.llm.decontamination import (
    BROADCAST_BYTES,
    drop_contaminated,
    find_leaks,
    greedy_tiles,
    select_informative_seeds,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_rows_equal

TOKENS = st.lists(st.integers(1, 3), max_size=25)
BENCHMARK_ITEM = words(1, 20)


def brute_force_greedy_tiling(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []

    def get_match_length(item_start: int, text_start: int) -> int:
        pairs = list(zip(item[item_start:], text[text_start:]))
        return next(
            (
                offset
                for offset, (left, right) in enumerate(pairs)
                if left is None or left != right
            ),
            len(pairs),
        )

    while True:
        matches = [
            (i, j, get_match_length(i, j))
            for i in range(len(item))
            for j in range(len(text))
        ]
        item_start, text_start, length = max(
            matches, key=lambda match: match[2], default=(0, 0, 0)
        )
        if length < min_match:
            return tiles
        item[item_start : item_start + length] = text[
            text_start : text_start + length
        ] = [None] * length
        tiles.append((item_start, text_start, length))


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, " ".join(BENCHMARK_ITEM)),
        (1, " ".join(BENCHMARK_ITEM)),
        (2, None),
        (3, ""),
        (4, "one"),
        (None, "ha " * 30),
    ]
    return create_corpus_df(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(item, text, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (item, text))
    assert list(greedy_tiles(*hashed, min_match)) == brute_force_greedy_tiling(
        item, text, min_match
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_detects_reordered_leaks_without_flagging_clean_texts(
    spark, benchmark, broadcast_bytes
):
    cases = [
        (f"Intro: {', '.join(BENCHMARK_ITEM).upper()}.", [(1, 1.0, [(0, 1, 20)])]),
        (
            " ".join([*BENCHMARK_ITEM[12:], "and", *BENCHMARK_ITEM[:5]]),
            [(1, 0.65, [(0, 9, 5), (12, 0, 8)])],
        ),
        (" ".join(BENCHMARK_ITEM[:10]), [(1, 0.5, [(0, 0, 10)])]),
        (" ".join(BENCHMARK_ITEM[:9] * 3), []),
        (" ".join(reversed(BENCHMARK_ITEM)), []),
        ("ha " * 20_000, [(None, 1.0, [(0, 0, 30)])]),
    ]
    rows = [
        (doc_id, text) for doc_id, (text, _) in enumerate(cases)
    ] + make_edge_case_rows()
    result = find_leaks(
        create_corpus_df(spark, rows), benchmark, broadcast_bytes=broadcast_bytes
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        leaks = dict(cases).get(row.text, [])
        assert (row.leaks, row.contaminated, row.coverage) == (
            leaks,
            bool(leaks),
            leaks[0][1] if leaks else 0,
        )


def test_preserves_uncontaminated_rows(spark, benchmark):
    clean_df = drop_contaminated(
        create_corpus_df(
            spark,
            [
                (1, f"{generate_text(5)} {' '.join(BENCHMARK_ITEM)}"),
                *make_edge_case_rows(),
            ],
        ),
        benchmark,
    )
    assert_rows_equal(
        clean_df, [(*row, None, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()]
    )


def test_empty_tables(spark, benchmark):
    assert find_leaks(create_corpus_df(spark, []), benchmark).collect() == []
    assert (
        drop_contaminated(
            create_corpus_df(spark, [(1, " ".join(BENCHMARK_ITEM))]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_boilerplate_seeds_are_excluded_from_join(spark):
    questions = [
        (
            item_id,
            f"which of the following is true of {item_id} {generate_text(item_id, 12)}",
        )
        for item_id in range(40)
    ]
    seeds = select_informative_seeds(
        create_corpus_df(spark, questions).withColumnRenamed("doc_id", "item"), 4, 0.5
    ).collect()
    assert {(row.length, row.granted) for row in seeds} == {(20, 7)}
    assert len({row.seed for row in seeds}) == len(seeds) == 40 * 13


@pytest.mark.parametrize("min_coverage", [0.3, 0.5, 1.0])
def test_excluding_boilerplate_causes_no_false_negatives(spark, min_coverage):
    rng, boilerplate = random.Random(0), words(0, 14)
    items = [
        boilerplate[: rng.randint(0, 14)] + words(seed, rng.randint(1, 12))
        for seed in range(1, 80)
    ]
    texts = [
        item[rng.randrange(3) : rng.randint(1, len(item) + 5)] for item in items
    ] + [boilerplate] * 3
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if sum(length for *_, length in brute_force_greedy_tiling(item, text, 4))
        / len(item)
        >= min_coverage
    ]
    docs, benchmark = (
        create_corpus_df(spark, enumerate(map(" ".join, rows)))
        for rows in (texts, items)
    )
    result = find_leaks(
        docs,
        benchmark.withColumnRenamed("doc_id", "item_id"),
        4,
        min_coverage,
        broadcast_bytes=0,
    )
    assert expected
    assert_rows_equal(result.selectExpr("doc_id", "explode(leaks.item_id)"), expected)
