import random

import pytest

from cityvane.llm.substring_dedup import (
    drop_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_duplicate_heavy_rows,
    id_order,
    make_edge_case_rows,
    generate_text,
    split,
    words,
)
from tests.support import assert_rows_equal, get_final_plan


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [(doc_id, split(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, tokens in sorted(tokenized_docs, key=lambda row: id_order(row[0])):
        for start in range(len(tokens) - window + 1):
            first_doc_by_ngram.setdefault(
                tuple(tokens[start : start + window]), id_order(doc_id)
            )
    results = []
    for doc_id, tokens in tokenized_docs:
        starts = range(len(tokens) - window + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram[tuple(tokens[start : start + window])]
            < id_order(doc_id)
        ]
        removed_positions = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        deduped_text = " ".join(
            token for pos, token in enumerate(tokens) if pos not in removed_positions
        )
        results.append((doc_id, len(tokens), len(removed_positions), deduped_text))
    return results


def make_overlapping_docs(window: int) -> list[tuple]:
    """Generate documents from slices of shared passages, random words and runs of a repeated word."""
    rng = random.Random(window)
    passages = [words(seed, 4 * window) for seed in range(30)]
    rows = []
    for doc_id in rng.sample(range(1000), 200):
        tokens = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(2 * window)
            passage = passages[min(int(rng.expovariate(0.15)), 29)]
            tokens += passage[
                start : start + rng.choice([window - 1, window, window + 1, 2 * window])
            ]
            tokens += rng.choice(
                [[], words(doc_id + 100, 3), ["ha"] * rng.randrange(2 * window)]
            )
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(tokens)))
    return [*rows, rows[0], (None, rows[1][1]), *make_edge_case_rows()]


@pytest.mark.parametrize("window, max_places", [(50, 32), (7, 3), (4, 10_000), (1, 1)])
def test_matches_brute_force(spark, window, max_places):
    rows = make_overlapping_docs(window)
    actual = remove_repeated_passages(
        create_corpus_df(spark, rows), window, max_places
    ).collect()
    assert all(
        sum(span.end - span.start for span in row.removed_spans) == row.n_removed
        for row in actual
    )
    summary = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split(row.text)))
        for row in actual
    ]
    assert_rows_equal(summary, brute_force_dedup(rows, window))


def test_preserves_remaining_whitespace_and_shuffles_text_once(spark):
    passage = generate_text(1, 50)
    rows = [
        (1, passage),
        (2, f"Title\n\n{passage}\nlast  line\n"),
        (3, f" {passage}"),
        (4, None),
        (5, " "),
    ]
    deduped_df = drop_repeated_passages(
        create_corpus_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    expected = [
        (1, passage, -1),
        (2, "Title\n\nlast  line\n", 18),
        (4, None, -1),
        (5, " ", -1),
    ]
    assert get_final_plan(deduped_df).count("ReusedExchange") == 3
    assert_rows_equal(
        deduped_df.collect(),
        [
            (doc_id, text, None, *CONFLICTING_COLUMNS, length)
            for doc_id, text, length in expected
        ],
    )


def test_empty_table(spark):
    assert remove_repeated_passages(create_corpus_df(spark, [])).collect() == []


def test_returns_all_rows_when_duplicates_exceed_shard_size(spark):
    actual = remove_repeated_passages(
        create_corpus_df(spark, make_duplicate_heavy_rows()), shard_bytes=2000
    ).collect()
    summary = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split(row.text)))
        for row in actual
    ]
    assert_rows_equal(
        summary, brute_force_dedup([row[:2] for row in make_duplicate_heavy_rows()], 50)
    )
    assert sum(row.text is None for row in actual) == 200
