"""Tests for toxicity scoring. All insults and sentences are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cityvane.llm.automaton import NO_TERM, LexiconAutomaton
from cityvane.llm.toxicity import (
    THRESHOLD,
    Lexicon,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from cityvane.llm.words import Words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import assert_rows_equal

INSULTS = ["snollop", "grubnick", "flörbag"]
LEXICON_MODEL = ToxicityModel(
    Lexicon(dict.fromkeys(INSULTS, 1.0), harmless=["scollop"])
)
WORDS = st.lists(st.text("abé", min_size=1, max_size=6), max_size=12, unique=True)


def distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def score_texts(model: ToxicityModel, *texts: str) -> list[float]:
    return model.describe(pa.array(texts))["score"].tolist()


@settings(deadline=None)
@given(WORDS, WORDS)
def test_automaton_finds_nearest_term_within_max_edit_distance(terms, queries):
    max_edits = [term_id % 3 for term_id in range(len(terms))]
    term_ids, edits = LexiconAutomaton(terms, max_edits).match(
        Words.normalized(pa.array([" ".join(queries)]))
    )
    for query, *match in zip(queries, edits, term_ids, strict=True):
        candidates = [
            (distance(query, term), term_id) for term_id, term in enumerate(terms)
        ]
        assert tuple(match) == min(
            (
                candidate
                for candidate in candidates
                if candidate[0] <= max_edits[candidate[1]]
            ),
            default=(0, NO_TERM),
        )


@pytest.mark.parametrize(
    "text",
    [
        "What a SNOLLOP!",
        "you sn0llop",
        "you grubnik",
        "you florbag",
        '"Hi", snollop, "bye"',
    ],
)
def test_flags_insults_even_if_misspelled(text):
    assert score_texts(LEXICON_MODEL, text)[0] >= THRESHOLD


@pytest.mark.parametrize(
    "text",
    [
        'The sign read "you snollop".',
        "«grubnick»",
        "They called it a snollop",
        "a scollop",
    ],
)
def test_does_not_flag_quotations_or_harmless_near_matches(text):
    assert score_texts(LEXICON_MODEL, text)[0] < 0.2


def test_context_does_not_cross_document_boundaries():
    assert (
        score_texts(LEXICON_MODEL, 'they said "', "snollop", '" you')[1]
        == score_texts(LEXICON_MODEL, "snollop")[0]
    )


def test_fit_learns_lexicon_unaffected_by_duplicates(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        tokens = words(doc_id, 40) + (
            rng.choices(INSULTS, k=2)
            if doc_id % 10 == 0
            else ["scollop"] * (doc_id % 2)
        )
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    duplicates = [
        (10 * i, "a snollop by the harbour grubnick") for i in range(100, 120)
    ]
    labelled_df = create_corpus_df(
        spark, [*rows, *duplicates, *make_edge_case_rows()]
    ).withColumn("label", (col("doc_id") % 10 == 0).cast("int"))
    model = fit_toxicity(labelled_df)
    assert {
        term for term, weight in model.lexicon.weights.items() if weight > 0.9
    } == set(INSULTS)
    clean_score, toxic_score = score_texts(
        model,
        f"{generate_text(700, 40)} harbour scollop",
        f"{generate_text(701, 40)} snollop and grubnik",
    )
    assert clean_score < 0.1 and toxic_score >= THRESHOLD


def test_stem_matches_longer_words_not_in_lexicon():
    model = ToxicityModel(Lexicon({"snoll*": 1.0}, harmless=["snolly"]))
    scores = score_texts(
        model,
        "Snollish",
        "snollé",
        "snoll" + "o" * 500,
        "snoll",
        "snolly",
        "snallish",
        "unsnollish",
        "*",
    )
    assert [score >= THRESHOLD for score in scores] == [True] * 3 + [False] * 5


@settings(deadline=None)
@given(WORDS, WORDS, WORDS)
def test_stems_and_misspelled_terms_share_one_trie(terms, stems, queries):
    automaton = LexiconAutomaton(
        [*terms, *(f"{stem}*" for stem in stems)], [1] * len(terms) + [0] * len(stems)
    )
    term_ids, edits = automaton.match(Words.normalized(pa.array([" ".join(queries)])))
    for query, *match in zip(queries, edits, term_ids, strict=True):
        candidates = [
            (distance(query, term), term_id) for term_id, term in enumerate(terms)
        ]
        candidates += [
            (0, term_id)
            for term_id, stem in enumerate(stems, len(terms))
            if query[:-1].startswith(stem)
        ]
        assert tuple(match) == min(
            (candidate for candidate in candidates if candidate[0] <= 1),
            default=(0, NO_TERM),
        )


def test_fit_learns_stem_from_rare_variants_but_not_from_single_frequent_term(spark):
    variants = [
        f"snoll{suffix}"
        for suffix in "ard ery ish ock ule ykin wit head brain face ster pate".split()
    ]
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 20)} {variant} grubnick")
        for doc_id, variant in enumerate(variants)
    ]
    clean_rows = [
        (doc_id, generate_text(doc_id, 20) + " snollet" * (doc_id % 2))
        for doc_id in range(100, 400)
    ]
    model = fit_toxicity(
        create_corpus_df(spark, toxic_rows + clean_rows).withColumn(
            "label", (col("doc_id") < 100).cast("int")
        )
    )
    assert [term for term in model.lexicon.weights if term.endswith("*")] == ["snoll*"]
    unseen_score, *harmless_scores = score_texts(
        model, "you snollmonger", "you snollet", "you snoll", "you grubber"
    )
    assert unseen_score >= THRESHOLD and max(harmless_scores) < 0.1


def test_drop_toxic_preserves_edge_case_rows(spark):
    filtered_df = drop_toxic(
        create_corpus_df(
            spark, [(1, "you snollop"), (None, "you snollop"), *make_edge_case_rows()]
        ),
        LEXICON_MODEL,
    )
    assert_rows_equal(
        filtered_df,
        [(*row, None, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()],
    )


def test_model_fit_on_empty_data_flags_nothing(spark):
    model = fit_toxicity(create_corpus_df(spark, []).withColumn("label", lit(1)))
    assert max(score_texts(model, "you snollop", "")) < 0.1
    assert score_toxicity(create_corpus_df(spark, []), model).collect() == []
