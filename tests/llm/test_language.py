"""Language identification tests using synthetic languages with distinct syllables over a shared alphabet."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cityvane.llm.language import UNDETERMINED, fit_language_model, identify_languages
from tests.llm.corpora import create_corpus_df, make_edge_case_rows

SYLLABLES = {
    "aa": "ta ko ri mu ne sa".split(),
    "bb": "at ok ir um en ast".split(),
    "cc": "tré kus mir non sé ka".split(),
    "unseen": "да ко ри му не жа".split(),
}


def generate_sentence(language: str, seed: int, num_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    languages = ["aa"] * 200 + ["bb"] * 40 + ["cc"] * 40
    rows = [
        (doc_id, generate_sentence(language, doc_id), language)
        for doc_id, language in enumerate(languages)
    ]
    invalid_rows = [
        (1000, None, "dd"),
        (1001, "123", "dd"),
        (1002, generate_sentence("bb", 0), None),
    ]
    return fit_language_model(
        create_corpus_df(spark, rows + invalid_rows).withColumnRenamed(
            "source", "lang"
        ),
        max_bytes=60_000,
    )


def test_predicts_language_of_unseen_texts(model):
    languages = ["aa", "bb", "cc"] * 50
    texts = [
        generate_sentence(language, 5000 + seed, 2 + seed).upper()
        for seed, language in enumerate(languages)
    ]
    result = model.describe(pa.array(texts))
    assert model.languages == ["aa", "bb", "cc"]
    assert (
        result["lang_pred"].tolist() == languages and result["rejected"].mean() < 0.05
    )


def test_rejects_unknown_language(model):
    result = model.describe(
        pa.array([generate_sentence("unseen", seed) for seed in range(20)])
    )
    assert result["rejected"].all() and set(result["lang_pred"]) <= set(model.languages)


def test_logits_use_full_text_and_are_batch_independent(model):
    long_text = (
        f"{generate_sentence('aa', 1, 6000)} {generate_sentence('bb', 2, 30_000)}"
    )
    single_logits = model.logits(pa.array([long_text]))[0][0]
    batched_logits = model.logits(pa.array(["ta", None, long_text, "ko"]))[0][2]
    assert single_logits.argmax() == 1 and np.allclose(single_logits, batched_logits)


def test_edge_case_rows(spark, model):
    result = identify_languages(
        create_corpus_df(spark, [(1, "12 + 3 = ?"), (2, "ª"), *make_edge_case_rows()]),
        model,
    ).collect()
    assert len(result) == 2 + len(make_edge_case_rows())
    for row in result:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in model.languages)
            if has_letter
            else (row.lang_pred, row.score) == (UNDETERMINED, 0)
        )
        assert 0 <= row.score <= 1 and row.key == "key"


def test_predicts_undetermined_without_training_data(spark):
    empty_df = create_corpus_df(spark, []).withColumnRenamed("source", "lang")
    model = fit_language_model(empty_df)
    assert model.describe(pa.array(["text"]))["lang_pred"].tolist() == [UNDETERMINED]
    assert identify_languages(empty_df, model).collect() == []
