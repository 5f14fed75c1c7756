"""Test the holdout accuracy of trained models and the adapter for pretrained models."""

from __future__ import annotations

import math
import os
import sys
import uuid
from collections import defaultdict
from datetime import date
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from cityvane.models import forecast, rhythms
from cityvane.models.pretrained import onnx_classifier, transformers_predictor
from cityvane.models.title_sentiment import TitleModel
from cityvane.operators import feeds
from cityvane.operators.sentiment import make_python_classifier, score_titles
from cityvane.plans import learning
from cityvane.plans.defaults import HOLDOUT_START
from tests import tiny_onnx
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_hourly_row,
    run_duckdb_query,
    create_table_df,
)


def _create_titles_df(spark, *titles):
    return spark.createDataFrame([(title,) for title in titles], "title string")


def test_title_model_holdout_accuracy(spark, sample_dir):
    predictions_df = learning.title_sentiment_model(spark, sample_dir)
    assert_matches_sql(
        predictions_df.select("title", "stored_sentiment"),
        sample_dir,
        learning.HELD_OUT_TITLES_SQL,
    )
    rows = predictions_df.collect()
    assert all(
        -1 <= row.predicted <= 1 and (row.predicted < 0) == (row.label == "LABEL_0")
        for row in rows
    )
    assert (
        np.mean(
            [
                (row.predicted < 0) == (row.stored_sentiment < 0)
                for row in rows
                if row.stored_sentiment
            ]
        )
        >= 0.8
    )


@pytest.mark.parametrize(
    ("scores", "sign"),
    [([], 0), ([None, math.nan, 0.0], 0), ([0.5, 0.1], 1), ([-0.5], -1)],
)
def test_title_model_handles_missing_classes(spark, scores, sign):
    model = TitleModel.fit(
        create_table_df(
            spark,
            "news_store",
            [dict(title="a word", sentiment=score) for score in scores],
        )
    )
    scored_rows = score_titles(
        _create_titles_df(spark, "word", "other", ""), model
    ).collect()
    assert {np.sign(row.sentiment) for row in scored_rows} == {sign}


def test_pretrained_model_does_not_truncate_long_titles(spark, tmp_path):
    classifier = onnx_classifier(
        spark,
        tiny_onnx.write_model(tmp_path, {"bien": (0, 2), "mal": (2, 0)}),
        window=4,
    )
    long_title = "bien " + "y " * 9 + "mal mal"
    expected = {
        "muy bien": math.tanh(1),
        "mal": -math.tanh(1),
        "": 0.0,
        None: None,
        long_title: -math.tanh(1 / 3),
    }
    assert dict(
        score_titles(_create_titles_df(spark, *expected), classifier).collect()
    ) == pytest.approx(expected)


def test_title_scoring_uses_configured_model_or_falls_back_to_distilled(
    spark, tmp_path, awkward_dir
):
    def score_and_validate(expected_model: str) -> dict:
        rows = learning.pretrained_title_sentiment(spark, awkward_dir).collect()
        assert (
            len(rows)
            == run_duckdb_query(
                awkward_dir, "SELECT count(*) FROM news_landed"
            ).fetchone()[0]
        )
        assert all(
            row.model == expected_model
            and (row.title is None) == (row.sentiment is None)
            for row in rows
        )
        return {row.title: row.sentiment for row in rows if row.title is not None}

    assert all(
        -1 <= sentiment <= 1 for sentiment in score_and_validate("distilled").values()
    )
    spark.conf.set(
        learning.SENTIMENT_MODEL_SETTING,
        tiny_onnx.write_model(tmp_path, {"New": (0, 2)}),
    )
    try:
        assert score_and_validate("pretrained")["New"] == pytest.approx(math.tanh(1))
    finally:
        spark.conf.unset(learning.SENTIMENT_MODEL_SETTING)


def test_forecast_is_finite_for_every_row_with_a_previous_value(spark, data_dir):
    forecast_df = learning.next_day_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast"), data_dir, learning.FORECAST_DAYS_SQL
    )
    assert all(math.isfinite(row.forecast) for row in forecast_df.collect())


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    mae_exprs = [
        avg(F.abs(col(prediction_col) - col("actual")).cast("double"))
        for prediction_col in ("forecast", "previous")
    ]
    model_mae, baseline_mae = (
        learning.next_day_forecast(spark, sample_dir).agg(*mae_exprs).first()
    )
    assert model_mae <= 0.95 * baseline_mae


def test_forecast_does_not_leak_same_day_or_future_data(awkward):
    facts_df = awkward["fact_measure"].where("metric_id = 1")
    cutoff_date = date(2024, 5, 18)
    perturbed_df = facts_df.withColumn(
        "measure", when(col("measure_date") < cutoff_date, col("measure")).otherwise(7)
    )
    original_forecast_df, perturbed_forecast_df = (
        forecast.backtest(df, HOLDOUT_START)
        .where(col("measure_date") <= cutoff_date)
        .drop("actual")
        for df in (
            facts_df,
            perturbed_df,
        )
    )
    assert_rows_equal(original_forecast_df, perturbed_forecast_df.collect())


def test_forecast_is_finite_without_training_history(awkward):
    rows = forecast.backtest(
        awkward["fact_measure"].where("metric_id = 5"), date(2000, 1, 1)
    ).collect()
    assert rows and all(row.forecast == pytest.approx(5) for row in rows)


def _get_normalised_station_profiles(
    data_dir: str,
) -> dict[int, tuple[int, np.ndarray]]:
    stations = run_duckdb_query(data_dir, learning.HOURLY_MEANS_SQL).fetchall()
    return {
        station: (count, np.array(means) / np.mean(means))
        for station, count, means in stations
    }


def test_clusters_are_numbered_by_lowest_station_and_report_centroid_distance(
    spark, data_dir
):
    profiles = _get_normalised_station_profiles(data_dir)
    profiles_by_cluster = defaultdict(list)
    actual_rows = (
        learning.station_rhythm_clusters(spark, data_dir).orderBy("estacion").collect()
    )
    assert [(row.estacion, row.readings) for row in actual_rows] == [
        (station, profiles[station][0]) for station in sorted(profiles)
    ]
    for row in actual_rows:
        profiles_by_cluster[row.cluster].append(profiles[row.estacion][1])
    assert list(profiles_by_cluster) == [1, 2, 3, 4]
    for row in actual_rows:
        expected = np.linalg.norm(
            profiles[row.estacion][1]
            - np.mean(profiles_by_cluster[row.cluster], axis=0)
        )
        assert row.distance == pytest.approx(expected, abs=1e-9)


def test_four_clusters_explain_most_variance_between_stations(spark, sample_dir):
    profiles = np.array(
        [
            profile
            for _, profile in _get_normalised_station_profiles(sample_dir).values()
        ]
    )
    within_cluster_sse = sum(
        row.distance**2
        for row in learning.station_rhythm_clusters(spark, sample_dir).collect()
    )
    assert within_cluster_sse <= 0.25 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("stations", [0, 1, 3])
def test_handles_fewer_distinct_profiles_than_clusters(spark, stations):
    records = [
        make_hourly_row(date(2024, 6, 1), estacion=str(station))
        for station in range(stations)
    ]
    profiles_df = rhythms.compute_daily_profiles(
        feeds.parse_hourly_keys(create_table_df(spark, "hourly_feed", records))
    )
    assert_rows_equal(
        rhythms.cluster_stations(profiles_df),
        [(station, 24, 1, 0.0) for station in range(stations)],
    )


def test_transformers_predictor_scores_all_windows_of_long_title(monkeypatch):
    """Use a fake transformers package where tokens are integers and each window's positive logit is their sum."""

    def fake_tokenizer(texts, max_length, return_overflowing_tokens, **_):
        sequences = [list(map(int, text.split())) for text in texts]
        windows = [
            (n, tokens[start : start + max_length])
            for n, tokens in enumerate(sequences)
            for start in range(0, len(tokens), max_length)
        ]
        return dict(zip(("overflow_to_sample_mapping", "input_ids"), zip(*windows)))

    def fake_model(input_ids):
        return SimpleNamespace(logits=[(0, sum(window)) for window in input_ids])

    fake_transformers = SimpleNamespace(
        AutoTokenizer=SimpleNamespace(from_pretrained=lambda _: fake_tokenizer),
        AutoModelForSequenceClassification=SimpleNamespace(
            from_pretrained=lambda _: SimpleNamespace(
                requires_grad_=lambda _: fake_model
            )
        ),
    )
    monkeypatch.setitem(sys.modules, "transformers", fake_transformers)
    predictions = transformers_predictor("any", window=2)(["1 1 -8", "1"])
    assert_rows_equal(
        predictions,
        [("LABEL_0", 1 / (1 + math.exp(-3))), ("LABEL_1", 1 / (1 + math.exp(-1)))],
    )


def test_model_is_loaded_once_per_worker(spark, tmp_path):
    def load_model():
        (tmp_path / uuid.uuid4().hex).write_text(str(os.getpid()))
        return lambda texts: [("LABEL_1", 1.0)] * len(texts)

    titles_df = spark.range(0, 48, 1, 48).select(
        col("id").cast("string").alias("title")
    )
    assert (
        len(score_titles(titles_df, make_python_classifier(load_model)).collect()) == 48
    )
    worker_pids = [path.read_text() for path in tmp_path.iterdir()]
    assert len(worker_pids) == len(set(worker_pids)) < 48
