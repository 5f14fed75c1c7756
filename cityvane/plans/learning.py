"""Queries that train models on the stored data and evaluate them on holdout dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cityvane.models import forecast, rhythms
from cityvane.models.pretrained import onnx_classifier
from cityvane.models.title_sentiment import TitleModel
from cityvane.operators import feeds
from cityvane.operators.facts import filter_by_metric
from cityvane.operators.sentiment import polarity, score_titles
from cityvane.plans import sql
from cityvane.plans.defaults import HOLDOUT_START, NO2, get_metric_id
from cityvane.session import new_scratch_path
from cityvane.sources.tables import Tables

SENTIMENT_MODEL_SETTING = "spark.cityvane.sentiment.model"


def title_sentiment_model(
    spark: SparkSession, data_dir: str, first_day: date = HOLDOUT_START
) -> DataFrame:
    """Train and save a model on documents before ``first_day``, then reload it and score those from that day on."""
    documents_df = Tables(spark, data_dir)["news_store"]
    model_dir = new_scratch_path(spark, "title-model")
    TitleModel.fit(documents_df.where(col("news_date") < first_day)).save(model_dir)
    holdout_df = documents_df.where(col("news_date") >= first_day).withColumn(
        "text", col("title")
    )
    predicted = polarity(col("label"), col("score")).alias("predicted")
    classifier = TitleModel.load(model_dir)
    return classifier(holdout_df).select(
        "title", col("sentiment").alias("stored_sentiment"), predicted, "label"
    )


HELD_OUT_TITLES_SQL = f"""
SELECT title, sentiment AS stored_sentiment FROM news_store WHERE news_date >= DATE '{HOLDOUT_START}'
"""


def pretrained_title_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of each landed article's title and record which ``model`` was used.

    The pretrained ONNX model is loaded from the directory set in ``spark.cityvane.sentiment.model``.
    If that is unset, a model is distilled from the previous model's scores stored in the collection.
    """
    tables = Tables(spark, data_dir)
    model_dir = spark.conf.get(SENTIMENT_MODEL_SETTING, None)
    classifier = (
        onnx_classifier(spark, model_dir)
        if model_dir
        else TitleModel.fit(tables["news_store"])
    )
    articles_df = tables["news_landed"].select("file_date", "title", "link", "journal")
    scored_df = score_titles(articles_df, classifier)
    return scored_df.withColumn(
        "model", lit("pretrained" if model_dir else "distilled")
    )


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    metric: tuple[str, str] = NO2,
    first_day: date = HOLDOUT_START,
) -> DataFrame:
    """Backtest day-ahead forecasts against each station's actual daily values from ``first_day`` on."""
    tables = Tables(spark, data_dir)
    return forecast.backtest(
        filter_by_metric(tables["fact_measure"], get_metric_id(tables, metric)),
        first_day,
    )


FORECAST_DAYS_SQL = f"""
SELECT station_id, a.measure_date, a.measure AS actual, b.measure AS previous
FROM {sql.DAILY_VALUES} a JOIN {sql.DAILY_VALUES} b USING (metric_id, station_id)
WHERE metric_id = {sql.metric_id(NO2)} AND b.measure_date = a.measure_date - 1
  AND a.measure_date >= DATE '{HOLDOUT_START}'
"""


def station_rhythm_clusters(
    spark: SparkSession, data_dir: str, metric: tuple[str, str] = NO2
) -> DataFrame:
    """Group stations into four clusters by the shape of their hour-of-day profile for an hourly metric."""
    feed, metric_code = metric
    hourly_df = feeds.parse_hourly_keys(
        Tables(spark, data_dir)["hourly_feed"].where(col("feed") == feed)
    )
    return rhythms.cluster_stations(
        rhythms.compute_daily_profiles(
            hourly_df.where(col("magnitud") == int(metric_code))
        )
    )


# Hourly means of the stations included in the clustering.
HOURLY_MEANS_SQL = f"""
SELECT estacion, sum(readings) AS readings, list(mean ORDER BY hour_no) AS means
FROM (
    SELECT estacion, hour_no, count(*) AS readings, avg(reading) AS mean FROM {sql.HOURLY_READINGS}
    WHERE feed = 'air' AND magnitud = 3 AND estacion IS NOT NULL AND is_valid AND reading IS NOT NULL GROUP BY ALL
)
GROUP BY estacion HAVING count(*) = 24 AND avg(mean) > 0
"""
