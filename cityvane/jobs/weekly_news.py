"""Weekly jobs that load raw zone articles into the news collection. Run `score_week` before `load_week`."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from cityvane.functions.calendar import (
    last_sunday,
    get_weekly_load_date,
    get_previous_week_dates,
)
from cityvane.jobs.collection import NewsCollection
from cityvane.operators.sentiment import Classifier, score_titles
from cityvane.sources.zones import raw_files, rich_files


def score_week(
    spark: SparkSession,
    raw_dir: str,
    rich_dir: str,
    run_date: date,
    classifier: Classifier,
    extra_fields: Sequence[str] = (),
) -> int:
    """Score articles from the seven days before ``run_date``, write the weekly partition and return the row count.

    Individual days may be missing or empty, but a week with no files raises FileNotFoundError.
    ``extra_fields`` lists text fields to keep in addition to the four standard ones.
    """
    source = raw_files(spark, raw_dir, "news").with_text_fields(extra_fields)
    sink = rich_files(spark, rich_dir, "scored_news").with_text_fields(extra_fields)
    articles_df = source.read(
        get_previous_week_dates(run_date), required=True
    ).withColumnRenamed("file_date", "news_date")
    return sink.write(score_titles(articles_df, classifier), last_sunday(run_date))


def load_week(
    rich_dir: str,
    collection: NewsCollection,
    run_date: date,
    extra_fields: Sequence[str] = (),
) -> None:
    """Upsert the articles that `score_week` wrote for ``run_date``."""
    week_end = last_sunday(run_date)
    source = rich_files(collection.spark, rich_dir, "scored_news").with_text_fields(
        extra_fields
    )
    collection.upsert(
        source.read([week_end], required=True).drop("week_end"), week_end.isoformat()
    )


def list_weekly_run_dates(spark: SparkSession, raw_dir: str) -> list[date]:
    """Return the Monday run date for each week with articles in the raw zone, oldest first."""
    return sorted(
        {get_weekly_load_date(day) for day in raw_files(spark, raw_dir, "news").days()}
    )


def load_all_weeks(
    raw_dir: str, rich_dir: str, collection: NewsCollection, classifier: Classifier
) -> None:
    """Score and upsert every week with articles in the raw zone, oldest first."""
    for run_date in list_weekly_run_dates(collection.spark, raw_dir):
        score_week(collection.spark, raw_dir, rich_dir, run_date, classifier)
        load_week(rich_dir, collection, run_date)
