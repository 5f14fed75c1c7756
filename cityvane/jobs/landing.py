"""Daily jobs that ingest each feed into the raw zone.

Rerunning a job overwrites only its output for that date. The hourly, district and news jobs can
also run without a run date, in which case they ingest every date in their input in one pass.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from cityvane.functions.calendar import extract_date_from_path
from cityvane.functions.links import JOURNALS, LinkRules
from cityvane.operators import feeds, headlines
from cityvane.schemas import HOURLY_FEEDS
from cityvane.session import run_concurrently
from cityvane.sources import published
from cityvane.sources.delimited import SOURCE_FILE, Dialect
from cityvane.sources.zones import raw_files

log = logging.getLogger(__name__)

# Start date of the warehouse's history.
FIRST_DAY = date(2024, 4, 1)


@dataclass(frozen=True)
class LandingResult:
    """Counts of the rows written and the failed requests reported by a landing job."""

    rows: int
    failures: int = 0


def land_hourly_feed(
    spark: SparkSession,
    feed: str,
    source: str,
    raw_dir: str,
    run_date: date | None = None,
    dialect: Dialect = published.HOURLY_DIALECT,
) -> LandingResult:
    """Ingest published ``air`` or ``weather`` files. Without ``run_date``, each file's date comes from its path."""
    missing_date_error = raise_error(
        concat(lit("No YYYY_MM_DD in the path "), SOURCE_FILE)
    )
    lines_df = feeds.parse_hourly_lines(published.read_hourly(spark, source, dialect))
    dated_df = lines_df.withColumn(
        "file_date", coalesce(extract_date_from_path(SOURCE_FILE), missing_date_error)
    )
    return LandingResult(
        raw_files(spark, raw_dir, feed).write(dated_df, run_date, in_day_order=True)
    )


def land_noise_feed(
    spark: SparkSession,
    source: str,
    raw_dir: str,
    run_date: date,
    first_day: date = FIRST_DAY,
    dialect: Dialect = published.NOISE_DIALECT,
) -> LandingResult:
    """Read the published cumulative noise file and ingest it with `land_noise_lines`."""
    return land_noise_lines(
        published.read_noise(spark, source, dialect), raw_dir, run_date, first_day
    )


def land_noise_lines(
    lines_df: DataFrame, raw_dir: str, run_date: date, first_day: date = FIRST_DAY
) -> LandingResult:
    """Incrementally ingest noise measurements from the high-water mark through ``run_date``.

    The high-water mark is the latest ingested date, or ``first_day`` if there is none. A date range is
    needed because the publisher skips days and catches up later. The latest ingested date is overwritten
    because it may have been incomplete; earlier dates are unchanged.
    """
    noise_files = raw_files(lines_df.sparkSession, raw_dir, "noise")
    high_water_mark = max(noise_files.days(), default=first_day)
    if high_water_mark > run_date:
        return LandingResult(0)
    incremental_df = feeds.parse_noise_lines(lines_df).where(
        col("measure_date").between(high_water_mark, run_date)
    )
    return LandingResult(
        noise_files.write(incremental_df.withColumn("landed_on", lit(run_date)))
    )


def land_district_weather(
    responses_df: DataFrame, raw_dir: str, run_date: date | None = None
) -> LandingResult:
    """Ingest hourly records from weather service responses and record failures in ``failed_districts``."""
    if run_date:
        responses_df = responses_df.where(col("file_date") == run_date)
    outputs = {
        "district": feeds.parse_district_hours(responses_df),
        "failed_districts": feeds.failed_districts(responses_df),
    }
    return _land_with_report(responses_df.sparkSession, outputs, raw_dir, run_date)


def land_pages(
    pages_df: DataFrame, raw_dir: str, run_date: date | None = None
) -> LandingResult:
    """Write fetched pages to ``pages`` for `land_news` and record failed fetches in ``failed_pages``."""
    failed_df = pages_df.where(~col("http_status").eqNullSafe(headlines.HTTP_OK))
    return _land_with_report(
        pages_df.sparkSession,
        {"pages": pages_df, "failed_pages": failed_df},
        raw_dir,
        run_date,
    )


def land_news(
    pages_df: DataFrame,
    raw_dir: str,
    run_date: date | None = None,
    rules: LinkRules = JOURNALS,
) -> LandingResult:
    """Ingest daily articles from fetched pages and record failed front page fetches in ``failed_front_pages``."""
    if run_date:
        pages_df = pages_df.where(col("run_date") == run_date)
    outputs = {
        "news": headlines.extract_daily_articles(pages_df, rules),
        "failed_front_pages": headlines.failed_front_pages(pages_df),
    }
    return _land_with_report(pages_df.sparkSession, outputs, raw_dir, run_date)


def land_history(
    hourly_df: DataFrame, noise_df: DataFrame, responses_df: DataFrame, raw_dir: str
) -> dict[str, int]:
    """Backfill the raw zone from historical deliveries of all four feeds and return the row count per feed."""
    spark = hourly_df.sparkSession
    lines_df = feeds.parse_hourly_lines(hourly_df)
    outputs = {feed: lines_df.where(col("feed") == feed) for feed in HOURLY_FEEDS}
    dated_noise_df = feeds.parse_noise_lines(noise_df).dropna(subset="measure_date")
    outputs["noise"] = dated_noise_df.withColumn("landed_on", lit(None).cast("date"))
    outputs["district"] = feeds.parse_district_hours(responses_df)
    writes = [
        partial(raw_files(spark, raw_dir, feed).write, df)
        for feed, df in outputs.items()
    ]
    return dict(zip(outputs, run_concurrently(spark, *writes)))


def _land_with_report(
    spark: SparkSession,
    outputs: dict[str, DataFrame],
    raw_dir: str,
    run_date: date | None,
) -> LandingResult:
    writes = [
        partial(raw_files(spark, raw_dir, name).write, df, run_date)
        for name, df in outputs.items()
    ]
    result = LandingResult(*run_concurrently(spark, *writes))
    if result.failures:
        feed, report = outputs
        log.warning(
            "Skipped %d failed %s requests; they are listed in %s/%s",
            result.failures,
            feed,
            raw_dir,
            report,
        )
    return result
