"""Conform the four feeds to daily facts keyed by the warehouse's station and metric ids.

The feeds use three layouts, each with its own handling of missing values:

* air and weather have one row per day with 24 hour columns; any missing hour makes the daily mean null;
* noise has one row per day and period with six levels; a missing level stays null;
* districts have one row per hour with six variables; missing hours are skipped, and a day with no values is 0.

Each layout is first normalized to coded measures, which still use the feed's source codes. A single
pair of joins then maps the codes of all feeds to warehouse ids.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from cityvane.functions.numeric import exact_mean, rounded_ratio
from cityvane.functions.text import sum_numeric_strings
from cityvane.operators.joins import union_all
from cityvane.schemas import (
    DAILY_MEAN,
    DISTRICT_VARIABLES,
    HOURS,
    NOISE_LEVELS,
    TEXT,
    WEEKLY_FACTS,
)

# The period code of a noise row that covers the whole day.
WHOLE_DAY = "T"


@dataclass(frozen=True)
class Crosswalks:
    """Lookup tables that map source codes to warehouse ids: ``station_codes`` and the metric dimension.

    The station crosswalk grows with the network, so there is no broadcast hint: Spark broadcasts it while
    it is small enough and otherwise shuffles, splitting skewed station codes across several tasks.
    """

    station_codes: DataFrame
    metrics: DataFrame

    def metric_codes(self) -> DataFrame:
        """Return ``feed, metric_code, metric_id``, keeping the lowest id if several metrics share a code."""
        return self.metrics.groupBy("feed", "metric_code").agg(
            F.min("metric_id").alias("metric_id")
        )

    def identify(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Add ``station_id`` and ``metric_id`` by joining on ``feed``, ``station_code`` and ``metric_code``."""
        stations = self.station_codes.select("feed", "station_code", "station_id")
        with_station = df.join(stations, ["feed", "station_code"], how)
        return with_station.join(self.metric_codes(), ["feed", "metric_code"], how)

    def facts(self, measures: DataFrame, *extra_cols: str) -> DataFrame:
        """Convert coded measures to facts. Unmapped codes produce null ids, which the load then reports."""
        return self.identify(measures).select(*WEEKLY_FACTS.names, *extra_cols)


def with_codes(df: DataFrame) -> DataFrame:
    """Add ``station_code`` and ``metric_code``, in crosswalk format, to parsed air or weather rows."""
    return df.withColumns(
        {
            "station_code": col("estacion").cast("string"),
            "metric_code": col("magnitud").cast("string"),
        }
    )


def mean_of_hours(df: DataFrame) -> Column:
    """Return the rounded mean of the 24 string or numeric hour columns, ignoring flags; null if any is missing."""
    is_string = df.schema[HOURS[0]].dataType == TEXT
    total = (
        sum_numeric_strings(HOURS)
        if is_string
        else reduce(operator.add, map(col, HOURS))
    )
    return rounded_ratio(total.cast("decimal(20,6)"), lit(len(HOURS)))


def _select_coded_measures(
    df: DataFrame, feed: Column, station_col: str, *extra_cols: str
) -> DataFrame:
    return df.select(
        feed.alias("feed"),
        col(station_col).cast("string").alias("station_code"),
        "metric_code",
        col("measure").cast(DAILY_MEAN),
        "measure_date",
        *extra_cols,
    )


def hourly_measures(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one coded measure per parsed air or weather row. Requires a ``feed`` column."""
    return _select_coded_measures(
        with_codes(df).withColumn("measure", mean_of_hours(df)),
        col("feed"),
        "station_code",
        *extra_cols,
    )


def noise_measures(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot each parsed whole-day noise row into six coded measures, passing through ``extra_cols``."""
    whole_days = df.where(col("tipo") == WHOLE_DAY)
    levels = whole_days.unpivot(
        ["nmt", "measure_date", *extra_cols],
        list(NOISE_LEVELS),
        "metric_code",
        "measure",
    )
    return _select_coded_measures(levels, lit("noise"), "nmt", *extra_cols)


def district_measures(hourly: DataFrame, *extra_cols: str) -> DataFrame:
    """Average hourly rows into six coded measures per district, day and combination of ``extra_cols``."""
    day = col("obs_time").cast("date").alias("measure_date")
    means = hourly.groupBy("district", day, *extra_cols).agg(
        *(coalesce(exact_mean(name), lit(0)).alias(name) for name in DISTRICT_VARIABLES)
    )
    variables = means.unpivot(
        ["district", "measure_date", *extra_cols],
        list(DISTRICT_VARIABLES),
        "metric_code",
        "measure",
    )
    return _select_coded_measures(variables, lit("district"), "district", *extra_cols)


def coded_measures(feed: str, df: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert one feed's parsed rows to coded measures."""
    if feed == "noise":
        return noise_measures(df, *extra_cols)
    if feed == "district":
        return district_measures(df, *extra_cols)
    return hourly_measures(df.withColumn("feed", lit(feed)), *extra_cols)


def daily_facts(
    feeds: Mapping[str, DataFrame], crosswalks: Crosswalks, *extra_cols: str
) -> DataFrame:
    """Build facts from parsed rows of any of the four feeds, keyed by feed name. Only district rows are shuffled."""
    return crosswalks.facts(
        union_all(coded_measures(feed, df, *extra_cols) for feed, df in feeds.items()),
        *extra_cols,
    )
