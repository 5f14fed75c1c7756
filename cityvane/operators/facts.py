"""Filter stored facts and deduplicate them by metric, station and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from cityvane.operators.joins import repartition_by_row_count
from cityvane.schemas import FACT_KEY, FACT_MEASURE


def is_metric(feed: str, code: str) -> Column:
    """Return a predicate that matches metric dimension rows with the given ``feed`` and ``code``."""
    return (col("feed") == feed) & (col("metric_code") == code)


def find_metric_id(metrics: DataFrame, feed: str, code: str) -> int | None:
    """Return the matching metric id, or None. A literal id allows predicate pushdown to the fact table scan."""
    row = (
        metrics.where(is_metric(feed, code))
        .select("metric_id")
        .orderBy("metric_id")
        .first()
    )
    return row and row.metric_id


def filter_by_metric(facts: DataFrame, metric_id: int | None) -> DataFrame:
    """Return the facts for one metric."""
    return facts.where(col("metric_id") == metric_id)


def filter_by_metric_and_day(
    facts: DataFrame, metric_id: int | None, day: date
) -> DataFrame:
    """Return the facts for one metric on one day."""
    return filter_by_metric(facts, metric_id).where(col("measure_date") == day)


def filter_by_metric_and_station(
    facts: DataFrame, metric_id: int | None, station_id: int | None
) -> DataFrame:
    """Return the facts for one metric at one station."""
    return filter_by_metric(facts, metric_id).where(col("station_id") == station_id)


def _first_loaded(column: str) -> Column:
    return min_by(column, "measure_id").alias(column)


def _group_by_fact_key(facts: DataFrame) -> GroupedData:
    return repartition_by_row_count(facts, facts.count(), *FACT_KEY).groupBy(*FACT_KEY)


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Return the first-loaded ``measure`` for each metric, station and day.

    Triggers a count to size the partitions. The result has at most one row per series and calendar day,
    so window partitions over a series stay small even if the input is heavily skewed toward one station.
    """
    return _group_by_fact_key(facts).agg(_first_loaded("measure"))


def compact(facts: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Keep the first-loaded fact for each metric, station and day, passing through ``extra_cols``.

    ``copies`` is the number of input rows for the key, and ``conflicting`` flags keys whose measures differ.
    """
    deduplicated = _group_by_fact_key(facts).agg(
        F.min("measure_id").alias("measure_id"),
        *map(_first_loaded, ["measure", *extra_cols]),
        count("*").alias("copies"),
        (F.min("measure") != F.max("measure")).alias("conflicting"),
    )
    return deduplicated.select(
        *FACT_MEASURE.names, *extra_cols, "copies", "conflicting"
    )
