"""Warehouse aggregations across stations, metrics and weeks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    desc,
    explode,
    inline,
    lit,
    min_by,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from cityvane.functions.calendar import week_end
from cityvane.functions.numeric import exact_mean, nan_to_null, rounded_ratio
from cityvane.operators.facts import deduplicate_facts, is_metric
from cityvane.operators.joins import BROADCAST_LIMIT, repartition_by_row_count
from cityvane.schemas import MEASURE

MetricColumns = Mapping[str, tuple[str, str]]
"""Maps each output column name to the ``(feed, code)`` of its metric."""


def build_district_rollup(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate each metric by district and week, with subtotals per district, per week and overall.

    Daily values are pre-aggregated per station and week, so the cube expands only a seventh of the rows. Each
    station's partial subtotals are computed in the same task, so counting distinct stations needs no extra shuffle.
    """
    station_weeks = (
        repartition_by_row_count(deduplicate_facts(facts), facts.count(), "station_id")
        .groupBy("metric_id", "station_id", week_end("measure_date").alias("week_end"))
        .agg(
            count("*").alias("days"),
            F.sum("measure").alias("total"),
            F.min("measure").alias("low"),
            F.max("measure").alias("high"),
        )
        .join(stations.select("station_id", "district_name"), "station_id")
    )
    dimensions = ["district_name", "week_end"]
    grouping_sets = {
        "district_week": dimensions,
        "district": ["district_name"],
        "week": ["week_end"],
        "all": [],
    }
    subtotal_keys = [
        struct(
            lit(level).alias("level"),
            *(when(lit(name in keys), col(name)).alias(name) for name in dimensions),
        )
        for level, keys in grouping_sets.items()
    ]
    station_subtotals = (
        station_weeks.select(
            *station_weeks.drop(*dimensions).columns, inline(array(*subtotal_keys))
        )
        .groupBy("metric_id", "level", *dimensions, "station_id")
        .agg(
            F.sum("days").alias("days"),
            F.sum("total").alias("total"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    return station_subtotals.groupBy("metric_id", "level", *dimensions).agg(
        F.sum("days").alias("value_count"),
        count("*").alias("stations"),
        rounded_ratio(F.sum("total"), F.sum("days"), MEASURE).alias("mean_measure"),
        F.min("low").alias("min_measure"),
        F.max("high").alias("max_measure"),
    )


def get_top_stations(
    facts: DataFrame, stations: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` known stations by value for each metric and day, breaking ties by lowest station id.

    Spark applies the limit within each task before the shuffle, so no task ranks every station for a metric and day.
    """
    rank_window = Window.partitionBy("metric_id", "measure_date").orderBy(
        desc("measure"), "station_id"
    )
    daily_values = deduplicate_facts(facts)
    if stations.count() <= BROADCAST_LIMIT:
        stations = broadcast(stations)
    else:
        daily_values = repartition_by_row_count(
            daily_values, facts.count(), "station_id"
        )
    ranked = daily_values.join(stations, "station_id").withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.where(col("place") <= top_n).select(
        "metric_id",
        "measure_date",
        "place",
        "station_id",
        "station_name",
        "district_name",
        "measure",
    )


def pivot_station_days(
    facts: DataFrame, metrics: DataFrame, metric_columns: MetricColumns
) -> DataFrame:
    """Pivot to one row per station and day, with the distinct metric count and the values of ``metric_columns``."""
    flags = metrics.select(
        "metric_id",
        *(
            is_metric(*metric).alias(f"is_{name}")
            for name, metric in metric_columns.items()
        ),
    )
    return (
        repartition_by_row_count(
            facts.join(flags, "metric_id", "left"),
            facts.count(),
            "station_id",
            "measure_date",
        )
        .groupBy("station_id", "measure_date")
        .agg(
            count_distinct("metric_id").cast("int").alias("metrics"),
            *(
                min_by("measure", when(col(f"is_{name}"), col("measure_id"))).alias(
                    name
                )
                for name in metric_columns
            ),
        )
    )


def build_daily_overview(
    facts: DataFrame, metrics: DataFrame, news: DataFrame, metric_columns: MetricColumns
) -> DataFrame:
    """Build one row per day with the regional means of ``metric_columns``, the article count and mean sentiment."""
    daily_metrics = (
        pivot_station_days(facts, metrics, metric_columns)
        .groupBy(col("measure_date").alias("overview_date"))
        .agg(
            count("*").alias("stations"),
            *(exact_mean(name, MEASURE).alias(name) for name in metric_columns),
        )
    )
    daily_news = news.groupBy(col("news_date").alias("overview_date")).agg(
        count("*").alias("articles"),
        avg(nan_to_null("sentiment")).alias("mean_sentiment"),
    )
    return daily_metrics.join(daily_news, "overview_date", "full").fillna(
        {"stations": 0, "articles": 0}
    )


def compute_feed_correlations(
    facts: DataFrame, metrics: DataFrame, first: str = "air", second: str = "weather"
) -> DataFrame:
    """Compute the Pearson correlation for each metric pair across two feeds, at stations that report both.

    Facts are deduplicated before pairing, so the size of the metric dimension bounds the pairs per station and day.
    """
    feed_metrics = metrics.where(col("feed").isin(first, second)).select(
        "metric_id", "feed"
    )
    daily_values = deduplicate_facts(
        facts.join(feed_metrics, "metric_id", "left_semi")
    ).join(feed_metrics, "metric_id")

    def collect_feed_values(feed: str):
        value = struct("metric_id", col("measure").cast("double").alias("value"))
        return collect_list(when(col("feed") == feed, value)).alias(feed)

    pairs = (
        daily_values.groupBy("station_id", "measure_date")
        .agg(collect_feed_values(first), collect_feed_values(second))
        .select(explode(first).alias("a"), second)
        .select("a", explode(second).alias("b"))
    )
    has_variance = (F.min("a.value") < F.max("a.value")) & (
        F.min("b.value") < F.max("b.value")
    )
    pearson = try_divide(
        covar_pop("a.value", "b.value"), stddev_pop("a.value") * stddev_pop("b.value")
    )
    group_keys = [
        col("a.metric_id").alias(f"{first}_metric_id"),
        col("b.metric_id").alias(f"{second}_metric_id"),
    ]
    return pairs.groupBy(group_keys).agg(
        count("*").alias("pairs"), when(has_variance, pearson).alias("correlation")
    )
