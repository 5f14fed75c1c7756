"""Named queries that populate the dashboard for a selected metric, day or station."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cityvane.operators import dashboard, feeds, maps
from cityvane.plans import sql
from cityvane.plans.defaults import (
    DASHBOARD_DAY,
    DASHBOARD_STATION,
    NO2,
    NOISE_MAP_DAY,
    get_metric_id,
)
from cityvane.sources.tables import Tables


def _load_metric_inputs(
    spark: SparkSession, data_dir: str, metric: tuple[str, str]
) -> tuple[DataFrame, DataFrame, DataFrame, int | None]:
    tables = Tables(spark, data_dir)
    return (
        tables["fact_measure"],
        tables["dim_station"],
        tables["dim_metric"],
        get_metric_id(tables, metric),
    )


def metric_map(
    spark: SparkSession,
    data_dir: str,
    metric: tuple[str, str] = NO2,
    day: date = DASHBOARD_DAY,
) -> DataFrame:
    """Build the map for one metric and day, with each reporting station's cell, value and colour."""
    return maps.metric_map(*_load_metric_inputs(spark, data_dir, metric), day)


def fact_snapshot(
    spark: SparkSession,
    data_dir: str,
    metric: tuple[str, str] = NO2,
    day: date = DASHBOARD_DAY,
) -> DataFrame:
    """Return every station's measurements for one metric and day."""
    return dashboard.snapshot(*_load_metric_inputs(spark, data_dir, metric), day)


FACT_SNAPSHOT_SQL = f"""
SELECT measure_id, station_id, station_name, district_name, metric_name, measure
FROM fact_measure JOIN dim_station USING (station_id) JOIN dim_metric USING (metric_id)
WHERE metric_id = {sql.metric_id(NO2)} AND measure_date = DATE '{DASHBOARD_DAY}'
"""


def station_history(
    spark: SparkSession,
    data_dir: str,
    metric: tuple[str, str] = NO2,
    map_day: date = DASHBOARD_DAY,
    name: str = DASHBOARD_STATION,
) -> DataFrame:
    """Return the full history of one metric for the station selected by name on the map."""
    return dashboard.station_history(
        *_load_metric_inputs(spark, data_dir, metric), map_day, name
    )


STATION_HISTORY_SQL = f"""
SELECT measure_id, measure_date, measure, station_id, station_name, metric_name
FROM fact_measure JOIN dim_station USING (station_id) JOIN dim_metric USING (metric_id)
WHERE metric_id = {sql.metric_id(NO2)}
  AND station_id = (SELECT min(station_id) FROM ({FACT_SNAPSHOT_SQL}) WHERE station_name = '{DASHBOARD_STATION}')
ORDER BY measure_date, measure_id
"""


def news_digest(
    spark: SparkSession, data_dir: str, day: date = DASHBOARD_DAY
) -> DataFrame:
    """Return one day's stored articles with their display fields."""
    return dashboard.news_page(Tables(spark, data_dir)["news_store"], day)


NEWS_DIGEST_SQL = f"""
SELECT title, link, description, replace(journal, '_', ' ') AS journal_label,
       strftime(news_date, '%Y/%m/%d') AS date_label, sentiment, (sentiment::DOUBLE + 1) * 50 AS gauge
FROM news_store WHERE news_date = DATE '{DASHBOARD_DAY}'
"""


def noise_night_map(
    spark: SparkSession,
    data_dir: str,
    day: date = NOISE_MAP_DAY,
    period: str = "N",
    level: str = "laeq",
) -> DataFrame:
    """Build the map for one noise level and period directly from the source feed and station catalog."""
    tables = Tables(spark, data_dir)
    catalog = feeds.parse_noise_stations(tables["noise_catalog"])
    lines = feeds.parse_noise_lines(tables["noise_feed"])
    return maps.build_noise_map(catalog, lines, day, period, level)
