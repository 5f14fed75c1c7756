"""Exact and approximate aggregate queries over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityvane.operators import sketches, summaries
from cityvane.plans import sql
from cityvane.plans.defaults import METRICS
from cityvane.session import new_scratch_path
from cityvane.sources.tables import Tables
from cityvane.sources.versioned import VersionedTable

_CONDITIONS = {
    name: METRICS[name]
    for name in (
        "no2",
        "ozone",
        "wind_speed",
        "temperature",
        "noise_laeq",
        "cloud_cover",
    )
}
_OVERVIEW = {name: METRICS[name] for name in ("no2", "temperature", "noise_laeq")}


def _metric_measure_sql(name: str) -> str:
    return f"CASE WHEN metric_id = {sql.metric_id(METRICS[name])} THEN measure END"


def district_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each metric by district and week, with subtotals."""
    tables = Tables(spark, data_dir)
    return summaries.build_district_rollup(
        tables["fact_measure"], tables["dim_station"]
    )


DISTRICT_WEEKLY_ROLLUP_SQL = f"""
SELECT metric_id,
       CASE WHEN district_name IS NULL AND week_end IS NULL THEN 'all' WHEN district_name IS NULL THEN 'week'
            WHEN week_end IS NULL THEN 'district' ELSE 'district_week' END AS level,
       district_name, week_end, count(*) AS value_count, count(DISTINCT station_id) AS stations,
       {sql.mean("measure", 10)} AS mean_measure, min(measure) AS min_measure, max(measure) AS max_measure
FROM (SELECT *, {sql.week_end("measure_date")} AS week_end FROM {sql.DAILY_VALUES} JOIN dim_station USING (station_id))
GROUP BY metric_id, CUBE (district_name, week_end)
"""


def top_stations(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Return the top ``places`` stations by value for each metric and day."""
    tables = Tables(spark, data_dir)
    return summaries.get_top_stations(
        tables["fact_measure"], tables["dim_station"], places
    )


TOP_STATIONS_SQL = f"""
SELECT metric_id, measure_date,
       row_number() OVER (PARTITION BY metric_id, measure_date ORDER BY measure DESC, station_id)::INTEGER AS place,
       station_id, station_name, district_name, measure
FROM {sql.DAILY_VALUES} JOIN dim_station USING (station_id) QUALIFY place <= 5
"""


def station_day_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot air, weather, noise and district metrics into one row per station and day."""
    tables = Tables(spark, data_dir)
    return summaries.pivot_station_days(
        tables["fact_measure"], tables["dim_metric"], _CONDITIONS
    )


STATION_DAY_CONDITIONS_SQL = f"""
SELECT station_id, measure_date, count(*)::INTEGER AS metrics,
       {sql.select_list(_CONDITIONS, lambda name: f"max({_metric_measure_sql(name)})")}
FROM {sql.DAILY_VALUES} GROUP BY station_id, measure_date
"""


def day_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per past day with region-wide air quality, temperature, noise and news sentiment."""
    tables = Tables(spark, data_dir)
    return summaries.build_daily_overview(
        tables["fact_measure"], tables["dim_metric"], tables["news_store"], _OVERVIEW
    )


DAY_OVERVIEW_SQL = f"""
SELECT overview_date, count(DISTINCT station_id) AS stations, {sql.select_list(_OVERVIEW, lambda name: sql.mean(name, 10))},
       count(title) AS articles, avg(sentiment) FILTER (NOT isnan(sentiment)) AS mean_sentiment
FROM (SELECT measure_date AS overview_date, station_id, {sql.select_list(_OVERVIEW, _metric_measure_sql)} FROM {sql.DAILY_VALUES}
      UNION ALL BY NAME SELECT news_date AS overview_date, title, sentiment FROM news_store)
GROUP BY overview_date
"""


def pollution_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pollutant with each weather variable across the stations that report both."""
    tables = Tables(spark, data_dir)
    return summaries.compute_feed_correlations(
        tables["fact_measure"], tables["dim_metric"], "air", "weather"
    )


POLLUTION_WEATHER_CORRELATION_SQL = f"""
WITH daily AS (SELECT * FROM {sql.DAILY_VALUES} JOIN dim_metric USING (metric_id))
SELECT a.metric_id AS air_metric_id, w.metric_id AS weather_metric_id, count(*) AS pairs,
       CASE WHEN count(DISTINCT a.measure) > 1 AND count(DISTINCT w.measure) > 1
            THEN corr(a.measure, w.measure) END AS correlation
FROM daily a JOIN daily w USING (station_id, measure_date)
WHERE a.feed = 'air' AND w.feed = 'weather' GROUP BY a.metric_id, w.metric_id
"""


def approx_display_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a display range for each metric from approximate percentiles of its measures."""
    return sketches.estimate_display_ranges(Tables(spark, data_dir)["fact_measure"])


# The sorted input values that the percentiles are estimated from.
SORTED_MEASURES_SQL = "SELECT metric_id, list(measure ORDER BY measure) FROM fact_measure GROUP BY metric_id"


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and all-time distinct station counts per metric from persisted weekly sketches."""
    sketch_table = VersionedTable(spark, new_scratch_path(spark, "station-sketches"))
    sketch_table.replace(
        sketches.build_weekly_station_sketches(Tables(spark, data_dir)["fact_measure"])
    )
    return sketches.estimate_active_stations(sketch_table.read())


EXACT_ACTIVE_STATIONS_SQL = f"""
SELECT metric_id, {sql.week_end("measure_date")} AS week_end, count(*) AS facts, count(DISTINCT station_id) AS stations
FROM fact_measure GROUP BY metric_id, ROLLUP (week_end)
"""
