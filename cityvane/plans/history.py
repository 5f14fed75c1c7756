"""Time series queries per station and metric: gaps, rolling means, exceedance episodes and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityvane.operators import series
from cityvane.plans import sql
from cityvane.sources.tables import Tables


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive missing days within the time series of each station and metric."""
    return series.gaps(Tables(spark, data_dir)["fact_measure"])


SERIES_GAPS_SQL = f"""
SELECT metric_id, station_id, measure_date + 1 AS gap_start,
       lead(measure_date) OVER (PARTITION BY metric_id, station_id ORDER BY measure_date) - 1 AS gap_end,
       (gap_end - measure_date)::INTEGER AS missing_days
FROM {sql.DAILY_VALUES} QUALIFY missing_days > 0
"""


def rolling_week_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily value with its trailing seven-day mean and day-over-day change."""
    return series.compute_rolling_means(Tables(spark, data_dir)["fact_measure"])


ROLLING_WEEK_MEANS_SQL = f"""
WITH daily AS {sql.DAILY_VALUES}
SELECT d.metric_id, d.station_id, d.measure, d.measure_date, count(*)::INTEGER AS days,
       {sql.mean("w.measure", 10)} AS week_mean,
       (d.measure - max(w.measure) FILTER (w.measure_date = d.measure_date - 1))::DECIMAL(11,2) AS day_change
FROM daily d JOIN daily w USING (metric_id, station_id)
WHERE w.measure_date BETWEEN d.measure_date - 6 AND d.measure_date
GROUP BY d.metric_id, d.station_id, d.measure, d.measure_date
"""


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive days on which a station exceeded the metric's display maximum."""
    tables = Tables(spark, data_dir)
    return series.find_exceedance_episodes(tables["fact_measure"], tables["dim_metric"])


EXCEEDANCE_EPISODES_SQL = f"""
WITH above AS (SELECT d.* FROM {sql.DAILY_VALUES} d JOIN dim_metric USING (metric_id) WHERE measure > vmax),
starts AS (
    SELECT metric_id, station_id, measure_date FROM above
    EXCEPT SELECT metric_id, station_id, measure_date + 1 FROM above
)
SELECT a.metric_id, a.station_id, s.measure_date AS start_date, max(a.measure_date) AS end_date,
       count(*)::INTEGER AS days, max(measure) AS peak,
       first(a.measure_date ORDER BY measure DESC, a.measure_date) AS peak_date
FROM above a ASOF JOIN starts s
  ON a.metric_id = s.metric_id AND a.station_id = s.station_id AND a.measure_date >= s.measure_date
GROUP BY a.metric_id, a.station_id, s.measure_date
"""


def sensor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in the daily values of each station and metric using the median absolute deviation (MAD)."""
    return series.find_outliers(Tables(spark, data_dir)["fact_measure"])


SENSOR_OUTLIERS_SQL = f"""
SELECT metric_id, station_id, measure, measure_date, series_median,
       median(abs(measure - series_median)) OVER (PARTITION BY metric_id, station_id)::DECIMAL(14,4) AS series_mad
FROM (SELECT *, median(measure::DECIMAL(14,4)) OVER (PARTITION BY metric_id, station_id) AS series_median
      FROM {sql.DAILY_VALUES})
QUALIFY series_mad > 0 AND abs(measure - series_median) > 6 * series_mad
"""
