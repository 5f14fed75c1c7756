"""Queries on hourly readings and noise periods, at a finer grain than the daily facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cityvane.jobs.hourly_readings import store_readings
from cityvane.operators import feeds, noise, readings
from cityvane.plans import defaults, sql
from cityvane.plans.defaults import get_crosswalks
from cityvane.session import new_scratch_path
from cityvane.sources.tables import Tables


def _load_hourly_lines(tables: Tables) -> DataFrame:
    return feeds.parse_hourly_keys(tables.for_parsing("hourly_feed"))


def hourly_readings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the hourly air and weather readings in long format, with warehouse IDs and validity flags."""
    tables = Tables(spark, data_dir)
    hourly_df = feeds.parse_hourly_keys(tables["hourly_feed"])
    return store_readings(
        hourly_df, get_crosswalks(tables), new_scratch_path(spark, "readings")
    )


HOURLY_READINGS_LONG_SQL = f"""
SELECT metric_id, station_id, punto_muestreo, file_date, measure_date + to_hours(hour_no - 1) AS obs_time,
       reading, is_valid
FROM {sql.with_resolved_ids(sql.HOURLY_READINGS)} WHERE reading IS NOT NULL
"""


def valid_hour_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias in each station's daily means caused by ignoring the validity flags."""
    return readings.compute_validity_bias(_load_hourly_lines(Tables(spark, data_dir)))


VALID_HOUR_MEANS_SQL = f"""
SELECT feed, estacion, magnitud, measure_date, count(reading) AS hours, count(reading) FILTER (is_valid) AS valid_hours,
       {sql.mean("reading")} AS all_mean, {sql.mean("CASE WHEN is_valid THEN reading END")} AS valid_mean,
       (valid_mean - all_mean)::DECIMAL(18,2) AS shift
FROM {sql.HOURLY_READINGS} WHERE estacion IS NOT NULL AND magnitud IS NOT NULL AND measure_date IS NOT NULL
GROUP BY feed, estacion, magnitud, measure_date
"""


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's hour-of-day profile, separately for weekdays and weekends."""
    tables = Tables(spark, data_dir)
    return readings.compute_hourly_profile(
        _load_hourly_lines(tables), get_crosswalks(tables)
    )


HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT metric_id, isodow(measure_date) >= 6 AS is_weekend, hour_no, count(*) AS readings,
       avg(reading) AS mean_reading, max(reading) AS max_reading
FROM {sql.HOURLY_READINGS} r JOIN dim_metric m ON m.feed = r.feed AND metric_code = magnitud::VARCHAR
WHERE is_valid AND reading IS NOT NULL AND measure_date IS NOT NULL GROUP BY ALL
"""


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's hourly readings by wind direction sector."""
    tables, (_, metric_code) = (
        Tables(spark, data_dir),
        defaults.METRICS["wind_direction"],
    )
    return readings.compute_wind_rose(
        feeds.parse_hourly_keys(tables["hourly_feed"]),
        get_crosswalks(tables),
        int(metric_code),
    )


WIND_ROSE_SQL = f"""
SELECT station_id,
       CASE WHEN reading < 22.5 THEN 'N' WHEN reading < 67.5 THEN 'NE' WHEN reading < 112.5 THEN 'E'
            WHEN reading < 157.5 THEN 'SE' WHEN reading < 202.5 THEN 'S' WHEN reading < 247.5 THEN 'SW'
            WHEN reading < 292.5 THEN 'W' WHEN reading < 337.5 THEN 'NW' ELSE 'N' END AS sector,
       count(*) AS hours, count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share
FROM {sql.HOURLY_READINGS} r JOIN station_codes s ON s.feed = r.feed AND station_code = estacion::VARCHAR
WHERE r.feed = 'weather' AND magnitud = 62 AND is_valid AND reading BETWEEN 0 AND 360
GROUP BY station_id, sector
"""


def noise_peak_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest published peak noise level, per station and overall."""
    return noise.find_peak_levels(
        feeds.parse_noise_lines(Tables(spark, data_dir)["noise_feed"])
    )


NOISE_PEAK_LEVELS_SQL = f"""
WITH lines AS (SELECT nmt, las01 AS peak, line_no, measure_date FROM {sql.NOISE_LINES} WHERE las01 IS NOT NULL)
SELECT * FROM (SELECT 'station' AS scope, * FROM lines WHERE nmt IS NOT NULL
               UNION ALL SELECT 'all', * REPLACE (NULL AS nmt) FROM lines)
QUALIFY row_number() OVER (PARTITION BY nmt ORDER BY peak DESC, line_no) = 1
"""


def noise_monthly_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly noise level per station and period, with the publisher's corrections applied."""
    return noise.compute_monthly_levels(
        feeds.parse_noise_lines(Tables(spark, data_dir)["noise_feed"])
    )


NOISE_MONTHLY_LEVELS_SQL = f"""
SELECT nmt, date_trunc('month', measure_date)::DATE AS month_start, tipo, count(*)::INTEGER AS days,
       10 * log10(avg(pow(10, laeq / 10))) AS level, max(laeq) AS loudest
FROM (SELECT * FROM {sql.NOISE_LINES}
      QUALIFY row_number() OVER (PARTITION BY nmt, measure_date, tipo ORDER BY line_no DESC) = 1)
WHERE nmt IS NOT NULL AND measure_date IS NOT NULL AND tipo IN ('D', 'E', 'N', 'T') AND laeq BETWEEN 0 AND 200
GROUP BY ALL
"""


def noise_period_readings(
    spark: SparkSession,
    data_dir: str,
    day: date = defaults.NOISE_MAP_DAY,
    period: str = "N",
    level: str = "laeq",
) -> DataFrame:
    """Return each station's noise ``level`` for a day and period. The warehouse only stores full-day values."""
    return noise.get_first_readings(
        feeds.parse_noise_lines(Tables(spark, data_dir)["noise_feed"]),
        day,
        period,
        level,
    )


NOISE_PERIOD_READINGS_SQL = f"""
SELECT nmt, first(laeq ORDER BY line_no) AS measure FROM {sql.NOISE_LINES}
WHERE nmt IS NOT NULL AND tipo = 'N' AND measure_date = DATE '{defaults.NOISE_MAP_DAY}' GROUP BY nmt
"""
