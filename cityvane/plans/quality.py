"""Data quality queries that profile the feeds and audit their deliveries and crosswalks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cityvane.jobs.landing import FIRST_DAY
from cityvane.operators import audits, feeds, profiling
from cityvane.operators.joins import union_all
from cityvane.plans import sql
from cityvane.plans.defaults import get_crosswalks
from cityvane.schemas import HOURLY_TEXT_COLUMNS
from cityvane.sources.tables import Tables


def magnitude_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per metric code (``magnitud``) and rank the codes within each feed."""
    return profiling.value_counts(
        feeds.parse_hourly_keys(Tables(spark, data_dir)["hourly_feed"]),
        "magnitud",
        by="feed",
    )


MAGNITUDE_VALUE_COUNTS_SQL = f"""
SELECT feed, magnitud, count(*) AS row_count,
       row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, magnitud)::INTEGER AS place
FROM {sql.HOURLY_LINES} WHERE magnitud IS NOT NULL GROUP BY feed, magnitud
"""


def hourly_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the air and weather feeds."""
    return profiling.count_missing_values(
        Tables(spark, data_dir)["hourly_feed"], HOURLY_TEXT_COLUMNS, by="feed"
    )


HOURLY_NULL_PROFILE_SQL = f"""
SELECT feed, column_name, count(*) FILTER (coalesce(value, '') = '') AS missing, count(*) AS total_rows
FROM (SELECT feed, unnest({list(HOURLY_TEXT_COLUMNS)}) AS column_name, unnest([{", ".join(HOURLY_TEXT_COLUMNS)}]) AS value
      FROM hourly_feed)
GROUP BY feed, column_name HAVING missing > 0
"""


def noise_feed_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` lines of the noise file."""
    return profiling.preview(Tables(spark, data_dir)["noise_feed"], "line_no", count)


NOISE_FEED_PREVIEW_SQL = """
(SELECT 'head' AS side, * FROM noise_feed ORDER BY line_no LIMIT 5)
UNION ALL
(SELECT 'tail' AS side, * FROM noise_feed ORDER BY line_no DESC LIMIT 5)
"""


def landing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the daily files per weekly batch for all five feeds and list the dates with no file."""
    tables = Tables(spark, data_dir)
    noise_df = feeds.parse_noise_lines(tables["noise_feed"]).withColumnRenamed(
        "measure_date", "file_date"
    )
    dfs_by_feed = {
        "noise": noise_df,
        "district": tables["district_responses"],
        "news": tables["news_landed"],
    }
    delivery_dfs = [
        tables["hourly_feed"],
        *(df.withColumn("feed", lit(feed)) for feed, df in dfs_by_feed.items()),
    ]
    return audits.summarize_weekly_deliveries(
        union_all(df.select("feed", "file_date") for df in delivery_dfs)
    )


LANDING_CALENDAR_SQL = f"""
SELECT feed, week_end, week_end + 1 AS load_date, len(days)::INTEGER AS files, row_count,
       coalesce(array_to_string([strftime(week_end - back, '%Y_%m_%d') FOR back IN [6, 5, 4, 3, 2, 1, 0]
                                 IF NOT list_contains(days, week_end - back)], ','), '') AS missing_days
FROM (
    SELECT feed, {sql.week_end("file_date")} AS week_end, list(DISTINCT file_date) AS days, count(*) AS row_count
    FROM (SELECT feed, file_date FROM hourly_feed
          UNION ALL SELECT 'noise', measure_date FROM {sql.NOISE_LINES} WHERE measure_date IS NOT NULL
          UNION ALL SELECT 'district', file_date FROM district_responses
          UNION ALL SELECT 'news', file_date FROM news_landed)
    GROUP BY feed, week_end
)
"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays for air and weather records."""
    return audits.summarize_arrival_delays(
        feeds.parse_hourly_keys(Tables(spark, data_dir)["hourly_feed"])
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT feed, (file_date - measure_date)::INTEGER AS delay_days, count(*) AS row_count,
       count(*) FILTER (date_trunc('week', file_date) > date_trunc('week', measure_date)) AS later_week_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM {sql.HOURLY_LINES} GROUP BY feed, delay_days
"""


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station and metric codes that appear in the feeds but are missing from the crosswalks."""
    tables = Tables(spark, data_dir)
    hourly_df = feeds.parse_hourly_keys(tables["hourly_feed"])
    noise_df = feeds.parse_noise_lines(tables["noise_feed"])
    return audits.find_unmapped_codes(
        hourly_df, noise_df, tables["district_responses"], get_crosswalks(tables)
    )


UNMAPPED_CODES_SQL = f"""
SELECT feed, kind, coalesce(code, '(unreadable)') AS code, count(*) AS row_count
FROM (SELECT feed, 'station' AS kind, estacion::VARCHAR AS code FROM {sql.HOURLY_LINES}
      UNION ALL SELECT feed, 'metric', magnitud::VARCHAR FROM {sql.HOURLY_LINES}
      UNION ALL SELECT 'noise', 'station', nmt::VARCHAR FROM {sql.NOISE_LINES}
      UNION ALL SELECT 'district', 'station', district FROM district_responses)
ANTI JOIN (SELECT feed, 'station' AS kind, station_code AS code FROM station_codes
           UNION ALL SELECT feed, 'metric', metric_code FROM dim_metric) USING (feed, kind, code)
GROUP BY ALL
"""


def crosswalk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each crosswalk entry references an existing station that still reports in its feed."""
    tables = Tables(spark, data_dir)
    return audits.crosswalk_status(
        get_crosswalks(tables), tables["dim_station"], tables["fact_measure"], FIRST_DAY
    )


CROSSWALK_AUDIT_SQL = f"""
WITH facts AS (SELECT feed, station_id, measure_date FROM fact_measure JOIN dim_metric USING (metric_id))
SELECT *, CASE WHEN station_id NOT IN (SELECT station_id FROM dim_station) THEN 'orphan'
               WHEN last_date IS NULL THEN 'silent'
               WHEN last_date < feed_mark THEN 'behind' ELSE 'current' END AS status
FROM (
    SELECT feed, station_code, station_id,
           (SELECT max(measure_date) FROM facts f WHERE f.feed = c.feed AND f.station_id = c.station_id) AS last_date,
           coalesce((SELECT max(measure_date) FROM facts f WHERE f.feed = c.feed), DATE '{FIRST_DAY}') AS feed_mark
    FROM station_codes c
)
"""
