"""Queries that ingest and conform the measurement feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from cityvane.functions.calendar import week_end
from cityvane.jobs.landing import land_district_weather
from cityvane.jobs.maintenance import LatestDeliveries
from cityvane.operators import conform, feeds
from cityvane.operators.constraints import CheckedFacts
from cityvane.plans import defaults, sql
from cityvane.plans.defaults import get_crosswalks
from cityvane.schemas import DISTRICT_VARIABLES, FEEDS
from cityvane.session import new_scratch_path
from cityvane.sources.tables import Tables, spread
from cityvane.sources.zones import raw_files


def _build_feed_facts(tables: Tables, *feed_names: str) -> DataFrame:
    def parse_feed(feed: str) -> DataFrame:
        if feed == "noise":
            return feeds.parse_noise_lines(tables.for_parsing("noise_feed"))
        if feed == "district":
            return feeds.parse_district_hours(tables.for_parsing("district_responses"))
        return feeds.parse_hourly_keys(
            tables.for_parsing("hourly_feed").where(col("feed") == feed)
        )

    return conform.daily_facts(
        {feed: parse_feed(feed) for feed in feed_names}, get_crosswalks(tables)
    )


def _facts_sql(feed: str) -> str:
    return f"SELECT metric_id, station_id, measure, measure_date FROM {sql.conformed()} WHERE feed = '{feed}'"


def air_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean of each air-quality record, with warehouse IDs."""
    return _build_feed_facts(Tables(spark, data_dir), "air").drop("feed")


def weather_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean of each weather record. Wind direction and rainfall also use the arithmetic mean."""
    return _build_feed_facts(Tables(spark, data_dir), "weather").drop("feed")


def noise_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six levels of each full-day noise record, with warehouse IDs."""
    return _build_feed_facts(Tables(spark, data_dir), "noise").drop("feed")


def district_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily means of the six weather variables per district, with warehouse IDs."""
    return _build_feed_facts(Tables(spark, data_dir), "district").drop("feed")


AIR_DAILY_FACTS_SQL = _facts_sql("air")
WEATHER_DAILY_FACTS_SQL = _facts_sql("weather")
NOISE_DAILY_FACTS_SQL = _facts_sql("noise")
DISTRICT_DAILY_FACTS_SQL = _facts_sql("district")


def fact_batch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse constraint violations per feed and rule without loading any facts."""
    tables = Tables(spark, data_dir)
    return CheckedFacts.of(
        _build_feed_facts(tables, *FEEDS), tables["dim_station"]
    ).report()


FACT_BATCH_VALIDATION_SQL = f"""
SELECT feed, rule, violations, bad_rows, batch_rows
FROM (
    SELECT expected.feed, count(f.feed) AS batch_rows, count(f.feed) FILTER (NOT {sql.IS_VALID_FACT}) AS bad_rows,
           count(f.feed) - count(metric_id) AS metric_null, count(f.feed) - count(station_id) AS station_null,
           count(f.feed) - count(measure) AS measure_null, count(f.feed) - count(measure_date) AS date_null,
           count(station_id) FILTER (station_id NOT IN (SELECT station_id FROM dim_station)) AS station_orphan,
           count(*) FILTER (abs(measure) >= 100000000) AS measure_overflow
    FROM (SELECT unnest({list(FEEDS)}) AS feed) expected LEFT JOIN {sql.conformed()} f ON f.feed = expected.feed
    GROUP BY expected.feed
) UNPIVOT (
    violations FOR rule IN (metric_null, station_null, measure_null, date_null, station_orphan, measure_overflow)
)
"""


def rejected_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts from all feeds that a load would reject, with the rules each one violates."""
    tables = Tables(spark, data_dir)
    rejected_df = CheckedFacts.of(
        _build_feed_facts(tables, *FEEDS), tables["dim_station"]
    ).bad()
    return rejected_df.withColumn("reasons", array_join("reasons", ","))


REJECTED_FACTS_SQL = f"""
SELECT feed, metric_id, station_id, measure, measure_date, {sql.VIOLATED_RULES} AS reasons
FROM {sql.conformed()} WHERE NOT {sql.IS_VALID_FACT}
"""


def district_weather_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all weather API responses in the raw zone and return its contents, one row per district and hour."""
    raw_dir = new_scratch_path(spark, "raw")
    land_district_weather(
        Tables(spark, data_dir).for_parsing("district_responses"), raw_dir
    )
    return raw_files(spark, raw_dir, "district").read()


DISTRICT_WEATHER_LANDING_SQL = f"SELECT * FROM {sql.DISTRICT_HOURS}"


def district_response_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather API calls that yielded no hourly data, with the failure reason, so they can be retried."""
    return feeds.failed_districts(Tables(spark, data_dir)["district_responses"])


DISTRICT_RESPONSE_FAILURES_SQL = """
SELECT file_date, response_id, district,
       CASE WHEN coalesce(trim(body), '') = '' THEN 'no_body'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN coalesce(json_array_length(body, '$.hourly.time'), 0) = 0 THEN 'no_hours' END AS reason
FROM district_responses WHERE reason IS NOT NULL
"""


def district_request_urls(
    spark: SparkSession, data_dir: str, run_date: date = defaults.REQUEST_RUN_DATE
) -> DataFrame:
    """Build a run's weather API request URL for each known district."""
    return feeds.build_district_requests(
        Tables(spark, data_dir)["district_responses"],
        defaults.WEATHER_ENDPOINT,
        run_date,
    )


DISTRICT_REQUEST_URLS_SQL = f"""
SELECT DISTINCT district, DATE '{defaults.REQUEST_RUN_DATE}' - 2 AS request_date,
       concat('{defaults.WEATHER_ENDPOINT}?latitude=', latitude, '&longitude=', -longitude, '&start_date=',
              request_date, '&end_date=', request_date, '&hourly={",".join(DISTRICT_VARIABLES)}') AS url
FROM district_responses
"""


def latest_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries in weekly batches and return the latest mean per sampling point and day."""
    raw_df = Tables(spark, data_dir)["hourly_feed"]
    parsed_df = feeds.parse_hourly_keys(spread(raw_df))
    target = LatestDeliveries(spark, new_scratch_path(spark, "deliveries"))
    week_ranges = (
        raw_df.groupBy(week_end("file_date"))
        .agg(F.min("file_date"), F.max("file_date"))
        .collect()
    )
    for batch_df in [
        parsed_df.where(col("file_date").between(start, end))
        for _, start, end in sorted(week_ranges)
    ] or [parsed_df]:
        target.merge(batch_df)
    return target.read()


LATEST_DELIVERY_MERGE_SQL = f"""
SELECT *, min(file_date) OVER delivery AS first_file_date
FROM (
    SELECT feed, estacion, magnitud, coalesce(punto_muestreo, '') AS punto_muestreo, measure_date,
           {sql.LINE_MEAN} AS measure, file_date
    FROM {sql.HOURLY_LINES} WHERE estacion IS NOT NULL AND magnitud IS NOT NULL AND measure_date IS NOT NULL
)
WINDOW delivery AS (PARTITION BY feed, estacion, magnitud, punto_muestreo, measure_date)
QUALIFY row_number() OVER (delivery ORDER BY file_date DESC, measure DESC NULLS LAST) = 1
"""
