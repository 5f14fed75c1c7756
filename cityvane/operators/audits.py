"""Data quality checks for feed deliveries and the manually maintained crosswalks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from cityvane.functions.calendar import trailing_dates, file_stamp, week_end
from cityvane.operators.conform import Crosswalks
from cityvane.operators.joins import join_summary, union_all

UNREADABLE_CODE = "(unreadable)"


def summarize_weekly_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return file and row counts, days with no file and the load date per ``feed`` and week of ``file_date``."""
    daily_counts = deliveries.groupBy("feed", "file_date").count().dropna()
    weekly_counts = daily_counts.groupBy(
        "feed", week_end("file_date").alias("week_end")
    ).agg(collect_list("file_date").alias("days"), F.sum("count").alias("row_count"))
    missing_days = array_except(trailing_dates("week_end"), "days")
    return weekly_counts.select(
        "feed",
        "week_end",
        date_add("week_end", 1).alias("load_date"),
        size("days").alias("files"),
        "row_count",
        array_join(transform(missing_days, file_stamp), ",").alias("missing_days"),
    )


def summarize_arrival_delays(df: DataFrame) -> DataFrame:
    """Count rows by feed and days from observation to delivery, including how many arrived in a later week."""
    delay = datediff("file_date", "measure_date").alias("delay_days")
    delay_counts = df.groupBy("feed", delay).agg(
        count("*").alias("row_count"),
        count_if(col("file_date") > week_end("measure_date")).alias("later_week_rows"),
    )
    return delay_counts.withColumn(
        "share", col("row_count") / F.sum("row_count").over(Window.partitionBy("feed"))
    )


def _code_struct(kind: str, column: str) -> Column:
    return struct(lit(kind).alias("kind"), col(column).cast("string").alias("code"))


def find_unmapped_codes(
    hourly: DataFrame, noise: DataFrame, responses: DataFrame, crosswalks: Crosswalks
) -> DataFrame:
    """Return the codes in parsed rows and responses that are missing from their feed's crosswalk, with row counts."""

    def explode_codes(df: DataFrame, feed: Column, *code_structs: Column) -> DataFrame:
        return df.select(feed.alias("feed"), inline(array(*code_structs)))

    observed_codes = union_all(
        [
            explode_codes(
                hourly,
                col("feed"),
                _code_struct("station", "estacion"),
                _code_struct("metric", "magnitud"),
            ),
            explode_codes(noise, lit("noise"), _code_struct("station", "nmt")),
            explode_codes(
                responses, lit("district"), _code_struct("station", "district")
            ),
        ]
    )
    mapped_codes = union_all(
        [
            explode_codes(
                crosswalks.station_codes,
                col("feed"),
                _code_struct("station", "station_code"),
            ),
            explode_codes(
                crosswalks.metrics, col("feed"), _code_struct("metric", "metric_code")
            ),
        ]
    )
    counts = observed_codes.groupBy(observed_codes.columns).agg(
        count("*").alias("row_count")
    )
    return counts.join(mapped_codes, observed_codes.columns, "left_anti").fillna(
        {"code": UNREADABLE_CODE}
    )


def crosswalk_status(
    crosswalks: Crosswalks, stations: DataFrame, facts: DataFrame, start_date: date
) -> DataFrame:
    """Return each station code's latest fact date, feed high-water mark (``start_date`` if none) and status."""
    series = facts.groupBy("metric_id", "station_id").agg(
        F.max("measure_date").alias("last_date")
    )
    with_feed = series.join(crosswalks.metrics.select("metric_id", "feed"), "metric_id")
    last_dates = with_feed.groupBy("feed", "station_id").agg(
        F.max("last_date").alias("last_date")
    )
    watermarks = last_dates.groupBy("feed").agg(F.max("last_date").alias("feed_mark"))

    known_stations = stations.select("station_id", lit(True).alias("known"))
    mappings = crosswalks.station_codes.join(known_stations, "station_id", "left")
    with_last_date = join_summary(mappings, last_dates, ["feed", "station_id"])
    with_watermark = join_summary(
        with_last_date, watermarks, ["feed"], at_most=crosswalks.metrics.count()
    )
    status = (
        when(col("known").isNull(), "orphan")
        .when(col("last_date").isNull(), "silent")
        .when(col("last_date") < col("feed_mark"), "behind")
        .otherwise("current")
    )
    return with_watermark.select(
        "feed",
        "station_code",
        "station_id",
        "last_date",
        coalesce("feed_mark", lit(start_date)).alias("feed_mark"),
        status.alias("status"),
    )
