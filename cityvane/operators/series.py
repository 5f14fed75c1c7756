"""Daily time series analysis per metric and station.

All operators first deduplicate the stored facts, so each window partition has at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    median,
    row_number,
    struct,
    unix_date,
    when,
)

from cityvane.functions.numeric import rounded_ratio
from cityvane.operators.facts import deduplicate_facts
from cityvane.schemas import MEASURE

SERIES_KEY = ("metric_id", "station_id")


def gaps(facts: DataFrame) -> DataFrame:
    """Find the missing date ranges between the first and last day of each series."""
    previous_date = lag("measure_date").over(
        Window.partitionBy(*SERIES_KEY).orderBy("measure_date")
    )
    ranges = deduplicate_facts(facts).select(
        *SERIES_KEY,
        date_add(previous_date, 1).alias("gap_start"),
        date_sub("measure_date", 1).alias("gap_end"),
    )
    return ranges.withColumn(
        "missing_days", datediff("gap_end", "gap_start") + 1
    ).where(col("missing_days") > 0)


def compute_rolling_means(facts: DataFrame, window_days: int = 7) -> DataFrame:
    """Return each daily value with its trailing mean over ``window_days`` calendar days and day-over-day change."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    trailing_window = series_window.rangeBetween(1 - window_days, 0)
    daily_values = deduplicate_facts(facts).withColumn(
        "day_no", unix_date("measure_date")
    )
    rolling_totals = daily_values.withColumns(
        {
            "days": count("*").over(trailing_window),
            "total": F.sum("measure").over(trailing_window),
            "day_before": when(
                lag("day_no").over(series_window) == col("day_no") - 1,
                lag("measure").over(series_window),
            ),
        }
    )
    return rolling_totals.select(
        *SERIES_KEY,
        "measure",
        "measure_date",
        col("days").cast("int"),
        rounded_ratio("total", "days", MEASURE).alias("week_mean"),
        (col("measure") - col("day_before")).alias("day_change"),
    )


def find_exceedance_episodes(facts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which a series exceeds its metric's ``vmax``, with the peak of each run."""
    exceedances = (
        deduplicate_facts(facts)
        .join(metrics.select("metric_id", "vmax"), "metric_id")
        .where(col("measure") > col("vmax"))
    )
    # Gaps and islands: the date minus its row number is constant within a run of consecutive days.
    run_id = unix_date("measure_date") - row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("measure_date")
    )
    return (
        exceedances.withColumn("run", run_id)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("measure_date").alias("start_date"),
            F.max("measure_date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.max("measure").alias("peak"),
            F.min(struct(-col("measure"), "measure_date"))["measure_date"].alias(
                "peak_date"
            ),
        )
        .drop("run")
    )


def find_outliers(facts: DataFrame, threshold: int = 6) -> DataFrame:
    """Find daily values more than ``threshold`` median absolute deviations (MAD) from their series' median."""
    series_window = Window.partitionBy(*SERIES_KEY)
    # Scale to integer hundredths so both medians are multiples of 0.25, which doubles represent exactly.
    daily_values = deduplicate_facts(facts).withColumn(
        "cents", (col("measure") * 100).cast("long")
    )
    scored = (
        daily_values.withColumn("series_median", median("cents").over(series_window))
        .withColumn("distance", F.abs(col("cents") - col("series_median")))
        .withColumn("series_mad", median("distance").over(series_window))
    )
    return scored.where(
        (col("series_mad") > 0) & (col("distance") > threshold * col("series_mad"))
    ).select(
        *SERIES_KEY,
        "measure",
        "measure_date",
        *(
            (col(name).cast("decimal(14,2)") / 100).cast("decimal(14,4)").alias(name)
            for name in ("series_median", "series_mad")
        ),
    )
