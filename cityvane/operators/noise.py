"""Queries that run directly on the parsed lines of the cumulative noise file."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    grouping,
    lit,
    log10,
    max_by,
    min_by,
    struct,
    trunc,
    when,
)

from cityvane.schemas import NOISE_LEVELS

# Day, evening, night and the whole day.
PERIODS = ("D", "E", "N", "T")
# Levels in dBA that a sound meter can plausibly report.
VALID_LEVEL_RANGE = (0, 200)


def get_first_readings(
    lines: DataFrame, day: date, period: str, level: str
) -> DataFrame:
    """Return ``level`` as ``measure`` from each station's first published line for the given day and period."""
    if level not in NOISE_LEVELS:
        raise ValueError(
            f"Unknown level {level!r}; choose from {', '.join(NOISE_LEVELS)}"
        )
    filtered = lines.where((col("tipo") == period) & (col("measure_date") == day))
    return (
        filtered.dropna(subset="nmt")
        .groupBy("nmt")
        .agg(min_by(level, "line_no").alias("measure"))
    )


def find_peak_levels(lines: DataFrame, level: str = "las01") -> DataFrame:
    """Find the maximum of ``level`` and the first line where it occurs, per station and overall."""
    candidate = struct(
        col(level).alias("peak"),
        bitwise_not("line_no").alias("earliness"),
        "line_no",
        "measure_date",
    )
    station_peaks = lines.groupBy("nmt").agg(
        F.max(when(col(level).isNotNull(), candidate)).alias("record")
    )
    scope = when(grouping("nmt") == 1, "all").otherwise("station")
    peaks = station_peaks.rollup("nmt").agg(
        scope.alias("scope"), F.max("record").alias("record")
    )
    return peaks.where(
        col("record").isNotNull() & ((col("scope") == "all") | col("nmt").isNotNull())
    ).select("scope", "nmt", "record.peak", "record.line_no", "record.measure_date")


def compute_monthly_levels(lines: DataFrame) -> DataFrame:
    """Compute the equivalent sound level per station, month and period, using each day's last published line.

    Decibels are logarithmic, so daily levels are converted to sound energy before averaging.
    """
    daily_levels = (
        lines.where(col("tipo").isin(*PERIODS))
        .groupBy("nmt", "measure_date", "tipo")
        .agg(max_by("laeq", "line_no").alias("laeq"))
        .dropna()
        .where(col("laeq").between(*VALID_LEVEL_RANGE))
    )
    energy = F.pow(lit(10.0), col("laeq").cast("double") / 10)
    return daily_levels.groupBy(
        "nmt", trunc("measure_date", "month").alias("month_start"), "tipo"
    ).agg(
        count("*").cast("int").alias("days"),
        (10 * log10(avg(energy))).alias("level"),
        F.max("laeq").alias("loudest"),
    )
