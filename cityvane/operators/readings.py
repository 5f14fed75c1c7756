"""Operators on the hourly readings and validity flags of the air and weather feeds.

The daily facts ignore the flags. These operators take the output of `feeds.parse_hourly_keys`, whose hourly
values are still strings. Parsing them after the unpivot generates code for one expression instead of 24.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    count,
    get,
    lit,
    make_dt_interval,
    posexplode_outer,
    when,
    zip_with,
)

from cityvane.functions.calendar import is_weekend
from cityvane.functions.columns import evaluate_once
from cityvane.functions.numeric import exact_mean, float_mean
from cityvane.functions.text import NUMBER_PATTERN, matches_pattern, number
from cityvane.operators.conform import Crosswalks, with_codes
from cityvane.schemas import DAILY_MEAN, FLAGS, HOURS, TIMESTAMP

VALID_FLAG = "V"
COMPASS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


def max_valid_reading() -> Column:
    """Return a line's maximum valid reading, or null if it has none."""
    readings = zip_with(
        array(*HOURS),
        array(*FLAGS),
        lambda text, flag: when(flag == VALID_FLAG, number(text)),
    )
    return array_max(readings)


def _obs_time() -> Column:
    return (col("measure_date").cast(TIMESTAMP) + make_dt_interval(hours="hour")).alias(
        "obs_time"
    )


def get_last_valid_readings(lines: DataFrame) -> DataFrame:
    """Add each line's last valid ``reading`` and its ``obs_time``, dropping lines with no valid reading."""
    valid_hours = [
        when(
            (col(flag_column) == VALID_FLAG)
            & matches_pattern(value_column, NUMBER_PATTERN),
            hour,
        )
        for hour, (value_column, flag_column) in enumerate(zip(HOURS, FLAGS))
    ]
    valid_lines = lines.withColumn(
        "hour", evaluate_once(coalesce(*reversed(valid_hours)))
    ).dropna(subset="hour")
    return valid_lines.select(
        "*", _obs_time(), number(get(array(*HOURS), "hour")).alias("reading")
    )


def unpivot_hours(lines: DataFrame, *columns: str | Column) -> DataFrame:
    """Unpivot each line to 24 rows: ``columns``, ``hour`` (0-23), ``reading`` (null if non-numeric), ``is_valid``."""
    packed = lines.select(
        *columns, array(*HOURS).alias("texts"), array(*FLAGS).alias("flags")
    )
    id_columns = packed.columns[:-2]
    return packed.select(
        *id_columns, "flags", posexplode_outer("texts").alias("hour", "text")
    ).select(
        *id_columns,
        "hour",
        number("text").alias("reading"),
        get("flags", "hour").eqNullSafe(VALID_FLAG).alias("is_valid"),
    )


def resolve_line_ids(lines: DataFrame, crosswalks: Crosswalks) -> DataFrame:
    """Look up station and metric ids, dropping lines that are unmatched or have a null date."""
    return crosswalks.identify(with_codes(lines), "inner").where(
        col("measure_date").isNotNull()
    )


def to_long_readings(resolved_lines: DataFrame) -> DataFrame:
    """Convert the output of `resolve_line_ids` to long format, with one row per numeric hourly reading."""
    hourly = unpivot_hours(
        resolved_lines,
        "metric_id",
        "station_id",
        "punto_muestreo",
        "file_date",
        "measure_date",
    )
    return hourly.where(col("reading").isNotNull()).select(
        "metric_id",
        "station_id",
        "punto_muestreo",
        "file_date",
        _obs_time(),
        "reading",
        "is_valid",
    )


def compute_validity_bias(lines: DataFrame) -> DataFrame:
    """Compare the daily mean over valid hours with the mean over all hours, per station and metric."""
    group_keys = ["feed", "estacion", "magnitud", "measure_date"]
    valid_reading = when(col("is_valid"), col("reading"))
    means = (
        unpivot_hours(lines.dropna(subset=group_keys), *group_keys)
        .groupBy(group_keys)
        .agg(
            count("reading").alias("hours"),
            count(valid_reading).alias("valid_hours"),
            exact_mean("reading").alias("all_mean"),
            exact_mean(valid_reading).alias("valid_mean"),
        )
    )
    return means.withColumn(
        "shift", (col("valid_mean") - col("all_mean")).cast(DAILY_MEAN)
    )


def compute_hourly_profile(lines: DataFrame, crosswalks: Crosswalks) -> DataFrame:
    """Aggregate each metric's valid readings by hour of day (1-24), separately for weekdays and weekends."""
    matched = with_codes(lines).join(crosswalks.metric_codes(), ["feed", "metric_code"])
    hourly = unpivot_hours(
        matched.dropna(subset="measure_date"),
        "metric_id",
        is_weekend("measure_date").alias("is_weekend"),
    )
    return (
        hourly.where("is_valid")
        .groupBy("metric_id", "is_weekend", (col("hour") + 1).alias("hour_no"))
        .agg(
            count("reading").alias("readings"),
            float_mean("reading").alias("mean_reading"),
            F.max("reading").alias("max_reading"),
        )
        .where(col("readings") > 0)
    )


def compute_wind_rose(
    lines: DataFrame, crosswalks: Crosswalks, direction_code: int
) -> DataFrame:
    """Count valid hours per station and compass sector. ``direction_code`` is the wind direction's ``magnitud``."""
    directions = with_codes(
        lines.where((col("feed") == "weather") & (col("magnitud") == direction_code))
    )
    hourly = unpivot_hours(
        directions.join(crosswalks.station_codes, ["feed", "station_code"]),
        "station_id",
    )
    sector_width = 360 // len(COMPASS)
    sector = call_function(
        "div", col("reading") + Decimal(sector_width) / 2, lit(sector_width)
    ) % len(COMPASS)
    counts = (
        hourly.where(col("is_valid") & col("reading").between(0, 360))
        .groupBy(
            "station_id", get(lit(list(COMPASS)), sector.cast("int")).alias("sector")
        )
        .agg(count("*").alias("hours"))
    )
    return counts.withColumn(
        "share", col("hours") / F.sum("hours").over(Window.partitionBy("station_id"))
    )
