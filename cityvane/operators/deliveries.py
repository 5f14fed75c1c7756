"""Maintain daily means per sampling point, handling late-arriving, duplicate and corrected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cityvane.functions.calendar import week_end
from cityvane.operators.conform import mean_of_hours

DELIVERY_KEY = ["feed", "estacion", "magnitud", "punto_muestreo", "measure_date"]


def compute_delivery_means(df: DataFrame) -> DataFrame:
    """Return a delivery record with the daily mean of each parsed row, dropping rows with a null code or date."""
    valid_rows = df.fillna({"punto_muestreo": ""}).dropna(subset=DELIVERY_KEY)
    return valid_rows.select(
        *DELIVERY_KEY,
        mean_of_hours(df).alias("measure"),
        "file_date",
        col("file_date").alias("first_file_date"),
        week_end("measure_date").alias("week_end"),
    )


def keep_latest(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Keep the latest delivery per key, breaking ties by highest measure. Idempotent and order-independent."""
    merged = (
        stored.unionByName(delivered)
        .groupBy(*DELIVERY_KEY, "week_end")
        .agg(
            F.max(struct("file_date", "measure")).alias("latest"),
            F.min("first_file_date").alias("first_file_date"),
        )
    )
    return merged.select("*", "latest.*").select(delivered.columns)
