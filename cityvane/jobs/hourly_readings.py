"""Hourly readings table, for queries that need a finer grain than the daily facts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cityvane.operators.conform import Crosswalks
from cityvane.operators.readings import resolve_line_ids, to_long_readings


def store_readings(lines_df: DataFrame, crosswalks: Crosswalks, path: str) -> DataFrame:
    """Write hourly air and weather readings, overwriting only their ``file_date`` partitions, and return the table.

    Rebalances by date before unpivoting each line into 24 rows, so only the wide rows are shuffled.
    """
    readings_df = to_long_readings(
        resolve_line_ids(lines_df, crosswalks).hint("rebalance", "file_date")
    )
    readings_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy="file_date"
    )
    return (
        lines_df.sparkSession.read.schema(readings_df.schema)
        .parquet(path)
        .select(readings_df.columns)
    )
