"""Daily weather means per district, updated incrementally as responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from cityvane.functions.calendar import week_end
from cityvane.functions.numeric import rounded_ratio
from cityvane.operators.feeds import parse_district_hours
from cityvane.schemas import DISTRICT_VARIABLES
from cityvane.sources.versioned import VersionedTable
from cityvane.streaming.runner import Run, read_inbox_stream

_KEY = ["district", "measure_date", "week_end"]


def _aggregate_daily_totals(hourly: DataFrame) -> DataFrame:
    measure_date = col("obs_time").cast("date")
    with_dates = hourly.withColumns(
        {"measure_date": measure_date, "week_end": week_end(measure_date)}
    )
    return with_dates.groupBy(_KEY).agg(
        count("*").alias("hours"),
        *(
            F.sum(name).cast("decimal(28,6)").alias(f"{name}_total")
            for name in DISTRICT_VARIABLES
        ),
        *(count(name).alias(f"{name}_hours") for name in DISTRICT_VARIABLES),
    )


def _merge_totals(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    sums = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in arrived.drop(*_KEY).schema
    ]
    return stored.unionByName(arrived).groupBy(_KEY).agg(*sums)


class DistrictMeans:
    """Daily district means, stored as exact sums and counts so they stay exact when data arrives days late."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, partition_by="week_end")

    def follow(self, inbox: str, run_config: Run) -> StreamingQuery:
        """Merge incoming ``district_responses`` into the table. Replayed batches are detected and skipped."""
        hourly = parse_district_hours(
            read_inbox_stream(self._table.spark, inbox, "district_responses")
        ).dropna(subset="obs_time")
        self._table.ensure(_aggregate_daily_totals(hourly).schema)
        return run_config.start(
            hourly,
            lambda batch, batch_id: self._table.merge(
                _aggregate_daily_totals(batch), _merge_totals, batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return the hour count and each variable's mean per district and day. A variable with no values gives 0."""
        means = (
            coalesce(rounded_ratio(f"{name}_total", f"{name}_hours"), lit(0)).alias(
                name
            )
            for name in DISTRICT_VARIABLES
        )
        return self._table.read().select("district", "measure_date", "hours", *means)
