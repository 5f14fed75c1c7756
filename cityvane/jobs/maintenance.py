"""Maintenance jobs for data the weekly load window misses: late-arriving noise data and corrected deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from cityvane.jobs.landing import FIRST_DAY
from cityvane.jobs.warehouse import Loaded, Warehouse
from cityvane.operators import deliveries
from cityvane.operators.conform import Crosswalks, noise_measures
from cityvane.operators.constraints import CheckedFacts
from cityvane.schemas import FACT_KEY
from cityvane.sources.versioned import VersionedTable


def backfill_noise(
    lines_df: DataFrame,
    crosswalks: Crosswalks,
    warehouse: Warehouse,
    first_day: date = FIRST_DAY,
) -> Loaded:
    """Backfill missing noise facts between ``first_day`` and the latest date in the warehouse.

    Weekend noise data is published after the Monday load and falls outside the next load's window. Each
    missing fact comes from the first valid parsed line for its key in ``lines_df``. Existing facts are
    unchanged, so a rerun adds no rows.
    """
    facts_df = warehouse.facts()
    last_day = facts_df.agg(F.max("measure_date")).first()[0]
    in_range_df = lines_df.where(col("measure_date").between(first_day, last_day))
    measures_df = crosswalks.identify(noise_measures(in_range_df, "line_no"))
    valid_df = CheckedFacts.of(
        measures_df, warehouse.stations(), warehouse.metrics()
    ).good()
    deduped_df = valid_df.groupBy(*FACT_KEY).agg(
        min_by("measure", "line_no").alias("measure")
    )

    noise_metrics_df = crosswalks.metrics.where(col("feed") == "noise")
    existing_keys_df = (
        facts_df.join(noise_metrics_df, "metric_id", "left_semi")
        .select(*FACT_KEY)
        .distinct()
    )
    missing_df = deduped_df.join(
        existing_keys_df, list(FACT_KEY), "left_anti"
    ).withColumn("feed", lit("noise"))
    return warehouse.load(missing_df, f"noise-backfill-{len(warehouse.batches()) + 1}")


class LatestDeliveries:
    """A persisted table of daily means per sampling point, where later deliveries overwrite earlier ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, partition_by="week_end")

    def merge(self, lines_df: DataFrame) -> None:
        """Upsert daily means from parsed air and weather lines, rewriting only the affected weekly partitions."""
        self._table.merge(
            deliveries.compute_delivery_means(lines_df), deliveries.keep_latest
        )

    def read(self) -> DataFrame:
        """Return one row per feed, station code, magnitude, sampling point and day."""
        return self._table.read().drop("week_end")
