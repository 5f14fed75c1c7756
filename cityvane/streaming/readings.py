"""Live views of incoming air quality and weather records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct
from pyspark.sql.streaming import StreamingQuery

from cityvane.functions.calendar import week_end
from cityvane.functions.columns import evaluate_once
from cityvane.functions.text import NUMBER_PATTERN, all_match_patterns
from cityvane.operators.conform import Crosswalks, with_codes
from cityvane.operators.feeds import parse_hourly_keys
from cityvane.operators.readings import get_last_valid_readings, max_valid_reading
from cityvane.schemas import FACT_KEY, HOURLY_FEEDS, HOURS
from cityvane.session import materialize
from cityvane.sources.versioned import VersionedTable
from cityvane.streaming.runner import Run, read_inbox_stream

_WEEKS_PER_CENTURY = 5218


def _read_hourly_stream(spark: SparkSession, inbox: str) -> DataFrame:
    return parse_hourly_keys(read_inbox_stream(spark, inbox, "hourly_feed")).where(
        col("measure_date").isNotNull()
    )


def _get_latest_per_series(readings: DataFrame) -> DataFrame:
    return readings.groupBy("metric_id", "station_id").agg(
        F.max("newest").alias("newest")
    )


class LatestReadings:
    """The latest valid hourly reading per station and metric, for a live map.

    Each batch appends only the series that it changed. After ``most_writes`` writes, the table is compacted.
    """

    def __init__(self, spark: SparkSession, path: str, most_writes: int = 16) -> None:
        self._table = VersionedTable(spark, path)
        self._most_writes = most_writes

    def follow(
        self, inbox: str, crosswalks: Crosswalks, run_config: Run
    ) -> StreamingQuery:
        """Stream updates into the table. Late records never replace newer ones, and replaying a batch is idempotent.

        The state is one row per series, keyed by the feed's source codes. These are mapped to IDs after
        aggregation, once a high-volume station has been reduced to one row per metric.
        """
        readings = get_last_valid_readings(
            with_codes(_read_hourly_stream(self._table.spark, inbox))
        )
        sort_key = struct("obs_time", "file_date", "reading")
        latest_by_code = readings.groupBy("feed", "station_code", "metric_code").agg(
            F.max(sort_key).alias("newest")
        )

        def resolve_ids(df: DataFrame) -> DataFrame:
            return crosswalks.identify(df, "inner").select(
                "metric_id", "station_id", "newest"
            )

        self._table.ensure(resolve_ids(latest_by_code).schema)
        num_keys = crosswalks.station_codes.count() * crosswalks.metrics.count()
        return run_config.start_stateful(
            latest_by_code,
            lambda updates: self._store(resolve_ids(materialize(updates))),
            num_keys,
        )

    def read(self) -> DataFrame:
        """Return the latest readings as of the last completed batch."""
        latest = _get_latest_per_series(self._table.read())
        return latest.select(
            "metric_id",
            "station_id",
            "newest.obs_time",
            "newest.reading",
            "newest.file_date",
        )

    def _store(self, updates: DataFrame) -> None:
        if len(self._table.manifest().folders) < self._most_writes:
            self._table.append(updates)
        else:
            self._table.replace(
                _get_latest_per_series(self._table.read().unionByName(updates))
            )


class WeeklyCompleteness:
    """Completeness and late-arrival statistics per feed and observation week."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path)

    def follow(self, inbox: str, run_config: Run) -> StreamingQuery:
        """Stream updates into the table. The state is one row per feed and week."""
        is_complete = all_match_patterns(HOURS, [NUMBER_PATTERN] * len(HOURS))
        records = _read_hourly_stream(self._table.spark, inbox).select(
            "feed",
            "file_date",
            week_end("measure_date").alias("week_end"),
            is_complete.alias("is_complete"),
        )
        weekly_stats = records.groupBy("feed", "week_end").agg(
            count("*").alias("row_count"),
            count_if("is_complete").alias("complete_rows"),
            count_if(col("file_date") > col("week_end")).alias("late_rows"),
            F.max("file_date").alias("last_file_date"),
        )
        self._table.ensure(weekly_stats.schema)
        return run_config.start_stateful(
            weekly_stats, self._store, keys=len(HOURLY_FEEDS) * _WEEKS_PER_CENTURY
        )

    def read(self) -> DataFrame:
        """Return the weekly statistics as of the last completed batch."""
        return self._table.read()

    def _store(self, updates: DataFrame) -> None:
        """Merge updates into the table. Weekly statistics never decrease, so the maximum is the current value."""
        aggregates = [
            F.max(name).alias(name) for name in updates.drop("feed", "week_end").columns
        ]
        self._table.replace(
            self._table.read()
            .unionByName(updates)
            .groupBy("feed", "week_end")
            .agg(*aggregates)
        )


def _get_first_alerts(exceedances: DataFrame, crosswalks: Crosswalks) -> DataFrame:
    """Return the earliest delivery and its highest peak per metric, station and day, pre-aggregating to limit skew."""
    sort_key = struct(col("file_date").alias("alert_date"), -col("peak"), "peak")
    first_by_code = exceedances.groupBy(
        "feed", "station_code", "metric_id", "measure_date"
    ).agg(F.min(sort_key).alias("first"))
    with_station_ids = first_by_code.join(
        crosswalks.station_codes, ["feed", "station_code"]
    )
    alerts = with_station_ids.groupBy(*FACT_KEY).agg(F.min("first").alias("first"))
    return alerts.select(
        *FACT_KEY,
        "first.alert_date",
        "first.peak",
        week_end("measure_date").alias("week_end"),
    )


class AlertLog:
    """One alert per station, pollutant and day on which a valid hourly reading exceeded a multiple of the display maximum."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, partition_by="week_end")

    def follow(
        self,
        inbox: str,
        crosswalks: Crosswalks,
        run_config: Run,
        threshold_factor: int = 2,
    ) -> StreamingQuery:
        """Append an alert for the first delivery with an exceedance. Later deliveries never duplicate or update it."""
        air = with_codes(
            _read_hourly_stream(self._table.spark, inbox).where(col("feed") == "air")
        )
        limits = crosswalks.metric_codes().join(
            crosswalks.metrics.select("metric_id", "vmax"), "metric_id"
        )
        peaks = air.join(limits, ["feed", "metric_code"]).withColumn(
            "peak", evaluate_once(max_valid_reading())
        )
        exceedances = peaks.where(col("peak") > threshold_factor * col("vmax")).select(
            "feed", "station_code", "metric_id", "measure_date", "file_date", "peak"
        )
        self._table.ensure(_get_first_alerts(exceedances, crosswalks).schema)
        return run_config.start(
            exceedances,
            lambda batch, batch_id: self._append_new(
                _get_first_alerts(batch, crosswalks), batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self._table.read().drop("week_end")

    def _append_new(self, alerts: DataFrame, batch_id: str) -> None:
        if self._table.manifest().folders:
            alerts = materialize(alerts)
            alerts = alerts.join(
                self._table.read(self._table.partitions_of(alerts)),
                list(FACT_KEY),
                "left_anti",
            )
        self._table.append(alerts, batch_id)
