"""Streaming warehouse loads that process files as they arrive instead of once a week.

Unlike the weekly job, these select files by arrival rather than by date range, so late data is never missed.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, split_part
from pyspark.sql.streaming import StreamingQuery

from cityvane.functions.calendar import extract_date_from_path
from cityvane.jobs.warehouse import Mode, Warehouse
from cityvane.operators import conform, feeds
from cityvane.operators.joins import union_all
from cityvane.schemas import FEEDS, HOURLY_FEEDS
from cityvane.session import materialize
from cityvane.sources.zones import DatePartitionedFiles, raw_files
from cityvane.streaming.runner import (
    Run,
    read_inbox_stream,
    read_path_stream,
    read_file_stream,
)


def _extract_measures(batch: DataFrame, file_column: str) -> DataFrame:
    """Return a batch's coded measures. District means are final because a daily file contains all of their hours."""
    is_district = col("feed") == "district"
    means = conform.district_measures(batch.where(is_district), file_column)
    return means.unionByName(batch.where(~is_district).select(means.columns))


def ingest_facts(
    inbox: str, warehouse: Warehouse, crosswalks: conform.Crosswalks, run_config: Run
) -> StreamingQuery:
    """Load incoming daily ``hourly_feed``, ``noise_feed`` and ``district_responses`` files as facts, exactly once.

    All feeds share one query, so the warehouse has a single writer. Invalid facts are quarantined.
    """
    spark = warehouse.spark
    hourly = conform.hourly_measures(
        feeds.parse_hourly_keys(read_inbox_stream(spark, inbox, "hourly_feed"))
    )
    noise = conform.noise_measures(
        feeds.parse_noise_lines(read_inbox_stream(spark, inbox, "noise_feed"))
    )
    district = feeds.parse_district_hours(
        read_inbox_stream(spark, inbox, "district_responses")
    ).withColumn("feed", lit("district"))

    def load_batch(batch: DataFrame, batch_id: str) -> None:
        warehouse.load(
            crosswalks.facts(_extract_measures(materialize(batch), "file_date")),
            batch_id,
            Mode.QUARANTINE,
        )

    return run_config.start(
        union_all([hourly, noise, district], ragged=True), load_batch
    )


def _daily_batch_id(feed: str, day: Column) -> Column:
    """Return the warehouse batch ID for one landed day of one feed."""
    return concat(lit(f"{feed}/"), day)


def _to_coded_measures(files: DatePartitionedFiles, raw_rows: DataFrame) -> DataFrame:
    """Convert raw rows to coded measures with their ``batch`` ID. Hourly district rows are aggregated by day later."""
    rows = raw_rows.withColumns(
        {
            "feed": lit(files.name),
            "batch": _daily_batch_id(files.name, col(files.label)),
        }
    )
    if files.name in HOURLY_FEEDS:
        rows = feeds.with_measure_date(rows)
    return (
        rows
        if files.name == "district"
        else conform.coded_measures(files.name, rows, "batch")
    )


def _read_landing_streams(
    spark: SparkSession, files: DatePartitionedFiles
) -> list[DataFrame]:
    """Return a feed's row stream and a stream of one marker per file, with no ``feed``, to detect empty files."""
    folder = f"{files.zone}/{files.name}"
    # A file goes missing if its day has since been landed again; the next batch then replaces that day.
    options = files.dialect.reader_options() | {
        "pathGlobFilter": "*.csv",
        "ignoreMissingFiles": True,
    }
    rows = read_file_stream(spark, folder, files.schema, "csv", **options)
    with_dates = rows.withColumn(
        files.label, extract_date_from_path("_metadata.file_path")
    )
    file_markers = read_path_stream(spark, folder, "*.csv").select(
        _daily_batch_id(files.name, extract_date_from_path("path")).alias("batch")
    )
    return [_to_coded_measures(files, with_dates), file_markers]


def sync_raw_zone(
    raw_dir: str, warehouse: Warehouse, crosswalks: conform.Crosswalks, run_config: Run
) -> StreamingQuery:
    """Keep the warehouse in sync with the daily files that the landing jobs write. Use instead of the weekly load.

    A new day appends its facts. A day that is landed again, even if empty, replaces only the facts and quarantined
    rows of its previous file. The load is therefore idempotent across restarts and replayed batches.
    """
    files_by_feed = {feed: raw_files(warehouse.spark, raw_dir, feed) for feed in FEEDS}

    def load_batch(batch: DataFrame, _: str) -> None:
        batch = materialize(batch.where(col("batch").isNotNull()))
        row_counts = dict(batch.groupBy("batch").agg(F.count("feed")).collect())
        days_without_rows = defaultdict(list)
        for batch_id in (
            batch_id for batch_id, count in row_counts.items() if not count
        ):
            feed, day = batch_id.split("/")
            days_without_rows[feed].append(date.fromisoformat(day))
        # A file's marker and rows can be one micro-batch apart, so re-read the raw zone to confirm that a day is empty.
        reloaded = [
            _to_coded_measures(files_by_feed[feed], files_by_feed[feed].read(days))
            for feed, days in days_without_rows.items()
        ]
        if row_counts:
            measures = _extract_measures(
                union_all([batch, *reloaded], ragged=True), "batch"
            )
            warehouse.restate(crosswalks.facts(measures, "batch"), row_counts)

    streams = [
        stream
        for files in files_by_feed.values()
        for stream in _read_landing_streams(warehouse.spark, files)
    ]
    return run_config.start(union_all(streams, ragged=True), load_batch)


def read_facts_by_file(warehouse: Warehouse) -> DataFrame:
    """Return the facts written by `sync_raw_zone`, each with the ``feed`` and ``file_date`` of its raw file."""
    feed, day = (split_part("batch", lit("/"), lit(part)) for part in (1, 2))
    facts = warehouse.facts(with_batch=True).where(feed.isin(*FEEDS))
    lineage_columns = feed.alias("feed"), day.try_cast("date").alias("file_date")
    return facts.select(
        "measure_id",
        *lineage_columns,
        "metric_id",
        "station_id",
        "measure",
        "measure_date",
    )
