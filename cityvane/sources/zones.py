"""Read and write the raw zone (partitioned by feed and day) and the rich zone (partitioned by week).

Jobs write ``<zone>/<name>/<label>=YYYY_MM_DD/part-*``. Readers also accept single files delivered to the
zone by external tools as ``<name>_YYYY_MM_DD.csv`` or ``.json``, the latter containing one JSON array.
Available dates are discovered from the file listing alone, and only the requested dates are read.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructField, StructType

from cityvane import schemas
from cityvane.functions import calendar
from cityvane.functions.text import parse_columns
from cityvane.sources.delimited import SOURCE_FILE, Dialect, read_by_header
from cityvane.sources.files import FileSystem, base_name
from cityvane.sources.tables import empty_table

# Suffixed with a feed name, this setting overrides the filename prefix of that feed's external files.
PREFIX_SETTING = "spark.cityvane.prefix"

# Set to true if external CSV files contain quoted line breaks. Each file is then read by a single task.
QUOTED_BREAKS_SETTING = "spark.cityvane.quotedBreaks"

# Part files may contain arbitrary text, so they are not splittable. Cap their size to suit a single task instead.
ZONE_DIALECT = Dialect(
    quoted_breaks=True, keeps_empty=True, headers={"time": "obs_time"}
)
ROWS_PER_PART = 250_000

# Dataset name -> (date partition column, file format, schema, optional dialect override).
_RAW_DATASETS = {
    "air": ("file_date", "csv", schemas.LANDED_HOURLY),
    "weather": ("file_date", "csv", schemas.LANDED_HOURLY),
    "noise": ("measure_date", "csv", schemas.LANDED_NOISE),
    "district": ("file_date", "csv", schemas.LANDED_DISTRICT),
    "news": ("file_date", "json", schemas.LANDED_NEWS),
    "pages": ("run_date", "json", schemas.FETCHED_PAGES),
    "failed_pages": ("run_date", "json", schemas.FAILED_PAGES),
    "failed_districts": ("file_date", "json", schemas.FAILED_DISTRICTS),
    "failed_front_pages": ("file_date", "json", schemas.FAILED_FRONT_PAGES),
}
_RICH_DATASETS = {
    "facts": (
        "week_end",
        "csv",
        schemas.WEEKLY_FACTS,
        replace(ZONE_DIALECT, quoted_breaks=False),
    ),
    "scored_news": ("week_end", "json", schemas.SCORED_NEWS),
}


@dataclass(frozen=True)
class DatePartitionedFiles:
    """A date-partitioned dataset in a zone. ``label`` is the name of the partition column."""

    spark: SparkSession
    zone: str
    name: str
    label: str
    format: str
    schema: StructType
    dialect: Dialect = ZONE_DIALECT
    rows_per_part: int = ROWS_PER_PART

    def with_text_fields(self, columns: Sequence[str]) -> DatePartitionedFiles:
        """Return a copy with additional string columns in its schema."""
        return replace(
            self, schema=StructType([*self.schema, *schemas.text_schema(*columns)])
        )

    def without(self, column: str) -> DatePartitionedFiles:
        """Return a copy with ``column`` removed from its schema, so the files need not contain it."""
        return replace(
            self,
            schema=StructType([field for field in self.schema if field.name != column]),
        )

    def days(self) -> list[date]:
        """Return the dates that have a partition or an external file, in ascending order."""
        return sorted({*self._folders().values(), *self._dropped_files().values()})

    def write(
        self, df: DataFrame, day: date | None = None, in_day_order: bool = False
    ) -> int:
        """Overwrite only the date partitions present in ``df`` and return the number of rows written.

        If ``day`` is given, all rows go to that partition, which is overwritten even if ``df`` is empty. Otherwise
        rows are rebalanced by date, unless ``in_day_order`` marks them as already ordered. Large partitions are
        written by multiple tasks, and a partition is replaced only after the job succeeds.
        """
        if day:
            df = df.withColumn(self.label, lit(day))
        elif not in_day_order:
            df = df.hint("rebalance", self.label)
        observation = Observation()
        output_df = df.select(
            calendar.file_stamp(self.label).alias(self.label), *self.schema.names
        )
        writer = self._writer(output_df.observe(observation, count("*").alias("rows")))
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(self.label).save(
            f"{self.zone}/{self.name}"
        )
        row_count = observation.get["rows"]
        if day and not row_count:
            partition_dir = (
                f"{self.zone}/{self.name}/{self.label}={calendar.format_file_date(day)}"
            )
            self._writer(empty_table(self.spark, self.schema)).save(partition_dir)
        return row_count

    def read(
        self, days: Collection[date] | None = None, required: bool = False
    ) -> DataFrame:
        """Read ``days`` (all by default), skipping missing dates. If ``required``, at least one must exist."""
        partition_dirs, external_files = (
            [path for path, day in listing.items() if days is None or day in days]
            for listing in (self._folders(), self._dropped_files())
        )
        if not partition_dirs and not external_files:
            if required:
                raise FileNotFoundError(
                    f"No {self.name} file in {self.zone} for {', '.join(map(str, days or ()))}"
                )
            return empty_table(
                self.spark,
                StructType([StructField(self.label, schemas.DAY), *self.schema]),
            )
        scans = (
            self._scan_json(partition_dirs, external_files)
            if self.format == "json"
            else self._scan_csv(partition_dirs, external_files)
        )
        df = reduce(DataFrame.unionByName, scans)
        return df.select(
            calendar.extract_date_from_path(SOURCE_FILE).alias(self.label),
            *self.schema.names,
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = self.dialect.options() if self.format == "csv" else {}
        return (
            df.write.mode("overwrite")
            .format(self.format)
            .options(**options, maxRecordsPerFile=self.rows_per_part)
        )

    def _listing(self, pattern: str) -> dict[str, date]:
        dates = {
            path: calendar.extract_date_from_name(base_name(path))
            for path in FileSystem(self.spark).glob(pattern)
        }
        return {path: day for path, day in dates.items() if day}

    def _folders(self) -> dict[str, date]:
        return self._listing(f"{self.zone}/{self.name}/{self.label}=*")

    def _dropped_files(self) -> dict[str, date]:
        prefix = self.spark.conf.get(f"{PREFIX_SETTING}.{self.name}", self.name)
        return self._listing(f"{self.zone}/{prefix}_[0-9]*.{self.format}")

    def _scan_csv(
        self, partition_dirs: list[str], external_files: list[str]
    ) -> list[DataFrame]:
        scans = []
        if partition_dirs:
            dir_names = ",".join(map(base_name, partition_dirs))
            part_files = FileSystem(self.spark).glob(
                f"{self.zone}/{self.name}/{{{dir_names}}}/[!._]*.csv"
            )
            scans.append(
                read_by_header(self.spark, part_files, self.schema, self.dialect)
            )
        if external_files:
            dialect = replace(
                self.dialect,
                quoted_breaks=self.spark.conf.get(QUOTED_BREAKS_SETTING, None)
                == "true",
            )
            raw_df = read_by_header(
                self.spark,
                external_files,
                schemas.text_schema(*self.schema.names),
                dialect,
            )
            scans.append(parse_columns(raw_df, self.schema))
        return scans

    def _scan_json(
        self, partition_dirs: list[str], external_files: list[str]
    ) -> list[DataFrame]:
        return [
            self.spark.read.schema(self.schema)
            .json(paths, multiLine=multiline, pathGlobFilter="*.json", mode="FAILFAST")
            .withColumn(SOURCE_FILE, col("_metadata.file_path"))
            for paths, multiline in ((partition_dirs, False), (external_files, True))
            if paths
        ]


def raw_files(spark: SparkSession, raw_dir: str, name: str) -> DatePartitionedFiles:
    """Return the daily raw-zone dataset for a feed or its failure report."""
    return DatePartitionedFiles(spark, raw_dir, name, *_RAW_DATASETS[name])


def rich_files(spark: SparkSession, rich_dir: str, name: str) -> DatePartitionedFiles:
    """Return the weekly rich-zone dataset ``facts`` or ``scored_news``."""
    return DatePartitionedFiles(spark, rich_dir, name, *_RICH_DATASETS[name])
