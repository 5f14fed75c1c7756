"""Read input tables from a directory containing one Parquet file or subdirectory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cityvane.schemas import TABLES
from cityvane.sources.files import FileSystem

# Minimum input size per task for parse-heavy queries, and Spark's minimum split size for file scans.
_PARSE_BYTES_PER_TASK = 64 << 10
_SCAN_BYTES_PER_TASK = 4 << 20


def spread(df: DataFrame) -> DataFrame:
    """Repartition a Parquet scan if it has so few row groups that most cores would be idle.

    Useful before expensive parsing. Large inputs are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    paths = df.inputFiles()
    if 3 * len(paths) >= cores:
        return df
    fs = FileSystem(df.sparkSession)
    total_bytes = sum(map(fs.size, paths))
    target_partitions = min(cores, total_bytes // _PARSE_BYTES_PER_TASK)
    scan_parallelism = min(
        sum(map(fs.row_groups, paths)), len(paths) + total_bytes // _SCAN_BYTES_PER_TASK
    )
    return (
        df.repartition(target_partitions)
        if 3 * scan_parallelism < target_partitions
        else df
    )


@dataclass(frozen=True)
class Tables:
    """Table reader: ``tables["fact_measure"]`` scans ``<folder>/fact_measure.parquet`` with its declared schema."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def for_parsing(self, name: str) -> DataFrame:
        """Read a table for a parse-heavy query, repartitioning it with `spread` if needed."""
        return spread(self[name])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
