"""Shared streaming utilities: file sources and a sink that writes each batch exactly once.

Feeds arrive days late and no data may be dropped, so no job uses a watermark. When the key space is small or
fixed, Spark's state store holds the running aggregate. When it grows daily, the target table
serves as the state and each batch rewrites only the affected days.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cityvane.schemas import TABLES
from cityvane.sources.files import FileSystem

_FILE_OPTIONS = {
    "recursiveFileLookup": True,
    # Spark would otherwise ignore a file that is copied in with a modification time over a week old.
    "maxFileAge": "36500d",
}

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_MIN_STATE_PARTITIONS = 8
_KEYS_PER_STATE_PARTITION = 250_000


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str,
    **options: str,
) -> DataFrame:
    """Stream rows from files anywhere under ``folder``, creating the folder if it does not exist.

    Files must be immutable once written, and all files for one day must appear together.
    """
    FileSystem(spark).make_folder(folder)
    return spark.readStream.options(**_FILE_OPTIONS, **options).load(
        folder, file_format, schema
    )


def read_path_stream(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Stream the ``path`` of each file under ``folder`` that matches ``pattern``, without opening the files."""
    schema = StructType.fromDDL(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return read_file_stream(
        spark,
        folder,
        schema,
        "binaryFile",
        pathGlobFilter=pattern,
        ignoreMissingFiles="true",
    ).select("path")


def read_inbox_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream Parquet files from ``<inbox>/<table>`` with `read_file_stream`, using that source table's schema."""
    return read_file_stream(spark, f"{inbox}/{table}", TABLES[table], "parquet")


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming job.

    By default the job processes all available data and stops. With ``every``, such as ``"10 minutes"``, it keeps
    triggering at that interval. Either way, restarting with the same ``checkpoint`` resumes where it stopped.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, stream: DataFrame, write_batch: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and an ID that is stable across retries."""

        def write_with_id(batch: DataFrame, epoch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch, f"stream-{query_id}#{epoch_id}")

        return self._writer(stream).foreachBatch(write_with_id).start()

    def start_stateful(
        self,
        aggregate: DataFrame,
        write_batch: Callable[[DataFrame], object],
        keys: int,
    ) -> StreamingQuery:
        """Start a streaming aggregate with roughly ``keys`` keys, passing each batch's updated rows to ``write_batch``.

        Every state partition writes files in every batch, and the partition count cannot change after the first
        start. It is therefore derived from the state size rather than taken from the session.
        """
        spark = aggregate.sparkSession
        writer = (
            self._writer(aggregate)
            .outputMode("update")
            .foreachBatch(lambda updates, _: write_batch(updates))
        )
        original_partitions = spark.conf.get(_PARTITIONS_SETTING)
        spark.conf.set(
            _PARTITIONS_SETTING,
            max(_MIN_STATE_PARTITIONS, keys // _KEYS_PER_STATE_PARTITION),
        )
        try:
            return writer.start()
        finally:
            spark.conf.set(_PARTITIONS_SETTING, original_partitions)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )
