"""Versioned Parquet tables with atomic commits.

Each write is staged in a new directory, then committed by publishing a small manifest that lists the
active directories. As a result, a failed job leaves the previous version readable, a job can read the
table it is overwriting, and any batch ID in the manifest is known to be committed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, count, lit
from pyspark.sql.types import StructType

from cityvane.session import materialize
from cityvane.sources.files import FileSystem
from cityvane.sources.tables import empty_table


@dataclass(frozen=True)
class Manifest:
    """Table snapshot metadata. Version 0 means no commits yet; ``last_write`` is the latest write's row count."""

    version: int = 0
    schema: dict | None = None
    folders: Sequence[str] = ()
    batches: Sequence[str] = ()
    last_write: int = 0
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """The output directories and row count of an uncommitted write."""

    folders: Sequence[str]
    rows: int


def _partition_value(directory: str) -> str:
    return directory.rpartition("=")[2]


class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by a non-null date column.

    Assumes a single writer; a conflicting concurrent commit fails with FileExistsError.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._files = FileSystem(spark)

    def manifest(self) -> Manifest:
        """Return the current manifest. Versions are contiguous, so exponential search finds it in few lookups."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._manifest_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        return (
            Manifest(**json.loads(self._files.first_line(self._manifest_path(version))))
            if version
            else Manifest()
        )

    def read(
        self, partitions: Collection[str] | None = None, state: Manifest | None = None
    ) -> DataFrame:
        """Read the snapshot ``state`` (the current one by default), optionally pruned to ``partitions`` (ISO dates)."""
        state = state or self.manifest()
        if state.schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        dirs = [
            name
            for name in state.folders
            if partitions is None or _partition_value(name) in partitions
        ]
        schema = StructType.fromJson(state.schema).toNullable()
        return (
            self._scan(schema, dirs).select(*schema.names)
            if dirs
            else empty_table(self.spark, schema)
        )

    def without(
        self, state: Manifest, delete_condition: Column
    ) -> tuple[Manifest, DataFrame]:
        """Prepare a copy-on-write delete of the rows matching ``delete_condition``.

        Returns ``state`` without the affected directories, and their remaining rows, which must be rewritten.
        """
        affected_dirs = set()
        if state.folders:
            segments = (
                concat(lit(f"{column}="), column)
                for column in ("write", self.partition_by)
                if column
            )
            matched_df = self._scan(
                StructType.fromJson(state.schema), state.folders
            ).where(delete_condition)
            affected_dirs = {
                row[0]
                for row in matched_df.select(concat_ws("/", *segments))
                .distinct()
                .collect()
            }
        retained_df = self.read(
            state=replace(state, folders=sorted(affected_dirs))
        ).where(~delete_condition)
        return (
            replace(
                state,
                folders=[name for name in state.folders if name not in affected_dirs],
            ),
            retained_df,
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. They are dates, so the result stays small."""
        return {
            row[0]
            for row in df.select(col(self.partition_by).cast("string"))
            .distinct()
            .collect()
        }

    def arrange(self, df: DataFrame, *sort_columns: str) -> DataFrame:
        """Rebalance ``df`` by the partition column, if any, and sort within partitions to enable data skipping."""
        if not self.partition_by:
            return df
        return df.hint("rebalance", self.partition_by).sortWithinPartitions(
            self.partition_by, *sort_columns
        )

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write ``df`` to new directories that are not visible to readers until committed."""
        write_dir = f"write=w{uuid.uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        observed_df.write.parquet(
            f"{self.path}/{write_dir}", partitionBy=self.partition_by
        )
        return StagedWrite(self._folders(write_dir), observation.get["rows"])

    def commit(self, state: Manifest, batch_id: str | None = None) -> None:
        """Commit ``state``, an updated copy of the current manifest, as the next version and record ``batch_id``.

        For IDs of the form ``<stream>#<number>``, only the latest per stream is kept, as no other can be replayed.
        """
        batches = state.batches
        if batch_id is not None:
            batches = [
                *(
                    name
                    for name in batches
                    if name.partition("#")[0] != batch_id.partition("#")[0]
                ),
                batch_id,
            ]
        state = replace(state, version=state.version + 1, batches=batches)
        self._files.publish(
            self._manifest_path(state.version), json.dumps(asdict(state))
        )

    def reset(self, schema: StructType) -> None:
        """Truncate the table and set its schema."""
        self.commit(Manifest(self.manifest().version, schema.jsonValue()))

    def ensure(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if self.manifest().schema is None:
            self.reset(schema)

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        return self._store(Manifest(self.manifest().version), df)

    def append(self, df: DataFrame, batch_id: str | None = None) -> int:
        """Append ``df`` unless ``batch_id`` is already committed, and return the number of rows written."""
        base = self.manifest()
        return 0 if batch_id in base.batches else self._store(base, df, batch_id)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: str | None = None,
    ) -> None:
        """Write ``merge_fn(existing_df, changes_df)`` unless ``batch_id`` is already committed.

        Only the partitions present in ``changes_df`` are read and rewritten, so the cost of a merge
        scales with the size of the change rather than the table's history.
        """
        base = self.manifest()
        if batch_id in base.batches:
            return
        affected_partitions, unchanged_dirs = None, []
        if self.partition_by and base.folders:
            changes_df = materialize(changes_df)
            affected_partitions = self.partitions_of(changes_df)
            unchanged_dirs = [
                name
                for name in base.folders
                if _partition_value(name) not in affected_partitions
            ]
        merged_df = merge_fn(
            self.read(affected_partitions) if base.schema else changes_df.limit(0),
            changes_df,
        )
        self._store(replace(base, folders=unchanged_dirs), merged_df, batch_id)

    def superseded(self) -> list[str]:
        """List directories not in the current manifest. A retention job may delete them once no job is running."""
        active_dirs = set(self.manifest().folders)
        return [
            f"{self.path}/{name}"
            for name in self._folders("write=*")
            if name not in active_dirs
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:012d}.json"

    def _scan(self, schema: StructType, dirs: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{name}" for name in dirs))

    def _store(self, base: Manifest, df: DataFrame, batch_id: str | None = None) -> int:
        staged = self.stage(self.arrange(df))
        dirs = [*base.folders, *staged.folders]
        self.commit(
            replace(
                base, schema=df.schema.jsonValue(), folders=dirs, last_write=staged.rows
            ),
            batch_id,
        )
        return staged.rows

    def _folders(self, write_pattern: str) -> list[str]:
        globs = (
            [write_pattern, f"{self.partition_by}=*"]
            if self.partition_by
            else [write_pattern]
        )
        return [
            "/".join(path.split("/")[-len(globs) :])
            for path in self._files.glob("/".join([self.path, *globs]))
        ]
