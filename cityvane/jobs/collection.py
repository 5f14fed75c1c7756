"""Storage for the news collection, with one document per exact title.

Titles recur at random across the whole history, so a merge cannot use partition pruning. Instead the collection
has two tables: a large base, and a patch that holds the full latest version of each document changed since.
A batch rewrites only the patch, and the two are compacted into a new base once the patch exceeds a size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, struct, to_json, xxhash64

from cityvane.operators.joins import union_all
from cityvane.operators.upsert import upsert
from cityvane.schemas import text_schema
from cityvane.session import run_concurrently
from cityvane.sources.files import FileSystem, base_name
from cityvane.sources.versioned import VersionedTable

# Sort order for rows with the same title in a batch; later rows take precedence.
PRECEDENCE = ("news_date", "journal", "link", "description")

_UNTITLED_SCHEMA = text_schema("batch", "article")


def _apply_patch(base_df: DataFrame, patch: VersionedTable) -> DataFrame:
    if patch.manifest().schema is None:
        return base_df
    patch_df = patch.read()
    return union_all(
        [base_df.join(patch_df, "title", "left_anti"), patch_df], ragged=True
    )


class NewsCollection:
    """News collection stored at ``path``. It remains readable during a merge, even if the merge fails.

    ``patch_share`` is the maximum size of the patch as a fraction of the base.
    """

    def __init__(
        self, spark: SparkSession, path: str, patch_share: float = 0.1
    ) -> None:
        self.spark = spark
        self._path = path
        self._patch_share = patch_share
        self._base = VersionedTable(spark, f"{path}/base")
        self._untitled = VersionedTable(spark, f"{path}/untitled")

    def documents(self) -> DataFrame:
        """Return all documents, with every column seen in any batch. Filters are pushed down to both tables."""
        return _apply_patch(*self._layers())

    def untitled(self) -> DataFrame:
        """Return the articles rejected for a missing title, as JSON, with their ``batch``."""
        return self._untitled.read()

    def superseded(self) -> list[str]:
        """List the directories of superseded base and patch versions, for a retention job."""
        _, patch = self._layers()
        patch_dirs = FileSystem(self.spark).glob(f"{self._path}/patches/*")
        compacted_dirs = [
            path for path in patch_dirs if base_name(path) != base_name(patch.path)
        ]
        return [
            *self._base.superseded(),
            *compacted_dirs,
            *patch.superseded(),
            *self._untitled.superseded(),
        ]

    def create(self, documents_df: DataFrame) -> None:
        """Initialize the collection from existing documents. If not called, the first upsert initializes it."""
        self._base.replace(documents_df)
        self._untitled.reset(_UNTITLED_SCHEMA)

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Insert new titles and update existing ones with incoming non-null fields. This operation is idempotent."""
        self._base.ensure(df.schema)
        self._untitled.ensure(_UNTITLED_SCHEMA)
        has_title = col("title").isNotNull()
        titled_count, untitled_count = df.agg(
            count_if(has_title), count_if(~has_title)
        ).first()
        untitled_df = (
            df.where(~has_title)
            .select(lit(batch_id), to_json(struct("*")))
            .toDF(*_UNTITLED_SCHEMA.names)
        )
        steps = [lambda: self._merge(df.where(has_title), titled_count)]
        if untitled_count:
            steps.append(lambda: self._untitled.append(untitled_df, batch_id))
        run_concurrently(self.spark, *steps)

    def _layers(self) -> tuple[DataFrame, VersionedTable]:
        """Return the base and its patch. A patch is tied to one base version, so compaction is a single commit."""
        manifest = self._base.manifest()
        return self._base.read(state=manifest), VersionedTable(
            self.spark, f"{self._path}/patches/{manifest.version}"
        )

    def _merge(self, updates_df: DataFrame, row_count: int) -> None:
        base_df, patch = self._layers()
        target = self._base
        if (
            patch.manifest().last_write + row_count
            <= self._patch_share * self._base.manifest().last_write
        ):
            # Hash the join keys to keep them small enough to broadcast; a collision only copies a document unchanged.
            hashes_df = updates_df.select(xxhash64("title").alias("wanted")).distinct()
            base_df = base_df.join(
                hashes_df, xxhash64("title") == col("wanted"), "left_semi"
            )
            target = patch
        order_by = [field for field in PRECEDENCE if field in updates_df.columns]
        target.replace(
            upsert(_apply_patch(base_df, patch), updates_df, "title", order_by)
        )
