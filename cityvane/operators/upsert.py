"""Field-level upsert of a batch of documents into a keyed collection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, lit, struct, when


def get_last_non_null_values(
    batch: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return one row per key with the last non-null value of each field, ordered by ``order_by``.

    Nulls sort first. For a field not in ``order_by``, remaining ties are broken by the field's own value. This
    is a regular aggregation, so rows with a hot key are partially aggregated before the shuffle.
    """

    def last_non_null(field: str) -> Column:
        sort_keys = order_by[: order_by.index(field)] if field in order_by else order_by
        return F.max(when(col(field).isNotNull(), struct(*sort_keys, field)))[
            field
        ].alias(field)

    return batch.groupBy(key).agg(
        *(last_non_null(field) for field in batch.columns if field != key)
    )


def upsert(
    stored: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate ``batch`` with `get_last_non_null_values` and merge it into ``stored``. Keys must be non-null.

    Nulls never overwrite stored values, and the output schema is the union of both input schemas.
    """

    def merge_field(field: str) -> Column:
        aliases = [
            alias
            for alias, df in (("batch", batch), ("stored", stored))
            if field in df.columns
        ]
        return coalesce(*(col(f"{alias}.{field}") for alias in aliases)).alias(field)

    fields = [
        field for field in dict.fromkeys(stored.columns + batch.columns) if field != key
    ]
    joined = stored.alias("stored").join(
        get_last_non_null_values(batch, key, order_by).alias("batch"), key, "full"
    )
    return joined.select(key, *map(merge_field, fields))


def classify_changes(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Label each key in the result of an `upsert` with its ``change``: inserted, updated or kept."""
    tagged_keys = stored.select(key, lit(True).alias("is_stored")).union(
        batch.select(key, lit(False))
    )
    change = (
        when(bool_and("is_stored"), "kept")
        .when(bool_or("is_stored"), "updated")
        .otherwise("inserted")
    )
    return tagged_keys.groupBy(key).agg(change.alias("change"))
