"""Basic data profiling for any table: value counts, missing values and head/tail previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_if, desc, lit, row_number


def value_counts(df: DataFrame, column: str, by: str) -> DataFrame:
    """Count each non-null value of a categorical column per ``by`` group. ``place`` ranks by descending count."""
    counts = (
        df.groupBy(by, column)
        .agg(count("*").alias("row_count"))
        .where(col(column).isNotNull())
    )
    return counts.withColumn(
        "place",
        row_number().over(Window.partitionBy(by).orderBy(desc("row_count"), column)),
    )


def count_missing_values(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Count null or empty values per ``by`` group and column, omitting zero counts."""
    counts = df.groupBy(by).agg(
        count("*").alias("total_rows"),
        *(count_if(col(name).cast("string") != "").alias(name) for name in columns),
    )
    unpivoted = counts.unpivot(
        [by, "total_rows"], list(columns), "column_name", "filled"
    )
    missing = (col("total_rows") - col("filled")).alias("missing")
    return unpivoted.select(by, "column_name", missing, "total_rows").where(
        col("missing") > 0
    )


def preview(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    """Return the first and last ``num_rows`` rows by ``order_by``, labelled in ``side``, without a full sort."""
    head = df.orderBy(order_by).limit(num_rows).select(lit("head").alias("side"), "*")
    tail = (
        df.orderBy(desc(order_by))
        .limit(num_rows)
        .select(lit("tail").alias("side"), "*")
    )
    return head.unionByName(tail)
