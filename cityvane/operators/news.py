"""Queries on the news collection, which stores one document per exact title."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from cityvane.functions.numeric import nan_to_null


def find(
    documents: DataFrame,
    where: Column | str | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Filter documents by ``where``, then select the ``include`` fields or drop the ``exclude`` fields.

    Unknown fields are ignored because the collection's schema evolves over time.
    """
    if include and exclude:
        raise ValueError("Give fields to include or fields to exclude, not both")
    matches = documents if where is None else documents.where(where)
    return (
        matches.select([name for name in include if name in matches.columns])
        if include
        else matches.drop(*exclude)
    )


def preview_upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Dry-run an upsert, reporting whether each title in ``batch`` would be inserted or updated."""
    incoming = (
        batch.where(col("title").isNotNull())
        .groupBy("title")
        .agg(count("*").alias("incoming_rows"))
    )
    existing = stored.select(
        "title", lit("update").alias("action"), col("news_date").alias("stored_date")
    )
    return (
        incoming.join(existing, "title", "left")
        .fillna({"action": "insert"})
        .select("title", "action", "incoming_rows", "stored_date")
    )


def find_title_collisions(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Find titles with multiple distinct links, whose articles would overwrite each other in an upsert."""
    columns = ["title", "link", "journal", "news_date"]
    combined = (
        stored.select(columns)
        .unionByName(batch.select(columns))
        .where(col("title").isNotNull())
    )
    title_stats = combined.groupBy("title").agg(
        count_distinct("link").alias("links"),
        count_distinct("journal").alias("journals"),
        count("*").alias("row_count"),
        F.min("news_date").alias("first_date"),
        F.max("news_date").alias("last_date"),
    )
    return title_stats.where(col("links") > 1)


def aggregate_daily_sentiment(documents: DataFrame) -> DataFrame:
    """Aggregate sentiment per day and newspaper, including the lowest- and highest-scoring titles."""
    score = nan_to_null("sentiment")

    def first_title_by(sort_key: Column) -> Column:
        return F.min(when(score.isNotNull(), struct(sort_key, "title")))["title"]

    return documents.groupBy("news_date", "journal").agg(
        count("*").alias("articles"),
        count_if(score > 0).alias("positive"),
        count_if(score < 0).alias("negative"),
        avg(score).alias("mean_sentiment"),
        first_title_by(score).alias("worst_title"),
        first_title_by(-score).alias("best_title"),
    )
