"""Streaming news jobs that assemble stories from incoming pages and upsert incoming articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from cityvane.functions.calendar import extract_date_from_path
from cityvane.functions.links import JOURNALS, LinkRules
from cityvane.jobs.collection import NewsCollection
from cityvane.operators import headlines
from cityvane.operators.joins import union_all
from cityvane.operators.sentiment import Classifier, score_titles
from cityvane.schemas import ARTICLE_FIELDS, LANDED_NEWS
from cityvane.session import materialize
from cityvane.sources.versioned import VersionedTable
from cityvane.streaming.runner import Run, read_inbox_stream, read_file_stream


def upsert_articles(
    raw_dir: str, collection: NewsCollection, classifier: Classifier, run_config: Run
) -> StreamingQuery:
    """Score the daily articles that land in the raw zone and upsert them into the collection in date order."""
    raw_news = read_file_stream(
        collection.spark,
        f"{raw_dir}/news",
        LANDED_NEWS,
        "json",
        pathGlobFilter="*.json",
        mode="FAILFAST",
    )
    articles = raw_news.select(
        *ARTICLE_FIELDS,
        extract_date_from_path("_metadata.file_path").alias("news_date"),
    )

    def upsert_batch(batch: DataFrame, batch_id: str) -> None:
        collection.upsert(materialize(score_titles(batch, classifier)), batch_id)

    return run_config.start(articles, upsert_batch)


def _merge_story_parts(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return (
        stored.unionByName(arrived)
        .groupBy("run_date", "link")
        .agg(F.min("headline").alias("headline"), F.max("article").alias("article"))
    )


class Stories:
    """Headlines matched with their article pages, regardless of arrival order.

    Both parts are upserted by run date and link, keeping the earliest occurrence of the headline and
    the latest fetch of the article. This avoids a stream-stream join, so a lead story that appears on
    many pages stays one row and unmatched parts never expire.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, partition_by="run_date")

    def follow(
        self, inbox: str, run_config: Run, rules: LinkRules = JOURNALS
    ) -> StreamingQuery:
        """Merge incoming ``news_pages`` into the table."""
        pages = read_inbox_stream(self._table.spark, inbox, "news_pages")
        headline = struct("fetch_id", "headline_no", "journal", "title").alias(
            "headline"
        )
        article = struct("fetch_id", "description").alias("article")
        story_parts = [
            headlines.filter_published_on_run_date(
                headlines.extract_headlines(pages, rules)
            ).select("run_date", "link", headline),
            headlines.extract_descriptions(pages).select("run_date", "link", article),
        ]
        updates = union_all(story_parts, ragged=True)
        self._table.ensure(updates.schema)
        return run_config.start(
            updates,
            lambda batch, batch_id: self._table.merge(
                batch, _merge_story_parts, batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return the stories that have a headline. The description is null until the article arrives."""
        stories = self._table.read().where(col("headline").isNotNull())
        return stories.select(
            "run_date",
            "link",
            "headline.journal",
            "headline.title",
            "article.description",
        )
