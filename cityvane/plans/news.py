"""Ingestion and analysis queries for scraped pages and the news collection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from cityvane.jobs.collection import NewsCollection
from cityvane.jobs.landing import land_news
from cityvane.operators import headlines, news, sketches
from cityvane.plans import sql
from cityvane.session import new_scratch_path
from cityvane.sources.tables import Tables
from cityvane.sources.zones import raw_files


def _load_landed_articles(tables: Tables) -> DataFrame:
    return tables["news_landed"].withColumnRenamed("file_date", "news_date")


def headline_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the linked headlines from all stored front pages, with the date parsed from each link."""
    headlines_df = headlines.extract_headlines(Tables(spark, data_dir)["news_pages"])
    return headlines_df.select(
        "fetch_id", "headline_no", "journal", "run_date", "title", "link", "link_date"
    )


def headline_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long and how widely each story appeared on the front pages, and whether its headline changed."""
    return headlines.compute_story_lifetimes(
        headlines.extract_headlines(Tables(spark, data_dir)["news_pages"])
    )


def news_daily_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each run's new headlines and their descriptions in the raw zone and return its contents."""
    raw_dir = new_scratch_path(spark, "raw")
    land_news(Tables(spark, data_dir)["news_pages"], raw_dir)
    return raw_files(spark, raw_dir, "news").read()


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages that were requested, succeeded on retry or failed in each nightly scrape."""
    return headlines.summarize_fetch_outcomes(Tables(spark, data_dir)["news_pages"])


FETCH_OUTCOMES_SQL = """
SELECT run_date, journal, page_kind, count(*) AS requests, count(DISTINCT url) AS urls,
       count(DISTINCT url) FILTER (last_failed) AS failed_urls,
       count(DISTINCT url) FILTER (failed AND NOT last_failed) AS recovered_urls,
       count(*) - count(http_status) AS timeouts
FROM (SELECT *, http_status IS DISTINCT FROM 200 AS failed,
             first(failed) OVER (PARTITION BY run_date, journal, page_kind, url ORDER BY fetch_id DESC) AS last_failed
      FROM news_pages)
GROUP BY run_date, journal, page_kind
"""


def failed_front_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the front pages that failed after all retries, leaving that town's headlines missing from the run."""
    return headlines.failed_front_pages(Tables(spark, data_dir)["news_pages"])


FAILED_FRONT_PAGES_SQL = """
SELECT run_date AS file_date, url, fetch_id, journal, http_status FROM news_pages WHERE page_kind = 'front'
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY run_date, url) AND http_status IS DISTINCT FROM 200
"""


def news_find(
    spark: SparkSession,
    data_dir: str,
    where: Column | str | None = None,
    include: Sequence[str] = (),
    exclude: Sequence[str] | None = None,
) -> DataFrame:
    """Return the stored documents matching a filter. Large fields are excluded unless a projection is given."""
    if exclude is None:
        exclude = () if include else ("_id", "journal", "link", "description")
    return news.find(Tables(spark, data_dir)["news_store"], where, include, exclude)


NEWS_FIND_SQL = "SELECT title, news_date, sentiment FROM news_store"


def news_upsert_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed title as an insert or an update without modifying the collection."""
    tables = Tables(spark, data_dir)
    return news.preview_upsert(tables["news_store"], tables["news_landed"])


NEWS_UPSERT_DRY_RUN_SQL = """
SELECT l.title, CASE WHEN s.title IS NULL THEN 'insert' ELSE 'update' END AS action, count(*) AS incoming_rows,
       news_date AS stored_date
FROM news_landed l LEFT JOIN news_store s ON s.title = l.title WHERE l.title IS NOT NULL GROUP BY ALL
"""


def news_upsert_new_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed articles, which add an author field but lack a sentiment score, and return the collection."""
    tables = Tables(spark, data_dir)
    collection = NewsCollection(spark, new_scratch_path(spark, "collection"))
    collection.create(tables["news_store"])
    collection.upsert(_load_landed_articles(tables), "landed")
    return collection.documents()


NEWS_UPSERT_NEW_FIELD_SQL = sql.upserted(
    "(SELECT *, file_date AS news_date FROM news_landed)",
    ["link", "description", "journal", "news_date", "sentiment", "autor"],
    order="news_date, journal, link, description, autor",
)


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles shared by different articles, which would overwrite each other on upsert."""
    tables = Tables(spark, data_dir)
    return news.find_title_collisions(
        tables["news_store"], _load_landed_articles(tables)
    )


TITLE_COLLISIONS_SQL = """
SELECT title, count(DISTINCT link) AS links, count(DISTINCT journal) AS journals, count(*) AS row_count,
       min(news_date) AS first_date, max(news_date) AS last_date
FROM (SELECT title, link, journal, news_date FROM news_store
      UNION ALL SELECT title, link, journal, file_date FROM news_landed)
WHERE title IS NOT NULL GROUP BY title HAVING links >= 2
"""


def approx_recurring_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use approximate counts to find frequent boilerplate titles that repeatedly overwrite the same document."""
    return sketches.find_frequent_titles(Tables(spark, data_dir)["news_landed"])


def news_sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment per newspaper and day, with the most negative and most positive headlines."""
    return news.aggregate_daily_sentiment(Tables(spark, data_dir)["news_store"])


NEWS_SENTIMENT_BY_DAY_SQL = """
SELECT news_date, journal, count(*) AS articles, count(*) FILTER (score > 0) AS positive,
       count(*) FILTER (score < 0) AS negative, avg(score) AS mean_sentiment,
       first(title ORDER BY score, title) FILTER (score IS NOT NULL) AS worst_title,
       first(title ORDER BY score DESC, title) FILTER (score IS NOT NULL) AS best_title
FROM (SELECT *, CASE WHEN NOT isnan(sentiment) THEN sentiment END AS score FROM news_store)
GROUP BY news_date, journal
"""
