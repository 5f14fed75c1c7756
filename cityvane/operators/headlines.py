"""Extract headlines and articles from the scraper's fetch log.

Headings are extracted in the task that reads each page, so the page HTML is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    posexplode_outer,
    struct,
    transform,
    when,
)

from cityvane.functions import markup
from cityvane.functions.columns import evaluate_once
from cityvane.functions.links import JOURNALS, LinkRules, link_date
from cityvane.operators.joins import join_summary

HTTP_OK = 200

# Placeholder descriptions for articles whose page has no heading or could not be fetched.
NO_DESCRIPTION = "No description found."
FETCH_ERROR = "Error: Unable to fetch the webpage with status code "


def _is_http_ok() -> Column:
    return col("http_status").eqNullSafe(HTTP_OK)


def _filter_by_page_kind(pages: DataFrame, kind: str) -> DataFrame:
    return pages.where(col("page_kind") == kind)


def _get_latest_fetches(pages: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``columns`` from the latest fetch attempt for each run and URL."""
    attempts = pages.select(
        "run_date", "url", "fetch_id", struct(*columns).alias("attempt")
    )
    latest = attempts.groupBy("run_date", "url").agg(
        max_by("attempt", "fetch_id").alias("attempt")
    )
    return latest.select("run_date", "url", "attempt.*")


def _extract_raw_headlines() -> Column:
    """Extract the undecoded ``title`` and ``link`` from each heading that contains an anchor."""
    headings = transform(
        markup.extract_headings(col("html")),
        lambda inner_html: struct(
            inner_html.alias("inner"),
            markup.extract_first_anchor(inner_html).alias("anchor"),
        ),
    )
    return transform(
        F.filter(headings, lambda heading: heading["anchor"] != ""),
        lambda heading: struct(
            markup.extract_raw_text(heading["inner"]).alias("title"),
            markup.extract_raw_href(heading["anchor"]).alias("link"),
        ),
    )


def _extract_raw_description() -> Column:
    return markup.extract_raw_text(markup.extract_first_heading(col("html")))


def _decode_description(raw: Column) -> Column:
    return coalesce(markup.decode_text(raw), lit(NO_DESCRIPTION))


def _explode_headlines(front_pages: DataFrame, rules: LinkRules) -> DataFrame:
    """Explode the ``headlines`` array into rows, decode titles and links, and add ``link_date``."""
    page_cols = front_pages.drop("headlines").columns
    exploded = front_pages.select(
        *page_cols, posexplode_outer("headlines").alias("position", "raw")
    )
    decoded = exploded.where(col("position").isNotNull()).select(
        *page_cols,
        (col("position") + 1).alias("headline_no"),
        markup.decode_text(col("raw.title")).alias("title"),
        markup.decode_link(col("raw.link")).alias("link"),
    )
    return decoded.withColumn(
        "link_date", link_date(col("link"), col("journal"), rules)
    )


def extract_headlines(pages: DataFrame, rules: LinkRules = JOURNALS) -> DataFrame:
    """Extract all linked headings from successfully fetched front pages, numbered within each page."""
    front_pages = (
        _filter_by_page_kind(pages, "front")
        .where(_is_http_ok())
        .withColumn("headlines", _extract_raw_headlines())
    )
    return _explode_headlines(
        front_pages.select("fetch_id", "journal", "run_date", "url", "headlines"), rules
    )


def filter_published_on_run_date(headlines: DataFrame) -> DataFrame:
    """Keep the headlines published on the date of the run that scraped them."""
    return headlines.where(col("link_date") == col("run_date"))


def extract_descriptions(pages: DataFrame) -> DataFrame:
    """Extract the first heading of each successfully fetched article page as its description."""
    articles = _filter_by_page_kind(pages, "article").where(_is_http_ok())
    raw = articles.select(
        "fetch_id",
        "run_date",
        col("url").alias("link"),
        evaluate_once(_extract_raw_description()).alias("raw"),
    )
    return raw.withColumn("description", _decode_description(col("raw"))).drop("raw")


def extract_daily_articles(pages: DataFrame, rules: LinkRules = JOURNALS) -> DataFrame:
    """Join each run's same-day headlines to their article descriptions, using only the latest fetch attempts."""
    raw_headlines = when(_is_http_ok(), _extract_raw_headlines()).alias("headlines")
    front_pages = _get_latest_fetches(
        _filter_by_page_kind(pages, "front"), "journal", raw_headlines
    )
    headlines = filter_published_on_run_date(
        _explode_headlines(front_pages.drop("url"), rules)
    )

    raw_description = when(_is_http_ok(), _extract_raw_description()).alias("raw")
    fetched = _get_latest_fetches(
        _filter_by_page_kind(pages, "article"), "http_status", raw_description
    )
    error_message = concat(lit(FETCH_ERROR), "http_status")
    description = when(_is_http_ok(), _decode_description(col("raw"))).otherwise(
        error_message
    )
    articles = fetched.select(
        "run_date",
        col("url").alias("link"),
        description.alias("description"),
        "http_status",
    )
    return join_summary(headlines, articles, ["run_date", "link"]).select(
        col("run_date").alias("file_date"),
        "title",
        "link",
        "description",
        "journal",
        "http_status",
    )


def failed_front_pages(pages: DataFrame) -> DataFrame:
    """Return the front pages whose latest fetch attempt in a run failed."""
    latest = _get_latest_fetches(
        _filter_by_page_kind(pages, "front"), "fetch_id", "journal", "http_status"
    )
    return latest.where(~_is_http_ok()).withColumnRenamed("run_date", "file_date")


def summarize_fetch_outcomes(pages: DataFrame) -> DataFrame:
    """Count requests, timeouts, failed URLs and URLs recovered by a retry, per run, newspaper and page kind."""
    group_cols = ["run_date", "journal", "page_kind"]
    url_stats = pages.groupBy(*group_cols, "url").agg(
        count("*").alias("requests"),
        count_if(col("http_status").isNull()).alias("timeouts"),
        max_by(_is_http_ok(), "fetch_id").alias("ended_well"),
        bool_or(~_is_http_ok()).alias("ever_failed"),
    )
    return url_stats.groupBy(group_cols).agg(
        F.sum("requests").alias("requests"),
        count("*").alias("urls"),
        count_if(~col("ended_well")).alias("failed_urls"),
        count_if(col("ended_well") & col("ever_failed")).alias("recovered_urls"),
        F.sum("timeouts").alias("timeouts"),
    )


def compute_story_lifetimes(headlines: DataFrame) -> DataFrame:
    """Summarize the first and last seen dates, front pages and titles of each dated story from `extract_headlines`."""
    recency = struct("run_date", "fetch_id", -col("headline_no"))
    return (
        headlines.where(col("link_date").isNotNull())
        .groupBy("journal", "link")
        .agg(
            count("*").alias("sightings"),
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
            count_distinct("url").alias("front_pages"),
            count_distinct("title").alias("titles"),
            max_by("title", recency).alias("last_title"),
        )
    )
