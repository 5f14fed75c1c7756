"""Nightly fetch jobs. Requests use a caller-supplied transport and are retried on failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from cityvane.functions.calendar import extract_date_from_name, format_file_date
from cityvane.functions.links import JOURNALS, LinkRules
from cityvane.jobs import landing
from cityvane.operators import feeds, headlines
from cityvane.session import run_concurrently, new_scratch_path
from cityvane.sources import published
from cityvane.sources.delimited import Dialect, MissingColumnsError
from cityvane.sources.web import (
    FileTransport,
    Request,
    RetryPolicy,
    Transport,
    download_files,
    fetch_urls,
)

log = logging.getLogger(__name__)

PUBLISHED_FILES = {
    "air": published.HOURLY_DIALECT,
    "weather": published.HOURLY_DIALECT,
    "noise": published.NOISE_DIALECT,
}


class DownloadResult(NamedTuple):
    """Download result for one feed and run date. ``error`` gives the reason if the file was not landed."""

    feed: str
    run_date: date
    attempts: int
    http_status: int | None
    error: str | None


def _land_downloads(
    spark: SparkSession,
    folder: str,
    raw_dir: str,
    dialect: Dialect,
    downloads: list[DownloadResult],
) -> list[DownloadResult]:
    """Land one feed's successful downloads. A file missing the feed's columns counts as a failed download."""
    run_dates = sorted(
        download.run_date for download in downloads if not download.error
    )
    try:
        if downloads[0].feed == "noise":
            for day in run_dates:
                landing.land_noise_feed(
                    spark,
                    f"{folder}/day={format_file_date(day)}",
                    raw_dir,
                    day,
                    dialect=dialect,
                )
        elif run_dates:
            single_date = run_dates[0] if len(run_dates) == 1 else None
            landing.land_hourly_feed(
                spark, downloads[0].feed, folder, raw_dir, single_date, dialect
            )
    except (MissingColumnsError, FileNotFoundError) as error:
        return [
            download._replace(error=download.error or str(error))
            for download in downloads
        ]
    return downloads


def fetch_published_archive(
    spark: SparkSession,
    urls: Mapping[tuple[str, date], str],
    transport: FileTransport,
    raw_dir: str,
    retries: RetryPolicy = RetryPolicy(),
    dialects: Mapping[str, Dialect] = PUBLISHED_FILES,
) -> list[DownloadResult]:
    """Download and land ``air``, ``weather`` and ``noise`` files from URLs keyed by feed and run date.

    A download that exhausts its retries lands nothing, leaves existing files unchanged and does not block other feeds.
    """
    staging_dir = new_scratch_path(spark, "downloads")
    downloads_by_feed = {feed: [] for feed, _ in urls}
    request_rows = [
        (feed, format_file_date(day), url) for (feed, day), url in urls.items()
    ]
    requests_df = spark.createDataFrame(
        request_rows, "feed string, day string, url string"
    )

    def split_into_parts(
        request: Request, chunks: Iterable[bytes]
    ) -> Iterable[tuple[int, bytes]]:
        return dialects[request["feed"]].in_parts(chunks)

    results_df = download_files(
        requests_df, transport, staging_dir, ["feed", "day"], retries, split_into_parts
    )
    for feed, day, attempts, status, error in results_df.collect():
        http_error = None if status == headlines.HTTP_OK else f"HTTP status {status}"
        downloads_by_feed[feed].append(
            DownloadResult(
                feed, extract_date_from_name(day), attempts, status, error or http_error
            )
        )
    landing_tasks = [
        partial(
            _land_downloads,
            spark,
            f"{staging_dir}/feed={feed}",
            raw_dir,
            dialects[feed],
            downloads,
        )
        for feed, downloads in downloads_by_feed.items()
    ]
    report = sorted(
        download
        for downloads in run_concurrently(spark, *landing_tasks)
        for download in downloads
    )
    for failed in (download for download in report if download.error):
        log.warning(
            "The %s file of %s was not landed: %s",
            failed.feed,
            failed.run_date,
            failed.error,
        )
    return report


def fetch_published_feeds(
    spark: SparkSession,
    urls: Mapping[str, str],
    transport: FileTransport,
    raw_dir: str,
    run_date: date,
    retries: RetryPolicy = RetryPolicy(),
) -> list[DownloadResult]:
    """Run `fetch_published_archive` for a single run date, with URLs keyed by feed."""
    return fetch_published_archive(
        spark,
        {(feed, run_date): urls[feed] for feed in urls},
        transport,
        raw_dir,
        retries,
    )


def fetch_district_weather(
    districts_df: DataFrame,
    endpoint: str,
    run_date: date,
    transport: Transport,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Query the weather API for each district; failed requests have a null ``body``."""
    requests_df = feeds.build_district_requests(districts_df, endpoint, run_date)
    return requests_df.join(
        fetch_urls(requests_df.select("url"), transport, retries), "url"
    ).select(
        xxhash64("district", "url").alias("response_id"),
        "district",
        lit(run_date).alias("file_date"),
        when(col("http_status") == headlines.HTTP_OK, col("body")).alias("body"),
    )


def fetch_news_pages(
    front_urls_df: DataFrame,
    run_date: date | None,
    transport: Transport,
    rules: LinkRules = JOURNALS,
    retries: RetryPolicy = RetryPolicy(),
    prepare_requests: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Fetch front pages, given by ``journal`` and ``url``, then each distinct linked article dated ``run_date``.

    If ``run_date`` is None, the input's ``run_date`` column is used. Front pages are retried on any failure, articles
    only when no response was received. ``prepare_requests`` can add columns the transport needs, such as tokens.
    """
    if run_date:
        front_urls_df = front_urls_df.withColumn("run_date", lit(run_date))

    def fetch_pages(urls_df: DataFrame, kind: str, retries: RetryPolicy) -> DataFrame:
        requests_df = urls_df.groupBy("run_date", "url").agg(
            F.min("journal").alias("journal")
        )
        responses_df = fetch_urls(
            prepare_requests(requests_df), transport, retries, requests_df.columns
        )
        html = when(col("http_status") == headlines.HTTP_OK, col("body"))
        page_columns = {
            "fetch_id": xxhash64(lit(kind), "run_date", "url"),
            "page_kind": lit(kind),
            "html": html,
        }
        return responses_df.withColumns(page_columns).drop("body")

    front_pages_df = fetch_pages(front_urls_df, "front", retries)
    links_df = headlines.filter_published_on_run_date(
        headlines.extract_headlines(front_pages_df, rules)
    ).withColumn("url", col("link"))
    return front_pages_df.unionByName(
        fetch_pages(links_df, "article", replace(retries, after_refusal=False))
    )
