"""Test that streaming jobs match their batch results, including after a restart that replays the last micro-batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql.functions import coalesce, col, count, lit

from cityvane.functions.numeric import exact_mean
from cityvane.jobs.collection import PRECEDENCE, NewsCollection
from cityvane.operators import feeds
from cityvane.operators.sentiment import score_titles
from cityvane.operators.upsert import upsert
from cityvane.schemas import DISTRICT_VARIABLES
from cityvane.sources.zones import raw_files
from cityvane.sources.zones import raw_files
from cityvane.streaming.districts import DistrictMeans
from cityvane.streaming.news import Stories, upsert_articles
from cityvane.streaming.readings import AlertLog, LatestReadings, WeeklyCompleteness
from cityvane.streaming.runner import Run
from tests import brute_news
from tests.support import (
    assert_rows_equal,
    make_hourly_row,
    read_rows,
    create_table_df,
    write_table,
)

MONDAY = date(2024, 5, 27)
TUESDAY, SUNDAY, LATE = (MONDAY + timedelta(days=days) for days in (1, 6, 40))


def _run_and_replay_last_batch(base_dir: Path, start_query: Callable) -> None:
    """Run a job, then rerun it as if it had crashed after writing its last micro-batch but before the checkpoint commit."""
    config = Run(str(base_dir / "checkpoint"))
    start_query(config).awaitTermination()
    last_commit = max(
        (base_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
    start_query(config).awaitTermination()


def _deliver_batches(
    base_dir: Path, batches: Iterable[dict[str, list[dict]]], start_query: Callable
) -> None:
    """Write each batch of rows to the input directory as Parquet files, restarting the job after each batch."""
    input_dir = base_dir / "inbox"
    for batch_id, batch in enumerate(batches):
        for table_name, rows in batch.items():
            write_table(
                input_dir / table_name / f"{batch_id}.parquet", table_name, rows
            )
        _run_and_replay_last_batch(
            base_dir, lambda config: start_query(str(input_dir), config)
        )


def _split_into_two_batches(
    data_dir: str, key_funcs: dict[str, Callable[[dict], int]]
) -> list[dict]:
    batches = [defaultdict(list), defaultdict(list)]
    for table_name, key_func in key_funcs.items():
        for row in read_rows(data_dir, table_name):
            batches[key_func(row) % 2][table_name].append(row)
    return batches


def test_district_means_count_each_hour_once(spark, tmp_path, awkward, awkward_dir):
    means = DistrictMeans(spark, str(tmp_path / "means"))
    _deliver_batches(
        tmp_path,
        _split_into_two_batches(
            awkward_dir, {"district_responses": lambda row: row["response_id"]}
        ),
        means.follow,
    )
    hourly_df = feeds.parse_district_hours(awkward["district_responses"]).dropna(
        subset="obs_time"
    )
    expected_df = hourly_df.groupBy("district", col("obs_time").cast("date")).agg(
        count("*"), *(coalesce(exact_mean(name), lit(0)) for name in DISTRICT_VARIABLES)
    )
    assert_rows_equal(means.read(), expected_df.collect())


def test_assembles_stories_regardless_of_page_arrival_order(
    spark, tmp_path, awkward_dir
):
    stories = Stories(spark, str(tmp_path / "stories"))
    _deliver_batches(
        tmp_path,
        _split_into_two_batches(
            awkward_dir, {"news_pages": lambda row: row["fetch_id"]}
        ),
        stories.follow,
    )
    assert_rows_equal(
        stories.read(),
        brute_news.get_expected_stories(read_rows(awkward_dir, "news_pages")),
    )


def test_late_record_does_not_overwrite_newer_reading(spark, tmp_path, crosswalks):
    latest = LatestReadings(spark, str(tmp_path / "latest"), most_writes=3)
    batches = [
        [
            make_hourly_row(TUESDAY, 5, h22="6", h23="n/d", v24="N"),
            make_hourly_row(MONDAY, 1, estacion="2"),
        ],
        [
            make_hourly_row(MONDAY, 9, file_date=LATE),
            *(
                make_hourly_row(MONDAY, n, estacion="2", file_date=LATE)
                for n in (-1, 0)
            ),
        ],
    ]
    _deliver_batches(
        tmp_path,
        ({"hourly_feed": rows} for rows in batches),
        lambda input_dir, config: latest.follow(input_dir, crosswalks, config),
    )
    assert_rows_equal(
        latest.read(),
        [
            (1, 1, datetime(2024, 5, 28, 21), 6, TUESDAY),
            (1, 2, datetime(2024, 5, 27, 23), 0, LATE),
        ],
    )


def test_weekly_completeness_counts_records_arriving_a_month_late(spark, tmp_path):
    completeness = WeeklyCompleteness(spark, str(tmp_path / "weeks"))
    batches = [
        [
            make_hourly_row(MONDAY),
            make_hourly_row(SUNDAY, h05=None, h06="1;2"),
            make_hourly_row(LATE),
            make_hourly_row(MONDAY, dia="32"),
        ],
        [make_hourly_row(TUESDAY, file_date=LATE, v01="N")],
    ]
    _deliver_batches(
        tmp_path, ({"hourly_feed": rows} for rows in batches), completeness.follow
    )
    assert_rows_equal(
        completeness.read(),
        [("air", SUNDAY, 3, 2, 1, LATE), ("air", date(2024, 7, 7), 1, 1, 0, LATE)],
    )


def test_alert_is_raised_once_by_first_delivery_over_threshold(
    spark, tmp_path, crosswalks
):
    alerts = AlertLog(spark, str(tmp_path / "alerts"))
    non_alerting_rows = [
        make_hourly_row(TUESDAY, 72),
        make_hourly_row(TUESDAY, h01="500", v01="N"),
        make_hourly_row(TUESDAY, 500, magnitud="24"),
    ]
    batches = [
        [
            *non_alerting_rows,
            make_hourly_row(MONDAY, 73),
            make_hourly_row(MONDAY, h09="80"),
            make_hourly_row(MONDAY, 90, file_date=TUESDAY),
        ],
        [
            make_hourly_row(MONDAY, 99, file_date=LATE),
            make_hourly_row(TUESDAY, 75, file_date=LATE),
        ],
    ]
    _deliver_batches(
        tmp_path,
        ({"hourly_feed": rows} for rows in batches),
        lambda input_dir, config: alerts.follow(input_dir, crosswalks, config),
    )
    assert_rows_equal(
        alerts.read(), [(1, 1, MONDAY, MONDAY, 80), (1, 1, TUESDAY, LATE, 75)]
    )


def test_streaming_article_upserts_match_single_batch_upsert(
    spark, tmp_path, awkward, awkward_dir
):
    def classify_as_positive(df):
        return df.withColumns({"label": lit("LABEL_1"), "score": lit(1.0)})

    raw_dir = str(tmp_path / "raw")
    collection = NewsCollection(spark, str(tmp_path / "collection"))
    collection.create(awkward["news_store"])
    for date_filter in ("file_date < '2024-06-02'", "file_date >= '2024-06-02'"):
        raw_files(spark, raw_dir, "news").without("http_status").write(
            awkward["news_landed"].where(date_filter)
        )
        _run_and_replay_last_batch(
            tmp_path,
            lambda config: upsert_articles(
                raw_dir, collection, classify_as_positive, config
            ),
        )
    articles_df = (
        awkward["news_landed"]
        .withColumnRenamed("file_date", "news_date")
        .drop("autor")
        .dropna(subset="title")
    )
    expected_df = upsert(
        awkward["news_store"],
        score_titles(articles_df, classify_as_positive),
        "title",
        PRECEDENCE,
    )
    assert_rows_equal(collection.documents(), expected_df.collect())
    assert (
        collection.untitled().count()
        == awkward["news_landed"].where("title IS NULL").count()
    )


def test_micro_batch_writes_only_changed_readings(spark, tmp_path, crosswalks):
    latest = LatestReadings(spark, str(tmp_path / "latest"))
    row_counts = []
    for day, station_codes in ((MONDAY, "124"), (TUESDAY, "1")):
        rows = [make_hourly_row(day, estacion=code) for code in station_codes]
        write_table(
            tmp_path / "inbox" / "hourly_feed" / f"{day}.parquet", "hourly_feed", rows
        )
        latest.follow(
            str(tmp_path / "inbox"), crosswalks, Run(str(tmp_path / "checkpoint"))
        ).awaitTermination()
        row_counts.append(spark.read.parquet(str(tmp_path / "latest")).count())
    assert row_counts == [3, 4] and latest.read().count() == 3
