"""Test that the approximate queries stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

from pyspark.sql.functions import col, date_add, floor, lit

from cityvane.operators import sketches
from cityvane.plans import news, summaries
from tests.support import run_duckdb_query, read_rows


def test_display_scale_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    measures = dict(
        run_duckdb_query(data_dir, summaries.SORTED_MEASURES_SQL).fetchall()
    )
    actual_rows = summaries.approx_display_scales(spark, data_dir).collect()
    assert {row.metric_id: row.facts for row in actual_rows} == {
        metric: len(measures[metric]) for metric in measures
    }
    for row in actual_rows:
        for quantile, estimate in ((0.02, row.p02), (0.5, row.p50), (0.98, row.p98)):
            lower_rank, upper_rank = (
                bisect_fn(measures[row.metric_id], estimate)
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * row.facts + 1
                and upper_rank >= (quantile - 0.005) * row.facts - 1
            )


def test_active_stations(spark, data_dir):
    exact_counts = {
        row[:2]: row[2:]
        for row in run_duckdb_query(
            data_dir, summaries.EXACT_ACTIVE_STATIONS_SQL
        ).fetchall()
    }
    actual_rows = summaries.approx_active_stations(spark, data_dir).collect()
    assert len(actual_rows) == len(exact_counts)
    for row in actual_rows:
        fact_count, station_count = exact_counts[row.metric_id, row.week_end]
        assert (row.scope, row.facts) == ("week" if row.week_end else "all", fact_count)
        assert abs(row.stations - station_count) <= max(2, 0.05 * station_count)


def test_merged_weekly_sketches_count_each_station_once(spark):
    week_index = floor(col("id") / 100_000).cast("int")
    facts_df = spark.range(300_000).select(
        lit(1).alias("metric_id"),
        (col("id") - 50_000 * week_index).alias("station_id"),
        date_add(lit(date(2024, 4, 1)), 7 * week_index).alias("measure_date"),
    )
    estimates_df = sketches.estimate_active_stations(
        sketches.build_weekly_station_sketches(facts_df),
        date(2024, 4, 14),
        date(2024, 4, 21),
    )
    total_row = estimates_df.where("scope = 'all'").first()
    assert (
        total_row.facts == 200_000
        and abs(total_row.stations - 150_000) <= 0.05 * 150_000
    )


def _assert_frequency_estimates(actual_rows, title_counts: Counter) -> None:
    total = title_counts.total()
    estimates = {row.title: row.row_estimate for row in actual_rows}
    assert {
        title for title in title_counts if title_counts[title] >= 0.005 * total
    } <= set(estimates)
    assert {row.total_rows for row in actual_rows} == {total}
    for title, estimate in estimates.items():
        assert (
            abs(estimate - title_counts[title]) <= 0.0025 * total <= title_counts[title]
        )


def test_recurring_titles(spark, data_dir):
    title_counts = Counter(
        row["title"]
        for row in read_rows(data_dir, "news_landed")
        if row["title"] is not None
    )
    _assert_frequency_estimates(
        news.approx_recurring_titles(spark, data_dir).collect(), title_counts
    )


def test_recurring_titles_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = (
        "CASE WHEN id % 200 < 3 THEN id % 200 WHEN id % 401 = 0 THEN -1 ELSE id END"
    )
    articles_df = spark.range(200_000).selectExpr(f"string({title_expr}) AS title")
    _assert_frequency_estimates(
        sketches.find_frequent_titles(articles_df).collect(),
        Counter(articles_df.toArrow()["title"].to_pylist()),
    )
