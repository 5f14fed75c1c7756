"""Test that summaries repartition a single-partition fact table that is too large for one task."""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cityvane.operators import summaries
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    create_isolated_session,
    create_table_df,
)

STATIONS, DAYS = 40_000, 14


@pytest.fixture(scope="module")
def narrow(spark):
    """Return a session with one shuffle partition, so stages run as a single task unless explicitly repartitioned."""
    return create_isolated_session(spark, {"spark.sql.shuffle.partitions": "1"})


@pytest.fixture(scope="module")
def facts(narrow):
    return narrow.range(0, STATIONS * DAYS, 1, 1).selectExpr(
        "id AS measure_id",
        "least(id + 1, 1) AS metric_id",
        f"id DIV {DAYS} AS station_id",
        f"CAST(id DIV {DAYS} AS DECIMAL(10,2)) AS measure",
        f"date_add(DATE '2024-04-01', CAST(id % {DAYS} AS INT)) AS measure_date",
    )


@pytest.fixture(scope="module")
def stations(narrow):
    return narrow.range(STATIONS).selectExpr(
        "id AS station_id", "'s' AS station_name", "string(id % 2) district_name"
    )


def _assert_repartitioned_before_grouping(df: DataFrame) -> None:
    aggregate_input_plan = get_final_plan(df).rpartition("Aggregate")[2]
    exchange_match = re.search(
        r"Exchange hashpartitioning\(.*, (\d+)\)", aggregate_input_plan
    )
    assert exchange_match and int(exchange_match[1]) > 1


def test_station_day_pivot_aggregates_across_multiple_partitions(narrow, facts):
    metrics_df = create_table_df(
        narrow,
        "dim_metric",
        [{"metric_id": 1, "metric_name": "NO2", "feed": "air", "metric_code": "3"}],
    )
    station_days_df = summaries.pivot_station_days(
        facts, metrics_df, {"no2": ("air", "3")}
    )
    totals_df = station_days_df.agg(count("*"), F.max("metrics"), F.max("no2"))
    _assert_repartitioned_before_grouping(totals_df)
    assert_rows_equal(
        totals_df.collect(), [(STATIONS * DAYS, 1, Decimal(STATIONS - 1))]
    )


@pytest.mark.parametrize("broadcast_limit", [0, STATIONS])
def test_top_stations_are_computed_across_multiple_partitions(
    facts, stations, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(summaries, "BROADCAST_LIMIT", broadcast_limit)
    top_stations_df = summaries.get_top_stations(facts, stations).select(
        "place", "station_id"
    )
    _assert_repartitioned_before_grouping(top_stations_df)
    assert_rows_equal(
        top_stations_df.collect(),
        [(rank, STATIONS - rank) for rank in range(1, 6)] * DAYS,
    )


def test_district_rollup_aggregates_by_station_across_multiple_partitions(
    facts, stations
):
    totals_df = summaries.build_district_rollup(facts, stations).select(
        "level", "value_count", "stations"
    )
    _assert_repartitioned_before_grouping(totals_df)
    assert not re.search(
        r"hashpartitioning\(.*station_id.*, 1\)", get_final_plan(totals_df)
    )
    row_count = STATIONS * DAYS
    stations_per_district = STATIONS // 2
    subtotals = [
        ("district", row_count // 2, stations_per_district),
        ("week", row_count // 2, STATIONS),
    ] * 2
    assert_rows_equal(
        totals_df.collect(),
        [
            ("all", row_count, STATIONS),
            *subtotals,
            *[("district_week", row_count // 4, stations_per_district)] * 4,
        ],
    )
