"""Tests for warehouse setup, loading and the related weekly jobs."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from cityvane.jobs import landing
from cityvane.jobs.maintenance import LatestDeliveries, backfill_noise
from cityvane.operators import feeds
from cityvane.schemas import WEEKLY_FACTS
from cityvane.sources.zones import raw_files
from tests.support import (
    assert_rows_equal,
    make_hourly_row,
    make_noise_row,
    create_table_df,
)

MONDAY = date(2024, 5, 27)
NEXT_MONDAY = MONDAY + timedelta(weeks=1)
THIRD_MONDAY = MONDAY + timedelta(weeks=2)

VALID_ROWS = [("air", 1, 1, Decimal("99999999.99"), MONDAY)] * 2
INVALID_ROW_ERRORS = {
    ("air", None, None, None, None): [
        "metric_null",
        "station_null",
        "measure_null",
        "date_null",
    ],
    ("air", 1, 777, Decimal(-(10**8)), MONDAY): ["station_orphan", "measure_overflow"],
    ("air", 99, 1, Decimal(1), MONDAY): ["metric_orphan"],
}


def _create_batch_df(spark, rows):
    return spark.createDataFrame(rows, WEEKLY_FACTS)


@pytest.fixture
def raw(spark, tmp_path) -> str:
    """Return the path to a raw zone with data for every feed in the first week and only air data in the second."""
    raw_dir = str(tmp_path / "raw")
    sunday = NEXT_MONDAY - timedelta(days=1)
    hourly_rows_by_feed = {
        "air": [
            make_hourly_row(MONDAY, 24, h01="0", v01="N"),
            make_hourly_row(sunday, h02="n/d"),
            make_hourly_row(NEXT_MONDAY, 5),
        ],
        "weather": [make_hourly_row(MONDAY, 0, magnitud="63", h01="-3")],
    }
    for feed, rows in hourly_rows_by_feed.items():
        raw_files(spark, raw_dir, feed).write(
            feeds.parse_hourly_lines(create_table_df(spark, "hourly_feed", rows))
        )
    noise_rows = [
        make_noise_row(1, MONDAY, "50,125"),
        make_noise_row(2, MONDAY, tipo="N"),
        make_noise_row(3, date(2024, 4, 1)),
    ]
    landing.land_noise_lines(
        create_table_df(spark, "noise_feed", noise_rows), raw_dir, sunday
    )
    hourly_weather = {
        "time": [f"2024-05-25T0{hour}:00" for hour in range(3)],
        "snowfall": [1, None, 2],
    }
    response = dict(
        response_id=1,
        district="Alto",
        file_date=MONDAY,
        body=json.dumps({"hourly": hourly_weather}),
    )
    landing.land_district_weather(
        create_table_df(spark, "district_responses", [response]), raw_dir
    )
    return raw_dir


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 0)])
def test_merge_keeps_latest_delivery_regardless_of_order_or_null_mean(
    spark, tmp_path, order
):
    weekly_batches = [
        [make_hourly_row(MONDAY, 5), make_hourly_row(MONDAY, 7, estacion="2")],
        [make_hourly_row(MONDAY, "x", file_date=NEXT_MONDAY)],
    ]
    latest = LatestDeliveries(spark, str(tmp_path))
    for week in order:
        latest.merge(
            feeds.parse_hourly_lines(
                create_table_df(spark, "hourly_feed", weekly_batches[week])
            )
        )
    actual_df = latest.read().select(
        "estacion", "measure", "file_date", "first_file_date"
    )
    assert_rows_equal(
        actual_df, [(1, None, NEXT_MONDAY, MONDAY), (2, 7, MONDAY, MONDAY)]
    )
