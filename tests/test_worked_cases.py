"""Test reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

import pytest

from cityvane.operators.lookups import build_station_index
from cityvane.plans import history, maps, quality, readings, summaries
from cityvane.schemas import FLAGS, TABLES
from cityvane.sources.tables import Tables
from tests.support import (
    assert_rows_equal,
    make_hourly_row,
    make_noise_row,
    write_table,
)

NO2, TEMPERATURE = 1, 2
METRICS = [
    dict(
        metric_id=NO2, metric_name="NO2", feed="air", metric_code="3", vmax=Decimal(40)
    ),
    dict(
        metric_id=TEMPERATURE,
        metric_name="Temperature",
        feed="weather",
        metric_code="63",
    ),
]
# Station n is located on the equator at n degrees west.
STATIONS = [
    dict(
        station_id=n,
        station_name=f"s{n}",
        district_name="AB"[n > 2],
        longitude=Decimal(n),
        latitude=Decimal(0),
    )
    for n in range(1, 8)
]


def may_date(day: int) -> date:
    """Return the given day in May 2024. The 5th, 12th and 19th are Sundays."""
    return date(2024, 5, day)


def make_series_rows(
    values_by_day: dict[int, object], station: int = 1, metric: int = NO2
) -> list[tuple]:
    return [(metric, station, day, value) for day, value in values_by_day.items()]


def make_lookup_rows(*points: tuple) -> list[dict]:
    return [
        dict(
            lookup_id=lookup_id,
            metric_id=NO2,
            measure_date=may_date(day),
            lat=0.0,
            lon=lon,
        )
        for lookup_id, (day, lon) in enumerate(points)
    ]


@pytest.fixture
def given(tmp_path):
    def write_input_tables(*facts: tuple, **tables: list[dict]) -> str:
        tables |= {"dim_metric": METRICS, "dim_station": STATIONS}
        tables["fact_measure"] = [
            dict(
                measure_id=n,
                metric_id=metric,
                station_id=station,
                measure_date=may_date(day),
                measure=Decimal(value),
            )
            for n, (metric, station, day, value) in enumerate(facts)
        ]
        for name in TABLES:
            write_table(tmp_path / f"{name}.parquet", name, tables.get(name, []))
        return str(tmp_path)

    return write_input_tables


def test_finds_only_interior_gaps_and_treats_zero_as_present(spark, given):
    data_dir = given(
        *make_series_rows({1: 5, 2: 0, 6: 5, 8: 5}),
        *make_series_rows({6: 9}),
        *make_series_rows({4: 1}, station=2),
    )
    assert_rows_equal(
        history.series_gaps(spark, data_dir),
        [(NO2, 1, may_date(3), may_date(5), 3), (NO2, 1, may_date(7), may_date(7), 1)],
    )


def test_rolling_mean_uses_first_value_per_day_over_seven_calendar_days(spark, given):
    data_dir = given(
        *make_series_rows({1: "-1", 2: "-0.01", 8: "5"}), *make_series_rows({2: 99})
    )
    assert_rows_equal(
        history.rolling_week_means(spark, data_dir).select(
            "measure_date", "days", "week_mean", "day_change"
        ),
        [
            (may_date(1), 1, -1, None),
            (may_date(2), 2, Decimal("-0.51"), Decimal("0.99")),
            (may_date(8), 2, Decimal("2.50"), None),
        ],
    )


def test_exceedance_episode_ends_at_threshold_or_missing_day(spark, given):
    data_dir = given(
        *make_series_rows({1: 41, 2: 50, 3: 50, 4: 40, 5: 42, 7: 43}),
        *make_series_rows({1: 999}, metric=TEMPERATURE),
    )
    assert_rows_equal(
        history.exceedance_episodes(spark, data_dir).drop("metric_id", "station_id"),
        [
            (may_date(1), may_date(3), 3, 50, may_date(2)),
            (may_date(5), may_date(5), 1, 42, may_date(5)),
            (may_date(7), may_date(7), 1, 43, may_date(7)),
        ],
    )


def test_flags_outliers_beyond_six_median_absolute_deviations(spark, given):
    # The median is 11.5 and the absolute deviations are 9, 1.5, 0.5, 0.5, 1.5 and 9.01.
    varying_rows = make_series_rows({1: "2.5", 2: 10, 3: 11, 4: 12, 5: 13, 6: "20.51"})
    zero_mad_rows = make_series_rows({1: 5, 2: 5, 3: 900}, station=2)
    assert_rows_equal(
        history.sensor_outliers(spark, given(*varying_rows, *zero_mad_rows)),
        [(NO2, 1, Decimal("20.51"), may_date(6), 11.5, 1.5)],
    )


def test_rollup_subtotals_average_raw_values_not_subgroup_means(spark, given):
    data_dir = given(
        *make_series_rows({4: 1, 5: 2, 6: 9}),
        *make_series_rows({5: 5}, station=3),
        *make_series_rows({5: 99}, station=777),
    )
    assert_rows_equal(
        summaries.district_weekly_rollup(spark, data_dir).drop("metric_id"),
        [
            ("district_week", "A", may_date(5), 2, 1, Decimal("1.5"), 1, 2),
            ("district_week", "A", may_date(12), 1, 1, 9, 9, 9),
            ("district_week", "B", may_date(5), 1, 1, 5, 5, 5),
            ("district", "A", None, 3, 1, 4, 1, 9),
            ("district", "B", None, 1, 1, 5, 5, 5),
            ("week", None, may_date(5), 3, 2, Decimal("2.67"), 1, 5),
            ("week", None, may_date(12), 1, 1, 9, 9, 9),
            ("all", None, None, 4, 2, Decimal("4.25"), 1, 9),
        ],
    )


def test_top_five_excludes_unknown_stations_and_breaks_ties_by_lowest_id(spark, given):
    station_values = [
        (777, 99),
        (6, 3),
        (5, 3),
        (4, 8),
        (3, 1),
        (2, 1),
        (1, 2),
        (1, 50),
    ]
    ranking_df = summaries.top_stations(
        spark, given(*((NO2, station, 1, value) for station, value in station_values))
    )
    assert_rows_equal(
        ranking_df.select("place", "station_id"), enumerate([4, 5, 6, 1, 2], 1)
    )


def test_station_day_conditions_count_all_metrics_and_leave_missing_values_null(
    spark, given
):
    data_dir = given(
        *make_series_rows({1: 7}),
        *make_series_rows({1: 8}),
        *make_series_rows({1: 0}, 1, TEMPERATURE),
        *make_series_rows({1: 1, 2: 1}, metric=9),
    )
    assert_rows_equal(
        summaries.station_day_conditions(spark, data_dir),
        [
            (1, may_date(1), 3, 7, None, None, 0, None, None),
            (1, may_date(2), 1, *[None] * 6),
        ],
    )


def test_daily_overview_includes_days_with_only_facts_or_only_news(spark, given):
    news_rows = [
        dict(title=str(s), news_date=may_date(2), sentiment=s)
        for s in (0.5, -0.25, math.nan, None)
    ]
    data_dir = given(
        *make_series_rows({1: 1}),
        *make_series_rows({1: "1.01"}, station=2),
        *make_series_rows({1: 20}, 3, TEMPERATURE),
        news_store=news_rows,
    )
    assert_rows_equal(
        summaries.day_overview(spark, data_dir),
        [
            (may_date(1), 3, Decimal("1.01"), 20, None, 0, None),
            (may_date(2), 0, None, None, None, 4, 0.125),
        ],
    )


@pytest.mark.parametrize(
    ("warmth", "correlation"), [({1: 1, 2: 3, 3: 2}, 0.5), ({1: 4, 2: 4, 3: 4}, None)]
)
def test_correlation_pairs_values_by_station_and_day(spark, given, warmth, correlation):
    data_dir = given(
        *make_series_rows({1: 1, 2: 2, 3: 3, 4: 50}),
        *make_series_rows(warmth, 1, TEMPERATURE),
        *make_series_rows({4: 9}, 2, TEMPERATURE),
    )
    assert_rows_equal(
        summaries.pollution_weather_correlation(spark, data_dir),
        [(NO2, TEMPERATURE, 3, correlation)],
    )


def test_wind_sector_lower_bound_is_inclusive(spark, given):
    hourly_fields = dict(
        h01="337.5",
        h02="360",
        h03="22.499",
        h04="22.5",
        h05="360.1",
        h06="-1",
        h07="180",
        v07="N",
    )
    row = make_hourly_row(
        may_date(1), "n/d", feed="weather", magnitud="062", dia="x", **hourly_fields
    )
    codes = [dict(feed="weather", station_code="1", station_id=5)]
    data_dir = given(
        hourly_feed=[row, row | dict.fromkeys(FLAGS, "v")], station_codes=codes
    )
    assert_rows_equal(
        readings.wind_rose(spark, data_dir), [(5, "N", 3, 0.75), (5, "NE", 1, 0.25)]
    )


def test_monthly_noise_is_energy_mean_of_latest_records(spark, given):
    levels = [(1, "99"), (1, "50"), (2, "60,0"), (3, "70"), (3, "200,1")]
    data_dir = given(
        noise_feed=[
            make_noise_row(n, may_date(day), level)
            for n, (day, level) in enumerate(levels)
        ]
    )
    assert_rows_equal(
        readings.noise_monthly_levels(spark, data_dir),
        [(1, may_date(1), "T", 2, 10 * math.log10(550_000), 60)],
    )


def test_crosswalk_entries_are_audited_per_feed(spark, given):
    entries = [("air", 1), ("air", 2), ("air", 777), ("noise", 1)]
    codes = [
        dict(feed=feed, station_code=str(station), station_id=station)
        for feed, station in entries
    ]
    data_dir = given(
        *make_series_rows({3: 1}),
        *make_series_rows({2: 1}, station=2),
        *make_series_rows({9: 1}, 2, TEMPERATURE),
        station_codes=codes,
    )
    assert_rows_equal(
        quality.crosswalk_audit(spark, data_dir).drop("station_code"),
        [
            ("air", 1, may_date(3), may_date(3), "current"),
            ("air", 2, may_date(2), may_date(3), "behind"),
            ("air", 777, None, may_date(3), "orphan"),
            ("noise", 1, None, date(2024, 4, 1), "silent"),
        ],
    )


def test_landing_calendar_weeks_end_on_sunday(spark, given):
    hourly_rows = [make_hourly_row(may_date(day)) for day in (6, 7, 7, 9, 10, 12)]
    noise_rows = [make_noise_row(day, may_date(day)) for day in range(13, 20)] + [
        make_noise_row(0, may_date(1), dia="x")
    ]
    assert_rows_equal(
        quality.landing_calendar(
            spark, given(hourly_feed=hourly_rows, noise_feed=noise_rows)
        ),
        [
            ("air", may_date(12), may_date(13), 5, 6, "2024_05_08,2024_05_11"),
            ("noise", may_date(19), may_date(20), 7, 7, ""),
        ],
    )


def test_interpolation_weights_four_nearest_stations_by_inverse_squared_distance(
    spark, given
):
    # At the origin, the weights are 144/144, 36/144, 16/144 and 9/144.
    facts = [(NO2, station, 1, 10 * station) for station in range(1, 6)]
    data_dir = given(
        *facts,
        (NO2, 7, 2, 3),
        map_lookups=make_lookup_rows((1, 0.0), (2, -7.0), (3, 0.0), (1, math.nan)),
    )
    assert_rows_equal(
        maps.lookup_interpolation(spark, data_dir),
        [(0, 4, 3000 / 205), (1, 1, 3.0), (2, 0, None), (3, 0, None)],
    )


def test_exposure_uses_nearest_station_for_each_day(spark, given):
    facts = *make_series_rows({1: 99, 2: 10, 8: 20}), *make_series_rows(
        {2: 99, 5: 60}, station=2
    )
    data_dir = given(*facts, map_lookups=make_lookup_rows((8, -1.5), (20, 0.0)))
    assert_rows_equal(
        maps.lookup_week_exposure(spark, data_dir),
        [(0, 3, 2, 30.0, 60), (1, 0, 0, None, None)],
    )


def test_station_index_covers_only_requested_metrics_and_dates(spark, given):
    values_by_day = dict.fromkeys(range(1, 10), 1)
    tables = Tables(
        spark,
        given(
            *make_series_rows(values_by_day),
            *make_series_rows(values_by_day, 1, TEMPERATURE),
            map_lookups=make_lookup_rows((1, 0.0), (9, 0.0)),
        ),
    )
    index = build_station_index(
        tables["map_lookups"], tables["fact_measure"], tables["dim_station"]
    )
    assert_rows_equal(
        index.sites.select("metric_id", "measure_date"),
        [(NO2, may_date(1)), (NO2, may_date(9))],
    )
