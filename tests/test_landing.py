"""Tests for the daily fetch and landing jobs. All files, pages and responses are synthetic."""

from __future__ import annotations

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from cityvane.jobs import fetching, landing
from cityvane.jobs.landing import LandingResult
from cityvane.operators import feeds
from cityvane.schemas import HOURLY_TEXT_COLUMNS
from cityvane.sources.delimited import MissingColumnsError
from cityvane.sources.web import RetryPolicy
from cityvane.sources.zones import raw_files
from tests.support import (
    assert_rows_equal,
    make_hourly_row,
    make_noise_row,
    create_table_df,
)

MONDAY = date(2024, 5, 27)
TUESDAY = date(2024, 5, 28)
NO_DELAY_RETRIES = RetryPolicy(pause=0)


def _write_source_file(
    path: Path, records: list[dict], columns=HOURLY_TEXT_COLUMNS
) -> str:
    rows = [
        [name.upper() for name in columns],
        *([record[name] for name in columns] for record in records),
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(";".join(row) + "\n" for row in rows))
    return str(path)


def test_rerun_overwrites_only_its_run_date_partition(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    source = tmp_path / "weather.csv"

    def land(
        run_date: date, records: list[dict], columns=HOURLY_TEXT_COLUMNS
    ) -> list[tuple]:
        result = landing.land_hourly_feed(
            spark,
            "weather",
            _write_source_file(source, records, columns),
            raw_dir,
            run_date,
        )
        assert result.rows == len(records)
        return (
            raw_files(spark, raw_dir, "weather")
            .read()
            .select("file_date", "dia", "h01", "h24")
            .collect()
        )

    land(
        MONDAY,
        [make_hourly_row(MONDAY, 1, h02="100", h03="0.0", h04="0.000001", h05="-2.50")],
    )
    assert_rows_equal(
        land(TUESDAY, [make_hourly_row(TUESDAY, 2, h24="")]),
        [(MONDAY, 27, 1, 1), (TUESDAY, 28, 2, None)],
    )
    rerun_rows = land(
        TUESDAY,
        [make_hourly_row(TUESDAY, 2, h24="-3", v24="N")],
        HOURLY_TEXT_COLUMNS[::-1],
    )
    assert_rows_equal(rerun_rows, [(MONDAY, 27, 1, 1), (TUESDAY, 28, 2, -3)])
    assert_rows_equal(land(TUESDAY, []), [(MONDAY, 27, 1, 1)])
    (part_file,) = Path(raw_dir).glob("weather/file_date=2024_05_27/*.csv")
    header, line = part_file.read_text().splitlines()
    assert header.startswith("estacion,magnitud,punto_muestreo,ano,mes,dia,h01,h02,")
    assert line.startswith(
        "1,3,p,2024,5,27,1.000000,100.000000,0.000000,0.000001,-2.500000,"
    )


def test_missing_required_column_raises_and_writes_nothing(spark, tmp_path):
    source = _write_source_file(
        tmp_path / "air.csv",
        [make_hourly_row(MONDAY)],
        [name for name in HOURLY_TEXT_COLUMNS if name != "h07"],
    )
    with pytest.raises(MissingColumnsError, match="h07"):
        landing.land_hourly_feed(spark, "air", source, str(tmp_path / "raw"), MONDAY)
    assert not (tmp_path / "raw").exists()


def test_archive_is_partitioned_by_dates_in_file_paths(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    raw_dir = str(tmp_path / "raw")
    _write_source_file(archive_dir / "air_2024_05_27.csv", [make_hourly_row(MONDAY, 1)])
    _write_source_file(
        archive_dir / "air_2024_05_28.csv",
        [make_hourly_row(MONDAY, 2)],
        HOURLY_TEXT_COLUMNS[::-1],
    )
    landing.land_hourly_feed(spark, "air", str(archive_dir), raw_dir)
    _write_source_file(archive_dir / "undated.csv", [make_hourly_row(MONDAY, 3)])
    with pytest.raises(PySparkException, match="undated.csv"):
        landing.land_hourly_feed(spark, "air", str(archive_dir), raw_dir)
    assert_rows_equal(
        raw_files(spark, raw_dir, "air").read().select("file_date", "h01"),
        [(MONDAY, 1), (TUESDAY, 2)],
    )


def test_noise_loads_incrementally_from_last_landed_date(spark, tmp_path):
    def land(day: int, level: str) -> LandingResult:
        records = [
            make_noise_row(n, date(2024, 1, n), level) for n in range(1, 10) if n != 6
        ] + [make_noise_row(0, MONDAY, dia="x")]
        return landing.land_noise_lines(
            create_table_df(spark, "noise_feed", records),
            str(tmp_path),
            date(2024, 1, day),
            date(2024, 1, 3),
        )

    assert [land(4, "1"), land(8, "2"), land(7, "3")] == [
        LandingResult(2),
        LandingResult(4),
        LandingResult(0),
    ]
    noise_files = raw_files(spark, str(tmp_path), "noise")
    actual = [
        (row.measure_date.day, row.landed_on.day, row.laeq)
        for row in noise_files.read().collect()
    ]
    assert_rows_equal(actual, [(3, 4, 1), (4, 8, 2), (5, 8, 2), (7, 8, 2), (8, 8, 2)])
    assert [day.day for day in noise_files.days()] == [3, 4, 5, 7, 8]


def test_failed_districts_are_reported_until_a_rerun_succeeds(spark, tmp_path):
    centres = [("Alto", Decimal(20), Decimal(31)), ("Bajo", Decimal(21), Decimal(31))]
    districts = spark.createDataFrame(
        centres, "district string, latitude decimal(9,7), longitude decimal(9,7)"
    )

    def land(failing_url_part: str) -> LandingResult:
        def fake_transport(request):
            assert "longitude=-31.0000000&start_date=2024-05-25" in request["url"]
            payload = {"hourly": {"time": ["2024-05-25T00:00"], "snowfall": [0.5]}}
            return (
                (503, "busy")
                if failing_url_part in request["url"]
                else (200, json.dumps(payload))
            )

        responses = fetching.fetch_district_weather(
            districts,
            "https://weather.example",
            MONDAY,
            fake_transport,
            NO_DELAY_RETRIES,
        )
        return landing.land_district_weather(responses, str(tmp_path), MONDAY)

    failure_report = raw_files(spark, str(tmp_path), "failed_districts")
    assert land("latitude=21") == LandingResult(rows=1, failures=1)
    assert_rows_equal(
        failure_report.read().select("file_date", "district", "reason"),
        [(MONDAY, "Bajo", "no_body")],
    )
    assert land("nothing") == LandingResult(rows=2, failures=0)
    assert failure_report.read().count() == 0


def test_fetches_and_lands_only_run_date_articles(spark, tmp_path):
    today_url, missing_url, old_url = (
        f"https://a.example/{day}/{name}"
        for day, name in ((TUESDAY, "a"), (TUESDAY, "b"), (MONDAY, "c"))
    )
    front_page_html = "".join(
        f'<h2><a href="{link}">Título {link[-1]}</a></h2>'
        for link in (today_url, missing_url, old_url)
    )
    html_by_url = {
        "https://a.example/": front_page_html,
        today_url: "<h2>Lead</h2>",
        old_url: "<h2>Old</h2>",
    }
    front_pages = spark.createDataFrame(
        [("EL_BRUMAL", "https://a.example/"), ("ZQD", "https://b.example/")],
        "journal string, url string",
    )

    def flaky_transport(request):
        if request["attempt"] == 1:
            raise TimeoutError
        return (
            (200, html_by_url[request["url"]])
            if request["url"] in html_by_url
            else (404, None)
        )

    fetched_pages = fetching.fetch_news_pages(
        front_pages, TUESDAY, flaky_transport, retries=NO_DELAY_RETRIES
    )
    assert landing.land_pages(fetched_pages, str(tmp_path), TUESDAY) == LandingResult(
        rows=4, failures=2
    )
    pages = raw_files(spark, str(tmp_path), "pages").read()
    assert_rows_equal(
        pages.where("http_status = 404").select("page_kind", "attempts"),
        [("front", 3), ("article", 2)],
    )
    assert_rows_equal(
        pages.where("page_kind = 'article'").select("url"),
        [(today_url,), (missing_url,)],
    )
    assert landing.land_news(pages, str(tmp_path), TUESDAY) == LandingResult(
        rows=2, failures=1
    )
    assert_rows_equal(
        raw_files(spark, str(tmp_path), "news").read().select("title", "description"),
        [
            ("Título a", "Lead"),
            ("Título b", "Error: Unable to fetch the webpage with status code 404"),
        ],
    )
    assert_rows_equal(
        raw_files(spark, str(tmp_path), "failed_front_pages")
        .read()
        .select("journal", "http_status"),
        [("ZQD", 404)],
    )


def test_failed_download_preserves_existing_file_and_does_not_block_other_feeds(
    spark, tmp_path
):
    raw_dir = str(tmp_path / "raw")
    content_by_url = {
        str(n): Path(
            _write_source_file(tmp_path / f"{n}.csv", [make_hourly_row(MONDAY, n)])
        ).read_bytes()
        for n in (1, 2)
    }
    content_by_url["page"] = b"<html>Under maintenance</html>"

    def fetch(**urls: str) -> list[tuple]:
        def flaky_transport(request):
            return (
                (200, [content_by_url[request["url"]]])
                if request["url"] in content_by_url and request["attempt"] > 1
                else (503, [])
            )

        report = fetching.fetch_published_feeds(
            spark, urls, flaky_transport, raw_dir, MONDAY, NO_DELAY_RETRIES
        )
        return [
            (download.feed, download.attempts, download.error is None)
            for download in report
        ]

    assert fetch(air="1", weather="1") == [("air", 2, True), ("weather", 2, True)]
    rerun_report = fetch(air="gone", weather="2", noise="page")
    assert rerun_report == [
        ("air", 3, False),
        ("noise", 2, False),
        ("weather", 2, True),
    ]
    for feed, value in (("air", 1), ("weather", 2)):
        assert_rows_equal(
            raw_files(spark, raw_dir, feed).read().select("file_date", "h01"),
            [(MONDAY, value)],
        )


def _create_responses_df(spark, *bodies: str):
    return create_table_df(
        spark,
        "district_responses",
        [dict(district=str(n), body=body) for n, body in enumerate(bodies)],
    )


def test_validates_json_numbers_by_value_and_strings_by_format(spark):
    expected_by_literal = {
        **{
            "1e2": "100",
            "1e-4": "0.0001",
            "1e7": "10000000",
            "5e-7": "0.000001",
            "-0.1234565": "-0.123457",
        },
        **{
            "1e-400": "0",
            "999999999999.9999994": "999999999999.999999",
            '"1.5"': "1.5",
            '" -2 "': "-2",
        },
        **dict.fromkeys(
            [
                "999999999999.9999995",
                "1e400",
                '"1e2"',
                '"0.1234567"',
                "true",
                "null",
                "[1]",
                "{}",
            ]
        ),
    }
    timestamps = [
        f"2024-05-25T{hour:02d}:00" for hour in range(len(expected_by_literal))
    ]
    body = f'{{"hourly": {{"time": {json.dumps(timestamps)}, "snowfall": [{", ".join(expected_by_literal)}]}}}}'
    actual = [
        row.snowfall
        for row in feeds.parse_district_hours(_create_responses_df(spark, body))
        .orderBy("obs_time")
        .collect()
    ]
    assert actual == [
        value and Decimal(value) for value in expected_by_literal.values()
    ]


def test_body_must_be_single_json_value_but_allows_duplicate_keys(spark):
    hourly_json = '"hourly": {"time": ["2024-05-25T00:00"], "x": 1, "x": 2}'
    malformed_bodies = [
        f'{{{hourly_json}}},{{"error": true}}',
        f"{{{hourly_json}}}] x",
        f"{{{hourly_json}, 'a': 1}}",
        f'{{{hourly_json}, "a": NaN}}',
    ]
    responses = _create_responses_df(
        spark,
        f'{{"unit": 1, "unit": 2, "seal": "x", {hourly_json}}}',
        '{"hourly": 5}',
        *malformed_bodies,
    )
    assert_rows_equal(
        feeds.parse_district_hours(responses).select("district"), [("0",)]
    )
    expected_failures = [
        ("1", "no_hours"),
        *((district, "invalid_json") for district in "2345"),
    ]
    assert_rows_equal(
        feeds.failed_districts(responses).select("district", "reason"),
        expected_failures,
    )
