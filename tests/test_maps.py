"""Test the map queries against an exact brute-force geometry implementation."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from cityvane.plans import dashboard, maps
from cityvane.plans.defaults import DASHBOARD_DAY, NO2
from cityvane.plans.readings import NOISE_PERIOD_READINGS_SQL
from tests import brute_geometry as brute
from tests.support import assert_rows_equal, run_duckdb_query, read_rows


def _get_expected_colour(value, vmin, vmax) -> str:
    normalised = min(max(Fraction(value - vmin) / Fraction(vmax - vmin), 0), 1)
    red, green = (
        (510 * normalised, 128 + 254 * normalised)
        if normalised <= 0.5
        else (255, 510 * (1 - normalised))
    )
    return "#{:02x}{:02x}00".format(
        *(math.floor(channel + Fraction(1, 2)) for channel in (red, green))
    )


def _places(data_dir: str) -> dict[int, brute.Point]:
    return {
        row["station_id"]: brute.point(row["latitude"], -row["longitude"])
        for row in read_rows(data_dir, "dim_station")
    }


def _get_daily_station_values(data_dir: str) -> dict[tuple, dict[int, Decimal]]:
    """Return each known station's daily value, grouped by metric and date."""
    values = defaultdict(dict)
    known_stations = _places(data_dir)
    for fact in sorted(
        read_rows(data_dir, "fact_measure"), key=lambda fact: fact["measure_id"]
    ):
        if fact["station_id"] in known_stations:
            values[fact["metric_id"], fact["measure_date"]].setdefault(
                fact["station_id"], fact["measure"]
            )
    return values


def _get_no2_metric(data_dir: str) -> dict:
    return next(
        metric
        for metric in read_rows(data_dir, "dim_metric")
        if (metric["feed"], metric["metric_code"]) == NO2
    )


def _get_no2_daily_values(data_dir: str) -> dict:
    no2_id = _get_no2_metric(data_dir)["metric_id"]
    return {
        day: values
        for (metric_id, day), values in _get_daily_station_values(data_dir).items()
        if metric_id == no2_id
    }


def _get_no2_range(data_dir: str) -> tuple[Decimal, Decimal]:
    return _get_no2_metric(data_dir)["vmin"], _get_no2_metric(data_dir)["vmax"]


def test_metric_map(spark, data_dir):
    locations = _places(data_dir)
    values = _get_no2_daily_values(data_dir)[DASHBOARD_DAY]
    colour_range = _get_no2_range(data_dir)
    cells = brute.cells(map(locations.get, values))
    actual_rows = dashboard.metric_map(spark, data_dir).collect()
    assert sorted(row.station_id for row in actual_rows) == sorted(values)
    for row in actual_rows:
        location = locations[row.station_id]
        assert (row.lat, row.lon) == tuple(map(float, location))
        assert (row.measure, row.colour) == (
            values[row.station_id],
            _get_expected_colour(row.measure, *colour_range),
        )
        assert row.area == pytest.approx(cells[location].area, rel=1e-9, abs=0)
        cells[location].assert_outline(row.vertices)


def test_voronoi_cells_for_all_maps(spark, awkward_dir):
    locations = _places(awkward_dir)
    values_by_map = _get_daily_station_values(awkward_dir)
    actual_rows = maps.voronoi_cells(spark, awkward_dir).collect()
    assert_rows_equal(
        [row[:3] for row in actual_rows],
        [(*key, station) for key in values_by_map for station in values_by_map[key]],
    )
    for row in actual_rows:
        cell = brute.cells(map(locations.get, values_by_map[row[:2]]))[
            locations[row.station_id]
        ]
        assert (row.area, row.perimeter) == pytest.approx(
            (cell.area, cell.perimeter), rel=1e-9, abs=0
        )
        cell.assert_outline(row.vertices)


def test_voronoi_neighbours(spark, data_dir):
    locations = _places(data_dir)
    cells = brute.cells(locations.values())
    expected = [
        (
            a,
            b,
            math.hypot(
                locations[a][0] - locations[b][0], locations[a][1] - locations[b][1]
            ),
        )
        for a, b in combinations(sorted(locations), 2)
        if locations[b] in cells[locations[a]].neighbours
    ]
    assert_rows_equal(maps.voronoi_neighbours(spark, data_dir), expected)


def test_area_weighted_means(spark, data_dir):
    locations, expected = _places(data_dir), []
    for day, values in _get_no2_daily_values(data_dir).items():
        stations_per_location = Counter(map(locations.get, values))
        cells = brute.cells(stations_per_location)
        weights = {
            station: cells[locations[station]].area
            / stations_per_location[locations[station]]
            for station in values
        }
        weighted_sum = sum(
            weight * float(values[station]) for station, weight in weights.items()
        )
        total_area = sum(weights.values())
        expected.append(
            (
                day,
                len(values),
                total_area,
                weighted_sum / total_area,
                float(sum(values.values())) / len(values),
            )
        )
    assert_rows_equal(maps.area_weighted_means(spark, data_dir), expected)


def test_hotspot_regions(spark, data_dir):
    locations, (_, vmax), expected = _places(data_dir), _get_no2_range(data_dir), []
    for day, values in _get_no2_daily_values(data_dir).items():
        cells = brute.cells(map(locations.get, values))
        hotspots = [station for station, measure in values.items() if measure >= vmax]
        edges = [
            (a, b)
            for a, b in combinations(hotspots, 2)
            if locations[b] in {locations[a], *cells[locations[a]].neighbours}
        ]
        regions = brute.groups(hotspots, edges)
        expected += [
            (day, station, values[station], min(region), len(region))
            for station, region in regions.items()
        ]
    assert_rows_equal(maps.hotspot_regions(spark, data_dir), expected)


def test_noise_map(spark, data_dir):
    readings = dict(run_duckdb_query(data_dir, NOISE_PERIOD_READINGS_SQL).fetchall())
    sites = []
    for row in read_rows(data_dir, "noise_catalog"):
        code, location = re.fullmatch("... *([0-9]{1,9}) *", row["nmt"] or ""), (
            row["latitud"],
            row["longitud"],
        )
        if code and all(
            coord is not None and math.isfinite(coord) for coord in location
        ):
            sites.append((int(code[1]), row["nombre"], brute.point(*location)))
    cells = brute.cells(location for *_, location in sites)
    expected = []
    for code, name, location in sites:
        level = readings.get(code)
        display_values = (
            (Decimal("-1.000000"), "gray")
            if level is None
            else (level, _get_expected_colour(level, 0, 110))
        )
        expected.append((code, name, *display_values, cells[location].area))
    assert_rows_equal(
        dashboard.noise_night_map(spark, data_dir).drop("vertices"), expected
    )
