"""Compare tiled spatial algorithms with brute-force results, using tiles small enough to exercise every search step."""

from __future__ import annotations

import math
import os
import random
from decimal import Decimal
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    startswith,
    xxhash64,
)

from cityvane.session import get_shared_folder
from cityvane.spatial.components import find_connected_components
from cityvane.spatial.nearest import SiteIndex
from cityvane.spatial.outline import clip_by_tiles
from cityvane.spatial.proximity import cluster_by_distance
from cityvane.spatial.tiles import TileTree, assign_root_tile, in_bounded_groups
from cityvane.spatial.voronoi import VoronoiDiagram
from tests import brute_geometry as brute
from tests.support import assert_rows_equal, get_final_plan, create_isolated_session


def _build_layouts() -> dict[str, list[tuple[int, int]]]:
    """Return the site coordinates for each test layout, in units of 1e-7 degrees."""
    rng = random.Random(7)
    clusters = [
        (rng.randrange(10**7), rng.randrange(10**7), 10 ** rng.randint(2, 5))
        for _ in range(6)
    ]
    circle_points = [
        (x, y)
        for x in range(-65, 66)
        for y in range(-65, 66)
        if x * x + y * y == 65 * 65
    ]
    return {
        "even": [(rng.randrange(10**7), rng.randrange(10**7)) for _ in range(500)],
        "towns": [
            (round(rng.gauss(x, stddev)), round(rng.gauss(y, stddev)))
            for x, y, stddev in clusters * 40
        ],
        "grid": [
            (1000 * column, 1000 * row) for column in range(12) for row in range(12)
        ],
        "meridian": [(0, 500 * step) for step in range(70)],
        "diagonal": [(300 * step, 400 * step) for step in range(70)],
        "corner": [(0, -100 * step) for step in range(20)]
        + [(-100 * step, 0) for step in range(1, 20)],
        "circle": [(1000 * x, 1000 * y) for x, y in circle_points],
        "wheel": [(0, 0), *((1000 * x, 1000 * y) for x, y in circle_points)],
        "crowded spot": [(5, 5)] * 60
        + [(rng.randrange(12), rng.randrange(12)) for _ in range(60)],
        "outlier": [
            (-3 * 10**8, -2 * 10**8),
            *((rng.randrange(10**4), rng.randrange(10**4)) for _ in range(80)),
        ],
        "lone": [(0, 0)],
    }


LAYOUTS = _build_layouts()
SITES = [
    (name, site_id, float(x), float(y))
    for name, points in LAYOUTS.items()
    for site_id, (x, y) in enumerate(points)
]
SITE_SCHEMA = "layout string, id long, x double, y double"


def _to_lat_lon(x: int, y: int) -> tuple[Decimal, Decimal]:
    return 20 + Decimal(y).scaleb(-7), -31 + Decimal(x).scaleb(-7)


@pytest.fixture(scope="module", params=[6, 100, 1000])
def diagram(spark, request):
    rows = [
        (name, site_id, *_to_lat_lon(*point))
        for name, points in LAYOUTS.items()
        for site_id, point in enumerate(points)
    ]
    sites_df = spark.createDataFrame(
        rows, "layout string, id long, lat decimal(9,7), lon decimal(9,7)"
    )
    return VoronoiDiagram(sites_df, ["layout"], capacity=request.param)


def _get_layout_points(layout: str) -> list[brute.Point]:
    return [brute.point(*_to_lat_lon(*coords)) for coords in LAYOUTS[layout]]


def test_voronoi_cells_match_brute_force_for_any_tile_capacity(diagram):
    actual = diagram.sites_with_cells().collect()
    assert len(actual) == len(SITES)
    expected = {
        layout: [
            brute.cells(_get_layout_points(layout))[point]
            for point in _get_layout_points(layout)
        ]
        for layout in LAYOUTS
    }
    for row in actual:
        cell = expected[row.layout][row.id]
        assert (row.area, row.perimeter) == pytest.approx(
            (cell.area, cell.perimeter), rel=1e-9, abs=0
        ), row
        cell.assert_outline(row.vertices)


def test_cells_sharing_only_a_vertex_are_not_adjacent(diagram):
    expected = []
    for layout in LAYOUTS:
        points = _get_layout_points(layout)
        cells = brute.cells(points)
        expected += [
            (layout, a, b)
            for a, b in combinations(range(len(points)), 2)
            if points[b] in cells[points[a]].neighbours
        ]
    pairs_df = diagram.borders(diagram.sites)
    assert_rows_equal(
        pairs_df.select("layout", least("a.id", "b.id"), greatest("a.id", "b.id")),
        expected,
    )


def test_cell_can_extend_beyond_padded_bounding_box(spark):
    sites_df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0)], "lat double, lon double")
    cell = VoronoiDiagram(sites_df).sites_with_cells().where("lon = 0").first()
    assert cell.area == pytest.approx(0.49)
    assert_rows_equal(cell.vertices, [(0.0, -0.2), (0.7, 0.5), (-0.7, 0.5)])


def test_large_diagram_is_stored_compactly_without_shuffling_polygons(spark):
    def list_stored_files() -> set[Path]:
        return {
            Path(directory, name)
            for directory, _, names in os.walk(shared_dir)
            for name in names
        }

    shared_dir = urlparse(get_shared_folder(spark)).path
    lat, lon = (
        (pmod(xxhash64("id", lit(axis)), 10**7) / 10**7).alias(axis)
        for axis in ("lat", "lon")
    )
    sites_df = spark.range(0, 20_000, 1, 4).select("id", lat, lon)
    existing_files = list_stored_files()
    cells_df = (
        VoronoiDiagram(sites_df)
        .sites_with_cells("id")
        .select("id", "area", "perimeter")
    )
    assert "Join" not in get_final_plan(cells_df)
    assert (
        sum(path.stat().st_size for path in list_stored_files() - existing_files)
        < 250 * 20_000
    )
    assert_rows_equal(
        cells_df,
        VoronoiDiagram(sites_df, capacity=20_000)
        .sites_with_cells()
        .select(cells_df.columns)
        .collect(),
    )


def test_clipping_many_tiles_yields_bounded_batches():
    sites = [{"x": float(x), "y": float(y)} for x, y in LAYOUTS["even"]]
    corners = [{"x": x, "y": y} for x in (-1e7, 2e7) for y in (-1e7, 2e7)]
    query_cells = [site | {"ring": corners} for site in sites]
    tiles = pa.RecordBatch.from_pylist([{"visitors": query_cells, "sites": sites}] * 40)
    clipped_batches = list(clip_by_tiles(iter([tiles])))
    assert max(map(len, clipped_batches)) < 10_000
    (single_tile_batch,) = clip_by_tiles(iter([tiles[:1]]))
    assert pa.Table.from_batches(clipped_batches).equals(
        pa.Table.from_batches([single_tile_batch] * 40)
    )


def test_splits_only_tiles_over_capacity_and_bounds_tile_and_batch_sizes(spark):
    tree = TileTree.build(
        assign_root_tile(spark.createDataFrame(SITES, SITE_SCHEMA)),
        ["layout"],
        capacity=20,
        per_spot=2,
    )
    assert (
        tree.sites.groupBy(tree.tile_key).count().agg(F.max("count")).first()[0] <= 20
    )
    for level in tree.levels:
        split_tiles_df = level.parents.select("layout", col("tile").alias("parent"))
        descendant_sites_df = split_tiles_df.join(tree.sites, "layout").where(
            startswith("tile", "parent")
        )
        assert (
            descendant_sites_df.groupBy(split_tiles_df.columns)
            .count()
            .agg(F.min("count"))
            .first()[0]
            > 20
        )
    skewed_df = tree.sites.where("layout = 'lone'").select(
        *tree.tile_key, explode(sequence(lit(1), lit(2000))).alias("n")
    )
    batch_sizes = [len(row.visitors) for row in tree.meet(skewed_df, ["n"]).collect()]
    assert sum(batch_sizes) == 2000
    assert max(batch_sizes) <= 2 * 20


def test_rows_with_same_key_are_split_into_bounded_groups(spark):
    df = spark.range(25).select((col("id") > 1).alias("key"), "id")
    group_sizes_df = (
        in_bounded_groups(df, ["key"], ["id"], 10)
        .agg(size(collect_list("id")))
        .drop("group")
    )
    assert_rows_equal(group_sizes_df, [(False, 2), (True, 10), (True, 10), (True, 3)])


@pytest.mark.parametrize(("count", "capacity"), [(1, 5), (4, 8), (4, 1000)])
def test_nearest_sites_match_brute_force_and_break_ties_by_lowest_id(
    spark, count, capacity
):
    rng, query_points = random.Random(3), []
    for layout, site_coords in LAYOUTS.items():
        for point_id in range(60):
            (x, y), offset_scale = rng.choice(site_coords), rng.choice(
                [0, 500, 10**4, 10**9]
            )
            query_points.append(
                (
                    layout,
                    point_id,
                    float(x + offset_scale * rng.randint(-2, 2)),
                    float(y + offset_scale * rng.randint(-2, 2)),
                )
            )
    query_points += [("circle", -1, 0.0, 0.0), ("no such map", 0, 0.0, 0.0)]

    expected = []
    for layout, point_id, x, y in query_points:
        ranked_sites = sorted(
            ((x - a) * (x - a) + (y - b) * (y - b), site_id)
            for site_id, (a, b) in enumerate(LAYOUTS.get(layout, []))
        )
        expected += [
            (layout, point_id, site_id, squared_distance)
            for squared_distance, site_id in ranked_sites[:count]
        ]
    index = SiteIndex(
        spark.createDataFrame(SITES, SITE_SCHEMA), ["layout"], "id", count, capacity
    )
    actual_df = index.nearest(
        spark.createDataFrame(
            query_points, "layout string, point long, x double, y double"
        ),
        "point",
    )
    assert_rows_equal(
        actual_df.select("layout", "point", "id", "squared_distance"), expected
    )


def test_query_points_are_not_regrouped_during_tree_descent(spark, monkeypatch):
    monkeypatch.setattr(
        "cityvane.spatial.nearest.in_bounded_groups",
        lambda *_: pytest.fail("regrouped"),
    )
    sites_df = spark.createDataFrame(
        [site for site in SITES if site[0] == "even"], SITE_SCHEMA
    )
    actual_df = SiteIndex(sites_df, ["layout"], "id", capacity=300).nearest(
        sites_df.withColumnRenamed("id", "point"), "point"
    )
    assert_rows_equal(
        actual_df.select("point", "id"),
        [(site_id, site_id) for site_id in range(len(LAYOUTS["even"]))],
    )


@pytest.mark.parametrize("radius", [3, 500, 1000])
def test_distance_clusters_match_brute_force(spark, radius):
    points = [
        point
        for layout in ("towns", "grid", "diagonal", "crowded spot", "outlier")
        for point in LAYOUTS[layout]
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if math.dist(points[a], points[b]) <= radius
    ]
    expected = [
        (node, min(cluster), len(cluster))
        for node, cluster in brute.groups(range(len(points)), edges).items()
    ]
    points_df = spark.createDataFrame(
        [(n, float(x), float(y)) for n, (x, y) in enumerate(points)],
        "id long, x double, y double",
    )
    assert_rows_equal(
        cluster_by_distance(points_df, "id", radius, capacity=16), expected
    )


def test_finds_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-400, 400), 800)
    graphs = {
        "chain": list(zip(chain, chain[1:])),
        "hub": [(2**62, 2**62 + leaf) for leaf in range(-200, 200)],
        "sparse": [(rng.randrange(500), rng.randrange(500)) for _ in range(300)],
    }
    expected = []
    for name, edges in graphs.items():
        components = brute.groups({node for edge in edges for node in edge}, edges)
        expected += [
            (name, node, min(component))
            for node, component in components.items()
            if node != min(component)
        ]
    session = create_isolated_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    rows = [(name, *edge) for name in graphs for edge in graphs[name]]
    edges_df = session.createDataFrame(rows, "graph string, a long, b long")
    assert_rows_equal(
        find_connected_components(edges_df.repartition(8), ["graph"]), expected
    )
