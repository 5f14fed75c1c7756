"""Distributed computation of exact Voronoi cells for many maps, none of which has to fit in one task.

A site's cell contains the points that are no closer to any other site of its map. The four corners of the
map's padded bounding box act as extra sites, which makes every cell bounded without clipping it.

1. Each tile computes its cells from its own sites and the map's corners. This completes a single-tile map.
2. Another site can change such a cell only if it lies in one of the cell's circumcircles, which are centred on
   its vertices and pass through its site. A cell whose circumcircles stay inside its tile is final.
3. Two neighbours in different tiles lie in each other's circumcircles, so neither is final. Unresolved cells thus
   depend only on each other, and are retiled with shifted split points as long as each pass resolves enough of them.
4. The remaining cells traverse the last tile tree. At each level they are clipped against every child's sample
   site, and descend only into the children that their circumcircles still intersect.
5. They are clipped against the leaf tiles they reach, and the partial results for each cell are intersected in
   bounded-size groups.

A final cell is stored once, as a list of its neighbours alongside its own sites, which avoids shuffling it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    explode_outer,
    flatten,
    inline,
    lit,
    size,
    sqrt,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StructField,
    StructType,
)

from cityvane.functions.columns import evaluate_once
from cityvane.operators.joins import join_summary, union_all
from cityvane.session import materialize, materialize_compressed
from cityvane.spatial.outline import (
    RING_FIELDS,
    clip_by_tiles,
    retrace,
    trace_tiles,
    pad_radius,
)
from cityvane.spatial.tiles import (
    MAX_POOLED,
    ROOT_TILE,
    TILE_CAPACITY,
    TreeLevel,
    TileTree,
    assign_root_tile,
    bounding_box,
    in_bounded_groups,
    repartition_points,
    squared_distance_to_box,
    squared_length,
)

# Padding added to each side of a map's bounding box, in degrees.
PADDING = Decimal("0.2")
# Cells whose shared border is at most this long, in degrees, are treated as touching at a point.
MIN_BORDER_LENGTH = 1e-9

# Stored coordinates are whole numbers in this unit, so collinear and cocircular sites are detected exactly.
UNITS_PER_DEGREE = 10**7

# An edge of at most this many units is a rounding artefact where several bisectors meet at one vertex.
_VERTEX_TOLERANCE = 1e-5
_RING_TYPE = ArrayType(
    StructType([StructField(name, DoubleType()) for name in RING_FIELDS])
)
_XY_RING_TYPE = ArrayType(
    StructType([StructField(name, DoubleType()) for name in "xy"])
)

# Keep retiling as long as a pass leaves at most this fraction of its cells unresolved.
_MAX_UNRESOLVED_FRACTION = 0.75
# Multiples of the golden ratio keep each pass's splits away from all earlier ones, where the unresolved cells lie.
_SHIFT_PER_PASS = 0.618034
# Size of a cell with its ring, relative to a single site.
_CELL_WEIGHT = 4


def degrees_to_units(degrees: Column) -> Column:
    """Convert a coordinate from degrees to internal geometry units. Adding zero normalizes negative zero."""
    return (degrees * UNITS_PER_DEGREE).cast("double") + 0.0


def _point(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def _points(entries: Column | str) -> Column:
    return transform(entries, lambda entry: _point(entry["x"], entry["y"]))


def _radius(edge: Column) -> Column:
    """Return the padded radius of the circumcircle centred on an edge's vertex."""
    return pad_radius(sqrt(squared_length(edge["dx"], edge["dy"])))


def _influence_box() -> Column:
    """Return the bounding box of a cell's circumcircles, outside which no site can change the cell."""
    bounds = {}
    for axis in "xy":
        for side, extremum, sign in (("0", array_min, -1), ("1", array_max, 1)):
            offsets = transform(
                "ring", lambda edge: edge[f"d{axis}"] + sign * _radius(edge)
            )
            bounds[axis + side] = col(axis) + extremum(offsets)
    return struct(*(bound.alias(name) for name, bound in bounds.items()))


def _contains_site(box: Column) -> Column:
    """Check whether a tile's bounding box contains the cell's own site."""
    return squared_distance_to_box(col("x"), col("y"), box) == 0


def _explode_reached_children(cells: DataFrame) -> DataFrame:
    """Explode ``children`` to one row per ``child`` that a cell's circumcircles intersect, always keeping its own tile."""
    box = col("child.box")
    influence_box = col("reach")
    overlaps_x = (box["x0"] <= influence_box["x1"]) & (influence_box["x0"] <= box["x1"])
    overlaps = (
        overlaps_x
        & (box["y0"] <= influence_box["y1"])
        & (influence_box["y0"] <= box["y1"])
    )

    def circle_intersects_box(edge: Column) -> Column:
        return sqrt(
            squared_distance_to_box(col("x") + edge["dx"], col("y") + edge["dy"], box)
        ) <= _radius(edge)

    exploded = cells.withColumn("reach", evaluate_once(_influence_box())).withColumn(
        "child", explode_outer("children")
    )
    candidates = exploded.drop("children").where(_contains_site(box) | overlaps)
    return candidates.withColumn(
        "reached",
        evaluate_once(_contains_site(box) | exists("ring", circle_intersects_box)),
    ).where("reached")


def _aggregate_tiles(
    tree: TileTree, weighted_size: int, *extra_columns: Column | str
) -> DataFrame:
    """Return one row per tile with its ``members`` (including ``extra_columns``), ``box`` and a ``whole``-map flag."""
    members = tree.sites.select(*tree.tile_key, "x", "y", *extra_columns)
    member = struct(*members.drop(*tree.tile_key).columns)
    by_tile = repartition_points(members, weighted_size, *tree.tile_key).groupBy(
        tree.tile_key
    )
    tiles = by_tile.agg(
        collect_list(member).alias("members"), bounding_box().alias("box")
    )
    return tiles.withColumn("whole", col("tile") == ROOT_TILE)


class VoronoiDiagram:
    """The Voronoi cells of ``sites``, which has the map's ``keys``, finite ``lat`` and ``lon`` and any other columns.

    Sites at the same location share a cell. A location is identified by ``spot_key``: the keys, ``x`` and ``y``.
    """

    def __init__(
        self, sites: DataFrame, keys: Sequence[str] = (), capacity: int = TILE_CAPACITY
    ) -> None:
        self.keys = list(keys)
        self.spot_key = [*keys, "x", "y"]
        self.sites = assign_root_tile(
            sites.withColumns(
                {"x": degrees_to_units(col("lon")), "y": degrees_to_units(col("lat"))}
            )
        )
        self._tree = TileTree.build(self.sites, keys, max(2, capacity), per_spot=2)
        key_schema = self.sites.select(self.spot_key).schema
        self._cell_schema = StructType(
            [*key_schema, StructField("ring", _RING_TYPE)]
        ).toNullable()
        self._most_pooled = max(2, min(MAX_POOLED, capacity))
        self._traced: dict[tuple[str, ...], DataFrame] = {}

    def cells(self) -> DataFrame:
        """Return each location's cell ``area``, ``perimeter`` and counter-clockwise ``vertices``, in degrees."""
        return self._rings().select(*self.spot_key, *self._shape())

    @staticmethod
    def _shape() -> list[Column]:
        x, y = col("x"), col("y")

        def sum_over_edges(edge_fn) -> Column:
            return aggregate("ring", lit(0.0), lambda acc, edge: acc + edge_fn(edge))

        # Each edge forms a triangle with the site, whose height is half the distance to the neighbour.
        area = (
            sum_over_edges(
                lambda edge: edge["length"]
                * sqrt(squared_length(edge["x"] - x, edge["y"] - y))
            )
            / 4
        )
        vertices = transform(
            F.filter("ring", lambda edge: edge["length"] > _VERTEX_TOLERANCE),
            lambda edge: struct(
                ((y + edge["dy"]) / UNITS_PER_DEGREE).alias("lat"),
                ((x + edge["dx"]) / UNITS_PER_DEGREE).alias("lon"),
            ),
        )
        return [
            (area / UNITS_PER_DEGREE**2).alias("area"),
            (sum_over_edges(lambda edge: edge["length"]) / UNITS_PER_DEGREE).alias(
                "perimeter"
            ),
            vertices.alias("vertices"),
        ]

    def sites_with_cells(self, *columns: str) -> DataFrame:
        """Return every site's keys and ``columns`` (all by default) with the `cells` columns for its location."""
        columns = columns or self.sites.drop(*self.spot_key, "tile").columns
        cells = (
            self._rings(*columns)
            .select(*self.spot_key, "sites", *self._shape())
            .dropna(subset=self.spot_key)
        )
        shape_columns = cells.drop(*self.spot_key, "sites").columns
        is_complete = size("sites") == 1 if self._tree.thinned else lit(True)
        exploded = cells.where(is_complete).select(
            *self.keys, inline("sites"), *shape_columns
        )
        return exploded.unionByName(
            self.sites.join(cells.where(~is_complete), self.spot_key).select(
                exploded.columns
            )
        )

    def borders(self, members: DataFrame) -> DataFrame:
        """Return pairs of ``members`` rows, keyed by ``spot_key``, whose cells are adjacent, as structs ``a`` and ``b``.

        Each pair appears once, in no particular orientation.
        """
        edges = self._rings().select(*self.spot_key, explode("ring").alias("edge"))
        neighbour = _point(col("edge.x"), col("edge.y"))
        is_border = col("edge.length") > MIN_BORDER_LENGTH * UNITS_PER_DEGREE
        shared_edges = edges.where(is_border & (struct("x", "y") < neighbour))

        def select_members_as(name: str) -> DataFrame:
            return members.select(*self.spot_key, struct(*members.columns).alias(name))

        edges_with_a = shared_edges.join(select_members_as("a"), self.spot_key).select(
            *self.keys, "a", "edge.x", "edge.y"
        )
        return edges_with_a.join(select_members_as("b"), self.spot_key).select(
            *self.keys, "a", "b"
        )

    def _rings(self, *site_columns: str) -> DataFrame:
        """Return each location with its ``ring`` and its ``sites`` in the tree, which include at least ``site_columns``."""
        if self._traced and not site_columns:
            return next(iter(self._traced.values()))
        if site_columns not in self._traced:
            self._traced[site_columns] = self._trace(
                struct(*site_columns) if site_columns else lit(True)
            )
        return self._traced[site_columns]

    def _trace(self, site_payload: Column) -> DataFrame:
        tree = self._tree
        tiles = self._with_corners(
            _aggregate_tiles(tree, tree.size, site_payload.alias("site"))
        )
        sites_field = StructField(
            "sites",
            ArrayType(tiles.schema["members"].dataType.elementType["site"].dataType),
        )

        def compute_cells(tiles: DataFrame, xy_only: bool) -> DataFrame:
            result_fields = StructField(
                "ring", _XY_RING_TYPE if xy_only else _RING_TYPE
            ), StructField("final", BooleanType())
            schema = StructType(
                [*self._cell_schema[:-1], sites_field, *result_fields]
            ).toNullable()
            return tiles.mapInArrow(partial(trace_tiles, self.keys, xy_only), schema)

        resolved = []
        while tree.levels:
            cells = materialize_compressed(
                compute_cells(tiles, xy_only=True).withColumn("tile", lit(ROOT_TILE)),
                "final",
            )
            resolved.append(cells.where("final").drop("final", "tile"))
            unresolved = cells.where(~col("final")).drop("final")
            if unresolved.count() > _MAX_UNRESOLVED_FRACTION * tree.size:
                rings = self._across_tiles(
                    self._retraced(unresolved.drop("sites")), tree
                )
                remaining = unresolved.drop("ring", "tile").join(rings, self.spot_key)
                break
            shift = (len(resolved) * _SHIFT_PER_PASS + 0.5) % 1 - 0.5
            tree = TileTree.build(unresolved, self.keys, tree.capacity, shift=shift)
            tiles = _aggregate_tiles(tree, _CELL_WEIGHT * tree.size, "sites", "ring")
        else:
            remaining = compute_cells(tiles, xy_only=False).drop("final")
        return (
            remaining.unionByName(self._retraced(union_all(resolved)))
            if resolved
            else remaining
        )

    def _with_corners(self, tiles: DataFrame) -> DataFrame:
        """Add the ``corners`` of the padded bounding box of each tile's map."""
        tree, extent, padding = (
            self._tree,
            col("box"),
            float(PADDING * UNITS_PER_DEGREE),
        )
        if tree.levels:
            extents = self.sites.groupBy(tree.tile_key).agg(
                bounding_box().alias("extent")
            )
            keyed_by_root = tiles.withColumn(
                "tile", substring("tile", 1, len(ROOT_TILE))
            )
            tiles = join_summary(
                keyed_by_root, extents, tree.tile_key, at_most=tree.maps
            )
            extent = coalesce("extent", "box")
        bounds = {
            axis: (extent[f"{axis}0"] - padding, extent[f"{axis}1"] + padding)
            for axis in "xy"
        }
        return tiles.withColumn(
            "corners", array(*(_point(x, y) for x in bounds["x"] for y in bounds["y"]))
        )

    def _across_tiles(self, cells: DataFrame, tree: TileTree) -> DataFrame:
        """Finalize cells that start at the root of ``tree`` and were already clipped against their own tile in it."""
        tree, leaves_by_level = (
            replace(tree, sites=tree.sites.select(*self.spot_key, "tile")),
            [],
        )
        for level in tree.levels:
            matches = materialize(
                self._descend(cells, level, is_first=not leaves_by_level)
            )
            cells = matches.where(~col("leaf"))
            leaves_by_level.append(matches.where("leaf").drop("leaf"))
        leaf_matches = union_all(leaves_by_level)
        cross_tile_batches = tree.meet(
            leaf_matches.where(~col("at_home")).drop("at_home"), ["x", "y"]
        )
        own_tile_parts = leaf_matches.where("at_home").select(self._cell_schema.names)
        parts = own_tile_parts.unionByName(
            cross_tile_batches.mapInArrow(clip_by_tiles, self._cell_schema)
        )
        max_parts = sum(level.size for level in tree.levels)
        if max_parts > self._most_pooled:
            max_parts = (
                leaf_matches.groupBy(self.spot_key)
                .count()
                .agg(F.max("count"))
                .first()[0]
                or 0
            )
        while max_parts > 1:
            parts = self._intersected(parts)
            max_parts = max_parts / self._most_pooled
        return parts

    def _retraced(self, xy_cells: DataFrame) -> DataFrame:
        schema = StructType([*xy_cells.drop("ring").schema, self._cell_schema["ring"]])
        return xy_cells.mapInArrow(retrace, schema.toNullable())

    def _intersected(self, parts: DataFrame, *aggregates: Column) -> DataFrame:
        """Intersect a cell's partial results in bounded-size groups, also computing ``aggregates`` for each group."""
        groups = in_bounded_groups(
            parts, self.spot_key, [xxhash64(*parts.columns)], self._most_pooled
        )
        ring = flatten(collect_list(_points("ring"))).alias("ring")
        return self._retraced(groups.agg(*aggregates, ring).drop("group"))

    def _descend(self, cells: DataFrame, level: TreeLevel, is_first: bool) -> DataFrame:
        xy_ring = concat(_points("ring"), _points("children")).alias("ring")
        clipped = self._retraced(
            level.offer(cells).select("tile", *self.spot_key, xy_ring)
        )
        if not is_first:
            clipped = self._intersected(clipped, collect_list("tile").alias("tiles"))
            clipped = clipped.withColumn("tile", explode("tiles")).drop("tiles")
        matches = _explode_reached_children(level.offer(clipped)).withColumn(
            "at_home", _contains_site(col("child.box"))
        )
        return matches.select(
            *self.spot_key, "ring", "child.tile", "child.leaf", "at_home"
        )
