"""Single-linkage clustering with a distance threshold, without enumerating all nearby pairs of points."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, struct

from cityvane.operators.joins import with_group_aggregate
from cityvane.spatial.components import label_components
from cityvane.spatial.nearest import SiteIndex
from cityvane.spatial.tiles import TILE_CAPACITY

_GRID_KEY = ["square_x", "square_y"]

# Offsets of grid cells that may contain a point within the radius. Forward only, so each pair is checked once.
_FORWARD_NEIGHBOUR_OFFSETS = [
    (dx, dy) for dx in range(3) for dy in range(-2, 3) if (dx, dy) > (0, 0)
]


def cluster_by_distance(
    points_df: DataFrame, point_id: str, radius: float, capacity: int = TILE_CAPACITY
) -> DataFrame:
    """Cluster on ``x`` and ``y``, returning ``point_id``, ``group_id`` (the cluster's lowest id) and ``group_size``.

    Points at most ``radius`` apart are connected. The plane is divided into grid cells small enough that all points
    in a cell are connected. Two cells are connected if any point in one has its nearest neighbour in the other
    within the radius. The cost therefore stays linear regardless of point density.
    """
    cell_size = 0.99 * radius / math.sqrt(2)
    grid_df = points_df.select(
        point_id,
        "x",
        "y",
        *(floor(col(axis) / cell_size).alias(f"square_{axis}") for axis in "xy"),
    )
    index = SiteIndex(
        with_group_aggregate(grid_df, _GRID_KEY, "node", F.min, point_id),
        _GRID_KEY,
        point_id,
        capacity=capacity,
    )
    occupied_cells_df = index.sites.where(col(point_id) == col("node")).select(
        _GRID_KEY
    )

    neighbours = array(
        *(
            struct(
                (col("square_x") + dx).alias("square_x"),
                (col("square_y") + dy).alias("square_y"),
            )
            for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
        )
    )
    probes_df = index.sites.select(
        col(point_id).alias("probe_id"),
        col("node").alias("a"),
        "x",
        "y",
        inline(neighbours),
    )
    nearest_df = index.nearest(
        probes_df.join(occupied_cells_df, _GRID_KEY, "left_semi"), "probe_id"
    )
    edges_df = (
        nearest_df.where(col("squared_distance") <= radius**2)
        .select("a", col("node").alias("b"))
        .distinct()
    )
    return label_components(index.sites.select(point_id, "node"), edges_df).select(
        point_id, "group_id", "group_size"
    )
