"""Exact k-nearest-neighbour join of points to sites in the same map, with no distance limit."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    explode_outer,
    get,
    isnull,
    lit,
    row_number,
    sort_array,
    transform,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from cityvane.operators.joins import union_all
from cityvane.session import materialize
from cityvane.spatial.blocks import (
    get_coordinates,
    slice_batches,
    iter_row_blocks,
    iter_list_slices,
)
from cityvane.spatial.tiles import (
    MAX_POOLED,
    TILE_CAPACITY,
    TreeLevel,
    TileTree,
    assign_root_tile,
    in_bounded_groups,
    repartition_points,
    squared_distance_to_box,
    squared_length,
)

# Cap squared distances at a finite value, because infinity marks sites that have already been selected.
_MAX_DISTANCE = 1e300


def _find_nearest_in_tiles(
    count: int, site_id: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "visitors"):
        points = batch["visitors"].flatten()
        sites = batch["sites"].flatten()
        (x, y), (site_x, site_y) = get_coordinates(points), get_coordinates(sites)
        ids = sites.field(site_id).to_numpy()
        matches = []
        for point_slice, site_slice in zip(
            iter_list_slices(batch["visitors"]), iter_list_slices(batch["sites"])
        ):
            site_order = site_slice.start + np.argsort(ids[site_slice])
            for block in iter_row_blocks(point_slice, len(site_order)):
                sq_dist = (x[block, None] - site_x[site_order]) ** 2 + (
                    y[block, None] - site_y[site_order]
                ) ** 2
                np.minimum(sq_dist, _MAX_DISTANCE, out=sq_dist)
                rows = np.arange(len(sq_dist))
                for _ in range(min(count, len(site_order))):
                    nearest_idx = sq_dist.argmin(axis=1)
                    matches.append(
                        (
                            block.start + rows,
                            site_order[nearest_idx],
                            sq_dist[rows, nearest_idx],
                        )
                    )
                    sq_dist[rows, nearest_idx] = np.inf
        if matches:
            point_idx, site_idx, sq_dist = map(np.concatenate, zip(*matches))
            yield pa.record_batch(
                {
                    "point": points.take(point_idx),
                    "site": sites.take(site_idx),
                    "squared_distance": sq_dist,
                }
            )


class SiteIndex:
    """Spatial index for finding the ``count`` nearest sites.

    ``sites`` has the map's ``keys``, finite ``x`` and ``y``, an integer ``site_id`` that is unique within
    a map, and any additional columns to return with each match.
    """

    def __init__(
        self,
        sites: DataFrame,
        keys: Sequence[str],
        site_id: str,
        count: int = 1,
        capacity: int = TILE_CAPACITY,
    ) -> None:
        self._site_id, self._count = site_id, count
        self._details = [
            name for name in sites.columns if name not in (*keys, "x", "y", site_id)
        ]
        self.sites = assign_root_tile(
            sites.select(*keys, "x", "y", site_id, *self._details)
        )
        self._tree = TileTree.build(self.sites, keys, capacity, per_spot=count)
        self.maps = self._tree.maps

    def nearest(self, points_df: DataFrame, point_id: str) -> DataFrame:
        """Return each point once per match, with the site's id, its additional columns and ``squared_distance``.

        ``points_df`` has the map's keys, finite ``x`` and ``y`` and a ``point_id`` that is unique within a map.
        Ties are broken by lowest site id. Points whose map has no sites are dropped.
        """
        tree = self._tree
        probes_df = assign_root_tile(points_df)
        if tree.levels:
            leaf_dfs = [
                tree.levels[0]
                .offer(probes_df)
                .where(isnull("children"))
                .drop("children")
            ]
            probes_df = repartition_points(probes_df, probes_df.count(), point_id)
            for level in tree.levels:
                candidates_df = materialize(
                    self._descend(probes_df, level, points_df.columns)
                )
                probes_df = candidates_df.where(~col("leaf"))
                leaf_dfs.append(candidates_df.where("leaf").drop("leaf"))
            probes_df = union_all(leaf_dfs).select(*points_df.columns, "tile")
        cogrouped_df = tree.meet(probes_df, [point_id])
        point_type, site_type = (
            field.dataType.elementType for field in cogrouped_df.schema
        )
        schema = StructType(
            [
                StructField("point", point_type),
                StructField("site", site_type),
                StructField("squared_distance", DoubleType()),
            ]
        )
        matches_df = cogrouped_df.mapInArrow(
            partial(_find_nearest_in_tiles, self._count, self._site_id), schema
        ).select(
            "point.*",
            *(
                col("site")[name].alias(name)
                for name in (self._site_id, *self._details)
            ),
            "squared_distance",
        )
        if not tree.levels:
            return matches_df
        window = Window.partitionBy(*tree.keys, point_id).orderBy(
            "squared_distance", self._site_id
        )
        return (
            matches_df.withColumn("rank", row_number().over(window))
            .where(col("rank") <= self._count)
            .drop("rank")
        )

    def _descend(
        self, probes_df: DataFrame, level: TreeLevel, point_columns: list[str]
    ) -> DataFrame:
        """Replace each point's tiles with the child tiles that may contain one of its nearest sites.

        Each child has a real site as its representative, so the ``count``-th closest of these bounds the search.
        Children are pruned within each parent before the shuffle, and across a point's parents after it. At the root
        each point has only one parent, so no shuffle is needed.
        """
        x, y = col("x"), col("y")
        sq_dists = transform(
            "children", lambda child: squared_length(child["x"] - x, child["y"] - y)
        )
        kth_sq_dist = (
            array_min(sq_dists)
            if self._count == 1
            else get(sort_array(sq_dists), self._count - 1)
        )
        upper_bound = coalesce(kth_sq_dist, lit(float("inf")))

        def prune_children(df: DataFrame) -> DataFrame:
            children_df = df.withColumn("bound", upper_bound).withColumn(
                "child", explode_outer("children")
            )
            return children_df.where(
                col("child").isNotNull()
                & (squared_distance_to_box(x, y, col("child.box")) <= col("bound"))
            )

        candidates_df = prune_children(level.offer(probes_df))
        if level is not self._tree.levels[0]:
            by_point = in_bounded_groups(
                candidates_df, point_columns, [xxhash64("child.tile")], MAX_POOLED
            )
            candidates_df = prune_children(
                by_point.agg(collect_list("child").alias("children"))
            )
        return candidates_df.select(*point_columns, "child.tile", "child.leaf")
