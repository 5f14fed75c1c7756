"""Spatial partitioning of maps into bounded-size tiles, and co-grouping of queries with those tiles.

A map is the set of sites that share the values of some key columns. Its size grows with the network
and its sites cluster in towns, so partitioning by map or by a fixed grid gives oversized or skewed tasks.
Instead, a tile that exceeds its capacity is split recursively at the quantiles of its coordinates.
The splits form a shallow tree that searches traverse with one join per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cityvane.functions.columns import evaluate_once
from cityvane.operators.joins import join_summary, union_all
from cityvane.session import materialize

TILE_CAPACITY = 2048
ROOT_TILE = "/"

# Maximum number of tiles or partial results collected into one row for a cell or point.
MAX_POOLED = 128

_MAX_STRIPS = 8
_SPLIT_SAMPLE_SIZE = 1024
# Target (minimum, maximum) number of points per task.
_POINTS_PER_TASK = (5_000, 500_000)


def assign_root_tile(points: DataFrame) -> DataFrame:
    """Assign points with ``x`` and ``y`` columns to their map's root tile and materialize the result."""
    return materialize(points.withColumn("tile", lit(ROOT_TILE)))


def repartition_points(points: DataFrame, num_points: int, *columns: str) -> DataFrame:
    """Repartition by ``columns``, sized by ``num_points``. Spark's byte-based sizing underestimates their CPU cost."""
    min_points, max_points = _POINTS_PER_TASK
    cores = points.sparkSession.sparkContext.defaultParallelism
    return points.repartition(
        max(1, min(cores, num_points // min_points), num_points // max_points), *columns
    )


def bounding_box() -> Column:
    """Aggregate the ``x`` and ``y`` columns into a ``struct<x0, x1, y0, y1>`` bounding box."""
    return struct(
        F.min("x").alias("x0"),
        F.max("x").alias("x1"),
        F.min("y").alias("y0"),
        F.max("y").alias("y1"),
    )


def squared_length(dx: Column, dy: Column) -> Column:
    """Return the squared length of a vector."""
    return F.pow(dx, 2) + F.pow(dy, 2)


def squared_distance_to_box(x: Column, y: Column, box: Column) -> Column:
    """Return the squared distance from a point to a `bounding_box`, or 0 if the point is inside it."""
    zero = lit(0.0)
    return squared_length(
        greatest(box["x0"] - x, x - box["x1"], zero),
        greatest(box["y0"] - y, y - box["y1"], zero),
    )


def in_bounded_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], max_rows: int
) -> GroupedData:
    """Group by ``keys`` in chunks of up to ``max_rows``, in ``order_by`` order, to bound collected list sizes."""
    row_index = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    return df.withColumn("group", floor(row_index / max_rows)).groupBy(*keys, "group")


def _summarize_tiles(sites: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    """Return one row per tile with its ``parent``, ``size``, ``box``, a sample site and a ``leaf`` flag."""
    size = count("*")
    site_hash = xxhash64("x", "y")
    sample_coords = (min_by(axis, site_hash).alias(axis) for axis in "xy")
    aggregates = (
        size.alias("size"),
        bounding_box().alias("box"),
        *sample_coords,
        (size <= capacity).alias("leaf"),
    )
    return materialize(sites.groupBy(*keys, "parent", "tile").agg(*aggregates))


def _may_exceed_capacity(
    sites: DataFrame, tile_key: Sequence[str], capacity: int
) -> bool:
    """Check whether one location could exceed ``capacity``, using hash buckets that average a quarter of it."""
    bucket = pmod(xxhash64("x", "y"), ceil(4 * col("size") / capacity))
    return (
        not sites.groupBy(*tile_key, bucket)
        .count()
        .where(col("count") > capacity)
        .isEmpty()
    )


def _cuts(
    sites: DataFrame,
    tiles: DataFrame,
    tile_key: Sequence[str],
    capacity: int,
    shift: float,
) -> DataFrame:
    """Return the split points (``cuts``) and ``box`` of oversized ``tiles``. Each site must have its tile's ``size``.

    Splits only balance the load, so sample quantiles suffice, as does any value in the box if the sample is empty.
    Approximate quantiles are nondeterministic, so the result is materialized before any site is assigned with it.
    """
    quantiles = [(strip + shift) / _MAX_STRIPS for strip in range(1, _MAX_STRIPS)]
    size = col("size")
    sample_by_tile = sites.where(
        pmod(xxhash64("x", "y"), size) < _SPLIT_SAMPLE_SIZE
    ).groupBy(*tile_key)
    split_points = sample_by_tile.agg(
        *(percentile_approx(axis, quantiles, 200).alias(axis) for axis in "xy")
    )
    cuts = struct(
        # A tile that is only moderately over capacity is split at every fourth or second quantile.
        when(size <= 3 * capacity, 4)
        .when(size <= 12 * capacity, 2)
        .otherwise(1)
        .alias("stride"),
        *(
            coalesce(axis, array_repeat(col("box")[f"{axis}0"], len(quantiles))).alias(
                axis
            )
            for axis in "xy"
        ),
    )
    tiles_with_splits = tiles.drop("x", "y").join(split_points, list(tile_key), "left")
    return materialize(tiles_with_splits.select(*tile_key, cuts.alias("cuts"), "box"))


def _child_tile() -> Column:
    """Return the child tile that contains a site, given the ``cuts`` and ``box`` of its current tile."""

    def strip_index(axis: str) -> Column:
        # The maximum always goes to the last strip, so the tile is split even when many values are tied.
        last_strip, value = _MAX_STRIPS - 1, col(axis)
        cuts_below = sum(
            (value > col("cuts")[axis][i]).cast("int") for i in range(last_strip)
        )
        return floor(
            when(value == col("box")[f"{axis}1"], last_strip).otherwise(cuts_below)
            / col("cuts.stride")
        )

    return concat("tile", strip_index("x"), strip_index("y"), lit("/"))


@dataclass(frozen=True)
class TreeLevel:
    """One tree level: the split tiles and their ``children``. ``size`` is the total number of children.

    Each child has its ``tile``, its ``box``, a sample site and a ``leaf`` flag.
    """

    parents: DataFrame
    size: int

    @classmethod
    def of(cls, summary: DataFrame, keys: Sequence[str], size: int) -> TreeLevel:
        child = struct("tile", "box", "x", "y", "leaf")
        parents = summary.groupBy(*keys, "parent").agg(
            collect_list(child).alias("children")
        )
        return cls(parents.withColumnRenamed("parent", "tile"), size)

    def offer(self, queries: DataFrame) -> DataFrame:
        """Join each query to the ``children`` of its tile, if any. The join key is heavily skewed near the root."""
        return join_summary(
            queries,
            self.parents,
            self.parents.drop("children").columns,
            at_most=self.size,
        )


@dataclass(frozen=True)
class TileTree:
    """A spatial index of ``size`` sites in ``maps`` maps, with each site's ``tile`` and the ``levels``, root first.

    A map that fits in one tile keeps the `ROOT_TILE` and appears on no level. Tile boxes within a map never overlap.
    If ``thinned`` is set, some sites with duplicate coordinates may have been dropped.
    """

    keys: Sequence[str]
    sites: DataFrame
    levels: Sequence[TreeLevel]
    capacity: int
    size: int
    maps: int
    thinned: bool

    @classmethod
    def build(
        cls,
        sites: DataFrame,
        keys: Sequence[str],
        capacity: int,
        per_spot: int = 1,
        shift: float = 0.0,
    ) -> TileTree:
        """Build a tree from the output of `assign_root_tile`. Each level summarizes only the newly created tiles.

        Sites with identical coordinates cannot be split. If a location may exceed ``capacity``, every location in an
        oversized map is limited to its first ``per_spot`` sites in column order, so callers must request as many as
        can affect their result. Otherwise only the split points are materialized and tiles are assigned on each read.

        A ``shift`` between -0.5 and 0.5 offsets all split points by that fraction of the narrowest strip.
        """
        if capacity < per_spot:
            raise ValueError(
                f"A tile of {capacity} sites cannot hold the {per_spot} sites of one spot"
            )
        tile_key, columns = [*keys, "tile"], sites.columns

        def summarize_level(tiled_sites: DataFrame) -> tuple[DataFrame, int, int, int]:
            tiles = _summarize_tiles(
                tiled_sites.where(isnotnull("parent")), keys, capacity
            )
            return (
                tiles,
                *tiles.agg(
                    count("*"), count_if(~col("leaf")), zeroifnull(F.sum("size"))
                ).first(),
            )

        def join_oversized_tiles(
            tiled_sites: DataFrame, tiles: DataFrame, num_oversized: int
        ) -> DataFrame:
            sizes = tiles.where(~col("leaf")).select(*tile_key, "size")
            return join_summary(tiled_sites, sizes, tile_key, at_most=num_oversized)

        tiled_sites, levels, is_oversized = (
            sites.withColumn("parent", lit("")),
            [],
            isnotnull("size"),
        )
        summary, num_maps, num_oversized, num_sites = summarize_level(tiled_sites)
        with_sizes = join_oversized_tiles(tiled_sites, summary, num_oversized)
        thinned = num_oversized > 0 and _may_exceed_capacity(
            with_sizes.where(is_oversized), tile_key, capacity
        )
        if thinned:
            row_number = F.row_number().over(
                Window.partitionBy(*keys, "x", "y").orderBy(*columns)
            )
            capped = (
                with_sizes.where(is_oversized)
                .withColumn("place", row_number)
                .where(col("place") <= per_spot)
            )
            tiled_sites = materialize(
                with_sizes.where(~is_oversized)
                .unionByName(capped.drop("place"))
                .drop("size")
            )
            summary, num_maps, num_oversized, num_sites = summarize_level(tiled_sites)
        while num_oversized:
            sites_to_split = join_oversized_tiles(
                tiled_sites, summary, num_oversized
            ).where(is_oversized)
            cuts = _cuts(
                sites_to_split, summary.where(~col("leaf")), tile_key, capacity, shift
            )
            tiled_sites = join_summary(
                tiled_sites, cuts, tile_key, at_most=num_oversized
            ).select(
                *sites.drop("tile").columns,
                when(isnotnull("cuts"), col("tile")).alias("parent"),
                evaluate_once(coalesce(_child_tile(), "tile")).alias("tile"),
            )
            summary, num_tiles, num_oversized, _ = summarize_level(tiled_sites)
            levels.append(TreeLevel.of(summary, keys, num_tiles))
        return cls(
            keys,
            tiled_sites.select(columns),
            levels,
            capacity,
            num_sites,
            num_maps,
            thinned,
        )

    @property
    def tile_key(self) -> list[str]:
        """The columns that identify a tile."""
        return [*self.keys, "tile"]

    def meet(self, queries: DataFrame, id_columns: Sequence[str]) -> DataFrame:
        """Co-group queries with the sites of their tiles, as the array columns ``visitors`` and ``sites``.

        Hot tiles are salted: their queries are hashed by ``id_columns`` into batches of roughly the tile
        capacity, and the sites are replicated to each batch. This bounds the work per output row.
        """
        batch_key = [*self.tile_key, "batch"]
        num_queries = queries.count()
        batch_counts = queries.groupBy(self.tile_key).agg(
            ceil(count("*") / self.capacity).alias("batches")
        )

        def with_batch_count(df: DataFrame) -> DataFrame:
            hot_tiles = batch_counts.where(col("batches") > 1)
            return join_summary(
                df, hot_tiles, self.tile_key, at_most=num_queries // self.capacity
            ).fillna({"batches": 1})

        salted = with_batch_count(queries).withColumn(
            "batch", pmod(xxhash64(*id_columns), "batches")
        )
        query = struct(*(name for name in queries.columns if name != "tile"))
        # Replication cost scales with the query count and would overload the few partitions of a small network.
        sites = (
            repartition_points(self.sites, num_queries, "x", "y")
            if num_queries > self.size
            else self.sites
        )
        replicated = with_batch_count(sites).withColumn(
            "batch", explode(sequence(lit(0), col("batches") - 1))
        )
        site = struct(
            *(name for name in self.sites.columns if name not in self.tile_key)
        )

        sides = [
            salted.select(*batch_key, query.alias("visitor")),
            replicated.select(*batch_key, site.alias("site")),
        ]
        grouped = repartition_points(
            union_all(sides, ragged=True), num_queries + self.size, *batch_key
        ).groupBy(batch_key)
        cogrouped = grouped.agg(
            collect_list("visitor").alias("visitors"),
            collect_list("site").alias("sites"),
        )
        return cogrouped.where((F.size("visitors") > 0) & (F.size("sites") > 0)).select(
            "visitors", "sites"
        )
