"""Batch spatial lookups that match points to their nearest stations and measurements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    size,
    sqrt,
    struct,
)

from cityvane.functions.calendar import trailing_dates
from cityvane.functions.numeric import float_mean, is_finite
from cityvane.operators.joins import join_summary
from cityvane.operators.maps import MAP_KEY, join_reporting_stations
from cityvane.session import materialize
from cityvane.spatial.nearest import SiteIndex
from cityvane.spatial.tiles import bounding_box, squared_length
from cityvane.spatial.voronoi import PADDING, UNITS_PER_DEGREE, degrees_to_units

# Lower bound on point-to-station distance in degrees, which caps the interpolation weights.
MIN_DISTANCE = 0.0001


def _xy_columns() -> list[Column]:
    return [col("lon").cast("double").alias("x"), col("lat").cast("double").alias("y")]


def build_station_index(
    points: DataFrame, facts: DataFrame, stations: DataFrame, num_neighbours: int = 1
) -> SiteIndex:
    """Index the stations for the map keys in ``points``. Only their dates, few enough to collect, are scanned."""
    map_keys = materialize(points.select(*MAP_KEY).distinct())
    maps_per_date = dict(map_keys.groupBy("measure_date").count().collect())
    filtered_facts = facts.where(col("measure_date").isin(list(maps_per_date)))
    sites = join_reporting_stations(
        join_summary(
            filtered_facts, map_keys, MAP_KEY, "left_semi", sum(maps_per_date.values())
        ),
        stations,
    )
    return SiteIndex(
        sites.select(*MAP_KEY, *_xy_columns(), "station_id", "measure"),
        MAP_KEY,
        "station_id",
        num_neighbours,
    )


def _filter_valid_lookups(lookups: DataFrame) -> DataFrame:
    return lookups.where(is_finite("lat") & is_finite("lon")).select(
        "lookup_id", *MAP_KEY, *_xy_columns()
    )


def _left_join_to_lookups(lookups: DataFrame, results: DataFrame) -> DataFrame:
    return lookups.select("lookup_id").join(results, "lookup_id", "left")


def locate_stations(
    lookups: DataFrame, facts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the station whose Voronoi cell contains each lookup point, and its measure; nulls if not covered.

    A point is not covered if a corner of the map's padded bounding box is closer than every station.
    """
    points = _filter_valid_lookups(lookups)
    index = build_station_index(points, facts, stations)
    boxes = index.sites.groupBy(*MAP_KEY).agg(bounding_box().alias("box"))

    def corner_offset(axis: str) -> Column:
        low, high = (col("box")[axis + side].cast("decimal(10,7)") for side in "01")
        return least(
            *(
                F.abs(col(axis) - edge.cast("double"))
                for edge in (low - PADDING, high + PADDING)
            )
        )

    nearest = join_summary(
        index.nearest(points, "lookup_id"), boxes, MAP_KEY, at_most=index.maps
    )
    covered = nearest.where(
        col("squared_distance")
        <= squared_length(corner_offset("x"), corner_offset("y"))
    )
    results = covered.join(stations, "station_id").select(
        "lookup_id", "station_id", "station_name", "measure"
    )
    return _left_join_to_lookups(lookups, results)


def interpolate_idw(
    lookups: DataFrame, facts: DataFrame, stations: DataFrame, num_neighbours: int = 4
) -> DataFrame:
    """Estimate the value at each lookup point from its nearest stations, weighted by inverse squared distance."""
    points = _filter_valid_lookups(lookups)
    nearest = build_station_index(points, facts, stations, num_neighbours).nearest(
        points, "lookup_id"
    )
    weight = 1 / greatest("squared_distance", lit(MIN_DISTANCE**2))
    estimates = nearest.groupBy("lookup_id").agg(
        count("*").cast("int").alias("neighbours"),
        (F.sum(weight * col("measure")) / F.sum(weight)).alias("estimate"),
    )
    return _left_join_to_lookups(lookups, estimates).fillna({"neighbours": 0})


def compute_weekly_exposure(
    lookups: DataFrame, facts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Aggregate the seven days ending on each lookup's date, using the nearest reporting station for each day."""
    daily_points = _filter_valid_lookups(lookups).withColumn(
        "measure_date", explode(trailing_dates("measure_date"))
    )
    weekly_stats = (
        build_station_index(daily_points, facts, stations)
        .nearest(daily_points, "lookup_id")
        .groupBy("lookup_id")
        .agg(
            count("*").cast("int").alias("days"),
            size(collect_set("station_id")).alias("stations"),
            float_mean("measure").alias("mean_measure"),
            F.max("measure").alias("max_measure"),
        )
    )
    return _left_join_to_lookups(lookups, weekly_stats).fillna(
        {"days": 0, "stations": 0}
    )


def check_district_stations(
    responses: DataFrame, station_codes: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return the distance from each district's centre to its mapped station and to its nearest station."""
    coordinates = [
        degrees_to_units(col("longitude")).alias("x"),
        degrees_to_units(col("latitude")).alias("y"),
    ]
    latest_centres = responses.groupBy("district").agg(
        *(max_by(axis, "response_id").alias(axis) for axis in ("longitude", "latitude"))
    )
    sites = stations.select("station_id", *coordinates)
    nearest = SiteIndex(sites, [], "station_id").nearest(
        latest_centres.select("district", *coordinates), "district"
    )

    mapped_stations = (
        station_codes.where(col("feed") == "district")
        .join(sites, "station_id", "left")
        .select(
            col("station_code").alias("district"),
            struct("station_id", "x", "y").alias("mapped"),
        )
    )
    mapped_squared_distance = squared_length(
        col("mapped.x") - col("x"), col("mapped.y") - col("y")
    )
    return nearest.join(mapped_stations, "district", "left").select(
        "district",
        col("mapped.station_id").alias("mapped_station_id"),
        (sqrt(mapped_squared_distance) / UNITS_PER_DEGREE).alias("mapped_distance"),
        col("station_id").alias("nearest_station_id"),
        (sqrt("squared_distance") / UNITS_PER_DEGREE).alias("nearest_distance"),
    )
