"""Station network maps. Each map covers one metric and day and includes only the stations that reported."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    hypot,
    least,
    lit,
    when,
)

from cityvane.functions import colour
from cityvane.functions.numeric import float_mean, is_finite
from cityvane.operators import noise
from cityvane.operators.facts import (
    deduplicate_facts,
    filter_by_metric,
    filter_by_metric_and_day,
)
from cityvane.operators.joins import join_summary
from cityvane.schemas import MEASURE, READING
from cityvane.spatial.components import label_components
from cityvane.spatial.proximity import cluster_by_distance
from cityvane.spatial.voronoi import (
    PADDING,
    UNITS_PER_DEGREE,
    VoronoiDiagram,
    degrees_to_units,
)

MAP_KEY = ("metric_id", "measure_date")

# The display range of the noise map, in dBA.
NOISE_RANGE = (0, 110)


def select_station_coordinates(stations: DataFrame, *columns: str) -> DataFrame:
    """Select ``station_id``, ``columns`` and signed ``lat`` and ``lon``. The dimension stores degrees west."""
    return stations.select(
        "station_id",
        *columns,
        col("latitude").alias("lat"),
        (-col("longitude")).alias("lon"),
    )


def join_reporting_stations(
    facts: DataFrame, stations: DataFrame, *columns: str
) -> DataFrame:
    """Inner join deduplicated facts to the station dimension, adding coordinates and ``columns``."""
    return deduplicate_facts(facts).join(
        select_station_coordinates(stations, *columns), "station_id"
    )


def with_display_range(df: DataFrame, metrics: DataFrame) -> DataFrame:
    """Look up ``vmin`` and ``vmax`` by ``metric_id``, filling a missing bound from the default range."""
    joined = df.join(metrics.select("metric_id", "vmin", "vmax"), "metric_id", "left")
    defaults = zip(("vmin", "vmax"), colour.DEFAULT_RANGE)
    return joined.withColumns(
        {name: coalesce(name, lit(default).cast(MEASURE)) for name, default in defaults}
    )


def with_colour(df: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add the display range and the ``scale_position`` and ``colour`` of each row's ``measure``."""
    fraction = colour.scale_fraction(col("measure"), col("vmin"), col("vmax"))
    scaled = with_display_range(df, metrics).withColumn("fraction", fraction)
    display_columns = {
        "scale_position": colour.scale_position(col("fraction")),
        "colour": colour.scale_colour(col("fraction")),
    }
    return scaled.withColumns(display_columns).drop("fraction")


def compute_map_extents(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the station count and padded bounding box for each metric and day."""
    bounds = [
        bound.cast("decimal(10,7)").alias(f"{prefix}_{axis}")
        for axis in ("lat", "lon")
        for prefix, bound in (
            ("min", F.min(axis) - PADDING),
            ("max", F.max(axis) + PADDING),
        )
    ]
    return (
        join_reporting_stations(facts, stations)
        .groupBy(*MAP_KEY)
        .agg(count("*").alias("stations"), *bounds)
    )


def cells(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the Voronoi cell of each reporting station for each metric and day."""
    diagram = VoronoiDiagram(
        join_reporting_stations(facts, stations).drop("measure"), MAP_KEY
    )
    return diagram.sites_with_cells("station_id")


def metric_map(
    facts: DataFrame,
    stations: DataFrame,
    metrics: DataFrame,
    metric_id: int | None,
    day: date,
) -> DataFrame:
    """Build the map for one metric and day, with each reporting station's coordinates, value, colour and polygon."""
    station_cells = VoronoiDiagram(
        join_reporting_stations(
            filter_by_metric_and_day(facts, metric_id, day), stations, "station_name"
        )
    ).sites_with_cells()
    coordinates = [col(axis).cast("double") for axis in ("lat", "lon")]
    return with_colour(station_cells, metrics).select(
        "station_id",
        "station_name",
        *coordinates,
        "measure",
        "colour",
        "area",
        "vertices",
    )


def build_noise_map(
    catalog: DataFrame, lines: DataFrame, day: date, period: str, level: str
) -> DataFrame:
    """Build the map for one noise level from the parsed station catalog and feed, bypassing the warehouse.

    Every catalog station with a code and finite coordinates gets a cell. Stations without a reading are grey.
    """
    sites = catalog.select(
        "station_code",
        "nombre",
        col("latitud").alias("lat"),
        col("longitud").alias("lon"),
    )
    valid_sites = sites.where(
        col("station_code").isNotNull() & is_finite("lat") & is_finite("lon")
    )
    readings = noise.get_first_readings(lines, day, period, level).withColumnRenamed(
        "nmt", "station_code"
    )
    measure = col("measure")
    fill_colour = colour.scale_colour(
        colour.scale_fraction(measure, *map(lit, NOISE_RANGE))
    )
    return join_summary(
        VoronoiDiagram(valid_sites).sites_with_cells(), readings, ["station_code"]
    ).select(
        "station_code",
        "nombre",
        coalesce(measure, lit(colour.MISSING_MEASURE).cast(READING)).alias("measure"),
        when(measure.isNull(), colour.MISSING_COLOUR)
        .otherwise(fill_colour)
        .alias("colour"),
        "area",
        "vertices",
    )


def neighbours(stations: DataFrame) -> DataFrame:
    """Return the station pairs whose cells share an edge in the Voronoi diagram of the full network."""
    diagram = VoronoiDiagram(select_station_coordinates(stations))
    a, b = col("a"), col("b")
    return diagram.borders(diagram.sites).select(
        least(a["station_id"], b["station_id"]).alias("station_a"),
        greatest(a["station_id"], b["station_id"]).alias("station_b"),
        (hypot(a["x"] - b["x"], a["y"] - b["y"]) / UNITS_PER_DEGREE).alias("distance"),
    )


def compute_area_weighted_means(
    facts: DataFrame, stations: DataFrame, metric_id: int | None
) -> DataFrame:
    """Compute a metric's daily regional mean, weighted by cell area. Co-located stations share one cell's weight."""
    diagram = VoronoiDiagram(
        join_reporting_stations(filter_by_metric(facts, metric_id), stations),
        ["measure_date"],
    )
    location_stats = diagram.sites.groupBy(diagram.spot_key).agg(
        count("*").alias("stations"),
        F.sum("measure").alias("total"),
        float_mean("measure").alias("mean"),
    )
    return (
        location_stats.join(diagram.cells(), diagram.spot_key)
        .groupBy("measure_date")
        .agg(
            F.sum("stations").alias("stations"),
            F.sum("area").alias("total_area"),
            (F.sum(col("area") * col("mean")) / F.sum("area")).alias("weighted_mean"),
            (F.sum("total").cast("double") / F.sum("stations")).alias("plain_mean"),
        )
    )


def find_hotspots(
    facts: DataFrame, stations: DataFrame, metrics: DataFrame, metric_id: int | None
) -> DataFrame:
    """Find stations at or above a metric's ``vmax`` and group them per day into regions of adjacent cells."""
    reporting = with_display_range(
        join_reporting_stations(filter_by_metric(facts, metric_id), stations), metrics
    )
    diagram = VoronoiDiagram(reporting, ["measure_date"])
    hotspots = diagram.sites.where(col("measure") >= col("vmax")).select(
        *diagram.spot_key, "station_id", "measure"
    )
    nodes = hotspots.groupBy(diagram.spot_key).agg(F.min("station_id").alias("node"))
    edges = diagram.borders(nodes).select(
        "measure_date", col("a.node").alias("a"), col("b.node").alias("b")
    )
    regions = label_components(
        join_summary(hotspots, nodes, diagram.spot_key), edges, ["measure_date"]
    )
    return regions.select(
        "measure_date",
        "station_id",
        "measure",
        col("group_id").alias("region_id"),
        col("group_size").alias("region_size"),
    )


def group_stations_by_site(
    stations: DataFrame, radius: Decimal = Decimal("0.001")
) -> DataFrame:
    """Group stations into sites by single-linkage clustering, linking those at most ``radius`` degrees apart."""
    points = stations.select(
        "station_id",
        degrees_to_units(col("longitude")).alias("x"),
        degrees_to_units(col("latitude")).alias("y"),
    )
    clusters = cluster_by_distance(
        points, "station_id", float(radius * UNITS_PER_DEGREE)
    )
    return clusters.withColumnsRenamed(
        {"group_id": "site_id", "group_size": "site_size"}
    )
