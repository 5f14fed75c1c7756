"""Spatial queries for batch map generation and bulk point lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityvane.operators import lookups, maps
from cityvane.plans import sql
from cityvane.plans.defaults import NO2, get_metric_id
from cityvane.sources.tables import Tables


def map_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station count and padded bounding box of each map."""
    tables = Tables(spark, data_dir)
    return maps.compute_map_extents(tables["fact_measure"], tables["dim_station"])


MAP_EXTENTS_SQL = """
SELECT metric_id, measure_date, count(DISTINCT station_id) AS stations,
       min(latitude) - 0.2 AS min_lat, max(latitude) + 0.2 AS max_lat,
       min(-longitude) - 0.2 AS min_lon, max(-longitude) + 0.2 AS max_lon
FROM fact_measure JOIN dim_station USING (station_id) GROUP BY metric_id, measure_date
"""


def voronoi_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Voronoi polygon of each reporting station for all metrics and days."""
    tables = Tables(spark, data_dir)
    return maps.cells(tables["fact_measure"], tables["dim_station"])


def voronoi_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station pairs with adjacent cells in the Voronoi diagram of the full network."""
    return maps.neighbours(Tables(spark, data_dir)["dim_station"])


def area_weighted_means(
    spark: SparkSession, data_dir: str, metric: tuple[str, str] = NO2
) -> DataFrame:
    """Return a metric's daily regional mean, weighted by cell area so towns with many stations do not dominate."""
    tables = Tables(spark, data_dir)
    return maps.compute_area_weighted_means(
        tables["fact_measure"], tables["dim_station"], get_metric_id(tables, metric)
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, metric: tuple[str, str] = NO2
) -> DataFrame:
    """Return the connected regions of high-value (red) cells on each daily map of a metric."""
    tables = Tables(spark, data_dir)
    return maps.find_hotspots(
        tables["fact_measure"],
        tables["dim_station"],
        tables["dim_metric"],
        get_metric_id(tables, metric),
    )


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group co-located stations, which are likely a single site that appears in several feeds."""
    return maps.group_stations_by_site(Tables(spark, data_dir)["dim_station"])


STATION_SITE_GROUPS_SQL = """
WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT a.station_id AS a, b.station_id AS b,
               (a.latitude - b.latitude)::DECIMAL(19,7) AS dy, (a.longitude - b.longitude)::DECIMAL(19,7) AS dx
        FROM dim_station a JOIN dim_station b ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    ) WHERE dx * dx + dy * dy <= 0.000001
), reached AS (
    SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS station_id, min(b) AS site_id, count(*) AS site_size FROM reached GROUP BY a
"""


def fact_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored measure's colour and normalised position in its metric's display range."""
    tables = Tables(spark, data_dir)
    coloured_df = maps.with_colour(tables["fact_measure"], tables["dim_metric"])
    return coloured_df.select("measure_id", "vmin", "vmax", "scale_position", "colour")


FACT_COLOURS_SQL = """
SELECT measure_id, low AS vmin, high AS vmax, part / whole AS scale_position,
       printf('#%02x%02x00', least(255, (1020 * part + whole) // (2 * whole)),
              CASE WHEN 2 * part <= whole THEN 128 + (508 * part + whole) // (2 * whole)
                   ELSE (1020 * (whole - part) + whole) // (2 * whole) END) AS colour
FROM (
    SELECT measure_id, coalesce(vmin, 0)::DECIMAL(10,2) AS low, coalesce(vmax, 100)::DECIMAL(10,2) AS high,
           greatest(((high - low) * 100)::BIGINT, 1) AS whole,
           CASE WHEN measure <= low THEN 0 WHEN measure >= high THEN whole
                ELSE ((measure - low) * 100)::BIGINT END AS part
    FROM fact_measure LEFT JOIN dim_metric USING (metric_id)
)
"""


def _load_lookup_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        Tables(spark, data_dir)[name]
        for name in ("map_lookups", "fact_measure", "dim_station")
    ]


def _nearest_sql(count: int, days: int = 1) -> str:
    return f"""(
    SELECT lookup_id, station_id, station_name, measure,
           pow(lon + longitude::DOUBLE, 2) + pow(lat - latitude::DOUBLE, 2) AS squared
    FROM (SELECT * REPLACE (measure_date - unnest(range({days}))::INTEGER AS measure_date) FROM map_lookups
          WHERE isfinite(lat) AND isfinite(lon))
    JOIN {sql.DAILY_VALUES} USING (metric_id, measure_date) JOIN dim_station USING (station_id)
    QUALIFY row_number() OVER (PARTITION BY lookup_id, measure_date ORDER BY squared, station_id) <= {count}
)"""


def locate_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station whose Voronoi cell contains each lookup point, with that station's value."""
    return lookups.locate_stations(*_load_lookup_tables(spark, data_dir))


LOCATE_LOOKUPS_SQL = f"""
SELECT l.lookup_id, station_id, station_name, measure
FROM map_lookups l LEFT JOIN ({MAP_EXTENTS_SQL}) USING (metric_id, measure_date)
LEFT JOIN {_nearest_sql(1)} n ON n.lookup_id = l.lookup_id AND squared <=
    least(pow(lon - min_lon, 2), pow(lon - max_lon, 2)) + least(pow(lat - min_lat, 2), pow(lat - max_lat, 2))
"""


def lookup_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each lookup point's value by inverse distance weighting of the four nearest reporting stations."""
    return lookups.interpolate_idw(*_load_lookup_tables(spark, data_dir))


LOOKUP_INTERPOLATION_SQL = f"""
SELECT lookup_id, count(station_id)::INTEGER AS neighbours,
       sum(measure / greatest(squared, 1e-8)) / sum(1 / greatest(squared, 1e-8)) AS estimate
FROM map_lookups LEFT JOIN {_nearest_sql(4)} USING (lookup_id) GROUP BY lookup_id
"""


def lookup_week_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exposure at each lookup point over the seven days ending on the lookup date."""
    return lookups.compute_weekly_exposure(*_load_lookup_tables(spark, data_dir))


LOOKUP_WEEK_EXPOSURE_SQL = f"""
SELECT lookup_id, count(station_id)::INTEGER AS days, count(DISTINCT station_id)::INTEGER AS stations,
       avg(measure) AS mean_measure, max(measure) AS max_measure
FROM map_lookups LEFT JOIN {_nearest_sql(1, days=7)} USING (lookup_id) GROUP BY lookup_id
"""


def district_station_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's mapped station with the station nearest to its centre."""
    tables = Tables(spark, data_dir)
    return lookups.check_district_stations(
        tables["district_responses"], tables["station_codes"], tables["dim_station"]
    )


DISTRICT_STATION_CHECK_SQL = """
WITH centres AS (
    SELECT district, latitude AS lat, longitude AS lon, station_id AS mapped_station_id
    FROM district_responses LEFT JOIN station_codes ON feed = 'district' AND station_code = district
    QUALIFY row_number() OVER (PARTITION BY district ORDER BY response_id DESC) = 1
), distances AS (
    SELECT district, mapped_station_id, station_id, (lat - latitude)::DECIMAL(19,7) AS dy,
           (lon - longitude)::DECIMAL(19,7) AS dx, dx * dx + dy * dy AS squared
    FROM centres LEFT JOIN dim_station ON true
)
SELECT district, mapped_station_id, sqrt(min(squared) FILTER (station_id = mapped_station_id)) AS mapped_distance,
       first(station_id ORDER BY squared, station_id) AS nearest_station_id, sqrt(min(squared)) AS nearest_distance
FROM distances GROUP BY district, mapped_station_id
"""
