"""Default parameters and shared helpers for the named queries."""

from __future__ import annotations

from datetime import date
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from cityvane.operators.conform import Crosswalks
from cityvane.operators.facts import find_metric_id
from cityvane.session import is_local, new_scratch_path
from cityvane.sources.database import Database
from cityvane.sources.tables import Tables

# Commonly used metrics, as (feed, code) pairs.
METRICS = {
    "no2": ("air", "3"),
    "ozone": ("air", "5"),
    "wind_speed": ("weather", "61"),
    "wind_direction": ("weather", "62"),
    "temperature": ("weather", "63"),
    "noise_laeq": ("noise", "laeq"),
    "cloud_cover": ("district", "cloud_cover"),
}
NO2 = METRICS["no2"]

DASHBOARD_DAY = date(2024, 5, 21)
DASHBOARD_STATION = "Plaza del Albor"
NOISE_MAP_DAY = date(2024, 3, 1)
# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 5, 13)
WEEKLY_RUN_DATE = date(2024, 6, 3)
NEWLY_LOADED_DAY = date(2024, 5, 29)
ALL_WEEKS = (date(1900, 1, 1), date(9998, 12, 31))
REQUEST_RUN_DATE = date(2024, 6, 17)
WEATHER_ENDPOINT = "https://weather.example/v1/archive"

DATABASE_SETTING = "spark.cityvane.database.url"


def get_crosswalks(tables: Tables) -> Crosswalks:
    """Build the crosswalks from the ``station_codes`` and ``dim_metric`` tables."""
    return Crosswalks(tables["station_codes"], tables["dim_metric"])


def get_metric_id(tables: Tables, metric: tuple[str, str]) -> int | None:
    """Look up a metric's id by feed and code."""
    return find_metric_id(tables["dim_metric"], *metric)


def get_configured_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to embedded Derby if the session and scratch path are local."""
    if url := spark.conf.get(DATABASE_SETTING, None):
        return Database(spark, url)
    scratch_uri = urlparse(new_scratch_path(spark, "database"))
    if not is_local(spark) or scratch_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"Set {DATABASE_SETTING} to a database that all executors can reach"
        )
    spark._jvm.System.setProperty("derby.stream.error.file", f"{scratch_uri.path}.log")
    return Database(spark, f"jdbc:derby:{scratch_uri.path};create=true")
