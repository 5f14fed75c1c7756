"""Read-only dashboard queries over the stores populated by the load jobs.

Each page reads a single snapshot of its store, so partial results of an in-progress load are never visible.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cityvane.jobs.collection import NewsCollection
from cityvane.jobs.warehouse import Warehouse
from cityvane.operators import dashboard, maps
from cityvane.operators.facts import find_metric_id


def _load_metric_inputs(
    warehouse: Warehouse, metric: tuple[str, str]
) -> tuple[DataFrame, DataFrame, DataFrame, int | None]:
    metrics_df = warehouse.metrics(with_details=True)
    return (
        warehouse.facts(),
        warehouse.stations(),
        metrics_df,
        find_metric_id(metrics_df, *metric),
    )


def build_metric_map(
    warehouse: Warehouse, metric: tuple[str, str], day: date
) -> DataFrame:
    """Build the map for a ``(feed, code)`` metric, reading only the partitions for ``day``."""
    return maps.metric_map(*_load_metric_inputs(warehouse, metric), day)


def station_history(
    warehouse: Warehouse, metric: tuple[str, str], map_day: date, station_name: str
) -> DataFrame:
    """Return a metric's facts, ordered by date and id, for the named station on the map for ``map_day``."""
    return dashboard.station_history(
        *_load_metric_inputs(warehouse, metric), map_day, station_name
    )


def news_page(collection: NewsCollection, day: date) -> DataFrame:
    """Return the articles currently stored for ``day``, with their display fields."""
    return dashboard.news_page(collection.documents(), day)
