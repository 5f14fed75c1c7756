"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is evaluated once per row.

    The optimizer inlines a regular column expression into every filter and lambda that references it, but never
    inlines a generator.
    """
    return explode(array(expr))
