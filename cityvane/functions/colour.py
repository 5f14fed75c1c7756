"""Map colour scale: green at the minimum of a range, yellow at the midpoint and red at the maximum."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, concat, lit, lower, lpad, struct, when

# RGB values of the three colour stops.
GREEN = (0, 128, 0)
YELLOW = (255, 255, 0)
RED = (255, 0, 0)

# Placeholders for map cells with no reading.
MISSING_COLOUR = "gray"
MISSING_MEASURE = -1

# Fallback display range for metrics that do not define one.
DEFAULT_RANGE = (0, 100)


def scale_fraction(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale a decimal to an exact fraction ``struct<part, whole>``, clamped to [0, 1]."""

    def make_fraction(numerator: Column, denominator: Column) -> Column:
        return struct(
            numerator.cast("long").alias("part"),
            denominator.cast("long").alias("whole"),
        )

    scale_factor = 10**6
    return (
        when(value <= low, make_fraction(lit(0), lit(1)))
        .when(value >= high, make_fraction(lit(1), lit(1)))
        .otherwise(
            make_fraction((value - low) * scale_factor, (high - low) * scale_factor)
        )
    )


def scale_position(fraction: Column) -> Column:
    """Convert a `scale_fraction` result to a number from 0 to 1."""
    return fraction["part"] / fraction["whole"]


def scale_colour(fraction: Column) -> Column:
    """Return the ``#rrggbb`` colour for a `scale_fraction`. Channels are rounded half up using integer arithmetic."""
    doubled = 2 * fraction["part"]
    denom = fraction["whole"]

    def interpolate(
        start_rgb: tuple[int, ...], end_rgb: tuple[int, ...], numerator: Column
    ) -> Column:
        rgb = lit(0)
        for start, end in zip(start_rgb, end_rgb):
            channel = call_function(
                "div",
                (2 * start + 1) * denom + 2 * (end - start) * numerator,
                2 * denom,
            )
            rgb = rgb * 256 + (start if start == end else channel)
        return rgb

    rgb = when(doubled <= denom, interpolate(GREEN, YELLOW, doubled)).otherwise(
        interpolate(YELLOW, RED, doubled - denom)
    )
    return concat(lit("#"), lower(lpad(F.hex(rgb), 6, "0")))
