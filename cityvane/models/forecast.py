"""Next-day forecasts per station for metrics that are effectively non-negative, such as pollutants.

Differences between stations are multiplicative, so the model works in log space. A single regression,
shared by all stations, predicts the deviation from a station's rolling baseline using the previous
day's deviation and weekend indicators.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log1p,
    unix_date,
    weekday,
    when,
)

from cityvane.operators.facts import deduplicate_facts
from cityvane.operators.series import SERIES_KEY
from cityvane.session import materialize

# The baseline is the rolling mean over this many days before the forecast date.
HISTORY_DAYS = 28
# Clip log deviations to about a factor of two, so sensor spikes neither distort the fit nor propagate to forecasts.
MAX_DEVIATION = 0.7

_FEATURES = ["last_departure", "on_weekend", "after_weekend_day"]


def _log_level(measure: Column) -> Column:
    return log1p(greatest(measure.cast("double"), lit(0.0)))


def _clipped_deviation(measure_col: str) -> Column:
    deviation = _log_level(col(measure_col)) - col("usual")
    return least(greatest(deviation, lit(-MAX_DEVIATION)), lit(MAX_DEVIATION))


def build_training_examples(facts: DataFrame) -> DataFrame:
    """Build an example for each daily value with a previous-day value, using only lagged and calendar features."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    history_cols = {
        "previous": when(
            lag("day_no").over(series_window) == col("day_no") - 1,
            lag("measure").over(series_window),
        ),
        "usual": avg("log_level").over(series_window.rangeBetween(-HISTORY_DAYS, -1)),
    }
    feature_cols = {
        "last_departure": _clipped_deviation("previous"),
        "on_weekend": weekday("measure_date").isin(5, 6).cast("double"),
        "after_weekend_day": weekday("measure_date").isin(6, 0).cast("double"),
        "departure": _clipped_deviation("measure"),
    }
    base_cols = {
        "day_no": unix_date("measure_date"),
        "log_level": _log_level(col("measure")),
    }
    daily_values = deduplicate_facts(facts).withColumns(base_cols)
    return (
        daily_values.withColumns(history_cols)
        .where(col("previous").isNotNull())
        .withColumns(feature_cols)
    )


@dataclass(frozen=True)
class Forecaster:
    """Fitted regression weights. The defaults give a persistence forecast for when there is too little history."""

    weights: tuple[float, ...] = (1.0, 0.0, 0.0)
    intercept: float = 0.0

    @classmethod
    def fit(cls, training: DataFrame) -> Forecaster:
        """Fit on `build_training_examples` output. Light regularization keeps the fit solvable with constant features."""
        if not training.agg(F.max("departure") > F.min("departure")).first()[0]:
            return cls()
        vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
            training
        )
        model = LinearRegression(
            labelCol="departure", solver="normal", regParam=1e-4
        ).fit(vectors)
        # The last digits depend on task completion order, so round them off to make forecasts reproducible.
        *weights, intercept = (
            round(float(term), 6) for term in (*model.coefficients, model.intercept)
        )
        return cls(tuple(weights), intercept)

    def forecast(self) -> Column:
        """Return the forecast expression for rows from `build_training_examples`."""
        deviation = (
            sum(weight * col(name) for weight, name in zip(self.weights, _FEATURES))
            + self.intercept
        )
        return greatest(expm1(col("usual") + deviation), lit(0.0))


def backtest(facts: DataFrame, split_date: date) -> DataFrame:
    """Train on one metric's facts before ``split_date`` and make one-day-ahead forecasts from that date onward."""
    examples = materialize(build_training_examples(facts))
    model = Forecaster.fit(examples.where(col("measure_date") < split_date))
    return examples.where(col("measure_date") >= split_date).select(
        "station_id",
        "measure_date",
        col("measure").alias("actual"),
        "previous",
        model.forecast().alias("forecast"),
    )
