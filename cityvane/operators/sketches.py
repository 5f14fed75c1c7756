"""Single-pass approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from cityvane.functions.calendar import week_end

_SCALE_QUANTILES = {"p02": 0.02, "p50": 0.5, "p98": 0.98}
# 2^14 registers give a standard error below 1% in at most 16 kB.
_HLL_LG_CONFIG_K = 14


def estimate_display_ranges(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate percentiles of each metric's measures to suggest a display range."""
    quantiles = percentile_approx(
        "measure", list(_SCALE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return facts.groupBy("metric_id").agg(
        count("*").alias("facts"),
        *(quantiles[index].alias(name) for index, name in enumerate(_SCALE_QUANTILES)),
    )


def build_weekly_station_sketches(facts: DataFrame) -> DataFrame:
    """Compute the fact count and a HyperLogLog sketch of station ids per metric and week."""
    return facts.groupBy("metric_id", week_end("measure_date").alias("week_end")).agg(
        count("*").alias("facts"),
        hll_sketch_agg("station_id", _HLL_LG_CONFIG_K).alias("sketch"),
    )


def estimate_active_stations(
    sketches: DataFrame, first_week: date | None = None, last_week: date | None = None
) -> DataFrame:
    """Estimate distinct stations per metric from the sketches, for each week in the range and for the whole range."""
    if first_week:
        sketches = sketches.where(col("week_end") >= first_week)
    if last_week:
        sketches = sketches.where(col("week_end") <= last_week)
    totals = sketches.groupingSets(
        [["metric_id", "week_end"], ["metric_id"]], "metric_id", "week_end"
    ).agg(
        when(grouping("week_end") == 1, "all").otherwise("week").alias("scope"),
        F.sum("facts").alias("facts"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("stations"),
    )
    return totals.select("metric_id", "scope", "week_end", "facts", "stations")


def find_frequent_titles(articles: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Find every title with a frequency of at least ``min_support`` among non-null titles, and none below half that.

    A frequent-items sketch avoids shuffling all distinct titles. It is sized to keep the frequency error
    below a fifth of ``min_support``, and the cutoff is midway between the two bounds.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(15 / min_support)
    top_titles = call_function(
        "approx_top_k", col("title"), lit(top_k), lit(max_items_tracked)
    )
    summary = articles.where(col("title").isNotNull()).agg(
        top_titles.alias("top"), count("*").alias("total_rows")
    )
    titles = summary.select(inline("top").alias("title", "row_estimate"), "total_rows")
    return titles.where(col("row_estimate") >= 0.75 * min_support * col("total_rows"))
