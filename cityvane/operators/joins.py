"""Join and union helpers shared by the other operators, designed for heavily skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, pmod, xxhash64

# Maximum number of rows to broadcast, assuming about 100 bytes per row.
BROADCAST_LIMIT = 200_000

# Target number of narrow rows for one task to aggregate or sort in memory.
ROWS_PER_TASK = 500_000

_NUM_SALT_BUCKETS = 1024


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to about `ROWS_PER_TASK` rows per task, unless ``row_count`` rows fit in one task.

    ``row_count`` may be an upper bound. Use before a high-cardinality aggregation: Spark sizes partitions by
    compressed bytes, so narrow rows would otherwise put tens of millions of groups in each task.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(row_count / ROWS_PER_TASK / cores), *keys)


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
) -> DataFrame:
    """Left-join or semi-join a possibly skewed ``df`` to an aggregate that has one row per join key.

    If ``at_most``, an upper bound on the summary's row count, is small enough, broadcast the summary to avoid
    shuffling ``df``. Otherwise rely on AQE skew join handling, which requires both sides to come directly from
    a shuffle. An aggregate grouped by the join keys does not, so repartition it by a different hash to force
    that shuffle. The hash is deterministic, so retries produce the same partitioning.
    """
    can_broadcast = at_most is not None and at_most <= BROADCAST_LIMIT
    return df.join(
        broadcast(summary) if can_broadcast else summary.repartition(xxhash64(*keys)),
        list(keys),
        how,
    )


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    output_col: str,
    agg_func: Callable[[Column | str], Column],
    value: Column | str,
) -> DataFrame:
    """Add ``output_col`` with the sum, minimum or maximum of ``value`` over each row's group.

    A plain window would put the whole group in one task. Instead, rows are salted by a content hash and
    pre-aggregated. The window combines the partial aggregates, and the result is joined back on the salted key.
    """
    salted = df.withColumn("salt", pmod(xxhash64(*df.columns), _NUM_SALT_BUCKETS))
    salted_keys = [*keys, "salt"]
    partial_aggs = salted.groupBy(salted_keys).agg(agg_func(value).alias(output_col))
    group_aggs = partial_aggs.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(*keys))
    )
    return salted.join(group_aggs, salted_keys, "left").drop("salt")


def union_all(dfs: Iterable[DataFrame], ragged: bool = False) -> DataFrame:
    """Union ``dfs`` by column name. If ``ragged`` is true, fill missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=ragged), dfs
    )
