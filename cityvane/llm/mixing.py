"""Mix corpus sources according to target weights, with a cap on how often each source is repeated.

The word budget is allocated to sources in proportion to their weights (water-filling). Each source is capped at
``max_epochs`` times its size, and the excess is redistributed by weight until no source exceeds its cap. A source's
target then determines its number of full epochs and the fraction sampled for a final partial epoch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    array_min,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from cityvane.llm.corpus import (
    Columns,
    annotate,
    columns_except,
    row_key,
    seeded_uniform,
    unique_column_name,
)
from cityvane.llm.words import Words
from cityvane.operators.joins import join_summary
from cityvane.session import materialize

# Each source's documents are hashed into this many buckets. The final partial epoch consists of whole buckets.
_NUM_BUCKETS = 1024

# Approximate size of one source's plan, measured in ordinary broadcast entries.
_ENTRIES_PER_PLAN = 48

Weights = DataFrame | Mapping[str | None, float]


def _sizes(texts: pa.Array) -> Columns:
    return {"size": np.diff(Words.verbatim(texts).bounds)}


def _source_key() -> Column:
    """Wrap ``source`` in a struct to get a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _compute_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return the words allocated per unit of ``weight`` to sources below ``capacity``, or infinity if none are."""
    words_per_weight = 0.0
    while True:
        is_capped = col("capacity") <= words_per_weight * col("weight")
        totals = F.sum(when(is_capped, col("capacity"))), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.select(*totals).first()
        if not uncapped_weight:
            return math.inf
        next_words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        if next_words_per_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = next_words_per_weight


def _fill_quota(buckets: Column, quota: Column) -> Column:
    """Greedily select the buckets that fit within the word ``quota``, in their seeded order.

    The smallest unselected bucket is added if that brings the total closer to the quota.
    """

    def add_if_fits(acc: Column, bucket: Column) -> Column:
        updated = struct(
            (acc.room - bucket.words).alias("room"),
            array_append(acc.taken, bucket.lot).alias("taken"),
        )
        return when(bucket.words <= acc.room, updated).otherwise(acc)

    def round_to_quota(acc: Column) -> Column:
        smallest = array_min(
            F.filter(buckets, lambda bucket: ~array_contains(acc.taken, bucket.lot))
        )
        return when(
            smallest.words < 2 * acc.room, array_append(acc.taken, smallest.lot)
        ).otherwise(acc.taken)

    initial = struct(quota.alias("room"), array().cast("array<int>").alias("taken"))
    return aggregate(
        array_sort(buckets, lambda a, b: a.lot - b.lot),
        initial,
        add_if_fits,
        round_to_quota,
    )


def _select_buckets(buckets: Column, quota: Column, total_words: Column) -> Column:
    """Select buckets containing about ``quota`` words out of ``total_words``.

    Fills the smaller of the selection and its complement, which leaves more candidate buckets for a close fit.
    """
    complement = array_except(buckets.lot, _fill_quota(buckets, total_words - quota))
    return when(2 * quota <= total_words, _fill_quota(buckets, quota)).otherwise(
        complement
    )


def _with_copies(
    docs: DataFrame,
    weights: Weights,
    budget: float | None,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    if not 0 < max_epochs < math.inf or (budget or 0) < 0:
        raise ValueError(
            "max_epochs must be positive and finite, and budget must not be negative"
        )
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    key_col = unique_column_name(docs, "key")
    plan_col = unique_column_name(docs, "plan")
    bucket_id = floor(seeded_uniform(seed, row_key()) * _NUM_BUCKETS).cast("int")

    valid_weights = weights.where((col("weight") > 0) & (col("weight") < math.inf))
    valid_weights = valid_weights.groupBy(_source_key().alias(key_col)).agg(
        F.max("weight").cast("double").alias("weight")
    )
    bucketed_docs = docs.select(
        _source_key().alias(key_col), bucket_id.alias("lot"), "text"
    )
    bucket_sizes = (
        annotate(bucketed_docs, _sizes, "size long")
        .groupBy(key_col, "lot")
        .agg(F.sum("size").alias("words"))
    )
    nonempty_buckets = collect_list(when(col("words") > 0, struct("words", "lot")))
    sources = bucket_sizes.groupBy(key_col).agg(
        F.sum("words").alias("source_size"), nonempty_buckets.alias("lots")
    )
    capacity = when(col("weight").isNotNull(), col("source_size") * float(max_epochs))
    sources = materialize(
        sources.join(valid_weights, key_col, "left").withColumn("capacity", capacity)
    )

    num_sources, corpus_size = sources.select(count("*"), F.sum("source_size")).first()
    words_per_weight = _compute_words_per_weight(
        sources, (corpus_size or 0) if budget is None else budget
    )
    target = coalesce(least("capacity", words_per_weight * col("weight")), lit(0.0))
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    extra_buckets = _select_buckets(
        col("lots"), target - epochs * col("source_size"), col("source_size")
    )
    plan_struct = struct(
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        extra_buckets.alias("extra"),
    )
    plans = sources.select(key_col, plan_struct.alias(plan_col))

    joined = join_summary(
        docs.withColumn(key_col, _source_key()),
        plans,
        [key_col],
        at_most=num_sources * _ENTRIES_PER_PLAN,
    )
    source_plan = col(plan_col)
    copies = source_plan.epochs + array_contains(source_plan.extra, bucket_id).cast(
        "long"
    )
    new_columns = {
        "source_size": source_plan.source_size,
        "target": source_plan.target,
        "copies": copies,
    }
    return joined.withColumns(new_columns).drop(key_col, plan_col)


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    ``weights`` maps each ``source`` to its ``weight``. ``budget`` is the total number of words to sample and defaults
    to the corpus size. If the sources cannot meet it, each is repeated ``max_epochs`` times. Documents are never
    split, so a source misses its target by at most half of the smallest unselected bucket: about one document, or
    0.05% of a large source. Bucket assignment depends only on ``seed`` and the ids.

    A null source is treated like any other. Sources with no words or no positive, finite weight get zero copies.
    Null or empty text has size 0. Duplicate rows count separately and get the same number of copies, and rows with a
    null id are bucketed by their text. Empty input returns an empty DataFrame, and existing columns with the output
    names are overwritten.
    """
    return annotate(
        _with_copies(docs, weights, budget, max_epochs, seed), _sizes, "size long"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float | None = None,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, unchanged, as many times as `plan_mixture` specifies, adding a one-based ``epoch`` column."""
    packed_docs = docs.select(
        "doc_id", "text", "source", struct(columns_except(docs, "epoch")).alias("row")
    )
    selected = _with_copies(packed_docs, weights, budget, max_epochs, seed).where(
        col("copies") > 0
    )
    return selected.select(
        "row.*", explode(sequence(lit(1), col("copies").cast("int"))).alias("epoch")
    )
