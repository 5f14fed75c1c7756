"""Select documents similar to a trusted target corpus using importance resampling.

Follows Xie et al., "Data selection for language models via importance resampling" (2023). The target and raw corpora
are each modeled as a distribution over hashed word unigrams and bigrams. A document's importance weight is its
likelihood ratio under the two models. Adding Gumbel noise to the log weights and keeping the top k samples k
documents without replacement, in proportion to their weights.

The paper samples fixed-length passages. On whole documents the ratio would mostly measure length, ranking long,
high-quality text below short junk. Texts longer than one passage therefore use their average log weight per passage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log

from cityvane.llm.arrays import rolling_hashes
from cityvane.llm.corpus import (
    Columns,
    annotate,
    row_key,
    seeded_uniform,
    iter_text_slices,
)
from cityvane.llm.words import Words
from cityvane.session import materialize

_NUM_BINS = 4096


def _extract_hashed_features(
    texts: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and bucket of each unigram and bigram. Case and punctuation are kept to detect junk."""
    words = Words.verbatim(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    bigram_starts = words.windows(2)
    hashes = np.concatenate(
        [words.hashes, rolling_hashes(words.hashes, 2)[bigram_starts]]
    )
    return np.concatenate([text_indices, text_indices[bigram_starts]]), (
        hashes >> (64 - bits)
    ).view(np.int64)


def _count_buckets(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << bits, np.int64)
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            np.add.at(
                counts, _extract_hashed_features(batch["text"][text_slice], bits)[1], 1
            )
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _collect_bucket_counts(docs: DataFrame, bits: int) -> np.ndarray:
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_buckets, bits), "bucket long, count long"
    )
    buckets, counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count")).toArrow().columns
    )
    return np.bincount(buckets.to_numpy(), counts.to_numpy(), 1 << bits)


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target probability to raw probability.

    Texts longer than ``passage_words`` are scored as a passage of that length with the same feature distribution.
    """

    log_ratios: np.ndarray
    passage_words: int = 128

    def describe(self, texts: pa.Array) -> Columns:
        text_indices, buckets = _extract_hashed_features(
            texts, len(self.log_ratios).bit_length() - 1
        )
        feature_counts = np.bincount(text_indices, minlength=len(texts))
        num_passages = np.maximum(feature_counts / (2 * self.passage_words - 1), 1)
        return {
            "n_features": feature_counts,
            "log_importance": np.bincount(
                text_indices, self.log_ratios[buckets], len(texts)
            )
            / num_passages,
        }


def fit_importance(
    target: DataFrame, raw: DataFrame, bits: int = 17, smoothing: float = 1.0
) -> ImportanceModel:
    """Fit an importance model by hashing the ``text`` features of both DataFrames into ``2 ** bits`` buckets.

    The target gets an average of ``smoothing`` pseudocounts per bucket, following the raw distribution. Features
    unseen in a small target thus keep a nonzero probability, and an empty target weights all documents equally.
    """
    target_counts = _collect_bucket_counts(target, bits)
    raw_counts = _collect_bucket_counts(raw, bits) + smoothing
    raw_probs = raw_counts / raw_counts.sum()
    pseudocounts = smoothing * len(raw_probs)
    return ImportanceModel(
        np.log(
            (target_counts / raw_probs + pseudocounts)
            / (target_counts.sum() + pseudocounts)
        )
    )


def kth_largest(df: DataFrame, column_name: str, k: int) -> float:
    """Return the exact ``k``-th largest value of a column of finite numbers.

    Returns the minimum if there are fewer than ``k`` values, and infinity if ``k`` is 0. Each pass builds a
    histogram and narrows the search to one bin, which avoids sorting or collecting the rows.
    """
    value = col(column_name)
    count, low, high = df.select(F.count(value), F.min(value), F.max(value)).first()
    k = min(k, count)
    while k > 0 and low < high:
        bins = df.where(value.between(low, high)).groupBy(
            floor((value - low) / (high - low) * _NUM_BINS)
        )
        for _, count, low, high in sorted(
            bins.agg(F.count("*"), F.min(value), F.max(value)).collect(), reverse=True
        ):
            if k <= count:
                break
            k -= count
    return low if k > 0 else math.inf


def resample(
    docs: DataFrame, model: ImportanceModel, share: float, seed: int = 0
) -> DataFrame:
    """Score documents and flag a sample of them using Gumbel top-k sampling.

    Returns ``doc_id``, ``n_features``, ``log_importance``, ``priority`` (log importance plus noise) and ``selected``.
    The top ``share`` of rows by priority are selected, rounded up. The noise depends on ``seed`` and the id, or the
    text if the id is null. Duplicate rows therefore tie, and all rows tied at the threshold are selected.

    Null or empty text has no features and a neutral importance of 1. Long text is not truncated. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    scored = annotate(
        docs.select("doc_id", "text"),
        model.describe,
        "n_features long, log_importance double",
    )
    gumbel_noise = -log(-log(seeded_uniform(seed, row_key())))
    ranked = materialize(
        scored.withColumn("priority", col("log_importance") + gumbel_noise).drop("text")
    )
    threshold = kth_largest(
        ranked, "priority", math.ceil(round(share * ranked.count(), 6))
    )
    return ranked.withColumn("selected", col("priority") >= threshold)
