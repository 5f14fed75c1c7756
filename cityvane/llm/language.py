"""Identify the language of a text from the average embedding of its subwords.

Follows Joulin et al., "Bag of tricks for efficient text classification" (2016): hashed subword embeddings are
mean-pooled and fed to a linear softmax classifier, trained by stochastic gradient descent. Holdout passages are then
used to calibrate the softmax temperature and the confidence threshold below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    isnotnull,
    octet_length,
)

from cityvane.llm.arrays import GOLDEN_RATIO_64, sliding_uint64, find_true_runs
from cityvane.llm.corpus import Columns, annotate, seeded_uniform
from cityvane.llm.words import is_alphanumeric, lower_case, utf8_bytes

UNDETERMINED = "und"
MAX_LANGUAGES = 4096

_LETTER = r"\p{L}"

# Subwords are byte n-grams of these lengths, taken from a word padded with a space on each side.
_SUBWORD_BYTES = (2, 3, 4, 5)
_CHUNK_BYTES = 1 << 15

# Train on passages with these word counts so that the model also handles short texts.
_PASSAGE_WORDS = (2, 4, 8, 16, 32, 64)
_HOLDOUT_FRACTION = 0.1
_MIN_UPDATES = 5000
_EPOCHS = 2
_LEARNING_RATE = 1.0

# Logits are scaled by ``sharpness * subword_counts ** growth``, with the count capped at about one passage.
_SHARPNESS = np.geomspace(0.02, 2, 15)
_GROWTH = (0, 0.25, 0.5)
_MAX_SUBWORDS = 1000


def _iter_subword_chunks(
    texts: pa.Array, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hashed subwords in chunks of (text indices, start offsets within the chunk, buckets).

    The bucket array has one row per subword length and one column per byte. Bucket ``2 ** bits`` is padding for
    positions without a subword.
    """
    data, offsets = utf8_bytes(lower_case(texts))
    is_letter = is_alphanumeric(data) & (data > ord("9"))
    starts, ends = find_true_runs(is_letter, offsets)
    space_offsets = np.append(0, np.cumsum(ends - starts))
    byte_windows = sliding_uint64(np.insert(data[is_letter], space_offsets, ord(" ")))
    bounds = (space_offsets + np.arange(len(space_offsets)))[
        np.searchsorted(starts, offsets)
    ]
    for chunk_start in range(0, bounds[-1], _CHUNK_BYTES):
        chunk = byte_windows[
            chunk_start : min(chunk_start + _CHUNK_BYTES, bounds[-1])
        ].copy()
        buckets = np.empty((len(_SUBWORD_BYTES), len(chunk)), np.int64)
        spans_words = np.zeros(len(chunk), bool)
        for row, length in zip(buckets, _SUBWORD_BYTES):
            row[:] = np.maximum(
                (chunk & (1 << 8 * length) - 1) * GOLDEN_RATIO_64 >> 64 - bits,
                spans_words * np.uint64(1 << bits),
            )
            spans_words |= chunk.view(np.uint8)[length - 1 :: 8] == ord(" ")
        local_bounds = np.clip(bounds - chunk_start, 0, len(chunk))
        text_indices = np.flatnonzero(np.diff(local_bounds))
        yield text_indices, local_bounds[text_indices], buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier over hashed subword embeddings.

    ``embeddings`` has one row per bucket plus a final padding row of zeros. ``output`` has one column per language.
    """

    languages: list[str]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.0
    min_confidence: float = 0.5

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and subword count of each text."""
        pad_id = len(self.embeddings) - 1
        sums = np.zeros((len(texts), len(self.output)))
        counts = np.zeros(len(texts))
        for text_indices, starts, buckets in _iter_subword_chunks(
            texts, pad_id.bit_length() - 1
        ):
            byte_embeddings = self.embeddings.take(buckets, axis=0).sum(axis=0)
            sums[text_indices] += np.add.reduceat(
                byte_embeddings.T.astype(float, order="C"), starts, axis=1
            ).T
            counts[text_indices] += np.add.reduceat(
                (buckets != pad_id).sum(axis=0, dtype=np.uint8), starts, dtype=int
            )
        return sums @ self.output / np.maximum(counts, 1)[:, None], counts

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            logits
            * self.sharpness
            * np.minimum(subword_counts, _MAX_SUBWORDS)[:, None] ** self.growth
        )

    def describe(self, texts: pa.Array) -> Columns:
        probabilities = self.probabilities(*self.logits(texts))
        has_letter = (
            pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        language = np.where(
            has_letter,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        score = np.where(
            language == UNDETERMINED, 0.0, probabilities.max(axis=1).round(9)
        )
        return {
            "lang_pred": language,
            "score": score,
            "rejected": score < self.min_confidence,
        }


def _collect_training_sample(
    examples: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> list[tuple[str, str]]:
    """Collect a seeded sample of distinct, untruncated texts, splitting the row and byte limits evenly by language."""
    valid_df = examples.where(isnotnull("lang") & col("text").rlike(_LETTER)).select(
        "lang", "text"
    )
    candidates = valid_df.where(octet_length("text") <= max_bytes).withColumn(
        "draw", seeded_uniform(seed, "text")
    )
    counts_df = candidates.groupBy("lang").agg(
        approx_count_distinct("draw").alias("texts")
    )
    counts = counts_df.limit(MAX_LANGUAGES + 1).toArrow()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than the {MAX_LANGUAGES} values that can be learned"
        )

    def join_candidates(lookup: pa.Table, join_keys: list[str]) -> DataFrame:
        return candidates.join(
            broadcast(examples.sparkSession.createDataFrame(lookup)), join_keys
        )

    # The uniform draw times the text count approximates the text's rank within its language.
    approx_rank = (col("draw") * col("texts")).alias("turn")
    ranked = join_candidates(counts, ["lang"]).select(
        approx_rank, "lang", "draw", octet_length("text").alias("size")
    )
    top_rows = (
        ranked.where(col("turn") < max_rows)
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_rows)
        .toArrow()
    )
    sizes = top_rows.to_pandas().astype({"size": "int64"})
    preceding_bytes = sizes.groupby("lang")["size"].cumsum() - sizes["size"]
    within_budget = top_rows.filter(
        preceding_bytes.to_numpy() * len(counts) < max_bytes
    )
    sample = (
        join_candidates(within_budget, ["lang", "draw"])
        .select("lang", "text")
        .distinct()
    )
    return sorted(map(tuple, sample.collect()))


def _split_passages(
    sample: list[tuple[str, str]], rng: np.random.Generator
) -> Iterator[tuple[str, str]]:
    for language, text in sample:
        words = text.split()
        boundaries = np.cumsum(rng.choice(_PASSAGE_WORDS, len(words)))
        for start, end in pairwise(
            [0, *boundaries[boundaries < len(words)], len(words)]
        ):
            yield language, " ".join(words[start:end])


def _build_subword_bags(
    texts: pa.Array, bits: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct subword buckets and their relative frequencies."""
    text_parts = [[np.zeros(0, np.int64)] for _ in range(len(texts))]
    for text_indices, starts, buckets in _iter_subword_chunks(texts, bits):
        for text_index, text_buckets in zip(
            text_indices, np.hsplit(buckets, starts[1:])
        ):
            text_parts[text_index].append(text_buckets[text_buckets != 1 << bits])
    bags = (
        np.unique(np.concatenate(parts), return_counts=True) for parts in text_parts
    )
    return [
        (buckets.astype(np.int32), counts.astype(np.float32) / int(counts.sum()))
        for buckets, counts in bags
    ]


def _descend(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> None:
    """Train ``model`` in place with SGD, one passage per step, decaying the learning rate linearly to zero."""
    embeddings = model.embeddings
    output = model.output
    bags = _build_subword_bags(texts, len(embeddings).bit_length() - 1)
    order = rng.permutation(max(_MIN_UPDATES, _EPOCHS * len(bags))) % len(bags)
    for learning_rate, passage_index in zip(
        np.linspace(_LEARNING_RATE, 0, len(order)).tolist(), order
    ):
        buckets, frequencies = bags[passage_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output)
        error[labels[passage_index]] -= 1
        embeddings[buckets] = vectors - frequencies[:, None] * (
            learning_rate * output @ error
        )
        output -= learning_rate * hidden[:, None] * error


def _calibrate(
    model: LanguageModel, texts: pa.Array, labels: np.ndarray, precision: float
) -> LanguageModel:
    """Grid-search the temperature by likelihood, then find the lowest confidence threshold that meets ``precision``."""
    logits, subword_counts = model.logits(texts)
    logits, subword_counts, labels = (
        values[subword_counts > 0] for values in (logits, subword_counts, labels)
    )
    if not len(labels):
        return model

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(logits, subword_counts)[
                np.arange(len(labels)), labels
            ]
            + 1e-2
        ).sum()

    model = min(
        (
            replace(model, sharpness=s, growth=g)
            for s, g in product(_SHARPNESS, _GROWTH)
        ),
        key=log_loss,
    )
    probabilities = model.probabilities(logits, subword_counts)
    order = np.argsort(-probabilities.max(axis=1))
    precision_at_k = np.cumsum(
        probabilities.argmax(axis=1)[order] == labels[order]
    ) / np.arange(1, len(order) + 1)
    threshold = probabilities.max(axis=1)[order][precision_at_k >= precision].min(
        initial=precision
    )
    return replace(model, min_confidence=max(float(threshold), model.min_confidence))


def fit_language_model(
    examples: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 2 << 20,
    bits: int = 18,
    dimensions: int = 16,
    precision: float = 0.95,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Training uses a seeded sample of untruncated texts, limited to ``max_rows`` rows and to ``max_bytes`` plus one
    text per language. Examples are deduplicated, and any text larger than ``max_bytes`` is excluded. If no examples
    remain, the model always predicts `UNDETERMINED`.
    """
    rng = np.random.default_rng(seed)
    passages = list(
        _split_passages(
            _collect_training_sample(examples, max_rows, max_bytes, seed), rng
        )
    )
    if not passages:
        return LanguageModel(
            [UNDETERMINED], np.zeros((3, 1), np.float32), np.zeros((1, 1), np.float32)
        )
    languages, labels = np.unique(
        np.array([language for language, _ in passages], object), return_inverse=True
    )
    texts = pa.array([text for _, text in passages])
    is_holdout = rng.random(len(labels)) < _HOLDOUT_FRACTION
    is_holdout[np.unique(labels, return_index=True)[1]] = False

    output = rng.normal(0, dimensions**-0.5, (dimensions, len(languages))).astype(
        np.float32
    )
    model = LanguageModel(
        languages.tolist(), np.zeros(((1 << bits) + 1, dimensions), np.float32), output
    )
    _descend(model, texts.filter(~is_holdout), labels[~is_holdout], rng)
    if len(languages) < dimensions:
        # The model is linear, so fusing both layers into one smaller matrix gives the same logits faster.
        model = replace(
            model, embeddings=model.embeddings @ output, output=np.eye(len(languages))
        )
    return _calibrate(model, texts.filter(is_holdout), labels[is_holdout], precision)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred``, its calibrated probability ``score`` and a ``rejected`` flag.

    Text that is null or has no letters is `UNDETERMINED` with a score of 0. Ties go to the first language in code
    point order. Predictions depend only on the full, untruncated text, so ids may be null or duplicated. Empty input
    returns an empty DataFrame, and existing columns with the output names are overwritten.
    """
    return annotate(
        docs, model.describe, "lang_pred string, score double, rejected boolean"
    )
