"""Score document toxicity using a learned lexicon with fuzzy matching.

The lexicon contains words that are strongly overrepresented in documents labelled toxic, plus stems shared by
several such words to cover unseen forms. `LexiconAutomaton` performs the matching. Common harmless words that
resemble a term or match a stem are allowlisted in the same trie to prevent false positives. Each hit is weighted by
its context window: quoted or reported hits are counted separately from those that target the reader or occur near
other hits. A logistic regression model converts these features to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    substring,
    tanh,
    when,
)

from cityvane.llm.arrays import (
    GOLDEN_RATIO_64,
    groups,
    is_group_start,
    find_segment_indices,
)
from cityvane.llm.automaton import ANY_ENDING, NO_TERM, LexiconAutomaton
from cityvane.llm.corpus import (
    Columns,
    annotate,
    pack_rows,
    seeded_uniform,
    iter_text_slices,
)
from cityvane.llm.words import Words
from cityvane.session import materialize

THRESHOLD = 0.7

# Second-person and reported-speech cue words in English, Spanish, French and German.
SECOND_PERSON = (
    "you",
    "your",
    "yourself",
    "tú",
    "usted",
    "tu",
    "toi",
    "vous",
    "dich",
    "dein",
    "bist",
)
REPORTING = (
    "said",
    "says",
    "called",
    "wrote",
    "quoted",
    "word",
    "term",
    "dijo",
    "llamó",
    "dit",
    "sagte",
    "nannte",
)

# Prior coefficients: direct use of a term indicates toxicity, while quoting it does not.
PRIOR = {
    "bias": -4.0,
    "strongest_window": 4.0,
    "terms": 3.5,
    "misspelled_terms": 2.5,
    "quoted_terms": 0.5,
    "density": 2.0,
}

# Radius, in words, of a hit's context window and of the narrower window searched for cue words.
_WINDOW, _CUE_WINDOW = 24, 4
_TARGETED_MULTIPLIER = 1.5
_DISCOUNT_PER_EDIT = 0.7
_CHARACTERS_PER_EDIT = 5

# Hits per word at which the density feature starts to saturate.
_DENSITY_SCALE = 0.02

# About 1 word in 3,000 is abusive, and 90% of documents containing such a word are toxic.
_TERM_ODDS, _TERM_PRECISION = 1 / 3000, 0.9
_MIN_WEIGHT, _MIN_FUZZY_WEIGHT = 0.1, 0.5

_SHORTEST_STEM, _LONGEST_STEM = 3, 10
# Cap each word's absolute contribution to a stem's log odds, so that a stem needs several supporting words.
_MAX_EVIDENCE_PER_FORM = 2.5

_CALIBRATION_FRACTION = 0.25
_PRIOR_STRENGTH = 0.5


def _find_quotation_marks(data: np.ndarray) -> np.ndarray:
    """Return the sorted byte offsets of straight double quotes, curly double quotes and guillemets."""
    guillemets = np.flatnonzero(data[:-1] == 0xC2)
    curly = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    guillemets = guillemets[np.isin(data[guillemets + 1], (0xAB, 0xBB))]
    curly = curly[np.isin(data[curly + 2], (0x9C, 0x9D, 0x9E))]
    return np.sort(
        np.concatenate([np.flatnonzero(data == ord('"')), guillemets, curly])
    )


def _count(positions: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return np.searchsorted(positions, end) - np.searchsorted(positions, start)


class Lexicon:
    """Lowercase abusive terms with ``weights`` from 0 to 1, plus an allowlist of similar ``harmless`` words.

    Terms with a high enough weight are fuzzy matched, allowing one edit per five characters up to ``max_edits``.
    A stem, marked by a trailing ``*``, matches any longer word with that exact prefix and no entry of its own.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        harmless: Iterable[str] = (),
        max_edits: int = 1,
    ) -> None:
        self.weights = dict(
            sorted(weights.items(), key=lambda entry: (-entry[1], entry[0]))
        )
        entries = dict.fromkeys([*self.weights, *SECOND_PERSON, *REPORTING, *harmless])
        entries = sorted(entries, key=lambda entry: entry.endswith(ANY_ENDING))
        self._stems = np.array([entry.endswith(ANY_ENDING) for entry in entries])
        self._weights = np.array([weights.get(entry, 0.0) for entry in entries])
        self._aims, self._reports = (
            np.array([e in cues for e in entries])
            for cues in (SECOND_PERSON, REPORTING)
        )
        edits = np.minimum(
            [len(entry) // _CHARACTERS_PER_EDIT for entry in entries], max_edits
        )
        is_fuzzy = (self._weights >= _MIN_FUZZY_WEIGHT) & ~self._stems
        self._automaton = LexiconAutomaton(entries, (edits * is_fuzzy).tolist())

    def lookalikes(self, texts: pa.Array) -> Columns:
        """Flag texts that contain a fuzzy match or a stem match."""
        words = Words.normalized(texts)
        entry_idx, edits = self._automaton.match(words)
        inexact_hits = np.flatnonzero(
            (edits > 0) | (entry_idx != NO_TERM) & self._stems[entry_idx]
        )
        return {
            "lookalike": np.bincount(words.text_of(inexact_hits), minlength=len(texts))
            > 0
        }

    def evidence(self, texts: pa.Array) -> Columns:
        """Compute the features in `PRIOR`, plus ``n_hits`` and ``n_quoted``, for each text."""
        words = Words.normalized(texts)
        entry_idx, edits = self._automaton.match(words)
        matched = np.flatnonzero(entry_idx != NO_TERM)
        target_cues, report_cues, hits = (
            matched[mask[entry_idx[matched]]]
            for mask in (self._aims, self._reports, self._weights > 0)
        )
        entry_idx, edits, doc_idx = entry_idx[hits], edits[hits], words.text_of(hits)

        def get_window_bounds(radius: int) -> tuple[np.ndarray, np.ndarray]:
            return np.maximum(hits - radius, words.bounds[doc_idx]), np.minimum(
                hits + radius + 1, words.bounds[doc_idx + 1]
            )

        (start, end), (cue_start, cue_end) = get_window_bounds(
            _WINDOW
        ), get_window_bounds(_CUE_WINDOW)
        quotes = _find_quotation_marks(words.data)
        hit_offsets = words.starts[hits]
        line_bounds = np.union1d(words.offsets, np.flatnonzero(words.data == ord("\n")))
        line_idx = find_segment_indices(line_bounds, hit_offsets)
        context_end = np.minimum(
            np.append(words.starts, len(words.data))[end], line_bounds[line_idx + 1]
        )
        in_quotes = (_count(quotes, line_bounds[line_idx], hit_offsets) % 2 == 1) & (
            _count(quotes, hit_offsets, context_end) > 0
        )
        is_targeted = _count(target_cues, cue_start, cue_end) > 0
        is_quoted = (
            in_quotes | (_count(report_cues, cue_start, hits) > 0) & ~is_targeted
        )

        weight = self._weights[entry_idx] * _DISCOUNT_PER_EDIT**edits
        # Weight consecutive repeats of a word as a single hit.
        weight *= is_group_start(doc_idx, entry_idx, hits - np.arange(len(hits)))
        unquoted_weight = np.where(
            is_quoted, 0, weight * np.where(is_targeted, _TARGETED_MULTIPLIER, 1)
        )
        prefix_sums = np.append(0, np.cumsum(np.round(unquoted_weight * 1024))) / 1024
        max_window_sum = np.zeros(len(texts))
        np.maximum.at(
            max_window_sum,
            doc_idx,
            prefix_sums[np.searchsorted(hits, end)]
            - prefix_sums[np.searchsorted(hits, start)],
        )

        def sum_by_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(doc_idx, values, len(texts))

        return {
            "bias": np.ones(len(texts)),
            "strongest_window": np.log1p(max_window_sum),
            "terms": np.log1p(sum_by_doc(unquoted_weight * (edits == 0))),
            "misspelled_terms": np.log1p(sum_by_doc(unquoted_weight * (edits > 0))),
            "quoted_terms": np.log1p(sum_by_doc(weight * is_quoted)),
            "density": np.tanh(
                sum_by_doc(unquoted_weight)
                / np.maximum(np.diff(words.bounds), 1)
                / _DENSITY_SCALE
            ),
            "n_hits": np.bincount(doc_idx, minlength=len(texts)),
            "n_quoted": np.bincount(doc_idx[is_quoted], minlength=len(texts)),
        }


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and coefficients for the features in `PRIOR`. A manually curated lexicon works without fitting."""

    lexicon: Lexicon
    coefficients: tuple[float, ...] = tuple(PRIOR.values())

    def describe(self, texts: pa.Array) -> Columns:
        features = self.lexicon.evidence(texts)
        logits = sum(
            coefficient * features[name]
            for name, coefficient in zip(PRIOR, self.coefficients)
        )
        return {**features, "score": _logistic(logits)}


def _count_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count documents per word, label and holdout flag. Toxic occurrences are also grouped by adjacent words."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            words = Words.normalized(batch["text"][text_slice])
            doc_idx = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
            first_pos = np.unique(
                words.hashes + doc_idx.astype(np.uint64) * GOLDEN_RATIO_64,
                return_index=True,
            )[1]
            doc_idx = doc_idx[first_pos]
            is_toxic, is_holdout = (
                batch[name][text_slice].to_numpy(zero_copy_only=False)[doc_idx]
                for name in ("toxic", "spared")
            )
            prev_pos = np.maximum(first_pos - 1, words.bounds[doc_idx])
            next_pos = np.minimum(first_pos + 1, words.bounds[doc_idx + 1] - 1)
            context = (
                words.hashes[prev_pos] * GOLDEN_RATIO_64 + words.hashes[next_pos] | 1
            ) * is_toxic
            group = words.hashes[first_pos] + context * GOLDEN_RATIO_64 + is_holdout
            order = np.argsort(group)
            starts, doc_counts = groups(group[order])
            group = order[starts]
            columns = {
                "toxic": is_toxic[group],
                "spared": is_holdout[group],
                "context": context[group].view(np.int64),
            }
            yield pa.record_batch(
                {
                    "text": words.spelled(first_pos[group]).cast(pa.string()),
                    **columns,
                    "uses": doc_counts,
                }
            )


def _build_vocabulary(examples: DataFrame) -> DataFrame:
    """Return ``toxic`` and ``clean`` counts per word (``text``), with and without the calibration holdout.

    Toxic occurrences with the same adjacent words are counted once. Otherwise, every rare word in a heavily
    duplicated toxic document would become a lexicon term.
    """
    schema = "text string, toxic boolean, spared boolean, context long, uses long"
    occurrences = examples.select("text", "toxic", "spared").mapInArrow(
        _count_word_occurrences, schema
    )
    counts = occurrences.groupBy("text", "toxic", "context").agg(
        F.sum("uses").alias("all"),
        F.sum(col("uses") * (~col("spared")).cast("int")).alias("unspared"),
    )
    agg_exprs = []
    for name in ("all", "unspared"):
        n_toxic = count_if(col("toxic") & (col(name) > 0))
        n_clean = F.sum(when(col("toxic"), 0).otherwise(col(name)))
        agg_exprs.append(
            struct(n_toxic.alias("toxic"), n_clean.alias("clean")).alias(name)
        )
    return counts.groupBy("text").agg(*agg_exprs)


def _stems() -> Column:
    """Return the prefixes of the word in ``text`` that are candidate stems."""
    lengths = range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    prefixes = array(*(substring("text", 1, length) for length in lengths))
    return F.slice(prefixes, 1, greatest(F.length("text") - _SHORTEST_STEM, lit(0)))


def _learn_stems(words: DataFrame, max_stems: int) -> dict[str, float]:
    """Select stems by their forms' total ``evidence`` and map each to the probability that a new form is abusive.

    Forms with the same character after the stem count as one, so a stem ends where its forms diverge and no earlier.
    The probability is estimated from forms seen only once, and decreases as the examples cover more abusive forms.
    """
    # Use decimals so that sums do not depend on aggregation order.
    cap = lit(_MAX_EVIDENCE_PER_FORM).cast("decimal(8, 6)")
    evidence = least(greatest("evidence", -cap), cap).cast("decimal(8, 6)")
    forms = words.withColumns(
        {"evidence": evidence, "single": col("toxic") + col("clean") == 1}
    )
    next_char = substring("text", F.length("stem") + 1, 1)
    branches = (
        forms.withColumn("stem", explode(_stems()))
        .groupBy("stem", next_char)
        .agg(
            least(F.sum("evidence"), cap).alias("evidence"),
            count_if("single").alias("singles"),
            count_if(col("single") & (col("toxic") == 1)).alias("toxic_singles"),
        )
    )
    weight = (F.sum("toxic_singles") + _TERM_PRECISION) / (F.sum("singles") + 2)
    stems = branches.groupBy("stem").agg(
        F.sum("evidence").alias("evidence"), weight.alias("weight")
    )
    toxic_stems = stems.where(col("evidence") > -math.log(_TERM_ODDS)).orderBy(
        desc("evidence"), "stem"
    )
    return dict(toxic_stems.limit(max_stems).select("stem", "weight").collect())


def _learn_lexicon(
    vocabulary: DataFrame, counts_col: str, max_terms: int, max_edits: int
) -> Lexicon:
    """Learn a lexicon, weighting each word by the probability it is abusive given its stem and ``counts_col``."""
    words = vocabulary.select("text", f"{counts_col}.*").where(
        col("toxic") + col("clean") > 0
    )
    n_toxic, n_clean = words.select(F.sum("toxic"), F.sum("clean")).first()
    base_rate = min(
        ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 2), _TERM_PRECISION
    )
    toxic_log_ratio = math.log(_TERM_PRECISION / base_rate)
    clean_log_ratio = math.log((1 - base_rate) / (1 - _TERM_PRECISION))
    words = words.withColumn(
        "evidence", col("toxic") * toxic_log_ratio - col("clean") * clean_log_ratio
    )
    stems = _learn_stems(words, max_terms)

    # Words with a toxic stem get even prior odds and need only one occurrence.
    has_toxic_stem = exists(_stems(), lambda stem: stem.isin(list(stems)))
    words = words.where((col("toxic") + col("clean") > 1) | has_toxic_stem)
    log_odds = col("evidence") + when(has_toxic_stem, 0).otherwise(math.log(_TERM_ODDS))
    weighted_words = words.where(col("evidence") > 0).withColumn(
        "weight", 0.5 + 0.5 * tanh(log_odds / 2)
    )
    terms = (
        weighted_words.where(col("weight") >= _MIN_WEIGHT)
        .orderBy(log_odds.desc(), "text")
        .limit(max_terms)
    )
    weights = dict(terms.select("text", "weight").collect())
    weights |= {
        stem + ANY_ENDING: weight
        for stem, weight in stems.items()
        if weight >= _MIN_WEIGHT
    }

    clean_words = words.where(col("evidence") < 0)
    false_positives = annotate(
        clean_words, Lexicon(weights, (), max_edits).lookalikes, "lookalike boolean"
    ).where("lookalike")
    allowlist = (
        false_positives.orderBy(desc("clean"), "text")
        .limit(4 * max_terms)
        .select("text")
        .collect()
    )
    return Lexicon(weights, [row.text for row in allowlist], max_edits)


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization towards `PRIOR`, which dominates where data is scarce."""
    prior = np.array(list(PRIOR.values()))
    # Using an upper bound on the Hessian guarantees that no step overshoots.
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    )
    coefficients = prior.copy()
    for _ in range(1000):
        errors = _logistic(features @ coefficients) - labels
        coefficients -= inv_hessian_bound @ (
            errors @ features + _PRIOR_STRENGTH * (coefficients - prior)
        )
    return tuple(coefficients.tolist())


def fit_toxicity(
    examples: DataFrame,
    max_terms: int = 5000,
    max_edits: int = 1,
    calibration_rows: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on ``text`` and ``label`` (1 for toxic). Rows with a null label are skipped.

    The lexicon is built from all examples and contains the ``max_terms`` most abusive words, plus up to as many stems.
    The coefficients are fitted on at most ``calibration_rows`` holdout examples, scored with a lexicon learned
    without them. With no examples or only one class, the lexicon is empty and all texts get the same score.
    """
    sample_key = seeded_uniform(seed, "text")
    examples = examples.where(isnotnull("label")).select(
        "text",
        (col("label") == 1).alias("toxic"),
        sample_key.alias("draw"),
        (sample_key < _CALIBRATION_FRACTION).alias("spared"),
    )
    vocabulary = materialize(_build_vocabulary(examples))
    train_lexicon = _learn_lexicon(vocabulary, "unspared", max_terms, max_edits)
    holdout_df = annotate(
        examples.where("spared"),
        train_lexicon.evidence,
        ", ".join(f"{name} double" for name in PRIOR),
    )
    sample = (
        holdout_df.select("draw", "toxic", *PRIOR)
        .orderBy("draw", "toxic")
        .limit(calibration_rows)
        .collect()
    )
    sample = np.array(sample, float).reshape(-1, 2 + len(PRIOR))
    lexicon = _learn_lexicon(vocabulary, "all", max_terms, max_edits)
    return ToxicityModel(lexicon, _calibrate(sample[:, 2:], sample[:, 1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (toxicity probability), ``n_hits`` (lexicon hits) and ``n_quoted`` (quoted or reported hits).

    The score depends only on the full, untruncated text, so ids may be null or duplicated. Null and empty texts
    score the same as any text without hits. No shuffle is required. Empty input returns an empty DataFrame.
    Existing columns with the same names as the outputs are overwritten.
    """
    return annotate(docs, model.describe, "score double, n_hits long, n_quoted long")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the original rows whose toxicity score is below ``threshold``."""
    return (
        score_toxicity(pack_rows(docs), model)
        .where(col("score") < threshold)
        .select("row.*")
    )
