"""Detect documents that contain benchmark test items, even if their sentences are reordered.

Documents and items are joined on seeds, which are hashed n-grams of ``min_match`` words. Candidate pairs whose shared
seeds could cover enough of the item are then verified by tiling, as in Wise, "String similarity via greedy string
tiling and running Karp-Rabin matching" (1993). Seeds give an upper bound on coverage, so candidate generation has no
false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from cityvane.functions.columns import evaluate_once
from cityvane.llm.arrays import HashIndex, groups, rolling_hashes
from cityvane.llm.corpus import Columns, annotate, pack_rows, unique_column_name
from cityvane.llm.words import Words
from cityvane.operators.joins import join_summary

# Maximum benchmark text size for broadcasting its index, which is about ten times as large.
BROADCAST_BYTES = 8 << 20

# Seeds that occur more often than this in the benchmark are boilerplate, such as "which of the following".
_BOILERPLATE_THRESHOLD = 16

_LEAKS_SCHEMA = """leaks array<struct<
    item_id: long, coverage: double, tiles: array<struct<item_start: long, start: long, length: long>>
>>"""


def _hash_unmarked_ngrams(
    words: np.ndarray, marked: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and Karp-Rabin hashes of the ``length``-word n-grams that overlap no tile."""
    marked_counts = np.append(0, np.cumsum(marked))
    positions = np.flatnonzero(marked_counts[length:] == marked_counts[:-length])
    return positions, rolling_hashes(words, length)[positions]


def greedy_tiles(
    item_words: np.ndarray, doc_words: np.ndarray, min_match: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(item_start, doc_start, length)`` for each tile: longest first, then by item and document position.

    Both inputs are arrays of word hashes. The longest unmarked match length is found by binary search. This avoids
    enumerating matching position pairs, which would be quadratic for a text that repeats a single word.
    """
    item_marked = np.zeros(len(item_words), bool)
    doc_marked = np.zeros(len(doc_words), bool)

    def match_ngrams(length: int) -> tuple[np.ndarray, ...]:
        item_positions, item_hashes = _hash_unmarked_ngrams(
            item_words, item_marked, length
        )
        doc_positions, doc_hashes = _hash_unmarked_ngrams(doc_words, doc_marked, length)
        sorted_hashes = np.sort(item_hashes)
        is_match = np.searchsorted(
            sorted_hashes, doc_hashes, "right"
        ) > np.searchsorted(sorted_hashes, doc_hashes)
        return (
            item_positions,
            item_hashes,
            doc_positions[is_match],
            doc_hashes[is_match],
        )

    upper_bound = min(len(item_words), len(doc_words)) + 1
    while len(item_words) - item_marked.sum() >= min_match:
        length = min_match - 1
        while upper_bound - length > 1:
            mid = (length + upper_bound) // 2
            length, upper_bound = (
                (mid, upper_bound) if len(match_ngrams(mid)[-1]) else (length, mid)
            )
        if length < min_match:
            return
        item_positions, item_hashes, doc_positions, doc_hashes = match_ngrams(length)
        for item_start, item_hash in zip(item_positions.tolist(), item_hashes):
            item_span = slice(item_start, item_start + length)
            for doc_start in (
                ()
                if item_marked[item_span].any()
                else doc_positions[doc_hashes == item_hash]
            ):
                doc_span = slice(doc_start, doc_start + length)
                if not doc_marked[doc_span].any() and np.array_equal(
                    item_words[item_span], doc_words[doc_span]
                ):
                    item_marked[item_span] = doc_marked[doc_span] = True
                    yield item_start, int(doc_start), length
                    break
        upper_bound = length


class _SeedIndex:
    """An inverted index from seeds to benchmark items."""

    def __init__(
        self, ids: pa.Array, texts: pa.Array, min_match: int, min_coverage: float
    ) -> None:
        words = Words.normalized(texts)
        self._min_match = min_match
        self._min_coverage = min_coverage
        self._ids = ids.to_pylist()
        self._words = words.hashes
        self._bounds = words.bounds
        self._places = words.windows(min_match)
        self._items = words.text_of(self._places)
        seeds = rolling_hashes(words.hashes, min_match)[self._places]
        self._seeds = HashIndex(seeds)
        self._distinct_seeds = HashIndex(np.unique(seeds))

    def _candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of items whose word coverage by ``seeds`` is at least ``min_coverage``."""
        matches = np.sort(self._seeds.join(np.unique(seeds))[1])
        newly_covered = np.minimum(
            np.diff(self._places[matches], prepend=-self._min_match), self._min_match
        )
        group_starts = groups(self._items[matches])[0]
        items = self._items[matches[group_starts]]
        lengths = self._bounds[items + 1] - self._bounds[items]
        return items[
            np.add.reduceat(newly_covered, group_starts) / lengths >= self._min_coverage
        ]

    def describe(self, texts: pa.Array) -> Columns:
        words = Words.normalized(texts)
        positions = words.windows(self._min_match)
        seeds = rolling_hashes(words.hashes, self._min_match)[positions]
        hits = self._distinct_seeds.join(seeds)[0]
        rows = words.text_of(positions[hits])
        leaks = [[] for _ in range(len(texts))]
        for start, count in zip(*groups(rows)):
            row = rows[start]
            for item in self._candidates(seeds[hits[start : start + count]]):
                item_words = self._words[self._bounds[item] : self._bounds[item + 1]]
                doc_words = words.hashes[words.bounds[row] : words.bounds[row + 1]]
                tiles = sorted(greedy_tiles(item_words, doc_words, self._min_match))
                coverage = sum(length for *_, length in tiles) / len(item_words)
                if coverage >= self._min_coverage:
                    leaks[row].append((self._ids[item], coverage, tiles))
        return {"leaks": leaks}


def _compute_seeds(min_match: int, texts: pa.Array) -> Columns:
    words = Words.normalized(texts)
    positions = words.windows(min_match)
    seeds = rolling_hashes(words.hashes, min_match)[positions].view(np.int64)
    seed_lists = pa.ListArray.from_arrays(
        np.searchsorted(positions, words.bounds), seeds
    )
    return {"seeds": seed_lists, "length": np.diff(words.bounds)}


def _with_seeds(texts: DataFrame, key_col: str, min_match: int) -> DataFrame:
    """Deduplicate texts by ``key_col`` and add their ``seeds`` and ``length`` in words."""
    deduped_df = texts.select(key_col, "text").dropDuplicates([key_col])
    return annotate(
        deduped_df, partial(_compute_seeds, min_match), "seeds array<long>, length long"
    )


def select_informative_seeds(
    items_df: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Return each informative ``seed`` in the ``text`` of each ``item``, with ``length`` and ``granted`` word counts.

    Joining on boilerplate would pair every document that contains it with every item that does. An item's most
    frequent seeds are therefore dropped, and the words they cover (``granted``) are assumed to match every document,
    provided their share stays below ``min_coverage``. A leak thus always shares at least one remaining seed.
    """
    seeds_df = _with_seeds(items_df, "item", min_match).select(
        "item", "length", posexplode("seeds").alias("place", "seed")
    )
    seed_counts_df = join_summary(
        seeds_df, seeds_df.groupBy("seed").agg(F.count("*").alias("spread")), ["seed"]
    )
    sorted_seeds = sort_array(collect_list(struct("place", "seed", "spread")))
    item_seeds_df = seed_counts_df.groupBy("item", "length").agg(
        sorted_seeds.alias("seeds")
    )

    def get_max_frequency(word_pos: Column) -> Column:
        covering_seeds = F.slice(
            "seeds",
            greatest(word_pos - min_match + 1, lit(1)),
            least(word_pos, lit(min_match)),
        )
        return array_max(covering_seeds.spread)

    frequencies = sort_array(
        transform(sequence(lit(1), col("length").cast("int")), get_max_frequency),
        asc=False,
    )
    max_assumed_matches = greatest(
        floor(col("length") * min_coverage) - 1, lit(0)
    ).cast("int")
    frequency_cutoff = greatest(
        get("spreads", max_assumed_matches), lit(_BOILERPLATE_THRESHOLD)
    )
    cutoffs_df = item_seeds_df.withColumn(
        "spreads", evaluate_once(frequencies)
    ).withColumn("limit", frequency_cutoff)
    item_stats_df = cutoffs_df.withColumn(
        "granted",
        evaluate_once(size(F.filter("spreads", lambda freq: freq > col("limit")))),
    )
    informative_seeds = F.filter("seeds", lambda seed: seed.spread <= col("limit"))
    return item_stats_df.select(
        "item", "length", "granted", explode(informative_seeds.seed).alias("seed")
    )


def _tile_candidates(
    min_match: int, min_coverage: float, texts: pa.Array, candidates: pa.ListArray
) -> Columns:
    leaks = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(candidates.is_valid()):
        index = _SeedIndex(*candidates[row].values.flatten(), min_match, min_coverage)
        leaks[row] = index.describe(texts[row : row + 1])["leaks"][0]
    return {"leaks": leaks}


def _find_leaks_by_shuffle_join(
    docs_df: DataFrame, items_df: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Join documents and items on seeds, then tile each document against only its candidate items."""
    key_col = unique_column_name(docs_df, "key")
    candidates_col = unique_column_name(docs_df, "candidates")
    keyed_df = docs_df.withColumn(key_col, unhex(md5("text")))
    doc_seeds_df = _with_seeds(keyed_df, key_col, min_match).select(
        key_col, explode(array_distinct("seeds")).alias("seed")
    )
    items_df = items_df.withColumn("item", unhex(md5("text")))
    matches_df = doc_seeds_df.join(
        select_informative_seeds(items_df, min_match, min_coverage), "seed"
    )
    pairs_df = matches_df.groupBy(key_col, "item", "length", "granted").agg(
        F.count("*").alias("seeds")
    )
    coverage_upper_bound = (col("granted") + col("seeds") * min_match) / col("length")
    candidates_df = pairs_df.where(coverage_upper_bound >= min_coverage).join(
        items_df, "item"
    )
    grouped_df = candidates_df.groupBy(key_col).agg(
        collect_list(struct("item_id", "text")).alias(candidates_col)
    )
    tile_fn = partial(_tile_candidates, min_match, min_coverage)
    return annotate(
        join_summary(keyed_df, grouped_df, [key_col]),
        tile_fn,
        _LEAKS_SCHEMA,
        candidates_col,
    ).drop(key_col, candidates_col)


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each document's ``leaks``, their maximum ``coverage`` (0 if none) and a ``contaminated`` flag.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. A leak is an item with tile coverage of at least
    ``min_coverage``, reported with its tiles by word position. Matching ignores case and punctuation. A tile spans at
    least ``min_match`` words, so shorter, empty or null items never match. A benchmark of up to ``broadcast_bytes`` is
    sent to every task to avoid a shuffle; a larger one uses a shuffle join, with the same result.

    Each row's result depends only on its full, untruncated text, so ids may be null or duplicated. Null or empty text
    is never contaminated, and benchmark items are deduplicated. Empty input produces empty output, and result columns
    overwrite input columns with the same name.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive and min_coverage must lie in (0, 1]"
        )
    items_df = (
        benchmark_df.select(col("item_id").cast("long"), "text")
        .where(F.length("text") > 0)
        .distinct()
    )
    if (
        items_df.select(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) <= broadcast_bytes:
        index = _SeedIndex(*items_df.toArrow().columns, min_match, min_coverage)
        annotated_df = annotate(docs_df, index.describe, _LEAKS_SCHEMA)
    else:
        annotated_df = _find_leaks_by_shuffle_join(
            docs_df, items_df, min_match, min_coverage
        )
    coverage = coalesce(array_max("leaks.coverage"), lit(0.0))
    return annotated_df.withColumns(
        {
            "leaks": sort_array("leaks"),
            "coverage": coverage,
            "contaminated": coverage > 0,
        }
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated and return the rest unchanged."""
    return (
        find_leaks(pack_rows(docs_df), benchmark_df, min_match, min_coverage)
        .where(~col("contaminated"))
        .select("row.*")
    )
