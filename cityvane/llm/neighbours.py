"""Approximate maximum inner product search using low-dimensional random projections.

Based on Sun et al., "SRS: solving c-approximate nearest neighbor queries in high dimensional Euclidean space
with a tiny index" (2014). An extra dimension maps all vectors onto a sphere, where a larger inner product means a
smaller distance. After a Gaussian projection to m dimensions, a squared distance equals the true one times a chi-square
variable with m degrees of freedom. A query therefore scans a kd-tree in order of projected distance, scores each
candidate on the original vectors, and stops once an unseen vector is unlikely to beat its k-th best result.

The top levels of the tree are fitted on a sample and split the table into cells; oversized cells are hashed into
several partitions. A query searches its own cell first, then only the cells that the stopping condition cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    row_number,
    sqrt,
    struct,
)

from cityvane.functions.columns import evaluate_once
from cityvane.llm.arrays import groups, mix64, concat_ranges
from cityvane.llm.corpus import seeded_uniform
from cityvane.llm.kdtree import KdTree, PointIndex, compute_tree_depth
from cityvane.session import materialize

_RESULT_SCHEMA = "query_id long, found array<struct<vec_id: long, score: double>>"

# Added to squared distances on the unit sphere so that rounding cannot exclude a duplicate of the k-th neighbour.
_ROUNDING_TOLERANCE = 1e-12

# Minimum vectors and maximum vector components per partition. A task needs about 50 bytes per component.
_MIN_PART_VECTORS = 8192
_MAX_PART_COMPONENTS = 1 << 22


def chi_square_quantile(degrees: int, probability: float) -> float:
    """Compute the chi-square quantile at ``probability`` by bisection on the series expansion of the CDF."""
    shape, low, high = degrees / 2, 0.0, 4.0 * degrees + 100
    for _ in range(60):
        half = (low + high) / 4
        terms = (
            (shape + n) * math.log(half) - half - math.lgamma(shape + n + 1)
            for n in range(int(high) + 100)
        )
        low, high = (
            (2 * half, high)
            if sum(map(math.exp, terms)) < probability
            else (low, 2 * half)
        )
    return high


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``norm`` for rows with an id and a finite, nonzero norm, deduplicated by id."""
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    df = df.withColumn(
        "norm",
        evaluate_once(sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))),
    )
    valid_df = df.where(
        isnotnull("vec_id") & (col("norm") > 0) & (col("norm") < math.inf)
    )
    return (
        valid_df.groupBy("vec_id")
        .agg(F.min(struct("vector", "norm")).alias("least"))
        .select("vec_id", "least.*")
    )


@dataclass(frozen=True)
class _Projection:
    """Random projection. ``matrix`` has one row per dimension, plus one for the lift onto the sphere of ``radius``."""

    matrix: np.ndarray
    radius: float

    def dense(self, vectors: pa.ListArray) -> np.ndarray:
        """Zero-pad or truncate vectors to the index dimension. Unshared dimensions do not affect the inner product."""
        lengths = vectors.value_lengths().to_numpy()
        dim = len(self.matrix) - 1
        padded = np.zeros((len(vectors), max(dim, lengths.max(initial=0))))
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return np.ascontiguousarray(padded[:, :dim])

    def of_entries(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        lift = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.einsum("ij,jk->ik", np.column_stack([scaled, lift]), self.matrix)

    def of_queries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projected queries and each query's maximum possible score (the inner product at distance 0)."""
        norms = np.linalg.norm(vectors, axis=1)
        norms[norms == 0] = 1
        return (
            np.einsum("ij,jk->ik", vectors / norms[:, None], self.matrix[:-1]),
            norms * self.radius,
        )


def _squared_search_radius(
    quantile: float, threshold: float, max_score: float
) -> float:
    """Return the projected squared distance at which to stop, given the k-th best score so far as ``threshold``."""
    return quantile * (max(2 - 2 * threshold / max_score, 0) + _ROUNDING_TOLERANCE)


@dataclass(frozen=True)
class _PartitionDirectory:
    """Routes vectors to partitions using the top levels of the tree. ``parts`` is the partition count per cell."""

    projection: _Projection
    tree: KdTree
    parts: np.ndarray

    def _part(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        cells = self.tree.leaf_of(points)
        return (
            np.cumsum(self.parts)[cells]
            - 1
            - (mix64(ids.view(np.uint64)) >> 1).view(np.int64) % self.parts[cells]
        )

    def entry_parts(self, ids: pa.Array, vectors: pa.Array) -> pa.Array:
        return pa.array(
            self._part(
                ids.to_numpy(),
                self.projection.of_entries(self.projection.dense(vectors)),
            )
        )

    def home_parts(self, ids: pa.Array, vectors: pa.Array) -> pa.Array:
        return pa.array(
            self._part(
                ids.to_numpy(),
                self.projection.of_queries(self.projection.dense(vectors))[0],
            )
        )

    def further_visits(
        self, quantile: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add ``parts``, the partitions of all cells within each query's search radius, except its home partition."""
        offsets = np.cumsum(self.parts) - self.parts
        step = max(1, (1 << 20) // int(self.parts.sum()))
        for queries in (
            batch[start : start + step]
            for batch in batches
            for start in range(0, len(batch), step)
        ):
            points, max_scores = self.projection.of_queries(
                self.projection.dense(queries["vector"])
            )
            home_parts = self._part(queries["vec_id"].to_numpy(), points)
            probes = []
            for point, max_score, threshold, home in zip(
                points, max_scores, queries["floor"].to_numpy(), home_parts
            ):
                in_radius = self.tree.gaps(point) <= _squared_search_radius(
                    quantile, threshold, max_score
                )
                partitions = concat_ranges(offsets[in_radius], self.parts[in_radius])
                probes.append(partitions[partitions != home])
            yield queries.append_column("parts", pa.array(probes, pa.list_(pa.int64())))


class _PartitionIndex:
    """In-memory index over one partition's vectors, forming the lower levels of the tree."""

    def __init__(self, projection: _Projection, entries: pa.Table) -> None:
        entries = entries.sort_by("vec_id")
        self._projection = projection
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = projection.dense(entries["vector"].combine_chunks())
        # A float32 prefilter rejects most candidates, with a margin for the worst-case rounding error.
        self._coarse = (self._vectors / projection.radius).astype(np.float32)
        self._coarse_error = (self._vectors.shape[1] + 2) * float(
            np.finfo(np.float32).eps
        )
        self._index = PointIndex(projection.of_entries(self._vectors))

    def answer(
        self, queries: pa.RecordBatch, k: int, quantile: float
    ) -> pa.RecordBatch:
        vectors = self._projection.dense(queries["vector"])
        ids = queries["vec_id"].to_numpy()
        thresholds = queries["floor"].to_numpy()
        results = []
        for query_id, vector, threshold, point, max_score in zip(
            ids, vectors, thresholds, *self._projection.of_queries(vectors)
        ):
            top_k, scores = np.zeros(0, int), np.zeros(0)
            unit_vec = (vector * (self._projection.radius / max_score)).astype(
                np.float32
            )
            for rows, distances, frontier in self._index.nearest_first(point):
                rows = rows[
                    : np.searchsorted(
                        distances,
                        _squared_search_radius(quantile, threshold, max_score),
                        "right",
                    )
                ]
                rows = rows[
                    self._coarse.take(rows, axis=0) @ unit_vec
                    >= threshold / max_score - self._coarse_error
                ]
                if len(rows):
                    products = np.einsum("ij,j->i", self._vectors[rows], vector)
                    is_candidate = (products >= threshold) & (
                        self._ids[rows] != query_id
                    )
                    top_k = np.append(top_k, rows[is_candidate])
                    scores = np.append(scores, products[is_candidate])
                    order = np.lexsort((top_k, -scores))[:k]
                    top_k, scores = top_k[order], scores[order]
                    threshold = scores[-1] if len(top_k) == k else threshold
                if frontier > _squared_search_radius(quantile, threshold, max_score):
                    break
            results.append(list(zip(self._ids[top_k].tolist(), scores.tolist())))
        neighbour_type = pa.struct({"vec_id": pa.int64(), "score": pa.float64()})
        return pa.record_batch(
            {"query_id": ids, "found": pa.array(results, pa.list_(neighbour_type))}
        )


def _search_partitions(
    projection: _Projection, k: int, quantile: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each partition, buffering only its index entries and streaming its queries.

    Rows must be sorted by partition, with index entries before queries.
    """
    chunks = (
        batch[start : start + size]
        for batch in batches
        for start, size in zip(
            *groups(batch["part"].to_numpy(), np.asarray(batch["floor"].is_null()))
        )
    )
    for _, partition_chunks in groupby(chunks, lambda chunk: chunk["part"][0]):
        entries, index = [], None
        for chunk in partition_chunks:
            if chunk["floor"].null_count:
                entries.append(chunk)
            elif entries:
                index = index or _PartitionIndex(
                    projection, pa.Table.from_batches(entries)
                )
                yield index.answer(chunk, k, quantile)


@dataclass(frozen=True)
class ProjectionIndex:
    """Vector index created by `build_index`. ``entries`` holds every valid vector with its partition id."""

    directory: _PartitionDirectory
    entries: DataFrame

    def _visit(self, probes: DataFrame, k: int, quantile: float) -> DataFrame:
        df = self.entries.unionByName(probes, allowMissingColumns=True)
        num_tasks = min(
            4 * int(self.directory.parts.sum()),
            16 * df.sparkSession.sparkContext.defaultParallelism,
        )
        sorted_df = df.repartition(num_tasks, "part").sortWithinPartitions(
            "part", isnotnull("floor")
        )
        return sorted_df.mapInArrow(
            partial(_search_partitions, self.directory.projection, k, quantile),
            _RESULT_SCHEMA,
        )

    def search(
        self, queries: DataFrame, k: int = 20, confidence: float = 0.95
    ) -> DataFrame:
        """Return the top ``k`` matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        Each true neighbour is found with probability at least ``confidence``. A query never matches its own id, and
        ties are broken by the smaller id. If there are fewer than ``k`` entries, all are returned. Queries are
        validated and deduplicated by the same rules as the entries in `build_index`.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError(
                "k must be positive and confidence must lie between 0 and 1"
            )
        directory = self.directory
        quantile = chi_square_quantile(directory.projection.matrix.shape[1], confidence)
        queries = materialize(_filter_valid_vectors(queries).drop("norm"))
        home = arrow_udf(
            lambda ids, vectors: directory.home_parts(ids, vectors), "long"
        )("vec_id", "vector")
        home_df = materialize(
            self._visit(
                queries.withColumns({"part": home, "floor": lit(-math.inf)}),
                k,
                quantile,
            )
        )

        threshold = coalesce(get("found", k - 1).score, lit(-math.inf))
        joined_df = queries.join(
            home_df.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"
        )
        routed_df = joined_df.select(
            "vec_id", "vector", threshold.alias("floor")
        ).mapInArrow(
            partial(directory.further_visits, quantile),
            "vec_id long, vector array<double>, floor double, parts array<long>",
        )
        nearby_df = self._visit(
            routed_df.withColumn("part", explode("parts")).drop("parts"), k, quantile
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        candidates_df = home_df.unionByName(nearby_df).select(
            "query_id", inline("found")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def compute_partition_size(num_vectors: int, dim: int, cores: int) -> int:
    """Return the target number of vectors per partition.

    A query is replicated to every partition it probes, so partitions grow in size once there are two per core.
    """
    return max(
        1,
        min(
            max(num_vectors // (2 * cores), _MIN_PART_VECTORS),
            _MAX_PART_COMPONENTS // dim,
        ),
    )


def build_index(
    vectors: DataFrame,
    projections: int = 12,
    part_size: int | None = None,
    sample_size: int = 1 << 16,
    seed: int = 0,
) -> ProjectionIndex:
    """Index each ``embedding`` by ``vec_id``, fitting the top levels of the tree on at most ``sample_size`` vectors.

    Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite component. Duplicate
    ids keep the lexicographically smallest vector, and shorter vectors are zero-padded. Other columns are ignored.
    Empty input produces an index that returns no matches.
    """
    df = materialize(_filter_valid_vectors(vectors))
    count, dim, radius = df.select(
        F.count("*"), F.max(F.size("vector")), F.max("norm")
    ).first()
    part_size = part_size or compute_partition_size(
        count, dim or 1, df.sparkSession.sparkContext.defaultParallelism
    )
    projection = _Projection(
        np.random.default_rng(seed).normal(size=((dim or 0) + 1, projections)),
        radius or 1.0,
    )

    @arrow_udf("array<double>")
    def project(values: pa.Array) -> pa.Array:
        points = projection.of_entries(projection.dense(values))
        return pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * projections, points.ravel()
        )

    sampled_df = df.withColumn("draw", seeded_uniform(seed, "vec_id")).where(
        col("draw") * count < sample_size
    )
    sample = (
        sampled_df.select("draw", project("vector").alias("point"))
        .orderBy("draw")
        .limit(sample_size)
        .toArrow()
    )
    points = (
        sample["point"].combine_chunks().flatten().to_numpy().reshape(-1, projections)
    )
    tree = KdTree(
        points,
        min(compute_tree_depth(count, part_size), compute_tree_depth(len(points), 4)),
    )

    def assign_partitions(directory: _PartitionDirectory) -> DataFrame:
        partition_udf = arrow_udf(
            lambda ids, values: directory.entry_parts(ids, values), "long"
        )
        return df.select(
            "vec_id", "vector", partition_udf("vec_id", "vector").alias("part")
        )

    cells, sizes = (
        assign_partitions(
            _PartitionDirectory(projection, tree, np.ones(tree.leaves, int))
        )
        .groupBy("part")
        .count()
        .toArrow()
    )
    partition_counts = (
        np.bincount(cells.to_numpy(), sizes.to_numpy(), tree.leaves).astype(int)
        // (2 * part_size)
        + 1
    )
    directory = _PartitionDirectory(projection, tree, partition_counts)
    return ProjectionIndex(directory, assign_partitions(directory))
