"""Cluster stations by the shape of their daily profile, such as two rush hours or an afternoon peak."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from cityvane.functions.numeric import float_mean
from cityvane.operators.joins import join_summary
from cityvane.operators.readings import unpivot_hours
from cityvane.schemas import HOURS
from cityvane.session import materialize, run_concurrently


def compute_daily_profiles(hourly: DataFrame) -> DataFrame:
    """Return each station's valid ``readings`` count and ``curve``: 24 hourly means normalized by their average.

    Stations with a missing hour or a non-positive average are excluded.
    """
    hourly_means = (
        unpivot_hours(hourly, "estacion")
        .where("is_valid")
        .groupBy("estacion", "hour")
        .agg(count("reading").alias("readings"), float_mean("reading").alias("mean"))
        .where(col("readings") > 0)
    )
    stations = hourly_means.groupBy("estacion").agg(
        F.sum("readings").alias("readings"),
        avg("mean").alias("average"),
        sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"),
    )
    complete = stations.where(
        col("estacion").isNotNull()
        & (size("means") == len(HOURS))
        & (col("average") > 0)
    )
    profile = transform("means", lambda mean: mean / col("average"))
    return complete.select("estacion", "readings", profile.alias("curve"))


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_inits: int
) -> DataFrame:
    # Spark's k-means fails with fewer than two distinct points.
    if not profiles.agg(F.min("curve") < F.max("curve")).first()[0]:
        return materialize(profiles.withColumn("found", lit(0)))
    vectors = profiles.withColumn("features", array_to_vector(col("curve")))
    fit_tasks = [
        partial(KMeans(k=num_clusters, seed=seed, predictionCol="found").fit, vectors)
        for seed in range(num_inits)
    ]
    best_model = min(
        run_concurrently(vectors.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors)


def cluster_stations(
    profiles: DataFrame, num_clusters: int = 4, num_inits: int = 3
) -> DataFrame:
    """Return each station's ``cluster``, numbered in order of lowest station code, and ``distance`` to its centroid.

    K-means can converge to a poor local optimum, so the best of ``num_inits`` initializations is used.
    """
    assignments = _assign_clusters(materialize(profiles), num_clusters, num_inits)
    centroid = array(*(avg(col("curve")[hour]) for hour in range(len(HOURS))))
    clusters = assignments.groupBy("found").agg(
        F.min("estacion").alias("lowest"), centroid.alias("mean_curve")
    )
    sorted_clusters = sort_array(collect_list(struct("lowest", "found", "mean_curve")))
    numbered = clusters.agg(sorted_clusters.alias("types")).select(
        posexplode("types").alias("position", "type")
    )
    squared_diffs = zip_with(
        "curve", "mean_curve", lambda value, mean: F.pow(value - mean, 2)
    )
    return join_summary(
        assignments,
        numbered.select("position", "type.*"),
        ["found"],
        at_most=num_clusters,
    ).select(
        "estacion",
        "readings",
        (col("position") + 1).alias("cluster"),
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
