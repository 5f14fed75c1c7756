"""Connected components of a graph represented as a DataFrame of edges.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), whose iteration count grows only logarithmically with path length.
Before each iteration, every task also contracts its edges locally, like a map-side combiner.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
)

from cityvane.operators.joins import with_group_aggregate
from cityvane.session import materialize

_BATCHES_PER_CONTRACTION = 64


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest connected node for each node in ``range(num_nodes)``, given edges ``src`` to ``dst``."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_edges(
    keys: list[str], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Replace the edges in each bounded chunk of batches with edges to the lowest node of each local component."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pd.concat(chunk)
        endpoints = pd.concat(
            [
                edges[[*keys, column]].rename(columns={column: "node"})
                for column in ("node", "root")
            ]
        )
        by_node = endpoints.groupby([*keys, "node"], sort=True)
        nodes = by_node.size().index.to_frame(index=False)
        root = find_component_roots(
            *by_node.ngroup().to_numpy().reshape(2, -1), len(nodes)
        )
        yield nodes.assign(root=nodes["node"].to_numpy()[root])[
            root != np.arange(len(nodes))
        ]


def _symmetrize_edges(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    reversed_edge = struct(col("root").alias("node"), col("node").alias("root"))
    return edges_df.select(*keys, inline(array(struct("node", "root"), reversed_edge)))


def _with_min_neighbour(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``lowest``, the minimum of each edge's ``node`` and all of that node's ``root`` neighbours."""
    return with_group_aggregate(
        edges_df, [*keys, "node"], "lowest", F.min, least("root", "node")
    )


def _large_star(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    ascending_df = _with_min_neighbour(_symmetrize_edges(edges_df, keys), keys).where(
        col("root") > col("node")
    )
    return ascending_df.select(
        *keys, col("root").alias("node"), col("lowest").alias("root")
    )


def _small_star(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        _with_min_neighbour(edges_df, keys)
        .select(*keys, src.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame, keys: list[str]) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    by_node = _symmetrize_edges(edges_df, keys).groupBy(*keys, "node")
    node_stats_df = by_node.agg(
        count("*").alias("edges"), F.min("root").alias("lowest")
    )
    return node_stats_df.where(
        (col("lowest") < col("node")) & (col("edges") > 1)
    ).isEmpty()


def find_connected_components(
    edges_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its component.

    ``edges_df`` has the integer endpoints ``a`` and ``b``. Each combination of ``keys`` is a separate graph.
    """
    keys = list(keys)

    def contract_partitions(df: DataFrame) -> DataFrame:
        return materialize(df.mapInPandas(partial(_contract_edges, keys), df.schema))

    stars_df = contract_partitions(
        edges_df.select(*keys, col("a").alias("node"), col("b").alias("root"))
    )
    while not _is_star_forest(stars_df, keys):
        stars_df = contract_partitions(_small_star(_large_star(stars_df, keys), keys))
    return stars_df


def label_components(
    members_df: DataFrame, edges_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``group_id``, the lowest node connected to each ``node``, and ``group_size``, the component's row count."""
    joined_df = members_df.join(
        find_connected_components(edges_df, keys), [*keys, "node"], "left"
    )
    labelled_df = joined_df.withColumn("group_id", coalesce("root", "node")).drop(
        "root"
    )
    return with_group_aggregate(
        labelled_df, [*keys, "group_id"], "group_size", F.sum, lit(1)
    )
