"""Test the physical plan properties that let the jobs scale to large and skewed data."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, spark_partition_id, when, xxhash64

from cityvane import session
from cityvane.operators.joins import BROADCAST_LIMIT, join_summary, with_group_aggregate
from cityvane.plans import dashboard, feeds, history, maps, news, quality, summaries
from cityvane.spatial.tiles import TileTree, assign_root_tile
from tests.support import get_final_plan, create_isolated_session

SKEW_JOIN_CONFIG = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled and a 10 KB skewed partition threshold."""
    return create_isolated_session(
        spark, {**SKEW_JOIN_CONFIG, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def _create_skewed_df(spark):
    key = when(col("id") % 3 == 0, 1).otherwise(col("id")).cast("string")
    return spark.range(0, 90_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("payload")
    )


def test_joining_hot_key_to_its_aggregate_uses_skew_join(without_broadcasts):
    skewed_df = _create_skewed_df(without_broadcasts)
    assert "skew=true" in get_final_plan(
        join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    )


def test_summary_is_broadcast_only_within_limit(without_broadcasts):
    df = _create_skewed_df(without_broadcasts).limit(10)
    for max_rows, expect_broadcast in (
        (BROADCAST_LIMIT, True),
        (BROADCAST_LIMIT + 1, False),
        (None, False),
    ):
        joined_df = join_summary(
            df, df.groupBy("key").count(), ["key"], at_most=max_rows
        )
        assert ("Broadcast" in get_final_plan(joined_df)) == expect_broadcast


def _largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_single_group_aggregate_keeps_rows_distributed(without_broadcasts):
    df = without_broadcasts.range(0, 50_000, 1, 8).withColumn("group", col("id") < 0)
    with_size_df = with_group_aggregate(df, ["group"], "size", F.sum, lit(1))
    assert _largest_task_share(with_size_df.where("size = 50000")) < 0.25


def test_spatial_search_on_single_large_map_is_distributed_across_tasks(spark):
    x, y = (
        (xxhash64("id", lit(axis)) % 10**6).cast("double").alias(axis) for axis in "xy"
    )
    sites_df = assign_root_tile(
        create_isolated_session(spark, SKEW_JOIN_CONFIG)
        .range(0, 30_000, 1, 8)
        .select("id", x, y)
    )
    (level,) = TileTree.build(sites_df, [], capacity=1000).levels
    assert _largest_task_share(level.offer(sites_df).where(size("children") > 1)) < 0.25


def test_hot_station_code_uses_skew_join_when_crosswalk_cannot_be_broadcast(
    without_broadcasts, crosswalks
):
    source_df = _create_skewed_df(without_broadcasts).selectExpr(
        "'air' AS feed", "key AS station_code", "key AS metric_code", "payload"
    )
    assert get_final_plan(crosswalks.identify(source_df)).count("skew=true") == 2


@pytest.mark.parametrize(
    "plan",
    [
        feeds.air_daily_facts,
        feeds.noise_daily_facts,
        feeds.district_daily_facts,
        maps.fact_colours,
    ],
)
def test_conforming_and_colouring_avoid_python_udfs_and_sort_merge_joins(
    spark, awkward_dir, plan
):
    assert not re.search(
        "Python|Arrow|Pandas|SortMergeJoin", get_final_plan(plan(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    "plan",
    [
        dashboard.metric_map,
        dashboard.noise_night_map,
        maps.voronoi_neighbours,
        maps.district_station_check,
        quality.crosswalk_audit,
    ],
)
def test_single_map_queries_avoid_cross_joins(spark, awkward_dir, plan):
    assert not re.search(
        "Cartesian|NestedLoop", get_final_plan(plan(spark, awkward_dir))
    )


def test_filters_are_pushed_down_to_fact_table_scan(spark, awkward_dir, capsys):
    dashboard.fact_snapshot(spark, awkward_dir).explain("formatted")
    explain_output = capsys.readouterr().out
    assert (
        "EqualTo(metric_id,1)" in explain_output
        and f"EqualTo(measure_date,{date(2024, 5, 21)})" in explain_output
    )


def test_unused_columns_are_pruned(spark, awkward_dir):
    assert "ReadSchema: struct<feed:string,magnitud:string>" in get_final_plan(
        quality.magnitude_value_counts(spark, awkward_dir)
    )
    assert "measure_id" not in get_final_plan(history.series_gaps(spark, awkward_dir))


def test_rank_limit_is_applied_before_shuffle(spark, awkward_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_final_plan(summaries.top_stations(spark, awkward_dir)),
    )


def test_headlines_use_single_python_udf_step_without_page_html(spark, awkward_dir):
    (python_eval_node,) = re.findall(
        "ArrowEvalPython.*", get_final_plan(news.headline_lifetimes(spark, awkward_dir))
    )
    assert "html" not in python_eval_node


def test_cluster_never_falls_back_to_local_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_SETTING):
        session.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
