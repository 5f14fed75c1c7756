"""Test that every named query with a reference SQL definition returns exactly the same results as that SQL."""

from __future__ import annotations

import pytest

from cityvane.plans import catalog, dashboard, maps, sql
from tests.support import assert_matches_sql, run_duckdb_query

PLAN_SQL_CASES = [
    pytest.param(plan, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in catalog.QUERY_MODULES
    for name, plan in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("plan", "statement"), PLAN_SQL_CASES)
def test_query_matches_reference_sql(spark, data_dir, plan, statement):
    assert_matches_sql(plan(spark, data_dir), data_dir, statement)


def _assert_new_ids(new_facts_df, data_dir):
    ids = [row.measure_id for row in new_facts_df.collect()]
    assert len(set(ids)) == len(ids)
    assert (
        min(ids)
        > run_duckdb_query(
            data_dir, "SELECT max(measure_id) FROM fact_measure"
        ).fetchone()[0]
    )


def test_station_history_is_sorted_by_date_and_load_order(spark, data_dir):
    actual_rows = [
        tuple(row) for row in dashboard.station_history(spark, data_dir).collect()
    ]
    assert (
        actual_rows
        == run_duckdb_query(data_dir, dashboard.STATION_HISTORY_SQL).fetchall()
    )


@pytest.mark.parametrize(
    "plan",
    [
        dashboard.metric_map,
        dashboard.fact_snapshot,
        dashboard.station_history,
        maps.hotspot_regions,
    ],
)
def test_unknown_metric_returns_no_rows(spark, awkward_dir, plan):
    assert plan(spark, awkward_dir, ("air", "unknown")).collect() == []
