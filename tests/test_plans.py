"""Physical plans stay on the JVM, prune columns and push filters to the scan."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from wareshift.jobs import access, integrity, inventory, roster
from wareshift.plans import access as ac
from wareshift.plans import integrity as ig
from wareshift.plans import requests as rq
from wareshift.sources import RawTables


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def as_run(df) -> str:
    """The plan that adaptive execution settled on, without the one it began with."""
    df.collect()
    return executed(df).split("== Initial Plan ==")[0]


READ_ONLY_JOBS = [inventory.current_stock, inventory.stock_matrix, inventory.product_total,
                  inventory.top_products_per_warehouse, inventory.stock_deltas, roster.shift_overlaps,
                  roster.rest_violations, roster.employee_min_rest, roster.coverage_gaps,
                  roster.warehouse_daily_coverage, integrity.check_foreign_keys, access.audit_access,
                  access.unused_grants, access.access_heavy_hitters]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian_product(spark, job):
    plan = executed(job(spark, data_dir("sf0.001")))
    for python_node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]:
        assert python_node not in plan
    assert "CartesianProduct" not in plan


def test_overlap_audit_is_an_equi_join(spark):
    plan = executed(roster.shift_overlaps(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_single_rule_reads_only_its_columns(spark):
    plan = executed(integrity.check_salary_range(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<position_id:bigint,salary:decimal(11,2)>" in plan


def test_as_of_filter_reaches_the_scan(spark):
    plan = executed(inventory.stock_as_of(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(counted_at), LessThanOrEqual(counted_at" in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = executed(inventory.top_products_per_warehouse(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_row_rules_scan_each_table_once(spark):
    t = RawTables(spark, data_dir("sf0.001"))
    tables = {n: getattr(t, n) for n in ig.ROW_TABLES}
    plan = executed(ig.row_check(tables, "check_not_null"))
    assert plan.count("FileScan parquet") == len(ig.ROW_TABLES)
    plan = executed(ig.row_check(tables, "check_non_blank"))
    assert plan.count("FileScan parquet") == 4


def test_log_meets_the_verdict_lookup_by_broadcast(spark):
    plan = as_run(access.audit_access(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


LOG_JOBS = {
    "ingest_access_log": lambda t: rq.clean_access_log(t.access_log),
    "access_refusals_by_user": lambda t: access.access_refusals_by_user(t.spark, t.folder),
    "access_sessions": lambda t: access.access_sessions(t.spark, t.folder),
    "audit_access": lambda t: access.audit_access(t.spark, t.folder),
}


@pytest.mark.parametrize("name", LOG_JOBS)
def test_requests_are_compared_only_after_they_are_dealt(spark, name):
    plan = executed(LOG_JOBS[name](RawTables(spark, data_dir("sf0.001"))))
    assert "Aggregate" not in plan.split("Exchange hashpartitioning(request_id")[1].split("FileScan")[0]


def test_dense_matrix_is_generated_after_the_joins(spark):
    plan = as_run(inventory.stock_matrix(spark, data_dir("sf0.001")))
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert plan.index("Generate") < plan.index("Join")
