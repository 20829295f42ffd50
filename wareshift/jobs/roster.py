"""Shift, assignment and employee jobs over the raw tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.plans import roster as ro
from wareshift.plans import staff as st
from wareshift.sources import RawTables


def latest_batch(df: DataFrame) -> int:
    """The most recent load batch of a table: the default batch to gate (-1 when empty)."""
    latest = df.agg(F.max("batch_id")).first()[0]
    return -1 if latest is None else int(latest)


def current_employees(spark: SparkSession, folder: str) -> DataFrame:
    return st.current_employees(RawTables(spark, folder).employee)


def fill_hire_dates(spark: SparkSession, folder: str) -> DataFrame:
    return st.fill_hire_dates(RawTables(spark, folder).employee)


def headcount_by_position(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return st.headcount_by_position(st.current_employees(t.employee), t.job_position)


def employee_shifts(spark: SparkSession, folder: str, ids: DataFrame | None = None) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.employee_shifts(t.shift_assignment, ro.valid_shifts(t.work_shift),
                              st.current_employees(t.employee), ids)


def latest_shift(spark: SparkSession, folder: str, ids: DataFrame | None = None) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.latest_shift(t.shift_assignment, ro.valid_shifts(t.work_shift),
                           st.current_employees(t.employee), ids)


def shift_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return ro.shift_overlaps(ro.valid_shifts(RawTables(spark, folder).work_shift))


def shift_overlaps_compat(spark: SparkSession, folder: str) -> DataFrame:
    return ro.shift_overlaps_compat(ro.valid_shifts(RawTables(spark, folder).work_shift))


def shift_overlaps_incoming(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    ws = RawTables(spark, folder).work_shift
    b = latest_batch(ws) if batch is None else batch
    return ro.shift_overlaps_incoming(ro.valid_shifts(ws, with_batch=True), b)


def shift_overlaps_incoming_compat(spark: SparkSession, folder: str,
                                   batch: int | None = None) -> DataFrame:
    ws = RawTables(spark, folder).work_shift
    b = latest_batch(ws) if batch is None else batch
    return ro.shift_overlaps_incoming(ro.valid_shifts(ws, with_batch=True), b, compat=True)


def rest_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.rest_violations(t.shift_assignment, ro.valid_shifts(t.work_shift))


def rest_violations_compat(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.rest_violations(t.shift_assignment, ro.valid_shifts(t.work_shift), compat=True)


def rest_violations_incoming(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame:
    t = RawTables(spark, folder)
    b = latest_batch(t.shift_assignment) if batch is None else batch
    return ro.rest_violations_incoming(t.shift_assignment, ro.valid_shifts(t.work_shift), b)


def rest_violations_incoming_compat(spark: SparkSession, folder: str,
                                    batch: int | None = None) -> DataFrame:
    t = RawTables(spark, folder)
    b = latest_batch(t.shift_assignment) if batch is None else batch
    return ro.rest_violations_incoming(t.shift_assignment, ro.valid_shifts(t.work_shift), b,
                                       compat=True)


def double_booked_employees(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.double_booked_employees(t.shift_assignment, ro.valid_shifts(t.work_shift))


def employee_min_rest(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.employee_min_rest(t.shift_assignment, ro.valid_shifts(t.work_shift))


def shift_crew_size(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.shift_crew_size(ro.valid_shifts(t.work_shift), t.shift_assignment)


def employee_monthly_minutes(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.employee_monthly_minutes(t.shift_assignment, ro.valid_shifts(t.work_shift))


def warehouse_monthly_staff(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.warehouse_monthly_staff(t.shift_assignment, ro.valid_shifts(t.work_shift))


def cross_warehouse_employees(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.cross_warehouse_employees(t.shift_assignment, ro.valid_shifts(t.work_shift))


def employees_without_shifts(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.employees_without_shifts(st.current_employees(t.employee), t.shift_assignment,
                                       ro.valid_shifts(t.work_shift))


def longest_work_streak(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.longest_work_streak(t.shift_assignment, ro.valid_shifts(t.work_shift))


def shift_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ro.shift_duration_quantiles(ro.valid_shifts(RawTables(spark, folder).work_shift))


def warehouse_daily_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ro.warehouse_daily_coverage(ro.valid_shifts(RawTables(spark, folder).work_shift))


def coverage_gaps(spark: SparkSession, folder: str, min_gap: int = 720) -> DataFrame:
    return ro.coverage_gaps(ro.valid_shifts(RawTables(spark, folder).work_shift), min_gap)


def employee_history(spark: SparkSession, folder: str) -> DataFrame:
    return st.employee_history(RawTables(spark, folder).employee)


def position_monthly_minutes(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return st.position_monthly_minutes(
        t.employee, ro.assigned_valid_shifts(t.shift_assignment, ro.valid_shifts(t.work_shift)))


def warehouse_labour_cost(spark: SparkSession, folder: str) -> DataFrame:
    """What the work done in each warehouse and month cost in salaries."""
    t = RawTables(spark, folder)
    worked = st.worked_positions(
        t.employee, ro.assigned_valid_shifts(t.shift_assignment, ro.valid_shifts(t.work_shift)))
    return st.warehouse_labour_cost(worked, t.job_position)


def shift_overlaps_incoming_all(spark: SparkSession, folder: str) -> DataFrame:
    return ro.shift_overlaps_incoming_all(ro.valid_shifts(RawTables(spark, folder).work_shift, with_batch=True))


def shift_handover_gaps(spark: SparkSession, folder: str, min_handover: int = 30) -> DataFrame:
    return ro.shift_handover_gaps(ro.valid_shifts(RawTables(spark, folder).work_shift), min_handover)


def open_shift_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ro.open_shift_candidates(t.shift_assignment, ro.valid_shifts(t.work_shift),
                                    st.current_employees(t.employee))
