"""Shift planning jobs over the raw tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.plans import planning as pl
from wareshift.plans import roster as ro
from wareshift.plans import staff as st
from wareshift.session import cut_lineage, ensure_checkpoint_dir, new_run_folder
from wareshift.sources import RawTables, write_table


def clash_free_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Each warehouse's shifts, marked where they belong to the longest plan without overlaps."""
    return pl.clash_free_shifts(ro.valid_shifts(RawTables(spark, folder).work_shift))


def fill_open_shifts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Staff the shifts that nobody is assigned to.

    Writes the new rows to ``<out>/shift_assignment`` and the shifts without staff to ``<out>/open_shifts``.
    """
    ensure_checkpoint_dir(spark)
    t = RawTables(spark, folder)
    out = out or new_run_folder(spark, "fill_open_shifts")
    shifts = cut_lineage(ro.valid_shifts(t.work_shift))
    candidates = ro.open_shift_candidates(t.shift_assignment, shifts, st.current_employees(t.employee))
    unfilled = shifts.join(ro.assignments(t.shift_assignment), "shift_id", "left_anti")
    filled = cut_lineage(pl.fill_open_shifts(unfilled, candidates))
    write_table(filled.where(F.col("employee_id").isNotNull()).select("employee_id", "shift_id"), f"{out}/shift_assignment")
    write_table(filled.where(F.col("employee_id").isNull()).select("shift_id", "warehouse_id"), f"{out}/open_shifts")
    return filled


def peak_staff(spark: SparkSession, folder: str) -> DataFrame:
    """When most people were at work at once in each warehouse, and how many."""
    t = RawTables(spark, folder)
    return pl.peak_staff(ro.assigned_valid_shifts(t.shift_assignment, ro.valid_shifts(t.work_shift)))
