"""Changes to accepted tables: new ids for a batch, restricted deletes, checked updates.

Each job writes the changed tables into a new folder under the shared work
folder (or into ``out``) and leaves the tables it read as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.jobs.loads import AdmissionRejected
from wareshift.plans import changes as ch
from wareshift.plans import inventory as inv
from wareshift.plans import loading as ld
from wareshift.plans import staff as st
from wareshift.session import cut_lineage, new_run_folder
from wareshift.sources import RawTables, read_table, write_table


def assign_shift_ids(spark: SparkSession, folder: str, numbered: str | None = None,
                     out: str | None = None) -> DataFrame:
    """Give the shifts of each new load batch consecutive ids and carry them over to the assignments.

    ``numbered``: the ``shift_ids`` table an earlier run wrote; its ids stay
    and new ones continue from them.  Assignments that name an unknown shift
    are set apart.
    """
    t = RawTables(spark, folder)
    out = out or new_run_folder(spark, "assign_shift_ids")
    ids = ch.number_shifts(t.work_shift, read_table(spark, numbered) if numbered else None)
    write_table(ids.select("shift_id", "batch_id", "new_shift_id"), f"{out}/shift_ids")
    ids = read_table(spark, f"{out}/shift_ids")
    renumbered = t.shift_assignment.join(ids.select("shift_id", "new_shift_id"), "shift_id", "left")
    known = F.col("new_shift_id").isNotNull()
    write_table(renumbered.where(known).select("employee_id", F.col("new_shift_id").alias("shift_id"), "batch_id"),
                f"{out}/shift_assignment")
    write_table(renumbered.where(~known).select(*t.shift_assignment.columns), f"{out}/quarantine/shift_assignment")
    return ids


def delete_unreferenced_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Delete the products, warehouses, positions and shifts that no other row refers to.

    Writes the four tables without their deleted rows, and ``refused`` with
    the rows that are still referred to.
    """
    t = RawTables(spark, folder)
    out = out or new_run_folder(spark, "delete_unreferenced_rows")
    judged = cut_lineage(ch.reference_counts(t.work_shift, t.shift_assignment, t.product, t.warehouse, t.job_position,
                                             inv.current_stock(t.stock), st.current_employees(t.employee)))
    for table, key in [("product", "product_id"), ("warehouse", "warehouse_id"), ("job_position", "position_id"),
                       ("work_shift", "shift_id")]:
        gone = judged.where(F.col("deleted") & (F.col("table_name") == table)).select(F.col("row_id").alias(key))
        write_table(getattr(t, table).join(gone, key, "left_anti"), f"{out}/{table}")
    write_table(judged.where(~F.col("deleted")), f"{out}/refused")
    return judged


def _refuse_all(refused: DataFrame, code: int) -> None:
    n = refused.count()
    if n:
        raise AdmissionRejected(code, n)


def apply_shift_changes(shifts: DataFrame, changes: DataFrame, crew: DataFrame, mode: str = "quarantine",
                        out: str | None = None) -> DataFrame:
    """Apply new times to accepted shifts where the rules still hold.

    ``fail`` raises ``AdmissionRejected`` and writes nothing if any change is
    refused, with the overlap code if one was refused for that, else the rest
    code.  ``quarantine`` writes refused changes with their reasons apart.
    """
    if mode not in ("fail", "quarantine"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = shifts.sparkSession
    judged = cut_lineage(ch.judge_shift_changes(shifts, changes, crew))
    refused = judged.where(~F.col("accepted"))
    if mode == "fail":
        overlaps = refused.where(F.array_contains("reasons", "overlap")).limit(1).count()
        _refuse_all(refused, ld.OVERLAP_CODE if overlaps else ld.REST_CODE)
    out = out or new_run_folder(spark, "apply_shift_changes")
    write_table(judged.drop("accepted", "reasons"), f"{out}/work_shift")
    write_table(changes.join(refused.select("shift_id", "reasons"), "shift_id"), f"{out}/quarantine/work_shift")
    return judged


def apply_assignment_changes(assigned: DataFrame, changes: DataFrame, shifts: DataFrame, mode: str = "quarantine",
                             out: str | None = None) -> DataFrame:
    """Move employees to other shifts where the minimum rest still holds; modes as in ``apply_shift_changes``."""
    if mode not in ("fail", "quarantine"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = assigned.sparkSession
    judged = cut_lineage(ch.judge_assignment_changes(assigned, changes, shifts))
    refused = judged.where(~F.col("accepted"))
    if mode == "fail":
        _refuse_all(refused, ld.REST_CODE)
    out = out or new_run_folder(spark, "apply_assignment_changes")
    write_table(judged.select("employee_id", F.col("new_shift_id").alias("shift_id")), f"{out}/shift_assignment")
    write_table(changes.join(refused.select("employee_id", "shift_id"), ["employee_id", "shift_id"]),
                f"{out}/quarantine/shift_assignment")
    return judged
