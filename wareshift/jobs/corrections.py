"""Taking back load batches, and following what changed between two snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.jobs import loads
from wareshift.plans import changes as ch
from wareshift.plans import loading as ld
from wareshift.session import cut_lineage, ensure_checkpoint_dir, new_run_folder
from wareshift.sources import RawTables, read_table, write_table

#: The keys by which the rows of two snapshots are matched.
SNAPSHOT_KEYS = {"stock": ["warehouse_id", "product_id"], "employee": ["employee_id"], "work_shift": ["shift_id"],
                 "shift_assignment": ["employee_id", "shift_id"]}


def withdraw_load_batches(spark: SparkSession, folder: str, first: int = 20240601, last: int = 20240630,
                          out: str | None = None) -> DataFrame:
    """Take back the shift and assignment batches ``first`` to ``last`` and list what is lost and what is let in.

    Rows once rejected because of the withdrawn ones are judged afresh.  Batches before ``first`` keep their shifts, and
    only employees whose assignments or shifts are touched have their assignments judged again.  Writes the accepted
    tables without the batches to ``<out>/work_shift`` and ``<out>/shift_assignment``, and the former ones below
    ``<out>/former``, which stay as they are.
    """
    ensure_checkpoint_dir(spark)
    t = RawTables(spark, folder)
    out = out or new_run_folder(spark, "withdraw_load_batches")
    withdrawn = F.coalesce(F.col("batch_id").between(first, last), F.lit(False))
    sites = cut_lineage(ld.load_warehouses(t.warehouse).accepted)
    employees = cut_lineage(loads.accepted_employees(t))

    earlier = F.coalesce(F.col("batch_id") < first, F.lit(True))
    settled = cut_lineage(ld.shift_result(ld.judge_shifts(t.work_shift.where(earlier), sites)).accepted)
    since = t.work_shift.where(~earlier)
    paths = {False: f"{out}/former", True: out}
    for without, rows in [(False, since), (True, since.where(~withdrawn))]:
        judged = ld.judge_shifts(rows, sites, history=settled)
        write_table(settled.unionByName(ld.shift_result(judged).accepted), f"{paths[without]}/work_shift")
    before, after = (read_table(spark, f"{paths[w]}/work_shift") for w in (False, True))

    judged = ld.judge_assignments(t.shift_assignment, employees, before)
    write_table(ld.assignment_result(judged).accepted, f"{paths[False]}/shift_assignment")
    held = read_table(spark, f"{paths[False]}/shift_assignment")
    other_shifts = before.exceptAll(after).unionByName(after.exceptAll(before)).select("shift_id").distinct()
    touched = cut_lineage(t.shift_assignment.where(withdrawn).select("employee_id").unionByName(
        t.shift_assignment.join(other_shifts, "shift_id", "left_semi").select("employee_id")).dropna().distinct())
    again = t.shift_assignment.where(~withdrawn).join(touched, "employee_id", "left_semi")
    judged = ld.judge_assignments(again, employees, after)
    write_table(held.join(touched, "employee_id", "left_anti").select(held.columns)
                    .unionByName(ld.assignment_result(judged).accepted), f"{out}/shift_assignment")
    changes = None
    for table in ("work_shift", "shift_assignment"):
        old, new = (read_table(spark, f"{paths[w]}/{table}") for w in (False, True))
        if table == "work_shift":
            old, new = (x.withColumn("employee_id", F.lit(None).cast("bigint")) for x in (old, new))
        key = SNAPSHOT_KEYS[table]
        lost = old.join(new, key, "left_anti").select("shift_id", old.employee_id, F.lit("removed").alias("change"))
        let_in = new.join(old, key, "left_anti").select("shift_id", new.employee_id, F.lit("admitted").alias("change"))
        rows = lost.unionByName(let_in).select(F.lit(table).alias("table_name"), "shift_id", "employee_id", "change")
        changes = rows if changes is None else changes.unionByName(rows)
    return changes


def snapshot_changes(spark: SparkSession, older: str, newer: str, out: str | None = None) -> DataFrame:
    """Rows added, changed and removed between the snapshots in the folders ``older`` and ``newer``.

    Writes each added or changed row with its new values, and each removed one with its key, to ``<out>/<table>``.
    Other systems follow along by applying them with ``plans.changes.apply_row_changes``.
    """
    out = out or new_run_folder(spark, "snapshot_changes")
    found = None
    for table, key in SNAPSHOT_KEYS.items():
        old, new = read_table(spark, f"{older}/{table}"), read_table(spark, f"{newer}/{table}")
        write_table(ch.row_changes(old, new, key), f"{out}/{table}")
        rows = read_table(spark, f"{out}/{table}").select(
            F.lit(table).alias("table_name"), F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("row_key"),
            "change", "columns")
        found = rows if found is None else found.unionByName(rows)
    return found
