"""Load jobs: validate raw tables and write accepted tables and quarantine.

Every run writes into a new folder under the shared work folder (or into
``out`` when given): ``<out>/<table>`` holds the accepted rows and
``<out>/quarantine/<table>`` the rejected rows with their reasons.  The job
returns the accepted table as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.jobs.roster import latest_batch
from wareshift.operators import resolve_whole_batches
from wareshift.plans import loading as ld
from wareshift.plans import requests as rq
from wareshift.session import ensure_checkpoint_dir, new_run_folder, cut_lineage_sized
from wareshift.sources import RawTables, read_table, write_table


class AdmissionRejected(RuntimeError):
    """A gated batch held rejected rows; nothing was written."""

    def __init__(self, code: int, rejected: int):
        super().__init__(f"error {code}: {rejected} incoming rows rejected, batch not written")
        self.code = code
        self.rejected = rejected


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or new_run_folder(spark, job)


def _write(spark: SparkSession, result: ld.LoadResult, out: str, table: str,
           partition_by: list[str] | None = None, split_by: list[str] | None = None) -> DataFrame:
    write_table(result.accepted, f"{out}/{table}", partition_by, split_by=split_by)
    write_table(result.rejected, f"{out}/quarantine/{table}")
    accepted = result.accepted  # its types hold, also for columns that are read back from folder names
    return read_table(spark, f"{out}/{table}", accepted.schema).select(accepted.columns)


def reference_results(t: RawTables) -> dict[str, ld.LoadResult]:
    """Loads of the reference tables every other load depends on."""
    return {"warehouse": ld.load_warehouses(t.warehouse), "product": ld.load_products(t.product),
            "job_position": ld.load_positions(t.job_position)}


def load_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    res = ld.load_products(RawTables(spark, folder).product)
    return _write(spark, res, _out(spark, "load_products", out), "product")


def load_warehouses(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    res = ld.load_warehouses(RawTables(spark, folder).warehouse)
    return _write(spark, res, _out(spark, "load_warehouses", out), "warehouse")


def load_positions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    res = ld.load_positions(RawTables(spark, folder).job_position)
    return _write(spark, res, _out(spark, "load_positions", out), "job_position")


def _employees(t: RawTables) -> ld.LoadResult:
    return ld.load_employees(t.employee, ld.load_positions(t.job_position).accepted, t.shift_assignment)


def accepted_employees(t: RawTables) -> DataFrame:
    """The employees that loading accepts, over all change rows."""
    return _employees(t).accepted


def load_employees(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _write(spark, _employees(RawTables(spark, folder)), _out(spark, "load_employees", out), "employee")


def _stock(t: RawTables) -> ld.LoadResult:
    return ld.load_stock(t.stock, ld.load_warehouses(t.warehouse).accepted, ld.load_products(t.product).accepted)


def load_stock(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return _write(spark, _stock(RawTables(spark, folder)), _out(spark, "load_stock", out), "stock")


def _shift_judgements(t: RawTables, before: int | None = None) -> DataFrame:
    """Judgements of all shift batches, or only of those before ``before``
    (later batches never change the verdict on earlier ones)."""
    ensure_checkpoint_dir(t.spark)
    rows = t.work_shift if before is None else t.work_shift.where(F.col("batch_id") < before)
    return cut_lineage_sized(ld.judge_shifts(rows, ld.load_warehouses(t.warehouse).accepted))


def load_shifts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    res = ld.shift_result(_shift_judgements(RawTables(spark, folder)))
    return _write(spark, res, _out(spark, "load_shifts", out), "work_shift", ["batch_id"],
                  ["shift_id"]).select(*ld.SHIFT_OUT)


def _assignment_judgements(t: RawTables, shifts: DataFrame | None = None, before: int | None = None) -> DataFrame:
    shifts = shifts if shifts is not None else ld.shift_result(_shift_judgements(t)).accepted
    employees = _employees(t).accepted
    rows = t.shift_assignment if before is None else t.shift_assignment.where(F.col("batch_id") < before)
    return cut_lineage_sized(ld.judge_assignments(rows, employees, shifts))


def load_assignments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    res = ld.assignment_result(_assignment_judgements(RawTables(spark, folder)))
    return _write(spark, res, _out(spark, "load_assignments", out), "shift_assignment")


def accepted_roster(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The shifts and the assignments that admission accepts, judging the shifts once for both."""
    t = RawTables(spark, folder)
    shifts = ld.shift_result(_shift_judgements(t)).accepted
    return shifts, ld.assignment_result(_assignment_judgements(t, shifts)).accepted


def accepted_tables(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Load the stock and staff tables into ``out`` and return the accepted tables by name."""
    t = RawTables(spark, folder)
    shifts = ld.shift_result(_shift_judgements(t))
    results = reference_results(t) | {
        "stock": _stock(t), "employee": _employees(t), "work_shift": shifts,
        "shift_assignment": ld.assignment_result(_assignment_judgements(t, shifts.accepted))}
    return {name: _write(spark, result, out, name) for name, result in results.items()}


def load_in_fail_mode(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every shift and assignment batch as one statement: a bad row rejects its entire batch.

    Writes the rows of the batches that pass and ``failed_batches`` with error
    codes.  Returns the rows, bad rows and written rows of each batch.
    """
    t = RawTables(spark, folder)
    out = _out(spark, "load_in_fail_mode", out)
    warehouses = ld.load_warehouses(t.warehouse).accepted
    shifts = cut_lineage_sized(ld.judge_shifts(t.work_shift, warehouses, resolve=resolve_whole_batches))
    assignments = cut_lineage_sized(ld.judge_assignments(
        t.shift_assignment, _employees(t).accepted, ld.shift_result(_shift_judgements(t)).accepted,
        resolve=resolve_whole_batches))
    report = cut_lineage_sized(ld.whole_batch_report(shifts, "work_shift", "overlap", ld.OVERLAP_CODE).unionByName(
        ld.whole_batch_report(assignments, "shift_assignment", "rest", ld.REST_CODE)))
    for judged, table, columns in [(shifts, "work_shift", ld.SHIFT_OUT),
                                   (assignments, "shift_assignment", ld.ASSIGN_NODE)]:
        passed = report.where((F.col("table_name") == table) & (F.col("rejected") == 0)).select("batch_id")
        write_table(judged.join(passed, "batch_id", "left_semi").select(*columns), f"{out}/{table}")
    write_table(report.where("rejected > 0"), f"{out}/failed_batches")
    return report.drop("code")


# ---------------------------------------------------------------- gates for one incoming batch

def gate(judged: DataFrame, mode: str, code: int, out: str, table: str) -> DataFrame:
    """``fail``: raise ``AdmissionRejected`` with ``code`` and write nothing if
    any row is rejected, else write the batch.  ``quarantine``: write accepted
    and rejected rows apart, tagging with ``code`` the rows rejected for the
    overlap (51001) or rest (51002) rule.  Returns the judgements."""
    judged = cut_lineage_sized(judged)
    rejected = judged.where(~F.col("accepted"))
    if mode == "fail":
        n = rejected.count()
        if n:
            raise AdmissionRejected(code, n)
        write_table(judged.drop("reasons"), f"{out}/{table}")
    elif mode == "quarantine":
        write_table(judged.where(F.col("accepted")).drop("reasons"), f"{out}/{table}")
        rule = "overlap" if code == ld.OVERLAP_CODE else "rest"
        tagged = rejected.withColumn("code", F.when(F.array_contains("reasons", rule), F.lit(code)))
        write_table(tagged, f"{out}/quarantine/{table}")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return judged


def admit_shift_batch(spark: SparkSession, folder: str, batch: int | None = None, mode: str = "quarantine",
                      out: str | None = None, snapshot: str | None = None) -> DataFrame:
    """Gate batch ``batch`` (default: the latest) against the shifts accepted before it.

    ``snapshot``: folder of the accepted tables, as ``nightly_refresh`` writes
    it.  With it the work follows the size of the batch; without it the
    earlier batches are admitted from the raw tables first.
    """
    t = RawTables(spark, folder)
    b = latest_batch(t.work_shift) if batch is None else batch
    if snapshot:
        stored = read_table(spark, f"{snapshot}/work_shift").where(F.col("batch_id") < b)
    else:
        stored = ld.shift_result(_shift_judgements(t, before=b)).accepted
    incoming = t.work_shift.where(F.col("batch_id") == b)
    judged = ld.judge_shifts(incoming, ld.load_warehouses(t.warehouse).accepted, history=stored)
    judged = gate(judged, mode, ld.OVERLAP_CODE, _out(spark, "admit_shift_batch", out), "work_shift")
    return judged.select("shift_id", "begin_ts", "end_ts", "warehouse_id", "accepted", "reasons")


def admit_assignment_batch(spark: SparkSession, folder: str, batch: int | None = None,
                           mode: str = "quarantine", out: str | None = None,
                           snapshot: str | None = None) -> DataFrame:
    """Gate batch ``batch`` (default: the latest) against the assignments accepted before it.

    ``snapshot``: as in ``admit_shift_batch``; its employees and shifts are used too.
    """
    t = RawTables(spark, folder)
    b = latest_batch(t.shift_assignment) if batch is None else batch
    if snapshot:
        shifts, stored, employees = (read_table(spark, f"{snapshot}/{name}")
                                     for name in ("work_shift", "shift_assignment", "employee"))
        stored = stored.where(F.col("batch_id") < b)
    else:
        shifts = ld.shift_result(_shift_judgements(t)).accepted
        stored = ld.assignment_result(_assignment_judgements(t, shifts, before=b)).accepted
        employees = _employees(t).accepted
    incoming = t.shift_assignment.where(F.col("batch_id") == b)
    judged = ld.judge_assignments(incoming, employees, shifts, history=stored)
    judged = gate(judged, mode, ld.REST_CODE, _out(spark, "admit_assignment_batch", out), "shift_assignment")
    return judged.select("employee_id", "shift_id", "accepted", "reasons")


def admission_batch_report(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    shift_j = _shift_judgements(t)
    assign_j = _assignment_judgements(t, ld.shift_result(shift_j).accepted)
    return ld.admission_batch_report(shift_j, assign_j)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ld.late_arrivals(t.stock, t.employee, t.work_shift)


# ---------------------------------------------------------------- request log

def ingest_access_log(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Retries removed, action normalised, written partitioned by ``log_date``.

    The write replaces the target folder, so a rerun over the same input
    leaves the same rows.
    """
    path = f"{_out(spark, 'ingest_access_log', out)}/access_log"
    clean = rq.clean_access_log(RawTables(spark, folder).access_log)
    write_table(clean, path, ["log_date"], mode="overwrite", split_by=["request_id"])
    return read_table(spark, path).select(*rq.LOG_OUT)


def assign_request_numbers(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return rq.assign_request_numbers(RawTables(spark, folder).access_log)
