"""Streaming entry points: run a stream over the tables in ``folder`` to the
end of the available input and return the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareshift.jobs import loads
from wareshift.plans import access as ac
from wareshift.plans import loading as ld
from wareshift.session import ensure_checkpoint_dir, new_run_folder, cut_lineage_sized
from wareshift.sources import RawTables
from wareshift.streaming import jobs as sj


def _start(spark: SparkSession, job: str, out: str | None) -> str:
    ensure_checkpoint_dir(spark)
    return out or new_run_folder(spark, job)


def stream_stock_merge(spark: SparkSession, folder: str, out: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Merge the counts that arrived since the last run into the current stock table.

    Each micro-batch writes a new version under ``<out>/current``, so readers keep a whole one.
    """
    out = _start(spark, "stream_stock_merge", out)
    t = RawTables(spark, folder)
    ref = loads.reference_results(t)
    q = sj.stock_merge_stream(spark, folder, ref["warehouse"].accepted, ref["product"].accepted, out, max_files)
    sj.run_to_end(q)
    return sj.current_stock_table(spark, out)


def stream_shift_admission(spark: SparkSession, folder: str, out: str | None = None,
                           max_files: int | None = None, step_rows: int = sj.STEP_ROWS) -> DataFrame:
    """Admit the shifts that arrived since the last run, in steps of whole load batches with about ``step_rows`` rows."""
    out = _start(spark, "stream_shift_admission", out)
    t = RawTables(spark, folder)
    q = sj.shift_admission_stream(spark, folder, ld.load_warehouses(t.warehouse).accepted, out, max_files,
                                  step_rows=step_rows)
    sj.run_to_end(q)
    return sj.accepted_table(spark, out, sj.SHIFT_ACCEPTED)


def stream_assignment_admission(spark: SparkSession, folder: str, out: str | None = None,
                                max_files: int | None = None, step_rows: int = sj.STEP_ROWS) -> DataFrame:
    """As ``stream_shift_admission``, for assignments."""
    out = _start(spark, "stream_assignment_admission", out)
    t = RawTables(spark, folder)
    shifts = cut_lineage_sized(ld.shift_result(loads._shift_judgements(t)).accepted)
    employees = cut_lineage_sized(loads._employees(t).accepted)
    q = sj.assignment_admission_stream(spark, folder, employees, shifts, out, max_files, step_rows=step_rows)
    sj.run_to_end(q)
    return sj.accepted_table(spark, out, sj.ASSIGN_ACCEPTED)


def _lookup(t: RawTables) -> DataFrame:
    return cut_lineage_sized(ac.verdict_lookup(t.role_member, t.access_rule, t.db_object))


def stream_access_audit(spark: SparkSession, folder: str, out: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    out = _start(spark, "stream_access_audit", out)
    q = sj.access_audit_stream(spark, folder, _lookup(RawTables(spark, folder)), out, max_files)
    sj.run_to_end(q)
    return spark.read.schema(sj.VERDICT_SCHEMA).parquet(f"{out}/verdicts").select(*ac.AUDIT_COLUMNS)


def daily_access_counts(spark: SparkSession, folder: str, out: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Audit the log as a stream, then count verdicts per day from the verdict stream."""
    out = _start(spark, "daily_access_counts", out)
    audit = sj.access_audit_stream(spark, folder, _lookup(RawTables(spark, folder)), f"{out}/audit", max_files)
    sj.run_to_end(audit)
    counts = sj.daily_counts_stream(spark, f"{out}/audit/verdicts", f"{out}/counts")
    sj.run_to_end(counts)
    return sj.daily_counts_table(spark, f"{out}/counts")


def stream_access_sessions(spark: SparkSession, folder: str, out: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Audit the log as a stream, then keep every user's sessions up to date from the verdict stream."""
    out = _start(spark, "stream_access_sessions", out)
    audit = sj.access_audit_stream(spark, folder, _lookup(RawTables(spark, folder)), f"{out}/audit", max_files)
    sj.run_to_end(audit)
    sj.run_to_end(sj.session_bursts_stream(spark, f"{out}/audit/verdicts", f"{out}/sessions"))
    return sj.sessions_table(spark, f"{out}/sessions")
