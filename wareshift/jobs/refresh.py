"""Nightly refresh: load every table in dependency order into a new snapshot.

Layout under ``root``::

    snapshots/<stamp>/<table>              accepted rows
    snapshots/<stamp>/quarantine/<table>   rejected rows with reasons
    snapshots/<stamp>/_steps/<table>       one-row step report, written last
    runs                                   one row per start and end of a snapshot

Each step reads the outputs of the steps it depends on from the snapshot
itself.  A step counts as done once its report exists.  A run under a root
that holds an unfinished snapshot of the same source resumes it at the first
unfinished table.  The current snapshot is the last one that ``runs`` lists as
finished; rows are only ever added there, so a run that fails at any point
leaves the previous snapshot current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wareshift.functions import minute_of
from wareshift.plans import loading as ld
from wareshift.plans import requests as rq
from wareshift.session import cut_lineage_sized, ensure_checkpoint_dir, work_root
from wareshift.sources import RawTables, read_table, write_table
from wareshift.sources.snapshots import path_exists

STEPS = ["product", "warehouse", "job_position", "employee", "stock", "work_shift", "shift_assignment",
         "access_log"]

REPORT = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("input_rows", T.LongType()),
                       T.StructField("accepted_rows", T.LongType()), T.StructField("rejected_rows", T.LongType())])

RUNS = T.StructType([T.StructField("source", T.StringType()), T.StructField("snapshot", T.StringType()),
                     T.StructField("at", T.LongType()), T.StructField("finished", T.BooleanType())])


def _note(spark: SparkSession, root: str, source: str, snapshot: str, finished: bool) -> None:
    row = spark.createDataFrame([(source, snapshot, time.time_ns(), finished)], RUNS)
    write_table(row.coalesce(1), f"{root}/runs", mode="append")


def _last_snapshot(spark: SparkSession, root: str, finished: bool, source: str | None = None) -> str | None:
    """The snapshot begun last that did not finish, or the one that finished last."""
    if not path_exists(spark, f"{root}/runs"):
        return None
    per_snapshot = (read_table(spark, f"{root}/runs", RUNS).groupBy("source", "snapshot")
                    .agg(F.bool_or("finished").alias("finished"), F.max("at").alias("at"))
                    .where(F.col("finished") == finished))
    if source is not None:
        per_snapshot = per_snapshot.where(F.col("source") == source)
    return per_snapshot.agg(F.max_by("snapshot", "at")).first()[0]


def _raw_quarantine(raw: DataFrame, judged: DataFrame, keys: list[str], code: int) -> DataFrame:
    """Raw rows (repeats included) whose judged row was rejected, with its reasons."""
    r = judged.where(~F.col("accepted")).select(*[F.col(k).alias(f"_r_{k}") for k in keys], "reasons").distinct()
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    hit = raw.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])
    rule = "overlap" if code == ld.OVERLAP_CODE else "rest"
    return hit.withColumn("code", F.when(F.array_contains("reasons", rule), F.lit(code)))


def _step(spark: SparkSession, t: RawTables, snap: str, table: str) -> tuple[int, int]:
    """Run one load step; returns (accepted_rows, rejected_rows)."""
    def upstream(name: str) -> DataFrame:
        return read_table(spark, f"{snap}/{name}")

    def put(res: ld.LoadResult, partition_by=None, split_by=None) -> None:
        write_table(res.accepted, f"{snap}/{table}", partition_by, mode="overwrite", split_by=split_by)
        write_table(res.rejected, f"{snap}/quarantine/{table}", mode="overwrite")

    if table == "product":
        put(ld.load_products(t.product))
    elif table == "warehouse":
        put(ld.load_warehouses(t.warehouse))
    elif table == "job_position":
        put(ld.load_positions(t.job_position))
    elif table == "employee":
        put(ld.load_employees(t.employee, upstream("job_position"), t.shift_assignment))
    elif table == "stock":
        put(ld.load_stock(t.stock, upstream("warehouse"), upstream("product")))
    elif table == "work_shift":
        judged = cut_lineage_sized(ld.judge_shifts(t.work_shift, upstream("warehouse")))
        raw = t.work_shift.withColumn("lo", minute_of("begin_ts")).withColumn("hi", minute_of("end_ts"))
        quarantine = _raw_quarantine(raw, judged, ld.SHIFT_NODE, ld.OVERLAP_CODE).drop("lo", "hi")
        put(ld.LoadResult(ld.shift_result(judged).accepted, quarantine), ["batch_id"], ["shift_id"])
    elif table == "shift_assignment":
        judged = cut_lineage_sized(ld.judge_assignments(t.shift_assignment, upstream("employee"), upstream("work_shift")))
        quarantine = _raw_quarantine(t.shift_assignment, judged, ld.ASSIGN_NODE, ld.REST_CODE)
        put(ld.LoadResult(ld.assignment_result(judged).accepted, quarantine))
    elif table == "access_log":
        write_table(rq.clean_access_log(t.access_log), f"{snap}/{table}", ["log_date"], mode="overwrite",
                    split_by=["request_id"])
        return upstream(table).count(), 0
    return upstream(table).count(), read_table(spark, f"{snap}/quarantine/{table}").count()


def nightly_refresh(spark: SparkSession, folder: str, root: str | None = None,
                    snapshot: str | None = None) -> DataFrame:
    """Load all tables into a snapshot and return the per-table report of input,
    accepted and rejected rows.

    The snapshot is ``snapshot`` if given, else the unfinished one of an
    earlier run under ``root``, else a new one.  ``root`` is a folder below the
    session's work folder by default, the same on every call.
    """
    ensure_checkpoint_dir(spark)
    root = root or f"{work_root(spark)}/nightly-refresh"
    snap = (snapshot or _last_snapshot(spark, root, finished=False, source=folder)
            or f"{root}/snapshots/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:6]}")
    _note(spark, root, folder, snap, finished=False)
    t = RawTables(spark, folder)
    for table in STEPS:
        report_path = f"{snap}/_steps/{table}"
        if path_exists(spark, f"{report_path}/_SUCCESS"):
            continue
        accepted, rejected = _step(spark, t, snap, table)
        inputs = getattr(t, table).count()
        row = spark.createDataFrame([(table, inputs, accepted, rejected)], REPORT)
        write_table(row.coalesce(1), report_path, mode="overwrite")
    _note(spark, root, folder, snap, finished=True)
    return spark.read.schema(REPORT).parquet(f"{snap}/_steps/*")


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the last complete snapshot under ``root``."""
    return _last_snapshot(spark, root, finished=True)
