"""Batch-order admission of shifts and assignments against a brute-force loop.

The loop admits one batch at a time in plain Python, exactly as the rules
read; the Spark jobs solve the same order dependence on the conflict graph.
"""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wareshift.jobs import loads
from wareshift.operators import resolve_in_batch_order
from wareshift.plans import loading as ld
from wareshift.sources import RawTables


def _shift_rows(folder):
    sql = f"""
      SELECT DISTINCT shift_id, (epoch_us(begin_ts) + 30000000) // 60000000 AS lo,
             (epoch_us(end_ts) + 30000000) // 60000000 AS hi, warehouse_id, batch_id
      FROM read_parquet('{folder}/work_shift.parquet')"""
    return duckdb.sql(sql).fetchall()


def brute_force_shifts(rows, warehouses):
    accepted = []
    verdicts = {}
    for b in sorted({r[4] for r in rows}):
        batch = [r for r in rows if r[4] == b]
        pre = []
        for r in batch:
            sid, lo, hi, wh, _ = r
            reasons = set()
            if sid is None or lo is None or hi is None or wh is None:
                reasons.add("not_null")
            if lo is not None and hi is not None and not 480 <= hi - lo <= 1440:
                reasons.add("duration")
            if wh is not None and wh not in warehouses:
                reasons.add("warehouse_missing")
            if sid is not None and sum(1 for x in batch if x[0] == sid) > 1:
                reasons.add("duplicate_key")
            if sid is not None and any(a[0] == sid for a in accepted):
                reasons.add("duplicate_key")
            if lo is not None and hi is not None and wh is not None and any(
                    a[3] == wh and a[1] <= hi and lo <= a[2] for a in accepted):
                reasons.add("overlap")
            verdicts[r] = reasons
            if not reasons:
                pre.append(r)
        for r in pre:
            if any(o is not r and o[3] == r[3] and o[1] <= r[2] and r[1] <= o[2] for o in pre):
                verdicts[r].add("overlap")
        accepted.extend(r for r in pre if not verdicts[r])
    return verdicts


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_shift_admission_matches_batch_loop(spark, folder):
    path = data_dir(folder)
    t = RawTables(spark, path)
    wh_ok = {r[0] for r in ld.load_warehouses(t.warehouse).accepted.collect()}
    expected = brute_force_shifts(_shift_rows(path), wh_ok)
    judged = ld.judge_shifts(t.work_shift, ld.load_warehouses(t.warehouse).accepted)
    got = {(r.shift_id, r.lo, r.hi, r.warehouse_id, r.batch_id): set(r.reasons)
           for r in judged.select("shift_id", "lo", "hi", "warehouse_id", "batch_id", "reasons").collect()}
    assert got == expected


def brute_force_assignments(rows, employees, shift_times, min_rest=480):
    accepted = []
    verdicts = {}

    def rest(a, b):
        (alo, ahi), (blo, bhi) = shift_times[a], shift_times[b]
        return max(blo - ahi, alo - bhi)

    for b in sorted({r[2] for r in rows}):
        batch = [r for r in rows if r[2] == b]
        pre = []
        for r in batch:
            e, s, _ = r
            reasons = set()
            if e is None or s is None:
                reasons.add("not_null")
            if e is not None and e not in employees:
                reasons.add("employee_missing")
            if s is not None and s not in shift_times:
                reasons.add("shift_missing")
            if any(a[0] == e and a[1] == s for a in accepted):
                reasons.add("duplicate_key")
            if s in shift_times and any(a[0] == e and a[1] != s and rest(s, a[1]) < min_rest for a in accepted):
                reasons.add("rest")
            verdicts[r] = reasons
            if not reasons:
                pre.append(r)
        for r in pre:
            if any(o[0] == r[0] and o[1] != r[1] and rest(r[1], o[1]) < min_rest for o in pre):
                verdicts[r].add("rest")
        accepted.extend(r for r in pre if not verdicts[r])
    return verdicts


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_assignment_admission_matches_batch_loop(spark, folder):
    path = data_dir(folder)
    t = RawTables(spark, path)
    shifts = ld.shift_result(ld.judge_shifts(t.work_shift, ld.load_warehouses(t.warehouse).accepted)).accepted
    employees = ld.load_employees(t.employee, ld.load_positions(t.job_position).accepted, t.shift_assignment).accepted
    emp_ok = {r[0] for r in employees.select("employee_id").collect()}
    times = {}
    for r in shifts.select("shift_id", "begin_ts", "end_ts").collect():
        times[r.shift_id] = (int(r.begin_ts.timestamp() // 60), int(r.end_ts.timestamp() // 60))
    rows = [tuple(r) for r in t.shift_assignment.select("employee_id", "shift_id", "batch_id").distinct().collect()]
    expected = brute_force_assignments(rows, emp_ok, times)
    judged = ld.judge_assignments(t.shift_assignment, employees, shifts)
    got = {(r.employee_id, r.shift_id, r.batch_id): set(r.reasons) for r in judged.collect()}
    assert got == expected


def _made_up_shifts(spark):
    # Made-up shifts: one stored shift and a later batch holding a touching shift,
    # a contained one and a clean one.
    rows = [(1, "2021-06-07 09:15:00", "2021-06-07 18:45:00", 1, 1),
            (2, "2021-06-07 18:45:00", "2021-06-08 02:45:00", 1, 2),
            (3, "2021-06-07 09:45:00", "2021-06-07 17:45:00", 1, 2),
            (4, "2021-06-10 08:00:00", "2021-06-10 16:00:00", 1, 2)]
    df = spark.createDataFrame(rows, "shift_id long, b string, e string, warehouse_id long, batch_id long")
    return df.select("shift_id", F.col("b").cast("timestamp_ntz").alias("begin_ts"),
                     F.col("e").cast("timestamp_ntz").alias("end_ts"), "warehouse_id", "batch_id")


def test_gate_fail_mode_writes_nothing(spark, scratch):
    shifts = _made_up_shifts(spark)
    warehouses = spark.createDataFrame([(1,)], "warehouse_id long")
    stored = ld.shift_result(ld.judge_shifts(shifts.where("batch_id = 1"), warehouses)).accepted
    judged = ld.judge_shifts(shifts.where("batch_id = 2"), warehouses, history=stored)
    with pytest.raises(loads.AdmissionRejected) as err:
        loads.gate(judged, "fail", ld.OVERLAP_CODE, scratch + "/out", "work_shift")
    assert err.value.code == 51001
    import os
    assert not os.path.exists(scratch + "/out")
    out = loads.gate(judged, "quarantine", ld.OVERLAP_CODE, scratch + "/q", "work_shift")
    verdict = {r.shift_id: (r.accepted, r.reasons) for r in out.collect()}
    assert verdict == {2: (False, ["overlap"]), 3: (False, ["overlap"]), 4: (True, [])}
    assert spark.read.parquet(scratch + "/q/work_shift").count() == 1
    assert spark.read.parquet(scratch + "/q/quarantine/work_shift").count() == 2


def test_gates_agree_with_the_full_admission(spark, scratch):
    """Gating batch B against the stored result equals batch B's part of the full run."""
    path = data_dir("sf0.01")
    t = RawTables(spark, path)
    full = ld.judge_shifts(t.work_shift, ld.load_warehouses(t.warehouse).accepted)
    busy = [r.batch_id for r in full.where(~F.col("accepted")).groupBy("batch_id").count()
            .orderBy(F.desc("count"), "batch_id").limit(2).collect()]
    for b in busy:
        got = loads.admit_shift_batch(spark, path, batch=b, out=f"{scratch}/s{b}")
        want = full.where(F.col("batch_id") == b).select("shift_id", "begin_ts", "end_ts", "warehouse_id",
                                                          "accepted", "reasons")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    shifts = ld.shift_result(full).accepted
    employees = ld.load_employees(t.employee, ld.load_positions(t.job_position).accepted, t.shift_assignment).accepted
    full_a = ld.judge_assignments(t.shift_assignment, employees, shifts)
    busy = [r.batch_id for r in full_a.where(F.array_contains("reasons", "rest")).groupBy("batch_id").count()
            .orderBy(F.desc("count"), "batch_id").limit(2).collect()]
    for b in busy:
        got = loads.admit_assignment_batch(spark, path, batch=b, out=f"{scratch}/a{b}")
        want = full_a.where(F.col("batch_id") == b).select("employee_id", "shift_id", "accepted", "reasons")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_few_conflicts_take_few_tasks(spark):
    """Each round of the resolution costs tasks for the rows it holds, not for every shuffle partition."""
    nodes = spark.createDataFrame([(1, 1, True), (2, 2, True), (3, 3, True)], "node int, batch int, ok boolean")
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 2)], "node int, other int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        decided = resolve_in_batch_order(nodes, edges)
        parts = decided.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {(r.node, r.accepted) for r in decided.collect()} == {(1, True), (2, False), (3, True)}
    assert parts < 60
