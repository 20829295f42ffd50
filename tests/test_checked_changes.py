"""Whole-batch loads and updates of accepted rows, against plain loops that compare every pair."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wareshift.functions import minute_of
from wareshift.jobs import access, changes, loads
from wareshift.plans.changes import number_shifts
from wareshift.sources import RawTables

SHIFT = "shift_id long, begin_ts timestamp_ntz, end_ts timestamp_ntz, warehouse_id long"


def _rest(a, b):
    return max(b[0] - a[1], a[0] - b[1])


def _meet(a, b):
    return a[0] <= b[1] and b[0] <= a[1]


def _minutes(shifts):
    rows = shifts.select("shift_id", minute_of("begin_ts"), minute_of("end_ts"), "warehouse_id").collect()
    return {r[0]: (r[1], r[2], r[3]) for r in rows}


def _whole_batches(rows, own_rules, conflict, repeats):
    """Rows, rows that break a rule, and rows written of each batch, one batch at a time."""
    written, report = [], {}
    for batch in sorted({r[-1] for r in rows}):
        mine = [r for r in rows if r[-1] == batch]
        passing = [r for r in mine if own_rules(r, mine)
                   and not any(repeats(r, w) or conflict(r, w) for w in written)]
        good = [r for r in passing if not any(o is not r and conflict(r, o) for o in passing)]
        report[batch] = (len(mine), len(mine) - len(good), len(mine) if len(good) == len(mine) else 0)
        if len(good) == len(mine):
            written += mine
    return report


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_a_bad_row_rejects_its_whole_batch(spark, scratch, folder):
    path = data_dir(folder)
    t = RawTables(spark, path)
    report = {}
    for r in loads.load_in_fail_mode(spark, path, out=f"{scratch}/whole").collect():
        report.setdefault(r.table_name, {})[r.batch_id] = (r.incoming, r.rejected, r.written)

    sites = {r[0] for r in loads.load_warehouses(spark, path).collect()}
    shifts = [tuple(r) for r in t.work_shift.select(
        "shift_id", minute_of("begin_ts"), minute_of("end_ts"), "warehouse_id", "batch_id").distinct().collect()]
    assert report["work_shift"] == _whole_batches(
        shifts,
        lambda r, mine: None not in r and 480 <= r[2] - r[1] <= 1440 and r[3] in sites
        and sum(o[0] == r[0] for o in mine) == 1,
        lambda a, b: a[3] == b[3] and _meet(a[1:3], b[1:3]),
        lambda a, b: a[0] == b[0])

    times = _minutes(loads.load_shifts(spark, path))
    people = {r.employee_id for r in loads.load_employees(spark, path).collect()}
    rows = [tuple(r) for r in t.shift_assignment.select("employee_id", "shift_id", "batch_id").distinct().collect()]
    assert report["shift_assignment"] == _whole_batches(
        rows, lambda r, mine: r[0] in people and r[1] in times,
        lambda a, b: a[0] == b[0] and a[1] != b[1] and _rest(times[a[1]], times[b[1]]) < 480,
        lambda a, b: a[:2] == b[:2])
    for table, batches in report.items():
        assert spark.read.parquet(f"{scratch}/whole/{table}").count() == sum(b[2] for b in batches.values())


def expected_shift_changes(stored, new, crew):
    """Reasons per shift; ``stored`` and ``new`` map ids to (begin, end, warehouse)."""
    staff, held = {}, {}
    for person, shift in crew:
        staff.setdefault(shift, set()).add(person)
        held.setdefault(person, set()).add(shift)

    def broken(shift, others):
        hits = {"overlap" for o, span in others.items()
                if o != shift and span[2] == new[shift][2] and _meet(new[shift], span)}
        near = {o for person in staff.get(shift, ()) for o in held[person] if o != shift and o in others}
        return hits | {"rest" for o in near if _rest(new[shift], others[o]) < 480}

    reasons = {s: broken(s, stored) | (set() if 480 <= new[s][1] - new[s][0] <= 1440 else {"duration"}) for s in new}
    left = {s: new[s] for s in new if not reasons[s]}
    return reasons | {s: broken(s, left) for s in left}


def expected_moves(assigned, asked, times):
    """Whether each asked move ``(employee, shift) -> shift`` is granted."""
    def close(move, spans):
        return any(p == move[0] and s != move[1] and _rest(times[asked[move]], times[at]) < 480
                   for (p, s), at in spans.items())

    left = {m: asked[m] for m in asked if not close(m, {a: a[1] for a in assigned})}
    return {m: m in left and not close(m, left) for m in asked}


def test_updates_match_plain_loops(spark, scratch):
    shifts, assigned = (df.cache() for df in loads.accepted_roster(spark, data_dir("sf0.001")))
    crew = [(r.employee_id, r.shift_id) for r in assigned.collect()]
    stored = _minutes(shifts)

    # Every third shift is to begin an hour earlier, the next one to end an hour later.
    begin = F.when(F.col("shift_id") % 3 == 0, F.col("begin_ts") - F.expr("interval 1 hour")).otherwise(F.col("begin_ts"))
    end = F.when(F.col("shift_id") % 3 == 1, F.col("end_ts") + F.expr("interval 1 hour")).otherwise(F.col("end_ts"))
    new = shifts.where("shift_id % 3 < 2").select("shift_id", begin.alias("begin_ts"), end.alias("end_ts"), "warehouse_id")
    got = changes.apply_shift_changes(shifts, new, assigned, out=f"{scratch}/shifts").collect()
    expected = expected_shift_changes(stored, _minutes(new), crew)
    assert {r.shift_id: set(r.reasons) for r in got if r.accepted is not None} == expected
    assert len(got) == len(stored) and any(expected.values()) and not all(expected.values())
    after = _minutes(spark.read.parquet(f"{scratch}/shifts/work_shift"))
    for s, span in after.items():
        assert not any(o != s and other[2] == span[2] and _meet(span, other) for o, other in after.items())

    in_order = sorted(stored, key=lambda s: (stored[s][2], stored[s][0]))
    following = {a: b for a, b in zip(in_order, in_order[1:]) if stored[a][2] == stored[b][2]}
    asked = {(p, s): following[s] for p, s in crew if s in following and s % 3}
    rows = [(p, s, n) for (p, s), n in asked.items()]
    moves = spark.createDataFrame(rows, "employee_id long, shift_id long, new_shift_id long")
    got = changes.apply_assignment_changes(assigned, moves, shifts, out=f"{scratch}/moves").collect()
    granted = expected_moves(crew, asked, stored)
    assert {(r.employee_id, r.shift_id): r.accepted for r in got} == {pair: granted.get(pair) for pair in crew}
    assert all(r.new_shift_id == (asked[r.employee_id, r.shift_id] if r.accepted else r.shift_id) for r in got)
    assert any(granted.values()) and not all(granted.values())


def test_fail_mode_refuses_a_change_and_writes_nothing(spark, scratch):
    # Made-up shifts: the change makes the first touch the second.
    text = "shift_id long, begin_ts string, end_ts string, warehouse_id long"
    shifts = spark.createDataFrame([(1, "2022-03-01 06:00:00", "2022-03-01 14:00:00", 5),
                                    (2, "2022-03-01 15:00:00", "2022-03-01 23:00:00", 5)], text)
    shifts = shifts.select(*[F.col(f.split()[0]).cast(f.split()[1]) for f in SHIFT.split(", ")])
    crew = spark.createDataFrame([(9, 1)], "employee_id long, shift_id long")
    change = shifts.where("shift_id = 1").withColumn("end_ts", F.lit("2022-03-01 15:00:00").cast("timestamp_ntz"))
    with pytest.raises(loads.AdmissionRejected) as refused:
        changes.apply_shift_changes(shifts, change, crew, mode="fail", out=f"{scratch}/none")
    assert refused.value.code == 51001
    from wareshift.sources.snapshots import path_exists
    assert not path_exists(spark, f"{scratch}/none")


def test_new_batches_continue_the_ids_of_earlier_ones(spark):
    shifts = RawTables(spark, data_dir("sf0.001")).work_shift
    middle = shifts.agg(F.median("batch_id")).first()[0]
    first = number_shifts(shifts.where(F.col("batch_id") <= middle))
    both = number_shifts(shifts, first.select("shift_id", "batch_id", "new_shift_id"))
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, number_shifts(shifts).collect()))


def test_extracts_hold_only_readable_columns(spark, scratch):
    path = data_dir("sf0.001")
    rights = {}
    for r in access.role_permissions(spark, path).where("allowed and action = 'SELECT'").collect():
        if r.column_name:
            rights.setdefault((r.role_name, r.schema_name, r.object_name), set()).add(r.column_name)
    got = access.role_extracts(spark, path, out=scratch + "/extracts").collect()
    assert {(r.role_name, r.schema_name, r.table_name): set(r.columns) for r in got} == rights
    for r in got:
        written = spark.read.parquet(f"{scratch}/extracts/role={r.role_name}/{r.schema_name}.{r.table_name}")
        assert sorted(written.columns) == r.columns and written.count() == r.rows
