"""Shift plans against plain loops, over given tables and made-up shifts."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.conftest import data_dir
from wareshift.jobs import planning, roster
from wareshift.plans import planning as pl
from wareshift.plans import roster as ro
from wareshift.sources import RawTables, read_table

TIMES = "shift_id bigint, warehouse_id bigint, lo bigint, hi bigint"


def _meet(a, b) -> bool:
    return a.lo <= b.hi and b.lo <= a.hi


def _made_up_shifts(spark, seed: int, warehouses: int, per_warehouse: int, days: float):
    """Crowded plans, with equal, touching and nested shifts and some across midnight."""
    rng = random.Random(seed)
    rows = []
    for w in range(warehouses):
        for _ in range(per_warehouse):
            lo = rng.randrange(0, int(days * 1440), 240)
            rows.append((len(rows), w, lo, lo + rng.choice([480, 480, 720, 960, 1440])))
    return ro._with_times(spark.createDataFrame(rows, TIMES))


def test_kept_shifts_run_as_long_as_the_best_subset(spark):
    shifts = _made_up_shifts(spark, 1, warehouses=12, per_warehouse=9, days=3)
    rows = {r.shift_id: r for r in shifts.collect()}
    kept = [rows[r.shift_id] for r in pl.clash_free_shifts(shifts).collect() if r.kept]
    for w in range(12):
        mine = [r for r in rows.values() if r.warehouse_id == w]
        best = max(sum(r.minutes for r in some) for n in range(1, 10) for some in combinations(mine, n)
                   if not any(_meet(a, b) for a, b in combinations(some, 2)))
        chosen = [r for r in kept if r.warehouse_id == w]
        assert not any(_meet(a, b) for a, b in combinations(chosen, 2))
        assert sum(r.minutes for r in chosen) == best


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clash_free_plans_of_the_tables(spark, folder):
    path = data_dir(folder)
    shifts = ro.valid_shifts(RawTables(spark, path).work_shift).collect()
    found = planning.clash_free_shifts(spark, path).collect()
    assert sorted((r.shift_id, r.warehouse_id, r.begin_ts, r.end_ts) for r in found) == sorted(
        (r.shift_id, r.warehouse_id, r.begin_ts, r.end_ts) for r in shifts)
    kept = {r.shift_id for r in found if r.kept}
    by_warehouse = defaultdict(list)
    for r in shifts:
        by_warehouse[r.warehouse_id].append(r)
    for mine in by_warehouse.values():
        mine.sort(key=lambda r: r.hi)
        best = [0]
        for at, r in enumerate(mine):
            free = sum(o.hi < r.lo for o in mine[:at])
            best.append(max(best[at], best[free] + r.minutes))
        chosen = sorted((r for r in mine if r.shift_id in kept), key=lambda r: r.lo)
        assert all(a.hi < b.lo for a, b in zip(chosen, chosen[1:]))
        assert sum(r.minutes for r in chosen) == best[-1]


def _check_laws(open_shifts: dict, candidates: set, filled: dict, min_rest: int = 480):
    assert filled.keys() == open_shifts.keys()
    given = defaultdict(list)
    for shift_id, employee_id in filled.items():
        if employee_id is not None:
            assert (shift_id, employee_id) in candidates
            given[employee_id].append(open_shifts[shift_id])

    def rest(a, b) -> int:
        return max(b.lo - a.hi, a.lo - b.hi)

    assert all(rest(a, b) >= min_rest for mine in given.values() for a, b in combinations(mine, 2))
    for shift_id, employee_id in candidates:
        if filled[shift_id] is None:
            assert any(rest(open_shifts[shift_id], s) < min_rest for s in given[employee_id])


@pytest.mark.parametrize("seed", [1, 2])
def test_no_shift_stays_open_that_a_candidate_could_take(spark, seed):
    """Far more shifts than the staff can take, so that many stay open."""
    shifts = _made_up_shifts(spark, seed, warehouses=3, per_warehouse=40, days=9)
    rng = random.Random(seed)
    rows = {r.shift_id: r for r in shifts.collect()}
    pairs = {(s, 10 * r.warehouse_id + rng.randrange(5)) for s, r in rows.items() if s % 9 for _ in range(3)}
    filled = pl.fill_open_shifts(shifts, spark.createDataFrame(list(pairs), "shift_id bigint, employee_id bigint"))
    filled = {r.shift_id: r.employee_id for r in filled.collect()}
    assert None in filled.values()
    _check_laws(rows, pairs, filled)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_open_shifts_of_the_tables(spark, scratch, folder):
    path = data_dir(folder)
    t = RawTables(spark, path)
    filled = planning.fill_open_shifts(spark, path, out=f"{scratch}/out")
    assert filled.columns == ["shift_id", "warehouse_id", "employee_id"]
    filled = {r.shift_id: r.employee_id for r in filled.collect()}
    candidates = {(r.shift_id, r.employee_id) for r in roster.open_shift_candidates(spark, path).collect()}
    shifts = ro.valid_shifts(t.work_shift).join(ro.assignments(t.shift_assignment), "shift_id", "left_anti")
    _check_laws({r.shift_id: r for r in shifts.collect()}, candidates, filled)
    written = {r.shift_id: r.employee_id for r in read_table(spark, f"{scratch}/out/shift_assignment").collect()}
    left = {r.shift_id for r in read_table(spark, f"{scratch}/out/open_shifts").collect()}
    assert written == {s: e for s, e in filled.items() if e is not None} and left == filled.keys() - written.keys()


def test_nothing_open(spark):
    none = spark.createDataFrame([], TIMES)
    pairs = spark.createDataFrame([], "shift_id bigint, employee_id bigint")
    assert pl.fill_open_shifts(none, pairs).count() == 0


def test_most_people_at_once(spark):
    """Someone with two shifts counts once, hand-overs do not add up, and a crowd may stay past midnight."""
    rows = [(1, 1, 600, 1440), (1, 1, 900, 1500), (2, 1, 1000, 1440), (3, 1, 1440, 2000), (4, 1, 1440, 1920),
            (1, 2, 0, 480), (2, 2, 960, 1440), (3, 3, 1000, 2000), (4, 3, 1200, 2100)]
    found = pl.peak_staff(spark.createDataFrame(rows, "employee_id bigint, warehouse_id bigint, lo bigint, hi bigint"))
    minutes = {r.warehouse_id: (r.people, *(t.day * 1440 - 1440 + t.hour * 60 + t.minute for t in (r.peak_start, r.peak_end)))
               for r in found.collect()}
    assert minutes == {1: (3, 1440, 1500), 2: (1, 0, 480), 3: (2, 1200, 2000)}
