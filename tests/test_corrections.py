"""Withdrawn load batches, snapshot changes, merged entries and tightened policies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wareshift.jobs import access, corrections, inventory, loads
from wareshift.plans import access as ac
from wareshift.plans import changes as ch
from wareshift.plans import merging as mg
from wareshift.sources import RawTables, read_table, write_table
from wareshift.sources.raw import RAW_SCHEMAS


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_withdrawn_batches_leave_what_loading_without_them_gives(spark, scratch, folder):
    path = data_dir(folder)
    t = RawTables(spark, path)
    batches = [r.batch_id for r in t.work_shift.where("batch_id is not null").groupBy("batch_id").count().orderBy("batch_id").collect()]
    first, last = batches[len(batches) // 3], batches[len(batches) // 2]
    found = corrections.withdraw_load_batches(spark, path, first, last, f"{scratch}/out")
    rest = F.coalesce(~F.col("batch_id").between(first, last), F.lit(True))
    for name in RAW_SCHEMAS:
        rows = getattr(t, name)
        write_table(rows.where(rest) if name in ("work_shift", "shift_assignment") else rows, f"{scratch}/raw/{name}.parquet")
    shifts, _ = loads.accepted_roster(spark, f"{scratch}/raw")
    employees = loads.accepted_employees(t)  # over all rows, so those of the withdrawn batches count here
    left = RawTables(spark, f"{scratch}/raw")
    assigned = loads.ld.load_assignments(left.shift_assignment, employees, shifts).accepted
    assert _rows(read_table(spark, f"{scratch}/out/work_shift")) == _rows(shifts)
    assert _rows(read_table(spark, f"{scratch}/out/shift_assignment")) == _rows(assigned)
    for table, accepted in zip(("work_shift", "shift_assignment"), loads.accepted_roster(spark, path)):
        assert _rows(read_table(spark, f"{scratch}/out/former/{table}")) == _rows(accepted)
    before = {("work_shift", r.shift_id, None) for r in read_table(spark, f"{scratch}/out/former/work_shift").collect()}
    before |= {("shift_assignment", r.shift_id, r.employee_id)
               for r in read_table(spark, f"{scratch}/out/former/shift_assignment").collect()}
    after = {("work_shift", r.shift_id, None) for r in shifts.collect()}
    after |= {("shift_assignment", r.shift_id, r.employee_id) for r in assigned.collect()}
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(
        [(*x, "removed") for x in before - after] + [(*x, "admitted") for x in after - before], key=repr)
    assert before - after or folder == "odd"


def test_changed_rows_bring_the_older_state_up_to_date(spark):
    columns = "a int, b string, note string, size int"
    old = spark.createDataFrame([(1, "x", "same", 1), (1, "y", "old", None), (2, "x", "gone", 3), (3, "x", None, None)], columns)
    new = spark.createDataFrame([(1, "x", "same", 1), (1, "y", "new", 2), (3, "x", None, None), (4, "x", None, 5)], columns)
    found = ch.row_changes(old, new, ["a", "b"])
    assert {(r.a, r.b): (r.change, r.columns) for r in found.collect()} == {
        (1, "y"): ("changed", ["note", "size"]), (2, "x"): ("removed", []), (4, "x"): ("added", [])}
    assert _rows(ch.apply_row_changes(old, found, ["a", "b"])) == _rows(new)
    assert ch.row_changes(new, new, ["a", "b"]).count() == 0
    assert ch.row_changes(old.limit(0), new, ["a", "b"]).count() == 4


def test_equal_names_are_one_entry_and_blank_ones_are_not(spark):
    rows = [(5, "Crate"), (3, "CRATE  "), (9, " Crate"), (1, ""), (2, "  "), (4, None), (6, None), (None, "crate"),
            (7, " "), (8, " "), (10, "crate"), (10, "box"), (11, "Box"), (12, "box")]
    table = spark.createDataFrame(rows, "id bigint, name string")
    replaced = mg.replaced_ids(table, "id", "name")
    assert _rows(replaced) == [(12, 11), (5, 3)]
    assert _rows(mg.without_replaced(table, replaced, "id")) == sorted((r for r in rows if r[0] not in (5, 12)), key=repr)


def test_merged_stock_keeps_every_pair_and_the_total(spark, scratch):
    path = data_dir("sf0.01")
    merged = inventory.merge_duplicate_entries(spark, path, f"{scratch}/merged")
    held = inventory.current_stock(spark, path)
    assert (merged.agg(F.sum("merged_pairs"), F.sum("quantity")).first()[:]
            == held.agg(F.count(F.lit(1)), F.sum("quantity")).first()[:])
    assert merged.agg(F.max("merged_pairs")).first()[0] > 1
    for table in ("stock", "work_shift"):
        used = read_table(spark, f"{scratch}/merged/{table}")
        gone = read_table(spark, f"{scratch}/merged/replaced_ids").where("table_name = 'warehouse'")
        assert used.join(gone, used.warehouse_id == gone.id).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tightened_policy_allows_the_same_requests_and_no_more(spark, scratch, folder):
    path = data_dir(folder)
    access.tighten_access_rules(spark, path, f"{scratch}/policy")
    policy, t = read_table(spark, f"{scratch}/policy/access_rule"), RawTables(spark, path)

    def allowed(rules):
        audit = ac.audit_access(t.access_log, t.role_member, rules, t.db_object)
        return _rows(audit.where("verdict = 'allowed'"))

    assert allowed(policy) == allowed(t.access_rule)
    new, old = ({tuple(r) for r in ac.user_permissions(t.role_member, rules, t.db_object).where("allowed").collect()}
                for rules in (policy, t.access_rule))
    assert new <= old
