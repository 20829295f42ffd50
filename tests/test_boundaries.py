"""Hand-worked results on a small made-up warehouse business, and boundary cases
of every rule in both modes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wareshift.plans import access as ac
from wareshift.plans import integrity as ig
from wareshift.plans import inventory as inv
from wareshift.plans import loading as ld
from wareshift.plans import roster as ro
from wareshift.plans import staff as st
from wareshift.plans.changes import apply_deletes
from wareshift.sources.raw import RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def make(spark, table: str, rows: list[dict]):
    cols = RAW_SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], RAW_SCHEMAS[table])


# ---------------------------------------------------------------- two sites, four products, five people

HELD = {11: {1: 6}, 12: {1: 2, 2: 5}, 13: {}, 14: {2: 40}}
#: shift: warehouse, begin, end, crew
ROTA = {1: (1, "2021-06-07 06:00", "2021-06-07 16:00", [1, 2]), 2: (1, "2021-06-08 07:00", "2021-06-08 17:00", [1, 3]),
        3: (2, "2021-06-07 20:00", "2021-06-08 05:00", [4]), 4: (2, "2021-06-09 08:00", "2021-06-09 18:00", [4, 2])}


@pytest.fixture(scope="module")
def business(spark):
    names = {11: "Ящик малый", 12: "Ladder", 13: "Tarpaulin", 14: "Rope"}
    product = make(spark, "product", [dict(product_id=i, product_name=n, weight=Decimal(2), length=Decimal(5),
                                           height=Decimal(6), width=Decimal(7)) for i, n in names.items()])
    warehouse = make(spark, "warehouse", [dict(warehouse_id=1, address="Mill Lane"), dict(warehouse_id=2, address="Dock 4")])
    stock = make(spark, "stock", [dict(warehouse_id=w, product_id=p, quantity=q, op="I",
                                       counted_at=ts("2021-06-01 12:00"), batch_id=20210601)
                                  for p, per in HELD.items() for w, q in per.items()])
    shifts = make(spark, "work_shift", [dict(shift_id=s, begin_ts=ts(b), end_ts=ts(e), warehouse_id=w, batch_id=20210601)
                                        for s, (w, b, e, _) in ROTA.items()])
    assignment = make(spark, "shift_assignment", [dict(employee_id=p, shift_id=s, batch_id=20210601)
                                                  for s, (*_, crew) in ROTA.items() for p in crew])
    employee = make(spark, "employee", [dict(employee_id=e, last_name=f"Surname{e}", first_name="Kim",
                                             birth_date="1988.11.30", hire_date="2020.04.01", position_id=1, op="I",
                                             changed_at=ts("2021-01-04 10:00"), batch_id=20210104) for e in range(1, 6)])
    return dict(product=product, warehouse=warehouse, stock=stock, shifts=shifts, assignment=assignment,
                employee=employee)


def test_stock_reports(business):
    current = inv.current_stock(business["stock"])
    matrix = inv.stock_matrix(business["warehouse"], business["product"], current).collect()
    assert len(matrix) == 8 and sum(r.quantity == 0 for r in matrix) == 4 and sum(r.quantity for r in matrix) == 53
    totals = {r.product_id: r.total for r in inv.product_total(business["product"], current).collect()}
    assert totals == {11: 6, 12: 7, 13: None, 14: 40}
    labels = {r.product_id: r.label for r in inv.product_label(business["product"], current).collect()}
    assert labels[11] == "Ящик малый: 6" and labels[13] is None
    compat = {r.product_id: r.label for r in inv.product_label_compat(business["product"], current).collect()}
    assert compat[11] == "Ящик " and compat[13] is None


def test_roster(business):
    shifts = ro.valid_shifts(business["shifts"])
    current = st.current_employees(business["employee"])
    latest = {r.employee_id: r.last_end for r in ro.latest_shift(business["assignment"], shifts, current).collect()}
    assert {e: t for e, t in latest.items() if t} == {
        1: ts("2021-06-08 17:00"), 2: ts("2021-06-09 18:00"), 3: ts("2021-06-08 17:00"), 4: ts("2021-06-09 18:00")}
    worked = ro.employee_shifts(business["assignment"], shifts, current).collect()
    assert len(worked) == 7 and sum(r.employee_id == 1 for r in worked) == 2
    assert ro.shift_overlaps(shifts).count() == 0
    assert ro.rest_violations(business["assignment"], shifts).count() == 0
    rests = {r.employee_id: r.min_rest_minutes for r in ro.employee_min_rest(business["assignment"], shifts).collect()}
    assert {e: m for e, m in rests.items() if m is not None} == {1: 900, 2: 2400, 4: 1620}


# ---------------------------------------------------------------- overlap rule

STORED = ("2021-06-07 09:15", "2021-06-07 18:45")


def _overlap_case(spark, incoming: list[tuple[str, str, int]]):
    rows = [dict(shift_id=1, begin_ts=ts(STORED[0]), end_ts=ts(STORED[1]), warehouse_id=1, batch_id=1)]
    rows += [dict(shift_id=10 + i, begin_ts=ts(b), end_ts=ts(e), warehouse_id=w, batch_id=2)
             for i, (b, e, w) in enumerate(incoming)]
    shifts = ro.valid_shifts(make(spark, "work_shift", rows), with_batch=True)
    default = {r.shift_id for r in ro.shift_overlaps_incoming(shifts, 2).collect()}
    compat = {r.shift_id for r in ro.shift_overlaps_incoming(shifts, 2, compat=True).collect()}
    return default, compat


@pytest.mark.parametrize("incoming,default_rejects,compat_rejects", [
    ([("2021-06-07 18:45", "2021-06-08 02:45", 1)], {10}, {10}),
    ([("2021-06-07 18:46", "2021-06-08 02:46", 1)], set(), set()),
    ([("2021-06-07 09:45", "2021-06-07 17:45", 1)], {10}, {10}),
    ([("2021-06-07 09:00", "2021-06-07 19:00", 1)], {10}, set()),
    ([("2021-06-07 09:15", "2021-06-07 18:45", 2)], set(), set()),
    ([("2021-06-10 08:00", "2021-06-10 20:00", 1), ("2021-06-10 09:00", "2021-06-10 17:00", 1)], {10, 11}, {11}),
])
def test_overlap_boundaries(spark, incoming, default_rejects, compat_rejects):
    default, compat = _overlap_case(spark, incoming)
    assert default == default_rejects
    assert compat == compat_rejects


def test_two_new_shifts_one_inside_the_other_are_both_rejected_on_admission(spark):
    rows = [dict(shift_id=10, begin_ts=ts("2021-06-10 08:00"), end_ts=ts("2021-06-10 20:00"), warehouse_id=1, batch_id=2),
            dict(shift_id=11, begin_ts=ts("2021-06-10 09:00"), end_ts=ts("2021-06-10 17:00"), warehouse_id=1, batch_id=2)]
    judged = ld.judge_shifts(make(spark, "work_shift", rows), spark.createDataFrame([(1,)], "warehouse_id long"))
    assert {r.shift_id: r.reasons for r in judged.collect()} == {10: ["overlap"], 11: ["overlap"]}


# ---------------------------------------------------------------- rest rule

def _rest_case(spark, incoming: list[tuple[str, str, int]]):
    times = [dict(shift_id=1, begin_ts=ts(STORED[0]), end_ts=ts(STORED[1]), warehouse_id=1, batch_id=1)]
    times += [dict(shift_id=10 + i, begin_ts=ts(b), end_ts=ts(e), warehouse_id=w, batch_id=1)
              for i, (b, e, w) in enumerate(incoming)]
    shifts = ro.valid_shifts(make(spark, "work_shift", times))
    assign = [dict(employee_id=1, shift_id=1, batch_id=1)] + [
        dict(employee_id=1, shift_id=10 + i, batch_id=2) for i in range(len(incoming))]
    sa = make(spark, "shift_assignment", assign)
    default = {r.shift_id for r in ro.rest_violations_incoming(sa, shifts, 2).collect()}
    compat = {r.shift_id for r in ro.rest_violations_incoming(sa, shifts, 2, compat=True).collect()}
    return default, compat


@pytest.mark.parametrize("incoming,default_rejects,compat_rejects", [
    ([("2021-06-08 02:44", "2021-06-08 10:44", 1)], {10}, {10}),
    ([("2021-06-08 02:45", "2021-06-08 10:45", 1)], set(), set()),
    ([("2021-06-06 17:16", "2021-06-07 01:16", 1)], {10}, {10}),
    ([("2021-06-07 17:45", "2021-06-08 01:45", 1)], {10}, {10}),
    ([("2021-06-07 09:15", "2021-06-07 18:45", 2)], {10}, set()),
    ([("2021-06-14 08:00", "2021-06-14 16:00", 1), ("2021-06-14 16:30", "2021-06-15 00:30", 1)], {10, 11}, set()),
])
def test_rest_boundaries(spark, incoming, default_rejects, compat_rejects):
    default, compat = _rest_case(spark, incoming)
    assert default == default_rejects
    assert compat == compat_rejects


# ---------------------------------------------------------------- row rules

def _failing(df, table, rule):
    return {r.row_key for r in ig.row_check({table: df}, rule).collect()}


def test_positive_after_rounding(spark):
    values = {1: "0.01", 2: "0.005", 3: "0", 4: "0.004", 5: "-1"}
    df = make(spark, "product", [dict(product_id=k, product_name=f"p{k}", weight=Decimal(v), length=Decimal(1),
                                      height=Decimal(1), width=Decimal(1)) for k, v in values.items()])
    assert _failing(df, "product", "check_positive") == {"3", "4", "5"}


def test_non_blank(spark):
    df = make(spark, "job_position", [dict(position_id=1, position_name="a"), dict(position_id=2, position_name=None),
                                      dict(position_id=3, position_name=""), dict(position_id=4, position_name="   "),
                                      dict(position_id=5, position_name="\t")])
    assert _failing(df, "job_position", "check_non_blank") == {"3", "4"}


def test_quantity_and_salary_ranges(spark):
    stock = make(spark, "stock", [dict(warehouse_id=1, product_id=p, quantity=q, op="I",
                                       counted_at=ts("2020-01-01 00:00"), batch_id=1)
                                  for p, q in [(1, 0), (2, 32767), (3, -1), (4, 32768)]])
    assert _failing(stock, "stock", "check_non_negative") == {"1|3|2020-01-01 00:00:00"}
    conv = {r.row_key for r in ig.type_conversion_violations({"product": make(spark, "product", []),
            "warehouse": make(spark, "warehouse", []), "job_position": make(spark, "job_position", []),
            "employee": make(spark, "employee", []), "stock": stock}).collect()}
    assert conv == {"1|4|2020-01-01 00:00:00"}
    salaries = {1: "10000", 2: "200000", 3: None, 4: "9999.99", 5: "200000.01"}
    pos = make(spark, "job_position", [dict(position_id=k, position_name="x", salary=None if v is None else Decimal(v))
                                       for k, v in salaries.items()])
    assert _failing(pos, "job_position", "check_salary_range") == {"4", "5"}


@pytest.mark.parametrize("born,changed,fails", [
    ("2006.01.01", "2024-01-01 09:00", False), ("2006.01.02", "2024-01-01 09:00", True),
    ("2004.02.29", "2022-03-01 09:00", False), ("2004.02.29", "2022-02-28 09:00", True),
])
def test_min_age(spark, born, changed, fails):
    df = make(spark, "employee", [dict(employee_id=1, last_name="A", first_name="B", birth_date=born,
                                       position_id=1, op="I", changed_at=ts(changed), batch_id=1)])
    assert bool(_failing(df, "employee", "check_min_age")) == fails


def test_shift_duration(spark):
    lengths = {1: 480, 2: 1440, 3: 479, 4: 1441, 5: -60}
    base = ts("2021-06-07 08:00")
    df = make(spark, "work_shift", [dict(shift_id=k, begin_ts=base, end_ts=base + dt.timedelta(minutes=m),
                                         warehouse_id=1, batch_id=1) for k, m in lengths.items()])
    assert _failing(df, "work_shift", "check_shift_duration") == {"3", "4", "5"}


def test_unique_names_ignore_case_and_trailing_spaces(spark):
    df = make(spark, "product", [dict(product_id=1, product_name="desk"), dict(product_id=2, product_name="desks"),
                                 dict(product_id=3, product_name="Desk"), dict(product_id=4, product_name="desk ")])
    got = {r.row_key for r in ig.check_unique_names({"product": df, "warehouse": make(spark, "warehouse", [])}).collect()}
    assert got == {"1", "3", "4"}


def test_delete_restrict(spark, business):
    products = business["product"].select("product_id")
    keys = spark.createDataFrame([(11,), (13,)], "product_id long")
    remaining, refused = apply_deletes(products, keys, [(business["stock"], ["product_id"])], ["product_id"])
    assert [r.product_id for r in refused.collect()] == [11]
    assert sorted(r.product_id for r in remaining.collect()) == [11, 12, 14]


def test_hire_date_default(spark):
    df = make(spark, "employee", [dict(employee_id=1, hire_date=None, op="I", changed_at=ts("2021-05-06 10:00")),
                                  dict(employee_id=2, hire_date="2019.13.01", op="I", changed_at=ts("2021-05-06 10:00"))])
    got = {r.employee_id: (r.hire_date, r.defaulted) for r in st.fill_hire_dates(df).collect()}
    assert got == {1: (dt.date(2021, 5, 6), True), 2: (None, False)}


# ---------------------------------------------------------------- access verdicts

def test_access_boundaries(spark):
    members = spark.createDataFrame([("planner01", "roster_planner"), ("client001", "portal_client"),
                                     ("dir.morvin", "site_director")], "user_name string, role_name string")
    rules = spark.createDataFrame([
        ("roster_planner", "grant", "UPDATE", "staff", None, None),
        ("roster_planner", "deny", "UPDATE", "staff", "employee", "hire_date"),
        ("portal_client", "grant", "EXECUTE", "inventory", "product_total", None),
        ("site_director", "grant", "SELECT", "inventory", None, None)], RAW_SCHEMAS["access_rule"])
    objects = spark.createDataFrame([("staff", "employee", "table", "last_name"), ("staff", "employee", "table", "hire_date"),
                                     ("inventory", "product_total", "scalar_function", None)], RAW_SCHEMAS["db_object"])
    log = spark.createDataFrame([
        (1, ts("2020-01-01 10:00"), "planner01", "update", "staff", "employee", "last_name"),
        (2, ts("2020-01-01 10:01"), "planner01", " UPDATE", "staff", "employee", "hire_date"),
        (3, ts("2020-01-01 10:02"), "planner01", "UPDATE", "staff", "employee", None),
        (4, ts("2020-01-01 10:03"), "client001 ", "EXECUTE", "inventory", "product_total", None),
        (5, ts("2020-01-01 10:04"), "dir.morvin", "EXECUTE", "inventory", "product_total", None),
        (6, ts("2020-01-01 10:05"), "stranger", "EXECUTE", "inventory", "product_total", None),
        (7, ts("2020-01-01 10:06"), "client001", "SELECT", "inventory", "product_total", None)],
        RAW_SCHEMAS["access_log"])
    verdicts = {r.request_id: r.verdict for r in ac.audit_access(log, members, rules, objects).collect()}
    assert verdicts == {1: "allowed", 2: "denied", 3: "denied", 4: "allowed", 5: "no_grant", 6: "no_grant",
                        7: "no_grant"}


def test_names_compare_by_case_folding(spark):
    # made-up names that differ only by case, final sigma, sharp s and the like
    df = make(spark, "warehouse", [dict(warehouse_id=1, address="ΟΔΟΣ 5"), dict(warehouse_id=2, address="οδος 5"),
                                   dict(warehouse_id=3, address="Straße 1"), dict(warehouse_id=4, address="STRASSE 1"),
                                   dict(warehouse_id=5, address="Склад №1"), dict(warehouse_id=6, address="склад №1  "),
                                   dict(warehouse_id=7, address="ſet"), dict(warehouse_id=8, address="SET"),
                                   dict(warehouse_id=9, address="5 \u00b5m"), dict(warehouse_id=10, address="5 \u039cM"),
                                   dict(warehouse_id=11, address="oﬃce"), dict(warehouse_id=12, address="OFFICE"),
                                   dict(warehouse_id=13, address="kız"), dict(warehouse_id=14, address="kiz")])
    got = {r.row_key for r in ig.check_unique_names({"product": make(spark, "product", []), "warehouse": df}).collect()}
    assert got == {str(i) for i in range(1, 13)}


def test_shifts_without_end_or_ending_in_a_far_year_are_rejected(spark):
    stored = make(spark, "work_shift", [dict(shift_id=1, begin_ts=ts(STORED[0]), end_ts=ts(STORED[1]), warehouse_id=1, batch_id=1)])
    sites = spark.createDataFrame([(1,)], "warehouse_id long")
    for end, reasons in ((None, ["not_null"]), (ts("9999-12-31 00:00"), ["duration", "overlap"])):
        late = make(spark, "work_shift", [dict(shift_id=2, begin_ts=ts(STORED[0]), end_ts=end, warehouse_id=1, batch_id=2)])
        judged = ld.judge_shifts(late, sites, history=stored).collect()
        assert [(r.shift_id, r.accepted, r.reasons) for r in judged] == [(2, False, reasons)]
