"""Integrity rules of the stock and staff tables, as validation queries.

A rule fails only when its predicate is FALSE; NULL values pass every rule
except ``not_null``.  Violations are reported as ``(table_name, column_name,
row_key)`` with a text key naming the raw row (see ``functions.keys``).

Row rules are declared once per table in ``row_rules``.  A single check
selects one rule; the audit evaluates all rules of a table in one pass over
it (one scan, an ``array`` of failures exploded), and adds the rules that
need other rows: repeated keys, repeated names, missing references and
deletions still referenced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareshift.functions import age_years, fold, is_blank, is_exact_ymd, minute_of, parse_ymd, row_key
from wareshift.plans.staff import current_employees

SALARY_MIN, SALARY_MAX = 10_000, 200_000
MIN_AGE = 18
NAME_MAX, ADDRESS_MAX = 50, 255
SMALLINT_MIN, SMALLINT_MAX = -32_768, 32_767


@dataclass(frozen=True)
class RowRule:
    rule: str
    column: str | None
    fails: Column
    value: Column | None = None


def _live(op_col: str = "op") -> Column:
    return F.col(op_col).isin("I", "U")


def _deleted(op_col: str = "op") -> Column:
    return F.col(op_col) == F.lit("D")


def _null(c: str, when: Column | None = None) -> Column:
    cond = F.col(c).isNull()
    return cond if when is None else (when & cond)


def _not_positive(c: str) -> Column:
    return F.round(F.col(c), 2) <= 0


def _rounded_minutes() -> Column:
    return minute_of("end_ts") - minute_of("begin_ts")


def row_rules(table: str) -> list[RowRule]:
    """The row-level rules of ``table``, in report order."""
    if table == "product":
        cols = ["product_id", "product_name", "weight", "length", "height", "width"]
        return ([RowRule("check_not_null", c, _null(c)) for c in cols]
                + [RowRule("check_positive", c, _not_positive(c)) for c in cols[2:]]
                + [RowRule("check_non_blank", "product_name", is_blank("product_name"))])
    if table == "warehouse":
        return [RowRule("check_not_null", "warehouse_id", _null("warehouse_id")),
                RowRule("check_not_null", "address", _null("address")),
                RowRule("check_non_blank", "address", is_blank("address"))]
    if table == "stock":
        return ([RowRule("check_not_null", c, _null(c, _live() | _deleted()))
                 for c in ["warehouse_id", "product_id"]]
                + [RowRule("check_not_null", "quantity", _null("quantity", _live())),
                   RowRule("check_non_negative", "quantity", _live() & (F.col("quantity") < 0),
                           F.col("quantity").cast("int"))])
    if table == "job_position":
        outside = ~F.col("salary").between(SALARY_MIN, SALARY_MAX)
        return [RowRule("check_not_null", "position_id", _null("position_id")),
                RowRule("check_non_blank", "position_name", is_blank("position_name")),
                RowRule("check_salary_range", "salary", outside, F.col("salary"))]
    if table == "employee":
        required = ["employee_id", "last_name", "first_name", "birth_date", "position_id"]
        born = parse_ymd("birth_date")
        age = age_years(born, F.to_date("changed_at"))
        return ([RowRule("check_not_null", c, _null(c, _live())) for c in required]
                + [RowRule("check_not_null", "employee_id", _null("employee_id", _deleted()))]
                + [RowRule("check_non_blank", c, _live() & is_blank(c)) for c in ["last_name", "first_name"]]
                + [RowRule("check_min_age", "birth_date", _live() & born.isNotNull() & (age < MIN_AGE), age)])
    if table == "work_shift":
        minutes = _rounded_minutes()
        return ([RowRule("check_not_null", c, _null(c)) for c in ["shift_id", "begin_ts", "end_ts", "warehouse_id"]]
                + [RowRule("check_shift_duration", None, ~minutes.between(480, 1440), minutes.cast("bigint"))])
    if table == "shift_assignment":
        return [RowRule("check_not_null", c, _null(c)) for c in ["employee_id", "shift_id"]]
    return []


ROW_TABLES = ["product", "warehouse", "stock", "job_position", "employee", "work_shift", "shift_assignment"]


def row_check(tables: dict[str, DataFrame], rule_name: str, value_name: str | None = None) -> DataFrame:
    """All failures of one row rule, one pass over each table that declares it.

    Every column the rule applies to is tested in the same pass: the row's
    failures form an array that is exploded, so a table is read once however
    many of its columns the rule covers.
    """
    parts = []
    for table in ROW_TABLES:
        rules = [r for r in row_rules(table) if r.rule == rule_name]
        if table not in tables or not rules:
            continue
        df = tables[table]
        hits = F.array(*[F.when(r.fails, F.struct(
            F.lit(r.column).cast("string").alias("column_name"),
            *([r.value.alias("value")] if value_name else []))) for r in rules])
        exploded = df.select(row_key(table, df.schema).alias("row_key"), F.explode(hits).alias("_h"))
        cols = [F.lit(table).alias("table_name"), F.col("_h.column_name").alias("column_name"), "row_key"]
        if value_name:
            cols.append(F.col("_h.value").alias(value_name))
        parts.append(exploded.where(F.col("_h").isNotNull()).select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def row_rule_violations(df: DataFrame, table: str) -> DataFrame:
    """Every row-rule failure of one table from a single pass over it."""
    rules = row_rules(table)
    hits = F.array(*[F.when(r.fails, F.struct(F.lit(r.rule).alias("rule"),
                                                 F.lit(r.column).cast("string").alias("column_name")))
                     for r in rules])
    exploded = df.select(row_key(table, df.schema).alias("row_key"), F.explode(hits).alias("_h"))
    return (exploded.where(F.col("_h").isNotNull())
                    .select(F.lit(table).alias("table_name"), F.col("_h.rule").alias("rule"),
                            F.col("_h.column_name").alias("column_name"), "row_key"))


# ---------------------------------------------------------------- rules over sets of rows

PRIMARY_KEYS = {"product": ["product_id"], "warehouse": ["warehouse_id"],
                "job_position": ["position_id"], "work_shift": ["shift_id"],
                "shift_assignment": ["employee_id", "shift_id"]}


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more raw rows (identical repeats included)."""
    parts = []
    for table, key in PRIMARY_KEYS.items():
        df = tables[table]
        present = df
        for k in key:
            present = present.where(F.col(k).isNotNull())
        counted = present.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        text = F.concat_ws("|", *[F.col(k).cast("string") for k in key])
        parts.append(counted.select(F.lit(table).alias("table_name"),
                                    F.lit(None).cast("string").alias("column_name"),
                                    text.alias("row_key"), "rows"))
    return _union(parts)


UNIQUE_NAMES = {"product": "product_name", "warehouse": "address"}


def check_unique_names(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose name repeats another row's, ignoring case and trailing spaces."""
    parts = []
    for table, col in UNIQUE_NAMES.items():
        df = tables[table].where(F.col(col).isNotNull()).withColumn("_folded", fold(col))
        shared = df.groupBy("_folded").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        hits = df.join(shared.select("_folded"), "_folded", "left_semi")
        parts.append(hits.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                 row_key(table, df.schema).alias("row_key")))
    return _union(parts).distinct()


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """References whose parent row does not exist; NULL references pass."""
    stock, employee = tables["stock"], tables["employee"]
    links = [
        ("stock", stock.where(_live()), "warehouse_id", tables["warehouse"].select("warehouse_id")),
        ("stock", stock.where(_live()), "product_id", tables["product"].select("product_id")),
        ("employee", employee.where(_live()), "position_id", tables["job_position"].select("position_id")),
        ("work_shift", tables["work_shift"], "warehouse_id", tables["warehouse"].select("warehouse_id")),
        ("shift_assignment", tables["shift_assignment"], "shift_id", tables["work_shift"].select("shift_id")),
        ("shift_assignment", tables["shift_assignment"], "employee_id",
         current_employees(employee).select("employee_id")),
    ]
    parts = []
    for table, child, col, parent in links:
        orphans = (child.where(F.col(col).isNotNull())
                        .join(parent.where(F.col(col).isNotNull()).distinct(), col, "left_anti"))
        parts.append(orphans.select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                                    row_key(table, child.schema).alias("row_key"),
                                    F.col(col).alias("missing_id")))
    return _union(parts).distinct()


def check_delete_restrict(employee: DataFrame, shift_assignment: DataFrame) -> DataFrame:
    """Employee deletions refused because assignments still name the employee."""
    held = (shift_assignment.where(F.col("employee_id").isNotNull())
                            .groupBy("employee_id")
                            .agg(F.countDistinct("shift_id").alias("assignments")))
    gone = employee.where(_deleted() & F.col("employee_id").isNotNull())
    return (gone.join(held, "employee_id")
                .select(F.lit("employee").alias("table_name"), F.lit(None).cast("string").alias("column_name"),
                        row_key("employee", employee.schema).alias("row_key"), "assignments")
                .distinct())


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violation of every rule: (table_name, rule, column_name, row_key)."""
    parts = [row_rule_violations(tables[t], t) for t in ROW_TABLES]
    named = [("check_primary_key", check_primary_key(tables)),
             ("check_unique_names", check_unique_names(tables)),
             ("check_foreign_keys", check_foreign_keys(tables)),
             ("check_delete_restrict", check_delete_restrict(tables["employee"], tables["shift_assignment"]))]
    for rule, df in named:
        parts.append(df.select("table_name", F.lit(rule).alias("rule"), "column_name", "row_key"))
    return _union(parts).distinct()


# ---------------------------------------------------------------- conversion to declared types

def _fits_decimal(c: str, precision: int) -> Column:
    return F.round(F.col(c), 2).try_cast(f"decimal({precision},2)").isNotNull()


def type_conversion_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values that cannot be converted to the declared column types."""
    def too_long(c: str, n: int) -> Column:
        return F.length(F.col(c)) > n

    specs = {
        "product": [("weight", ~_fits_decimal("weight", 7)), ("length", ~_fits_decimal("length", 5)),
                    ("height", ~_fits_decimal("height", 5)), ("width", ~_fits_decimal("width", 5)),
                    ("product_name", too_long("product_name", NAME_MAX))],
        "warehouse": [("address", too_long("address", ADDRESS_MAX))],
        "job_position": [("position_name", too_long("position_name", NAME_MAX)),
                         ("salary", ~_fits_decimal("salary", 9))],
        "stock": [("quantity", _live() & ~F.col("quantity").between(SMALLINT_MIN, SMALLINT_MAX))],
        "employee": [("last_name", _live() & too_long("last_name", NAME_MAX)),
                     ("first_name", _live() & too_long("first_name", NAME_MAX)),
                     ("birth_date", _live() & F.col("birth_date").isNotNull() & ~is_exact_ymd("birth_date")),
                     ("hire_date", _live() & F.col("hire_date").isNotNull() & ~is_exact_ymd("hire_date"))],
    }
    parts = []
    for table, checks in specs.items():
        df = tables[table]
        for col, fails in checks:
            parts.append(df.where(F.col(col).isNotNull() & fails).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                row_key(table, df.schema).alias("row_key"), F.col(col).cast("string").alias("raw_value")))
    return _union(parts).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
