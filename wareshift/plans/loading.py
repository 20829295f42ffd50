"""Checked loading: validate raw rows, split them into accepted and rejected.

Each loader returns a ``LoadResult``: the accepted table in its declared
types, and the rejected raw rows with the sorted list of rules they failed
(``reasons``).  Rules are named after what failed:

``not_null``, ``type`` (value does not fit the declared type), ``positive``,
``non_blank``, ``too_long``, ``duplicate_key``, ``unique_name``,
``salary_range``, ``birth_date``, ``min_age``, ``hire_date``,
``position_missing``, ``warehouse_missing``, ``product_missing``,
``employee_missing``, ``shift_missing``, ``quantity_range``, ``delete_restrict``,
``op``, ``duration``, ``overlap`` and ``rest``.

Shifts and assignments are admitted in ascending ``batch_id``: a row is
judged against everything accepted from earlier batches and against the
other rows of its own batch.  The order dependence is solved on the graph of
conflicting rows (``operators.resolve_in_batch_order``) instead of one job
per batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareshift.functions import age_years, fold, is_blank, minute_of, parse_ymd, ts_of_minute
from wareshift.operators import latest_per_key, meeting_pairs, resolve_in_batch_order
from wareshift.plans.roster import MIN_REST
from wareshift.session import ensure_checkpoint_dir, cut_lineage_sized

OVERLAP_CODE = 51001
REST_CODE = 51002
Resolution = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass
class LoadResult:
    accepted: DataFrame
    rejected: DataFrame


def reasons_of(*flags: tuple[str, Column]) -> Column:
    """Sorted distinct names of the flags that are true."""
    hits = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in flags])
    return F.array_sort(F.array_distinct(F.filter(hits, lambda x: x.isNotNull())))


def _split(df: DataFrame, reasons: Column, accepted_cols: list[Column], raw_cols: list[str]) -> LoadResult:
    judged = df.withColumn("reasons", reasons)
    ok = F.size("reasons") == 0
    return LoadResult(judged.where(ok).select(*accepted_cols),
                      judged.where(~ok).select(*raw_cols, "reasons"))


def _key_counts(df: DataFrame, key: str) -> DataFrame:
    return (df.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias(f"_{key}_rows")))


def _shared_names(df: DataFrame, col: str) -> DataFrame:
    return (df.where(F.col(col).isNotNull()).groupBy(fold(col).alias("_folded"))
              .agg(F.count(F.lit(1)).alias("_name_rows")))


def _with_counts(df: DataFrame, key: str, name_col: str | None = None) -> DataFrame:
    out = df.join(_key_counts(df, key), key, "left")
    if name_col:
        out = (out.withColumn("_folded", fold(name_col))
                  .join(_shared_names(df, name_col), "_folded", "left"))
    return out


def _member(df: DataFrame, keys: DataFrame, col: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``col`` is among ``keys[col]``."""
    present = keys.select(col).where(F.col(col).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return df.join(present, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _fits(c: str, precision: int) -> Column:
    return F.round(F.col(c), 2).try_cast(f"decimal({precision},2)")


# ---------------------------------------------------------------- reference tables

def load_products(product: DataFrame) -> LoadResult:
    raw = product.columns
    df = _with_counts(product, "product_id", "product_name")
    measures = [("weight", 7), ("length", 5), ("height", 5), ("width", 5)]
    flags = [("not_null", F.col("product_id").isNull() | F.col("product_name").isNull()
              | F.col("weight").isNull() | F.col("length").isNull() | F.col("height").isNull()
              | F.col("width").isNull()),
             ("duplicate_key", F.col("_product_id_rows") > 1),
             ("non_blank", is_blank("product_name")),
             ("too_long", F.length("product_name") > 50),
             ("unique_name", F.col("_name_rows") > 1)]
    for c, p in measures:
        flags.append(("type", F.col(c).isNotNull() & _fits(c, p).isNull()))
        flags.append(("positive", F.round(F.col(c), 2) <= 0))
    accepted = [F.col("product_id"), F.col("product_name")] + [
        _fits(c, p).alias(c) for c, p in measures]
    return _split(df, reasons_of(*flags), accepted, raw)


def load_warehouses(warehouse: DataFrame) -> LoadResult:
    raw = warehouse.columns
    df = _with_counts(warehouse, "warehouse_id", "address")
    flags = [("not_null", F.col("warehouse_id").isNull() | F.col("address").isNull()),
             ("duplicate_key", F.col("_warehouse_id_rows") > 1),
             ("non_blank", is_blank("address")),
             ("too_long", F.length("address") > 255),
             ("unique_name", F.col("_name_rows") > 1)]
    return _split(df, reasons_of(*flags), [F.col("warehouse_id"), F.col("address")], raw)


def load_positions(job_position: DataFrame) -> LoadResult:
    raw = job_position.columns
    df = _with_counts(job_position, "position_id")
    flags = [("not_null", F.col("position_id").isNull()),
             ("duplicate_key", F.col("_position_id_rows") > 1),
             ("non_blank", is_blank("position_name")),
             ("too_long", F.length("position_name") > 50),
             ("salary_range", ~F.col("salary").between(10_000, 200_000))]
    accepted = [F.col("position_id"), F.col("position_name"),
                F.col("salary").cast("decimal(9,2)").alias("salary")]
    return _split(df, reasons_of(*flags), accepted, raw)


# ---------------------------------------------------------------- change feeds

EMPLOYEE_OUT = ["employee_id", "last_name", "first_name", "birth_date", "hire_date", "position_id", "changed_at"]


def load_employees(employee: DataFrame, positions: DataFrame, shift_assignment: DataFrame) -> LoadResult:
    """Validate each change row, fill missing hire dates, merge valid rows.

    The accepted table is the current employee table; valid rows superseded
    by a later valid change are neither accepted nor rejected.
    """
    raw = employee.columns
    df = _member(employee, positions, "position_id", "_pos_ok")
    referenced = shift_assignment.select("employee_id")
    df = _member(df, referenced, "employee_id", "_referenced")
    live = F.col("op").isin("I", "U")
    dead = F.col("op") == F.lit("D")
    born = parse_ymd("birth_date")
    as_of = F.to_date("changed_at")
    flags = [("op", ~F.coalesce(live | dead, F.lit(False))),
             ("not_null", F.col("employee_id").isNull()
              | (live & (F.col("last_name").isNull() | F.col("first_name").isNull()
                         | F.col("birth_date").isNull() | F.col("position_id").isNull()))),
             ("non_blank", live & (is_blank("last_name") | is_blank("first_name"))),
             ("too_long", live & ((F.length("last_name") > 50) | (F.length("first_name") > 50))),
             ("birth_date", live & F.col("birth_date").isNotNull() & born.isNull()),
             ("min_age", live & born.isNotNull() & (age_years(born, as_of) < 18)),
             ("hire_date", live & F.col("hire_date").isNotNull() & parse_ymd("hire_date").isNull()),
             ("position_missing", live & F.col("position_id").isNotNull() & ~F.col("_pos_ok")),
             ("delete_restrict", dead & F.col("_referenced"))]
    judged = df.withColumn("reasons", reasons_of(*flags))
    valid = judged.where(F.size("reasons") == 0).select(*raw)
    latest = latest_per_key(valid, ["employee_id"], ["changed_at", "batch_id"],
                            ["op", "last_name", "first_name", "birth_date", "hire_date", "position_id"])
    hire = F.coalesce(parse_ymd("hire_date"), F.to_date("changed_at"))
    current = (latest.where(F.col("op") != F.lit("D"))
                     .select("employee_id", "last_name", "first_name",
                             parse_ymd("birth_date").alias("birth_date"), hire.alias("hire_date"),
                             "position_id", "changed_at"))
    rejected = judged.where(F.size("reasons") > 0).select(*raw, "reasons")
    return LoadResult(current, rejected)


def stock_judgements(stock: DataFrame, warehouses: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows with the reasons they fail (empty when valid)."""
    df = _member(stock, warehouses, "warehouse_id", "_wh_ok")
    df = _member(df, products, "product_id", "_pr_ok")
    live = F.col("op").isin("I", "U")
    dead = F.col("op") == F.lit("D")
    ids_set = F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull()
    flags = [("op", ~F.coalesce(live | dead, F.lit(False))),
             ("not_null", ~ids_set | (live & F.col("quantity").isNull())),
             ("warehouse_missing", live & F.col("warehouse_id").isNotNull() & ~F.col("_wh_ok")),
             ("product_missing", live & F.col("product_id").isNotNull() & ~F.col("_pr_ok")),
             ("quantity_range", live & ~F.col("quantity").between(0, 32_767))]
    return df.withColumn("reasons", reasons_of(*flags)).select(*stock.columns, "reasons")


def load_stock(stock: DataFrame, warehouses: DataFrame, products: DataFrame) -> LoadResult:
    """Validate counts, merge valid counts and deletes into current stock per pair."""
    judged = stock_judgements(stock, warehouses, products)
    valid = judged.where(F.size("reasons") == 0).select(*stock.columns)
    latest = latest_per_key(valid, ["warehouse_id", "product_id"], ["counted_at", "batch_id"], ["op", "quantity"])
    current = (latest.where(F.col("op") != F.lit("D"))
                     .select("warehouse_id", "product_id", F.col("quantity").cast("smallint").alias("quantity"),
                             "counted_at"))
    return LoadResult(current, judged.where(F.size("reasons") > 0))


# ---------------------------------------------------------------- shifts, admitted in batch order

SHIFT_NODE = ["shift_id", "batch_id", "lo", "hi", "warehouse_id"]
SHIFT_OUT = ["shift_id", "begin_ts", "end_ts", "warehouse_id", "batch_id"]


def _shift_rows(work_shift: DataFrame) -> DataFrame:
    lo, hi = minute_of("begin_ts"), minute_of("end_ts")
    return (work_shift.select("shift_id", lo.alias("lo"), hi.alias("hi"), "warehouse_id", "batch_id")
                      .distinct()
                      .withColumn("begin_ts", ts_of_minute("lo"))
                      .withColumn("end_ts", ts_of_minute("hi")))


def _earlier_meeting(rows: DataFrame, others: DataFrame, flag: str) -> DataFrame:
    """Flag rows whose interval meets a row of ``others`` from an earlier batch at the same warehouse."""
    a = rows.where(F.col("lo").isNotNull() & F.col("hi").isNotNull() & F.col("warehouse_id").isNotNull()).select(
        *SHIFT_NODE)
    b = others.select("warehouse_id", F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"),
                      F.col("batch_id").alias("o_batch"))
    # Of a mistyped shift that lasts for years, only the part within the others' time span matters.
    extent = b.agg(F.min("o_lo").alias("_from"), F.max("o_hi").alias("_to"))
    a = (a.crossJoin(F.broadcast(extent)).withColumn("_lo", F.greatest("lo", "_from"))
          .withColumn("_hi", F.least("hi", "_to")).where("lo <= hi").drop("_from", "_to"))
    hits = (meeting_pairs(a, b, ["warehouse_id"], ("_lo", "_hi"), ("o_lo", "o_hi"))
            .where(F.col("o_batch") < F.col("batch_id"))
            .select(*SHIFT_NODE).distinct().withColumn(flag, F.lit(True)))
    return rows.join(hits, SHIFT_NODE, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _earlier_same_key(rows: DataFrame, others: DataFrame, keys: list[str], node: list[str], flag: str) -> DataFrame:
    b = others.select(*keys, F.col("batch_id").alias("o_batch"))
    hits = (rows.select(*node).join(b, keys).where(F.col("o_batch") < F.col("batch_id"))
                .select(*node).distinct().withColumn(flag, F.lit(True)))
    return rows.join(hits, node, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _span(rows: DataFrame) -> tuple[int | None, int | None]:
    """Least begin and greatest end minute of the incoming rows that have both (one small aggregate)."""
    lo, hi = rows.where("lo is not null and hi is not null").agg(F.min("lo"), F.max("hi")).first()
    return lo, hi


def _within_span(history: DataFrame, rows: DataFrame, pad_minutes: int) -> DataFrame:
    """History shifts that can meet an incoming row: those inside the incoming
    time span (padded).  The bounds are literals on the stored timestamps, so
    Parquet statistics skip the row groups of other periods."""
    lo, hi = _span(rows)
    if lo is None:
        return history.limit(0)
    return history.where((F.col("begin_ts") <= ts_of_minute(F.lit(hi + pad_minutes)))
                         & (F.col("end_ts") >= ts_of_minute(F.lit(lo - pad_minutes))))


def _minutes_within_span(times: DataFrame, rows: DataFrame, pad_minutes: int) -> DataFrame:
    lo, hi = _span(rows)
    if lo is None:
        return times.limit(0)
    return times.where((F.col("lo") <= F.lit(hi + pad_minutes)) & (F.col("hi") >= F.lit(lo - pad_minutes)))


def judge_shifts(work_shift: DataFrame, warehouses: DataFrame, history: DataFrame | None = None,
                 resolve: Resolution = resolve_in_batch_order) -> DataFrame:
    """Judge every distinct shift row, batch by batch.

    ``history``: shifts accepted before (``shift_id, begin_ts, end_ts,
    warehouse_id, batch_id``), all from batches earlier than the incoming
    rows they block.  ``resolve`` settles the conflicts, row by row or for
    whole batches.  Returns the rows with rounded times, ``accepted`` (no rule
    broken) and ``reasons``.
    """
    ensure_checkpoint_dir(work_shift.sparkSession)
    warehouses = warehouses.select("warehouse_id").distinct()
    rows = _shift_rows(work_shift)
    rows = _member(rows, warehouses, "warehouse_id", "_wh_ok")
    same_batch = (rows.where(F.col("shift_id").isNotNull()).groupBy("shift_id", "batch_id")
                      .agg(F.count(F.lit(1)).alias("_versions")))
    rows = rows.join(same_batch, ["shift_id", "batch_id"], "left")
    if history is not None:
        near = _within_span(history, rows, pad_minutes=1)
        hist = near.select("shift_id", minute_of("begin_ts").alias("lo"), minute_of("end_ts").alias("hi"),
                           "warehouse_id", "batch_id")
        rows = _earlier_meeting(rows, hist, "_hist_overlap")
        rows = _earlier_same_key(rows, history.select("shift_id", "batch_id"), ["shift_id"], SHIFT_NODE,
                                 "_hist_dup")
    else:
        rows = rows.withColumn("_hist_overlap", F.lit(False)).withColumn("_hist_dup", F.lit(False))
    minutes = F.col("hi") - F.col("lo")
    static = [("not_null", F.col("shift_id").isNull() | F.col("lo").isNull() | F.col("hi").isNull()
               | F.col("warehouse_id").isNull()),
              ("duration", ~minutes.between(480, 1440)),
              ("warehouse_missing", F.col("warehouse_id").isNotNull() & ~F.col("_wh_ok")),
              ("duplicate_key", (F.col("_versions") > 1) | F.col("_hist_dup")),
              ("overlap", F.col("_hist_overlap"))]
    rows = cut_lineage_sized(rows.withColumn("_static", reasons_of(*static)))

    ok = rows.where(F.size("_static") == 0).select(*SHIFT_NODE)
    node = F.struct(*[F.col(c) for c in SHIFT_NODE])
    a = ok.select(node.alias("node"), "warehouse_id", "lo", "hi", "shift_id")
    b = ok.select(node.alias("other"), "warehouse_id", F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"))
    overlap_edges = (meeting_pairs(a, b, ["warehouse_id"], ("lo", "hi"), ("o_lo", "o_hi"))
                     .select("node", "other").where(F.col("node") != F.col("other")))
    dup_edges = (ok.select(node.alias("node"), "shift_id")
                   .join(ok.select(node.alias("other"), "shift_id"), "shift_id")
                   .where(F.col("node.batch_id") != F.col("other.batch_id")).select("node", "other"))
    edges = cut_lineage_sized(overlap_edges.withColumn("kind", F.lit("overlap"))
                        .unionByName(dup_edges.withColumn("kind", F.lit("duplicate_key"))))
    nodes = rows.select(node.alias("node"), F.col("batch_id").alias("batch"), (F.size("_static") == 0).alias("ok"))
    status = resolve(nodes, edges.select("node", "other"))
    flags = _edge_reasons(edges, status, "overlap")
    decided = (status.join(flags, "node", "left")
                     .select(*[F.col("node")[c].alias(c) for c in SHIFT_NODE], "accepted", "_edge_reasons"))
    good = rows.where(F.size("_static") == 0).join(decided.drop("accepted"), SHIFT_NODE).withColumn(
        "reasons", F.coalesce(F.col("_edge_reasons"), F.array().cast("array<string>")))

    accepted = decided.where("accepted").select(*SHIFT_NODE)
    bad = rows.where(F.size("_static") > 0)
    bad = _earlier_meeting(bad, accepted, "_inc_overlap")
    bad = _earlier_same_key(bad, accepted, ["shift_id"], SHIFT_NODE, "_inc_dup")
    bad = bad.withColumn("reasons", F.array_sort(F.array_distinct(F.concat(
        F.col("_static"), reasons_of(("overlap", F.col("_inc_overlap")), ("duplicate_key", F.col("_inc_dup")))))))
    cols = [*SHIFT_OUT, "lo", "hi", "reasons"]
    judged = good.select(*cols).unionByName(bad.select(*cols))
    return judged.select(*SHIFT_OUT, "lo", "hi", (F.size("reasons") == 0).alias("accepted"), "reasons")


def _edge_reasons(edges: DataFrame, status: DataFrame, batch_rule: str) -> DataFrame:
    """Reasons a row passing its own rules was rejected, read off its conflict edges.

    An edge to an accepted row of an earlier batch rejects for the edge's
    rule; an edge of ``batch_rule`` to a row of the same batch that also got
    past the earlier batches rejects both.
    """
    me = status.select("node", F.col("pre").alias("_pre"))
    other = status.select(F.col("node").alias("other"), F.col("pre").alias("_o_pre"),
                          F.col("accepted").alias("_o_acc"))
    e = edges.join(me, "node").join(other, "other")
    earlier = F.col("other.batch_id") < F.col("node.batch_id")
    same = F.col("other.batch_id") == F.col("node.batch_id")
    hit = (F.when(earlier & F.col("_o_acc"), F.col("kind"))
            .when(same & (F.col("kind") == batch_rule) & F.col("_pre") & F.col("_o_pre"), F.col("kind")))
    return (e.where(hit.isNotNull()).groupBy("node")
             .agg(F.array_sort(F.collect_set(hit)).alias("_edge_reasons")))


def load_shifts(work_shift: DataFrame, warehouses: DataFrame) -> LoadResult:
    judged = cut_lineage_sized(judge_shifts(work_shift, warehouses))
    return shift_result(judged)


def shift_result(judged: DataFrame) -> LoadResult:
    code = F.when(F.array_contains("reasons", "overlap"), F.lit(OVERLAP_CODE))
    return LoadResult(judged.where(F.col("accepted")).select(*SHIFT_OUT),
                      judged.where(~F.col("accepted")).select(*SHIFT_OUT, "reasons", code.alias("code")))


# ---------------------------------------------------------------- assignments, admitted in batch order

ASSIGN_NODE = ["employee_id", "shift_id", "batch_id"]


def _earlier_close(rows: DataFrame, others: DataFrame, flag: str, min_rest: int) -> DataFrame:
    """Flag rows whose shift is too close to an earlier-batch row of the same employee."""
    a = rows.where(F.col("lo").isNotNull() & F.col("employee_id").isNotNull()).select(*ASSIGN_NODE, "lo", "hi")
    b = others.select("employee_id", F.col("shift_id").alias("o_shift"), F.col("lo").alias("o_lo"),
                      F.col("hi").alias("o_hi"), F.col("batch_id").alias("o_batch"))
    pad = min_rest - 1
    a = a.withColumn("_pad_hi", F.col("hi") + F.lit(pad))
    b = b.withColumn("_o_pad_hi", F.col("o_hi") + F.lit(pad))
    rest = F.greatest(F.col("o_lo") - F.col("hi"), F.col("lo") - F.col("o_hi"))
    hits = (meeting_pairs(a, b, ["employee_id"], ("lo", "_pad_hi"), ("o_lo", "_o_pad_hi"))
            .where((F.col("o_batch") < F.col("batch_id")) & (F.col("o_shift") != F.col("shift_id"))
                   & (rest < F.lit(min_rest)))
            .select(*ASSIGN_NODE).distinct().withColumn(flag, F.lit(True)))
    return rows.join(hits, ASSIGN_NODE, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def judge_assignments(shift_assignment: DataFrame, employees: DataFrame, shifts: DataFrame,
                      history: DataFrame | None = None, min_rest: int = MIN_REST,
                      resolve: Resolution = resolve_in_batch_order) -> DataFrame:
    """Judge every distinct (employee, shift, batch) row, batch by batch.

    ``employees``: accepted employees; ``shifts``: accepted shifts with
    their times; ``history``: assignments accepted before the incoming
    batches (``employee_id, shift_id, batch_id``); ``resolve``: as in ``judge_shifts``.
    """
    ensure_checkpoint_dir(shift_assignment.sparkSession)
    employees = employees.select("employee_id").distinct()
    times = cut_lineage_sized(shifts.select("shift_id", minute_of("begin_ts").alias("lo"),
                                      minute_of("end_ts").alias("hi")))
    rows = shift_assignment.select(*ASSIGN_NODE).distinct()
    rows = _member(rows, employees, "employee_id", "_emp_ok")
    rows = rows.join(times, "shift_id", "left")
    if history is not None:
        held = history.select("employee_id", "shift_id", "batch_id")
        rows = _earlier_same_key(rows, held, ["employee_id", "shift_id"], ASSIGN_NODE, "_hist_dup")
        near_times = _minutes_within_span(times, rows, pad_minutes=min_rest + 1)
        rows = _earlier_close(rows, held.join(near_times, "shift_id"), "_hist_rest", min_rest)
    else:
        rows = rows.withColumn("_hist_dup", F.lit(False)).withColumn("_hist_rest", F.lit(False))
    static = [("not_null", F.col("employee_id").isNull() | F.col("shift_id").isNull()),
              ("employee_missing", F.col("employee_id").isNotNull() & ~F.col("_emp_ok")),
              ("shift_missing", F.col("shift_id").isNotNull() & F.col("lo").isNull()),
              ("duplicate_key", F.col("_hist_dup")),
              ("rest", F.col("_hist_rest"))]
    rows = cut_lineage_sized(rows.withColumn("_static", reasons_of(*static)))

    ok = rows.where(F.size("_static") == 0).select(*ASSIGN_NODE, "lo", "hi")
    node = F.struct(*[F.col(c) for c in ASSIGN_NODE])
    mine = ok.select(node.alias("node"), "employee_id", "shift_id", "lo", "hi")
    held = ok.select(node.alias("other"), "employee_id", F.col("shift_id").alias("other_shift_id"),
                     F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"))
    pad = min_rest - 1
    rest_edges = (meeting_pairs(mine.withColumn("_pad_hi", F.col("hi") + F.lit(pad)),
                                held.withColumn("_o_pad_hi", F.col("o_hi") + F.lit(pad)),
                                ["employee_id"], ("lo", "_pad_hi"), ("o_lo", "_o_pad_hi"))
                  .where((F.col("shift_id") != F.col("other_shift_id"))
                         & (F.greatest(F.col("o_lo") - F.col("hi"), F.col("lo") - F.col("o_hi")) < F.lit(min_rest)))
                  .select("node", "other"))
    dup_edges = (ok.select(node.alias("node"), "employee_id", "shift_id")
                   .join(ok.select(node.alias("other"), "employee_id", "shift_id"), ["employee_id", "shift_id"])
                   .where(F.col("node.batch_id") != F.col("other.batch_id")).select("node", "other"))
    edges = cut_lineage_sized(rest_edges.withColumn("kind", F.lit("rest"))
                        .unionByName(dup_edges.withColumn("kind", F.lit("duplicate_key"))))
    nodes = rows.select(node.alias("node"), F.col("batch_id").alias("batch"), (F.size("_static") == 0).alias("ok"))
    status = resolve(nodes, edges.select("node", "other"))
    flags = _edge_reasons(edges, status, "rest")
    decided = (status.join(flags, "node", "left")
                     .select(*[F.col("node")[c].alias(c) for c in ASSIGN_NODE], "accepted", "_edge_reasons"))
    good = rows.where(F.size("_static") == 0).join(decided.drop("accepted"), ASSIGN_NODE).withColumn(
        "reasons", F.coalesce(F.col("_edge_reasons"), F.array().cast("array<string>")))

    accepted = (decided.where("accepted")
                       .select(*ASSIGN_NODE).join(times, "shift_id"))
    bad = rows.where(F.size("_static") > 0)
    bad = _earlier_same_key(bad, accepted, ["employee_id", "shift_id"], ASSIGN_NODE, "_inc_dup")
    bad = _earlier_close(bad, accepted, "_inc_rest", min_rest)
    bad = bad.withColumn("reasons", F.array_sort(F.array_distinct(F.concat(
        F.col("_static"), reasons_of(("rest", F.col("_inc_rest")), ("duplicate_key", F.col("_inc_dup")))))))
    cols = [*ASSIGN_NODE, "reasons"]
    judged = good.select(*cols).unionByName(bad.select(*cols))
    return judged.select(*ASSIGN_NODE, (F.size("reasons") == 0).alias("accepted"), "reasons")


def assignment_result(judged: DataFrame) -> LoadResult:
    code = F.when(F.array_contains("reasons", "rest"), F.lit(REST_CODE))
    return LoadResult(judged.where(F.col("accepted")).select(*ASSIGN_NODE),
                      judged.where(~F.col("accepted")).select(*ASSIGN_NODE, "reasons", code.alias("code")))


def load_assignments(shift_assignment: DataFrame, employees: DataFrame, shifts: DataFrame) -> LoadResult:
    return assignment_result(cut_lineage_sized(judge_assignments(shift_assignment, employees, shifts)))


# ---------------------------------------------------------------- reports over loads

def admission_batch_report(shift_judged: DataFrame, assignment_judged: DataFrame) -> DataFrame:
    def per_batch(df: DataFrame, table: str, reason: str) -> DataFrame:
        return (df.groupBy("batch_id").agg(
                    F.count(F.lit(1)).alias("incoming"),
                    F.sum(F.col("accepted").cast("bigint")).alias("accepted"),
                    F.sum((~F.col("accepted")).cast("bigint")).alias("rejected"),
                    F.sum(F.array_contains("reasons", reason).cast("bigint")).alias("overlap_or_rest"))
                  .select(F.lit(table).alias("table_name"), "batch_id", "incoming", "accepted", "rejected",
                          "overlap_or_rest"))
    shifts = shift_judged.select(*SHIFT_OUT, "accepted", "reasons").distinct()
    return per_batch(shifts, "work_shift", "overlap").unionByName(
        per_batch(assignment_judged, "shift_assignment", "rest"))


def whole_batch_report(judged: DataFrame, table: str, rule: str, code: int) -> DataFrame:
    """Per load batch admitted as one statement: rows, rows that break a rule, rows written, error code."""
    broken = F.count(F.when(~F.col("accepted"), 1))
    return (judged.groupBy("batch_id")
                  .agg(F.count(F.lit(1)).alias("incoming"), broken.alias("rejected"),
                       F.max(F.when(F.array_contains("reasons", rule), F.lit(code))).alias("code"))
                  .select(F.lit(table).alias("table_name"), "batch_id", "incoming", "rejected",
                          F.when(F.col("rejected") == 0, F.col("incoming")).otherwise(F.lit(0)).alias("written"),
                          "code"))


def late_arrivals(stock: DataFrame, employee: DataFrame, work_shift: DataFrame) -> DataFrame:
    """Per table and load batch: distinct rows, those delivered after their event, most days late."""
    from wareshift.functions import date_of_batch

    def per_batch(df: DataFrame, table: str, event: str) -> DataFrame:
        rows = df.distinct()
        late_days = F.datediff(date_of_batch("batch_id"), F.to_date(event))
        late = F.coalesce(late_days > 0, F.lit(False))
        return (rows.groupBy("batch_id").agg(
                    F.count(F.lit(1)).alias("rows"),
                    F.sum(late.cast("bigint")).alias("late"),
                    F.max(F.when(late, late_days).otherwise(F.lit(0))).alias("max_days_late"))
                  .select(F.lit(table).alias("table_name"), "batch_id", "rows", "late",
                          F.col("max_days_late").cast("int")))
    return (per_batch(stock, "stock", "counted_at")
            .unionByName(per_batch(employee, "employee", "changed_at"))
            .unionByName(per_batch(work_shift, "work_shift", "end_ts")))
