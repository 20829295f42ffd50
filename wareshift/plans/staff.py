"""Employee records from the employee change feed.

Each change row carries a full image (``I`` hire, ``U`` update) or a leaver
mark (``D``).  The row with the latest ``changed_at`` per employee wins, ties
to the highest ``batch_id``; a winning ``D`` removes the employee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wareshift.functions import parse_ymd
from wareshift.operators import latest_per_key

EMPLOYEE_IMAGE = ["last_name", "first_name", "birth_date", "hire_date", "position_id"]


def current_employees(employee: DataFrame) -> DataFrame:
    """Present employees with the winning row's values as given (text dates)."""
    rows = employee.where(F.col("employee_id").isNotNull())
    latest = latest_per_key(rows, ["employee_id"], ["changed_at", "batch_id"], ["op"] + EMPLOYEE_IMAGE)
    return (latest.where(F.col("op") != F.lit("D"))
                  .select("employee_id", *EMPLOYEE_IMAGE, "changed_at"))


def fill_hire_dates(employee: DataFrame) -> DataFrame:
    """Hire date per I/U change, defaulting to the change date when omitted."""
    rows = (employee.where(F.col("op").isin("I", "U") & F.col("employee_id").isNotNull())
                    .select("employee_id", "changed_at", "hire_date").distinct())
    omitted = F.col("hire_date").isNull()
    hire = F.when(omitted, F.to_date("changed_at")).otherwise(parse_ymd("hire_date"))
    return rows.select("employee_id", "changed_at", hire.alias("hire_date"),
                       omitted.alias("defaulted"))


def headcount_by_position(current: DataFrame, job_position: DataFrame) -> DataFrame:
    """Headcount and monthly salary bill per position, listed or held."""
    counts = (current.where(F.col("position_id").isNotNull())
                     .groupBy("position_id").agg(F.count(F.lit(1)).alias("headcount")))
    pos = job_position.where(F.col("position_id").isNotNull()).select(
        "position_id", "position_name", "salary")
    joined = pos.join(counts, "position_id", "full")
    headcount = F.coalesce(F.col("headcount"), F.lit(0)).cast("bigint")
    payroll = (F.col("salary") * headcount.cast("decimal(10,0)")).cast("decimal(21,2)")
    return joined.select("position_id", "position_name", "salary",
                         headcount.alias("headcount"), payroll.alias("payroll"))


def _changes_in_order(employee: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Distinct changes and, per employee, the order in which they took effect.

    Ties are broken as in ``current_employees``, so the last change is the current record.
    """
    rows = (employee.where(F.col("employee_id").isNotNull())
                    .select("employee_id", "changed_at", "batch_id", "op", *EMPLOYEE_IMAGE).distinct())
    return rows, Window.partitionBy("employee_id").orderBy("changed_at", "batch_id", "op", *EMPLOYEE_IMAGE)


def employee_history(employee: DataFrame) -> DataFrame:
    """Each version of an employee's record with the span ``[valid_from, valid_to)`` in which it held.

    A change delivered late takes its place by the time it was made.  A leaver
    mark ends the version before it and starts none.
    """
    rows, in_order = _changes_in_order(employee)
    return (rows.withColumn("valid_to", F.lead("changed_at").over(in_order))
                .where(F.col("op").isin("I", "U"))
                .select("employee_id", F.col("changed_at").alias("valid_from"), "valid_to", *EMPLOYEE_IMAGE))


def worked_positions(employee: DataFrame, assigned: DataFrame) -> DataFrame:
    """Minutes per employee, month, warehouse and the position held when the shift began.

    ``assigned``: assignments with their shift's times.  Changes and shifts of
    an employee are put on one time line, and each shift takes the position of
    the last change before it: one sort instead of comparing every shift with
    every version.
    """
    rows, _ = _changes_in_order(employee)
    held = F.struct(F.when(F.col("op").isin("I", "U"), F.col("position_id")).alias("position_id"))
    changes = rows.select("employee_id", F.col("changed_at").alias("at"), "batch_id", "op", *EMPLOYEE_IMAGE,
                          held.alias("held"))
    shifts = assigned.select("employee_id", F.col("begin_ts").alias("at"), "warehouse_id", "minutes")
    line = (Window.partitionBy("employee_id")
                  .orderBy("at", F.col("minutes").isNotNull(), "batch_id", "op", *EMPLOYEE_IMAGE)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (changes.unionByName(shifts, allowMissingColumns=True)
                     .withColumn("held", F.last("held", ignorenulls=True).over(line))
                     .where(F.col("minutes").isNotNull()))
    return (placed.groupBy("warehouse_id", F.trunc(F.to_date("at"), "month").alias("month"),
                           F.col("held.position_id").alias("position_id"), "employee_id")
                  .agg(F.sum("minutes").alias("minutes")))


def position_monthly_minutes(employee: DataFrame, assigned: DataFrame) -> DataFrame:
    """People and minutes worked per warehouse, month and position (see ``worked_positions``)."""
    return (worked_positions(employee, assigned).groupBy("warehouse_id", "month", "position_id")
            .agg(F.count(F.lit(1)).alias("employees"), F.sum("minutes").cast("bigint").alias("minutes")))


def warehouse_labour_cost(worked: DataFrame, job_position: DataFrame) -> DataFrame:
    """Monthly salaries charged to the warehouses where the work was done.

    ``worked`` comes from ``worked_positions``.  Each position an employee held in a month costs its salary times
    the share of the employee's minutes worked in it.  Minutes without a salary, because the position is unknown or
    has none, cost nothing and are reported as ``unpriced_minutes``.  Of a position listed repeatedly, the highest
    salary counts.
    """
    salaries = (job_position.where(F.col("position_id").isNotNull()).groupBy("position_id")
                            .agg(F.max(F.col("salary").cast("double")).alias("salary")))
    whole_month = F.sum("minutes").over(Window.partitionBy("employee_id", "month"))
    priced = worked.withColumn("share", F.col("minutes") / whole_month).join(salaries, "position_id", "left")
    return priced.groupBy("warehouse_id", "month").agg(
        F.sum("minutes").cast("bigint").alias("minutes"),
        F.sum(F.when(F.col("salary").isNull(), F.col("minutes")).otherwise(0)).cast("bigint").alias("unpriced_minutes"),
        F.coalesce(F.sum(F.col("salary") * F.col("share")), F.lit(0.0)).alias("cost"))
