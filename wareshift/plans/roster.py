"""Shift and assignment analytics.

*Valid shifts* are the distinct shift rows with both times and a warehouse,
times rounded to the minute, lasting 480 to 1,440 minutes.  Intervals are
closed ``[begin, end]`` minute numbers (``lo``, ``hi``), so touching shifts
meet.  *Assignments* are distinct (employee, shift) pairs with both ids.

Pair searches (overlaps, rest periods, double bookings) use the binned
interval join, never a join on the key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareshift.functions import minute_of, ts_of_minute
from wareshift.operators import meeting_pairs

MIN_SHIFT, MAX_SHIFT, MIN_REST = 480, 1440, 480


def _minute_rows(work_shift: DataFrame) -> DataFrame:
    return (work_shift.where(F.col("begin_ts").isNotNull() & F.col("end_ts").isNotNull()
                             & F.col("warehouse_id").isNotNull())
                      .select("shift_id", minute_of("begin_ts").alias("lo"), minute_of("end_ts").alias("hi"),
                              "warehouse_id", "batch_id"))


def _with_times(df: DataFrame) -> DataFrame:
    return (df.withColumn("minutes", F.col("hi") - F.col("lo"))
              .withColumn("begin_ts", ts_of_minute("lo"))
              .withColumn("end_ts", ts_of_minute("hi")))


def rounded_shifts(work_shift: DataFrame) -> DataFrame:
    """Distinct shift rows with times set, as minute intervals and their length."""
    rows = _with_times(_minute_rows(work_shift).distinct())
    return rows.select("shift_id", "begin_ts", "end_ts", "warehouse_id", "batch_id", "lo", "hi", "minutes")


def valid_shifts(work_shift: DataFrame, with_batch: bool = False) -> DataFrame:
    """Valid shifts: (shift_id, begin_ts, end_ts, warehouse_id[, batch_id], lo, hi, minutes).

    Rounding, the duration filter and the projection run before the single
    ``distinct``, so the rows are shuffled once.
    """
    keep = ["shift_id", "lo", "hi", "warehouse_id"] + (["batch_id"] if with_batch else [])
    rows = (_minute_rows(work_shift).where((F.col("hi") - F.col("lo")).between(MIN_SHIFT, MAX_SHIFT))
                                    .select(*keep).distinct())
    out = ["shift_id", "begin_ts", "end_ts", "warehouse_id"] + (["batch_id"] if with_batch else [])
    return _with_times(rows).select(*out, "lo", "hi", "minutes")


def assignments(shift_assignment: DataFrame) -> DataFrame:
    return (shift_assignment.where(F.col("employee_id").isNotNull() & F.col("shift_id").isNotNull())
                            .select("employee_id", "shift_id").distinct())


def assigned_valid_shifts(shift_assignment: DataFrame, shifts: DataFrame) -> DataFrame:
    """Assignments to valid shifts, carrying the shift's interval."""
    return assignments(shift_assignment).join(shifts, "shift_id")


def employee_shifts(shift_assignment: DataFrame, shifts: DataFrame, current: DataFrame,
                    ids: DataFrame | None = None) -> DataFrame:
    """All valid shifts of each present employee, once per assignment."""
    people = current.select("employee_id")
    if ids is not None:
        people = people.join(ids.select("employee_id").distinct(), "employee_id", "left_semi")
    a = assigned_valid_shifts(shift_assignment, shifts).join(people, "employee_id", "left_semi")
    return a.select("employee_id", "shift_id", "begin_ts", "end_ts", "warehouse_id")


def latest_shift(shift_assignment: DataFrame, shifts: DataFrame, current: DataFrame,
                 ids: DataFrame | None = None) -> DataFrame:
    """End of each present employee's latest valid shift, future shifts included."""
    es = employee_shifts(shift_assignment, shifts, current, ids)
    return es.groupBy("employee_id").agg(F.max("end_ts").alias("last_end"))


# ---------------------------------------------------------------- overlaps

def _sides(shifts: DataFrame):
    a = shifts.select("shift_id", "warehouse_id", "lo", "hi")
    b = shifts.select(F.col("shift_id").alias("other_shift_id"), "warehouse_id",
                      F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"))
    return a, b


def shift_overlaps(shifts: DataFrame) -> DataFrame:
    """Each pair of valid shifts at one warehouse whose closed intervals meet, lower id first."""
    a, b = _sides(shifts)
    pairs = meeting_pairs(a, b, ["warehouse_id"], ("lo", "hi"), ("o_lo", "o_hi"))
    return (pairs.where(F.col("shift_id") < F.col("other_shift_id"))
                 .select("shift_id", "other_shift_id", "warehouse_id"))


def shift_overlaps_compat(shifts: DataFrame) -> DataFrame:
    """Whole-table audit with the source trigger's endpoint test, applied both ways.

    Over a whole table every meeting pair has one shift's begin or end inside
    the other (an endpoint test in one direction or the other), so the result
    equals ``shift_overlaps``; it is kept to show the two tests agree.
    """
    a, b = _sides(shifts)
    pairs = meeting_pairs(a, b, ["warehouse_id"], ("lo", "hi"), ("o_lo", "o_hi"))
    ends_inside = (F.col("lo").between(F.col("o_lo"), F.col("o_hi"))
                   | F.col("hi").between(F.col("o_lo"), F.col("o_hi")))
    other_ends_inside = (F.col("o_lo").between(F.col("lo"), F.col("hi"))
                         | F.col("o_hi").between(F.col("lo"), F.col("hi")))
    either = ends_inside | other_ends_inside
    return (pairs.where((F.col("shift_id") < F.col("other_shift_id")) & either)
                 .select("shift_id", "other_shift_id", "warehouse_id"))


def shift_overlaps_incoming(shifts_with_batch: DataFrame, batch: int, compat: bool = False) -> DataFrame:
    """New shifts of ``batch`` paired with each shift up to that batch they overlap.

    ``compat`` applies the source trigger's test instead: only the new shift's
    begin or end lying inside the other shift counts, so a new shift that
    strictly contains another passes.
    """
    new = shifts_with_batch.where(F.col("batch_id") == F.lit(batch)).select(
        "shift_id", "warehouse_id", "lo", "hi")
    older = shifts_with_batch.where(F.col("batch_id") <= F.lit(batch)).select(
        F.col("shift_id").alias("other_shift_id"), "warehouse_id",
        F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"))
    pairs = meeting_pairs(new, older, ["warehouse_id"], ("lo", "hi"), ("o_lo", "o_hi"))
    pairs = pairs.where(F.col("shift_id") != F.col("other_shift_id"))
    if compat:
        inside = (F.col("lo").between(F.col("o_lo"), F.col("o_hi"))
                  | F.col("hi").between(F.col("o_lo"), F.col("o_hi")))
        pairs = pairs.where(inside)
    return pairs.select("shift_id", "other_shift_id", "warehouse_id")


def shift_overlaps_incoming_all(shifts_with_batch: DataFrame) -> DataFrame:
    """For every load batch, its shifts paired with each shift up to that batch they overlap.

    Two shifts of one batch appear in both directions, others once, under the later batch.
    """
    new = shifts_with_batch.select("batch_id", "shift_id", "warehouse_id", "lo", "hi")
    held = shifts_with_batch.select(F.col("batch_id").alias("o_batch"), F.col("shift_id").alias("other_shift_id"),
                                    "warehouse_id", F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"))
    pairs = meeting_pairs(new, held, ["warehouse_id"], ("lo", "hi"), ("o_lo", "o_hi"))
    return (pairs.where((F.col("shift_id") != F.col("other_shift_id")) & (F.col("o_batch") <= F.col("batch_id")))
                 .select("batch_id", "shift_id", "other_shift_id", "warehouse_id"))


def shift_handover_gaps(shifts: DataFrame, min_handover: int = 30) -> DataFrame:
    """Shifts whose next shift at the warehouse begins less than ``min_handover`` minutes after their end.

    The next shift is the first to begin at or after the end; several that begin in that minute all count.
    """
    ending = shifts.select("shift_id", "warehouse_id", "hi", (F.col("hi") + (min_handover - 1)).alias("until"))
    starting = shifts.select(F.col("shift_id").alias("next_shift_id"), "warehouse_id", F.col("lo").alias("next_lo"),
                             F.col("lo").alias("next_at"))
    soon = meeting_pairs(ending, starting, ["warehouse_id"], ("hi", "until"), ("next_lo", "next_at"),
                         bin_minutes=max(min_handover, 60))
    first = F.min("next_lo").over(Window.partitionBy("shift_id", "warehouse_id", "hi"))
    return (soon.withColumn("_first", first).where(F.col("next_lo") == F.col("_first"))
                .select("shift_id", "next_shift_id", "warehouse_id",
                        (F.col("next_lo") - F.col("hi")).cast("int").alias("gap_minutes")))


# ---------------------------------------------------------------- rest periods

def rest_minutes(a_lo, a_hi, b_lo, b_hi):
    """Rest between two shifts: negative when they overlap."""
    return F.greatest(b_lo - a_hi, a_lo - b_hi)


def _compat_close(a_lo, a_hi, b_lo, b_hi, min_rest):
    """The source trigger's test: either endpoint distance within ``min_rest - 1``."""
    return (F.abs(b_lo - a_hi) <= min_rest - 1) | (F.abs(a_lo - b_hi) <= min_rest - 1)


def _employee_sides(mine: DataFrame, held: DataFrame, pad: int):
    a = mine.select("employee_id", "shift_id", "lo", "hi",
                    (F.col("hi") + F.lit(pad)).alias("lo_pad_hi"))
    b = held.select("employee_id", F.col("shift_id").alias("other_shift_id"),
                    F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"),
                    (F.col("hi") + F.lit(pad)).alias("o_pad_hi"))
    return a, b


def close_pairs(mine: DataFrame, held: DataFrame, min_rest: int = MIN_REST,
                compat: bool = False) -> DataFrame:
    """Pairs (employee, shift, other_shift) of one employee with rest below ``min_rest``.

    Rest < min_rest means the intervals padded at the end by ``min_rest - 1``
    meet, so the binned join finds every candidate; ``compat`` keeps the
    subset the source trigger flags.
    """
    pad = min_rest - 1
    a, b = _employee_sides(mine, held, pad)
    pairs = meeting_pairs(a, b, ["employee_id"], ("lo", "lo_pad_hi"), ("o_lo", "o_pad_hi"))
    rest = rest_minutes(F.col("lo"), F.col("hi"), F.col("o_lo"), F.col("o_hi"))
    pairs = pairs.where(F.col("shift_id") != F.col("other_shift_id"))
    if compat:
        pairs = pairs.where(_compat_close(F.col("lo"), F.col("hi"), F.col("o_lo"), F.col("o_hi"), min_rest))
    else:
        pairs = pairs.where(rest < F.lit(min_rest))
    return pairs.select("employee_id", "shift_id", "other_shift_id",
                        rest.cast("int").alias("rest_minutes"))


def rest_violations(shift_assignment: DataFrame, shifts: DataFrame, min_rest: int = MIN_REST,
                    compat: bool = False) -> DataFrame:
    """Whole-table audit: each employee's shift pairs with too little rest, lower id first."""
    times = shifts.select("shift_id", "lo", "hi")
    mine = assignments(shift_assignment).join(times, "shift_id")
    pairs = close_pairs(mine, mine, min_rest, compat)
    return pairs.where(F.col("shift_id") < F.col("other_shift_id"))


def rest_violations_incoming(shift_assignment: DataFrame, shifts: DataFrame, batch: int,
                             min_rest: int = MIN_REST, compat: bool = False) -> DataFrame:
    """New assignments of ``batch`` paired with each held shift of the employee too close.

    Held pairs are those of earlier batches plus, unless ``compat``, the other
    new pairs (conflicting new pairs then appear in both directions).
    """
    rows = shift_assignment.where(F.col("employee_id").isNotNull() & F.col("shift_id").isNotNull())
    times = shifts.select("shift_id", "lo", "hi")
    new = (rows.where(F.col("batch_id") == F.lit(batch)).select("employee_id", "shift_id")
               .distinct().join(times, "shift_id"))
    held_rows = rows.where(F.col("batch_id") < F.lit(batch)) if compat else rows.where(
        F.col("batch_id") <= F.lit(batch))
    held = held_rows.select("employee_id", "shift_id").distinct().join(times, "shift_id")
    return close_pairs(new, held, min_rest, compat)


def double_booked_employees(shift_assignment: DataFrame, shifts: DataFrame) -> DataFrame:
    """Shift pairs of one employee at different warehouses whose times meet."""
    times = shifts.select("shift_id", "warehouse_id", "lo", "hi")
    mine = assignments(shift_assignment).join(times, "shift_id")
    a = mine
    b = mine.select("employee_id", F.col("shift_id").alias("other_shift_id"),
                    F.col("warehouse_id").alias("other_warehouse_id"),
                    F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"))
    pairs = meeting_pairs(a, b, ["employee_id"], ("lo", "hi"), ("o_lo", "o_hi"))
    overlap = F.least("hi", "o_hi") - F.greatest("lo", "o_lo")
    return (pairs.where((F.col("shift_id") < F.col("other_shift_id"))
                        & (F.col("warehouse_id") != F.col("other_warehouse_id")))
                 .select("employee_id", "shift_id", "other_shift_id", "warehouse_id",
                         "other_warehouse_id", overlap.cast("int").alias("overlap_minutes")))


def _ordered(first_id, first_lo, first_hi, second_id, second_lo, second_hi):
    """A candidate pair written with the lower shift id first."""
    swap = first_id > second_id

    def pick(a, b):
        return F.when(swap, b).otherwise(a)

    return [pick(first_id, second_id).alias("shift_id"), pick(first_lo, second_lo).alias("lo"),
            pick(first_hi, second_hi).alias("hi"), pick(second_id, first_id).alias("other_shift_id"),
            pick(second_lo, first_lo).alias("o_lo"), pick(second_hi, first_hi).alias("o_hi")]


def employee_min_rest(shift_assignment: DataFrame, shifts: DataFrame) -> DataFrame:
    """Each employee's shortest rest between two of their shifts, and that pair.

    If two shifts meet, the minimum is among meeting pairs (rest <= 0), found
    by the binned join.  Otherwise the shifts are disjoint and the minimum is
    between neighbours in begin order.  Neighbours are found in two steps so
    that no window holds all of one employee's shifts: within each
    (employee, day) with ``lead``, then across days from one summary row per
    (employee, day) (last shift of a day, first shift of the next day with
    shifts), a window bounded by the calendar.  The least (rest, shift,
    other) tuple over all candidates wins.
    """
    times = shifts.select("shift_id", "lo", "hi")
    mine = assignments(shift_assignment).join(times, "shift_id").withColumn("_day", F.floor(F.col("lo") / 1440))
    a = mine.select("employee_id", "shift_id", "lo", "hi")
    b = a.select("employee_id", F.col("shift_id").alias("other_shift_id"),
                 F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"))
    meeting = (meeting_pairs(a, b, ["employee_id"], ("lo", "hi"), ("o_lo", "o_hi"))
               .where(F.col("shift_id") < F.col("other_shift_id"))
               .select("employee_id", "shift_id", "lo", "hi", "other_shift_id", "o_lo", "o_hi"))
    in_day = Window.partitionBy("employee_id", "_day").orderBy("lo", "shift_id")
    nxt = (mine.select("employee_id", "shift_id", "lo", "hi",
                       F.lead("shift_id").over(in_day).alias("n_id"),
                       F.lead("lo").over(in_day).alias("n_lo"),
                       F.lead("hi").over(in_day).alias("n_hi"))
               .where(F.col("n_id").isNotNull()))
    same_day = nxt.select("employee_id", *_ordered(F.col("shift_id"), F.col("lo"), F.col("hi"),
                                                   F.col("n_id"), F.col("n_lo"), F.col("n_hi")))
    days = mine.groupBy("employee_id", "_day").agg(
        F.max(F.struct("lo", "shift_id", "hi")).alias("_last"),
        F.min(F.struct("lo", "shift_id", "hi")).alias("_first"))
    by_day = Window.partitionBy("employee_id").orderBy("_day")
    across = (days.select("employee_id", "_last", F.lead("_first").over(by_day).alias("_next"))
                  .where(F.col("_next").isNotNull()))
    next_day = across.select("employee_id", *_ordered(
        F.col("_last.shift_id"), F.col("_last.lo"), F.col("_last.hi"),
        F.col("_next.shift_id"), F.col("_next.lo"), F.col("_next.hi")))
    cands = (meeting.unionByName(same_day).unionByName(next_day)
             .where(F.col("shift_id") != F.col("other_shift_id")))
    rest = rest_minutes(F.col("lo"), F.col("hi"), F.col("o_lo"), F.col("o_hi"))
    best = F.min(F.struct(rest.alias("r"), F.col("shift_id").alias("s"),
                          F.col("other_shift_id").alias("o")))
    out = cands.groupBy("employee_id").agg(best.alias("_b"))
    return out.select("employee_id", F.col("_b.r").cast("bigint").alias("min_rest_minutes"),
                      F.col("_b.s").alias("shift_id"), F.col("_b.o").alias("other_shift_id"))


def open_shift_candidates(shift_assignment: DataFrame, shifts: DataFrame, current: DataFrame,
                          min_rest: int = MIN_REST) -> DataFrame:
    """For each shift nobody is assigned to, the warehouse's present staff with enough rest to take it.

    Each employee's own shifts and the open ones they might take are put on
    one time line.  The rest before an open shift follows from the latest end
    among shifts begun by then, the rest after it from the next begin; an
    overlap makes one of them negative.
    """
    held = assigned_valid_shifts(shift_assignment, shifts).select("employee_id", "shift_id", "warehouse_id", "lo", "hi")
    present = held.join(current.select("employee_id"), "employee_id", "left_semi")
    unfilled = shifts.join(assignments(shift_assignment), "shift_id", "left_anti")
    offers = (unfilled.select("shift_id", "warehouse_id", "lo", "hi")
                      .join(present.select("employee_id", "warehouse_id").distinct(), "warehouse_id"))
    line = (present.select("employee_id", "lo", F.lit(0).alias("offer"), F.col("lo").alias("own_lo"),
                           F.col("hi").alias("own_hi"))
                   .unionByName(offers.withColumn("offer", F.lit(1)), allowMissingColumns=True))
    employee = Window.partitionBy("employee_id")
    until_now = (Window.unboundedPreceding, Window.currentRow)
    begun = employee.orderBy("lo", "offer").rowsBetween(*until_now)
    to_come = employee.orderBy(F.desc("lo"), F.desc("offer")).rowsBetween(*until_now)
    rest = F.least(F.col("lo") - F.max("own_hi").over(begun), F.min("own_lo").over(to_come) - F.col("hi"))
    return (line.withColumn("rest_minutes", rest.cast("int"))
                .where((F.col("offer") == 1) & (F.col("rest_minutes") >= min_rest))
                .select("shift_id", "employee_id", "warehouse_id", "rest_minutes"))


# ---------------------------------------------------------------- per-employee and per-shift counts

def shift_crew_size(shifts: DataFrame, shift_assignment: DataFrame) -> DataFrame:
    crew = (shift_assignment.where(F.col("employee_id").isNotNull() & F.col("shift_id").isNotNull())
                            .groupBy("shift_id")
                            .agg(F.countDistinct("employee_id").alias("crew")))
    return (shifts.select("shift_id", "warehouse_id", "begin_ts").distinct()
                  .join(crew, "shift_id", "left")
                  .select("shift_id", "warehouse_id", "begin_ts",
                          F.coalesce("crew", F.lit(0)).cast("bigint").alias("crew")))


def _month(ts) -> F.Column:
    return F.trunc(F.to_date(ts), "month")


def employee_monthly_minutes(shift_assignment: DataFrame, shifts: DataFrame) -> DataFrame:
    a = assigned_valid_shifts(shift_assignment, shifts)
    return (a.groupBy("employee_id", _month("begin_ts").alias("month"))
             .agg(F.count(F.lit(1)).alias("shifts"), F.sum("minutes").cast("bigint").alias("minutes")))


def warehouse_monthly_staff(shift_assignment: DataFrame, shifts: DataFrame) -> DataFrame:
    per_shift = shifts.select("shift_id", "warehouse_id", _month("begin_ts").alias("month"))
    base = per_shift.groupBy("warehouse_id", "month").agg(F.count(F.lit(1)).alias("shifts"))
    staffed = (assignments(shift_assignment).join(per_shift, "shift_id")
               .groupBy("warehouse_id", "month")
               .agg(F.count(F.lit(1)).alias("assignments"),
                    F.countDistinct("employee_id").alias("employees")))
    return (base.join(staffed, ["warehouse_id", "month"], "left")
                .select("warehouse_id", "month", F.col("shifts").cast("bigint"),
                        F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments"),
                        F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees")))


def cross_warehouse_employees(shift_assignment: DataFrame, shifts: DataFrame) -> DataFrame:
    a = assigned_valid_shifts(shift_assignment, shifts)
    return (a.groupBy("employee_id")
             .agg(F.countDistinct("warehouse_id").alias("warehouses"),
                  F.count(F.lit(1)).alias("shifts"))
             .where(F.col("warehouses") >= 2))


def employees_without_shifts(current: DataFrame, shift_assignment: DataFrame,
                             shifts: DataFrame) -> DataFrame:
    held = assigned_valid_shifts(shift_assignment, shifts).select("employee_id")
    return (current.join(held, "employee_id", "left_anti")
                   .select("employee_id", "last_name", "first_name", "position_id"))


def longest_work_streak(shift_assignment: DataFrame, shifts: DataFrame) -> DataFrame:
    """Longest run of consecutive calendar days on which an employee began a shift.

    Work days are distinct per employee (at most one row per calendar day),
    so the per-employee window is bounded by the calendar, not by the data.
    """
    days = (assigned_valid_shifts(shift_assignment, shifts)
            .select("employee_id", F.to_date("begin_ts").alias("day")).distinct())
    w = Window.partitionBy("employee_id").orderBy("day")
    runs = days.withColumn("_grp", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    streaks = runs.groupBy("employee_id", "_grp").agg(F.count(F.lit(1)).alias("days"),
                                                       F.min("day").alias("streak_start"))
    best = F.max(F.struct(F.col("days"), F.negative(F.datediff("streak_start", F.lit("1970-01-01")))
                          .alias("neg_start"), F.col("streak_start")))
    out = streaks.groupBy("employee_id").agg(best.alias("_b"))
    return out.select("employee_id", F.col("_b.days").cast("int").alias("days"),
                      F.col("_b.streak_start").alias("streak_start"))


def shift_duration_quantiles(shifts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of shift length per warehouse.

    ``percentile_approx`` keeps a mergeable quantile summary per task, with
    rank error at most ``1 / accuracy`` of the group size.
    """
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    out = shifts.groupBy("warehouse_id").agg(F.count(F.lit(1)).alias("shifts"), q.alias("_q"))
    return out.select("warehouse_id", "shifts", F.col("_q")[0].cast("int").alias("p50_minutes"),
                      F.col("_q")[1].cast("int").alias("p90_minutes"))


# ---------------------------------------------------------------- coverage

def _day_pieces(shifts: DataFrame) -> DataFrame:
    """Split each valid shift into its pieces per calendar day: [lo, hi) in minutes."""
    first = F.floor(F.col("lo") / 1440)
    last = F.floor((F.col("hi") - 1) / 1440)
    pieces = shifts.select("warehouse_id", "lo", "hi",
                           F.explode(F.sequence(first, last)).alias("_d"))
    start = F.col("_d") * 1440
    return pieces.select("warehouse_id", "_d",
                         F.greatest("lo", start).alias("p_lo"),
                         F.least("hi", start + 1440).alias("p_hi"))


def merged_blocks(df: DataFrame, keys: list[str], lo: str, hi: str, touching: bool) -> DataFrame:
    """Merge intervals per key into blocks: (keys, b_lo, b_hi).

    A row starts a new block when it begins after every earlier row of its key
    has ended (``touching`` also merges intervals that only share an end).
    """
    w = Window.partitionBy(*keys).orderBy(lo, hi)
    reach = F.max(hi).over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = (F.col(lo) > F.col("_reach")) if touching else (F.col(lo) >= F.col("_reach"))
    starts = df.withColumn("_reach", reach).withColumn(
        "_new", F.when(F.col("_reach").isNull() | gap, 1).otherwise(0))
    blocks = starts.withColumn("_blk", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return blocks.groupBy(*keys, "_blk").agg(F.min(lo).alias("b_lo"), F.max(hi).alias("b_hi")).drop("_blk")


def warehouse_daily_coverage(shifts: DataFrame) -> DataFrame:
    """Minutes of each calendar day covered by some shift, and shifts begun that day.

    Shifts are cut at midnight and merged per (warehouse, day), so each window
    holds one warehouse-day only.
    """
    pieces = _day_pieces(shifts)
    blocks = merged_blocks(pieces, ["warehouse_id", "_d"], "p_lo", "p_hi", touching=False)
    covered = blocks.groupBy("warehouse_id", "_d").agg(
        F.sum(F.col("b_hi") - F.col("b_lo")).alias("covered_minutes"))
    begun = (shifts.select("warehouse_id", F.floor(F.col("lo") / 1440).alias("_d"))
                   .groupBy("warehouse_id", "_d").agg(F.count(F.lit(1)).alias("shifts_begun")))
    both = covered.join(begun, ["warehouse_id", "_d"], "full")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.col("_d").cast("int"))
    return (both.select("warehouse_id", day.alias("day"),
                        F.coalesce("covered_minutes", F.lit(0)).cast("int").alias("covered_minutes"),
                        F.coalesce("shifts_begun", F.lit(0)).cast("int").alias("shifts_begun"))
                .where((F.col("covered_minutes") > 0) | (F.col("shifts_begun") > 0)))


def warehouse_day_blocks(shifts: DataFrame) -> DataFrame:
    """Closed blocks ``b_lo`` to ``b_hi`` in which a warehouse's shifts meet one another, cut at midnight."""
    first = F.floor(F.col("lo") / 1440)
    last = F.floor(F.col("hi") / 1440)
    pieces = shifts.select("warehouse_id", "lo", "hi", F.explode(F.sequence(first, last)).alias("_d"))
    start = F.col("_d") * 1440
    pieces = pieces.select("warehouse_id", "_d", F.greatest("lo", start).alias("p_lo"),
                           F.least("hi", start + 1440).alias("p_hi"))
    return merged_blocks(pieces, ["warehouse_id", "_d"], "p_lo", "p_hi", touching=True)


def coverage_gaps(shifts: DataFrame, min_gap: int = 720) -> DataFrame:
    """Stretches of at least ``min_gap`` minutes with no shift running at a warehouse.

    Shifts are first merged within each warehouse-day (closed intervals, so
    touching shifts join), which leaves at most a few blocks per day; the
    per-warehouse pass then only orders those blocks, whose number is bounded
    by the calendar rather than by the number of shift rows.
    """
    day_blocks = warehouse_day_blocks(shifts)
    w = Window.partitionBy("warehouse_id").orderBy("b_lo", "b_hi")
    reach = F.max("b_hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gaps = (day_blocks.withColumn("_reach", reach)
                      .where(F.col("_reach").isNotNull() & (F.col("b_lo") > F.col("_reach")))
                      .select("warehouse_id", F.col("_reach").alias("g_lo"), F.col("b_lo").alias("g_hi")))
    return (gaps.where(F.col("g_hi") - F.col("g_lo") >= min_gap)
                .select("warehouse_id", ts_of_minute("g_lo").alias("gap_start"),
                        ts_of_minute("g_hi").alias("gap_end"),
                        (F.col("g_hi") - F.col("g_lo")).cast("bigint").alias("gap_minutes")))
