"""Keyed changes to a current table: new rows with surrogate ids, updates and deletes.

These are the write operations the source database allowed on its tables,
as batch operations on DataFrames: a new batch gets dense ids after the
current maximum, an update replaces rows by key, and a delete is refused
for keys that other tables still reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.operators import dense_sequence, meeting_pairs
from wareshift.functions import minute_of
from wareshift.plans.roster import MAX_SHIFT, MIN_REST, MIN_SHIFT, close_pairs
from wareshift.session import cut_lineage


def assign_ids(incoming: DataFrame, current: DataFrame, id_col: str, order_by: list[str]) -> DataFrame:
    """Give ``incoming`` rows ids ``max(current.id) + 1, + 2, ...`` in ``order_by`` order.

    ``order_by`` must order the rows totally; the numbering is then the same
    however the batch is partitioned.
    """
    start = current.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_start"))
    numbered = dense_sequence(incoming, order_by, out="_seq")
    return (numbered.crossJoin(F.broadcast(start))
                    .withColumn(id_col, (F.col("_start") + F.col("_seq")).cast("bigint"))
                    .drop("_start", "_seq"))


def apply_updates(current: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """Replace the rows of ``current`` whose key appears in ``changes``.

    Keys of ``changes`` missing from ``current`` are not added (an update
    touches existing rows only); rerun the table's rules on the result.
    """
    matched = changes.join(current.select(*key), key, "left_semi")
    kept = current.join(changes.select(*key), key, "left_anti")
    return kept.unionByName(matched.select(*current.columns))


def row_changes(older: DataFrame, newer: DataFrame, key: list[str]) -> DataFrame:
    """Rows that differ between two states of a table, with their new values.

    ``change`` is ``added``, ``changed`` or ``removed``; a removed row has only its key.  ``columns`` lists the columns
    that a changed row differs in.  Two nulls are equal.  Keys must be unique and not null.
    """
    values = sorted(c for c in newer.columns if c not in key)
    old = older.select(*key, F.struct(F.lit(True).alias("is_there"), *values).alias("old"))
    new = newer.select(*key, F.struct(F.lit(True).alias("is_there"), *values).alias("new"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in values]))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    rows = old.join(new, key, "full").select(
        *key, "new", change.alias("change"), F.when(both, differing).otherwise(F.array().cast("array<string>")).alias("columns"))
    return (rows.where((F.col("change") != "changed") | (F.size("columns") > 0))
                .select(*key, *[F.col(f"new.`{c}`").alias(c) for c in values], "change", "columns"))


def apply_row_changes(older: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``older`` brought up to date with the rows of ``row_changes``."""
    kept = older.join(changes.select(*key), key, "left_anti").select(older.columns)
    return kept.unionByName(changes.where("change != 'removed'").select(older.columns))


def referenced_keys(keys: DataFrame, children: list[tuple[DataFrame, list[str]]], key: list[str]) -> DataFrame:
    """The keys of ``keys`` that some child table still references.

    ``children`` lists (child table, its columns referring to ``key``).
    """
    refs = None
    for child, cols in children:
        named = child.select(*[F.col(c).alias(k) for c, k in zip(cols, key)])
        hit = keys.select(*key).join(named, key, "left_semi")
        refs = hit if refs is None else refs.unionByName(hit)
    return refs.distinct()


def apply_deletes(current: DataFrame, keys: DataFrame, children: list[tuple[DataFrame, list[str]]],
                  key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Delete ``keys`` from ``current`` unless still referenced.

    Returns (the table after the delete, the refused keys).  No cascade is
    applied: a referenced parent stays.
    """
    refused = referenced_keys(keys, children, key)
    allowed = keys.select(*key).join(refused, key, "left_anti")
    return current.join(allowed, key, "left_anti"), refused


# ---------------------------------------------------------------- surrogate ids

def number_shifts(work_shift: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Consecutive new ids for shifts in order of load batch and old id: (shift_id, batch_id, new_shift_id).

    ``numbered``: the result for earlier loads.  Its ids stay, and only shifts
    it does not hold are numbered, from its highest id on.
    """
    rows = work_shift.where(F.col("shift_id").isNotNull()).groupBy("shift_id").agg(F.min("batch_id").alias("batch_id"))
    if numbered is None:
        return dense_sequence(rows, ["batch_id", "shift_id"], out="new_shift_id")
    new = rows.join(numbered, "shift_id", "left_anti")
    return numbered.unionByName(assign_ids(new, numbered, "new_shift_id", ["batch_id", "shift_id"]))


# ---------------------------------------------------------------- deletes

def reference_counts(work_shift: DataFrame, shift_assignment: DataFrame, product: DataFrame, warehouse: DataFrame,
                     job_position: DataFrame, stock: DataFrame, employees: DataFrame) -> DataFrame:
    """How many rows refer to each product, warehouse, position and shift, and whether it may go.

    ``stock`` and ``employees`` are the current tables.  Rows are counted as
    given: a shift that may itself go still holds its warehouse.
    """
    def counted(parent: DataFrame, key: str, table: str, *references: DataFrame) -> DataFrame:
        refs = references[0].select(key)
        for more in references[1:]:
            refs = refs.unionByName(more.select(key))
        counts = refs.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return (parent.select(key).distinct().join(counts, key, "left")
                      .select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"),
                              F.coalesce("n", F.lit(0)).cast("bigint").alias("reference_count")))

    counts = (counted(product, "product_id", "product", stock)
              .unionByName(counted(warehouse, "warehouse_id", "warehouse", stock,
                                   work_shift.select("warehouse_id", "shift_id").distinct()))
              .unionByName(counted(job_position, "position_id", "job_position", employees))
              .unionByName(counted(work_shift, "shift_id", "work_shift",
                                   shift_assignment.select("employee_id", "shift_id").distinct())))
    return counts.withColumn("deleted", F.col("reference_count") == 0)


# ---------------------------------------------------------------- updates of accepted shifts and assignments

def _broken_by_times(changed: DataFrame, held: DataFrame, crew: DataFrame, min_rest: int) -> DataFrame:
    """Changed shifts that meet a held shift of the warehouse or leave their crew too little rest."""
    others = held.select(F.col("shift_id").alias("other_shift_id"), "warehouse_id", F.col("lo").alias("o_lo"),
                         F.col("hi").alias("o_hi"))
    meeting = (meeting_pairs(changed, others, ["warehouse_id"], ("lo", "hi"), ("o_lo", "o_hi"))
               .where(F.col("shift_id") != F.col("other_shift_id")))
    close = close_pairs(crew.join(changed, "shift_id"), crew.join(held, "shift_id"), min_rest)
    return (meeting.select("shift_id", F.lit("overlap").alias("reason"))
                   .unionByName(close.select("shift_id", F.lit("rest").alias("reason"))).distinct())


def judge_shift_changes(shifts: DataFrame, changes: DataFrame, crew: DataFrame,
                        min_rest: int = MIN_REST) -> DataFrame:
    """Judge a batch of new shift times against the rules that admitted the shifts.

    ``shifts``: accepted shifts; ``changes``: ``(shift_id, begin_ts, end_ts)``,
    at most one per shift; ``crew``: accepted ``(employee_id, shift_id)``.  A
    change is refused for its duration, for meeting another stored shift, or
    for leaving someone of its crew too little rest.  Of those left, two that
    break a rule against each other are both refused.  Returns every shift
    with the times it has afterwards, ``accepted`` (null where nothing was to
    change) and ``reasons``.
    """
    times = ["shift_id", "warehouse_id", "lo", "hi"]
    crew = crew.select("employee_id", "shift_id").distinct()
    held = shifts.select("shift_id", "warehouse_id", minute_of("begin_ts").alias("lo"), minute_of("end_ts").alias("hi"))
    new = (changes.select("shift_id", F.col("begin_ts").alias("new_begin"), F.col("end_ts").alias("new_end"))
                  .join(shifts.select("shift_id", "warehouse_id"), "shift_id")
                  .withColumn("lo", minute_of("new_begin")).withColumn("hi", minute_of("new_end")))
    in_length = F.coalesce((F.col("hi") - F.col("lo")).between(MIN_SHIFT, MAX_SHIFT), F.lit(False))
    first = cut_lineage(new.where(~in_length).select("shift_id", F.lit("duration").alias("reason"))
                           .unionByName(_broken_by_times(new.select(*times), held, crew, min_rest)))
    left = cut_lineage(new.select(*times).join(first, "shift_id", "left_anti"))
    broken = first.unionByName(_broken_by_times(left, left, crew, min_rest))
    reasons = broken.groupBy("shift_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
    judged = (shifts.join(new.select("shift_id", "new_begin", "new_end", F.lit(True).alias("asked")), "shift_id", "left")
                    .join(reasons, "shift_id", "left")
                    .withColumn("accepted", F.when(F.col("asked"), F.col("reasons").isNull())))
    return judged.select("shift_id", F.when(F.col("accepted"), F.col("new_begin")).otherwise(F.col("begin_ts")).alias("begin_ts"),
                         F.when(F.col("accepted"), F.col("new_end")).otherwise(F.col("end_ts")).alias("end_ts"),
                         "warehouse_id", "accepted",
                         F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"))


def _close_moves(moves: DataFrame, others: DataFrame, min_rest: int) -> DataFrame:
    """Moves ``(employee_id, shift_id)`` whose new shift is too close to another row of the employee."""
    pad = min_rest - 1
    a = moves.select("employee_id", "shift_id", "lo", "hi", (F.col("hi") + pad).alias("until"))
    b = others.select("employee_id", F.col("shift_id").alias("o_shift"), F.col("lo").alias("o_lo"),
                      F.col("hi").alias("o_hi"), (F.col("hi") + pad).alias("o_until"))
    return (meeting_pairs(a, b, ["employee_id"], ("lo", "until"), ("o_lo", "o_until"))
            .where(F.col("shift_id") != F.col("o_shift")).select("employee_id", "shift_id").distinct())


def judge_assignment_changes(assigned: DataFrame, changes: DataFrame, shifts: DataFrame,
                             min_rest: int = MIN_REST) -> DataFrame:
    """Judge a batch of moves of employees from one shift to another.

    ``assigned``: accepted ``(employee_id, shift_id)``; ``changes``:
    ``(employee_id, shift_id, new_shift_id)``, at most one per assignment;
    ``shifts``: accepted shifts.  A move is refused when the new shift is
    unknown or leaves too little rest to another shift the employee holds; of
    those left, two of one employee that are too close are both refused.
    Returns every assignment with ``new_shift_id``, the shift held afterwards,
    and ``accepted``, null where no move was asked for.
    """
    pair = ["employee_id", "shift_id"]
    times = shifts.select("shift_id", minute_of("begin_ts").alias("lo"), minute_of("end_ts").alias("hi"))
    asked = changes.where(F.col("new_shift_id").isNotNull()).select(*pair, "new_shift_id")
    moves = asked.join(times.withColumnRenamed("shift_id", "new_shift_id"), "new_shift_id")
    held = assigned.select(*pair).join(times, "shift_id")
    left = cut_lineage(moves.join(_close_moves(moves, held, min_rest), pair, "left_anti"))
    granted = left.join(_close_moves(left, left, min_rest), pair, "left_anti").select(*pair, F.lit(True).alias("granted"))
    judged = assigned.select(*pair).join(asked, pair, "left").join(granted, pair, "left")
    accepted = F.when(F.col("new_shift_id").isNotNull(), F.col("granted").isNotNull())
    return judged.select(*pair, F.when(F.col("granted"), F.col("new_shift_id")).otherwise(F.col("shift_id"))
                                 .alias("new_shift_id"), accepted.alias("accepted"))
