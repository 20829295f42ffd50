"""Shift plans: clear them of overlaps, staff open shifts, find when most people are at work.

Shifts are the valid ones of ``plans.roster``, with closed minute intervals ``lo`` to ``hi``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareshift.functions import ts_of_minute
from wareshift.operators import meeting_pairs
from wareshift.plans import roster as ro
from wareshift.session import cut_lineage

DAY = 1440


# ---------------------------------------------------------------- plans without overlaps

def _longest_choice(cluster: pd.DataFrame) -> pd.DataFrame:
    """The shifts of a cluster that run the most minutes together, no two of them meeting."""
    cluster = cluster.sort_values(["hi", "lo"], ignore_index=True)
    before = np.searchsorted(cluster["hi"], cluster["lo"])  # shifts that end before this one begins
    minutes = [0]
    for at, (own, free) in enumerate(zip(cluster["hi"] - cluster["lo"], before)):
        minutes.append(max(minutes[at], minutes[free] + own))
    kept, at = [], len(cluster)
    while at:
        if minutes[at] == minutes[at - 1]:
            at -= 1
        else:
            kept.append(at - 1)
            at = before[at - 1]
    return cluster.loc[kept, ["shift_id"]]


def clash_free_shifts(shifts: DataFrame) -> DataFrame:
    """All shifts, ``kept`` where they belong to the warehouse's plan without overlaps that runs the most minutes.

    Shifts that meet, directly or through others, form a cluster, which is solved by itself; a shift that meets
    no other needs no solving.  Of shifts with the same times at most one can stay, so one stands for all, and a
    cluster's size is bounded by the calendar however many shifts it holds.
    """
    times = shifts.groupBy("warehouse_id", "lo", "hi").agg(F.min("shift_id").alias("shift_id"))
    blocks = ro.merged_blocks(ro.warehouse_day_blocks(times), ["warehouse_id"], "b_lo", "b_hi", touching=True)
    clusters = meeting_pairs(times.withColumn("begin", F.col("lo")), blocks, ["warehouse_id"], ("lo", "begin"), ("b_lo", "b_hi"))
    cluster = Window.partitionBy("warehouse_id", "b_lo")
    clusters = clusters.select("warehouse_id", "b_lo", "shift_id", "lo", "hi", F.count(F.lit(1)).over(cluster).alias("size"))
    clusters = cut_lineage(clusters)
    chosen = (clusters.where("size > 1").groupBy("warehouse_id", "b_lo").applyInPandas(_longest_choice, "shift_id bigint")
                      .unionByName(clusters.where("size = 1").select("shift_id")))
    return (shifts.join(chosen.withColumn("chosen", F.lit(True)), "shift_id", "left")
                  .select("shift_id", "warehouse_id", "begin_ts", "end_ts", F.col("chosen").isNotNull().alias("kept")))


# ---------------------------------------------------------------- staff for open shifts

def fill_open_shifts(open_shifts: DataFrame, candidates: DataFrame, min_rest: int = ro.MIN_REST) -> DataFrame:
    """Give each open shift to one of its candidates, if one can take it beside the shifts given to them already.

    ``open_shifts`` has ``shift_id``, ``warehouse_id``, ``lo`` and ``hi``, ``candidates`` pairs of ``shift_id`` and
    ``employee_id``, each fit by itself.  Time is cut into spans so long that shifts begun in every other span
    leave enough rest.  In each round the shifts of every other span ask one candidate each, drawn at random, and
    an employee takes one shift per span.  Then the pairs that this rules out go.  The rounds end when no pair is
    left, so no shift stays open that a candidate could still take.  Returns ``shift_id``, ``warehouse_id`` and
    ``employee_id``, null where the shift stays open.
    """
    span = ro.MAX_SHIFT + min_rest
    pairs = cut_lineage(candidates.select("shift_id", "employee_id").distinct()
                                  .join(open_shifts.select("shift_id", "lo", "hi"), "shift_id")
                                  .withColumn("span", F.floor(F.col("lo") / span)))
    given, number = [], 0
    while not pairs.isEmpty():
        draw = F.xxhash64(F.lit(number // 2), "shift_id", "employee_id")
        asked = (pairs.where(F.pmod("span", F.lit(2)) == number % 2).groupBy("shift_id", "span", "lo", "hi")
                      .agg(F.min_by("employee_id", draw).alias("employee_id")))
        taken = cut_lineage(asked.groupBy("employee_id", "span").agg(F.min(F.struct("lo", "hi", "shift_id")).alias("s"))
                                 .select("employee_id", "span", "s.*"))
        given.append(taken.select("shift_id", "employee_id"))
        held = taken.select("employee_id", F.explode(F.array(*[F.col("span") + i for i in (-1, 0, 1)])).alias("span"),
                            F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"))
        left, other = pairs.join(taken, "shift_id", "left_anti").alias("p"), held.alias("h")
        too_close = ro.rest_minutes(F.col("lo"), F.col("hi"), F.col("o_lo"), F.col("o_hi")) < min_rest
        same = (F.col("p.employee_id") == F.col("h.employee_id")) & (F.col("p.span") == F.col("h.span"))
        pairs = cut_lineage(left.join(other, same & too_close, "left_anti"))
        number += 1
    found = reduce(DataFrame.unionByName, given) if given else candidates.select("shift_id", "employee_id").limit(0)
    return open_shifts.select("shift_id", "warehouse_id").join(found, "shift_id", "left")


# ---------------------------------------------------------------- people at work at once

def peak_staff(assigned: DataFrame) -> DataFrame:
    """The most people at work at once in each warehouse, and the first stretch with that many.

    ``assigned`` has ``employee_id``, ``warehouse_id``, ``lo`` and ``hi``.  People leave at ``hi`` before others
    begin.  Stays are cut at midnight, so each day's running count begins at nought and no window holds more
    than one warehouse and day.
    """
    days = F.explode(F.sequence(F.floor(F.col("lo") / DAY), F.floor((F.col("hi") - 1) / DAY)))
    pieces = assigned.select("warehouse_id", "employee_id", "lo", "hi", days.alias("day")).select(
        "warehouse_id", "employee_id", "day", F.greatest("lo", F.col("day") * DAY).alias("lo"),
        F.least("hi", (F.col("day") + 1) * DAY).alias("hi"))
    stays = ro.merged_blocks(pieces, ["warehouse_id", "day", "employee_id"], "lo", "hi", touching=True)
    # Someone who stays until midnight leaves the day's count with the day; the next day notes that minute.
    until_midnight = F.col("b_hi") == (F.col("day") + 1) * DAY
    events = F.array(F.struct(F.col("day"), F.col("b_lo").alias("minute"), F.lit(1).alias("change")),
                     F.struct(F.when(until_midnight, F.col("day") + 1).otherwise(F.col("day")).alias("day"),
                              F.col("b_hi").alias("minute"), F.when(until_midnight, 0).otherwise(-1).alias("change")))
    changes = (stays.select("warehouse_id", F.explode(events).alias("e")).groupBy("warehouse_id", "e.day", "e.minute")
                    .agg(F.sum("e.change").alias("change")))
    counts = changes.select("warehouse_id", "minute", F.sum("change").over(
        Window.partitionBy("warehouse_id", "day").orderBy("minute")).alias("people"))
    counts = cut_lineage(counts)
    peak = F.max(F.struct("people", (-F.col("minute")).alias("earliest"))).alias("peak")
    peaks = counts.groupBy("warehouse_id").agg(peak).select(
        "warehouse_id", F.col("peak.people").alias("most"), (-F.col("peak.earliest")).alias("start"))
    after = counts.join(peaks, "warehouse_id").where((F.col("minute") > F.col("start")) & (F.col("people") < F.col("most")))
    return (after.groupBy("warehouse_id", "most", "start").agg(F.min("minute").alias("end"))
                 .select("warehouse_id", F.col("most").alias("people"), ts_of_minute("start").alias("peak_start"),
                         ts_of_minute("end").alias("peak_end")))
