"""Operators against brute force on small generated inputs, odd rows included."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wareshift.operators import dense_sequence, latest_per_key, meeting_pairs, resolve_in_batch_order

intervals = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 6000), st.integers(0, 2000)),
                     min_size=0, max_size=40)


@settings(max_examples=15, deadline=None)
@given(intervals)
def test_binned_join_equals_plain_join(spark, rows):
    data = [(k, i, lo, lo + span) for i, (k, lo, span) in enumerate(rows)]
    a = spark.createDataFrame(data, "k int, id int, lo long, hi long")
    b = a.select("k", F.col("id").alias("oid"), F.col("lo").alias("o_lo"), F.col("hi").alias("o_hi"))
    got = sorted(tuple(r) for r in meeting_pairs(a, b, ["k"], ("lo", "hi"), ("o_lo", "o_hi"))
                 .select("id", "oid").collect())
    expected = sorted((x[1], y[1]) for x in data for y in data
                      if x[0] == y[0] and x[2] <= y[3] and y[2] <= x[3])
    assert got == expected


def test_dense_sequence_does_not_depend_on_partitioning(spark):
    rnd = random.Random(7)
    # ties on the first ordering column are broken by the id
    data = [(i, rnd.randint(0, 30)) for i in range(500)]
    df = spark.createDataFrame(data, "id long, t long")
    expected = {id_: rank + 1 for rank, (t, id_) in enumerate(sorted((t, i) for i, t in data))}
    for parts in [1, 3, 7]:
        got = {r.id: r.seq for r in dense_sequence(df.repartition(parts), ["t", "id"], partitions=parts).collect()}
        assert got == expected


def test_latest_per_key_picks_greatest_order(spark):
    data = [(1, 5, 1, "a"), (1, 5, 2, "b"), (1, 4, 9, "c"), (2, None, 1, "d"), (2, 1, 1, "e"), (3, 1, 1, None)]
    df = spark.createDataFrame(data, "k long, t long, b long, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "b"], ["v"]).collect()}
    assert got == {1: "b", 2: "e", 3: None}


def test_resolution_follows_batch_order(spark):
    # a chain 1 -> 2 -> 3 across batches, and a same-batch pair 4, 5
    nodes = spark.createDataFrame([(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, True),
                                   (6, 5, False)], "node long, batch long, ok boolean")
    pairs = [(1, 2), (2, 3), (4, 5), (5, 6)]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "node long, other long")
    got = {r.node: r.accepted for r in resolve_in_batch_order(nodes, edges).collect()}
    assert got == {1: True, 2: False, 3: True, 4: False, 5: False, 6: False}


schedules = st.lists(st.tuples(st.integers(1, 3), st.integers(0, 20), st.integers(0, 2 * 1440),
                               st.integers(480, 1440)), min_size=0, max_size=25)


@settings(max_examples=12, deadline=None)
@given(schedules)
def test_shortest_rest_equals_all_pairs(spark, rows):
    from wareshift.plans import roster as ro
    shifts = {}
    assigned = []
    for i, (emp, sid, lo, length) in enumerate(rows):
        shifts.setdefault(sid, (lo, lo + length))
        assigned.append((emp, sid))
    if not shifts:
        return
    times = spark.createDataFrame([(s, lo, hi) for s, (lo, hi) in shifts.items()], "shift_id long, lo long, hi long")
    sa = spark.createDataFrame([(e, s, 1) for e, s in assigned], "employee_id long, shift_id long, batch_id long")
    got = {r.employee_id: (r.min_rest_minutes, r.shift_id, r.other_shift_id)
           for r in ro.employee_min_rest(sa, times).collect()}
    expected = {}
    for e in {e for e, _ in assigned}:
        mine = sorted({s for x, s in assigned if x == e})
        best = None
        for i, a in enumerate(mine):
            for b in mine[i + 1:]:
                (alo, ahi), (blo, bhi) = shifts[a], shifts[b]
                cand = (max(blo - ahi, alo - bhi), a, b)
                best = cand if best is None or cand < best else best
        if best is not None:
            expected[e] = best
    assert got == expected
