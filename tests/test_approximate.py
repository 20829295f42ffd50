"""Approximate queries stay within their stated error bounds of the exact answer."""

from __future__ import annotations

import math

import pytest

from tests.compare import duck_connection
from tests.conftest import data_dir
from wareshift.jobs import access, roster

VALID = """
  SELECT warehouse_id, hi - lo AS minutes FROM (
    SELECT DISTINCT shift_id, warehouse_id, (epoch_us(begin_ts) + 30000000) // 60000000 AS lo,
           (epoch_us(end_ts) + 30000000) // 60000000 AS hi
    FROM work_shift WHERE begin_ts IS NOT NULL AND end_ts IS NOT NULL AND warehouse_id IS NOT NULL)
  WHERE hi - lo BETWEEN 480 AND 1440"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_one_percent_of_rank(spark, folder):
    path = data_dir(folder)
    con = duck_connection(path)
    per_wh: dict[int, list[int]] = {}
    for wh, minutes in con.execute(VALID).fetchall():
        per_wh.setdefault(wh, []).append(minutes)
    got = {r.warehouse_id: r for r in roster.shift_duration_quantiles(spark, path).collect()}
    assert set(got) == set(per_wh)
    for wh, values in per_wh.items():
        values.sort()
        n = len(values)
        assert got[wh].shifts == n
        tol = max(1, math.floor(0.01 * n))
        for q, v in [(0.5, got[wh].p50_minutes), (0.9, got[wh].p90_minutes)]:
            target = math.ceil(q * n)
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            assert first - tol <= target <= last + tol, (wh, q, v, target, first, last)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_users_within_five_percent(spark, folder):
    path = data_dir(folder)
    con = duck_connection(path)
    exact = {(s, o, m): n for s, o, m, n in con.execute("""
        SELECT lower(schema_name), lower(object_name), CAST(date_trunc('month', logged_at) AS DATE),
               count(DISTINCT lower(rtrim(user_name, ' ')))
        FROM access_log GROUP BY ALL""").fetchall()}
    got = {(r.schema_name, r.object_name, r.month): r.users
           for r in access.approx_distinct_users_per_object(spark, path).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n < 20 else 0.05 * n), (key, got[key], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    path = data_dir(folder)
    con = duck_connection(path)
    counts = dict(con.execute("""
        SELECT u, count(*) FROM (SELECT DISTINCT request_id, lower(rtrim(user_name, ' ')) AS u FROM (
          SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY logged_at) AS rn FROM access_log
          WHERE request_id IS NOT NULL) WHERE rn = 1) GROUP BY u""").fetchall())
    total = sum(counts.values())
    got = {r.user_name: r.requests for r in access.access_heavy_hitters(spark, path).collect()}
    for user, c in counts.items():
        if c >= 0.01 * total:
            assert user in got
        if c < 0.009 * total:
            assert user not in got
    for user, c in got.items():
        assert abs(c - counts[user]) <= 0.001 * total
