"""Session limits on made-up requests."""

from __future__ import annotations

import datetime as dt

from wareshift.plans import access as ac

DAY = dt.datetime(2024, 2, 28, 23, 0)


def test_a_pause_of_exactly_thirty_minutes_ends_a_session(spark):
    seconds = {"ann": [0, 1799, 3598, 3599 + 1800, 86400], "bob": [0, 1800, 3599, 3600]}
    rows = [(user, DAY + dt.timedelta(seconds=s), "allowed" if s % 2 else "denied") for user, at in seconds.items() for s in at]
    judged = spark.createDataFrame(rows, "user_name string, logged_at timestamp_ntz, verdict string").repartition(3)
    found = {(r.user_name, *((t - DAY).total_seconds() for t in (r.session_start, r.session_end)), r.requests, r.refused)
             for r in ac.access_sessions(ac.request_bursts(judged)).collect()}
    assert found == {("ann", 0, 3598, 3, 2), ("ann", 5399, 5399, 1, 0), ("ann", 86400, 86400, 1, 1),
                     ("bob", 0, 0, 1, 1), ("bob", 1800, 3600, 3, 2)}
