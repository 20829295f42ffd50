"""Zone-free timestamps give the same answers whatever the session time zone."""

from __future__ import annotations

import datetime as dt


from tests.conftest import data_dir
from wareshift.functions import fmt_ts, minute_of
from wareshift.jobs import integrity, roster


def test_minutes_and_keys_ignore_the_session_zone(spark):
    # made-up clock readings around the 2023 daylight-saving changes in New York
    rows = [(dt.datetime(2023, 3, 12, 1, 59, 29),), (dt.datetime(2023, 3, 12, 2, 30, 30),),
            (dt.datetime(2023, 11, 5, 1, 30, 0),), (dt.datetime(1970, 1, 1, 0, 0, 30),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in df.select(minute_of("t"), fmt_ts("t")).collect()])
            got = df.select(minute_of("t").alias("m")).collect()
            assert got[-1].m == 1
        assert results[0] == results[1] == results[2]
        assert results[0][1] == (27976471, "2023-03-12 02:30:30")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_queries_ignore_the_session_zone(spark):
    folder = data_dir("sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        outs = []
        for zone in ["UTC", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            outs.append([sorted(map(tuple, job(spark, folder).collect()))
                         for job in (roster.rest_violations, integrity.check_shift_duration, integrity.check_not_null)])
        assert outs[0] == outs[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
