"""Streams over input split into several files, stopped and restarted midway,
end with the same tables as the batch loaders."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from tests.compare import rows_of_spark
from tests.conftest import data_dir
from wareshift.jobs import access, loads, streams
from wareshift.plans import loading
from wareshift.streaming import jobs


def _split(src_folder: str, dst_folder: str, name: str, key: str, parts: int) -> list[str]:
    """Write table ``name`` as ``parts`` files ordered by ``key``; return their paths."""
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    table = table.sort_by([(key, "ascending")])
    os.makedirs(f"{dst_folder}/{name}.parquet", exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dst_folder}/{name}.parquet/part-{i:03d}.parquet"
        paths.append(path)
        pq.write_table(table.slice(i * size, size), path)
    return paths


def _stage(scratch: str, folder: str, name: str, key: str, parts: int = 4):
    staged = f"{scratch}/in"
    hidden = f"{scratch}/later"
    os.makedirs(hidden, exist_ok=True)
    paths = _split(folder, staged, name, key, parts)
    later = paths[parts // 2:]
    for p in later:
        os.rename(p, f"{hidden}/{os.path.basename(p)}")
    for other in ["product", "warehouse", "job_position", "employee", "work_shift", "shift_assignment",
                  "stock", "access_log", "role_member", "access_rule", "db_object"]:
        if other != name and not os.path.exists(f"{staged}/{other}.parquet"):
            os.symlink(f"{folder}/{other}.parquet", f"{staged}/{other}.parquet")
    return staged, hidden, later


def _release(hidden: str, later: list[str]):
    for p in later:
        os.rename(f"{hidden}/{os.path.basename(p)}", p)


@pytest.mark.parametrize("name,key,stream_job,batch_job", [
    ("stock", "counted_at", streams.stream_stock_merge, loads.load_stock),
    ("work_shift", "batch_id", streams.stream_shift_admission, loads.load_shifts),
    ("shift_assignment", "batch_id", streams.stream_assignment_admission, loads.load_assignments),
    ("access_log", "request_id", streams.stream_access_audit, access.audit_access),
])
def test_stream_restart_matches_batch(spark, scratch, name, key, stream_job, batch_job):
    folder = data_dir("sf0.001")
    staged, hidden, later = _stage(scratch, folder, name, key)
    out = f"{scratch}/out"
    stream_job(spark, staged, out=out, max_files=1)
    _release(hidden, later)
    final = stream_job(spark, staged, out=out, max_files=1)
    expected = batch_job(spark, folder)
    assert rows_of_spark(final.select(*expected.columns)) == rows_of_spark(expected)


def test_daily_counts_stream_matches_batch(spark, scratch):
    folder = data_dir("sf0.001")
    staged, hidden, later = _stage(scratch, folder, "access_log", "request_id")
    out = f"{scratch}/out"
    streams.daily_access_counts(spark, staged, out=out, max_files=1)
    _release(hidden, later)
    final = streams.daily_access_counts(spark, staged, out=out, max_files=1)
    assert rows_of_spark(final) == rows_of_spark(access.daily_access_counts_batch(spark, folder))


def test_sessions_stream_matches_batch(spark, scratch):
    folder = data_dir("sf0.001")
    staged, hidden, later = _stage(scratch, folder, "access_log", "request_id")
    streams.stream_access_sessions(spark, staged, out=f"{scratch}/out", max_files=1)
    _release(hidden, later)
    final = streams.stream_access_sessions(spark, staged, out=f"{scratch}/out", max_files=1)
    assert rows_of_spark(final) == rows_of_spark(access.access_sessions(spark, folder))


@pytest.mark.parametrize("stream_job,batch_job", [
    (streams.stream_shift_admission, loads.load_shifts),
    (streams.stream_assignment_admission, loads.load_assignments),
    (streams.stream_stock_merge, loads.load_stock),
])
def test_replayed_batch_changes_nothing(spark, scratch, stream_job, batch_job):
    """A crash after a batch was written but before it was committed replays
    that batch on restart; it must replace its own output, not collide with it."""
    folder = data_dir("sf0.001")
    name = {"stream_shift_admission": "work_shift", "stream_assignment_admission": "shift_assignment",
            "stream_stock_merge": "stock"}[stream_job.__name__]
    key = "counted_at" if name == "stock" else "batch_id"
    staged, hidden, later = _stage(scratch, folder, name, key)
    _release(hidden, later)
    out = f"{scratch}/out"
    stream_job(spark, staged, out=out, max_files=1)
    commits = sorted(int(f) for f in os.listdir(f"{out}/checkpoint/commits") if f.isdigit())
    os.remove(f"{out}/checkpoint/commits/{commits[-1]}")
    crc = f"{out}/checkpoint/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    final = stream_job(spark, staged, out=out, max_files=1)
    expected = batch_job(spark, folder)
    assert rows_of_spark(final.select(*expected.columns)) == rows_of_spark(expected)


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1], [1, 2, 0]])
def test_load_batches_split_over_files_or_out_of_order(spark, scratch, order):
    """A load batch counts as a whole: conflicts and repeats across files, in any order of arrival."""
    day = "2022-03-0{} {}:00"
    shifts = [(1, day.format(1, "08"), day.format(1, "18"), 1, 5), (2, day.format(2, "08"), day.format(2, "18"), 1, 6),
              (2, day.format(2, "08"), day.format(2, "18"), 1, 6), (3, day.format(2, "09"), day.format(2, "19"), 1, 6),
              (4, day.format(1, "10"), day.format(1, "20"), 1, 7), (5, day.format(4, "08"), day.format(4, "18"), 1, 7)]
    files = [shifts[:2], shifts[2:4], shifts[4:]]
    sites = spark.createDataFrame([(1,)], "warehouse_id long")
    for number in order:
        rows = spark.createDataFrame(files[number], "shift_id long, b string, e string, warehouse_id long, batch_id long")
        rows = rows.selectExpr("shift_id", "cast(b as timestamp_ntz) begin_ts", "cast(e as timestamp_ntz) end_ts",
                               "warehouse_id", "batch_id")
        rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in/work_shift.parquet")
        jobs.run_to_end(jobs.shift_admission_stream(spark, f"{scratch}/in", sites, f"{scratch}/out"))
    found = jobs.accepted_table(spark, f"{scratch}/out", jobs.SHIFT_ACCEPTED)
    assert sorted(r.shift_id for r in found.collect()) == [1, 5]


def _stream_shifts(spark, scratch, sites, shifts, step_rows=1):
    """Deliver ``shifts`` (id, day of March, warehouse, load batch), 8 to 18 o'clock, as one file and admit them."""
    rows = [(i, dt.datetime(2022, 3, day, 8), dt.datetime(2022, 3, day, 18), w, b) for i, day, w, b in shifts]
    rows = spark.createDataFrame(rows, "shift_id long, begin_ts timestamp_ntz, end_ts timestamp_ntz, warehouse_id long, batch_id long")
    rows.coalesce(1).write.mode("append").parquet(f"{scratch}/in/work_shift.parquet")
    _resume(spark, scratch, sites, step_rows)


def _resume(spark, scratch, sites, step_rows=1):
    jobs.run_to_end(jobs.shift_admission_stream(spark, f"{scratch}/in", sites, f"{scratch}/out", step_rows=step_rows))


def _judged_shifts(monkeypatch, stop_at=None) -> list[set[int]]:
    """The ids that each call judges from now on; the call numbered ``stop_at`` fails."""
    calls, judge = [], loading.judge_shifts

    def watched(rows, *args, **kwargs):
        if len(calls) == stop_at:
            raise RuntimeError("stopped for the test")
        calls.append({r.shift_id for r in rows.collect()})
        return judge(rows, *args, **kwargs)

    monkeypatch.setattr(loading, "judge_shifts", watched)
    return calls


def test_a_stopped_stream_resumes_at_the_next_load_batch(spark, scratch, monkeypatch):
    sites = spark.createDataFrame([(1,)], "warehouse_id long")
    with monkeypatch.context() as until_stop:
        calls = _judged_shifts(until_stop, stop_at=2)
        with pytest.raises(Exception, match="stopped for the test"):
            _stream_shifts(spark, scratch, sites, [(1, 1, 1, 5), (2, 2, 1, 6), (3, 2, 1, 7), (4, 4, 1, 8)])
        assert calls == [{1}, {2}]
    found = jobs.accepted_table(spark, f"{scratch}/out", jobs.SHIFT_ACCEPTED)
    assert sorted(r.shift_id for r in found.collect()) == [1, 2]
    calls = _judged_shifts(monkeypatch)
    _resume(spark, scratch, sites)
    assert calls == [{3}, {4}]
    found = jobs.accepted_table(spark, f"{scratch}/out", jobs.SHIFT_ACCEPTED)
    assert sorted(r.shift_id for r in found.collect()) == [1, 2, 4]


def test_many_load_batches_take_few_steps(spark, scratch, monkeypatch):
    sites = spark.createDataFrame([(1,)], "warehouse_id long")
    calls = _judged_shifts(monkeypatch)
    _stream_shifts(spark, scratch, sites, [(i, i, 1, i) for i in range(1, 13)] + [(13, 12, 1, 13)])
    assert calls == [{1, 2}, {3, 4}, {5, 6}, {7, 8}, {9, 10}, {11, 12}, {13}]
    found = jobs.accepted_table(spark, f"{scratch}/out", jobs.SHIFT_ACCEPTED)
    assert sorted(r.shift_id for r in found.collect()) == [*range(1, 13)]


def test_steps_cover_every_load_batch_once(spark):
    assignments = spark.range(800).selectExpr("id employee_id", "id shift_id", "id div 2 batch_id")
    steps = list(jobs._steps(assignments, 1))
    assert steps == [(i, i + 49) for i in range(0, 400, 50)]


def test_a_late_shift_has_only_its_warehouse_judged_again(spark, scratch, monkeypatch):
    sites = spark.createDataFrame([(1,), (2,)], "warehouse_id long")
    _stream_shifts(spark, scratch, sites, [(1, 1, 1, 5), (2, 2, 1, 6), (3, 3, 1, 7), (4, 2, 2, 6)], step_rows=100)
    calls = _judged_shifts(monkeypatch)
    _stream_shifts(spark, scratch, sites, [(5, 3, 1, 6)])
    assert calls == [{2, 3, 5}]
    found = jobs.accepted_table(spark, f"{scratch}/out", jobs.SHIFT_ACCEPTED)
    assert sorted(r.shift_id for r in found.collect()) == [1, 2, 4, 5]


def test_a_request_ten_days_late_gets_one_verdict(spark, scratch):
    folder = data_dir("sf0.001")
    staged, hidden, later = _stage(scratch, folder, "access_log", "request_id")
    _release(hidden, later)
    paths = sorted(os.listdir(f"{staged}/access_log.parquet"))
    log = pq.read_table(f"{staged}/access_log.parquet/{paths[0]}")
    oldest = log.sort_by([("logged_at", "ascending")]).slice(0, 5)  # seen first, then repeated after all others
    pq.write_table(oldest, f"{staged}/access_log.parquet/part-999.parquet")
    final = streams.stream_access_audit(spark, staged, out=f"{scratch}/out", max_files=1)
    assert rows_of_spark(final) == rows_of_spark(access.audit_access(spark, folder))
