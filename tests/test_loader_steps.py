"""Steps the loaders promise: every raw row is accounted for, reruns repeat,
results do not depend on partitioning, and the nightly refresh resumes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tests.conftest import data_dir
from wareshift.jobs import loads, refresh, roster
from wareshift.plans import loading as ld
from wareshift.sources import RawTables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,loader", [("product", ld.load_products), ("warehouse", ld.load_warehouses),
                                          ("job_position", ld.load_positions)])
def test_accepted_plus_rejected_is_the_input(spark, folder, table, loader):
    raw = getattr(RawTables(spark, data_dir(folder)), table)
    res = loader(raw)
    assert res.accepted.count() + res.rejected.count() == raw.count()
    assert res.rejected.where(F.size("reasons") == 0).count() == 0


def test_ingest_rerun_gives_the_same_rows(spark, scratch):
    folder = data_dir("sf0.01")
    first = rows_of_spark(loads.ingest_access_log(spark, folder, out=scratch))
    second = rows_of_spark(loads.ingest_access_log(spark, folder, out=scratch))
    assert first == second
    assert sum(first.values()) == RawTables(spark, folder).access_log.select("request_id").distinct().count()
    assert os.path.isdir(f"{scratch}/access_log") and any(
        name.startswith("log_date=") for name in os.listdir(f"{scratch}/access_log"))


def test_results_do_not_depend_on_partitioning(spark):
    folder = data_dir("odd")
    t = RawTables(spark, folder)
    from wareshift.plans import roster as ro
    one = ro.rest_violations(t.shift_assignment.repartition(1), ro.valid_shifts(t.work_shift.repartition(1)))
    many = ro.rest_violations(t.shift_assignment.repartition(7, "shift_id"),
                              ro.valid_shifts(t.work_shift.repartition(5)))
    assert rows_of_spark(one) == rows_of_spark(many) == rows_of_spark(roster.rest_violations(spark, folder))


def test_refresh_resumes_and_moves_current_last(spark, scratch):
    folder = data_dir("sf0.001")
    root = f"{scratch}/root"
    report = {r.table_name: tuple(r)[1:] for r in refresh.nightly_refresh(spark, folder, root=root).collect()}
    assert set(report) == set(refresh.STEPS)
    snap = refresh.current_snapshot(spark, root)
    done_before = {t: os.path.getmtime(f"{snap}/_steps/{t}/_SUCCESS") for t in refresh.STEPS}
    # a second run on the same snapshot finds every step done and redoes nothing
    again = {r.table_name: tuple(r)[1:] for r in refresh.nightly_refresh(spark, folder, root=root, snapshot=snap).collect()}
    assert again == report
    assert {t: os.path.getmtime(f"{snap}/_steps/{t}/_SUCCESS") for t in refresh.STEPS} == done_before
    # a run that fails midway (a raw table is missing) leaves the previous snapshot current
    broken = f"{scratch}/broken"
    os.makedirs(broken)
    for name in ["product", "warehouse", "job_position", "employee", "stock"]:
        os.symlink(f"{folder}/{name}.parquet", f"{broken}/{name}.parquet")
    with pytest.raises(Exception):
        refresh.nightly_refresh(spark, broken, root=root)
    assert refresh.current_snapshot(spark, root) == snap


def test_refresh_counts(spark, scratch):
    folder = data_dir("sf0.01")
    report = {r.table_name: r for r in refresh.nightly_refresh(spark, folder, root=f"{scratch}/r").collect()}
    t = RawTables(spark, folder)
    assert report["product"].input_rows == t.product.count()
    assert report["product"].accepted_rows + report["product"].rejected_rows == t.product.count()
    assert report["access_log"].rejected_rows == 0
    assert report["access_log"].accepted_rows == t.access_log.select("request_id").distinct().count()
    assert report["work_shift"].accepted_rows == loads.load_shifts(spark, folder, out=f"{scratch}/s").count()


def test_matrix_sums_to_product_totals_on_validated_tables(spark):
    from wareshift.plans import inventory as inv
    t = RawTables(spark, data_dir("sf0.01"))
    warehouses = ld.load_warehouses(t.warehouse).accepted
    products = ld.load_products(t.product).accepted
    current = ld.load_stock(t.stock, warehouses, products).accepted.withColumn("quantity", F.col("quantity").cast("int"))
    matrix = inv.stock_matrix(warehouses, products, current)
    sums = {r.product_id: r.s for r in matrix.groupBy("product_id").agg(F.sum("quantity").alias("s")).collect()}
    totals = {r.product_id: (r.total or 0) for r in inv.product_total(products, current).collect()}
    assert sums == totals


def test_refresh_report_matches_its_tables(spark, scratch):
    folder = data_dir("odd")
    root = f"{scratch}/r"
    report = {r.table_name: r for r in refresh.nightly_refresh(spark, folder, root=root).collect()}
    snap = refresh.current_snapshot(spark, root)
    for table, row in report.items():
        assert spark.read.parquet(f"{snap}/{table}").count() == row.accepted_rows
        if table != "access_log":
            assert spark.read.parquet(f"{snap}/quarantine/{table}").count() == row.rejected_rows
    for table in ["product", "warehouse", "job_position"]:
        assert report[table].accepted_rows + report[table].rejected_rows == report[table].input_rows


def test_integrity_audit_writes_one_report_per_run(spark, scratch):
    from wareshift.jobs import integrity
    folder = data_dir("odd")
    first = integrity.integrity_audit(spark, folder, out=f"{scratch}/a")
    second = integrity.integrity_audit(spark, folder, out=f"{scratch}/b")
    assert rows_of_spark(first) == rows_of_spark(second)
    assert os.path.isfile(f"{scratch}/a/_SUCCESS") and os.path.isfile(f"{scratch}/b/_SUCCESS")
    with pytest.raises(Exception):
        integrity.integrity_audit(spark, folder, out=f"{scratch}/a")


def test_stopped_refresh_is_resumed_and_serves_the_gates(spark, scratch, monkeypatch):
    folder, root = data_dir("sf0.001"), f"{scratch}/root"
    step, done = refresh._step, []

    def stops_at_stock(spark, tables, snapshot, table):
        if table == "stock" and "stock" not in done:
            done.append("stock")
            raise RuntimeError("stopped")
        done.append(table)
        return step(spark, tables, snapshot, table)

    monkeypatch.setattr(refresh, "_step", stops_at_stock)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.nightly_refresh(spark, folder, root=root)
    assert refresh.current_snapshot(spark, root) is None
    assert refresh.nightly_refresh(spark, folder, root=root).count() == len(refresh.STEPS)
    assert done.count("product") == 1 and done.count("access_log") == 1

    snapshot = refresh.current_snapshot(spark, root)
    for gate in (loads.admit_shift_batch, loads.admit_assignment_batch):
        from_stored = gate(spark, folder, snapshot=snapshot).collect()
        assert sorted(map(str, from_stored)) == sorted(map(str, gate(spark, folder).collect()))


def test_refresh_writes_few_assignments_in_few_tasks(spark, scratch, monkeypatch):
    """A loaded table is written in parts that follow its rows, not the number of shuffle partitions."""
    spark.createDataFrame([(1, 7, 20240101), (2, 7, 20240101), (9, 7, 20240101)],
                          "employee_id bigint, shift_id bigint, batch_id bigint").write.parquet(f"{scratch}/shift_assignment.parquet")
    spark.createDataFrame([(1,), (2,)], "employee_id bigint").write.parquet(f"{scratch}/snap/employee")
    (spark.sql("SELECT 7L AS shift_id, timestamp_ntz'2024-01-02 08:00:00' AS begin_ts, timestamp_ntz'2024-01-02 17:00:00' AS end_ts")
          .write.parquet(f"{scratch}/snap/work_shift"))
    parts, write = [], refresh.write_table

    def counted(df, *args, **kwargs):
        parts.append(df.rdd.getNumPartitions())
        return write(df, *args, **kwargs)

    monkeypatch.setattr(refresh, "write_table", counted)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        assert refresh._step(spark, RawTables(spark, scratch), f"{scratch}/snap", "shift_assignment") == (2, 1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert max(parts) < 60
