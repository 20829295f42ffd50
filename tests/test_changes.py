"""Keyed changes: surrogate ids, updates and restricted deletes, on made-up rows."""

from __future__ import annotations

from wareshift.plans.changes import apply_deletes, apply_updates, assign_ids


def test_assign_ids_continue_after_the_current_maximum(spark):
    current = spark.createDataFrame([(1, "a"), (7, "b")], "product_id long, product_name string")
    incoming = spark.createDataFrame([("z",), ("c",), ("m",)], "product_name string").repartition(3)
    got = {r.product_name: r.product_id for r in assign_ids(incoming, current, "product_id", ["product_name"]).collect()}
    assert got == {"c": 8, "m": 9, "z": 10}
    empty = spark.createDataFrame([], "product_id long, product_name string")
    got = {r.product_name: r.product_id for r in assign_ids(incoming, empty, "product_id", ["product_name"]).collect()}
    assert got == {"c": 1, "m": 2, "z": 3}


def test_updates_replace_existing_keys_only(spark):
    current = spark.createDataFrame([(1, 10), (2, 20)], "k long, v long")
    changes = spark.createDataFrame([(2, 21), (3, 30)], "k long, v long")
    assert sorted(map(tuple, apply_updates(current, changes, ["k"]).collect())) == [(1, 10), (2, 21)]


def test_referenced_parents_are_not_deleted(spark):
    products = spark.createDataFrame([(1,), (3,)], "product_id long")
    stock = spark.createDataFrame([(1, 1, 30)], "warehouse_id long, product_id long, quantity int")
    keys = spark.createDataFrame([(1,), (3,)], "product_id long")
    remaining, refused = apply_deletes(products, keys, [(stock, ["product_id"])], ["product_id"])
    assert [r.product_id for r in remaining.collect()] == [1]
    assert [r.product_id for r in refused.collect()] == [1]
