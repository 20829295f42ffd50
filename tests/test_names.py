"""Similar names against a comparison of all pairs."""

from __future__ import annotations

from itertools import combinations

import pytest

from tests.conftest import data_dir
from wareshift.jobs import inventory
from wareshift.plans import names
from wareshift.sources import RawTables


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_pairs(named: list[tuple[int, str | None]]) -> set[tuple[int, int, int]]:
    folded = [(i, n.rstrip(" ").casefold()) for i, n in sorted(named) if n is not None and not n.isspace() and n]
    return {(i, j, d) for (i, a), (j, b) in combinations(folded, 2)
            if abs(len(a) - len(b)) <= 2 and (d := edits(a, b)) <= 2}


def test_all_close_pairs_are_found(spark):
    given = ["", " ", "\t ", None, "a", "B", "ab", "abc", "abcd", "abdc", "bacd", "Straße 12", "STRASSE 12", "strase 12 ",
             " strasse 12", "Склад 7", "склад 17", "скалд 7", "shelf oak", "shelf oak", "Shelf Oak  ", "shelfoak", "shell oaks",
             "long " * 20 + "name", "lang " + "long " * 19 + "nam", "x\U0001F600y", "xy"]
    rows = list(enumerate(given))
    found = names.similar_names(spark.createDataFrame([("t", *r) for r in rows], "table_name string, row_id bigint, name string")).collect()
    assert len(found) == len(set(found)) and {tuple(r)[1:] for r in found} == plain_pairs(rows)


def test_variants_of_names_are_not_broadcast(spark):
    rows = spark.createDataFrame([("t", 1, "shelf oak"), ("t", 2, "shelf oaks")], "table_name string, row_id bigint, name string")
    plan = names.similar_names(rows)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [variant" in plan and "BroadcastHashJoin [variant" not in plan


def test_names_of_equal_letters_are_found(spark):
    rows = list(enumerate(["aaaa", "aa", "aaaaaa", "aabb", "abab", "baba", "bbaa", "aaab", "a", "bb"]))
    found = names.similar_names(spark.createDataFrame([("t", *r) for r in rows], "table_name string, row_id bigint, name string")).collect()
    assert {tuple(r)[1:] for r in found} == plain_pairs(rows) and len(found) == len(set(found))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_similar_names_of_the_tables(spark, folder):
    path = data_dir(folder)
    found = inventory.similar_names(spark, path).collect()
    for table, column in (("product", "product_name"), ("warehouse", "address")):
        rows = [tuple(r) for r in getattr(RawTables(spark, path), table).select(f"{table}_id", column).collect()]
        assert {tuple(r)[1:] for r in found if r.table_name == table} == plain_pairs(rows)
