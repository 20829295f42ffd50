"""Validation jobs: each lists the violations of one rule over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wareshift.plans import integrity as ig
from wareshift.session import new_run_folder
from wareshift.sources import RawTables, read_table, write_table


def _tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    t = RawTables(spark, folder)
    return {name: getattr(t, name) for name in ig.ROW_TABLES}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return ig.row_check(_tables(spark, folder), "check_not_null")


def check_positive(spark: SparkSession, folder: str) -> DataFrame:
    return ig.row_check(_tables(spark, folder), "check_positive")


def check_non_blank(spark: SparkSession, folder: str) -> DataFrame:
    return ig.row_check(_tables(spark, folder), "check_non_blank")


def check_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return ig.row_check(_tables(spark, folder), "check_non_negative", "quantity")


def check_salary_range(spark: SparkSession, folder: str) -> DataFrame:
    return ig.row_check(_tables(spark, folder), "check_salary_range", "salary")


def check_min_age(spark: SparkSession, folder: str) -> DataFrame:
    return ig.row_check(_tables(spark, folder), "check_min_age", "age")


def check_shift_duration(spark: SparkSession, folder: str) -> DataFrame:
    return ig.row_check(_tables(spark, folder), "check_shift_duration", "minutes")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return ig.check_primary_key(_tables(spark, folder))


def check_unique_names(spark: SparkSession, folder: str) -> DataFrame:
    return ig.check_unique_names(_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return ig.check_foreign_keys(_tables(spark, folder))


def check_delete_restrict(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ig.check_delete_restrict(t.employee, t.shift_assignment)


def type_conversion_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    names = ["product", "warehouse", "job_position", "stock", "employee"]
    return ig.type_conversion_violations({n: getattr(t, n) for n in names})


def integrity_audit(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run every rule and write the report as one new table; return that table."""
    report = ig.integrity_audit(_tables(spark, folder))
    path = out or f"{new_run_folder(spark, 'integrity_audit')}/report"
    write_table(report, path)
    return read_table(spark, path)
