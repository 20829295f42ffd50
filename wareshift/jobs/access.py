"""Access policy and request-log jobs over the raw tables in ``folder``."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.jobs import loads
from wareshift.plans import access as ac
from wareshift.session import new_run_folder
from wareshift.sources import RawTables, read_table, write_table


def role_permissions(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ac.role_permissions(t.access_rule, t.db_object)


def user_permissions(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ac.user_permissions(t.role_member, t.access_rule, t.db_object)


def policy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ac.policy_conflicts(t.access_rule, t.db_object)


def _judged(t: RawTables) -> DataFrame:
    return ac.judged_requests(t.access_log, t.role_member, t.access_rule, t.db_object)


def audit_access(spark: SparkSession, folder: str) -> DataFrame:
    return _judged(RawTables(spark, folder)).select(*ac.AUDIT_COLUMNS)


def access_refusals_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return ac.access_refusals_by_user(_judged(RawTables(spark, folder)))


def daily_access_counts_batch(spark: SparkSession, folder: str) -> DataFrame:
    return ac.daily_access_counts(_judged(RawTables(spark, folder)))


def access_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's requests grouped into sessions, with the number refused."""
    return ac.access_sessions(ac.request_bursts(_judged(RawTables(spark, folder))))


def unused_grants(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ac.unused_grants(_judged(t), t.role_member, t.access_rule, t.db_object)


def tighten_access_rules(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Reduce each role's grants to what its members used.

    Writes the new policy, deny rules included, to ``<out>/access_rule`` and returns its grants.
    """
    t = RawTables(spark, folder)
    out = out or new_run_folder(spark, "tighten_access_rules")
    unused = ac.unused_grants(_judged(t), t.role_member, t.access_rule, t.db_object)
    grants = ac.tightened_grants(unused, t.access_rule, t.db_object).withColumn("effect", F.lit("grant"))
    write_table(grants.unionByName(ac.deny_rules(t.access_rule)), f"{out}/access_rule")
    return read_table(spark, f"{out}/access_rule").where("effect = 'grant'").select(
        "role_name", "action", "schema_name", "object_name", "column_name")


def unknown_log_principals(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return ac.unknown_log_principals(t.access_log, t.role_member, t.db_object)


def approx_distinct_users_per_object(spark: SparkSession, folder: str) -> DataFrame:
    return ac.approx_distinct_users_per_object(RawTables(spark, folder).access_log)


def access_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    return ac.access_heavy_hitters(RawTables(spark, folder).access_log)


def role_extracts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write for each role a copy of every table it may read, with only the columns it may see.

    Extracts lie in ``<out>/role=<role>/<schema>.<table>``.  The loop is over the
    access policy, which is small; each extract is one scan of its table.
    """
    t = RawTables(spark, folder)
    out = out or new_run_folder(spark, "role_extracts")
    tables = loads.accepted_tables(spark, folder, f"{out}/tables")
    extracts = (ac.readable_columns(ac.role_permissions(t.access_rule, t.db_object))
                .where(F.col("table_name").isin(*tables)))
    for e in extracts.toLocalIterator():
        write_table(tables[e.table_name].select(*e.columns), f"{out}/role={quote(e.role_name, safe='')}/{e.schema_name}.{e.table_name}")
    sizes = None
    for name, table in tables.items():
        size = table.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        sizes = size if sizes is None else sizes.unionByName(size)
    return extracts.join(sizes, "table_name").select("role_name", "schema_name", "table_name", "columns", "rows")
