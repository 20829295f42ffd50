"""Access policy analysis over the policy tables and the request log.

*Cells* come from the object catalogue: every table column under SELECT,
INSERT, UPDATE and DELETE, every table function under SELECT and every
scalar function under EXECUTE (function cells have no column).  A rule
covers a cell when its action and schema match and its object and column
are NULL or match; names compare ignoring case and surrounding spaces.
Within a role, or across all roles of a user, a covering deny beats any
grant, and an uncovered cell means no access.

The request log is the large input.  Everything derived from the policy is
small and fixed in size (users x cells), so verdicts are looked up from one
precomputed table, small enough for Spark to broadcast, and the log is
streamed past it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareshift.functions import norm_action, norm_name, norm_user
from wareshift.session import cut_lineage

CELL = ["schema_name", "object_name", "column_name", "action"]


def cells(db_object: DataFrame) -> DataFrame:
    """(schema_name, object_name, column_name, action, kind) for every cell."""
    kind = F.lower(F.trim("kind"))
    actions = (F.when(kind == "table", F.array(*[F.lit(a) for a in ["SELECT", "INSERT", "UPDATE", "DELETE"]]))
                .when(kind == "table_function", F.array(F.lit("SELECT")))
                .when(kind == "scalar_function", F.array(F.lit("EXECUTE"))))
    column = F.when(kind == "table", norm_name("column_name"))
    objs = db_object.select(norm_name("schema_name").alias("schema_name"),
                            norm_name("object_name").alias("object_name"),
                            column.alias("column_name"), kind.alias("kind"), actions.alias("_acts"))
    objs = objs.where((F.col("kind") != "table") | F.col("column_name").isNotNull())
    return (objs.select("schema_name", "object_name", "column_name", F.explode("_acts").alias("action"), "kind")
                .distinct())


def rules(access_rule: DataFrame) -> DataFrame:
    """Normalised, distinct rules: (role_name, effect, action, schema, object, column)."""
    return access_rule.select(norm_name("role_name").alias("role_name"),
                              F.lower(F.trim("effect")).alias("effect"),
                              F.upper(F.trim("action")).alias("action"),
                              norm_name("schema_name").alias("r_schema"),
                              norm_name("object_name").alias("r_object"),
                              norm_name("column_name").alias("r_column")).distinct()


def coverage(rule_rows: DataFrame, cell_rows: DataFrame) -> DataFrame:
    """Each (rule, cell) pair where the rule covers the cell."""
    r = rule_rows
    cond = ((F.col("action") == F.col("r_action")) & (F.col("schema_name") == F.col("r_schema"))
            & (F.col("r_object").isNull() | (F.col("r_object") == F.col("object_name")))
            & (F.col("r_column").isNull() | (F.col("r_column") == F.col("column_name"))))
    return cell_rows.join(r.withColumnRenamed("action", "r_action"), cond).drop("r_action")


def _resolve(covered: DataFrame, who: str) -> DataFrame:
    grant = F.max((F.col("effect") == "grant").cast("int")) == 1
    deny = F.max((F.col("effect") == "deny").cast("int")) == 1
    return (covered.groupBy(who, *CELL).agg((grant & ~deny).alias("allowed"))
                   .select(who, *CELL, "allowed"))


def role_permissions(access_rule: DataFrame, db_object: DataFrame) -> DataFrame:
    return _resolve(coverage(rules(access_rule), cells(db_object)), "role_name")


def readable_columns(permissions: DataFrame) -> DataFrame:
    """Per role and table, the sorted columns the role may SELECT: (role_name, schema_name, table_name, columns)."""
    return (permissions.where(F.col("allowed") & (F.col("action") == "SELECT") & F.col("column_name").isNotNull())
                       .groupBy("role_name", "schema_name", F.col("object_name").alias("table_name"))
                       .agg(F.array_sort(F.collect_set("column_name")).alias("columns")))


def policy_conflicts(access_rule: DataFrame, db_object: DataFrame) -> DataFrame:
    """Cells a role is both granted and denied; the deny silently wins."""
    cov = coverage(rules(access_rule), cells(db_object))
    counts = cov.groupBy("role_name", *CELL).agg(
        F.sum((F.col("effect") == "grant").cast("bigint")).alias("grants"),
        F.sum((F.col("effect") == "deny").cast("bigint")).alias("denies"))
    return (counts.where((F.col("grants") > 0) & (F.col("denies") > 0))
                  .select("role_name", "schema_name", "object_name", "column_name", "action", "grants", "denies"))


def members(role_member: DataFrame) -> DataFrame:
    return role_member.select(norm_user("user_name").alias("user_name"),
                              norm_name("role_name").alias("role_name")).distinct()


def user_permissions(role_member: DataFrame, access_rule: DataFrame, db_object: DataFrame) -> DataFrame:
    """Per user and covered cell: allowed unless any of the user's roles denies it.

    Memberships are joined to the covering rules before resolving, so a deny
    in one role beats a grant in another.
    """
    cov = coverage(rules(access_rule), cells(db_object))
    per_user = cov.join(members(role_member), "role_name")
    return _resolve(per_user, "user_name")


# ---------------------------------------------------------------- verdicts per logged request

def verdict_lookup(role_member: DataFrame, access_rule: DataFrame, db_object: DataFrame) -> DataFrame:
    """(user_name, schema_name, object_name, column_name, action, verdict) for every
    request shape that can be allowed or denied.  ``column_name`` NULL is a
    request for a whole object: every column of a table, or the function.
    """
    perms = user_permissions(role_member, access_rule, db_object)
    cell_rows = cells(db_object)
    verdict = F.when(F.col("allowed"), F.lit("allowed")).otherwise(F.lit("denied"))
    by_cell = perms.select("user_name", *CELL, verdict.alias("verdict"))
    width = (cell_rows.where(F.col("kind") == "table")
                      .groupBy("schema_name", "object_name", "action")
                      .agg(F.count(F.lit(1)).alias("_cols")))
    table_perms = perms.where(F.col("column_name").isNotNull())
    whole = (table_perms.groupBy("user_name", "schema_name", "object_name", "action")
                        .agg(F.sum((~F.col("allowed")).cast("int")).alias("_no"),
                             F.sum(F.col("allowed").cast("int")).alias("_yes"))
                        .join(width, ["schema_name", "object_name", "action"]))
    whole_verdict = (F.when(F.col("_no") > 0, F.lit("denied"))
                      .when(F.col("_yes") == F.col("_cols"), F.lit("allowed"))
                      .otherwise(F.lit("no_grant")))
    whole = whole.select("user_name", "schema_name", "object_name",
                         F.lit(None).cast("string").alias("column_name"), "action",
                         whole_verdict.alias("verdict"))
    return by_cell.unionByName(whole)


def first_copies(access_log: DataFrame) -> DataFrame:
    """One row per request: a retry repeats its request exactly, so whole rows are compared.

    Retries are few, so nothing is gained by comparing rows before they are dealt by request; a task would only
    hold all rows of its part of the log.
    """
    parallelism, rows = access_log.sparkSession.sparkContext.defaultParallelism, access_log.count()
    # A million rows for each task, or more up to 2.5 million, as more than 200 parts are buffered before they are written.
    tasks = max(parallelism, min(rows // 1_000_000, 200), rows // 2_500_000)
    return (access_log.where(F.col("request_id").isNotNull())
                      .select("request_id", "logged_at", "user_name", "action", "schema_name", "object_name",
                              "column_name").repartition(tasks, "request_id").distinct())


def normalise_requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "logged_at",
                           norm_user("user_name").alias("user_name"),
                           norm_action("action").alias("action"),
                           norm_name("schema_name").alias("schema_name"),
                           norm_name("object_name").alias("object_name"),
                           norm_name("column_name").alias("column_name"))


def judge(requests: DataFrame, lookup: DataFrame) -> DataFrame:
    """Attach the verdict to normalised requests; unknown shapes get 'no_grant'."""
    lk = lookup.select(
        *[F.col(c).alias(f"_lk_{c}") for c in ["user_name", *CELL, "verdict"]])
    cond = ((F.col("user_name") == F.col("_lk_user_name"))
            & (F.col("schema_name") == F.col("_lk_schema_name"))
            & (F.col("object_name") == F.col("_lk_object_name"))
            & F.col("column_name").eqNullSafe(F.col("_lk_column_name"))
            & (F.col("action") == F.col("_lk_action")))
    joined = requests.join(lk, cond, "left")
    return joined.select(*requests.columns,
                         F.coalesce(F.col("_lk_verdict"), F.lit("no_grant")).alias("verdict"))


AUDIT_COLUMNS = ["request_id", "user_name", "action", "schema_name", "object_name", "column_name", "verdict"]


def judged_requests(access_log: DataFrame, role_member: DataFrame, access_rule: DataFrame,
                    db_object: DataFrame) -> DataFrame:
    """Every distinct request, normalised, with ``logged_at`` and its verdict."""
    lookup = verdict_lookup(role_member, access_rule, db_object)
    return judge(normalise_requests(first_copies(access_log)), lookup)


def audit_access(access_log, role_member, access_rule, db_object) -> DataFrame:
    return judged_requests(access_log, role_member, access_rule, db_object).select(*AUDIT_COLUMNS)


def access_refusals_by_user(judged: DataFrame) -> DataFrame:
    refused = judged.where(F.col("verdict") != "allowed")
    return refused.groupBy("user_name").agg(
        F.count_if(F.col("verdict") == "denied").alias("denied"),
        F.count_if(F.col("verdict") == "no_grant").alias("no_grant"),
        F.min("logged_at").alias("first_refused"), F.max("logged_at").alias("last_refused"))


def daily_access_counts(judged: DataFrame) -> DataFrame:
    return (judged.groupBy(F.to_date("logged_at").alias("log_date"), "user_name", "verdict")
                  .agg(F.count(F.lit(1)).alias("requests")))


SESSION_PAUSE = 30  # minutes


def request_bursts(judged: DataFrame, pause: int = SESSION_PAUSE) -> DataFrame:
    """Requests summed up per user and half pause of the clock: ``first``, ``last``, ``requests`` and ``refused``.

    Requests of one such slot always share a session.  So however many a user issues, sessions need at most
    one row per slot, and bursts of different parts of a log can be put together later.
    """
    minute = F.hour("logged_at") * 60 + F.minute("logged_at")
    return (judged.groupBy("user_name", F.to_date("logged_at").alias("day"), F.floor(minute / (pause / 2)).alias("slot"))
                  .agg(F.min("logged_at").alias("first"), F.max("logged_at").alias("last"),
                       F.count(F.lit(1)).alias("requests"), F.count_if(F.col("verdict") != "allowed").alias("refused"))
                  .drop("day", "slot"))


def access_sessions(bursts: DataFrame, pause: int = SESSION_PAUSE) -> DataFrame:
    """Each user's requests in sessions, which end where ``pause`` minutes or more pass without a request."""
    by_time = Window.partitionBy("user_name").orderBy("first", "last")
    reach = F.max("last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first") >= reach + F.make_dt_interval(mins=F.lit(pause)), F.lit(True))
    numbered = bursts.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(
        by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("user_name", "session")
                    .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                         F.sum("requests").alias("requests"), F.sum("refused").alias("refused")).drop("session"))


def unused_grants(judged: DataFrame, role_member: DataFrame, access_rule: DataFrame,
                  db_object: DataFrame) -> DataFrame:
    """Allowed cells of a role that no member's allowed request ever used."""
    allowed = role_permissions(access_rule, db_object).where(F.col("allowed")).drop("allowed")
    used = (judged.where(F.col("verdict") == "allowed")
                  .select("user_name", *CELL).distinct()
                  .join(members(role_member), "user_name")
                  .select("role_name", *CELL).distinct())
    exact = used.where(F.col("column_name").isNotNull())
    whole = used.where(F.col("column_name").isNull()).drop("column_name")
    left = allowed.join(exact, ["role_name", *CELL], "left_anti")
    left = left.join(whole, ["role_name", "schema_name", "object_name", "action"], "left_anti")
    return left.select("role_name", *CELL)


def tightened_grants(unused: DataFrame, access_rule: DataFrame, db_object: DataFrame) -> DataFrame:
    """The fewest grants that still allow each role what its members used, next to its deny rules.

    ``unused`` comes from ``unused_grants``.  A role gets a whole object where it used or is denied every column to
    which the action applies, and single columns elsewhere.  A whole object, like a function, has no ``column_name``.
    """
    place = ["role_name", "action", "schema_name", "object_name", "kind"]
    cell_rows = cells(db_object)
    width = cell_rows.groupBy(*place[1:]).agg(F.count(F.lit(1)).alias("width"))
    covered = (coverage(rules(access_rule), cell_rows).groupBy(*place, "column_name")
               .agg(F.bool_or(F.col("effect") == "deny").alias("denied"), F.bool_or(F.col("effect") == "grant").alias("granted")))
    column = F.coalesce("column_name", F.lit(""))
    idle = unused.select(*place[:-1], column.alias("column"), F.lit(True).alias("idle"))
    marked = (covered.withColumn("column", column).join(idle, [*place[:-1], "column"], "left")
                     .withColumn("used", F.col("granted") & ~F.col("denied") & F.col("idle").isNull()))
    objects = (marked.groupBy(*place).agg(F.count_if(F.col("used") | F.col("denied")).alias("settled"),
                                          F.array_sort(F.collect_set(F.when(F.col("used"), F.col("column")))).alias("columns"))
                     .where(F.size("columns") > 0).join(width, place[1:]))
    granted = F.when(F.col("settled") == F.col("width"), F.array(F.lit(""))).otherwise(F.col("columns"))
    return (objects.select(*place[:-1], F.explode(granted).alias("column"))
                   .select(*place[:-1], F.nullif("column", F.lit("")).alias("column_name")).distinct())


def deny_rules(access_rule: DataFrame) -> DataFrame:
    """The deny rules, with names written as in ``tightened_grants``."""
    return rules(access_rule).where("effect = 'deny'").select(
        "role_name", "effect", "action", F.col("r_schema").alias("schema_name"), F.col("r_object").alias("object_name"),
        F.col("r_column").alias("column_name"))


def unknown_log_principals(access_log: DataFrame, role_member: DataFrame, db_object: DataFrame) -> DataFrame:
    """Log users missing from the membership list and objects missing from the catalogue."""
    reqs = first_copies(access_log)
    known_users = role_member.select(norm_user("user_name").alias("name")).distinct()
    known_objs = db_object.select(F.concat(F.lower("schema_name"), F.lit("."),
                                           F.lower("object_name")).alias("name")).distinct()
    users = (reqs.select("request_id", "logged_at", norm_user("user_name").alias("name"))
                 .join(known_users, "name", "left_anti")
                 .withColumn("kind", F.lit("user")))
    objs = (reqs.select("request_id", "logged_at",
                        F.concat(F.lower("schema_name"), F.lit("."), F.lower("object_name")).alias("name"))
                .join(known_objs, "name", "left_anti")
                .withColumn("kind", F.lit("object")))
    both = users.unionByName(objs)
    return (both.groupBy("kind", "name")
                .agg(F.count(F.lit(1)).alias("requests"), F.min("logged_at").alias("first_seen")))


def approx_distinct_users_per_object(access_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per object and month.

    Retries repeat a user already counted, so no de-duplication is needed;
    the sketches merge map-side, so there is no distinct shuffle.
    """
    month = F.trunc(F.to_date("logged_at"), "month")
    return (access_log.groupBy(F.lower("schema_name").alias("schema_name"),
                               F.lower("object_name").alias("object_name"), month.alias("month"))
                      .agg(F.approx_count_distinct(norm_user("user_name"), rsd).alias("users")))


def access_heavy_hitters(access_log: DataFrame, share: float = 0.01) -> DataFrame:
    """Users issuing at least ``share`` of all distinct requests, with exact counts.

    Requests are de-duplicated by id (one shuffle on the id), counted per user
    with map-side partial aggregation (a user issuing a third of all requests
    costs one partial count per task), and compared with the total, a single
    row.  The per-user counts are checkpointed, so the log is read once for
    both the counts and the total.
    """
    reqs = (access_log.where(F.col("request_id").isNotNull())
                      .select("request_id", norm_user("user_name").alias("user_name"))
                      .dropDuplicates(["request_id"]))
    per_user = cut_lineage(reqs.groupBy("user_name").agg(F.count(F.lit(1)).alias("requests")))
    total = per_user.agg(F.sum("requests").alias("_n"))
    return (per_user.crossJoin(F.broadcast(total))
                    .where(F.col("requests") >= F.lit(share) * F.col("_n"))
                    .select("user_name", F.col("requests").cast("bigint")))
