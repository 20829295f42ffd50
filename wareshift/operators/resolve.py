"""Ordered conflict resolution: admit rows batch by batch without a batch loop.

Load batches are admitted in ascending ``batch_id``.  A row is accepted when
it passes its own rules (``ok``), no conflicting row of an earlier batch was
accepted, and no conflicting row of its own batch got that far as well:

    pre(v) = ok(v) and no earlier-batch neighbour u with acc(u)
    acc(v) = pre(v) and no same-batch neighbour w with pre(w)

Running one Spark job per batch would cost hundreds of sequential jobs.
Instead the recursion is solved on the conflict graph, which only holds the
few rows that conflict with something: every round decides every row whose
earlier neighbours are decided, as a join of the edges with the current
status and an aggregate.  Each round settles at least the lowest undecided
batch, so the loop ends after at most the depth of the longest chain of
conflicts; rows without conflicts are settled before the loop.  The status
table is checkpointed to the shared checkpoint folder every round so the
lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.session import ensure_checkpoint_dir, cut_lineage_sized


def resolve_in_batch_order(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Decide acceptance for conflicting rows admitted in batch order.

    ``nodes``: ``(node, batch, ok)``, one row per candidate row; ``node`` is any
    comparable identity column.  ``edges``: ``(node, other)`` conflict pairs,
    listed in both directions.  Returns ``(node, pre, accepted)`` for every
    node, ``pre`` telling whether it survived the earlier batches.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)

    ok_nodes = nodes.where(F.col("ok")).select("node", "batch")
    both_ok = (edges.join(ok_nodes, "node")
                    .join(ok_nodes.select(F.col("node").alias("other"),
                                          F.col("batch").alias("obatch")), "other")
                    .where(F.col("node") != F.col("other"))
                    .select("node", "batch", "other", "obatch")
                    .distinct())
    both_ok = cut_lineage_sized(both_ok)
    active = both_ok.select("node").distinct()

    settled = (nodes.join(active.withColumn("_active", F.lit(True)), "node", "left")
                    .where(F.col("_active").isNull())
                    .select("node", F.col("ok").alias("pre"), F.col("ok").alias("accepted")))

    earlier = both_ok.where(F.col("obatch") < F.col("batch")).select("node", "other")
    same = both_ok.where(F.col("obatch") == F.col("batch")).select("node", "other")

    status = (active.join(ok_nodes, "node")
                    .select("node", F.lit(None).cast("boolean").alias("pre"),
                            F.lit(None).cast("boolean").alias("acc")))
    while status.where(F.col("acc").isNull()).limit(1).count() > 0:
        status = cut_lineage_sized(_round(status, earlier, same))
    return settled.unionByName(status.select("node", "pre", F.col("acc").alias("accepted")))


def resolve_whole_batches(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Decide acceptance when one failing row rejects its entire batch.

    Takes and returns what ``resolve_in_batch_order`` does.  A batch is
    accepted when all its rows pass their own rules, no two of them conflict,
    and none conflicts with an accepted earlier batch.  Only which batches
    conflict matters for that, one small row per pair of load dates, so the
    order is followed on that list.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    batch_of = nodes.where("ok").select("node", "batch")
    linked = cut_lineage_sized(edges.join(batch_of, "node")
                              .join(batch_of.select(F.col("node").alias("other"), F.col("batch").alias("obatch")), "other")
                              .where("obatch <= batch").select("node", "batch", "obatch"))
    blockers: dict[int, set[int]] = {}
    for row in linked.select("batch", "obatch").distinct().toLocalIterator():
        blockers.setdefault(row.batch, set()).add(row.obatch)
    accepted: set[int] = set()
    for row in nodes.groupBy("batch").agg(F.bool_and("ok").alias("ok")).orderBy("batch").toLocalIterator():
        if row.ok and blockers.get(row.batch, set()).isdisjoint(accepted | {row.batch}):
            accepted.add(row.batch)
    written = nodes.sparkSession.createDataFrame([(b,) for b in sorted(accepted)], "batch bigint")
    blocked = (linked.where("obatch < batch").join(written.withColumnRenamed("batch", "obatch"), "obatch", "left_semi")
                     .select("node").distinct().withColumn("_blocked", F.lit(True)))
    return (nodes.join(blocked, "node", "left")
                 .join(written.withColumn("_written", F.lit(True)), "batch", "left")
                 .select("node", (F.col("ok") & F.col("_blocked").isNull()).alias("pre"),
                         F.col("_written").isNotNull().alias("accepted")))


def _neighbour_summary(status: DataFrame, links: DataFrame, value: str) -> DataFrame:
    """Per node: whether some neighbour has ``value`` true, and whether any is undecided."""
    other = status.select(F.col("node").alias("other"), F.col(value).alias("_v"))
    return (links.join(other, "other")
                 .groupBy("node")
                 .agg(F.max(F.coalesce(F.col("_v"), F.lit(False)).cast("int")).alias("_any"),
                      F.max(F.col("_v").isNull().cast("int")).alias("_open")))


def _round(status: DataFrame, earlier: DataFrame, same: DataFrame) -> DataFrame:
    by_earlier = _neighbour_summary(status, earlier, "acc")
    pre = (F.when(F.col("pre").isNotNull(), F.col("pre"))
            .when(F.coalesce(F.col("_any"), F.lit(0)) == 1, F.lit(False))
            .when(F.coalesce(F.col("_open"), F.lit(0)) == 0, F.lit(True)))
    status = (status.join(by_earlier, "node", "left")
                    .select("node", pre.alias("pre"), "acc"))
    by_same = _neighbour_summary(status, same, "pre")
    acc = (F.when(F.col("acc").isNotNull(), F.col("acc"))
            .when(F.col("pre").isNull(), F.lit(None).cast("boolean"))
            .when(~F.col("pre"), F.lit(False))
            .when(F.coalesce(F.col("_any"), F.lit(0)) == 1, F.lit(False))
            .when(F.coalesce(F.col("_open"), F.lit(0)) == 0, F.lit(True)))
    return (status.join(by_same, "node", "left")
                  .select("node", "pre", acc.alias("acc")))
