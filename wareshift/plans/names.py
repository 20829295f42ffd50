"""Names so alike that one may be a mistyped copy of the other.

Two texts within ``edits`` insertions, deletions and replacements become equal
when at most that many characters are deleted from each.  So every distinct name
is joined on all it can become, which finds each such pair without comparing all
names, and the distance of the pairs found is then computed.  A name of n
characters has about n * n / 2 variants at two edits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.functions import fold

EDITS = 2


def _variants(names: DataFrame, edits: int) -> DataFrame:
    """``(id, variant)``: hashes of everything that each name becomes by deleting up to ``edits`` characters.

    Deletions go from left to right, one row each; the place after the last character stands for no further one.
    Of equal neighbours only the first is deleted, as the others leave the same text.
    """
    tasks = 4 * names.sparkSession.sparkContext.defaultParallelism  # a small table becomes much work
    rows = names.select("id", F.col("name").alias("text"), F.lit(1).alias("at")).repartition(tasks, "id")
    text, at = F.col("text"), F.col("at")
    for _ in range(edits):
        rows = (rows.select("id", "text", F.explode(F.sequence(at, F.length(text) + 1)).alias("at"))
                    .where((at == 1) | (F.substring(text, at, F.lit(1)) != F.substring(text, at - 1, F.lit(1))))
                    .select("id", F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))
                            .alias("text"), "at"))
    return rows.select("id", F.xxhash64("text").alias("variant"))


def similar_names(rows: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs of ``rows`` (``table_name``, ``row_id``, ``name``) of one table whose names differ by at most ``edits``.

    Case and trailing spaces do not count, and names without any visible character are left out.  Rows that
    share a name are found as one and listed in pairs at the end, with a ``distance`` of 0 among themselves.
    """
    named = rows.where(F.col("name").rlike(r"(?U)\S")).select("table_name", "row_id", fold("name").alias("name"))
    names = named.select("table_name", "name").distinct().withColumn("id", F.xxhash64("table_name", "name"))
    # Variants outnumber names by hundreds, which size estimates miss: they are sorted and merged, never broadcast.
    keyed = _variants(names, edits).hint("merge")
    other = keyed.withColumnRenamed("id", "other_id")
    met = keyed.join(other, "variant").where(F.col("id") < F.col("other_id")).select("id", "other_id").distinct()
    others = names.select("table_name", F.col("id").alias("other_id"), F.col("name").alias("other_name"))
    near = (met.join(names, "id").join(others, ["table_name", "other_id"]).select("table_name", "name", "other_name")
               .withColumn("distance", F.levenshtein("name", "other_name", edits)).where("distance >= 0"))
    second = named.select("table_name", F.col("row_id").alias("other_row_id"), F.col("name").alias("other_name"))
    across = near.join(named, ["table_name", "name"]).join(second, ["table_name", "other_name"])
    same = (named.join(second.withColumnRenamed("other_name", "name"), ["table_name", "name"])
                 .where(F.col("row_id") < F.col("other_row_id")).withColumn("distance", F.lit(0)))
    return across.select("table_name", F.least("row_id", "other_row_id").alias("row_id"),
                         F.greatest("row_id", "other_row_id").alias("other_row_id"), "distance").unionByName(
        same.select("table_name", "row_id", "other_row_id", "distance"))
