"""Dense, repeatable row numbers in a global order without a single partition.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range partitioned on the ordering columns and sorted within
each partition; each row's position inside its partition plus the number of
rows in all earlier partitions is its global rank.  The per-partition counts
form a table with one row per partition, small by construction.  The ranked
rows are checkpointed before counting so that the counts and the positions
come from the same partition contents.  The numbers do not depend on where
the range boundaries fall, so any partitioning of the input gives the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareshift.session import ensure_checkpoint_dir, cut_lineage


def dense_sequence(df: DataFrame, order: list[str], out: str = "seq",
                   partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = ranged.join(F.broadcast(offsets), "_pid")
    seq = (F.col("_mid") - F.col("_first") + F.col("_start") + F.lit(1)).cast("bigint")
    return numbered.withColumn(out, seq).drop("_pid", "_mid", "_first", "_start")
