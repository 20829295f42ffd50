"""Split crowded groups so that every pair of members still meets, each in a bounded task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 2048


def in_blocks(rows: DataFrame, keys: list[str], member: str, size: int = BLOCK,
              weight: Column | None = None) -> DataFrame:
    """Add ``own``, ``low`` and ``high``: group by ``keys``, ``low`` and ``high`` to compare members.

    A group of more than ``size`` rows, or of a ``weight`` above that, is cut
    into blocks by a hash of ``member``; a row goes to its own block and to each
    pairing of that block with another.  Two members meet once: in ``(i, i)`` if both are in block
    ``i``, else where ``low`` is the block of one and ``high`` that of the other.
    """
    total = F.count(F.lit(1)) if weight is None else F.sum(weight)
    crowded = (rows.groupBy(*keys).agg(total.alias("n")).where(F.col("n") > size)
                   .select(*keys, F.ceil(F.col("n") / size).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (rows.join(crowded, keys, "left").withColumn("own", F.pmod(F.xxhash64(member), blocks))
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1))))
    return (dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
                 .drop("blocks", "other"))
