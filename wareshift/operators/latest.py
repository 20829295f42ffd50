"""Latest row per key, as a map-side combinable aggregate.

``max(struct(order..., payload...))`` compares structs field by field, so it
picks the row with the greatest ordering columns.  Unlike a window with
``row_number`` it aggregates partially before the shuffle, so a key holding a
large share of the rows costs one small partial result per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   payload: list[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple.

    Remaining ties are broken by the payload values, which keeps the result
    deterministic.  Output columns: ``keys + order + payload``.
    """
    fields = order + [c for c in payload if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col("_best")[c].alias(c) for c in fields])
