"""A filter for conditions that are costly to evaluate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """The rows for which ``condition`` is true, evaluated where it stands.

    Spark moves a plain ``where`` below the projections it reads from and copies
    their expressions into it, even into the body of a loop over an array.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.explode(F.when(condition, F.array(row))).alias("row")).select("row.*")
