"""Merging entries that were made more than once, such as one product under two ids.

Rows are one entry when their names are equal without trailing spaces and
ignoring case.  The lowest id stays and takes the place of the others.  Missing
and blank names match nothing.  An id whose rows bear different names stands for
no single entry and stays as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareshift.functions import fold


def replaced_ids(table: DataFrame, id_column: str, name: str) -> DataFrame:
    """``(id, kept_id)`` of the entries that another one replaces."""
    folded = F.when(F.col(name).rlike(r"(?U)\S"), fold(name))
    ids = (table.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id"))
                .agg(F.min(folded).alias("name"), F.max(folded).alias("last"), F.count_if(folded.isNull()).alias("unnamed"))
                .where((F.col("name") == F.col("last")) & (F.col("unnamed") == 0)).select("id", "name"))
    kept = ids.groupBy("name").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    return ids.join(kept, "name").where("id > kept_id").select("id", "kept_id")


def with_kept_ids(rows: DataFrame, replaced: DataFrame, column: str) -> DataFrame:
    """``rows`` with every replaced id in ``column`` changed to the one that stays."""
    new = replaced.select(F.col("id").alias(f"{column}_old"), F.col("kept_id").alias(f"{column}_new"))
    joined = rows.join(new, F.col(column) == F.col(f"{column}_old"), "left")
    return joined.select(*[F.coalesce(f"{column}_new", c).alias(c) if c == column else F.col(c) for c in rows.columns])


def without_replaced(table: DataFrame, replaced: DataFrame, id_column: str) -> DataFrame:
    """``table`` without the rows of replaced ids; the others stay unchanged."""
    return table.join(replaced.select(F.col("id").alias(id_column)), id_column, "left_anti").select(table.columns)


def merged_stock(current: DataFrame, products: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Current stock under the ids that stay: ``merged_pairs`` pairs became one and their quantities add up."""
    moved = with_kept_ids(with_kept_ids(current, products, "product_id"), warehouses, "warehouse_id")
    return moved.groupBy("warehouse_id", "product_id").agg(
        F.sum("quantity").cast("bigint").alias("quantity"), F.count(F.lit(1)).alias("merged_pairs"))
