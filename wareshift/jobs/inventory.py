"""Stock report jobs over the raw tables in ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareshift.plans import inventory as inv
from wareshift.plans import loading as ld
from wareshift.plans import merging as mg
from wareshift.plans import names as nm
from wareshift.session import new_run_folder
from wareshift.sources import RawTables, read_table, write_table


def current_stock(spark: SparkSession, folder: str) -> DataFrame:
    return inv.current_stock(RawTables(spark, folder).stock)


def stock_as_of(spark: SparkSession, folder: str, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    return inv.stock_as_of(RawTables(spark, folder).stock, as_of)


def stock_matrix(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return inv.stock_matrix(t.warehouse, t.product, inv.current_stock(t.stock))


def product_total(spark: SparkSession, folder: str, ids: DataFrame | None = None) -> DataFrame:
    t = RawTables(spark, folder)
    return inv.product_total(t.product, inv.current_stock(t.stock), ids)


def product_label(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return inv.product_label(t.product, inv.current_stock(t.stock))


def product_label_compat(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return inv.product_label_compat(t.product, inv.current_stock(t.stock))


def out_of_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return inv.out_of_stock_products(t.product, inv.current_stock(t.stock))


def warehouse_stock_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = RawTables(spark, folder)
    return inv.warehouse_stock_summary(t.warehouse, inv.current_stock(t.stock), t.product)


def top_products_per_warehouse(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return inv.top_products_per_warehouse(inv.current_stock(RawTables(spark, folder).stock), k)


def stock_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return inv.stock_concentration(inv.current_stock(RawTables(spark, folder).stock))


def stock_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return inv.stock_deltas(RawTables(spark, folder).stock)


def stock_movements_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return inv.stock_movements_monthly(RawTables(spark, folder).stock)


def _valid_counts(t: RawTables) -> DataFrame:
    judged = ld.stock_judgements(t.stock, ld.load_warehouses(t.warehouse).accepted, ld.load_products(t.product).accepted)
    return judged.where(F.size("reasons") == 0)


def stockout_dates(spark: SparkSession, folder: str) -> DataFrame:
    """When each stocked product runs out at each warehouse by the trend of its valid counts."""
    return inv.stockout_dates(_valid_counts(RawTables(spark, folder)))


def stockout_periods(spark: SparkSession, folder: str) -> DataFrame:
    """When each product was out of stock everywhere, by its valid counts."""
    return inv.stockout_periods(_valid_counts(RawTables(spark, folder)))


def stock_totals_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Current stock summed up per pair, product, warehouse and overall."""
    return inv.stock_totals_by_level(inv.current_stock(RawTables(spark, folder).stock))


def merge_duplicate_entries(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge products and warehouses entered more than once and return the stock under the ids that stay.

    Writes to ``out``: ``product`` and ``warehouse`` without the merged rows, ``work_shift`` and ``stock`` with the
    ids that stay, and ``replaced_ids``.
    """
    t = RawTables(spark, folder)
    out = out or new_run_folder(spark, "merge_duplicate_entries")
    products = mg.replaced_ids(t.product, "product_id", "product_name")
    sites = mg.replaced_ids(t.warehouse, "warehouse_id", "address")
    write_table(products.withColumn("table_name", F.lit("product"))
                        .unionByName(sites.withColumn("table_name", F.lit("warehouse"))), f"{out}/replaced_ids")
    replaced = read_table(spark, f"{out}/replaced_ids")
    products, sites = (replaced.where(F.col("table_name") == name).drop("table_name") for name in ("product", "warehouse"))
    write_table(mg.without_replaced(t.product, products, "product_id"), f"{out}/product")
    write_table(mg.without_replaced(t.warehouse, sites, "warehouse_id"), f"{out}/warehouse")
    write_table(mg.with_kept_ids(t.work_shift, sites, "warehouse_id"), f"{out}/work_shift")
    write_table(mg.merged_stock(inv.current_stock(t.stock), products, sites), f"{out}/stock")
    return read_table(spark, f"{out}/stock")


def similar_names(spark: SparkSession, folder: str) -> DataFrame:
    """Product names and warehouse addresses within two typing errors of another one."""
    t = RawTables(spark, folder)
    products = t.product.select(F.lit("product").alias("table_name"), F.col("product_id").alias("row_id"), F.col("product_name").alias("name"))
    sites = t.warehouse.select(F.lit("warehouse").alias("table_name"), F.col("warehouse_id").alias("row_id"), F.col("address").alias("name"))
    return nm.similar_names(products.unionByName(sites))
