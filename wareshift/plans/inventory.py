"""Stock reports over the stock count feed.

The feed holds counts per (warehouse, product): ``I`` first count, ``U``
recount, ``D`` pair removed.  The current state of a pair is its count with
the latest ``counted_at`` (ties to the highest ``batch_id``), so a count that
arrives late never overrides a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareshift.operators import latest_per_key
from wareshift.session import cut_lineage

PAIR = ["warehouse_id", "product_id"]
#: Warehouse ids that share a bucket of the stock matrix.
BUCKET_IDS = 256


def current_stock(stock: DataFrame) -> DataFrame:
    """Current quantity per present pair: (warehouse_id, product_id, quantity, counted_at)."""
    rows = stock.where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull())
    latest = latest_per_key(rows, PAIR, ["counted_at", "batch_id"], ["op", "quantity"])
    return (latest.where(F.col("op") != F.lit("D"))
                  .select(*PAIR, F.col("quantity").cast("int").alias("quantity"), "counted_at"))


def stock_as_of(stock: DataFrame, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Current stock as it stood at ``as_of``, from counts made up to then."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    return current_stock(stock.where(F.col("counted_at") <= moment))


def stock_matrix(warehouse: DataFrame, product: DataFrame, current: DataFrame) -> DataFrame:
    """Every warehouse row with every product row and the pair's quantity, 0 when absent.

    The result is warehouses times products by definition.  Warehouses are
    taken in buckets of neighbouring ids, so each product meets the buckets
    first, together with one small map of the quantities it has there; the
    rows of the grid are made last and never shuffled.
    """
    bucket = F.coalesce(F.floor(F.col("warehouse_id") / BUCKET_IDS), F.lit(-1)).alias("_bucket")
    sites = (warehouse.groupBy(bucket)
                      .agg(F.collect_list(F.struct("warehouse_id", "address")).alias("_sites")))
    held = (current.groupBy("product_id", bucket)
                   .agg(F.map_from_entries(F.collect_list(F.struct("warehouse_id", "quantity"))).alias("_held")))
    grid = (product.select("product_id", "product_name").crossJoin(sites.select("_bucket"))
                   .join(held, ["product_id", "_bucket"], "left").join(sites, "_bucket")
                   .select("product_id", "product_name", "_held", F.explode("_sites").alias("_site")))
    quantity = F.coalesce(F.try_element_at("_held", F.col("_site.warehouse_id")), F.lit(0))
    return grid.select("_site.warehouse_id", "product_id", "product_name", "_site.address",
                       quantity.cast("int").alias("quantity"))


def product_total(product: DataFrame, current: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Sum of current quantities per product row; NULL (not 0) without stock."""
    p = product.select("product_id")
    if ids is not None:
        p = p.join(ids.select("product_id").distinct(), "product_id", "left_semi")
    totals = current.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total"))
    return p.join(totals, "product_id", "left").select("product_id", "total")


def _named_totals(product: DataFrame, current: DataFrame) -> DataFrame:
    totals = current.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("total"))
    return product.select("product_id", "product_name").join(totals, "product_id", "left")


def product_label(product: DataFrame, current: DataFrame) -> DataFrame:
    """``'<name>: <total>'`` per product; NULL when the name or total is NULL."""
    t = _named_totals(product, current)
    label = F.concat(F.col("product_name"), F.lit(": "), F.col("total").cast("string"))
    return t.select("product_id", label.alias("label"))


def product_label_compat(product: DataFrame, current: DataFrame) -> DataFrame:
    """The label as the five-character text function of the source database returns it.

    The total is converted to at most five characters (``*`` when longer), and
    the whole label is then cut to its first five characters.
    """
    t = _named_totals(product, current)
    digits = F.col("total").cast("string")
    short = F.when(F.length(digits) > 5, F.lit("*")).otherwise(digits)
    label = F.substring(F.concat(F.col("product_name"), F.lit(": "), short), 1, 5)
    return t.select("product_id", label.alias("label"))


def out_of_stock_products(product: DataFrame, current: DataFrame) -> DataFrame:
    t = _named_totals(product, current)
    reason = F.when(F.col("total").isNull(), F.lit("no_stock")).otherwise(F.lit("zero_total"))
    return (t.where(F.col("total").isNull() | (F.col("total") <= 0))
             .select("product_id", "product_name", "total", reason.alias("reason")))


def warehouse_stock_summary(warehouse: DataFrame, current: DataFrame,
                            product: DataFrame) -> DataFrame:
    """Per warehouse row: products held (quantity > 0), total quantity, weight and volume."""
    held = current.where(F.col("quantity") > 0)
    dims = product.select("product_id", "weight", "length", "height", "width")
    q = F.col("quantity").cast("double")
    weight = q * F.col("weight").cast("double")
    volume = (q * F.col("length").cast("double") * F.col("height").cast("double")
              * F.col("width").cast("double"))
    per_wh = (held.join(dims, "product_id", "left")
                  .groupBy("warehouse_id")
                  .agg(F.count(F.lit(1)).alias("products"),
                       F.sum("quantity").cast("bigint").alias("total_quantity"),
                       F.sum(weight).alias("total_weight"),
                       F.sum(volume).alias("total_volume")))
    return (warehouse.select("warehouse_id").join(per_wh, "warehouse_id", "left")
                     .select("warehouse_id",
                             F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                             F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
                             F.coalesce("total_weight", F.lit(0.0)).alias("total_weight"),
                             F.coalesce("total_volume", F.lit(0.0)).alias("total_volume")))


def top_products_per_warehouse(current: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest current quantities per warehouse (ties to the lower product id).

    The rank filter on ``row_number`` lets Spark insert a partial per-task
    top-k before the shuffle, so a warehouse holding most pairs ships only k
    rows per task.
    """
    w = Window.partitionBy("warehouse_id").orderBy(F.col("quantity").desc(), F.col("product_id"))
    ranked = (current.where(F.col("quantity").isNotNull())
                     .withColumn("rank", F.row_number().over(w))
                     .where(F.col("rank") <= k))
    return ranked.select("warehouse_id", F.col("rank").cast("int"), "product_id", "quantity")


def stock_concentration(current: DataFrame) -> DataFrame:
    """Per stocked product: the warehouse holding most of it and its share."""
    held = current.where(F.col("quantity") > 0)
    top = F.max(F.struct(F.col("quantity"), (-F.col("warehouse_id")).alias("neg_wh")))
    agg = held.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("warehouses"),
        F.sum("quantity").cast("bigint").alias("total"),
        top.alias("_top"))
    return agg.select("product_id", "warehouses", "total",
                      (-F.col("_top.neg_wh")).alias("top_warehouse_id"),
                      F.col("_top.quantity").cast("int").alias("top_quantity"),
                      (F.col("_top.quantity") / F.col("total")).cast("double").alias("top_share"))


def stock_deltas(stock: DataFrame) -> DataFrame:
    """Each I/U count with the previous count of its pair and the change."""
    rows = (stock.where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull())
                 .select(*PAIR, "counted_at", "batch_id", "op", "quantity").distinct())
    w = Window.partitionBy(*PAIR).orderBy("counted_at", "batch_id")
    prev_op = F.lag("op").over(w)
    prev_q = F.lag("quantity").over(w)
    with_prev = rows.select(*PAIR, "counted_at", "op", "quantity",
                            F.when(prev_op != F.lit("D"), prev_q).alias("prev_quantity"))
    delta = (F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
             - F.coalesce(F.col("prev_quantity"), F.lit(0)).cast("bigint"))
    return (with_prev.where(F.col("op").isin("I", "U"))
                     .select(*PAIR, "counted_at", F.col("quantity").cast("int"),
                             F.col("prev_quantity").cast("int"), delta.alias("delta")))


def stock_movements_monthly(stock: DataFrame) -> DataFrame:
    """Per pair and month: stock counts made and the net change in current quantity.

    The months of a pair are reduced to their last row first, so the window
    that compares each month with the one before orders one row per month.
    """
    rows = (stock.where(F.col("warehouse_id").isNotNull() & F.col("product_id").isNotNull())
                 .select(*PAIR, "counted_at", "batch_id", "op", "quantity").distinct())
    counted = F.col("op").isin("I", "U")
    months = (rows.groupBy(*PAIR, F.trunc(F.to_date("counted_at"), "month").alias("month"))
                  .agg(F.count(F.when(counted, 1)).alias("counts"),
                       F.max(F.struct("counted_at", "batch_id", "op", "quantity")).alias("_last")))
    after = F.when(F.col("_last.op") != F.lit("D"), F.col("_last.quantity")).cast("bigint")
    months = months.withColumn("_after", F.coalesce(after, F.lit(0)))
    before = F.lag("_after", 1, 0).over(Window.partitionBy(*PAIR).orderBy("month"))
    return months.select(*PAIR, "month", "counts", (F.col("_after") - before).alias("net_change"))


STEADY = 0.001  # a smaller change per day counts as none


def stockout_dates(valid: DataFrame) -> DataFrame:
    """When each stocked pair runs out if the trend of its counts goes on.

    ``valid`` holds the rows of the count feed that passed the checks.  The trend is the least-squares line through
    a pair's counts since it was last removed: ``counts`` is their number, ``daily_change`` the slope and
    ``days_left`` the time from the latest count until the line reaches zero, null where it does not fall.
    """
    rows = valid.select(*PAIR, "op", "quantity", "counted_at", "batch_id")
    removed = F.max(F.when(F.col("op") == "D", F.col("counted_at"))).alias("removed_at")
    latest = F.max(F.struct("counted_at", "batch_id", "op", "quantity")).alias("latest")
    stocked = rows.groupBy(*PAIR).agg(latest, removed).where("latest.op != 'D' and latest.quantity > 0")
    since = rows.where("op != 'D'").select(*PAIR, "quantity", "counted_at").distinct().join(stocked, PAIR).where(
        F.col("removed_at").isNull() | (F.col("counted_at") > F.col("removed_at")))
    day = F.timestamp_diff("MICROSECOND", F.col("latest.counted_at"), F.col("counted_at")) / 86_400_000_000
    slope = F.regr_slope(F.col("quantity").cast("double"), day)
    trend = since.groupBy(*PAIR, "latest").agg(F.count(F.lit(1)).alias("counts"), slope.alias("slope"))
    change = F.when(F.abs("slope") < STEADY, 0.0).otherwise(F.col("slope"))
    return (trend.withColumn("daily_change", change)
                 .select(*PAIR, F.col("latest.quantity").cast("smallint").alias("quantity"), "latest.counted_at", "counts",
                         "daily_change", F.when(F.col("daily_change") < 0, -F.col("latest.quantity") / F.col("daily_change"))
                                          .alias("days_left")))


def stockout_periods(valid: DataFrame) -> DataFrame:
    """Periods in which a product was out of stock at every warehouse; ``out_to`` is null while it still is.

    ``valid`` holds the rows of the count feed that passed the checks.  Every count becomes a change of its pair,
    and the changes of a moment are summed up per product.  Days are summed first, so the running stock within a day
    starts from the day's opening stock and no window holds the counts of more than one pair, or of one product and
    day.  Only the moments at which a product runs out or comes back are then ordered per product.
    """
    rows = valid.select(*PAIR, "counted_at", "batch_id", "op", "quantity").distinct()
    held = F.when(F.col("op") == "D", F.lit(0)).otherwise(F.col("quantity")).cast("bigint")
    in_order = Window.partitionBy(*PAIR).orderBy("counted_at", "batch_id", "op", "quantity")
    changes = rows.withColumn("held", held).withColumn("change", F.col("held") - F.lag("held", 1, 0).over(in_order))
    moments = cut_lineage(changes.groupBy("product_id", F.to_date("counted_at").alias("day"), "counted_at").agg(
        F.sum("change").alias("change"), F.max(F.col("op") != "D").alias("counted")))
    days = moments.groupBy("product_id", "day").agg(
        F.sum("change").alias("change"), F.min(F.when(F.col("counted"), F.col("counted_at"))).alias("first"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    opening = F.coalesce(F.sum("change").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("product_id", "day", opening.alias("opening"),
                       F.min("first").over(Window.partitionBy("product_id")).alias("first"))
    within = Window.partitionBy("product_id", "day").orderBy("counted_at")
    stocks = (moments.withColumn("stock", F.sum("change").over(within)).join(days, ["product_id", "day"])
                     .withColumn("stock", F.col("stock") + F.col("opening")).where(F.col("counted_at") >= F.col("first")))
    runs_out = (F.col("stock") == 0) & ((F.col("change") < 0) | (F.col("counted_at") == F.col("first")))
    comes_back = (F.col("stock") > 0) & (F.col("stock") == F.col("change"))
    turns = stocks.where(runs_out | comes_back).select(
        "product_id", "stock", F.col("counted_at").alias("out_from"),
        F.lead("counted_at").over(Window.partitionBy("product_id").orderBy("counted_at")).alias("out_to"))
    return turns.where("stock = 0").select("product_id", "out_from", "out_to")


def stock_totals_by_level(current: DataFrame) -> DataFrame:
    """Stocked pairs and their quantity per pair, product, warehouse and overall, in one pass.

    ``level`` names what a row sums up: ``pair``, ``product``, ``warehouse`` or ``all``.
    """
    site, item = F.col("warehouse_id"), F.col("product_id")
    level = (F.when(F.grouping_id() == 0, "pair").when(F.grouping_id() == 1, "warehouse")
              .when(F.grouping_id() == 2, "product").otherwise("all"))
    return current.groupingSets([[site, item], [site], [item], []], site, item).agg(
        level.alias("level"), F.count(F.lit(1)).alias("pairs"), F.sum("quantity").cast("bigint").alias("quantity")
    ).select("level", "warehouse_id", "product_id", "pairs", "quantity")
