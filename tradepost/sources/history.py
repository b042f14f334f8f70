"""The sales history: every order line joined once, kept by month.

A report over a few months then reads these months' files alone and needs no
join.  Lines whose order, date, product or category is missing are set aside
with the reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.session import scratch_path
from tradepost.sources.snapshot import new_run_folder
from tradepost.sources.tables import SCHEMAS, open_shop

PLACED = "placed"
_LINE = SCHEMAS["order_items"].fieldNames()
_ADDED = "buyer_id bigint, order_date timestamp_ntz, product_name string, category_id bigint, category_name string"


def placed_lines(spark: SparkSession, source) -> DataFrame:
    """Every order line with its order, product and category, its outcome
    (``placed``, or what is missing first) and its order's month."""
    shop = open_shop(spark, source)
    orders = shop.shop_orders.select("order_id", "buyer_id", "order_date", F.lit(True).alias("_order"))
    products = shop.products.select("product_id", "product_name", "category_id", F.lit(True).alias("_product"))
    categories = shop.categories.select("category_id", "category_name", F.lit(True).alias("_category"))
    lines = shop.order_items.join(orders, "order_id", "left").join(products, "product_id", "left").join(categories, "category_id", "left")
    outcome = (
        F.when(F.col("_order").isNull(), "no_order").when(F.col("order_date").isNull(), "no_date")
        .when(F.col("_product").isNull(), "no_product").when(F.col("_category").isNull(), "no_category").otherwise(PLACED)
    )
    month = F.when(outcome == PLACED, F.trunc("order_date", "month"))
    return lines.select(
        *_LINE, "buyer_id", "order_date", "product_name", "category_id", "category_name", outcome.alias("outcome"), month.alias("order_month")
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS["order_items"])
    return spark.read.schema(f"{kinds}, {_ADDED}, outcome string, order_month date").parquet(path)


def read_sales_history(spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Placed lines of a published history, of the months from ``first`` to
    ``last`` (first days of months) alone where these are given."""
    rows = _read(spark, path).where(F.col("outcome") == PLACED)
    if first is not None:
        rows = rows.where(F.col("order_month") >= F.lit(first))
    if last is not None:
        rows = rows.where(F.col("order_month") <= F.lit(last))
    return rows.drop("outcome")


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that could not be placed, as stored, each with its outcome."""
    return _read(spark, path).where(F.col("outcome") != PLACED).select(*_LINE, "outcome")


def publish_sales_history(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the history below ``target`` in folders by outcome and month;
    returns lines, units and sales of each, counted from what was written.

    Rows move once more before they are written, so that a month has few files;
    Spark splits months that are large and joins small ones."""
    path = target or new_run_folder(spark, scratch_path(spark, "sales-history"))
    rows = placed_lines(spark, source).hint("rebalance", "outcome", "order_month")
    rows.write.mode("errorifexists").partitionBy("outcome", "order_month").parquet(path)
    return _read(spark, path).groupBy("outcome", "order_month").agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("sold_quantity"),
        F.sum(F.col("quantity") * F.col("price")).cast("decimal(31,2)").alias("total_sales"),
    )


SALES_HISTORY_SQL = """
WITH l AS (SELECT i.quantity, i.price, o.order_date,
             CASE WHEN o.order_id IS NULL THEN 'no_order' WHEN o.order_date IS NULL THEN 'no_date' WHEN p.product_id IS NULL THEN 'no_product'
                  WHEN c.category_id IS NULL THEN 'no_category' ELSE 'placed' END AS outcome
      FROM order_items i LEFT JOIN shop_orders o USING (order_id) LEFT JOIN products p ON p.product_id = i.product_id
      LEFT JOIN categories c ON c.category_id = p.category_id)
SELECT outcome, CASE WHEN outcome = 'placed' THEN CAST(DATE_TRUNC('month', order_date) AS DATE) END AS order_month, COUNT(*) AS line_count,
       CAST(SUM(quantity) AS BIGINT) AS sold_quantity, CAST(SUM(quantity * price) AS DECIMAL(31, 2)) AS total_sales
FROM l GROUP BY 1, 2
"""
