"""Stored figures against the rows they were derived from.

Orders keep a total, a count and a status, reviews keep vote counters, offers
keep a copy of their product's owner.  Nothing keeps these in step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.plans.reviews import stored_votes
from tradepost.sources.tables import open_shop


def _differences(rows: DataFrame, table: str, key: str, figures: dict[str, Column]) -> DataFrame:
    """One row per figure of ``rows`` that is not what it should be.  ``figures``:
    the derived value of each stored column, as text."""
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("column_name"), F.col(name).cast("string").alias("stored_value"), derived.alias("derived_value"))
            for name, derived in figures.items()
        ]
    )
    wrong = F.filter(pairs, lambda p: ~p["stored_value"].eqNullSafe(p["derived_value"]))
    return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.explode(wrong).alias("p")).select(
        "table_name", "row_id", "p.*"
    )


def reconcile_stored_figures(spark: SparkSession, source) -> DataFrame:
    """Every stored total, count, status, vote counter or copied owner that
    disagrees with its source rows, both values as text.  The orders' three
    figures come from one pass over the lines."""
    shop = open_shop(spark, source)
    lines = shop.order_items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("_total"), F.sum("quantity").alias("_count"),
        F.max((F.col("status") == "Unfulfilled").cast("int")).alias("_open"),
    )
    orders = shop.shop_orders.join(lines, "order_id", "left")
    # Without lines there is no status to derive: the stored one stands.
    status = F.when(F.col("_open").isNull(), F.col("order_status")).when(F.col("_open") == 1, "Unfulfilled").otherwise("Fulfilled")
    total = F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(31,2)").cast("string")
    figures = {"total_amount": total, "num_products": F.coalesce("_count", F.lit(0)).cast("string"), "order_status": status}
    votes = stored_votes(shop).groupBy("review_id").agg(F.count_if(F.col("vote") == 1).alias("_up"), F.count_if(F.col("vote") == -1).alias("_down"))
    counters = {c: F.coalesce(v, F.lit(0)).cast("string") for c, v in (("upvotes", "_up"), ("downvotes", "_down"))}
    owners = shop.products.select("product_id", F.col("owner_id").alias("_owner"))
    return (
        _differences(orders, "shop_orders", "order_id", figures)
        .unionByName(_differences(shop.reviews.join(votes, "review_id", "left"), "reviews", "review_id", counters))
        .unionByName(
            _differences(shop.inventory.join(owners, "product_id"), "inventory", "inventory_id", {"owner_id": F.col("_owner").cast("string")})
        )
    )


RECONCILE_STORED_FIGURES_SQL = """
WITH l AS (SELECT order_id, SUM(quantity * price) AS total, SUM(quantity) AS n, BOOL_OR(status = 'Unfulfilled') AS open
           FROM order_items GROUP BY 1),
v AS (SELECT user_id, review_id, vote_type FROM review_votes WHERE vote_type IN (1, -1)
      QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id, review_id ORDER BY voted_at DESC NULLS LAST, vote_type DESC) = 1),
c AS (SELECT review_id, COUNT(*) FILTER (vote_type = 1) AS up, COUNT(*) FILTER (vote_type = -1) AS down FROM v GROUP BY 1),
f AS (
  SELECT 'shop_orders' AS table_name, order_id AS row_id, 'total_amount' AS column_name, CAST(total_amount AS VARCHAR) AS stored_value,
         CAST(CAST(COALESCE(total, 0) AS DECIMAL(31, 2)) AS VARCHAR) AS derived_value FROM shop_orders LEFT JOIN l USING (order_id)
  UNION ALL SELECT 'shop_orders', order_id, 'num_products', CAST(num_products AS VARCHAR), CAST(COALESCE(n, 0) AS VARCHAR)
  FROM shop_orders LEFT JOIN l USING (order_id)
  UNION ALL SELECT 'shop_orders', order_id, 'order_status', order_status, CASE WHEN open THEN 'Unfulfilled' ELSE 'Fulfilled' END
  FROM shop_orders JOIN l USING (order_id)
  UNION ALL SELECT 'reviews', review_id, 'upvotes', CAST(upvotes AS VARCHAR), CAST(COALESCE(up, 0) AS VARCHAR)
  FROM reviews LEFT JOIN c USING (review_id)
  UNION ALL SELECT 'reviews', review_id, 'downvotes', CAST(downvotes AS VARCHAR), CAST(COALESCE(down, 0) AS VARCHAR)
  FROM reviews LEFT JOIN c USING (review_id)
  UNION ALL SELECT 'inventory', inventory_id, 'owner_id', CAST(i.owner_id AS VARCHAR), CAST(p.owner_id AS VARCHAR)
  FROM inventory i JOIN products p USING (product_id))
SELECT * FROM f WHERE stored_value IS DISTINCT FROM derived_value
"""
