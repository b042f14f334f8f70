"""Inventory reads: offer details, a seller's listings, in-stock offers per
product, products a seller does not list yet, stock summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions.columns import contains_like, contains_literal, full_name, mean_or_zero
from tradepost.functions.ranking import page_per_group, rank_rows
from tradepost.operators.reviews import rating_totals
from tradepost.sources.tables import Shop, open_shop

UNLISTED_PAGE = 9


def _eq(df: DataFrame, col: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(col) == F.lit(value))


def _sellers(shop: Shop) -> DataFrame:
    return shop.accounts.select(
        F.col("user_id").alias("seller_id"), full_name("first_name", "last_name").alias("seller_name")
    )


def inventory_details(
    spark: SparkSession,
    source,
    inventory_id: int | None = None,
    seller_id: int | None = None,
    product_id: int | None = None,
) -> DataFrame:
    """Offers with product, category and seller names and the seller's
    unrounded mean review rating (0 without reviews)."""
    shop = open_shop(spark, source)
    inv = shop.inventory
    for col, value in (("inventory_id", inventory_id), ("seller_id", seller_id), ("product_id", product_id)):
        inv = _eq(inv, col, value)
    products = shop.products.select("product_id", "product_name", "category_id", "image")
    cats = shop.categories.select("category_id", "category_name")
    ratings = rating_totals(shop, "seller_id").withColumnRenamed("target_id", "seller_id")
    out = (
        inv.select("inventory_id", "seller_id", "product_id", "quantity", "unit_price")
        .join(products, "product_id", "inner")
        .join(cats, "category_id", "inner")
        .join(_sellers(shop), "seller_id", "inner")
        .join(ratings, "seller_id", "left")
    )
    return out.select(
        "inventory_id", "seller_id", "seller_name", "product_id", "product_name", "category_id", "category_name",
        "image", "quantity", "unit_price",
        mean_or_zero(F.col("rating_sum"), F.coalesce(F.col("review_count"), F.lit(0))).alias("seller_rating"),
    )


def seller_inventory(
    spark: SparkSession,
    source,
    seller_id: int | None = None,
    search_query: str | None = None,
    category_id: int | None = None,
    limit: int = 20,
    offset: int = 0,
) -> DataFrame:
    """One page of each seller's offers in product-name order, with the
    seller's number of matching offers."""
    shop = open_shop(spark, source)
    products = _eq(shop.products, "category_id", category_id).select("product_id", "product_name", "category_id")
    if search_query is not None:
        products = products.where(contains_like("product_name", search_query))
    offers = (
        _eq(shop.inventory, "seller_id", seller_id)
        .select("inventory_id", "seller_id", "product_id", "quantity", "unit_price")
        .join(products, "product_id", "inner")
        .join(shop.categories.select("category_id", "category_name"), "category_id", "inner")
        .join(shop.accounts.select(F.col("user_id").alias("seller_id")), "seller_id", "left_semi")
    )
    order = [F.col("product_name").asc_nulls_last(), F.col("inventory_id").asc()]
    paged = page_per_group(offers, ["seller_id"], order, offset, limit)
    totals = offers.groupBy("seller_id").agg(F.count(F.lit(1)).alias("total_count"))
    return paged.join(totals, "seller_id", "inner").select(
        "seller_id", "position", "inventory_id", "product_id", "product_name", "category_name", "quantity",
        "unit_price", "total_count",
    )


def product_offers(spark: SparkSession, source, product_id: int | None = None) -> DataFrame:
    """Each product's in-stock offers, cheapest first, with seller names."""
    shop = open_shop(spark, source)
    offers = (
        _eq(shop.inventory, "product_id", product_id)
        .where(F.col("quantity") > 0)
        .select("inventory_id", "seller_id", "product_id", "quantity", "unit_price")
        .join(shop.products.select("product_id"), "product_id", "left_semi")
        .join(_sellers(shop), "seller_id", "inner")
    )
    ranked = rank_rows(offers, [F.col("unit_price").asc(), F.col("inventory_id").asc()], ["product_id"], "rank")
    return ranked.select("product_id", "rank", "inventory_id", "seller_id", "seller_name", "quantity", "unit_price")


def unlisted_products(
    spark: SparkSession,
    source,
    sellers: list[int] | DataFrame | None = None,
    search: str | None = None,
    category_id: int | None = None,
    page: int = 1,
) -> DataFrame:
    """For each given seller, one page (nine rows) of the products it does not
    offer yet, in name order, with the number of such products.

    No (seller, product) pairs are formed.  Matching products get a global
    rank g.  For a seller whose offered matching products have ranks
    o_1 < ... < o_m, let c_i = o_i - i (products it does not offer that come
    before o_i).  Its q-th unlisted product is the one with global rank
    q + #{i : c_i < q}.  So each seller needs only its own offers and the
    nine page positions, whatever the size of the catalog.
    """
    if page < 1:
        raise ValueError("page starts at 1")
    shop = open_shop(spark, source)
    if sellers is None:
        seller_ids = shop.accounts.where(F.col("is_seller")).select(F.col("user_id").alias("seller_id"))
    elif isinstance(sellers, DataFrame):
        seller_ids = sellers.select(F.col(sellers.columns[0]).cast("long").alias("seller_id"))
    else:
        seller_ids = spark.createDataFrame([(int(s),) for s in sellers], "seller_id long")
    seller_ids = seller_ids.distinct()

    products = _eq(shop.products, "category_id", category_id).select("product_id", "product_name")
    if search is not None:
        products = products.where(contains_literal("product_name", search))
    ranked = rank_rows(products, [F.col("product_name").asc_nulls_last(), F.col("product_id").asc()], None, "g")
    total = ranked.agg(F.count(F.lit(1))).scalar()

    offered = (
        shop.inventory.select("seller_id", "product_id")
        .join(seller_ids, "seller_id", "left_semi")
        .distinct()
        .join(ranked.select("product_id", "g"), "product_id", "inner")
    )
    numbered = rank_rows(offered, [F.col("g").asc()], ["seller_id"], "i").withColumn("c", F.col("g") - F.col("i"))
    offered_count = offered.groupBy("seller_id").agg(F.count(F.lit(1)).alias("m"))

    first = (page - 1) * UNLISTED_PAGE + 1
    positions = seller_ids.withColumn("position", F.explode(F.sequence(F.lit(first), F.lit(first + UNLISTED_PAGE - 1))))
    # Only offered products with c below the page's last position can shift
    # it; the rest are dropped before the join.
    last = first + UNLISTED_PAGE - 1
    skips = (
        positions.join(numbered.where(F.col("c") < last).select("seller_id", "c"), "seller_id", "inner")
        .where(F.col("c") < F.col("position"))
        .groupBy("seller_id", "position")
        .agg(F.count(F.lit(1)).alias("skip"))
    )
    counts = seller_ids.join(offered_count, "seller_id", "left").select(
        "seller_id", (total - F.coalesce(F.col("m"), F.lit(0))).alias("total_count")
    )
    located = (
        positions.join(skips, ["seller_id", "position"], "left")
        .join(counts, "seller_id", "inner")
        .where(F.col("position") <= F.col("total_count"))
        .withColumn("g", F.col("position") + F.coalesce(F.col("skip"), F.lit(0)))
    )
    out = located.join(ranked, "g", "inner")
    return out.select(
        "seller_id", F.col("position").cast("int").alias("position"), "product_id", "product_name",
        F.col("total_count").cast("long").alias("total_count"),
    )


def inventory_summary(spark: SparkSession, source, seller_id: int | None = None) -> DataFrame:
    """Per seller: number of offers, stock value and low-stock offers."""
    shop = open_shop(spark, source)
    return (
        _eq(shop.inventory, "seller_id", seller_id)
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("listing_count"),
            F.sum(F.col("quantity") * F.col("unit_price")).alias("stock_value"),
            F.count_if(F.col("quantity") < 5).alias("low_stock_count"),
        )
    )


def low_stock(spark: SparkSession, source, seller_id: int | None = None, threshold: int = 5) -> DataFrame:
    """Offers whose stock is under the threshold, empty and negative included."""
    shop = open_shop(spark, source)
    return (
        _eq(shop.inventory, "seller_id", seller_id)
        .where(F.col("quantity") < F.lit(threshold))
        .select("inventory_id", "seller_id", "product_id", "quantity", "unit_price")
    )


INVENTORY_SUMMARY_SQL = """
SELECT seller_id, COUNT(*) AS listing_count, CAST(SUM(quantity * unit_price) AS DECIMAL(31,2)) AS stock_value,
       COUNT(*) FILTER (WHERE quantity < 5) AS low_stock_count
FROM inventory GROUP BY seller_id
"""

LOW_STOCK_SQL = """
SELECT inventory_id, seller_id, product_id, quantity, unit_price FROM inventory WHERE quantity < 5
"""

PRODUCT_OFFERS_SQL = """
SELECT i.product_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY i.product_id ORDER BY i.unit_price, i.inventory_id) AS INTEGER) AS rank,
       i.inventory_id, i.seller_id, COALESCE(a.first_name, '') || ' ' || COALESCE(a.last_name, '') AS seller_name,
       i.quantity, i.unit_price
FROM inventory i JOIN accounts a ON a.user_id = i.seller_id
WHERE i.quantity > 0 AND i.product_id IN (SELECT product_id FROM products)
"""

UNLISTED_PRODUCTS_SQL = """
WITH s AS (SELECT user_id AS seller_id FROM accounts WHERE is_seller),
     c AS (SELECT s.seller_id, p.product_id, p.product_name,
                  ROW_NUMBER() OVER (PARTITION BY s.seller_id ORDER BY p.product_name NULLS LAST, p.product_id) AS pos,
                  COUNT(*) OVER (PARTITION BY s.seller_id) AS total_count
           FROM s, products p
           WHERE NOT EXISTS (SELECT 1 FROM inventory i WHERE i.seller_id = s.seller_id AND i.product_id = p.product_id))
SELECT seller_id, CAST(pos AS INTEGER) AS position, product_id, product_name, total_count FROM c WHERE pos <= 9
"""


def count_inventory(
    spark: SparkSession, source, search_query: str | None = None, category_id: int | None = None, seller_id: int | None = None
) -> DataFrame:
    """Per seller or for one seller, offers matching a product-name search and category (the
    count shown above a seller's listing page)."""
    shop = open_shop(spark, source)
    products = _eq(shop.products, "category_id", category_id).select("product_id", "product_name")
    if search_query is not None:
        products = products.where(contains_like("product_name", search_query))
    return (
        _eq(shop.inventory, "seller_id", seller_id).select("seller_id", "product_id")
        .join(products, "product_id", "left_semi")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("offer_count"))
    )


COUNT_INVENTORY_SQL = """
SELECT seller_id, COUNT(*) AS offer_count FROM inventory
WHERE product_id IN (SELECT product_id FROM products) GROUP BY seller_id
"""

INVENTORY_DETAILS_SQL = """
SELECT i.inventory_id, i.seller_id, COALESCE(a.first_name, '') || ' ' || COALESCE(a.last_name, '') AS seller_name,
       i.product_id, p.product_name, p.category_id, c.category_name, p.image, i.quantity, i.unit_price,
       COALESCE((SELECT CAST(SUM(rating) AS DOUBLE) / COUNT(*) FROM reviews r WHERE r.seller_id = i.seller_id), 0.0)
         AS seller_rating
FROM inventory i JOIN products p ON p.product_id = i.product_id JOIN categories c ON c.category_id = p.category_id
JOIN accounts a ON a.user_id = i.seller_id
"""

SELLER_INVENTORY_SQL = """
WITH m AS (
  SELECT i.seller_id, i.inventory_id, i.product_id, p.product_name, c.category_name, i.quantity, i.unit_price
  FROM inventory i JOIN products p ON p.product_id = i.product_id JOIN categories c ON c.category_id = p.category_id
  WHERE i.seller_id IN (SELECT user_id FROM accounts)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY product_name NULLS LAST, inventory_id) AS pos,
             COUNT(*) OVER (PARTITION BY seller_id) AS total_count FROM m)
SELECT seller_id, CAST(pos AS INTEGER) AS position, inventory_id, product_id, product_name, category_name, quantity,
       unit_price, total_count
FROM r WHERE pos <= 20
"""
