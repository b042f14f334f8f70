"""Catalog reads: categories, product details with ratings, offers and
prices, search, browsing and badges.

Prices live in offers (inventory rows), so every price is an aggregate over
offers that is computed per product *before* it meets the product rows; the
review count is never multiplied by the number of offers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions.columns import ceil_div, contains_like, full_name, int_div, mean_or_zero
from tradepost.functions.ranking import rank_rows
from tradepost.operators.reviews import rating_totals
from tradepost.sources.tables import Shop, open_shop

PRODUCT_COLUMNS = [
    "product_id", "category_id", "product_name", "description", "image", "owner_id", "created_at", "updated_at",
]
SORT_COLUMNS = {"name": "product_name", "price": "price", "rating": "avg_rating", "newest": "created_at"}
PAGE_SIZE = 12


def _eq(df: DataFrame, col: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(col) == F.lit(value))


def product_base(shop: Shop) -> DataFrame:
    """Products with a category row and an owner account, with category and
    owner names."""
    cats = shop.categories.select("category_id", "category_name")
    owners = shop.accounts.select(
        F.col("user_id").alias("owner_id"), full_name("first_name", "last_name").alias("owner_name")
    )
    return shop.products.join(cats, "category_id", "inner").join(owners, "owner_id", "inner")


def with_ratings(shop: Shop, df: DataFrame) -> DataFrame:
    """Add avg_rating (unrounded, 0 without reviews) and review_count."""
    totals = rating_totals(shop, "product_id").withColumnRenamed("target_id", "product_id")
    joined = df.join(totals, "product_id", "left")
    count = F.coalesce(F.col("review_count"), F.lit(0)).cast("long")
    return joined.withColumn("avg_rating", mean_or_zero(F.col("rating_sum"), count)).withColumn(
        "review_count", count
    ).drop("rating_sum")


def in_stock_price(shop: Shop, name: str = "price") -> DataFrame:
    """Lowest unit_price among each product's offers with stock above 0."""
    return (
        shop.inventory.where(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.min("unit_price").alias(name))
    )


def any_offer_price(shop: Shop, name: str = "price") -> DataFrame:
    """Lowest unit_price among all of each product's offers, stock ignored."""
    return shop.inventory.groupBy("product_id").agg(F.min("unit_price").alias(name))


def best_offer_per_product(shop: Shop) -> DataFrame:
    """The cheapest in-stock offer of each product, lowest inventory_id on ties.
    Columns: product_id, best_price, best_seller_id, best_inventory_id."""
    best = (
        shop.inventory.where(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.min(F.struct("unit_price", "inventory_id", "seller_id")).alias("b"))
    )
    return best.select(
        "product_id",
        F.col("b.unit_price").alias("best_price"),
        F.col("b.seller_id").alias("best_seller_id"),
        F.col("b.inventory_id").alias("best_inventory_id"),
    )


def _sort_order(sort_by: str, sort_dir: str, price_col: str = "price") -> list[Column]:
    if sort_by not in SORT_COLUMNS:
        raise ValueError(f"unknown sort_by {sort_by!r}; use one of {sorted(SORT_COLUMNS)}")
    if sort_dir not in ("asc", "desc"):
        raise ValueError(f"unknown sort_dir {sort_dir!r}")
    col = F.col(SORT_COLUMNS[sort_by] if sort_by != "price" else price_col)
    key = col.desc_nulls_first() if sort_dir == "desc" else col.asc_nulls_last()
    return [key, F.col("product_id").asc()]


def category_lookup(
    spark: SparkSession, source, category_id: int | None = None, name: str | None = None
) -> DataFrame:
    """Categories by id, by name ignoring case, or all of them."""
    shop = open_shop(spark, source)
    cats = _eq(shop.categories, "category_id", category_id)
    if name is not None:
        cats = cats.where(F.lower(F.col("category_name")) == F.lower(F.lit(name)))
    return cats.select("category_id", "category_name", "created_at")


def category_product_counts(spark: SparkSession, source) -> DataFrame:
    """Products per category, keeping categories without products."""
    shop = open_shop(spark, source)
    counts = shop.products.groupBy("category_id").agg(F.count(F.lit(1)).alias("product_count"))
    return shop.categories.join(counts, "category_id", "left").select(
        "category_id", "category_name", F.coalesce("product_count", F.lit(0)).cast("long").alias("product_count")
    )


def product_details(
    spark: SparkSession,
    source,
    product_id: int | None = None,
    category_id: int | None = None,
    owner_id: int | None = None,
) -> DataFrame:
    """Products with category name, owner name, mean rating and review count."""
    shop = open_shop(spark, source)
    base = product_base(shop)
    for col, value in (("product_id", product_id), ("category_id", category_id), ("owner_id", owner_id)):
        base = _eq(base, col, value)
    return with_ratings(shop, base).select(*PRODUCT_COLUMNS, "category_name", "owner_name", "avg_rating", "review_count")


def best_offers(spark: SparkSession, source) -> DataFrame:
    """Every product's lowest in-stock price and its offer; 0.00 and no seller
    when nothing is in stock."""
    shop = open_shop(spark, source)
    best = best_offer_per_product(shop)
    out = shop.products.select("product_id").join(best, "product_id", "left")
    return out.select(
        "product_id",
        F.coalesce("best_price", F.lit(0).cast("decimal(10,2)")).alias("best_price"),
        "best_seller_id",
        "best_inventory_id",
    )


def _search_matches(
    shop: Shop, query: str | None, category_id: int | None, min_price, max_price
) -> DataFrame:
    base = _eq(product_base(shop), "category_id", category_id)
    if query is not None:
        base = base.where(contains_like("product_name", query) | contains_like("description", query))
    priced = base.join(in_stock_price(shop), "product_id", "left")
    if min_price is not None:
        priced = priced.where(F.col("price") >= F.lit(Decimal(str(min_price))))
    if max_price is not None:
        priced = priced.where(F.col("price") <= F.lit(Decimal(str(max_price))))
    return priced


def search_products(
    spark: SparkSession,
    source,
    query: str | None = None,
    category_id: int | None = None,
    min_price=None,
    max_price=None,
    sort_by: str = "name",
    sort_dir: str = "asc",
    limit: int = 12,
    offset: int = 0,
) -> DataFrame:
    """One page of catalog search results with the total number of matches.

    The page is a distributed top-(offset+limit) (each task keeps its best
    rows); the total is a scalar subquery, not a join.
    """
    shop = open_shop(spark, source)
    order = _sort_order(sort_by, sort_dir)
    matches = with_ratings(shop, _search_matches(shop, query, category_id, min_price, max_price))
    total = matches.agg(F.count(F.lit(1))).scalar()
    page = matches.orderBy(*order).limit(offset + limit)
    ranked = rank_rows(page, order, None, "position", partitions=1).where(F.col("position") > offset)
    return ranked.select(
        "position", "product_id", "product_name", "category_name", "price", "avg_rating", "review_count",
        total.alias("total_count"),
    )


def products_by_price(spark: SparkSession, source, sort_dir: str = "asc") -> DataFrame:
    """The whole catalog ranked by lowest in-stock price (0.00 when unstocked);
    equal prices keep name order in both directions.  Pages of 12."""
    if sort_dir not in ("asc", "desc"):
        raise ValueError(f"unknown sort_dir {sort_dir!r}")
    shop = open_shop(spark, source)
    priced = shop.products.select("product_id", "product_name").join(in_stock_price(shop), "product_id", "left")
    priced = priced.withColumn("price", F.coalesce("price", F.lit(0).cast("decimal(10,2)")))
    price_key = F.col("price").desc() if sort_dir == "desc" else F.col("price").asc()
    order = [price_key, F.col("product_name").asc_nulls_last(), F.col("product_id").asc()]
    ranked = rank_rows(priced, order, None, "position")
    return ranked.select(
        "position", ceil_div(F.col("position"), PAGE_SIZE).alias("page"), "product_id", "product_name", "price"
    )


def browse_category(
    spark: SparkSession, source, category_id: int | None = None, sort_by: str = "name", sort_dir: str = "asc"
) -> DataFrame:
    """Every category's products with their lowest price over all offers,
    ranked within the category, in pages of 12.  Categories are few and
    uneven, so positions are computed by range partitioning, not one task per
    category."""
    shop = open_shop(spark, source)
    order = _sort_order(sort_by, sort_dir)
    base = _eq(product_base(shop), "category_id", category_id).join(any_offer_price(shop), "product_id", "left")
    rated = with_ratings(shop, base)
    ranked = rank_rows(rated, order, ["category_id"], "position")
    return ranked.select(
        "category_id", "position", ceil_div(F.col("position"), PAGE_SIZE).alias("page"), "product_id",
        "product_name", "price", "avg_rating", "review_count",
    )


def _top_global(df: DataFrame, order: list[Column], k: int, name: str) -> DataFrame:
    """The first k rows of a global order with their rank (k is small)."""
    return rank_rows(df.orderBy(*order).limit(k), order, None, name, partitions=1)


def featured_products(spark: SparkSession, source, limit: int = 6) -> DataFrame:
    """The best-rated products, most reviewed first among equal ratings."""
    shop = open_shop(spark, source)
    rated = with_ratings(shop, product_base(shop))
    order = [F.col("avg_rating").desc(), F.col("review_count").desc(), F.col("product_id").asc()]
    return _top_global(rated, order, limit, "rank").select(
        "rank", "product_id", "product_name", "avg_rating", "review_count"
    )


def available_products(spark: SparkSession, source) -> DataFrame:
    """Products that some seller has in stock, with details and ratings."""
    shop = open_shop(spark, source)
    stocked = shop.inventory.where(F.col("quantity") > 0).select("product_id")
    base = product_base(shop).join(stocked, "product_id", "left_semi")
    return with_ratings(shop, base).select(
        "product_id", "product_name", "category_name", "owner_name", "avg_rating", "review_count"
    )


def top_expensive_products(spark: SparkSession, source, k: int = 5) -> DataFrame:
    """The k products with the highest offer price above zero, stock ignored."""
    shop = open_shop(spark, source)
    highest = (
        shop.inventory.where(F.col("unit_price") > 0).groupBy("product_id").agg(F.max("unit_price").alias("max_price"))
    )
    base = product_base(shop).join(highest, "product_id", "inner")
    order = [F.col("max_price").desc(), F.col("product_id").asc()]
    top = _top_global(base, order, k, "rank")
    return with_ratings(shop, top).select("rank", "product_id", "product_name", "max_price", "avg_rating", "review_count")


def rating_badges(spark: SparkSession, source) -> DataFrame:
    """Each product's mean rating turned into the badge and star counts the
    shop draws: "Top Rated" at 4.5 and above; catalog stars floor the mean to
    one decimal and show a half star for any remainder; review-page stars
    floor to a multiple of one half.  Floors use the exact sum and count."""
    shop = open_shop(spark, source)
    totals = rating_totals(shop, "product_id").withColumnRenamed("target_id", "product_id")
    joined = shop.products.select("product_id").join(totals, "product_id", "left")
    s = F.coalesce(F.col("rating_sum"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("review_count"), F.lit(0)).cast("long")
    has = n > 0
    # Exact floors of s/n, 10*s/n and 2*s/n (ratings are never negative in
    # practice; a negative sum floors through the same integer identity).
    def floor_ratio(num: Column) -> Column:
        q = int_div(F.abs(num), n)
        exact = F.pmod(F.abs(num), n) == 0
        return F.when(num >= 0, q).otherwise(F.when(exact, -q).otherwise(-q - 1))

    full = F.when(has, F.least(F.lit(5), floor_ratio(s)).cast("int")).otherwise(F.lit(0))
    tenths = F.when(has, floor_ratio(s * 10)).otherwise(F.lit(0))
    halves = F.when(has, floor_ratio(s * 2)).otherwise(F.lit(0))
    return joined.select(
        "product_id",
        mean_or_zero(s, n).alias("avg_rating"),
        F.when(has, s * 2 >= n * 9).otherwise(F.lit(False)).alias("top_rated"),
        full.alias("catalog_full_stars"),
        ((F.pmod(tenths, F.lit(10)) != 0) & (full < 5)).alias("catalog_half_star"),
        F.least(F.lit(5.0), halves.cast("double") / 2.0).alias("review_page_stars"),
    )


def product_overview(
    spark: SparkSession, source, viewer_id: int | None = None, product_id: int | None = None
) -> DataFrame:
    """For each product, its cheapest in-stock seller's review summary (mean,
    count, star histogram, most helpful review) and whether the viewer has
    received goods from that seller."""
    from tradepost.operators.reviews import top_review_struct
    from tradepost.operators.orders import verified_pairs

    shop = open_shop(spark, source)
    best = best_offer_per_product(shop).select("product_id", F.col("best_seller_id").alias("seller_id"))
    stats = (
        shop.reviews.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.sum("rating").alias("_s"),
            F.count(F.lit(1)).alias("_n"),
            F.max(top_review_struct()).alias("_top"),
            *[F.count_if(F.col("rating") == k).alias(f"_r{k}") for k in range(1, 6)],
        )
    )
    from tradepost.functions.columns import round_half_up_ratio

    products = _eq(shop.products.select("product_id"), "product_id", product_id)
    joined = products.join(best, "product_id", "left").join(stats, "seller_id", "left")
    if viewer_id is not None:
        bought = verified_pairs(shop).where(F.col("buyer_id") == F.lit(viewer_id)).select("seller_id").withColumn(
            "_bought", F.lit(True)
        )
        joined = joined.join(bought, "seller_id", "left")
    else:
        joined = joined.withColumn("_bought", F.lit(None).cast("boolean"))
    chosen = F.col("seller_id").isNotNull()
    stars = F.create_map(*[x for k in range(1, 6) for x in (F.lit(k), F.coalesce(F.col(f"_r{k}"), F.lit(0)).cast("long"))])
    return joined.select(
        "product_id",
        "seller_id",
        F.when(chosen, F.coalesce(round_half_up_ratio(F.col("_s"), F.col("_n")), F.lit(0).cast("decimal(10,2)"))).alias(
            "seller_avg_rating"
        ),
        F.when(chosen, F.coalesce(F.col("_n"), F.lit(0)).cast("long")).alias("seller_review_count"),
        F.when(chosen, stars).alias("stars"),
        F.col("_top.id").alias("top_review_id"),
        F.when(chosen, F.coalesce(F.col("_bought"), F.lit(False))).alias("viewer_bought"),
    )


PRODUCT_DETAILS_SQL = """
SELECT p.product_id, p.category_id, p.product_name, p.description, p.image, p.owner_id, p.created_at, p.updated_at,
       c.category_name, COALESCE(a.first_name, '') || ' ' || COALESCE(a.last_name, '') AS owner_name,
       COALESCE(CAST(r.s AS DOUBLE) / r.n, 0.0) AS avg_rating, COALESCE(r.n, 0) AS review_count
FROM products p
JOIN categories c ON p.category_id = c.category_id
JOIN accounts a ON p.owner_id = a.user_id
LEFT JOIN (SELECT product_id, SUM(rating) AS s, COUNT(*) AS n FROM reviews
           WHERE product_id IS NOT NULL GROUP BY product_id) r ON r.product_id = p.product_id
"""

BEST_OFFERS_SQL = """
WITH o AS (SELECT product_id, unit_price, seller_id, inventory_id,
                  ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY unit_price, inventory_id) AS k
           FROM inventory WHERE quantity > 0)
SELECT p.product_id, COALESCE(o.unit_price, CAST(0 AS DECIMAL(10,2))) AS best_price,
       o.seller_id AS best_seller_id, o.inventory_id AS best_inventory_id
FROM products p LEFT JOIN o ON o.product_id = p.product_id AND o.k = 1
"""

PRODUCTS_BY_PRICE_SQL = """
WITH priced AS (
  SELECT p.product_id, p.product_name,
         COALESCE((SELECT MIN(unit_price) FROM inventory i WHERE i.product_id = p.product_id AND i.quantity > 0),
                  CAST(0 AS DECIMAL(10,2))) AS price
  FROM products p)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY price, product_name NULLS LAST, product_id) AS INTEGER) AS position,
       CAST(CEIL(ROW_NUMBER() OVER (ORDER BY price, product_name NULLS LAST, product_id) / 12.0) AS INTEGER) AS page,
       product_id, product_name, price
FROM priced
"""

CATEGORY_PRODUCT_COUNTS_SQL = """
SELECT c.category_id, c.category_name,
       (SELECT COUNT(*) FROM products p WHERE p.category_id = c.category_id) AS product_count
FROM categories c
"""


def count_products(
    spark: SparkSession,
    source,
    query: str | None = None,
    category_id: int | None = None,
    min_price=None,
    max_price=None,
) -> DataFrame:
    """Number of distinct products matching the catalog search filters (the
    figure the search page shows above its results)."""
    shop = open_shop(spark, source)
    matches = _search_matches(shop, query, category_id, min_price, max_price)
    return matches.agg(F.count_distinct("product_id").alias("product_count"))


COUNT_PRODUCTS_SQL = """
SELECT COUNT(DISTINCT p.product_id) AS product_count
FROM products p JOIN categories c ON p.category_id = c.category_id JOIN accounts a ON p.owner_id = a.user_id
"""


_RATED_PRODUCTS_SQL = """
  SELECT p.*, c.category_name, COALESCE(a.first_name, '') || ' ' || COALESCE(a.last_name, '') AS owner_name,
         COALESCE(CAST(r.s AS DOUBLE) / r.n, 0.0) AS avg_rating, COALESCE(r.n, 0) AS review_count
  FROM products p JOIN categories c ON p.category_id = c.category_id JOIN accounts a ON p.owner_id = a.user_id
  LEFT JOIN (SELECT product_id, SUM(rating) AS s, COUNT(*) AS n FROM reviews
             WHERE product_id IS NOT NULL GROUP BY product_id) r ON r.product_id = p.product_id
"""

SEARCH_PRODUCTS_SQL = f"""
WITH m AS ({_RATED_PRODUCTS_SQL}),
priced AS (SELECT m.*, (SELECT MIN(unit_price) FROM inventory i WHERE i.product_id = m.product_id AND i.quantity > 0)
                       AS price FROM m),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY product_name NULLS LAST, product_id) AS pos,
                  COUNT(*) OVER () AS total_count FROM priced)
SELECT CAST(pos AS INTEGER) AS position, product_id, product_name, category_name, price, avg_rating, review_count,
       total_count
FROM ranked WHERE pos <= 12
"""

BROWSE_CATEGORY_SQL = f"""
WITH m AS ({_RATED_PRODUCTS_SQL}),
priced AS (SELECT m.*, (SELECT MIN(unit_price) FROM inventory i WHERE i.product_id = m.product_id) AS price FROM m),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY product_name NULLS LAST, product_id) AS pos
           FROM priced)
SELECT category_id, CAST(pos AS INTEGER) AS position, CAST(CEIL(pos / 12.0) AS INTEGER) AS page, product_id,
       product_name, price, avg_rating, review_count
FROM ranked
"""

FEATURED_PRODUCTS_SQL = f"""
WITH m AS ({_RATED_PRODUCTS_SQL}),
ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY avg_rating DESC, review_count DESC, product_id) AS rk FROM m)
SELECT CAST(rk AS INTEGER) AS rank, product_id, product_name, avg_rating, review_count FROM ranked WHERE rk <= 6
"""

AVAILABLE_PRODUCTS_SQL = f"""
WITH m AS ({_RATED_PRODUCTS_SQL})
SELECT product_id, product_name, category_name, owner_name, avg_rating, review_count FROM m
WHERE product_id IN (SELECT product_id FROM inventory WHERE quantity > 0)
"""

TOP_EXPENSIVE_PRODUCTS_SQL = f"""
WITH m AS ({_RATED_PRODUCTS_SQL}),
hi AS (SELECT product_id, MAX(unit_price) AS max_price FROM inventory WHERE unit_price > 0 GROUP BY product_id),
ranked AS (SELECT m.*, hi.max_price, ROW_NUMBER() OVER (ORDER BY hi.max_price DESC, m.product_id) AS rk
           FROM m JOIN hi ON hi.product_id = m.product_id)
SELECT CAST(rk AS INTEGER) AS rank, product_id, product_name, max_price, avg_rating, review_count
FROM ranked WHERE rk <= 5
"""

RATING_BADGES_SQL = """
WITH r AS (SELECT p.product_id, COALESCE(SUM(v.rating), 0) AS s, COUNT(v.rating) AS n
           FROM products p LEFT JOIN reviews v ON v.product_id = p.product_id GROUP BY p.product_id)
SELECT product_id,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / n ELSE 0.0 END AS avg_rating,
       n > 0 AND 2 * s >= 9 * n AS top_rated,
       CAST(CASE WHEN n > 0 THEN LEAST(5, s // n) ELSE 0 END AS INTEGER) AS catalog_full_stars,
       CASE WHEN n > 0 THEN (10 * s // n) % 10 <> 0 AND LEAST(5, s // n) < 5 ELSE FALSE END AS catalog_half_star,
       CASE WHEN n > 0 THEN LEAST(5.0, CAST(2 * s // n AS DOUBLE) / 2.0) ELSE 0.0 END AS review_page_stars
FROM r
"""

PRODUCT_OVERVIEW_SQL = """
WITH best AS (
  SELECT product_id, seller_id FROM (
    SELECT product_id, seller_id, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY unit_price, inventory_id) AS k
    FROM inventory WHERE quantity > 0) t WHERE k = 1),
st AS (
  SELECT seller_id, SUM(rating) AS s, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE rating = 1) AS r1, COUNT(*) FILTER (WHERE rating = 2) AS r2,
         COUNT(*) FILTER (WHERE rating = 3) AS r3, COUNT(*) FILTER (WHERE rating = 4) AS r4,
         COUNT(*) FILTER (WHERE rating = 5) AS r5
  FROM reviews WHERE seller_id IS NOT NULL GROUP BY seller_id),
top AS (
  SELECT seller_id, review_id FROM (
    SELECT seller_id, review_id, ROW_NUMBER() OVER (PARTITION BY seller_id
           ORDER BY upvotes - downvotes DESC, review_date DESC NULLS LAST, review_id) AS k
    FROM reviews WHERE seller_id IS NOT NULL) t WHERE k = 1)
SELECT p.product_id, b.seller_id,
       CASE WHEN b.seller_id IS NOT NULL THEN
         COALESCE(CAST(CAST((200 * st.s + st.n) // (2 * st.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)), 0.00) END
         AS seller_avg_rating,
       CASE WHEN b.seller_id IS NOT NULL THEN COALESCE(st.n, 0) END AS seller_review_count,
       CASE WHEN b.seller_id IS NOT NULL THEN MAP {1: COALESCE(st.r1, 0), 2: COALESCE(st.r2, 0), 3: COALESCE(st.r3, 0),
                                                 4: COALESCE(st.r4, 0), 5: COALESCE(st.r5, 0)} END AS stars,
       top.review_id AS top_review_id,
       CASE WHEN b.seller_id IS NOT NULL THEN FALSE END AS viewer_bought
FROM products p LEFT JOIN best b ON b.product_id = p.product_id
LEFT JOIN st ON st.seller_id = b.seller_id LEFT JOIN top ON top.seller_id = b.seller_id
"""

CATEGORY_LOOKUP_SQL = """
SELECT category_id, category_name, created_at FROM categories
"""
