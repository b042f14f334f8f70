"""Order reads: lines, buyer and seller order pages, search, purchase
history, per-seller groups, previews and review prompts.

Paging is per buyer or seller: ``row_number() <= offset + limit`` lets Spark
cut each group to its page inside every map task before the shuffle, and the
nested lines are collected only for the orders on the page.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepost.functions.columns import FULFILLED, UNFULFILLED, contains_like, full_name, round_half_up_ratio, ts_ntz
from tradepost.functions.ranking import page_per_group, rank_rows
from tradepost.sources.tables import Shop, open_shop

ITEM_FIELDS = [
    "product_id", "product_name", "seller_id", "seller_name", "quantity", "price", "line_total", "status",
    "fulfillment_date",
]


def _eq(df: DataFrame, col: str, value) -> DataFrame:
    return df if value is None else df.where(F.col(col) == F.lit(value))


def line_details(shop: Shop, lines: DataFrame | None = None) -> DataFrame:
    """Order lines whose product and seller account exist, with product name
    and image, seller name parts and ``line_total``; repeats stay."""
    lines = shop.order_items if lines is None else lines
    products = shop.products.select("product_id", "product_name", "image")
    sellers = shop.accounts.select(
        F.col("user_id").alias("seller_id"),
        F.col("first_name").alias("seller_first"),
        F.col("last_name").alias("seller_last"),
    )
    return (
        lines.join(products, "product_id", "inner")
        .join(sellers, "seller_id", "inner")
        .withColumn("seller_name", full_name("seller_first", "seller_last"))
        .withColumn("line_total", F.col("price") * F.col("quantity"))
    )


def line_order() -> list[Column]:
    """Order of lines within an order: seller first and last name, product
    name (missing last), then product and seller ids."""
    return [
        F.col("seller_first").asc_nulls_last(),
        F.col("seller_last").asc_nulls_last(),
        F.col("product_name").asc_nulls_last(),
        F.col("product_id").asc(),
        F.col("seller_id").asc(),
        # Repeated line keys with different values: a fixed order, no more.
        F.col("quantity").asc_nulls_last(),
        F.col("price").asc_nulls_last(),
        F.col("status").asc_nulls_last(),
        F.col("fulfillment_date").asc_nulls_last(),
    ]


def nested_items(lines: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Collect each order's lines (or each ``by`` group's) into an ordered array."""
    by = by or ["order_id"]
    key = F.struct(
        F.col("seller_first").isNull().alias("k1n"), F.col("seller_first").alias("k1"),
        F.col("seller_last").isNull().alias("k2n"), F.col("seller_last").alias("k2"),
        F.col("product_name").isNull().alias("k3n"), F.col("product_name").alias("k3"),
        F.col("product_id").alias("k4"), F.col("seller_id").alias("k5"),
        F.col("quantity").isNull().alias("k6n"), F.col("quantity").alias("k6"),
        F.col("price").isNull().alias("k7n"), F.col("price").alias("k7"),
        F.col("status").isNull().alias("k8n"), F.col("status").alias("k8"),
        F.col("fulfillment_date").isNull().alias("k9n"), F.col("fulfillment_date").alias("k9"),
    )
    item = F.struct(*[F.col(c) for c in ITEM_FIELDS])
    return lines.groupBy(*by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct(key.alias("k"), item.alias("v")))), lambda x: x["v"]).alias(
            "items"
        )
    )


def _empty_items() -> Column:
    from pyspark.sql import types as T

    item_type = T.ArrayType(
        T.StructType(
            [
                T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()),
                T.StructField("seller_id", T.LongType()), T.StructField("seller_name", T.StringType()),
                T.StructField("quantity", T.IntegerType()), T.StructField("price", T.DecimalType(10, 2)),
                T.StructField("line_total", T.DecimalType(21, 2)), T.StructField("status", T.StringType()),
                T.StructField("fulfillment_date", T.TimestampNTZType()),
            ]
        )
    )
    return F.array().cast(item_type)


def order_lines(spark: SparkSession, source, order_id: int | None = None, seller_id: int | None = None) -> DataFrame:
    """Order lines with product and seller names and line totals, numbered
    within their order.  A seller's lines keep their places in the whole order."""
    shop = open_shop(spark, source)
    lines = _eq(shop.order_items, "order_id", order_id)
    if seller_id is not None:
        lines = lines.join(lines.where(F.col("seller_id") == seller_id).select("order_id").distinct(), "order_id", "left_semi")
    detailed = line_details(shop, lines)
    # An order's lines are few: numbering them is a window per order.
    w = Window.partitionBy("order_id").orderBy(*line_order())
    numbered = detailed.select(
        "order_id", F.row_number().over(w).alias("line_no"), "product_id", "product_name", "image", "seller_id",
        "seller_name", "quantity", "price", "line_total", "status", "fulfillment_date",
    )
    return _eq(numbered, "seller_id", seller_id)


def _buyers(shop: Shop) -> DataFrame:
    return shop.accounts.select(
        F.col("user_id").alias("buyer_id"), full_name("first_name", "last_name").alias("buyer_name"), "address"
    )


def _attach_items(page: DataFrame, shop: Shop, lines: DataFrame | None = None) -> DataFrame:
    """Join each paged order to its nested lines (only the paged orders' lines
    are read past a semi join)."""
    source_lines = shop.order_items if lines is None else lines
    wanted = page.select("order_id").distinct()
    items = nested_items(line_details(shop, source_lines.join(wanted, "order_id", "left_semi")))
    return page.join(items, "order_id", "left").withColumn("items", F.coalesce(F.col("items"), _empty_items()))


def _with_totals(paged: DataFrame, matches: DataFrame, by: str) -> DataFrame:
    totals = matches.groupBy(by).agg(F.count(F.lit(1)).alias("total_count"))
    return paged.join(totals, by, "inner")


BUYER_ORDER_COLUMNS = [
    "buyer_id", "position", "order_id", "order_date", "total_amount", "num_products", "order_status", "buyer_name",
    "address", "items", "total_count",
]


def buyer_orders(
    spark: SparkSession,
    source,
    buyer_id: int | None = None,
    order_id: int | None = None,
    status: str | None = None,
    limit: int = 10,
    offset: int = 0,
) -> DataFrame:
    """Each buyer's orders newest first, one page, with nested lines and the
    buyer's number of matching orders."""
    shop = open_shop(spark, source)
    orders = _eq(_eq(_eq(shop.shop_orders, "buyer_id", buyer_id), "order_id", order_id), "order_status", status)
    matches = orders.join(_buyers(shop), "buyer_id", "inner")
    order = [F.col("order_date").desc_nulls_first(), F.col("order_id").asc()]
    paged = page_per_group(matches, ["buyer_id"], order, offset, limit)
    out = _attach_items(_with_totals(paged, matches, "buyer_id"), shop)
    return out.select(*BUYER_ORDER_COLUMNS)


def seller_order_status(shop: Shop, seller_id: int | None = None) -> DataFrame:
    """Per (seller, order) holding the seller's lines: pending_count and the
    seller's own status (Unfulfilled while any own line is)."""
    lines = _eq(shop.order_items, "seller_id", seller_id)
    per = lines.groupBy("seller_id", "order_id").agg(F.count_if(F.col("status") == UNFULFILLED).alias("pending_count"))
    return per.withColumn(
        "seller_status", F.when(F.col("pending_count") > 0, F.lit(UNFULFILLED)).otherwise(F.lit(FULFILLED))
    )


def seller_orders(
    spark: SparkSession,
    source,
    seller_id: int | None = None,
    status: str | None = None,
    limit: int = 10,
    offset: int = 0,
    order_id: int | None = None,
) -> DataFrame:
    """Each seller's orders newest first with only the seller's own lines and
    a per-seller fulfilment status; the order total stays the whole order's.
    With ``order_id``, that order alone as each of its sellers sees it."""
    shop = open_shop(spark, source)
    per = _eq(seller_order_status(shop, seller_id), "order_id", order_id)
    if status is not None:
        per = per.where(F.col("seller_status") == F.lit(status))
    headers = shop.shop_orders.select("order_id", "buyer_id", "order_date", "total_amount")
    matches = per.join(headers, "order_id", "inner").join(_buyers(shop), "buyer_id", "inner")
    order = [F.col("order_date").desc_nulls_first(), F.col("order_id").asc()]
    paged = _with_totals(page_per_group(matches, ["seller_id"], order, offset, limit), matches, "seller_id")
    wanted = paged.select("order_id", "seller_id")
    own_lines = shop.order_items.join(wanted, ["order_id", "seller_id"], "left_semi")
    items = nested_items(line_details(shop, own_lines), ["order_id", "seller_id"])
    out = paged.join(items, ["order_id", "seller_id"], "left").withColumn(
        "items", F.coalesce(F.col("items"), _empty_items())
    )
    return out.select(
        "seller_id", "position", "order_id", "buyer_id", "buyer_name", "address", "order_date", "total_amount",
        "seller_status", "pending_count", "items", "total_count",
    )


def _day_after(value) -> Column:
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        value = value.date()
    return ts_ntz(value + _dt.timedelta(days=1))


SEARCH_SORTS = {"date": "order_date", "price": "total_amount", "status": "order_status"}


def search_orders(
    spark: SparkSession,
    source,
    buyer_id: int | None = None,
    search_query: str | None = None,
    seller_id: int | None = None,
    product_id: int | None = None,
    from_date=None,
    to_date=None,
    status: str | None = None,
    sort_by: str = "date",
    sort_order: str = "desc",
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Search each buyer's orders.  With line filters, one single line must
    meet all of them; matching orders come back with all their lines."""
    if sort_by not in SEARCH_SORTS or sort_order not in ("asc", "desc"):
        raise ValueError(f"unknown sort {sort_by!r} {sort_order!r}")
    shop = open_shop(spark, source)
    orders = _eq(_eq(shop.shop_orders, "buyer_id", buyer_id), "order_status", status)
    if from_date is not None:
        orders = orders.where(F.col("order_date") >= ts_ntz(from_date))
    if to_date is not None:
        orders = orders.where(F.col("order_date") < _day_after(to_date))
    if search_query is not None or seller_id is not None or product_id is not None:
        lines = line_details(shop, _eq(_eq(shop.order_items, "seller_id", seller_id), "product_id", product_id))
        if search_query is not None:
            lines = lines.where(contains_like("product_name", search_query) | contains_like("seller_name", search_query))
        orders = orders.join(lines.select("order_id"), "order_id", "left_semi")
    matches = orders.join(_buyers(shop), "buyer_id", "inner")
    col = F.col(SEARCH_SORTS[sort_by])
    key = col.desc_nulls_first() if sort_order == "desc" else col.asc_nulls_last()
    paged = page_per_group(matches, ["buyer_id"], [key, F.col("order_id").asc()], offset, limit)
    out = _attach_items(_with_totals(paged, matches, "buyer_id"), shop)
    return out.select(*BUYER_ORDER_COLUMNS)


def buyer_sellers(spark: SparkSession, source, buyer_id: int | None = None) -> DataFrame:
    """Distinct sellers each buyer has ordered from, by seller name."""
    shop = open_shop(spark, source)
    orders = _eq(shop.shop_orders, "buyer_id", buyer_id).select("order_id", "buyer_id")
    pairs = shop.order_items.select("order_id", "seller_id").join(orders, "order_id", "inner").select(
        "buyer_id", "seller_id"
    ).distinct()
    sellers = shop.accounts.select(F.col("user_id").alias("seller_id"), full_name("first_name", "last_name").alias("seller_name"))
    named = pairs.join(sellers, "seller_id", "inner")
    ranked = rank_rows(named, [F.col("seller_name").asc(), F.col("seller_id").asc()], ["buyer_id"], "position")
    return ranked.select("buyer_id", "position", "seller_id", "seller_name")


def buyer_products(spark: SparkSession, source, buyer_id: int | None = None) -> DataFrame:
    """Distinct products each buyer has ordered, by product name."""
    shop = open_shop(spark, source)
    orders = _eq(shop.shop_orders, "buyer_id", buyer_id).select("order_id", "buyer_id")
    pairs = shop.order_items.select("order_id", "product_id").join(orders, "order_id", "inner").select(
        "buyer_id", "product_id"
    ).distinct()
    named = pairs.join(shop.products.select("product_id", "product_name"), "product_id", "inner")
    ranked = rank_rows(
        named, [F.col("product_name").asc_nulls_last(), F.col("product_id").asc()], ["buyer_id"], "position"
    )
    return ranked.select("buyer_id", "position", "product_id", "product_name")


def verified_pairs(shop: Shop) -> DataFrame:
    """(buyer_id, seller_id, fulfilled_lines) for every buyer who has received
    at least one line (status exactly Fulfilled) from the seller."""
    lines = shop.order_items.where(F.col("status") == FULFILLED).groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    orders = shop.shop_orders.select("order_id", "buyer_id")
    return (
        lines.join(orders, "order_id", "inner")
        .groupBy("buyer_id", "seller_id")
        .agg(F.sum("n").cast("long").alias("fulfilled_lines"))
    )


def verified_purchases(spark: SparkSession, source) -> DataFrame:
    """Every buyer and seller pair where the buyer has received goods from the seller."""
    return verified_pairs(open_shop(spark, source))


def purchases_since(
    spark: SparkSession, source, buyer_id: int | None = None, since=None, order_id: int | None = None
) -> DataFrame:
    """Each buyer's purchased lines from ``since`` on, newest first; with
    ``order_id``, that order's single line with the lowest product and seller."""
    shop = open_shop(spark, source)
    orders = _eq(_eq(shop.shop_orders, "buyer_id", buyer_id), "order_id", order_id).select(
        "order_id", "buyer_id", "order_date"
    )
    if since is not None:
        orders = orders.where(F.col("order_date") >= ts_ntz(since))
    lines = shop.order_items.select("order_id", "product_id", "seller_id").join(orders, "order_id", "inner")
    if order_id is not None:
        lines = lines.orderBy("product_id", "seller_id").limit(1)
    order = [
        F.col("order_date").desc_nulls_last(), F.col("order_id").asc(), F.col("product_id").asc(),
        F.col("seller_id").asc(),
    ]
    ranked = rank_rows(lines, order, ["buyer_id"], "position")
    return ranked.select("buyer_id", "position", "order_id", "product_id", "seller_id", "order_date")


def order_seller_groups(spark: SparkSession, source, order_id: int | None = None) -> DataFrame:
    """Each order split by seller: lines, subtotal, whether all are fulfilled
    and the seller's rounded mean rating."""
    shop = open_shop(spark, source)
    lines = _eq(shop.order_items, "order_id", order_id)
    groups = lines.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("price") * F.col("quantity")).alias("subtotal"),
        F.bool_or(F.col("status") == UNFULFILLED).alias("_open"),
    )
    names = shop.accounts.select(F.col("user_id").alias("seller_id"), full_name("first_name", "last_name").alias("seller_name"))
    ratings = (
        shop.reviews.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(F.sum("rating").alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    rounded = round_half_up_ratio(F.col("_s"), F.col("_n"))
    out = groups.join(names, "seller_id", "left").join(ratings, "seller_id", "left")
    return out.select(
        "order_id", "seller_id", "seller_name", "line_count", "subtotal",
        F.when(F.col("_open"), F.lit(UNFULFILLED)).otherwise(F.lit(FULFILLED)).alias("group_status"),
        F.when(rounded != 0, rounded).alias("seller_rating"),
    )


def order_previews(spark: SparkSession, source, buyer_id: int | None = None) -> DataFrame:
    """Per order: distinct seller names, the first three lines as (quantity,
    product name) and how many lines follow."""
    shop = open_shop(spark, source)
    orders = _eq(shop.shop_orders, "buyer_id", buyer_id).join(
        shop.accounts.select(F.col("user_id").alias("buyer_id")), "buyer_id", "left_semi"
    )
    lines = line_details(shop, shop.order_items.join(orders.select("order_id"), "order_id", "left_semi"))
    w = Window.partitionBy("order_id").orderBy(*line_order())
    numbered = lines.withColumn("_n", F.row_number().over(w))
    per = numbered.groupBy("order_id").agg(
        F.count_distinct("seller_name").alias("seller_names"),
        F.count(F.lit(1)).alias("_lines"),
        F.transform(
            F.array_sort(
                F.collect_list(F.when(F.col("_n") <= 3, F.struct("_n", "quantity", "product_name")))
            ),
            lambda x: F.struct(x["quantity"].alias("quantity"), x["product_name"].alias("product_name")),
        ).alias("first_lines"),
    )
    out = orders.select("order_id", "buyer_id", "num_products").join(per, "order_id", "left")
    empty = F.array().cast("array<struct<quantity:int,product_name:string>>")
    return out.select(
        "order_id", "buyer_id", "num_products",
        F.coalesce("seller_names", F.lit(0)).cast("long").alias("seller_names"),
        F.coalesce("first_lines", empty).alias("first_lines"),
        F.greatest(F.coalesce("_lines", F.lit(0)) - 3, F.lit(0)).cast("long").alias("more_lines"),
    )


def review_prompts(spark: SparkSession, source, buyer_id: int | None = None) -> DataFrame:
    """Per order, the products and sellers the buyer may still review:
    received products, and sellers (other than the buyer) whose lines in the
    order are all received, unless the buyer already reviewed them."""
    shop = open_shop(spark, source)
    orders = _eq(shop.shop_orders, "buyer_id", buyer_id).select("order_id", "buyer_id")
    lines = shop.order_items.select("order_id", "product_id", "seller_id", "status").join(orders, "order_id", "inner")
    mine = shop.reviews.select(F.col("user_id").alias("buyer_id"), "product_id", "seller_id")
    products = (
        lines.where(F.col("status") == FULFILLED)
        .select("order_id", "buyer_id", F.col("product_id").alias("target_id"))
        .distinct()
        .join(
            mine.where(F.col("product_id").isNotNull()).select("buyer_id", F.col("product_id").alias("target_id")),
            ["buyer_id", "target_id"],
            "left_anti",
        )
        .withColumn("target", F.lit("product"))
    )
    sellers = (
        lines.where(F.col("seller_id") != F.col("buyer_id"))
        .groupBy("order_id", "buyer_id", F.col("seller_id").alias("target_id"))
        .agg(F.bool_or(F.col("status") == UNFULFILLED).alias("_open"))
        .where(~F.col("_open") & F.col("target_id").isNotNull())
        .join(
            mine.where(F.col("seller_id").isNotNull()).select("buyer_id", F.col("seller_id").alias("target_id")),
            ["buyer_id", "target_id"],
            "left_anti",
        )
        .withColumn("target", F.lit("seller"))
    )
    cols = ["order_id", "buyer_id", "target", "target_id"]
    return products.select(*cols).unionByName(sellers.select(*cols))


VERIFIED_PURCHASES_SQL = """
SELECT o.buyer_id, i.seller_id, COUNT(*) AS fulfilled_lines
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE i.status = 'Fulfilled'
GROUP BY o.buyer_id, i.seller_id
"""

ORDER_SELLER_GROUPS_SQL = """
WITH r AS (SELECT seller_id, SUM(rating) AS s, COUNT(*) AS n FROM reviews WHERE seller_id IS NOT NULL GROUP BY seller_id),
     g AS (SELECT order_id, seller_id, COUNT(*) AS line_count, SUM(price * quantity) AS subtotal,
                  BOOL_OR(status = 'Unfulfilled') AS open FROM order_items GROUP BY order_id, seller_id)
SELECT g.order_id, g.seller_id,
       CASE WHEN a.user_id IS NOT NULL THEN COALESCE(a.first_name, '') || ' ' || COALESCE(a.last_name, '') END AS seller_name,
       g.line_count, CAST(g.subtotal AS DECIMAL(31,2)) AS subtotal,
       CASE WHEN g.open THEN 'Unfulfilled' ELSE 'Fulfilled' END AS group_status,
       NULLIF(CAST(CAST((200 * r.s + r.n) // (2 * r.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)), 0) AS seller_rating
FROM g LEFT JOIN accounts a ON a.user_id = g.seller_id LEFT JOIN r ON r.seller_id = g.seller_id
"""

REVIEW_PROMPTS_SQL = """
WITH l AS (SELECT i.order_id, o.buyer_id, i.product_id, i.seller_id, i.status
           FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id)
SELECT DISTINCT order_id, buyer_id, 'product' AS target, product_id AS target_id FROM l
WHERE status = 'Fulfilled'
  AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = l.buyer_id AND r.product_id = l.product_id)
UNION ALL
SELECT order_id, buyer_id, 'seller', seller_id FROM l
WHERE seller_id <> buyer_id
  AND NOT EXISTS (SELECT 1 FROM reviews r WHERE r.user_id = l.buyer_id AND r.seller_id = l.seller_id)
GROUP BY order_id, buyer_id, seller_id
HAVING NOT BOOL_OR(status = 'Unfulfilled')
"""


def count_buyer_orders(spark: SparkSession, source, status: str | None = None, buyer_id: int | None = None) -> DataFrame:
    """Orders per buyer, optionally of one buyer and only those whose header status is ``status``."""
    shop = open_shop(spark, source)
    orders = _eq(_eq(shop.shop_orders, "order_status", status), "buyer_id", buyer_id)
    return orders.groupBy("buyer_id").agg(F.count(F.lit(1)).alias("order_count"))


def count_seller_orders(spark: SparkSession, source, seller_id: int | None = None) -> DataFrame:
    """Per seller, the distinct orders holding its lines, split by the
    seller's own fulfilment status (open while any own line is Unfulfilled)."""
    shop = open_shop(spark, source)
    per = seller_order_status(shop, seller_id).join(shop.shop_orders.select("order_id"), "order_id", "left_semi")
    return per.groupBy("seller_id").agg(
        F.count_if(F.col("seller_status") == FULFILLED).alias("fulfilled_orders"),
        F.count_if(F.col("seller_status") == UNFULFILLED).alias("unfulfilled_orders"),
    )


COUNT_BUYER_ORDERS_SQL = """
SELECT buyer_id, COUNT(*) AS order_count FROM shop_orders GROUP BY buyer_id
"""

COUNT_SELLER_ORDERS_SQL = """
WITH per AS (SELECT i.seller_id, i.order_id, BOOL_OR(i.status = 'Unfulfilled') AS open
             FROM order_items i WHERE i.order_id IN (SELECT order_id FROM shop_orders)
             GROUP BY i.seller_id, i.order_id)
SELECT seller_id, COUNT(*) FILTER (WHERE NOT open) AS fulfilled_orders, COUNT(*) FILTER (WHERE open) AS unfulfilled_orders
FROM per GROUP BY seller_id
"""


_LINES_SQL = """
  SELECT i.*, p.product_name, p.image, a.first_name AS sf, a.last_name AS sl,
         COALESCE(a.first_name, '') || ' ' || COALESCE(a.last_name, '') AS seller_name,
         i.price * i.quantity AS line_total
  FROM order_items i JOIN products p ON p.product_id = i.product_id JOIN accounts a ON a.user_id = i.seller_id
"""
_LINE_ORDER_SQL = (
    "sf NULLS LAST, sl NULLS LAST, product_name NULLS LAST, product_id, seller_id, "
    "quantity NULLS LAST, price NULLS LAST, status NULLS LAST, fulfillment_date NULLS LAST"
)
_ITEM_SQL = (
    "{'product_id': product_id, 'product_name': product_name, 'seller_id': seller_id, 'seller_name': seller_name, "
    "'quantity': quantity, 'price': price, 'line_total': line_total, 'status': status, "
    "'fulfillment_date': fulfillment_date}"
)

ORDER_LINES_SQL = f"""
WITH l AS ({_LINES_SQL})
SELECT order_id, CAST(ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY {_LINE_ORDER_SQL}) AS INTEGER) AS line_no,
       product_id, product_name, image, seller_id, seller_name, quantity, price, line_total, status, fulfillment_date
FROM l
"""

BUYER_ORDERS_SQL = f"""
WITH l AS ({_LINES_SQL}),
items AS (SELECT order_id, LIST({_ITEM_SQL} ORDER BY {_LINE_ORDER_SQL}) AS items FROM l GROUP BY order_id),
o AS (SELECT o.*, COALESCE(a.first_name, '') || ' ' || COALESCE(a.last_name, '') AS buyer_name, a.address,
             ROW_NUMBER() OVER (PARTITION BY o.buyer_id ORDER BY o.order_date DESC NULLS FIRST, o.order_id) AS pos,
             COUNT(*) OVER (PARTITION BY o.buyer_id) AS total_count
      FROM shop_orders o JOIN accounts a ON a.user_id = o.buyer_id)
SELECT o.buyer_id, CAST(o.pos AS INTEGER) AS position, o.order_id, o.order_date, o.total_amount, o.num_products,
       o.order_status, o.buyer_name, o.address, COALESCE(items.items, []) AS items, o.total_count
FROM o LEFT JOIN items ON items.order_id = o.order_id WHERE o.pos <= 10
"""

SELLER_ORDERS_SQL = f"""
WITH l AS ({_LINES_SQL}),
per AS (SELECT seller_id, order_id, COUNT(*) FILTER (WHERE status = 'Unfulfilled') AS pending_count
        FROM order_items GROUP BY seller_id, order_id),
m AS (SELECT per.seller_id, per.order_id, o.buyer_id, COALESCE(a.first_name, '') || ' ' || COALESCE(a.last_name, '')
             AS buyer_name, a.address, o.order_date, o.total_amount,
             CASE WHEN per.pending_count > 0 THEN 'Unfulfilled' ELSE 'Fulfilled' END AS seller_status,
             per.pending_count,
             ROW_NUMBER() OVER (PARTITION BY per.seller_id ORDER BY o.order_date DESC NULLS FIRST, o.order_id) AS pos,
             COUNT(*) OVER (PARTITION BY per.seller_id) AS total_count
      FROM per JOIN shop_orders o ON o.order_id = per.order_id JOIN accounts a ON a.user_id = o.buyer_id),
items AS (SELECT order_id, seller_id, LIST({_ITEM_SQL} ORDER BY {_LINE_ORDER_SQL}) AS items
          FROM l GROUP BY order_id, seller_id)
SELECT m.seller_id, CAST(m.pos AS INTEGER) AS position, m.order_id, m.buyer_id, m.buyer_name, m.address, m.order_date,
       m.total_amount, m.seller_status, m.pending_count, COALESCE(items.items, []) AS items, m.total_count
FROM m LEFT JOIN items ON items.order_id = m.order_id AND items.seller_id = m.seller_id WHERE m.pos <= 10
"""

SEARCH_ORDERS_SQL = BUYER_ORDERS_SQL.replace("o.pos <= 10", "o.pos <= 100")

BUYER_SELLERS_SQL = """
WITH d AS (SELECT DISTINCT o.buyer_id, i.seller_id FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id),
n AS (SELECT d.buyer_id, d.seller_id, COALESCE(a.first_name, '') || ' ' || COALESCE(a.last_name, '') AS seller_name
      FROM d JOIN accounts a ON a.user_id = d.seller_id)
SELECT buyer_id, CAST(ROW_NUMBER() OVER (PARTITION BY buyer_id ORDER BY seller_name, seller_id) AS INTEGER) AS position,
       seller_id, seller_name
FROM n
"""

BUYER_PRODUCTS_SQL = """
WITH d AS (SELECT DISTINCT o.buyer_id, i.product_id FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id),
n AS (SELECT d.buyer_id, d.product_id, p.product_name FROM d JOIN products p ON p.product_id = d.product_id)
SELECT buyer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY buyer_id ORDER BY product_name NULLS LAST, product_id) AS INTEGER) AS position,
       product_id, product_name
FROM n
"""

PURCHASES_SINCE_SQL = """
SELECT o.buyer_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY o.buyer_id ORDER BY o.order_date DESC NULLS LAST, o.order_id,
                               i.product_id, i.seller_id) AS INTEGER) AS position,
       o.order_id, i.product_id, i.seller_id, o.order_date
FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id
"""

ORDER_PREVIEWS_SQL = f"""
WITH l AS ({_LINES_SQL}),
per AS (SELECT order_id, COUNT(DISTINCT seller_name) AS seller_names, COUNT(*) AS n,
               LIST({{'quantity': quantity, 'product_name': product_name}} ORDER BY {_LINE_ORDER_SQL}) AS lines
        FROM l GROUP BY order_id)
SELECT o.order_id, o.buyer_id, o.num_products, COALESCE(per.seller_names, 0) AS seller_names,
       COALESCE(list_slice(per.lines, 1, 3), []) AS first_lines, GREATEST(COALESCE(per.n, 0) - 3, 0) AS more_lines
FROM shop_orders o LEFT JOIN per ON per.order_id = o.order_id
WHERE o.buyer_id IN (SELECT user_id FROM accounts)
"""
