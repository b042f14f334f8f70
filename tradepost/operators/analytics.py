"""Seller analytics: sales by category and product, trends, stock runway,
open lines and the dashboard summary, for every seller at once.

The look-back reports share one plan shape: order lines are semi-filtered by
their order's date (the date filter reaches the Parquet scan of
``shop_orders``), reduced by a partial aggregate, and only then joined to the
small product and category dimensions.  Ranking happens on aggregated rows, so
a seller with a tenth of all lines costs one aggregate row per category or
product name, never a window over its raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepost.functions.columns import (
    SNAPSHOT_TIME,
    UNFULFILLED,
    int_div,
    look_back_start,
)
from tradepost.functions.ranking import top_per_group
from tradepost.sources.tables import Shop, open_shop

HEALTH_BANDS = (("Critical", 7), ("Low", 14), ("Adequate", 30))


def _for_seller(df: DataFrame, seller_id: int | None, col: str = "seller_id") -> DataFrame:
    return df if seller_id is None else df.where(F.col(col) == F.lit(seller_id))


def recent_lines(shop: Shop, as_of=SNAPSHOT_TIME, days: int = 30, seller_id: int | None = None) -> DataFrame:
    """Order lines whose order exists and was placed on or after ``as_of - days``.

    No upper bound and no status test: the reports count what was ordered.
    Columns: seller_id, product_id, order_id, order_date, quantity, sales.
    """
    orders = shop.shop_orders.where(F.col("order_date") >= look_back_start(as_of, days)).select(
        "order_id", "order_date"
    )
    lines = _for_seller(shop.order_items, seller_id).select(
        "seller_id", "product_id", "order_id", "quantity", (F.col("quantity") * F.col("price")).alias("sales")
    )
    return lines.join(orders, "order_id", "inner")


def _catalog_dims(shop: Shop) -> DataFrame:
    """product_id -> product_name, category_name for products whose category exists."""
    return shop.products.select("product_id", "category_id", "product_name").join(
        shop.categories.select("category_id", "category_name"), "category_id", "inner"
    )


def _lines_by_category(shop: Shop, as_of, days, seller_id) -> DataFrame:
    # Lines are nearly unique per (seller, product, order), so collapsing them
    # before the join would cost a shuffle and save nothing; the aggregates
    # after the join combine map-side instead.
    lines = recent_lines(shop, as_of, days, seller_id)
    return lines.join(_catalog_dims(shop), "product_id", "inner")


def sales_by_category(
    spark: SparkSession, source, as_of=SNAPSHOT_TIME, days: int = 30, seller_id: int | None = None
) -> DataFrame:
    """Units, sales and distinct orders per seller and category over the
    look-back window, ranked by sales within each seller."""
    shop = open_shop(spark, source)
    agg = (
        _lines_by_category(shop, as_of, days, seller_id)
        .groupBy("seller_id", "category_name")
        .agg(
            F.sum("quantity").cast("long").alias("sold_quantity"),
            F.sum("sales").alias("total_sales"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )
    w = Window.partitionBy("seller_id").orderBy(F.col("total_sales").desc(), F.col("category_name").asc())
    return agg.withColumn("rank", F.row_number().over(w))


def sales_by_category_approx(
    spark: SparkSession,
    source,
    as_of=SNAPSHOT_TIME,
    days: int = 30,
    seller_id: int | None = None,
) -> DataFrame:
    """As ``sales_by_category`` with a HyperLogLog++ estimate of distinct
    orders, which needs no per-order state: one sketch per group is merged
    map-side, so very long histories cost no extra shuffle of order ids."""
    shop = open_shop(spark, source)
    lines = recent_lines(shop, as_of, days, seller_id)
    joined = lines.join(_catalog_dims(shop), "product_id", "inner")
    return joined.groupBy("seller_id", "category_name").agg(
        F.sum("quantity").cast("long").alias("sold_quantity"),
        F.sum("sales").alias("total_sales"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", 14)).alias("order_count"),
    )


def top_products(
    spark: SparkSession,
    source,
    as_of=SNAPSHOT_TIME,
    days: int = 30,
    seller_id: int | None = None,
    k: int = 10,
) -> DataFrame:
    """The k best-selling product names per seller.  Products sharing a name
    and category merge into one row, as the shop's report shows them."""
    shop = open_shop(spark, source)
    agg = (
        _lines_by_category(shop, as_of, days, seller_id)
        .groupBy("seller_id", "product_name", "category_name")
        .agg(
            F.sum("quantity").cast("long").alias("sold_quantity"),
            F.sum("sales").alias("total_sales"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .withColumn(
            "sales_per_unit",
            F.when(
                F.col("sold_quantity") != 0,
                F.col("total_sales").cast("double") / F.col("sold_quantity").cast("double"),
            ),
        )
    )
    ranked = top_per_group(
        agg,
        ["seller_id"],
        [F.col("total_sales").desc(), F.col("product_name").asc_nulls_last(), F.col("category_name").asc_nulls_last()],
        k,
    )
    return ranked.select(
        "seller_id", "rank", "product_name", "category_name", "sold_quantity", "total_sales", "order_count",
        "sales_per_unit",
    )


def _trend(shop: Shop, as_of, days, seller_id, bucket: Column, name: str) -> DataFrame:
    lines = recent_lines(shop, as_of, days, seller_id)
    return lines.groupBy("seller_id", bucket.alias(name)).agg(
        F.sum("quantity").cast("long").alias("sold_quantity"), F.sum("sales").alias("total_sales")
    )


def sales_trend_daily(
    spark: SparkSession, source, as_of=SNAPSHOT_TIME, days: int = 30, seller_id: int | None = None
) -> DataFrame:
    """Units and sales per seller and calendar day of the order; empty days are absent."""
    shop = open_shop(spark, source)
    return _trend(shop, as_of, days, seller_id, F.to_date("order_date"), "order_day")


def sales_trend_weekly(
    spark: SparkSession, source, as_of=SNAPSHOT_TIME, days: int = 90, seller_id: int | None = None
) -> DataFrame:
    """Units and sales per seller and week starting Monday; edge weeks may be partial."""
    shop = open_shop(spark, source)
    week = F.date_trunc("week", F.col("order_date")).cast("date")
    return _trend(shop, as_of, days, seller_id, week, "week_start")


def _runway(shop: Shop, as_of, days: int, seller_id) -> DataFrame:
    """Stock, recent units and days of stock left per (seller, product name, stock)."""
    sold = (
        recent_lines(shop, as_of, days, seller_id)
        .groupBy("seller_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    offers = (
        _for_seller(shop.inventory, seller_id)
        .select("seller_id", "product_id", F.col("quantity").alias("current_stock"))
        .join(shop.products.select("product_id", "product_name"), "product_id", "inner")
    )
    grouped = (
        offers.join(sold, ["seller_id", "product_id"], "left")
        .groupBy("seller_id", "product_name", "current_stock")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units_sold"))
    )
    rate = F.col("units_sold").cast("double") / F.lit(float(days))
    return grouped.withColumn(
        "days_of_stock_left",
        F.when(F.col("units_sold") != 0, F.col("current_stock").cast("double") / rate),
    )


def stock_runway(
    spark: SparkSession,
    source,
    as_of=SNAPSHOT_TIME,
    days: int = 30,
    seller_id: int | None = None,
    k: int = 10,
) -> DataFrame:
    """Per seller, the k product groups that run out soonest at the recent
    sales rate; groups without sales sort last."""
    shop = open_shop(spark, source)
    ranked = top_per_group(
        _runway(shop, as_of, days, seller_id),
        ["seller_id"],
        [
            F.col("days_of_stock_left").asc_nulls_last(),
            F.col("product_name").asc_nulls_last(),
            F.col("current_stock").asc(),
        ],
        k,
    )
    return ranked.select("seller_id", "rank", "product_name", "current_stock", "units_sold", "days_of_stock_left")


def health_label(days_left: Column) -> Column:
    """Critical under 7 days, Low under 14, Adequate under 30, else Healthy."""
    expr = F.when(days_left.isNull(), F.lit("No sales data"))
    for label, limit in HEALTH_BANDS:
        expr = expr.when(days_left < limit, F.lit(label))
    return expr.otherwise(F.lit("Healthy"))


def stock_health(
    spark: SparkSession, source, as_of=SNAPSHOT_TIME, days: int = 30, seller_id: int | None = None
) -> DataFrame:
    """Every seller's product groups labelled by days of stock left."""
    shop = open_shop(spark, source)
    runway = _runway(shop, as_of, days, seller_id)
    return runway.withColumn("health", health_label(F.col("days_of_stock_left"))).select(
        "seller_id", "product_name", "current_stock", "units_sold", "days_of_stock_left", "health"
    )


def unfulfilled_by_category(spark: SparkSession, source, seller_id: int | None = None) -> DataFrame:
    """Open order lines per seller and category over all time with each
    category's share of the seller's open lines, in whole percent."""
    shop = open_shop(spark, source)
    open_lines = (
        _for_seller(shop.order_items, seller_id)
        .where(F.col("status") == UNFULFILLED)
        .groupBy("seller_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_cat = (
        open_lines.join(_catalog_dims(shop), "product_id", "inner")
        .groupBy("seller_id", "category_name")
        .agg(F.sum("n").cast("long").alias("unfulfilled_count"))
    )
    seller_w = Window.partitionBy("seller_id")
    total = F.sum("unfulfilled_count").over(seller_w)
    share = int_div(F.col("unfulfilled_count") * 200 + total, total * 2).cast("int")
    rank_w = Window.partitionBy("seller_id").orderBy(
        F.col("unfulfilled_count").desc(), F.col("category_name").asc()
    )
    return per_cat.withColumn("share_pct", share).withColumn("rank", F.row_number().over(rank_w))


def _first_ids(df: DataFrame, by: str, order: list[Column], id_col: str, k: int, name: str) -> DataFrame:
    """The ids of the first ``k`` rows per group, as an ordered array."""
    top = top_per_group(df, [by], order, k, "_r")
    return top.groupBy(by).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_r", id_col))), lambda s: s[id_col]).alias(name)
    )


def seller_dashboard(spark: SparkSession, source, seller_id: int | None = None) -> DataFrame:
    """One row per seller: listings, stock value, low stock, orders by
    fulfilment state, the five newest open orders and the first five listings."""
    shop = open_shop(spark, source)
    sellers = _for_seller(
        shop.accounts.where(F.col("is_seller")).select(F.col("user_id").alias("seller_id")), seller_id
    )
    inv = _for_seller(shop.inventory, seller_id)
    listings = inv.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("stock_value"),
        F.count_if(F.col("quantity") < 5).alias("low_stock_count"),
    )
    # Per seller and order: open when any of the seller's lines is Unfulfilled.
    seller_orders = (
        _for_seller(shop.order_items, seller_id)
        .groupBy("seller_id", "order_id")
        .agg(F.bool_or(F.col("status") == UNFULFILLED).alias("open"))
        .join(shop.shop_orders.select("order_id", "order_date"), "order_id", "inner")
    )
    counts = seller_orders.groupBy("seller_id").agg(
        F.count_if(~F.col("open")).alias("fulfilled_orders"), F.count_if(F.col("open")).alias("unfulfilled_orders")
    )
    newest_open = _first_ids(
        seller_orders.where(F.col("open")),
        "seller_id",
        [F.col("order_date").desc_nulls_first(), F.col("order_id").asc()],
        "order_id",
        5,
        "newest_open_orders",
    )
    first_listings = _first_ids(
        inv.select("seller_id", "inventory_id", "product_id").join(
            shop.products.select("product_id", "product_name"), "product_id", "inner"
        ),
        "seller_id",
        [F.col("product_name").asc_nulls_last(), F.col("inventory_id").asc()],
        "inventory_id",
        5,
        "first_listings",
    )
    empty = F.array().cast("array<bigint>")
    out = (
        sellers.join(listings, "seller_id", "left")
        .join(counts, "seller_id", "left")
        .join(newest_open, "seller_id", "left")
        .join(first_listings, "seller_id", "left")
    )
    return out.select(
        "seller_id",
        F.coalesce("listing_count", F.lit(0)).cast("long").alias("listing_count"),
        F.coalesce("stock_value", F.lit(0).cast("decimal(31,2)")).alias("stock_value"),
        F.coalesce("low_stock_count", F.lit(0)).cast("long").alias("low_stock_count"),
        F.coalesce("fulfilled_orders", F.lit(0)).cast("long").alias("fulfilled_orders"),
        F.coalesce("unfulfilled_orders", F.lit(0)).cast("long").alias("unfulfilled_orders"),
        F.coalesce("newest_open_orders", empty).alias("newest_open_orders"),
        F.coalesce("first_listings", empty).alias("first_listings"),
    )


# DuckDB statements over the raw tables that state what the reports above
# return with their default parameters; the tests compare the two.
SALES_BY_CATEGORY_SQL = """
WITH lines AS (
  SELECT i.seller_id, i.product_id, i.order_id, i.quantity, i.quantity * i.price AS sales
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
)
SELECT l.seller_id, c.category_name,
       CAST(SUM(l.quantity) AS BIGINT) AS sold_quantity,
       CAST(SUM(l.sales) AS DECIMAL(31,2)) AS total_sales,
       COUNT(DISTINCT l.order_id) AS order_count,
       CAST(ROW_NUMBER() OVER (PARTITION BY l.seller_id
                               ORDER BY SUM(l.sales) DESC, c.category_name) AS INTEGER) AS rank
FROM lines l
JOIN products p ON l.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
GROUP BY l.seller_id, c.category_name
"""


REPORT_WINDOWS = (7, 30, 90, 365)


def seller_analytics_report(
    spark: SparkSession,
    source,
    as_of=SNAPSHOT_TIME,
    windows: tuple[int, ...] = REPORT_WINDOWS,
    k: int = 10,
    target: str | None = None,
) -> DataFrame:
    """The full analytics page for every seller and every look-back window,
    written as one folder per section (partitioned by ``days``).

    Every section reads the order lines once for all windows: a line is tagged
    with each window it falls in (at most four copies), so four windows cost a
    section one scan and one shuffle instead of four.
    Trends are daily for windows up to 30 days and weekly beyond.  Returns
    (section, days, rows) for what was written.
    """
    from tradepost.session import scratch_path
    from tradepost.sources.snapshot import new_run_folder, write_snapshot

    shop = open_shop(spark, source)
    longest = max(windows)
    start = look_back_start(as_of, longest)
    orders = shop.shop_orders.where(F.col("order_date") >= start).select("order_id", "order_date")
    lines = shop.order_items.select(
        "seller_id", "product_id", "order_id", "quantity", (F.col("quantity") * F.col("price")).alias("sales")
    ).join(orders, "order_id", "inner")
    now = look_back_start(as_of, 0)
    fits = F.filter(F.array(*[F.lit(d) for d in windows]), lambda d: F.col("order_date") >= now - F.make_dt_interval(d))
    tagged = lines.withColumn("days", F.explode(fits))
    dims = _catalog_dims(shop)

    per_order = tagged.join(dims, "product_id", "inner")
    categories = per_order.groupBy("days", "seller_id", "category_name").agg(
        F.sum("quantity").cast("long").alias("sold_quantity"),
        F.sum("sales").alias("total_sales"),
        F.count_distinct("order_id").alias("order_count"),
    )
    categories = categories.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("days", "seller_id").orderBy(F.col("total_sales").desc(), F.col("category_name").asc())
        ),
    )
    products = per_order.groupBy("days", "seller_id", "product_name", "category_name").agg(
        F.sum("quantity").cast("long").alias("sold_quantity"),
        F.sum("sales").alias("total_sales"),
        F.count_distinct("order_id").alias("order_count"),
    )
    products = products.withColumn(
        "sales_per_unit",
        F.when(
            F.col("sold_quantity") != 0,
            F.col("total_sales").cast("double") / F.col("sold_quantity").cast("double"),
        ),
    )
    products = top_per_group(
        products,
        ["days", "seller_id"],
        [F.col("total_sales").desc(), F.col("product_name").asc_nulls_last(), F.col("category_name").asc_nulls_last()],
        k,
    )
    bucket = F.when(F.col("days") <= 30, F.to_date("order_date")).otherwise(
        F.date_trunc("week", F.col("order_date")).cast("date")
    )
    trend = tagged.groupBy("days", "seller_id", bucket.alias("period_start")).agg(
        F.sum("quantity").cast("long").alias("sold_quantity"), F.sum("sales").alias("total_sales")
    )
    sold = tagged.groupBy("days", "seller_id", "product_id").agg(F.sum("quantity").alias("units"))
    offers = shop.inventory.select("seller_id", "product_id", F.col("quantity").alias("current_stock")).join(
        shop.products.select("product_id", "product_name"), "product_id", "inner"
    )
    # Every offer appears once per window, sold or not: an explode, not a join.
    offer_windows = offers.withColumn("days", F.explode(F.array(*[F.lit(d) for d in windows])))
    runway = (
        offer_windows.join(sold, ["days", "seller_id", "product_id"], "left")
        .groupBy("days", "seller_id", "product_name", "current_stock")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units_sold"))
    )
    runway = runway.withColumn(
        "days_of_stock_left",
        F.when(
            F.col("units_sold") != 0,
            F.col("current_stock").cast("double") / (F.col("units_sold").cast("double") / F.col("days").cast("double")),
        ),
    )
    runway = top_per_group(
        runway,
        ["days", "seller_id"],
        [F.col("days_of_stock_left").asc_nulls_last(), F.col("product_name").asc_nulls_last(), F.col("current_stock").asc()],
        k,
    ).withColumn("health", health_label(F.col("days_of_stock_left")))
    unfulfilled = unfulfilled_by_category(spark, shop)

    out = target or new_run_folder(spark, scratch_path(spark, "seller_analytics_report"))
    sections = {
        "sales_by_category": categories,
        "top_products": products,
        "sales_trend": trend,
        "stock_runway": runway,
        "unfulfilled_by_category": unfulfilled.withColumn("days", F.lit(None).cast("int")),
    }
    write_snapshot(spark, sections, out)
    counts = []
    for name in sections:
        written = spark.read.parquet(f"{out}/{name}.parquet")
        counts.append(written.groupBy("days").count().select(F.lit(name).alias("section"), "days",
                                                           F.col("count").alias("rows")))
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    return summary


def _field(name: str):
    """An element-to-field function for ``transform``."""
    return lambda x: x[name]


def chart_series(
    spark: SparkSession, source, as_of=SNAPSHOT_TIME, days: int = 30, seller_id: int | None = None, k: int = 10
) -> DataFrame:
    """The analytics page's charts per seller as ordered parallel arrays:
    category labels and sales, top product labels and sales, trend labels
    (days up to 30, else weeks) with units and sales, and the runway chart
    (product labels and days left, a product without sales keeping its slot
    with a null)."""
    shop = open_shop(spark, source)

    def ordered(df: DataFrame, by: str, key: str, fields: dict[str, Column], name: str) -> DataFrame:
        packed = F.struct(F.col(key).alias("_k"), *[v.alias(n) for n, v in fields.items()])
        collected = df.groupBy(by).agg(F.array_sort(F.collect_list(packed)).alias("_a"))
        return collected.select(by, *[F.transform("_a", _field(n)).alias(f"{name}_{n}") for n in fields])

    cats = ordered(sales_by_category(spark, shop, as_of, days, seller_id), "seller_id", "rank",
                   {"labels": F.col("category_name"), "sales": F.col("total_sales")}, "category")
    tops = ordered(top_products(spark, shop, as_of, days, seller_id, k), "seller_id", "rank",
                   {"labels": F.col("product_name"), "sales": F.col("total_sales")}, "product")
    if days <= 30:
        trend = sales_trend_daily(spark, shop, as_of, days, seller_id).withColumnRenamed("order_day", "period")
    else:
        trend = sales_trend_weekly(spark, shop, as_of, days, seller_id).withColumnRenamed("week_start", "period")
    trends = ordered(trend, "seller_id", "period",
                     {"labels": F.date_format("period", "yyyy-MM-dd"), "units": F.col("sold_quantity"),
                      "sales": F.col("total_sales")}, "trend")
    runway = ordered(stock_runway(spark, shop, as_of, days, seller_id, k), "seller_id", "rank",
                     {"labels": F.col("product_name"), "days_left": F.col("days_of_stock_left")}, "runway")
    sellers = (
        cats.select("seller_id").unionByName(tops.select("seller_id"))
        .unionByName(trends.select("seller_id")).unionByName(runway.select("seller_id")).distinct()
    )
    return (
        sellers.join(cats, "seller_id", "left").join(tops, "seller_id", "left")
        .join(trends, "seller_id", "left").join(runway, "seller_id", "left")
    )


_RECENT_LINES_SQL = """
  SELECT i.seller_id, i.product_id, i.order_id, i.quantity, i.quantity * i.price AS sales, o.order_date
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  WHERE o.order_date >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL {days} DAY
"""

TOP_PRODUCTS_SQL = f"""
WITH lines AS ({_RECENT_LINES_SQL.format(days=30)}),
g AS (
  SELECT l.seller_id, p.product_name, c.category_name, CAST(SUM(l.quantity) AS BIGINT) AS sold_quantity,
         CAST(SUM(l.sales) AS DECIMAL(31,2)) AS total_sales, COUNT(DISTINCT l.order_id) AS order_count
  FROM lines l JOIN products p ON l.product_id = p.product_id JOIN categories c ON p.category_id = c.category_id
  GROUP BY l.seller_id, p.product_name, c.category_name),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY total_sales DESC,
                                   product_name NULLS LAST, category_name NULLS LAST) AS rk FROM g)
SELECT seller_id, CAST(rk AS INTEGER) AS rank, product_name, category_name, sold_quantity, total_sales, order_count,
       CASE WHEN sold_quantity <> 0 THEN CAST(total_sales AS DOUBLE) / CAST(sold_quantity AS DOUBLE) END AS sales_per_unit
FROM r WHERE rk <= 10
"""

SALES_TREND_DAILY_SQL = f"""
WITH lines AS ({_RECENT_LINES_SQL.format(days=30)})
SELECT seller_id, CAST(order_date AS DATE) AS order_day, CAST(SUM(quantity) AS BIGINT) AS sold_quantity,
       CAST(SUM(sales) AS DECIMAL(31,2)) AS total_sales
FROM lines GROUP BY seller_id, CAST(order_date AS DATE)
"""

SALES_TREND_WEEKLY_SQL = f"""
WITH lines AS ({_RECENT_LINES_SQL.format(days=90)})
SELECT seller_id, CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       CAST(SUM(quantity) AS BIGINT) AS sold_quantity, CAST(SUM(sales) AS DECIMAL(31,2)) AS total_sales
FROM lines GROUP BY seller_id, CAST(date_trunc('week', order_date) AS DATE)
"""

_RUNWAY_SQL = f"""
WITH lines AS ({_RECENT_LINES_SQL.format(days=30)}),
sold AS (SELECT seller_id, product_id, SUM(quantity) AS units FROM lines GROUP BY seller_id, product_id),
g AS (
  SELECT i.seller_id, p.product_name, i.quantity AS current_stock, CAST(COALESCE(SUM(s.units), 0) AS BIGINT) AS units_sold
  FROM inventory i JOIN products p ON i.product_id = p.product_id
  LEFT JOIN sold s ON s.seller_id = i.seller_id AND s.product_id = i.product_id
  GROUP BY i.seller_id, p.product_name, i.quantity),
d AS (SELECT *, CASE WHEN units_sold <> 0
                     THEN CAST(current_stock AS DOUBLE) / (CAST(units_sold AS DOUBLE) / 30.0) END AS days_of_stock_left
      FROM g)
"""

STOCK_RUNWAY_SQL = _RUNWAY_SQL + """
SELECT seller_id, CAST(rk AS INTEGER) AS rank, product_name, current_stock, units_sold, days_of_stock_left
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY days_of_stock_left NULLS LAST,
                                   product_name NULLS LAST, current_stock) AS rk FROM d) t
WHERE rk <= 10
"""

STOCK_HEALTH_SQL = _RUNWAY_SQL + """
SELECT seller_id, product_name, current_stock, units_sold, days_of_stock_left,
       CASE WHEN days_of_stock_left IS NULL THEN 'No sales data' WHEN days_of_stock_left < 7 THEN 'Critical'
            WHEN days_of_stock_left < 14 THEN 'Low' WHEN days_of_stock_left < 30 THEN 'Adequate'
            ELSE 'Healthy' END AS health
FROM d
"""

UNFULFILLED_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT i.seller_id, c.category_name, COUNT(*) AS unfulfilled_count
  FROM order_items i JOIN products p ON i.product_id = p.product_id JOIN categories c ON p.category_id = c.category_id
  WHERE i.status = 'Unfulfilled' GROUP BY i.seller_id, c.category_name)
SELECT seller_id, category_name, unfulfilled_count,
       CAST((200 * unfulfilled_count + SUM(unfulfilled_count) OVER (PARTITION BY seller_id))
            // (2 * SUM(unfulfilled_count) OVER (PARTITION BY seller_id)) AS INTEGER) AS share_pct,
       CAST(ROW_NUMBER() OVER (PARTITION BY seller_id ORDER BY unfulfilled_count DESC, category_name) AS INTEGER) AS rank
FROM g
"""

SELLER_DASHBOARD_SQL = """
WITH s AS (SELECT user_id AS seller_id FROM accounts WHERE is_seller),
inv AS (SELECT seller_id, COUNT(*) AS listing_count, SUM(quantity * unit_price) AS stock_value,
               COUNT(*) FILTER (WHERE quantity < 5) AS low_stock_count FROM inventory GROUP BY seller_id),
so AS (SELECT i.seller_id, i.order_id, o.order_date, BOOL_OR(i.status = 'Unfulfilled') AS open
       FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id GROUP BY i.seller_id, i.order_id, o.order_date),
cnt AS (SELECT seller_id, COUNT(*) FILTER (WHERE NOT open) AS fulfilled_orders,
               COUNT(*) FILTER (WHERE open) AS unfulfilled_orders FROM so GROUP BY seller_id),
newest AS (SELECT seller_id, LIST(order_id ORDER BY order_date DESC NULLS FIRST, order_id) AS ids
           FROM so WHERE open GROUP BY seller_id),
firsts AS (SELECT i.seller_id, LIST(i.inventory_id ORDER BY p.product_name NULLS LAST, i.inventory_id) AS ids
           FROM inventory i JOIN products p ON p.product_id = i.product_id GROUP BY i.seller_id)
SELECT s.seller_id, COALESCE(inv.listing_count, 0) AS listing_count,
       CAST(COALESCE(inv.stock_value, 0) AS DECIMAL(31,2)) AS stock_value,
       COALESCE(inv.low_stock_count, 0) AS low_stock_count, COALESCE(cnt.fulfilled_orders, 0) AS fulfilled_orders,
       COALESCE(cnt.unfulfilled_orders, 0) AS unfulfilled_orders,
       COALESCE(list_slice(newest.ids, 1, 5), []) AS newest_open_orders,
       COALESCE(list_slice(firsts.ids, 1, 5), []) AS first_listings
FROM s LEFT JOIN inv ON inv.seller_id = s.seller_id LEFT JOIN cnt ON cnt.seller_id = s.seller_id
LEFT JOIN newest ON newest.seller_id = s.seller_id LEFT JOIN firsts ON firsts.seller_id = s.seller_id
"""
