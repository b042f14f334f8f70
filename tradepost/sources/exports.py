"""Exports: every table to CSV (lossless round trip) and one JSON document
per product with its offers nested."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions.columns import full_name
from tradepost.sources.tables import SCHEMAS, SHOP_TABLES, open_shop

# CSV options that keep every value: a null is an empty unquoted field, an
# empty string a quoted empty field, quotes are doubled, spaces are kept and
# times keep their microseconds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
    "encoding": "UTF-8",
}
# On read, an unquoted empty field must become null and a quoted one the
# empty string; with nullValue "" Spark would turn both into null, so the null
# marker is a value that never occurs in a field.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a table's CSV folder back with its fixed schema."""
    return spark.read.schema(SCHEMAS[table]).options(**CSV_READ_OPTIONS).csv(path)


def load_csv(spark: SparkSession, table: str, path: str, columns: list[str] | None = None) -> DataFrame:
    """Typed load of a table exported as CSV with a header, whose columns may
    come in another order (``columns`` names the file's order; by default the
    header decides).  An unquoted empty field is null; values that do not fit
    their type fail the read."""
    schema = SCHEMAS[table]
    if columns is None:
        header = spark.read.options(**CSV_READ_OPTIONS).csv(path).columns
        columns = header
    from pyspark.sql import types as T

    file_schema = T.StructType([schema[c] if c in schema.fieldNames() else T.StructField(c, T.StringType()) for c in columns])
    df = spark.read.schema(file_schema).options(**CSV_READ_OPTIONS).csv(path)
    return df.select(*[F.col(c) if c in columns else F.lit(None).cast(schema[c].dataType).alias(c) for c in schema.fieldNames()])


def table_counts(spark: SparkSession, source) -> DataFrame:
    """Row count of each shop table, one aggregate per table."""
    shop = open_shop(spark, source)
    parts = [shop.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
             for t in SHOP_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_tables_csv(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write each of the ten tables to a CSV folder with a header; returns
    (table_name, row_count) of the rows written."""
    from tradepost.session import scratch_path
    from tradepost.sources.snapshot import new_run_folder

    shop = open_shop(spark, source)
    out = target or new_run_folder(spark, scratch_path(spark, "csv"))
    rows = []
    for table in SHOP_TABLES:
        df = shop.table(table)
        write_csv(df.select(*[c for c in SCHEMAS[table].fieldNames() if c in df.columns]), f"{out}/{table}")
        rows.append((table, spark.read.options(**CSV_READ_OPTIONS).csv(f"{out}/{table}").count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def product_documents(spark: SparkSession, source) -> DataFrame:
    """One row per product with a category and an owner account: names, rating
    summary and its in-stock offers from existing sellers, cheapest first."""
    shop = open_shop(spark, source)
    names = shop.accounts.select("user_id", full_name("first_name", "last_name").alias("name"))
    offers = (
        shop.inventory.where(F.col("quantity") > 0)
        .join(names.withColumnRenamed("user_id", "seller_id").withColumnRenamed("name", "seller_name"), "seller_id")
        .groupBy("product_id")
        .agg(
            F.transform(
                F.array_sort(
                    F.collect_list(
                        F.struct(
                            F.col("unit_price").alias("_p"), F.col("inventory_id").alias("_i"),
                            F.struct("inventory_id", "seller_id", "seller_name", "quantity", "unit_price").alias("v"),
                        )
                    )
                ),
                lambda x: x["v"],
            ).alias("offers")
        )
    )
    ratings = (
        shop.reviews.where(F.col("product_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("product_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
    )
    base = (
        shop.products.select("product_id", "product_name", "category_id", "owner_id")
        .join(shop.categories.select("category_id", "category_name"), "category_id", "inner")
        .join(names.withColumnRenamed("user_id", "owner_id").withColumnRenamed("name", "owner_name"), "owner_id")
        .join(ratings, "product_id", "left")
        .join(offers, "product_id", "left")
    )
    empty = F.array().cast(
        "array<struct<inventory_id:bigint,seller_id:bigint,seller_name:string,quantity:int,unit_price:decimal(10,2)>>"
    )
    return base.select(
        "product_id", "product_name", "category_name", "owner_name",
        F.coalesce("avg_rating", F.lit(0.0)).alias("avg_rating"),
        F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count"),
        F.coalesce("offers", empty).alias("offers"),
    )


def export_product_documents(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write one JSON record per product (money as numbers with two decimals,
    times as text, absent values as null) and return the documents as a DataFrame."""
    from tradepost.session import scratch_path
    from tradepost.sources.snapshot import new_run_folder

    docs = product_documents(spark, source)
    out = target or new_run_folder(spark, scratch_path(spark, "product_documents"))
    docs.write.mode("errorifexists").option("ignoreNullFields", "false").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").json(out)
    return spark.read.schema(docs.schema).json(out)


def seller_order_documents(spark: SparkSession, source, order_id: int | None = None, seller_id: int | None = None) -> DataFrame:
    """One row per order and seller: the order, its buyer and delivery address,
    the seller's own lines by product name, and how many are still to send."""
    shop = open_shop(spark, source)
    lines, orders = shop.order_items, shop.shop_orders
    if order_id is not None:
        lines, orders = lines.where(F.col("order_id") == order_id), orders.where(F.col("order_id") == order_id)
    if seller_id is not None:
        lines = lines.where(F.col("seller_id") == seller_id)
    sellers = shop.accounts.select(F.col("user_id").alias("seller_id"))
    buyers = shop.accounts.select(F.col("user_id").alias("buyer_id"), full_name("first_name", "last_name").alias("buyer_name"), "address")
    # Fields in the order that sorts them; a leading flag puts nulls last.
    order = F.struct(
        F.col("product_name").isNull().alias("no_name"), "product_name", "product_id", "quantity", "price", "status",
        F.col("fulfillment_date").isNull().alias("not_sent"), "fulfillment_date", "image",
    )

    def item(x: Column) -> Column:
        total = (x["price"] * x["quantity"]).cast("decimal(21,2)").alias("line_total")
        fields = {c: x[c].alias(c) for c in ("product_id", "product_name", "image", "quantity", "price", "status", "fulfillment_date")}
        return F.struct(*[fields[c] for c in ("product_id", "product_name", "image", "quantity", "price")], total, fields["status"], fields["fulfillment_date"])

    own = (
        lines.join(sellers, "seller_id", "left_semi")
        .join(shop.products.select("product_id", "product_name", "image"), "product_id")
        # Lines with their names are wide: dealt by order once, they are grouped and joined where they are.
        .repartition("order_id")
        .groupBy("order_id", "seller_id")
        .agg(
            F.count_if(F.col("status") == "Unfulfilled").alias("pending_count"),
            F.transform(F.array_sort(F.collect_list(order)), item).alias("items"),
        )
    )
    return own.join(orders.join(buyers, "buyer_id"), "order_id").select(
        "order_id", "seller_id", "buyer_id", "buyer_name", "address", "order_date", "total_amount", "num_products", "pending_count", "items"
    )


def export_seller_orders(
    spark: SparkSession, source, order_id: int | None = None, seller_id: int | None = None, target: str | None = None
) -> DataFrame:
    """Write one JSON document per order and seller and return the documents."""
    from tradepost.session import scratch_path
    from tradepost.sources.snapshot import new_run_folder

    docs = seller_order_documents(spark, source, order_id, seller_id)
    out = target or new_run_folder(spark, scratch_path(spark, "seller_orders"))
    options = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    docs.write.mode("errorifexists").options(**options).json(out)
    return spark.read.schema(docs.schema).options(**options).json(out)


SELLER_ORDERS_EXPORT_SQL = """
SELECT o.order_id, i.seller_id, o.buyer_id, COALESCE(b.first_name, '') || ' ' || COALESCE(b.last_name, '') AS buyer_name, b.address,
       o.order_date, o.total_amount, o.num_products, COUNT(*) FILTER (i.status = 'Unfulfilled') AS pending_count,
       LIST({'product_id': i.product_id, 'product_name': p.product_name, 'image': p.image, 'quantity': i.quantity, 'price': i.price,
             'line_total': i.price * i.quantity, 'status': i.status, 'fulfillment_date': i.fulfillment_date}
            ORDER BY p.product_name NULLS LAST, i.product_id, i.quantity, i.price, i.status, i.fulfillment_date NULLS LAST) AS items
FROM order_items i JOIN products p USING (product_id) JOIN shop_orders o USING (order_id) JOIN accounts b ON b.user_id = o.buyer_id
WHERE i.seller_id IN (SELECT user_id FROM accounts) GROUP BY ALL
"""

PRODUCT_DOCUMENTS_SQL = """
WITH n AS (SELECT user_id, COALESCE(first_name, '') || ' ' || COALESCE(last_name, '') AS name FROM accounts),
o AS (SELECT i.product_id,
             LIST({'inventory_id': i.inventory_id, 'seller_id': i.seller_id, 'seller_name': n.name,
                   'quantity': i.quantity, 'unit_price': i.unit_price} ORDER BY i.unit_price, i.inventory_id) AS offers
      FROM inventory i JOIN n ON n.user_id = i.seller_id WHERE i.quantity > 0 GROUP BY i.product_id),
r AS (SELECT product_id, AVG(rating) AS a, COUNT(*) AS c FROM reviews
      WHERE product_id IS NOT NULL AND rating IS NOT NULL GROUP BY product_id)
SELECT p.product_id, p.product_name, c.category_name, n.name AS owner_name, COALESCE(r.a, 0.0) AS avg_rating,
       COALESCE(r.c, 0) AS review_count, COALESCE(o.offers, []) AS offers
FROM products p JOIN categories c ON c.category_id = p.category_id JOIN n ON n.user_id = p.owner_id
LEFT JOIN r ON r.product_id = p.product_id LEFT JOIN o ON o.product_id = p.product_id
"""
