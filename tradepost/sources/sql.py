"""Run caller SQL with named parameters over the shop tables, and read the
tables from a live relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.sources.tables import SCHEMAS, SHOP_TABLES, open_shop

# A default statement: each seller's lines and units at or above a quantity.
DEFAULT_SQL = """
SELECT seller_id, COUNT(*) AS lines, SUM(quantity) AS units
FROM order_items
WHERE quantity >= :min_quantity
GROUP BY seller_id
"""

# Primary key used to split each table's read into ranges.
ID_COLUMNS = {
    "accounts": "user_id", "categories": "category_id", "products": "product_id", "inventory": "inventory_id",
    "carts": "cart_id", "cart_items": "cart_id", "reviews": "review_id", "review_votes": "review_id",
    "shop_orders": "order_id", "order_items": "order_id",
}


def register_views(spark: SparkSession, source, prefix: str = "") -> list[str]:
    """Register every table of a snapshot (and the command log, when present)
    as a temporary view; returns the view names."""
    shop = open_shop(spark, source)
    names = []
    for table in SCHEMAS:
        try:
            df = shop.table(table)
        except Exception:
            if table in SHOP_TABLES:
                raise
            continue
        df.createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    return names


def run_parameterized_sql(
    spark: SparkSession, source, text: str = DEFAULT_SQL, **params
) -> DataFrame:
    """Run ``text`` with ``:name`` parameters bound from ``params`` over the
    shop tables (registered as views under their own names).  Parameters are
    bound as literals by Spark, never spliced into the text."""
    register_views(spark, source)
    if text is DEFAULT_SQL and not params:
        params = {"min_quantity": 2}
    return spark.sql(text, args=params)


def read_database_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    partitions: int = 16,
    tables: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Read the ten tables from a relational database over JDBC, each split
    into ``partitions`` parallel range reads on its id column.

    ``tables`` maps our table names to the database's (by default the same).
    The id range of each table is read first with one small query so the
    ranges cover the whole table; rows outside it cannot exist.
    """
    properties = dict(properties or {})
    tables = tables or {t: t for t in SHOP_TABLES}
    out = {}
    for name, db_name in tables.items():
        key = ID_COLUMNS[name]
        bounds = (
            spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {db_name}) b", properties=properties)
            .first()
        )
        if bounds is None or bounds["lo"] is None:
            df = spark.read.jdbc(url, db_name, properties=properties)
        else:
            df = spark.read.jdbc(
                url, db_name, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                numPartitions=partitions, properties=properties,
            )
        schema = SCHEMAS[name]
        out[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields if f.name in df.columns])
    return out
