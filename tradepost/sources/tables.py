"""The shop's tables: fixed schemas and a bundle that reads them lazily.

Each table is one Parquet file or folder named ``<table>.parquet`` inside a
snapshot folder.  Reading is lazy, so a query only scans the columns and row
groups its plan needs (Catalyst prunes columns and pushes filters into the
scan).
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
TEXT = T.StringType()
MONEY = T.DecimalType(10, 2)
BOOL = T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Columns in export order, as the files hold them.
SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(
        ("user_id", ID), ("email", TEXT), ("password", TEXT), ("first_name", TEXT),
        ("last_name", TEXT), ("address", TEXT), ("current_balance", MONEY),
        ("is_seller", BOOL), ("created_at", TS), ("updated_at", TS),
    ),
    "categories": _schema(("category_id", ID), ("category_name", TEXT), ("created_at", TS)),
    "products": _schema(
        ("product_id", ID), ("category_id", ID), ("product_name", TEXT), ("description", TEXT),
        ("image", TEXT), ("owner_id", ID), ("created_at", TS), ("updated_at", TS),
    ),
    "inventory": _schema(
        ("inventory_id", ID), ("seller_id", ID), ("product_id", ID), ("quantity", INT),
        ("unit_price", MONEY), ("created_at", TS), ("updated_at", TS), ("owner_id", ID),
    ),
    "carts": _schema(("cart_id", ID), ("user_id", ID), ("created_at", TS), ("updated_at", TS)),
    "cart_items": _schema(
        ("cart_id", ID), ("product_id", ID), ("seller_id", ID), ("quantity", INT),
        ("price_at_addition", MONEY), ("added_at", TS), ("status", TEXT),
    ),
    "reviews": _schema(
        ("review_id", ID), ("user_id", ID), ("comment", TEXT), ("review_date", TS),
        ("product_id", ID), ("seller_id", ID), ("rating", INT), ("updated_at", TS),
        ("upvotes", INT), ("downvotes", INT),
    ),
    "review_votes": _schema(("user_id", ID), ("review_id", ID), ("vote_type", INT), ("voted_at", TS)),
    "shop_orders": _schema(
        ("order_id", ID), ("buyer_id", ID), ("total_amount", MONEY), ("order_date", TS),
        ("num_products", INT), ("order_status", TEXT),
    ),
    "order_items": _schema(
        ("order_id", ID), ("product_id", ID), ("quantity", INT), ("price", MONEY),
        ("seller_id", ID), ("status", TEXT), ("fulfillment_date", TS),
    ),
    "user_actions": _schema(
        ("seq", ID), ("ts", TS), ("user_id", ID), ("action", TEXT), ("product_id", ID),
        ("seller_id", ID), ("inventory_id", ID), ("order_id", ID), ("review_id", ID),
        ("category_id", ID), ("quantity", INT), ("price", MONEY), ("amount", MONEY),
        ("rating", INT), ("vote_type", INT), ("email", TEXT), ("first_name", TEXT),
        ("last_name", TEXT), ("address", TEXT), ("name", TEXT), ("text", TEXT), ("image", TEXT),
    ),
}

# The ten tables that make up one state of the shop (the command log is separate).
SHOP_TABLES: tuple[str, ...] = (
    "accounts", "categories", "products", "inventory", "carts",
    "cart_items", "reviews", "review_votes", "shop_orders", "order_items",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


@dataclass
class Shop:
    """A lazily read set of shop tables.

    Built from a folder (``Shop(spark, folder)``) or from DataFrames
    (``Shop(spark, frames={...})``); frames win over files, so a job can hand
    the next one its new state without writing it first.
    """

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name!r} is not in this bundle")
            self.frames[name] = self.spark.read.parquet(table_path(self.folder, name))
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **tables: DataFrame) -> "Shop":
        """A new bundle with some tables swapped for new states."""
        merged = {n: self.table(n) for n in list(self.frames)}
        merged.update(tables)
        return Shop(self.spark, self.folder, merged)


def open_shop(spark: SparkSession, source: "str | Shop") -> Shop:
    """Accept either a snapshot folder or an existing bundle."""
    if isinstance(source, Shop):
        return source
    return Shop(spark, source)
