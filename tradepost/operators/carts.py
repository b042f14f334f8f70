"""Cart and account reads: cart contents and totals, profile lookups and
e-mail conflicts of pending commands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions.columns import IN_CART, SAVED, full_name
from tradepost.functions.ranking import rank_rows
from tradepost.sources.tables import open_shop

ACCOUNT_COLUMNS = [
    "user_id", "email", "first_name", "last_name", "address", "current_balance", "is_seller", "created_at", "updated_at",
]


def cart_contents(spark: SparkSession, source, user_id: int | None = None) -> DataFrame:
    """Each user's cart lines (over all the user's carts) with product and
    seller names and line totals at the prices when added; in-cart lines
    first, then newest first."""
    shop = open_shop(spark, source)
    carts = shop.carts.select("cart_id", "user_id")
    if user_id is not None:
        carts = carts.where(F.col("user_id") == F.lit(user_id))
    sellers = shop.accounts.select(
        F.col("user_id").alias("seller_id"), full_name("first_name", "last_name").alias("seller_name")
    )
    lines = (
        shop.cart_items.join(carts, "cart_id", "inner")
        .join(shop.products.select("product_id", "product_name"), "product_id", "inner")
        .join(sellers, "seller_id", "inner")
        .withColumn("line_total", F.col("quantity") * F.col("price_at_addition"))
    )
    order = [
        F.col("status").asc_nulls_last(), F.col("added_at").desc_nulls_last(), F.col("cart_id").asc(),
        F.col("product_id").asc(), F.col("seller_id").asc(),
    ]
    ranked = rank_rows(lines, order, ["user_id"], "position")
    return ranked.select(
        "user_id", "position", "cart_id", "product_id", "product_name", "seller_id", "seller_name", "quantity",
        "price_at_addition", "line_total", "status", "added_at",
    )


def cart_totals(spark: SparkSession, source) -> DataFrame:
    """Per cart owner: value of in-cart lines at the recorded prices, and the
    number of lines in the cart and saved for later."""
    shop = open_shop(spark, source)
    per_cart = shop.cart_items.groupBy("cart_id").agg(
        F.sum(F.when(F.col("status") == IN_CART, F.col("quantity") * F.col("price_at_addition"))).alias("t"),
        F.count_if(F.col("status") == IN_CART).alias("i"),
        F.count_if(F.col("status") == SAVED).alias("s"),
    )
    per_user = (
        shop.carts.select("cart_id", "user_id")
        .join(per_cart, "cart_id", "left")
        .groupBy("user_id")
        .agg(F.sum("t").alias("t"), F.sum("i").alias("i"), F.sum("s").alias("s"))
    )
    return per_user.select(
        "user_id",
        F.coalesce(F.col("t"), F.lit(0)).cast("decimal(31,2)").alias("in_cart_total"),
        F.coalesce(F.col("i"), F.lit(0)).cast("long").alias("in_cart_lines"),
        F.coalesce(F.col("s"), F.lit(0)).cast("long").alias("saved_lines"),
    )


def find_accounts(spark: SparkSession, source, user_id: int | None = None, email: str | None = None) -> DataFrame:
    """Account profiles by id and/or exact e-mail; the password never leaves."""
    shop = open_shop(spark, source)
    accounts = shop.accounts
    if user_id is not None:
        accounts = accounts.where(F.col("user_id") == F.lit(user_id))
    if email is not None:
        accounts = accounts.where(F.col("email") == F.lit(email))
    return accounts.select(*ACCOUNT_COLUMNS)


def email_conflicts(spark: SparkSession, source) -> DataFrame:
    """For each register and profile-update command, whether another stored
    account already holds its e-mail (exact comparison)."""
    shop = open_shop(spark, source)
    cmds = (
        shop.user_actions.where(F.col("action").isin("register", "update_profile"))
        .select("seq", "user_id", "email")
        .dropDuplicates(["seq"])
    )
    holders = shop.accounts.where(F.col("email").isNotNull()).select(
        F.col("email").alias("h_email"), F.col("user_id").alias("h_user")
    )
    clash = cmds.join(
        holders,
        (cmds["email"] == holders["h_email"]) & ~holders["h_user"].eqNullSafe(cmds["user_id"]),
        "left_semi",
    ).select("seq", F.lit(True).alias("conflict"))
    return cmds.join(clash, "seq", "left").select(
        "seq", "user_id", "email", F.coalesce(F.col("conflict"), F.lit(False)).alias("conflict")
    )


CART_TOTALS_SQL = """
SELECT c.user_id,
       CAST(COALESCE(SUM(CASE WHEN i.status = 'in_cart' THEN i.quantity * i.price_at_addition END), 0) AS DECIMAL(31,2))
         AS in_cart_total,
       COUNT(*) FILTER (WHERE i.status = 'in_cart') AS in_cart_lines,
       COUNT(*) FILTER (WHERE i.status = 'saved_for_later') AS saved_lines
FROM carts c LEFT JOIN cart_items i ON i.cart_id = c.cart_id
GROUP BY c.user_id
"""

EMAIL_CONFLICTS_SQL = """
WITH c AS (SELECT DISTINCT seq, user_id, email FROM user_actions WHERE action IN ('register', 'update_profile'))
SELECT seq, user_id, email,
       EXISTS (SELECT 1 FROM accounts a WHERE a.email = c.email AND a.user_id IS DISTINCT FROM c.user_id) AS conflict
FROM c
"""

FIND_ACCOUNTS_SQL = """
SELECT user_id, email, first_name, last_name, address, current_balance, is_seller, created_at, updated_at FROM accounts
"""

CART_CONTENTS_SQL = """
SELECT c.user_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY c.user_id ORDER BY i.status NULLS LAST, i.added_at DESC NULLS LAST,
                               i.cart_id, i.product_id, i.seller_id) AS INTEGER) AS position,
       i.cart_id, i.product_id, p.product_name, i.seller_id,
       COALESCE(a.first_name, '') || ' ' || COALESCE(a.last_name, '') AS seller_name,
       i.quantity, i.price_at_addition, i.quantity * i.price_at_addition AS line_total, i.status, i.added_at
FROM cart_items i JOIN carts c ON c.cart_id = i.cart_id
JOIN products p ON p.product_id = i.product_id JOIN accounts a ON a.user_id = i.seller_id
"""
