"""Hand-made cases for the rules the shop's pages depend on.  All rows are
made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import write_tables
from tradepost.functions.ranking import rank_rows
from tradepost.operators import analytics, catalog, reviews
from tradepost.sources import snapshot

T0 = dt.datetime(2024, 12, 1)


def _account(uid, seller=False, balance="0.00"):
    return {"user_id": uid, "email": f"u{uid}@example.test", "password": "x", "first_name": "F", "last_name": "L",
            "current_balance": Decimal(balance), "is_seller": seller}


def test_rounded_mean_is_half_up(spark, tmp_path):
    rows = [{"review_id": i, "user_id": 100 + i, "comment": "c", "product_id": 1, "rating": 1 if i < 7 else 2,
             "upvotes": 0, "downvotes": 0} for i in range(8)]
    folder = write_tables(str(tmp_path), {"products": [{"product_id": 1, "category_id": 1, "owner_id": 1}],
                                          "reviews": rows})
    row = reviews.rating_summary(spark, folder).first()
    assert row["avg_rating"] == Decimal("1.13") and row["review_count"] == 8


def test_ranked_reviews_example(spark, tmp_path):
    spec = {"a": (9, 1), "b": (7, 2), "c": (7, 3), "d": (5, 4), "e": (0, 5)}
    rows = [{"review_id": i, "user_id": 100 + i, "comment": name, "product_id": 1, "rating": 5, "upvotes": h,
             "downvotes": 0, "review_date": T0 + dt.timedelta(days=day)}
            for i, (name, (h, day)) in enumerate(spec.items())]
    folder = write_tables(str(tmp_path), {"products": [{"product_id": 1, "category_id": 1, "owner_id": 1}],
                                          "reviews": rows})
    ranked = reviews.ranked_reviews(spark, folder).orderBy("position").collect()
    assert [r["comment"] for r in ranked] == ["a", "c", "b", "e", "d"]


def test_stock_health_bands(spark, tmp_path):
    # One product per stock level, each with 30 units sold in the last 30 days.
    inv, items, prods = [], [], []
    for i, stock in enumerate([6, 7, 14, 30]):
        prods.append({"product_id": i, "category_id": 1, "product_name": f"p{i}", "owner_id": 1})
        inv.append({"inventory_id": i, "seller_id": 1, "product_id": i, "quantity": stock, "unit_price": Decimal("1")})
        items.append({"order_id": i, "product_id": i, "quantity": 30, "price": Decimal("1"), "seller_id": 1,
                      "status": "Fulfilled"})
    orders = [{"order_id": i, "buyer_id": 9, "total_amount": Decimal("30"), "order_date": T0 + dt.timedelta(days=20),
               "num_products": 30, "order_status": "Fulfilled"} for i in range(4)]
    folder = write_tables(str(tmp_path), {"products": prods, "inventory": inv, "order_items": items,
                                          "shop_orders": orders})
    got = {r["current_stock"]: r["health"] for r in analytics.stock_health(spark, folder).collect()}
    assert got == {6: "Critical", 7: "Low", 14: "Adequate", 30: "Healthy"}


def test_sunday_sale_belongs_to_previous_monday(spark, tmp_path):
    sunday = dt.datetime(2024, 12, 29, 18, 0)
    folder = write_tables(str(tmp_path), {
        "order_items": [{"order_id": 1, "product_id": 1, "quantity": 2, "price": Decimal("3.50"), "seller_id": 5,
                         "status": "Fulfilled"}],
        "shop_orders": [{"order_id": 1, "buyer_id": 9, "total_amount": Decimal("7"), "order_date": sunday,
                         "num_products": 2, "order_status": "Fulfilled"}],
    })
    row = analytics.sales_trend_weekly(spark, folder).first()
    assert row["week_start"] == dt.date(2024, 12, 23) and row["total_sales"] == Decimal("7.00")


def test_catalog_stars(spark, tmp_path):
    # Means 4.1 (41/10) and 4.09 (409/100).
    reviews_rows = []
    for pid, ratings in ((1, [5] * 1 + [4] * 9), (2, [5] * 9 + [4] * 91)):
        reviews_rows += [{"review_id": pid * 1000 + i, "user_id": i, "comment": "c", "product_id": pid, "rating": r,
                          "upvotes": 0, "downvotes": 0} for i, r in enumerate(ratings)]
    folder = write_tables(str(tmp_path), {
        "products": [{"product_id": p, "category_id": 1, "owner_id": 1} for p in (1, 2)], "reviews": reviews_rows})
    got = {r["product_id"]: r for r in catalog.rating_badges(spark, folder).collect()}
    assert (got[1]["catalog_full_stars"], got[1]["catalog_half_star"]) == (4, True)
    assert (got[2]["catalog_full_stars"], got[2]["catalog_half_star"]) == (4, False)
    assert got[1]["review_page_stars"] == 4.0 and not got[1]["top_rated"]


def test_rank_rows_with_a_hot_group(spark):
    # One group holds most rows; positions must equal row_number() exactly.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 97).alias("g"),
        (F.col("id") * 7919 % 20011).alias("v"), F.col("id"),
    )
    order = [F.col("v").asc(), F.col("id").asc()]
    got = rank_rows(df, order, ["g"], "pos", partitions=16)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_approximate_order_counts_stay_close(spark, medium):
    # A long look-back so groups hold hundreds of orders.
    approx = analytics.sales_by_category_approx(spark, medium, days=800)
    exact = analytics.sales_by_category(spark, medium, days=800)
    joined = exact.join(approx.withColumnRenamed("order_count", "estimate").select(
        "seller_id", "category_name", "estimate"), ["seller_id", "category_name"], "full")
    row = joined.agg(
        F.count_if(F.col("estimate").isNull() | F.col("order_count").isNull()).alias("missing"),
        F.max(F.abs(F.col("estimate") - F.col("order_count")) / F.col("order_count")).alias("worst"),
    ).first()
    assert row["missing"] == 0 and row["worst"] <= 0.05


def test_text_that_a_type_cannot_hold_fails_the_load(spark, tmp_path):
    def load(price):
        folder = str(tmp_path / price)
        spark.createDataFrame([(1, price)], "inventory_id long, unit_price string").write.parquet(f"{folder}/inventory.parquet")
        return snapshot.read_raw(spark, folder, "inventory", "2025-01-01 00:00:00").first().unit_price

    assert load("1.230") == Decimal("1.23")
    with pytest.raises(Exception, match="unit_price cannot hold 1.239"):
        load("1.239")
