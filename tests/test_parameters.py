"""Hand-made cases for query parameters and for values at the edge of a rule.
All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import write_tables
from tradepost.operators import catalog, inventory, orders
from tradepost.sources import exports, snapshot

T0 = dt.datetime(2024, 12, 1)


def account(uid, balance="0.00"):
    return {"user_id": uid, "email": f"u{uid}@example.test", "password": "x", "first_name": "F", "last_name": "L",
            "current_balance": Decimal(balance), "is_seller": True}


def command(seq, action, **fields):
    return {"seq": seq, "ts": T0, "action": action, **fields}


@pytest.fixture
def shop(tmp_path):
    lines = [{"order_id": o, "product_id": p, "quantity": 1, "price": Decimal("2.00"), "seller_id": s, "status": "Unfulfilled"}
             for o, p, s in [(1, 1, 1), (1, 2, 2), (1, 3, 1), (2, 3, 1), (3, 2, 2)]]
    headers = [{"order_id": o, "buyer_id": 2 + o % 2, "total_amount": Decimal("2.00"), "order_date": T0 + dt.timedelta(days=o), "num_products": 1,
                "order_status": "Unfulfilled"} for o in (1, 2, 3)]
    prices = {1: "9.99", 2: "10.00", 3: "20.00"}
    offers = [{"inventory_id": p, "seller_id": 1 + p % 2, "product_id": p, "quantity": 5, "unit_price": Decimal(v)} for p, v in prices.items()]
    products = [{"product_id": p, "category_id": 1, "product_name": f"lamp {p}" if p < 3 else None, "owner_id": 1} for p in prices]
    return write_tables(str(tmp_path), {
        "accounts": [account(k) for k in (1, 2, 3)], "categories": [{"category_id": 1, "category_name": "Home"}], "products": products,
        "inventory": offers, "shop_orders": headers, "order_items": lines,
    })


def test_line_numbers_are_those_of_the_whole_order(spark, shop):
    everything = {(r.order_id, r.product_id): r.line_no for r in orders.order_lines(spark, shop).collect()}
    own = {(r.order_id, r.product_id): r.line_no for r in orders.order_lines(spark, shop, seller_id=2).collect()}
    assert own == {k: n for k, n in everything.items() if k in {(1, 2), (3, 2)}}
    assert sorted(n for (o, _), n in everything.items() if o == 1) == [1, 2, 3]


@pytest.mark.parametrize("bounds, found", [
    ({"max_price": 9.995}, {1}), ({"max_price": "10"}, {1, 2}), ({"min_price": 9.99}, {1, 2, 3}), ({"min_price": Decimal("9.991")}, {2, 3}),
    ({"min_price": 10, "max_price": 10}, {2}),
])
def test_price_bounds_are_compared_as_given(spark, shop, bounds, found):
    assert {r.product_id for r in catalog.search_products(spark, shop, **bounds).collect()} == found


def test_one_order_and_one_party(spark, shop):
    seen = orders.seller_orders(spark, shop, order_id=1).collect()
    assert {(r.seller_id, r.position, len(r["items"]), r.total_count) for r in seen} == {(1, 1, 2, 1), (2, 1, 1, 1)}
    assert [tuple(r) for r in orders.count_buyer_orders(spark, shop, buyer_id=3).collect()] == [(3, 2)]
    assert [tuple(r) for r in inventory.count_inventory(spark, shop, seller_id=2).collect()] == [(2, 2)]


def test_documents_carry_absent_values(spark, shop, tmp_path):
    exports.export_product_documents(spark, shop, target=f"{tmp_path}/documents")
    written = [json.loads(line) for name in glob.glob(f"{tmp_path}/documents/*.json") for line in open(name, encoding="utf-8")]
    assert {d["product_id"]: d["product_name"] for d in written} == {1: "lamp 1", 2: "lamp 2", 3: None}


@pytest.mark.parametrize("column, value", [("quantity", 3.7), ("unit_price", 1.239)])
def test_load_fails_rather_than_change_a_value(spark, shop, column, value):
    offers = spark.read.parquet(f"{shop}/inventory.parquet").withColumn(column, F.lit(value)).toArrow()
    pq.write_table(offers, f"{shop}/inventory.parquet")
    with pytest.raises(Exception, match=f"{column} cannot hold"):
        snapshot.load_snapshot(spark, shop, target=f"{shop}-loaded")


def test_absent_times_are_the_time_of_the_load(spark, shop):
    pq.write_table(pa.table({"cart_id": [1], "user_id": [1]}), f"{shop}/carts.parquet")
    began = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    snapshot.load_snapshot(spark, shop, target=f"{shop}-loaded")
    made = spark.read.parquet(f"{shop}-loaded/carts.parquet").first().created_at
    assert began <= made <= began + dt.timedelta(minutes=5)
