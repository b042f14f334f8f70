"""Monthly sales history, baskets and reconciliation beyond their SQL.  All
hand-made rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from builders import write_tables
from tradepost.operators import reconciliation
from tradepost.session import scratch_path
from tradepost.sources import exports, history, search_index
from tradepost.sources.snapshot import new_run_folder
from tradepost.sources.tables import open_shop

MAY = dt.date(2024, 5, 1)


def test_history_holds_every_line_once_and_reads_by_month(spark, odd):
    path = new_run_folder(spark, scratch_path(spark, "history-test"))
    history.publish_sales_history(spark, odd, path)
    stored = open_shop(spark, odd).order_items
    placed, others = history.read_sales_history(spark, path), history.read_quarantined_lines(spark, path)
    written = placed.select(*stored.columns).unionByName(others.select(*stored.columns))
    assert written.exceptAll(stored).count() == stored.exceptAll(written).count() == 0
    one = history.read_sales_history(spark, path, MAY, MAY)
    assert one.count() == placed.where(F.trunc("order_date", "month") == F.lit(MAY)).count() > 0
    assert {f.split("order_month=")[1][:10] for f in one.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]} == {"2024-05-01"}
    assert "PartitionFilters: [isnotnull(outcome" in one._jdf.queryExecution().toString()


def test_each_planted_fault_is_found(spark, tmp_path):
    day = dt.datetime(2024, 5, 1)
    line = {"product_id": 1, "quantity": 2, "price": Decimal("1.50"), "seller_id": 9, "status": "Fulfilled"}
    order = {"buyer_id": 5, "total_amount": Decimal("3.00"), "num_products": 2, "order_status": "Fulfilled", "order_date": day}
    tables = {
        "products": [{"product_id": 1, "category_id": 1, "owner_id": 9}],
        "inventory": [{"inventory_id": k, "seller_id": 9, "product_id": p, "quantity": 1, "unit_price": Decimal("1"), "owner_id": o}
                      for k, p, o in ((1, 1, 9), (2, 1, None), (3, 7, 4))],
        "order_items": [{**line, "order_id": k} for k in (1, 2, 3)],
        "shop_orders": [{**order, "order_id": 1}, {**order, "order_id": 2, "total_amount": Decimal("3.01")},
                        {**order, "order_id": 3, "order_status": "Complete"}, {**order, "order_id": 4}],
        "reviews": [{"review_id": 1, "user_id": 5, "comment": "c", "product_id": 1, "rating": 5, "upvotes": 1, "downvotes": 1}],
        "review_votes": [{"user_id": 6, "review_id": 1, "vote_type": -1, "voted_at": None}, {"user_id": 6, "review_id": 1, "vote_type": 1, "voted_at": day}],
    }
    found = {tuple(r) for r in reconciliation.reconcile_stored_figures(spark, write_tables(str(tmp_path), tables)).collect()}
    assert found == {
        ("inventory", 2, "owner_id", None, "9"), ("shop_orders", 2, "total_amount", "3.01", "3.00"),
        ("shop_orders", 3, "order_status", "Complete", "Fulfilled"), ("shop_orders", 4, "total_amount", "3.00", "0.00"),
        ("shop_orders", 4, "num_products", "2", "0"), ("reviews", 1, "downvotes", "1", "0"),
    }


def test_seller_documents_are_valid_json_with_every_field(spark, small):
    path = new_run_folder(spark, scratch_path(spark, "seller-orders-test"))
    docs = exports.export_seller_orders(spark, small, seller_id=1, target=path)
    texts = [json.loads(r.value, parse_float=str) for r in spark.read.text(path).collect()]
    assert len(texts) == docs.count() > 0 and all(list(t) == docs.columns and t["seller_id"] == 1 for t in texts)
    assert all(t["total_amount"].split(".")[1].__len__() == 2 for t in texts)
    order = texts[0]["order_id"]
    assert [r.order_id for r in exports.seller_order_documents(spark, small, order_id=order, seller_id=1).collect()] == [order]


def test_one_word_is_read_alone(spark, tmp_path):
    folder = write_tables(str(tmp_path), {"products": [
        {"product_id": 1, "category_id": 1, "owner_id": 1, "product_name": "Lamp, LAMP", "description": "\u00c9t\u00e9\nlamp n\u00b02 \U0001f600"},
        {"product_id": 2, "category_id": 1, "owner_id": 1, "product_name": None, "description": "a lamp"},
    ]})
    path = new_run_folder(spark, scratch_path(spark, "index-test"))
    whole = {tuple(r) for r in search_index.product_search_index(spark, folder, path).collect()}
    assert whole == {("lamp", 1, 2, 1, 2), ("\u00e9t\u00e9", 1, 0, 1, 1), ("n", 1, 0, 1, 1), ("2", 1, 0, 1, 1), ("a", 2, 0, 1, 1), ("lamp", 2, 0, 1, 2)}
    one = search_index.read_search_index(spark, path, "Lamp")
    assert {r.product_id for r in one.collect()} == {1, 2} and len(one.inputFiles()) >= 1
    assert one.select(F.input_file_name()).distinct().count() == 1
