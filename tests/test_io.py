"""Sources and sinks: CSV round trip, snapshot load, JSON documents,
validation split."""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tradepost.operators import quality
from tradepost.sources import exports, snapshot, sql
from tradepost.sources.tables import SCHEMAS, SHOP_TABLES, open_shop


def test_csv_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "csv")
    counts = {r["table_name"]: r["row_count"] for r in exports.export_tables_csv(spark, odd, target=out).collect()}
    shop = open_shop(spark, odd)
    for table in SHOP_TABLES:
        original = shop.table(table)
        back = exports.read_csv(spark, table, f"{out}/{table}").select(*original.columns)
        assert counts[table] == original.count()
        assert back.exceptAll(original).count() == 0, table
        assert original.exceptAll(back).count() == 0, table


def test_csv_keeps_awkward_text(spark, tmp_path):
    # Made-up rows with commas, quotes, line breaks, spaces and an empty string.
    rows = [
        (1, "plain", None), (2, 'say "hi", then\nleave', ""), (3, "  padded  ", "x,y"), (4, "", "é ü 漢字 🙂"),
    ]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    path = str(tmp_path / "awkward")
    exports.write_csv(df, path)
    back = spark.read.schema("id long, a string, b string").options(**exports.CSV_READ_OPTIONS).csv(path)
    assert sorted(back.collect()) == sorted(df.collect())


def test_load_snapshot(spark, odd, tmp_path):
    target = str(tmp_path / "snap")
    counts = {r["table_name"]: r["row_count"] for r in snapshot.load_snapshot(spark, odd, target=target).collect()}
    shop = open_shop(spark, odd)
    for table in SHOP_TABLES:
        assert counts[table] == shop.table(table).count()
    lines = spark.read.parquet(f"{target}/order_items.parquet")
    assert lines.select("order_item_id").distinct().count() == lines.count()
    votes = spark.read.parquet(f"{target}/review_votes.parquet")
    assert votes.select("vote_id").distinct().count() == votes.count()
    assert not any(name.startswith("snap.staging") for name in os.listdir(tmp_path))


def test_load_fills_absent_columns(spark, tmp_path):
    src = tmp_path / "raw"
    src.mkdir()
    for table in SHOP_TABLES:
        fields = SCHEMAS[table].fields
        keep = [f.name for f in fields if f.name not in ("quantity", "status", "upvotes", "current_balance")]
        pq.write_table(pa.table({n: pa.array([], type=pa.int64()) for n in keep[:1]}), str(src / f"{table}.parquet"))
    one = pa.table({"cart_id": pa.array([7], pa.int64()), "product_id": pa.array([8], pa.int64()),
                    "seller_id": pa.array([9], pa.int64()), "price_at_addition": pa.array([None], pa.decimal128(10, 2))})
    pq.write_table(one, str(src / "cart_items.parquet"))
    target = str(tmp_path / "snap")
    snapshot.load_snapshot(spark, str(src), target=target, load_time="2025-02-03 04:05:06")
    row = spark.read.parquet(f"{target}/cart_items.parquet").first()
    assert row["quantity"] == 1 and row["status"] == "in_cart"
    assert str(row["added_at"]) == "2025-02-03 04:05:06"


def test_product_documents_json(spark, small, tmp_path):
    out = str(tmp_path / "docs")
    docs = exports.export_product_documents(spark, small, target=out)
    assert docs.count() == exports.product_documents(spark, small).count()
    first = None
    for name in sorted(os.listdir(out)):
        if name.endswith(".json"):
            with open(os.path.join(out, name)) as fh:
                line = fh.readline()
                if line:
                    first = json.loads(line)
                    break
    assert first is not None and isinstance(first["offers"], list)
    for offer in first["offers"]:
        assert isinstance(offer["unit_price"], (int, float))
    prices = [o["unit_price"] for o in first["offers"]]
    assert prices == sorted(prices)


def test_validate_snapshot_split(spark, odd, tmp_path):
    out = str(tmp_path / "validated")
    counts = {r["table_name"]: r for r in quality.validate_snapshot(spark, odd, target=out).collect()}
    shop = open_shop(spark, odd)
    for table in SHOP_TABLES:
        c = counts[table]
        assert c["rows_in"] == shop.table(table).count() == c["rows_clean"] + c["rows_quarantined"]
    # Every reported reference row is quarantined.
    refs = quality.check_references(spark, odd).where(F.col("table_name") == "inventory").count()
    bad = spark.read.parquet(f"{out}/quarantine/inventory.parquet")
    with_refs = bad.where(F.exists("problems", lambda p: p["rule"] == "broken_reference")).count()
    assert with_refs <= refs and (refs == 0) == (with_refs == 0)


def test_parameterized_sql(spark, small):
    got = sql.run_parameterized_sql(
        spark, small, "SELECT COUNT(*) AS n FROM order_items WHERE quantity >= :q", q=2
    ).first()["n"]
    want = open_shop(spark, small).order_items.where("quantity >= 2").count()
    assert got == want


def test_load_csv_by_header(spark, small, tmp_path):
    out = str(tmp_path / "csv")
    exports.export_tables_csv(spark, small, target=out)
    shop = open_shop(spark, small)
    back = exports.load_csv(spark, "reviews", f"{out}/reviews")
    original = shop.reviews
    assert back.columns == original.columns
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_table_counts(spark, small):
    counts = {r["table_name"]: r["row_count"] for r in exports.table_counts(spark, small).collect()}
    shop = open_shop(spark, small)
    assert counts == {t: shop.table(t).count() for t in SHOP_TABLES}


def test_paginate(spark):
    from tradepost.functions.ranking import paginate

    df = spark.range(25).select(F.col("id"), (F.col("id") % 2).alias("g"))
    page = paginate(df, [F.col("id").asc()], 3, 10).collect()
    assert [r["id"] for r in page] == list(range(20, 25))
    assert page[0]["total"] == 25 and page[0]["total_pages"] == 3 and page[0]["has_prev"] and not page[0]["has_next"]
    grouped = paginate(df, [F.col("id").asc()], 2, 5, by=["g"]).collect()
    assert sorted(r["id"] for r in grouped if r["g"] == 0) == [10, 12, 14, 16, 18]


def test_reload_gives_same_tables_up_to_ids(spark, small, tmp_path):
    first, second = str(tmp_path / "a"), str(tmp_path / "b")
    snapshot.load_snapshot(spark, small, target=first)
    snapshot.load_snapshot(spark, small, target=second)
    for table in SHOP_TABLES:
        a = spark.read.parquet(f"{first}/{table}.parquet").drop("order_item_id", "vote_id")
        b = spark.read.parquet(f"{second}/{table}.parquet").drop("order_item_id", "vote_id")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table


def test_published_snapshot_is_never_overwritten(spark, small, tmp_path):
    import pytest

    target = str(tmp_path / "snap")
    snapshot.load_snapshot(spark, small, target=target)
    before = spark.read.parquet(f"{target}/accounts.parquet").count()
    with pytest.raises(FileExistsError):
        snapshot.write_snapshot(spark, {"accounts": open_shop(spark, small).accounts.limit(1)}, target)
    assert spark.read.parquet(f"{target}/accounts.parquet").count() == before
