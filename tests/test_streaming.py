"""Streaming jobs: results equal the batch answer, across a stop and restart
and with redelivered commands."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tradepost.sources.tables import open_shop
from tradepost.streaming import daily_sales, review_votes


class _Chunk:
    def __init__(self, table):
        self.table = table

    def to_parquet(self, path) -> None:
        pq.write_table(self.table, str(path))


def _split(src: str, dest: str, parts: int) -> list[_Chunk]:
    """Cut a table into ``parts`` files' worth of rows, types kept."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    return [_Chunk(table.slice(i * size, size)) for i in range(parts)]


def test_daily_sales_resumes(spark, small, tmp_path):
    chunks = _split(os.path.join(small, "order_items.parquet"), str(tmp_path / "lines"), 4)
    shop = open_shop(spark, small)
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    for i, chunk in enumerate(chunks[:2]):
        chunk.to_parquet(tmp_path / "lines" / f"part-{i}.parquet")
    daily_sales.run_daily_sales(spark, str(tmp_path / "lines"), shop.shop_orders, ckpt, out)
    # The job stops; more lines arrive; it restarts from its checkpoint.
    for i, chunk in enumerate(chunks[2:], start=2):
        chunk.to_parquet(tmp_path / "lines" / f"part-{i}.parquet")
    daily_sales.run_daily_sales(spark, str(tmp_path / "lines"), shop.shop_orders, ckpt, out)
    got = daily_sales.current_daily_sales(spark, out)
    want = (
        shop.order_items.join(shop.shop_orders.where(F.col("order_date").isNotNull()), "order_id")
        .groupBy("seller_id", F.to_date("order_date").alias("order_day"))
        .agg(
            F.sum("quantity").cast("long").alias("sold_quantity"),
            F.sum(F.col("quantity") * F.col("price")).cast("decimal(31,2)").alias("total_sales"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _batches(folder) -> list[str]:
    return [f for f in os.listdir(folder) if f.startswith("batch_id=")]


def test_small_order_files_share_a_batch(spark, small, tmp_path):
    for i, chunk in enumerate(_split(os.path.join(small, "order_items.parquet"), str(tmp_path / "lines"), 3)):
        chunk.to_parquet(tmp_path / "lines" / f"part-{i}.parquet")
    out = str(tmp_path / "out")
    daily_sales.run_daily_sales(spark, str(tmp_path / "lines"), open_shop(spark, small).shop_orders, str(tmp_path / "ckpt"), out)
    assert len(_batches(out)) == 1


def test_small_command_files_share_a_batch(spark, small, tmp_path):
    for i, chunk in enumerate(_split(os.path.join(small, "user_actions.parquet"), str(tmp_path / "log"), 3)):
        chunk.to_parquet(tmp_path / "log" / f"part-{i}.parquet")
    state = str(tmp_path / "state")
    review_votes.run_review_votes(spark, open_shop(spark, small), str(tmp_path / "log"), str(tmp_path / "ckpt"), state)
    assert len(_batches(f"{state}/log")) == 1
