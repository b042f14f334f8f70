"""Per-seller daily sales kept current while order lines arrive as a stream.

Order lines are read as a file stream; each line is joined to its order
(a static table, re-read every micro-batch) to find the calendar day of the
order, and a streaming aggregate keeps units, sales and line count per
(seller, day).  No watermark is set: a line that arrives late still lands on
its order's day, and the aggregate state (one row per seller and day) is kept
in the checkpoint.

The sink appends each micro-batch's updated groups under ``batch_id=<n>``;
rewriting a batch after a restart replaces the same folder, so the log is
idempotent.  The current totals are the latest row of each group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.streaming import read_table_stream
from tradepost.sources.tables import SCHEMAS, open_shop, table_path


def daily_sales_stream(spark: SparkSession, lines_path: str, orders: DataFrame, max_files: int | None = None) -> DataFrame:
    """The streaming aggregate over order lines found under ``lines_path``."""
    lines = read_table_stream(spark, lines_path, SCHEMAS["order_items"], max_files)
    days = orders.where(F.col("order_date").isNotNull()).select("order_id", F.to_date("order_date").alias("order_day"))
    return (
        # Orders grow with the shop, and a broadcast would pass all of them through the driver in every micro-batch.
        lines.join(days.hint("merge"), "order_id", "inner")
        .groupBy("seller_id", "order_day")
        .agg(
            F.sum("quantity").cast("long").alias("sold_quantity"),
            F.sum(F.col("quantity") * F.col("price")).alias("total_sales"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def _write_batch(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return write


def current_daily_sales(spark: SparkSession, output: str) -> DataFrame:
    """The latest totals per (seller, day) from the update log."""
    log = spark.read.parquet(output)
    latest = log.groupBy("seller_id", "order_day").agg(
        F.max_by(F.struct("sold_quantity", "total_sales", "line_count"), "batch_id").alias("v")
    )
    return latest.select(
        "seller_id", "order_day", F.col("v.sold_quantity").alias("sold_quantity"),
        F.col("v.total_sales").cast("decimal(31,2)").alias("total_sales"), F.col("v.line_count").alias("line_count"),
    )


def run_daily_sales(
    spark: SparkSession,
    lines_path: str,
    orders: DataFrame,
    checkpoint: str,
    output: str,
    max_files: int | None = None,
) -> None:
    """Process every line file available now, then stop; a later call with
    the same checkpoint continues where this one ended."""
    query = (
        daily_sales_stream(spark, lines_path, orders, max_files)
        .writeStream.outputMode("update")
        .foreachBatch(_write_batch(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_daily_sales(
    spark: SparkSession, source, checkpoint: str | None = None, output: str | None = None
) -> DataFrame:
    """Stream the snapshot's order lines through the daily aggregate and
    return the resulting totals per (seller, day)."""
    from tradepost.session import scratch_path
    from tradepost.sources.snapshot import new_run_folder

    shop = open_shop(spark, source)
    if shop.folder is None:
        raise ValueError("streaming reads order lines from a snapshot folder")
    run = new_run_folder(spark, scratch_path(spark, "stream_daily_sales"))
    checkpoint = checkpoint or f"{run}/checkpoint"
    output = output or f"{run}/updates"
    run_daily_sales(spark, table_path(shop.folder, "order_items"), shop.shop_orders, checkpoint, output)
    return current_daily_sales(spark, output)
