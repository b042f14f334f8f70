"""Vote commands applied as they arrive on a stream, keeping review counters
current.

Each micro-batch (``foreachBatch``):

1. keeps the vote commands whose seq is not in the applied log yet (a seq
   delivered twice, or replayed after a restart, applies once);
2. judges them (bad_vote, no_review, own_review) and appends the accepted
   ones to the log under ``batch_id=<n>`` (rewriting the same folder when a
   batch is retried, so the log is idempotent);
3. recomputes, for the (user, review) pairs the batch touched, the current
   vote from the stored vote and *all* logged commands of the pair in seq
   order, and for the touched reviews the counters from the stored counters
   plus the net change of every pair of the review.

Because step 3 always replays a pair's whole history in seq order, commands
that arrive out of order still take effect in seq order.  The current state
is the latest row per pair and per review over the batch outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.operators.reviews import stored_votes
from tradepost.plans.reviews import judge_votes, vote_states
from tradepost.sources.snapshot import path_exists
from tradepost.streaming import read_table_stream
from tradepost.sources.tables import SCHEMAS, Shop, open_shop, table_path


def _apply_batch(shop: Shop, state: str):
    spark = shop.spark

    def apply(batch: DataFrame, batch_id: int) -> None:
        log_path = f"{state}/log"
        earlier = None
        if path_exists(spark, log_path):
            earlier = spark.read.parquet(log_path).where(F.col("batch_id") < batch_id).select("seq")
        cmds = batch.where(F.col("action") == "vote").dropDuplicates(["seq"]).select(
            "seq", "ts", "user_id", "review_id", "vote_type"
        )
        if earlier is not None:
            cmds = cmds.join(earlier, "seq", "left_anti")
        judged = judge_votes(shop, cmds)
        judged.select("seq", "ts", "user_id", "review_id", "vote_type", "accepted", "reason").write.mode(
            "overwrite"
        ).parquet(f"{log_path}/batch_id={batch_id}")

        log = spark.read.parquet(log_path).where((F.col("batch_id") <= batch_id) & F.col("accepted"))
        touched_reviews = (
            spark.read.parquet(f"{log_path}/batch_id={batch_id}").where(F.col("accepted")).select("review_id").distinct()
        )
        history = log.join(touched_reviews, "review_id", "left_semi")
        start = stored_votes(shop).join(touched_reviews, "review_id", "left_semi")
        states = vote_states(history, start)
        final = (
            history.select("seq", "ts").join(states, "seq")
            .groupBy("user_id", "review_id")
            .agg(F.max_by("vote_after", "seq").alias("vote"), F.max("ts").alias("voted_at"))
        )
        pair = final["user_id"].eqNullSafe(start["user_id"]) & final["review_id"].eqNullSafe(start["review_id"])
        change = final.join(start.withColumnRenamed("vote", "old"), pair, "left").select(
            final["review_id"],
            (F.coalesce((F.col("vote") == 1).cast("int"), F.lit(0)) - F.coalesce((F.col("old") == 1).cast("int"), F.lit(0))).alias("up"),
            (F.coalesce((F.col("vote") == -1).cast("int"), F.lit(0)) - F.coalesce((F.col("old") == -1).cast("int"), F.lit(0))).alias("down"),
        )
        counters = (
            change.groupBy("review_id")
            .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
            .join(shop.reviews.select("review_id", "upvotes", "downvotes"), "review_id")
            .select(
                "review_id",
                (F.col("upvotes") + F.col("up")).cast("int").alias("upvotes"),
                (F.col("downvotes") + F.col("down")).cast("int").alias("downvotes"),
            )
        )
        counters.write.mode("overwrite").parquet(f"{state}/counters/batch_id={batch_id}")
        final.write.mode("overwrite").parquet(f"{state}/votes/batch_id={batch_id}")

    return apply


def run_review_votes(
    spark: SparkSession, shop: Shop, actions_path: str, checkpoint: str, state: str, max_files: int | None = None
) -> None:
    """Apply every vote command available now, then stop; a later call with
    the same checkpoint and state continues after the last applied batch."""
    actions = read_table_stream(spark, actions_path, SCHEMAS["user_actions"], max_files)
    query = (
        actions.writeStream.foreachBatch(_apply_batch(shop, state))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counters(spark: SparkSession, state: str) -> DataFrame:
    """Latest counters of every review touched by an accepted vote."""
    rows = spark.read.parquet(f"{state}/counters")
    latest = rows.groupBy("review_id").agg(F.max_by(F.struct("upvotes", "downvotes"), "batch_id").alias("v"))
    return latest.select("review_id", F.col("v.upvotes").alias("upvotes"), F.col("v.downvotes").alias("downvotes"))


def current_votes(spark: SparkSession, state: str) -> DataFrame:
    """Latest vote of every (user, review) pair touched by an accepted vote;
    a null vote means the pair's vote was withdrawn."""
    rows = spark.read.parquet(f"{state}/votes")
    latest = rows.groupBy("user_id", "review_id").agg(F.max_by(F.struct("vote", "voted_at"), "batch_id").alias("v"))
    return latest.select("user_id", "review_id", F.col("v.vote").alias("vote"), F.col("v.voted_at").alias("voted_at"))


def stream_review_votes(
    spark: SparkSession, source, checkpoint: str | None = None, state: str | None = None
) -> DataFrame:
    """Stream the snapshot's command log through the vote job and return the
    counters of every review an accepted vote touched."""
    from tradepost.session import scratch_path
    from tradepost.sources.snapshot import new_run_folder

    shop = open_shop(spark, source)
    if shop.folder is None:
        raise ValueError("streaming reads the command log from a snapshot folder")
    run = new_run_folder(spark, scratch_path(spark, "stream_review_votes"))
    checkpoint = checkpoint or f"{run}/checkpoint"
    state = state or f"{run}/state"
    run_review_votes(spark, shop, table_path(shop.folder, "user_actions"), checkpoint, state)
    return current_counters(spark, state)
