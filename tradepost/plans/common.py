"""Shared pieces of the command jobs.

A command job reads the command log (``user_actions``), keeps the rows of its
actions (one per distinct ``seq``: redelivered copies are identical), decides
each command as if all were applied one at a time in ``seq`` order, and
produces new states of the tables it changes plus one result row per command.

Most rules reduce to joins (reasons that do not depend on earlier commands),
to each key's earliest qualifying seq ("the first accepted command per key
wins", a partial aggregate joined back) and to windows over the key in seq
order where a running value is needed (running sums, last value so far).  Guarded
running balances, where a refused step changes later answers, stream through
each key's commands in ``seq`` order inside one task with ``mapInPandas`` over
key-sorted partitions, holding only the current value per key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepost.functions.ranking import rank_rows
from tradepost.sources.tables import Shop, table_path


def commands(shop: Shop, *actions: str) -> DataFrame:
    """The log rows whose action is exactly one of ``actions``, one per seq."""
    return shop.user_actions.where(F.col("action").isin(*actions)).dropDuplicates(["seq"])


def reason(*checks: tuple[Column, str]) -> Column:
    """The first failing check's reason, or null when every check passes."""
    expr = None
    for failed, name in checks:
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def by_seq(*keys: str) -> Window:
    """Window over a key's commands in seq order, up to the current one."""
    return Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earliest(df: DataFrame, keys: list[str], cond: Column, name: str) -> DataFrame:
    """Add ``name``: the smallest seq among rows of the same key for which
    ``cond`` holds (null when none does).

    "Was there an earlier such command on this key?" is then
    ``col(name) < seq``.  The minimum is a partial aggregate, combined
    map-side, so a key holding a third of all commands costs no more than
    any other; null keys form one key, as they would in a window.
    """
    firsts = df.groupBy(*keys).agg(F.min(F.when(cond, F.col("seq"))).alias(name))
    renamed = firsts.select(*[F.col(k).alias(f"_e_{k}") for k in keys], name)
    match = reduce(lambda a, b: a & b, [df[k].eqNullSafe(renamed[f"_e_{k}"]) for k in keys])
    return df.join(renamed, match, "left").drop(*[f"_e_{k}" for k in keys])


def earlier(name: str) -> Column:
    """True when the key's earliest qualifying command came before this one."""
    return F.coalesce(F.col(name) < F.col("seq"), F.lit(False))


def new_ids(
    df: DataFrame, existing: DataFrame, id_col: str, name: str | None = None, order: list[str] | None = None
) -> DataFrame:
    """Number ``df``'s rows in seq order (or ``order``) after the largest
    existing id.

    Ranks are computed by range partitioning on seq (``rank_rows``), so the
    numbering is spread over the cluster; the largest existing id is one
    aggregate, bound into the plan as a scalar subquery.
    """
    name = name or id_col
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("long")).scalar()
    keys = [F.col(c).asc() for c in (order or ["seq"])]
    ranked = rank_rows(df, keys, None, "_new_rank")
    return ranked.withColumn(name, top + F.col("_new_rank").cast("long")).drop("_new_rank")


def user_cart(shop: Shop) -> DataFrame:
    """Each user's cart: the lowest cart_id they hold.  Columns user_id, cart_id."""
    return shop.carts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("cart_id").alias("cart_id"))


def first_offer(shop: Shop) -> DataFrame:
    """The offer for each (seller, product): the lowest inventory_id.
    Columns seller_id, product_id, inventory_id, offer_quantity, offer_price."""
    best = shop.inventory.groupBy("seller_id", "product_id").agg(
        F.min(F.struct("inventory_id", "quantity", "unit_price")).alias("o")
    )
    return best.select(
        "seller_id", "product_id", F.col("o.inventory_id").alias("inventory_id"),
        F.col("o.quantity").alias("offer_quantity"), F.col("o.unit_price").alias("offer_price"),
    )


def finish(spark: SparkSession, results: DataFrame, tables: dict[str, DataFrame], target: str | None, job: str) -> DataFrame:
    """Write the job's new tables and its per-command results as one new
    snapshot folder (published only when complete) and return the results as
    written."""
    from tradepost.session import scratch_path
    from tradepost.sources.snapshot import new_run_folder, write_snapshot

    out = target or new_run_folder(spark, scratch_path(spark, job))
    write_snapshot(spark, {**tables, "command_results": results}, out)
    return spark.read.parquet(table_path(out, "command_results"))


def guarded_fold(
    df: DataFrame,
    key: str,
    start: str,
    delta: str,
    valid: str,
    scale: int = 1,
    floor: int = 0,
    refuse_increases: bool = True,
) -> DataFrame:
    """Apply signed changes per key in seq order, refusing any change that
    would take the value below ``floor``; a refusal changes nothing and later
    commands carry on.  Without ``refuse_increases``, a change that adds to a
    value still below the floor is applied.

    ``df`` holds one row per command with ``key``, ``seq``, the key's stored
    value ``start`` (null when the key does not exist: such commands keep a
    null result), the change ``delta`` and ``valid`` (false for commands
    refused for other reasons, which leave the value alone).  Values are
    handled in integer units of 1/``scale`` so money stays exact.

    Adds ``fold_ok`` (the change was applied) and ``value_after``.  Rows are
    hash-partitioned by key and sorted by (key, seq); each task streams its
    sorted rows batch by batch keeping only the current key's value, so a hot
    key costs time in one task but never memory.
    """
    cols = df.columns
    work = df.select(
        *cols,
        (F.col(start) * scale).cast("long").alias("_gf_start"),
        (F.col(delta) * scale).cast("long").alias("_gf_delta"),
        F.col(valid).alias("_gf_valid"),
    )
    out_schema = work.schema.add("_gf_ok", "boolean").add("_gf_after", "long")

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = object()
        value = None
        for batch in batches:
            keys = batch[key].tolist()
            starts = batch["_gf_start"].tolist()
            deltas = batch["_gf_delta"].tolist()
            valids = batch["_gf_valid"].tolist()
            oks, afters = [], []
            for k, s, d, v in zip(keys, starts, deltas, valids):
                # A null key arrives as NaN, which never equals itself.
                k = None if pd.isna(k) else k
                if k != current_key:
                    current_key = k
                    value = None if pd.isna(s) else int(s)
                ok = False
                if value is not None and v is True and not pd.isna(d):
                    if value + int(d) >= floor * scale or (d >= 0 and not refuse_increases):
                        value += int(d)
                        ok = True
                oks.append(ok)
                afters.append(value)
            batch["_gf_ok"] = oks
            batch["_gf_after"] = pd.array(afters, dtype="Int64")
            yield batch

    # Commands whose key has no stored value need no fold; they spread over all tasks.
    spread = F.when(F.col("_gf_start").isNull(), F.col("seq"))
    folded = work.repartition(F.xxhash64(key, spread)).sortWithinPartitions(key, "seq").mapInPandas(fold, out_schema)
    return folded.select(
        *cols,
        F.col("_gf_ok").alias("fold_ok"),
        (F.col("_gf_after").cast("decimal(38,0)") / F.lit(scale)).alias("value_after")
        if scale != 1
        else F.col("_gf_after").alias("value_after"),
    )
