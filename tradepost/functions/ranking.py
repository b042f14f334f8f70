"""Positions of rows in a sort order, computed across the whole cluster.

``row_number()`` over a window sends each group to one task; with no group at
all, the whole table goes to one task.  ``rank_rows`` instead range-partitions
the rows on (group, order), numbers rows inside each sorted partition, and adds
the number of rows of the same group that sit in earlier partitions.  A group
that holds a third of the table is then spread over many tasks, and the only
extra state is one small row per (partition, group) piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepost.session import stored


def rank_rows(
    df: DataFrame,
    order: list[Column],
    by: list[str] | None = None,
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``by`` group
    in ``order``.  ``order`` must make the order total for the result to be
    repeatable (end it with a unique key)."""
    by = list(by or [])
    keys = [F.col(b).asc_nulls_first() for b in by] + list(order)
    tagged = (
        # Without a number of its own, Spark merges small ranges into as few tasks as the rows fill.
        df.repartitionByRange(*([partitions] if partitions else []), *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rk_p", F.spark_partition_id())
        .withColumn("_rk_m", F.monotonically_increasing_id())
    )
    # Range bounds come from sampling, so two evaluations could cut the rows
    # differently.  Both uses below must see one cut: the tagged rows are
    # written once to the checkpoint folder (which also survives executor
    # loss) and read back by both.
    tagged = stored(tagged, "ranked_rows")
    # One row per (partition, group) piece: its size and first row id.
    renamed = [F.col(b).alias(f"_rk_g{i}") for i, b in enumerate(by)]
    pieces = tagged.groupBy(F.col("_rk_p"), *renamed).agg(
        F.count(F.lit(1)).alias("_rk_n"), F.min("_rk_m").alias("_rk_m0")
    )
    gcols = [f"_rk_g{i}" for i in range(len(by))]
    earlier = (Window.partitionBy(*gcols) if gcols else Window).orderBy("_rk_p").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pieces = pieces.withColumn("_rk_off", F.coalesce(F.sum("_rk_n").over(earlier), F.lit(0)))
    cond = [tagged["_rk_p"] == pieces["_rk_p"]] + [
        tagged[b].eqNullSafe(pieces[g]) for b, g in zip(by, gcols)
    ]
    joined = tagged.join(pieces, cond, "inner")
    position = (F.col("_rk_off") + (F.col("_rk_m") - F.col("_rk_m0")) + 1).cast("int")
    return joined.select(*[tagged[c] for c in df.columns], position.alias(name))


def top_per_group(df: DataFrame, by: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with their 1-based rank.

    Written as ``row_number() <= k`` so Spark plans a partial group limit
    before the shuffle: each map task keeps at most ``k`` rows per group, so a
    hot group costs no more than any other.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def page_per_group(
    df: DataFrame, by: list[str], order: list[Column], offset: int, limit: int, name: str = "position"
) -> DataFrame:
    """Rows at positions ``offset+1 .. offset+limit`` of each group."""
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked.where((F.col(name) <= offset + limit)).where(F.col(name) > offset)


def paginate(
    df: DataFrame, order: list[Column], page: int, per_page: int, by: list[str] | None = None
) -> DataFrame:
    """One page of each group (or of the whole frame) with the paging facts a
    page shows: position, total, total_pages = ceil(total / per_page),
    has_prev and has_next.  Pages start at 1."""
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page start at 1")
    by = list(by or [])
    offset = (page - 1) * per_page
    if by:
        rows = page_per_group(df, by, order, offset, per_page)
        totals = df.groupBy(*by).agg(F.count(F.lit(1)).alias("total"))
        out = rows.join(totals, by, "inner")
    else:
        total = df.agg(F.count(F.lit(1))).scalar()
        top = df.orderBy(*order).limit(offset + per_page)
        out = rank_rows(top, order, None, "position", partitions=1).where(F.col("position") > offset)
        out = out.withColumn("total", total)
    pages = ((F.col("total") + per_page - 1) / per_page).cast("long")
    return out.withColumn("total_pages", pages).withColumn("has_prev", F.lit(page > 1)).withColumn(
        "has_next", F.lit(page) < F.col("total_pages")
    )
