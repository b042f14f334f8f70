"""Sources mixed to target weights.

A source's weight is its share of all tokens raised to an exponent: 1 leaves
the mix as it is, 0 gives every source the same weight.  The exponent is found
by bisection so that the weights reach a target entropy, or so that no source
is read more than so many times.  The weights are then realised within a budget
of tokens: every source is dealt into blocks by chance, blocks and the texts
within them take a new order on each reading, and the last reading stops where
the source's budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepost.llm.shared_files import fresh_folder, written

#: Texts in a block, on average.
BLOCK_TEXTS = 1000
#: Most times that a text is read where neither an entropy nor a limit is asked for.
REPEATS = 2.0
#: Exponents that each aggregation over the sources tries between the last bounds.
TRIALS = 16


def token_estimate(text: Column) -> Column:
    """About how many tokens a text has: four bytes each, one at least."""
    return F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4)).cast("long")


def _entropy_and_repeats(exponent: float) -> list[Column]:
    """Entropy of the weights in nats, and how often the most repeated source is
    read when the budget lets every source be read once at least."""
    power = F.pow("share", F.lit(exponent))
    log = F.log("share") * exponent
    total = F.sum(power)
    entropy = F.log(total) - F.sum(power * log) / total
    ratio = F.pow("share", F.lit(exponent - 1.0))
    return [entropy, F.max(ratio) / F.min(ratio)]


def mixing_exponent(shares: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """The exponent between 0 and 1 for ``shares`` (column share): the largest
    whose weights have at least ``entropy`` nats, or the smallest that reads no
    source more than ``repeats`` times.  A target out of reach gives the nearer end."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        tried = [low + (high - low) * k / TRIALS for k in range(TRIALS + 1)]
        found = shares.agg(F.array(*[F.struct(*[c.alias(n) for c, n in zip(_entropy_and_repeats(a), "er", strict=True)]) for a in tried])).first()[0]
        # Both fall as the exponent grows: find where the answer changes.
        flat = [r.e is not None and (r.e >= entropy if entropy is not None else r.r > repeats * (1 + 1e-12)) for r in found]
        if not flat[0]:
            return low
        if flat[-1]:
            return high
        last = max(k for k, yes in enumerate(flat) if yes)
        low, high = tried[last], tried[last + 1]
    return low if entropy is not None else high


def mix_sources(
    docs: DataFrame,
    entropy: float | None = None,
    repeats: float | None = None,
    budget: int | None = None,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The rows of ``docs`` as often as the mix reads them, with mix_tokens,
    mix_weight (of the source), mix_reading (from 0) and mix_order, a number
    from 0 to 1 by which to sort the mix; sources are spread evenly over it.

    Without ``budget``, the budget is the smallest that reads every text once,
    so no text is lost.  With one, a source gets its weight's share of it, to
    the text that crosses it.  Rows without a source are a source of their own.
    Null and empty texts count as one token.  Repeated rows are rows of their
    own, and an empty table gives an empty result.  Columns of ``docs`` that
    bear the names above are replaced.
    """
    if entropy is None and repeats is None:
        repeats = REPEATS
    folder = fresh_folder(docs.sparkSession, "source-mix")
    columns = [c for c in docs.columns if c not in ("mix_tokens", "mix_weight", "mix_reading", "mix_order")]
    hashed = [F.col(c) for c, kind in docs.dtypes if c in columns and "map<" not in kind and "variant" not in kind]
    rows = docs.select(
        F.struct(*columns).alias("row"), F.col("source").alias("of"), (token_estimate(F.col("text")) if tokens is None else tokens).alias("size"),
        F.xxhash64(*hashed, F.lit(seed)).alias("chance"),
    )

    sources = rows.groupBy("of").agg(F.sum("size").alias("sum"), F.count("*").alias("texts"))
    sources = written(sources, f"{folder}/sources")
    total = sources.agg(F.sum("sum")).first()[0] or 1
    shares = sources.withColumn("share", F.col("sum") / F.lit(total))
    weighed = shares.withColumn("power", F.pow("share", F.lit(mixing_exponent(shares, entropy, repeats))))
    all_power, once = weighed.agg(F.sum("power"), F.max(F.col("sum") / F.col("power"))).first()
    weighed = weighed.withColumn("weight", F.col("power") / F.lit(all_power or 1.0))
    readings = F.col("weight") * F.lit(float(budget if budget is not None else (once or 0) * (all_power or 0))) / F.col("sum")
    # A whole reading is not missed by a rounding error.
    readings = F.when(F.abs(readings - F.round(readings)) < 1e-6, F.round(readings)).otherwise(readings)
    plan = weighed.select(F.col("of").alias("name"), "weight", "sum", readings.alias("readings"), F.ceil(F.col("texts") / BLOCK_TEXTS).alias("blocks"))
    plan = written(
        plan.withColumn("last", F.greatest(F.ceil("readings") - 1, F.lit(0)))
        .withColumn("left", (F.col("readings") - F.col("last")) * F.col("sum")), f"{folder}/plan",
    )

    # Small tables decide; the texts themselves are never shuffled while the tables are small enough to broadcast.
    dealt = rows.join(plan, F.col("of").eqNullSafe(F.col("name"))).withColumn("block", F.pmod("chance", "blocks"))
    turn = Window.partitionBy("of").orderBy(F.xxhash64("block", "left", F.lit(seed)), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = dealt.groupBy("of", "block", "left").agg(F.sum("size").alias("block_size"))
    blocks = written(blocks.withColumn("before", F.coalesce(F.sum("block_size").over(turn), F.lit(0))), f"{folder}/blocks")
    cut = blocks.where("before < left and left < before + block_size")
    inside = dealt.select("of", "block", "chance", "size").join(
        cut.select(F.col("of").alias("name"), F.col("block").alias("at"), (F.col("left") - F.col("before")).alias("room")),
        F.col("of").eqNullSafe(F.col("name")) & (F.col("block") == F.col("at")),
    )
    turn = Window.partitionBy("of").orderBy("chance").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("used", F.coalesce(F.sum("size").over(turn), F.lit(0))).where("used < room")
    ends = written(inside.groupBy("of").agg(F.max("chance").alias("end")), f"{folder}/ends")
    blocks = blocks.join(ends.withColumnRenamed("of", "name"), F.col("of").eqNullSafe(F.col("name")), "left").select(
        F.col("of").alias("block_of"), F.col("block").alias("at"), "before", "block_size",
        F.when(F.col("before") + F.col("block_size") <= F.col("left"), F.lit((1 << 63) - 1)).when(F.col("before") < F.col("left"), F.col("end")).alias("end"),
    )
    blocks = written(blocks, f"{folder}/block-ends")

    placed = dealt.join(blocks, F.col("of").eqNullSafe(F.col("block_of")) & (F.col("block") == F.col("at")))
    count = (F.col("last") + F.coalesce(F.col("chance") <= F.col("end"), F.lit(False)).cast("long")).cast("int")
    read = placed.where(count > 0).withColumn("reading", F.explode(F.sequence(F.lit(0), count - 1)))

    def share(*of: str) -> Column:
        return F.pmod(F.xxhash64(*of, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)

    # Blocks come in a new order on each reading, and so do the texts of a block.
    full = (F.floor(share("of", "block", "reading") * F.col("blocks")) + share("chance", "reading")) / F.col("blocks")
    final = (F.col("before") + share("chance", "reading") * F.least("block_size", F.col("left") - F.col("before"))) / F.col("sum")
    at = F.col("reading") + F.when(F.col("reading") == F.col("last"), final).otherwise(full)
    return read.select(
        "row.*", F.col("size").alias("mix_tokens"), F.col("weight").alias("mix_weight"), F.col("reading").alias("mix_reading"),
        (at / F.col("readings")).alias("mix_order"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in a mix of flattened source weights that reads none more than twice."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "source", "mix_tokens", "mix_weight", "mix_reading", "mix_order")
