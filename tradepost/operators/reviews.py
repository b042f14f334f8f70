"""Review reads: helpfulness, viewers' votes, per-author and per-target
listings, rating summaries and star distributions.

Ratings count as stored (faults included).  Means that are shown rounded are
rounded half up in integer arithmetic from the exact sum and count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions.columns import ceil_div, round_half_up_ratio
from tradepost.functions.ranking import rank_rows, top_per_group
from tradepost.sources.tables import Shop, open_shop

REVIEW_COLUMNS = [
    "review_id", "user_id", "comment", "review_date", "product_id", "seller_id", "rating", "upvotes", "downvotes",
]


def helpfulness() -> Column:
    return (F.col("upvotes") - F.col("downvotes")).alias("helpfulness")


def stored_votes(shop: Shop) -> DataFrame:
    """Each user's current vote per review: the row with the latest voted_at
    (a missing time is oldest), the larger vote on a tie; only +1 and -1 count.
    Columns: user_id, review_id, vote."""
    votes = shop.review_votes.where(F.col("vote_type").isin(1, -1))
    return votes.groupBy("user_id", "review_id").agg(
        F.max(F.struct(F.col("voted_at"), F.col("vote_type"))).getField("vote_type").alias("vote")
    )


def _viewer_votes(shop: Shop, viewer_id: int | None, name: str) -> DataFrame | None:
    if viewer_id is None:
        return None
    return (
        stored_votes(shop)
        .where(F.col("user_id") == F.lit(viewer_id))
        .select("review_id", F.col("vote").alias(name))
    )


def _with_viewer(df: DataFrame, shop: Shop, viewer_id: int | None, name: str) -> DataFrame:
    votes = _viewer_votes(shop, viewer_id, name)
    if votes is None:
        return df.withColumn(name, F.lit(None).cast("int"))
    return df.join(votes, "review_id", "left")


def reviews_with_vote(
    spark: SparkSession, source, review_id: int | None = None, viewer_id: int | None = None
) -> DataFrame:
    """Reviews with their helpfulness and the viewer's own current vote."""
    shop = open_shop(spark, source)
    reviews = shop.reviews
    if review_id is not None:
        reviews = reviews.where(F.col("review_id") == F.lit(review_id))
    base = reviews.select(*REVIEW_COLUMNS, helpfulness())
    return _with_viewer(base, shop, viewer_id, "viewer_vote").select(*REVIEW_COLUMNS, "helpfulness", "viewer_vote")


def recent_reviews(spark: SparkSession, source, user_id: int | None = None, limit: int = 5) -> DataFrame:
    """Each author's newest reviews with the author's own vote on each."""
    shop = open_shop(spark, source)
    reviews = shop.reviews
    if user_id is not None:
        reviews = reviews.where(F.col("user_id") == F.lit(user_id))
    top = top_per_group(
        reviews.select(*REVIEW_COLUMNS, helpfulness()),
        ["user_id"],
        [F.col("review_date").desc_nulls_last(), F.col("review_id").desc()],
        limit,
    )
    own = stored_votes(shop).select("user_id", "review_id", F.col("vote").alias("own_vote"))
    return top.join(own, ["user_id", "review_id"], "left").select(
        *REVIEW_COLUMNS, "helpfulness", "own_vote", "rank"
    )


def user_reviews(
    spark: SparkSession,
    source,
    user_id: int | None = None,
    recent: bool = False,
    rating: int | None = None,
    sort_by: str = "date",
    sort_order: str = "desc",
) -> DataFrame:
    """Each author's reviews: optionally cut to the newest five first, then
    filtered by rating, then ranked by date or by rating (newest first among
    equal ratings)."""
    if sort_by not in ("date", "rating") or sort_order not in ("asc", "desc"):
        raise ValueError(f"unknown sort {sort_by!r} {sort_order!r}")
    shop = open_shop(spark, source)
    reviews = shop.reviews.select(*REVIEW_COLUMNS, helpfulness())
    if user_id is not None:
        reviews = reviews.where(F.col("user_id") == F.lit(user_id))
    if recent:
        reviews = top_per_group(
            reviews, ["user_id"], [F.col("review_date").desc_nulls_last(), F.col("review_id").desc()], 5, "_recent"
        ).drop("_recent")
    if rating is not None:
        reviews = reviews.where(F.col("rating") == F.lit(rating))
    desc = sort_order == "desc"
    date_key = F.col("review_date").desc_nulls_first() if desc else F.col("review_date").asc_nulls_last()
    if sort_by == "date":
        order = [date_key, F.col("review_id").asc()]
    else:
        rating_key = F.col("rating").desc_nulls_first() if desc else F.col("rating").asc_nulls_last()
        order = [rating_key, F.col("review_date").desc_nulls_last(), F.col("review_id").asc()]
    return rank_rows(reviews, order, ["user_id"], "position")


def _target_col(target: str) -> str:
    if target not in ("product", "seller"):
        raise ValueError(f"target must be 'product' or 'seller', not {target!r}")
    return "product_id" if target == "product" else "seller_id"


def _target_reviews(shop: Shop, target: str, target_id: int | None) -> DataFrame:
    """Reviews of products, or of sellers whose account is a seller."""
    col = _target_col(target)
    reviews = shop.reviews.where(F.col(col).isNotNull())
    if target_id is not None:
        reviews = reviews.where(F.col(col) == F.lit(target_id))
    if target == "seller":
        sellers = shop.accounts.where(F.col("is_seller")).select(F.col("user_id").alias("seller_id"))
        reviews = reviews.join(sellers, "seller_id", "left_semi")
    return reviews.withColumn("target_id", F.col(col))


def ranked_reviews(
    spark: SparkSession, source, target: str = "product", target_id: int | None = None, viewer_id: int | None = None
) -> DataFrame:
    """Display order of every target's reviews: the three most helpful first,
    then the rest newest first (equal dates by helpfulness), in pages of ten."""
    shop = open_shop(spark, source)
    reviews = _target_reviews(shop, target, target_id).select(*REVIEW_COLUMNS, helpfulness(), "target_id")
    most_helpful = [F.col("helpfulness").desc(), F.col("review_date").desc_nulls_last(), F.col("review_id").asc()]
    top3 = top_per_group(reviews.select("target_id", "review_id", "helpfulness", "review_date"),
                         ["target_id"], most_helpful, 3, "_h").select("review_id", "_h")
    marked = reviews.join(top3, "review_id", "left").withColumn("_grp", F.coalesce(F.col("_h"), F.lit(4)))
    order = [
        F.col("_grp").asc(),
        F.col("review_date").desc_nulls_last(),
        F.col("helpfulness").desc(),
        F.col("review_id").asc(),
    ]
    ranked = rank_rows(marked, order, ["target_id"], "position").withColumn("page", ceil_div(F.col("position"), 10))
    return _with_viewer(ranked, shop, viewer_id, "viewer_vote").select(
        *REVIEW_COLUMNS, "helpfulness", "target_id", "position", "page", "viewer_vote"
    )


def _targets(shop: Shop, target: str, target_id: int | None) -> DataFrame:
    if _target_col(target) == "product_id":
        ids = shop.products.select(F.col("product_id").alias("target_id"))
    else:
        ids = shop.accounts.where(F.col("is_seller")).select(F.col("user_id").alias("target_id"))
    if target_id is not None:
        ids = ids.where(F.col("target_id") == F.lit(target_id))
    return ids


def rating_totals(shop: Shop, col: str) -> DataFrame:
    """Per target id in ``col``: rating sum and review count (ratings as stored)."""
    return (
        shop.reviews.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("target_id"))
        .agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("review_count"))
    )


def rating_summary(spark: SparkSession, source, target: str = "product", target_id: int | None = None) -> DataFrame:
    """Mean rating rounded half up to two places and review count for every
    product (or seller account); 0.00 and 0 without reviews."""
    shop = open_shop(spark, source)
    totals = rating_totals(shop, _target_col(target))
    out = _targets(shop, target, target_id).join(totals, "target_id", "left")
    count = F.coalesce(F.col("review_count"), F.lit(0)).cast("long")
    avg = F.coalesce(round_half_up_ratio(F.col("rating_sum"), F.col("review_count")), F.lit(0).cast("decimal(10,2)"))
    return out.select("target_id", avg.alias("avg_rating"), count.alias("review_count"))


def rating_distribution(
    spark: SparkSession, source, target: str = "product", target_id: int | None = None
) -> DataFrame:
    """Reviews at each of one to five stars and their share, five rows per target."""
    shop = open_shop(spark, source)
    col = _target_col(target)
    counts = (
        shop.reviews.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("target_id"))
        .agg(
            F.count(F.lit(1)).alias("_all"),
            *[F.count_if(F.col("rating") == s).alias(f"_s{s}") for s in range(1, 6)],
        )
    )
    per = _targets(shop, target, target_id).join(counts, "target_id", "left")
    stars = F.inline(
        F.array(*[F.struct(F.lit(s).alias("stars"), F.coalesce(F.col(f"_s{s}"), F.lit(0)).cast("long").alias("review_count"))
                  for s in range(1, 6)])
    )
    exploded = per.select("target_id", F.coalesce("_all", F.lit(0)).alias("_all"), stars)
    percent = F.when(
        F.col("_all") > 0, (F.col("review_count") * 100).cast("double") / F.col("_all").cast("double")
    ).otherwise(F.lit(0.0))
    return exploded.select("target_id", "stars", "review_count", percent.alias("percent"))


def top_review_struct() -> Column:
    """Orders reviews by helpfulness, then newest date (missing last), then lowest id."""
    return F.struct(
        (F.col("upvotes") - F.col("downvotes")).alias("h"),
        F.col("review_date").alias("d"),
        (-F.col("review_id")).alias("neg_id"),
        F.col("review_id").alias("id"),
    )


def seller_review_summary(spark: SparkSession, source, seller_id: int | None = None) -> DataFrame:
    """Per seller account: rounded mean rating, count and the most helpful review."""
    shop = open_shop(spark, source)
    stats = (
        shop.reviews.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.sum("rating").alias("rating_sum"),
            F.count(F.lit(1)).alias("review_count"),
            F.max(top_review_struct()).alias("top"),
        )
    )
    sellers = _targets(shop, "seller", seller_id).withColumnRenamed("target_id", "seller_id")
    out = sellers.join(stats, "seller_id", "left")
    return out.select(
        "seller_id",
        round_half_up_ratio(F.col("rating_sum"), F.col("review_count")).alias("avg_rating"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("long").alias("review_count"),
        F.col("top.id").alias("top_review_id"),
        F.col("top.h").alias("top_helpfulness"),
    )


def reviews_for_targets(
    spark: SparkSession,
    source,
    target: str = "seller",
    user_id: int | None = None,
    target_ids: list[int] | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """A user's reviews of a set of sellers (or products).  Reviews naming both
    targets never match.  ``pairs`` (user_id, target_id) replaces the scalar
    filters for a whole batch of lookups at once."""
    shop = open_shop(spark, source)
    col = _target_col(target)
    other = "seller_id" if col == "product_id" else "product_id"
    reviews = shop.reviews.where(F.col(col).isNotNull() & F.col(other).isNull())
    if user_id is not None:
        reviews = reviews.where(F.col("user_id") == F.lit(user_id))
    if target_ids is not None:
        reviews = reviews.where(F.col(col).isin(list(target_ids)))
    if pairs is not None:
        keys = pairs.select("user_id", F.col("target_id").alias(col)).distinct()
        reviews = reviews.join(keys, ["user_id", col], "left_semi")
    return reviews.select(*REVIEW_COLUMNS, helpfulness())


RATING_SUMMARY_SQL = """
SELECT p.product_id AS target_id,
       COALESCE(CAST(CAST((200 * r.s + r.n) // (2 * r.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)), 0) AS avg_rating,
       COALESCE(r.n, 0) AS review_count
FROM products p
LEFT JOIN (SELECT product_id, SUM(rating) AS s, COUNT(*) AS n FROM reviews
           WHERE product_id IS NOT NULL GROUP BY product_id) r ON p.product_id = r.product_id
"""

RATING_DISTRIBUTION_SQL = """
WITH t AS (SELECT product_id AS target_id FROM products),
     c AS (SELECT product_id AS target_id, rating, COUNT(*) OVER (PARTITION BY product_id) AS total
           FROM reviews WHERE product_id IS NOT NULL),
     s AS (SELECT * FROM range(1, 6) r(stars))
SELECT t.target_id, CAST(s.stars AS INTEGER) AS stars,
       (SELECT COUNT(*) FROM c WHERE c.target_id = t.target_id AND c.rating = s.stars) AS review_count,
       COALESCE((SELECT CAST(100 * COUNT(*) AS DOUBLE) / MAX(c.total) FROM c
                 WHERE c.target_id = t.target_id AND c.rating = s.stars), 0.0) AS percent
FROM t, s
"""

SELLER_REVIEW_SUMMARY_SQL = """
WITH r AS (SELECT *, upvotes - downvotes AS h FROM reviews WHERE seller_id IS NOT NULL),
     top AS (SELECT seller_id, review_id, h,
                    ROW_NUMBER() OVER (PARTITION BY seller_id
                                       ORDER BY h DESC, review_date DESC NULLS LAST, review_id) AS k FROM r)
SELECT a.user_id AS seller_id,
       CAST(CAST((200 * s.total + s.n) // (2 * s.n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_rating,
       COALESCE(s.n, 0) AS review_count, t.review_id AS top_review_id, t.h AS top_helpfulness
FROM accounts a
LEFT JOIN (SELECT seller_id, SUM(rating) AS total, COUNT(*) AS n FROM r GROUP BY seller_id) s
  ON s.seller_id = a.user_id
LEFT JOIN top t ON t.seller_id = a.user_id AND t.k = 1
WHERE a.is_seller
"""

RANKED_REVIEWS_SQL = """
WITH r AS (SELECT review_id, user_id, comment, review_date, product_id, seller_id, rating, upvotes, downvotes,
                  upvotes - downvotes AS helpfulness, product_id AS target_id
           FROM reviews WHERE product_id IS NOT NULL),
     h AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY target_id
                     ORDER BY helpfulness DESC, review_date DESC NULLS LAST, review_id) AS hr FROM r),
     p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY target_id
                     ORDER BY LEAST(hr, 4), review_date DESC NULLS LAST, helpfulness DESC, review_id) AS pos FROM h)
SELECT review_id, user_id, comment, review_date, product_id, seller_id, rating, upvotes, downvotes, helpfulness,
       target_id, CAST(pos AS INTEGER) AS position, CAST(CEIL(pos / 10.0) AS INTEGER) AS page,
       CAST(NULL AS INTEGER) AS viewer_vote
FROM p
"""

_STORED_VOTES_SQL = """
  SELECT user_id, review_id, vote_type AS vote FROM (
    SELECT user_id, review_id, vote_type,
           ROW_NUMBER() OVER (PARTITION BY user_id, review_id ORDER BY voted_at DESC NULLS LAST, vote_type DESC) AS k
    FROM review_votes WHERE vote_type IN (1, -1)) t
  WHERE k = 1
"""

REVIEWS_WITH_VOTE_SQL = """
SELECT review_id, user_id, comment, review_date, product_id, seller_id, rating, upvotes, downvotes,
       upvotes - downvotes AS helpfulness, CAST(NULL AS INTEGER) AS viewer_vote
FROM reviews
"""

RECENT_REVIEWS_SQL = f"""
WITH v AS ({_STORED_VOTES_SQL}),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY review_date DESC NULLS LAST, review_id DESC) AS rk
      FROM reviews)
SELECT r.review_id, r.user_id, r.comment, r.review_date, r.product_id, r.seller_id, r.rating, r.upvotes, r.downvotes,
       r.upvotes - r.downvotes AS helpfulness, v.vote AS own_vote, CAST(r.rk AS INTEGER) AS rank
FROM r LEFT JOIN v ON v.user_id = r.user_id AND v.review_id = r.review_id
WHERE r.rk <= 5
"""

USER_REVIEWS_SQL = """
SELECT review_id, user_id, comment, review_date, product_id, seller_id, rating, upvotes, downvotes,
       upvotes - downvotes AS helpfulness,
       CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY review_date DESC NULLS FIRST, review_id) AS INTEGER)
         AS position
FROM reviews
"""

REVIEWS_FOR_TARGETS_SQL = """
SELECT review_id, user_id, comment, review_date, product_id, seller_id, rating, upvotes, downvotes,
       upvotes - downvotes AS helpfulness
FROM reviews WHERE seller_id IS NOT NULL AND product_id IS NULL
"""
