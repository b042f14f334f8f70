"""A word index over product names and descriptions.

The index lies in folders by a hash of the word, sorted by word within each
file, so that looking one word up reads one folder and few of its row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.session import scratch_path
from tradepost.sources.snapshot import new_run_folder
from tradepost.sources.tables import open_shop

#: Folders of an index.
BUCKETS = 64
_COLUMNS = "word string, product_id bigint, name_hits bigint, description_hits bigint, product_count bigint"


def _bucket(word: Column) -> Column:
    return F.pmod(F.crc32(word), F.lit(BUCKETS)).cast("int")


def _words(text: str) -> Column:
    """Runs of letters and numbers of any script, in lower case; a null text has none."""
    found = F.regexp_extract_all(F.col(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return F.transform(F.coalesce(found, F.array().cast("array<string>")), F.lower)


def word_hits(spark: SparkSession, source) -> DataFrame:
    """How often each product's name and description hold each of their words,
    and how many products hold the word."""
    products = open_shop(spark, source).products
    parts = [products.select("product_id", F.explode(_words(text)).alias("word"), F.lit(text == "product_name").alias("named"))
             for text in ("product_name", "description")]
    hits = parts[0].unionByName(parts[1]).groupBy("word", "product_id").agg(
        F.count_if("named").alias("name_hits"), F.count_if(~F.col("named")).alias("description_hits")
    )
    # Counted by themselves and joined: a word that most products hold is counted where its rows are made.
    counts = hits.groupBy("word").agg(F.count("*").alias("product_count"))
    return hits.join(counts, "word").select("word", "product_id", "name_hits", "description_hits", "product_count")


def read_search_index(spark: SparkSession, path: str, *words: str) -> DataFrame:
    """Rows of a written index, of the given words alone where there are any."""
    index = spark.read.schema(f"{_COLUMNS}, bucket int").parquet(path)
    if words:
        words = [w.lower() for w in words]
        buckets = [r[0] for r in spark.createDataFrame([(w,) for w in words], "word string").select(_bucket(F.col("word"))).distinct().collect()]
        index = index.where(F.col("bucket").isin(buckets) & F.col("word").isin(words))
    return index.drop("bucket")


def product_search_index(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the word index below ``target`` and return it."""
    path = target or new_run_folder(spark, scratch_path(spark, "search-index"))
    rows = word_hits(spark, source).withColumn("bucket", _bucket(F.col("word"))).hint("rebalance", "bucket")
    rows.sortWithinPartitions("bucket", "word").write.mode("errorifexists").partitionBy("bucket").parquet(path)
    return read_search_index(spark, path)


PRODUCT_SEARCH_INDEX_SQL = r"""
WITH w AS (
  SELECT product_id, LOWER(UNNEST(REGEXP_EXTRACT_ALL(product_name, '[\p{L}\p{N}]+'))) AS word, 1 AS named FROM products
  UNION ALL SELECT product_id, LOWER(UNNEST(REGEXP_EXTRACT_ALL(description, '[\p{L}\p{N}]+'))), 0 FROM products),
h AS (SELECT word, product_id, CAST(SUM(named) AS BIGINT) AS name_hits, CAST(SUM(1 - named) AS BIGINT) AS description_hits FROM w GROUP BY 1, 2)
SELECT *, COUNT(*) OVER (PARTITION BY word) AS product_count FROM h
"""
