"""From raw documents to packed token ids, in five stages.

Each stage takes the documents that the one before it kept.  All stages but the
last return the columns they were given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.llm import benchmark_overlap, languages, near_duplicates, source_mixing, token_files
from tradepost.llm.shared_files import fresh_folder, written
from tradepost.llm.vocabulary import default_vocabulary, vocabulary_text

#: Texts of whose n-grams the best language knows a smaller share are in no language that was learned.
LEAST_KNOWN = 0.1


def _rows_by_text(docs: DataFrame) -> DataFrame:
    """What else a row holds as one value beside its text, for operators that return an id and the text with their findings."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones among them teach.
    Null texts, texts without letters and gibberish go."""
    filters = languages.learn_languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    found = languages.identify_languages(_rows_by_text(docs), filters, id_column="row", keep_text=True)
    known = found.where((F.col("lang_pred") != languages.UNDETERMINED) & (F.col("score") >= LEAST_KNOWN))
    return known.select("row.*", "text").select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, and one row of each document.
    Rows without an id stay."""
    scratch = fresh_folder(spark, "first-copies")
    groups = near_duplicates.near_duplicate_groups(docs)
    copies = written(groups.where("not kept").select("doc_id").distinct(), f"{scratch}/copies")
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 and doc_id is not null").select("doc_id")
    repeated = written(repeated, f"{scratch}/repeated")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = benchmark_overlap.benchmark_overlap(_rows_by_text(docs), items, id_column="row", keep_text=True)
    return found.where("n_hit = 0").select("row.*", "text").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, those of small sources up to twice, so that large sources weigh less."""
    return source_mixing.mix_sources(docs).select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token files of all documents; returns what they hold."""
    out = fresh_folder(spark, "corpus-tokens")
    token_files.write_token_files(docs, vocabulary_text(default_vocabulary()), out)
    return token_files.read_token_files(spark, out)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_to_weights),
    ("token packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written before the next one reads it."""
    scratch = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, folder), f"{scratch}/{k}")
    return docs
