"""Which rows a model learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.functions.ranking import top_per_group


def fold(id_column: str, folds: int) -> Column:
    """A number below ``folds`` that depends on the id alone, so that a row is held out in every run."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """label and text of up to ``per_label`` rows of each label, spread over the
    table by a hash of the id.  ``labels``: ``id_column`` and label.

    The rows are chosen by their ids, so texts are read once and move only for
    the chosen rows, whose number bounds the broadcast."""
    known = labels.where(F.col("label").isNotNull() & F.col(id_column).isNotNull()).select(id_column, "label")
    turn = F.pmod(F.xxhash64(id_column), F.lit(1 << 30))
    # A share of each label that surely holds enough rows comes first, so that no label's rows all meet in one task.
    enough = known.groupBy("label").agg((F.lit(1.5 * (1 << 30)) * per_label / F.count("*")).alias("enough"))
    likely = known.join(enough, "label").where(turn < F.col("enough")).select(id_column, "label")
    chosen = top_per_group(likely, ["label"], [turn, F.col(id_column)], per_label).select(id_column, "label")
    texts = docs.where(F.col(text_column).isNotNull()).select(id_column, F.col(text_column).alias("text"))
    return texts.join(F.broadcast(chosen), id_column).select("label", "text")
