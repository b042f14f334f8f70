"""Quality rules on whole texts, as a cascade that stops at the first rejection.

Each rule is a condition that good text meets.  What a rule costs and how much
it rejects is measured on a sample first; rules then run in the order of
rejection per cost, so that most bad texts are dropped by cheap rules and the
costly ones see few.  The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.llm.shared_files import fresh_folder, written

SPACE = r"[\x20\x09-\x0D]+"
#: Words in a window that counts as repeated when it is found again.
WINDOW = 8
#: Texts that costs and rejections are measured on.
SAMPLE = 2000

#: What good text is like, as SQL conditions on the text and its base counts.
RULES = {
    "few symbols": "n_symbols <= 0.1 * n_words",
    "usual word length": "word_chars between 2.5 * n_words and 12 * n_words",
    "mostly letters": r"regexp_count(text, r'[^\p{L}]') <= 0.6 * length(text)",
    "few capitals": r"regexp_count(text, r'\p{Lu}') <= 0.4 * length(text)",
    "few digits": "regexp_count(text, '[0-9]') <= 0.3 * length(text)",
    "varied words": "size(array_distinct(split(text, ' '))) >= 0.2 * n_words",
    "varied lines": r"n_dup_lines <= 0.5 * size(split(text, '\n'))",
}
#: Texts of fewer words, or with a greater share of repeated ones (in percent), fail whatever the rules say.
LEAST_WORDS, MOST_REPEATED = 20, 30


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside any window of eight words that is found twice or more."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda p: _union(F.sort_array(F.transform(F.filter(p, lambda x, k: _same(p, x, k - 1) | _same(p, x, k + 1)), lambda x: x["i"]))))

    def _same(placed: Column, one: Column, k: Column) -> Column:
        return (F.get(placed, k)["h"] == one["h"]).eqNullSafe(F.lit(True))

    def _union(places: Column) -> Column:
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda s, p: F.struct(p.alias("last"), (s["n"] + F.least(F.lit(WINDOW), p - s["last"])).alias("n")), lambda s: s["n"])

    # Most texts repeat no window; only the others are sorted.
    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def base_counts(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text, as a struct; 0 each for null.

    Words are runs of anything but ASCII white space.  Two windows are the same
    when their 64-bit hashes are."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    return _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    ))


def cascade_order(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """The rules' names by rejections per second on ``sample``, most first.
    A rule that rejects nothing there comes last, the cheaper one first."""

    def seconds(condition: str) -> tuple[float, int]:
        times = []
        for _ in range(2):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(~F.coalesce(F.expr(condition), F.lit(True)))).first()[0]
            times.append(time.perf_counter() - began)
        return min(times), rejected

    idle = seconds("n_words >= 0")[0]
    measured = {name: seconds(rule) for name, rule in rules.items()}
    cost = {name: max(1e-3, took - idle) for name, (took, _) in measured.items()}
    return sorted(rules, key=lambda name: (-measured[name][1] / cost[name], cost[name], name))


def judge_quality(docs: DataFrame, rules: dict[str, str] | None = None, text_column: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``docs`` with the base counts, base_failed and kept (whether the text meets every rule).

    Null and empty texts have no words and fail.  A rule that gives null is met.
    Rows are judged one by one, repeated ones too; columns of ``docs`` that bear
    the new names are replaced.  Only the rules' order depends on the sample of
    about ``sample`` texts; on an empty table it is the given one."""
    rules = RULES if rules is None else rules
    new = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    columns = [c for c in docs.columns if c not in new]
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    counted = docs.select(F.struct(*columns).alias("row"), text.alias("text"))
    few, repeated = F.col("n_words") < LEAST_WORDS, 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")

    def with_counts(rows: DataFrame) -> DataFrame:
        return rows.withColumn("base", base_counts(F.col("text"))).select(*rows.columns, "base.*").withColumn("base_failed", few | repeated)

    chosen = counted.select("text").sample(min(1.0, sample / max(1, counted.count())), seed=1)
    chosen = written(with_counts(chosen).where("not base_failed"), fresh_folder(docs.sparkSession, "quality-sample"))
    conditions = [F.coalesce(F.expr(rules[name]), F.lit(True)) for name in cascade_order(chosen, rules)]
    judged = with_counts(counted)
    # AND stops at the first condition that is false.
    return judged.select("row.*", *new[:-1], reduce(and_, conditions, ~F.col("base_failed")).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and verdict of all documents."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
