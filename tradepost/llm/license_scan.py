"""Licences named or quoted in whole texts.

``license_rules.txt`` holds one signature a line: label, priority (3: names one
version of a licence, 2: a licence or a telling sentence, 1: a family), a word
that the signature cannot do without, and a regular expression over the
normalised text (A-Z lower-cased, words parted by single spaces).  A text that
has none of a few stems is not looked at further, and a signature is tried only
where its word occurs.  Of detections that lie within one another the one of
higher priority stays, and the longer of two equal ones.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases whose every place is counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: No signature matches a text without any of these or of STEM_PAIRS, whatever their case.
#: They are sought before marks and line breaks become spaces, so each lies within one word.
STEMS = (
    "licen", "copyright", "permission", "redistribut", "gpl", "gfdl", "mpl", "epl", "cddl", "eupl", "cecill", "cc0", "bsd",
    "wtfpl", "odbl", "rail", "beer", "apache", "commons", "domain", "warranties", "misrepresented", "endorse", "advertising",
    "evil", "reserved", "proprietary", "prohibited", "agreement", "commercial", "attribution",
)
#: Neighbouring words that are too common, or too short, to be sought alone.
STEM_PAIRS = (("cc", "by"), ("ms", "pl"), ("as", "perl"))
#: Words are runs of letters a-z and A-Z, digits and all characters beyond ASCII; marks are everything else.
WORD = r"[0-9A-Za-z\x80-\x{10FFFF}]+"
MARKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_rules() -> list[tuple[str, int, str, str]]:
    """Label, priority, word and expression of each signature."""
    lines = files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8").splitlines()
    return [(label, int(priority), word, rule) for label, priority, word, rule in (line.split(" ", 3) for line in lines)]


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _rules() -> Column:
    return F.array(*[
        F.struct(F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(word).alias("word"), F.lit(f"(?<= ){rule}(?= )").alias("rule"))
        for label, priority, word, rule in license_rules()
    ])


def _places(text: Column, rule: Column) -> Column:
    """First and last word of every match of ``rule.rule``, with its label and priority.
    ``text`` begins and ends with a space, so spaces before a match count the words before it."""
    def spaces(part: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))

    sizes = F.arrays_zip(F.split(text, rule["rule"]).alias("before"), F.regexp_extract_all(text, rule["rule"], F.lit(0)).alias("match"))
    none = F.array().cast("array<struct<first:int,back:int,rank:int,label:string,priority:int>>")

    def step(state: Column, part: Column) -> Column:
        first = state["at"] + spaces(part["before"])
        last = first + spaces(part["match"])
        found = F.struct(
            (first - 1).alias("first"), (1 - last).alias("back"), (-rule["priority"]).alias("rank"), rule["label"].alias("label"), rule["priority"].alias("priority")
        )
        return F.struct(last.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.aggregate(F.filter(sizes, lambda p: p["match"].isNotNull()), start, step, lambda s: s["found"])


def _outermost(found: Column) -> Column:
    """The detections without those that lie within an earlier or longer one of their priority or a higher one."""
    none = F.array().cast("array<struct<first:int,last:int,label:string,priority:int>>")
    start = F.struct(*[F.lit(-1).alias(f"p{p}") for p in (1, 2, 3)], none.alias("kept"))

    def step(state: Column, d: Column) -> Column:
        last = -d["back"]
        covered = F.when(d["priority"] == 3, state["p3"]).when(d["priority"] == 2, state["p2"]).otherwise(state["p1"])
        kept = F.array(F.struct(d["first"].alias("first"), last.alias("last"), d["label"].alias("label"), d["priority"].alias("priority")))
        reach = [F.when(d["priority"] >= p, F.greatest(state[f"p{p}"], last)).otherwise(state[f"p{p}"]).alias(f"p{p}") for p in (1, 2, 3)]
        return F.struct(*reach, F.when(covered >= last, state["kept"]).otherwise(F.concat(state["kept"], kept)).alias("kept"))

    # Sorted by first word, then longest, then highest priority: what covers a detection comes before it.
    return F.aggregate(F.sort_array(found), start, step, lambda s: s["kept"])


def _phrase_places(text: Column) -> Column:
    """The first word of every place of a phrase, with the phrase's label."""
    def at(words: Column) -> Column:
        def label(i: Column) -> Column:
            which = None
            for phrase, name in PHRASES.items():
                same = None
                for k, word in enumerate(phrase.split(" ")):
                    one = F.get(words, i + k).eqNullSafe(F.lit(word))
                    same = one if same is None else same & one
                which = F.when(same, name) if which is None else which.when(same, name)
            return which

        places = F.transform(F.sequence(F.lit(0), F.size(words) - 1), lambda i: F.struct(i.alias("word"), label(i).alias("label")))
        return F.filter(places, lambda p: p["label"].isNotNull())

    return _let(F.split(F.trim(text), " "), at)


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with n_words, phrases (word, label: places of the base phrases)
    and licenses (first, last, label, priority: detections, words from 0).

    Null and empty texts have no words and no detections.  Rows are scanned one
    by one, so repeated rows come back as often as they are given; columns of
    ``docs`` that bear the names above are replaced."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), MARKS, " ")), F.lit(" "))
    # Kept in columns, so that each is made once; their names are new to ``docs``.
    width = max([0, *map(len, docs.columns)])
    lower_name, plain_name = "l" * (width + 1), "p" * (width + 1)
    lower, normal = F.col(lower_name), F.col(plain_name)
    rules = F.filter(_rules(), lambda r: normal.contains(r["word"]))
    found = F.flatten(F.transform(rules, lambda r: _places(normal, r)))
    no_phrases, no_licenses = F.array().cast("array<struct<word:int,label:string>>"), F.array().cast("array<struct<first:int,last:int,label:string,priority:int>>")
    pairs = lower.rlike("|".join(MARKS.join(pair) for pair in STEM_PAIRS))
    likely = reduce(or_, [*[lower.contains(stem) for stem in STEMS], pairs])
    plain_text = docs.withColumn(lower_name, F.lower(text)).withColumn(plain_name, F.when(likely, plain)).drop(lower_name)
    return plain_text.withColumns({
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "phrases": F.when(normal.contains(" license "), _phrase_places(normal)).otherwise(no_phrases),
        "licenses": F.when(normal.isNotNull(), _outermost(found)).otherwise(no_licenses),
    }).drop(plain_name)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and labels of all documents; score is the highest priority found, as a share of 3."""
    scanned = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    base = F.transform("phrases", lambda p: p["label"])
    labels = F.concat(base, F.transform("licenses", lambda d: d["label"]))
    places = F.transform("phrases", lambda p: p["word"].cast("long"))

    def joined(values: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(values)), ",")

    best = F.greatest(F.coalesce(F.array_max(F.transform("licenses", lambda d: d["priority"])), F.lit(0)), F.when(F.size("phrases") > 0, 2).otherwise(0))
    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(base).alias("base_labels"), joined(labels).alias("labels"), (best / 3.0).alias("score"),
    )
