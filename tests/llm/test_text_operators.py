"""Languages, toxicity, quality rules and licences."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

from tradepost.llm import languages, license_scan, quality_rules, toxicity

from .conftest import prose


def test_languages_of_unseen_texts(docs, texts, none):
    labels = docs.where("doc_id < 20").select("doc_id", F.col("lang").alias("label"))
    filters = languages.learn_languages(docs, labels)
    found = {r.doc_id: r for r in languages.identify_languages(docs, filters).collect()}
    for k in range(20, 41):
        assert found[k].lang_pred == ("xx" if k % 2 else "yy") and found[k].score > 0
    for k in (53, 54, 55, 56):
        assert (found[k].lang_pred, found[k].score) == ("und", 0.0)
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = languages.learn_languages(none, labels.where("false"))
    assert {r.lang_pred for r in languages.identify_languages(docs, nothing).collect()} == {"und"}
    assert languages.identify_languages(none, filters).count() == 0


def test_more_languages_than_a_mask_has_bits():
    """Each invented language has its own three letters."""
    letters = ["".join(three) for three in combinations("abcdefghi", 3)]
    spoken = {name: ["".join(random.Random(f"{name}{k}").choices(name + " ", k=900)) for k in range(2)] for name in letters}
    filters = languages.LanguageFilters({name: pa.array(texts[:1]) for name, texts in spoken.items()})
    assert len(filters.names) == 84
    shares = filters.shares(pa.array([spoken[name][1] for name in filters.names]))
    assert shares.argmax(axis=1).tolist() == list(range(84))


def test_toxicity_of_unseen_texts(spark):
    """Texts with the made-up insult words "zorgful" and "quibnak" are the toxic ones."""
    rows = []
    for k in range(240):
        words = prose("xx", 80, k).split()
        if k % 4 == 0:
            words[10:10] = ["zorgful", "quibnak"]
            words[50:50] = ["quibnak", "zorgful"]
        rows.append((k, " ".join(words), int(k % 4 == 0)))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, label int")
    model = toxicity.learn_toxicity(docs.drop("label"), docs.where("doc_id < 160").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, model).collect()}
    right = sum((scores[k] >= 0.5) == (k % 4 == 0) for k in range(160, 240))
    assert right >= 76
    assert scores[900] == scores[901] < 0.5
    untaught = toxicity.learn_toxicity(docs, docs.where("false").select("doc_id", "label"))
    assert {r.score for r in toxicity.toxicity_scores(docs, untaught).collect()} == {0.0}
    assert toxicity.toxicity_scores(docs.where("false"), model).count() == 0


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_cascade(spark, docs, texts, none):
    more = [(100, "one two three\n" * 9), (101, prose("xx", 60, 1).replace(" ", " # ")), (102, "a b c d e f g h " * 2 + prose("yy", 90, 2))]
    frame = docs.select("doc_id", "text", F.lit("x").alias("kept"), F.lit(1).alias("base")).unionByName(
        spark.createDataFrame([(*m, "x", 1) for m in more], "doc_id long, text string, kept string, base int")
    )
    known = texts | dict(more)
    found = quality_rules.judge_quality(frame).collect()
    assert len(found) == frame.count()
    for row in found:
        expected = counts(known[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert row.kept == (not row.base_failed and row.doc_id not in (51, 101))  # capitals, marks
    assert quality_rules.judge_quality(none).count() == 0


def test_rules_run_by_rejections_per_cost(spark):
    sample = spark.range(2000).selectExpr("id as n_words", "cast(id as string) as text")
    order = quality_rules.cascade_order(sample, {"never": "true", "often": "n_words < 10"})
    assert order == ["often", "never"]


def test_licenses(spark, docs, texts):
    cases = {
        "Released under the MIT License.": ([(3, "mit")], {"MIT"}),
        "GNU General Public License, version 3 or later; MIT\nlicense": ([(1, "gpl"), (8, "mit")], {"GPL-3.0", "GPL-3.0-or-later", "MIT"}),
        "the Apache License, Version 2.0": ([(1, "apache")], {"Apache-2.0"}),
        "CC BY-NC-SA 4.0": ([], {"CC-BY-NC-SA-4.0"}),
        "summit licenses, permitted": ([], set()),
        "Dedicated to the public\ndomain": ([], {"Public-Domain"}),
        "All rights\nreserved": ([], {"Proprietary"}),
        "CC_BY 4.0": ([], {"CC-BY-4.0"}),
        "MIT No Attribution": ([], {"MIT-0"}),
        "Free Public License": ([], {"0BSD"}),
        "": ([], set()),
    }
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(cases)] + [(99, None, "x")], "doc_id long, text string, licenses string")
    for row in license_scan.scan_licenses(frame).collect():
        phrases, labels = cases[row.text or ""]
        assert [tuple(p) for p in row.phrases] == phrases
        assert {d.label for d in row.licenses} == labels
    scanned = license_scan.scan_licenses(docs)
    assert scanned.columns == [*docs.columns, "n_words", "phrases", "licenses"]
    assert {r["_plain"] for r in scanned.select("_plain").collect()} == {"p"}
    scanned = scanned.select("doc_id", "n_words").collect()
    assert len(scanned) == docs.count()
    for row in scanned:
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", texts[row.doc_id] or ""))


def test_every_license_rule_is_reachable():
    """A rule's word must lie in whatever the rule matches, or the rule never runs."""
    for label, priority, word, rule in license_scan.license_rules():
        assert priority in (1, 2, 3)
        assert word in rule.replace("(", "").replace(")?", "").replace("?", "") or word in rule, (label, rule)


def branches(rule: str) -> set[str]:
    """The texts that a rule matches, with every choice made in every way."""
    choice = re.search(r"\(([^()]*)\)(\*\?|\?)?|\[(\w+)\]()|([\w ])(\?)", rule)
    if not choice:
        return {rule.replace(r"\S+", "word")}
    group, optional, letters, _, letter, _ = choice.groups()
    ways = group.split("|") if group is not None else list(letters or letter)
    ways += [""] if optional or letter else []
    return set().union(*(branches(rule[: choice.start()] + way + rule[choice.end() :]) for way in ways))


def test_every_branch_of_every_license_rule_is_tried(spark):
    """However its words are parted, and with no other licence word near it."""
    texts = set()
    for label, _, word, rule in license_scan.license_rules():
        for text in branches(rule):
            assert word in text, (label, text)
            texts |= {text, text.replace(" ", "\n"), text.replace(" ", "_").upper()}
    frame = spark.createDataFrame([(t,) for t in sorted(texts)], "text string")
    assert [r.text for r in license_scan.scan_licenses(frame).where("size(licenses) = 0").collect()] == []
