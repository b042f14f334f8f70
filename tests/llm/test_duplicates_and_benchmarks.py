"""Near-duplicate groups and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

import pytest
from pyspark import Broadcast, SparkContext

from tradepost.llm import benchmark_overlap, near_duplicates
from tradepost.llm.connected import components

from .conftest import prose

LOWER = {c: c + 32 for c in range(65, 91)}


def groups_by_brute_force(texts: dict[int, str | None], size: int, percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[k] = {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()
    group = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in texts}


def found_groups(frame, size, percent=80):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(frame, size, percent).collect()}


def test_groups(docs, texts):
    known = {k: t for k, t in texts.items() if k is not None}
    found = found_groups(docs, 4)
    assert found.pop(None)[1] is None
    assert found == groups_by_brute_force(known, 4)


def test_chain_in_a_large_group(spark):
    """Each text differs from the next in a few words, so most pairs are no copies, yet all are one group."""
    words = prose("xx", 200, 1).split()
    chain = {}
    for k in range(60):
        words[(37 * k) % 200] = f"new{k}"
        chain[k] = " ".join(words)
    assert found_groups(spark.createDataFrame(list(chain.items()), "doc_id long, text string"), 5) == groups_by_brute_force(chain, 5)


def test_near_misses_of_a_large_group(spark):
    """Copies of one text with few to many words changed; some changes are shared by two copies, some by many, some only cut words out."""
    words, draw, copies = prose("xx", 220, 2).split(), random.Random(5), {}
    for k in range(0, 240, 2):
        copy = list(words)
        for at in draw.sample(range(220), k % 11):
            copy[at] = f"own{k}" if k % 3 else f"common{at}"
        copies[k] = " ".join(copy[: 220 - k % 37])
        copy[draw.randrange(220)] = "other"
        copies[k + 1] = " ".join(copy)
    rows = [*copies.items(), *list(copies.items())[:40]]
    expected = groups_by_brute_force(copies, 4)
    assert len({group for _, group in expected.values()}) > 5
    assert found_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4) == expected


def test_pairs_of_low_similarity(spark):
    """Pairs of texts that share little more than half of their shingles."""
    pairs = {}
    for k in range(0, 120, 2):
        words = prose("xx", 130, k).split()
        pairs[k], pairs[k + 1] = " ".join(words[:100]), " ".join(words[30:])
    expected = groups_by_brute_force(pairs, 4, 50)
    assert len({group for _, group in expected.values()}) == 60
    assert found_groups(spark.createDataFrame(list(pairs.items()), "doc_id long, text string"), 4, 50) == expected
    assert [near_duplicates.band_rows(percent) for percent in (95, 80, 60, 50, 5)] == [6, 6, 3, 2, 1]
    with pytest.raises(ValueError, match="4 percent"):
        near_duplicates.band_rows(4)


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(50, 90)] + [(3, 3), (None, 4), (51, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(101, 141)} | {k: 7 for k in range(50, 90)}


@pytest.mark.parametrize("table_bytes", [8 << 20, 300])
def test_benchmark_passages(spark, docs, texts, table_bytes, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "TABLE_TEXT_BYTES", table_bytes)
    part = texts[3].split()
    items = [
        (1, " ".join(part[2:20]).upper()), (2, ", ".join(part[8:18])), (3, part[0] + "! " + part[1]), (4, None), (5, "?!"), (6, "a b c d e f g h i j"),
        (None, texts[4]), (2, ", ".join(part[8:18])), (10, " ".join(texts[57].split()[29_000:29_011])),
    ]
    found = benchmark_overlap.benchmark_overlap(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    windows = {}
    for item, text in items:
        codes = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        for i in range(max(1, len(codes) - 9) if codes else 0):
            windows.setdefault(tuple(codes[i : i + 10]), set()).update([] if item is None else [str(item)])
    assert len(found) == docs.count()
    for row in found:
        codes = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row.doc_id] or "").translate(LOWER))
        hit, names = set(), set()
        for window, of in windows.items():
            for i in range(len(codes) - len(window) + 1):
                if codes[i] == window[0] and tuple(codes[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    names |= of
        assert (row.n_words, row.n_hit, row["items"]) == (len(codes), len(hit), sorted(names))


def test_one_part_of_a_large_benchmark_is_held_at_a_time(spark, docs, texts, monkeypatch):
    monkeypatch.setattr(benchmark_overlap, "TABLE_TEXT_BYTES", 300)
    held, most = set(), []
    share, destroy = SparkContext.broadcast, Broadcast.destroy

    def shared(context, value):
        made = share(context, value)
        held.add(id(made))
        most.append(len(held))
        return made

    def destroyed(made, blocking=False):
        held.remove(id(made))
        destroy(made, blocking)

    monkeypatch.setattr(SparkContext, "broadcast", shared)
    monkeypatch.setattr(Broadcast, "destroy", destroyed)
    items = spark.createDataFrame([(k, texts[k]) for k in range(1, 9)], "item_id long, text string")
    found = benchmark_overlap.benchmark_overlap(docs, items).where("n_hit > 0").collect()
    assert {r.doc_id for r in found} >= set(range(1, 9))
    assert len(most) > 2 and max(most) == 1


def test_empty_tables(spark, docs, none):
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert benchmark_overlap.benchmark_overlap(none, items).count() == 0
    assert benchmark_overlap.benchmark_overlap(docs, items).where("n_hit > 0").count() == 0
