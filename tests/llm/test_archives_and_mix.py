"""Web archives, source mixing and the whole pipeline."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tradepost.llm import source_mixing, web_archives
from tradepost.llm.shared_files import fresh_folder, written


@pytest.mark.parametrize("sample_bytes", [8 << 20, 3000])
def test_archive_round_trip(spark, sample_bytes, monkeypatch):
    monkeypatch.setattr(web_archives, "SAMPLE_BYTES", sample_bytes)
    same, long = "<p>same</p>" * 100, "<p>é</p>\r\n\r\n" * 50_000
    pages = {1: same, 5: same, 9: same, 2: "short", 3: "short", 4: None, 6: "", 7: long, 8: "\r\n\r\n"}
    rows = [(k, None if k == 3 else f"http://x.example/a b\n{k}", h, "x") for k, h in pages.items()] + [(None, "u", same, "x")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = fresh_folder(spark, "archive-test")
    web_archives.write_archives(frame, folder)
    found = {r.page_id: r for r in web_archives.read_archives(spark, folder, with_pages=True).collect()}
    assert len(found) == len(rows)
    for page, _, html, _ in rows:
        payload, row = (html or "").encode(), found[page]
        refers = 9 if html == same and page != 9 else None
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == ("revisit" if refers else "response", refers)
        assert row.html == (None if refers else html or "")
    empty = fresh_folder(spark, "archive-test")
    assert web_archives.write_archives(frame.where("false"), empty).count() == web_archives.read_archives(spark, empty).count() == 0


def mixed(docs, **options):
    return source_mixing.mix_sources(docs, tokens=F.lit(10).cast("long"), **options)


def test_mix_reaches_its_targets(spark):
    sizes = {"a": 4000, "b": 1000, "c": 500}
    docs = spark.createDataFrame([(s, k) for s, n in sizes.items() for k in range(n)], "source string, k int")
    counts = {r.source: r["count"] for r in mixed(docs, repeats=2.0).groupBy("source").count().collect()}
    assert counts["a"] == 4000 and counts["c"] == 1000 and 1000 < counts["b"] < 2000
    assert mixed(docs, repeats=2.0).select("source", "k").distinct().count() == 5500
    flat = {r.source: r["count"] for r in mixed(docs, repeats=100.0, budget=9000).groupBy("source").count().collect()}
    assert flat == {"a": 300, "b": 300, "c": 300}
    weights = [r.w for r in mixed(docs, entropy=0.9).groupBy("source").agg(F.first("mix_weight").alias("w")).collect()]
    import math

    assert abs(-sum(w * math.log(w) for w in weights) - 0.9) < 1e-5
    assert mixed(docs, budget=0).count() == 0 and mixed(docs.where("false")).count() == 0


def test_mix_keeps_odd_rows(docs):
    found = source_mixing.mix_sources(docs)
    assert found.columns[: len(docs.columns)] == docs.columns
    assert found.where("mix_reading = 0").count() == docs.count()
    assert found.where("mix_order < 0 or mix_order > 1").count() == 0


def test_pipeline(spark, docs, texts, tmp_path):
    items = [(1, " ".join(texts[11].split()[5:20]))]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    now, kept = docs.select(columns), {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        now = written(stage(spark, now, str(tmp_path)), f"{tmp_path}/{k}")
        kept[name] = sorted(r.doc_id or 0 for r in now.select("doc_id").collect())
        assert k == 4 or now.columns == columns
    known = {k or 0 for k in texts} - {53, 54, 55, 56}
    assert known - {58} <= set(kept["language identification"]) <= known
    first = kept["near-duplicate removal"]
    assert len(first) == len(set(first)) and not {50, 51} & set(first) and 7 in first
    assert set(first) - set(kept["benchmark decontamination"]) == {11}
    assert set(kept["source mixing"]) == set(kept["benchmark decontamination"]) and kept["token packing"] == kept["source mixing"]
