"""Language model, hard negatives and token alignment against plain versions."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tradepost.llm import hard_negatives, language_model, token_alignment
from tradepost.llm.vocabulary import byte_symbols, default_vocabulary, piece_vocabulary, vocabulary_bytes, vocabulary_text


def plain_tokens(text):
    return [w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def test_word_counts_of_the_model_are_exact(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "BATCH_BYTES", 2000)
    rows = language_model.score_texts(docs.withColumn("learn", F.col("doc_id") % 4 != 0)).collect()
    every = [r.doc_id for r in docs.select("doc_id").collect()]
    seen = Counter(w for k in every if k is not None and k % 4 for w in plain_tokens(texts[k]))
    total, different = sum(seen.values()), len(seen)
    assert sorted(str(r.doc_id) for r in rows) == sorted(map(str, every))
    for row in rows:
        tokens = plain_tokens(texts[row.doc_id])
        base = sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (different + 1))) for w in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(seen[w] > 0 for w in tokens), total)
        assert row.base_score == pytest.approx(base, abs=1e-6) and row.score < 0


def test_model_learns_which_words_follow(spark):
    """Texts made up for the test: after each word comes one certain other word."""
    text = "one two three four five six seven eight nine ten"
    rows = [(k, " ".join(np.roll(text.split(), k)), k % 10 > 0) for k in range(60)]
    rows += [(60, "two one four three six five eight seven ten nine", False)]
    scores = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    assert scores[0].score > scores[0].base_score + 5  # in a known order
    assert scores[60].base_score == pytest.approx(scores[0].base_score)
    assert scores[60].score < scores[0].score - 5


def test_model_of_nothing(spark, docs, none):
    assert language_model.score_texts(none.withColumn("learn", F.lit(True))).count() == 0
    unlearned = language_model.score_texts(docs.withColumn("learn", F.lit(None).cast("boolean"))).collect()
    assert len(unlearned) == docs.count() and all(r.n_known == r.train_tokens == 0 and abs(r.score) < 1e-4 for r in unlearned)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 35), (70, 65, 101), (0, 5, 3)])
def test_products_are_exact_modulo_2_64(shape):
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-(2**62), 2**62, s) for s in (shape[:2], shape[1:]))
    assert (hard_negatives.strassen(a, b) == a @ b).all()


def test_negatives_are_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "PART_BYTES", 500)
    rng = np.random.default_rng(3)
    # Few different values, so that many scores are equal.
    rows = [(k, int(rng.integers(3)), (rng.integers(-1, 4, 6) / 4).tolist(), "x") for k in range(200)]
    odd = [(200, None, [1.0] * 6, "x"), (201, 1, None, "x"), (202, 1, [1.0, None] * 3, "x"), (203, 1, [math.nan] * 6, "x"),
           (204, 1, [math.inf] * 6, "x"), (205, 1, [], "x"), (None, 1, [1.0] * 6, "x"), (206, 1, [1e300] * 6, "x")]
    table = spark.createDataFrame([*rows, *odd, rows[0], rows[1]], "id long, label int, vector array<double>, score string").repartition(3)
    found = hard_negatives.hard_negatives(table, table.where("id % 10 = 0"), positives=4, negatives=5)
    rows.append((205, 1, [0.0] * 6, "x"))
    want = set()
    for k, label, vector, _ in rows:
        if k % 10:
            continue
        scored = sorted((-sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(vector, v)), j, m) for j, m, v, _ in rows)
        for p, j, _ in [s for s in scored if s[2] == label and s[1] != k][:4]:
            near = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p][:5]
            want |= {(k, j, r + 1, q, -p, -n) for r, (n, q, _) in enumerate(near)}
    assert want and set(map(tuple, found.collect())) == want
    assert hard_negatives.hard_negatives(table.where("false"), table).count() == 0


def plain_alignment(text):
    """Groups and links by comparing the ends of all tokens, or None."""
    first, second = Tokenizer.from_file(default_vocabulary()), SentencePieceProcessor(model_file=piece_vocabulary())
    first.encode_special_tokens = True
    symbols = {c: k for k, c in enumerate(byte_symbols())}
    a, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text)
    raw_a = [bytes(symbols[c] for c in t) for t in a.tokens]
    raw_b = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
    if not text or not b"".join(raw_a) == b"".join(raw_b) == f" {text}".encode():
        return None
    ends = [dict(zip(np.cumsum([len(t) for t in raw]).tolist(), range(len(raw)))) for raw in (raw_a, raw_b)]
    groups, links, i, j, ids = [], [], 0, 0, a.ids
    for end in sorted(ends[0].keys() & ends[1].keys()):
        x, y = ends[0][end] + 1, ends[1][end] + 1
        groups.append(",".join(map(str, ids[i:x])) + "|" + ",".join(map(str, b[j:y])))
        links.append((ids[x - 1], b[y - 1]))
        i, j = x, y
    return len(a.ids), len(b), groups, links


def test_alignment_is_that_of_token_ends(docs, texts, none):
    aligned = token_alignment.align_tokens(docs, vocabulary_text(default_vocabulary()), vocabulary_bytes(piece_vocabulary()), with_groups=True).cache()
    rows = token_alignment.weigh_links(aligned, token_alignment.link_counts(aligned)).collect()
    plain = {k: plain_alignment(t) if t else None for k, t in texts.items()}
    counts = Counter(link for r in rows if plain[r.doc_id] for link in plain[r.doc_id][3])
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(rows) == docs.count()
    for row in rows:
        found = row.n_a, row.n_b, row.n_groups, row.groups, row.groups_sha256, row.n_links, row.n_best, row.count_sum
        if plain[row.doc_id] is None:
            assert found == (0, 0, 0, None, "", 0, 0, 0)
            continue
        n_a, n_b, groups, links = plain[row.doc_id]
        joined = ";".join(groups)
        assert found == (
            n_a, n_b, len(groups), joined, hashlib.sha256(joined.encode()).hexdigest(), len(links),
            sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
        )
    empty = token_alignment.align_tokens(none, vocabulary_text(default_vocabulary()), vocabulary_bytes(piece_vocabulary()))
    assert token_alignment.weigh_links(empty, token_alignment.link_counts(empty)).count() == 0
