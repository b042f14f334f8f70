"""Token counts and packed files against the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradepost.llm import token_counts, token_files
from tradepost.llm.shared_files import fresh_folder
from tradepost.llm.vocabulary import default_vocabulary, vocabulary_text


@pytest.fixture(scope="module")
def encoded(texts):
    """The library's ids of each whole text."""
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}


def test_counts_are_the_librarys(docs, texts, encoded):
    found = token_counts.token_counts(docs, vocabulary_text(default_vocabulary())).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row.n_bytes, row.n_tokens) == (len((texts[row.doc_id] or "").encode()), len(encoded[row.doc_id]))


def test_repeated_symbols_merge_from_the_left():
    merger = token_counts.RankMerger(vocabulary_text(default_vocabulary()))
    tokenizer = Tokenizer.from_file(default_vocabulary())
    words = ["a" * n for n in range(1, 40)] + ["=" * n for n in range(1, 70)] + ["ab" * 9 + "b" * 5]
    assert merger.counts([w.encode() for w in words]).tolist() == [len(tokenizer.encode(w).ids) for w in words]


def test_encoder_holds_few_encodings_and_keeps_frequent_pieces(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 500)
    encoder = token_files.TextEncoder(vocabulary_text(default_vocabulary()))
    one_by_one, sizes = encoder._encode, []
    monkeypatch.setattr(encoder, "_encode", lambda texts: sizes.append(sum(map(len, texts))) or one_by_one(texts))
    for k in range(6):
        # Made-up words: 30 that every text has, and many of its own.
        texts = [" ".join(f"word{i % 30} own{k}x{j}x{i}" for i in range(8000)) for j in range(2)] if k == 3 else [
            " ".join(f"word{i % 30} own{k}x{i}" for i in range(300)), None, ""
        ]
        lengths, ids = encoder.encode(pa.array(texts, pa.string()))
        expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert lengths.tolist() == [len(e) for e in expected] and ids.tolist() == [i for e in expected for i in e]
        assert b" word7" in encoder.known.to_pylist()
    assert max(sizes) <= token_files.ENCODED_BYTES < sum(sizes)
    encoder.forget_rare()
    assert len(encoder.known) < 500


@pytest.mark.parametrize("bits", [1, 3, 8, 11, 16, 17, 32])
def test_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001, dtype=np.uint64).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack_ids(packed, bits, 1001) == ids).all()


def test_files_hold_every_document_in_order(spark, docs, encoded, monkeypatch):
    monkeypatch.setattr(token_files, "READ_IDS", 700)
    folder = fresh_folder(spark, "token-test")
    files = token_files.write_token_files(docs, vocabulary_text(default_vocabulary()), folder)
    rows = token_files.read_token_files(spark, folder, with_ids=True).orderBy("start").collect()
    assert files.agg(F.sum("n_docs")).first()[0] == len(rows) == docs.count()
    at = 0
    for row in rows:
        ids = [*encoded[row.doc_id], 2]
        assert (row.start, row.n_tokens, row.ids) == (at, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    numbers = [r.doc_id for r in rows]
    assert numbers[0] is None and numbers[1:] == sorted(numbers[1:])


def test_empty_table(spark, none):
    folder = fresh_folder(spark, "token-test")
    vocabulary = vocabulary_text(default_vocabulary())
    assert token_files.write_token_files(none, vocabulary, folder).count() == 0
    assert token_files.read_token_files(spark, folder).count() == 0
    assert token_counts.token_counts(none, vocabulary).count() == 0
