"""Token counts of whole texts under a byte-level BPE vocabulary.

Pre-tokens are held as ragged numpy arrays of symbols.  In each pass every
pre-token finds its adjacent pair of lowest merge rank and joins all places of
that pair at once, so a batch needs as many passes as its longest chain of
merges, not one step per merge; the symbols that survive are the tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.llm.pieces import cut_pieces
from tradepost.llm.text_bytes import flat, runs, sums_by_text
from tradepost.llm.vocabulary import BYTE_LEVEL_PRETOKENS, byte_symbols, default_vocabulary, vocabulary_text

#: Bytes of text whose pieces are merged together, and pre-token bytes merged in one array.
BATCH_BYTES = 32 << 20
MERGE_BYTES = 1 << 20


class RankMerger:
    """The merges of a byte-level BPE vocabulary as sorted arrays."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        steps = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or steps.get("type") != "ByteLevel" or spec.get("normalizer"):
            raise ValueError("token counts need a byte-level BPE vocabulary without a normalizer")
        ids = spec["model"]["vocab"]
        self.first = np.array([ids[c] for c in byte_symbols()], np.int64)
        self.size = max(ids.values()) + 1
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def counts(self, tokens: list[bytes]) -> np.ndarray:
        """Symbols left of each pre-token (none of them empty) after all merges."""
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        out = np.zeros(len(tokens), np.int64)
        ends = np.cumsum(lengths)
        first = 0
        while first < len(tokens):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + MERGE_BYTES)))
            data = np.frombuffer(b"".join(tokens[first:last]), np.uint8)
            out[first:last] = self._merge(self.first[data], lengths[first:last])
            first = last
        return out

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """``symbols``: those of all sequences, one after another."""
        left = lengths.copy()
        active = np.arange(len(lengths))
        none = len(self.keys)
        while len(active):
            sizes = left[active]
            begins = np.cumsum(sizes) - sizes
            # Rank of the pair that begins at each symbol; a sequence's last symbol begins none.
            keys = symbols * self.size
            keys[:-1] += symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, keys), none - 1)
            ranks = np.where(self.keys[at] == keys, self.ranks[at], none)
            ranks[begins + sizes - 1] = none
            least = np.minimum.reduceat(ranks, begins)
            join = (ranks == np.repeat(least, sizes)) & (ranks < none)
            join = self._apart(join)
            symbols = np.where(join, self.made[np.minimum(ranks, none - 1)], symbols)
            keep = np.ones(len(symbols), bool)
            keep[1:] = ~join[:-1]
            left[active] = np.add.reduceat(keep, begins, dtype=np.int64)
            going = least < none
            symbols = symbols[keep & np.repeat(going, sizes)]
            active = active[going]
        return left

    @staticmethod
    def _apart(join: np.ndarray) -> np.ndarray:
        """In a run of pairs that overlap (a repeated symbol), every second one, from the left."""
        places = np.flatnonzero(join)
        if not len(places):
            return join
        new_run = np.ones(len(places), bool)
        new_run[1:] = np.diff(places) > 1
        if new_run.all():
            return join
        starts = np.flatnonzero(new_run)
        step = np.arange(len(places)) - np.repeat(starts, np.diff(np.append(starts, len(places))))
        out = np.zeros_like(join)
        out[places[step % 2 == 0]] = True
        return out

    def piece_counts(self, pieces: pa.Array) -> np.ndarray:
        """Tokens of each piece; a special token's string counts as one token."""
        owner: list[int] = []
        tokens: list[bytes] = []
        extra = np.zeros(len(pieces), np.int64)
        split = BYTE_LEVEL_PRETOKENS.findall
        for i, piece in enumerate(pieces.cast(pa.large_string()).to_pylist()):
            parts = [piece]
            if self.special and self.special.search(piece):
                extra[i] = len(self.special.findall(piece))
                parts = self.special.split(piece)
            for part in parts:
                found = split(part)
                owner += [i] * len(found)
                tokens += [t.encode() for t in found]
        # Pre-tokens repeat too (punctuation after different words).
        distinct = pa.array(tokens, pa.large_binary()).dictionary_encode()
        each = self.counts(distinct.dictionary.to_pylist())[distinct.indices.to_numpy(zero_copy_only=False)] if tokens else []
        return extra + np.bincount(owner, weights=each, minlength=len(pieces)).astype(np.int64) if tokens else extra


def token_counts(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column``, n_bytes (UTF-8) and n_tokens of every row's whole text.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer (a few MB;
    it travels with the tasks).  No begin or end tokens are counted; the
    strings of special tokens count as one token each.  Null and empty texts
    have 0 bytes and 0 tokens.  Rows are counted one by one: repeated rows and
    null ids come back as they are, other columns do not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = RankMerger(shared.value)
        for batch in batches:
            for first, last in runs(batch.column(1), BATCH_BYTES, len(batch)):
                texts = batch.column(1).slice(first, last - first)
                pieces, used, starts = cut_pieces(texts)
                tokens = sums_by_text(merger.piece_counts(pieces)[used], starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(flat(texts)[1])), pa.array(tokens)],
                    ["id", "n_bytes", "n_tokens"],
                )

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Token counts of all documents, and whether each is longer than a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = token_counts(docs, vocabulary_text(default_vocabulary(tokenizers)))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
