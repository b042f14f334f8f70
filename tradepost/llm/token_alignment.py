"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers encode the whole text first.  Where both have a token that
begins with a space at the same byte, the text is cut into windows (mostly one
word each), so no token reaches over a cut.  A window is known by its two
tuples of token ids, and its inner alignment is worked out once for each
different window and then remembered.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradepost.llm.shared_files import fresh_folder, written
from tradepost.llm.text_bytes import flat, ragged_index, runs, sums_by_text
from tradepost.llm.token_files import TextEncoder
from tradepost.llm.vocabulary import byte_symbols, default_vocabulary, piece_vocabulary, vocabulary_bytes, vocabulary_text
from tradepost.llm.worker_memory import freeing

#: Bytes of text aligned at once, which share what is known of their windows.
BATCH_BYTES = 4 << 20
#: Marks the ids of the second tokenizer in a window's key.
SECOND = np.uint32(1 << 31)

_FOUND = "n_a long, n_b long, n_groups long, groups string, groups_sha256 string, links array<long>, times array<int>"


class TokenBytes:
    """The bytes of every token of a vocabulary in one array."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])

    def spell(self, ids: np.ndarray, counts: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text, whether its tokens' bytes joined are the text."""
        starts = np.append(0, np.cumsum(counts))
        right = sums_by_text(self.sizes[ids], starts) == np.diff(offsets)
        told = ids[np.repeat(right, counts)]
        joined = self.data[ragged_index(self.starts[told], self.sizes[told])]
        differ = np.zeros(len(data), np.int64)
        differ[np.repeat(right, np.diff(offsets))] = joined != data[np.repeat(right, np.diff(offsets))]
        return right & (sums_by_text(differ, offsets) == 0)


class PieceEncoder(TextEncoder):
    """Ids of texts, each given with a space before it, by a sentencepiece
    model that adds that space itself.

    Where no piece of the vocabulary has a space after another character, no
    merge reaches over the beginning of a word: each different word is encoded
    once, as under a byte-level vocabulary."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_proto=model)
        self.pieces = [self.tokenizer.id_to_piece(k) for k in range(self.tokenizer.get_piece_size())]
        self.by_piece = not any("▁" in p.lstrip("▁") for p in self.pieces)
        self.forget()

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = self.tokenizer.encode([t[1:] for t in texts], num_threads=1)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))

    def token_bytes(self) -> list[bytes]:
        return [
            bytes([int(p[3:5], 16)]) if self.tokenizer.is_byte(k) else p.replace("▁", " ").encode()
            for k, p in enumerate(self.pieces)
        ]


class Aligner:
    """Alignments of texts under a byte-level BPE vocabulary and a sentencepiece model."""

    def __init__(self, vocabulary: str, pieces: bytes):
        self.encoder = TextEncoder(vocabulary)
        self.encoder.tokenizer.encode_special_tokens = True
        spec = json.loads(vocabulary)
        byte_of = {symbol: k for k, symbol in enumerate(byte_symbols())}
        tokens = [b""] * self.encoder.tokenizer.get_vocab_size(with_added_tokens=True)
        for token, k in spec["model"]["vocab"].items():
            tokens[k] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.first = TokenBytes(tokens)
        self.pieces = PieceEncoder(pieces)
        self.second = TokenBytes(self.pieces.token_bytes())
        numbers = [b"%d," % k for k in range(max(len(tokens), len(self.pieces.pieces)))]
        self.numbers = TokenBytes(numbers)

    def _inside(self, windows: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """For each different window its groups as text, each closed by ``;``,
        and its number of links; then the links of all windows in a row."""
        ids = np.frombuffer(windows.buffers()[2], np.uint32) if len(windows) else np.zeros(0, np.uint32)
        starts = np.frombuffer(windows.buffers()[1], np.int64) // 4 if len(windows) else np.zeros(1, np.int64)
        second = ids >= SECOND
        a, b = ids[~second], ids[second] - SECOND
        ends_a, ends_b = np.cumsum(self.first.sizes[a]), np.cumsum(self.second.sizes[b])
        # Both spell the same bytes in every window, so the ends of all windows can be compared at once.
        marks = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
        marks[0, ends_a] = marks[1, ends_b] = True
        closes_a, closes_b = marks[1, ends_a], marks[0, ends_b]
        links = a[closes_a].astype(np.int64) << 32 | b[closes_b]
        # In the text, each group's first ids come before its second ids.
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        many_a, many_b = np.bincount(group_a, minlength=len(links)), np.bincount(group_b, minlength=len(links))
        at_a = np.arange(len(a)) + (np.cumsum(many_b) - many_b)[group_a]
        at_b = np.arange(len(b)) + np.cumsum(many_a)[group_b]
        order, marked = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.uint8)
        order[at_a], order[at_b] = a, b
        marked[at_a], marked[at_b] = np.where(closes_a, ord("|"), ord(",")), np.where(closes_b, ord(";"), ord(","))
        sizes = self.numbers.sizes[order]
        text = self.numbers.data[ragged_index(self.numbers.starts[order], sizes)]
        ends = np.cumsum(sizes)
        text[ends - 1] = marked
        bounds = np.append(0, ends)[starts].astype(np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(windows), [None, pa.py_buffer(bounds), pa.py_buffer(text)])
        closed = np.zeros(len(ids), np.int64)
        closed[np.flatnonzero(~second)] = closes_a
        return texts, sums_by_text(closed, starts), links

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Texts whose bytes both tokenizers give back, and the token counts and ids of these by each."""
        filled = pc.fill_null(texts, "")
        spaced = pc.if_else(pc.equal(filled, ""), "", pc.binary_join_element_wise(" ", filled, ""))
        data, offsets = flat(spaced)
        counts_a, a = self.encoder.encode(spaced)
        counts_b, b = self.pieces.encode(spaced)
        good = self.first.spell(a, counts_a, data, offsets) & self.second.spell(b, counts_b, data, offsets)
        good &= np.diff(offsets) > 0
        return good, counts_a * good, a[np.repeat(good, counts_a)], counts_b * good, b[np.repeat(good, counts_b)]

    def align(self, texts: pa.Array, with_groups: bool = False) -> list[pa.Array]:
        """The columns of _FOUND for each text."""
        good, counts_a, a, counts_b, b = self._encoded(texts)
        sizes_a, sizes_b = self.first.sizes[a], self.second.sizes[b]
        begins_a, begins_b = np.cumsum(sizes_a) - sizes_a, np.cumsum(sizes_b) - sizes_b
        # A window begins where both have a token that begins with a space: at every text's start, too.
        marked = np.zeros(int(sizes_a.sum()) + 1, bool)
        marked[begins_a[self.first.spaced[a]]] = True
        cuts = begins_b[self.second.spaced[b]]
        cuts = cuts[marked[cuts]]
        from_a, from_b = np.searchsorted(begins_a, cuts), np.searchsorted(begins_b, cuts)
        many_a, many_b = np.diff(np.append(from_a, len(a))), np.diff(np.append(from_b, len(b)))
        ends = np.cumsum(many_a + many_b)
        keys = np.zeros(len(a) + len(b), np.uint32)
        keys[ragged_index(ends - many_a - many_b, many_a)] = a
        keys[ragged_index(ends - many_b, many_b)] = b | SECOND
        windows = pa.Array.from_buffers(
            pa.large_binary(), len(cuts), [None, pa.py_buffer(np.append(0, 4 * ends).astype(np.int64)), pa.py_buffer(keys)]
        ).dictionary_encode()
        used = windows.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        texts_of, sizes, links = self._inside(windows.dictionary)
        each = links[ragged_index((np.cumsum(sizes) - sizes)[used], sizes[used])]
        starts = np.searchsorted(from_a, np.append(0, np.cumsum(counts_a)))
        n_groups = sums_by_text(sizes[used], starts)
        wording, edges = flat_bytes(texts_of.take(windows.indices))
        edges = edges[starts].tolist()
        # The last group's closing mark is no part of a text's groups.
        groups = [wording[x : y - 1] if y > x else None for x, y in zip(edges[:-1], edges[1:], strict=True)]
        pairs, times, cuts = _counted(each, n_groups)
        return [
            pa.array(counts_a), pa.array(counts_b), pa.array(n_groups),
            pa.array([g and str(g, "ascii") for g in groups] if with_groups else [None] * len(groups), pa.string()),
            pa.array(["" if g is None else hashlib.sha256(g).hexdigest() for g in groups], pa.string()),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(pairs)),
            pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(times, pa.int32())),
        ]


def flat_bytes(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of large binaries in a row, and where each begins and the last ends."""
    if not len(values):
        return memoryview(b""), np.zeros(1, np.int64)
    return memoryview(values.buffers()[2] or b""), np.frombuffer(values.buffers()[1], np.int64)[: len(values) + 1]


def _counted(links: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different links, how often each stands in it, and where each text's begin."""
    distinct, code = np.unique(links, return_inverse=True)
    text = np.repeat(np.arange(len(per_text)), per_text)
    found, times = np.unique(text * max(1, len(distinct)) + code, return_counts=True)
    edges = np.searchsorted(found, np.arange(len(per_text) + 1) * max(1, len(distinct)))
    return distinct[found % max(1, len(distinct))] if len(distinct) else distinct, times, edges


def align_tokens(
    docs: DataFrame, vocabulary: str, pieces: bytes, with_groups: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``id_column``, n_a and n_b (tokens by each tokenizer), n_groups (runs of
    tokens that cover the same bytes), groups (``a1,a2|b1;a3|b2``, only
    ``with_groups``), groups_sha256, and links with times: pairs of ids whose
    tokens end together (first id * 2**32 + second) and how often each does.

    ``vocabulary``: JSON text of a byte-level BPE tokenizer, which encodes a
    space and the text; ``pieces``: a sentencepiece model, which adds that space
    itself.  Strings of special tokens are plain text.  Null and empty texts, and
    texts whose bytes a tokenizer does not give back, have no tokens: zeros, an
    empty digest and no links.  Rows are aligned one by one, so repeated rows and
    null ids come back as they are; other columns do not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(*shared.value)
            for first, last in runs(batch.column(1), BATCH_BYTES, batch.num_rows):
                found = aligner.align(batch.column(1).slice(first, last - first), with_groups)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), *found], schema.names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = StructType([*rows.select("id").schema, *StructType.fromDDL(_FOUND)])
    return rows.mapInArrow(freeing(align), schema).withColumnRenamed("id", id_column)


def link_counts(aligned: DataFrame) -> DataFrame:
    """link, n (how often its tokens end together in all texts) and best (no
    other first id is linked more often with the same second id).

    Of two tokens that end together one is a suffix of the other, so the two
    vocabularies alone bound the number of rows, whatever the corpus."""
    pairs = aligned.select(F.explode(F.arrays_zip("links", "times")).alias("p"))
    counts = pairs.groupBy(F.col("p.links").alias("link")).agg(F.sum("p.times").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("link").bitwiseAND(F.lit((1 << 32) - 1))))
    return counts.select("link", "n", (F.col("n") == most).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best (links that are best for their second id) and count_sum (of all links' counts)."""
    table = counts.toArrow().sort_by("link")
    shared = aligned.sparkSession.sparkContext.broadcast(
        [table[c].to_numpy() for c in ("link", "n", "best")]
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link, n, best = shared.value
        for batch in batches:
            links, times = batch.column("links"), batch.column("times").flatten().to_numpy().astype(np.int64)
            starts = np.append(0, np.cumsum(pc.list_value_length(links).to_numpy(zero_copy_only=False)))
            at = np.searchsorted(link, links.flatten().to_numpy())
            sums = [times, times * best[at], times * n[at]] if len(link) else [times] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(sums_by_text(s, starts)) for s in sums)], schema.names)

    schema = StructType([*aligned.schema, *StructType.fromDDL("n_links long, n_best long, count_sum long")])
    return aligned.mapInArrow(weigh, schema)


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and a sentencepiece vocabulary line up in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    aligned = align_tokens(
        docs, vocabulary_text(default_vocabulary(tokenizers)), vocabulary_bytes(piece_vocabulary(tokenizers))
    )
    aligned = written(aligned.drop("groups"), fresh_folder(spark, "aligned-tokens"))
    return weigh_links(aligned, link_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
