"""Token ids of a corpus in bit-packed binary files with random access.

Each id takes the fewest bits that hold every id of the vocabulary (16 for
50,257 ids).  Layout of a file, all numbers little-endian:

    packed ids     blocks of 65,536 ids, each padded to a whole byte
    document ids   int64 each, in the order of the documents
    document ends  int64 each: ids in the file up to the document's end
    block offsets  int64 each: the byte at which each block begins
    trailer        uint32 bits, uint32 ids in a block, uint64 documents,
                   uint64 blocks, 8 bytes b"tokpack1"

Files hold documents in ascending id order and follow each other in that order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepost.llm.pieces import cut_pieces
from tradepost.llm.shared_files import fresh_folder, new_file, one_task_each
from tradepost.llm.text_bytes import ragged_index, runs
from tradepost.llm.vocabulary import default_vocabulary, vocabulary_text
from tradepost.llm.worker_memory import freeing

MAGIC = b"tokpack1"
TRAILER = struct.Struct("<IIQQ8s")
BLOCK_IDS = 1 << 16
#: Stands for a null document id in the files.
NO_ID = -(1 << 63)
#: Bytes of text encoded at once, ids read at once, and pieces whose ids a Python worker remembers.
BATCH_BYTES = 2 << 20
READ_IDS = 4 << 20
REMEMBERED = 400_000
#: Bytes of text whose encodings, many times larger than the text, are held at once.
ENCODED_BYTES = 1 << 17


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each, lowest bit first, padded to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits].ravel(), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count).astype(np.uint32)
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little").reshape(-1, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Writes one file; memory holds a block of ids and 16 bytes per document."""

    def __init__(self, file, bits: int):
        self.file, self.bits = file, bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.at = 0
        self.docs: list[np.ndarray] = []
        self.ends: list[np.ndarray] = []
        self.blocks: list[int] = []

    def add(self, docs: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append whole documents: their ids, token counts and all tokens in a row."""
        self.docs.append(docs)
        self.ends.append(np.cumsum(lengths) + self.n_ids)
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK_IDS:
            ids = np.concatenate(self.waiting)
            whole = len(ids) - len(ids) % BLOCK_IDS
            for first in range(0, whole, BLOCK_IDS):
                self._block(ids[first : first + BLOCK_IDS])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _block(self, ids: np.ndarray) -> None:
        packed = pack_ids(ids, self.bits)
        self.blocks.append(self.at)
        self.file.write(packed)
        self.at += len(packed)

    def close(self) -> None:
        if self.n_waiting:
            self._block(np.concatenate(self.waiting))
        for values in (self.docs, self.ends, [np.array(self.blocks)]):
            for part in values:
                self.file.write(part.astype("<i8").tobytes())
        n_docs = sum(map(len, self.docs))
        self.file.write(TRAILER.pack(self.bits, BLOCK_IDS, n_docs, len(self.blocks), MAGIC))
        self.file.close()


class TokenReader:
    """Random access to one file: reads the index, then only the blocks asked for."""

    def __init__(self, file):
        self.file = file
        size = file.size()
        self.bits, self.block_ids, n_docs, n_blocks, magic = TRAILER.unpack(self._read(size - TRAILER.size, TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a packed token file")
        index = size - TRAILER.size - 8 * (2 * n_docs + n_blocks)
        numbers = np.frombuffer(self._read(index, 8 * (2 * n_docs + n_blocks)), "<i8")
        self.docs, self.ends = numbers[:n_docs], numbers[n_docs : 2 * n_docs]
        self.blocks = np.append(numbers[2 * n_docs :], index)

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop - 1`` of the file."""
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = start // self.block_ids, -(-stop // self.block_ids)
        packed = self._read(int(self.blocks[first]), int(self.blocks[last] - self.blocks[first]))
        total = int(self.ends[-1])
        parts, base = [], int(self.blocks[first])
        for k in range(first, last):
            count = min(self.block_ids, total - k * self.block_ids)
            parts.append(unpack_ids(packed[int(self.blocks[k]) - base : int(self.blocks[k + 1]) - base], self.bits, count))
        skip = start - first * self.block_ids
        return np.concatenate(parts)[skip : skip + stop - start]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of whole documents: first and last index, their ids, and where each begins and the last ends."""
        starts = np.append(0, self.ends)
        first = 0
        while first < len(self.docs):
            last = int(np.searchsorted(starts, starts[first] + READ_IDS, side="right")) - 1
            last = min(max(last, first + 1), len(self.docs))
            yield first, last, self.ids(int(starts[first]), int(starts[last])), starts[first : last + 1] - starts[first]
            first = last


class TextEncoder:
    """Token ids of whole texts by the tokenizers library.

    Under a plain byte-level pre-tokenizer each distinct piece of the texts is
    encoded once and its ids are remembered; any other tokenizer gets the
    texts as they are."""

    def __init__(self, vocabulary: str):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is busy already
        from tokenizers import Tokenizer

        import json

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(vocabulary)
        steps = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            steps.get("type") == "ByteLevel" and steps.get("use_regex", True) and not steps.get("add_prefix_space")
            and not spec.get("normalizer") and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"])
        )
        self.forget()

    def forget(self) -> None:
        """Drop the remembered pieces."""
        self.known = pa.array([], pa.large_binary())
        self.known_starts = np.zeros(1, np.int64)
        self.known_ids = np.zeros(0, np.uint32)
        self.met_again = np.zeros(0, bool)

    def forget_rare(self) -> None:
        """Drop the remembered pieces that no later texts had; all, if most are frequent."""
        kept = np.flatnonzero(self.met_again)
        if 2 * len(kept) > REMEMBERED:
            kept = kept[:0]
        begins, lengths = self.known_starts[kept], np.diff(self.known_starts)[kept]
        self.known = self.known.take(pa.array(kept))
        self.known_ids = self.known_ids[ragged_index(begins, lengths)]
        self.known_starts = np.append(0, np.cumsum(lengths))
        self.met_again = np.zeros(len(kept), bool)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))

    def _encode_in_parts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.uint32))]
        for first, last in runs(texts, ENCODED_BYTES, len(texts)):
            parts.append(self._encode([t or "" for t in texts.slice(first, last - first).to_pylist()]))
        lengths, ids = zip(*parts, strict=True)
        return np.concatenate(lengths), np.concatenate(ids)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token count of each text, and all ids in a row."""
        if not self.by_piece:
            return self._encode_in_parts(texts)
        if len(self.known) > REMEMBERED:
            self.forget_rare()
        pieces, used, starts = cut_pieces(texts)
        at = pc.index_in(pieces, value_set=self.known)
        missing = pc.is_null(at)
        new = pieces.filter(missing)
        lengths, ids = self._encode_in_parts(new.cast(pa.large_string()))
        at, missing = pc.fill_null(at, 0).to_numpy().copy(), missing.to_numpy(zero_copy_only=False)
        self.met_again[at[~missing]] = True
        self.met_again = np.append(self.met_again, np.zeros(len(new), bool))
        at[missing] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.known_starts = np.append(self.known_starts, self.known_starts[-1] + np.cumsum(lengths))
        self.known_ids = np.append(self.known_ids, ids)
        at = at[used]
        begins = self.known_starts[at]
        lengths = self.known_starts[at + 1] - begins
        total = np.append(0, np.cumsum(lengths))
        return total[starts[1:]] - total[starts[:-1]], self.known_ids[ragged_index(begins, lengths)]


_encoders: dict[int, TextEncoder] = {}


def _encoder(vocabulary: str) -> TextEncoder:
    """The worker's encoder for a vocabulary, kept between tasks with what it remembers."""
    key = zlib.crc32(vocabulary.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(vocabulary)
    return _encoders[key]


def write_token_files(
    docs: DataFrame, vocabulary: str, folder: str, end_id: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every row's whole text, append ``end_id``, and write all ids to
    packed files in ``folder`` in ascending ``id_column`` order.

    ``id_column`` is an integer; rows without one come first.  Null and empty
    texts have the end id alone.  Repeated rows are written as often as they
    come, other columns do not matter, and an empty table gives a table of no
    files.  Returns that table, written as ``folder``/files: file, part
    (order of the files), n_docs, n_ids and start (ids in earlier files).
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            if not batch.num_rows:
                continue
            encoder = _encoder(shared.value)
            if writer is None:
                bits = max(end_id, encoder.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length()
                name, store, path = new_file(folder, ".tok")
                writer = TokenWriter(store.open_output_stream(path), bits)
            numbers = pc.fill_null(batch.column(0), NO_ID).to_numpy(zero_copy_only=False)
            for first, last in runs(batch.column(1), BATCH_BYTES, batch.num_rows):
                lengths, ids = encoder.encode(batch.column(1).slice(first, last - first))
                writer.add(numbers[first:last], lengths + 1, np.insert(ids, np.cumsum(lengths), end_id))
        if writer is not None:
            writer.close()
            row = {"file": name, "part": TaskContext.get().partitionId(), "n_docs": sum(map(len, writer.docs)), "n_ids": writer.n_ids}
            yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(freeing(write), "file string, part long, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/written")
    # One row per file: few enough for one task to add up.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))
    spark.read.parquet(f"{folder}/written").withColumn("start", start).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the files in ``folder``: doc_id, start (ids of
    all documents before it), n_tokens, ids_crc32 (of the ids as unsigned
    32-bit integers) and, with ``with_ids``, the ids themselves."""
    from pyarrow import fs

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(folder)
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    reader = TokenReader(file)
                    at = row["start"]
                    for first, last, ids, cuts in reader.documents():
                        raw = memoryview(ids.astype("<u4")).cast("B")
                        sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                        docs = reader.docs[first:last]
                        columns = [
                            pa.array(docs, pa.int64(), mask=docs == NO_ID), pa.array(cuts[:-1] + at, pa.int64()),
                            pa.array(np.diff(cuts), pa.int64()), pa.array(sums, pa.int64()),
                        ]
                        names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                        if with_ids:
                            columns.append(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.astype(np.int32))))
                            names.append("ids")
                        yield pa.RecordBatch.from_arrays(columns, names)
                        at += int(cuts[-1])

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return one_task_each(spark.read.parquet(f"{folder}/files"), "part").mapInArrow(freeing(read), schema)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as packed token ids and list what the files hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = fresh_folder(spark, "tokens")
    write_token_files(docs, vocabulary_text(default_vocabulary(tokenizers)), out)
    return read_token_files(spark, out)
