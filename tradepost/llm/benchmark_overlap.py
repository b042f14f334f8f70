"""Documents that contain passages of benchmark items.

Every run of ``window`` consecutive words of an item is a test string; a
document word is hit when it lies inside any occurrence of one.  All test
strings are sought together in the way of Wu and Manber, with words as the
symbols: a table says for each block of three words how far a reader may move
on when it stands at the block's end, so most words are never looked at.  Where
the table allows no move, the block and the first word of the text before it
select the few test strings to compare word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradepost.llm.shared_files import fresh_folder, written
from tradepost.llm.text_bytes import LOWER, WORD, flat, mix, ragged_index, run_hashes, runs, word_hashes, words
from tradepost.llm.worker_memory import freeing

WINDOW = 10
BLOCK_WORDS = 3
#: End positions that one reader covers before the next one takes over.
STRETCH = 256
#: Bytes of benchmark text whose tables a task holds at once (about 100 MB of
#: tables); a larger benchmark is sought in as many passes as it takes.
TABLE_TEXT_BYTES = 8 << 20
#: What one pass finds in each text; marks has a bit per word.
_FOUND = "n_words long, n_hit long, marks binary, items array<string>"


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code of every word, letters A-Z lower-cased, and the index of each text's first word."""
    data, offsets = flat(texts)
    data = LOWER[data]
    begins, ends, starts = words(data, offsets, WORD)
    return word_hashes(data, begins, ends), starts


class WindowTables:
    """Shift table and buckets of the test strings of one length."""

    def __init__(self, codes: np.ndarray, items: np.ndarray):
        """``codes``: a row of word codes per test string; ``items``: the item each is from."""
        self.size = codes.shape[1]
        self.block = min(BLOCK_WORDS, self.size)
        ends = np.arange(len(codes)) * self.size + self.size - 1
        straight = codes.ravel()
        self.mask = np.uint64((1 << max(10, int(4 * codes.size).bit_length())) - 1)
        farthest = self.size - self.block + 1
        self.shift = np.full(int(self.mask) + 1, farthest, np.int32)
        for back in range(farthest):
            slots = (run_hashes(straight, ends - back, self.block) & self.mask).astype(np.int64)
            np.minimum.at(self.shift, slots, back)
        keys = self._bucket(straight, ends)
        order = np.argsort(keys, kind="stable")
        self.keys, self.codes, self.items = keys[order], codes[order], items[order]

    def _bucket(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The last block and the first word of the words that end at each position."""
        return mix(run_hashes(codes, ends, self.block) + codes[ends - self.size + 1])

    def find(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where test strings end among the texts' words, and the item of each."""
        stands = self._stands(codes, starts)
        keys = self._bucket(codes, stands)
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        tests = ragged_index(low, high - low)
        stands = np.repeat(stands, high - low)
        same = np.ones(len(tests), bool)
        for back in range(self.size):
            same &= codes[stands - back] == self.codes[tests, self.size - 1 - back]
        return stands[same], self.items[tests[same]]

    def _stands(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Positions at which the shift table allows no move.  All readers move at once."""
        first, stop = starts[:-1] + self.size - 1, starts[1:]
        readers = np.maximum(0, -(-(stop - first) // STRETCH))
        at = np.repeat(first, readers) + STRETCH * ragged_index(np.zeros(len(readers), np.int64), readers)
        stop = np.minimum(np.repeat(stop, readers), at + STRETCH)
        found = []
        while len(at):
            move = self.shift[(run_hashes(codes, at, self.block) & self.mask).astype(np.int64)]
            found.append(at[move == 0])
            at = at + np.maximum(move, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def window_tables(texts: pa.Array, window: int) -> list[WindowTables]:
    """Tables of all windows of the items; an item of fewer words, but not none, is one window."""
    codes, starts = word_codes(texts)
    counts = np.diff(starts)
    tables = []
    for size in np.unique(np.minimum(counts[counts > 0], window)):
        of = np.flatnonzero(np.minimum(counts, window) == size)
        each = counts[of] - size + 1
        begins = ragged_index(starts[:-1][of], each)
        rows = codes[begins[:, None] + np.arange(size)]
        items = np.repeat(of, each)
        _, unique = np.unique(np.column_stack([rows, items.astype(np.uint64)]), axis=0, return_index=True)
        tables.append(WindowTables(rows[unique], items[unique]))
    return tables


def _benchmark_parts(benchmark: DataFrame, item_column: str, text_column: str) -> list[DataFrame]:
    """The items' ids and texts, each pair once, in parts of about TABLE_TEXT_BYTES; at least one part."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // TABLE_TEXT_BYTES) or 1
    return [items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) for part in range(parts)]


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    keep_text: bool = False,
) -> DataFrame:
    """``id_column``, n_words, n_hit and items (ids, as sorted strings, of items
    with occurring windows) of every row's whole text; with ``keep_text`` the text too.

    Null and empty texts have no words and no hits; items without words are
    not sought, and one without an id hits words but is not listed.  Repeated documents are searched one by one,
    repeated items count once, and an empty benchmark hits nothing.  Other
    columns do not matter.  A large benchmark is sought in parts of bounded size,
    one pass over the texts each; the driver and each task hold one part at a time.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    unmarked = F.lit(None).cast("array<binary>").alias("marks"), F.lit(None).cast("array<string>").alias("items")
    *others, last = _benchmark_parts(benchmark, item_column, text_column)
    if others:
        folder = fresh_folder(spark, "benchmark-overlap")
        # Written once, so that a row has the same number in every pass.
        rows = written(rows.withColumn("row", F.monotonically_increasing_id()), f"{folder}/texts")
        for k, part in enumerate(others):
            shared = spark.sparkContext.broadcast(part.toArrow())
            found = rows.select("row", "text", *unmarked).mapInArrow(_search(shared, window, last=False), f"row long, {_FOUND}")
            found.where("n_hit > 0").select("row", "marks", "items").write.parquet(f"{folder}/hits/part={k}")
            shared.destroy()
        hits = spark.read.schema("row long, marks binary, items array<string>").parquet(f"{folder}/hits")
        hits = hits.groupBy("row").agg(F.collect_list("marks").alias("marks"), F.flatten(F.collect_list("items")).alias("items"))
        rows = rows.join(hits, "row", "left").select("id", "text", "marks", "items")
    else:
        rows = rows.select("id", "text", *unmarked)
    schema = StructType([*rows.select("id").schema, *StructType.fromDDL(_FOUND + ", text string" * keep_text)])
    rows = rows.mapInArrow(freeing(_search(spark.sparkContext.broadcast(last.toArrow()), window, last=True, keep_text=keep_text)), schema)
    return rows.select(
        F.col("id").alias(id_column), "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"),
        *([F.col("text").alias(text_column)] if keep_text else []),
    )


def _search(shared, window: int, last: bool, keep_text: bool = False):
    """One pass: marks the words that this part's test strings hit, beside those that other passes marked."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shared.value
        names = np.array(part["item"].to_pylist(), object)
        tables = window_tables(part["text"], window)
        for batch in batches:
            for a, b in runs(batch.column(1)):
                found = mark(batch.slice(a, b - a), names, tables)
                yield found.append_column("text", batch.column(1).slice(a, b - a)) if keep_text else found

    def mark(batch: pa.RecordBatch, names: np.ndarray, tables: list[WindowTables]) -> pa.RecordBatch:
        codes, starts = word_codes(batch.column(1))
        edges = np.zeros(len(codes) + 1, np.int64)
        pairs = [np.zeros((0, 2), np.int64)]
        for table in tables:
            ends, items = table.find(codes, starts)
            np.add.at(edges, ends - table.size + 1, 1)
            np.add.at(edges, ends + 1, -1)
            pairs.append(np.column_stack([np.searchsorted(starts, ends, side="right") - 1, items]))
        hit = np.cumsum(edges[:-1]) > 0
        for i, others in enumerate(batch.column(2).to_pylist()):
            size = starts[i + 1] - starts[i]
            for before in others or ():
                hit[starts[i] : starts[i + 1]] |= np.unpackbits(np.frombuffer(before, np.uint8), count=size).astype(bool)
        found = [items or [] for items in batch.column(3).to_pylist()]
        for doc, item in np.unique(np.concatenate(pairs), axis=0).tolist():
            if names[item] is not None:
                found[doc].append(names[item])
        total = np.append(0, np.cumsum(hit))
        marks = [None] * len(found) if last else [np.packbits(hit[a:b]).tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(np.diff(starts)), pa.array(total[starts[1:]] - total[starts[:-1]]),
                pa.array(marks, pa.binary()), pa.array(found, pa.list_(pa.string())),
            ],
            [batch.schema.names[0], "n_words", "n_hit", "marks", "items"],
        )

    return search


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = benchmark_overlap(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
