"""Groups of documents that are copies or near copies of each other.

Two documents are linked when the sets of their word shingles overlap by at
least ``percent`` of their union.

1. One pass over the texts makes each document's shingle set, its fingerprint
   and 240 minima of universal hash functions.  Documents with equal sets are
   one class from here on, so thousands of exact copies cost as much as one.
2. Classes that share all six minima of any of 40 bands are candidates: a pair
   at the least similarity shares one with a chance of 0.999995.  Below 80
   percent the bands have fewer minima each, so that the chance is no lower.
3. Candidates are compared on their whole signatures, and those that pass on
   their full shingle sets.
4. Links become groups by large-star and small-star steps.

Within a small bucket of a band all pairs are candidates.  In a large one every
member is compared with two pivots first, and most such buckets are one group by
then.  Where members stay outside the bucket's largest group, two texts can
only be linked in one of two ways: they share a shingle that few members have,
which names the pair at once, or the shingles that more members have suffice
for the overlap.  A text with many words of its own fails that by
its counts alone, so near misses are not compared with the whole group, and no
link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions.ranking import top_per_group
from tradepost.llm.connected import components
from tradepost.llm.shared_files import fresh_folder, written
from tradepost.llm.text_bytes import LOWER, VISIBLE, flat, mix, ragged_index, run_hashes, runs, word_hashes, words
from tradepost.llm.worker_memory import freeing

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 40, 6
#: Buckets of up to so many documents give all their pairs at once.
SMALL_BUCKET = 8
#: Members of a large bucket that all others are compared with.
PIVOTS = 2
#: A shingle is rare if, with its holders dealt over so many slots by their ids, no slot has more than three.
SLOTS = 8

_SET_BITS = np.uint64(54)
_SET_MASK = np.uint64((1 << 54) - 1)
_rng = np.random.Generator(np.random.PCG64(7))
_FACTORS = _rng.integers(0, 1 << 63, (BANDS * ROWS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted 54-bit hashes of each text's distinct shingles, one text after
    another, and where each text's begin.  At most 1,000 texts at a time.

    A text of fewer words than ``size``, but not none, has all of them as its
    only shingle."""
    data, offsets = flat(texts)
    data = LOWER[data]
    begins, ends, starts = words(data, offsets, VISIBLE)
    codes = word_hashes(data, begins, ends)
    counts = np.diff(starts)
    keys = []
    for length in range(1, size + 1):
        of = np.flatnonzero(counts == length if length < size else counts >= size)
        each = counts[of] - length + 1
        at = ragged_index(starts[of] + length - 1, each)
        hashes = run_hashes(codes, at, length) if length == size else mix(run_hashes(codes, at, length) + np.uint64(length))
        keys.append((np.repeat(of, each).astype(np.uint64) << _SET_BITS) | (hashes >> np.uint64(10)))
    keys = np.unique(np.concatenate(keys))
    return keys & _SET_MASK, np.searchsorted(keys >> _SET_BITS, np.arange(len(texts) + 1, dtype=np.uint64))


def signatures(sets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of 240 minima for each text with shingles: one per function x -> (ax + b mod 2**64) >> 32."""
    full = starts[:-1][np.diff(starts) > 0]
    values = mix(sets) >> np.uint64(32)
    out = np.empty((len(_FACTORS), len(full)), np.uint32)
    hashed = np.empty_like(values)
    for k, (a, b) in enumerate(_FACTORS):
        np.multiply(values, a, out=hashed)
        hashed += b
        out[k] = np.minimum.reduceat(hashed, full) >> np.uint64(32)
    return out.T


def band_rows(percent: int) -> int:
    """The minima per band, ROWS at most, with which a pair of that similarity
    is missed no more often than one of PERCENT is with ROWS."""
    missed = (1 - (PERCENT / 100) ** ROWS) ** BANDS
    for rows in range(ROWS, 0, -1):
        if percent >= PERCENT or (1 - (percent / 100) ** rows) ** (BANDS * ROWS // rows) <= missed:
            return rows
    raise ValueError(f"{BANDS * ROWS} minima do not find pairs that overlap by only {percent} percent")


def _band_keys(minima: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per text and band of so many minima."""
    keys = np.tile(np.arange(1, BANDS * ROWS // rows + 1, dtype=np.uint64), (len(minima), 1))
    for row in range(rows):
        keys = mix(keys) + minima[:, row::rows]
    return mix(keys).view(np.int64)


def sketches(docs: DataFrame, shingle_words: int, rows: int = ROWS) -> DataFrame:
    """id, n_shingles, print (equal for equal sets, null without words), bands
    (of ``rows`` minima each) and signature (one byte per minimum)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in runs(batch.column(1)):
                sets, starts = shingle_sets(batch.column(1).slice(first, last - first), shingle_words)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                prints, bands, minima = ([None] * len(sizes) for _ in range(3))
                if len(full):
                    found = signatures(sets, starts)
                    keys, short = _band_keys(found, rows), found.astype(np.uint8)
                    sums = [np.add.reduceat(mix(sets + np.uint64(seed)), starts[:-1][full]) for seed in (1, 2)]
                    for k, doc in enumerate(full.tolist()):
                        prints[doc] = sums[0][k].tobytes() + sums[1][k].tobytes()
                        bands[doc], minima[doc] = keys[k], short[k].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, last - first), pa.array(sizes), pa.array(prints, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())), pa.array(minima, pa.binary()),
                    ],
                    ["id", "n_shingles", "print", "bands", "signature"],
                )

    return docs.mapInArrow(freeing(sketch), "id long, n_shingles long, print binary, bands array<long>, signature binary")


def _with_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """id and the shingle set of each row as 8-byte numbers."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in runs(batch.column(1)):
                sets, starts = shingle_sets(batch.column(1).slice(first, last - first), shingle_words)
                raw = [sets[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(raw, pa.binary())], ["id", "shingles"])

    return docs.mapInArrow(freeing(make), "id long, shingles binary")


def _shingle_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    """id and shingle, one row for each distinct shingle of each row's text."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in runs(batch.column(1)):
                sets, starts = shingle_sets(batch.column(1).slice(first, last - first), shingle_words)
                ids = batch.column(0).slice(first, last - first).take(pa.array(np.repeat(np.arange(last - first), np.diff(starts))))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets.view(np.int64))], ["id", "shingle"])

    return docs.mapInArrow(freeing(make), "id long, shingle long")


def _signatures_agree(percent: int):
    """Keeps pairs whose signatures agree as often as linked pairs do, less five standard deviations."""
    chance = percent / 100 + (1 - percent / 100) / 256
    size = BANDS * ROWS
    least = size * chance - 5 * (size * chance * (1 - chance)) ** 0.5

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, other = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(-1, size) for k in (2, 3))
                yield batch.select(["a", "b"]).filter(pa.array((one == other).sum(axis=1) >= least))

    return keep


def _sets_overlap(percent: int):
    """Keeps pairs whose full shingle sets overlap by ``percent`` of their union."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                both, sizes = [], []
                for k in (2, 3):
                    raw = part.column(k)
                    n = pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64) // 8
                    pair = np.repeat(np.arange(len(n), dtype=np.uint64) << _SET_BITS, n)
                    both.append(np.frombuffer(b"".join(raw.to_pylist()), np.uint64) | pair)
                    sizes.append(n)
                common = np.intersect1d(*both, assume_unique=True) >> _SET_BITS
                common = np.bincount(common.astype(np.int64), minlength=len(part))
                yield part.select(["a", "b"]).filter(pa.array(100 * common >= percent * (sizes[0] + sizes[1] - common)))

    return keep


class _Finder:
    """The steps that near_duplicate_groups takes, with the tables they share."""

    def __init__(self, docs: DataFrame, sketched: DataFrame, folder: str, shingle_words: int, percent: int):
        self.docs, self.folder = docs, folder
        self.sketched, self.shingle_words, self.percent = sketched, shingle_words, percent
        self.tables = 0

    def written(self, table: DataFrame) -> DataFrame:
        """``table`` written to the shared folder and read again."""
        self.tables += 1
        return written(table, f"{self.folder}/{self.tables}")

    def buckets(self, classes: DataFrame) -> DataFrame:
        """key, id and n (documents in the bucket) of shared buckets."""
        bands = (
            self.sketched.join(classes.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
            .select("id", F.explode("bands").alias("key"))
        )
        shared = bands.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
        return self.written(bands.join(shared, "key").select("key", "id", "n"))

    def weighed(self, large: DataFrame) -> DataFrame:
        """``large`` with weight: how many documents each one meets in all its
        buckets.  A text that others were copied from is closer to each of them
        than they are to each other, so it weighs most and makes the best pivot."""
        weights = large.groupBy("id").agg(F.sum("n").alias("weight"))
        return self.written(large.join(weights, "id").select("key", "id", "weight"))

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are linked."""
        pairs = pairs.where("a < b").distinct()
        short = self.sketched.select("id", "signature")
        likely = self.written(
            pairs.join(short.withColumnsRenamed({"id": "a", "signature": "s"}), "a")
            .join(short.withColumnsRenamed({"id": "b", "signature": "t"}), "b").select("a", "b", "s", "t")
            .mapInArrow(freeing(_signatures_agree(self.percent)), "a long, b long")
        )
        # Written first: its size is then known, and few ids spare the texts a shuffle.
        named = self.written(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        sets = self.written(_with_sets(self.docs.join(named, "id", "left_semi"), self.shingle_words))
        return self.written(
            likely.join(sets.withColumnsRenamed({"id": "a", "shingles": "s"}), "a")
            .join(sets.withColumnsRenamed({"id": "b", "shingles": "t"}), "b").select("a", "b", "s", "t")
            .mapInArrow(freeing(_sets_overlap(self.percent)), "a long, b long").distinct()
        )

    def links(self, members: DataFrame) -> DataFrame:
        """Each component's links as (node, component)."""
        small, large = members.where(F.col("n") <= SMALL_BUCKET), members.where(F.col("n") > SMALL_BUCKET)
        pairs = small.select("key", F.col("id").alias("a")).join(small.select("key", F.col("id").alias("b")), "key").where("a < b")
        large = self.weighed(large)
        heaviest = [F.col("weight").desc(), F.col("id")]
        pivots = self.written(top_per_group(large, ["key"], heaviest, PIVOTS, "turn").select("key", F.col("id").alias("p")))
        first = large.join(pivots, "key").select(F.least("id", "p").alias("a"), F.greatest("id", "p").alias("b"))
        stars = components(self.confirmed(pairs.select("a", "b").unionByName(first)))

        grouped = large.join(stars.withColumnRenamed("node", "id"), "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
        split = grouped.groupBy("key").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g < h").select("key")
        grouped = self.written(grouped.join(split, "key", "left_semi"))
        if grouped.isEmpty():
            return stars
        found = self.confirmed(self.pairs_across_groups(grouped))
        return components(found.unionByName(stars.select(F.col("node").alias("a"), F.col("component").alias("b"))))

    def pairs_across_groups(self, grouped: DataFrame) -> DataFrame:
        """Pairs (a, b) that may be linked, of members (key, id, group) of the same bucket but different groups."""
        ids = self.written(grouped.select("id").distinct())
        shingles = _shingle_rows(self.docs.join(ids, "id", "left_semi"), self.shingle_words)
        # Counts and extremes are combined before the shuffle, so a shingle that all members have costs little.
        # Of three holders, the one between the smallest and the largest id is what these two leave of the xor.
        between = F.when(F.col("n") == 3, F.col("all").bitwiseXOR(F.col("low")).bitwiseXOR(F.col("high"))).otherwise(F.col("low"))
        rare = self.written(
            shingles.groupBy("shingle", F.pmod(F.hash("id"), F.lit(SLOTS)).alias("slot"))
            .agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor("id").alias("all"))
            .groupBy("shingle")
            .agg(F.max("n").alias("most"), F.flatten(F.collect_list(F.array_distinct(F.array("low", between, "high")))).alias("holders"))
            .where("most <= 3").select("holders")
        )
        shared = rare.where(F.size("holders") > 1).select("holders", F.explode("holders").alias("a"))
        shared = shared.select("a", F.explode("holders").alias("b")).where("a < b").distinct()

        # Without such a shingle, two texts have no more in common than either has of the others.
        own = rare.select(F.explode("holders").alias("id")).groupBy("id").agg(F.count("*").alias("own"))
        sizes = self.sketched.select("id", F.col("n_shingles").alias("size")).join(ids, "id", "left_semi").distinct()
        sizes = sizes.join(own, "id", "left").select("id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
        keys = grouped.groupBy("id").agg(F.collect_set("key").alias("keys"))
        able = self.written(sizes.where(100 * F.col("common") >= self.percent * F.col("size")).join(keys, "id"))

        counts = grouped.groupBy("key", "group").agg(F.count("*").alias("n"))
        largest = counts.groupBy("key").agg(F.max(F.struct("n", "group")).alias("top")).select("key", "top.group")
        outside = self.written(grouped.join(largest, ["key", "group"], "left_anti").join(able, "id"))
        members = grouped.join(outside.select("key").distinct(), "key", "left_semi").join(able, "id")
        one, other = outside.alias("one"), members.alias("other")
        least = self.percent * (F.col("one.size") + F.col("other.size"))
        pairs = one.join(
            other,
            (F.col("one.key") == F.col("other.key")) & (F.col("one.group") != F.col("other.group"))
            & ((100 + self.percent) * F.least("one.common", "other.common") >= least)
            # Texts that meet in many buckets are named in one of them.
            & (F.array_min(F.array_intersect("one.keys", "other.keys")) == F.col("one.key")),
        )
        return shared.unionByName(pairs.select(F.least("one.id", "other.id").alias("a"), F.greatest("one.id", "other.id").alias("b")))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id_column``, n_shingles, component_id (smallest id of the document's
    group) and kept (whether it is the group's first) of every row.

    Ids are integers and name one text each; repeated rows are one document and
    come back as often as they are given.  Texts without words, null ones too,
    are linked with nothing and form groups of their own.
    Rows without an id are kept, with no group.  Other columns do not matter,
    and an empty table gives an empty result.  A ``percent`` below 5 is an error.
    """
    per_band = band_rows(percent)
    spark = docs.sparkSession
    folder = fresh_folder(spark, "near-duplicates")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches(rows, shingle_words, per_band).write.parquet(f"{folder}/sketches")
    sketched = spark.read.parquet(f"{folder}/sketches")
    classes = sketched.where("print is not null and id is not null").groupBy("print").agg(F.min("id").alias("first"))
    finder = _Finder(rows, sketched, folder, shingle_words, percent)
    classes = finder.written(classes)
    stars = finder.links(finder.buckets(classes)).withColumnRenamed("node", "first")
    found = sketched.select("id", "n_shingles", "print").join(classes, "print", "left").join(stars, "first", "left")
    group = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return found.select(
        F.col("id").alias(id_column), "n_shingles", group.alias("component_id"),
        F.coalesce(F.col("id") == group, F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4)
