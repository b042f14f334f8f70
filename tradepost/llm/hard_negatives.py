"""Hard negatives: rows of other labels that score nearly as high as a positive.

Anchors and candidates meet in tiles of whole numbers.  A tile's inner products
come from Strassen's recursion (seven half-size products in place of eight), on
tiles padded with zeros.  Its additions run modulo 2**64, so every score that
fits a 64-bit integer is exact, however large the sums in between.  Each task
keeps only the best few rows of every anchor and window; such heaps are merged
from tile to tile and then from task to task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.functions.ranking import top_per_group
from tradepost.llm.shared_files import fresh_folder, written

#: Sides of a product at which the recursion ends, and of the tiles that meet.
LEAF = 32
TILE_ANCHORS = 256
TILE_ROWS = 4096
#: Bytes of anchor vectors that travel to the tasks at once.
PART_BYTES = 32 << 20
LOWEST = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 arrays, exact modulo 2**64."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, i, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    m1 = strassen(a11 + a22, b11 + b22)
    m2 = strassen(a21 + a22, b11)
    m3 = strassen(a11, b12 - b22)
    m4 = strassen(a22, b21 - b11)
    m5 = strassen(a11 + a12, b22)
    m6 = strassen(a21 - a11, b11 + b12)
    m7 = strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c], out[:r, c:] = m1 + m4 - m5 + m7, m3 + m5
    out[r:, :c], out[r:, c:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


class Heaps:
    """The best ``size`` rows of many searches: highest scores first, ties by smaller id."""

    def __init__(self, searches: int, size: int):
        self.scores = np.full((searches, size), LOWEST)
        self.ids = np.zeros((searches, size), np.int64)
        self.full = np.zeros((searches, size), bool)

    def merge(self, which: np.ndarray, scores: np.ndarray, ids: np.ndarray, valid: np.ndarray) -> None:
        """Add up to as many new rows to each of the searches ``which`` as their arrays are wide."""
        size = self.scores.shape[1]
        scores, ids, full = (
            np.concatenate([old[which], new], axis=1)
            for old, new in ((self.scores, scores), (self.ids, ids), (self.full, valid))
        )
        order = np.lexsort((ids, ~scores, ~full), axis=1)  # ~x falls as x rises, without overflow
        scores, ids, full = (np.take_along_axis(x, order, 1) for x in (scores, ids, full))
        self.scores[which], self.ids[which], self.full[which] = scores[:, :size], ids[:, :size], full[:, :size]


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows of one array; shorter ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _first_of_rows(scores: np.ndarray, allowed: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the ``size`` highest allowed scores of each row, the leftmost
    of equal ones, in no order, and which of them are allowed."""
    if scores.shape[1] <= size:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape), allowed
    # The lowest score that still fits may stand in more columns than are free: the leftmost take them.
    scores = np.where(allowed, scores, LOWEST)
    least = np.partition(scores, scores.shape[1] - size, axis=1)[:, -size, None]
    above = scores > least
    equal = scores == least
    fits = equal & (np.cumsum(equal, axis=1) <= size - above.sum(1, keepdims=True))
    columns = np.nonzero(above | fits)[1].reshape(-1, size)
    return columns, np.take_along_axis(allowed, columns, 1)


def _search(shared, size: int, select: Callable[..., Iterator[tuple[np.ndarray, np.ndarray]]]):
    """A pass of all candidates over one part of the searches.  ``select``
    yields, for the products of a tile, the searches and which products each allows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = shared.value
        anchors = _matrix(searches["vector"].combine_chunks())
        heaps = Heaps(len(anchors), size)
        columns = {c: searches[c].to_numpy() for c in searches.column_names if c != "vector"}
        # Searches of one anchor stand together and share its products.
        firsts = np.flatnonzero(np.append(True, np.diff(columns["anchor_id"]) != 0)) if len(anchors) else []
        edges = np.append(firsts, len(anchors)).astype(np.int64)
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            ids, labels = batch.column(0).to_numpy()[order], batch.column(1).to_numpy()[order]
            rows = _matrix(batch.column(2))[order]
            width = max(rows.shape[1], anchors.shape[1])
            rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
            for at in range(0, len(ids), TILE_ROWS):
                tile = slice(at, at + TILE_ROWS)
                turned = np.ascontiguousarray(rows[tile].T)
                for first in range(0, len(firsts), TILE_ANCHORS):
                    some = edges[first : min(first + TILE_ANCHORS, len(firsts)) + 1]
                    left = np.pad(anchors[some[:-1]], ((0, 0), (0, width - anchors.shape[1])))
                    products = strassen(left, turned)
                    which = np.arange(some[0], some[-1])
                    scores = products[np.repeat(np.arange(len(some) - 1), np.diff(some))]
                    allowed = select({c: v[which, None] for c, v in columns.items()}, scores, ids[tile], labels[tile])
                    busy = np.flatnonzero(allowed.any(axis=1))
                    if len(busy):
                        found, valid = _first_of_rows(scores[busy], allowed[busy], size)
                        heaps.merge(which[busy], np.take_along_axis(scores[busy], found, 1), ids[tile][found], valid)
        row, column = np.nonzero(heaps.full)
        keys = [pa.array(v[row]) for c, v in columns.items() if c in ("anchor_id", "positive_id", "positive_score")]
        yield pa.RecordBatch.from_arrays(
            [*keys, pa.array(heaps.ids[row, column]), pa.array(heaps.scores[row, column])],
            [*(c for c in columns if c in ("anchor_id", "positive_id", "positive_score")), "id", "score"],
        )

    return search


def _best(rows: DataFrame, searches: DataFrame, by: list[str], size: int, select, folder: str) -> DataFrame:
    """The best ``size`` rows of every search; the searches go out in parts of bounded size, one pass over the rows each."""
    spark = rows.sparkSession
    facts = searches.agg(F.count("*"), F.max(F.size("vector"))).first()
    parts = -(-(facts[0] * (facts[1] or 0) * 8) // PART_BYTES) or 1
    schema = ", ".join(f"{c} long" for c in [*by, "id", "score"])
    for k in range(parts):
        part = searches.where(F.pmod(F.xxhash64("anchor_id"), F.lit(parts)) == k).toArrow().sort_by("anchor_id")
        shared = spark.sparkContext.broadcast(part)
        rows.mapInArrow(_search(shared, size, select), schema).write.parquet(f"{folder}/part={k}")
        shared.destroy()
    return top_per_group(spark.read.schema(schema).parquet(folder), by, [F.desc("score"), F.asc("id")], size)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: int = 256
) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same
    label, the best ``negatives`` rows of other labels whose score is between
    ``window`` percent of the positive's: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.

    ``rows`` and ``anchors`` have id (whole number), label and vector.  Scores are
    inner products of the components, each times ``scale`` and rounded down;
    higher ones come first, equal ones by smaller id.  Rows without an id, label
    or vector, with a null or infinite component, or so long that a score might
    leave 64 bits, take no part.  Shorter vectors count as filled up with zeros.
    A row is never its own positive.  Rows with the same id count as one, that
    with the smallest label and vector.  Empty tables give no rows; other columns
    do not matter.

    The work is anchors times rows, in tiles; neither side is held whole anywhere.
    """
    folder = fresh_folder(rows.sparkSession, "hard-negatives")

    def whole(table: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        table = table.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
        scaled = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
        length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + F.pow(F.abs(x.cast("double") * scale) + 1, 2.0))
        return table.where(length < 2.0**63).select(F.col("id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"))

    first = F.min(F.struct("label", "vector")).alias("row")
    rows = whole(rows)
    # Only ids that repeat are grouped, so that vectors of all others stay where they are.
    repeated = written(rows.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id"), f"{folder}/repeated")
    merged = rows.join(repeated, "id", "left_semi").groupBy("id").agg(first).select("id", "row.*")
    rows = written(rows.join(repeated, "id", "left_anti").unionByName(merged), f"{folder}/rows")
    chosen = whole(anchors).groupBy(F.col("id").alias("anchor_id")).agg(first).select("anchor_id", "row.*")
    chosen = written(chosen, f"{folder}/anchors")

    def same_label(search, scores, ids, labels):
        return (search["label"] == labels) & (search["anchor_id"] != ids)

    def near_miss(search, scores, ids, labels):
        return (search["label"] != labels) & (scores >= search["least"]) & (scores <= search["most"])

    found = _best(rows, chosen, ["anchor_id"], positives, same_label, f"{folder}/positives")
    low, high = window
    # Bounds on whole scores, by whole-number division of wide decimals: exact for every score.
    score = F.col("score").cast("decimal(20,0)")
    found = found.select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(score * low / 100).cast("long").alias("least"), F.floor(score * high / 100).cast("long").alias("most"),
    )
    searches = written(found.where("least <= most").join(chosen, "anchor_id"), f"{folder}/searches")
    keys = ["anchor_id", "positive_id", "positive_score"]
    return _best(rows, searches, keys, negatives, near_miss, f"{folder}/negatives").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, folder: str, every: int = 100) -> DataFrame:
    """Hard negatives of every hundredth embedding.  Every seventh label is set
    off by one first, so that near rows of other labels exist."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(rows, rows.where(F.col("id") % every == 0))
