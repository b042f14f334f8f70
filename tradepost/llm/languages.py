"""Language of whole texts by bit-sliced Bloom filters of n-grams.

One table serves all languages: each slot holds bit masks with a bit per
language, one mask for every 64 of them, and an n-gram's languages are the masks of its three slots joined by
AND.  A text's score for a language is the share of its n-grams that the
language knows, less what false positives of the filter would give by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.llm.learning import fold, labelled_sample
from tradepost.llm.text_bytes import LOWER, WORD, flat, mix, runs
from tradepost.llm.worker_memory import freeing

#: Bytes in an n-gram, slots per n-gram, and slots in the table.
GRAM, HASHES, SLOTS = 5, 3, 1 << 20
#: Most frequent n-grams that a language's filter holds, and texts per language to learn from.
GRAMS_PER_LANGUAGE = 1 << 15
TEXTS_PER_LANGUAGE = 1500
#: A language holds an n-gram if it uses it at least so often as any other language does, as a ratio.
LEAST_RATE = 0.1
UNDETERMINED = "und"

_PLAIN = np.where(WORD, LOWER, 0x20).astype(np.uint8)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts as numbers, lower-cased and with every mark as a
    space, and where each text's begin.  Runs of marks alone are left out."""
    data, offsets = flat(texts)
    data = _PLAIN[data].astype(np.uint64)
    if len(data) < GRAM:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    found = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        found = (found << np.uint64(8)) | data[k : len(data) - GRAM + 1 + k]
    inside = found != int.from_bytes(b" " * GRAM, "big")
    for back in range(1, GRAM):
        cut = offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(inside))]] = False
    at = np.flatnonzero(inside)
    return found[at], np.searchsorted(at, offsets)


def _slots(codes: np.ndarray) -> Iterator[np.ndarray]:
    hashed = mix(codes)
    for k in range(HASHES):
        yield ((hashed >> np.uint64(20 * k)) & np.uint64(SLOTS - 1)).astype(np.int64)


def too_short(texts: pa.Array) -> np.ndarray:
    """Whether each text is shorter than an n-gram."""
    return np.diff(flat(texts)[1]) < GRAM


class LanguageFilters:
    """The filters of any number of languages."""

    def __init__(self, samples: dict[str, pa.Array], per_language: int = GRAMS_PER_LANGUAGE):
        self.names = sorted(samples)
        kind = np.min_scalar_type((1 << min(64, max(1, len(samples)))) - 1)
        self.masks = [np.zeros(SLOTS, kind) for _ in range(0, len(samples), 64)]
        self.chance = np.zeros(len(self.names))
        frequent = []
        for name in self.names:
            codes, counts = np.unique(grams(samples[name])[0], return_counts=True)
            order = np.sort(np.lexsort((codes, -counts))[:per_language])
            frequent.append((codes[order], counts[order] / max(1, counts.sum())))
        for k in range(len(self.names)):
            often, rate = frequent[k]
            # Stray passages in other languages do not make an n-gram the language's own.
            for codes, rates in frequent:
                at = np.minimum(np.searchsorted(codes, often), max(0, len(codes) - 1))
                own = (codes[at] != often) | (rate >= LEAST_RATE * rates[at]) if len(codes) else np.ones(len(often), bool)
                often, rate = often[own], rate[own]
            masks, one = self.masks[k // 64], kind.type(1 << k % 64)
            for slots in _slots(often):
                masks[slots] |= one
            self.chance[k] = np.mean((masks & one) != 0) ** HASHES

    def shares(self, texts: pa.Array) -> np.ndarray:
        """A row per text: the corrected share of its n-grams that each language knows."""
        codes, starts = grams(texts)
        slots = list(_slots(codes))
        sizes = np.maximum(np.diff(starts), 1)
        out = np.empty((len(texts), len(self.names)))
        for k in range(len(self.names)):
            if k % 64 == 0:
                masks = self.masks[k // 64]
                known = masks[slots[0]]
                for more in slots[1:]:
                    known &= masks[more]
            total = np.append(0, np.cumsum((known >> known.dtype.type(k % 64)) & known.dtype.type(1), dtype=np.int64))
            share = (total[starts[1:]] - total[starts[:-1]]) / sizes
            out[:, k] = np.clip((share - self.chance[k]) / (1 - self.chance[k]), 0, 1)
        return out


def learn_languages(docs: DataFrame, labels: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilters:
    """Filters learned from up to ``texts_per_language`` texts of each label.
    ``labels``: doc_id and label of the rows that may be learned from."""
    rows = labelled_sample(docs, labels, texts_per_language).toArrow()
    names = pc.unique(rows["label"]).to_pylist()
    return LanguageFilters({n: rows.filter(pc.equal(rows["label"], n))["text"].combine_chunks() for n in names})


def identify_languages(
    docs: DataFrame, filters: LanguageFilters, id_column: str = "doc_id", text_column: str = "text", keep_text: bool = False
) -> DataFrame:
    """``id_column`` (of any type, a struct of several columns too), lang_pred
    and score (0 to 1) of every row's whole text; with ``keep_text`` the text too.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text when nothing was learned.  Equal shares give the first language by
    name, so a text whose n-grams no language knows has score 0; one too short
    for an n-gram has the score of a guess.  Repeated rows are judged one by
    one; other columns do not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.names, UNDETERMINED], object)
        for batch in batches:
            for first, last in runs(batch.column(1)):
                part = batch.slice(first, last - first)
                letters = pc.fill_null(pc.match_substring_regex(part.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best, score = np.full(len(part), len(known.names)), np.zeros(len(part))
                if known.names:
                    shares = known.shares(part.column(1))
                    best = np.where(letters, shares.argmax(axis=1), best)
                    score = np.where(letters, shares.max(axis=1), 0.0)
                    score[letters & too_short(part.column(1))] = 1 / len(known.names)
                columns = [part.column(0), pa.array(names[best], pa.string()), pa.array(score), part.column(1)]
                yield pa.RecordBatch.from_arrays(columns[: len(schema)], schema.names)

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = rows.select("id").schema.add("lang_pred", "string").add("score", "double")
    if keep_text:
        schema = schema.add("text", "string")
    return rows.mapInArrow(freeing(identify), schema).withColumnsRenamed({"id": id_column, "text": text_column})


def language_labels(docs: DataFrame) -> DataFrame:
    """The language labels to learn from: a quarter of all documents is held out."""
    return docs.where(fold("doc_id", 4) != 2).select("doc_id", F.col("lang").alias("label"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, learn_languages(docs, language_labels(docs)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
