"""Toxicity of whole texts by how well two dictionaries compress them.

Two zstandard dictionaries of equal size end in the same ordinary prose and
differ in front: one holds the words that toxic texts use far more often than
ordinary ones, the other more ordinary prose.  A text is cut into windows of a few words, and
each is compressed with both: bytes saved by the toxic dictionary point to toxic wording.
How many bytes count, and how many such windows a text may have, is calibrated
on labelled texts that the dictionaries were not made from.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.llm.learning import fold, labelled_sample

#: Labelled texts of each class to learn from.
TEXTS_PER_LABEL = 4000
#: Bytes after which a window of whole words ends, and bytes of prose that both dictionaries share.
WINDOW_BYTES, SHARED_BYTES = 40, 32768
#: A telling word stands in this share of toxic texts at least, and so many times (as a logarithm) more often than in others.
LEAST_SHARE, LEAST_ODDS = 0.03, 3.5

_LOWER = bytes.maketrans(bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B)))
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_PARAMETERS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=17, hash_log=16, chain_log=16, search_log=5, target_length=64,
    write_content_size=False, write_checksum=False, write_dict_id=False,
)


def windows(text: bytes) -> list[bytes]:
    """The text lower-cased and cut after the first word that fills each window, with single spaces."""
    text = b" ".join(text.translate(_LOWER).split())
    out, first = [], 0
    while len(text) - first > WINDOW_BYTES:
        last = text.find(b" ", first + WINDOW_BYTES)
        if last < 0:
            break
        out.append(b" " + text[first:last] + b" ")
        first = last + 1
    if first < len(text):
        out.append(b" " + text[first:] + b" ")
    return out


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class ToxicityModel:
    """Both dictionaries and the calibration; ``None`` weights mean that one of the classes was missing."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes]):
        self.weights = None
        half = len(toxic) // 2, len(ordinary) // 2
        if not half[0] or not half[1]:
            return
        telling = self._telling_words(toxic[: half[0]], ordinary[: half[1]])
        front = b"".join(b" " + w + b" " for w in reversed(telling))
        prose = b" ".join(b" ".join(windows(t)) for t in ordinary[:200])
        self.shared = prose[:SHARED_BYTES]
        self.fronts = [front, prose[SHARED_BYTES : SHARED_BYTES + len(front)]]
        features = np.array([self.features(t) for t in toxic[half[0] :] + ordinary[half[1] :]])
        truth = np.repeat([1.0, 0.0], [len(toxic) - half[0], len(ordinary) - half[1]])
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-9
        self.weights = self._calibrate((features - self.mean) / self.spread, truth)

    @staticmethod
    def _telling_words(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
        """The most telling words first."""
        seen = [Counter(w for t in texts for w in set(_WORD.findall(t.translate(_LOWER)))) for texts in (toxic, ordinary)]
        odds = {
            w: math.log((n + 0.1) / (len(toxic) + 0.2) * (len(ordinary) + 0.2) / (seen[1][w] + 0.1))
            for w, n in seen[0].items() if n >= max(2, LEAST_SHARE * len(toxic))
        }
        return sorted((w for w, o in odds.items() if o > LEAST_ODDS), key=lambda w: (-odds[w] * seen[0][w], w))

    def _compressors(self):
        if not hasattr(self, "_pair"):
            self._pair = [zstandard.ZstdCompressor(dict_data=_dictionary(f + self.shared), compression_params=_PARAMETERS) for f in self.fronts]
        return self._pair

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_pair"}

    def features(self, text: bytes) -> list[float]:
        """Mean and greatest number of bytes that the toxic dictionary saves in
        a window, and the shares of windows in which it saves 2 to 5 bytes."""
        toxic, ordinary = (c.compress for c in self._compressors())
        saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows(text)] or [0])
        return [saved.mean(), min(saved.max(), 8), *[float(np.sqrt(np.mean(saved >= k))) for k in (2, 3, 4, 5)]]

    @staticmethod
    def _calibrate(features: np.ndarray, truth: np.ndarray) -> np.ndarray:
        """Logistic regression by Newton's steps, slightly drawn towards zero."""
        x = np.column_stack([np.ones(len(features)), features])
        weights = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (truth - p) - weights
            weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
        return weights

    def score(self, text: bytes) -> float:
        if self.weights is None:
            return 0.0
        value = self.weights[0] + (np.array(self.features(text)) - self.mean) / self.spread @ self.weights[1:]
        return float(1 / (1 + math.exp(-max(-30.0, min(30.0, value)))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL) -> ToxicityModel:
    """A model learned from up to ``texts_per_label`` texts of label 1 and of label 0.
    A score of 0.5 is even odds in that sample, where toxic texts are more frequent than in the table.
    ``labels``: doc_id and label of the rows that may be learned from."""
    rows = labelled_sample(docs, labels.where("label in (0, 1)"), texts_per_label).collect()
    rows.sort(key=lambda r: hash_order(r.text))
    return ToxicityModel(*[[r.text.encode() for r in rows if r.label == label] for label in (1, 0)])


def hash_order(text: str) -> int:
    """A shuffled order that is the same in every run."""
    import zlib

    return zlib.crc32(text.encode())


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and score (0 to 1, higher: more likely toxic) of every row's whole text.

    Null texts are scored as empty ones, which save nothing.  Without labelled
    texts of both classes every score is 0.  Repeated rows are scored one by
    one; other columns do not matter."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score((t or "").encode()) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_column)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold("doc_id", 5) != 0)
    model = learn_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    scores = toxicity_scores(docs, model)
    return scores.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
