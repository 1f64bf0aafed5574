"""Text quality classifier: logistic regression on hashed word n-grams.

The model is trained with follow-the-regularised-leader updates (FTRL-Proximal,
one rate for each coordinate) on a bounded sample of labelled documents, and
applied to whole texts as a sparse dot product. Words are runs of letters and
digits or runs of other signs; a word that repeats the one before it becomes a
word of its own, so that stuttering texts look alike in any language.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import some_rows

BUCKETS = 1 << 18
TRAINING_ROWS = 8_000  # labelled documents that a model is fitted on, about
THRESHOLD = 0.7
SCALE = 16.0  # of the features, which are shares of a text's n-grams
WORDS = re.compile(r"\w+|[^\w\s]+").findall
REPEATED = 0x9E3779B9  # stands for a word equal to the one before it
REMEMBERED_WORDS = 500_000


class WordCodes(dict):
    """32-bit codes of words, remembered up to a limit."""

    def __missing__(self, word: str) -> int:
        code = zlib.crc32(word.encode("utf-8", "surrogatepass"))
        if len(self) < REMEMBERED_WORDS:
            self[word] = code
        return code


def buckets(text: str, codes: WordCodes) -> np.ndarray:
    """Hash buckets of all words and word pairs of a text, repeats included."""
    words = np.fromiter(map(codes.__getitem__, WORDS(text)), np.uint64)
    words[1:][words[1:] == words[:-1]] = REPEATED
    both = np.concatenate([words * np.uint64(0x9E3779B97F4A7C15),
                           (words[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (words[1:] * np.uint64(0x165667B19E3779F9))])
    return ((both ^ (both >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)).astype(np.int32)


@dataclass
class QualityModel:
    """Weights of all buckets and a bias. The score of a text is its chance of label 1."""

    weights: np.ndarray
    bias: float

    def score(self, text: str, codes: WordCodes) -> float:
        found = buckets(text, codes)
        dot = float(self.weights[found].sum(dtype=np.float64)) * SCALE / max(len(found), 1)
        return float(1 / (1 + np.exp(-np.clip(dot + self.bias, -30, 30))))


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 3, alpha: float = 0.3,
        beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
    """FTRL-Proximal over examples of (buckets, values, label), in the given order."""
    z, n, bias_z, bias_n = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0

    def weight(z, n):
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    def bias():
        return -bias_z / ((beta + bias_n ** 0.5) / alpha)

    for _ in range(epochs):
        for at, x, label in examples:
            w, b = weight(z[at], n[at]), bias()
            error = 1 / (1 + np.exp(-np.clip(w @ x + b, -30, 30))) - label
            g = error * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
            bias_z += error - ((bias_n + error ** 2) ** 0.5 - bias_n ** 0.5) / alpha * b
            bias_n += error ** 2
    return QualityModel(weight(z, n).astype(np.float32), float(bias()))


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in batches:
        for text, label in zip(batch.column(0), batch.column(1)):
            at, count = np.unique(buckets(text.as_py() or "", codes), return_counts=True)
            x = (count * SCALE / max(count.sum(), 1)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([at.tobytes()]), pa.array([x.tobytes()]),
                                              pa.array([label.as_py()], pa.int32())], ["at", "x", "label"])


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [(np.frombuffer(r["at"], np.int32), np.frombuffer(r["x"], np.float32), r["label"])
                for batch in batches for r in batch.to_pylist()]
    model = fit(examples)
    at = np.flatnonzero(model.weights)
    yield pa.RecordBatch.from_arrays([pa.array([at.astype(np.int32).tobytes()]),
                                      pa.array([model.weights[at].tobytes()]), pa.array([model.bias])],
                                     ["at", "weights", "bias"])


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit a model on ``docs`` (doc_id, text) as ``labels`` (doc_id, quality 0 or 1) marks them.

    About ``rows`` of the labels are used, chosen by a hash of their id. Labels without
    an id or other than 0 and 1 are ignored. Without any example the model gives every
    text 0.5.
    """
    usable = (labels.select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("int").alias("label"))
              .where("labelled_id IS NOT NULL AND label IN (0, 1)").distinct())
    chosen = F.broadcast(some_rows(usable, rows, "labelled_id"))
    model = (docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id"))
             .select("text", "label").mapInArrow(_featurize, "at binary, x binary, label int")
             .withColumn("order", F.xxhash64("at", "label")).repartition(1).sortWithinPartitions("order").drop("order")
             .mapInArrow(_train, "at binary, weights binary, bias double").first())
    weights = np.zeros(BUCKETS, np.float32)
    if model is None:
        return QualityModel(weights, 0.0)
    weights[np.frombuffer(model["at"], np.int32)] = np.frombuffer(model["weights"], np.float32)
    return QualityModel(weights, model["bias"])


def _score(model: QualityModel):
    """Column function: the model's score of a text column."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codes = WordCodes()
        for batch in texts:
            yield pd.Series([model.score(text or "", codes) for text in batch], dtype="float64")

    return score


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, score, predicted (1 from ``threshold`` on) for every row of ``docs``.

    Only the text counts. A null text is scored like an empty one, by the bias alone.
    """
    return (docs.select("doc_id", _score(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_low_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows that score below ``threshold``."""
    return docs.where(_score(model)(docs["text"]) >= threshold)
