"""Quality of whole texts from their statistics, by a regularised quadratic discriminant.

Each text becomes a short vector: how long and varied its words are, how much of it is
letters, capitals, digits or marks, how often words and lines recur and how far it can be
compressed.  Each class is a normal distribution with a covariance drawn towards the one
of both classes and towards its own diagonal.  The score is the difference of the two log
densities, read off Mahalanobis distances, put on a scale of probability.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wattlens.llm.batches import map_batches
from wattlens.llm.labelled import class_share, fit_line, held_out, training_sample

TEXTS_PER_CLASS = 20_000     # labelled texts to learn from, at most, of each class
POOLED, DIAGONAL = 0.1, 0.05  # shrinkage towards the common covariance and the diagonal
_KINDS = ["letters", "capitals", "digits", "stops", "marks", "spaces"]
N_STATISTICS = 6 + len(_KINDS)


def _byte_kinds() -> np.ndarray:
    """Which kinds each byte is of; bytes of characters beyond ASCII count as letters."""
    kinds = np.zeros((256, len(_KINDS)))
    for byte in range(256):
        letter = chr(byte)
        if byte > 127 or letter.isalpha():
            kinds[byte, 0] = 1
            kinds[byte, 1] = byte < 128 and letter.isupper()
        elif letter.isdigit():
            kinds[byte, 2] = 1
        elif letter in ".,;:'\"-":
            kinds[byte, 3] = 1
        elif letter.isspace():
            kinds[byte, 5] = 1
        else:
            kinds[byte, 4] = 1
    return kinds


_BYTE_KINDS = _byte_kinds()


def statistics(text: str | None) -> np.ndarray:
    """The statistics of one text, on scales on which they spread evenly."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.splitlines()
    size, n = max(len(data), 1), max(len(words), 1)
    kinds = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _BYTE_KINDS
    distinct = len(set(words))
    repeats = sum(map(eq, words, words[1:]))
    packed = len(zlib.compress(data, 1))
    return np.concatenate((
        np.log([n + 1, (size - kinds[5] + 1) / n, (packed + 10) / (size + 10)]),
        # How often words come back, against what a text of this length has anyway.
        [np.log((distinct + 1) / (n + 1)), np.log((repeats + 0.5) / (n + 1)),
         np.log((len(set(lines)) + 1) / (len(lines) + 1))],
        np.log((kinds + 0.5) / (size + 1))))


@dataclass
class QualityModel:
    """Per class: mean, inverse Cholesky factor of the covariance and its log determinant."""

    centre: np.ndarray
    spread: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    log_determinants: list[float]
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Log density under class 1 less that under class 0, for each row of statistics."""
        if not self.means:
            return np.zeros(len(x))
        z = (x - self.centre) / self.spread
        distance = [(((z - mean) @ factor.T) ** 2).sum(axis=1) + log_determinant
                    for mean, factor, log_determinant in zip(self.means, self.factors, self.log_determinants)]
        return (distance[0] - distance[1]) / 2


def _fit(x: np.ndarray, labels: np.ndarray, share: float) -> QualityModel:
    base = QualityModel(np.zeros(x.shape[1]), np.ones(x.shape[1]), [], [], [], 0.0, float(np.log(share / (1 - share))))
    if min((labels == 0).sum(), (labels == 1).sum()) < 2:
        return base
    model = QualityModel(x.mean(axis=0), x.std(axis=0) + 1e-6, [], [], [])
    z = (x - model.centre) / model.spread
    within = [np.cov(z[labels == k].T) for k in (0, 1)]
    pooled = (within[0] + within[1]) / 2
    for k in (0, 1):
        # A class with few examples leans more on what both have in common.
        few = z.shape[1] / (z.shape[1] + (labels == k).sum())
        lean = max(POOLED, few)
        covariance = (1 - lean) * within[k] + lean * pooled
        covariance = (1 - DIAGONAL) * covariance + DIAGONAL * np.diag(np.diag(covariance)) + 1e-3 * np.eye(len(covariance))
        lower = np.linalg.cholesky(covariance)
        model.means.append(z[labels == k].mean(axis=0))
        model.factors.append(np.linalg.inv(lower))
        model.log_determinants.append(2 * float(np.log(np.diag(lower)).sum()))
    model.slope, model.shift = fit_line(model.margins(x), labels, share)
    return model


def with_statistics(texts: DataFrame) -> DataFrame:
    """``texts`` with an array of statistics in place of the last column, the text."""
    *kept, _ = texts.schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = [statistics(text) for text in batch.column(len(kept)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(values, pa.list_(pa.float64()))],
                                                 [*(f.name for f in kept), "statistics"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "statistics array<double>"])
    return map_batches(texts, run, schema)


def train_quality(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> QualityModel:
    """Learn from at most ``texts_per_class`` labelled texts of each class.

    Only their statistics reach the driver.  Where a class has fewer than two texts, every
    text gets the share of ones among the labels as its probability.
    """
    sample = training_sample(docs, labels, "quality", texts_per_class)
    rows = with_statistics(sample.select("label", "text")).toPandas()
    x = np.array(rows["statistics"].tolist(), float).reshape(-1, N_STATISTICS)
    return _fit(x, rows["label"].to_numpy(int), class_share(labels, "quality"))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    Only the text decides the score; null texts score as empty ones.  Repeated rows are
    scored each, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                margins = model.margins(np.array([statistics(text) for text in batch.column(1).to_pylist()]))
                line = np.clip(model.slope * margins + model.shift, -30, 30)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-line)))],
                                                 ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, score double")
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
