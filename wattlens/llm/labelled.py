"""Labelled documents for training, and the rows held out from it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 4
HELD_OUT_FOLD = 2


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document's label may not be learnt from: one fold in four, by its id."""
    fold = F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % FOLDS
    return fold == HELD_OUT_FOLD


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most_per_class: int) -> DataFrame:
    """``(text, label)`` of at most ``most_per_class`` documents of each class, chosen by a
    hash of their ids; rows held out, unlabelled or with conflicting labels are left out."""
    usable = (labels.filter(~held_out()).groupBy("doc_id")
              .agg(F.min(label).alias("label"), F.max(label).alias("other"))
              .filter("doc_id IS NOT NULL AND label = other").select("doc_id", "label"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [usable.filter(F.col("label") == value).orderBy(*order).limit(most_per_class) for value in (0, 1)]
    # At most 2 * most_per_class rows of two numbers each.
    return (docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))


def class_share(labels: DataFrame, label: str) -> float:
    """The share of ones among the labels that may be learnt from, never quite 0 or 1."""
    share = labels.filter(~held_out()).agg(F.avg(label)).first()[0]
    return min(max(share if share is not None else 0.5, 1e-3), 1 - 1e-3)


def fit_line(margins: np.ndarray, labels: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the probability of label 1,
    with ones weighted to be as common as ``share``."""
    mean = labels.mean()
    weight = np.where(labels == 1, share / max(mean, 1e-9), (1 - share) / max(1 - mean, 1e-9))
    x = np.column_stack([margins, np.ones(len(margins))])
    ridge, line = 1e-2, np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2)
        step = np.linalg.solve(curvature, x.T @ (weight * (labels - p)) - ridge * line)
        line += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(line[0]), 0.0), float(line[1])
