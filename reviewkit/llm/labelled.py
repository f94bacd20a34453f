"""Bounded samples of labelled documents for fitting classifiers.

Only the sample reaches the driver.  Its bounds are parameters: rows of each
label, rows in all, and the length of a text.  Counts of labels, which set the
weights of the sample, cover every labelled row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SAMPLE_ROWS = 8_000
SAMPLE_CHARS = 40_000


@dataclass
class Sample:
    """Texts with their labels, and weights that restore the shares of the labels."""

    texts: pa.Array
    labels: list
    weights: np.ndarray


def fold(id_col: str | Column, folds: int) -> Column:
    """Fold of a row: crc32 of its id, written as text, modulo ``folds``; null for a null id."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % folds).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS,
                    chars: int = SAMPLE_CHARS) -> Sample:
    """A sample of ``docs`` (id, text) that ``labels`` (id, label) names.

    Labels take turns, so a rare one is not drowned; within a label the order
    is that of a hash of the id.  At most ``rows`` ids are chosen, and texts of
    over ``chars`` characters are not learned from.  Null ids, labels and texts
    are left out, and a repeated id counts once, with its smallest label and text.
    """
    labels = (labels.where("id is not null and label is not null")
              .groupBy("id").agg(F.min("label").alias("label")))
    counts = labels.groupBy("label").count()
    shares = {r["label"]: r["count"] for r in counts.collect()}
    # Hashes spread evenly, so the first ``rows`` of a label have, but for luck, less than twice their share.
    place = F.xxhash64("id") / float(1 << 64) + 0.5
    first = labels.join(counts, "label").where(place <= F.lit(2.0 * rows) / F.col("count"))
    turn = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    chosen = (first.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= rows)
              .orderBy("turn", "label").limit(rows).select("id", "label"))
    found = (docs.where(F.length("text") <= chars).join(F.broadcast(chosen), "id")
             .groupBy("id", "label").agg(F.min("text").alias("text")).toArrow().sort_by("id"))
    kept = found.column("label").to_pylist()
    total = sum(shares.values())
    weights = np.array([shares[x] / total * len(kept) / kept.count(x) for x in shares if x in kept] or [1.0])
    by_label = dict(zip([x for x in shares if x in kept], weights))
    return Sample(found.column("text").combine_chunks(), kept, np.array([by_label[x] for x in kept]))


def best_temperature(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> float:
    """Divisor of ``logits`` (rows by classes) that makes held-out labels likeliest."""
    if not len(labels):
        return 1.0
    weights = np.ones(len(labels)) if weights is None else weights

    def loss(t: float) -> float:
        z = logits / t
        z = z - z.max(axis=1, keepdims=True)
        return float(np.sum(weights * (np.log(np.exp(z).sum(axis=1)) - z[np.arange(len(labels)), labels])))

    return min(np.geomspace(0.25, 8, 41), key=loss)


class Adam:
    """Adam steps for a dictionary of arrays, which are changed in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float) -> None:
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            mean = self.mean[k] / (1 - 0.9 ** self.steps)
            square = self.square[k] / (1 - 0.999 ** self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
