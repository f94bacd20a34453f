"""Document quality from random-indexing word vectors and a small network.

Every word and every run of marks has a sparse random index vector, which its
hash determines.  The vector of a word is the sum of the index vectors of its
neighbours in a bounded sample of labelled texts.  A document is the mean of
the vectors of its words; a two-layer network turns it into a score, and a
temperature found on a held-back part of the sample calibrates that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.llm import textarrays
from reviewkit.llm.labelled import Adam, Sample, best_temperature

DIMS = 32
NEIGHBOURS = 2
LEAST_TEXTS = 5
HIDDEN = 16
REPEAT_SPAN = 8
REPEATED = 0x52E9EA7ED52E9EA7   # stands for the hash of every repeated word
AVERAGE_WORDS = 10              # weight of the average document in the input of the network
SAMPLE_ROWS = 4_000


@dataclass
class QualityModel:
    """Word vectors with their lookup, network weights, scaling of its input, and temperature."""

    words: textarrays.Lookup
    vectors: np.ndarray
    weights: dict[str, np.ndarray]
    centre: np.ndarray
    scale: np.ndarray
    temperature: float = 1.0


def document_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, word hashes, bounds per text) for runs of texts.

    A word that ends a pair seen up to ``REPEAT_SPAN`` words earlier in its text
    counts as one and the same word, whatever it is, so that repetition has a vector.
    """
    for piece in textarrays.pieces(texts):
        found = textarrays.tokens(piece, textarrays.WORDS_AND_MARKS)
        h = found.hashes
        text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
        pairs = h.copy()
        pairs[1:] += np.where(text[1:] == text[:-1], textarrays.mix(h[:-1]), np.uint64(0))
        repeated = np.zeros(len(h), bool)
        for gap in range(1, REPEAT_SPAN + 1):
            repeated[gap:] |= (pairs[gap:] == pairs[:-gap]) & (text[gap:] == text[:-gap])
        yield piece.first, np.where(repeated, np.uint64(REPEATED), h), found.bounds


def index_vectors(hashes: np.ndarray) -> np.ndarray:
    """Sparse random vectors: two entries of 1 and two of -1, at places taken from the hash."""
    out = np.zeros((len(hashes), DIMS), np.float32)
    rows = np.arange(len(hashes))
    for k in range(4):
        place = (hashes >> np.uint64(11 + 9 * k)) % np.uint64(DIMS)
        out[rows, place.astype(np.int64)] += 1 if k % 2 else -1
    return out


def word_vectors(texts: pa.Array) -> tuple[textarrays.Lookup, np.ndarray]:
    """Vectors of the words that occur in enough ``texts``, and a last one for all others."""
    seen = [(hashes, bounds) for _, hashes, bounds in document_words(texts)]
    once = [np.unique(h[a:b]) for h, bounds in seen for a, b in zip(bounds[:-1], bounds[1:])]
    every, counts = np.unique(np.concatenate(once or [np.zeros(0, np.uint64)]), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    words = textarrays.Lookup(every[order[counts[order] >= LEAST_TEXTS]])
    total = np.zeros((len(words.keys), DIMS))
    for hashes, bounds in seen:
        at, own = words.find(hashes), index_vectors(hashes)
        text = np.searchsorted(bounds, np.arange(len(hashes)), "right")
        for gap in range(1, NEIGHBOURS + 1):
            same = np.flatnonzero(text[gap:] == text[:-gap])
            for here, there in ((same, same + gap), (same + gap, same)):
                order = np.argsort(at[here], kind="stable")
                sorted_at = at[here][order]
                first = np.flatnonzero(np.diff(sorted_at, prepend=-1))
                if len(first):
                    total[sorted_at[first]] += np.add.reduceat(own[there[order]], first, axis=0)
    total += index_vectors(words.keys)
    return words, (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def document_vectors(texts: pa.Array, words: textarrays.Lookup, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, mean word vector, number of words) for runs of texts; zeros for a text without words."""
    for first, hashes, bounds in document_words(texts):
        total, count = textarrays.sums(vectors[words.find(hashes)], bounds), np.diff(bounds)[:, None]
        yield first, total / np.maximum(count, 1), count


def _scaled(mean: np.ndarray, count: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Input of the network: the fewer words a document has, the nearer the average document."""
    return (mean - centre) / scale * (count / (count + AVERAGE_WORDS))


def _logits(w: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ w["first"] + w["first_bias"])
    return hidden, hidden @ w["second"] + w["second_bias"]


def fit(sample: Sample, seed: int = 5, epochs: int = 40) -> QualityModel:
    """Fit a model to labels 0 and 1; one text in five calibrates it."""
    words, vectors = word_vectors(sample.texts)
    found = list(document_vectors(sample.texts, words, vectors))
    x = np.concatenate([v for _, v, _ in found] or [np.zeros((0, DIMS))])
    count = np.concatenate([n for _, _, n in found] or [np.zeros((0, 1))])
    y = np.array(sample.labels, float)
    rng = np.random.default_rng(seed)
    held = rng.random(len(y)) < 0.2
    learn = np.flatnonzero(~held) if not held.all() else np.arange(len(y))
    centre = x[learn].mean(axis=0) if len(learn) else np.zeros(DIMS)
    scale = x[learn].std(axis=0) + 1e-3 if len(learn) else np.ones(DIMS)
    x = _scaled(x, count, centre, scale)
    w = {"first": rng.normal(0, DIMS ** -0.5, (DIMS, HIDDEN)), "first_bias": np.zeros(HIDDEN),
         "second": rng.normal(0, HIDDEN ** -0.5, HIDDEN), "second_bias": np.zeros(1)}
    adam = Adam(w, 0.01)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(learn), max(1, len(learn) // 64)):
            if not len(rows):
                continue
            hidden, z = _logits(w, x[rows])
            g = (1 / (1 + np.exp(-z)) - y[rows]) * sample.weights[rows] / len(rows)
            back = np.outer(g, w["second"]) * (1 - hidden ** 2)
            adam.step({"first": x[rows].T @ back + 1e-4 * w["first"], "first_bias": back.sum(axis=0),
                       "second": hidden.T @ g + 1e-4 * w["second"], "second_bias": g.sum(keepdims=True)})
    model = QualityModel(words, vectors, w, centre, scale)
    check = np.flatnonzero(held)
    if len(set(y[check])) == 2:
        z = _logits(w, x[check])[1]
        model.temperature = best_temperature(np.column_stack([0 * z, z]), y[check].astype(int), sample.weights[check])
    return model


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, x, count in document_vectors(batch.column(1), model.words, model.vectors):
            z = _logits(model.weights, _scaled(x, count, model.centre, model.scale))[1]
            score = 1 / (1 + np.exp(-np.clip(z / model.temperature, -40, 40)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(x)), pa.array(score)],
                                             [batch.schema.names[0], "score"])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: the calibrated probability of label 1.

    Null and empty texts are scored as documents without words.  Rows with
    null or repeated ids are scored like any other; other columns are ignored.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return rows.mapInArrow(partial(_score, model=model), f"`{id_col}` {kind}, score double")
