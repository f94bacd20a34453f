"""Language identification by averaged hashed subword embeddings.

Every run of a few bytes of a text, letters alone, is hashed to an embedding;
their mean goes through a linear softmax.  Embeddings and softmax are fitted
by stochastic gradient descent on a bounded sample of labelled texts.  On a
part of the sample that was held back, a temperature calibrates the
probabilities and a limit is set below which a text is rejected.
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
from reviewkit.llm.labelled import Sample, best_temperature

GRAMS = (3, 4)
BUCKET_BITS = 15
DIMS = 8
EPOCHS = 6
SAMPLE_ROWS = 4_000
REJECTED_SHARE = 0.001   # of rightly identified texts that calibration may reject
UNKNOWN = "und"

_LETTERS_ONLY = textarrays._LOWER.copy()
_LETTERS_ONLY[:97] = _LETTERS_ONLY[123:128] = 32
_LETTERS_ONLY[65:91] = np.arange(97, 123)


@dataclass
class LanguageModel:
    """Embeddings of hashed subwords, the last of which is zero, softmax weights, temperature and rejection limit."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    limit: float = 0.0


def _buckets(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """For each subword length, the bucket of the subword at every byte; the last one where it would pass the end of its text."""
    data = _LETTERS_ONLY[data]
    found = []
    for i, n in enumerate(GRAMS):
        at = (textarrays.gram_hashes(data, n) >> np.uint32(32 - BUCKET_BITS)) + np.uint32(i << BUCKET_BITS)
        for k in range(1, n):
            at[ends[ends >= k] - k] = len(GRAMS) << BUCKET_BITS
        found.append(at)
    return found


def mean_embeddings(texts: pa.Array, embeddings: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, mean subword embedding of each text) for runs of texts."""
    for piece in textarrays.pieces(texts):
        total = sum(textarrays.sums(embeddings[at], piece.bounds) for at in _buckets(piece.raw, piece.bounds[1:]))
        yield piece.first, total / np.maximum(np.diff(piece.bounds), 1)[:, None] / len(GRAMS)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(sample: Sample, seed: int = 11, epochs: int = EPOCHS) -> LanguageModel:
    """Fit a model; one text in five calibrates it.  Without any text, every text is unknown."""
    languages = sorted(set(sample.labels))
    rng = np.random.default_rng(seed)
    embeddings = np.append(rng.normal(0, 0.1, (len(GRAMS) << BUCKET_BITS, DIMS)), np.zeros((1, DIMS)), axis=0)
    model = LanguageModel(languages, embeddings.astype(np.float32),
                          np.zeros((len(languages), DIMS)), np.zeros(len(languages)))
    if not languages:
        return model
    labels = np.array([languages.index(x) for x in sample.labels])
    texts = []
    for piece in textarrays.pieces(sample.texts):
        for at in zip(piece.bounds[:-1], piece.bounds[1:]):
            texts.append(piece.raw[at[0]:at[1]].copy())
    held = rng.random(len(texts)) < 0.2
    learn = np.flatnonzero(~held) if not held.all() else np.arange(len(texts))
    steps, done = epochs * len(learn), 0
    for _ in range(epochs):
        for i in rng.permutation(learn):
            done += 1
            data = texts[i]
            if len(data) > 400:  # another passage in each epoch, so that short texts are learned as well
                size = int(rng.integers(40, 400))
                start = int(rng.integers(0, len(data) - size))
                data = data[start:start + size]
            if not len(data):
                continue
            at = np.concatenate(_buckets(data, np.array([len(data)])))
            pooled = model.embeddings[at].mean(axis=0)
            gradient = _softmax(model.weights @ pooled + model.bias)
            gradient[labels[i]] -= 1
            rate = 0.5 * (1 - done / (steps + 1))
            back = gradient @ model.weights
            model.weights -= rate * np.outer(gradient, pooled)
            model.bias -= 0.02 * rate * gradient
            np.subtract.at(model.embeddings, at, (rate * back * 20 / len(at)).astype(np.float32))
            model.embeddings[-1] = 0
    check = np.flatnonzero(held) if held.any() else learn
    pooled = np.concatenate([v for _, v in mean_embeddings(sample.texts, model.embeddings)])[check]
    logits = pooled @ model.weights.T + model.bias
    model.temperature = best_temperature(logits, labels[check])
    sure = _softmax(logits / model.temperature)
    right = sure.argmax(axis=1) == labels[check]
    if right.any():
        model.limit = float(min(0.5, np.quantile(sure.max(axis=1)[right], REJECTED_SHARE)))
    return model


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    """Rows (..., has_letter, text) with the text replaced by (lang_pred, score, accepted)."""
    names = np.array([*model.languages, UNKNOWN], object)
    for batch in batches:
        for first, pooled in mean_embeddings(batch.column(batch.num_columns - 1), model.embeddings):
            part = batch.slice(first, len(pooled))
            letters = part.column(batch.num_columns - 2).to_numpy(zero_copy_only=False).astype(bool)
            if model.languages:
                sure = _softmax((pooled @ model.weights.T + model.bias) / model.temperature)
                best, score = sure.argmax(axis=1), sure.max(axis=1)
            else:
                letters[:] = False
                best, score = np.zeros(len(pooled), int), np.zeros(len(pooled))
            best, score = np.where(letters, best, len(model.languages)), np.where(letters, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-2], pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(letters & (score >= model.limit))],
                [*batch.schema.names[:-2], "lang_pred", "score", "accepted"])


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, and lang_pred, score and accepted.

    ``score`` is the calibrated probability of ``lang_pred``.  A text that is
    null or has no letter is ``und`` with score 0 and is rejected, as is one
    whose score is below the model's limit.  Rows with null or repeated ids are
    scored like any other.
    """
    text = F.col(text_col).cast("string")
    rows = docs.select(*keep, F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"), text.alias("text"))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-2])
    return rows.mapInArrow(partial(_predict, model=model), f"{schema}lang_pred string, score double, accepted boolean")
