"""Toxicity of texts by a bidirectional gated recurrent network with attention.

A text is read in overlapping windows of words.  The inputs of a word are how
much more often the word itself, and the runs of characters in it, occur in
toxic than in other labelled texts.  Gated recurrent layers read the window
forwards and backwards, attention pools their states, and the largest window
logit, calibrated, is the score of the text.  So a few words anywhere in a long
text count as much as in a short one, and a new word made of known parts is
recognised.  Everything is fitted in numpy on a bounded sample of labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.llm import textarrays
from reviewkit.llm.labelled import Adam, Sample

WINDOW = 32          # words
STRIDE = 24
HIDDEN = 8
GRAM = 5             # characters, one of which may be the space before or after a word
GRAM_BITS = 18
INPUTS = 3
SAMPLE_ROWS = 3_000
PARTS = 4            # of the sample, each learned from with the evidence of the others
LEAST_EVIDENCE = 1.0

_LETTERS_ONLY = np.where(textarrays.LETTERS == 1, textarrays._LOWER, 32).astype(np.uint8)


@dataclass
class Evidence:
    """Shrunk log odds of toxic texts for known words and for hashed runs of characters."""

    words: textarrays.Lookup
    word_odds: np.ndarray
    gram_odds: np.ndarray


@dataclass
class ToxicityModel:
    """Evidence tables, network weights, and slope and offset of the calibration."""

    evidence: Evidence
    weights: dict[str, np.ndarray]
    slope: float = 1.0
    offset: float = 0.0


def _features(piece: textarrays.Piece) -> tuple[textarrays.Tokens, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a piece, the character run at every byte, and each word's range of runs."""
    words = textarrays.tokens(piece, textarrays.LETTERS)
    data = np.insert(_LETTERS_ONLY[piece.raw], piece.bounds, np.uint8(32))  # a space before and after every text
    grams = textarrays.gram_hashes(data, GRAM) >> np.uint32(32 - GRAM_BITS)
    # In text t of ``data`` a word begins t + 1 places later, so the byte before it is t places after its start.
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    low = words.starts + text
    return words, grams, low, np.maximum(words.ends + text + 2 - GRAM + 1, low)


def gather_evidence(texts: pa.Array, toxic: np.ndarray) -> Evidence:
    """Count in how many toxic and other texts each word and run of characters occurs."""
    word_lists, gram_counts = ([], []), np.zeros((2, 1 << GRAM_BITS))
    for piece in textarrays.pieces(texts):
        words, grams, low, high = _features(piece)
        inside = np.zeros(len(grams) + 1, np.int32)
        np.add.at(inside, low, 1)
        np.add.at(inside, high, -1)
        inside = np.cumsum(inside[:-1]) > 0
        for i in range(piece.last - piece.first):
            kind = int(toxic[piece.first + i])
            a, b = words.bounds[i], words.bounds[i + 1]
            word_lists[kind].append(np.unique(words.hashes[a:b]))
            if b > a:
                span = slice(low[a], high[b - 1])
                gram_counts[kind][np.unique(grams[span][inside[span]])] += 1
    number = [max(1, len(x)) for x in word_lists]

    def odds(clean: np.ndarray, bad: np.ndarray) -> np.ndarray:
        found = np.log((bad + 0.5) / (number[1] + 1)) - np.log((clean + 2) / (number[0] + 4))
        return np.where(found >= LEAST_EVIDENCE, np.minimum(found, 6), 0).astype(np.float32)

    none = np.zeros(0, np.uint64)
    bad, bad_counts = np.unique(np.concatenate([none, *word_lists[1]]), return_counts=True)
    clean, clean_counts = np.unique(np.concatenate([none, *word_lists[0]]), return_counts=True)
    at = np.minimum(np.searchsorted(clean, bad), max(0, len(clean) - 1))
    other = np.where(clean[at] == bad, clean_counts[at], 0) if len(clean) else np.zeros(len(bad))
    values = odds(other, bad_counts)
    order = np.argsort(-values, kind="stable")[:np.count_nonzero(values)]
    return Evidence(textarrays.Lookup(bad[order]), np.append(values[order], 0).astype(np.float32),
                    odds(gram_counts[0], gram_counts[1]))


def word_inputs(piece: textarrays.Piece, evidence: Evidence) -> tuple[np.ndarray, np.ndarray]:
    """(inputs of each word, first word of each text) of a piece."""
    words, grams, low, high = _features(piece)
    out = np.zeros((len(words.starts), INPUTS), np.float32)
    out[:, 0] = evidence.word_odds[evidence.words.find(words.hashes)]
    full = np.flatnonzero(high > low)
    if len(full):
        odds = np.append(evidence.gram_odds[grams], np.float32(0))
        cuts = np.column_stack([low[full], high[full]]).ravel()
        out[full, 1] = np.maximum.reduceat(odds, cuts)[::2]
        out[full, 2] = np.add.reduceat(odds, cuts)[::2] / (high - low)[full]
    return out / 3, words.bounds


def windows(inputs: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word of every window, its text): overlapping, and together the whole of every text."""
    words = np.diff(bounds)
    count = np.maximum(1, -(-(words - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(words)), count)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return bounds[text] + turn * STRIDE, text


def window_inputs(inputs: np.ndarray, bounds: np.ndarray, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Inputs (word, window, feature) of windows; places past the end of a text are zero."""
    at = starts + np.arange(WINDOW)[:, None]
    past = at >= bounds[text + 1]
    out = np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)])[np.where(past, len(inputs), at)]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(x: np.ndarray, w: dict[str, np.ndarray], way: str) -> tuple[np.ndarray, list]:
    """States of a gated recurrent layer over ``x`` (time, window, feature), and what its gradient needs."""
    h = np.zeros((x.shape[1], HIDDEN), x.dtype)
    states, kept = np.empty((*x.shape[:2], HIDDEN), x.dtype), []
    given = x @ w["in" + way] + w["bias" + way]
    for t in range(len(x)):
        own = h @ w["state" + way]
        gates = _sigmoid(given[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        kept.append((h, keep, reset, new, own[:, 2 * HIDDEN:]))
        h = states[t] = new + keep * (h - new)
    return states, kept


def _read_back(x: np.ndarray, w: dict[str, np.ndarray], way: str, kept: list, g: np.ndarray,
               out: dict[str, np.ndarray]) -> None:
    """Add the gradients of a layer's weights to ``out``, given those of its states."""
    dh = np.zeros_like(g[0])
    for k in ("in", "state", "bias"):
        out[k + way] = np.zeros_like(w[k + way])
    for t in range(len(x) - 1, -1, -1):
        h, keep, reset, new, own = kept[t]
        dh = dh + g[t]
        dnew = dh * (1 - keep) * (1 - new ** 2)
        dkeep = dh * (h - new) * keep * (1 - keep)
        dreset = dnew * own * reset * (1 - reset)
        from_input = np.concatenate([dkeep, dreset, dnew], axis=1)
        from_state = np.concatenate([dkeep, dreset, dnew * reset], axis=1)
        out["in" + way] += x[t].T @ from_input
        out["bias" + way] += from_input.sum(axis=0)
        out["state" + way] += h.T @ from_state
        dh = dh * keep + from_state @ w["state" + way].T


def _pool(states: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over words: (shares, pooled state, logit) of every window."""
    heed = states @ w["heed"]
    share = np.exp(heed - heed.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    return share, pooled, pooled @ w["out"] + w["out_bias"]


def window_logits(x: np.ndarray, w: dict[str, np.ndarray]) -> np.ndarray:
    """Logit of every window of inputs ``x``; windows without any evidence are alike and read once."""
    some = np.flatnonzero(x.any(axis=(0, 2)))
    read = np.concatenate([np.zeros_like(x[:, :1]), x[:, some]], axis=1)
    logits = np.concatenate([_pool(np.concatenate([
        _read(part, w, "")[0], _read(part[::-1], w, "_back")[0][::-1]], axis=2), w)[2]
        for part in (read[:, i:i + 4096] for i in range(0, read.shape[1], 4096))])
    out = np.full(x.shape[1], logits[0])
    out[some] = logits[1:]
    return out


def text_logits(texts: pa.Array, model: ToxicityModel) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, largest window logit of each text, inputs of that window) for runs of texts."""
    for piece in textarrays.pieces(texts):
        inputs, bounds = word_inputs(piece, model.evidence)
        starts, text = windows(inputs, bounds)
        best = np.full(piece.last - piece.first, -np.inf)
        chosen = np.zeros((WINDOW, len(best), INPUTS), np.float32)
        for i in range(0, len(starts), 16384):
            x = window_inputs(inputs, bounds, starts[i:i + 16384], text[i:i + 16384])
            logits, of = window_logits(x, model.weights), text[i:i + 16384]
            order = np.lexsort((logits, of))
            last = order[np.flatnonzero(np.append(np.diff(of[order]), 1))]
            better = last[logits[last] > best[of[last]]]
            best[of[better]] = logits[better]
            chosen[:, of[better]] = x[:, better]
        yield piece.first, best, chosen


def fit(sample: Sample, seed: int = 3, rounds: int = 3, steps: int = 300) -> ToxicityModel:
    """Fit a model to labels 0 and 1.

    A text is learned from by its most toxic window, chosen anew in each round.
    Its inputs come from the other parts of the sample, as for unseen texts.
    """
    rng = np.random.default_rng(seed)
    y = np.array(sample.labels, float)
    w = {}
    for way in ("", "_back"):
        w["in" + way] = rng.normal(0, 0.5, (INPUTS, 3 * HIDDEN)).astype(np.float32)
        w["state" + way] = rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 3 * HIDDEN)).astype(np.float32)
        w["bias" + way] = np.zeros(3 * HIDDEN, np.float32)
    w |= {"heed": rng.normal(0, 0.3, 2 * HIDDEN).astype(np.float32), "out_bias": np.zeros(1, np.float32),
          "out": np.concatenate([w["in"][0, -HIDDEN:], w["in_back"][0, -HIDDEN:]])}  # at first, evidence raises the logit
    model = ToxicityModel(gather_evidence(sample.texts, y), w)
    if len(set(sample.labels)) < 2:
        return replace(model, slope=0.0, offset=20.0 if 1 in sample.labels else -20.0)
    part = np.zeros(len(y), int)
    for kind in (0, 1):
        mine = rng.permutation(np.flatnonzero(y == kind))
        part[mine] = np.arange(len(mine)) % PARTS
    parts = [np.flatnonzero(part == k) for k in range(PARTS)]
    others = []
    for k in range(PARTS):
        rest = np.flatnonzero(part != k)
        others.append(replace(model, evidence=gather_evidence(sample.texts.take(pa.array(rest)), y[rest])))
    order = np.concatenate(parts)
    adam = Adam(w, 0.01)
    for turn in range(rounds + 1):
        found = [r for rows, other in zip(parts, others) for r in text_logits(sample.texts.take(pa.array(rows)), other)]
        best, x = np.concatenate([r[1] for r in found]), np.concatenate([r[2] for r in found], axis=1)
        if turn == rounds:
            break
        for _ in range(steps):
            rows = rng.integers(0, len(y), 64)
            part = x[:, rows]
            ahead, kept = _read(part, w, "")
            back, kept_back = _read(part[::-1], w, "_back")
            states = np.concatenate([ahead, back[::-1]], axis=2)
            share, pooled, logit = _pool(states, w)
            g = ((_sigmoid(logit) - y[order[rows]]) / len(rows)).astype(np.float32)
            gradients = {"out": pooled.T @ g, "out_bias": g.sum(keepdims=True)}
            dpooled = g[:, None] * w["out"]
            dshare = np.einsum("bh,tbh->tb", dpooled, states)
            dheed = share * (dshare - (share * dshare).sum(axis=0))
            gradients["heed"] = np.einsum("tb,tbh->h", dheed, states)
            dstates = share[..., None] * dpooled + dheed[..., None] * w["heed"]
            _read_back(part, w, "", kept, dstates[..., :HIDDEN], gradients)
            _read_back(part[::-1], w, "_back", kept_back, dstates[::-1, :, HIDDEN:], gradients)
            adam.step(gradients)
    # Calibrate the largest logit with the true shares of the labels.
    scale = {"slope": np.ones(1), "offset": np.zeros(1)}
    adam = Adam(scale, 0.05)
    for _ in range(400):
        g = (_sigmoid(np.clip(scale["slope"] * best + scale["offset"], -40, 40)) - y[order]) * sample.weights[order]
        adam.step({"slope": np.mean(g * best, keepdims=True) + 1e-3 * (scale["slope"] - 1), "offset": np.mean(g, keepdims=True)})
    return replace(model, slope=float(scale["slope"][0]), offset=float(scale["offset"][0]))


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, best, _ in text_logits(batch.column(1), model):
            score = _sigmoid(np.clip(model.slope * best + model.offset, -40, 40))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(best)), pa.array(score.astype(np.float64))],
                [batch.schema.names[0], "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row of ``docs``: the calibrated probability that the text is toxic.

    Null and empty texts are scored as one window without any evidence.  Rows
    with null or repeated ids are scored like any other; other columns are
    ignored.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return rows.mapInArrow(partial(_score, model=model), f"`{id_col}` {kind}, score double")
