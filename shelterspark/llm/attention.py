"""A small causal self-attention model over subword ids, in numpy.

One attention layer looks back over the last ``CONTEXT`` subwords and predicts
the class of the next one; which subword of the class it is follows from how
often each occurs in the corpus.  Both together are a proper distribution.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

CONTEXT, STRIDE = 32, 16
# Frequent subwords have their own embedding and class; the others share some.
UNITS, CLASSES, OWN_CLASSES = 4096, 128, 96
WIDTH = 16
NAMES = ("query", "key", "value", "direct", "out", "bias", "distance")
SHAPES = ((UNITS + 1, WIDTH),) * 4 + ((WIDTH, CLASSES), (CLASSES,), (CONTEXT,))
# Windows scored at once, which bounds the memory that a long text takes.
BLOCK = 64


class Vocabulary:
    """Units, classes and in-class log-probabilities of subwords, from their counts.

    ``opens`` marks those that open a word or end a text; by default all do.
    """

    def __init__(self, counts: np.ndarray, opens: np.ndarray | None = None):
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts))
        self.unit = np.minimum(rank, UNITS - 1)
        self.cls = np.where(rank < OWN_CLASSES, rank, OWN_CLASSES + rank % (CLASSES - OWN_CLASSES))
        smooth = counts + 1.0
        within = np.bincount(self.cls, smooth, minlength=CLASSES)
        self.within = np.log(smooth / within[self.cls])
        opening = smooth if opens is None else smooth * opens
        self.opening = (np.bincount(self.cls, opening, minlength=CLASSES) / np.maximum(within, 1e-9)).astype(np.float32)
        self.prior = np.log(np.maximum(within, 1.0) / within.sum())


def new_model(vocabulary: Vocabulary) -> list[np.ndarray]:
    rng = np.random.default_rng(13)
    model = [rng.normal(0, 0.1, s).astype(np.float32) if len(s) > 1 else np.zeros(s, np.float32) for s in SHAPES]
    model[5] = vocabulary.prior.astype(np.float32)
    return model


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def lags(queries: int) -> np.ndarray:
    """How far each key of a window lies behind each of its last ``queries`` positions."""
    return np.arange(CONTEXT - queries, CONTEXT)[:, None] - np.arange(CONTEXT)[None, :]


@lru_cache(maxsize=4)
def room(rows: int, columns: int, kind: type = np.float32) -> np.ndarray:
    """Memory that is used again each time, as fresh memory costs more than the sums in it."""
    return np.empty((rows, columns), kind)


def nearness(distance: np.ndarray, queries: int) -> np.ndarray:
    """What is added to the attention scores: by distance, and so that no position sees what follows it."""
    lag = lags(queries)
    return np.where(lag >= 0, distance[np.maximum(lag, 0)], np.float32(-1e9))


def train_step(
    model: list[np.ndarray], speed: list[np.ndarray], units: np.ndarray, classes: np.ndarray, learnt: np.ndarray, rate: float
) -> None:
    """One Adagrad step on windows of units and the classes that follow each position.

    Only positions where ``learnt`` is true count; the others are context.
    """
    flat, scale = units.ravel(), np.float32(WIDTH**-0.5)
    query, key, value, direct = (table.take(flat, 0).reshape(*units.shape, WIDTH) for table in model[:4])
    out, bias, distance = model[4:]
    query *= scale
    weights = query @ key.transpose(0, 2, 1)
    weights += nearness(distance, CONTEXT)
    np.exp(_safe(weights), out=weights)
    weights /= weights.sum(axis=2, keepdims=True)
    attended = weights @ value
    # The last column stands for the bias.
    hidden = np.ones((len(flat), WIDTH + 1), np.float32)
    np.add(attended, direct, out=hidden[:, :WIDTH].reshape(attended.shape, copy=False))
    # The chances of all classes become their errors in place.
    error = _safe(np.matmul(hidden, np.vstack([out, bias]), out=room(len(flat), CLASSES)))
    np.exp(error, out=error)
    share = learnt.ravel() / np.float32(max(1, learnt.sum()))
    error *= (share / (error @ np.ones(CLASSES, np.float32)))[:, None]
    error[np.arange(len(flat)), classes.ravel()] -= share
    back = (error @ out.T).reshape(attended.shape)
    d_scores = back @ value.transpose(0, 2, 1)
    d_scores -= np.einsum("bij,bij->bi", back, attended)[:, :, None]
    d_scores *= weights
    # Gradients of all four tables side by side, summed up for every unit.
    rows = room(len(flat), 4 * WIDTH, np.float64)
    parts = (d_scores @ key * scale, d_scores.transpose(0, 2, 1) @ query, weights.transpose(0, 2, 1) @ back, back)
    np.concatenate([part.reshape(-1, WIDTH) for part in parts], axis=1, out=rows)
    used = np.flatnonzero(np.bincount(flat, minlength=UNITS + 1))
    place = np.empty(UNITS + 1, np.int64)
    place[used] = np.arange(len(used))
    cells = np.add(place[flat][:, None] * (4 * WIDTH), np.arange(4 * WIDTH), out=room(len(flat), 4 * WIDTH, np.int64))
    totals = np.bincount(cells.ravel(), rows.ravel(), len(used) * 4 * WIDTH).astype(np.float32).reshape(-1, 4, WIDTH)
    for i in range(4):
        total = totals[:, i]
        step = speed[i].take(used, 0)
        step += total * total
        speed[i][used] = step
        step += np.float32(1e-8)
        np.divide(total, np.sqrt(step, out=step), out=step)
        step *= np.float32(rate)
        model[i][used] -= step
    lag = lags(CONTEXT)
    by_lag = np.bincount(lag[lag >= 0], d_scores.sum(axis=0)[lag >= 0], minlength=CONTEXT)
    d_out = (error.T @ hidden).T
    for i, gradient in ((4, d_out[:WIDTH]), (5, d_out[WIDTH]), (6, by_lag)):
        speed[i] += gradient**2
        model[i] -= (rate * gradient / np.sqrt(speed[i] + 1e-8)).astype(np.float32)


def log_probabilities(model: list[np.ndarray], vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """The natural log-probability of each of ``ids`` (see :func:`log_chances`)."""
    return log_chances(model, vocabulary, ids)[0]


def log_chances(model: list[np.ndarray], vocabulary: Vocabulary, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The natural log-probability of each of ``ids``, and that of any opening subword in its place.

    The last id is the end, which also stands before the text.
    Windows of ``CONTEXT`` positions overlap, and each scores its last ``STRIDE``, so every
    id is scored once and sees at least ``CONTEXT - STRIDE`` positions before it, or all.
    """
    query, key, value, direct, out, bias, distance = model
    total = vocabulary.within[ids] + bias[vocabulary.cls[ids]]
    blocks = -(-len(ids) // STRIDE)
    units = np.full(CONTEXT - STRIDE + blocks * STRIDE, UNITS, np.int64)
    units[CONTEXT - STRIDE] = vocabulary.unit[ids[-1]]
    units[CONTEXT - STRIDE + 1 : CONTEXT - STRIDE + len(ids)] = vocabulary.unit[ids[:-1]]
    classes, near = vocabulary.cls[ids], nearness(distance, STRIDE)
    windows = lambda rows: np.lib.stride_tricks.sliding_window_view(rows, CONTEXT, 0)[::STRIDE]
    shares, scale = np.exp(bias), np.float32(WIDTH**-0.5)
    both, opening = np.stack([shares, shares * vocabulary.opening], 1), np.empty(len(ids))
    for at in range(0, blocks, BLOCK):
        part = units[at * STRIDE : (at + BLOCK) * STRIDE + CONTEXT - STRIDE]
        last = part[CONTEXT - STRIDE :]
        scores = (query.take(last, 0) * scale).reshape(-1, STRIDE, WIDTH) @ windows(key.take(part, 0))
        scores += near
        if not at:
            scores[0, :, : CONTEXT - STRIDE] = -1e9
        weights = np.exp(_safe(scores), out=scores)
        weights /= weights.sum(axis=2, keepdims=True)
        hidden = (weights @ windows(value.take(part, 0)).transpose(0, 2, 1)).reshape(-1, WIDTH)
        hidden += direct.take(last, 0)
        wanted = classes[at * STRIDE : (at + BLOCK) * STRIDE]
        logits = _safe(np.matmul(hidden[: len(wanted)], out, out=room(BLOCK * STRIDE, CLASSES)[: len(wanted)]))
        place = slice(at * STRIDE, at * STRIDE + len(wanted))
        total[place] += logits[np.arange(len(wanted)), wanted]
        whole, opens = np.log(np.exp(logits, out=logits) @ both).T
        total[place] -= whole
        opening[place] = opens - whole
    return total, opening


def _safe(x: np.ndarray) -> np.ndarray:
    """``x`` where its exponentials can be summed up, else cut at 60."""
    return x if x.max() < 60 else np.minimum(x, np.float32(60))
