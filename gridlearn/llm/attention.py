"""A small causal self-attention model of subword ids, trained and applied in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Tokens scored per window; each window also sees as many before them.
STEP = 16
WIDTH = 32
#: Subwords with an embedding of their own; rarer ones share one.
EMBEDDED = 6000
#: Next tokens are predicted as one of these classes; the most frequent are alone in theirs.
ALONE, SHARED = 96, 32
#: Windows scored at once; their scores fit in a core's cache.
BATCH = 128
#: Windows of a training step.
WINDOWS = 128


@dataclass
class Model:
    """Weights in float32. ``slot``: embedding of each id; ``group``: class of each id;
    ``inside``: natural log of each id's share of its class."""

    slot: np.ndarray
    group: np.ndarray
    inside: np.ndarray
    embed: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    distance: np.ndarray
    out: np.ndarray
    bias: np.ndarray


_TRAINED = ("embed", "query", "key", "value", "distance", "out", "bias")


def _weights(distance: np.ndarray, queries: int, keys: int) -> tuple[np.ndarray, np.ndarray]:
    """How far each key lies before each query, and whether it is not after it."""
    far = np.arange(keys - queries, keys)[:, None] - np.arange(keys)[None, :]
    return np.clip(far, 0, len(distance) - 1), far >= 0


def most_frequent(counts: np.ndarray) -> np.ndarray:
    """The ids whose shares of a document tell languages and kinds of text apart."""
    return np.argsort(-counts, kind="stable")[:ALONE // 4]


def company(streams: np.ndarray, frequent: np.ndarray, end: int, ids: int) -> np.ndarray:
    """For each id, the shares that the ``frequent`` ids have in the documents that hold it,
    summed over its occurrences. ``streams`` has documents that each close with ``end``."""
    document = np.cumsum(streams == end)
    document = document - (streams == end)
    length = np.maximum(1, np.bincount(document))
    shares = [np.bincount(document[streams == f], minlength=len(length)) / length for f in frequent]
    return np.stack([np.bincount(streams, s[document], ids) for s in shares], 1)


def untrained(counts: np.ndarray, company: np.ndarray, starts_word: np.ndarray, end: int, seed: int = 5) -> Model:
    """A model with random weights, and the classes of ids from their ``counts`` and
    ``company``: ids of one language or kind of text are alike in this."""
    rng = np.random.default_rng(seed)
    ids = len(starts_word)
    order = np.argsort(-counts, kind="stable")
    slot = np.full(ids, EMBEDDED - 1)
    slot[order[:EMBEDDED - 1]] = np.arange(min(ids, EMBEDDED - 1))
    slot[end] = min(slot[end], EMBEDDED - 2)
    group = np.zeros(ids, np.int64)
    group[order[:ALONE]] = np.arange(ALONE)
    company = company / np.maximum(1, counts)[:, None]
    company = company / (company.std(0) + 1e-9)
    for side in (0, 1):
        rest = order[ALONE:][starts_word[order[ALONE:]] == bool(side)]
        group[rest] = ALONE + side * (SHARED // 2) + _clusters(company[rest], counts[rest] + 0.01, SHARED // 2, rng)
    smoothed = counts + 0.1
    inside = np.log(smoothed / np.bincount(group, smoothed)[group]).astype(np.float32)

    def normal(*shape, scale):
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    return Model(slot, group, inside, normal(EMBEDDED, WIDTH, scale=0.3), *(normal(WIDTH, WIDTH, scale=0.2) for _ in range(3)),
                 np.zeros(2 * STEP, np.float32), normal(WIDTH, ALONE + SHARED, scale=0.2),
                 np.log(np.bincount(group, smoothed, ALONE + SHARED) / smoothed.sum() + 1e-9).astype(np.float32))


class Training:
    """Adam on windows of 2 * STEP ids, each position predicting the next id's class."""

    def __init__(self, model: Model):
        self.m, self.steps = model, 0
        self.moments = {n: (np.zeros_like(getattr(model, n)), np.zeros_like(getattr(model, n))) for n in _TRAINED}

    def __call__(self, streams: np.ndarray, at: np.ndarray, left: float) -> None:
        """A step on the windows of ``streams`` that begin ``at``; ``left``: share of the training to come."""
        self.steps += 1
        window = streams[np.minimum(at[:, None] + np.arange(2 * STEP + 1), len(streams) - 1)]
        rate = 0.01 * min(1.0, self.steps / 20) * left ** 0.5
        for name, g in _gradients(self.m, window[:, :-1], self.m.group[window[:, 1:]]).items():
            a, b = self.moments[name]
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            getattr(self.m, name)[...] -= rate * (a / (1 - 0.9**self.steps)) / (np.sqrt(b / (1 - 0.99**self.steps)) + 1e-6)


def train(streams: np.ndarray, starts_word: np.ndarray, end: int, steps: int = 500, seed: int = 5) -> Model:
    """Fit a model to random windows of a stream of ids in which each document is followed by ``end``."""
    rng = np.random.default_rng(seed)
    counts = np.bincount(streams, minlength=len(starts_word))
    m = untrained(counts, company(streams, most_frequent(counts), end, len(counts)), starts_word, end, seed)
    step = Training(m)
    for i in range(1, steps + 1):
        step(streams, rng.integers(0, max(1, len(streams) - 2 * STEP), WINDOWS), 1 - i / (steps + 1))
    return m


def weight_rows(m: Model) -> np.ndarray:
    """All trained weights as rows of WIDTH values, those of the embeddings first."""
    return np.concatenate([getattr(m, n).reshape(-1, WIDTH) for n in _TRAINED])


def set_weight_rows(m: Model, rows: np.ndarray) -> None:
    at = 0
    for n in _TRAINED:
        w = getattr(m, n)
        w[...] = rows[at:at + w.size // WIDTH].reshape(w.shape)
        at += w.size // WIDTH


def _clusters(points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means."""
    centres = points[rng.choice(len(points), k, p=weights / weights.sum())]
    for _ in range(12):
        near = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        mass = np.bincount(near, weights, k)
        sums = np.stack([np.bincount(near, weights * p, k) for p in points.T], 1)
        centres = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1e-9)[:, None], centres)
    return near


def _gradients(m: Model, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    slots = m.slot[x]
    e = m.embed[slots]
    q, k, v = e @ m.query, e @ m.key, e @ m.value
    far, seen = _weights(m.distance, x.shape[1], x.shape[1])
    scale = np.float32(WIDTH**-0.5)
    a = _softmax(np.where(seen, q @ k.transpose(0, 2, 1) * scale + m.distance[far], np.float32(-1e9)))
    h = e + a @ v
    r = np.maximum(h, 0)
    dz = _softmax(r @ m.out + m.bias)
    np.put_along_axis(dz, y[..., None], np.take_along_axis(dz, y[..., None], 2) - 1, 2)
    dz /= np.float32(x.size)
    dh = (dz @ m.out.T) * (h > 0)
    da = dh @ v.transpose(0, 2, 1)
    dv = a.transpose(0, 2, 1) @ dh
    ds = a * (da - (da * a).sum(2, keepdims=True))
    dq, dk = ds @ k * scale, ds.transpose(0, 2, 1) @ q * scale
    de = dh + dq @ m.query.T + dk @ m.key.T + dv @ m.value.T
    embed = np.zeros_like(m.embed)
    np.add.at(embed, slots.ravel(), de.reshape(-1, WIDTH))

    def outer(left, right):
        return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])

    return {"embed": embed, "query": outer(e, dq), "key": outer(e, dk), "value": outer(e, dv),
            "distance": np.bincount(far.ravel(), (ds.sum(0) * seen).ravel(), len(m.distance)).astype(np.float32),
            "out": outer(r, dz), "bias": dz.sum((0, 1))}


def _softmax(s: np.ndarray) -> np.ndarray:
    s = np.exp(s - s.max(-1, keepdims=True))
    return s / s.sum(-1, keepdims=True)


def _log_sum_exp(z: np.ndarray) -> np.ndarray:
    """Per row; only rows whose sum leaves the range of floats are shifted by their maximum."""
    with np.errstate(over="ignore", divide="ignore"):
        out = np.log(np.exp(z) @ np.ones(z.shape[1], np.float32))
    far = np.flatnonzero(~np.isfinite(out))
    if len(far):
        top = z[far].max(1)
        out[far] = top + np.log(np.exp(z[far] - top[:, None]).sum(1))
    return out


class Scorer:
    """Log probabilities from a model whose projections are applied to the embeddings once."""

    def __init__(self, model: Model):
        self.m = model
        self.q = model.embed @ model.query * np.float32(WIDTH**-0.5)
        self.k = model.embed @ model.key
        self.v = model.embed @ model.value

    def __call__(self, ids: np.ndarray, texts: np.ndarray, end: int) -> np.ndarray:
        """Natural log probability of the class of each of ``ids``, which are those of several texts in a
        row (``texts`` says which), given up to 2 * STEP ids before it in its text.

        Windows of STEP ids overlap in what they see, and each id is scored in one of them.
        """
        n = len(ids)
        before = np.concatenate([[end], ids[:-1]])
        before[1:][texts[1:] != texts[:-1]] = end
        blocks = -(-n // STEP)
        slot = np.full((blocks + 1) * STEP, self.m.slot[end])
        slot[STEP:STEP + n] = self.m.slot[before]
        text = np.full((blocks + 1) * STEP, -1)
        text[STEP:STEP + n] = texts
        target = np.zeros(blocks * STEP, np.int64)
        target[:n] = self.m.group[ids]
        far, seen = _weights(self.m.distance, STEP, 2 * STEP)
        near = np.where(seen, self.m.distance[far], np.float32(-1e9))
        out, ones = np.empty(blocks * STEP, np.float32), np.ones(2 * STEP, np.float32)
        for lo in range(0, blocks, BATCH):
            hi = min(blocks, lo + BATCH)
            own = slot[(lo + 1) * STEP:(hi + 1) * STEP].reshape(-1, STEP)
            both = np.concatenate([slot[lo * STEP:hi * STEP].reshape(-1, STEP), own], 1)
            t = text[(lo + 1) * STEP:(hi + 1) * STEP].reshape(-1, STEP)
            s = self.q.take(own, 0) @ self.k.take(both, 0).transpose(0, 2, 1)
            s += near
            t2 = np.concatenate([text[lo * STEP:hi * STEP].reshape(-1, STEP), t], 1)
            mixed = np.flatnonzero(t2[:, 0] != t2[:, -1])
            s[mixed] = np.where(t[mixed][:, :, None] == t2[mixed][:, None, :], s[mixed], np.float32(-1e9))
            np.exp(np.minimum(s, 60, out=s), out=s)
            h = s @ self.v.take(both, 0)
            h /= (s @ ones)[:, :, None]
            h += self.m.embed.take(own, 0)
            z = np.maximum(h, 0, out=h).reshape(-1, WIDTH) @ self.m.out
            z += self.m.bias
            wanted = z[np.arange(len(z)), target[lo * STEP:hi * STEP]]
            out[lo * STEP:hi * STEP] = wanted - _log_sum_exp(z)
        return out[:n]
