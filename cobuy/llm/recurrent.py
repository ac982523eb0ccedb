"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Each word's vector is the mean of learned vectors for its whole form and for its
byte runs of three, four and six, with marks at both ends; so words that share a
stem are alike even if only one of them was seen in training.
"""

from __future__ import annotations

import numpy as np

from cobuy.llm import arrays

WINDOW, STRIDE = 32, 24
_SIZE, _HIDDEN, _ROWS = 8, 8, 1 << 16
_RUNS = (3, 4, 6)
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words as rows of the vector table: ``rows``, first row of each word, and each place's word."""
    folded = _LOWER[data]
    sizes = ends - starts
    hashes = arrays.span_hashes(arrays.gather_spans(folded, starts, sizes), np.cumsum(sizes) - sizes)
    distinct, example, place = np.unique(hashes, return_index=True, return_inverse=True)
    # One blank on either side marks the ends of a word.
    sizes = sizes[example] + 2
    ends = np.cumsum(sizes)
    begins = ends - sizes
    text = np.full(ends[-1] + 16, 0x20, np.uint8)
    inner = np.ones(ends[-1], bool)
    inner[begins] = inner[ends - 1] = False
    text[: ends[-1]][inner] = arrays.gather_spans(folded, starts[example], sizes - 2)
    runs = np.empty((len(text) - 8) // 8 * 8 + 8, np.uint64)
    for shift in range(8):
        part = text[shift : shift + (len(text) - shift) // 8 * 8].view("<u8")
        runs[shift::8] = part[: len(runs[shift::8])] if len(part) >= len(runs[shift::8]) else np.append(part, np.uint64(0))
    runs = runs[: ends[-1]]
    left = np.repeat(ends, sizes) - np.arange(ends[-1])
    word = np.repeat(np.arange(len(begins)), sizes)
    rows, owner = [(distinct % np.uint64(_ROWS)).astype(np.int32)], [np.arange(len(begins))]
    for size in _RUNS:
        fits = left >= size
        short = runs[fits] & np.uint64((1 << 8 * size) - 1)
        rows.append((((short + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int32))
        owner.append(word[fits])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(rows)[order], np.searchsorted(owner[order], np.arange(len(begins))), place


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places of all overlapping windows (-1 beyond a short text), and each window's text."""
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), count)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * STRIDE
    start = np.minimum(start, np.maximum(sizes[text] - WINDOW, 0))
    within = start[:, None] + np.arange(WINDOW)
    return np.where(within < sizes[text][:, None], within + bounds[text][:, None], -1), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    def __init__(self, seed: int = 42):
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.p = {
            "vectors": normal(_ROWS, _SIZE, scale=0.1),
            "inputs": normal(_SIZE, 6 * _HIDDEN, scale=0.5),
            "bias": np.zeros(6 * _HIDDEN, np.float32),
            "ahead": normal(_HIDDEN, 3 * _HIDDEN, scale=0.3),
            "back": normal(_HIDDEN, 3 * _HIDDEN, scale=0.3),
            "look": normal(2 * _HIDDEN, _HIDDEN, scale=0.3),
            "weigh": normal(_HIDDEN, scale=0.3),
            "out": normal(2 * _HIDDEN, scale=0.3),
            "base": np.full(1, -3, np.float32),
        }

    def _run(self, inputs: np.ndarray, weights: np.ndarray, cache: list | None) -> np.ndarray:
        """States after each step; ``inputs`` is steps x windows x 3 hidden."""
        state = np.zeros((inputs.shape[1], _HIDDEN), np.float32)
        states = np.empty((*inputs.shape[:2], _HIDDEN), np.float32)
        for t, x in enumerate(inputs):
            own = state @ weights
            gates = _sigmoid(x[:, : 2 * _HIDDEN] + own[:, : 2 * _HIDDEN])
            keep, reset = gates[:, :_HIDDEN], gates[:, _HIDDEN:]
            new = np.tanh(x[:, 2 * _HIDDEN :] + reset * own[:, 2 * _HIDDEN :])
            if cache is not None:
                cache.append((state, keep, reset, new, own[:, 2 * _HIDDEN :]))
            state = new + keep * (state - new)
            states[t] = state
        return states

    def _unrun(self, grads: np.ndarray, weights: np.ndarray, cache: list) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of the inputs and weights from those of the states."""
        d_inputs = np.empty((*grads.shape[:2], 3 * _HIDDEN), np.float32)
        d_weights, d_state = np.zeros_like(weights), np.zeros(grads.shape[1:], np.float32)
        for t in range(len(grads) - 1, -1, -1):
            state, keep, reset, new, own = cache[t]
            d_state = d_state + grads[t]
            d_new = d_state * (1 - keep) * (1 - new * new)
            d_keep = d_state * (state - new) * keep * (1 - keep)
            d_reset = d_new * own * reset * (1 - reset)
            d_inputs[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
            d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            d_weights += state.T @ d_own
            d_state = d_state * keep + d_own @ weights.T
        return d_inputs, d_weights

    def forward(self, rows: np.ndarray, first: np.ndarray, words: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A logit for each window; ``words`` has the windows' distinct words (-1: none)."""
        p = self.p
        count = np.diff(first, append=len(rows)).astype(np.float32)
        vectors = np.add.reduceat(p["vectors"][rows], first, axis=0) / np.sqrt(count)[:, None]
        inputs = np.concatenate([vectors @ p["inputs"] + p["bias"], np.zeros((1, 6 * _HIDDEN), np.float32)])
        steps = inputs[words.T]
        caches = ([], []) if keep is not None else (None, None)
        ahead = self._run(steps[:, :, : 3 * _HIDDEN], p["ahead"], caches[0])
        back = self._run(steps[::-1, :, 3 * _HIDDEN :], p["back"], caches[1])[::-1]
        states = np.concatenate([ahead, back], axis=2)
        looked = np.tanh(states @ p["look"])
        scores = np.where(words.T >= 0, looked @ p["weigh"], np.float32(-30))
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = (attention[:, :, None] * states).sum(axis=0)
        if keep is not None:
            keep.update(rows=rows, first=first, count=count, vectors=vectors, words=words, caches=caches, states=states, looked=looked, attention=attention, pooled=pooled)
        return pooled @ p["out"] + p["base"][0]

    def backward(self, d_logits: np.ndarray, k: dict) -> dict[str, np.ndarray]:
        p, g = self.p, {}
        g["out"], g["base"] = k["pooled"].T @ d_logits, d_logits.sum(keepdims=True)
        d_pooled = d_logits[:, None] * p["out"]
        d_attention = (k["states"] * d_pooled).sum(axis=2)
        d_scores = k["attention"] * (d_attention - (k["attention"] * d_attention).sum(axis=0))
        g["weigh"] = np.einsum("tw,twh->h", d_scores, k["looked"])
        d_looked = d_scores[:, :, None] * p["weigh"] * (1 - k["looked"] ** 2)
        g["look"] = np.tensordot(k["states"], d_looked, ((0, 1), (0, 1)))
        d_states = k["attention"][:, :, None] * d_pooled + d_looked @ p["look"].T
        ahead, g["ahead"] = self._unrun(d_states[:, :, :_HIDDEN], p["ahead"], k["caches"][0])
        back, g["back"] = self._unrun(d_states[::-1, :, _HIDDEN:], p["back"], k["caches"][1])
        flat = np.concatenate([ahead, back[::-1]], axis=2).reshape(-1, 6 * _HIDDEN)
        at = k["words"].T.reshape(-1)
        flat, at = flat[at >= 0], at[at >= 0]
        order = np.argsort(at, kind="stable")
        used = np.flatnonzero(np.diff(at[order], prepend=-1))
        d_inputs = np.zeros((len(k["vectors"]), 6 * _HIDDEN), np.float32)
        d_inputs[at[order][used]] = np.add.reduceat(flat[order], used, axis=0)
        g["inputs"], g["bias"] = k["vectors"].T @ d_inputs, d_inputs.sum(axis=0)
        d_vectors = (d_inputs @ p["inputs"].T) / np.sqrt(k["count"])[:, None]
        g["vectors"] = np.zeros_like(p["vectors"])
        spread = np.repeat(d_vectors, k["count"].astype(np.int64), axis=0)
        for i in range(_SIZE):
            g["vectors"][:, i] = np.bincount(k["rows"], weights=spread[:, i], minlength=_ROWS)
        return g


def prepare(data: np.ndarray, offsets: np.ndarray) -> tuple | None:
    """Features of a chunk of texts: table rows, their words, the windows' words, and the windows' texts."""
    starts, ends, bounds = arrays.find_words(data, offsets, _LETTERS)
    if not len(starts):
        return None
    rows, first, place = word_features(data, starts, ends)
    at, text = windows(bounds)
    return rows, first, np.where(at >= 0, place[at], -1), text


def train(texts: list[str], labels: np.ndarray, steps: int = 190, batch: int = 48, rate: float = 0.01, seed: int = 42) -> Network:
    """Fit a network to labelled texts.

    A label holds for a whole text: a text counts as positive if any of its
    windows is, so each window learns from the chance that it is the one. Few
    texts are read more often, for about ``steps`` batches in all.
    """
    network, rng, step = Network(seed), np.random.default_rng(seed), 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    raw = [t.encode() for t in texts]
    epochs = -(-steps * batch // max(1, len(raw)))
    for epoch in range(epochs):
        order = rng.permutation(len(raw))
        for low in range(0, len(order), batch):
            chosen = order[low : low + batch]
            data = np.frombuffer(b"".join(raw[i] for i in chosen), np.uint8)
            ready = prepare(data, np.concatenate([[0], np.cumsum([len(raw[i]) for i in chosen])]))
            if ready is None:
                continue
            rows, first, words, text = ready
            kept: dict = {}
            chance = _sigmoid(network.forward(rows, first, words, kept))
            none = np.exp(np.bincount(text, weights=np.log1p(-np.minimum(chance, 1 - 1e-6)), minlength=len(chosen)))[text]
            positive = labels[chosen][text] > 0
            slope = np.where(positive, -chance * none / np.maximum(1 - none, 1e-6), chance).astype(np.float32) / len(chosen)
            step += 1
            pace = rate * (1 - (epoch + low / len(order)) / epochs * 0.9)
            for name, grad in network.backward(slope, kept).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad * grad - second_moment)
                scale = pace * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                network.p[name] -= (scale * first_moment / (np.sqrt(second_moment) + 1e-8)).astype(np.float32)
    return network


def score_texts(network: Network, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The highest chance among each text's windows; the network's base rate for texts without words."""
    scores = np.full(len(offsets) - 1, _sigmoid(network.p["base"][0]), np.float64)
    ready = prepare(data, offsets)
    if ready is not None:
        rows, first, words, text = ready
        chance = _sigmoid(network.forward(rows, first, words))
        heads = np.flatnonzero(np.diff(text, prepend=-1))
        scores[text[heads]] = np.maximum.reduceat(chance, heads)
    return scores
