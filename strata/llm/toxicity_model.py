"""A bidirectional gated recurrent network with attention pooling, in numpy.

A word enters as the mean of the vectors of its hashed whole form and of its
hashed character trigrams. The network reads windows of ``WINDOW`` words that
overlap by half and gives each a logit; a text's logit is that of its worst
window. In training, a text teaches through its worst window, too.
"""

from __future__ import annotations

import zlib

import numpy as np

WINDOW, STRIDE = 32, 16
FEATURES = 1 << 15
WIDTH, HIDDEN = 12, 8
BATCH, RATE, SEED = 128, 0.01, 11
# Every text teaches EPOCHS times; few texts teach more often, TEXT_VISITS times in all.
EPOCHS, TEXT_VISITS = 8, 12_000
CHUNK = 4096  # windows scored at once

# Keeps ASCII letters (in lower case) and non-ASCII characters; all else separates words.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(LETTERS).split()


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all words in a row, and where each word's begin."""
    data = np.frombuffer(b"".join(b"\x01" + w + b"\x02" for w in words), np.uint8).astype(np.int64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends = np.cumsum(sizes)
    trigrams = (data[:-2] * 65_537 + data[1:-1] * 257 + data[2:]) * 2_654_435_761 >> 7 & FEATURES // 2 - 1
    first = np.ones(len(data), bool)
    first[ends - 1] = first[ends - 2] = False  # trigrams do not reach into the next word
    starts = ends - sizes - 2 * np.arange(len(words))
    whole = np.fromiter((FEATURES // 2 + zlib.crc32(w) % (FEATURES // 2) for w in words), np.int64, len(words))
    return np.insert(trigrams[first[:-2]], starts, whole), starts + np.arange(len(words))


def word_vectors(table: np.ndarray, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sizes = np.diff(np.append(starts, len(at)))
    return np.add.reduceat(table[at], starts) / sizes[:, None].astype(np.float32)


def windows_of(n_words: int) -> np.ndarray:
    """Word positions of every window (rows), -1 past the text's end."""
    begins = np.arange(0, max(1, n_words - STRIDE), STRIDE)
    at = begins[:, None] + np.arange(WINDOW)
    return np.where(at < n_words, at, -1)


def new_parameters() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(SEED)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    return {"table": normal(FEATURES, WIDTH), "input": normal(WIDTH, 6 * HIDDEN), "bias": np.zeros(6 * HIDDEN, np.float32),
            "forward": normal(HIDDEN, 3 * HIDDEN), "backward": normal(HIDDEN, 3 * HIDDEN),
            "query": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "level": np.zeros(1, np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _run(gates: np.ndarray, mask: np.ndarray, recurrent: np.ndarray, order: range, kept: list | None) -> np.ndarray:
    """Hidden states (step, window, unit) of one direction; ``kept`` gets what the gradient needs."""
    h = np.zeros((gates.shape[1], HIDDEN), np.float32)
    states = np.empty((len(gates), *h.shape), np.float32)
    for t in order:
        back = h @ recurrent
        zr = _sigmoid(gates[t, :, :2 * HIDDEN] + back[:, :2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        c = np.tanh(gates[t, :, 2 * HIDDEN:] + r * back[:, 2 * HIDDEN:])
        new = np.where(mask[t], c + z * (h - c), h)
        if kept is not None:
            kept.append((t, h, z, r, c, back[:, 2 * HIDDEN:]))
        h = states[t] = new
    return states


def _back(kept: list, mask: np.ndarray, recurrent: np.ndarray, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of a direction's gate inputs and recurrent weights."""
    d_gates = np.zeros((*d_states.shape[:2], 3 * HIDDEN), np.float32)
    d_recurrent, d_h = np.zeros_like(recurrent), np.zeros_like(d_states[0])
    for t, h, z, r, c, back in reversed(kept):
        total = d_states[t] + d_h
        new = np.where(mask[t], total, 0)
        d_c = new * (1 - z) * (1 - c * c)
        d_z, d_r = new * (h - c) * z * (1 - z), d_c * back * r * (1 - r)
        d_gates[t] = np.concatenate([d_z, d_r, d_c], 1)
        d_back = np.concatenate([d_z, d_r, d_c * r], 1)
        d_recurrent += h.T @ d_back
        d_h = np.where(mask[t], new * z, total) + d_back @ recurrent.T
    return d_gates, d_recurrent


def _pool(states: np.ndarray, mask: np.ndarray, p: dict[str, np.ndarray]):
    """Logit of each window from the attention-weighted mean of its states."""
    scores = np.where(mask[:, :, 0], states @ p["query"], -1e9)
    share = np.exp(scores - scores.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    return pooled @ p["out"] + p["level"], share, pooled


def _states(gates: np.ndarray, mask: np.ndarray, p: dict[str, np.ndarray],
            kept: tuple[list | None, list | None] = (None, None)) -> np.ndarray:
    """Both directions' states side by side."""
    steps = range(len(gates))
    a = _run(gates[:, :, :3 * HIDDEN], mask, p["forward"], steps, kept[0])
    b = _run(gates[:, :, 3 * HIDDEN:], mask, p["backward"], steps[::-1], kept[1])
    return np.concatenate([a, b], 2)


def window_logits(gate_table: np.ndarray, windows: np.ndarray, p: dict[str, np.ndarray]) -> np.ndarray:
    """Logits of windows of word numbers (-1: none), given each word's gate inputs."""
    found = []
    for begin in range(0, len(windows), CHUNK):
        part = windows[begin:begin + CHUNK].T
        mask = part[:, :, None] >= 0
        found.append(_pool(_states(gate_table[part], mask, p), mask, p)[0])
    return np.concatenate(found)


def _gradients(windows: np.ndarray, y: np.ndarray, at: np.ndarray, starts: np.ndarray, p: dict[str, np.ndarray]):
    """Gradients of the mean logistic loss of ``windows`` of word numbers; words by their features."""
    used, local = np.unique(np.maximum(windows.T, 0), return_inverse=True)
    local = local.reshape(windows.T.shape)
    bounds = np.append(starts, len(at))
    sizes = bounds[used + 1] - bounds[used]
    first = np.cumsum(sizes) - sizes
    entries = at[np.arange(sizes.sum()) - np.repeat(first, sizes) + np.repeat(bounds[used], sizes)]
    vectors = word_vectors(p["table"], entries, first)
    mask = windows.T[:, :, None] >= 0
    kept: tuple[list, list] = ([], [])
    states = _states((vectors @ p["input"] + p["bias"])[local], mask, p, kept)
    logits, share, pooled = _pool(states, mask, p)
    error = ((_sigmoid(np.clip(logits, -30, 30)) - y) / len(y)).astype(np.float32)
    d_pooled = error[:, None] * p["out"]
    d_share = np.einsum("tbh,bh->tb", states, d_pooled)
    d_score = share * (d_share - (share * d_share).sum(0))
    d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * p["query"]
    d_a, d_forward = _back(kept[0], mask, p["forward"], d_states[:, :, :HIDDEN])
    d_b, d_backward = _back(kept[1], mask, p["backward"], d_states[:, :, HIDDEN:])
    d_gates = np.concatenate([d_a, d_b], 2).reshape(-1, 6 * HIDDEN)
    by_word = np.stack([np.bincount(local.ravel(), g, len(used)) for g in d_gates.T], 1).astype(np.float32)
    d_vectors = np.repeat(by_word @ p["input"].T / sizes[:, None].astype(np.float32), sizes, axis=0)
    return {"table": np.stack([np.bincount(entries, g, FEATURES) for g in d_vectors.T], 1).astype(np.float32),
            "input": vectors.T @ by_word, "bias": by_word.sum(0), "forward": d_forward, "backward": d_backward,
            "query": np.einsum("tb,tbh->h", d_score, states), "out": pooled.T @ error, "level": error.sum(keepdims=True)}


def fit(texts: list[str], labels: np.ndarray) -> dict[str, np.ndarray] | None:
    """Parameters learnt from labelled texts, or None without texts of both classes."""
    number: dict[bytes, int] = {}
    rows, owners, y = [], [], []
    for text, label in zip(texts, labels.tolist()):
        if words := words_of(text):
            ids = np.array([number.setdefault(w, len(number)) for w in words] + [-1])
            windows = ids[windows_of(len(words))]
            rows.append(windows)
            owners.append(np.full(len(windows), len(y)))
            y.append(label)
    if len(set(y)) < 2:
        return None
    windows, owner, y = np.concatenate(rows), np.concatenate(owners), np.array(y, np.float32)
    begins = np.flatnonzero(np.diff(owner, prepend=-1))
    at, starts = word_features(list(number))
    p, rng = new_parameters(), np.random.default_rng(SEED)
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    for epoch in range(max(EPOCHS, TEXT_VISITS // len(y))):
        gate_table = word_vectors(p["table"], at, starts) @ p["input"] + p["bias"]
        logits = window_logits(gate_table, windows, p)
        best = np.maximum.reduceat(logits, begins)
        worst = np.flatnonzero(logits == best[owner])
        picked = [worst[np.unique(owner[worst], return_index=True)[1]]] if epoch else []
        # Any window of a clean text is clean; at first, any of a toxic one may hold the cause.
        sizes = np.diff(np.append(begins, len(owner)))
        anywhere = begins + (rng.random(len(begins)) * sizes).astype(np.int64)
        picked.append(anywhere if epoch < 2 else anywhere[y == 0])
        chosen = rng.permutation(np.concatenate(picked))
        for begin in range(0, len(chosen), BATCH):
            step += 1
            rows = chosen[begin:begin + BATCH]
            for k, g in _gradients(windows[rows], y[owner[rows]], at, starts, p).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                p[k] -= RATE * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return p


class Scorer:
    """Scores texts; remembers the gate inputs of words it has met."""

    def __init__(self, parameters: dict[str, np.ndarray], most_words: int = 200_000):
        self.p, self.most = parameters, most_words
        self.number: dict[bytes, int] = {}
        self.gates = np.empty((0, 6 * HIDDEN), np.float32)

    def _learn(self, words: set[bytes]) -> None:
        new = [w for w in words if w not in self.number]
        if len(self.number) + len(new) > self.most:
            self.number, self.gates, new = {}, self.gates[:0], list(words)
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            vectors = word_vectors(self.p["table"], *word_features(new))
            self.gates = np.concatenate([self.gates, vectors @ self.p["input"] + self.p["bias"]])

    def scores(self, texts: list[str]) -> np.ndarray:
        """Toxicity from 0 to 1 of each text; 0 without words."""
        split = [words_of(t) for t in texts]
        self._learn({w for words in split for w in words})
        rows = [np.append(np.fromiter(map(self.number.__getitem__, words), np.int64, len(words)), -1)[windows_of(len(words))]
                for words in split if words]
        found = np.zeros(len(texts))
        if rows:
            begins = np.cumsum([0, *map(len, rows[:-1])])
            worst = np.maximum.reduceat(window_logits(self.gates, np.concatenate(rows), self.p), begins)
            found[[bool(words) for words in split]] = _sigmoid(np.clip(worst.astype(float), -30, 30))
        return found
