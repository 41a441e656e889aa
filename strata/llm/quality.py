"""Text quality by a factorisation machine.

A document's features are its hashed words and statistics of its structure
(letter case, symbols, repetition of words and lines, length). Besides a weight
per feature, the machine has a short vector per feature; each pair of features
interacts by the product of their vectors. The sum over all pairs is half of
(square of the sum - sum of the squares), so a text is scored in time linear in
its distinct words.

Defined cases: a null text counts as empty and is scored from its (zero)
statistics; without labelled rows of both classes every text scores 0.5;
repeated rows score alike.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.labelled import training_texts
from strata.llm.tables import text_of

WORD_BUCKETS = 1 << 14
FACTORS = 8
EPOCHS = 12
BATCH = 128
SEED = 7

# Byte classes: 0 other, 1 lower-case letter, 2 upper-case letter, 3 digit, 4 white space,
# 5 sentence punctuation, 6 other ASCII symbol, 7 part of a non-ASCII character.
BYTE_CLASS = np.zeros(256, np.uint8)
for _class, _bytes in enumerate([range(97, 123), range(65, 91), range(48, 58), b" \t\n\r\x0b\x0c", b".,;:'\"?-",
                                 b"!#$%&()*+/<=>@[\\]^_`{|}~", range(128, 256)], start=1):
    BYTE_CLASS[list(_bytes)] = _class
N_STATISTICS = 15


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: hashed words first, then the statistics."""
    data = text.encode()
    words = Counter(data.lower().split())
    n_words = sum(words.values())
    buckets = np.fromiter((zlib.crc32(w) % WORD_BUCKETS for w in words), np.int64, len(words))
    counts = np.log1p(np.fromiter(words.values(), np.float32, len(words)))
    norm = float(np.sqrt((counts * counts).sum())) or 1.0
    shares = np.bincount(BYTE_CLASS[np.frombuffer(data, np.uint8)], minlength=8) / max(1, len(data))
    lines = [line for line in text.split("\n") if line.strip()]
    statistics = np.array([
        1.0, *shares[1:],
        np.log1p(n_words) / 8, np.log1p(len(lines)) / 8,
        len(words) / max(1, n_words),
        max(words.values(), default=0) / max(1, n_words),
        1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, len(data) / max(1, n_words) / 20),
        min(1.0, n_words / max(1, len(lines)) / 100)], np.float32)
    return (np.concatenate([buckets, WORD_BUCKETS + np.arange(N_STATISTICS)]),
            np.concatenate([counts / norm, statistics]))


def _outputs(at: np.ndarray, x: np.ndarray, starts: np.ndarray, weights: np.ndarray, vectors: np.ndarray):
    """Logit per document, and the sums of vectors that the gradient needs."""
    scaled = vectors[at] * x[:, None]
    sums = np.add.reduceat(scaled, starts)
    pairs = 0.5 * (sums * sums - np.add.reduceat(scaled * scaled, starts)).sum(1)
    return np.add.reduceat(weights[at] * x, starts) + pairs, sums, scaled


def fit(features: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and vectors that minimise the logistic loss (AdaGrad over mini-batches)."""
    rng = np.random.default_rng(SEED)
    size = WORD_BUCKETS + N_STATISTICS
    weights = np.zeros(size, np.float32)
    vectors = rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32)
    if len(set(labels.tolist())) < 2:
        return weights, np.zeros_like(vectors)
    seen_w, seen_v = np.full(size, 1e-6, np.float32), np.full((size, FACTORS), 1e-6, np.float32)
    for _ in range(EPOCHS):
        order = rng.permutation(len(labels))
        for begin in range(0, len(order), BATCH):
            rows = order[begin:begin + BATCH]
            sizes = np.array([len(features[i][0]) for i in rows])
            at = np.concatenate([features[i][0] for i in rows])
            x = np.concatenate([features[i][1] for i in rows]).astype(np.float32)
            logits, sums, scaled = _outputs(at, x, np.cumsum(sizes) - sizes, weights, vectors)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels[rows]) / len(rows)
            per_entry = (np.repeat(error, sizes) * x).astype(np.float32)
            grad_w = np.bincount(at, per_entry, size).astype(np.float32) + 1e-5 * weights
            by_entry = per_entry[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
            grad_v = np.stack([np.bincount(at, by_entry[:, f], size) for f in range(FACTORS)], 1) + 1e-5 * vectors
            seen_w += grad_w**2
            seen_v += grad_v**2
            weights -= 0.1 * grad_w / np.sqrt(seen_w)
            vectors -= (0.03 * grad_v / np.sqrt(seen_v)).astype(np.float32)
    return weights, vectors


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality") -> tuple[np.ndarray, np.ndarray]:
    """Fit the machine on the bounded sample of ``labelled.training_texts``.

    Executors turn the sampled texts into features; the driver gets those alone.
    """
    @F.pandas_udf("struct<at:array<long>,x:array<float>>")
    def features(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_features(t) for t in texts], columns=["at", "x"])

    rows = training_texts(docs, labels, label).select("label", features("text").alias("f")).select("label", "f.*")
    sample = rows.toPandas()
    return fit(list(zip(sample["at"], sample["x"])), sample["label"].to_numpy())


def score_quality(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with the double column ``score``: how likely the text has label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, vectors = shared.value
        start = np.zeros(1, np.int64)
        for texts in batches:
            logits = np.array([_outputs(*text_features(t), start, weights, vectors)[0][0] for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return docs.withColumn("score", score(text_of(text_col)))
