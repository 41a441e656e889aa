"""Toxicity of texts by the recurrent network of ``toxicity_model``.

Defined cases: a null text counts as empty; texts without words score 0;
without labelled rows of both classes every text scores 0; repeated rows score
alike; the whole of a long text is read, window by window.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.labelled import training_texts
from strata.llm.tables import once_per_worker, return_memory, text_of
from strata.llm.toxicity_model import Scorer, fit

THRESHOLD = 0.5
TEXTS_AT_ONCE = 256
# Labelled texts per class that the network learns from, at most.
SAMPLE_PER_CLASS = 1200


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> dict[str, np.ndarray] | None:
    """Fit the network on the bounded sample of ``labelled.training_texts``."""
    sample = training_texts(docs, labels, label, SAMPLE_PER_CLASS).toPandas()
    return fit(sample["text"].tolist(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: dict[str, np.ndarray] | None, text_col: str = "text") -> DataFrame:
    """``docs`` with the double column ``score``: how likely the text is toxic."""
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    key = f"toxicity-{uuid.uuid4().hex}"

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = once_per_worker(key, lambda: Scorer(shared.value))
        for texts in batches:
            parts = [scorer.scores(texts[i:i + TEXTS_AT_ONCE].tolist()) for i in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)
            return_memory()

    return docs.withColumn("score", score(text_of(text_col)))
