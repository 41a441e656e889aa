"""Small document tables for the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, ids=None):
        ids = ids or range(1, len(texts) + 1)
        return spark.createDataFrame([(i, t, None, "s", None) for i, t in zip(ids, texts)], SCHEMA)
    return make


# Null and empty texts, white space only, one word, repeated texts, non-ASCII text and a very long one.
ODD_TEXTS = [None, "", " \n\t", "one", "one", words(1, 80), words(1, 80), "Ünïcode ça va 漢字 🙂 \x00 end", words(2, 30_000)]
