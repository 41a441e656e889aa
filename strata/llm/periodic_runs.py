"""Stretches of a text that repeat one phrase again and again.

Each task reads whole texts as words, numbers them and finds their runs by the
Lyndon roots of ``lyndon``. A window of a few words inside a run always occurs
twice, so only stretches made of repeated windows are looked at; that leaves out
most text and no run.

Defined cases: a null or empty text has no words and no runs; repeated rows give
repeated results; a column of ``docs`` with the name of the result is refused.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.lyndon import runs_of
from strata.llm.tables import text_of

MIN_WORDS = 24
MIN_REPEATS = 3
# Odd number that mixes the hashes of neighbouring words.
MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_stretches(words: list[bytes], min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """(begin, end) of the stretches that consist of windows of words occurring more than once.

    In a run of at least ``min_words`` words and ``min_repeats`` periods, every
    window of up to ``min_words * (1 - 2 / min_repeats) + 1`` words has a copy
    one period away. Windows are compared by hash, which can only add stretches.
    """
    if len(words) < min_words:
        return []
    longest = min_words * (min_repeats - 2) // min_repeats + 1
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    width = 1
    while 2 * width <= longest:
        hashes = (hashes[:-width] * MIX) ^ (hashes[width:] + (hashes[:-width] >> np.uint64(29)))
        width *= 2
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    known = np.concatenate([[False], np.isin(hashes, twice), [False]])
    edges = np.flatnonzero(known[1:] != known[:-1])
    spans = zip(edges[::2].tolist(), (edges[1::2] + width - 1).tolist())
    return [(begin, end) for begin, end in spans if end - begin >= min_words]


def text_runs(words: list[bytes], min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Sorted (start, length, period) of every run of a text's words."""
    runs = []
    for begin, end in repeated_stretches(words, min_words, min_repeats):
        number: dict[bytes, int] = {}
        letters = np.array([number.setdefault(w, len(number) + 1) for w in words[begin:end]])
        runs += [(begin + start, *rest) for start, *rest in runs_of(letters, min_words, min_repeats)]
    return sorted(set(runs))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame, text_col: str = "text", into: str = "repeats", min_words: int = MIN_WORDS,
              min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with the struct ``into``: the ``runs`` of the text's words and the text ``collapsed`` to
    one copy of each repeated phrase.

    A run is a longest stretch of at least ``min_words`` words and ``min_repeats``
    periods in which words one period apart are equal; ``start`` counts words from 0.
    """
    if into in docs.columns:
        raise ValueError(f"the documents already have a column {into}")

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            runs, collapsed = [], []
            for text in texts:
                words = text.encode().split()
                found = text_runs(words, min_words, min_repeats)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(without_repeats(words, found).decode())
            yield pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return docs.withColumn(into, search(text_of(text_col)))
