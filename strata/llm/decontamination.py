"""Benchmark decontamination with an FM-index per shard of the corpus.

Documents and benchmark items are read as words; a phrase is ``PHRASE_WORDS``
consecutive words of an item, or the whole of a shorter item. Each task cuts
its documents into shards, indexes a shard's words (``fm_index``) and searches
all phrases in it at once, backwards from their last words. The positions of
the occurrences give spans, which merge into the words to remove.

Only words that some item has can be part of a phrase, so all others are
separators, and stretches between separators that are too short for any phrase
are left out of the index. Phrases are broadcast in blocks of bounded size and
every block is searched in every document; between blocks the findings are
written, so that a worker holds one block at a time.

Defined cases: null texts have no words; items without words match nothing; an
item without an id marks words but is not named; phrases never reach from one
document into the next; repeated rows give repeated results; a column ``found``
of the documents is refused.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.fm_index import FMIndex
from strata.llm.tables import stored, text_of

PHRASE_WORDS = 10
# Words that a shard's index holds, at most, unless a single document has more.
SHARD_WORDS = 1 << 20
# Benchmark text that one broadcast carries.
BLOCK_BYTES = 16 * 2**20

# ASCII letters in lower case, digits and non-ASCII bytes make up words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class Phrases:
    """The distinct phrases of a block of items as word numbers, by length."""

    def __init__(self, items: list[tuple[str, str]]):
        self.number: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            n = min(PHRASE_WORDS, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                owners.setdefault(tuple(ids[i:i + n]), set()).add(item_id)
        by_length: dict[int, list[tuple[int, ...]]] = {}
        for phrase in owners:
            by_length.setdefault(len(phrase), []).append(phrase)
        self.groups = [(np.array(group), [owners[p] - {None} for p in group]) for group in by_length.values()]
        self.shortest = min(by_length, default=0)


def find_phrases(documents: list[np.ndarray], phrases: Phrases) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """Per document (as word numbers, 0 for a word that no item has): merged spans and items found."""
    pieces, origins = [], []
    for number, ids in enumerate(documents):
        known = np.concatenate([[False], ids > 0, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        for begin, end in zip(edges[::2], edges[1::2]):
            if end - begin >= phrases.shortest:
                pieces += [ids[begin:end], [0]]
                origins.append((number, begin, end - begin + 1))
    spans: list[list[tuple[int, int]]] = [[] for _ in documents]
    items: list[set[str]] = [set() for _ in documents]
    if pieces:
        index = FMIndex(np.concatenate(pieces).astype(np.int64))
        owner, shift, sizes = np.array(origins).T
        starts = np.cumsum(sizes) - sizes
        for group, owners in phrases.groups:
            which, at = index.locate(*index.search(group))
            piece = np.searchsorted(starts, at, side="right") - 1
            begin = at - starts[piece] + shift[piece]
            for doc, b, w in zip(owner[piece].tolist(), begin.tolist(), which.tolist()):
                spans[doc].append((b, b + group.shape[1]))
                items[doc].update(owners[w])
    return [(merge_spans(s), i) for s, i in zip(spans, items)]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlap that cover the same words."""
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items in blocks of about ``BLOCK_BYTES``."""
    rows = benchmark.select(F.col("item_id").cast("string"), text_of().alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = total // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for b in range(count):
        yield [tuple(r) for r in rows.where(block == b).collect()]


def _search(shared: Broadcast) -> Callable[..., Column]:
    """Function that adds a block's findings to the earlier ones of each text."""
    @F.pandas_udf("n_words long, spans array<struct<begin:int,end:int>>, items array<string>")
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        phrases = Phrases(shared.value)
        for texts, earlier in batches:
            hits, shard, sizes, waiting = [], [], [], 0
            for text in texts:
                words = words_of(text)
                shard.append(np.fromiter(map(phrases.number.get, words, repeat(0)), np.int64, len(words)))
                sizes.append(len(words))
                waiting += len(words)
                if waiting >= SHARD_WORDS:
                    hits += find_phrases(shard, phrases)
                    shard, waiting = [], 0
            hits += find_phrases(shard, phrases)
            before = ([(s["begin"], s["end"]) for s in spans] for spans in earlier["spans"])
            yield pd.DataFrame({
                "n_words": sizes,
                "spans": [[{"begin": b, "end": e} for b, e in merge_spans(s + old)] for (s, _), old in zip(hits, before)],
                "items": [sorted(i.union(old)) for (_, i), old in zip(hits, earlier["items"])]},
                columns=["n_words", "spans", "items"])

    return search


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``found``: ``n_words``, the ``spans`` of words (begin, end) that
    occur in the benchmark, and the ``items`` they come from."""
    if "found" in docs.columns:
        raise ValueError("the documents already have a column found")
    found = docs.withColumn("found", F.struct(
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"),
        F.array().cast("array<string>").alias("items")))
    shared = None
    for items in _blocks(benchmark):
        if shared:
            found = stored(found, "benchmark-findings")
            shared.unpersist()
        shared = docs.sparkSession.sparkContext.broadcast(items)
        found = found.withColumn("found", _search(shared)(text_of(text_col), "found"))
    return found


def hit_words(found: str = "found") -> Column:
    """Number of words inside the spans of ``find_benchmark``."""
    return F.aggregate(f"{found}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
