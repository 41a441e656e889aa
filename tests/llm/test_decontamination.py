"""Benchmark phrases in documents against a plain search, with items in several blocks."""

from __future__ import annotations

import random
import re

import pytest

import strata.llm.decontamination as decontamination
from strata.llm.decontamination import find_benchmark

from .conftest import ODD_TEXTS, words


def plain_search(text, items):
    """(words, hit positions, items found) by comparing every window at every place."""
    split = lambda t: re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    doc, hit, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        n = min(10, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(doc) - n + 1) if n else ():
            if tuple(doc[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item_id)
    return len(doc), hit, sorted(found)


@pytest.mark.parametrize("block_bytes", [2**24, 300])
def test_every_block_is_searched(make_docs, spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    items = [(f"i{i}", words(i, rng.randint(1, 25))) for i in range(30)] + [("none", None), ("same", words(3, 12))]
    texts = [t for t in ODD_TEXTS if len(t or "") < 10_000] + [t.upper() for _, t in items if t]
    texts += [f"{words(100 + i, 30)} {items[i][1]} {items[-i - 3][1][:60]}" for i in range(12)]
    found = find_benchmark(make_docs(texts), spark.createDataFrame(items, "item_id string, text string"))
    for row, text in zip(found.orderBy("doc_id").collect(), texts):
        hit = {i for s in row.found.spans for i in range(s.begin, s.end)}
        assert (row.found.n_words, hit, row.found["items"]) == plain_search(text, items)
