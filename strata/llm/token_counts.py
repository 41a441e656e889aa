"""Token counts by a two-tier table of pre-token lengths.

A byte-level BPE tokenizer first cuts a text into pre-tokens (words with their
leading space, numbers, punctuation) and encodes each alone, so a text's length
is the sum over its pre-tokens. The first tier is a table of the lengths of all
pre-tokens that the vocabulary holds whole - the frequent ones, as vocabularies
are built from frequencies. It is broadcast and no larger than the vocabulary.
The second tier is each worker's cache of the pre-tokens it had to encode. No
pre-token is ever shuffled.

Defined cases: a null text counts as empty and has no tokens; a special token's
string inside a text counts as that one token, as the tokenizer's default is;
repeated rows give repeated results.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.tables import once_per_worker, text_of

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pre-tokens that a worker remembers before it starts afresh, and their greatest length.
CACHE_ENTRIES = 600_000
CACHE_CHARS = 64


def frequent_lengths(spec: str) -> dict[str, int]:
    """Token counts of the pre-tokens that are themselves entries of the vocabulary."""
    tokenizer = Tokenizer.from_str(spec)
    special = {t["content"] for t in json.loads(spec).get("added_tokens", [])}
    words = [tokenizer.decode([i], skip_special_tokens=False)
             for word, i in tokenizer.get_vocab().items() if word not in special]
    whole = [w for w in words if "�" not in w and regex.fullmatch(SPLIT_PATTERN, w)]
    return {w: len(e) for w, e in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False))}


class PreTokenLengths(dict):
    """Lengths by pre-token; one that is missing is encoded and remembered."""

    def __init__(self, frequent: dict[str, int], tokenizer: Tokenizer):
        super().__init__(frequent)
        self.frequent, self.tokenizer = frequent, tokenizer

    def __missing__(self, word: str) -> int:
        n = len(self.tokenizer.encode(word, add_special_tokens=False))
        if len(word) <= CACHE_CHARS:
            if len(self) > len(self.frequent) + CACHE_ENTRIES:
                self.clear()
                self.update(self.frequent)
            self[word] = n
        return n


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the long column ``n_tokens``: tokens of each text for a byte-level BPE ``.json`` file."""
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, frequent_lengths(spec)))
    special = [t["content"] for t in json.loads(spec).get("added_tokens", [])]
    key = f"lengths-{hashlib.sha256(spec.encode()).hexdigest()}"

    @F.pandas_udf("long")
    def n_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = once_per_worker(key, lambda: PreTokenLengths(shared.value[1], Tokenizer.from_str(shared.value[0])))
        length, words = table.__getitem__, regex.compile(SPLIT_PATTERN).findall
        cut = regex.compile("|".join(map(regex.escape, special))) if special else None

        def count(text: str) -> int:
            parts = cut.split(text) if cut else [text]
            return len(parts) - 1 + sum(sum(map(length, words(part))) for part in parts)

        for texts in batches:
            yield texts.map(count).astype("int64")

    return docs.withColumn("n_tokens", n_tokens(text_of(text_col)))
