"""Byte-level BPE encoding and decoding with a queue of merges by rank.

The pre-tokens that a worker has not met before are encoded together. Their
bytes form linked lists of parts. Every neighbouring pair that the vocabulary
can merge waits in the bucket of the merge's rank, and a hierarchical bitmap
over the ranks gives the lowest filled bucket with a few find-first-set steps.
A bucket is merged at once; only the neighbours of merged parts get new pairs,
and entries whose pair has changed since are skipped when they come up. The
work is therefore near linear in the length of the pre-tokens, however long
they are.

Defined cases: a null text counts as empty and has no tokens; the strings of
special tokens are ordinary text; decoding returns exactly the text's bytes; a
vocabulary whose ranks are no order of merges is refused.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import once_per_worker, return_memory, text_of
from strata.llm.token_counts import SPLIT_PATTERN

# Characters of texts that are encoded together, and of pre-tokens that a worker remembers.
CHARS_AT_ONCE = 2_000_000
REMEMBERED_CHARS = 3_000_000
# Texts that are decoded together.
DECODED_AT_ONCE = 500
# Ranks that share one bitmap of the lower level.
BLOCK_BITS = 9
BLOCK = 1 << BLOCK_BITS
# In place of a token: the border of a pre-token, and a part that was merged into the one before it.
BORDER, GONE = -1, -2


class RankQueue:
    """Positions that wait by rank: ``low`` has the filled ranks of each block, ``top`` the filled blocks."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.low: dict[int, int] = {}
        self.top = 0

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Let each of ``positions`` wait at its rank; negative ranks are left out."""
        order = np.argsort(ranks, kind="stable")
        order = order[np.searchsorted(ranks[order], 0):]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, start, stop in zip(ranks[cuts[:-1]].tolist(), cuts, cuts[1:]):
            if rank in self.buckets:
                self.buckets[rank].append(positions[start:stop])
            else:
                self.buckets[rank] = [positions[start:stop]]
                block = rank >> BLOCK_BITS
                self.low[block] = self.low.get(block, 0) | 1 << (rank & BLOCK - 1)
                self.top |= 1 << block

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest filled rank and the positions that wait there, in order."""
        block = (self.top & -self.top).bit_length() - 1
        bits = self.low[block]
        rank = block << BLOCK_BITS | (bits & -bits).bit_length() - 1
        self.low[block] = bits = bits & bits - 1
        if not bits:
            self.top &= self.top - 1
        waiting = self.buckets.pop(rank)
        return rank, waiting[0] if len(waiting) == 1 else np.sort(np.concatenate(waiting))


class Vocabulary:
    """The tokens of a ``.tiktoken`` file and the rank at which two neighbours merge."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        halves = [(ranks[token[:k]] << 32 | ranks[token[k:]], rank) for token, rank in ranks.items()
                  for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self.pairs, self.merged = np.array([*sorted(halves), (2**62, -1)]).T.copy()  # the last ends every search
        if any(size != 1 for size in np.diff(self.encode(list(ranks))[1])):
            raise ValueError("the vocabulary has tokens that its own merges do not build")

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that ``left`` and ``right`` make together, or -1."""
        pair = (left << 32) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def encode(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``pieces``, and the offsets at which those of each begin and end.

        In each piece the pair of lowest rank merges first, the leftmost of
        equals before others. A part is named by its first position;
        ``after`` and ``before`` lead to its neighbours, and ``pair`` has the
        rank at which it merges with the next one. As the vocabulary's merges
        build all of its tokens, a merge never makes a pair of lower rank, so
        that a bucket's merges cannot disturb each other.
        """
        borders = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        token = self.of_byte[np.frombuffer(b"\0".join([b"", *pieces, b""]), np.uint8)]
        token[borders] = BORDER
        after, before = np.arange(1, len(token) + 1), np.arange(-1, len(token) - 1)
        pair = np.append(self.merge_rank(token[:-1], token[1:]), -1)
        queue, last = RankQueue(), -1
        queue.add(pair, np.arange(len(pair)))
        while queue.top:
            rank, at = queue.pop()
            if rank < last:
                raise ValueError("the vocabulary's ranks are not an order of merges")
            last = rank
            at = at[pair[at] == rank]  # others are stale: one of their parts has been merged since
            if not len(at):
                continue
            chained = at[1:] == after[at[:-1]]
            if chained.any():  # as in "aaa": every other pair of a chain, from its left end
                place = np.arange(len(at))
                first = np.maximum.accumulate(np.where(np.append(False, chained), 0, place))
                at = at[(place - first) % 2 == 0]
            gone = after[at]
            after[at] = stop = after[gone]
            before[stop] = at
            token[at], token[gone], pair[gone] = rank, GONE, -1
            left = before[at]
            changed = np.concatenate([left[token[left] != rank], at])
            pair[changed] = found = self.merge_rank(token[changed], token[after[changed]])
            queue.add(found, changed)
        alive = token >= 0
        return token[alive].astype(np.int32), np.cumsum(alive)[borders]


class Encoder(dict):
    """Ids by pre-token, as the bytes of 32-bit numbers."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.chars = 0

    def learn(self, words: set[str]) -> None:
        """Encode those of ``words`` that are not remembered."""
        if self.chars > REMEMBERED_CHARS:
            self.clear()
            self.chars = 0
        new = [w for w in words if w not in self]
        ids, offsets = self.vocabulary.encode([w.encode() for w in new])
        data, cuts = ids.tobytes(), (offsets * ids.itemsize).tolist()
        self.update(zip(new, map(data.__getitem__, map(slice, cuts, cuts[1:]))))
        self.chars += sum(map(len, new))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        words = list(map(self.split, texts))
        self.learn(set().union(*words))
        return [b"".join(map(self.__getitem__, w)) for w in words]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: base64 of the token, a space, its rank."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _with_encoder(docs: DataFrame, ranks_path: str) -> Callable[[], Encoder]:
    """A function that returns the worker's encoder; the vocabulary travels once as a broadcast."""
    ranks = read_ranks(ranks_path)
    key = f"encoder-{hashlib.sha256(repr(ranks).encode()).hexdigest()}"
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks))
    return lambda: once_per_worker(key, lambda: Encoder(shared.value))


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in turn, in lists of about ``CHARS_AT_ONCE`` characters."""
    portion, chars = [], 0
    for text in texts:
        portion.append(text.as_py())
        chars += len(portion[-1])
        if chars >= CHARS_AT_ONCE:
            yield portion
            portion, chars = [], 0
    if portion:
        yield portion


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, an array of int per text."""
    encoder = _with_encoder(docs, ranks_path)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for portion in chain.from_iterable(map(_portions, batches)):
            ids = encoder().encode(portion)
            offsets = np.cumsum([0, *map(len, ids)]) // 4
            yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            return_memory()

    return docs.withColumn("token_ids", token_ids(text_of(text_col)))


def decode_ids(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with ``decoded``, the bytes of each array of token ids."""
    encoder = _with_encoder(docs, ranks_path)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for start in range(0, len(ids), DECODED_AT_ONCE):
                yield pa.array([encoder().decode(of_text.values.to_numpy().tolist())
                                for of_text in ids.slice(start, DECODED_AT_ONCE)], pa.binary())

    return docs.withColumn("decoded", decoded(F.coalesce(ids_col, F.array().cast("array<int>"))))


def encode_and_decode(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, as :func:`encode_texts` and :func:`decode_ids` give them.

    One Python worker a task does both, so an executor holds half as many vocabularies.
    """
    encoder = _with_encoder(docs, ranks_path)

    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for portion in chain.from_iterable(map(_portions, batches)):
            ids = [np.frombuffer(of_text, np.int32) for of_text in encoder().encode(portion)]
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            decoded = pa.array((encoder().decode(of_text.tolist()) for of_text in ids), pa.binary())
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))), decoded],
                                             ["token_ids", "decoded"])
            return_memory()

    both = docs.select("*", coded(text_of(text_col)).alias("_coded"))
    return both.withColumns({"token_ids": F.col("_coded.token_ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")
