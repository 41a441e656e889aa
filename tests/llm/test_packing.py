"""Packing of documents into training sequences: token ids, places and tightness."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.packing import best_fit, joined_sequences, pack_sequences
from strata.llm.word_tokens import WordIds, cut_pieces, encode_words

from .conftest import ODD_TEXTS, words

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def one_by_one(lengths, capacity):
    """How full the sequences are if each piece, the longest first, goes to the fullest that has room."""
    filled = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, f in enumerate(filled) if f + length <= capacity]
        if fitting:
            filled[max(fitting, key=filled.__getitem__)] += length
        else:
            filled.append(length)
    return sorted(filled)


def test_sweeps_equal_placing_one_by_one():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([1, 7, 50])
        lengths = [rng.randint(1, rng.randint(1, capacity)) for _ in range(rng.randint(0, 80))]
        sequence, offset, filled = best_fit(np.array(lengths, np.int64), capacity)
        assert sorted(filled.tolist()) == one_by_one(lengths, capacity)
        taken = Counter((s, o + i) for s, o, n in zip(sequence.tolist(), offset.tolist(), lengths) for i in range(n))
        assert all(n == 1 for n in taken.values())
        assert sorted(taken) == [(s, i) for s, n in enumerate(filled.tolist()) for i in range(n)]
    with pytest.raises(ValueError):
        best_fit(np.array([3, 8]), 7)


@pytest.mark.parametrize("lengths", [
    [random.Random(5).randint(1, 90) for _ in range(900)], [70] * 400, [100] * 30 + [1] * 500, [3], []])
def test_packing_in_lanes(spark, lengths):
    rows = [(i, n, None if i % 3 else 2**60 + i) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows + rows[:1], "id long, length long, node long")
    packed = pack_sequences(pieces, 100, lane_pieces=64).collect()
    assert Counter((r.id, r.length, r.node) for r in packed) == Counter(rows + rows[:1])
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)]).tolist()
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 100
    least = len(one_by_one(lengths + lengths[:1], 100))
    assert least <= len(sequences) <= least * 1.02 + 1


def test_ids_of_whole_texts(make_docs):
    # Made-up texts with special strings, contractions and combining marks around white space.
    texts = ODD_TEXTS + ["x<|endoftext|>y <|startoftext|>", "DON'T  stop\x0b now\x1c12 ́é", "ΟΔΟΣ ΑΣ", words(9, 4000),
                         "end. so, a1!? x.' it's. '. é. q&&&\u0301 end.\n", "z.<|endoftext|>. t.\xa0u ... 5,5, w.\u200b"]
    library = Tokenizer.from_file(VOCABULARY)
    expected = {i: library.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts, 1)}
    pieces = cut_pieces(encode_words(make_docs(texts), VOCABULARY), 500)
    found = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found[r.doc_id]) == 500 * r.piece and r.length <= 500
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert len(found[r.doc_id]) == r.start + r.length
    assert found == expected
    whole = joined_sequences(pack_sequences(pieces.select("ids", "length"), 500))
    assert whole.agg(F.sum(F.octet_length("ids"))).first()[0] == 4 * sum(map(len, expected.values()))
    assert encode_words(make_docs([]), VOCABULARY).count() == 0
    with pytest.raises(ValueError):
        encode_words(make_docs(texts).withColumnRenamed("lang", "ids"), VOCABULARY)
    with pytest.raises(ValueError):
        encode_words(make_docs(texts), VOCABULARY.replace("word_bpe_49k", "byte_bpe_50k"))


def test_plain_words_skip_the_tokenizers_normaliser():
    with open(VOCABULARY, encoding="utf-8") as file:
        known = WordIds(file.read())
    library, slow = known.tokenizer, []

    class Watched:
        def encode(self, text, **options):
            slow.append(text)
            return library.encode(text, **options)

    known.tokenizer = Watched()
    # Made-up words: only those with a combining mark, a contraction or a special string need the whole tokenizer.
    text = "Straße, ÉCOLE$$$ naïve?! ĳs a1. o\u0308l it's İn x<|endoftext|> Straße"
    assert np.frombuffer(known.encode(text.encode(), b""), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert slow == [",", "$$$", "?!", "a1", ".", "o\u0308l", "it's", "İn", "x<|endoftext|>"]


def test_added_tokens_inside_plain_words(make_docs, tmp_path):
    library = Tokenizer.from_file(VOCABULARY)
    library.add_tokens(["pad"])
    library.save(str(tmp_path / "padded.json"))
    text = "padlock lock keypad"
    ids = encode_words(make_docs([text]), str(tmp_path / "padded.json")).first().ids
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids + [0]
