"""Repeated phrases against a search through every period."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm.lyndon import lyndon_groups, runs_of
from strata.llm.periodic_runs import find_runs

from .conftest import ODD_TEXTS, words


def every_run(letters, min_length, min_repeats):
    """All maximal periodic stretches, by trying each period at each place."""
    found = set()
    for period in range(1, len(letters) // min_repeats + 1):
        equal = [a == b for a, b in zip(letters, letters[period:])] + [False]
        begin = None
        for i, same in enumerate(equal):
            if same and begin is None:
                begin = i
            elif not same and begin is not None:
                length = i - begin + period
                piece = letters[begin:begin + length]
                smaller = any(piece[q:] == piece[:-q] for q in range(1, period))
                if length >= max(min_length, min_repeats * period) and not smaller:
                    found.add((begin, length, period))
                begin = None
    return found


def test_lyndon_groups_of_small_sequences():
    rng = random.Random(1)
    for _ in range(300):
        letters = rng.choices(range(1, rng.choice([2, 3, 4])), k=rng.randint(1, 18))
        length, group = lyndon_groups(np.array(letters))
        roots = [letters[i:i + n] for i, n in enumerate(length)]
        for i, root in enumerate(roots):
            is_lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
            assert root == max((letters[i:j] for j in range(i + 1, len(letters) + 1) if is_lyndon(letters[i:j])), key=len)
            assert all((root == other) == (group[i] == g) for other, g in zip(roots, group))


def test_runs_of_random_sequences():
    rng = random.Random(2)
    for _ in range(600):
        letters = rng.choices([1, 2, 3], k=rng.randint(1, 25))
        letters += letters[:rng.randint(1, 7)] * rng.randint(0, 6) + letters[3:7]
        for limits in ((1, 3), (8, 3), (8, 4)):
            assert runs_of(np.array(letters), *limits) == every_run(letters, *limits)
    with pytest.raises(ValueError):
        runs_of(np.array([1, 1]), 2, 2)


def test_repeated_phrases_of_texts(make_docs):
    phrase, long_phrase = words(3, 9), words(4, 700)
    texts = ODD_TEXTS + [
        f"{words(5, 30)} {' '.join([phrase] * 4)} {words(6, 30)}", " ".join([phrase] * 2), "na " * 23, "na\t" * 24,
        "na " * 5000 + "end", f"start {' '.join([long_phrase] * 3)}", f"{' '.join([phrase] * 3)} x {' '.join([phrase] * 3)}"]
    docs = make_docs(texts)
    rows = find_runs(docs).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        split = (text or "").encode().split()
        runs = [tuple(r) for r in row.repeats.runs]
        assert runs == sorted(every_run(split, 24, 3)) if len(split) < 10_000 else runs == []
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.repeats.collapsed.encode() == b" ".join(w for i, w in enumerate(split) if i not in dropped)
    assert [len(r.repeats.runs) for r in rows[len(ODD_TEXTS):]] == [1, 0, 0, 1, 1, 1, 2]
    assert find_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs.withColumnRenamed("lang", "repeats"))
