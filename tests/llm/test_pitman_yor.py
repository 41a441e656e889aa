"""Seating of customers against seating them one by one."""

import numpy as np
import pyarrow as pa
import pytest

from strata.llm.language_model import in_blocks
from strata.llm.pitman_yor import DISCOUNT, BatchDraws, log_gamma, seat


def test_log_gamma_of_factorials():
    x = np.array([1.0, 2, 5, 11, 0.5])
    assert log_gamma(x) == pytest.approx(np.log([1, 1, 24, 3628800, np.sqrt(np.pi)]), abs=1e-9)


@pytest.mark.parametrize("customers,opening", [(1, 1.0), (2, 0.5), (20, 1.0), (64, 0.1), (65, 3.0), (700, 0.4)])
def test_tables_are_as_many_as_one_by_one(customers, opening):
    rng, rooms = np.random.default_rng(1), 20_000
    tables = np.ones(rooms)
    for seated in range(1, customers):
        tables += rng.random(rooms) < opening / (opening + seated - DISCOUNT * tables)
    drawn = seat(np.full(rooms, customers), opening, rng)
    assert drawn.mean() == pytest.approx(tables.mean(), rel=0.02)
    assert drawn.std() == pytest.approx(tables.std(), rel=0.05, abs=1e-9)
    assert drawn.max() <= customers


def test_small_batches_are_seated_together():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(i, i + 10))}) for i in range(0, 70, 10)]
    blocks = list(in_blocks(iter(batches), 30))
    assert [b.num_rows for b in blocks] == [30, 30, 10]
    assert [n for b in blocks for n in b["n"].to_pylist()] == list(range(70))
    assert list(in_blocks(iter([]))) == []


def test_batches_are_seated_alike_alone_and_together():
    customers, keys = np.random.default_rng(3).integers(1, 300, 900), np.arange(900)
    together = seat(customers, 2.5, BatchDraws(keys, [400, 0, 500], 1))
    alone = [seat(customers[part], 2.5, BatchDraws(keys[part], [len(keys[part])], 1)) for part in (slice(400), slice(400, 900))]
    assert (together == np.concatenate(alone)).all()
