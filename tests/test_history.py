"""Tables that several loads change, on made-up rows."""

from __future__ import annotations

import datetime as dt

from strata.operators.history import add_versions, merge_load

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id bigint, a string, b int")


def _sorted(df):
    return sorted(map(tuple, df.collect()))


def test_loads_insert_update_and_keep(spark):
    first = merge_load(None, _rows(spark, [(5, "x", None), (3, None, 1), (9, "z", 2)]), "sk", "id", D1)
    assert _sorted(first) == [(1, 3, None, 1, D1, D1), (2, 5, "x", None, D1, D1), (3, 9, "z", 2, D1, D1)]
    load = _rows(spark, [(5, "x", None), (3, "y", 1), (4, None, None), (1, "n", 0)])
    second = merge_load(first, load, "sk", "id", D2)
    expected = [(1, 3, "y", 1, D1, D2), (2, 5, "x", None, D1, D1), (3, 9, "z", 2, D1, D1),
                (4, 1, "n", 0, D2, D2), (5, 4, None, None, D2, D2)]
    assert _sorted(second) == expected
    assert _sorted(merge_load(second, load, "sk", "id", D3)) == expected


def test_versions_close_when_their_successor_begins(spark):
    first = add_versions(None, _rows(spark, [(7, "x", None), (2, "y", 1)]), "sk", "id", D1)
    rows = _rows(spark, [(7, "x", 1), (2, "y", 1), (1, None, None)])
    second = add_versions(first, rows, "sk", "id", D2)
    expected = [(1, 2, "y", 1, D1, None, True), (2, 7, "x", None, D1, D2, False),
                (3, 1, None, None, D2, None, True), (4, 7, "x", 1, D2, None, True)]
    assert sorted(_sorted(second)) == expected
    assert _sorted(add_versions(second, rows, "sk", "id", D3)) == expected
    third = _sorted(add_versions(second, _rows(spark, [(7, "x", None)]), "sk", "id", D3))
    assert third[3] == (4, 7, "x", 1, D2, D3, False) and third[4] == (5, 7, "x", None, D3, None, True)
