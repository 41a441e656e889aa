"""Column functions on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import (cancellation_flag, cdc_operation_label, format_epoch_micros,
                              lower_trim, prefix_key, state_region, unicode_trim, upper_trim,
                              wait_minutes, weekday_pt)
from strata.functions.dates import parse_iso_timestamp
from strata.functions.text import is_json_object


def test_state_region(spark):
    df = spark.createDataFrame([("SP",), ("am",), ("XX",), (None,), ("DF",), ("RS",)], "uf string")
    got = [r[0] for r in df.select(state_region(F.upper("uf"))).collect()]
    assert got == ["Sudeste", "Norte", "Desconhecida", "Desconhecida", "Centro-Oeste", "Sul"]


def test_weekday_names(spark):
    monday = dt.date(2025, 9, 29)
    df = spark.createDataFrame([(monday + dt.timedelta(days=i),) for i in range(7)], "d date")
    assert [r[0] for r in df.select(weekday_pt("d")).collect()] == [
        "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo"]


def test_epoch_micros_text(spark):
    df = spark.createDataFrame([(1756684745123456,), (None,), (0,)], "t bigint")
    assert [r[0] for r in df.select(format_epoch_micros("t")).collect()] == [
        "2025-08-31 23:59:05", "N/A", "1970-01-01 00:00:00"]


def test_prefix_key_and_flags(spark):
    df = spark.createDataFrame([(3, "ab", "CANCELADA"), (12, None, None), (1, "x", " cancelada")],
                               "i int, k string, s string")
    rows = df.select(prefix_key("i", "k"), cancellation_flag("s")).collect()
    assert [tuple(r) for r in rows] == [("3_ab", True), (None, False), ("1_x", False)]


def test_trims_and_cases(spark):
    # Made-up values with tabs, no-break and ideographic spaces.
    df = spark.createDataFrame([("\t a b ",), ("　X ",), (None,)], "s string")
    rows = df.select(unicode_trim("s"), upper_trim("s"), lower_trim("s")).collect()
    assert [tuple(r) for r in rows] == [("a b", "A B", "a b"), ("X", "X", "x"),
                                        (None, None, None)]


def test_wait_minutes_and_operation_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1), dt.date(2025, 1, 3), "c"),
                                (dt.date(2025, 1, 3), dt.date(2025, 1, 1), "t"),
                                (None, dt.date(2025, 1, 1), None)],
                               "booked date, visit date, op string")
    rows = df.select(wait_minutes("booked", "visit"), cdc_operation_label("op")).collect()
    assert [tuple(r) for r in rows] == [(2880, "CREATE (Inserção)"), (-2880, "Desconhecida"),
                                        (None, "Desconhecida")]


def test_json_objects_and_timestamps_with_white_space_around(spark):
    texts = ['{"a": 1}', '\n\t{"a": 1}\r\n', '{"a": 1} {"b": 2}', "[1]", "{", None]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    assert [r[0] for r in df.select(is_json_object("value")).collect()] == [True, True, False, False, False, False]
    stamps = spark.createDataFrame([("2024-01-02T03:04:05Z",), ("2024-01-02T03:04:05Z\n",)], "t string")
    assert [r[0] is None for r in stamps.select(parse_iso_timestamp("t")).collect()] == [False, True]
