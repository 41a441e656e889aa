"""Care histories: DuckDB comparisons on the sample tables and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck
from strata.jobs import clinical as jobs
from strata.plans import care, care_sql

ORACLE = [
    ("inpatient_readmissions", care_sql.INPATIENT_READMISSIONS_SQL),
    ("condition_first_year_cost", care_sql.CONDITION_FIRST_YEAR_COST_SQL),
    ("condition_pairs", care_sql.CONDITION_PAIRS_SQL),
    ("encounter_peak_load", care_sql.ENCOUNTER_PEAK_LOAD_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE, ids=[n for n, _ in ORACLE])
def test_matches_duckdb(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    rel = duck(sf001).sql(sql)
    assert df.columns == rel.columns
    assert_same_rows(df, rel.fetchall())


def _encounters(spark, rows):
    """Made-up encounters (id, patient, class, start, stop) of January 2024, times as (day, hour)."""
    def at(t):
        return t and dt.datetime(2024, 1, t[0], t[1], tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, p, c, at(a), at(b), None) for i, p, c, a, b in rows],
                                 "id string, patient string, encounterclass string, start timestamp, "
                                 "stop timestamp, reasondescription string")


def test_readmission_must_begin_after_the_stay(spark):
    enc = _encounters(spark, [("a", "p", "inpatient", (1, 8), (2, 8)), ("b", "p", "inpatient", (2, 8), (2, 9)),
                              ("b", "p", "inpatient", (2, 8), (2, 9)), ("c", "p", "inpatient", (2, 10), (2, 10)),
                              ("d", "p", "inpatient", (9, 0), (9, 1)), ("e", "q", "inpatient", (3, 0), None),
                              ("f", "p", "home", (2, 9), (2, 11))])
    got = {r["id"]: (r["next_start"] and (r["next_start"].day, r["next_start"].hour), r["readmitted"])
           for r in care.inpatient_readmissions(enc, days=3).collect()}
    assert got == {"a": ((2, 10), True), "b": ((2, 10), True), "c": ((9, 0), False), "d": (None, False)}


def test_peak_load_at_midnight_and_on_quiet_days(spark):
    enc = _encounters(spark, [("a", "p", "x", (1, 8), (5, 0)), ("b", "p", "x", (1, 9), (2, 0)),
                              ("c", "p", "x", (2, 0), (2, 3)), ("d", "p", "x", (1, 7), (1, 8)),
                              ("d", "p", "x", (1, 7), (1, 8)), ("e", "p", "y", (1, 7), (1, 7))])
    got = {r["day"].day: (r["encounters"], r["peak"], r["peak_start"].day, r["peak_start"].hour)
           for r in care.encounter_peak_load(enc).collect()}
    assert got == {1: (3, 2, 1, 9), 2: (2, 2, 2, 0), 3: (1, 1, 3, 0), 4: (1, 1, 4, 0)}
