"""Clinical layers: DuckDB comparisons on the sample tables and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from strata.jobs import clinical as jobs
from strata.operators.quality import QualityGateError
from strata.plans import clinical, clinical_sql
from strata.sources.tables import Warehouse

ORACLE = [
    ("silver_patients", clinical_sql.SILVER_PATIENTS_SQL),
    ("silver_encounters", clinical_sql.SILVER_ENCOUNTERS_SQL),
    ("silver_conditions", clinical_sql.SILVER_CONDITIONS_SQL),
    ("gold_obt_encounters", clinical_sql.GOLD_OBT_ENCOUNTERS_SQL),
    ("gold_patient_summary", clinical_sql.GOLD_PATIENT_SUMMARY_SQL),
    ("gold_encounter_summary", clinical_sql.GOLD_ENCOUNTER_SUMMARY_SQL),
    ("clinical_table_profile", clinical_sql.CLINICAL_TABLE_PROFILE_SQL),
    ("gold_condition_summary", clinical_sql.GOLD_CONDITION_SUMMARY_SQL),
    ("clinical_quality_gate", clinical_sql.CLINICAL_QUALITY_GATE_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLE, ids=[n for n, _ in ORACLE])
def test_matches_duckdb(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    con = duck(sf001)
    rel = con.sql(sql)
    assert df.columns == rel.columns
    assert_same_rows(df, rel.fetchall())


def _patients(spark, rows):
    schema = ("id string, birthdate string, deathdate string, first string, middle string, "
              "last string, gender string, race string, ethnicity string, "
              "healthcare_expenses double, healthcare_coverage double, income double")
    return spark.createDataFrame(rows, schema)


def test_full_name_whitespace_and_nulls(spark):
    # Made-up patient rows for the test.
    rows = [("a", None, None, " Ada", None, "Lee\t", "F", "x", "y", 10.0, 5.0, None),
            ("b", None, "2020-01-01", None, None, None, "M", "x", "y", None, None, 3.0),
            ("c", None, None, "Jo  Ann", " de  la ", "Cruz ", "F", "x", "y",
             1.0, 2.0, 1.0)]
    out = {r["id"]: r for r in clinical.silver_patients(_patients(spark, rows)).collect()}
    assert out["a"]["full_name"] == "Ada Lee"
    assert out["b"]["full_name"] == ""
    assert out["c"]["full_name"] == "Jo Ann de la Cruz"
    assert out["a"]["income"] == 0.0 and out["b"]["income"] == 3.0
    assert out["a"]["coverage_minus_expenses"] == -5.0 and out["a"]["over_expenses"] == 1
    assert out["b"]["coverage_minus_expenses"] == 0.0 and out["b"]["over_expenses"] == 0
    assert out["b"]["death"] == "dead" and out["a"]["death"] == "alive"


def test_parenthetical_split(spark):
    rows = [("A (x) B (y)",), ("A",), ("A ()",), (None,), ("Stress (a) at work (b)",),
            ("x ( y (z)",), ("a) b (c",)]
    df = spark.createDataFrame([(None, None, None, None, 1, d) for (d,) in rows],
                               "start string, stop string, patient string, encounter string, "
                               "code bigint, description string")
    got = [(r["condition"], r["condition_type"]) for r in clinical.silver_conditions(df).collect()]
    assert got == [("A", "x"), ("A", None), ("A", ""), (None, None), ("Stress", "a"),
                   ("x", " y (z"), ("a) b (c", None)]


def test_timestamp_parsing_and_duration(spark):
    cols = ("id string, start string, stop string, patient string, encounterclass string, "
            "code bigint, description string, base_encounter_cost double, "
            "total_claim_cost double, payer_coverage double, reasondescription string")
    rows = [("1", "2020-01-01T10:00:00Z", "junk", "p", "c", 1, "d", 1.0, 1.0, 1.0, None),
            ("2", "2020-01-01T10:00:00Z", "2020-01-01T09:30:00Z", "p", "c", 1, "d", 1.0, 1.0,
             1.0, None),
            ("3", "2020-01-01T10:00:00+01:00", "2020-01-01 10:00:00", "p", "c", 1, "d", 1.0,
             1.0, 1.0, None),
            ("4", "2019-02-30T10:00:00Z", "", "p", "c", 1, "d", 1.0, 1.0, 1.0, None),
            ("5", "2020-01-01T10:00:00.5", "2020-01-01T11:00:00", None, "c", 1, "d", 1.0,
             1.0, 1.0, None),
            (None, "2020-01-01T10:00:00", "2020-01-01T11:00:00", "p", "c", 1, "d", 1.0, 1.0,
             1.0, None)]
    out = {r["id"]: r for r in clinical.silver_encounters(spark.createDataFrame(rows, cols))
           .collect()}
    assert set(out) == {"1", "2", "3", "4"}
    assert out["1"]["stop"] is None and out["1"]["duration_hours"] is None
    assert out["2"]["duration_hours"] == -0.5
    assert out["3"]["start"] == dt.datetime(2020, 1, 1, 9, 0) and out["3"]["stop"] is None
    assert out["4"]["start"] is None and out["4"]["stop"] is None


def test_encounter_summary_nulls(spark):
    cols = ("id string, start timestamp, stop timestamp, patient string, encounterclass string, "
            "description string, base_encounter_cost double, total_claim_cost double, "
            "payer_coverage double, reasondescription string, duration_hours double")
    t0 = dt.datetime(2020, 1, 1, 10, 0)
    rows = [("1", t0, t0 + dt.timedelta(hours=1), "p", None, "d", 1.0, 5.0, 1.0, None, 1.0),
            ("2", t0, None, "p", "home", "d", 1.0, None, 1.0, None, None),
            ("3", t0, t0 + dt.timedelta(hours=2), "p", "home", "d", 1.0, None, 1.0, None, 2.0)]
    out = clinical.gold_encounter_summary(spark.createDataFrame(rows, cols)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["encounterclass"], r["total_encounters"], r["avg_claim_cost"],
            r["sum_claim_cost"], r["avg_encounter_duration_hours"]) == ("home", 2, None, 0.0, 2.0)


def test_patient_without_encounters_gets_zeros(spark):
    pat = clinical.silver_patients(_patients(spark, [
        ("a", None, None, "A", None, "B", "F", "x", "y", None, None, None)]))
    enc = spark.createDataFrame([], "id string, start timestamp, stop timestamp, patient string, "
                                    "encounterclass string, description string, "
                                    "base_encounter_cost double, total_claim_cost double, "
                                    "payer_coverage double, reasondescription string, "
                                    "duration_hours double")
    r = clinical.gold_patient_summary(pat, enc).collect()[0]
    assert (r["total_encounters"], r["total_claim_cost"], r["avg_encounter_duration_hours"]) == \
        (0, 0.0, 0.0)
    assert r["deathdate"] is None and r["healthcare_expenses"] == 0.0


def test_gate_blocks_writes_on_negative_cost(spark, tmp_path, sf0001):
    import shutil
    src = tmp_path / "src"
    src.mkdir()
    for name in ("patients", "conditions"):
        shutil.copy(f"{sf0001}/{name}.parquet", src / f"{name}.parquet")
    enc = spark.read.parquet(f"{sf0001}/encounters.parquet")
    bad = enc.withColumn("total_claim_cost",
                         F.when(F.col("id") == enc.first()["id"], F.lit(-1.0))
                         .otherwise(F.col("total_claim_cost")))
    bad.write.parquet(str(src / "encounters.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    with pytest.raises(QualityGateError, match="total_claim_cost_non_negative"):
        jobs.run_clinical_layers(spark, str(src), wh)
    assert wh.exists("bronze_encounters")
    assert not wh.exists("silver_patients") and not wh.exists("gold_obt_encounters")


def test_bronze_skips_missing_and_empty_inputs(spark, tmp_path, sf0001):
    import shutil
    src = tmp_path / "src"
    src.mkdir()
    shutil.copy(f"{sf0001}/patients.parquet", src / "patients.parquet")
    spark.read.parquet(f"{sf0001}/encounters.parquet").limit(0).write \
        .parquet(str(src / "encounters.parquet"))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = {r["table_name"]: r for r in jobs.ingest_bronze(spark, str(src), wh).collect()}
    assert rows["patients"]["status"] == "loaded"
    assert rows["patients"]["rows_loaded"] == spark.read.parquet(f"{sf0001}/patients.parquet").count()
    assert rows["encounters"]["status"] == "skipped" and rows["encounters"]["rows_loaded"] == 0
    assert rows["conditions"]["status"] == "skipped"
    stamped = wh.read("bronze_patients").select("execution_date").distinct().collect()
    assert [r[0] for r in stamped] == ["2025-10-01"]


def test_layers_run_rerun_is_stable(spark, sf0001):
    first = {r["table_name"]: r["row_count"] for r in jobs.clinical_layers_run(spark, sf0001).collect()}
    second = {r["table_name"]: r["row_count"] for r in jobs.clinical_layers_run(spark, sf0001).collect()}
    assert first == second and len(first) == 9
    assert first["silver_encounters"] == jobs.silver_encounters(spark, sf0001).count()


def test_bronze_from_csv_maps_null_tokens(spark, tmp_path):
    src = tmp_path / "csv"
    src.mkdir()
    # Made-up extract with upper-case, padded headers and common null tokens.
    (src / "patients.csv").write_text(
        " ID ,BIRTHDATE,First,income\n"
        "p1,2000-01-01,\"Ana, Maria\",10.5\n"
        "p2,NA,,N/A\n"
        "p3,null,Bo,\n")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    status = jobs.ingest_bronze(spark, str(src), wh, inputs=["patients", "encounters"], fmt="csv")
    got = {r["table_name"]: (r["status"], r["rows_loaded"]) for r in status.collect()}
    assert got == {"patients": ("loaded", 3), "encounters": ("skipped", 0)}
    bronze = wh.read("bronze_patients")
    assert bronze.columns == ["id", "birthdate", "first", "income", "execution_date"]
    rows = {r["id"]: r for r in bronze.collect()}
    assert rows["p1"]["first"] == "Ana, Maria" and rows["p1"]["income"] == 10.5
    assert rows["p2"]["birthdate"] is None and rows["p2"]["income"] is None
    assert rows["p3"]["birthdate"] is None and rows["p3"]["income"] is None


def test_csv_reader_infers_types_on_request(spark, tmp_path):
    from strata.sources.csv import cast_by_name, read_csv_text
    path = tmp_path / "e.csv"
    # Made-up extract for the test.
    path.write_text("ID,Cost,Note\n1,2.5,NA\n2,,ok\n")
    inferred = read_csv_text(spark, str(path), infer_types=True)
    assert dict(inferred.dtypes) == {"id": "int", "cost": "double", "note": "string"}
    assert [tuple(r) for r in inferred.orderBy("id").collect()] == [(1, 2.5, None), (2, None, "ok")]
    typed = cast_by_name(read_csv_text(spark, str(path)), {"id": "bigint", "cost": "double"})
    assert [tuple(r) for r in typed.orderBy("id").collect()] == [(1, 2.5, None), (2, None, "ok")]


def test_csv_types_ignore_null_tokens_and_file_order(spark, tmp_path):
    from strata.sources.csv import read_csv_text
    # Made-up values; each file alone would suggest other types.
    head = "n,x,flag,day,at,long,none,mixed\n"
    first = "1,1,true,2025-01-02,2025-01-02 03:04:05,12345678901234567890,NA,7\n"
    second = "NA,2.5,N/A,NULL,,12345678901234567891,,seven\n"
    expected = {"n": "int", "x": "double", "flag": "boolean", "day": "date", "at": "timestamp", "long": "string",
                "none": "string", "mixed": "string"}
    for name, files in (("a", (first, second)), ("b", (second, first))):
        (tmp_path / name).mkdir()
        for i, rows in enumerate(files):
            (tmp_path / name / f"{i}.csv").write_text(head + rows)
        df = read_csv_text(spark, str(tmp_path / name), infer_types=True)
        assert dict(df.dtypes) == expected
        assert sorted(r.n or 0 for r in df.collect()) == [0, 1]
