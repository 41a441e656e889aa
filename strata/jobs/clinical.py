"""Clinical jobs: each takes a session and the folder holding the raw tables.

Read-only jobs return a lazy DataFrame. Jobs that write (bronze ingest, the
layered run) write into the warehouse of that source folder under the
shared folder and return what they wrote, read back or summarised.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DEFAULT_AS_OF
from strata.operators import quality
from strata.plans import care, clinical
from strata.session import run_concurrently
from strata.sources.csv import cast_by_name, read_csv_text
from strata.sources.tables import Warehouse, path_exists, read_table

CLINICAL_INPUTS = ["patients", "encounters", "conditions"]
# Columns of the extracts that aren't text.
CSV_TYPES = {"code": "bigint", **dict.fromkeys(["healthcare_expenses", "healthcare_coverage", "income", "base_encounter_cost",
                                                "total_claim_cost", "payer_coverage"], "double")}


def _silver_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    pat = clinical.silver_patients(read_table(spark, source_dir, "patients"))
    enc = clinical.silver_encounters(read_table(spark, source_dir, "encounters"))
    return pat, enc


def silver_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return clinical.silver_patients(read_table(spark, source_dir, "patients"))


def silver_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return clinical.silver_encounters(read_table(spark, source_dir, "encounters"))


def silver_conditions(spark: SparkSession, source_dir: str) -> DataFrame:
    return clinical.silver_conditions(read_table(spark, source_dir, "conditions"))


def gold_obt_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    pat, enc = _silver_inputs(spark, source_dir)
    return clinical.gold_obt_encounters(enc, pat)


def gold_patient_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    pat, enc = _silver_inputs(spark, source_dir)
    return clinical.gold_patient_summary(pat, enc)


def gold_encounter_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return clinical.gold_encounter_summary(silver_encounters(spark, source_dir))


def gold_condition_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return clinical.gold_condition_summary(silver_conditions(spark, source_dir))


def inpatient_readmissions(spark: SparkSession, source_dir: str, days: int = care.READMISSION_DAYS) -> DataFrame:
    return care.inpatient_readmissions(silver_encounters(spark, source_dir), days)


def condition_first_year_cost(spark: SparkSession, source_dir: str, days: int = care.FOLLOW_UP_DAYS) -> DataFrame:
    return care.condition_first_year_cost(silver_conditions(spark, source_dir),
                                          silver_encounters(spark, source_dir), days)


def condition_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return care.condition_pairs(silver_conditions(spark, source_dir))


def encounter_peak_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return care.encounter_peak_load(silver_encounters(spark, source_dir))


def clinical_table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return clinical.table_profile({n: read_table(spark, source_dir, n) for n in CLINICAL_INPUTS})


# ---------------------------------------------------------------- quality gate

def _rules_for(table: str) -> list[quality.Rule]:
    rules = [quality.not_empty()]
    if table in ("patients", "encounters"):
        rules.append(quality.not_null("id", "id_not_null"))
    if table == "encounters":
        rules.append(quality.non_negative("base_encounter_cost"))
        rules.append(quality.non_negative("total_claim_cost"))
    return rules


def quality_results(raw: dict[str, DataFrame]) -> DataFrame:
    """The 14 rule rows: every rule on the raw tables and on the silver tables built from them."""
    silver = {
        "patients": clinical.silver_patients(raw["patients"]),
        "encounters": clinical.silver_encounters(raw["encounters"]),
        "conditions": clinical.silver_conditions(raw["conditions"]),
    }
    parts = []
    for stage, tables in (("raw", raw), ("silver", silver)):
        for name in CLINICAL_INPUTS:
            parts.append(quality.evaluate(tables[name], _rules_for(name),
                                          {"stage": stage, "table_name": name}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clinical_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = {n: read_table(spark, source_dir, n) for n in CLINICAL_INPUTS}
    return quality_results(raw)


# ---------------------------------------------------------------- bronze and the full run

def ingest_bronze(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                  as_of: _dt.date = DEFAULT_AS_OF,
                  inputs: list[str] = CLINICAL_INPUTS, fmt: str = "parquet",
                  raise_errors: bool = False) -> DataFrame:
    """Copy each raw extract to ``bronze_<name>`` with ``execution_date``.

    Inputs are ``<name>.parquet`` or, with ``fmt="csv"``, header CSV files
    ``<name>.csv`` with common null tokens mapped to NULL and numbers in ``CSV_TYPES``.
    Their texts may hold line breaks, so each CSV file is read by one task: give a
    large extract as a folder of files.
    Column names are trimmed and lower-cased. A missing or empty input is
    skipped and reported; a failure on one input is reported as skipped and
    does not stop the others, unless ``raise_errors`` is set. Bronze tables are
    replaced on every run.
    """
    def load(name: str) -> tuple[str, str, int]:
        try:
            path = f"{source_dir.rstrip('/')}/{name}.{fmt}"
            if not path_exists(spark, path):
                return (name, "skipped", 0)
            raw = (cast_by_name(read_csv_text(spark, path, multiline=True), CSV_TYPES) if fmt == "csv"
                   else spark.read.parquet(path))
            if raw.isEmpty():
                return (name, "skipped", 0)
            renamed = raw.toDF(*[c.strip().lower() for c in raw.columns])
            stamped = renamed.withColumn("execution_date", F.lit(as_of.isoformat()))
            return (name, "loaded", warehouse.write(stamped, f"bronze_{name}").count())
        except Exception as exc:  # one bad input must not stop the others
            if raise_errors:
                raise
            return (name, f"skipped: {type(exc).__name__}", 0)

    # Inputs are independent, so they load concurrently.
    done = run_concurrently({name: (lambda name=name: load(name)) for name in inputs})
    status = [done[name] for name in inputs]
    return spark.createDataFrame(status, "table_name string, status string, rows_loaded bigint") \
        .withColumn("status", F.when(F.col("status").startswith("skipped"), F.lit("skipped"))
                    .otherwise(F.col("status")))


def clinical_bronze_ingest(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                           fmt: str = "parquet") -> DataFrame:
    return ingest_bronze(spark, source_dir, Warehouse.for_source(spark, source_dir), as_of, fmt=fmt)


def run_clinical_layers(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                        as_of: _dt.date = DEFAULT_AS_OF, fmt: str = "parquet") -> DataFrame:
    """Raw extracts -> bronze -> quality gate -> silver -> gold, one table per step.

    Raises :class:`strata.operators.quality.QualityGateError` (after bronze,
    before any silver write) when a rule fails.
    """
    status = ingest_bronze(spark, source_dir, warehouse, as_of, fmt=fmt, raise_errors=True).collect()
    skipped = [r["table_name"] for r in status if r["status"] != "loaded"]
    if skipped:
        raise quality.QualityGateError(f"inputs missing or empty: {', '.join(skipped)}")

    bronze = {n: warehouse.read(f"bronze_{n}").drop("execution_date") for n in CLINICAL_INPUTS}
    quality.enforce(quality_results(bronze), ["stage", "table_name", "rule"])

    written = {f"bronze_{r['table_name']}": r["rows_loaded"] for r in status}
    silver = warehouse.write_all({
        "silver_patients": clinical.silver_patients(bronze["patients"]),
        "silver_encounters": clinical.silver_encounters(bronze["encounters"]),
        "silver_conditions": clinical.silver_conditions(bronze["conditions"]),
    })
    s_pat, s_enc = silver["silver_patients"], silver["silver_encounters"]
    gold = warehouse.write_all({
        "gold_obt_encounters": clinical.gold_obt_encounters(s_enc, s_pat),
        "gold_patient_summary": clinical.gold_patient_summary(s_pat, s_enc),
        "gold_encounter_summary": clinical.gold_encounter_summary(s_enc),
    })
    tables = {**silver, **gold}
    written.update(run_concurrently({name: df.count for name, df in tables.items()}))
    return spark.createDataFrame(sorted(written.items()), "table_name string, row_count bigint")


def clinical_layers_run(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF,
                        fmt: str = "parquet") -> DataFrame:
    return run_clinical_layers(spark, source_dir, Warehouse.for_source(spark, source_dir), as_of, fmt)
