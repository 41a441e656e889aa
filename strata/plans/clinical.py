"""Clinical records: raw extracts -> silver tables -> one big table and summaries.

Inputs are the three clinical extracts (patients, encounters, conditions)
with text dates, as a CSV reader delivers them. Every function here is a
pure DataFrame -> DataFrame transform; the job functions in
``strata.jobs.clinical`` read, gate and write.

Scale notes. Encounters are the big table and one patient may own a large
share of them. The patient summary therefore aggregates encounters by
patient first (partial aggregation before the shuffle collapses a hot
patient to one row per map task) and only then joins patients. The one big
table is an encounter-side left join: a hot patient key sits on the
streamed, splittable side, which adaptive execution's skew-join handling
splits into several tasks, while the patients side holds one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (coverage_minus_expenses, duration_hours, extract_parenthetical,
                              full_name, over_expenses, parse_iso_timestamp, strip_parenthetical,
                              vital_status)

SILVER_PATIENT_COLUMNS = [
    "id", "birthdate", "gender", "race", "ethnicity", "deathdate", "healthcare_expenses",
    "healthcare_coverage", "income", "full_name", "death", "coverage_minus_expenses",
    "over_expenses",
]
SILVER_ENCOUNTER_COLUMNS = [
    "id", "start", "stop", "patient", "encounterclass", "description", "base_encounter_cost",
    "total_claim_cost", "payer_coverage", "reasondescription", "duration_hours",
]


def silver_patients(patients: DataFrame) -> DataFrame:
    """Full name, vital status, coverage gap and zero-filled income; name parts dropped."""
    expenses = F.col("healthcare_expenses").try_cast("double")
    coverage = F.col("healthcare_coverage").try_cast("double")
    gap = coverage_minus_expenses(coverage, expenses)
    return patients.select(
        "id", "birthdate", "gender", "race", "ethnicity", "deathdate",
        expenses.alias("healthcare_expenses"),
        coverage.alias("healthcare_coverage"),
        F.coalesce(F.col("income").try_cast("double"), F.lit(0.0)).alias("income"),
        full_name("first", "middle", "last").alias("full_name"),
        vital_status("deathdate").alias("death"),
        gap.alias("coverage_minus_expenses"),
        over_expenses(gap).alias("over_expenses"),
    )


def silver_encounters(encounters: DataFrame) -> DataFrame:
    """Drop rows without id or patient, parse start/stop, add duration in hours."""
    start = parse_iso_timestamp("start")
    stop = parse_iso_timestamp("stop")
    parsed = (encounters
              .where(F.col("id").isNotNull() & F.col("patient").isNotNull())
              .select("id", start.alias("start"), stop.alias("stop"), "patient",
                      "encounterclass", "description",
                      F.col("base_encounter_cost").try_cast("double").alias("base_encounter_cost"),
                      F.col("total_claim_cost").try_cast("double").alias("total_claim_cost"),
                      F.col("payer_coverage").try_cast("double").alias("payer_coverage"),
                      "reasondescription"))
    return parsed.withColumn("duration_hours", duration_hours("start", "stop"))


def silver_conditions(conditions: DataFrame) -> DataFrame:
    """Split the description into condition name and parenthesised type."""
    return conditions.select(
        "start", "stop", "patient", "description",
        strip_parenthetical("description").alias("condition"),
        extract_parenthetical("description").alias("condition_type"),
    )


def gold_obt_encounters(silver_enc: DataFrame, silver_pat: DataFrame) -> DataFrame:
    """Each encounter with its patient's attributes; orphans keep NULL patient fields."""
    e = silver_enc.alias("e")
    p = silver_pat.select("id", "gender", "race", "ethnicity", "full_name").alias("p")
    joined = e.join(p, F.col("e.patient") == F.col("p.id"), "left")
    return joined.select(
        F.col("e.id").alias("encounter_id"),
        F.col("e.patient").alias("patient_id"),
        F.col("e.start").alias("encounter_start_date"),
        F.col("e.stop").alias("encounter_end_date"),
        F.col("e.encounterclass").alias("encounterclass"),
        F.col("e.description").alias("encounter_description"),
        F.col("e.duration_hours").alias("duration_hours"),
        F.col("e.total_claim_cost").alias("total_claim_cost"),
        F.col("e.payer_coverage").alias("payer_coverage"),
        F.col("p.gender").alias("gender"),
        F.col("p.race").alias("race"),
        F.col("p.ethnicity").alias("ethnicity"),
        F.col("p.full_name").alias("full_name"),
    )


def mean_duration_hours(start: str = "start", stop: str = "stop") -> Column:
    """Mean of stop - start in hours over rows where both are known.

    Summed in whole microseconds (exact, as a decimal so it cannot
    overflow), then divided once, so the result does not depend on the order
    in which tasks add up.
    """
    micros = (F.unix_micros(F.col(stop)) - F.unix_micros(F.col(start))).cast("decimal(38,0)")
    total = F.sum(micros).cast("double")
    return F.try_divide(F.try_divide(total, F.count(micros).cast("double")),
                        F.lit(3_600_000_000.0))


def gold_patient_summary(silver_pat: DataFrame, silver_enc: DataFrame) -> DataFrame:
    """Every patient with encounter count, total claim cost and mean duration.

    Encounters are aggregated per patient before the join, so the join sees
    one row per patient on both sides. Numeric NULLs become 0 afterwards;
    text columns keep their NULLs.
    """
    per_patient = silver_enc.groupBy(F.col("patient").alias("_pid")).agg(
        F.count(F.lit(1)).alias("total_encounters"),
        F.sum("total_claim_cost").alias("total_claim_cost"),
        mean_duration_hours().alias("avg_encounter_duration_hours"),
    )
    joined = silver_pat.join(per_patient, silver_pat["id"] == per_patient["_pid"], "left")
    out = joined.select(
        F.col("id").alias("patient_id"),
        *[c for c in SILVER_PATIENT_COLUMNS if c != "id"],
        "total_encounters", "total_claim_cost", "avg_encounter_duration_hours",
    )
    return out.na.fill(0)


def gold_encounter_summary(silver_enc: DataFrame) -> DataFrame:
    """Per non-null class: count, mean and total claim cost (0 when none), mean duration."""
    return (silver_enc.where(F.col("encounterclass").isNotNull())
            .groupBy("encounterclass")
            .agg(F.count(F.lit(1)).alias("total_encounters"),
                 F.avg("total_claim_cost").alias("avg_claim_cost"),
                 F.coalesce(F.sum("total_claim_cost"), F.lit(0.0)).alias("sum_claim_cost"),
                 mean_duration_hours().alias("avg_encounter_duration_hours")))


def gold_condition_summary(silver_cond: DataFrame) -> DataFrame:
    """Per condition type and condition name: recorded conditions, distinct
    patients and conditions still ongoing (no stop date).

    The distinct count aggregates (condition, patient) pairs first, so a
    patient with many records of one condition is one row per task in the
    exchange. NULL type or name form their own groups.
    """
    return (silver_cond.groupBy("condition_type", "condition")
            .agg(F.count(F.lit(1)).alias("conditions"),
                 F.countDistinct("patient").alias("patients"),
                 F.count_if(F.col("stop").isNull()).alias("ongoing")))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts per table, one row per table, in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count",
                     F.lit(len(df.columns)).alias("column_count"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
