"""Volume and reconciliation queries over cleaned patients and encounters.

Filters, tagged unions, join counts, orphan checks, replication for volume
tests and full reconciliation of matched and unmatched rows.

Scale notes.

* ``pair_count`` aggregates each side by key before joining, so both join
  inputs have one row per key: a patient owning a third of all encounters
  costs one row in the exchange, not a third of the table in one task.
* Anti joins run against *distinct* keys of the other side (partial
  aggregation shrinks hot keys before the shuffle).
* Replication emits copies with ``explode(sequence(1, n))`` - no cross join
  - after spreading the input over enough partitions that no task emits
  more than ``rows_per_task`` copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import prefix_key
from strata.operators.joins import reconcile

DEFAULT_DESCRIPTION = "General health review (procedure)"
DEFAULT_CLASS = "wellness"
DEFAULT_TEXT = "review"
PATIENT_COPIES = 10_000
ENCOUNTER_COPIES = 100
ROWS_PER_TASK = 2_000_000
# Groups of copy numbers, so that the copies of a patient with many encounters are dealt to several tasks.
COPY_GROUPS = 8


def filter_equality(enc: DataFrame, description: str = DEFAULT_DESCRIPTION,
                    encounterclass: str = DEFAULT_CLASS) -> DataFrame:
    """Encounters with exactly this description and class (pushed to the scan)."""
    return enc.where((F.col("description") == F.lit(description))
                     & (F.col("encounterclass") == F.lit(encounterclass)))


def filter_like(enc: DataFrame, text: str = DEFAULT_TEXT) -> DataFrame:
    """Ids of encounters whose description contains ``text`` (case-sensitive,
    no wildcard characters)."""
    return enc.where(F.col("description").contains(F.lit(text))).select("id")


def union_all(pat: DataFrame, enc: DataFrame) -> DataFrame:
    """(id, 'patients') per male patient and (patient, 'encounters') per emergency encounter."""
    male = pat.where(F.col("gender") == F.lit("M")).select("id", F.lit("patients").alias("source"))
    emergency = (enc.where(F.col("encounterclass") == F.lit("emergency"))
                 .select(F.col("patient").alias("id"), F.lit("encounters").alias("source")))
    return male.unionByName(emergency)


def union_distinct(pat: DataFrame, enc: DataFrame) -> DataFrame:
    return union_all(pat, enc).distinct()


def pair_count(pat: DataFrame, enc: DataFrame, pat_key: str = "id",
               enc_key: str = "patient") -> DataFrame:
    """Number of (patient row, encounter row) pairs with equal keys.

    Computed as sum over keys of count_left(key) * count_right(key).
    """
    lc = pat.where(F.col(pat_key).isNotNull()).groupBy(F.col(pat_key).alias("_k")) \
        .agg(F.count(F.lit(1)).alias("_nl"))
    rc = enc.where(F.col(enc_key).isNotNull()).groupBy(F.col(enc_key).alias("_k")) \
        .agg(F.count(F.lit(1)).alias("_nr"))
    return lc.join(rc, "_k").agg(
        F.coalesce(F.sum(F.col("_nl") * F.col("_nr")), F.lit(0)).cast("bigint").alias("pair_count"))


def patients_without_encounters(pat: DataFrame, enc: DataFrame) -> DataFrame:
    keys = enc.select(F.col("patient").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (pat.join(keys, pat["id"] == keys["_k"], "left_anti")
            .select(F.col("id").alias("patient_id"), "full_name"))


def encounters_without_patients(pat: DataFrame, enc: DataFrame) -> DataFrame:
    keys = pat.select(F.col("id").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return (enc.join(keys, enc["patient"] == keys["_k"], "left_anti")
            .select(F.col("id").alias("encounter_id"), "patient",
                    F.col("start").alias("encounter_start"), "total_claim_cost"))


def join_reconciliation(pat: DataFrame, enc: DataFrame) -> DataFrame:
    """Matched pairs ('inner'), lone patients ('left_only') and orphan encounters ('right_only')."""
    null_s, null_ts, null_d = (F.lit(None).cast("string"), F.lit(None).cast("timestamp"),
                               F.lit(None).cast("double"))
    return reconcile(
        pat, enc, "id", "patient",
        inner_cols=[F.col("l.id").alias("patient_id"), F.col("l.full_name").alias("full_name"),
                    F.col("r.id").alias("encounter_id"),
                    F.col("r.start").alias("encounter_start"),
                    F.col("r.total_claim_cost").alias("total_claim_cost")],
        left_cols=[F.col("l.id").alias("patient_id"), F.col("l.full_name").alias("full_name"),
                   null_s.alias("encounter_id"), null_ts.alias("encounter_start"),
                   null_d.alias("total_claim_cost")],
        right_cols=[null_s.alias("patient_id"), null_s.alias("full_name"),
                    F.col("r.id").alias("encounter_id"),
                    F.col("r.start").alias("encounter_start"),
                    F.col("r.total_claim_cost").alias("total_claim_cost")],
    )


def _spread(df: DataFrame, copies: int, input_rows: int, rows_per_task: int) -> DataFrame:
    """Round-robin the input over enough partitions that each task emits at
    most about ``rows_per_task`` copies."""
    wanted = math.ceil(input_rows * copies / rows_per_task)
    if wanted <= 1:
        return df
    # Use at least every core of the cluster once the output needs spreading.
    return df.repartition(max(wanted, df.sparkSession.sparkContext.defaultParallelism))


def replicate_patients(pat: DataFrame, n: int = PATIENT_COPIES,
                       rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """n copies of every patient row, id prefixed with the copy number ``<i>_``."""
    spread = _spread(pat, n, pat.count(), rows_per_task)
    copies = spread.select(F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_copy"), *pat.columns)
    return copies.select(*[prefix_key("_copy", "id").alias("id") if c == "id" else F.col(c)
                           for c in pat.columns])


def matched_encounters(enc: DataFrame, pat: DataFrame) -> DataFrame:
    """Each encounter once per patient row that it belongs to; orphans dropped.

    The merge join leaves a patient's encounters side by side, where their copies take less room.
    """
    keys = pat.select(F.col("id").alias("_pid")).where(F.col("_pid").isNotNull())
    return enc.hint("merge").join(keys, enc["patient"] == keys["_pid"], "inner").drop("_pid")


def copy_encounters(matched: DataFrame, n: int = ENCOUNTER_COPIES, rows_per_task: int | None = ROWS_PER_TASK) -> DataFrame:
    """n copies of every row of :func:`matched_encounters`.

    Both the encounter id and the patient id get the copy prefix. With ``rows_per_task`` the rows
    are counted and spread first, so they should be stored; with None they are copied where they are.
    """
    spread = matched if rows_per_task is None else _spread(matched, n, matched.count(), rows_per_task)
    copies = spread.select(F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_copy"), *matched.columns)
    renamed = {"id": prefix_key("_copy", "id"), "patient": prefix_key("_copy", "patient")}
    return copies.select(*[renamed[c].alias(c) if c in renamed else F.col(c)
                           for c in matched.columns])


def reconcile_copies(pat: DataFrame, enc: DataFrame) -> DataFrame:
    """:func:`join_reconciliation` of tables whose keys start with a copy number, as replication makes them.

    Patients with a copy number that no encounter has are alone and stay where they are. The others
    meet their encounters by original key and group of copy numbers: copies that are moved together
    differ in a few digits, so they take a small part of the room that scattered ones need.
    """
    number = lambda key: F.substring_index(key, "_", 1)
    near = lambda key: (F.expr(f"substr({key}, length(substring_index({key}, '_', 1)) + 1)"),
                        F.pmod(F.xxhash64(number(key)), F.lit(COPY_GROUPS)))
    met = F.broadcast(enc.select(number("patient").alias("_number")).where("_number is not null").distinct())
    patients = pat.select(F.col("id").alias("patient_id"), "full_name")
    meeting = number("patient_id") == F.col("_number")
    close = patients.join(met, meeting, "left_semi")
    encounters = enc.select(F.col("id").alias("encounter_id"), F.col("start").alias("encounter_start"),
                            "total_claim_cost", "patient")
    # Whole keys are compared by order: Spark would scatter the copies by an equality.
    same = (F.col("patient") <= F.col("patient_id")) & (F.col("patient") >= F.col("patient_id"))
    for of_encounter, of_patient in zip(near("patient"), near("patient_id")):
        same = same & (of_encounter == of_patient)
    columns = ["patient_id", "full_name", "encounter_id", "encounter_start", "total_claim_cost"]
    joined = encounters.join(close, same, "left").select(
        *columns, F.when(F.col("patient_id").isNull(), "right_only").otherwise("inner").alias("join_type"))
    keys = enc.select("patient").where("patient is not null").distinct()
    alone = (patients.join(met, meeting, "left_anti")
             .unionByName(close.join(keys, F.col("patient_id") == F.col("patient"), "left_anti")))
    return joined.unionByName(alone.withColumn("join_type", F.lit("left_only")), allowMissingColumns=True)


def _order(df: DataFrame, descending: bool = False):
    if descending:
        return [F.col(c).desc_nulls_first() for c in df.columns]
    return [F.col(c).asc_nulls_last() for c in df.columns]


def head_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """First n rows by all columns in column order (the first column leads), NULLs last.

    ``orderBy().limit()`` plans as a distributed top-k: every task keeps its
    own n best rows and only those reach the final merge.
    """
    return df.orderBy(*_order(df)).limit(n)


def tail_rows(df: DataFrame, n: int = 10) -> DataFrame:
    """Last n rows of the same order, returned in ascending order."""
    return df.orderBy(*_order(df, descending=True)).limit(n).orderBy(*_order(df))


def approx_distinct_patients_by_class(enc: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per class (about 1% error)."""
    return (enc.where(F.col("encounterclass").isNotNull()).groupBy("encounterclass")
            .agg(F.approx_count_distinct("patient", rsd).cast("double").alias("patients_approx")))


def encounter_duration_quantiles(enc: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of duration per class."""
    q = F.percentile_approx("duration_hours", [0.5, 0.9, 0.99], accuracy)
    return (enc.where(F.col("encounterclass").isNotNull() & F.col("duration_hours").isNotNull())
            .groupBy("encounterclass").agg(q.alias("_q"))
            .select("encounterclass", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours")))
