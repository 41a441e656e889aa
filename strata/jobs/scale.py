"""Jobs over cleaned patients and encounters: filters, joins, replication,
reconciliation, inspection, sketches, table operations and layouts.

Each takes a session and the folder holding the raw tables. Jobs that store
tables write them under the shared folder: Parquet folders in the source's
warehouse, and catalog tables (needed for bucketing and positional inserts)
in a database of their own whose location is inside that warehouse.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import clinical, layout, scale
from strata.sources import csv as csv_io
from strata.sources import storage
from strata.session import initial_partitions, measured_broadcasts, narrow_partitions
from strata.sources.tables import Warehouse, input_version, read_table, source_path

# Rows of the larger table that one bucket of the join layout is meant to hold.
ROWS_PER_BUCKET = 1_000_000
# Rows that a part of the searchable descriptions holds, and the number of parts of a small table.
ROWS_PER_PART = 1_000_000
LEAST_PARTS = 16
# How copies are stored. A row's copies follow each other and differ in the digits before their ids,
# so ids kept as differences from the one before shrink to a small part of their length. Pages are
# compressed one by one, so large ones save what the copies of many rows have in common.
COPIES_FORMAT = {"compression": "zstd", "parquet.compression.codec.zstd.level": "9", "parquet.writer.version": "PARQUET_2_0",
                 "parquet.page.size": str(8 * 2**20), "parquet.page.row.count.limit": "1000000"}
# Copied encounters that a task is meant to join.
JOINED_ROWS_PER_TASK = 500_000
# Raised when the stored search tables change their form, so that older ones are not reused.
SEARCH_LAYOUT = 2


def _silver(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    pat = clinical.silver_patients(read_table(spark, source_dir, "patients"))
    enc = clinical.silver_encounters(read_table(spark, source_dir, "encounters"))
    return pat, enc


def _database(spark: SparkSession, source_dir: str) -> tuple[str, Warehouse]:
    """A catalog database for the source's stored tables, located in its warehouse."""
    wh = Warehouse.for_source(spark, source_dir, area="catalog")
    name = "strata_" + hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{wh.root}'")
    return name, wh


# ---------------------------------------------------------------- filters and set operations

def filter_equality(spark: SparkSession, source_dir: str, description: str = scale.DEFAULT_DESCRIPTION,
                    encounterclass: str = scale.DEFAULT_CLASS) -> DataFrame:
    return scale.filter_equality(_silver(spark, source_dir)[1], description, encounterclass)


def filter_like(spark: SparkSession, source_dir: str, text: str = scale.DEFAULT_TEXT) -> DataFrame:
    return scale.filter_like(_silver(spark, source_dir)[1], text)


def union_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    return scale.union_distinct(*_silver(spark, source_dir))


def union_all(spark: SparkSession, source_dir: str) -> DataFrame:
    return scale.union_all(*_silver(spark, source_dir))


# ---------------------------------------------------------------- joins

def inner_join_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return scale.pair_count(*_silver(spark, source_dir))


def patients_without_encounters(spark: SparkSession, source_dir: str) -> DataFrame:
    return scale.patients_without_encounters(*_silver(spark, source_dir))


def encounters_without_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return scale.encounters_without_patients(*_silver(spark, source_dir))


def join_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation of patients and encounters, stored as a table and read back."""
    wh = Warehouse.for_source(spark, source_dir)
    return wh.write(scale.join_reconciliation(*_silver(spark, source_dir)),
                    "encounters_patients_join")


# ---------------------------------------------------------------- replication

def _copies_record(spark: SparkSession, source_dir: str, name: str, n: int) -> tuple[Warehouse, str]:
    """Where the location of finished copies is kept, for the current input and number of copies."""
    version = input_version(spark, [source_path(source_dir, t) for t in ("patients", "encounters")])
    return Warehouse.for_source(spark, source_dir, area="copies"), f"{name}_{version}_{n}"


def _replicated_table(spark: SparkSession, source_dir: str, name: str, n: int,
                      copies: DataFrame, template: DataFrame) -> DataFrame:
    """Create ``name`` empty with the input's columns, then insert the copies."""
    db, wh = _database(spark, source_dir)
    table, path = f"{db}.{name}", wh.fresh_path(name)
    storage.create_empty_like(template, table, path, **COPIES_FORMAT)
    with measured_broadcasts(spark):
        copies.select(*template.columns).write.insertInto(table)
    records, record = _copies_record(spark, source_dir, name, n)
    records.write(spark.createDataFrame([(path,)], "location string"), record)
    return spark.table(table)


def replicate_patients(spark: SparkSession, source_dir: str, n: int = scale.PATIENT_COPIES) -> DataFrame:
    pat, _ = _silver(spark, source_dir)
    return _replicated_table(spark, source_dir, "patients_augmentation", n,
                             scale.replicate_patients(pat, n), pat)


def replicate_encounters(spark: SparkSession, source_dir: str,
                         n: int = scale.ENCOUNTER_COPIES) -> DataFrame:
    """Encounters are copied by the tasks that join them with their patients, so they are moved once."""
    pat, enc = _silver(spark, source_dir)
    with narrow_partitions(spark):
        return _replicated_table(spark, source_dir, "encounters_augmentation", n,
                                 scale.copy_encounters(scale.matched_encounters(enc, pat), n, rows_per_task=None), enc)


def row_count(spark: SparkSession, source_dir: str, n_patients: int = scale.PATIENT_COPIES,
              n_encounters: int = scale.ENCOUNTER_COPIES) -> DataFrame:
    """Volume of the replicated tables, made now only if this input has no copies yet.

    Stored copies are counted from their files' footers, as no column is read.
    """
    counts = None
    for name, n, make in (("patients_augmentation", n_patients, replicate_patients),
                          ("encounters_augmentation", n_encounters, replicate_encounters)):
        records, record = _copies_record(spark, source_dir, name, n)
        copies = (spark.read.parquet(records.read(record).first()["location"]) if records.exists(record)
                  else make(spark, source_dir, n))
        row = copies.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def scaled_join_reconciliation(spark: SparkSession, source_dir: str,
                               n_patients: int = scale.PATIENT_COPIES,
                               n_encounters: int = scale.ENCOUNTER_COPIES) -> DataFrame:
    """Replicate both tables, store them, reconcile the stored copies and store the result."""
    pat_copies = replicate_patients(spark, source_dir, n_patients)
    enc_copies = replicate_encounters(spark, source_dir, n_encounters)
    wh = Warehouse.for_source(spark, source_dir)
    with narrow_partitions(spark), initial_partitions(spark, enc_copies.count() // JOINED_ROWS_PER_TASK):
        return wh.write(scale.reconcile_copies(pat_copies, enc_copies), "all_encounters_patients_join",
                        options=COPIES_FORMAT)


# ---------------------------------------------------------------- inspection and sketches

def head_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return scale.head_rows(_silver(spark, source_dir)[0], n)


def tail_rows(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return scale.tail_rows(_silver(spark, source_dir)[0], n)


def approx_distinct_patients_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return scale.approx_distinct_patients_by_class(_silver(spark, source_dir)[1])


def encounter_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return scale.encounter_duration_quantiles(_silver(spark, source_dir)[1])


# ---------------------------------------------------------------- table operations

def storage_type_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    return storage.cast_to_storage_types(read_table(spark, source_dir, "consulta"))


def csv_bulk_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write appointments as bulk-load CSV files and return their lines."""
    consulta = read_table(spark, source_dir, "consulta").select(
        "id", "paciente_id", "medico_id", "clinica_id", "data_consulta", "valor", "status")
    wh = Warehouse.for_source(spark, source_dir)
    csv_io.write_bulk_csv(consulta, wh.fresh_path("consulta_csv"))
    return csv_io.bulk_csv_lines(consulta)


def table_append(spark: SparkSession, source_dir: str,
                 load_dates: tuple[str, ...] = ("2025-10-01", "2025-10-02")) -> DataFrame:
    """Append the patient extract once per load date to a history table and return it.

    Each call starts a new history table (a fresh folder), which the first
    append creates; the second only adds rows.
    """
    wh = Warehouse.for_source(spark, source_dir, area="history")
    path = wh.path(f"patients_history_{uuid.uuid4().hex[:12]}")
    out = None
    for day in load_dates:
        batch = read_table(spark, source_dir, "patients").withColumn("execution_date", F.lit(day))
        out = storage.append_table(batch, path)
    return out


def insert_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert encounters with negative duration into five columns of an empty copy."""
    _, enc = _silver(spark, source_dir)
    db, wh = _database(spark, source_dir)
    table = f"{db}.encounters_insert_target"
    storage.create_empty_like(enc, table, wh.fresh_path("encounters_insert_target"))
    query = enc.where(F.col("duration_hours") < 0).select(
        "patient", "id", "start", "stop", "duration_hours")
    return storage.insert_select(spark, table, query,
                                 ["patient", "id", "start", "stop", "duration_hours"])


def empty_table_like(spark: SparkSession, source_dir: str) -> DataFrame:
    pat, _ = _silver(spark, source_dir)
    db, wh = _database(spark, source_dir)
    return storage.create_empty_like(pat, f"{db}.silver_patients_empty",
                                     wh.fresh_path("silver_patients_empty"))


# ---------------------------------------------------------------- layouts

def bucketed_join_layout(spark: SparkSession, source_dir: str,
                         rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Store both tables bucketed on the patient key and count pairs without an exchange.

    The number of buckets follows from the number of encounters. Encounters of
    hot patients (more rows than an average bucket) are kept in a table of
    their own, so no bucket, and no task, holds a hot patient's rows. The view
    ``silver_encounters`` has the rows of both tables.
    """
    pat, enc = _silver(spark, source_dir)
    db, wh = _database(spark, source_dir)
    buckets = enc.count() // rows_per_bucket + 1
    layout.write_bucketed(pat, f"{db}.silver_patients", "id", buckets,
                          wh.fresh_path("silver_patients_bucketed"))
    layout.write_bucketed_split(enc, f"{db}.silver_encounters_bucketed", "patient", buckets,
                                wh.fresh_path("silver_encounters_bucketed"),
                                f"{db}.silver_encounters_hot", wh.fresh_path("silver_encounters_hot"))
    spark.sql(f"CREATE OR REPLACE VIEW {db}.silver_encounters AS SELECT * FROM {db}.silver_encounters_bucketed "
              f"UNION ALL SELECT * FROM {db}.silver_encounters_hot")
    return layout.bucketed_pair_count(spark, f"{db}.silver_patients", "id",
                                      f"{db}.silver_encounters_bucketed", "patient",
                                      f"{db}.silver_encounters_hot")


def clustered_filter_layout(spark: SparkSession, source_dir: str, description: str = scale.DEFAULT_DESCRIPTION,
                            encounterclass: str = scale.DEFAULT_CLASS) -> DataFrame:
    _, enc = _silver(spark, source_dir)
    wh = Warehouse.for_source(spark, source_dir)
    stored = layout.write_clustered(enc, wh.fresh_path("silver_encounters_clustered"))
    return layout.clustered_filter(stored, description, encounterclass)


def _search_layout(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Encounter descriptions in parts, and their trigram index, for the current input version.

    The tables are named by a fingerprint of the encounter files and by the
    layout, so a changed input or layout gets new ones and an unchanged input
    reuses what is stored. The index is written last.
    """
    version = input_version(spark, [source_path(source_dir, "encounters")])
    wh = Warehouse.for_source(spark, source_dir, area="index")
    rows, index = (f"encounter_description_{kind}_{version}_{SEARCH_LAYOUT}" for kind in ("parts", "trigrams"))
    if not wh.exists(index):
        _, enc = _silver(spark, source_dir)
        parts = enc.count() // ROWS_PER_PART + LEAST_PARTS
        stored = wh.write(layout.search_parts(enc, "id", "description", parts), rows, partition_by=["part"])
        wh.write(layout.build_trigram_index(stored, "description"), index)
    return wh.read(rows), wh.read(index)


def trigram_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trigram index of encounter descriptions for the current input version."""
    return _search_layout(spark, source_dir)[1]


def trigram_search(spark: SparkSession, source_dir: str, text: str = scale.DEFAULT_TEXT) -> DataFrame:
    parts, index = _search_layout(spark, source_dir)
    return layout.trigram_search(parts, "description", "id", index, text)
