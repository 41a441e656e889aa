"""Appointment jobs: each takes a session and the folder holding the export tables.

Jobs whose result has patients' age bands take ``as_of``, the day the ages are
counted for; a scheduled run passes its own date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import DEFAULT_AS_OF
from strata.functions.domain import ALLOWED_FORMA_PAGAMENTO, ALLOWED_SEXO, ALLOWED_STATUS
from strata.operators import constraints as C
from strata.operators.history import add_versions, merge_load
from strata.operators.keys import Numbered
from strata.plans import appointments as A
from strata.session import narrow_partitions, run_concurrently
from strata.sources.records import read_records, typed_records
from strata.sources.tables import Warehouse, input_version, read_table, source_path

TABLES = ["paciente", "medico", "clinica", "consulta", "agenda", "faturamento"]
# Raised when the stored star schema changes its form or rules, so that older copies are not reused.
STAR_LAYOUT = 2
# Load order: every table's foreign keys point to an earlier level.
LOAD_LEVELS = [["paciente", "medico", "clinica"], ["consulta"], ["agenda", "faturamento"]]

# Declared constraints of the appointment database.
SPECS = [
    C.TableSpec("paciente", "id", not_null=["nome", "nascimento"],
                max_length={"nome": 100, "sexo": 1, "cidade": 100, "estado": 2},
                allowed_values={"sexo": ALLOWED_SEXO}),
    C.TableSpec("medico", "id", not_null=["nome"],
                max_length={"nome": 100, "especialidade": 50, "crm": 20, "estado_crm": 2},
                unique=["crm"]),
    C.TableSpec("clinica", "id", not_null=["nome"],
                max_length={"nome": 100, "cidade": 100, "estado": 2}),
    C.TableSpec("consulta", "id", not_null=["data_consulta"], max_length={"status": 20},
                foreign_keys={"paciente_id": "paciente", "medico_id": "medico",
                              "clinica_id": "clinica"},
                allowed_values={"status": ALLOWED_STATUS}),
    C.TableSpec("agenda", "consulta_id", not_null=["data_agendamento"],
                foreign_keys={"consulta_id": "consulta"}),
    C.TableSpec("faturamento", "consulta_id", max_length={"forma_pagamento": 20},
                foreign_keys={"consulta_id": "consulta"},
                allowed_values={"forma_pagamento": ALLOWED_FORMA_PAGAMENTO}),
]
SPEC_BY_NAME = {s.name: s for s in SPECS}

# Declared column types of the loaded tables.
DECLARED_TYPES = {
    "paciente": [("id", "bigint"), ("nome", "string"), ("sexo", "string"),
                 ("nascimento", "date"), ("cidade", "string"), ("estado", "string")],
    "medico": [("id", "bigint"), ("nome", "string"), ("especialidade", "string"),
               ("crm", "string"), ("estado_crm", "string")],
    "clinica": [("id", "bigint"), ("nome", "string"), ("cidade", "string"),
                ("estado", "string")],
    "consulta": [("id", "bigint"), ("paciente_id", "bigint"), ("medico_id", "bigint"),
                 ("clinica_id", "bigint"), ("data_consulta", "date"),
                 ("valor", "decimal(10,2)"), ("status", "string")],
    "agenda": [("consulta_id", "bigint"), ("data_agendamento", "date")],
    "faturamento": [("consulta_id", "bigint"), ("valor_pago", "decimal(10,2)"),
                    ("forma_pagamento", "string"), ("data_pagamento", "date")],
}


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, source_dir, t) for t in TABLES}


class _Silver:
    """Lazily built silver tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF):
        raw = _raw(spark, source_dir)
        self.paciente = A.silver_paciente(raw["paciente"], as_of)
        self.medico = A.silver_medico(raw["medico"])
        self.clinica = A.silver_clinica(raw["clinica"])
        self.agenda = A.silver_agenda(raw["agenda"])
        self.consulta = A.silver_consulta(raw["consulta"])
        self.faturamento = A.silver_faturamento(raw["faturamento"])

    def dims(self) -> dict[str, DataFrame | Numbered]:
        return {
            "dim_paciente": A.paciente_rows(self.paciente),
            "dim_medico": A.medico_rows(self.medico),
            "dim_clinica": A.clinica_rows(self.clinica),
            "dim_forma_pagamento": A.forma_pagamento_rows(self.faturamento),
            "dim_tempo": A.dim_tempo(self.consulta, self.agenda),
        }

    def fact(self, dims: dict[str, DataFrame]) -> Numbered:
        return A.fato_rows(self.consulta, self.agenda, self.faturamento,
                           dims["dim_paciente"], dims["dim_medico"], dims["dim_clinica"],
                           dims["dim_forma_pagamento"], dims["dim_tempo"])


def silver_paciente(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return _Silver(spark, source_dir, as_of).paciente


def silver_medico(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Silver(spark, source_dir).medico


def silver_clinica(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Silver(spark, source_dir).clinica


def silver_agenda(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Silver(spark, source_dir).agenda


def silver_consulta(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Silver(spark, source_dir).consulta


def silver_faturamento(spark: SparkSession, source_dir: str) -> DataFrame:
    return _Silver(spark, source_dir).faturamento


def dim_paciente(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return A.dim_paciente(_Silver(spark, source_dir, as_of).paciente)


def dim_medico(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.dim_medico(_Silver(spark, source_dir).medico)


def dim_clinica(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.dim_clinica(_Silver(spark, source_dir).clinica)


def dim_forma_pagamento(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.dim_forma_pagamento(_Silver(spark, source_dir).faturamento)


def dim_tempo(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _Silver(spark, source_dir)
    return A.dim_tempo(s.consulta, s.agenda)


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _Silver(spark, source_dir)
    return A.date_bounds(s.consulta, s.agenda)


def distinct_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null payment methods in use (after silver normalisation)."""
    s = _Silver(spark, source_dir)
    return (s.faturamento.select(F.col("forma_pagamento").alias("value"))
            .where(F.col("value").isNotNull()).distinct())


def appointment_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _Silver(spark, source_dir)
    return A.appointment_enrich(s.consulta, s.agenda, s.faturamento)


def billing_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _Silver(spark, source_dir)
    return A.billing_reconciliation(s.consulta, s.faturamento)


def _star(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF
          ) -> tuple[_Silver, dict[str, DataFrame], DataFrame]:
    """Silver tables plus the stored dimensions and fact for the current input.

    The star schema is written once per version of the six input tables (a
    fingerprint of their files), as-of date and layout, and read back by
    every report; a changed input gets a new folder. The fact is written
    last, so its commit marker means the whole star is complete.
    """
    s = _Silver(spark, source_dir, as_of)
    version = input_version(spark, [source_path(source_dir, t) for t in TABLES])
    star = Warehouse(spark, Warehouse.for_source(spark, source_dir, area="star")
                     .path(f"{version}_{as_of.isoformat()}_{STAR_LAYOUT}"))
    dim_names = ["dim_paciente", "dim_medico", "dim_clinica", "dim_forma_pagamento", "dim_tempo"]
    if not star.exists("fato_consulta"):
        dims = star.write_all(s.dims())
        star.write(s.fact(dims), "fato_consulta")
    return s, {name: star.read(name) for name in dim_names}, star.read("fato_consulta")


def fato_consulta(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The appointment fact of the stored star schema for the current input."""
    return _star(spark, source_dir, as_of)[2]


def revenue_by_year_star(spark: SparkSession, source_dir: str) -> DataFrame:
    _, dims, fact = _star(spark, source_dir)
    return A.revenue_by_year_star(fact, dims["dim_medico"], dims["dim_tempo"])


def revenue_detail_star(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    _, dims, fact = _star(spark, source_dir, as_of)
    return A.revenue_detail_star(fact, dims["dim_medico"], dims["dim_paciente"],
                                 dims["dim_clinica"], dims["dim_tempo"])


def revenue_by_payment_method(spark: SparkSession, source_dir: str) -> DataFrame:
    _, dims, fact = _star(spark, source_dir)
    return A.revenue_by_payment_method(fact, dims["dim_forma_pagamento"], dims["dim_tempo"])


def wait_time_quantiles_by_specialty(spark: SparkSession, source_dir: str) -> DataFrame:
    _, dims, fact = _star(spark, source_dir)
    return A.wait_time_quantiles(fact, dims["dim_medico"])


def revenue_by_year_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _Silver(spark, source_dir)
    return A.revenue_by_year_normalized(s.consulta, s.medico, s.faturamento)


def revenue_detail_normalized(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    s = _Silver(spark, source_dir)
    return A.revenue_detail_normalized(s.consulta, s.medico, s.paciente, s.clinica,
                                       s.faturamento, as_of)


def revenue_report_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the stored report ``insight_one`` from the raw export and return it."""
    raw = _raw(spark, source_dir)
    report = A.revenue_report_raw(raw["consulta"], raw["medico"], raw["faturamento"])
    wh = Warehouse.for_source(spark, source_dir)
    stored = wh.write(report, "insight_one")
    return stored.orderBy(F.col("especialidade").asc_nulls_last(), F.col("ano").asc_nulls_last())


def run_star_build(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                   as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write six silver tables, five dimensions, then the fact; report row counts.

    Tables of one step do not depend on each other and are written
    concurrently; every dimension is written before the fact.
    """
    s = _Silver(spark, source_dir, as_of)
    written = warehouse.write_all({f"silver_{name}": getattr(s, name) for name in TABLES})
    stored = _Silver.__new__(_Silver)
    for name in TABLES:
        setattr(stored, name, written[f"silver_{name}"])
    dims = warehouse.write_all({f"gold_{name}": df for name, df in stored.dims().items()})
    written.update(dims)
    written["gold_fato_consulta"] = warehouse.write(
        stored.fact({name[len("gold_"):]: df for name, df in dims.items()}), "gold_fato_consulta")
    counts = run_concurrently({name: df.count for name, df in written.items()})
    rows = [(name, counts[name]) for name in written]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def appointments_star_build(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    return run_star_build(spark, source_dir, Warehouse.for_source(spark, source_dir), as_of)


# ---------------------------------------------------------------- constraints

def _parent_keys(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {t: raw[t].select(F.col(SPEC_BY_NAME[t].primary_key).alias("key"))
            for t in ("paciente", "medico", "clinica", "consulta")}


def constraint_violations(raw: dict[str, DataFrame]) -> DataFrame:
    parents = _parent_keys(raw)
    out = None
    for spec in SPECS:
        v = C.table_violations(raw[spec.name], spec, parents)
        out = v if out is None else out.unionByName(v)
    return out


def appointments_constraint_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.rule_counts(_raw(spark, source_dir), SPECS)


def appointments_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All violations, also written as the quarantine table ``constraint_violations``."""
    wh = Warehouse.for_source(spark, source_dir)
    with narrow_partitions(spark):
        return wh.write(constraint_violations(_raw(spark, source_dir)), "constraint_violations")


def load_bronze(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load the six tables in declared types, parents first, quarantining bad rows.

    A row is quarantined when it breaks a non-foreign-key rule, or when a
    non-null foreign key names no row *loaded* into the parent's bronze
    table, so a quarantined parent takes its children with it. ``quarantine_<name>``
    keeps the whole row as it came, with the list of rules it breaks.
    """
    raw = _raw(spark, source_dir)
    loaded: dict[str, DataFrame] = {}
    report: dict[str, tuple] = {}

    def load(name: str) -> tuple[str, int, int]:
        spec, types = SPEC_BY_NAME[name], DECLARED_TYPES[name]
        # A value outside its declared type, such as an amount with too many digits, becomes null here.
        typed = raw[name].select(*[F.col(c).try_cast(t).alias(c) for c, t in types], F.struct("*").alias("_raw"))
        violations = C.table_violations(typed, spec, include_foreign_keys=False)
        for col, parent in spec.foreign_keys.items():
            parent_keys = loaded[parent].select(
                F.col(SPEC_BY_NAME[parent].primary_key).alias("key"))
            violations = violations.unionByName(
                C.foreign_key_violations(typed, spec, col, parent_keys))
        with narrow_partitions(spark):
            broken = warehouse.write(violations, f"violations_{name}")
        rules = (broken.groupBy("row_id")
                 .agg(F.collect_set(F.concat_ws(".", "column_name", "rule")).alias("_rules")))
        misfits = F.filter(F.array(*[F.when(F.col(f"_raw.{c}").isNotNull() & F.col(c).isNull(), F.lit(f"{c}.type"))
                                     for c, _ in types]), lambda rule: rule.isNotNull())
        none = F.array().cast("array<string>")
        key = F.col(spec.primary_key).cast("bigint")
        checked = (typed.join(rules, key.eqNullSafe(F.col("row_id")), "left")
                   .withColumn("broken_rules", F.array_sort(F.array_union(F.coalesce("_rules", none), misfits))))
        # Rows with a NULL primary key are always quarantined.
        good = key.isNotNull() & (F.size("broken_rules") == 0)
        loaded[name] = warehouse.write(checked.where(good).select(*[c for c, _ in types]), f"bronze_{name}")
        quarantine = warehouse.write(checked.where(~good).select("_raw.*", "broken_rules"), f"quarantine_{name}")
        return (name, loaded[name].count(), quarantine.count())

    # Parents before children; tables of one level load concurrently.
    for level in LOAD_LEVELS:
        report.update(run_concurrently({name: (lambda name=name: load(name)) for name in level}))
    return spark.createDataFrame([report[name] for name in TABLES],
                                 "table_name string, rows_loaded bigint, rows_quarantined bigint")


def appointments_bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_bronze(spark, source_dir, Warehouse.for_source(spark, source_dir))


def load_csv_export(spark: SparkSession, path: str, name: str, warehouse: Warehouse) -> DataFrame:
    """Load the bulk CSV files of table ``name`` at ``path`` in its declared types.

    A record with a value that doesn't fit its type, or with too few or too many
    fields, goes to ``quarantine_<name>_records`` with its full text, all others to
    ``bronze_<name>``. Returns every record with its ``outcome``; values that fit are kept.
    """
    schema = ", ".join(f"{c} {t}" for c, t in DECLARED_TYPES[name])
    read = typed_records(read_records(spark, path), schema)
    outcome = F.when(F.col("fits"), F.lit("loaded")).otherwise(F.lit("quarantined"))
    records = warehouse.write(read.select(*[c for c, _ in DECLARED_TYPES[name]], outcome.alias("outcome"),
                                          F.when(~F.col("fits"), F.col("record")).alias("record")), f"records_{name}")
    loaded = F.col("outcome") == "loaded"
    warehouse.write(records.where(loaded).drop("outcome", "record"), f"bronze_{name}")
    warehouse.write(records.where(~loaded).drop("outcome"), f"quarantine_{name}_records")
    return records


# ---------------------------------------------------------------- tables kept over many loads

def _update(warehouse: Warehouse, name: str, step, *args) -> DataFrame:
    stored = warehouse.read(name) if warehouse.exists(name) else None
    return warehouse.write(step(stored, *args), name)


def merge_billed_appointments(warehouse: Warehouse, consulta: DataFrame, faturamento: DataFrame, day: _dt.date) -> DataFrame:
    """Merge an export of ``day`` (cleaned appointments and bills) into the table ``appointment_ledger``."""
    bills = faturamento.select("consulta_id", "valor_pago", "forma_pagamento", "data_pagamento")
    load = consulta.select(F.col("id").alias("consulta_id"), "status", "valor").join(bills, "consulta_id", "left")
    return _update(warehouse, "appointment_ledger", merge_load, load, "consulta_sk", "consulta_id", day)


def appointment_ledger(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Merge the export in ``source_dir``, made on day ``as_of``, into the stored appointments with their bills."""
    s = _Silver(spark, source_dir, as_of)
    return merge_billed_appointments(Warehouse.for_source(spark, source_dir), s.consulta, s.faturamento, as_of)


def version_patients(warehouse: Warehouse, paciente: DataFrame, day: _dt.date) -> DataFrame:
    """Bring the table ``patient_versions`` up to ``day`` with the cleaned patients of that day."""
    return _update(warehouse, "patient_versions", add_versions, paciente, "paciente_sk", "id", day)


def patient_versions(spark: SparkSession, source_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every version of each patient so far; a patient whose age band or details changed by ``as_of`` gets a new one."""
    return version_patients(Warehouse.for_source(spark, source_dir), silver_paciente(spark, source_dir, as_of), as_of)
