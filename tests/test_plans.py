"""Plan checks: everything stays in the JVM, and big tables never funnel into one task."""

from __future__ import annotations

import pytest

from strata.jobs import appointments, clinical, scale

LAZY_JOBS = [
    clinical.silver_patients, clinical.silver_encounters, clinical.silver_conditions,
    clinical.gold_obt_encounters, clinical.gold_patient_summary, clinical.gold_encounter_summary,
    clinical.clinical_quality_gate, clinical.clinical_table_profile,
    appointments.silver_paciente, appointments.silver_medico, appointments.silver_clinica,
    appointments.dim_tempo, appointments.appointment_enrich,
    appointments.revenue_by_year_normalized, appointments.revenue_detail_normalized,
    appointments.appointments_constraint_summary,
    scale.filter_equality, scale.filter_like, scale.union_all, scale.union_distinct,
    scale.inner_join_count, scale.patients_without_encounters,
    scale.encounters_without_patients, scale.head_rows, scale.tail_rows,
    scale.approx_distinct_patients_by_class, scale.encounter_duration_quantiles,
    scale.row_count, scale.trigram_search, scale.storage_type_cast,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")
# Jobs over the encounters table, the largest input.
ENCOUNTER_JOBS = {"silver_encounters", "gold_obt_encounters", "gold_patient_summary",
                  "gold_encounter_summary", "inner_join_count", "union_distinct",
                  "patients_without_encounters", "encounters_without_patients",
                  "approx_distinct_patients_by_class", "encounter_duration_quantiles"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}"
                                                for j in LAZY_JOBS])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [j for j in LAZY_JOBS if j.__name__ in ENCOUNTER_JOBS],
                         ids=lambda j: j.__name__)
def test_no_single_partition_window_on_encounters(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window" in line and "Exchange SinglePartition" in "\n".join(lines[i:i + 4]):
            pytest.fail(f"unpartitioned window:\n{plan}")


def test_streams_have_no_python(spark, sf0001):
    from strata.streaming import cdc, logs
    messages = spark.read.parquet(f"{sf0001}/log_messages.parquet")
    changes = spark.read.parquet(f"{sf0001}/flight_changes.parquet")
    for df in (logs.decode_logs(messages), logs.alerts_per_minute(logs.decode_logs(messages)),
               cdc.audit_rows(cdc.unwrap_changes(changes, with_json=True)),
               cdc.current_state(cdc.merge_changes(None, cdc.unwrap_changes(changes)))):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
