"""The command-line runner finds the jobs and writes results to a new folder only."""

from __future__ import annotations

import datetime as dt

import pytest

from strata import cli


def test_lists_runnable_jobs():
    jobs = cli.available_jobs()
    for name in ("gold_patient_summary", "fato_consulta", "trigram_search",
                 "flight_events_current_state", "appointments_bronze_load"):
        assert name in jobs
    # Helpers that need more than a session and a folder are not offered.
    assert "run_clinical_layers" not in jobs and "ingest_bronze" not in jobs


def test_runs_a_job_into_a_new_folder(spark, sf0001, tmp_path):
    out = tmp_path / "summary"
    cli.main(["gold_encounter_summary", sf0001, "--output", str(out)])
    assert spark.read.parquet(str(out)).count() == 8
    with pytest.raises(Exception):
        cli.main(["gold_encounter_summary", sf0001, "--output", str(out)])


def test_settings_become_typed_parameters():
    jobs = cli.available_jobs()
    assert cli.job_parameters(jobs["clinical_bronze_ingest"], ["as_of=2025-11-03", "fmt=csv"]) == {
        "as_of": dt.date(2025, 11, 3), "fmt": "csv"}
    assert cli.job_parameters(jobs["replicate_patients"], ["n=3"]) == {"n": 3}
    assert cli.job_parameters(jobs["filter_like"], ["text=a=b"]) == {"text": "a=b"}
    with pytest.raises(ValueError):
        cli.job_parameters(jobs["filter_like"], ["as_of=2025-11-03"])
