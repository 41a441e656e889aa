"""Volume, join and set queries restated in DuckDB SQL, used to check the Spark jobs."""

from strata.plans.clinical_sql import SILVER_ENCOUNTERS_SQL, SILVER_PATIENTS_SQL

_SILVER = f"sp AS ({SILVER_PATIENTS_SQL}), se AS ({SILVER_ENCOUNTERS_SQL})"

FILTER_EQUALITY_SQL = f"""
WITH {_SILVER}
SELECT * FROM se
WHERE description = 'General health review (procedure)' AND encounterclass = 'wellness'
"""

FILTER_LIKE_SQL = f"""
WITH {_SILVER}
SELECT id FROM se WHERE contains(description, 'review')
"""

UNION_ALL_SQL = f"""
WITH {_SILVER}
SELECT id, 'patients' AS source FROM sp WHERE gender = 'M'
UNION ALL
SELECT patient AS id, 'encounters' AS source FROM se WHERE encounterclass = 'emergency'
"""

UNION_DISTINCT_SQL = f"""
WITH {_SILVER}
SELECT id, 'patients' AS source FROM sp WHERE gender = 'M'
UNION
SELECT patient AS id, 'encounters' AS source FROM se WHERE encounterclass = 'emergency'
"""

INNER_JOIN_COUNT_SQL = f"""
WITH {_SILVER}
SELECT CAST(count(*) AS BIGINT) AS pair_count FROM sp JOIN se ON sp.id = se.patient
"""

PATIENTS_WITHOUT_ENCOUNTERS_SQL = f"""
WITH {_SILVER}
SELECT sp.id AS patient_id, sp.full_name FROM sp LEFT JOIN se ON sp.id = se.patient
WHERE se.id IS NULL
"""

ENCOUNTERS_WITHOUT_PATIENTS_SQL = f"""
WITH {_SILVER}
SELECT se.id AS encounter_id, se.patient, se.start AS encounter_start, se.total_claim_cost
FROM se LEFT JOIN (SELECT DISTINCT id FROM sp) p ON p.id = se.patient WHERE p.id IS NULL
"""


_ORDER = ("id, birthdate, gender, race, ethnicity, deathdate, healthcare_expenses, "
          "healthcare_coverage, income, full_name, death, coverage_minus_expenses, over_expenses")
_ORDER_ASC = ", ".join(f"{c} ASC NULLS LAST" for c in _ORDER.split(", "))
_ORDER_DESC = ", ".join(f"{c} DESC NULLS FIRST" for c in _ORDER.split(", "))

HEAD_ROWS_SQL = f"WITH {_SILVER} SELECT * FROM sp ORDER BY {_ORDER_ASC} LIMIT 10"

TAIL_ROWS_SQL = f"""
WITH {_SILVER}
SELECT * FROM (SELECT * FROM sp ORDER BY {_ORDER_DESC} LIMIT 10) ORDER BY {_ORDER_ASC}
"""

STORAGE_TYPE_CAST_SQL = """
SELECT CAST(id AS BIGINT) AS id, CAST(paciente_id AS BIGINT) AS paciente_id,
       CAST(medico_id AS BIGINT) AS medico_id, CAST(clinica_id AS BIGINT) AS clinica_id,
       CAST(data_consulta AS TIMESTAMP) AS data_consulta, CAST(valor AS DOUBLE) AS valor,
       CAST(status AS VARCHAR) AS status
FROM consulta
"""

_PATIENTS_COLS = ("id, birthdate, deathdate, first, middle, last, gender, race, ethnicity, "
                  "healthcare_expenses, healthcare_coverage, income")

TABLE_APPEND_SQL = f"""
SELECT {_PATIENTS_COLS}, '2025-10-01' AS execution_date FROM patients
UNION ALL
SELECT {_PATIENTS_COLS}, '2025-10-02' AS execution_date FROM patients
"""

INSERT_SELECT_SQL = f"""
WITH {_SILVER}
SELECT id, start, stop, patient, CAST(NULL AS VARCHAR) AS encounterclass,
       CAST(NULL AS VARCHAR) AS description, CAST(NULL AS DOUBLE) AS base_encounter_cost,
       CAST(NULL AS DOUBLE) AS total_claim_cost, CAST(NULL AS DOUBLE) AS payer_coverage,
       CAST(NULL AS VARCHAR) AS reasondescription, duration_hours
FROM se WHERE duration_hours < 0
"""

EMPTY_TABLE_LIKE_SQL = f"WITH {_SILVER} SELECT * FROM sp WHERE false"

_REP_PATIENTS = """
SELECT CAST(i AS VARCHAR) || '_' || sp.id AS id, birthdate, gender, race, ethnicity, deathdate,
       healthcare_expenses, healthcare_coverage, income, full_name, death,
       coverage_minus_expenses, over_expenses
FROM sp, range(1, {n} + 1) r(i)
"""

_REP_ENCOUNTERS = """
SELECT CAST(i AS VARCHAR) || '_' || se.id AS id, start, stop,
       CAST(i AS VARCHAR) || '_' || sp.id AS patient, encounterclass, description,
       base_encounter_cost, total_claim_cost, payer_coverage, reasondescription, duration_hours
FROM se JOIN sp ON sp.id = se.patient, range(1, {n} + 1) r(i)
"""

REPLICATE_PATIENTS_SQL = f"WITH {_SILVER} " + _REP_PATIENTS.format(n=10000)
REPLICATE_ENCOUNTERS_SQL = f"WITH {_SILVER} " + _REP_ENCOUNTERS.format(n=100)

ROW_COUNT_SQL = f"""
WITH {_SILVER}
SELECT 'patients_augmentation' AS table_name, CAST(count(*) * 10000 AS BIGINT) AS row_count
FROM sp
UNION ALL
SELECT 'encounters_augmentation', CAST(count(*) * 100 AS BIGINT)
FROM se JOIN sp ON sp.id = se.patient
"""
