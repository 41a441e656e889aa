"""The clinical queries restated in DuckDB SQL, used to check the Spark jobs.

Each constant reads the raw tables by name (``patients``, ``encounters``,
``conditions``) and computes what the job of the same name computes, written
independently of the DataFrame code.
"""

# Unicode white space: RE2's \s is ASCII-only, so the White_Space code points
# and the ASCII information separators are listed.
WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SILVER_PATIENTS_SQL = rf"""
SELECT id, birthdate, gender, race, ethnicity, deathdate,
       CAST(healthcare_expenses AS DOUBLE) AS healthcare_expenses,
       CAST(healthcare_coverage AS DOUBLE) AS healthcare_coverage,
       COALESCE(CAST(income AS DOUBLE), 0.0) AS income,
       trim(regexp_replace(COALESCE(first, '') || ' ' || COALESCE(middle, '') || ' '
                           || COALESCE(last, ''), '{WS}+', ' ', 'g'), ' ') AS full_name,
       CASE WHEN deathdate IS NOT NULL THEN 'dead' ELSE 'alive' END AS death,
       COALESCE(healthcare_coverage, 0.0) - COALESCE(healthcare_expenses, 0.0)
           AS coverage_minus_expenses,
       CAST(COALESCE(healthcare_coverage, 0.0) - COALESCE(healthcare_expenses, 0.0) < 0
            AS INTEGER) AS over_expenses
FROM patients
"""

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?$"
_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"


def _parse(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{_ISO}') THEN timezone('UTC', TRY_CAST("
            f"CASE WHEN regexp_matches({col}, '{_ZONE}') THEN {col} ELSE {col} || 'Z' END"
            f" AS TIMESTAMPTZ)) END")


SILVER_ENCOUNTERS_SQL = f"""
SELECT id, start, stop, patient, encounterclass, description, base_encounter_cost,
       total_claim_cost, payer_coverage, reasondescription,
       (epoch_us(stop) - epoch_us(start)) / 3600000000.0 AS duration_hours
FROM (
  SELECT id, {_parse('start')} AS start, {_parse('stop')} AS stop, patient, encounterclass,
         description, CAST(base_encounter_cost AS DOUBLE) AS base_encounter_cost,
         CAST(total_claim_cost AS DOUBLE) AS total_claim_cost,
         CAST(payer_coverage AS DOUBLE) AS payer_coverage, reasondescription
  FROM encounters
  WHERE id IS NOT NULL AND patient IS NOT NULL
)
"""

SILVER_CONDITIONS_SQL = rf"""
SELECT start, stop, patient, description,
       regexp_replace(regexp_replace(description, '(?s){WS}*\(.*\)', ''),
                      '^{WS}+|{WS}+$', '', 'g') AS condition,
       CASE WHEN regexp_matches(description, '(?s)\(.*\)')
            THEN regexp_extract(description, '(?s)\((.*?)\)', 1) END AS condition_type
FROM conditions
"""

GOLD_OBT_ENCOUNTERS_SQL = f"""
WITH sp AS ({SILVER_PATIENTS_SQL}), se AS ({SILVER_ENCOUNTERS_SQL})
SELECT se.id AS encounter_id, se.patient AS patient_id, se.start AS encounter_start_date,
       se.stop AS encounter_end_date, se.encounterclass,
       se.description AS encounter_description, se.duration_hours, se.total_claim_cost,
       se.payer_coverage, sp.gender, sp.race, sp.ethnicity, sp.full_name
FROM se LEFT JOIN sp ON sp.id = se.patient
"""

GOLD_PATIENT_SUMMARY_SQL = f"""
WITH sp AS ({SILVER_PATIENTS_SQL}), se AS ({SILVER_ENCOUNTERS_SQL}),
agg AS (
  SELECT patient, COUNT(*) AS n,
         CAST(SUM(CAST(total_claim_cost AS DECIMAL(24,6))) AS DOUBLE) AS cost,
         CAST(SUM(epoch_us(stop) - epoch_us(start)) AS DOUBLE)
             / COUNT(epoch_us(stop) - epoch_us(start)) / 3600000000.0 AS dur
  FROM se GROUP BY patient
)
SELECT sp.id AS patient_id, birthdate, gender, race, ethnicity, deathdate,
       COALESCE(healthcare_expenses, 0) AS healthcare_expenses,
       COALESCE(healthcare_coverage, 0) AS healthcare_coverage, income, full_name, death,
       coverage_minus_expenses, over_expenses,
       CAST(COALESCE(agg.n, 0) AS BIGINT) AS total_encounters,
       COALESCE(agg.cost, 0.0) AS total_claim_cost,
       COALESCE(agg.dur, 0.0) AS avg_encounter_duration_hours
FROM sp LEFT JOIN agg ON agg.patient = sp.id
"""

GOLD_ENCOUNTER_SUMMARY_SQL = f"""
WITH se AS ({SILVER_ENCOUNTERS_SQL})
SELECT encounterclass, CAST(COUNT(*) AS BIGINT) AS total_encounters,
       CAST(SUM(CAST(total_claim_cost AS DECIMAL(24,6))) AS DOUBLE)
           / NULLIF(COUNT(total_claim_cost), 0) AS avg_claim_cost,
       COALESCE(CAST(SUM(CAST(total_claim_cost AS DECIMAL(24,6))) AS DOUBLE), 0.0)
           AS sum_claim_cost,
       CAST(SUM(epoch_us(stop) - epoch_us(start)) AS DOUBLE)
           / NULLIF(COUNT(epoch_us(stop) - epoch_us(start)), 0) / 3600000000.0
           AS avg_encounter_duration_hours
FROM se WHERE encounterclass IS NOT NULL GROUP BY encounterclass
"""

GOLD_CONDITION_SUMMARY_SQL = f"""
WITH sc AS ({SILVER_CONDITIONS_SQL})
SELECT condition_type, condition, CAST(COUNT(*) AS BIGINT) AS conditions,
       CAST(COUNT(DISTINCT patient) AS BIGINT) AS patients,
       CAST(COUNT(*) FILTER (WHERE stop IS NULL) AS BIGINT) AS ongoing
FROM sc GROUP BY condition_type, condition
"""

CLINICAL_TABLE_PROFILE_SQL = """
SELECT 'patients' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       (SELECT CAST(COUNT(*) AS INTEGER) FROM (DESCRIBE patients)) AS column_count FROM patients
UNION ALL
SELECT 'encounters', CAST(COUNT(*) AS BIGINT),
       (SELECT CAST(COUNT(*) AS INTEGER) FROM (DESCRIBE encounters)) FROM encounters
UNION ALL
SELECT 'conditions', CAST(COUNT(*) AS BIGINT),
       (SELECT CAST(COUNT(*) AS INTEGER) FROM (DESCRIBE conditions)) FROM conditions
"""


def _gate_rows(stage: str, pat: str, enc: str, con: str) -> str:
    return f"""
SELECT '{stage}' AS stage, 'patients' AS table_name, 'not_empty' AS rule,
       CAST(CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM {pat}
UNION ALL SELECT '{stage}', 'patients', 'id_not_null', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM {pat}
UNION ALL SELECT '{stage}', 'encounters', 'not_empty', CAST(CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM {enc}
UNION ALL SELECT '{stage}', 'encounters', 'id_not_null', CAST(COUNT(*) FILTER (WHERE id IS NULL) AS BIGINT) FROM {enc}
UNION ALL SELECT '{stage}', 'encounters', 'base_encounter_cost_non_negative',
       CAST(COUNT(*) FILTER (WHERE base_encounter_cost < 0) AS BIGINT) FROM {enc}
UNION ALL SELECT '{stage}', 'encounters', 'total_claim_cost_non_negative',
       CAST(COUNT(*) FILTER (WHERE total_claim_cost < 0) AS BIGINT) FROM {enc}
UNION ALL SELECT '{stage}', 'conditions', 'not_empty', CAST(CASE WHEN COUNT(*) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM {con}
"""


CLINICAL_QUALITY_GATE_SQL = f"""
WITH sp AS ({SILVER_PATIENTS_SQL}), se AS ({SILVER_ENCOUNTERS_SQL}),
sc AS ({SILVER_CONDITIONS_SQL}),
r AS ({_gate_rows('raw', 'patients', 'encounters', 'conditions')}
      UNION ALL {_gate_rows('silver', 'sp', 'se', 'sc')})
SELECT stage, table_name, rule, violations, violations = 0 AS passed FROM r
"""
