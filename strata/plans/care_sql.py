"""The analyses of care histories restated in DuckDB SQL, used to check the Spark jobs.

They follow the plain definitions: stays are matched with later stays, each
encounter is listed on every day it touches, and each patient's pairs are made.
"""

from strata.plans.clinical_sql import SILVER_CONDITIONS_SQL, SILVER_ENCOUNTERS_SQL

INPATIENT_READMISSIONS_SQL = f"""
WITH stays AS (
  SELECT DISTINCT id, patient, start, stop FROM ({SILVER_ENCOUNTERS_SQL})
  WHERE encounterclass = 'inpatient' AND start <= stop
)
SELECT a.id, a.patient, a.start, a.stop, b.start AS next_start,
       COALESCE(b.start <= a.stop + INTERVAL 30 DAY, FALSE) AS readmitted
FROM stays a ASOF LEFT JOIN (SELECT DISTINCT patient, start FROM stays) b
  ON a.patient = b.patient AND a.stop < b.start
"""

CONDITION_FIRST_YEAR_COST_SQL = f"""
WITH diagnosed AS (
  SELECT patient, condition, MIN(TRY_CAST(start AS DATE)) AS since
  FROM ({SILVER_CONDITIONS_SQL})
  WHERE patient IS NOT NULL AND condition IS NOT NULL AND regexp_full_match(start, '\\d{{4}}-\\d\\d-\\d\\d')
  GROUP BY ALL HAVING since IS NOT NULL
), care AS (
  SELECT patient, start, total_claim_cost FROM ({SILVER_ENCOUNTERS_SQL})
)
SELECT condition, COUNT(DISTINCT d.patient) AS patients, COUNT(c.start) AS encounters,
       COALESCE(SUM(c.total_claim_cost), 0.0) AS total_claim_cost,
       COALESCE(SUM(c.total_claim_cost), 0.0) / COUNT(DISTINCT d.patient) AS cost_per_patient
FROM diagnosed d LEFT JOIN care c
  ON c.patient = d.patient AND c.start >= d.since AND c.start < d.since + INTERVAL 365 DAY
GROUP BY condition
"""

CONDITION_PAIRS_SQL = f"""
WITH has AS (
  SELECT DISTINCT patient, condition FROM ({SILVER_CONDITIONS_SQL})
  WHERE patient IS NOT NULL AND condition IS NOT NULL
), n AS (SELECT condition, COUNT(*) AS patients FROM has GROUP BY condition)
SELECT a.condition AS condition_a, b.condition AS condition_b, na.patients AS patients_a,
       nb.patients AS patients_b, COUNT(*) AS patients_both,
       COUNT(*) * (SELECT COUNT(DISTINCT patient) FROM has)
           / CAST(na.patients * nb.patients AS DOUBLE) AS lift
FROM has a JOIN has b ON a.patient = b.patient AND a.condition < b.condition
JOIN n na ON na.condition = a.condition JOIN n nb ON nb.condition = b.condition
GROUP BY a.condition, b.condition, na.patients, nb.patients
"""

ENCOUNTER_PEAK_LOAD_SQL = f"""
WITH e AS (
  SELECT row_number() OVER () AS k, encounterclass, start, stop
  FROM (SELECT DISTINCT * FROM ({SILVER_ENCOUNTERS_SQL}))
  WHERE encounterclass IS NOT NULL AND start < stop
), touched AS (
  SELECT k, encounterclass, start, stop,
         unnest(generate_series(date_trunc('day', start), stop - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM e
), moments AS (
  SELECT encounterclass, day, moment, SUM(change) AS change FROM (
    SELECT encounterclass, day, greatest(start, day) AS moment, 1 AS change FROM touched
    UNION ALL
    SELECT encounterclass, day, stop, -1 FROM touched WHERE stop < day + INTERVAL 1 DAY)
  GROUP BY ALL
), levels AS (
  SELECT *, SUM(change) OVER (PARTITION BY encounterclass, day ORDER BY moment) AS level FROM moments
), peaks AS (
  SELECT encounterclass, day, level, moment FROM levels
  QUALIFY row_number() OVER (PARTITION BY encounterclass, day ORDER BY level DESC, moment) = 1
)
SELECT encounterclass, CAST(day AS DATE) AS day, COUNT(*) AS encounters,
       CAST(ANY_VALUE(level) AS BIGINT) AS peak, ANY_VALUE(moment) AS peak_start
FROM touched JOIN peaks USING (encounterclass, day) GROUP BY encounterclass, day
"""
