"""Reference SQL for the population steps over the raw tables."""

_LATEST = """
bv AS (
  SELECT NULLIF(TRIM(person_id), '') AS person_id, NULLIF(TRIM(patient_id), '') AS patient_id, twin_rank, updated,
         NULLIF(TRIM(id_status), '') AS id_status, NULLIF(TRIM(birth_year), '') AS birth_year,
         NULLIF(TRIM(birth_month), '') AS birth_month, NULLIF(TRIM(sex), '') AS sex, died,
         NULLIF(TRIM(department), '') AS department, NULLIF(TRIM(commune), '') AS commune,
         NULLIF(TRIM(insurer), '') AS insurer
  FROM beneficiary_versions
),
latest AS (
  SELECT DISTINCT person_id, id_status, birth_year, birth_month, sex, died, department, commune, insurer
  FROM bv WHERE updated = (SELECT max(updated) FROM bv b2 WHERE b2.person_id = bv.person_id)
),
identities AS (SELECT DISTINCT person_id, patient_id, twin_rank FROM bv),
population AS (
  SELECT i.person_id, i.patient_id, i.twin_rank, l.id_status, NOT COALESCE(l.id_status = '00', FALSE) AS fictitious,
         l.birth_year, l.birth_month, l.sex,
         CASE WHEN l.died <> TIMESTAMP '1600-01-01' THEN CAST(l.died AS DATE) END AS died,
         l.department, l.commune, substr(l.insurer, 1, 3) AS scheme
  FROM identities i JOIN latest l USING (person_id)
)"""

LATEST_BENEFICIARY_RECORDS_SQL = """
SELECT DISTINCT person_id, updated, id_status, birth_year, birth_month, sex, died, department, commune, insurer
FROM beneficiary_versions b
WHERE updated = (SELECT max(updated) FROM beneficiary_versions b2 WHERE b2.person_id = b.person_id)
"""

STUDY_POPULATION_SQL = "WITH " + _LATEST + "\nSELECT * FROM population"

POPULATION_CHECKS_SQL = "WITH " + _LATEST + """
SELECT 'status' AS dimension, id_status AS value_1, CAST(fictitious AS VARCHAR) AS value_2, count(*) AS rows
FROM population GROUP BY ALL
UNION ALL SELECT 'department', department, NULL, count(*) FROM population GROUP BY ALL
UNION ALL SELECT 'sex', sex, NULL, count(*) FROM population GROUP BY ALL
"""

DROP_INVALID_KEYS_SQL = """
SELECT year, facility_id, stay_id, NULLIF(TRIM(patient_id), '') AS patient_id FROM stay_links
WHERE NOT COALESCE(NULLIF(TRIM(patient_id), '') IN ('00000000000000000', 'ZZZZZZZZZZZZZZZZZ'), FALSE)
"""

UPSERT_CURRENT_BENEFICIARIES_SQL = "WITH " + _LATEST + """
SELECT DISTINCT patient_id, twin_rank, person_id, updated, id_status, birth_year, birth_month, sex, died,
       department, commune, insurer
FROM bv WHERE updated = (SELECT max(updated) FROM bv b2 WHERE b2.patient_id = bv.patient_id
                         AND b2.twin_rank = bv.twin_rank)
"""
