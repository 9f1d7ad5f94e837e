"""Reference SQL for the comorbidity steps over the raw tables.

Per-stay statements use year 2023, multi-source ones year 2019 (look-back from
2018-01-01 to 2019-01-01). Prefix matching is written as ``starts_with``.
"""

_CODES = """
codes AS (
  SELECT DISTINCT condition, NULLIF(replace(code, ' ', ''), '') AS code FROM condition_codes
  WHERE NULLIF(replace(code, ' ', ''), '') IS NOT NULL
)"""

_COHORT = """
members AS (SELECT DISTINCT NULLIF(TRIM(patient_id), '') AS patient_id FROM study_cohort),
cohort_links AS (
  SELECT year, facility_id, stay_id, NULLIF(TRIM(patient_id), '') AS patient_id FROM stay_links
  WHERE year = 2023 AND NULLIF(TRIM(patient_id), '') IN (SELECT patient_id FROM members)
    AND COALESCE(TRIM(art_51_ret) = '0', FALSE) AND COALESCE(TRIM(coh_nai_ret) = '0', FALSE)
    AND COALESCE(TRIM(coh_sex_ret) = '0', FALSE) AND COALESCE(TRIM(eta_num_ret) = '0', FALSE)
    AND COALESCE(TRIM(fho_ret) = '0', FALSE) AND COALESCE(TRIM(hos_nne_ret) = '0', FALSE)
    AND COALESCE(TRIM(nai_ret) = '0', FALSE) AND COALESCE(TRIM(num_dat_at_ret) = '0', FALSE)
    AND COALESCE(TRIM(org_cpl_num_ret) = '0', FALSE) AND COALESCE(TRIM(rng_ben_ret) = '0', FALSE)
    AND COALESCE(TRIM(rng_nai_ret) = '0', FALSE) AND COALESCE(TRIM(sej_mer_ret) = '0', FALSE)
    AND COALESCE(TRIM(sej_ret) = '0', FALSE) AND COALESCE(TRIM(sex_ret) = '0', FALSE)
),
cdx AS (
  SELECT DISTINCT s.year, s.facility_id, s.stay_id, l.patient_id, s.age, NULLIF(TRIM(a.code), '') AS code
  FROM stays s JOIN cohort_links l USING (year, facility_id, stay_id)
               JOIN associated_dx a USING (year, facility_id, stay_id)
  WHERE NULLIF(TRIM(a.code), '') IS NOT NULL
),
cstays AS (SELECT DISTINCT year, facility_id, stay_id, patient_id, age FROM cdx),
cclasses AS (
  SELECT d.year, d.facility_id, d.stay_id, list_sort(list(DISTINCT c.condition)) AS classes
  FROM cdx d JOIN codes c ON starts_with(d.code, c.code)
  GROUP BY ALL
),
scored AS (
  SELECT s.*, COALESCE(c.classes, CAST([] AS INTEGER[])) AS classes FROM cstays s LEFT JOIN cclasses c
  USING (year, facility_id, stay_id)
)"""

def _with_cohort(tail: str) -> str:
    """The surgical cohort of 2019 (as in the readmission SQL) followed by ``tail``."""
    from claimspark.plans.readmission_sql import cohort_ctes

    return "WITH " + cohort_ctes(2019) + "," + _CODES + "," + tail


_WEIGHT = """CASE WHEN {c} <= 10 THEN 1 WHEN {c} <= 14 THEN 2 WHEN {c} = 15 THEN 3 WHEN {c} = 16 THEN 6
  WHEN {c} = 17 THEN 4 ELSE 0 END"""

LOAD_CONDITION_CODES_SQL = "WITH " + _CODES + """
SELECT condition, code, CAST(length(code) AS INTEGER) AS code_length FROM codes
"""

COHORT_DIAGNOSES_SQL = "WITH " + _CODES + "," + _COHORT + """
SELECT year, facility_id, stay_id, patient_id, age, code FROM cdx
"""

DIAGNOSES_WIDE_SQL = "WITH " + _CODES + "," + _COHORT + """
SELECT year, facility_id, stay_id, list_sort(list(code)) AS codes, CAST(count(*) AS INTEGER) AS n_codes
FROM cdx GROUP BY ALL
"""

DIAGNOSIS_CONDITION_MATCH_SQL = "WITH " + _CODES + """,
dx AS (SELECT DISTINCT NULLIF(TRIM(code), '') AS code FROM associated_dx WHERE NULLIF(TRIM(code), '') IS NOT NULL)
SELECT DISTINCT d.code, c.condition FROM dx d JOIN codes c ON starts_with(d.code, c.code)
"""

DIAGNOSIS_CONDITION_EXACT_SQL = "WITH " + _CODES + """,
dx AS (SELECT DISTINCT NULLIF(TRIM(code), '') AS code FROM associated_dx WHERE NULLIF(TRIM(code), '') IS NOT NULL)
SELECT DISTINCT d.code, c.condition FROM dx d JOIN codes c ON d.code = c.code
"""

COMORBIDITY_FLAGS_SQL = "WITH " + _CODES + "," + _COHORT + """
SELECT year, facility_id, stay_id, [list_contains(classes, i) FOR i IN range(1, 18)] AS flags,
       CAST(len(classes) AS INTEGER) AS n_classes
FROM scored
"""

STAY_COMORBIDITY_SCORES_SQL = "WITH " + _CODES + "," + _COHORT + """
SELECT year, facility_id, stay_id, patient_id, age, classes,
       CASE WHEN age BETWEEN 50 AND 60 THEN 1 WHEN age BETWEEN 61 AND 70 THEN 2 WHEN age BETWEEN 71 AND 80 THEN 3
            WHEN age BETWEEN 81 AND 90 THEN 4 WHEN age > 90 THEN 5 ELSE 0 END AS p_age,
       CAST(COALESCE(list_sum([""" + _WEIGHT.format(c="x") + """ FOR x IN classes]), 0) AS INTEGER) AS score_no_age,
       CAST(COALESCE(list_sum([""" + _WEIGHT.format(c="x") + """ FOR x IN classes]), 0) AS INTEGER)
       + CASE WHEN age BETWEEN 50 AND 60 THEN 1 WHEN age BETWEEN 61 AND 70 THEN 2 WHEN age BETWEEN 71 AND 80 THEN 3
            WHEN age BETWEEN 81 AND 90 THEN 4 WHEN age > 90 THEN 5 ELSE 0 END AS score
FROM scored
"""

_PERSONS = """
crosswalk AS (
  SELECT DISTINCT NULLIF(TRIM(person_id), '') AS person_id, NULLIF(TRIM(patient_id), '') AS patient_id
  FROM beneficiary_versions
  WHERE NULLIF(TRIM(person_id), '') IS NOT NULL AND NULLIF(TRIM(patient_id), '') IS NOT NULL
),
ald AS (
  SELECT w.person_id, c.condition, e.start, CASE WHEN e."end" <> DATE '1600-01-01' THEN e."end" END AS "end"
  FROM evidence e JOIN codes c ON starts_with(NULLIF(TRIM(e.code), ''), c.code)
                  JOIN crosswalk w ON w.patient_id = NULLIF(TRIM(e.patient_id), '')
  WHERE e.source = 'ALD'
),
blocked AS (SELECT DISTINCT facility_id FROM facility_registry WHERE reports_twice),
st AS (
  SELECT year, facility_id, stay_id, NULLIF(TRIM(principal_dx), '') AS principal_dx,
         NULLIF(TRIM(related_dx), '') AS related_dx, NULLIF(TRIM(principal_unit), '') AS principal_unit
  FROM stays WHERE year IN (2018, 2019) AND facility_id NOT IN (SELECT facility_id FROM blocked)
),
un AS (
  SELECT u.year, u.facility_id, u.stay_id, NULLIF(TRIM(u.principal_dx), '') AS principal_dx,
         NULLIF(TRIM(u.related_dx), '') AS related_dx
  FROM unit_stays u JOIN st USING (year, facility_id, stay_id)
  WHERE COALESCE(u.um_order, u.rum_order) IS DISTINCT FROM TRY_CAST(substr(st.principal_unit, 1, 2) AS INTEGER)
),
dx AS (
  SELECT year, facility_id, stay_id, principal_dx AS code FROM st WHERE principal_dx IS DISTINCT FROM 'RSSABS'
  UNION ALL SELECT year, facility_id, stay_id, related_dx FROM st
  UNION ALL SELECT year, facility_id, stay_id, principal_dx FROM un
  UNION ALL SELECT year, facility_id, stay_id, related_dx FROM un
  UNION ALL SELECT a.year, a.facility_id, a.stay_id, NULLIF(TRIM(a.code), '') FROM associated_dx a
            JOIN st USING (year, facility_id, stay_id)
),
hospital AS (
  SELECT w.person_id, c.condition, CAST(l.admitted AS DATE) AS start, CAST(l.discharged AS DATE) AS "end"
  FROM dx d JOIN stay_links l USING (year, facility_id, stay_id)
            JOIN codes c ON starts_with(d.code, c.code)
            JOIN crosswalk w ON w.patient_id = NULLIF(TRIM(l.patient_id), '')
  WHERE d.code IS NOT NULL AND d.code NOT IN ('XXXX', 'xxxx')
),
lookback AS (
  SELECT DISTINCT person_id, condition, 'PMSI' AS source FROM hospital
  WHERE start IS NOT NULL AND (start BETWEEN DATE '2018-01-01' AND DATE '2019-01-01'
     OR COALESCE("end" BETWEEN DATE '2018-01-01' AND DATE '2019-01-01', FALSE)
     OR COALESCE(start < DATE '2018-01-01' AND "end" > DATE '2019-01-01', FALSE))
  UNION
  SELECT DISTINCT person_id, condition, 'ALD' AS source FROM ald
  WHERE start IS NOT NULL AND start <= DATE '2018-12-31' AND ("end" IS NULL OR "end" >= DATE '2018-01-01')
),
drugs AS (
  SELECT w.person_id, e.condition,
         count(DISTINCT e.start) AS dates,
         count(DISTINCT e.start) FILTER (WHERE COALESCE(TRIM(e.pack) = 'GC', FALSE)) AS large_dates,
         count(DISTINCT e.start) FILTER (WHERE NOT COALESCE(TRIM(e.pack) = 'GC', FALSE)) AS other_dates
  FROM evidence e JOIN crosswalk w ON w.patient_id = NULLIF(TRIM(e.patient_id), '')
  WHERE e.source = 'DRUG' AND e.start BETWEEN DATE '2018-01-01' AND DATE '2019-01-01'
  GROUP BY ALL
),
drug_ok AS (
  SELECT person_id, condition FROM drugs
  WHERE (condition IN (5, 6) AND dates >= 3) OR (condition = 10 AND (large_dates >= 2 OR other_dates >= 3))
),
classified AS (
  SELECT w.person_id, e.condition
  FROM evidence e JOIN crosswalk w ON w.patient_id = NULLIF(TRIM(e.patient_id), '')
  WHERE e.source IN ('CCAM', 'GHM') AND e.start BETWEEN DATE '2018-01-01' AND DATE '2019-01-01'
    AND e.condition IS NOT NULL
),
conditions0 AS (
  SELECT person_id, condition FROM lookback UNION SELECT * FROM drug_ok UNION SELECT * FROM classified
),
sets AS (SELECT person_id, list(DISTINCT condition) AS s FROM conditions0 GROUP BY person_id),
up AS (
  SELECT person_id,
         CASE WHEN list_contains(s, 10) AND list_has_any(s, [1, 4, 12]) THEN list_distinct(s || [13]) ELSE s END AS s
  FROM sets
),
h1 AS (SELECT person_id, CASE WHEN list_contains(s, 13) THEN [x FOR x IN s IF x <> 10] ELSE s END AS s FROM up),
h2 AS (SELECT person_id, CASE WHEN list_contains(s, 16) THEN [x FOR x IN s IF x <> 14] ELSE s END AS s FROM h1),
h3 AS (SELECT person_id, CASE WHEN list_contains(s, 15) THEN [x FOR x IN s IF x <> 9] ELSE s END AS s FROM h2),
conditions AS (SELECT person_id, unnest(s) AS condition FROM h3)"""

_P = "WITH " + _CODES + "," + _PERSONS

PATIENT_CROSSWALK_SQL = _P + "\nSELECT person_id, patient_id FROM crosswalk"
LONG_TERM_EVIDENCE_SQL = _P + '\nSELECT person_id, condition, start, "end" FROM ald'
HOSPITAL_EVIDENCE_SQL = _P + '\nSELECT person_id, condition, start, "end" FROM hospital'
LOOKBACK_EVIDENCE_SQL = _P + "\nSELECT person_id, condition, source FROM lookback"
DRUG_EVIDENCE_SQL = _P + "\nSELECT person_id, condition FROM drug_ok"
PATIENT_CONDITIONS_SQL = _P + "\nSELECT person_id, condition FROM conditions"
PATIENT_COMORBIDITY_SCORE_SQL = _P + """
SELECT person_id, CAST(sum(""" + _WEIGHT.format(c="condition") + """) AS INTEGER) AS score,
       CAST(count(*) AS INTEGER) AS n_conditions
FROM conditions GROUP BY person_id
"""


READMISSION_BY_COMORBIDITY_SQL = _with_cohort("""
index_rows AS (SELECT year, facility_id, stay_id, couple FROM coupled WHERE couple IN (0, 1)),
idx_classes AS (
  SELECT DISTINCT i.year, i.facility_id, i.stay_id, c.condition
  FROM index_rows i JOIN associated_dx a USING (year, facility_id, stay_id)
                    JOIN codes c ON starts_with(NULLIF(TRIM(a.code), ''), c.code)
),
idx_scores AS (
  SELECT year, facility_id, stay_id, sum(""" + _WEIGHT.format(c="condition") + """) AS score
  FROM idx_classes GROUP BY ALL
),
banded AS (
  SELECT i.couple, CASE WHEN COALESCE(s.score, 0) = 0 THEN '0' WHEN COALESCE(s.score, 0) <= 2 THEN '1-2'
                        WHEN COALESCE(s.score, 0) <= 4 THEN '3-4' ELSE '5+' END AS band
  FROM index_rows i LEFT JOIN idx_scores s USING (year, facility_id, stay_id)
)
SELECT band, count(*) AS patients, count(*) FILTER (WHERE couple = 1) AS readmitted,
       CAST(count(*) FILTER (WHERE couple = 1) AS DOUBLE) / count(*) AS rate
FROM banded GROUP BY band
""")
