"""Reference SQL for the descriptive activity statistics over the raw tables."""

from claimspark.plans.readmission_sql import DIAGNOSES_LONG_SQL

FILTER_FACILITIES_SQL = """
SELECT year, facility_id, stay_id, NULLIF(TRIM(ghm), '') AS ghm, nights FROM stays
WHERE facility_id LIKE '35%'
  AND facility_id NOT IN (SELECT facility_id FROM facility_registry WHERE reports_twice)
"""

STAYS_BY_CASE_MIX_SQL = """
SELECT s.year, substr(NULLIF(TRIM(s.ghm), ''), 1, 2) AS category, substr(NULLIF(TRIM(s.ghm), ''), 3, 1) AS kind,
       count(*) AS stays, count(DISTINCT NULLIF(TRIM(l.patient_id), '')) AS patients,
       CAST(sum(s.nights) AS BIGINT) AS nights_total, max(s.nights) AS nights_max
FROM stays s LEFT JOIN stay_links l USING (year, facility_id, stay_id)
GROUP BY ALL
"""

DISTINCT_PATIENTS_BY_FACILITY_YEAR_SQL = """
SELECT year, facility_id, count(*) AS stays, count(DISTINCT NULLIF(TRIM(patient_id), '')) AS patients
FROM stay_links GROUP BY ALL
"""

PATIENT_STAY_TOTALS_SQL = """
WITH j AS (
  SELECT s.year, s.facility_id, s.stay_id, NULLIF(TRIM(l.patient_id), '') AS patient_id, s.nights, l.discharged
  FROM stays s JOIN stay_links l USING (year, facility_id, stay_id)
  WHERE NULLIF(TRIM(l.patient_id), '') IS NOT NULL
)
SELECT year, facility_id, stay_id, patient_id,
       count(*) OVER p AS patient_stays, CAST(sum(nights) OVER p AS BIGINT) AS patient_nights,
       max(discharged) OVER p AS last_discharged
FROM j WINDOW p AS (PARTITION BY patient_id)
"""

FACILITY_VOLUME_PERCENTILES_SQL = """
WITH v AS (SELECT year, facility_id, count(*) AS stays FROM stays GROUP BY ALL)
SELECT year, facility_id, stays,
       CAST(floor((rank() OVER (PARTITION BY year ORDER BY stays)
                   + (count(*) OVER (PARTITION BY year, stays) - 1) / 2.0) * 100
                  / (count(*) OVER (PARTITION BY year) + 1)) AS INTEGER) AS pct_group
FROM v
"""

GHM_VERSION_CHANGES_SQL = """
SELECT g.year, NULLIF(TRIM(g.version), '') AS version, count(*) AS stays,
       count(*) FILTER (WHERE NULLIF(TRIM(g.ghm), '') IS DISTINCT FROM NULLIF(TRIM(s.ghm), '')) AS changed,
       count(*) FILTER (WHERE substr(NULLIF(TRIM(g.ghm), ''), 1, 2)
                              IS DISTINCT FROM substr(NULLIF(TRIM(s.ghm), ''), 1, 2)) AS category_changed
FROM ghm_versions g JOIN stays s USING (year, facility_id, stay_id)
GROUP BY ALL
"""

LENGTH_OF_STAY_SUMMARY_SQL = """
SELECT l.year, substr(NULLIF(TRIM(s.ghm), ''), 3, 1) AS kind, count(*) AS stays,
       avg(datediff('day', l.admitted, l.discharged)) AS los_mean,
       CAST(max(datediff('day', l.admitted, l.discharged)) AS INTEGER) AS los_max
FROM stay_links l JOIN stays s USING (year, facility_id, stay_id)
WHERE l.admitted IS NOT NULL AND l.discharged IS NOT NULL
GROUP BY ALL
"""

FACILITY_YEAR_PROFILE_SQL = """
WITH j AS (
  SELECT s.*, NULLIF(TRIM(l.patient_id), '') AS pid, l.admitted, l.discharged,
         (COALESCE(substr(TRIM(s.ghm), 3, 1) = 'C', FALSE)
          OR COALESCE(substr(TRIM(s.ghm), 1, 5) IN ('03K02', '05K14', '11K07', '12K06', '09Z02', '14Z08', '23Z03'),
                      FALSE)) AS surgical
  FROM stays s LEFT JOIN stay_links l USING (year, facility_id, stay_id)
)
SELECT year, facility_id, count(*) AS stays, count(DISTINCT pid) AS patients,
       count(*) FILTER (WHERE surgical) AS surgical,
       count(*) FILTER (WHERE surgical AND COALESCE(admitted = discharged, FALSE)) AS same_day_surgical,
       count(*) FILTER (WHERE COALESCE(TRIM(exit_mode) = '9', FALSE)) AS deaths,
       avg(nights) AS nights_mean
FROM j GROUP BY ALL
"""

ACTIVE_LONG_TERM_ILLNESS_SQL = """
SELECT NULLIF(TRIM(patient_id), '') AS patient_id, NULLIF(TRIM(code), '') AS code, start,
       CASE WHEN "end" <> DATE '1600-01-01' THEN "end" END AS "end"
FROM evidence
WHERE source = 'ALD' AND start IS NOT NULL AND start <= DATE '2018-12-31'
  AND ("end" IS NULL OR "end" = DATE '1600-01-01' OR "end" >= DATE '2018-01-01')
"""

DIAGNOSIS_CODE_FREQUENCIES_SQL = f"""
SELECT year, dx_type, code, count(*) AS rows, count(DISTINCT (facility_id, stay_id)) AS stays
FROM ({DIAGNOSES_LONG_SQL}) d GROUP BY ALL
"""

PATIENT_USE_PERCENTILES_SQL = """
WITH use AS (
  SELECT s.year, TRIM(l.patient_id) AS patient_id, count(*) AS stays, CAST(sum(s.nights) AS BIGINT) AS nights
  FROM stays s JOIN stay_links l USING (year, facility_id, stay_id)
  WHERE TRIM(l.patient_id) NOT IN ('', '00000000000000000', 'ZZZZZZZZZZZZZZZZZ')
  GROUP BY ALL
)
SELECT *, CASE WHEN nights IS NOT NULL THEN CAST(floor(
    (rank() OVER (PARTITION BY year ORDER BY nights ASC NULLS LAST) + (count(*) OVER (PARTITION BY year, nights) - 1) / 2.0)
    * 100 / (count(nights) OVER (PARTITION BY year) + 1)) AS INTEGER) END AS pct_group
FROM use
"""

PATIENTS_OVER_YEARS_SQL = """
WITH seen AS (SELECT DISTINCT year, facility_id, TRIM(patient_id) AS patient_id FROM stay_links WHERE TRIM(patient_id) <> ''),
places AS (SELECT * FROM seen UNION SELECT year, NULL, patient_id FROM seen),
spans AS (
  SELECT y.year, y.facility_id, p.patient_id, bool_or(p.year < y.year) AS earlier
  FROM (SELECT DISTINCT year, facility_id FROM places) y
  JOIN places p ON p.facility_id IS NOT DISTINCT FROM y.facility_id AND p.year BETWEEN y.year - 2 AND y.year
  GROUP BY ALL
)
SELECT year, facility_id, count(*) AS patients, count(*) FILTER (WHERE NOT earlier) AS new_patients FROM spans GROUP BY ALL
"""
