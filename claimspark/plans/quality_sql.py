"""Reference SQL for the row checks and care episodes over the raw tables."""

VALIDATE_STAYS_SQL = """
WITH s AS (
  SELECT year, facility_id, stay_id, NULLIF(TRIM(ghm), '') AS ghm, NULLIF(TRIM(entry_mode), '') AS entry_mode,
         NULLIF(TRIM(exit_mode), '') AS exit_mode, nights, exit_year, age
  FROM stays
),
r AS (
  SELECT *, CASE
      WHEN exit_year IS NULL OR exit_year <> year THEN 'exit_year'
      WHEN nights IS NULL OR nights < 0 THEN 'nights'
      WHEN age IS NULL OR age < 0 OR age > 120 THEN 'age'
      WHEN ghm IS NOT NULL AND NOT (length(ghm) = 6 AND regexp_matches(substr(ghm, 1, 2), '^[0-9][0-9]$')) THEN 'ghm'
      WHEN entry_mode IS NULL OR exit_mode IS NULL THEN 'mode'
    END AS reason
  FROM s
)
SELECT year, facility_id, stay_id, reason IS NULL AS valid, reason FROM r
"""

VALIDATE_STAY_LINKS_SQL = """
WITH l AS (
  SELECT year, facility_id, stay_id, NULLIF(TRIM(patient_id), '') AS patient_id, admitted, discharged,
         NULLIF(TRIM(entry_text), '') AS entry_text,
         COALESCE(TRIM(nir_ret) = '0' AND TRIM(nai_ret) = '0' AND TRIM(sex_ret) = '0' AND TRIM(sej_ret) = '0'
                  AND TRIM(fho_ret) = '0' AND TRIM(pms_ret) = '0', FALSE) AS flags_ok,
         EXISTS (SELECT 1 FROM stays s WHERE s.year = stay_links.year AND s.facility_id = stay_links.facility_id
                 AND s.stay_id = stay_links.stay_id) AS has_stay
  FROM stay_links
),
r AS (
  SELECT *, CASE
      WHEN patient_id IS NULL OR patient_id IN ('00000000000000000', 'ZZZZZZZZZZZZZZZZZ') THEN 'patient'
      WHEN admitted IS NULL OR discharged IS NULL OR discharged < admitted THEN 'dates'
      WHEN NOT COALESCE(regexp_matches(entry_text, '^[0-9]{8}$')
                        AND CAST(try_strptime(entry_text, '%d%m%Y') AS DATE) = CAST(admitted AS DATE), FALSE)
        THEN 'entry_text'
      WHEN NOT has_stay THEN 'orphan'
      WHEN NOT flags_ok THEN 'linkage'
    END AS reason
  FROM l
)
SELECT year, facility_id, stay_id, reason IS NULL AS valid, reason FROM r
"""

CARE_EPISODES_SQL = """
WITH s AS (
  SELECT NULLIF(TRIM(patient_id), '') AS patient_id, year, facility_id, stay_id, admitted, discharged
  FROM stay_links
  WHERE NULLIF(TRIM(patient_id), '') IS NOT NULL AND admitted IS NOT NULL AND discharged IS NOT NULL
    AND NULLIF(TRIM(patient_id), '') NOT IN ('00000000000000000', 'ZZZZZZZZZZZZZZZZZ')
),
m AS (
  SELECT *, max(discharged) OVER (PARTITION BY patient_id ORDER BY admitted, discharged, year, facility_id, stay_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM s
),
o AS (
  SELECT *, (latest_before IS NULL OR admitted > latest_before + INTERVAL 1 DAY) AS opens FROM m
),
e AS (
  SELECT *, CAST(sum(CAST(opens AS INTEGER)) OVER (
              PARTITION BY patient_id ORDER BY admitted, discharged, year, facility_id, stay_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode_no
  FROM o
)
SELECT patient_id, episode_no,
       arg_min(year, admitted) FILTER (WHERE opens) AS first_year,
       max(facility_id) FILTER (WHERE opens) AS first_facility_id,
       max(stay_id) FILTER (WHERE opens) AS first_stay_id,
       min(admitted) AS start, max(discharged) AS "end", count(*) AS stays
FROM e GROUP BY patient_id, episode_no
"""
