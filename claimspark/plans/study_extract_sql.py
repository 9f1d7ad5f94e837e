"""What the study extraction returns, in SQL."""

COHORT_STAY_RECORDS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT NULLIF(TRIM(person_id), '') AS person_id, NULLIF(TRIM(patient_id), '') AS patient_id
  FROM beneficiary_versions WHERE NULLIF(TRIM(person_id), '') IS NOT NULL AND NULLIF(TRIM(patient_id), '') IS NOT NULL
),
neighbours AS (SELECT DISTINCT a.person_id, b.person_id AS other FROM edges a JOIN edges b USING (patient_id)),
reached AS (
  SELECT person_id, person_id AS other FROM edges
  UNION
  SELECT r.person_id, n.other FROM reached r JOIN neighbours n ON n.person_id = r.other
),
components AS (SELECT person_id, min(other) AS component FROM reached GROUP BY person_id),
known AS (SELECT DISTINCT patient_id, component FROM edges JOIN components USING (person_id)),
listed AS (
  SELECT DISTINCT TRIM(patient_id) AS patient_id FROM study_cohort
  WHERE TRIM(patient_id) NOT IN ('', '00000000000000000', 'ZZZZZZZZZZZZZZZZZ')
),
members AS (
  SELECT patient_id, component AS individual FROM known
  WHERE component IN (SELECT component FROM known JOIN listed USING (patient_id))
    AND patient_id NOT IN ('00000000000000000', 'ZZZZZZZZZZZZZZZZZ')
  UNION ALL
  SELECT patient_id, patient_id FROM listed WHERE patient_id NOT IN (SELECT patient_id FROM known)
),
selected AS (
  SELECT DISTINCT l.year, l.facility_id, l.stay_id, m.individual, m.patient_id,
         m.patient_id IN (SELECT patient_id FROM listed) AS listed, l.admitted, l.discharged
  FROM stay_links l JOIN members m ON m.patient_id = TRIM(l.patient_id)
  WHERE (l.year, l.facility_id, l.stay_id) IN (SELECT (year, facility_id, stay_id) FROM stays)
    AND TRIM(art_51_ret) = '0' AND TRIM(coh_nai_ret) = '0' AND TRIM(coh_sex_ret) = '0' AND TRIM(eta_num_ret) = '0'
    AND TRIM(fho_ret) = '0' AND TRIM(hos_nne_ret) = '0' AND TRIM(nai_ret) = '0' AND TRIM(num_dat_at_ret) = '0'
    AND TRIM(org_cpl_num_ret) = '0' AND TRIM(rng_ben_ret) = '0' AND TRIM(rng_nai_ret) = '0' AND TRIM(sej_mer_ret) = '0'
    AND TRIM(sej_ret) = '0' AND TRIM(sex_ret) = '0'
),
diagnoses AS (
  SELECT year, facility_id, stay_id, TRIM(code) AS code FROM (
    SELECT year, facility_id, stay_id, principal_dx AS code FROM stays
    UNION ALL SELECT year, facility_id, stay_id, related_dx FROM stays
    UNION ALL SELECT year, facility_id, stay_id, principal_dx FROM unit_stays
    UNION ALL SELECT year, facility_id, stay_id, related_dx FROM unit_stays
    UNION ALL SELECT year, facility_id, stay_id, code FROM associated_dx
  ) WHERE TRIM(code) NOT IN ('', 'XXXX', 'xxxx', 'RSSABS')
),
codes AS (
  SELECT year, facility_id, stay_id, list_sort(list(DISTINCT code)) AS codes FROM diagnoses GROUP BY ALL
),
acts AS (
  SELECT year, facility_id, stay_id, list_sort(list(DISTINCT TRIM(procedure))) AS procedures
  FROM medical_acts WHERE TRIM(procedure) <> '' GROUP BY year, facility_id, stay_id
)
SELECT year, facility_id, stay_id, individual, patient_id, listed,
       CAST(row_number() OVER (PARTITION BY individual ORDER BY admitted NULLS FIRST, discharged NULLS FIRST,
                               year, facility_id, stay_id) AS INTEGER) AS seq,
       admitted, discharged, COALESCE(codes, []) AS codes, COALESCE(procedures, []) AS procedures
FROM selected LEFT JOIN codes USING (year, facility_id, stay_id) LEFT JOIN acts USING (year, facility_id, stay_id)
"""
