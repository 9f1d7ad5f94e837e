"""Reference SQL for the readmission steps, over the raw tables (study year 2019).

Each constant states in plain SQL what one step returns; the test suite runs
it in DuckDB over the same files and compares it with the Spark job. The
common table expressions are shared so that each statement reads top to
bottom like the job.
"""

_CTES = """
blocked AS (SELECT DISTINCT facility_id FROM facility_registry WHERE reports_twice),
s AS (
  SELECT year, facility_id, stay_id,
         NULLIF(TRIM(entry_mode), '') AS entry_mode, NULLIF(TRIM(exit_mode), '') AS exit_mode,
         NULLIF(TRIM(stay_type), '') AS stay_type, nights, exit_month, age,
         NULLIF(TRIM(residence), '') AS residence
  FROM stays
  WHERE {stay_years}
),
l AS (
  SELECT year, facility_id, stay_id, NULLIF(TRIM(patient_id), '') AS patient_id, admitted, discharged
  FROM stay_links
  WHERE {link_years}
    AND COALESCE(TRIM(nir_ret) = '0', FALSE) AND COALESCE(TRIM(nai_ret) = '0', FALSE)
    AND COALESCE(TRIM(sex_ret) = '0', FALSE) AND COALESCE(TRIM(sej_ret) = '0', FALSE)
    AND COALESCE(TRIM(fho_ret) = '0', FALSE) AND COALESCE(TRIM(pms_ret) = '0', FALSE)
),
g AS (
  SELECT year, facility_id, stay_id, NULLIF(TRIM(ghm), '') AS ghm
  FROM ghm_versions WHERE version = 'G' || CAST(year AS VARCHAR)
),
linked AS (
  SELECT s.year, s.facility_id, s.stay_id, l.patient_id, l.admitted, l.discharged, g.ghm,
         s.entry_mode, s.exit_mode, s.nights, s.exit_month, s.age, s.residence
  FROM s JOIN l USING (year, facility_id, stay_id)
         LEFT JOIN g USING (year, facility_id, stay_id)
  WHERE s.facility_id NOT IN (SELECT facility_id FROM blocked)
    AND (s.stay_type IS NULL OR s.stay_type <> 'B')
    AND l.patient_id IS NOT NULL
    AND l.patient_id NOT IN ('00000000000000000', 'ZZZZZZZZZZZZZZZZZ')
    AND NOT COALESCE(g.ghm LIKE '28%' OR g.ghm LIKE '90%', FALSE)
),
classified AS (
  SELECT *, substr(ghm, 1, 2) AS category, substr(ghm, 1, 5) AS root, substr(ghm, 6, 1) AS severity,
         CASE substr(ghm, 3, 1)
           WHEN 'C' THEN CASE WHEN COALESCE(nights > 0, FALSE) THEN 'CH' ELSE 'CJ' END
           WHEN 'K' THEN 'PI'
           WHEN 'M' THEN CASE WHEN COALESCE(nights > 0, FALSE) THEN 'XH' ELSE 'X0' END
           WHEN 'Z' THEN CASE WHEN COALESCE(nights > 0, FALSE) THEN 'XH' ELSE 'X0' END
         END AS care_type,
         COALESCE(exit_mode = '9', FALSE) AS death
  FROM linked
  WHERE NOT COALESCE(substr(ghm, 1, 2) IN ('14', '15', '27'), FALSE)
    AND NOT COALESCE(substr(ghm, 1, 5) IN ('11K02', '17M05', '17M06', '17K04', '17K05', '17K06',
                                            '17K08', '17K09', '23M09', '02C05', '02C12'), FALSE)
),
dx_stays AS (
  SELECT year, facility_id, stay_id, NULLIF(TRIM(principal_unit), '') AS principal_unit
  FROM stays WHERE {link_years} AND facility_id NOT IN (SELECT facility_id FROM blocked)
),
dx345 AS (
  SELECT u.year, u.facility_id, u.stay_id, NULLIF(TRIM(u.principal_dx), '') AS code
  FROM unit_stays u JOIN dx_stays d USING (year, facility_id, stay_id)
  WHERE COALESCE(u.um_order, u.rum_order) IS DISTINCT FROM TRY_CAST(substr(d.principal_unit, 1, 2) AS INTEGER)
  UNION ALL
  SELECT u.year, u.facility_id, u.stay_id, NULLIF(TRIM(u.related_dx), '') AS code
  FROM unit_stays u JOIN dx_stays d USING (year, facility_id, stay_id)
  WHERE COALESCE(u.um_order, u.rum_order) IS DISTINCT FROM TRY_CAST(substr(d.principal_unit, 1, 2) AS INTEGER)
  UNION ALL
  SELECT a.year, a.facility_id, a.stay_id, NULLIF(TRIM(a.code), '') AS code
  FROM associated_dx a JOIN dx_stays d USING (year, facility_id, stay_id)
),
pall AS (SELECT DISTINCT year, facility_id, stay_id FROM dx345 WHERE code LIKE 'Z515%'),
flagged AS (
  SELECT c.*,
         (p.stay_id IS NOT NULL) OR COALESCE(c.ghm IN ('23Z02Z', '23Z02T'), FALSE) AS pal_stay,
         COALESCE(c.residence LIKE '99%' OR c.residence LIKE '9E%' OR c.residence LIKE '9G%'
                  OR c.residence LIKE '9H%' OR c.residence LIKE '9J%' OR substr(c.residence, 3, 3) = '999',
                  FALSE) AS abroad_stay,
         (c.age IS NULL OR c.age < 18) AS minor_stay
  FROM classified c LEFT JOIN pall p USING (year, facility_id, stay_id)
),
kept_stays AS (SELECT * FROM flagged WHERE {stay_rule}),
gaps0 AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS seq,
         CAST(datediff('day', lag(discharged) OVER w, admitted) AS INTEGER) AS gap_before
  FROM kept_stays
  WINDOW w AS (PARTITION BY patient_id ORDER BY admitted ASC NULLS FIRST, discharged ASC NULLS FIRST,
                                              exit_mode ASC NULLS FIRST, year, facility_id, stay_id)
),
gaps AS (
  SELECT *, lead(gap_before) OVER w AS gap_after, lag(year) OVER w AS prev_year
  FROM gaps0 WINDOW w AS (PARTITION BY patient_id ORDER BY seq)
),
pat AS (
  SELECT *,
    {patient_rules}COALESCE(bool_or(year = {n} AND pal_stay) OVER p, FALSE) AS palliative,
    {patient_rules}COALESCE(bool_or(year = {n} AND abroad_stay) OVER p, FALSE) AS abroad,
    {patient_rules}COALESCE(bool_or(year = {n} AND minor_stay) OVER p, FALSE) AS minor,
    min(CASE WHEN year = {n} + 1 THEN seq END) OVER p AS first_next
  FROM gaps WINDOW p AS (PARTITION BY patient_id)
),
marks0 AS (
  SELECT *,
    (palliative OR abroad OR minor) AS excluded,
    (year = {n} + 1 AND seq = first_next AND COALESCE(gap_before BETWEEN 1 AND 30, FALSE)
       AND COALESCE(entry_mode = '8', FALSE) AND COALESCE(prev_year = {n}, FALSE)
       AND NOT (pal_stay OR abroad_stay OR minor_stay)) AS spillover,
    (COALESCE(substr(ghm, 3, 1) = 'C', FALSE)
       OR COALESCE(substr(ghm, 1, 5) IN ('03K02', '05K14', '11K07', '12K06', '09Z02', '14Z08', '23Z03'), FALSE)
    ) AS surgical
  FROM pat
),
marks1 AS (
  SELECT *,
    (year = {n} AND NOT excluded AND {index_kind} AND COALESCE(entry_mode = '8', FALSE)
       AND NOT COALESCE(exit_mode = '9', FALSE) AND NOT COALESCE(gap_before <= 30, FALSE)
       AND NOT (COALESCE(exit_mode IN ('0', '6', '7'), FALSE) OR {gap_transfer})
    ) AS is_index
  FROM marks0
),
marks AS (
  SELECT *,
    ((year = {n} OR spillover) AND COALESCE(bool_or(is_index) OVER (PARTITION BY patient_id), FALSE)
       AND NOT excluded AND seq > 1 AND COALESCE(entry_mode = '8', FALSE)) AS is_readmission
  FROM marks1
),
kept AS (
  SELECT *,
    CAST(datediff('day', lag(discharged) OVER w, admitted) AS INTEGER) AS gap,
    lag(is_index) OVER w AS prev_index, lag(seq) OVER w AS prev_seq,
    lag(year) OVER w AS prev_kept_year, lag(facility_id) OVER w AS prev_facility_id,
    lag(stay_id) OVER w AS prev_stay_id
  FROM marks WHERE is_index OR is_readmission
  WINDOW w AS (PARTITION BY patient_id ORDER BY seq)
),
paired AS (
  SELECT *, (is_readmission AND COALESCE(prev_index, FALSE) AND COALESCE(gap BETWEEN 1 AND 30, FALSE)) AS pair_readmission
  FROM kept
),
firsts AS (
  SELECT *,
    min(CASE WHEN pair_readmission THEN prev_seq END) OVER (PARTITION BY patient_id) AS first_pair,
    min(CASE WHEN is_index THEN seq END) OVER (PARTITION BY patient_id) AS first_index
  FROM paired
),
coupled AS (
  SELECT *,
    CAST(CASE
      WHEN first_pair IS NOT NULL AND is_index AND seq = first_pair THEN 1
      WHEN first_pair IS NOT NULL AND pair_readmission AND prev_seq = first_pair THEN 2
      WHEN first_pair IS NULL AND is_index AND seq = first_index THEN 0
    END AS INTEGER) AS couple
  FROM firsts
)
"""


# Options of the surgical cohort and of its non-surgical variant.
SURGICAL_OPTIONS = {
    "stay_years": "year = {n} OR (year = {n} + 1 AND exit_month IN (1, 2))",
    "link_years": "year IN ({n}, {n} + 1)",
    "stay_rule": "TRUE",
    "patient_rules": "",
    "index_kind": "surgical",
    "gap_transfer": "COALESCE(gap_after <= 0, FALSE)",
}
MEDICAL_OPTIONS = {
    "stay_years": "year = {n}",
    "link_years": "year IN ({n}, {n} + 1)",
    "stay_rule": "NOT (pal_stay OR abroad_stay OR minor_stay)",
    "patient_rules": "FALSE AND ",
    "index_kind": "NOT surgical",
    "gap_transfer": "FALSE",
}

# The surgical cohort with year N-1 stays in the timeline, for the washout only.
PRIOR_YEAR_OPTIONS = {
    **SURGICAL_OPTIONS,
    "stay_years": "year = {n} - 1 OR year = {n} OR (year = {n} + 1 AND exit_month IN (1, 2))",
    "link_years": "year IN ({n} - 1, {n}, {n} + 1)",
}


def cohort_ctes(n: int = 2019, options: dict[str, str] = SURGICAL_OPTIONS) -> str:
    """The common table expressions of the cohort of study year ``n``."""
    filled = {k: v.format(n=n) for k, v in options.items()}
    return _CTES.format(n=n, **filled)


def _with(select: str, n: int = 2019, options: dict[str, str] = SURGICAL_OPTIONS) -> str:
    return "WITH " + cohort_ctes(n, options) + select


LINKED_STAYS_SQL = _with("""
SELECT year, facility_id, stay_id, patient_id, admitted, discharged, ghm, entry_mode, exit_mode,
       nights, exit_month, age, residence FROM linked
""")

CLASSIFY_STAYS_SQL = _with("""
SELECT year, facility_id, stay_id, category, root, severity, care_type, death FROM classified
""")

STAY_GAPS_SQL = _with("""
SELECT year, facility_id, stay_id, patient_id, seq, gap_before, gap_after FROM gaps
""")

PATIENT_EXCLUSIONS_SQL = _with("""
SELECT patient_id, bool_or(pal_stay) AS palliative, bool_or(abroad_stay) AS abroad,
       bool_or(minor_stay) AS minor, bool_or(pal_stay OR abroad_stay OR minor_stay) AS excluded,
       count(*) AS stays_n
FROM flagged WHERE year = 2019 GROUP BY patient_id
""")

YEAR_END_SPILLOVER_SQL = _with("""
SELECT year, facility_id, stay_id, patient_id, gap_before FROM marks WHERE spillover
""")

INDEX_CANDIDATES_SQL = _with("""
SELECT year, facility_id, stay_id, patient_id FROM marks WHERE is_index
""")

READMISSION_CANDIDATES_SQL = _with("""
SELECT year, facility_id, stay_id, patient_id FROM marks WHERE is_readmission
""")

CANDIDATE_MEMBERSHIP_SQL = _with("""
SELECT year, facility_id, stay_id, patient_id, is_index, is_readmission,
       CAST(CASE WHEN is_index THEN count(*) FILTER (WHERE is_index) OVER (
            PARTITION BY patient_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) ELSE 0 END
            AS INTEGER) AS index_number
FROM marks
""")

READMISSION_PAIRS_SQL = _with("""
SELECT patient_id, prev_kept_year AS index_year, prev_facility_id AS index_facility_id,
       prev_stay_id AS index_stay_id, year AS readmit_year, facility_id AS readmit_facility_id,
       stay_id AS readmit_stay_id, gap
FROM paired WHERE pair_readmission
""")

SURGICAL_READMISSION_COHORT_SQL = _with("""
SELECT year, facility_id, stay_id, patient_id, admitted, discharged, ghm, care_type, couple,
       CASE WHEN couple = 2 THEN gap END AS gap
FROM coupled WHERE couple IS NOT NULL
""")

READMISSION_RATE_SQL = _with("""
SELECT facility_id, count(*) AS patients, count(*) FILTER (WHERE couple = 1) AS readmitted,
       CAST(count(*) FILTER (WHERE couple = 1) AS DOUBLE) / count(*) AS rate
FROM coupled WHERE couple IN (0, 1)
GROUP BY ROLLUP (facility_id)
""")

DIAGNOSES_LONG_SQL = """
WITH blocked AS (SELECT DISTINCT facility_id FROM facility_registry WHERE reports_twice),
st AS (
  SELECT year, facility_id, stay_id, NULLIF(TRIM(principal_dx), '') AS principal_dx,
         NULLIF(TRIM(related_dx), '') AS related_dx, NULLIF(TRIM(principal_unit), '') AS principal_unit
  FROM stays WHERE facility_id NOT IN (SELECT facility_id FROM blocked)
),
un AS (
  SELECT u.year, u.facility_id, u.stay_id, NULLIF(TRIM(u.principal_dx), '') AS principal_dx,
         NULLIF(TRIM(u.related_dx), '') AS related_dx
  FROM unit_stays u JOIN st USING (year, facility_id, stay_id)
  WHERE COALESCE(u.um_order, u.rum_order) IS DISTINCT FROM TRY_CAST(substr(st.principal_unit, 1, 2) AS INTEGER)
),
allrows AS (
  SELECT year, facility_id, stay_id, 1 AS dx_type, principal_dx AS code FROM st
  WHERE principal_dx IS DISTINCT FROM 'RSSABS'
  UNION ALL SELECT year, facility_id, stay_id, 2, related_dx FROM st
  UNION ALL SELECT year, facility_id, stay_id, 3, principal_dx FROM un
  UNION ALL SELECT year, facility_id, stay_id, 4, related_dx FROM un
  UNION ALL
  SELECT a.year, a.facility_id, a.stay_id, 5, NULLIF(TRIM(a.code), '')
  FROM associated_dx a JOIN st USING (year, facility_id, stay_id)
)
SELECT year, facility_id, stay_id, CAST(dx_type AS INTEGER) AS dx_type, code FROM allrows
WHERE code IS NOT NULL AND code NOT IN ('XXXX', 'xxxx')
"""

PALLIATIVE_STAYS_SQL = f"""
SELECT DISTINCT year, facility_id, stay_id FROM ({DIAGNOSES_LONG_SQL}) d
WHERE dx_type IN (3, 4, 5) AND code LIKE 'Z515%'
"""

_COHORT_SELECT = """
SELECT year, facility_id, stay_id, patient_id, admitted, discharged, ghm, care_type, couple,
       CASE WHEN couple = 2 THEN gap END AS gap
FROM coupled WHERE couple IS NOT NULL
"""

MEDICAL_READMISSION_COHORT_SQL = _with(_COHORT_SELECT, options=MEDICAL_OPTIONS)

_YEAR_SELECT = """
SELECT year, facility_id, stay_id, patient_id, couple, CASE WHEN couple = 2 THEN gap END AS gap
FROM coupled WHERE couple IS NOT NULL
"""

READMISSION_COHORTS_ALL_YEARS_SQL = "\nUNION ALL\n".join(
    f"SELECT {n} AS study_year, * FROM ({_with(_YEAR_SELECT, n)})" for n in range(2017, 2024)
)

READMISSION_RATE_BY_YEAR_SQL = f"""
SELECT study_year, count(*) AS patients, count(*) FILTER (WHERE couple = 1) AS readmitted,
       CAST(count(*) FILTER (WHERE couple = 1) AS DOUBLE) / count(*) AS rate
FROM ({READMISSION_COHORTS_ALL_YEARS_SQL}) c
WHERE couple IN (0, 1) GROUP BY study_year
"""

MEDICAL_READMISSION_RATE_SQL = _with("""
SELECT facility_id, count(*) AS patients, count(*) FILTER (WHERE couple = 1) AS readmitted,
       CAST(count(*) FILTER (WHERE couple = 1) AS DOUBLE) / count(*) AS rate
FROM coupled WHERE couple IN (0, 1)
GROUP BY ROLLUP (facility_id)
""", options=MEDICAL_OPTIONS)

READMISSION_COHORT_WITH_PRIOR_YEAR_SQL = _with(_COHORT_SELECT, options=PRIOR_YEAR_OPTIONS)
