"""Reference SQL for the day-surgery steps over the raw tables, all years."""

_CTES = """
blocked AS (SELECT DISTINCT facility_id FROM facility_registry WHERE reports_twice),
registered AS (SELECT DISTINCT year, facility_id FROM facility_registry),
st AS (
  SELECT s.year, s.facility_id, s.stay_id FROM stays s
  WHERE (COALESCE(substr(TRIM(s.ghm), 3, 1) = 'C', FALSE)
         OR COALESCE(substr(TRIM(s.ghm), 1, 5) IN ('03K02', '05K14', '11K07', '12K06', '09Z02', '14Z08', '23Z03'), FALSE))
    AND EXISTS (SELECT 1 FROM registered r WHERE r.year = s.year AND r.facility_id = s.facility_id)
),
sites AS (
  SELECT year, facility_id, stay_id, NULLIF(TRIM(site_id), '') AS site_id,
         row_number() OVER (PARTITION BY year, facility_id, stay_id
                            ORDER BY COALESCE(um_order, rum_order) ASC NULLS LAST,
                                     NULLIF(TRIM(site_id), '') ASC NULLS LAST) AS rk
  FROM unit_stays
  WHERE NULLIF(TRIM(site_id), '') IS NULL OR NULLIF(TRIM(site_id), '') NOT IN (SELECT facility_id FROM blocked)
),
surgery AS (
  SELECT st.year, st.facility_id, st.stay_id, si.site_id,
         CASE WHEN st.facility_id IN (SELECT facility_id FROM blocked) THEN si.site_id ELSE st.facility_id END AS facility,
         COALESCE(l.admitted = l.discharged, FALSE) AS same_day
  FROM st JOIN stay_links l USING (year, facility_id, stay_id)
          JOIN sites si USING (year, facility_id, stay_id)
  WHERE si.rk = 1
),
fv AS (
  SELECT year, facility, count(*) AS t_f, count(*) FILTER (WHERE same_day) AS d_f FROM surgery GROUP BY ALL
),
fpv AS (
  SELECT s.year, s.facility, NULLIF(TRIM(a.procedure), '') AS procedure,
         count(*) AS t_fa, count(*) FILTER (WHERE s.same_day) AS d_fa
  FROM surgery s JOIN medical_acts a USING (year, facility_id, stay_id)
  WHERE NULLIF(TRIM(a.procedure), '') IS NOT NULL
  GROUP BY ALL
),
npv AS (SELECT year, procedure, CAST(sum(t_fa) AS BIGINT) AS t_a, CAST(sum(d_fa) AS BIGINT) AS d_a FROM fpv GROUP BY ALL),
rates AS (SELECT year, procedure, t_a, d_a, CAST(d_a AS DOUBLE) / t_a AS rate_a FROM npv WHERE d_a > 0),
poi AS (
  SELECT f.year, f.facility, f.procedure, f.d_fa, f.t_fa, f.d_fa / (f.t_fa * r.rate_a) AS io_fa
  FROM fpv f JOIN rates r USING (year, procedure) WHERE f.d_fa > 0
),
foi AS (
  SELECT p.year, p.facility, CASE WHEN v.t_f <> 0 THEN sum(p.io_fa * p.d_fa) / v.t_f END AS io_f
  FROM poi p LEFT JOIN fv v ON v.year = p.year AND v.facility IS NOT DISTINCT FROM p.facility
  GROUP BY p.year, p.facility, v.t_f
),
flags AS (
  SELECT year, procedure, rate_a < 0.2 AS low_rate, t_a > 10 AS enough_volume,
         (rate_a < 0.2 AND t_a > 10) AS innovative
  FROM rates
),
inno AS (
  SELECT o.year, o.facility,
         CAST(COALESCE((SELECT sum(p.d_fa) FROM poi p JOIN flags g USING (year, procedure)
                        WHERE g.innovative AND p.year = o.year AND p.facility IS NOT DISTINCT FROM o.facility), 0)
              AS BIGINT) AS inno_f
  FROM foi o
),
base AS (
  SELECT o.year, o.facility, v.t_f, v.d_f, o.io_f, round(o.io_f, 9) AS io_r, i.inno_f
  FROM foi o LEFT JOIN fv v ON v.year = o.year AND v.facility IS NOT DISTINCT FROM o.facility
             LEFT JOIN inno i ON i.year = o.year AND i.facility IS NOT DISTINCT FROM o.facility
),
ranked AS (
  SELECT *,
    CASE WHEN d_f IS NOT NULL THEN CAST(floor(
      (rank() OVER (PARTITION BY year ORDER BY d_f ASC NULLS LAST)
       + (count(*) OVER (PARTITION BY year, d_f) - 1) / 2.0) * 100
      / (count(d_f) OVER (PARTITION BY year) + 1)) AS INTEGER) END AS rank_ambu,
    CASE WHEN io_r IS NOT NULL THEN CAST(floor(
      (rank() OVER (PARTITION BY year ORDER BY io_r ASC NULLS LAST)
       + (count(*) OVER (PARTITION BY year, io_r) - 1) / 2.0) * 100
      / (count(io_r) OVER (PARTITION BY year) + 1)) AS INTEGER) END AS rank_io,
    CASE WHEN inno_f IS NOT NULL THEN CAST(floor(
      (rank() OVER (PARTITION BY year ORDER BY inno_f DESC NULLS LAST)
       + (count(*) OVER (PARTITION BY year, inno_f) - 1) / 2.0) * 100
      / (count(inno_f) OVER (PARTITION BY year) + 1)) AS INTEGER) END AS rank_inno
  FROM base
)
"""

_WITH = "WITH " + _CTES

SURGICAL_STAYS_SQL = _WITH + "SELECT year, facility_id, stay_id, site_id, facility, same_day FROM surgery"
FACILITY_VOLUMES_SQL = _WITH + "SELECT year, facility, t_f, d_f FROM fv"
FACILITY_PROCEDURE_VOLUMES_SQL = _WITH + "SELECT year, facility, procedure, t_fa, d_fa FROM fpv"
NATIONAL_PROCEDURE_VOLUMES_SQL = _WITH + "SELECT year, procedure, t_a, d_a FROM npv"
NATIONAL_DAY_RATE_SQL = _WITH + "SELECT year, procedure, t_a, d_a, rate_a FROM rates"
PROCEDURE_ORGANISATION_INDEX_SQL = _WITH + "SELECT year, facility, procedure, d_fa, t_fa, io_fa FROM poi"
FACILITY_ORGANISATION_INDEX_SQL = _WITH + "SELECT year, facility, io_f FROM foi"
INNOVATIVE_PROCEDURES_SQL = _WITH + "SELECT year, procedure, low_rate, enough_volume, innovative FROM flags"
INNOVATIVE_VOLUME_SQL = _WITH + "SELECT year, facility, inno_f FROM inno"
DAY_SURGERY_RANKS_SQL = _WITH + "SELECT year, facility, rank_ambu, rank_io, rank_inno FROM ranked"
DAY_SURGERY_INDEX_SQL = _WITH + """
SELECT year, facility, t_f AS volume_surgery, d_f AS volume_ambu, io_f AS io, inno_f AS volume_inno,
       rank_ambu, rank_io, rank_inno,
       CAST(0.5 * rank_ambu + 0.3 * rank_io + 0.2 * rank_inno AS DOUBLE) AS score
FROM ranked
"""

# Every passage outside sites that report twice counts by itself; each figure then follows from the passages.
DAY_SURGERY_INDEX_BY_PASSAGE_SQL = _WITH.replace("""  WHERE si.rk = 1
""", "").replace("""ranked AS (
""", """ranked AS (
  WITH done AS (SELECT year, facility, count(*) AS procedures FROM fpv WHERE d_fa > 0 GROUP BY ALL),
  base AS (
    SELECT b.year, b.facility, b.t_f * n.procedures AS t_f, b.d_f * n.procedures AS d_f, b.io_f, b.io_r, b.inno_f
    FROM base b JOIN done n ON n.year = b.year AND n.facility IS NOT DISTINCT FROM b.facility
  )
""") + DAY_SURGERY_INDEX_SQL.removeprefix(_WITH)
