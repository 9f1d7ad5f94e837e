"""What the comparisons of hospital activity return, in SQL."""

_COUNTED = "facility_id NOT IN (SELECT facility_id FROM facility_registry WHERE reports_twice)"

LENGTH_OF_STAY_INDEX_SQL = f"""
WITH counted AS (
  SELECT year, facility_id, nights, avg(nights) OVER (PARTITION BY year, TRIM(ghm)) AS mean
  FROM stays WHERE nights >= 0 AND TRIM(ghm) <> '' AND substr(TRIM(ghm), 1, 2) NOT IN ('28', '90') AND {_COUNTED}
)
SELECT year, facility_id, count(*) AS stays, CAST(sum(nights) AS BIGINT) AS nights, sum(mean) AS expected,
       CASE WHEN sum(mean) > 0 THEN sum(nights) / sum(mean) END AS index
FROM counted GROUP BY ALL
"""

CASE_MIX_GROWTH_SQL = f"""
WITH sides AS (
  SELECT s.year + e.earlier AS year, e.earlier, s.year AS stay_year, s.facility_id, s.stay_id
  FROM stays s, (VALUES (0), (1)) e(earlier)
  WHERE s.year + e.earlier BETWEEN 2018 AND 2023 AND s.{_COUNTED}
),
grouped AS (
  SELECT d.year, d.earlier, substr(arg_max(TRIM(v.ghm), (TRIM(v.version), TRIM(v.ghm))), 1, 5) AS root
  FROM sides d LEFT JOIN ghm_versions v
    ON v.year = d.stay_year AND v.facility_id = d.facility_id AND v.stay_id = d.stay_id AND TRIM(v.ghm) <> ''
   AND regexp_full_match(TRIM(v.version), 'G[0-9]{{4}}') AND TRY_CAST(substr(TRIM(v.version), 2) AS INTEGER) <= d.year
  GROUP BY d.year, d.earlier, d.stay_year, d.facility_id, d.stay_id
)
SELECT year, root, count(*) FILTER (WHERE earlier = 1) AS before, count(*) FILTER (WHERE earlier = 0) AS after,
       CASE WHEN before > 0 THEN (after - before) / before END AS growth
FROM grouped GROUP BY year, root
"""

PATIENT_FLOWS_SQL = f"""
WITH flows AS (
  SELECT s.year,
         CASE WHEN regexp_matches(TRIM(s.residence), '^(99|9E|9G|9H|9J)') THEN '99'
              ELSE substr(NULLIF(TRIM(s.residence), ''), 1, 2) END AS home,
         (SELECT max(NULLIF(TRIM(r.department), '')) FROM facility_registry r
          WHERE r.year = s.year AND r.facility_id = s.facility_id) AS care
  FROM stays s WHERE s.{_COUNTED}
)
SELECT year, home, care, count(*) AS stays,
       count(*) / sum(count(*)) OVER (PARTITION BY year, home) AS home_share,
       count(*) / sum(count(*)) OVER (PARTITION BY year, care) AS care_share
FROM flows GROUP BY year, home, care
"""
