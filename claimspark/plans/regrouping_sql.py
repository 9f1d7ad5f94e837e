"""What regrouping returns, in SQL."""

REGROUPED_STAYS_SQL = """
WITH usable AS (
  SELECT DISTINCT year, facility_id, stay_id, TRIM(version) AS version, TRIM(ghm) AS ghm FROM ghm_versions
  WHERE TRIM(ghm) <> '' AND regexp_full_match(TRIM(version), 'G[0-9]{4}')
    AND TRY_CAST(substr(TRIM(version), 2) AS INTEGER) <= year + 1
),
latest AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY year, facility_id, stay_id ORDER BY version DESC, ghm DESC) = 1
)
SELECT s.year, s.facility_id, s.stay_id, l.version, l.ghm,
       COALESCE(l.version = 'G' || CAST(s.year + 1 AS VARCHAR), FALSE) AS exact
FROM stays s LEFT JOIN latest l USING (year, facility_id, stay_id)
"""
