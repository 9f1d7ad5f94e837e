"""Reference SQL for the occupancy steps over the raw tables.

Single-year statements use occupancy year 2019; multi-year ones 2018-2023. The
census is written here as a plain range join against a calendar, which is the
definition the Spark job reproduces with a day explosion.
"""

_STAYS_SELECT = """
  SELECT {n} AS occupancy_year, year, facility_id, stay_id, admitted, discharged,
         TRY_CAST(substr(NULLIF(TRIM(entry_text), ''), 5, 4) AS INTEGER) AS entry_year,
         TRY_CAST(substr(NULLIF(TRIM(exit_text), ''), 5, 4) AS INTEGER) AS exit_year,
         CAST(epoch(discharged) - epoch(admitted) AS DOUBLE) / 86400.0 AS los_days
  FROM stay_links
  WHERE year = {n}
     OR (year = {n} + 1 AND TRY_CAST(substr(NULLIF(TRIM(entry_text), ''), 5, 4) AS INTEGER) = {n})"""


def _stays(first: int, last: int) -> str:
    """Occupancy stays of each year ``first..last``, tagged with their occupancy year."""
    body = "\n  UNION ALL".join(_STAYS_SELECT.format(n=n) for n in range(first, last + 1))
    return "\nocc_stays AS (" + body + "\n)"


_UNITS = """
units_aligned AS (
  SELECT year, facility_id, stay_id,
         CASE WHEN year < 2020 THEN COALESCE(um_order, rum_order) ELSE COALESCE(rum_order, um_order) END AS unit_order,
         NULLIF(TRIM(unit_type), '') AS unit_type, unit_days, NULLIF(TRIM(site_id), '') AS site_id
  FROM unit_stays
)"""

_INTERVALS = """
chained AS (
  SELECT s.occupancy_year, u.year, u.facility_id, u.stay_id, u.unit_order, u.unit_type, u.unit_days,
         s.admitted, s.discharged,
         count(*) OVER e AS n_before, count(u.unit_days) OVER e AS known_before, sum(u.unit_days) OVER e AS days_before
  FROM occ_stays s JOIN units_aligned u USING (year, facility_id, stay_id)
  WINDOW e AS (PARTITION BY s.occupancy_year, u.year, u.facility_id, u.stay_id
               ORDER BY u.unit_order ASC NULLS FIRST, u.unit_type ASC NULLS FIRST, u.unit_days ASC NULLS FIRST
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
started AS (
  SELECT *, CASE WHEN n_before = 0 THEN admitted
                 WHEN known_before = n_before THEN admitted + to_days(CAST(days_before AS INTEGER)) END AS start
  FROM chained
),
intervals AS (
  SELECT occupancy_year, year, facility_id, stay_id, unit_order, unit_type, start,
         CASE WHEN unit_days IS NOT NULL THEN start + to_days(unit_days) ELSE discharged END AS "end"
  FROM started
)"""

_CENSUS = """
calendar AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '{lo}-01-01', DATE '{hi}-01-01', INTERVAL 1 DAY) t(d)
),
census AS (
  SELECT c.day, i.facility_id, substr(i.unit_type, 1, 3) AS unit_type,
         count(DISTINCT (i.year, i.stay_id)) AS patients
  FROM intervals i JOIN calendar c
    ON c.day BETWEEN CAST(i.start AS DATE) AND CAST(i."end" AS DATE)
   AND year(c.day) = i.occupancy_year
  WHERE i.start IS NOT NULL AND i."end" IS NOT NULL AND i."end" >= i.start AND i.unit_type IS NOT NULL
  GROUP BY ALL
)"""

_BEDS = """
beds AS (
  SELECT year, facility_id, NULLIF(TRIM(unit_type), '') AS unit_type, CAST(sum(beds) AS BIGINT) AS beds,
         count(*) AS declarations
  FROM bed_counts WHERE NULLIF(TRIM(unit_type), '') IS NOT NULL
  GROUP BY ALL
),
daily AS (
  SELECT c.day, c.facility_id, c.unit_type, c.patients, b.beds,
         CASE WHEN b.beds <> 0 THEN CAST(c.patients AS DOUBLE) / b.beds END AS rate
  FROM census c LEFT JOIN beds b
    ON b.year = year(c.day) AND b.facility_id = c.facility_id AND b.unit_type = c.unit_type
)"""


def _daily_with(first: int, last: int) -> str:
    return (
        "WITH " + _stays(first, last) + "," + _UNITS + "," + _INTERVALS + ","
        + _CENSUS.format(lo=first, hi=last + 1) + "," + _BEDS
    )


OCCUPANCY_STAYS_SQL = "WITH " + _stays(2019, 2019) + """
SELECT year, facility_id, stay_id, admitted, discharged, entry_year, exit_year, los_days FROM occ_stays
"""

ALIGN_UNIT_ORDER_SQL = "WITH " + _UNITS + """
SELECT year, facility_id, stay_id, unit_order, unit_type, unit_days, site_id FROM units_aligned
"""

UNIT_INTERVALS_SQL = "WITH " + _stays(2019, 2019) + "," + _UNITS + "," + _INTERVALS + """
SELECT year, facility_id, stay_id, unit_order, unit_type, start, "end" FROM intervals
"""

DAILY_CENSUS_SQL = "WITH " + _stays(2019, 2019) + "," + _UNITS + "," + _INTERVALS + "," + _CENSUS.format(
    lo=2019, hi=2020) + """
SELECT day, facility_id, unit_type, patients FROM census
"""

BED_CAPACITY_SQL = "WITH " + _BEDS.split("daily AS")[0].rstrip().rstrip(",") + """
SELECT year, facility_id, unit_type, beds, declarations FROM beds
"""

DAILY_BED_OCCUPANCY_SQL = _daily_with(2018, 2023) + """
SELECT day, facility_id, unit_type, patients, beds, rate FROM daily
"""

_WEEKLY = """,
weekly AS (
  SELECT facility_id, unit_type, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS week,
         avg(rate) AS rate, count(rate) AS days
  FROM daily GROUP BY ALL HAVING count(rate) = 7
)"""

WEEKLY_OCCUPANCY_SQL = _daily_with(2018, 2023) + _WEEKLY + """
SELECT facility_id, unit_type, week, rate, days FROM weekly
"""

OCCUPANCY_SERIES_SQL = _daily_with(2018, 2023) + _WEEKLY + """
SELECT unit_type, week, avg(rate) AS rate, count(*) AS facilities
FROM weekly WHERE unit_type IN ('01A', '02B', '03A') GROUP BY ALL
"""

PEAK_OCCUPANCY_DAYS_SQL = _daily_with(2018, 2023) + """,
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY facility_id, unit_type ORDER BY rate DESC, day ASC) AS INTEGER)
            AS peak_rank
  FROM daily WHERE rate IS NOT NULL
)
SELECT facility_id, unit_type, peak_rank, day, rate, patients, beds FROM ranked WHERE peak_rank <= 5
"""

OCCUPANCY_ZERO_FILLED_SQL = _daily_with(2018, 2023) + """,
declared AS (
  SELECT b.year, b.facility_id, b.unit_type, b.beds, c.day
  FROM beds b JOIN calendar c ON year(c.day) = b.year
  WHERE b.year BETWEEN 2018 AND 2023
),
filled AS (
  SELECT COALESCE(d.day, c.day) AS day, COALESCE(d.facility_id, c.facility_id) AS facility_id,
         COALESCE(d.unit_type, c.unit_type) AS unit_type, CAST(COALESCE(c.patients, 0) AS BIGINT) AS patients,
         d.beds
  FROM declared d FULL JOIN census c
    ON d.day = c.day AND d.facility_id = c.facility_id AND d.unit_type = c.unit_type
)
SELECT day, facility_id, unit_type, patients, beds,
       CASE WHEN beds <> 0 THEN CAST(patients AS DOUBLE) / beds END AS rate
FROM filled
"""
