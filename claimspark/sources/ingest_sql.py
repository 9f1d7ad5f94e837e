"""Reference SQL for the annual ingest report: rows per table and year of the raw tables."""

ANNUAL_TABLES_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, year, count(*) AS rows FROM {name} GROUP BY year"
    for name in ("stays", "stay_links", "unit_stays", "associated_dx", "medical_acts", "ghm_versions")
)
