"""Declared schemas of the claim tables.

Every table is read with its declared ``StructType``, so a file whose column
types drift fails at the scan instead of silently coercing values. Identifiers
stay text because their leading zeros matter; timestamps carry no zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, TS, D, B = StringType(), IntegerType(), TimestampNTZType(), DateType(), BooleanType()

STAY_KEY = ["year", "facility_id", "stay_id"]

# Linkage-quality flags of a stay link; '0' means the check passed.
LINK_FLAGS = [
    "nir_ret", "nai_ret", "sex_ret", "sej_ret", "fho_ret", "pms_ret",
    "art_51_ret", "coh_nai_ret", "coh_sex_ret", "eta_num_ret", "hos_nne_ret",
    "num_dat_at_ret", "org_cpl_num_ret", "rng_ben_ret", "rng_nai_ret", "sej_mer_ret",
]

SCHEMAS: dict[str, StructType] = {
    "stays": _schema(
        ("year", I), ("facility_id", S), ("stay_id", S), ("principal_dx", S),
        ("related_dx", S), ("principal_unit", S), ("ghm", S), ("entry_mode", S),
        ("exit_mode", S), ("stay_type", S), ("nights", I), ("exit_year", I),
        ("exit_month", I), ("sex", S), ("residence", S), ("age", I),
    ),
    "stay_links": _schema(
        ("year", I), ("facility_id", S), ("stay_id", S), ("patient_id", S),
        ("admitted", TS), ("discharged", TS), ("entry_text", S), ("exit_text", S),
        ("birth_rank", S), *[(flag, S) for flag in LINK_FLAGS],
    ),
    "unit_stays": _schema(
        ("year", I), ("facility_id", S), ("stay_id", S), ("um_order", I),
        ("rum_order", I), ("unit_type", S), ("unit_days", I), ("site_id", S),
        ("principal_dx", S), ("related_dx", S),
    ),
    "associated_dx": _schema(("year", I), ("facility_id", S), ("stay_id", S), ("code", S)),
    "medical_acts": _schema(
        ("year", I), ("facility_id", S), ("stay_id", S), ("procedure", S), ("activity", S),
    ),
    "ghm_versions": _schema(
        ("year", I), ("facility_id", S), ("stay_id", S), ("version", S), ("ghm", S),
    ),
    "beneficiary_versions": _schema(
        ("person_id", S), ("patient_id", S), ("twin_rank", I), ("updated", TS),
        ("id_status", S), ("birth_year", S), ("birth_month", S), ("sex", S),
        ("died", TS), ("department", S), ("commune", S), ("insurer", S),
    ),
    "study_cohort": _schema(("patient_id", S)),
    "evidence": _schema(
        ("patient_id", S), ("source", S), ("code", S), ("condition", I),
        ("start", D), ("end", D), ("pack", S),
    ),
    "facility_registry": _schema(
        ("year", I), ("facility_id", S), ("department", S), ("category", S),
        ("reports_twice", B),
    ),
    "bed_counts": _schema(("year", I), ("facility_id", S), ("unit_type", S), ("beds", I)),
    "condition_codes": _schema(("condition", I), ("code", S)),
}

# Key columns are clean in the extracts and are never rewritten on read, so
# equality filters on them still reach the Parquet scan.
KEY_COLUMNS = {"year", "facility_id", "stay_id"}

# The annual tables: one file family per year, keyed by the stay key.
ANNUAL_TABLES = ["stays", "stay_links", "unit_stays", "associated_dx", "medical_acts", "ghm_versions"]
