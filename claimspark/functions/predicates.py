"""Null-safe tests and the domain's code rules.

Source logic is two-valued: a missing value is simply unequal to any listed
value. Spark's SQL logic is three-valued, so every test here folds NULL to a
definite answer, as stated next to each helper.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pseudonyms that stand for unlinkable patients; they would merge unrelated
# stays into one timeline.
PLACEHOLDER_PATIENTS = ("00000000000000000", "ZZZZZZZZZZZZZZZZZ")

# Case-mix roots (characters 1-5 of the GHM) counted as surgery besides care type 'C'.
SURGICAL_ROOTS = ("03K02", "05K14", "11K07", "12K06", "09Z02", "14Z08", "23Z03")

# Case-mix categories and roots left out of readmission timelines.
EXCLUDED_CATEGORIES = ("14", "15", "27")
EXCLUDED_ROOTS = (
    "11K02", "17M05", "17M06", "17K04", "17K05", "17K06", "17K08", "17K09",
    "23M09", "02C05", "02C12",
)

# Case-mix categories of ungroupable stays and sessions.
ERROR_CATEGORIES = ("28", "90")

# Palliative-care case-mix groups.
PALLIATIVE_GHM = ("23Z02Z", "23Z02T")
PALLIATIVE_CODE_PREFIX = "Z515"

# Residence codes for patients living abroad: these prefixes, or '999' in characters 3-5.
ABROAD_PREFIXES = ("99", "9E", "9G", "9H", "9J")

# Linkage flags checked for readmission timelines.
READMISSION_LINK_FLAGS = ("nir_ret", "nai_ret", "sex_ret", "sej_ret", "fho_ret", "pms_ret")

# Linkage flags checked for the per-stay comorbidity cohort.
COMORBIDITY_LINK_FLAGS = (
    "art_51_ret", "coh_nai_ret", "coh_sex_ret", "eta_num_ret", "fho_ret", "hos_nne_ret",
    "nai_ret", "num_dat_at_ret", "org_cpl_num_ret", "rng_ben_ret", "rng_nai_ret",
    "sej_mer_ret", "sej_ret", "sex_ret",
)

# Exit modes that mean a transfer to another facility.
TRANSFER_EXIT_MODES = ("0", "6", "7")
HOME = "8"
DEATH = "9"


def col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def is_true(cond: Column) -> Column:
    """The condition, with NULL read as false."""
    return F.coalesce(cond, F.lit(False))


def in_values(c: Column | str, values: Iterable[str]) -> Column:
    """Membership where NULL is in no list."""
    return is_true(col(c).isin(list(values)))


def equals(c: Column | str, value) -> Column:
    """Equality where NULL equals nothing."""
    return is_true(col(c) == F.lit(value))


def all_equal(columns: Iterable[str], value: str) -> Column:
    """Every column equals ``value``; NULL fails."""
    cond = F.lit(True)
    for name in columns:
        cond = cond & equals(name, value)
    return cond


def starts_with_any(c: Column | str, prefixes: Iterable[str]) -> Column:
    """Text starts with one of ``prefixes``; NULL starts with nothing."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | is_true(col(c).startswith(p))
    return cond


def contains_any(c: Column | str, needles: Iterable[str]) -> Column:
    """Text contains one of ``needles``; NULL contains nothing."""
    cond = F.lit(False)
    for n in needles:
        cond = cond | is_true(col(c).contains(n))
    return cond


def is_surgical(ghm: Column | str, as_written: bool = False) -> Column:
    """Care type 'C' in character 3, or a listed surgical root; NULL is not surgical.

    ``as_written`` reproduces the original test instead: the whole six-character
    group compared with the five-character roots (which never matches) or
    containing 'C' anywhere, so a severity letter 'C' also counts.
    """
    g = col(ghm)
    if as_written:
        return contains_any(g, ["C"]) | in_values(g, SURGICAL_ROOTS)
    return is_true(F.substring(g, 3, 1) == "C") | in_values(F.substring(g, 1, 5), SURGICAL_ROOTS)


def is_placeholder(patient: Column | str) -> Column:
    """Pseudonym is one of the placeholders for unlinkable patients."""
    return in_values(patient, PLACEHOLDER_PATIENTS)


def is_abroad(residence: Column | str) -> Column:
    """Residence abroad or unknown; NULL is neither."""
    r = col(residence)
    return starts_with_any(r, ABROAD_PREFIXES) | is_true(F.substring(r, 3, 3) == "999")


def is_minor(age: Column | str) -> Column:
    """Age below 18, with a missing age counted as a minor."""
    a = col(age)
    return a.isNull() | (a < 18)


def is_palliative_ghm(ghm: Column | str) -> Column:
    """Case-mix group of palliative care."""
    return in_values(ghm, PALLIATIVE_GHM)
