"""30-day readmission cohorts.

For a study year N, the job links stays of year N (plus January-February
discharges of N+1, to see readmissions after a December stay) to their
patient, classifies them, orders each patient's timeline, applies the
whole-patient exclusions, marks index and readmission candidates, pairs each
index stay with a readmission admitted 1-30 days after its discharge and keeps
the patient's first pair.

Plan shape: the stay-level inputs are joined on the stay key (one shuffle per
input, all co-partitioned on that key), then the timeline is shuffled once by
``(study_year, patient_id)``; every later step is a window or a filter over
that partitioning. Several study years run in one pass: each stay is emitted
once per study year whose timeline it belongs to, and every window is
partitioned by study year, so each year's result equals the single-year run.

Placeholder pseudonyms are removed before the patient shuffle; they would
otherwise gather unrelated stays of the whole country into one window
partition.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions import predicates as P
from claimspark.functions.dates import whole_days
from claimspark.operators.joins import broadcast_bounded
from claimspark.operators.published import publish_years
from claimspark.operators.storage import result_path
from claimspark.operators.timeline import ordered_neighbors
from claimspark.plans.regrouping import latest_groups
from claimspark.sources.schemas import STAY_KEY
from claimspark.sources.tables import Tables

DEFAULT_YEAR = 2019


# ---------------------------------------------------------------------------
# Stay-level inputs
# ---------------------------------------------------------------------------


def blocked_facilities(registry: DataFrame) -> DataFrame:
    """Facilities whose activity is also reported under another number, in any year."""
    return broadcast_bounded(
        registry.where(F.col("reports_twice")).select("facility_id").distinct()
    )


def _year_filter(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    return df if years is None else df.where(F.col("year").isin(list(years)))


def diagnoses_long(
    stays: DataFrame,
    units: DataFrame,
    associated: DataFrame,
    registry: DataFrame,
    years: Sequence[int] | None = None,
    types: Sequence[int] = (1, 2, 3, 4, 5),
) -> DataFrame:
    """One row per diagnosis of every stay, typed by where it was coded.

    Types: 1 stay principal, 2 stay related, 3 and 4 principal and related of
    the units other than the one that gave the stay's principal diagnosis, 5
    associated. Only stays present in ``stays`` at unblocked facilities count.
    Placeholder codes are dropped, and 'RSSABS' for type 1. Repeats are kept.
    """
    st = _year_filter(stays, years).join(blocked_facilities(registry), "facility_id", "left_anti")
    parts = []
    stay_types = [t for t in (1, 2) if t in types]
    if stay_types:
        parts.append(_typed_codes(st, {1: "principal_dx", 2: "related_dx"}, stay_types)
                     .where(~((F.col("dx_type") == 1) & P.equals("code", "RSSABS"))))
    unit_types = [t for t in (3, 4) if t in types]
    if unit_types:
        principal_order = F.substring("principal_unit", 1, 2).try_cast("int").alias("_principal_order")
        un = (
            _year_filter(units, years)
            .join(st.select(*STAY_KEY, principal_order), STAY_KEY)
            .where(~F.coalesce("um_order", "rum_order").eqNullSafe(F.col("_principal_order")))
        )
        parts.append(_typed_codes(un, {3: "principal_dx", 4: "related_dx"}, unit_types))
    if 5 in types:
        parts.append(
            _year_filter(associated, years).join(st.select(*STAY_KEY), STAY_KEY)
            .select(*STAY_KEY, F.lit(5).alias("dx_type"), "code")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("code").isNotNull() & ~F.col("code").isin("XXXX", "xxxx"))


def _typed_codes(df: DataFrame, columns: dict[int, str], types: Sequence[int]) -> DataFrame:
    """One row per (row, type) from a single scan: the code of each typed column."""
    pairs = F.array(*[F.struct(F.lit(t).alias("dx_type"), F.col(columns[t]).alias("code")) for t in types])
    return df.select(*STAY_KEY, F.explode(pairs).alias("_d")).select(*STAY_KEY, "_d.dx_type", "_d.code")


def palliative_marks(units: DataFrame, associated: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Per stay with a palliative-care code, where it was coded: the few rows left by filters on the scans.

    ``_palliative_other`` marks an associated diagnosis; ``_palliative_units``
    holds the lowest and highest order number of the units coding it, and
    whether one has no number.
    """
    order = F.coalesce("um_order", "rum_order")
    coded = F.col("principal_dx").startswith(P.PALLIATIVE_CODE_PREFIX) | F.col("related_dx").startswith(P.PALLIATIVE_CODE_PREFIX)
    found = _year_filter(units, years).where(coded).select(*STAY_KEY, F.lit(False).alias("_other"), order.alias("_order"))
    other = _year_filter(associated, years).where(F.col("code").startswith(P.PALLIATIVE_CODE_PREFIX)).select(
        *STAY_KEY, F.lit(True).alias("_other"), F.lit(None).cast("int").alias("_order")
    )
    return found.unionByName(other).groupBy(*STAY_KEY).agg(
        F.bool_or("_other").alias("_palliative_other"),
        F.struct(
            F.min("_order").alias("low"), F.max("_order").alias("high"),
            F.bool_or(~F.col("_other") & F.col("_order").isNull()).alias("unnumbered"),
        ).alias("_palliative_units"),
    )


def has_palliative_code() -> Column:
    """An associated diagnosis, or one of a unit other than that of ``principal_unit``, is palliative care."""
    principal = F.substring("principal_unit", 1, 2).try_cast("int")
    units = F.col("_palliative_units")
    elsewhere = F.when(principal.isNull(), units.low.isNotNull()).otherwise(
        P.is_true(units.unnumbered) | P.is_true(units.low != principal) | P.is_true(units.high != principal)
    )
    return P.is_true(F.col("_palliative_other")) | P.is_true(elsewhere)


def palliative_stays(
    stays: DataFrame, units: DataFrame, associated: DataFrame, registry: DataFrame,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Stays with a palliative-care code among unit and associated diagnoses."""
    return (
        _year_filter(stays, years).join(blocked_facilities(registry), "facility_id", "left_anti")
        .join(palliative_marks(units, associated, years), STAY_KEY)
        .where(has_palliative_code())
        .select(*STAY_KEY)
        .distinct()
    )


LINKED_COLUMNS = [
    "year", "facility_id", "stay_id", "patient_id", "admitted", "discharged", "ghm",
    "entry_mode", "exit_mode", "nights", "exit_month", "age", "residence",
]


def _study_year_rows(stays: DataFrame, first: int, last: int, prior_year: bool = False) -> DataFrame:
    """Stays with the study years whose timeline they belong to.

    A stay of year Y belongs to study year Y, to study year Y-1 when it was
    discharged in January or February, and with ``prior_year`` to study year
    Y+1 as well (so the next year's washout sees it).
    """
    tags = [
        F.when(F.col("year").between(first, last), F.col("year")),
        F.when(F.col("exit_month").isin(1, 2) & (F.col("year") - 1).between(first, last), F.col("year") - 1),
    ]
    if prior_year:
        tags.append(F.when((F.col("year") + 1).between(first, last), F.col("year") + 1))
    lowest = first - 1 if prior_year else first
    return (
        stays.where(F.col("year").between(lowest, last + 1))
        .withColumn("study_year", F.explode(F.array_compact(F.array(*tags))))
    )


def linked_stays_years(
    stays: DataFrame, links: DataFrame, versions: DataFrame, registry: DataFrame,
    first: int, last: int, link_flags: Sequence[str] = P.READMISSION_LINK_FLAGS, prior_year: bool = False,
    carry: Sequence[str] = (), versions_of: Mapping[int, str] | None = None,
) -> DataFrame:
    """Linked, regrouped and filtered stays for study years ``first..last``, stamped ``study_year``.

    ``carry`` names further columns of the stays to keep. Stays are grouped in
    their own year's version only, or with ``versions_of`` in the version it
    names for their year, or else the nearest earlier one.
    """
    lowest = first - 1 if prior_year else first
    st = _study_year_rows(stays, first, last, prior_year).where(~F.col("stay_type").eqNullSafe("B"))
    ln = (
        links.where(F.col("year").between(lowest, last + 1))
        .where(P.all_equal(link_flags, "0"))
        .where(F.col("patient_id").isNotNull() & ~P.is_placeholder("patient_id"))
        .select(*STAY_KEY, "patient_id", "admitted", "discharged")
    )
    gv = versions.where(F.col("year").between(lowest, last + 1))
    if versions_of is None:
        gv = gv.where(F.col("version") == F.concat(F.lit("G"), F.col("year").cast("string"))).select(*STAY_KEY, "ghm")
    else:
        gv = latest_groups(gv, versions_of).drop("version")
    joined = (
        st.drop("ghm")
        .join(ln, STAY_KEY)
        .join(gv, STAY_KEY, "left")
        .join(blocked_facilities(registry), "facility_id", "left_anti")
        .where(~P.starts_with_any("ghm", P.ERROR_CATEGORIES))
    )
    return joined.select("study_year", *LINKED_COLUMNS, *carry)


def linked_stays(
    stays: DataFrame, links: DataFrame, versions: DataFrame, registry: DataFrame, year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Stays of year N plus January-February discharges of N+1, linked and filtered."""
    return linked_stays_years(stays, links, versions, registry, year, year).drop("study_year")


def classify(linked: DataFrame) -> DataFrame:
    """Drop excluded categories and roots; label category, root, severity, care type and death."""
    ghm = F.col("ghm")
    kind = F.substring(ghm, 3, 1)
    long_stay = P.is_true(F.col("nights") > 0)
    care_type = (
        F.when(kind == "C", F.when(long_stay, "CH").otherwise("CJ"))
        .when(kind == "K", "PI")
        .when(kind.isin("M", "Z"), F.when(long_stay, "XH").otherwise("X0"))
    )
    return (
        linked.where(
            ~P.in_values(F.substring(ghm, 1, 2), P.EXCLUDED_CATEGORIES)
            & ~P.in_values(F.substring(ghm, 1, 5), P.EXCLUDED_ROOTS)
        )
        .withColumns({
            "category": F.substring(ghm, 1, 2),
            "root": F.substring(ghm, 1, 5),
            "severity": F.substring(ghm, 6, 1),
            "care_type": care_type,
            "death": P.equals("exit_mode", P.DEATH),
        })
    )


# ---------------------------------------------------------------------------
# The timeline
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class CohortRules:
    """Options that distinguish the surgical cohort from its medical variant."""

    surgical_index: bool = True          # index stays are surgical (else non-surgical)
    spillover: bool = True               # look into January-February of N+1
    exclude_patient: bool = True         # exclusion rules drop the patient (else the stay)
    transfer_gap_test: bool = True       # a gap after of 0 or less also means a transfer
    days: int = 30                       # longest gap counted as a readmission
    prior_year: bool = False             # also load year N-1, so the washout sees December stays
    split_patients: bool = False         # cut long patient timelines into range chunks (see below)
    versions_of: Mapping[int, str] | None = None  # classification version for each year's stays, else the year's own


SURGICAL = CohortRules()
MEDICAL = CohortRules(surgical_index=False, spillover=False, exclude_patient=False, transfer_gap_test=False)

PATIENT = ["study_year", "patient_id"]


def timeline_order() -> list[Column]:
    """Admission, discharge, exit mode (missing first), then the stay key to make the order total."""
    return [
        F.col("admitted").asc_nulls_first(), F.col("discharged").asc_nulls_first(),
        F.col("exit_mode").asc_nulls_first(), F.col("year"), F.col("facility_id"), F.col("stay_id"),
    ]


def _patient_window() -> Window:
    return Window.partitionBy(*PATIENT)


def _timeline_window() -> Window:
    return Window.partitionBy(*PATIENT).orderBy(*timeline_order())


def with_gaps(df: DataFrame) -> DataFrame:
    """Add ``seq``, ``gap_before`` and ``gap_after`` along each patient's timeline."""
    w = _timeline_window()
    gap_before = whole_days(F.lag("discharged").over(w), F.col("admitted"))
    return (
        df.withColumn("seq", F.row_number().over(w))
        .withColumn("gap_before", gap_before)
        .withColumn("gap_after", F.lead("gap_before").over(w))
    )


def _per_patient(df: DataFrame, values: dict[str, Column], split: bool) -> DataFrame:
    """Add per-patient aggregates: a window per patient, or with ``split`` an aggregate joined back.

    The joined-back aggregate can be split by adaptive skew-join handling when
    one patient holds many rows; a window cannot.
    """
    if not split:
        pw = _patient_window()
        return df.withColumns({name: expr.over(pw) for name, expr in values.items()})
    totals = df.groupBy(*PATIENT).agg(*[expr.alias(name) for name, expr in values.items()])
    return df.join(totals, PATIENT)


def _gaps(staged: DataFrame, split: bool) -> DataFrame:
    """``seq``, ``gap_before``, ``gap_after`` and ``_prev_stay_year`` along each patient's timeline."""
    if not split:
        return with_gaps(staged).withColumn("_prev_stay_year", F.lag("year").over(_timeline_window()))
    df = ordered_neighbors(staged, PATIENT, timeline_order(), lag_cols=["discharged", "year"],
                           lead_cols=["admitted"])
    return df.select(
        *staged.columns, "seq",
        whole_days(F.col("prev_discharged"), F.col("admitted")).alias("gap_before"),
        whole_days(F.col("discharged"), F.col("next_admitted")).alias("gap_after"),
        F.col("prev_year").alias("_prev_stay_year"),
    )


def stay_rule_flags(df: DataFrame) -> DataFrame:
    """Per-stay exclusion rules: palliative, abroad or unknown residence, minor or missing age."""
    return df.withColumns({
        "palliative_stay": F.col("palliative_code") | P.is_palliative_ghm("ghm"),
        "abroad_stay": P.is_abroad("residence"),
        "minor_stay": P.is_minor("age"),
    })


def staged_stays(tables: Tables, first: int, last: int, rules: CohortRules = SURGICAL) -> DataFrame:
    """Every stay of the study years' timelines, classified and with its own exclusion flags: all that a timeline needs."""
    linked = linked_stays_years(tables.stays, tables.stay_links, tables.ghm_versions,
                                tables.facility_registry, first, last, prior_year=rules.prior_year,
                                carry=["principal_unit"], versions_of=rules.versions_of)
    if not rules.spillover:
        linked = linked.where(F.col("year") <= F.col("study_year"))
    staged = classify(linked)
    marks = palliative_marks(tables.unit_stays, tables.associated_dx,
                             years=list(range(first - 1 if rules.prior_year else first, last + 2)))
    staged = (
        staged.join(marks, STAY_KEY, "left")
        .withColumn("palliative_code", has_palliative_code())
        .drop("_palliative_other", "_palliative_units", "principal_unit")
    )
    staged = stay_rule_flags(staged)
    return staged if rules.exclude_patient else staged.where(~rule_hit())


def rule_hit() -> Column:
    """Whether any exclusion rule applies to a stay."""
    return F.col("palliative_stay") | F.col("abroad_stay") | F.col("minor_stay")


def timeline(tables: Tables, first: int, last: int, rules: CohortRules = SURGICAL) -> DataFrame:
    """The timelines of all patients, see :func:`timeline_of`."""
    return timeline_of(staged_stays(tables, first, last, rules), rules)


def timeline_of(staged: DataFrame, rules: CohortRules = SURGICAL) -> DataFrame:
    """Staged stays with gaps, exclusions and candidate marks. A patient's rows depend on that patient's stays alone.

    Columns: the linked-stay columns, classification, ``study_year``, ``seq``,
    ``gap_before``, ``gap_after``, per-stay and per-patient exclusion flags,
    ``spillover``, ``is_index`` and ``is_readmission``.
    """
    split = rules.split_patients
    df = _gaps(staged, split)
    in_year = F.col("year") == F.col("study_year")
    next_year = F.col("year") == F.col("study_year") + 1

    values = {"_first_next": F.min(F.when(next_year, F.col("seq")))}
    if rules.exclude_patient:
        values.update({
            "palliative": F.bool_or(in_year & F.col("palliative_stay")),
            "abroad": F.bool_or(in_year & F.col("abroad_stay")),
            "minor": F.bool_or(in_year & F.col("minor_stay")),
        })
    df = _per_patient(df, values, split)
    if rules.exclude_patient:
        df = df.withColumns({c: F.coalesce(c, F.lit(False)) for c in ("palliative", "abroad", "minor")})
        df = df.withColumn("excluded", F.col("palliative") | F.col("abroad") | F.col("minor"))
    else:
        df = df.withColumns({c: F.lit(False) for c in ("palliative", "abroad", "minor", "excluded")})

    # First next-year stay of the patient, kept as a possible readmission after a year-N stay.
    df = df.withColumn(
        "spillover",
        next_year
        & (F.col("seq") == F.col("_first_next"))
        & P.is_true(F.col("gap_before").between(1, rules.days))
        & P.equals("entry_mode", P.HOME)
        & P.is_true(F.col("_prev_stay_year") == F.col("study_year"))
        & ~rule_hit(),
    ).drop("_first_next", "_prev_stay_year")

    kind_ok = P.is_surgical("ghm") if rules.surgical_index else ~P.is_surgical("ghm")
    transfer = P.in_values("exit_mode", P.TRANSFER_EXIT_MODES)
    if rules.transfer_gap_test:
        transfer = transfer | P.is_true(F.col("gap_after") <= 0)
    df = df.withColumn(
        "is_index",
        in_year
        & ~F.col("excluded")
        & kind_ok
        & P.equals("entry_mode", P.HOME)
        & ~P.equals("exit_mode", P.DEATH)
        & ~P.is_true(F.col("gap_before") <= rules.days)
        & ~transfer,
    )
    df = _per_patient(df, {"_has_index": F.bool_or("is_index")}, split)
    df = df.withColumn(
        "is_readmission",
        (in_year | F.col("spillover"))
        & P.is_true(F.col("_has_index"))
        & ~F.col("excluded")
        & (F.col("seq") > 1)
        & P.equals("entry_mode", P.HOME),
    ).drop("_has_index")
    return df


def with_pairs(tl: DataFrame, days: int = 30, split: bool = False) -> DataFrame:
    """Keep index and readmission candidates, recompute gaps, and mark pairs and the cohort.

    Adds ``gap`` (days since the previous kept stay), ``pair_readmission``
    (this stay closes a pair with the kept stay before it), the previous kept
    stay's key, and ``couple``: 1 and 2 for the index and readmission of the
    patient's first pair, 0 for the first index stay of a patient without a
    pair, NULL otherwise.
    """
    kept = tl.where(F.col("is_index") | F.col("is_readmission"))
    if split:
        lagged = ordered_neighbors(kept, PATIENT, [F.col("seq")], seq="_kept_seq",
                                   lag_cols=["discharged", "is_index", "seq", "year", "facility_id", "stay_id"])
        df = lagged.withColumnRenamed("prev_is_index", "prev_index").drop("_kept_seq")
        df = df.withColumn("gap", whole_days(F.col("prev_discharged"), F.col("admitted"))).drop("prev_discharged")
    else:
        w = Window.partitionBy(*PATIENT).orderBy("seq")
        df = kept.withColumns({
            "gap": whole_days(F.lag("discharged").over(w), F.col("admitted")),
            "prev_index": F.lag("is_index").over(w),
            "prev_seq": F.lag("seq").over(w),
            "prev_year": F.lag("year").over(w),
            "prev_facility_id": F.lag("facility_id").over(w),
            "prev_stay_id": F.lag("stay_id").over(w),
        })
    df = df.withColumn(
        "pair_readmission",
        F.col("is_readmission") & P.is_true(F.col("prev_index")) & P.is_true(F.col("gap").between(1, days)),
    )
    df = _per_patient(df, {
        "_first_pair": F.min(F.when(F.col("pair_readmission"), F.col("prev_seq"))),
        "_first_index": F.min(F.when(F.col("is_index"), F.col("seq"))),
    }, split)
    couple = (
        F.when(F.col("_first_pair").isNotNull() & F.col("is_index") & (F.col("seq") == F.col("_first_pair")), 1)
        .when(F.col("_first_pair").isNotNull() & F.col("pair_readmission")
              & (F.col("prev_seq") == F.col("_first_pair")), 2)
        .when(F.col("_first_pair").isNull() & F.col("is_index") & (F.col("seq") == F.col("_first_index")), 0)
    )
    return df.withColumn("couple", couple).drop("_first_pair", "_first_index")


COHORT_COLUMNS = [
    "year", "facility_id", "stay_id", "patient_id", "admitted", "discharged", "ghm", "care_type", "couple", "gap",
]


def cohort(paired: DataFrame) -> DataFrame:
    """Rows of the cohort: couple 0, 1 or 2, with the recomputed gap on couple 2 only."""
    return (
        paired.where(F.col("couple").isNotNull())
        .withColumn("gap", F.when(F.col("couple") == 2, F.col("gap")).cast("int"))
        .select("study_year", *COHORT_COLUMNS)
    )


# ---------------------------------------------------------------------------
# Jobs: (spark, source, ...) -> DataFrame
# ---------------------------------------------------------------------------

GAP_COLUMNS = ["year", "facility_id", "stay_id", "patient_id", "seq", "gap_before", "gap_after"]


def _single(spark: SparkSession, source: str, year: int, rules: CohortRules = SURGICAL) -> DataFrame:
    return timeline(Tables(spark, source), year, year, rules)


def linked_stays_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Linked, regrouped and filtered stays of study year N."""
    t = Tables(spark, source)
    return linked_stays(t.stays, t.stay_links, t.ghm_versions, t.facility_registry, year)


def diagnoses_long_job(spark: SparkSession, source: str, years: Sequence[int] | None = None) -> DataFrame:
    """Every diagnosis of every stay, typed by where it was coded."""
    t = Tables(spark, source)
    return diagnoses_long(t.stays, t.unit_stays, t.associated_dx, t.facility_registry, years)


def palliative_stays_job(spark: SparkSession, source: str, years: Sequence[int] | None = None) -> DataFrame:
    """Stays with a palliative-care code among unit and associated diagnoses."""
    t = Tables(spark, source)
    return palliative_stays(t.stays, t.unit_stays, t.associated_dx, t.facility_registry, years)


def classify_stays_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Case-mix labels of the linked stays of study year N, after category and root exclusions."""
    t = Tables(spark, source)
    return classify(linked_stays(t.stays, t.stay_links, t.ghm_versions, t.facility_registry, year)).select(
        "year", "facility_id", "stay_id", "category", "root", "severity", "care_type", "death"
    )


def stay_gaps_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Timeline position and gaps before and after each classified stay of study year N."""
    t = Tables(spark, source)
    linked = linked_stays_years(t.stays, t.stay_links, t.ghm_versions, t.facility_registry, year, year)
    return with_gaps(classify(linked)).select(*GAP_COLUMNS)


def patient_exclusions_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per patient, the whole-patient exclusion rules raised by year-N stays."""
    tl = _single(spark, source, year).where(F.col("year") == F.col("study_year"))
    return tl.groupBy("patient_id").agg(
        F.bool_or("palliative_stay").alias("palliative"),
        F.bool_or("abroad_stay").alias("abroad"),
        F.bool_or("minor_stay").alias("minor"),
        F.count(F.lit(1)).alias("stays_n"),
    ).select(
        "patient_id", "palliative", "abroad", "minor",
        (F.col("palliative") | F.col("abroad") | F.col("minor")).alias("excluded"), "stays_n",
    )


def year_end_spillover_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Early next-year stays kept as possible readmissions after a year-N stay."""
    return (
        _single(spark, source, year).where("spillover")
        .select("year", "facility_id", "stay_id", "patient_id", "gap_before")
    )


def index_candidates_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Year-N surgical stays that can open a 30-day readmission window."""
    return _single(spark, source, year).where("is_index").select("year", "facility_id", "stay_id", "patient_id")


def readmission_candidates_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stays that may count as a readmission for an index candidate of the same patient."""
    return (
        _single(spark, source, year).where("is_readmission")
        .select("year", "facility_id", "stay_id", "patient_id")
    )


def candidate_membership_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each timeline stay marked as index and/or readmission candidate, index candidates numbered."""
    tl = _single(spark, source, year)
    w = Window.partitionBy(*PATIENT).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.when(F.col("is_index"), F.count_if("is_index").over(w)).otherwise(0).cast("int")
    return tl.select(
        "year", "facility_id", "stay_id", "patient_id", "is_index", "is_readmission",
        number.alias("index_number"),
    )


def readmission_pairs_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR, days: int = 30) -> DataFrame:
    """Every index candidate directly followed, among candidates, by a readmission 1 to ``days`` days later.

    Only this bound changes with ``days``; who is a candidate doesn't.
    """
    paired = with_pairs(_single(spark, source, year), days)
    return paired.where("pair_readmission").select(
        "patient_id",
        F.col("prev_year").alias("index_year"),
        F.col("prev_facility_id").alias("index_facility_id"),
        F.col("prev_stay_id").alias("index_stay_id"),
        F.col("year").alias("readmit_year"),
        F.col("facility_id").alias("readmit_facility_id"),
        F.col("stay_id").alias("readmit_stay_id"),
        "gap",
    )


def cohorts(tables: Tables, first: int, last: int, rules: CohortRules = SURGICAL) -> DataFrame:
    """Cohort rows for study years ``first..last``, with ``study_year``."""
    return cohort(with_pairs(timeline(tables, first, last, rules), rules.days, rules.split_patients))


def _write_cohort(
    spark: SparkSession, df: DataFrame, name: str, source: str, output: str | None, first: int, last: int,
) -> DataFrame:
    path = result_path(spark, name, source, output)
    return publish_years(df, path, "study_year", range(first, last + 1))


def surgical_readmission_cohort_job(
    spark: SparkSession, source: str, year: int = DEFAULT_YEAR, output: str | None = None,
    rules: CohortRules = SURGICAL,
) -> DataFrame:
    """Write and return the surgical cohort of study year N (partition ``study_year=N``)."""
    written = _write_cohort(spark, cohorts(Tables(spark, source), year, year, rules), "surgical_readmission_cohort",
                            source, output, year, year)
    return written.select(*COHORT_COLUMNS)


def medical_readmission_cohort_job(
    spark: SparkSession, source: str, year: int = DEFAULT_YEAR, output: str | None = None,
    rules: CohortRules = MEDICAL,
) -> DataFrame:
    """Write and return the non-surgical variant cohort of study year N."""
    written = _write_cohort(spark, cohorts(Tables(spark, source), year, year, rules),
                            "medical_readmission_cohort", source, output, year, year)
    return written.select(*COHORT_COLUMNS)


def readmission_cohorts_all_years_job(
    spark: SparkSession, source: str, first: int = 2017, last: int = 2023, output: str | None = None,
) -> DataFrame:
    """Surgical cohorts of every study year in one pass, one partition per study year."""
    written = _write_cohort(spark, cohorts(Tables(spark, source), first, last), "surgical_readmission_cohort",
                            source, output, first, last)
    return written.select("study_year", "year", "facility_id", "stay_id", "patient_id", "couple", "gap")


def _rate(df: DataFrame, *by: Column | str) -> DataFrame:
    index_rows = df.where(F.col("couple").isin(0, 1))
    grouped = index_rows.rollup(*by) if by else index_rows.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("couple") == 1).alias("readmitted"),
    ).withColumn("rate", (F.col("readmitted") / F.col("patients")).cast("double"))


def readmission_rate_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Readmitted share of index patients, per facility of the index stay and overall (NULL facility)."""
    rows = cohorts(Tables(spark, source), year, year)
    return _rate(rows, "facility_id").select("facility_id", "patients", "readmitted", "rate")


def medical_readmission_rate_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Readmitted share of non-surgical index patients, per facility of the index stay and overall."""
    rows = cohorts(Tables(spark, source), year, year, MEDICAL)
    return _rate(rows, "facility_id").select("facility_id", "patients", "readmitted", "rate")


def readmission_cohort_with_prior_year_job(
    spark: SparkSession, source: str, year: int = DEFAULT_YEAR, output: str | None = None,
) -> DataFrame:
    """Surgical cohort of study year N whose timeline also holds year N-1 stays.

    The earlier stays only inform gaps: a January stay discharged within 30
    days of a December stay is no longer taken as an index stay.
    """
    rules = CohortRules(prior_year=True)
    written = _write_cohort(spark, cohorts(Tables(spark, source), year, year, rules),
                            "readmission_cohort_with_prior_year", source, output, year, year)
    return written.select(*COHORT_COLUMNS)


def readmission_rate_by_year_job(spark: SparkSession, source: str, first: int = 2017, last: int = 2023) -> DataFrame:
    """Readmitted share of surgical index patients for each study year, in one pass."""
    rows = cohorts(Tables(spark, source), first, last)
    index_rows = rows.where(F.col("couple").isin(0, 1))
    return index_rows.groupBy("study_year").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("couple") == 1).alias("readmitted"),
    ).withColumn("rate", (F.col("readmitted") / F.col("patients")).cast("double"))


def readmission_rates_by_window_job(
    spark: SparkSession, source: str, first: int = 2017, last: int = 2023, windows: Sequence[int] = (7, 14, 30),
) -> DataFrame:
    """Share of surgical index patients readmitted within each window of days, per study year, from one timeline.

    Only the bound on the gap changes with the window: who is an index patient doesn't.
    """
    paired = with_pairs(timeline(Tables(spark, source), first, last, SURGICAL), max(windows))
    patients = paired.groupBy("study_year", "patient_id").agg(
        F.bool_or(F.coalesce(F.col("couple").isin(0, 1), F.lit(False))).alias("counted"),
        F.min(F.when(F.col("pair_readmission"), F.col("gap"))).alias("soonest"),
    ).where("counted")
    days = patients.withColumn("days", F.explode(F.array(*(F.lit(d) for d in windows))))
    return days.groupBy("study_year", "days").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("soonest") <= F.col("days")).alias("readmitted")
    ).withColumn("rate", (F.col("readmitted") / F.col("patients")).cast("double"))


def readmission_rule_comparison_job(spark: SparkSession, source: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The surgical readmission rate of study year N under each combination of three debatable rules.

    ``spillover`` lets early stays of year N+1 count, ``gap_test`` takes a next
    admission on the day of discharge for a transfer, and ``prior_year`` lets
    the washout see December stays.
    """
    tables, rates = Tables(spark, source), None
    for spillover, gap_test, prior_year in itertools.product((True, False), repeat=3):
        rules = CohortRules(spillover=spillover, transfer_gap_test=gap_test, prior_year=prior_year)
        found = cohorts(tables, year, year, rules).where(F.col("couple").isin(0, 1)).agg(
            F.count(F.lit(1)).alias("patients"), F.count_if(F.col("couple") == 1).alias("readmitted")
        )
        choices = [F.lit(v).alias(n) for n, v in (("spillover", spillover), ("gap_test", gap_test), ("prior_year", prior_year))]
        rate = F.try_divide("readmitted", "patients").cast("double").alias("rate")
        found = found.select(*choices, "patients", "readmitted", rate)
        rates = found if rates is None else rates.unionByName(found)
    return rates
