"""Charlson comorbidity: per-stay scores and multi-source patient conditions.

Two methods share one code list of 17 condition classes:

* per stay: the associated diagnoses of a study cohort's validly linked stays
  set one flag per class; the weighted sum, plus points for age, is the score;
* per person: hospital diagnoses, registered long-term illnesses, drug
  dispensings and classified procedure and case-mix evidence of the year
  before 1 January N give each person's classes, after upgrading diabetes and
  applying the hierarchy rules (a severe form removes its mild form).

Codes match a listed code on its leading characters. That is not an
equi-join, so each distinct diagnosis code is exploded into its prefixes and
joined on equality with the (broadcast, size-checked) code list; the per-row
evidence then joins the resulting code map on the code. Per-person class sets
hold at most 17 values, so collecting them per person is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.functions import predicates as P
from claimspark.functions.text import strip_blanks
from claimspark.operators.joins import (
    broadcast_bounded,
    match_code_exact,
    match_code_prefixes,
    match_exact,
    match_prefixes,
)
from claimspark.operators.published import publish_years
from claimspark.operators.storage import result_path
from claimspark.plans.readmission import blocked_facilities
from claimspark.sources.schemas import STAY_KEY
from claimspark.sources.tables import Tables

N_CLASSES = 17
STAY_YEAR = 2023
PERSON_YEAR = 2019
SENTINEL_DATE = dt.date(1600, 1, 1)

# Weight of each condition class 1..17 in the score.
CLASS_WEIGHTS = {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1, 10: 1,
                 11: 2, 12: 2, 13: 2, 14: 2, 15: 3, 16: 6, 17: 4}

# Age points: (lowest age, highest age, points); other ages, and missing ones, score 0.
AGE_POINTS = ((50, 60, 1), (61, 70, 2), (71, 80, 3), (81, 90, 4), (91, None, 5))
# Points the original scoring gave to ages under 50 and to missing ages.
AGE_POINTS_UNDER_50_AS_WRITTEN = 2

# Drug classes and the distinct dispensing dates that make them qualify.
DRUG_MIN_DATES = {5: 3, 6: 3}
DIABETES, DIABETES_LARGE_PACK_DATES, DIABETES_OTHER_PACK_DATES = 10, 2, 3
LARGE_PACK = "GC"

# Uncomplicated diabetes becomes complicated when found with one of these classes.
DIABETES_UPGRADE_WITH = (1, 4, 12)
COMPLICATED_DIABETES = 13
# (severe form, mild form it removes), applied after the diabetes upgrade.
HIERARCHY = ((13, 10), (16, 14), (15, 9))


def weight_of(condition: Column) -> Column:
    """Score weight of a condition class."""
    expr = F.lit(0)
    for c, w in sorted(CLASS_WEIGHTS.items(), reverse=True):
        expr = F.when(condition == c, F.lit(w)).otherwise(expr)
    return expr


def age_points(age: Column, as_written: bool = False) -> Column:
    """Age points; ``as_written`` gives ages under 50 and missing ages 2 points, as the original scoring did."""
    low = AGE_POINTS_UNDER_50_AS_WRITTEN if as_written else 0
    expr = F.lit(low)
    for lo, hi, pts in reversed(AGE_POINTS):
        cond = age >= lo if hi is None else age.between(lo, hi)
        expr = F.when(cond, F.lit(pts)).otherwise(expr)
    return F.coalesce(expr, F.lit(low))


# ---------------------------------------------------------------------------
# Code list and lookups
# ---------------------------------------------------------------------------


def load_condition_codes(codes: DataFrame) -> DataFrame:
    """Distinct ``(condition, code)`` with blanks removed and the code's length."""
    return (
        codes.select("condition", strip_blanks("code").alias("code"))
        .where(F.col("code").isNotNull())
        .distinct()
        .withColumn("code_length", F.length("code"))
    )


def distinct_codes(associated: DataFrame) -> DataFrame:
    """Distinct non-missing codes of a frame with a ``code`` column."""
    return associated.select("code").where(F.col("code").isNotNull()).distinct()


# ---------------------------------------------------------------------------
# Per-stay method
# ---------------------------------------------------------------------------


def cohort_linked_codes(
    stays: DataFrame, links: DataFrame, associated: DataFrame, cohort: DataFrame, year: int = STAY_YEAR,
) -> DataFrame:
    """Associated codes (repeats kept) of the cohort's validly linked stays of year N.

    The cohort list is a size-checked broadcast when small; stays, links and
    codes join on the stay key, so everything after the join stays
    partitioned by stay.
    """
    members = broadcast_bounded(cohort.select("patient_id").where(F.col("patient_id").isNotNull()).distinct())
    linked = (
        links.where(F.col("year") == year)
        .where(P.all_equal(P.COMORBIDITY_LINK_FLAGS, "0"))
        .join(members, "patient_id", "left_semi")
        .select(*STAY_KEY, "patient_id")
    )
    st = stays.where(F.col("year") == year).select(*STAY_KEY, "age").join(linked, STAY_KEY)
    codes = associated.where(F.col("year") == year).where(F.col("code").isNotNull()).select(*STAY_KEY, "code")
    return st.join(codes, STAY_KEY).select(*STAY_KEY, "patient_id", "age", "code")


def cohort_diagnoses(
    stays: DataFrame, links: DataFrame, associated: DataFrame, cohort: DataFrame, year: int = STAY_YEAR,
) -> DataFrame:
    """Distinct associated diagnoses of the cohort's validly linked stays of year N."""
    return cohort_linked_codes(stays, links, associated, cohort, year).distinct()


def diagnoses_wide(diagnoses: DataFrame) -> DataFrame:
    """One row per stay with its distinct codes sorted, however many there are."""
    return diagnoses.groupBy(*STAY_KEY).agg(F.sort_array(F.collect_set("code")).alias("codes")).select(
        *STAY_KEY, "codes", F.size("codes").alias("n_codes"),
    )


def stay_classes(diagnoses: DataFrame, code_list: DataFrame, exact: bool = False) -> DataFrame:
    """Per cohort stay, the sorted array of condition classes its codes match (empty when none).

    One left lookup and one aggregation by stay: unmatched codes carry a NULL
    class, which ``collect_set`` ignores, and repeated codes collapse in the set.
    """
    matcher = match_exact if exact else match_prefixes
    matched = matcher(diagnoses.select(*STAY_KEY, "patient_id", "age", "code"),
                      load_condition_codes(code_list), how="left")
    return matched.groupBy(*STAY_KEY, "patient_id", "age").agg(
        F.array_sort(F.collect_set("condition")).alias("classes")
    )


def flags_from_classes(classes: Column) -> Column:
    """Seventeen booleans, one per class, from a sorted array of classes."""
    return F.transform(F.sequence(F.lit(1), F.lit(N_CLASSES)), lambda c: F.array_contains(classes, c))


def class_score(classes: Column) -> Column:
    """Sum of the weights of the classes in an array."""
    return F.aggregate(classes, F.lit(0), lambda acc, c: acc + weight_of(c))


def comorbidity_flags(scored: DataFrame) -> DataFrame:
    """Per stay, the seventeen class flags and the number of classes present."""
    return scored.select(
        *STAY_KEY, flags_from_classes(F.col("classes")).alias("flags"), F.size("classes").alias("n_classes"),
    )


def stay_scores(classified: DataFrame, age_as_written: bool = False) -> DataFrame:
    """Weighted class sum without and with age points; no hierarchy between classes."""
    return classified.select(
        *STAY_KEY, "patient_id", "age", "classes",
        age_points(F.col("age"), age_as_written).alias("p_age"),
        class_score(F.col("classes")).alias("score_no_age"),
    ).withColumn("score", F.col("score_no_age") + F.col("p_age"))


# ---------------------------------------------------------------------------
# Multi-source method
# ---------------------------------------------------------------------------


def patient_crosswalk(beneficiaries: DataFrame) -> DataFrame:
    """Distinct links between persons and their pseudonyms."""
    return (
        beneficiaries.select("person_id", "patient_id")
        .where(F.col("person_id").isNotNull() & F.col("patient_id").isNotNull())
        .distinct()
    )


def _sentinel_to_null(c: Column) -> Column:
    return F.when(c != F.lit(SENTINEL_DATE), c)


def long_term_evidence(evidence: DataFrame, crosswalk: DataFrame, code_list: DataFrame) -> DataFrame:
    """Registered long-term illnesses whose code matches a class, by person."""
    ald = evidence.where(F.col("source") == "ALD").select("patient_id", "code", "start", "end")
    return (
        match_prefixes(ald, load_condition_codes(code_list))
        .join(crosswalk, "patient_id")
        .select("person_id", "condition", "start", _sentinel_to_null(F.col("end")).alias("end"))
    )


def hospital_matches(tables: Tables, code_list: DataFrame, year: int) -> DataFrame:
    """The classes of all diagnoses coded in acute care in years N-1 and N, by pseudonym with the stay's dates.

    Codes are looked up where the tables are read, so only the few diagnoses
    that match a class are joined to their stays. As in
    :func:`~claimspark.plans.readmission.diagnoses_long`, diagnoses of the unit
    that gave the stay's principal diagnosis and placeholder codes don't count.
    """
    years, none = F.col("year").isin(year - 1, year), F.lit(None).cast("int")

    def coded(name: str, *columns: Column | str, order: Column = none) -> DataFrame:
        return tables.get(name).where(years).select(
            *STAY_KEY, F.lit(name).alias("_table"), order.alias("_order"), F.explode(F.array(*columns)).alias("code")
        )

    codes = coded("stays", F.nullif("principal_dx", F.lit("RSSABS")), "related_dx").unionByName(coded("associated_dx", "code"))
    codes = codes.unionByName(coded("unit_stays", "principal_dx", "related_dx", order=F.coalesce("um_order", "rum_order")))
    found = match_prefixes(codes.where(~F.col("code").isin("XXXX", "xxxx")), code_list)
    stays = tables.stays.where(years).join(blocked_facilities(tables.facility_registry), "facility_id", "left_anti").select(
        *STAY_KEY, F.substring("principal_unit", 1, 2).try_cast("int").alias("_principal")
    )
    links = tables.stay_links.where(years).select(
        *STAY_KEY, "patient_id", F.to_date("admitted").alias("start"), F.to_date("discharged").alias("end")
    )
    other_unit = (F.col("_table") != "unit_stays") | ~F.col("_order").eqNullSafe(F.col("_principal"))
    return found.join(stays, STAY_KEY).where(other_unit).join(links, STAY_KEY).select("patient_id", "condition", "start", "end")


def hospital_evidence(
    tables: Tables, crosswalk: DataFrame, code_list: DataFrame, year: int = PERSON_YEAR,
) -> DataFrame:
    """Acute-care diagnoses of years N-1 and N that match a class, by person with stay dates."""
    found = hospital_matches(tables, load_condition_codes(code_list), year)
    return found.join(crosswalk, "patient_id").select("person_id", "condition", "start", "end")


def lookback_window(year: int) -> tuple[dt.date, dt.date]:
    """1 January N-1 and 1 January N."""
    return dt.date(year - 1, 1, 1), dt.date(year, 1, 1)


def lookback_evidence(hospital: DataFrame, ald: DataFrame, year: int = PERSON_YEAR) -> DataFrame:
    """Evidence of the look-back year, each source by its own date rule, tagged with the source."""
    lo, hi = lookback_window(year)
    start, end = F.col("start"), F.col("end")

    def in_window(c: Column) -> Column:
        return P.is_true(c.between(F.lit(lo), F.lit(hi)))

    pmsi = hospital.where(
        start.isNotNull()
        & (in_window(start) | in_window(end) | P.is_true((start < F.lit(lo)) & (end > F.lit(hi))))
    ).select("person_id", "condition", F.lit("PMSI").alias("source"))
    long_term = ald.where(
        start.isNotNull() & (start <= F.lit(dt.date(year - 1, 12, 31))) & (end.isNull() | (end >= F.lit(lo)))
    ).select("person_id", "condition", F.lit("ALD").alias("source"))
    return pmsi.unionByName(long_term).distinct()


def drug_evidence(evidence: DataFrame, crosswalk: DataFrame, year: int = PERSON_YEAR) -> DataFrame:
    """Persons whose dispensings of the look-back year qualify for dementia, pulmonary disease or diabetes."""
    lo, hi = lookback_window(year)
    drugs = (
        evidence.where((F.col("source") == "DRUG") & F.col("start").between(F.lit(lo), F.lit(hi)))
        .join(crosswalk, "patient_id")
    )
    large = P.equals("pack", LARGE_PACK)
    counts = drugs.groupBy("person_id", "condition").agg(
        F.count_distinct("start").alias("dates"),
        F.count_distinct(F.when(large, F.col("start"))).alias("large_dates"),
        F.count_distinct(F.when(~large, F.col("start"))).alias("other_dates"),
    )
    rule = F.lit(False)
    for cond, n in DRUG_MIN_DATES.items():
        rule = rule | ((F.col("condition") == cond) & (F.col("dates") >= n))
    rule = rule | (
        (F.col("condition") == DIABETES)
        & ((F.col("large_dates") >= DIABETES_LARGE_PACK_DATES) | (F.col("other_dates") >= DIABETES_OTHER_PACK_DATES))
    )
    return counts.where(rule).select("person_id", "condition")


def apply_hierarchy(conditions: DataFrame) -> DataFrame:
    """Upgrade diabetes, then let each severe form remove its mild form. Idempotent."""
    sets = conditions.groupBy("person_id").agg(F.collect_set("condition").alias("s"))
    s = F.col("s")
    upgrade = F.array_contains(s, DIABETES) & F.arrays_overlap(
        s, F.array(*[F.lit(c) for c in DIABETES_UPGRADE_WITH])
    )
    s = F.when(upgrade, F.array_union(s, F.array(F.lit(COMPLICATED_DIABETES)))).otherwise(s)
    for severe, mild in HIERARCHY:
        s = F.when(F.array_contains(s, severe), F.array_remove(s, mild)).otherwise(s)
    return sets.select("person_id", F.explode(s).alias("condition"))


def patient_conditions(tables: Tables, year: int = PERSON_YEAR) -> DataFrame:
    """Each person's condition classes for year N, after the diabetes upgrade and the hierarchy.

    Hospital and long-term-illness date rules and the classified evidence do
    not depend on the person, so they are applied per pseudonym and made
    distinct before one join to the crosswalk; only the drug rule, which
    counts dispensing dates per person, maps to persons first.
    """
    crosswalk = patient_crosswalk(tables.beneficiary_versions)
    codes = load_condition_codes(tables.condition_codes)
    lo, hi = lookback_window(year)
    hospital = hospital_matches(tables, codes, year)
    ald = match_prefixes(
        tables.evidence.where(F.col("source") == "ALD").select("patient_id", "code", "start", "end"), codes
    ).select("patient_id", "condition", "start", _sentinel_to_null(F.col("end")).alias("end"))
    dated = lookback_evidence(hospital.withColumnRenamed("patient_id", "person_id"),
                              ald.withColumnRenamed("patient_id", "person_id"), year)
    classified = (
        tables.evidence.where(F.col("source").isin("CCAM", "GHM") & F.col("start").between(F.lit(lo), F.lit(hi)))
        .where(F.col("condition").isNotNull())
        .select(F.col("patient_id").alias("person_id"), "condition")
    )
    by_patient = dated.select("person_id", "condition").unionByName(classified).distinct()
    by_person = by_patient.withColumnRenamed("person_id", "patient_id").join(crosswalk, "patient_id").select(
        "person_id", "condition"
    )
    union = by_person.unionByName(drug_evidence(tables.evidence, crosswalk, year)).distinct()
    return apply_hierarchy(union)


def person_scores(conditions: DataFrame) -> DataFrame:
    """Weighted score and number of classes per person."""
    return conditions.groupBy("person_id").agg(
        F.sum(weight_of(F.col("condition"))).cast("int").alias("score"),
        F.count(F.lit(1)).cast("int").alias("n_conditions"),
    )


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


def _cohort_dx(t: Tables, year: int) -> DataFrame:
    return cohort_diagnoses(t.stays, t.stay_links, t.associated_dx, t.study_cohort, year)


def _cohort_codes(t: Tables, year: int) -> DataFrame:
    return cohort_linked_codes(t.stays, t.stay_links, t.associated_dx, t.study_cohort, year)


def load_condition_codes_job(spark: SparkSession, source: str) -> DataFrame:
    """The cleaned comorbidity code list of an extract folder."""
    return load_condition_codes(Tables(spark, source).condition_codes)


def cohort_diagnoses_job(spark: SparkSession, source: str, year: int = STAY_YEAR) -> DataFrame:
    """Distinct associated diagnoses of the study cohort's validly linked stays of year N."""
    return _cohort_dx(Tables(spark, source), year)


def diagnoses_wide_job(spark: SparkSession, source: str, year: int = STAY_YEAR) -> DataFrame:
    """One row per cohort stay of year N with all its distinct codes, sorted."""
    return diagnoses_wide(_cohort_dx(Tables(spark, source), year))


def diagnosis_condition_match_job(spark: SparkSession, source: str) -> DataFrame:
    """Classes each distinct associated diagnosis code starts with a listed code of."""
    t = Tables(spark, source)
    return match_code_prefixes(distinct_codes(t.associated_dx), load_condition_codes(t.condition_codes))


def diagnosis_condition_exact_job(spark: SparkSession, source: str) -> DataFrame:
    """Classes each distinct associated diagnosis code equals a listed code of."""
    t = Tables(spark, source)
    return match_code_exact(distinct_codes(t.associated_dx), load_condition_codes(t.condition_codes))


def comorbidity_flags_job(spark: SparkSession, source: str, year: int = STAY_YEAR) -> DataFrame:
    """Seventeen class flags per cohort stay of year N."""
    t = Tables(spark, source)
    return comorbidity_flags(stay_classes(_cohort_codes(t, year), t.condition_codes))


def stay_comorbidity_scores_job(
    spark: SparkSession, source: str, year: int = STAY_YEAR, output: str | None = None, exact: bool = False,
    age_as_written: bool = False,
) -> DataFrame:
    """Score every cohort stay of year N and write the scores as that year's partition.

    ``exact`` matches whole codes only; ``age_as_written`` gives ages under 50
    and missing ages 2 points instead of 0.
    """
    t = Tables(spark, source)
    scores = stay_scores(stay_classes(_cohort_codes(t, year), t.condition_codes, exact), age_as_written)
    path = result_path(spark, "stay_comorbidity_scores", source, output)
    stamped = scores.withColumn("score_year", F.lit(year))
    return publish_years(stamped, path, "score_year", [year]).select(*scores.columns)


def patient_crosswalk_job(spark: SparkSession, source: str) -> DataFrame:
    """Distinct (person, pseudonym) links of the beneficiary versions."""
    return patient_crosswalk(Tables(spark, source).beneficiary_versions)


def long_term_evidence_job(spark: SparkSession, source: str) -> DataFrame:
    """Registered long-term illnesses matching a class, by person."""
    t = Tables(spark, source)
    return long_term_evidence(t.evidence, patient_crosswalk(t.beneficiary_versions), t.condition_codes)


def hospital_evidence_job(spark: SparkSession, source: str, year: int = PERSON_YEAR) -> DataFrame:
    """Acute-care diagnoses of years N-1 and N matching a class, by person, with stay dates."""
    t = Tables(spark, source)
    return hospital_evidence(t, patient_crosswalk(t.beneficiary_versions), t.condition_codes, year)


def lookback_evidence_job(spark: SparkSession, source: str, year: int = PERSON_YEAR) -> DataFrame:
    """Hospital and long-term-illness evidence of the look-back year before 1 January N, tagged by source."""
    t = Tables(spark, source)
    crosswalk = patient_crosswalk(t.beneficiary_versions)
    return lookback_evidence(
        hospital_evidence(t, crosswalk, t.condition_codes, year),
        long_term_evidence(t.evidence, crosswalk, t.condition_codes), year,
    )


def drug_evidence_job(spark: SparkSession, source: str, year: int = PERSON_YEAR) -> DataFrame:
    """Persons whose look-back dispensings qualify for dementia, pulmonary disease or diabetes."""
    t = Tables(spark, source)
    return drug_evidence(t.evidence, patient_crosswalk(t.beneficiary_versions), year)


def patient_conditions_job(
    spark: SparkSession, source: str, year: int = PERSON_YEAR, output: str | None = None,
) -> DataFrame:
    """Each person's classes for year N, written as that year's partition."""
    conditions = patient_conditions(Tables(spark, source), year)
    path = result_path(spark, "patient_conditions", source, output)
    stamped = conditions.withColumn("condition_year", F.lit(year))
    return publish_years(stamped, path, "condition_year", [year]).select("person_id", "condition")


def patient_comorbidity_score_job(spark: SparkSession, source: str, year: int = PERSON_YEAR) -> DataFrame:
    """Weighted comorbidity score per person for year N from the multi-source classes."""
    return person_scores(patient_conditions(Tables(spark, source), year))


# ---------------------------------------------------------------------------
# Readmission outcome by comorbidity
# ---------------------------------------------------------------------------

# Score bands: (label, lowest score, highest score or None for no upper bound).
SCORE_BANDS = (("0", 0, 0), ("1-2", 1, 2), ("3-4", 3, 4), ("5+", 5, None))


def score_band(score: Column) -> Column:
    """Score band label: '0', '1-2', '3-4' or '5+'."""
    expr = F.lit(None).cast("string")
    for label, lo, hi in reversed(SCORE_BANDS):
        cond = score >= lo if hi is None else score.between(lo, hi)
        expr = F.when(cond, F.lit(label)).otherwise(expr)
    return expr


def with_score_band(index_rows: DataFrame, t: Tables, year: int) -> DataFrame:
    """Add ``band``, the score band of each stay's associated diagnoses, without age points or hierarchy."""
    codes = t.associated_dx.where(F.col("year") == year).select(*STAY_KEY, "code").join(
        index_rows.select(*STAY_KEY), STAY_KEY, "left_semi"
    )
    classes = match_prefixes(codes, load_condition_codes(t.condition_codes)).select(*STAY_KEY, "condition").distinct()
    scores = classes.groupBy(*STAY_KEY).agg(F.sum(weight_of(F.col("condition"))).alias("score"))
    return index_rows.join(scores, STAY_KEY, "left").withColumn("band", score_band(F.coalesce("score", F.lit(0)))).drop("score")


def readmission_by_comorbidity_job(spark: SparkSession, source: str, year: int = 2019) -> DataFrame:
    """Readmitted share of surgical index patients by comorbidity score band of their index stay.

    The score is the weighted sum of the classes matched by the index stay's
    associated diagnoses, without age points or hierarchy.
    """
    from claimspark.plans.readmission import cohorts

    t = Tables(spark, source)
    index_rows = cohorts(t, year, year).where(F.col("couple").isin(0, 1)).select(*STAY_KEY, "couple")
    banded = with_score_band(index_rows, t, year)
    return banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("patients"), F.count_if(F.col("couple") == 1).alias("readmitted"),
    ).withColumn("rate", (F.col("readmitted") / F.col("patients")).cast("double"))
