"""Day-surgery performance index of facilities.

Per year, each facility is ranked on three things: its same-day surgical
volume, its organisation index (observed over expected same-day procedures,
given each procedure's national same-day rate) and its same-day volume of
innovative procedures (rarely done same-day nationally yet common). The three
percentile groups are combined into one score.

Plan shape: one scan over all years; surgical stays are found with a
stay-key semi-join to links and an aggregate over unit passages; procedures
join on the stay key and are counted in one aggregation by
``(year, facility, procedure)`` with conditional counts, which Spark combines
map-side, so the busiest facility never lands whole in one task. Everything
after that aggregate has at most one row per facility and procedure and year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions import predicates as P
from claimspark.functions.ranks import percentile_group
from claimspark.operators.joins import broadcast_bounded
from claimspark.operators.published import publish_years
from claimspark.operators.storage import cut_lineage, result_path
from claimspark.sources.schemas import STAY_KEY
from claimspark.sources.tables import Tables

INNOVATIVE_MAX_RATE = 0.2
INNOVATIVE_MIN_VOLUME = 10
SCORE_WEIGHTS = (0.5, 0.3, 0.2)
IO_DECIMALS = 9


def join_facility(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on (year, facility) where a NULL facility is a group of its own and matches itself."""
    r = right.withColumnRenamed("year", "_r_year").withColumnRenamed("facility", "_r_facility")
    cond = (left["year"] == r["_r_year"]) & left["facility"].eqNullSafe(r["_r_facility"])
    return left.join(r, cond, how).drop("_r_year", "_r_facility")


def _years(df: DataFrame, years: Sequence[int] | None) -> DataFrame:
    return df if years is None else df.where(F.col("year").isin(list(years)))


def surgical_stays(
    stays: DataFrame, links: DataFrame, units: DataFrame, registry: DataFrame,
    years: Sequence[int] | None = None, surgical_as_written: bool = False, carry: Sequence[str] = (),
) -> DataFrame:
    """Surgical stays at registered facilities, with their reporting site and same-day flag.

    ``carry`` names further columns of the stays and their links to keep.

    ``surgical_as_written`` applies the original surgical test (a 'C' anywhere
    in the group) instead of care type 'C' in character 3.
    """
    blocked = broadcast_bounded(registry.where(F.col("reports_twice")).select("facility_id").distinct())
    registered = broadcast_bounded(registry.select("year", "facility_id").distinct())
    st = (
        _years(stays, years).where(P.is_surgical("ghm", surgical_as_written))
        .join(registered, ["year", "facility_id"], "left_semi")
        .select(*STAY_KEY, *(c for c in carry if c in stays.columns))
    )
    linked = [c for c in carry if c not in stays.columns and c not in ("admitted", "discharged")]
    ln = _years(links, years).select(*STAY_KEY, "admitted", "discharged", *linked)
    order = F.coalesce("um_order", "rum_order")
    first_site = (
        _years(units, years)
        .join(blocked.withColumnRenamed("facility_id", "site_id"), "site_id", "left_anti")
        .groupBy(*STAY_KEY)
        .agg(F.min(F.struct(order.isNull(), order, F.col("site_id").isNull(), F.col("site_id"))).alias("_first"))
        .select(*STAY_KEY, F.col("_first.site_id").alias("site_id"))
    )
    in_blocklist = blocked.withColumn("_blocked", F.lit(True))
    return (
        st.join(ln, STAY_KEY)
        .join(first_site, STAY_KEY)
        .join(in_blocklist, "facility_id", "left")
        .select(
            *STAY_KEY, "site_id",
            F.when(F.col("_blocked"), F.col("site_id")).otherwise(F.col("facility_id")).alias("facility"),
            P.is_true(F.col("admitted") == F.col("discharged")).alias("same_day"), *carry,
        )
    )


def surgical_passages(surgery: DataFrame, units: DataFrame, registry: DataFrame, years: Sequence[int] | None = None) -> DataFrame:
    """Surgical stays once for each passage through a unit, with the facility that the passage is reported under.

    Passages at sites of facilities that report twice are left out, so a stay
    counts as often as it has other passages.
    """
    blocked = broadcast_bounded(registry.where(F.col("reports_twice")).select("facility_id", F.lit(True).alias("_blocked")).distinct())
    sites = _years(units, years).join(blocked.withColumnRenamed("facility_id", "site_id"), "site_id", "left_anti").select(*STAY_KEY, "site_id")
    facility = F.when(F.col("_blocked"), F.col("site_id")).otherwise(F.col("facility_id"))
    return (
        surgery.select(*STAY_KEY, "same_day").join(sites, STAY_KEY).join(blocked, "facility_id", "left")
        .select(*STAY_KEY, facility.alias("facility"), "same_day")
    )


def facility_volumes(surgery: DataFrame) -> DataFrame:
    """``t_f`` surgical stays and ``d_f`` same-day surgical stays per year and facility."""
    return surgery.groupBy("year", "facility").agg(
        F.count(F.lit(1)).alias("t_f"), F.count_if("same_day").alias("d_f"),
    )


def facility_procedure_volumes(surgery: DataFrame, acts: DataFrame) -> DataFrame:
    """``t_fa`` procedure rows of surgical stays and ``d_fa`` those of same-day stays."""
    return (
        surgery.join(acts.select(*STAY_KEY, "procedure").where(F.col("procedure").isNotNull()), STAY_KEY)
        .groupBy("year", "facility", "procedure")
        .agg(F.count(F.lit(1)).alias("t_fa"), F.count_if("same_day").alias("d_fa"))
    )


def national_procedure_volumes(fpv: DataFrame) -> DataFrame:
    """National surgical and same-day rows per year and procedure."""
    return fpv.groupBy("year", "procedure").agg(
        F.sum("t_fa").alias("t_a"), F.sum("d_fa").alias("d_a"),
    )


def national_day_rate(npv: DataFrame) -> DataFrame:
    """National same-day share of each procedure; procedures never done same-day have no row."""
    return npv.where(F.col("d_a") > 0).withColumn("rate_a", (F.col("d_a") / F.col("t_a")).cast("double"))


def procedure_organisation_index(fpv: DataFrame, rates: DataFrame) -> DataFrame:
    """Observed over expected same-day rows per facility and procedure."""
    return (
        fpv.where(F.col("d_fa") > 0)
        .join(rates.select("year", "procedure", "rate_a"), ["year", "procedure"])
        .select(
            "year", "facility", "procedure", "d_fa", "t_fa",
            (F.col("d_fa") / (F.col("t_fa") * F.col("rate_a"))).cast("double").alias("io_fa"),
        )
    )


def facility_organisation_index(poi: DataFrame, volumes: DataFrame) -> DataFrame:
    """Procedure indices weighted by same-day rows, over the facility's surgical stays."""
    weighted = poi.groupBy("year", "facility").agg(F.sum(F.col("io_fa") * F.col("d_fa")).alias("_w"))
    return (
        join_facility(weighted, volumes.select("year", "facility", "t_f"), "left")
        .select("year", "facility", F.when(F.col("t_f") != 0, F.col("_w") / F.col("t_f")).cast("double").alias("io_f"))
    )


def innovative_procedures(rates: DataFrame, max_rate: float = INNOVATIVE_MAX_RATE,
                          min_volume: int = INNOVATIVE_MIN_VOLUME) -> DataFrame:
    """Procedures rarely done same-day nationally (rate below ``max_rate``) yet done over ``min_volume`` times."""
    return rates.select(
        "year", "procedure",
        (F.col("rate_a") < max_rate).alias("low_rate"),
        (F.col("t_a") > min_volume).alias("enough_volume"),
    ).withColumn("innovative", F.col("low_rate") & F.col("enough_volume"))


def innovative_volume(foi: DataFrame, poi: DataFrame, flags: DataFrame) -> DataFrame:
    """Same-day rows of innovative procedures per facility; 0 when there are none."""
    inno = (
        poi.join(flags.where("innovative").select("year", "procedure"), ["year", "procedure"], "left_semi")
        .groupBy("year", "facility").agg(F.sum("d_fa").alias("_inno"))
    )
    return join_facility(foi.select("year", "facility"), inno, "left").select(
        "year", "facility", F.coalesce("_inno", F.lit(0)).cast("long").alias("inno_f"),
    )


def ranks(volumes: DataFrame, foi: DataFrame, inno: DataFrame) -> DataFrame:
    """Percentile groups 0-99 per year: same-day volume and index ascending, innovative volume descending."""
    base = join_facility(join_facility(foi, volumes.select("year", "facility", "t_f", "d_f"), "left"), inno, "left")
    base = base.withColumn("io_rounded", F.round("io_f", IO_DECIMALS))
    return base.select(
        "year", "facility", "t_f", "d_f", "io_f", "inno_f",
        percentile_group("d_f", ["year"]).alias("rank_ambu"),
        percentile_group("io_rounded", ["year"]).alias("rank_io"),
        percentile_group("inno_f", ["year"], descending=True).alias("rank_inno"),
    )


def score(ranked: DataFrame, weights: tuple[float, float, float] = SCORE_WEIGHTS) -> DataFrame:
    """Day-surgery score per facility and year: weighted sum of the three percentile groups."""
    a, b, c = weights
    value = (F.lit(a) * F.col("rank_ambu") + F.lit(b) * F.col("rank_io") + F.lit(c) * F.col("rank_inno"))
    return ranked.select(
        "year", "facility",
        F.col("t_f").alias("volume_surgery"), F.col("d_f").alias("volume_ambu"), F.col("io_f").alias("io"),
        F.col("inno_f").alias("volume_inno"), "rank_ambu", F.col("rank_io"), "rank_inno",
        value.cast("double").alias("score"),
    )


def facility_indices(volumes: DataFrame, fpv: DataFrame, max_rate: float = INNOVATIVE_MAX_RATE,
                     min_volume: int = INNOVATIVE_MIN_VOLUME, volume_of: str = "t_a") -> DataFrame:
    """Per facility and year: ``t_f``, ``d_f``, organisation index ``io_f`` and innovative volume ``inno_f``.

    National totals per procedure are window sums over the facility-procedure
    rows, so each row carries its procedure's rate; the organisation index and
    innovative volume of a facility are then one aggregation of those rows.
    Equal to chaining the step functions above, with fewer shuffles.
    ``volume_of="d_a"`` tests the same-day count instead of the total against
    ``min_volume``.
    """
    national = Window.partitionBy("year", "procedure")
    rows = fpv.withColumns({"t_a": F.sum("t_fa").over(national), "d_a": F.sum("d_fa").over(national)})
    rate = (F.col("d_a") / F.col("t_a")).cast("double")
    counted = (F.col("d_fa") > 0) & (F.col("d_a") > 0)
    io_fa = (F.col("d_fa") / (F.col("t_fa") * rate)).cast("double")
    innovative = (rate < max_rate) & (F.col(volume_of) > min_volume)
    per_facility = (
        rows.where(counted)
        .groupBy("year", "facility")
        .agg(
            F.sum(io_fa * F.col("d_fa")).alias("_w"),
            F.sum(F.when(innovative, F.col("d_fa")).otherwise(0)).alias("inno_f"),
        )
    )
    base = join_facility(per_facility, volumes.select("year", "facility", "t_f", "d_f"), "left")
    return base.select(
        "year", "facility", "t_f", "d_f",
        F.when(F.col("t_f") != 0, F.col("_w") / F.col("t_f")).cast("double").alias("io_f"),
        F.col("inno_f").cast("long").alias("inno_f"),
    )


def fused_ranks(volumes: DataFrame, fpv: DataFrame, max_rate: float = INNOVATIVE_MAX_RATE,
                min_volume: int = INNOVATIVE_MIN_VOLUME, volume_of: str = "t_a",
                innovation_descending: bool = True) -> DataFrame:
    """The ranked facilities of ``ranks``, from ``facility_indices``.

    ``innovation_descending=False`` ranks larger innovative volumes higher
    instead of lower.
    """
    return ranked_facilities(facility_indices(volumes, fpv, max_rate, min_volume, volume_of), innovation_descending)


def ranked_facilities(base: DataFrame, innovation_descending: bool = True) -> DataFrame:
    """Facilities with the percentile groups of their three figures within each year."""
    base = base.withColumn("io_rounded", F.round("io_f", IO_DECIMALS))
    return base.select(
        "year", "facility", "t_f", "d_f", "io_f", "inno_f",
        percentile_group("d_f", ["year"]).alias("rank_ambu"),
        percentile_group("io_rounded", ["year"]).alias("rank_io"),
        percentile_group("inno_f", ["year"], descending=innovation_descending).alias("rank_inno"),
    )


class DaySurgery:
    """The chain of day-surgery frames for one extract folder and year range."""

    def __init__(self, spark: SparkSession, source: str, years: Sequence[int] | None = None):
        t = Tables(spark, source)
        self.surgery = surgical_stays(t.stays, t.stay_links, t.unit_stays, t.facility_registry, years)
        self.acts = _years(t.medical_acts, years)
        self.volumes = facility_volumes(self.surgery)
        self.fpv = facility_procedure_volumes(self.surgery, self.acts)
        self.derive(self.volumes, self.fpv)

    def materialize(self) -> None:
        """Compute the surgical stays once, for all that follows."""
        self.surgery = cut_lineage(self.surgery)
        self.derive(facility_volumes(self.surgery), facility_procedure_volumes(self.surgery, self.acts))

    def derive(self, volumes: DataFrame, fpv: DataFrame) -> None:
        self.volumes, self.fpv = volumes, fpv
        self.npv = national_procedure_volumes(fpv)
        self.rates = national_day_rate(self.npv)
        self.poi = procedure_organisation_index(fpv, self.rates)
        self.foi = facility_organisation_index(self.poi, volumes)
        self.flags = innovative_procedures(self.rates)
        self.inno = innovative_volume(self.foi, self.poi, self.flags)
        self.ranked = ranks(volumes, self.foi, self.inno)


def surgical_stays_job(spark, source, years=None):
    """Surgical stays of each year at registered facilities, with reporting site and same-day flag."""
    return DaySurgery(spark, source, years).surgery


def facility_volumes_job(spark, source, years=None):
    """Surgical and same-day surgical stays per year and facility."""
    return DaySurgery(spark, source, years).volumes


def facility_procedure_volumes_job(spark, source, years=None):
    """Surgical and same-day procedure rows per year, facility and procedure."""
    return DaySurgery(spark, source, years).fpv


def national_procedure_volumes_job(spark, source, years=None):
    """National surgical and same-day procedure rows per year and procedure."""
    return DaySurgery(spark, source, years).npv


def national_day_rate_job(spark, source, years=None):
    """National same-day share of each procedure per year."""
    return DaySurgery(spark, source, years).rates


def procedure_organisation_index_job(spark, source, years=None):
    """Observed over expected same-day rows per facility and procedure."""
    return DaySurgery(spark, source, years).poi


def facility_organisation_index_job(spark, source, years=None):
    """Organisation index per facility and year."""
    chain = DaySurgery(spark, source, years)
    return facility_indices(chain.volumes, chain.fpv).select("year", "facility", "io_f")


def innovative_procedures_job(spark, source, years=None):
    """Per year, procedures rarely done same-day nationally yet done more than ten times."""
    return DaySurgery(spark, source, years).flags


def innovative_volume_job(spark, source, years=None):
    """Same-day rows of innovative procedures per facility and year."""
    chain = DaySurgery(spark, source, years)
    return facility_indices(chain.volumes, chain.fpv).select("year", "facility", "inno_f")


def day_surgery_ranks_job(spark, source, years=None):
    """Percentile groups of same-day volume, organisation index and innovative volume per year."""
    chain = DaySurgery(spark, source, years)
    return fused_ranks(chain.volumes, chain.fpv).select("year", "facility", "rank_ambu", "rank_io", "rank_inno")


def day_surgery_index_job(
    spark: SparkSession, source: str, years: Sequence[int] | None = None, output: str | None = None,
    volume_of: str = "t_a", innovation_descending: bool = True,
) -> DataFrame:
    """Write the yearly volume tables and the score, partitioned by year, and return the score.

    The two volume tables are written first and everything after them is read
    back from the written tables, so the large aggregate is computed once and
    later steps restart from it. A rerun of some years overwrites only those
    years' partitions.
    """
    root = result_path(spark, "day_surgery", source, output)
    chain = DaySurgery(spark, source, years)
    if years is None:
        # The years of the extract: a handful of values, bounded by the time span.
        years = sorted(r.year for r in Tables(spark, source).stays.select("year").distinct().collect())
    chain.materialize()
    volumes = publish_years(chain.volumes, f"{root}/facility_volumes", "year", years)
    fpv = publish_years(chain.fpv, f"{root}/facility_procedure_volumes", "year", years)
    volumes = volumes.select("year", "facility", "t_f", "d_f")
    fpv = fpv.select("year", "facility", "procedure", "t_fa", "d_fa")
    scored = score(fused_ranks(volumes, fpv, volume_of=volume_of, innovation_descending=innovation_descending))
    return publish_years(scored, f"{root}/score", "year", years)


def day_surgery_index_by_passage_job(spark: SparkSession, source: str, years: Sequence[int] | None = None) -> DataFrame:
    """The day-surgery score with stays counted once per unit passage and volumes summed over procedures.

    Older published figures were counted this way; this reproduces them. The
    volumes are the passages, times the number of procedures that the facility
    does as same-day surgery, and same-day volume is ranked on that figure.
    """
    t = Tables(spark, source)
    surgery = surgical_stays(t.stays, t.stay_links, t.unit_stays, t.facility_registry, years)
    passages = cut_lineage(surgical_passages(surgery, t.unit_stays, t.facility_registry, years))
    fpv = cut_lineage(facility_procedure_volumes(passages, _years(t.medical_acts, years)))
    procedures = fpv.where(F.col("d_fa") > 0).groupBy("year", "facility").agg(F.count(F.lit(1)).alias("_procedures"))
    base = join_facility(facility_indices(facility_volumes(passages), fpv), procedures)
    base = base.withColumns({"t_f": F.col("t_f") * F.col("_procedures"), "d_f": F.col("d_f") * F.col("_procedures")})
    return score(ranked_facilities(base))
