"""Readmission risk: learn which surgical index stays are followed by a 30-day readmission.

Training rows are all surgical index stays of earlier study years, computed in
one pass; the label is whether a readmission directly followed the stay.
Features use only what is known at discharge: they come from the stay (age, nights,
case-mix category, severity and care type, exit mode), the timeline (stays
before it, days since the previous discharge) and the index stay's comorbidity
score and class count. A logistic regression (distributed L-BFGS in Spark ML)
is fitted on the earlier years and scores the index stays of the last year,
whose labels are held out for evaluation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators.joins import match_prefixes
from claimspark.operators.storage import cut_lineage
from claimspark.plans.comorbidity import load_condition_codes, weight_of
from claimspark.plans.readmission import SURGICAL, timeline, with_pairs
from claimspark.sources.schemas import STAY_KEY
from claimspark.sources.tables import Tables

CATEGORICAL = ["category", "severity", "care_type", "exit_mode"]
NUMERIC = ["age_value", "age_missing", "nights_value", "prior_stays", "gap_value", "gap_missing",
           "comorbidity_score", "comorbidity_classes"]


def index_stay_features(tables: Tables, first: int, last: int) -> DataFrame:
    """One row per surgical index stay of study years ``first..last`` with features and label."""
    paired = with_pairs(timeline(tables, first, last, SURGICAL), SURGICAL.days)
    followed = paired.where("pair_readmission").select(
        "study_year", *(F.col(f"prev_{c}").alias(c) for c in STAY_KEY), F.lit(True).alias("followed")
    )
    index_rows = paired.where("is_index").join(followed, ["study_year", *STAY_KEY], "left")
    codes = tables.associated_dx.where(F.col("year").between(first, last)).select(*STAY_KEY, "code")
    codes = codes.join(index_rows.select(*STAY_KEY).distinct(), STAY_KEY, "left_semi")
    classes = match_prefixes(codes, load_condition_codes(tables.condition_codes)).select(*STAY_KEY, "condition")
    comorbidity = classes.distinct().groupBy(*STAY_KEY).agg(
        F.sum(weight_of(F.col("condition"))).alias("comorbidity_score"),
        F.count(F.lit(1)).alias("comorbidity_classes"),
    )
    return (
        index_rows.join(comorbidity, STAY_KEY, "left")
        .select(
            "study_year", *STAY_KEY, "patient_id",
            F.col("followed").isNotNull().cast("double").alias("label"),
            F.coalesce(F.col("category"), F.lit("none")).alias("category"),
            F.coalesce(F.col("severity"), F.lit("none")).alias("severity"),
            F.coalesce(F.col("care_type"), F.lit("none")).alias("care_type"),
            F.coalesce(F.col("exit_mode"), F.lit("none")).alias("exit_mode"),
            F.coalesce(F.col("age"), F.lit(0)).cast("double").alias("age_value"),
            F.col("age").isNull().cast("double").alias("age_missing"),
            F.coalesce(F.col("nights"), F.lit(0)).cast("double").alias("nights_value"),
            (F.col("seq") - 1).cast("double").alias("prior_stays"),
            F.coalesce(F.col("gap_before"), F.lit(0)).cast("double").alias("gap_value"),
            F.col("gap_before").isNull().cast("double").alias("gap_missing"),
            F.coalesce("comorbidity_score", F.lit(0)).cast("double").alias("comorbidity_score"),
            F.coalesce("comorbidity_classes", F.lit(0)).cast("double").alias("comorbidity_classes"),
        )
    )


def risk_pipeline(categorical=CATEGORICAL, numeric=NUMERIC, reg: float = 0.01) -> Pipeline:
    """Feature encoding and logistic regression as one Spark ML pipeline."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in categorical],
                            outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in categorical] + list(numeric), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit(train: DataFrame, **kwargs) -> PipelineModel:
    """Fit the risk pipeline on labelled index stays."""
    return risk_pipeline(**kwargs).fit(train)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Index stays with their predicted readmission risk."""
    scored = model.transform(rows)
    return scored.withColumn("risk", vector_to_array("probability")[1])


def held_out_auc(scored: DataFrame) -> float:
    """Area under the ROC curve of scored rows with known labels."""
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(scored)


def readmission_risk_model_job(
    spark: SparkSession, source: str, first: int = 2017, last: int = 2023,
) -> DataFrame:
    """Fit on the index stays of ``first..last-1`` and score the index stays of ``last``.

    The feature rows are checkpointed in the shared folder first: the encoders
    and the optimiser pass over them many times, and each pass would otherwise
    recompute the cohorts.
    """
    rows = cut_lineage(index_stay_features(Tables(spark, source), first, last))
    model = fit(rows.where(F.col("study_year") < last))
    return score(model, rows.where(F.col("study_year") == last)).select(
        "study_year", *STAY_KEY, "patient_id", (F.col("label") == 1.0).alias("readmitted"), "risk",
    )
