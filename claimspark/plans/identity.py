"""Identity components: pseudonyms linked through any chain of shared person identifiers.

Persons and pseudonyms form a bipartite graph, one edge per beneficiary
version. Its components come from :mod:`claimspark.operators.components`, in a
number of rounds that grows with the logarithm of the longest chain. A
component is named by its smallest person identifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.operators.components import smallest_reachable
from claimspark.sources.tables import Tables


def edges(beneficiaries: DataFrame) -> DataFrame:
    """Distinct (person, pseudonym) edges of the identity graph."""
    return (
        beneficiaries.select("person_id", "patient_id")
        .where(F.col("person_id").isNotNull() & F.col("patient_id").isNotNull())
        .distinct()
    )


def person_labels(graph: DataFrame) -> DataFrame:
    """``(person_id, label)`` where ``label`` is the smallest person of the person's component."""
    # Persons sort before pseudonyms, so a component's smallest node is a person.
    person, patient = F.concat(F.lit("0"), "person_id"), F.concat(F.lit("1"), "patient_id")
    found = smallest_reachable(graph.select(person.alias("a"), patient.alias("b")))
    return found.where(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("person_id"), F.expr("substring(component, 2)").alias("label")
    )


def identity_components(beneficiaries: DataFrame) -> DataFrame:
    """Per pseudonym, its component's smallest person and the component's pseudonym and person counts."""
    graph = edges(beneficiaries)
    labels = person_labels(graph)
    patient_component = graph.join(labels, "person_id").groupBy("patient_id").agg(F.min("label").alias("component"))
    sizes = (
        graph.join(labels, "person_id")
        .groupBy("label")
        .agg(F.count_distinct("patient_id").alias("pseudonyms"), F.count_distinct("person_id").alias("persons"))
        .withColumnRenamed("label", "component")
    )
    return patient_component.join(sizes, "component").select("patient_id", "component", "pseudonyms", "persons")


def identity_components_job(spark: SparkSession, source: str) -> DataFrame:
    """Identity components of the beneficiary versions of an extract folder."""
    return identity_components(Tables(spark, source).beneficiary_versions)
