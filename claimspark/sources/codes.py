"""Code lists kept as delimited text: one ``class<sep>code`` pair per line.

The list is read with a declared schema; lines that do not parse (comments,
headers, blank lines) give a NULL class or code and are dropped. The result
has the columns of the ``condition_codes`` table, so it can be cleaned with
``claimspark.plans.comorbidity.load_condition_codes`` like the Parquet list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CODE_LIST_SEPARATOR = "£"


def read_code_list(spark: SparkSession, path: str, sep: str = CODE_LIST_SEPARATOR) -> DataFrame:
    """``(condition, code)`` pairs of a delimited text code list."""
    return (
        spark.read.schema("condition int, code string")
        .option("sep", sep)
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .csv(path)
        .where(F.col("condition").isNotNull() & F.col("code").isNotNull())
    )
