"""Join helpers: size-checked broadcasts and code-prefix lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side shipped whole to every task; beyond it the join shuffles.
BROADCAST_MAX_ROWS = 2_000_000


# Outcome of size checks already made in this process, by plan and input files.
_CHECKED: dict[tuple, bool] = {}


def broadcast_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after checking that ``df`` has at most ``max_rows`` rows.

    Reference tables (code lists, facility registries, bed declarations) are
    small, but their size is checked rather than assumed: when the check fails
    the frame is returned unhinted and Spark plans a shuffle join instead. The
    check runs once per plan and set of input files; a rewritten input has new
    files and is checked again.
    """
    key = (df.semanticHash(), tuple(sorted(df.inputFiles())), max_rows)
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _CHECKED[key] else df


def prefixes(df: DataFrame, code_col: str = "code", prefix_col: str = "prefix") -> DataFrame:
    """Each row once per leading substring of its code (rows with a NULL code produce nothing)."""
    return (
        df.where(F.col(code_col).isNotNull())
        .withColumn("_len", F.explode(F.sequence(F.lit(1), F.length(code_col))))
        .withColumn(prefix_col, F.substring(code_col, 1, F.col("_len")))
        .drop("_len")
    )


def prefix_free(code_list: DataFrame) -> DataFrame:
    """Drop listed codes that extend a shorter code of the same class.

    After this, a diagnosis code starts with at most one listed code of each
    class, so a prefix join yields one row per (diagnosis row, class). Runs on
    the code list alone, which is small.
    """
    listed = code_list.select("condition", "code").distinct()
    proper = (
        # A code of one character has no shorter one; a sequence down from 1 to 0 would list it as its own.
        listed.where(F.length("code") > 1)
        .withColumn("_len", F.explode(F.sequence(F.lit(1), F.length("code") - 1)))
        .select("condition", "code", F.substring("code", 1, F.col("_len")).alias("_prefix"))
    )
    shadowed = proper.join(
        listed.select("condition", F.col("code").alias("_prefix")), ["condition", "_prefix"], "left_semi"
    ).select("condition", "code")
    return listed.join(shadowed, ["condition", "code"], "left_anti")


def match_prefixes(df: DataFrame, code_list: DataFrame, code_col: str = "code", how: str = "inner") -> DataFrame:
    """Rows of ``df`` with ``condition`` added, once per class whose listed code starts its code.

    With ``how="left"`` every prefix of an unmatched code is kept with a NULL
    class, which suits a later ``collect_set`` (NULLs are ignored).

    A prefix match ``code LIKE listed || '%'`` is not an equi-join, so Spark
    would plan a nested loop. Each row is instead exploded into the prefixes of
    its code inside the scan stage and joined on equality with the
    size-checked, broadcast code list: no shuffle of the (large) rows, and no
    skew from frequent codes.
    """
    listed = broadcast_bounded(prefix_free(code_list).select(F.col("code").alias("_prefix"), "condition"))
    return prefixes(df, code_col, "_prefix").join(listed, "_prefix", how).drop("_prefix")


def match_exact(df: DataFrame, code_list: DataFrame, code_col: str = "code", how: str = "inner") -> DataFrame:
    """Rows of ``df`` with ``condition`` added, once per class listing exactly its code."""
    listed = broadcast_bounded(code_list.select(F.col("code").alias(code_col), "condition").distinct())
    return df.join(listed, code_col, how)


def match_code_prefixes(codes: DataFrame, code_list: DataFrame, code_col: str = "code") -> DataFrame:
    """Distinct ``(code, condition)`` where ``code`` starts with a listed code of ``condition``."""
    distinct = codes.select(code_col).where(F.col(code_col).isNotNull()).distinct()
    return match_prefixes(distinct, code_list, code_col).select(code_col, "condition")


def match_code_exact(codes: DataFrame, code_list: DataFrame, code_col: str = "code") -> DataFrame:
    """Distinct ``(code, condition)`` where ``code`` equals a listed code."""
    distinct = codes.select(code_col).where(F.col(code_col).isNotNull()).distinct()
    return match_exact(distinct, code_list, code_col).select(code_col, "condition")
