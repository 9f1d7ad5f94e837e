"""URL filter: listed rules first, then two character models of what the rules accept and reject.

URLs that a rule decides are the training text of two Markov models over
characters. A character is predicted from up to four before it: the longest
context counts as much as it has been seen, and the rest of the weight falls
to the next shorter one (Witten-Bell smoothing). A URL without a rule is judged
by the difference of its two log-likelihoods per character, against a
threshold set on a fold of decided URLs that the models have not seen. The
rules look at host and path, the models read the whole URL.

Everything is DataFrame operations: strings of five characters are counted
once, shorter contexts are sums over those counts, and scoring is a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.blocks import materialize

ORDER = 5  # characters counted together: four of context and the one they predict
START, END = "\x02", "\x03"
CLASSES = ("allow", "block")
CALIBRATION_FOLDS = 5  # one decided URL in five sets the threshold


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and its subdomains where the path starts with the rule's path.

    ``pattern`` is host and path, such as ``example.org/en/``.
    """

    verdict: str
    pattern: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.pattern.partition("/")
        return F.concat(F.lit("."), host).endswith(f".{name}") & path.startswith(slash + rest)


RULES = (
    Rule("allow", "org/"),
    Rule("block", "example.org/es/"),
    Rule("block", "example.org/en/1"),
    Rule("allow", "com/fr/"),
    Rule("block", "com/de/"),
)


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``: the text after the first ``://`` up to a slash, and from there to ``?`` or ``#``.

    ASCII letters of the host are lower-cased. Both are empty without ``://``.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(url, parts, 1), upper, upper.lower())
    return pages.withColumn("host", host).withColumn("path", F.regexp_extract(url, parts, 2))


def with_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the longest fitting ``rule`` and its ``verdict``, null where none fits; equally long ones in text order."""
    rule = verdict = F.lit(None).cast("string")
    for each in sorted(rules, key=lambda r: (-len(r.pattern), r.pattern), reverse=True):
        fits = each.fits(F.col("host"), F.col("path"))
        rule = F.when(fits, each.pattern).otherwise(rule)
        verdict = F.when(fits, each.verdict).otherwise(verdict)
    return pages.withColumn("rule", rule).withColumn("verdict", verdict)


def strings(pages: DataFrame, *keep: str) -> DataFrame:
    """Every string of ``ORDER`` characters of each ``url``, framed by start and end marks."""
    framed = F.concat(F.lit(START * (ORDER - 1)), "url", F.lit(END))
    return pages.select(*keep, framed.alias("_framed")).select(
        *keep, F.explode(F.sequence(F.lit(1), F.length("_framed") - (ORDER - 1))).alias("_at"), "_framed"
    ).select(*keep, F.substring("_framed", F.col("_at"), F.lit(ORDER)).alias("gram"))


def character_model(counts: DataFrame) -> DataFrame:
    """``gram`` and ``ratio``: how much likelier its last character is after the others in accepted URLs (log).

    ``counts`` has every string to score with its number in accepted and in
    rejected URLs, zero for strings that only occur elsewhere.
    """
    sums = [F.sum(name).alias(name) for name in CLASSES]
    level = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):
        level[size] = level[size + 1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(*sums)
    model = None
    for size in range(1, ORDER + 1):
        context = F.expr(f"substring(gram, 1, {size - 1})")
        rows = level[size].withColumn("context", context)
        totals = rows.groupBy("context").agg(
            *(F.sum(name).alias(f"{name}_all") for name in CLASSES),
            *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in CLASSES),
            F.count("*").alias("characters"),
        )
        rows = rows.join(totals, "context")
        if model is None:
            shorter = {name: 1 / F.col("characters") for name in CLASSES}
        else:
            rows = rows.withColumn("suffix", F.expr("substring(gram, 2)")).join(
                model.select(F.col("gram").alias("suffix"), *(F.col(f"p_{n}").alias(f"shorter_{n}") for n in CLASSES)), "suffix"
            )
            shorter = {name: F.col(f"shorter_{name}") for name in CLASSES}
        model = rows.select(
            "gram",
            *(
                # A context seen in neither class falls back to the shorter one whole.
                ((F.col(n) + F.greatest(F.col(f"{n}_kinds"), F.lit(1)) * shorter[n])
                 / (F.col(f"{n}_all") + F.greatest(F.col(f"{n}_kinds"), F.lit(1)))).alias(f"p_{n}")
                for n in CLASSES
            ),
        )
    return model.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Each page's ``host``, ``path``, ``rule`` and ``verdict``, with the ``score`` of URLs that no rule decides.

    A rule's verdict stands. Otherwise URLs scoring at least the threshold are
    allowed, also those without ``://``, which have no host for the rules. Null
    and empty URLs hold nothing to judge and are blocked; if the rules decide
    no URL of one kind, there is nothing to compare with and the rest is
    allowed. Every row is judged by its URL alone, so repeated rows and rows
    without a ``page_id`` are returned like any other.
    """
    ruled = with_rule(with_parts(pages.select("page_id", "url")), rules)
    # Equal URLs get equal scores, so each is scored once.
    urls = materialize(ruled.where("url != ''").groupBy("url", "verdict").agg(F.count("*").alias("rows")), "urls")
    fold = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLDS))
    trains = F.col("verdict").isNotNull() & (fold != 0)
    counts = (
        strings(urls.withColumn("trains", F.when(trains, F.col("verdict"))), "rows", "trains")
        .groupBy("gram")
        .agg(*(F.sum(F.when(F.col("trains") == name, F.col("rows")).otherwise(0)).alias(name) for name in CLASSES))
    )
    model = materialize(character_model(materialize(counts, "url-strings")), "url-model")
    judged = urls.where(F.col("verdict").isNull() | (fold == 0))
    scored = materialize(
        strings(judged, "url", "verdict", "rows").join(model, "gram")
        .groupBy("url", "verdict", "rows").agg(F.avg("ratio").alias("score")),
        "url-scores",
    )
    mean = scored.where(F.col("verdict").isNotNull()).groupBy().agg(
        *(F.avg(F.when(F.col("verdict") == n, F.col("score"))).alias(f"mean_{n}") for n in CLASSES),
        *(F.stddev_pop(F.when(F.col("verdict") == n, F.col("score"))).alias(f"spread_{n}") for n in CLASSES),
    ).first()
    threshold = float("-inf")
    if mean.mean_allow is not None and mean.mean_block is not None:
        # Where a normal curve through either class errs equally often.
        a, b = (spread + 1e-9 for spread in (mean.spread_allow, mean.spread_block))
        threshold = (mean.mean_allow * b + mean.mean_block * a) / (a + b)
    open_urls = scored.where(F.col("verdict").isNull()).select("url", "score")
    verdict = F.when(F.col("verdict").isNotNull(), F.col("verdict")).when(F.col("score") >= threshold, "allow").otherwise("block")
    return ruled.join(open_urls, "url", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for the URL of every row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
