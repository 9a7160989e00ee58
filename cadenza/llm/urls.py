"""Allowing or blocking URLs by rules, and by how they read where no rule fits.

Rules name a host, with all its subdomains, and the start of a path.  The URLs
they decide train two character models, one for allowed and one for blocked
addresses.  A model predicts each character from up to ``CONTEXT`` before it:
the counts after a long context are smoothed with the prediction from the
next shorter one, so unseen contexts fall back by themselves.  An address without
a rule is judged by the difference of its two log-likelihoods per
character, against a threshold halfway between both kinds of training address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.tables import table_path

RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
#: Characters that a prediction looks back at, and the weight of the next shorter context.
CONTEXT, SMOOTHING = 4, 2.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host``, in lower case, and ``path``; both are empty without a ``://``."""
    whole = F.coalesce(F.col(url), F.lit(""))
    part = r"(?s)://([^/?#]*)([^?#]*)"
    return df.withColumns({
        "host": F.translate(F.regexp_extract(whole, part, 1), UPPER, LOWER),
        "path": F.regexp_extract(whole, part, 2),
    })


def decided(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of ``rule`` and ``verdict``, or null."""
    cases = [
        F.when(
            ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path)),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*cases)


def _grams(addresses: DataFrame) -> DataFrame:
    """Each character of an address with the ones before it; the start is filled up with line ends."""
    text = F.concat(F.lit("\n" * CONTEXT), "host", "path", F.lit("\n"))
    at = F.explode(F.sequence(F.lit(1), F.length("__text") - CONTEXT))
    return addresses.withColumn("__text", text).withColumn("__at", at).withColumn(
        "gram", F.substring("__text", F.col("__at"), F.lit(CONTEXT + 1))
    ).drop("__text", "__at")


def _differences(grams: DataFrame) -> DataFrame:
    """For each gram, the log-likelihood of its last character if allowed, less that if blocked.

    ``grams`` holds every gram once, with how often it occurs in ``allow`` and ``block``.
    """
    sums = [F.sum(k).alias(k) for k in ("allow", "block")]
    ends = F.explode(F.transform(F.sequence(F.lit(2), F.lit(CONTEXT + 1)), lambda n: F.right("gram", n)))
    parts = grams.withColumn("end", ends).withColumn("context", F.expr("left(end, length(end) - 1)"))
    seen = parts.groupBy("end").agg(*sums)
    contexts = seen.groupBy(F.expr("left(end, length(end) - 1)").alias("context")).agg(*(F.sum(k).alias(f"all_{k}") for k in ("allow", "block")))
    steps = parts.select("gram", "end", "context").join(seen, "end").join(contexts, "context")
    steps = steps.groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct(F.length("end").alias("n"), "allow", "block", "all_allow", "all_block"))).alias("steps")
    )

    def chance(kind: str) -> Column:
        return F.aggregate(
            "steps", F.lit(1 / 128), lambda p, s: (s[kind] + SMOOTHING * p) / (s[f"all_{kind}"] + SMOOTHING)
        )

    return steps.select("gram", (F.ln(chance("allow")) - F.ln(chance("block"))).alias("difference"))


def judge_urls(df: DataFrame, url: str = "url", rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Add ``host, path, rule, verdict`` and ``score`` to each row.

    ``rule`` is null where the models decided.  Without any training address of one kind, or for an
    empty address, the verdict is ``allow``.  Repeated rows get equal verdicts.
    """
    parted = with_parts(df.drop("host", "path", "rule", "verdict", "score"), url).withColumn("__rule", decided(rules))
    addresses = parted.groupBy("host", "path").agg(F.first("__rule.verdict").alias("verdict"), F.count(F.lit(1)).alias("n"))
    known = [F.sum(F.when(F.col("verdict") == k, F.col("n")).otherwise(0)).alias(k) for k in ("allow", "block")]
    differences = _differences(_grams(addresses).groupBy("gram").agg(*known))
    scores = _grams(addresses).join(differences, "gram").groupBy("host", "path").agg(
        F.avg("difference").alias("score"), F.first("verdict").alias("verdict"), F.first("n").alias("n")
    )

    def middle(kind: str) -> Column:
        weight = F.when(F.col("verdict") == kind, F.col("n"))
        return F.sum(F.col("score") * weight) / F.sum(weight)

    threshold = scores.agg(((middle("allow") + middle("block")) / 2).alias("t")).scalar()
    read = F.when((F.col("score") < threshold) & (F.concat("host", "path") != ""), "block").otherwise("allow")
    judged = scores.select("host", "path", "score", read.alias("__read"))
    result = parted.join(judged, ["host", "path"], "left")
    kept = [c for c in parted.columns if c not in ("host", "path", "__rule")]
    return result.select(
        *kept, "host", "path", F.col("__rule.rule").alias("rule"), F.coalesce("__rule.verdict", "__read").alias("verdict"), "score"
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    return judge_urls(spark.read.parquet(table_path(root, "pages")).select("page_id", "url")).drop("url")
