"""Judges URLs by host and path rules, and by a learned model where no rule fits.

The model is a logistic regression on hashed character n-grams of host and path.  Its
small table of labelled URLs comes from the rules themselves: URLs that a rule allows or
blocks are examples for the others.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Verdict, host and path of each rule; a rule also fits all subdomains of its host.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Labelled URLs of each verdict that the model is fitted on, at most.
EXAMPLES = 2000
FEATURES = 1 << 14


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for a null URL or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to a query or fragment; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def url_rule(host: Column, path: Column, rules=RULES) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest fitting rule; null if none fits."""
    found = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_grams(host: Column, path: Column, sizes: tuple[int, ...] = (2, 3, 4)) -> Column:
    """Character n-grams of host and path, each told apart and with its ends marked."""
    return F.flatten(F.array(*[_grams(F.concat(F.lit("^"), text, F.lit("$")), part, n)
                               for part, text in (("h", host), ("p", path)) for n in sizes]))


def _grams(text: Column, part: str, n: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(part), text.substr(i, F.lit(n))))


def judge_urls(pages: DataFrame, url: str = "url", rules=RULES, default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row.

    Repeated and null URLs are judged like any other.  Where the rules leave no labelled
    URLs of both verdicts to learn from, URLs without a rule get the only verdict seen, or
    else ``default``.  Existing columns of the four names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    judged = pages.select(*kept, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = judged.withColumn("_rule", url_rule(F.col("host"), F.col("path"), rules)).select(
        *kept, "host", "path", "_rule.rule", "_rule.verdict")

    labelled = judged.where("verdict is not null").select("host", "path", "verdict").distinct()
    mixed = F.xxhash64("host", "path")
    examples = [labelled.where(F.col("verdict") == v).orderBy(mixed, "host", "path").limit(EXAMPLES)
                for v in ("allow", "block")]
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    grams = url_grams(F.col("host"), F.col("path"))
    train = hashing.transform(examples[0].union(examples[1]).select(
        F.when(F.col("verdict") == "block", 1.0).otherwise(0.0).alias("label"),
        grams.alias("_grams"))).cache()
    verdicts = {r.label for r in train.select("label").distinct().collect()}
    if len(verdicts) < 2:
        only = {0.0: "allow", 1.0: "block"}[verdicts.pop()] if verdicts else default
        train.unpersist()
        return judged.withColumn("verdict", F.coalesce("verdict", F.lit(only)))
    model = LogisticRegression(featuresCol="_features", predictionCol="_block",
                               regParam=0.01, maxIter=25).fit(train)
    train.unpersist()
    scored = model.transform(hashing.transform(judged.withColumn("_grams", grams)))
    learned = F.when(F.col("_block") == 1.0, "block").otherwise("allow")
    return scored.select(*kept, "host", "path", "rule",
                         F.coalesce("verdict", learned).alias("verdict"))
