"""Approximate statistics for dashboards over very many leagues.

Each one replaces a sort or an exact distinct count with a mergeable sketch that Spark
aggregates partially on every task, so the cost stays one pass with a small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterscope.config import SCOPE
from rosterscope.functions import is_blank

QUARTILES = (0.25, 0.5, 0.75)
SKETCH_ACCURACY = 10000
RANK_CUTS = 400


def score_quantiles(scored: DataFrame, scope=SCOPE, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Quartiles of non-null scores per (scope, role) from a quantile sketch.

    ``percentile_approx`` returns data values whose rank is off by at most
    ``n / accuracy``; ``n`` is exact.
    """
    rows = scored.where(F.col("role").isNotNull() & F.col("score").isNotNull())
    q = F.percentile_approx("score", list(QUARTILES), accuracy)
    return (rows.groupBy(*scope, "role")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*scope, "role", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def distinct_names(quotes: DataFrame, by=("season",), rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-null names per group, with exact row counts."""
    return quotes.groupBy(*by).agg(
        F.approx_count_distinct("name", rsd).alias("approx_names"),
        F.count(F.lit(1)).alias("n_rows"))


def approx_pct_ranks(df: DataFrame, columns: dict, by=SCOPE, cuts: int = RANK_CUTS,
                     accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Average-rank percentiles from per-group quantile sketches, within ``2 / cuts``.

    With cut points ``c_i`` at fractions ``i / cuts``, the number of cuts at or below a
    value is ``floor(cuts * F(v))`` and strictly below is ``floor(cuts * G(v))``, where F
    and G are the shares of values at or below and strictly below v.  Their mean over
    ``cuts``, plus ``1 / 2n``, is the average rank up to ``1 / cuts`` plus the sketch's
    rank error.  The result is monotone in v, equal for equal inputs, and clamped to
    ``(0, 1]``; a null input stays null.
    """
    by = list(by)
    fracs = [i / cuts for i in range(1, cuts + 1)]
    sketches = df.groupBy(*by).agg(*[
        F.struct(F.percentile_approx(F.col(src).cast("double"), fracs, accuracy).alias("c"),
                 F.count(src).alias("n")).alias(f"_s_{out}")
        for out, src in columns.items()])
    out = df.join(sketches, on=by, how="left")
    for name, src in columns.items():
        v = F.col(src).cast("double")
        sk = f"_s_{name}"
        lt = F.size(F.filter(F.col(f"{sk}.c"), lambda c: c < v))
        le = F.size(F.filter(F.col(f"{sk}.c"), lambda c: c <= v))
        est = (lt + le) / F.lit(2.0 * cuts) + F.lit(0.5) / F.col(f"{sk}.n")
        out = out.withColumn(name, F.when(v.isNotNull(), F.least(est, F.lit(1.0))))
    return out.drop(*[f"_s_{name}" for name in columns])


def heavy_names(legs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Names holding at least ``min_share`` of all non-blank trade legs.

    Counts are exact: partial aggregation collapses every task's legs to one row per
    name before the shuffle, so even a name in a third of all rows costs one row per
    task.  The total is a scalar subquery over the same rows.
    """
    named = legs.where(~is_blank("name"))
    total = named.select(F.count(F.lit(1))).scalar()
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("est_rows"))
    return (counts.withColumn("est_share", F.col("est_rows") / total)
            .where(F.col("est_share") >= F.lit(min_share)))
