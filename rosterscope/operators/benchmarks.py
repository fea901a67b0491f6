"""Score quartiles of any group of leagues, from one small summary per league-season and role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterscope.config import SCOPE

# Size of a summary's sketch: ranks are off by about 0.3% of all scores at most (99% of cases).
# Summaries of fewer scores than this hold all of them.
SKETCH_SIZE = 1000
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summarise_scores(scored: DataFrame) -> DataFrame:
    """One row per league-season and role: the number of scores and a sketch of them.

    Rows without a role or a score do not count.
    """
    return (scored.where(F.col("role").isNotNull() & F.col("score").isNotNull()).groupBy(*SCOPE, "role")
            .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch")))


def season_benchmarks(summaries: DataFrame) -> DataFrame:
    """Leagues, scores and score quartiles per season and role over the given summaries."""
    merged = summaries.groupBy("season", "role").agg(
        F.count_distinct("league_id").alias("n_leagues"), F.sum("n").alias("n"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("season", "role", "n_leagues", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(q) for q, p in QUARTILES.items()])
