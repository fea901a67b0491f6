"""Reports over a scored table: leaderboards, recommendations and per-role statistics.

Every report reads the unfiltered scored table unless it says otherwise, and groups
by scope first.  Ordering ties go to the earlier price-list row, then the earlier
statistics row, so results never depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterscope.config import (
    COMPARABILITY_TOLERANCE,
    LEADERBOARD_SIZE,
    SCOPE,
    UNDERVALUED_SIZE,
)
from rosterscope.functions import round_half_even, safe_ratio
from rosterscope.operators.ranking import ordered_positions, top_k_per_group, value_rank_lookup



def row_order():
    """Tie-break of every ordered report: earlier price-list row, then statistics row."""
    return [F.col("quote_row_ord").asc(), F.col("stat_row_ord").asc()]


def filter_players(scored: DataFrame, roles=None, teams=None, min_appearances: int = 0) -> DataFrame:
    """Keep rows with role in ``roles``, team in ``teams`` and enough appearances.

    ``None`` keeps every row (nulls included) and an empty list keeps none.  Null
    appearances never pass.  Apply after scoring so ranks are never recomputed.
    """
    cond = F.col("appearances") >= F.lit(int(min_appearances))
    if roles is not None:
        cond = cond & (F.col("role").isin(*roles) if roles else F.lit(False))
    if teams is not None:
        cond = cond & (F.col("team").isin(*teams) if teams else F.lit(False))
    return scored.where(cond)


def leaderboard(scored: DataFrame, k: int = LEADERBOARD_SIZE, scope=SCOPE,
                roles=None, teams=None, min_appearances: int = 0) -> DataFrame:
    """Top ``k`` rows per scope by unrounded score (nulls last), numbered 1..n.

    Score is then rounded to 2 places and continuity to 3, halves to even.
    """
    rows = filter_players(scored, roles, teams, min_appearances) if (
        roles is not None or teams is not None or min_appearances) else scored
    top = top_k_per_group(rows, scope, [F.col("score").desc_nulls_last(), *row_order()], k)
    return top.select(
        *scope, F.col("position").cast("int").alias("position"), "name", "role", "team",
        round_half_even("score", 2).alias("score"), "market_value", "fantasy_avg", "quote",
        "appearances", round_half_even("continuity", 3).alias("continuity"))


def with_value_ratio(scored: DataFrame) -> DataFrame:
    """``score / market_value``; +Infinity at price 0 with a positive score, null for 0/0."""
    return scored.withColumn("value_ratio", safe_ratio("score", "market_value"))


def undervalued(scored: DataFrame, k: int = UNDERVALUED_SIZE, scope=SCOPE) -> DataFrame:
    """Top ``k`` rows per scope by value ratio (+Infinity first, nulls last)."""
    rated = with_value_ratio(scored)
    top = top_k_per_group(rated, scope, [F.col("value_ratio").desc_nulls_last(), *row_order()], k)
    return top.select(
        *scope, F.col("position").cast("int").alias("position"), "name", "role", "team",
        round_half_even("score", 2).alias("score"), "market_value",
        round_half_even("value_ratio", 3).alias("value_ratio"))


def player_directory(scored: DataFrame, scope=SCOPE) -> DataFrame:
    """Every row's name per scope in code-point order, nulls last, duplicates kept."""
    return ordered_positions(scored.select(*scope, "name"), scope, "name").select(
        *scope, "position", "name")


def filter_domains(scored: DataFrame, scope=SCOPE) -> DataFrame:
    """Distinct roles, distinct clubs and the highest appearance count per scope."""
    return scored.groupBy(*scope).agg(
        F.sort_array(F.collect_set("role")).alias("roles"),
        F.sort_array(F.collect_set("team")).alias("teams"),
        F.max("appearances").alias("max_appearances"))


def role_summary(scored: DataFrame, scope=SCOPE) -> DataFrame:
    """Mean, lowest and highest score per role, to 1 place."""
    return (scored.where(F.col("role").isNotNull())
            .groupBy(*scope, "role")
            .agg(round_half_even(F.avg("score"), 1).alias("mean_score"),
                 round_half_even(F.min("score"), 1).alias("min_score"),
                 round_half_even(F.max("score"), 1).alias("max_score")))


def best_row_name(order_score: str = "score"):
    """Name on the row with the highest non-null score; ties to the earliest rows."""
    s = F.col(order_score)
    key = F.when(s.isNotNull(), F.struct(-s, F.col("quote_row_ord"), F.col("stat_row_ord")))
    return F.min_by(F.col("name"), key)


def league_summary(scored: DataFrame, scope=SCOPE) -> DataFrame:
    """Headline statistics per scope, in one aggregation pass."""
    return scored.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("n_rows"),
        round_half_even(F.avg("score"), 2).alias("mean_score"),
        round_half_even(F.max("score"), 2).alias("max_score"),
        round_half_even(F.min("score"), 2).alias("min_score"),
        best_row_name().alias("best_name"),
        F.count_distinct("team").alias("n_teams"),
        F.count_if(F.col("role").eqNullSafe(F.lit("Por"))).alias("keepers"),
        F.count_if(~F.col("role").eqNullSafe(F.lit("Por"))).alias("outfield"))


def role_stats(scored: DataFrame, scope=SCOPE) -> DataFrame:
    """Per role: score count, mean, sample deviation, extremes, mean value and rating."""
    return (scored.where(F.col("role").isNotNull())
            .groupBy(*scope, "role")
            .agg(F.count("score").alias("n_scores"),
                 round_half_even(F.avg("score"), 2).alias("mean_score"),
                 round_half_even(F.stddev_samp("score"), 2).alias("std_score"),
                 round_half_even(F.min("score"), 2).alias("min_score"),
                 round_half_even(F.max("score"), 2).alias("max_score"),
                 round_half_even(F.avg("market_value"), 2).alias("mean_value"),
                 round_half_even(F.avg("fantasy_avg"), 2).alias("mean_avg")))


def _role_ranges_raw(scored: DataFrame, scope=SCOPE) -> DataFrame:
    return (scored.where(F.col("role").isNotNull())
            .groupBy(*scope, "role")
            .agg(F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                 F.avg("score").alias("mean_score"))
            .withColumn("score_range", F.col("max_score") - F.col("min_score")))


def role_ranges(scored: DataFrame, scope=SCOPE) -> DataFrame:
    """Per role: min, max, mean and range of scores, each to 2 places."""
    raw = _role_ranges_raw(scored, scope)
    return raw.select(*scope, "role", *[round_half_even(c, 2).alias(c) for c in
                                        ("min_score", "max_score", "mean_score", "score_range")])


def role_comparability(scored: DataFrame, scope=SCOPE,
                       tolerance: float = COMPARABILITY_TOLERANCE) -> DataFrame:
    """Whether role score ranges are alike: sample std of ranges < tolerance x mean."""
    ranges = _role_ranges_raw(scored, scope).where(F.col("score_range").isNotNull())
    agg = ranges.groupBy(*scope).agg(
        F.count(F.lit(1)).alias("n_roles"),
        F.avg("score_range").alias("range_mean"),
        F.stddev_samp("score_range").alias("range_std"))
    return agg.withColumn("comparable", F.coalesce(
        F.col("range_std") < F.lit(tolerance) * F.col("range_mean"), F.lit(False)))


def score_distribution(scored: DataFrame, scope=SCOPE) -> DataFrame:
    """Box-plot numbers per role: quartiles, whiskers at 1.5 IQR and outlier count.

    The p-quantile sits at position ``h = n * p + 0.5`` (clamped to 1..n) and
    interpolates between order statistics ``s_floor(h)`` and ``s_floor(h)+1``.  Order
    statistics come from the distinct-score rank table: score ``v`` is ``s_j`` exactly
    when ``n_below < j <= n_below + n_equal``, so no group is ever gathered in one place.
    """
    by = [*scope, "role"]
    rows = scored.where(F.col("role").isNotNull() & F.col("score").isNotNull())
    lookup = value_rank_lookup(rows, by, "score")
    n = F.col("n_total")

    def positions(p):
        h = F.least(F.greatest(n * F.lit(p) + F.lit(0.5), F.lit(1.0)), n.cast("double"))
        lo = F.floor(h)
        return h, lo, F.least(lo + 1, n)

    def holds(j):
        return (F.col("n_below") < j) & (j <= F.col("n_below") + F.col("n_equal"))

    picks = []
    for tag, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h, lo, hi = positions(p)
        picks += [F.max(F.when(holds(lo), F.col("score"))).alias(f"_{tag}_lo"),
                  F.max(F.when(holds(hi), F.col("score"))).alias(f"_{tag}_hi"),
                  F.max(h - lo).alias(f"_{tag}_frac")]
    stats = lookup.groupBy(*by).agg(F.max("n_total").alias("n"), *picks)
    for tag in ("q1", "median", "q3"):
        lo, hi, frac = F.col(f"_{tag}_lo"), F.col(f"_{tag}_hi"), F.col(f"_{tag}_frac")
        stats = stats.withColumn(tag, lo + frac * (hi - lo))
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select(*by, "n", "q1", "median", "q3",
                          (F.col("q1") - F.lit(1.5) * iqr).alias("_low"),
                          (F.col("q3") + F.lit(1.5) * iqr).alias("_high"))
    v = F.col("score")
    outside = (v < F.col("_low")) | (v > F.col("_high"))
    whiskers = (lookup.join(fences.select(*by, "_low", "_high"), on=by)
                .groupBy(*by)
                .agg(F.min(F.when(v >= F.col("_low"), v)).alias("lower_whisker"),
                     F.max(F.when(v <= F.col("_high"), v)).alias("upper_whisker"),
                     F.coalesce(F.sum(F.when(outside, F.col("n_equal"))), F.lit(0))
                     .cast("long").alias("n_outliers")))
    return fences.join(whiskers, on=by).select(
        *by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "lower_whisker",
        "upper_whisker", "n_outliers")


def score_vs_metrics(scored: DataFrame, metrics=("market_value", "fantasy_avg"), scope=SCOPE) -> DataFrame:
    """One row per scored row and metric: the data behind score-versus-metric charts."""
    ids = [*scope, "quote_row_ord", "stat_row_ord", "name", "role", "score"]
    long = scored.select(*ids, *[F.col(m).cast("double") for m in metrics]).unpivot(
        ids, list(metrics), "metric", "metric_value")
    return long.select(*scope, "quote_row_ord", "stat_row_ord", "metric", "name", "role", "score",
                       "metric_value")


def club_strength(scored: DataFrame, scope=SCOPE) -> DataFrame:
    """Per real club: rows, total and mean score, and the best player."""
    return (scored.where(F.col("team").isNotNull())
            .groupBy(*scope, "team")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.coalesce(F.sum("score"), F.lit(0.0)).alias("total_score"),
                 F.avg("score").alias("mean_score"),
                 best_row_name().alias("best_name")))


def cross_league_consensus(scored: DataFrame) -> DataFrame:
    """Per season and exact name, how the name scores across all leagues."""
    return (scored.where(F.col("name").isNotNull() & F.col("score").isNotNull())
            .groupBy("season", "name")
            .agg(F.count_distinct("league_id").alias("n_leagues"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.avg("score").alias("mean_score"),
                 F.min("score").alias("min_score"),
                 F.max("score").alias("max_score"))
            .withColumn("spread", F.col("max_score") - F.col("min_score")))


def player_score_history(scored: DataFrame) -> DataFrame:
    """Best score per league, season and name, beside the previous scored season's."""
    from pyspark.sql import Window

    best = (scored.where(F.col("name").isNotNull() & F.col("score").isNotNull())
            .groupBy("league_id", "season", "name").agg(F.max("score").alias("best_score")))
    w = Window.partitionBy("league_id", "name").orderBy("season")
    return (best.withColumn("prev_season", F.lag("season").over(w))
            .withColumn("prev_score", F.lag("best_score").over(w))
            .withColumn("delta", F.col("best_score") - F.col("prev_score"))
            .select("league_id", "season", "name", "best_score", "prev_season", "prev_score",
                    "delta"))


def season_top_players(scored: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top ``k`` non-null scores per season across all leagues together."""
    rows = scored.where(F.col("score").isNotNull())
    top = top_k_per_group(rows, ["season"], [F.col("score").desc(), F.col("league_id").asc(),
                                              *row_order()], k)
    return top.select("season", F.col("position").cast("int").alias("position"), "league_id",
                      "name", "role", "team", round_half_even("score", 2).alias("score"))


def value_ratios(scored: DataFrame, scope=SCOPE) -> DataFrame:
    """Each scored row's score per unit of market value, unrounded."""
    return with_value_ratio(scored).select(
        *scope, "quote_row_ord", "stat_row_ord", "name", "role", "team", "score",
        "market_value", "value_ratio")


def league_reports(scored: DataFrame, tables: dict[str, DataFrame], scope=SCOPE) -> DataFrame:
    """One row per scope that sums up its published report ``tables``.

    ``scored`` has the ``mode`` each scope was scored in.  Names come in the order of their
    report, null and repeated ones included.  Whether roles are comparable is only judged in
    percentile mode.
    """
    def names(table: str) -> DataFrame:
        ordered = F.sort_array(F.collect_list(F.struct("position", "name")))
        return tables[table].groupBy(*scope).agg(F.transform(ordered, lambda x: x["name"]).alias(table))

    summary = scored.groupBy(*scope).agg(
        F.max("mode").alias("mode"), F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"), F.min("score").alias("min_score"), best_row_name().alias("best_name"))
    return (summary.join(names("leaderboard"), list(scope)).join(names("undervalued_players"), list(scope))
            .join(tables["role_comparability"].select(*scope, "comparable"), list(scope), "left")
            .select(*scope, "mode", "n_rows", "mean_score", "max_score", "min_score", "best_name",
                    F.col("leaderboard").alias("top_names"), F.col("undervalued_players").alias("undervalued_names"),
                    "comparable"))
