"""Tells leagues what their score depends on and whether it foretells anything."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.config import DEFAULT_CONFIG, LEADERBOARD_SIZE, SCOPE
from rosterscope.operators.ranking import top_k_per_group, with_pct_ranks
from rosterscope.operators.reports import row_order
from rosterscope.operators.scoring import base_score_expr, scale_expr
from rosterscope.storage import cut

WEIGHTS = ("value", "avg", "quote", "apps", "bonus")
STEP_PCT = 5
# Room for rounding when rows are ruled out.
SLACK = 1e-9


def weight_sensitivity(features: DataFrame, k: int = LEADERBOARD_SIZE, scope=SCOPE) -> DataFrame:
    """How each weight, at each position of its slider, changes the top ``k`` of a scope.

    ``features`` are all rows with their scoring ingredients.  One row per scope, ``weight``
    and ``weight_pct`` (0, 5, ..., 100), all other weights at their defaults: ``n_top`` rows
    in the leaderboard, ``n_kept`` of them also in the default one, and the ``best_name``.

    A score is linear in each weight, so its values at 0 and at 100 percent tell all others.  Rows
    that score below each of ``k`` known rows at a position are left out before they are sorted.
    """
    scope, defaults = list(scope), DEFAULT_CONFIG.weights
    scales = {role: F.lit(float(v)) for role, v in DEFAULT_CONFIG.scales.items()}
    scale = scale_expr(scales, F.lit(float(DEFAULT_CONFIG.other_scale)))

    def score(weights: list[Column]) -> Column:
        return F.when(F.col("role").isNull(), F.lit(0.0)).otherwise(
            base_score_expr(weights) * scale * F.col("continuity"))

    fixed = [F.lit(w) for w in defaults]
    order = [F.col("score").desc_nulls_last(), *row_order()]
    ends = F.array(*[F.array(*[score([F.lit(end) if i == j else w for i, w in enumerate(fixed)])
                               for end in (0.0, 1.0)]) for j in range(len(WEIGHTS))])
    # Dealt out by scope once; every leaderboard below is made where its rows lie.
    rows = features.repartition(*scope).withColumns({"score": score(fixed), "ends": ends})
    place = F.row_number().over(Window.partitionBy(*scope).orderBy(*order))
    rows = rows.withColumn("kept", place <= k)

    # The lowest of the default top k at both ends of a slider.  In between, all of them stay above
    # the straight line from one to the other, and so does whatever enters the top k there.
    group = Window.partitionBy(*scope)
    floors = [[F.min(F.when(F.col("kept"), F.col("ends")[j][end])).over(group) for end in (0, 1)]
              for j in range(len(WEIGHTS))]
    complete = F.count(F.when(F.col("kept"), F.col("ends")[0][0] + F.col("ends")[0][1])).over(group) == k
    rows = rows.withColumn("floors", F.when(complete, F.array(*[F.array(*pair) for pair in floors])))
    moved = [F.when(F.col("j") == i, F.col("weight_pct") / 100.0).otherwise(w) for i, w in enumerate(fixed)]
    low, high = F.get(F.col("floors"), F.col("j"))[0], F.get(F.col("floors"), F.col("j"))[1]
    floor = low + (high - low) * F.col("weight_pct") / 100.0
    tried = (rows.drop("score", "ends").withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(len(WEIGHTS) - 1))))
             .withColumn("weight_pct", F.explode(F.sequence(F.lit(0), F.lit(100), F.lit(STEP_PCT))))
             .withColumns({"score": score(moved), "floor": floor})
             .where(F.col("floor").isNull() | (F.col("score") >= F.col("floor") - SLACK * F.abs("floor")))
             .select(*scope, "j", "weight_pct", "name", "quote_row_ord", "stat_row_ord", "kept", "score"))
    boards = top_k_per_group(tried, [*scope, "j", "weight_pct"], order, k)
    return (boards.groupBy(*scope, "j", "weight_pct")
            .agg(F.count(F.lit(1)).alias("n_top"), F.count_if("kept").alias("n_kept"),
                 F.max(F.when(F.col("position") == 1, F.col("name"))).alias("best_name"))
            .select(*scope, F.get(F.array(*map(F.lit, WEIGHTS)), F.col("j")).alias("weight"), "weight_pct",
                    "n_top", "n_kept", "best_name"))


def score_backtest(scored: DataFrame) -> DataFrame:
    """How well a season's scores and market values foretell the next season's ratings.

    One row per league-season whose league has scored rows in the season after it.  Both
    correlations are between ranks; they are null for fewer than two players or where one
    side is the same for all.
    """
    league, season = SCOPE
    by_name = [*SCOPE, "name"]
    named = scored.where(F.col("name").isNotNull())
    now = named.groupBy(*by_name).agg(F.max("score").alias("score"), F.max("market_value").alias("market_value"))
    after = (named.where(F.col("appearances") > 0).groupBy(*by_name).agg(F.max("fantasy_avg").alias("next_avg"))
             .withColumn(season, F.col(season) - 1))
    players = cut(now.join(after, by_name).dropna(subset=["score", "market_value", "next_avg"]))
    ranked = with_pct_ranks(players, {"r_score": "score", "r_value": "market_value", "r_next": "next_avg"}, SCOPE)

    def correlation(rank: str) -> Column:
        varied = (F.min(rank) < F.max(rank)) & (F.min("r_next") < F.max("r_next"))
        found = F.covar_pop(rank, "r_next") / F.nullif(F.stddev_pop(rank) * F.stddev_pop("r_next"), F.lit(0.0))
        return F.when(varied, F.greatest(F.least(found, F.lit(1.0)), F.lit(-1.0)))

    results = ranked.groupBy(*SCOPE).agg(F.count(F.lit(1)).alias("n_players"),
                                         correlation("r_score").alias("score_corr"),
                                         correlation("r_value").alias("value_corr"))
    scopes = scored.select(*SCOPE).distinct()
    followed = scopes.join(scopes.withColumn(season, F.col(season) - 1), list(SCOPE), "left_semi")
    return followed.join(results, list(SCOPE), "left").select(
        league, season, F.coalesce("n_players", F.lit(0)).cast("long").alias("n_players"), "score_corr", "value_corr")
