"""Jobs on league-seasons send their rows once and work where these lie."""

from __future__ import annotations

from pyspark.sql import functions as F

from rosterscope.config import DEFAULT_CONFIG
from rosterscope.operators import model, repairs, scoring, sheets, swaps, trades
from rosterscope.storage import cut
from tests import fixtures as fx


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_scoring_deals_out_joined_rows_once(spark):
    joined = cut(sheets.join_sheets(*fx.sheets(spark)))
    assert _shuffles(scoring.with_percentile_score(scoring.with_features(joined))) == 1


def test_fair_swaps_deal_out_players_once(spark):
    scored = scoring.score_players(*fx.sheets(spark))
    assert _shuffles(swaps.best_fair_swaps(scored)) == 1


def test_balancing_deals_out_candidates_and_trades_once(spark):
    scored = scoring.score_players(*fx.sheets(spark))
    offers, legs = fx.legs_for(spark, fx.GOLDEN_TRADES)
    judged = trades.evaluate_trades(offers, legs, scored)
    # One more to sum up each name's rows.
    assert _shuffles(trades.balancing_suggestions(offers, legs, scored, judged)) == 2


def test_acceptance_rates_deal_out_offers_once(spark):
    rows = spark.createDataFrame([(1, 1, "a", "b", 1.0, False)], "trade_id long, league_id long, from_team string, "
                                                                 "to_team string, label double, holdout boolean")
    assert _shuffles(model.with_rates(rows)) == 1


def test_a_lost_name_is_looked_up_by_few_keys(spark):
    name = F.lit("a rather long name of a player")
    row = spark.range(1).select(F.size(repairs.possible_parts(name)).alias("asked"),
                                F.size(repairs.known_parts(name)).alias("known")).first()
    assert (row.asked, row.known) == (19, 3)


def test_default_scores_beside_a_leagues_own_equal_scoring_anew(spark):
    quotes, stats = fx.sheets(spark)
    joined = sheets.join_sheets(quotes, stats)
    settings = joined.select("league_id", "season").distinct().select(
        "*", F.lit("percentile").alias("mode"), *[F.lit(0.2).alias(c) for c in scoring.WEIGHT_COLUMNS],
        *[F.lit(500).alias(c) for c in scoring.SCALE_COLUMNS.values()], F.lit(5.0).alias("max_gap_pct"))
    key = ["quote_row_ord", "stat_row_ord"]
    both = scoring.score_with_settings(joined, settings, with_default=True)
    expected = {tuple(r) for r in scoring.score_joined(joined, DEFAULT_CONFIG).select(*key, "score").collect()}
    assert {tuple(r) for r in both.select(*key, "default_score").collect()} == expected
    assert both.where("score != default_score").count() > 0
