"""Scoring deals out each sheet once by name and the joined rows once by league-season."""

from __future__ import annotations

import pytest

from rosterscope.config import DEFAULT_CONFIG, PERCENTILE_CONFIG
from rosterscope.operators import insight, ranking, scoring, sheets, trades
from tests import fixtures as fx


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.mark.parametrize("config", [DEFAULT_CONFIG, PERCENTILE_CONFIG], ids=lambda c: c.mode)
def test_scoring_shuffles_joined_rows_once(spark, monkeypatch, config):
    monkeypatch.setattr(scoring, "cut", lambda df: df)
    quotes, stats = fx.sheets(spark)
    joined = sheets.join_sheets(quotes.hint("merge"), stats)
    assert _shuffles(scoring.score_joined(joined, config)) <= _shuffles(joined) + 1


def test_rows_of_a_null_group_get_no_rank_and_no_spread(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 1.0), ("a", 3.0)], "g string, v double")
    out = ranking.with_minmax_norm(ranking.with_pct_ranks(df, {"p": "v"}, ["g"]), "v", ["g"], "norm")
    got = sorted((r["g"] or "", r["v"], r["p"], r["norm"]) for r in out.collect())
    assert got == [("", 1.0, None, 0.0), ("", 3.0, None, 0.0), ("a", 1.0, 0.5, 0.0), ("a", 3.0, 1.0, 1.0)]


def test_weight_sensitivity_deals_out_its_rows_once(spark):
    features = scoring.scoring_features(*fx.sheets(spark))
    assert _shuffles(insight.weight_sensitivity(features)) == 1


def test_sides_and_trades_are_summed_after_one_shuffle(spark):
    scored = scoring.score_players(*fx.sheets(spark))
    offers, legs = fx.legs_for(spark, fx.GOLDEN_TRADES)
    summary = trades.side_summary(offers, legs, scored)
    assert _shuffles(trades.evaluate_trades(offers, legs, scored, summary=summary)) == _shuffles(summary)
