"""Golden league: every scoring ingredient, both modes, reports and trades."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rosterscope.config import PERCENTILE_CONFIG
from rosterscope.operators import reports, scoring, trades
from tests import fixtures as fx

TOL = 1e-6


@pytest.fixture(scope="module")
def golden(spark):
    return fx.sheets(spark)


@pytest.fixture(scope="module")
def classic(spark, golden):
    return scoring.score_players(*golden).cache()


@pytest.fixture(scope="module")
def percentile(spark, golden):
    return scoring.score_players(*golden, PERCENTILE_CONFIG).cache()


def _by_name(df, cols):
    return {r["name"]: tuple(r[c] for c in cols) for r in df.select("name", *cols).collect()}


def test_features_match_hand_computed_values(golden):
    cols = ["pct_value", "pct_avg", "pct_quote", "pct_apps", "bonus_raw", "bonus_norm",
            "continuity", "base_score"]
    got = _by_name(scoring.scoring_features(*golden), cols)
    assert set(got) == set(fx.GOLDEN_EXPECTED)
    for name, want in fx.GOLDEN_EXPECTED.items():
        for g, w, c in zip(got[name], want[:8], cols):
            assert math.isclose(g, w, abs_tol=TOL), (name, c, g, w)


def test_classic_scores(classic):
    got = _by_name(classic, ["score"])
    for name, want in fx.GOLDEN_EXPECTED.items():
        assert math.isclose(got[name][0], want[8], abs_tol=TOL), name


def test_percentile_scores(percentile):
    got = _by_name(percentile, ["score"])
    for name, want in fx.GOLDEN_EXPECTED.items():
        assert math.isclose(got[name][0], want[9], abs_tol=TOL), name


def test_leaderboard_order(classic, percentile):
    order = [r["name"] for r in reports.leaderboard(classic).orderBy("position").collect()]
    assert order == "p08 p06 p03 p01 p09 p07 p04 p10 p02 p05".split()
    order = [r["name"] for r in reports.leaderboard(percentile).orderBy("position").collect()]
    assert order == "p01 p03 p06 p08 p04 p02 p07 p09 p10 p05".split()


def test_leaderboard_of_two_in_percentile_mode(percentile):
    top = reports.leaderboard(percentile, k=2).orderBy("position").collect()
    assert [r["name"] for r in top] == ["p01", "p03"]


def test_undervalued_first_three(classic, percentile):
    top = reports.undervalued(classic).orderBy("position").limit(3).collect()
    assert [r["name"] for r in top] == ["p04", "p03", "p07"]
    assert [r["value_ratio"] for r in top] == [15.82, 8.75, 8.12]
    top = reports.undervalued(percentile).orderBy("position").limit(3).collect()
    assert [(r["name"], r["value_ratio"]) for r in top] == [("p05", 500.0), ("p04", 75.0),
                                                           ("p02", 31.25)]


def test_league_summary(classic, percentile):
    r = reports.league_summary(classic).first()
    assert (r["n_rows"], r["max_score"], r["min_score"], r["best_name"]) == (10, 879.75, 0.0, "p08")
    assert r["mean_score"] == 347.14
    assert (r["n_teams"], r["keepers"], r["outfield"]) == (3, 2, 8)
    r = reports.league_summary(percentile).first()
    assert (r["mean_score"], r["max_score"], r["min_score"], r["best_name"]) == (775.0, 1000.0, 500.0, "p01")


def test_role_stats_and_ranges(classic, percentile):
    dif = reports.role_stats(classic).where("role = 'Dif'").first()
    assert (dif["n_scores"], dif["mean_score"], dif["std_score"]) == (3, 227.73, 269.32)
    x = reports.role_stats(classic).where("role = 'X'").first()
    assert x["std_score"] is None
    ranges = {r["role"]: r["score_range"] for r in reports.role_ranges(classic).collect()}
    assert ranges == {"Att": 536.85, "Cen": 351.04, "Dif": 525.0, "Por": 321.3, "X": 0.0}
    ranges = {r["role"]: r["score_range"] for r in reports.role_ranges(percentile).collect()}
    assert ranges == {"Att": 375.0, "Cen": 375.0, "Dif": 500.0, "Por": 375.0, "X": 0.0}


def test_comparability(classic, percentile):
    r = reports.role_comparability(classic).first()
    assert math.isclose(r["range_mean"], 346.838, abs_tol=TOL)
    assert math.isclose(r["range_std"], 217.262918, abs_tol=TOL)
    assert r["comparable"] is False
    r = reports.role_comparability(percentile).first()
    assert (r["range_mean"], round(r["range_std"], 6), r["comparable"]) == (325.0, 189.571886, False)


def test_score_distribution_quartiles(classic, percentile):
    dif = reports.score_distribution(classic).where("role = 'Dif'").first()
    assert [round(dif[c], 6) for c in ("q1", "median", "q3")] == [39.55, 158.2, 433.3]
    dif = reports.score_distribution(percentile).where("role = 'Dif'").first()
    assert [dif[c] for c in ("q1", "median", "q3")] == [562.5, 750.0, 937.5]


def test_trades(spark, classic):
    offers, legs = fx.legs_for(spark, fx.GOLDEN_TRADES)
    got = {r["trade_id"]: r for r in trades.evaluate_trades(offers, legs, classic).collect()}
    assert set(got) == set(fx.GOLDEN_TRADES)
    for tid, (_, _, ta, tb, gap, valid) in fx.GOLDEN_TRADES.items():
        r = got[tid]
        assert math.isclose(r["total_a"], ta, abs_tol=TOL)
        assert math.isclose(r["total_b"], tb, abs_tol=TOL)
        assert math.isclose(r["gap_pct"], gap, abs_tol=TOL), tid
        assert r["valid"] is valid and r["well_formed"] is True
    assert math.isclose(got[6]["mean_value_b"], 61.666667, abs_tol=TOL)


def test_unmatched_rows_are_dropped(classic):
    names = {r["name"] for r in classic.select("name").collect()}
    assert "p11" not in names and "p12" not in names


def test_scores_do_not_depend_on_partitioning(spark, golden):
    q, s = golden
    a = scoring.score_players(q.repartition(7), s.repartition(3)).select(
        "name", "score").orderBy("name").collect()
    b = scoring.score_players(q.coalesce(1), s.coalesce(1)).select("name", "score").orderBy("name").collect()
    assert a == b


def test_scopes_score_like_separate_runs(spark):
    q1, s1 = fx.sheets(spark, league_id=1)
    q2, s2 = fx.sheets(spark, league_id=2, quotes=fx.GOLDEN_QUOTES[:6], stats=fx.GOLDEN_STATS[:6])
    both = scoring.score_players(q1.unionByName(q2), s1.unionByName(s2))
    alone = scoring.score_players(q2, s2)
    got = {r["name"]: r["score"] for r in both.where(F.col("league_id") == 2).collect()}
    want = {r["name"]: r["score"] for r in alone.collect()}
    assert got == want
