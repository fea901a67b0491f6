"""Edge cases: one change to the golden league, or a small input of its own."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterscope.config import PERCENTILE_CONFIG
from rosterscope.functions import round_half_even
from rosterscope.operators import ranking, reports, scoring, sheets, trades
from tests import fixtures as fx


def _replace(rows, name, **changes):
    """Copy of fixture rows with one player's fields changed (by position names)."""
    out = []
    for r in rows:
        if r[0] == name:
            r = list(r)
            for idx, v in changes.items():
                r[int(idx[1:])] = v
            r = tuple(r)
        out.append(r)
    return out


def _scores(df):
    return {r["name"]: r["score"] for r in df.select("name", "score").collect()}


def test_ties_share_average_rank_and_nulls_stay_null(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, 20.0), (1, 30.0), (1, None)], "g int, v double")
    got = ranking.with_pct_ranks(df, {"p": "v"}, ["g"]).orderBy(
        F.col("v").asc_nulls_last()).collect()
    assert [r["p"] for r in got] == [0.25, 0.625, 0.625, 1.0, None]


def test_ranks_equal_those_of_pandas_for_any_numbers(spark):
    odd = [0.0, -0.0, float("inf"), float("-inf"), 1e-300, -1e300, 2.0, 1.9999999999999998, 0.1 + 0.2, 0.3]
    rows = [(g, None if v is None else float(v) * (1 - 2 * (g == 1)))
            for g in range(3) for v in list(range(200)) + [7] * 300 + [None] * 5 + odd]
    df = spark.createDataFrame(rows, "g int, v double")
    got = ranking.with_pct_ranks(df, {"p": "v", "q": "g"}, ["g"]).toPandas()
    want = got.groupby("g")["v"].rank(pct=True)
    assert len(got) == len(rows)
    assert got["p"].isna().equals(want.isna())
    assert (got["p"] - want).abs().max() < 1e-12


def test_repeated_names_multiply_and_null_names_match(spark):
    q = fx.GOLDEN_QUOTES + [fx.GOLDEN_QUOTES[0]]
    s = fx.GOLDEN_STATS + [fx.GOLDEN_STATS[0]]
    joined = sheets.join_sheets(*fx.sheets(spark, quotes=q, stats=s))
    assert joined.where("name = 'p01'").count() == 4
    assert joined.count() == 13
    q = fx.GOLDEN_QUOTES + [(None, "Dif", "Nord", 1.0, 1.0)]
    s = fx.GOLDEN_STATS + [(None, "Dif", "Nord", 1, 6.0, 0, 0, 0, 0, 0, 0)]
    qs, ss = fx.sheets(spark, quotes=q, stats=s)
    assert sheets.join_sheets(qs, ss).count() == 11
    assert sheets.join_sheets(qs, ss, match_null_keys=False).count() == 10


def test_missing_columns_are_all_named(spark):
    q, s = fx.sheets(spark)
    with pytest.raises(ValueError, match="goals, pens_taken"):
        sheets.join_sheets(q, s.drop("goals", "pens_taken"))


def test_unknown_role_uses_forward_bonus_and_other_scale(spark):
    feats = scoring.scoring_features(*fx.sheets(spark))
    p10 = feats.where("name = 'p10'").first()
    assert p10["bonus_raw"] == 5.0
    classic = _scores(scoring.score_players(*fx.sheets(spark)))
    assert math.isclose(classic["p10"], 0.37 * 750 * 0.48, abs_tol=1e-9)


def test_null_role_scores_zero_and_counts_as_outfield(spark):
    stats = _replace(fx.GOLDEN_STATS, "p10", f1=None)
    q, s = fx.sheets(spark, stats=stats)
    for cfg in (scoring.DEFAULT_CONFIG, PERCENTILE_CONFIG):
        scored = scoring.score_players(q, s, cfg)
        assert _scores(scored)["p10"] == 0.0
    scored = scoring.score_players(q, s)
    summary = reports.league_summary(scored).first()
    assert (summary["keepers"], summary["outfield"]) == (2, 8)
    assert reports.role_stats(scored).count() == 4


def test_missing_counts_in_the_bonus(spark):
    feats = scoring.scoring_features(*fx.sheets(spark, stats=_replace(fx.GOLDEN_STATS, "p01", f10=None)))
    assert feats.where("name = 'p01'").first()["bonus_raw"] == 15.0
    feats = scoring.scoring_features(*fx.sheets(spark, stats=_replace(fx.GOLDEN_STATS, "p09", f5=None)))
    norm = {r["name"]: r["bonus_norm"] for r in feats.collect()}
    assert norm["p08"] == 0.0 and norm["p09"] == 0.0
    stats = _replace(fx.GOLDEN_STATS, "p05", f5=None)
    feats = scoring.scoring_features(*fx.sheets(spark, stats=stats))
    assert feats.where("name = 'p05'").first()["bonus_norm"] is None
    assert _scores(scoring.score_players(*fx.sheets(spark, stats=stats)))["p05"] is None


def test_missing_appearances_give_null_score(spark):
    q, s = fx.sheets(spark, stats=_replace(fx.GOLDEN_STATS, "p03", f3=None))
    row = scoring.score_players(q, s).where("name = 'p03'").first()
    assert row["continuity"] is None and row["score"] is None


def test_singleton_role_and_null_measure_in_percentile_mode(spark):
    q, s = fx.sheets(spark, stats=_replace(fx.GOLDEN_STATS, "p02", f4=None))
    got = _scores(scoring.score_players(q, s, PERCENTILE_CONFIG))
    assert got["p01"] == 1000.0 and got["p02"] is None
    q, s = fx.sheets(spark, stats=_replace(fx.GOLDEN_STATS, "p10", f4=None))
    assert _scores(scoring.score_players(q, s, PERCENTILE_CONFIG))["p10"] == 625.0


def test_weights_are_never_rescaled(spark):
    cfg = scoring.ScoringConfig(w_value=0.6, w_avg=0.5, w_quote=0.4, w_apps=0.3, w_bonus=0.2)
    with pytest.warns(UserWarning):
        doubled = _scores(scoring.score_players(*fx.sheets(spark), cfg))
    base = _scores(scoring.score_players(*fx.sheets(spark)))
    for name, v in base.items():
        assert math.isclose(doubled[name], 2 * v, abs_tol=1e-9)


def test_zero_price_ratios(spark):
    q, s = fx.sheets(spark, quotes=_replace(fx.GOLDEN_QUOTES, "p04", f4=0.0))
    top = reports.undervalued(scoring.score_players(q, s)).orderBy("position").first()
    assert top["name"] == "p04" and top["value_ratio"] == float("inf")
    q, s = fx.sheets(spark, quotes=_replace(fx.GOLDEN_QUOTES, "p05", f4=0.0))
    rows = reports.undervalued(scoring.score_players(q, s)).orderBy("position").collect()
    assert rows[-1]["name"] == "p05" and rows[-1]["value_ratio"] is None


def test_filters_apply_after_scoring(spark):
    scored = scoring.score_players(*fx.sheets(spark))
    top = reports.leaderboard(scored, roles=["Dif"], min_appearances=20).orderBy("position").collect()
    assert [(r["name"], r["score"]) for r in top] == [("p03", 525.0), ("p04", 158.2)]
    assert reports.leaderboard(scored, roles=[]).count() == 0


def test_round_half_even_matches_numpy(spark):
    df = spark.createDataFrame([(0.125,), (0.575,), (1.015,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 0.57, 1.01]


def test_comparability_rule(spark):
    rows = [(1, 2024, r, s) for r, lo, hi in [("Por", 625, 1000), ("Dif", 500, 1000),
                                               ("Cen", 625, 1000), ("Att", 625, 1000)]
            for s in (float(lo), float(hi))]
    df = spark.createDataFrame(rows, "league_id long, season int, role string, score double")
    assert reports.role_comparability(df).first()["comparable"] is True
    one = df.where("role = 'Por'")
    assert reports.role_comparability(one).first()["comparable"] is False


def test_box_plot_numbers(spark):
    rows = [(1, 2024, "Att", float(v), i, i) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 100])]
    df = spark.createDataFrame(rows, "league_id long, season int, role string, score double, "
                                     "quote_row_ord long, stat_row_ord long")
    r = reports.score_distribution(df).first()
    assert (r["q1"], r["median"], r["q3"]) == (2.5, 4.5, 6.5)
    assert (r["lower_whisker"], r["upper_whisker"], r["n_outliers"]) == (1.0, 7.0, 1)


def test_trade_edge_cases(spark):
    scored = scoring.score_players(*fx.sheets(spark))
    cases = {
        3: (["p06", "p06"], ["p06"]),
        7: (["p03"], []),
        8: (["p03"], ["p01", "p11"]),
        9: (["p%02d" % i for i in range(1, 9)], ["p02"]),
    }
    offers, legs = fx.legs_for(spark, cases)
    judged = {r["trade_id"]: r for r in trades.evaluate_trades(offers, legs, scored, max_gap_pct=0.0).collect()}
    assert judged[3]["valid"] is True
    assert 7 not in judged
    assert judged[8]["well_formed"] is False and judged[8]["valid"] is None
    assert judged[9]["well_formed"] is False
    reasons = {r["trade_id"]: r["reasons"] for r in trades.quarantine(offers, legs, scored).collect()}
    assert reasons == {7: ["one_sided"], 8: ["unknown_name"], 9: ["side_over_7"]}


def test_a_leg_on_an_unknown_side_is_still_a_leg(spark):
    scored = scoring.score_players(*fx.sheets(spark))
    offers, legs = fx.legs_for(spark, {1: ([], []), 2: ([], []), 3: ([""], [])})
    legs = legs.union(spark.createDataFrame([(1, "C", 1, "p03")], legs.schema))
    reasons = {r["trade_id"]: r["reasons"] for r in trades.quarantine(offers, legs, scored).collect()}
    assert reasons == {1: ["bad_side"], 2: ["no_legs"], 3: ["no_legs"]}


def test_players_without_appearances_pass_no_filter(spark):
    q, s = fx.sheets(spark, stats=_replace(fx.GOLDEN_STATS, "p03", f3=None))
    scored = scoring.score_players(q, s)
    assert reports.leaderboard(scored).where("name = 'p03'").count() == 1
    filtered = reports.leaderboard(reports.filter_players(scored))
    assert filtered.where("name = 'p03'").count() == 0 and filtered.count() == 9


def test_directory_orders_by_code_point_with_nulls_last(spark):
    names = ["b", "B", "a", "é", None, "a", "z", None]
    df = spark.createDataFrame([(1, 2024, n) for n in names],
                               T.StructType([T.StructField("league_id", T.LongType()),
                                             T.StructField("season", T.IntegerType()),
                                             T.StructField("name", T.StringType())]))
    got = [r["name"] for r in reports.player_directory(df).orderBy("position").collect()]
    assert got == ["B", "a", "a", "b", "z", "é", None, None]
    positions = [r["position"] for r in reports.player_directory(df).collect()]
    assert sorted(positions) == list(range(1, 9))


def test_ranking_runs_no_job_while_the_query_is_built(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0)], "g int, v double")
    sc = spark.sparkContext
    sc.setJobGroup("ranking", "building only")
    try:
        ranking.with_pct_ranks(df, {"p": "v"}, ["g"])
        assert not sc.statusTracker().getJobIdsForGroup("ranking")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
