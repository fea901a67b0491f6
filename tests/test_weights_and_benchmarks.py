"""Recommended weights and stored score summaries against plain calculations."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from rosterscope.config import ScoringConfig
from rosterscope.operators import benchmarks, scoring, sheets
from rosterscope.operators.weights import candidate_weights, recommend_weights
from rosterscope.plans.benchmarks import refresh_summaries
from rosterscope.sources.tables import Tables
from tests import fixtures as fx


def two_seasons(spark, league_id=1, later=lambda name, rating: rating + len(name) % 2):
    """A made-up league whose players' ratings change from one season to the next."""
    first = fx.sheets(spark, league_id=league_id)
    stats = [(n, role, team, apps, later(n, avg), *rest) for n, role, team, apps, avg, *rest in fx.GOLDEN_STATS]
    second = fx.sheets(spark, stats=stats, league_id=league_id, season=2025, upload_id=30)
    return [a.unionByName(b) for a, b in zip(first, second)]


def plain_fit(quotes, stats, weights):
    """Correlation of scores under ``weights`` with ratings a season later, scored anew."""
    config = ScoringConfig(**dict(zip(scoring.WEIGHT_COLUMNS, map(float, weights))))
    rows = scoring.score_players(quotes, stats, config).toPandas()
    now = rows[rows.season == 2024].sort_values(["quote_row_ord", "stat_row_ord"]).groupby("name").score.first()
    after = rows[(rows.season == 2025) & (rows.appearances > 0)].groupby("name").fantasy_avg.max()
    both = pd.concat([now, after], axis=1, join="inner").dropna()
    return len(both), np.corrcoef(both.score, both.fantasy_avg)[0, 1]


def test_candidates_are_all_weights_that_sum_to_one():
    grid = candidate_weights()
    assert len({tuple(w) for w in grid.round(2)}) == len(grid) == 10626
    assert np.allclose(grid.sum(axis=1), 1) and (grid >= 0).all()
    assert [tuple(w) for w in grid] == sorted(tuple(w) for w in grid)


def test_recommended_weights_fit_as_scores_under_them_do(spark):
    ratings = {name: 4.0 + i * i % 7 for i, (name, *_) in enumerate(fx.GOLDEN_STATS)}
    quotes, stats = two_seasons(spark, later=lambda name, _: ratings[name])
    flat = two_seasons(spark, league_id=2, later=lambda *_: 6.0)
    alone = fx.sheets(spark, league_id=3)
    q, s = [a.unionByName(b).unionByName(c) for a, b, c in zip((quotes, stats), flat, alone)]
    found = {r["league_id"]: r for r in recommend_weights(
        scoring.with_features(sheets.join_current_sheets(q, s))).collect()}
    assert set(found) == {1, 2}
    assert found[2]["n_points"] == 9 and found[2]["best_fit"] is None and found[2]["w_value"] is None
    best = [found[1][w] for w in scoring.WEIGHT_COLUMNS]
    assert (found[1]["n_points"], round(found[1]["best_fit"], 9)) == tuple(
        np.round(plain_fit(quotes, stats, best), 9))
    assert np.isclose(found[1]["default_fit"], plain_fit(quotes, stats, (0.3, 0.25, 0.2, 0.15, 0.1))[1])
    for other in ((1, 0, 0, 0, 0), (0, 1, 0, 0, 0), (0, 0, 0, 0, 1), (0.2, 0.2, 0.2, 0.2, 0.2)):
        assert plain_fit(quotes, stats, other)[1] <= found[1]["best_fit"] + 1e-9


def test_benchmarks_are_scores_within_the_stated_rank_error(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    scored = scoring.score_players(t.quote_sheets, t.stat_sheets)
    found = benchmarks.season_benchmarks(benchmarks.summarise_scores(scored)).collect()
    rows = scored.dropna(subset=["role", "score"]).toPandas()
    groups = {key: group for key, group in rows.groupby(["season", "role"])}
    assert {(r["season"], r["role"]) for r in found} == set(groups)
    for r in found:
        group = groups[r["season"], r["role"]]
        scores = np.sort(group.score.to_numpy())
        assert (r["n_leagues"], r["n"]) == (group.league_id.nunique(), len(scores))
        for q, p in benchmarks.QUARTILES.items():
            first, last = np.searchsorted(scores, r[q], "left") + 1, np.searchsorted(scores, r[q], "right")
            wanted = int(np.ceil(p * len(scores)))
            assert last >= first, "not one of the scores"
            assert max(first - wanted, wanted - last, 0) <= max(1, 0.01 * len(scores))


def test_new_sheets_replace_only_their_own_summaries(spark, tmp_path):
    quotes, stats = [a.unionByName(b) for a, b in zip(fx.sheets(spark), fx.sheets(spark, league_id=2))]
    folder = str(tmp_path / "summaries")

    def summaries(q, s):
        return {(r["league_id"], r["role"]): (r["n"], bytes(r["sketch"])) for r in
                refresh_summaries(q, s, folder).collect()}

    def runs():
        return len(os.listdir(os.path.join(folder, "manifest")))

    before = summaries(quotes, stats)
    assert before == summaries(quotes, stats) and runs() == 1
    # League 2 sends a shorter list later; league 1 keeps its summaries.
    newer = fx.sheets(spark, quotes=fx.GOLDEN_QUOTES[:4], league_id=2, upload_id=99)[0].withColumn(
        "loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    after = summaries(quotes.unionByName(newer), stats)
    assert {k: v for k, v in after.items() if k[0] == 1} == {k: v for k, v in before.items() if k[0] == 1}
    assert {k: v[0] for k, v in after.items() if k[0] == 2} == {(2, "Por"): 2, (2, "Dif"): 2}
    # League 2 withdraws its price lists and loses its summaries.
    assert {k[0] for k in summaries(quotes.where("league_id = 1"), stats)} == {1}
