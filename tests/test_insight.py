"""Weight sensitivity, score backtest, value trend and joint publishing."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rosterscope.config import ScoringConfig
from rosterscope.operators import insight, reports, scoring, sheets
from rosterscope.plans import reports as plans
from rosterscope.plans import versions
from rosterscope.sources.tables import Tables
from tests.helpers import same_rows

SCOPE = ["league_id", "season"]
WEIGHTS = {"value": "w_value", "avg": "w_avg", "quote": "w_quote", "apps": "w_apps", "bonus": "w_bonus"}


@pytest.mark.parametrize("k", [20, 100_000])
def test_sensitivity_equals_scoring_anew_with_each_weight(spark, data_dir, k):
    t = Tables(spark, f"{data_dir}/odd")
    quotes, stats = t.quote_sheets, t.stat_sheets
    found = insight.weight_sensitivity(scoring.scoring_features(quotes, stats), k).toPandas()
    assert set(found.groupby(SCOPE).size()) == {105}
    keys = ["quote_row_ord", "stat_row_ord"]

    def boards(config):
        rows = scoring.score_players(quotes, stats, config).toPandas()
        rows = rows.sort_values(["score", *keys], ascending=[False, True, True], na_position="last")
        return {scope: part.head(k) for scope, part in rows.groupby(SCOPE)}

    default = boards(ScoringConfig())
    for weight, pct in (("value", 0), ("apps", 55)):
        tried = boards(ScoringConfig(**{WEIGHTS[weight]: pct / 100}))
        for r in found[(found.weight == weight) & (found.weight_pct == pct)].itertuples():
            top, before = tried[r.league_id, r.season], default[r.league_id, r.season]
            kept = set(map(tuple, top[keys].values)) & set(map(tuple, before[keys].values))
            assert (r.n_top, r.n_kept) == (len(top), len(kept))
            best = top.iloc[0]["name"]
            assert r.best_name == best or pd.isna(best) and r.best_name is None


def test_backtest_equals_plain_rank_correlation(spark):
    rng = np.random.default_rng(5)
    rows = [(league, season, f"p{rng.integers(0, 30)}", float(rng.integers(0, 9)), float(rng.integers(1, 6)),
             float(rng.integers(4, 9)), int(rng.integers(0, 4)))
            for league in (1, 2) for season in (2020, 2021, 2022, 2024) for _ in range(40)]
    rows += [(3, 2020, f"p{i}", 7.0, float(i), 6.0, 9) for i in range(5)]
    rows += [(3, 2021, f"p{i}", 7.0, float(i), float(i), 9) for i in range(5)]
    rows += [(4, 2020, "one", 7.0, 1.0, 6.0, 9), (4, 2021, "one", 7.0, 1.0, 6.0, 9), (4, 2021, None, 7.0, 1.0, 6.0, 9),
             (5, 2020, "a", None, 1.0, 6.0, 9), (5, 2021, "a", 7.0, 1.0, None, 9)]
    names = ["league_id", "season", "name", "score", "market_value", "fantasy_avg", "appearances"]
    df = spark.createDataFrame(rows, "league_id long, season int, name string, score double, market_value double, "
                                     "fantasy_avg double, appearances long")
    out = {(r.league_id, r.season): r for r in insight.score_backtest(df).collect()}
    pdf = pd.DataFrame(rows, columns=names)
    assert set(out) == {(1, 2020), (1, 2021), (2, 2020), (2, 2021), (3, 2020), (4, 2020), (5, 2020)}
    for (league, season), r in out.items():
        now = pdf[(pdf.league_id == league) & (pdf.season == season)].groupby("name")[["score", "market_value"]].max()
        later = pdf[(pdf.league_id == league) & (pdf.season == season + 1) & (pdf.appearances > 0)]
        both = now.join(later.groupby("name")["fantasy_avg"].max(), how="inner").dropna().rank()
        assert r.n_players == len(both)
        for got, column in ((r.score_corr, "score"), (r.value_corr, "market_value")):
            constant = len(both) < 2 or both[column].nunique() < 2 or both.fantasy_avg.nunique() < 2
            assert got == (None if constant else pytest.approx(np.corrcoef(both[column], both.fantasy_avg)[0, 1]))


def test_value_trend_compares_first_and_last_upload(spark):
    rows = [(upload, 1, 2024, order, name, value, f"2024-09-{day:02d}") for upload, day, players in (
        (5, 1, [("a", 3.0), ("a", 9.0), ("b", 4.0), (None, 1.0), ("gone", 2.0)]),
        (4, 2, [("a", 100.0), ("between", 1.0)]),
        (6, 3, [("b", 4.0), ("a", 5.0), ("new", float("nan"))]),
    ) for order, (name, value) in enumerate(players)] + [(9, 2, 2024, 0, "a", 1.0, "2024-09-01")]
    df = spark.createDataFrame(rows, "upload_id long, league_id long, season int, row_ord long, name string, "
                                     "market_value double, loaded_at string")
    df = df.withColumns({"loaded_at": F.to_timestamp("loaded_at"), "source_file": F.lit("x")})
    out = {r.name: (r.first_value, r.last_value, r.change) for r in sheets.player_value_trend(df).collect()}
    assert out == {"a": (3.0, 5.0, 2.0), "b": (4.0, 4.0, 0.0), "gone": (2.0, None, None), "new": (None, None, None)}


def test_reports_are_published_together(spark, data_dir, tmp_path, monkeypatch):
    t, out = Tables(spark, f"{data_dir}/odd"), str(tmp_path / "reports")
    tables = (t.quote_sheets, t.stat_sheets, t.league_settings)
    first = plans.publish_reports(*tables, out)
    before = {name: versions.read_scopes(spark, out, name).toPandas() for name in ("league_reports", "leaderboard", "role_stats")}
    scored = scoring.score_players_with_settings(*tables)
    assert first.count() == scored.select(*SCOPE).distinct().count()
    boards = reports.leaderboard(scored).orderBy("position").toPandas()
    for r in first.collect():
        names = boards[(boards.league_id == r.league_id) & (boards.season == r.season)]["name"].tolist()
        assert r.top_names == [n if isinstance(n, str) else None for n in names]
        assert r.comparable is None or r["mode"] == "percentile"

    def same(name):
        # Means may differ in the last digit, as sums depend on the order of rows.
        same_rows(before[name], versions.read_scopes(spark, out, name).toPandas())

    one = first.select(*SCOPE).limit(1).cache()
    limited = [df.join(one, SCOPE, "left_semi") for df in tables]
    # A run that stops between the tables changes nothing.
    with monkeypatch.context() as patched:
        patched.setattr(versions, "commit_scopes", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            plans.publish_reports(limited[0].limit(0), *limited[1:], out, one)
    for name in before:
        same(name)
    # One league-season published again: the same rows, all others as they were.
    plans.publish_reports(*limited, out, one)
    for name in before:
        same(name)
    # Without sheets its rows go from every table.
    plans.publish_reports(limited[0].limit(0), *limited[1:], out, one)
    for name in before:
        assert versions.read_scopes(spark, out, name).join(one, SCOPE, "left_semi").count() == 0
