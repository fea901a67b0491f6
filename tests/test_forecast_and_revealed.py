"""Revealed player values against a direct solution; rating forecasts against what they may know."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from rosterscope import reference_sql
from rosterscope.operators.forecast import forecast_ratings
from rosterscope.operators.revealed import revealed_values
from rosterscope.plans.trades import revealed_player_values
from tests.helpers import duckdb_rows

PAID = "trade_id long, season int, name string, sign double, score double"
SCORED = ("league_id long, season int, name string, fantasy_avg double, appearances double, "
          "market_value double, quote double")

# The players of accepted, well-formed trades, written apart from the Spark operators.
PAID_SQL = f"""
WITH judged AS ({reference_sql.ALL['evaluate_trades']}),
status AS ({reference_sql.ALL['trade_status_current']}),
totals AS (SELECT league_id, season, name, sum(score) AS score
           FROM ({reference_sql.ALL['score_players_classic']}) GROUP BY ALL),
picked AS (SELECT trade_id, name, sum(CASE side WHEN 'A' THEN 1.0 ELSE -1.0 END) AS sign
           FROM (SELECT DISTINCT trade_id, side, name FROM trade_legs
                 WHERE side IN ('A', 'B') AND trim(name) <> '')
           GROUP BY ALL HAVING count(*) = 1)
SELECT trade_id, season, name, sign::DOUBLE AS sign, coalesce(score, 0) AS score
FROM picked JOIN judged USING (trade_id) JOIN status USING (trade_id) LEFT JOIN totals USING (league_id, season, name)
WHERE well_formed AND status = 'accepted'
"""


def solved(paid: pd.DataFrame) -> pd.Series:
    """The least-squares values, from one dense system with an equation per trade and per pick."""
    players = paid.groupby(["season", "name"]).ngroup().to_numpy()
    trades = pd.factorize(paid["trade_id"])[0]
    balance = np.zeros((trades.max() + 1, players.max() + 1))
    balance[trades, players] = paid["sign"]
    system = np.vstack([balance, np.eye(players.max() + 1)[players]])
    wanted = np.concatenate([np.zeros(len(balance)), paid["score"]])
    values = np.linalg.lstsq(system, wanted, rcond=None)[0]
    return pd.Series(values, paid.groupby(["season", "name"]).size().index)


def test_revealed_values_solve_the_balance_of_all_trades(spark):
    rng = np.random.default_rng(5)
    rows = []
    for trade in range(400):
        # A star is in a third of all trades; sides hold up to seven players, or none.
        picked = rng.choice(np.arange(1, 60), rng.integers(1, 14), replace=False).tolist()
        picked += [0] * (trade % 3 == 0)
        rows += [(trade, 2020 + trade % 2, f"p{i}", float(rng.choice([-1, 1])), float(rng.uniform(0, 900)))
                 for i in picked]
    paid = pd.DataFrame(rows, columns=["trade_id", "season", "name", "sign", "score"])
    for signs in (1.0, -1.0):
        found = revealed_values(spark.createDataFrame(paid.assign(sign=paid["sign"] * signs), PAID)).toPandas()
        found = found.set_index(["season", "name"]).sort_index()
        by_player = paid.groupby(["season", "name"])["score"]
        assert (found["revealed_value"] - solved(paid)).abs().max() < 0.01
        assert (found["n_trades"] == by_player.size()).all()
        assert np.allclose(found["mean_score"], by_player.mean())


def test_accepted_trades_of_all_leagues_reveal_values(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    paid = duckdb_rows(folder, PAID_SQL)
    found = revealed_player_values(spark, folder).toPandas().set_index(["season", "name"]).sort_index()
    by_player = paid.groupby(["season", "name"])["score"]
    assert len(found) > 100 and found.index.equals(by_player.size().index)
    assert (found["n_trades"] == by_player.size()).all()
    assert np.allclose(found["mean_score"], by_player.mean())
    assert (found["revealed_value"] - solved(paid)).abs().max() < 0.01


def test_no_trades_or_worthless_players_reveal_nothing(spark):
    assert revealed_values(spark.createDataFrame([], PAID)).count() == 0
    row = revealed_values(spark.createDataFrame([(1, 2020, "a", 1.0, 0.0)], PAID)).first()
    assert (row.n_trades, row.mean_score, row.revealed_value) == (1, 0.0, 0.0)


def made_up_players(seasons: range) -> pd.DataFrame:
    """Ratings that follow a lasting skill, in 20 leagues with noise of their own."""
    rng = np.random.default_rng(3)
    skill = rng.normal(6.2, 0.5, 80)
    return pd.DataFrame([(league, season, f"p{i}", rng.normal(skill[i], 0.2), float(rng.integers(0, 30)),
                          float(rng.integers(0, 40)), 5.0)
                         for season in seasons for league in range(20) for i in range(80)],
                        columns=[c.split()[0] for c in SCORED.split(", ")])


def test_forecasts_beat_the_mean_and_see_no_later_season(spark):
    players = made_up_players(range(2020, 2025))
    # Made-up faults: no name, a missing and an impossible measure.
    players.loc[3, "name"] = None
    players.loc[5, "market_value"] = None
    players.loc[7, "market_value"] = float("inf")
    found = forecast_ratings(spark.createDataFrame(players, SCORED)).toPandas()
    key = ["league_id", "season", "name"]
    assert len(found) == len(players) - 1 and not found.duplicated(key).any()
    assert found["forecast_avg"].notna().all()
    assert (found["holdout"] == (found["season"] >= 2023)).all()

    played = players[players["appearances"] > 0].assign(season=lambda p: p["season"] - 1)
    wanted = found[key].merge(played[[*key, "fantasy_avg"]], "left", key)["fantasy_avg"]
    assert np.allclose(found["next_avg"], wanted, equal_nan=True)

    held = found[found["holdout"] & found["next_avg"].notna()]
    mean = found.loc[~found["holdout"], "next_avg"].mean()
    assert ((held["forecast_avg"] - held["next_avg"]) ** 2).mean() < 0.5 * ((mean - held["next_avg"]) ** 2).mean()

    changed = players.copy()
    changed.loc[changed["season"] == 2024, "fantasy_avg"] = 1.0
    again = forecast_ratings(spark.createDataFrame(changed, SCORED)).toPandas()
    both = found.merge(again, on=key)
    both = both[both["season"] < 2024]
    assert np.allclose(both["forecast_avg_x"], both["forecast_avg_y"])


def test_without_a_later_season_there_is_no_forecast(spark):
    found = forecast_ratings(spark.createDataFrame(made_up_players(range(2024, 2025)), SCORED)).toPandas()
    assert len(found) == 1600 and found["forecast_avg"].isna().all() and found["holdout"].all()
    assert forecast_ratings(spark.createDataFrame([], SCORED)).count() == 0
