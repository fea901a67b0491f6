"""Name repairs and fair swaps against comparing every pair."""

from __future__ import annotations

import random

import pytest

from rosterscope.operators import repairs, swaps
from rosterscope.plans import reports, trades

SCOPE = ["league_id", "season"]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def folded(name: str) -> str:
    return name.strip(" ").lower()


def closest(name: str, known: list[str]):
    return min(((edits(folded(name), folded(k)), k) for k in known), default=(None, None))


@pytest.mark.parametrize("names_per_block", [3, 256])
def test_suggestions_are_the_nearest_names(spark, monkeypatch, names_per_block):
    monkeypatch.setattr(repairs, "NAMES_PER_BLOCK", names_per_block)
    rng = random.Random(7)

    def names(n):
        return sorted({"".join(rng.choices("aBbcé ", k=rng.randint(0, 7))) for _ in range(n)})

    known = {g: names(n) for g, n in (("x", 60), ("y", 1), ("z", 0))}
    lost = {g: [*names(80), "ROSSI ", "a much longer name"] for g in known}
    tables = [spark.createDataFrame([(g, n) for g in table for n in table[g]], "g string, name string")
              for table in (lost, known)]
    out = repairs.nearest_names(*tables, ["g"]).collect()
    assert len(out) == sum(map(len, lost.values()))
    for r in out:
        assert (r.distance, r.suggestion) == closest(r.name, known[r.g]), r


def test_lost_names_of_sheets_and_trades_are_repaired(spark, data_dir):
    root = f"{data_dir}/odd"
    out = trades.suggest_name_repairs(spark, root).toPandas()
    assert not out.duplicated([*SCOPE, "source", "name"]).any() and set(out.source) == {"quotes", "legs"}
    players = {}
    for r in reports.classic_scores(spark, root).select(*SCOPE, "name").distinct().collect():
        players.setdefault((r.league_id, r.season), []).append(r.name)
    legs = out[out.source == "legs"]
    for r in legs.sample(min(len(legs), 60), random_state=1).itertuples():
        known = [n for n in players.get((r.league_id, r.season), []) if n]
        assert r.name not in known and r.n_uses > 0
        if known:
            assert (r.distance, r.suggestion) == closest(r.name, known)


@pytest.mark.parametrize("gap", [10.0, 35.0, 0.0])
def test_swaps_equal_comparing_all_pairs(spark, gap):
    rng = random.Random(4)
    rows = [(scope, 2024, f"p{i}", rng.choice([0.0, 5.0, 100.0, 104.0, rng.uniform(1, 900), None]),
             rng.choice([0.0, 1.0, 10.0, rng.uniform(1, 50), None]))
            for scope, n in ((1, 90), (2, 3), (3, 1)) for i in range(n)]
    rows += [(1, 2024, "p1", 50.0, 3.0), (1, 2024, None, 100.0, 1.0), (1, 2024, "", 100.0, 1.0)]
    scored = spark.createDataFrame(rows, "league_id long, season int, name string, score double, market_value double")
    players = {}
    for scope, _, name, score, value in rows:
        if name:
            scores, values = players.setdefault((scope, name), ([], []))
            scores += [] if score is None else [score]
            values += [] if value is None else [value]
    players = {k: (sum(s), sum(v) / len(v)) for k, (s, v) in players.items() if sum(s) > 0 and v and sum(v) > 0}
    out = swaps.best_fair_swaps(scored, gap).collect()
    assert {(r.league_id, r.name) for r in out} == set(players)
    for r in out:
        fair = [(-t / p, n) for (s, n), (t, p) in players.items() if s == r.league_id and n != r.name
                and abs(t - r.total) / ((t + r.total) / 2) * 100 <= gap]
        assert r.swap_name == min(fair, default=(0, None))[1]
        if fair:
            assert r.gap_pct <= gap + 1e-9 and (r.swap_total, r.swap_price) == pytest.approx(players[r.league_id, r.swap_name])
        else:
            assert r.swap_total is None and r.swap_price is None and r.gap_pct is None
