"""Approximate statistics stay within their stated error on made-up groups."""

from __future__ import annotations

import math
import random

from rosterscope.operators import approx, ranking


def _rows(seed=11):
    rnd = random.Random(seed)
    rows = []
    for g in range(3):
        for i in range(3000):
            v = None if i % 17 == 0 else float(rnd.choice([rnd.randint(0, 50), 7, 7, rnd.random() * 900]))
            rows.append((g, 2024, i, v))
    return rows


def test_sketch_ranks_within_a_hundredth_of_exact(spark):
    df = spark.createDataFrame(_rows(), "league_id long, season int, k long, v double")
    exact = {(r["league_id"], r["k"]): r["p"] for r in
             ranking.with_pct_ranks(df, {"p": "v"}, ["league_id", "season"]).collect()}
    got = approx.approx_pct_ranks(df, {"p": "v"}).collect()
    for r in got:
        e = exact[(r["league_id"], r["k"])]
        if e is None:
            assert r["p"] is None
        else:
            assert 0 < r["p"] <= 1 and abs(r["p"] - e) <= 0.01


def test_sketch_quartiles_respect_the_rank_error(spark):
    rows = [(g, 2024, "Att", v) for g, _, _, v in _rows() if v is not None]
    df = spark.createDataFrame(rows, "league_id long, season int, role string, score double")
    for r in approx.score_quantiles(df).collect():
        values = sorted(v for g, _, _, v in rows if g == r["league_id"])
        n = len(values)
        assert r["n"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert any(abs(k - math.ceil(p * n)) <= max(1, 0.01 * n) for k in ranks)


def test_heavy_names_and_distinct_estimates(spark):
    # made-up trade legs: one name in a third of the rows, blanks and a long tail
    names = ["star"] * 300 + ["", None] * 50 + [f"n{i}" for i in range(600)]
    legs = spark.createDataFrame([(i, "A", 1, n) for i, n in enumerate(names)],
                                 "trade_id long, side string, slot int, name string")
    heavy = {r["name"]: r["est_rows"] for r in approx.heavy_names(legs).collect()}
    assert heavy == {"star": 300}
    quotes = spark.createDataFrame([(2024, f"p{i % 700}") for i in range(5000)], "season int, name string")
    est = approx.distinct_names(quotes).first()
    assert abs(est["approx_names"] - 700) <= 0.05 * 700 and est["n_rows"] == 5000
