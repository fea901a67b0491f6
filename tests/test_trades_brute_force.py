"""Trade operators against brute force on small made-up leagues."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rosterscope.operators import trades
from rosterscope.sources.tables import SCHEMAS

SCORED = "league_id long, season int, quote_row_ord long, stat_row_ord long, name string, " \
         "role string, team string, score double, market_value double"


def _league(spark, seed=7):
    rnd = random.Random(seed)
    rows, k = [], 0
    for lg in (1, 2):
        for i in range(40):
            name = f"n{i:02d}"
            for _ in range(1 if i % 7 else 2):       # some names have two scored rows
                k += 1
                score = None if i == 13 else float(rnd.choice([0, 50, 120, 120, 256, 256, 300, rnd.randint(1, 900)]))
                rows.append((lg, 2024, k, k, name, "Att", "T", score, float(rnd.randint(1, 99))))
    scored = spark.createDataFrame(rows, SCORED)
    offers, legs = [], []
    for tid in range(1, 81):
        lg = 1 + tid % 2
        offers.append((tid, lg, 2024, "A team", "B team", None, None))
        for side in "AB":
            for slot in range(1, rnd.randint(1, 3) + 1):
                legs.append((tid, side, slot, f"n{rnd.randint(0, 41):02d}"))
    return (scored, spark.createDataFrame(offers, SCHEMAS["trade_offers"]),
            spark.createDataFrame(legs, SCHEMAS["trade_legs"]), rows, offers, legs)


def _gap(a, b):
    m = (a + b) / 2
    return 0.0 if m == 0 else abs(a - b) / m * 100


def test_balancing_suggestions_match_brute_force(spark):
    scored, offers, legs, rows, offer_rows, leg_rows = _league(spark)
    judged = trades.evaluate_trades(offers, legs, scored)
    got = {r["trade_id"]: r for r in trades.balancing_suggestions(offers, legs, scored, judged).collect()}
    sums = {}
    for lg, _, _, _, name, _, _, score, _ in rows:
        sums.setdefault((lg, name), []).append(score)
    totals = {k: sum(s for s in v if s is not None) for k, v in sums.items()}
    unfair = [r for r in judged.collect() if r["well_formed"] and not r["valid"]]
    assert unfair and set(got) == {r["trade_id"] for r in unfair}
    for r in unfair:
        lg = r["league_id"]
        named = {n for t, _, _, n in leg_rows if t == r["trade_id"]}
        light, heavy = min(r["total_a"], r["total_b"]), max(r["total_a"], r["total_b"])
        options = sorted((_gap(light + c, heavy), name, c) for (l2, name), c in totals.items()
                         if l2 == lg and c > 0 and name not in named)
        g = got[r["trade_id"]]
        assert g["light_side"] == ("A" if r["total_a"] < r["total_b"] else "B")
        if not options:
            assert g["best_name"] is None
            continue
        assert (g["best_name"], g["added_score"]) == (options[0][1], options[0][2]), r["trade_id"]
        assert math.isclose(g["new_gap_pct"], options[0][0], abs_tol=1e-9)


def test_threshold_sweep_matches_brute_force(spark):
    scored, offers, legs, *_ = _league(spark)
    judged = trades.evaluate_trades(offers, legs, scored)
    ok = [r for r in judged.collect() if r["well_formed"]]
    sweep = trades.threshold_sweep(judged).where(F.col("league_id") == 1).collect()
    assert len(sweep) == 201
    for row in sweep:
        gaps = [r["gap_pct"] for r in ok if r["league_id"] == 1]
        assert row["n_trades"] == len(gaps)
        assert row["n_valid"] == sum(g <= row["threshold_pct"] for g in gaps)


def test_side_totals_count_names_once_and_all_their_rows(spark):
    scored, offers, legs, rows, _, leg_rows = _league(spark)
    got = {(r["trade_id"], r["side"]): r for r in
           trades.trade_side_totals(offers, legs, scored).collect()}
    for (tid, side), r in got.items():
        lg = 1 + tid % 2
        names = {n for t, s, _, n in leg_rows if t == tid and s == side}
        matched = [x for x in rows if x[0] == lg and x[4] in names]
        assert r["n_names"] == len(names)
        assert r["n_rows"] == len(matched)
        assert math.isclose(r["total_score"], sum(x[7] for x in matched if x[7] is not None),
                            abs_tol=1e-9)
