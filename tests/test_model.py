"""The acceptance model learns a signal when one exists (made-up offers)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rosterscope.operators import model


def test_model_beats_majority_on_held_out_offers(spark):
    rnd = random.Random(3)
    rows = []
    for tid in range(4000):
        gap = rnd.uniform(0, 150)
        accepted = 1.0 if rnd.random() < (0.85 if gap < 40 else 0.1) else 0.0
        rows.append((tid, 1 + tid % 4, 2024, f"t{tid % 9}", f"t{(tid + 1) % 9}", 500.0, 500.0 + gap,
                     gap, 50.0, 60.0, 1.0, 1.0 if gap <= 10 else 0.0, accepted))
    df = spark.createDataFrame(rows, "trade_id long, league_id long, season int, from_team string, "
                                     "to_team string, total_a double, total_b double, gap_pct double, "
                                     "mean_value_a double, mean_value_b double, well_formed_f double, "
                                     "valid_f double, label double")
    df = df.withColumn("holdout", (F.abs(F.xxhash64("trade_id")) % 5) == 0)
    out = model.fit_and_score(df).where("holdout").toPandas()
    majority = max(out.label.mean(), 1 - out.label.mean())
    accuracy = (out.predicted == out.label).mean()
    assert accuracy > majority + 0.1
    assert out.p_accept.between(0, 1).all()


def test_labels_come_from_the_last_decided_ruling(spark):
    rulings = spark.createDataFrame(
        [(1, 1, "accepted", 5), (2, 1, "rejected", 9), (3, 2, "rejected", 5), (4, 2, "accepted", 5),
         (5, 3, "accepted", 1), (6, 3, "deferred", 2), (5, 3, "accepted", 1)],
        "ruling_id long, trade_id long, status string, t int").withColumn("ruled_at", F.timestamp_seconds("t"))
    got = {r["trade_id"]: r["label"] for r in model.final_rulings(rulings).collect()}
    assert got == {1: False, 2: True, 3: None}


def test_rates_leave_out_own_and_held_out_labels(spark):
    rows = [(i, 1, 2024, "many", "x", float(i % 4 == 0), False) for i in range(40)]
    rows += [(100, 2, 2024, "once", "y", 1.0, False), (101, 3, 2024, "once", "z", 0.0, False),
             (102, 1, 2024, "many", "x", 1.0, True), (103, 4, 2024, None, None, None, False)]
    df = spark.createDataFrame(rows, "trade_id long, league_id long, season int, from_team string, "
                                     "to_team string, label double, holdout boolean")
    got = {r["trade_id"]: r for r in model.with_rates(df).collect()}
    overall = 11 / 42
    for trade in (100, 101, 103):
        assert abs(got[trade]["proposer_rate"] - overall) < 1e-12
    held_out = (10 + overall * model.PRIOR_WEIGHT) / (40 + model.PRIOR_WEIGHT)
    assert abs(got[102]["league_rate"] - held_out) < 1e-12
