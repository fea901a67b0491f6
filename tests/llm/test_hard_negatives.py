"""Hard negatives against every pair compared in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterscope.llm import hard_negatives
from rosterscope.llm.combiner import Combiner

SCHEMA = "vec_id long, label int, vector array<double>, id string, x int"


def brute_force(rows, positives, negatives, floor_pct):
    out = []
    usable = {i: (label, v) for i, label, v in rows
              if None not in (i, label, v) and all(x is not None and abs(x) < float("inf") for x in v)}
    for a, (label, vector) in usable.items():
        if a % 5:
            continue
        scores = sorted(((-sum(int(p) * int(q) for p, q in zip(vector, v)), i, kind == label)
                         for i, (kind, v) in usable.items() if i != a))
        for best, p, _ in [s for s in scores if s[2]][:positives]:
            near = [(s, i) for s, i, same in scores
                    if not same and floor_pct * -best <= 100 * -s <= 100 * -best][:negatives]
            out += [(a, p, n, i, -best, -s) for n, (s, i) in enumerate(near, 1)]
    return sorted(out)


def mined(spark, rows, **options):
    df = spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA).repartition(3)
    return sorted(map(tuple, hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 5 == 0, **options).collect()))


@pytest.mark.parametrize("anchors_per_block", [7, 1000])
def test_negatives_equal_brute_force(spark, monkeypatch, anchors_per_block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", anchors_per_block)
    monkeypatch.setattr(hard_negatives, "TILE", 16)
    rng = random.Random(2)
    # Few distinct components make many equal scores, some below zero.
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [float(rng.randint(-2, 4)) for _ in range(4)]) for i in range(120)]
    rows += [(i, 0, [3.0, 3.0, 3.0, 3.0]) for i in range(200, 240)]
    rows += [(300, None, [1.0] * 4), (305, 1, None), (310, 1, [1.0, None, 1.0, 1.0]), (None, 1, [1.0] * 4),
             (315, 1, [float("nan")] * 4), (320, 1, [float("inf"), 1.0, 1.0, 1.0]), (325, 9, [1.0] * 4)]
    assert mined(spark, rows) == brute_force(rows, 5, 5, 80)
    assert mined(spark, rows, positives=2, negatives=9, floor_pct=50) == brute_force(rows, 2, 9, 50)


def test_repeated_rows_few_rows_and_large_numbers(spark):
    rows = [(0, 1, [2.0 ** 40, 3.0]), (1, 1, [2.0 ** 20, 5.0]), (2, 2, [2.0 ** 20, 4.0]), (3, 2, [2.0 ** 20 - 1, 4.0])]
    want = brute_force(rows, 5, 5, 80)
    assert [r[3] for r in want] == [2, 3]
    assert mined(spark, rows * 3) == want
    assert mined(spark, rows[:1]) == []
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_combiner_keeps_what_sorting_would(monkeypatch):
    monkeypatch.setattr("rosterscope.llm.combiner.ROOM", 50)
    rng, best = np.random.default_rng(4), Combiner(6, 3)
    rows = [np.stack([rng.integers(0, 5, 40), rng.integers(-3, 4, 40), rng.integers(0, 900, 40)]) for _ in range(20)]
    for part in rows:
        best.add(*part)
    every = sorted((g, -s, i) for g, s, i in np.concatenate(rows, axis=1).T.tolist())
    want = [r for k, r in enumerate(every) if k < 3 or every[k - 3][0] != r[0]]
    assert [(g, -s, i) for g, s, i in best.best().T.tolist()] == want
