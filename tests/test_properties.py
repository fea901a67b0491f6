"""Properties of ranks, gaps and positions on generated inputs."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rosterscope.operators import ranking, reports, trades

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(values, min_size=1, max_size=3))
def test_percentile_ranks_sum_to_n_plus_one_over_two(spark, groups):
    rows = [(g, v) for g, vals in enumerate(groups) for v in vals]
    df = spark.createDataFrame(rows, "g int, v double")
    ranked = ranking.with_pct_ranks(df, {"p": "v"}, ["g"]).collect()
    for g, vals in enumerate(groups):
        n = sum(v is not None for v in vals)
        ps = [r["p"] for r in ranked if r["g"] == g and r["v"] is not None]
        assert all(r["p"] is None for r in ranked if r["g"] == g and r["v"] is None)
        if n:
            assert math.isclose(sum(p * n for p in ps), n * (n + 1) / 2, rel_tol=1e-9)
            assert all(0 < p <= 1 for p in ps)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=st.floats(0, 1e6), b=st.floats(0, 1e6))
def test_gap_is_symmetric_and_bounded(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a double, b double")
    r = df.select(trades.gap_pct_expr("a", "b").alias("ab"), trades.gap_pct_expr("b", "a").alias("ba")).first()
    assert r["ab"] == r["ba"]
    assert 0 <= r["ab"] <= 200 + 1e-9


def test_directory_splits_a_hot_name_into_chunks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "EXPLODE_CHUNK", 3)
    names = ["hot"] * 10 + ["a", "b", None]
    df = spark.createDataFrame([(1, 2024, n) for n in names], "league_id long, season int, name string")
    got = reports.player_directory(df).orderBy("position").collect()
    assert [r["position"] for r in got] == list(range(1, 14))
    assert [r["name"] for r in got] == ["a", "b"] + ["hot"] * 10 + [None]


def test_top_k_keeps_k_per_group(spark):
    df = spark.range(0, 50).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    top = ranking.top_k_per_group(df, ["g"], [F.col("v").desc()], 4).collect()
    assert sorted((r["g"], r["position"]) for r in top) == [(g, p) for g in range(3) for p in range(1, 5)]
