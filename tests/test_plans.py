"""Physical plans: distributed, JVM-side, pruned and without all-pairs joins."""

from __future__ import annotations

import os

import pytest

from rosterscope.plans import reports, scoring, trades

JOBS = [
    scoring.score_players_classic,
    scoring.score_players_percentile,
    scoring.score_players_league_settings,
    reports.leaderboard,
    reports.player_directory,
    reports.score_distribution,
    reports.league_summary,
    reports.sheet_quality_report,
    trades.evaluate_trades,
    trades.quarantine_malformed_trades,
    trades.trade_gap_threshold_sweep,
    trades.most_requested_players,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, data_dir, job):
    plan = _plan(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def _formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def _read_schemas(df):
    text = _formatted(df)
    return [line.split("struct<", 1)[1].rstrip(">") for line in text.splitlines()
            if line.startswith("ReadSchema: struct<")]


def test_scans_read_only_needed_columns(spark, data_dir):
    df = scoring.score_players_classic(spark, os.path.join(data_dir, "sf0.001"))
    schemas = _read_schemas(df)
    assert schemas
    for schema in schemas:
        # scoring never reads the sheets' file names, and the stats side never its team
        assert "source_file" not in schema
        if "goals" in schema:
            assert "team" not in schema


def test_filters_reach_the_scan(spark, data_dir):
    df = reports.leaderboard_filtered(spark, os.path.join(data_dir, "sf0.001"))
    pushed = [line for line in _formatted(df).splitlines() if line.startswith("PushedFilters:")]
    assert any("GreaterThanOrEqual(appearances,20)" in p and "In(role" in p for p in pushed)


def test_sheets_are_joined_once(spark, data_dir):
    plan = _formatted(scoring.scoring_features(spark, os.path.join(data_dir, "sf0.001")))
    scans = [line for line in plan.splitlines() if line.startswith("Location: ")]
    assert 0 < len(scans) <= 8
    assert not any("_sheets.parquet" in line for line in scans)
