"""Every job that has reference SQL returns the same rows as that SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from rosterscope import reference_sql
from rosterscope.plans import reports, scoring, trades
from tests.helpers import duckdb_rows, same_rows

JOBS = {
    "current_sheet_uploads": scoring.current_sheet_uploads,
    "join_sheets": scoring.join_sheets,
    "scoring_features": scoring.scoring_features,
    "score_players_classic": scoring.score_players_classic,
    "score_players_percentile": scoring.score_players_percentile,
    "current_league_settings": scoring.current_league_settings,
    "leaderboard": reports.leaderboard,
    "leaderboard_percentile": reports.leaderboard_percentile,
    "leaderboard_filtered": reports.leaderboard_filtered,
    "value_ratios": reports.value_ratios,
    "undervalued_players": reports.undervalued_players,
    "filter_domains": reports.filter_domains,
    "role_summary": reports.role_summary,
    "league_summary": reports.league_summary,
    "role_stats": reports.role_stats,
    "role_ranges": reports.role_ranges,
    "role_comparability": reports.role_comparability,
    "club_strength": reports.club_strength,
    "season_top_players": reports.season_top_players,
    "unmatched_sheet_rows": reports.unmatched_sheet_rows,
    "sheet_attribute_conflicts": reports.sheet_attribute_conflicts,
    "repeated_sheet_names": reports.repeated_sheet_names,
    "trade_side_totals": trades.trade_side_totals,
    "evaluate_trades": trades.evaluate_trades,
    "trade_status_current": trades.trade_status_current,
    "open_offers": trades.open_offers,
    "offer_arrival_delays": trades.offer_arrival_delays,
    "delivery_duplicates_report": trades.delivery_duplicates_report,
    "most_requested_players": trades.most_requested_players,
    "sheet_quality_report": reports.sheet_quality_report,
    "sheet_revision_diff": reports.sheet_revision_diff,
    "team_trade_activity": trades.team_trade_activity,
    "accepted_unfair_trades": trades.accepted_unfair_trades,
    "league_trade_fairness": trades.league_trade_fairness,
    "manager_trade_ledger": trades.manager_trade_ledger,
    "player_trade_demand": trades.player_trade_demand,
    "quarantine_malformed_trades": trades.quarantine_malformed_trades,
    "trade_detail": trades.trade_detail,
    "player_score_history": reports.player_score_history,
    "cross_league_player_consensus": reports.cross_league_player_consensus,
    "score_vs_metrics": reports.score_vs_metrics,
    "score_distribution": reports.score_distribution,
    "player_directory": reports.player_directory,
    "score_players_league_settings": scoring.score_players_league_settings,
    "evaluate_trades_league_settings": trades.evaluate_trades_league_settings,
    "trade_gap_threshold_sweep": trades.trade_gap_threshold_sweep,
    "player_value_trend": reports.player_value_trend,
    "best_fair_swaps": reports.best_fair_swaps,
    "weight_sensitivity": reports.weight_sensitivity,
    "find_misfiled_sheets": reports.find_misfiled_sheets,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.ALL))
def test_job_matches_reference_sql(spark, data_dir, name, folder):
    root = os.path.join(data_dir, folder)
    expected = duckdb_rows(root, reference_sql.ALL[name])
    got = JOBS[name](spark, root).toPandas()
    same_rows(got[list(expected.columns)], expected)
