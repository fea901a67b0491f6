"""Report jobs over a folder of league tables: ``job(spark, root) -> DataFrame``.

Each job scores the current sheets first (classic or role-percentile mode), then
reads the unfiltered scored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterscope.config import DEFAULT_CONFIG, PERCENTILE_CONFIG
from rosterscope.operators import insight, misfiling, reports, scoring, sheets, swaps, weights
from rosterscope.plans.versions import publish_scopes, read_scopes
from rosterscope.sources.tables import Tables
from rosterscope.storage import cut, new_run_dir

# Filters of the filtered leaderboard job: defenders and midfielders with at least
# 20 appearances, any club.
FILTERED_ROLES = ("Dif", "Cen")
FILTERED_TEAMS = None
FILTERED_MIN_APPEARANCES = 20


def classic_scores(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return scoring.score_players(t.quote_sheets, t.stat_sheets, DEFAULT_CONFIG)


def percentile_scores(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return scoring.score_players(t.quote_sheets, t.stat_sheets, PERCENTILE_CONFIG)


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 classic scores of each league-season, numbered and rounded."""
    return reports.leaderboard(classic_scores(spark, root))


def leaderboard_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Top 100 role-percentile scores of each league-season."""
    return reports.leaderboard(percentile_scores(spark, root))


def leaderboard_filtered(spark: SparkSession, root: str, roles=FILTERED_ROLES,
                         teams=FILTERED_TEAMS, min_appearances=FILTERED_MIN_APPEARANCES) -> DataFrame:
    """Leaderboard after role, club and appearance filters, applied after scoring."""
    return reports.leaderboard(reports.filter_players(
        classic_scores(spark, root), roles=None if roles is None else list(roles),
        teams=None if teams is None else list(teams), min_appearances=min_appearances))


def undervalued_players(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best score-per-price players of each league-season."""
    return reports.undervalued(classic_scores(spark, root))


def value_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Score per unit of market value of every scored row."""
    return reports.value_ratios(classic_scores(spark, root))


def player_directory(spark: SparkSession, root: str) -> DataFrame:
    """Sorted scored names per league-season, duplicates kept."""
    return reports.player_directory(classic_scores(spark, root))


def filter_domains(spark: SparkSession, root: str) -> DataFrame:
    """Roles, clubs and highest appearances the leaderboard filters offer."""
    return reports.filter_domains(classic_scores(spark, root))


def role_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-role cards of role-percentile scores."""
    return reports.role_summary(percentile_scores(spark, root))


def league_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline statistics of classic scores per league-season."""
    return reports.league_summary(classic_scores(spark, root))


def role_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-role statistics of classic scores."""
    return reports.role_stats(classic_scores(spark, root))


def role_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per-role spread of role-percentile scores."""
    return reports.role_ranges(percentile_scores(spark, root))


def role_comparability(spark: SparkSession, root: str) -> DataFrame:
    """Whether role-percentile score ranges are alike across roles."""
    return reports.role_comparability(percentile_scores(spark, root))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of classic scores per role and league-season."""
    return reports.score_distribution(classic_scores(spark, root))


def score_vs_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Data behind the score-versus-price and score-versus-rating charts."""
    return reports.score_vs_metrics(classic_scores(spark, root))


def club_strength(spark: SparkSession, root: str) -> DataFrame:
    """Scored players summarised by real club."""
    return reports.club_strength(classic_scores(spark, root))


def cross_league_player_consensus(spark: SparkSession, root: str) -> DataFrame:
    """How each name's role-percentile score varies across leagues of a season."""
    return reports.cross_league_consensus(percentile_scores(spark, root))


def player_score_history(spark: SparkSession, root: str) -> DataFrame:
    """Each player's best score beside the previous scored season in the league."""
    return reports.player_score_history(classic_scores(spark, root))


def season_top_players(spark: SparkSession, root: str) -> DataFrame:
    """The 100 best classic scores of each season across all leagues."""
    return reports.season_top_players(classic_scores(spark, root))


# --- sheet checks ---------------------------------------------------------------------

def sheet_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Dirty-row counts per uploaded sheet."""
    t = Tables(spark, root)
    return sheets.sheet_quality_report(t.quote_sheets, t.stat_sheets)


def repeated_sheet_names(spark: SparkSession, root: str) -> DataFrame:
    """Names repeated within one uploaded sheet."""
    t = Tables(spark, root)
    return sheets.repeated_sheet_names(t.quote_sheets, t.stat_sheets)


def unmatched_sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current sheet rows the name join drops."""
    t = Tables(spark, root)
    return sheets.unmatched_rows(t.quote_sheets, t.stat_sheets)


def sheet_attribute_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Matched players whose role or club differs between the two sheets."""
    t = Tables(spark, root)
    return sheets.attribute_conflicts(t.quote_sheets, t.stat_sheets)


def sheet_revision_diff(spark: SparkSession, root: str) -> DataFrame:
    """Players added, removed and re-priced by a price-list re-upload."""
    t = Tables(spark, root)
    return sheets.sheet_revision_diff(t.quote_sheets)


# --- approximate statistics -----------------------------------------------------------

def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch quartiles of classic scores per role and league-season."""
    from rosterscope.operators import approx

    return approx.score_quantiles(classic_scores(spark, root))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct names in the current price lists of each season."""
    from rosterscope.operators import approx

    t = Tables(spark, root)
    return approx.distinct_names(sheets.current_rows(t.quote_sheets))


def approx_percentile_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based percentile ranks of the four scored measures per matched player."""
    from rosterscope.operators import approx

    t = Tables(spark, root)
    joined = sheets.join_current_sheets(t.quote_sheets, t.stat_sheets)
    ranked = approx.approx_pct_ranks(joined, scoring.PCT_COLUMNS)
    return ranked.select("league_id", "season", "quote_row_ord", "stat_row_ord", *scoring.PCT_COLUMNS)


def approx_requested_players(spark: SparkSession, root: str) -> DataFrame:
    """Names that dominate trade legs across all leagues and seasons."""
    from rosterscope.operators import approx

    return approx.heavy_names(Tables(spark, root).trade_legs)


def best_fair_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Every player's fair one-for-one trade that brings in the most score per price."""
    return swaps.best_fair_swaps(classic_scores(spark, root))


def weight_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How far each scoring weight, at every slider position, moves the leaderboard."""
    t = Tables(spark, root)
    return insight.weight_sensitivity(scoring.scoring_features(t.quote_sheets, t.stat_sheets))


def score_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well scores, against market values alone, foretell next season's ratings."""
    return insight.score_backtest(classic_scores(spark, root))


def forecast_player_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every player's rating in the league's next season, with its forecast."""
    from rosterscope.operators import forecast

    return forecast.forecast_ratings(classic_scores(spark, root))


def player_value_trend(spark: SparkSession, root: str) -> DataFrame:
    """Change of each player's market value from a season's first to its last price list."""
    return sheets.player_value_trend(Tables(spark, root).quote_sheets)


def recommend_weights(spark: SparkSession, root: str) -> DataFrame:
    """The weights whose scores would have foretold each league's later ratings best."""
    t = Tables(spark, root)
    features = scoring.with_features(sheets.join_current_sheets(t.quote_sheets, t.stat_sheets))
    return weights.recommend_weights(cut(features))


def find_misfiled_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Uploads with the season that their players fit best."""
    t = Tables(spark, root)
    return misfiling.find_misfiled_sheets(t.quote_sheets, t.stat_sheets)


def publish_reports(quote_sheets: DataFrame, stat_sheets: DataFrame, league_settings: DataFrame,
                    output: str, scopes: DataFrame | None = None) -> DataFrame:
    """Publish every report of each league-season, scored under its own current settings.

    All tables under ``output`` change together: a run that stops early changes none.
    ``scopes`` names the league-seasons that the inputs are limited to; all others keep their
    published rows.  Returns the summary of every published league-season.
    """
    scored = scoring.score_players_with_settings(quote_sheets, stat_sheets, league_settings)
    tables = {
        "leaderboard": reports.leaderboard(scored),
        "undervalued_players": reports.undervalued(scored),
        "league_summary": reports.league_summary(scored),
        "role_stats": reports.role_stats(scored),
        "score_distribution": reports.score_distribution(scored),
        "role_comparability": reports.role_comparability(scored.where(F.col("mode") == "percentile")),
    }
    tables = {name: cut(df) for name, df in tables.items()}
    publish_scopes({**tables, "league_reports": reports.league_reports(scored, tables)}, scored, output, scopes)
    return read_scopes(scored.sparkSession, output, "league_reports")


def publish_league_reports(spark: SparkSession, root: str) -> DataFrame:
    """Publishes all league-seasons' reports to a new folder and returns their summary."""
    t = Tables(spark, root)
    return publish_reports(t.quote_sheets, t.stat_sheets, t.league_settings, new_run_dir(spark, "league-reports"))
