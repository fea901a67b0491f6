"""Scoring jobs over a folder of league tables: ``job(spark, root) -> DataFrame``.

Each job reads only the tables it needs, with explicit schemas, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterscope.config import DEFAULT_CONFIG, PERCENTILE_CONFIG, SCOPE
from rosterscope.operators import scoring, sheets
from rosterscope.sources.tables import Tables


def current_sheet_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Current price-list and statistics upload of every league-season."""
    t = Tables(spark, root)
    return sheets.current_sheet_uploads(t.quote_sheets, t.stat_sheets)


def join_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Current price lists joined to current statistics by exact player name."""
    t = Tables(spark, root)
    return sheets.join_current_sheets(t.quote_sheets, t.stat_sheets)


def scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Every scoring ingredient per matched player, default weights."""
    t = Tables(spark, root)
    return scoring.scoring_features(t.quote_sheets, t.stat_sheets)


def score_players_classic(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every matched player in the default classic mode."""
    t = Tables(spark, root)
    return scoring.score_players(t.quote_sheets, t.stat_sheets, DEFAULT_CONFIG)


def score_players_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every matched player with per-role percentile normalisation."""
    t = Tables(spark, root)
    return scoring.score_players(t.quote_sheets, t.stat_sheets, PERCENTILE_CONFIG)


def current_league_settings(spark: SparkSession, root: str) -> DataFrame:
    """Current scoring settings of every league-season, with the weight warning."""
    t = Tables(spark, root)
    return scoring.current_settings(t.league_settings)


def score_players_league_settings(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every scope under that league's own current settings."""
    t = Tables(spark, root)
    return scoring.score_players_with_settings(t.quote_sheets, t.stat_sheets, t.league_settings)


__all__ = [
    "SCOPE", "current_sheet_uploads", "join_sheets", "scoring_features", "score_players_classic",
    "score_players_percentile", "current_league_settings", "score_players_league_settings",
]
