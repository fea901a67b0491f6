"""Keeps score benchmarks up to date without scoring unchanged league-seasons again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterscope.config import SCOPE
from rosterscope.operators import benchmarks, scoring
from rosterscope.plans.refresh import sheet_versions
from rosterscope.plans.versions import latest_run, publish_scopes, read_scopes
from rosterscope.sources.tables import Tables
from rosterscope.storage import cut, new_run_dir

SUMMARIES = "score_summaries"
SOURCES = "source_sheets"


def refresh_summaries(quote_sheets: DataFrame, stat_sheets: DataFrame, folder: str) -> DataFrame:
    """Summarise the scores of league-seasons whose current sheets changed; return all summaries.

    The uploads behind each summary are kept beside it, and both change in one commit.
    League-seasons that no longer have both sheets lose their summaries.
    """
    spark = quote_sheets.sparkSession
    versions = cut(sheet_versions(quote_sheets, stat_sheets))
    stale = versions.select(*SCOPE)
    if latest_run(spark, folder) is not None:
        known = read_scopes(spark, folder, SOURCES).select(*versions.columns)
        stale = versions.exceptAll(known).unionByName(known.exceptAll(versions)).select(*SCOPE).distinct()
    stale = cut(stale)
    if not stale.isEmpty():
        scored = scoring.score_players(*[sheets.join(stale, list(SCOPE), "left_semi")
                                         for sheets in (quote_sheets, stat_sheets)])
        sources = versions.join(stale, list(SCOPE), "left_semi")
        publish_scopes({SUMMARIES: benchmarks.summarise_scores(scored), SOURCES: sources}, sources, folder, stale)
    return read_scopes(spark, folder, SUMMARIES)


def season_score_benchmarks(spark: SparkSession, root: str) -> DataFrame:
    """Score quartiles per season and role over all leagues, from summaries in a new folder."""
    t = Tables(spark, root)
    return benchmarks.season_benchmarks(
        refresh_summaries(t.quote_sheets, t.stat_sheets, new_run_dir(spark, "score-benchmarks")))
