"""Batch jobs that write tables, with a command line.

    python -m rosterscope.plans.jobs <job> <tables folder> <output folder> [league:season ...]

Every output is a versioned table (see ``plans.versions``): a run commits new rows and
deletes nothing, and rerunning on unchanged inputs gives the same table.  Jobs on
league-seasons can be limited to some of them and leave all others as they are.
"""

from __future__ import annotations

import os
import sys
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterscope.config import DEFAULT_CONFIG, PERCENTILE_CONFIG, SCOPE
from rosterscope.operators import offers as offer_ops
from rosterscope.operators import scoring, sheets, trades
from rosterscope.plans import reports as report_plans
from rosterscope.plans import trades as trade_plans
from rosterscope.plans import workbooks as workbook_plans
from rosterscope.plans.versions import replace_scopes, replace_table
from rosterscope.sources import workbooks as wb
from rosterscope.sources.tables import Tables
from rosterscope.storage import cut


def _chosen(spark: SparkSession, scopes) -> DataFrame | None:
    return spark.createDataFrame(list(scopes), "league_id long, season int") if scopes else None


def _only(df: DataFrame, chosen: DataFrame | None) -> DataFrame:
    return df if chosen is None else df.join(chosen, list(SCOPE), "left_semi")


def _warn_of_weights(settings: DataFrame) -> None:
    flagged = scoring.weight_warnings(settings).count()
    if flagged:
        warnings.warn(f"{flagged} league-seasons have weights that do not sum to 1", stacklevel=3)


def write_scored(spark: SparkSession, root: str, output: str, mode: str = "classic",
                 scopes=None) -> DataFrame:
    """Score the current sheets of ``scopes`` (all when empty) under the default settings."""
    t, chosen = Tables(spark, root), _chosen(spark, scopes)
    cfg = DEFAULT_CONFIG if mode == "classic" else PERCENTILE_CONFIG
    scored = scoring.score_players(_only(t.quote_sheets, chosen), _only(t.stat_sheets, chosen), cfg)
    return replace_scopes(scored, output, chosen)


def write_scored_league_settings(spark: SparkSession, root: str, output: str, scopes=None) -> DataFrame:
    """Score each league-season under its own settings; warn on weights that miss 1."""
    t, chosen = Tables(spark, root), _chosen(spark, scopes)
    settings = _only(t.league_settings, chosen)
    _warn_of_weights(scoring.current_settings(settings))
    scored = scoring.score_players_with_settings(
        _only(t.quote_sheets, chosen), _only(t.stat_sheets, chosen), settings)
    return replace_scopes(scored, output, chosen)


def write_current_sheets(spark: SparkSession, root: str, output: str, scopes=None) -> None:
    """Replace each scope's rows in the current price-list and statistics tables."""
    t, chosen = Tables(spark, root), _chosen(spark, scopes)
    for name, rows in (("quotes", t.quote_sheets), ("stats", t.stat_sheets)):
        replace_scopes(sheets.current_rows(_only(rows, chosen)), os.path.join(output, name), chosen)


def write_current_settings(spark: SparkSession, root: str, output: str, scopes=None) -> DataFrame:
    """Upsert the current settings of league-seasons; warn on weights that miss 1."""
    chosen = _chosen(spark, scopes)
    settings = scoring.current_settings(_only(Tables(spark, root).league_settings, chosen))
    _warn_of_weights(settings)
    return replace_scopes(settings, output, chosen)


def write_league_reports(spark: SparkSession, root: str, output: str, scopes=None) -> DataFrame:
    """Publish every report of ``scopes`` (all when empty) under each league's settings."""
    t, chosen = Tables(spark, root), _chosen(spark, scopes)
    return report_plans.publish_reports(_only(t.quote_sheets, chosen), _only(t.stat_sheets, chosen),
                                        _only(t.league_settings, chosen), output, chosen)


def write_trade_verdicts(spark: SparkSession, root: str, output: str) -> None:
    """Score players, then write verdicts keyed by trade and the quarantined trades."""
    t = Tables(spark, root)
    scored = scoring.score_players(t.quote_sheets, t.stat_sheets)
    replace_table(trades.evaluate_trades(t.trade_offers, t.trade_legs, scored),
                  os.path.join(output, "verdicts"))
    replace_table(trades.quarantine(t.trade_offers, t.trade_legs, scored),
                  os.path.join(output, "quarantine"))


def write_league_verdicts(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write verdicts under each league's own settings and threshold, keyed by trade."""
    return replace_table(trade_plans.evaluate_trades_league_settings(spark, root), output)


def write_offer_status(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write the current status of every offer, keyed by trade, from all its updates."""
    return replace_table(offer_ops.trade_status_current(Tables(spark, root).offer_updates), output)


def write_proposal_verdicts(spark: SparkSession, root: str, output: str) -> DataFrame:
    """Write verdicts under the sheets and settings in force at each proposal, keyed by trade."""
    return replace_table(trade_plans.judge_trades_at_proposal(spark, root), output)


def write_player_holders(spark: SparkSession, root: str, output: str) -> None:
    """Replay accepted trades; write them and the team that holds each moved player."""
    replayed = trade_plans.replay_trades(Tables(spark, root), os.path.join(output, "holders"))
    replace_table(replayed, os.path.join(output, "trades"))


def write_workbook_rows(spark: SparkSession, folder: str, output: str, strict: bool = False) -> None:
    """Parse a landing folder's workbooks into rows, and set unreadable files aside.

    With ``strict`` the load fails, before anything is written, when a readable workbook
    lacks required columns.
    """
    parsed = cut(wb.parse_workbooks(workbook_plans.read_landing_folder(spark, folder)))
    if strict:
        wb.require_complete(wb.column_check(parsed))
    replace_table(wb.ingest_rows(parsed).select(*wb.INGEST_COLUMNS), os.path.join(output, "rows"))
    replace_table(parsed.where(~F.col("readable")).select("path", "reason"),
                  os.path.join(output, "quarantine"))


# Jobs that can be limited to some league-seasons, and jobs that always write whole tables.
SCOPED_JOBS = {
    "scored": write_scored,
    "scored_league_settings": write_scored_league_settings,
    "current_sheets": write_current_sheets,
    "current_settings": write_current_settings,
    "league_reports": write_league_reports,
}
TABLE_JOBS = {
    "trade_verdicts": write_trade_verdicts,
    "league_verdicts": write_league_verdicts,
    "offer_status": write_offer_status,
    "proposal_verdicts": write_proposal_verdicts,
    "player_holders": write_player_holders,
    "workbook_rows": write_workbook_rows,
}


def main(argv=None) -> None:
    args = list(sys.argv[1:] if argv is None else argv)
    names = [*SCOPED_JOBS, *TABLE_JOBS]
    if len(args) < 3 or args[0] not in names:
        raise SystemExit(f"usage: jobs <{'|'.join(names)}> <tables> <output> [league:season ...]")
    job, root, output, *scope_args = args
    if scope_args and job in TABLE_JOBS:
        raise SystemExit(f"{job} always writes its whole table; leave out {' '.join(scope_args)}")
    spark = SparkSession.builder.appName(f"rosterscope-{job}").getOrCreate()
    if job in TABLE_JOBS:
        TABLE_JOBS[job](spark, root, output)
    else:
        scopes = [tuple(int(part) for part in a.split(":")) for a in scope_args]
        SCOPED_JOBS[job](spark, root, output, scopes=scopes)


if __name__ == "__main__":
    main()
