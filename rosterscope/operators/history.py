"""Judges trades as their league would have when they were proposed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterscope.config import DEFAULT_CONFIG, SCOPE
from rosterscope.operators import scoring
from rosterscope.operators.sheets import join_sheets, upload_summary
from rosterscope.operators.trades import distinct_offers, evaluate_trades
from rosterscope.storage import cut

IN_FORCE = ("quote_upload_id", "stat_upload_id", "setting_id")
# The league-season and everything it was scored from at some time.
EDITION = (*SCOPE, "edition")


def _versions(table: DataFrame, at: str, key: str, name: str) -> DataFrame:
    """Per league-season, when each of its versions came: one small entry per upload or setting."""
    return table.groupBy(*SCOPE).agg(F.collect_list(F.struct(F.col(at).alias("at"), F.col(key).alias("id"))).alias(name))


def _latest(versions: str, at: str) -> Column:
    """The id of the latest version not after ``at``, ties to the larger id."""
    return F.array_max(F.filter(versions, lambda v: v["at"] <= F.col(at)))["id"]


def with_versions_in_force(offers: DataFrame, quote_sheets: DataFrame, stat_sheets: DataFrame,
                           league_settings: DataFrame) -> DataFrame:
    """One row per offer with the uploads and settings version in force when it was made.

    Ids are null where the league had none yet.  ``edition`` names the combination; it is null
    while either sheet is lacking.
    """
    dated = offers
    for name, table, at, key in (("quote_upload_id", upload_summary(quote_sheets), "loaded_at", "upload_id"),
                                 ("stat_upload_id", upload_summary(stat_sheets), "loaded_at", "upload_id"),
                                 ("setting_id", league_settings, "updated_at", "setting_id")):
        dated = dated.join(_versions(table, at, key, "versions"), list(SCOPE), "left").withColumn(
            name, _latest("versions", "proposed_at")).drop("versions")
    both = F.col("quote_upload_id").isNotNull() & F.col("stat_upload_id").isNotNull()
    return dated.withColumn("edition", F.when(both, F.concat_ws(
        "/", "quote_upload_id", "stat_upload_id", F.coalesce(F.col("setting_id").cast("string"), F.lit("defaults")))))


def judge_trades_at_proposal(offers: DataFrame, legs: DataFrame, quote_sheets: DataFrame, stat_sheets: DataFrame,
                             league_settings: DataFrame) -> DataFrame:
    """Verdicts under the sheets, weights, scales and threshold in force at each proposal.

    Later uploads and settings change no row.  Totals and verdict are null for an offer made
    before its league had both sheets.  Each combination in force for some offer is scored
    once, like a league-season of its own.
    """
    dated = cut(with_versions_in_force(distinct_offers(offers), quote_sheets, stat_sheets, league_settings)
                .select("trade_id", *EDITION, *IN_FORCE))
    editions = cut(dated.where(F.col("edition").isNotNull()).select(*EDITION, *IN_FORCE).distinct())

    def sheet(rows: DataFrame, upload: str) -> DataFrame:
        return rows.join(editions.select(*EDITION, F.col(upload).alias("upload_id")), [*SCOPE, "upload_id"])

    joined = join_sheets(sheet(quote_sheets, "quote_upload_id"), sheet(stat_sheets, "stat_upload_id"), EDITION)
    settings = cut(scoring.current_settings(
        league_settings.join(editions.select(*EDITION, "setting_id"), [*SCOPE, "setting_id"]), EDITION))
    scored = scoring.score_with_settings(joined, settings, EDITION)

    judged = evaluate_trades(dated, legs, scored, EDITION).drop(*EDITION)
    limits = settings.select(*EDITION, "max_gap_pct")
    limit = F.coalesce("max_gap_pct", F.lit(DEFAULT_CONFIG.max_gap_pct))
    known = F.col("edition").isNotNull()
    return (judged.join(dated, "trade_id").join(limits, list(EDITION), "left")
            .withColumn("valid", F.when(F.col("well_formed"), F.col("gap_pct") <= limit))
            .select("trade_id", *SCOPE, *IN_FORCE, *[
                F.when(known, F.col(c)).alias(c) for c in ("total_a", "total_b", "gap_pct", "well_formed", "valid")]))
