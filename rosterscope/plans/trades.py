"""Trade jobs over a folder of league tables: ``job(spark, root) -> DataFrame``.

Players are scored before trades are judged; offers and legs are deduplicated before
any count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterscope.config import DEFAULT_CONFIG, SCOPE
from rosterscope.operators import offers as offer_ops
from rosterscope.operators import history, holdings, repairs, revealed, scoring, trades
from rosterscope.plans.versions import replace_table
from rosterscope.sources.tables import Tables
from rosterscope.storage import cut, new_run_dir, reuse


def _classic(t: Tables) -> DataFrame:
    """Classic scores; the scored table comes back materialised, without lineage."""
    return scoring.score_players(t.quote_sheets, t.stat_sheets, DEFAULT_CONFIG)


def judged_trades(t: Tables) -> DataFrame:
    return trades.evaluate_trades(t.trade_offers, t.trade_legs, _classic(t))


def trade_side_totals(spark: SparkSession, root: str) -> DataFrame:
    """Summed classic score and mean market value per trade and side."""
    t = Tables(spark, root)
    return trades.trade_side_totals(t.trade_offers, t.trade_legs, _classic(t))


def evaluate_trades(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of every two-sided trade against the 10% threshold."""
    return judged_trades(Tables(spark, root))


def trade_detail(spark: SparkSession, root: str) -> DataFrame:
    """Players behind each judged trade."""
    t = Tables(spark, root)
    scored = _classic(t)
    judged = trades.evaluate_trades(t.trade_offers, t.trade_legs, scored)
    return trades.trade_detail(t.trade_offers, t.trade_legs, scored, judged)


def quarantine_malformed_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades that cannot be judged fairly, with their reasons."""
    t = Tables(spark, root)
    return trades.quarantine(t.trade_offers, t.trade_legs, _classic(t))


def trade_status_current(spark: SparkSession, root: str) -> DataFrame:
    """Current status of every offer from its status changes."""
    return offer_ops.trade_status_current(Tables(spark, root).offer_updates)


def open_offers(spark: SparkSession, root: str) -> DataFrame:
    """Offers still awaiting an answer."""
    t = Tables(spark, root)
    return offer_ops.open_offers(t.trade_offers, offer_ops.trade_status_current(t.offer_updates))


def team_trade_activity(spark: SparkSession, root: str) -> DataFrame:
    """Offers sent, received and accepted per fantasy team."""
    t = Tables(spark, root)
    return offer_ops.team_trade_activity(t.trade_offers,
                                         offer_ops.trade_status_current(t.offer_updates))


def offer_arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    """How late offers arrive after being proposed, per league-season."""
    return offer_ops.offer_arrival_delays(Tables(spark, root).trade_offers)


def delivery_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered more than once in each trade feed."""
    t = Tables(spark, root)
    return offer_ops.delivery_duplicates(
        {"trade_offers": t.trade_offers, "trade_legs": t.trade_legs,
         "offer_updates": t.offer_updates},
        {"trade_offers": ["trade_id"], "trade_legs": ["trade_id", "side", "slot"],
         "offer_updates": ["update_id"]})


def most_requested_players(spark: SparkSession, root: str) -> DataFrame:
    """The ten most requested names of each league-season."""
    t = Tables(spark, root)
    return offer_ops.most_requested(t.trade_offers, t.trade_legs)


def accepted_unfair_trades(spark: SparkSession, root: str) -> DataFrame:
    """Trades accepted although the default verdict judged them unfair."""
    t = Tables(spark, root)
    judged = judged_trades(t)
    status = offer_ops.trade_status_current(t.offer_updates)
    acc = status.where(F.col("status") == offer_ops.ACCEPTED).select(
        "trade_id", F.col("changed_at").alias("accepted_at"))
    offers = trades.distinct_offers(t.trade_offers).select("trade_id", "from_team", "to_team")
    return (judged.where(F.col("valid") == F.lit(False))
            .join(acc, "trade_id").join(offers, "trade_id")
            .select("trade_id", *SCOPE, "from_team", "to_team", "total_a", "total_b", "gap_pct",
                    "accepted_at"))


def league_trade_fairness(spark: SparkSession, root: str) -> DataFrame:
    """Offers made, judged, well formed, fair and accepted per league-season."""
    t = Tables(spark, root)
    judged = judged_trades(t)
    status = offer_ops.trade_status_current(t.offer_updates)
    offers = trades.distinct_offers(t.trade_offers).select("trade_id", *SCOPE)
    rows = (offers.join(judged.select("trade_id", "gap_pct", "well_formed", "valid",
                                      F.lit(True).alias("_judged")), "trade_id", "left")
            .join(status.select("trade_id", "status"), "trade_id", "left"))
    accepted = F.col("status").eqNullSafe(F.lit(offer_ops.ACCEPTED))
    return rows.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(F.col("_judged").isNotNull()).alias("n_judged"),
        F.count_if(F.col("well_formed").eqNullSafe(F.lit(True))).alias("n_well_formed"),
        F.count_if(F.col("valid").eqNullSafe(F.lit(True))).alias("n_valid"),
        F.avg(F.when(F.col("well_formed"), F.col("gap_pct"))).alias("mean_gap_pct"),
        F.count_if(accepted).alias("n_accepted"),
        F.count_if(accepted & F.col("valid").eqNullSafe(F.lit(True))).alias("n_accepted_valid"))


def manager_trade_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Score gained and given away per fantasy team through accepted trades."""
    t = Tables(spark, root)
    judged = judged_trades(t).where(F.col("well_formed"))
    status = offer_ops.trade_status_current(t.offer_updates).where(
        F.col("status") == offer_ops.ACCEPTED).select("trade_id")
    offers = trades.distinct_offers(t.trade_offers).select("trade_id", "from_team", "to_team")
    counted = judged.join(status, "trade_id").join(offers, "trade_id")
    flows = F.explode(F.array(
        F.struct(F.col("from_team").alias("team"), F.col("total_b").alias("_in"),
                 F.col("total_a").alias("_out")),
        F.struct(F.col("to_team").alias("team"), F.col("total_a").alias("_in"),
                 F.col("total_b").alias("_out"))))
    rows = (counted.select("trade_id", *SCOPE, flows.alias("_f"))
            .select("trade_id", *SCOPE, "_f.team", "_f._in", "_f._out")
            .where(F.col("team").isNotNull()))
    return (rows.groupBy(*SCOPE, "team")
            .agg(F.count_distinct("trade_id").alias("accepted_trades"),
                 F.sum("_in").alias("score_in"), F.sum("_out").alias("score_out"))
            .withColumn("net", F.col("score_in") - F.col("score_out")))


def player_trade_demand(spark: SparkSession, root: str) -> DataFrame:
    """Offers and accepted offers naming each scored player."""
    t = Tables(spark, root)
    scored = _classic(t)
    best = (scored.where(F.col("name").isNotNull())
            .groupBy(*SCOPE, "name").agg(F.max("score").alias("best_score")))
    status = offer_ops.trade_status_current(t.offer_updates).select("trade_id", "status")
    named = (trades.side_names(t.trade_offers, t.trade_legs)
             .select("trade_id", *SCOPE, "name").distinct()
             .join(status, "trade_id", "left"))
    demand = named.groupBy(*SCOPE, "name").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(F.col("status").eqNullSafe(F.lit(offer_ops.ACCEPTED))).alias("n_accepted"))
    return (best.join(demand, [*SCOPE, "name"], "left")
            .select(*SCOPE, "name", "best_score",
                    F.coalesce("n_offers", F.lit(0)).cast("long").alias("n_offers"),
                    F.coalesce("n_accepted", F.lit(0)).cast("long").alias("n_accepted")))


def trade_gap_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed trades accepted at every threshold from 0% to 100% in half points."""
    return trades.threshold_sweep(judged_trades(Tables(spark, root)))


def balancing_player_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """The extra player that best balances each unfair trade."""
    t = Tables(spark, root)
    scored = _classic(t)
    judged = trades.evaluate_trades(t.trade_offers, t.trade_legs, scored)
    return trades.balancing_suggestions(t.trade_offers, t.trade_legs, scored, judged)


def _settings_judged(t: Tables, settings: DataFrame | None = None,
                     scored: DataFrame | None = None) -> DataFrame:
    """Verdicts with each scope's own scores and threshold (defaults where unset)."""
    settings = scoring.current_settings(t.league_settings) if settings is None else settings
    if scored is None:
        joined = scoring.join_current_sheets(t.quote_sheets, t.stat_sheets)
        scored = scoring.score_with_settings(joined, settings)
    judged = trades.evaluate_trades(t.trade_offers, t.trade_legs, scored)
    cfg = settings.select(*SCOPE, "mode", "max_gap_pct")
    j = judged.join(cfg, on=list(SCOPE), how="left").withColumns({
        "mode": F.coalesce("mode", F.lit(DEFAULT_CONFIG.mode)),
        "threshold_pct": F.coalesce("max_gap_pct", F.lit(DEFAULT_CONFIG.max_gap_pct)),
    })
    return j.withColumn("valid", F.when(F.col("well_formed"),
                                        F.col("gap_pct") <= F.col("threshold_pct")))


def evaluate_trades_league_settings(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts under each league's own scoring settings and threshold."""
    j = _settings_judged(Tables(spark, root))
    return j.select("trade_id", *SCOPE, "mode", "threshold_pct", "total_a", "total_b", "gap_pct",
                    "well_formed", "valid")


def settings_impact(spark: SparkSession, root: str) -> DataFrame:
    """How far each league's own settings move scores and verdicts from the defaults."""
    t = Tables(spark, root)
    settings = scoring.current_settings(t.league_settings)
    joined = scoring.join_current_sheets(t.quote_sheets, t.stat_sheets)
    custom = scoring.score_with_settings(joined, settings, with_default=True)
    default = custom.withColumn("score", F.col("default_score"))
    a, b = F.col("score"), F.col("default_score")
    both_set = a.isNotNull() & b.isNotNull()
    changed = (F.when(both_set, F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)))
               .otherwise(a.isNull() != b.isNull()))
    rows = custom.groupBy(*SCOPE).agg(
        F.first("mode").alias("mode"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(changed).alias("n_changed"),
        F.avg(F.when(both_set, F.abs(a - b))).alias("mean_abs_change"))
    verdicts_default = trades.evaluate_trades(t.trade_offers, t.trade_legs, default)
    verdicts_custom = _settings_judged(t, settings, custom)
    flips = (verdicts_default.select("trade_id", *SCOPE, F.col("valid").alias("_v0"))
             .join(verdicts_custom.select("trade_id", F.col("valid").alias("_v1")), "trade_id")
             .where(F.col("_v0").isNotNull() & F.col("_v1").isNotNull())
             .groupBy(*SCOPE).agg(F.count_if(F.col("_v0") != F.col("_v1")).alias("_flips")))
    return (rows.join(flips, list(SCOPE), "left")
            .select(*SCOPE, "mode", "n_rows", "n_changed", "mean_abs_change",
                    F.coalesce("_flips", F.lit(0)).cast("long").alias("n_verdicts_flipped")))


def trade_acceptance_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each judged offer is accepted, from a model of past outcomes."""
    from rosterscope.operators import model

    t = Tables(spark, root)
    judged = judged_trades(t)
    return model.fit_and_score(cut(model.examples(judged, t.trade_offers, t.league_rulings)))


def suggest_name_repairs(spark: SparkSession, root: str) -> DataFrame:
    """The closest spelling that would match, for names that no sheet or player has."""
    t = Tables(spark, root)
    return repairs.suggest_name_repairs(t.quote_sheets, t.stat_sheets, t.trade_offers, t.trade_legs, _classic(t))


def trade_acceptance_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Predicted against observed acceptance of held-out offers per league-season."""
    from rosterscope.operators import model

    return model.calibration(trade_acceptance_model(spark, root))


def judge_trades_at_proposal(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts under the sheets and settings in force when each offer was made."""
    t = Tables(spark, root)
    return history.judge_trades_at_proposal(t.trade_offers, t.trade_legs, t.quote_sheets, t.stat_sheets,
                                            t.league_settings)


def replay_trades(t: Tables, output: str) -> DataFrame:
    """Accepted trades replayed in order; ``output`` gets the final holder of each moved player."""
    replayed = cut(holdings.replay_trades(holdings.accepted_trades(t.trade_offers, t.trade_legs, t.offer_updates)))
    replace_table(holdings.final_holders(replayed), output)
    return replayed.select("trade_id", *SCOPE, "accepted_at", "applied", "missing_names")


def replay_accepted_trades(spark: SparkSession, root: str) -> DataFrame:
    """Which accepted trades gave away only players that their team held."""
    return replay_trades(Tables(spark, root), new_run_dir(spark, "player-holders"))


def revealed_player_values(spark: SparkSession, root: str) -> DataFrame:
    """What managers pay for each player, by the trades that their leagues accepted."""
    t = Tables(spark, root)
    scored = _classic(t)
    judged = trades.evaluate_trades(t.trade_offers, t.trade_legs, scored)
    status = offer_ops.trade_status_current(t.offer_updates)
    return revealed.revealed_values(revealed.paid_players(t.trade_offers, t.trade_legs, scored, judged, status))
