"""Verdicts at proposal, replayed trades and offer lifecycles against plain calculations."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from rosterscope.config import SCOPE
from rosterscope.operators import holdings, scoring, trades
from rosterscope.operators.history import judge_trades_at_proposal
from rosterscope.plans import trades as plans
from rosterscope.plans.versions import read_table_version
from rosterscope.sources.tables import SCHEMAS, Tables
from rosterscope.streaming import lifecycle
from tests import fixtures as fx

DAY = dt.timedelta(days=1)


def test_later_sheets_and_settings_change_no_verdict(spark):
    """Each made-up offer is judged like a batch run over only what was there before it."""
    def loaded(sheet, days):
        return sheet.withColumn("loaded_at", F.lit(fx.LOADED + days * DAY))

    first, second = fx.sheets(spark), fx.sheets(spark, quotes=fx.GOLDEN_QUOTES[::-1][:9], upload_id=50)
    quotes = loaded(first[0], 1).unionByName(loaded(second[0], 5))
    stats = loaded(first[1], 2).unionByName(loaded(second[1].withColumn("appearances", F.col("appearances") / 2)
                                                   .withColumn("appearances", F.col("appearances").cast("long")), 7))
    scales = (600, 700, 800, 900)
    settings = spark.createDataFrame([
        (1, 1, 2024, "classic", 0.0, 1.0, 0.0, 0.0, 0.0, *scales, 50.0, fx.LOADED + 4 * DAY),
        (2, 1, 2024, "percentile", 0.2, 0.2, 0.2, 0.2, 0.2, *scales, None, fx.LOADED + 6 * DAY)],
        SCHEMAS["league_settings"])
    offers, legs = fx.legs_for(spark, {day: (["p08"], ["p06", "p03"]) for day in range(1, 9)})
    at = F.timestamp_micros(F.unix_micros(F.lit(fx.LOADED)) + F.col("trade_id") * 86_400_000_000)
    offers = offers.withColumn("proposed_at", at)
    found = {r["trade_id"]: r for r in judge_trades_at_proposal(offers, legs, quotes, stats, settings).collect()}
    ids = [(found[d]["quote_upload_id"], found[d]["stat_upload_id"], found[d]["setting_id"]) for d in range(1, 9)]
    assert ids == [(10, None, None), (10, 20, None), (10, 20, None), (10, 20, 1), (50, 20, 1), (50, 20, 2),
                   (50, 50, 2), (50, 50, 2)]
    assert [found[1][c] for c in ("total_a", "total_b", "gap_pct", "well_formed", "valid")] == [None] * 5
    for day in (2, 4, 5, 6, 7):
        then = fx.LOADED + day * DAY
        known = settings.where(F.col("updated_at") <= then)
        scored = scoring.score_players_with_settings(
            quotes.where(F.col("loaded_at") <= then), stats.where(F.col("loaded_at") <= then), known)
        limit = {2: 10.0, 4: 50.0, 5: 50.0}.get(day, 10.0)
        wanted = trades.evaluate_trades(offers, legs, scored, max_gap_pct=limit).where(F.col("trade_id") == day).first()
        assert [found[day][c] for c in ("total_a", "total_b", "gap_pct", "well_formed", "valid")] == [
            wanted[c] for c in ("total_a", "total_b", "gap_pct", "well_formed", "valid")]


def test_replay_refuses_players_that_a_team_no_longer_holds(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "sf0.01"))
    found = plans.replay_trades(t, str(tmp_path)).toPandas().set_index("trade_id")
    status = t.offer_updates.toPandas().drop_duplicates("update_id").sort_values(["changed_at", "update_id"])
    status = status.groupby("trade_id").last()
    offers = t.trade_offers.toPandas().drop_duplicates("trade_id").merge(
        status[status.status == "accepted"][["changed_at"]], left_on="trade_id", right_index=True)
    legs = t.trade_legs.toPandas()
    sides = legs[legs.name.fillna("") != ""].groupby(["trade_id", "side"]).name.agg(set).unstack()
    holders, counted = {}, 0
    for o in offers.sort_values(["changed_at", "trade_id"]).itertuples():
        a, b = (sides[s].get(o.trade_id) if o.trade_id in sides.index else None for s in "AB")
        if not (isinstance(a, set) and isinstance(b, set)) or pd.isna(o.to_team):
            continue
        counted += 1
        gives = {n: (o.from_team, o.to_team) for n in a - b} | {n: (o.to_team, o.from_team) for n in b - a}
        lost = sorted(n for n, (giver, _) in gives.items()
                      if holders.get((o.league_id, o.season, n), giver) != giver)
        assert list(found.missing_names[o.trade_id]) == lost and found.applied[o.trade_id] == (not lost)
        if not lost:
            holders |= {(o.league_id, o.season, n): taker for n, (_, taker) in gives.items()}
    assert counted == len(found)
    stored = read_table_version(spark, str(tmp_path)).collect()
    assert {(*[r[c] for c in SCOPE], r["name"]): r["team"] for r in stored} == holders


def test_players_on_both_sides_stay(spark):
    offers, legs = fx.legs_for(spark, {1: (["x", "y"], ["x"]), 2: (["x"], ["z"])})
    updates = spark.createDataFrame([(i, i, "accepted", fx.LOADED, fx.LOADED) for i in (1, 2)],
                                    SCHEMAS["offer_updates"])
    replayed = holdings.replay_trades(holdings.accepted_trades(offers, legs, updates))
    assert {r["name"]: r["team"] for r in holdings.final_holders(replayed).collect()} == {
        "x": "Team B", "y": "Team B", "z": "Team A"}


def test_lifecycles_survive_restarts_and_forget_closed_seasons(spark, tmp_path):
    """Made-up offers of two seasons; the feeds stop after each part and start again."""
    def at(year, month, day):
        return dt.datetime(year, month, day)

    def offer(trade_id, season, when, received=None):
        return trade_id, 1, season, "Team A", "Team B", when, received or when

    parts = [
        ([offer(1, 2023, at(2023, 9, 1)), offer(2, 2023, at(2023, 9, 1)), offer(1, 2023, at(2023, 9, 1))],
         [(10, 1, "countered", at(2023, 9, 2), at(2023, 9, 2)), (11, 3, "rejected", at(2023, 9, 5), at(2023, 9, 5))]),
        ([offer(3, 2023, at(2023, 9, 4), at(2023, 9, 8))],
         [(10, 1, "countered", at(2023, 9, 2), at(2023, 9, 8)), (12, 1, "accepted", at(2023, 9, 1), at(2023, 9, 8))]),
        ([offer(4, 2023, at(2024, 5, 31), at(2024, 6, 1)), offer(5, 2024, at(2024, 9, 1))],
         [(13, 2, "accepted", at(2024, 5, 30), at(2024, 6, 1)), (14, 5, "withdrawn", at(2024, 9, 2), at(2024, 9, 2))]),
        ([offer(6, 2025, at(2026, 2, 1))], [(15, 6, "accepted", at(2026, 2, 2), at(2026, 2, 2))]),
    ]
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    kept = []
    for i, part in enumerate(parts):
        feeds = []
        for name, rows in zip(("trade_offers", "offer_updates"), part):
            spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(tmp_path / name / str(i)))
            feeds.append(spark.readStream.schema(SCHEMAS[name]).parquet(str(tmp_path / name / "*")))
        query = lifecycle.start_offer_lifecycle_stream(*feeds, table, checkpoint)
        query.awaitTermination()
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    rows = {r["trade_id"]: (r["n_updates"], r["hours_to_answer"], r["outcome"])
            for r in lifecycle.read_offer_lifecycles(spark, table).collect()}
    assert rows == {1: (2, 0.0, "lapsed"), 2: (0, None, "lapsed"), 3: (1, 24.0, "rejected"),
                    5: (1, 24.0, "withdrawn"), 6: (1, 24.0, "accepted")}
    assert kept[1] == 3 and kept[-1] == 1
