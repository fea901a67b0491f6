"""Streaming jobs survive a stop: a second run over more files neither loses nor repeats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rosterscope.operators import scoring
from rosterscope.sources.tables import SCHEMAS
from rosterscope.streaming import jobs, sink
from tests import fixtures as fx
from tests.test_workbooks import QUOTES, STATS, make_xlsx

T0 = dt.datetime(2024, 9, 1)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _write(spark, rows, folder, name):
    spark.createDataFrame(rows, SCHEMAS["offer_updates"]).coalesce(1).write.parquet(
        os.path.join(folder, name))


def test_status_stream_restart_with_late_and_repeated_updates(spark):
    base = tempfile.mkdtemp(prefix="status-stream-")
    landing, table, ckpt = (os.path.join(base, d) for d in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    # made-up status changes: (update_id, trade_id, status, changed_at, received_at)
    first = [(1, 100, "countered", _at(1), _at(1)), (2, 100, "accepted", _at(5), _at(6)),
             (3, 200, "rejected", _at(2), _at(2))]
    second = [(2, 100, "accepted", _at(5), _at(6)),           # re-delivered
              (4, 100, "withdrawn", _at(3), _at(900)),          # late but older change
              (5, 200, "accepted", _at(2), _at(901))]           # same time, larger id wins
    _write(spark, first, landing, "a")

    def run():
        stream = spark.readStream.schema(SCHEMAS["offer_updates"]).parquet(landing + "/*")
        jobs.start_trade_status_stream(stream, table, ckpt).awaitTermination()

    run()
    _write(spark, second, landing, "b")
    run()
    got = {r["trade_id"]: (r["status"], r["n_updates"]) for r in
           sink.read_latest(spark, table, ["trade_id"]).collect()}
    assert got == {100: ("accepted", 3), 200: ("accepted", 2)}


def test_verdict_stream_restart_judges_every_offer_once(spark, tmp_path):
    landing, table, bad, ckpt = (str(tmp_path / d) for d in ("landing", "table", "bad", "ckpt"))
    scored = scoring.score_players(*fx.sheets(spark))
    offers, legs = fx.legs_for(spark, fx.GOLDEN_TRADES | {7: (["p03"], [])})
    for name, ids in (("a", (1, 2, 7)), ("b", (2, 3, 4, 5, 6))):     # offer 2 is delivered twice
        offers.where(F.col("trade_id").isin(*ids)).coalesce(1).write.parquet(f"{landing}/{name}")
        stream = spark.readStream.schema(SCHEMAS["trade_offers"]).parquet(landing + "/*")
        jobs.start_trade_verdict_stream(stream, legs, scored, table, bad, ckpt).awaitTermination()
    judged = sink.read_appended(spark, table).select("trade_id", "valid").collect()
    assert sorted(map(tuple, judged)) == [(t, e[-1]) for t, e in fx.GOLDEN_TRADES.items()]
    refused = sink.read_appended(spark, bad).collect()
    assert [(r["trade_id"], r["reasons"]) for r in refused] == [(7, ["one_sided"])]


def test_verdict_stream_deals_out_legs_once_for_all_batches(spark, tmp_path):
    landing, table, bad, ckpt = (str(tmp_path / d) for d in ("landing", "table", "bad", "ckpt"))
    scored = scoring.score_players(*fx.sheets(spark))
    offers, legs = fx.legs_for(spark, fx.GOLDEN_TRADES)
    read = spark.sparkContext.accumulator(0)

    def counted(trade_id):
        read.add(1)
        return trade_id

    for trade in (1, 2, 3):
        offers.where(F.col("trade_id") == trade).coalesce(1).write.parquet(f"{landing}/{trade}")
    stream = spark.readStream.schema(SCHEMAS["trade_offers"]).option("maxFilesPerTrigger", 1).parquet(landing + "/*")
    seen = legs.withColumn("trade_id", F.udf(counted, "long")("trade_id"))
    jobs.start_trade_verdict_stream(stream, seen, scored, table, bad, ckpt).awaitTermination()
    assert sink.read_appended(spark, table).count() == 3
    assert read.value == legs.count()


def test_verdict_stream_forgets_past_years_but_keeps_one_verdict_per_trade(spark, tmp_path):
    landing, table, bad, ckpt = (str(tmp_path / d) for d in ("landing", "table", "bad", "ckpt"))
    scored = scoring.score_players(*fx.sheets(spark))
    offers, legs = fx.legs_for(spark, fx.GOLDEN_TRADES)
    remembered = []
    # Offer 2 comes again after two years, offer 1 in the year in which it first came.
    for year, ids in ((2024, (1, 2, 3)), (2024, (1, 4)), (2026, (2, 5)), (2026, (5, 6))):
        name = f"{landing}/{len(remembered)}"
        (offers.where(F.col("trade_id").isin(*ids)).withColumn("received_at", F.lit(dt.datetime(year, 9, 1)))
         .coalesce(1).write.parquet(name))
        stream = spark.readStream.schema(SCHEMAS["trade_offers"]).parquet(landing + "/*")
        query = jobs.start_trade_verdict_stream(stream, legs, scored, table, bad, ckpt)
        query.awaitTermination()
        remembered.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    assert remembered[:2] == [3, 4] and remembered[-1] == 3
    judged = sink.read_latest(spark, table, ["trade_id"]).select("trade_id", "valid").collect()
    assert sorted(map(tuple, judged)) == [(t, e[-1]) for t, e in fx.GOLDEN_TRADES.items()]


def test_workbook_stream_restart_reads_every_file_once(spark, tmp_path):
    landing, table, bad, ckpt = (str(tmp_path / d) for d in ("landing", "table", "bad", "ckpt"))
    quotes, stats = make_xlsx(QUOTES), make_xlsx(STATS)
    loads = {"a": [("q.xlsx", quotes), ("broken.xlsx", b"made-up text, not a workbook")],
             "b": [("q.xlsx", quotes), ("s.xlsx", stats)]}           # q.xlsx lands twice
    for name, files in loads.items():
        rows = [(path, T0, len(content), content) for path, content in files]
        spark.createDataFrame(rows, SCHEMAS["workbook_files"]).coalesce(1).write.parquet(f"{landing}/{name}")
        stream = spark.readStream.schema(SCHEMAS["workbook_files"]).parquet(landing + "/*")
        jobs.start_workbook_ingest_stream(stream, table, bad, ckpt).awaitTermination()
    found = sorted((r["path"], r["row_ord"]) for r in sink.read_appended(spark, table).collect())
    assert found == [("q.xlsx", 1), ("q.xlsx", 3), ("s.xlsx", 1), ("s.xlsx", 2)]
    assert [r["path"] for r in sink.read_appended(spark, bad).collect()] == ["broken.xlsx"]


def test_daily_counts_count_redelivered_offers_once(spark):
    base = tempfile.mkdtemp(prefix="offer-stream-")
    landing, table, ckpt = (os.path.join(base, d) for d in ("landing", "table", "ckpt"))
    os.makedirs(landing)
    day = dt.datetime(2024, 9, 1, 23, 0)
    # made-up offers: (trade_id, league, season, from, to, proposed_at, received_at)
    a = [(1, 7, 2024, "x", "y", day, day), (2, 7, 2024, "x", "y", day, day)]
    b = [(2, 7, 2024, "x", "y", day, day), (3, 7, 2024, "x", "y", day, day + dt.timedelta(days=3))]
    for name, rows in (("a", a), ("b", b)):
        spark.createDataFrame(rows, SCHEMAS["trade_offers"]).coalesce(1).write.parquet(
            os.path.join(landing, name))
        stream = spark.readStream.schema(SCHEMAS["trade_offers"]).parquet(landing + "/*")
        jobs.start_daily_offer_counts_stream(stream, table, ckpt).awaitTermination()
    rows = sink.read_latest(spark, table, ["league_id", "season", "day"]).collect()
    assert [(str(r["day"]), r["n_offers"], r["n_late"]) for r in rows] == [("2024-09-01", 3, 1)]
