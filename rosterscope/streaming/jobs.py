"""Structured Streaming jobs: offer statuses, trade verdicts, daily offer counts and
workbook ingest.

Every job takes a streaming DataFrame (any source: a landing folder of Parquet files,
a ``binaryFile`` folder, a message bus) and writes a keyed table through
``rosterscope.streaming.sink``.  Progress lives in the checkpoint folder, so a restart
resumes after the last committed micro-batch; a replayed batch overwrites its own epoch
folder, so nothing is lost or counted twice.

Duplicates are removed with exact streaming state, and results never depend on arrival
order, so a late row lands where it belongs.  Only trade verdicts forget: an offer that comes
after all offers of a whole later year (from 1 June to 1 June) is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterscope.config import SCOPE
from rosterscope.operators.trades import evaluate_trades, quarantine, side_summary
from rosterscope.sources import workbooks as wb
from rosterscope.storage import reuse
from rosterscope.streaming.sink import write_epoch

DAY_MICROS = 86_400_000_000
# Room for a whole year between the newest offer and one that is still to be judged.
VERDICT_LATENESS = "400 days"


def first_of_june(year: Column) -> Column:
    return F.make_timestamp(year, *map(F.lit, (6, 1, 0, 0, 0, "UTC")))


def year_end(at: str) -> Column:
    """The first 1 June after ``at``."""
    year = F.year(F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(DAY_MICROS)).cast("int")))
    return F.when(F.col(at) < first_of_june(year), first_of_june(year)).otherwise(first_of_june(year + 1))


def start(df: DataFrame, mode: str, batch_fn, checkpoint_dir: str, available_now: bool,
           name: str | None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(batch_fn)
              .option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


# --- offer status ---------------------------------------------------------------------

def current_status_updates(updates: DataFrame) -> DataFrame:
    """Streaming aggregate of each offer's current status.

    Re-delivered updates are dropped by ``update_id``; the current update is the one
    with the latest ``changed_at`` (ties to the larger id) whatever the arrival order.
    """
    distinct = updates.dropDuplicates(["update_id"])
    current = F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "update_id"))
    return (distinct.groupBy("trade_id")
            .agg(current.alias("_c"), F.count(F.lit(1)).alias("n_updates"),
                 F.max("received_at").alias("last_received_at"))
            .select("trade_id", "_c.status", "_c.changed_at", "n_updates", "last_received_at"))


def start_trade_status_stream(updates: DataFrame, table_dir: str, checkpoint_dir: str,
                              available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Keep the offer status table (key ``trade_id``) up to date from status changes."""
    def batch(df, epoch_id):
        write_epoch(df, table_dir, epoch_id)

    return start(current_status_updates(updates), "update", batch, checkpoint_dir,
                  available_now, name)


# --- daily offer counts ---------------------------------------------------------------

def daily_offer_counts(offers: DataFrame, scope=("league_id", "season")) -> DataFrame:
    """Streaming count of offers per scope and UTC proposal day, with late arrivals."""
    distinct = offers.dropDuplicates(["trade_id"])
    day = F.date_from_unix_date(
        F.floor(F.unix_micros("proposed_at") / F.lit(DAY_MICROS)).cast("int"))
    late = (F.unix_micros("received_at") - F.unix_micros("proposed_at")) > F.lit(DAY_MICROS)
    return (distinct.groupBy(*scope, day.alias("day"))
            .agg(F.count(F.lit(1)).alias("n_offers"), F.count_if(late).alias("n_late")))


def start_daily_offer_counts_stream(offers: DataFrame, table_dir: str, checkpoint_dir: str,
                                    available_now: bool = True,
                                    name: str | None = None) -> StreamingQuery:
    """Maintain per-day offer counts (key ``league_id, season, day``); late offers revise
    their proposal day's row."""
    def batch(df, epoch_id):
        write_epoch(df, table_dir, epoch_id)

    return start(daily_offer_counts(offers), "update", batch, checkpoint_dir, available_now,
                  name)


# --- trade verdicts -------------------------------------------------------------------

def start_trade_verdict_stream(offers: DataFrame, legs: DataFrame, scored: DataFrame,
                               table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                               available_now: bool = True,
                               name: str | None = None) -> StreamingQuery:
    """Judge offers as they arrive against static legs and scored players.

    Offers that arrive again in the same year are dropped, and state keeps two years' offers at
    most.  One that comes again later is judged again, but verdicts and the malformed offers of the
    quarantine table are upserted by ``trade_id``, so each trade still has one.  Legs are dealt
    out by trade once, and scored players by name, and kept on the executors until the session
    ends, so a batch sends only its own offers and their legs.
    """
    dealt = reuse(legs.repartition("trade_id"))
    players = reuse(scored.repartition(*SCOPE, "name"))

    def batch(df, epoch_id):
        arrived = reuse(df.dropDuplicates(["trade_id"]))
        low, high = arrived.agg(F.min("trade_id"), F.max("trade_id")).first()
        trade_legs = dealt.where(F.col("trade_id").between(F.lit(low), F.lit(high))).join(
            arrived.select("trade_id"), "trade_id", "left_semi")
        sides = reuse(side_summary(arrived, trade_legs, players))
        write_epoch(evaluate_trades(arrived, trade_legs, players, summary=sides), table_dir, epoch_id)
        write_epoch(quarantine(arrived, trade_legs, players, summary=sides), quarantine_dir, epoch_id)
        sides.unpersist()
        arrived.unpersist()

    yearly = (offers.withColumn("year_end", year_end("received_at")).withWatermark("year_end", VERDICT_LATENESS)
              .dropDuplicates(["trade_id", "year_end"]).drop("year_end"))
    return start(yearly, "append", batch, checkpoint_dir, available_now, name)


# --- workbook ingest ------------------------------------------------------------------

def start_workbook_ingest_stream(files: DataFrame, table_dir: str, quarantine_dir: str,
                                 checkpoint_dir: str, available_now: bool = True,
                                 name: str | None = None) -> StreamingQuery:
    """Parse workbooks as they land and append their rows; a path is ingested once.

    ``files`` is a binary-file stream (``path, content``, ...).  Unreadable files go to
    the quarantine table with the reason.
    """
    def batch(df, epoch_id):
        parsed = reuse(wb.parse_workbooks(df))
        write_epoch(wb.ingest_rows(parsed).select(*wb.INGEST_COLUMNS), table_dir, epoch_id)
        write_epoch(parsed.where(~F.col("readable")).select("path", "reason"), quarantine_dir,
                    epoch_id)
        parsed.unpersist()

    return start(files.dropDuplicates(["path"]), "append", batch, checkpoint_dir,
                  available_now, name)
