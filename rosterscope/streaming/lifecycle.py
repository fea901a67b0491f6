"""Follows every trade offer from proposal to its end, and forgets a season once it is over.

A season closes on 1 June, 00:00 UTC, of the year after it started; whatever arrives later no
longer counts.  An answer does not know its offer's season, but it counts exactly if the year
(from one 1 June to the next) in which it arrived is not after that season's.  So the stream
gathers each offer's events per such year, drops a year's state when both feeds have passed its
end, and readers put the years of an offer together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterscope.streaming.jobs import first_of_june, start, year_end
from rosterscope.streaming.sink import read_latest, write_epoch

FINAL = ("accepted", "rejected", "withdrawn")
LAPSED = "lapsed"
HOUR_MICROS = 3_600_000_000


def offer_years(offers: DataFrame, updates: DataFrame) -> DataFrame:
    """Streaming table of what arrived about each offer in each year: the offer and its answers.

    Feeds come in order of ``received_at``; either may be ahead of the other, as a year's state
    stays until both are past it.  Repeated deliveries count once.
    """
    offer = F.struct("league_id", "season", "proposed_at")
    answer = F.struct("changed_at", "update_id", "status")

    def events(feed: DataFrame, made: Column, answered: Column) -> DataFrame:
        return (feed.select("trade_id", year_end("received_at").alias("year_end"), made.alias("offer"),
                            answered.alias("answer")).withWatermark("year_end", "1 second"))

    no_offer = F.lit(None).cast("struct<league_id: bigint, season: int, proposed_at: timestamp>")
    no_answer = F.lit(None).cast("struct<changed_at: timestamp, update_id: bigint, status: string>")
    return (events(offers, offer, no_answer).unionByName(events(updates, no_offer, answer))
            .groupBy("trade_id", "year_end").agg(F.max("offer").alias("offer"), F.collect_set("answer").alias("answers")))


def start_offer_lifecycle_stream(offers: DataFrame, updates: DataFrame, table_dir: str, checkpoint_dir: str,
                                 available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Keep the table that ``read_offer_lifecycles`` reads up to date from both feeds."""
    def batch(df, epoch_id):
        write_epoch(df, table_dir, epoch_id)

    return start(offer_years(offers, updates), "update", batch, checkpoint_dir, available_now, name)


def read_offer_lifecycles(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per offer: number of answers, hours to the first one, and the outcome.

    The outcome is the status of the latest answer by its own time, or ``lapsed`` if that leaves
    the offer open: what the offer comes to if nothing more arrives before its season closes.
    """
    years = read_latest(spark, table_dir, ["trade_id", "year_end"])
    closes = first_of_june(F.col("offer.season") + 1)
    counted = F.filter("years", lambda year: year["year_end"] <= F.col("closes"))
    found = (years.groupBy("trade_id")
             .agg(F.max(F.when(F.col("year_end") <= closes, F.col("offer"))).alias("offer"),
                  F.collect_list(F.struct("year_end", "answers")).alias("years"))
             .where(F.col("offer").isNotNull()).withColumn("closes", closes)
             .withColumn("answers", F.flatten(F.transform(counted, lambda year: year["answers"]))))
    status = F.array_max("answers")["status"]
    first = F.array_min("answers")["changed_at"]
    return found.select(
        "trade_id", "offer.*", F.size("answers").cast("long").alias("n_updates"), first.alias("first_answer_at"),
        ((F.unix_micros(first) - F.unix_micros("offer.proposed_at")) / HOUR_MICROS).alias("hours_to_answer"),
        F.when(status.isin(*FINAL), status).otherwise(LAPSED).alias("outcome"))
