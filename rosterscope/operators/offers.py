"""Offer feeds: current status, open offers, team activity, delays and duplicates.

Feeds may deliver a row twice; identical copies always collapse to one.  An offer's
current status is its update with the latest ``changed_at`` (ties to the larger
``update_id``); arrival order never decides, so a late update cannot override a newer
change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterscope.config import SCOPE
from rosterscope.operators.ranking import top_k_per_group
from rosterscope.operators.trades import distinct_offers, side_names

ACCEPTED = "accepted"
COUNTERED = "countered"


def trade_status_current(updates: DataFrame) -> DataFrame:
    """One row per trade: current status and time, update count, last arrival."""
    u = updates.dropDuplicates(["update_id"])
    cur = F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "update_id"))
    return (u.groupBy("trade_id")
            .agg(cur.alias("_c"), F.count_distinct("update_id").alias("n_updates"),
                 F.max("received_at").alias("last_received_at"))
            .select("trade_id", "_c.status", "_c.changed_at", "n_updates", "last_received_at"))


def open_offers(offers: DataFrame, status: DataFrame) -> DataFrame:
    """Offers never updated, or whose current status is ``countered``."""
    o = distinct_offers(offers)
    j = o.join(status.select("trade_id", F.col("status").alias("last_status")), "trade_id", "left")
    return j.where(F.col("last_status").isNull() | (F.col("last_status") == COUNTERED)).select(
        "trade_id", *SCOPE, "from_team", "to_team", "proposed_at", "last_status")


def team_trade_activity(offers: DataFrame, status: DataFrame, scope=SCOPE) -> DataFrame:
    """Per fantasy team: offers sent and received, and how many of each were accepted."""
    o = distinct_offers(offers).join(status.select("trade_id", "status"), "trade_id", "left")
    accepted = F.col("status").eqNullSafe(F.lit(ACCEPTED))
    roles = F.explode(F.array(
        F.struct(F.col("from_team").alias("team"), F.lit(True).alias("_sent")),
        F.struct(F.col("to_team").alias("team"), F.lit(False).alias("_sent"))))
    rows = o.select(*scope, accepted.alias("_acc"), roles.alias("_r")).select(
        *scope, "_acc", "_r.team", "_r._sent").where(F.col("team").isNotNull())
    return rows.groupBy(*scope, "team").agg(
        F.count_if(F.col("_sent")).alias("sent"),
        F.count_if(~F.col("_sent")).alias("received"),
        F.count_if(F.col("_sent") & F.col("_acc")).alias("accepted_sent"),
        F.count_if(~F.col("_sent") & F.col("_acc")).alias("accepted_received"))


def delay_seconds(later: str, earlier: str) -> F.Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def offer_arrival_delays(offers: DataFrame, scope=SCOPE) -> DataFrame:
    """Per scope: offers, the largest arrival delay, offers over a day late and early ones."""
    o = distinct_offers(offers).withColumn("_delay", delay_seconds("received_at", "proposed_at"))
    return o.groupBy(*scope).agg(
        F.count_distinct("trade_id").alias("n_offers"),
        F.max("_delay").alias("max_delay_s"),
        F.count_if(F.col("_delay") > 86400).alias("n_late_1d"),
        F.count_if(F.col("_delay") < 0).alias("n_early"))


def delivery_duplicates(feeds: dict, keys: dict) -> DataFrame:
    """Per feed: rows, distinct rows (nulls equal), repeats and distinct keys.

    Each feed is grouped once by all of its columns; the distinct rows then give the
    row count (sum of copies), the distinct-row count and the distinct-key count.
    """
    parts = []
    for feed, df in feeds.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(copies.agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
            F.count_distinct(*keys[feed]).alias("n_keys"),
        ).select(F.lit(feed).alias("feed"), "n_rows", "n_distinct",
                 (F.col("n_rows") - F.col("n_distinct")).alias("n_repeats"), "n_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def most_requested(offers: DataFrame, legs: DataFrame, k: int = 10, scope=SCOPE) -> DataFrame:
    """Per scope, the ``k`` names in the most offers (ties by name), with side counts."""
    names = side_names(offers, legs, scope)  # distinct (trade, side, name)
    per = names.groupBy(*scope, "name").agg(
        F.count_distinct("trade_id").alias("n_trades"),
        F.count_if(F.col("side") == "A").alias("n_side_a"),
        F.count_if(F.col("side") == "B").alias("n_side_b"))
    top = top_k_per_group(per, scope, [F.col("n_trades").desc(), F.col("name").asc()], k)
    return top.select(*scope, F.col("position").cast("int").alias("position"), "name", "n_trades",
                      "n_side_a", "n_side_b")
