"""Replays accepted trades in order, to know which team holds each traded player."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterscope.config import SCOPE
from rosterscope.operators.offers import ACCEPTED, trade_status_current
from rosterscope.operators.trades import SIDES, distinct_offers, side_names


def accepted_trades(offers: DataFrame, legs: DataFrame, updates: DataFrame) -> DataFrame:
    """Accepted two-sided trades between known teams, with the players that each side gives.

    Players named on both sides stay where they are and are left out.
    """
    accepted = trade_status_current(updates).where(F.col("status") == ACCEPTED).select(
        "trade_id", F.col("changed_at").alias("accepted_at"))
    sides = (side_names(offers, legs).groupBy("trade_id")
             .agg(*[F.collect_set(F.when(F.col("side") == side, F.col("name"))).alias(side) for side in SIDES])
             .where(" AND ".join(f"size({side}) > 0" for side in SIDES)))
    a, b = SIDES
    return (distinct_offers(offers).where(F.col("to_team").isNotNull()).join(accepted, "trade_id").join(sides, "trade_id")
            .select("trade_id", *SCOPE, "accepted_at", "from_team", "to_team",
                    F.array_except(a, b).alias("sent"), F.array_except(b, a).alias("returned")))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the names that a team gives away without holding them; trades come in order."""
    current, holders = None, {}
    for batch in batches:
        refused = []
        for trade in batch.drop_columns(["accepted_at"]).to_pylist():
            scope = tuple(trade[c] for c in SCOPE)
            if scope != current:
                current, holders = scope, {}
            one, other = trade["from_team"], trade["to_team"]
            moves = [(name, one, other) for name in trade["sent"]] + [(name, other, one) for name in trade["returned"]]
            missing = sorted(name for name, giver, _ in moves if holders.get(name, giver) != giver)
            if not missing:
                holders.update((name, taker) for name, _, taker in moves)
            refused.append(missing)
        yield batch.append_column("missing_names", pa.array(refused, pa.list_(pa.string())))


def replay_trades(trades: DataFrame) -> DataFrame:
    """``accepted_trades`` with ``applied`` and the ``missing_names`` that refused a trade.

    Until a trade has moved a player, any team may give that player; then only the team that
    received the player last.  One player that fails this refuses the whole trade.  Whether a
    trade counts depends on all before it, so a league-season's trades pass through one task,
    sorted by Spark: it holds a batch of them and one team per moved player, however many
    trades there are.
    """
    schema = T.StructType([*trades.schema, T.StructField("missing_names", T.ArrayType(T.StringType()))])
    ordered = trades.repartition(*SCOPE).sortWithinPartitions(*SCOPE, "accepted_at", "trade_id")
    return ordered.mapInArrow(_replay, schema).withColumn("applied", F.size("missing_names") == 0)


def final_holders(replayed: DataFrame) -> DataFrame:
    """The team that holds each moved player after the last trade, per league-season."""
    def moves(names: str, team: str):
        return F.transform(names, lambda name: F.struct(name.alias("name"), F.col(team).alias("team")))

    return (replayed.where("applied")
            .select(*SCOPE, "accepted_at", "trade_id",
                    F.inline(F.concat(moves("sent", "to_team"), moves("returned", "from_team"))))
            .groupBy(*SCOPE, "name").agg(F.max_by("team", F.struct("accepted_at", "trade_id")).alias("team")))
