"""Estimates what managers really pay for players from the trades they accepted."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.config import SCOPE
from rosterscope.operators.offers import ACCEPTED
from rosterscope.operators.trades import SIDES, name_totals, side_names
from rosterscope.storage import cut, reuse

PLAYER = ("season", "name")
# No value is further than this from the exact solution.
TOLERANCE = 0.002


def paid_players(offers: DataFrame, legs: DataFrame, scored: DataFrame, judged: DataFrame,
                 status: DataFrame) -> DataFrame:
    """``trade_id, season, name, sign, score`` of every player in an accepted, well-formed trade.

    ``sign`` tells the sides apart.  Players named on both sides change nothing and are left out.
    """
    counted = (judged.where("well_formed").select("trade_id")
               .join(status.where(F.col("status") == ACCEPTED).select("trade_id"), "trade_id"))
    sign = F.sum(F.when(F.col("side") == SIDES[0], 1.0).otherwise(-1.0)).alias("sign")
    return (side_names(offers, legs).join(counted, "trade_id").groupBy("trade_id", *SCOPE, "name").agg(sign)
            .where("sign != 0").join(name_totals(scored), [*SCOPE, "name"], "left")
            .select("trade_id", *PLAYER, "sign", F.coalesce("_score_sum", F.lit(0.0)).alias("score")))


def revealed_values(paid: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The values at which accepted trades come closest to balance, per season and name.

    They minimise, over all trades of ``paid_players``, the squared difference between the
    sides' total values, plus each player's squared distance from the score in that trade.  One
    season's trades hang together through the players they share, so this is a single large
    least-squares problem.  Conjugate gradients solve it: each step hands the players' current
    direction to their trades and adds up what the trades return, one shuffle by player.

    The number of steps depends on how many players a trade has and grows only with the
    logarithm of the number of trades.  Trades are dealt out once and stay where they are.
    """
    paid = cut(paid)
    trades = reuse(paid.repartition("trade_id").sortWithinPartitions("trade_id"))
    players = cut(paid.groupBy(*PLAYER).agg(F.count(F.lit(1)).alias("n_trades"), F.avg("score").alias("mean_score"))
                  .withColumns({"value": F.lit(0.0), "rest": F.col("n_trades") * F.col("mean_score"),
                                "step": F.col("mean_score")}))
    # Squared length of what is still wrong; its root bounds the error of every value.
    wrong = players.agg(F.sum(F.col("rest") * F.col("step"))).first()[0] or 0.0
    gap = F.sum(F.col("sign") * F.col("step")).over(Window.partitionBy("trade_id"))
    while sqrt(wrong) > tolerance:
        pulls = (trades.join(players.select(*PLAYER, "step"), list(PLAYER))
                 .select(*PLAYER, (F.col("sign") * gap).alias("pull")).groupBy(*PLAYER).agg(F.sum("pull").alias("pull")))
        players = cut(players.join(pulls, list(PLAYER))
                      .withColumn("pull", F.col("pull") + F.col("n_trades") * F.col("step")))
        # Summed anew in each step: a carried sum keeps the rounding errors of its first, large values.
        wrong, along, turned, squared = players.agg(
            F.sum(F.col("rest") * F.col("rest") / F.col("n_trades")), F.sum(F.col("step") * F.col("pull")),
            F.sum(F.col("rest") * F.col("pull") / F.col("n_trades")),
            F.sum(F.col("pull") * F.col("pull") / F.col("n_trades"))).first()
        far = wrong / along
        left = max(wrong - 2 * far * turned + far * far * squared, 0.0)
        rest = F.col("rest") - far * F.col("pull")
        players = players.select(
            *PLAYER, "n_trades", "mean_score", (F.col("value") + far * F.col("step")).alias("value"), rest.alias("rest"),
            (rest / F.col("n_trades") + left / wrong * F.col("step")).alias("step"))
        wrong = left
    found = cut(players.select(*PLAYER, "n_trades", "mean_score", F.col("value").alias("revealed_value")))
    trades.unpersist()
    return found
