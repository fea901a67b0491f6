"""Finds each player's best fair one-for-one trade without comparing players pairwise.

A trade is fair if the two totals are close, so a player's fair partners are neighbours in
the order of totals.  That order is cut into blocks of 1, 2, 4, 8, ... players, and each block
keeps the best value for money in it.  Any run of neighbours is made of a few whole blocks,
so every player looks at a few dozen of them, however many partners they hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.config import DEFAULT_MAX_GAP_PCT, SCOPE
from rosterscope.operators.ranking import deal_out
from rosterscope.operators.trades import gap_pct_expr, name_totals


def covering_blocks(first: Column, end: Column, size: Column) -> Column:
    """Whole blocks that make up the places from ``first`` up to ``end``, as ``level, block``.

    Block ``b`` of a level holds the places from ``b * 2**level`` on.
    """
    def at(level: Column) -> Column:
        width = F.pow(F.lit(2.0), level)
        low, high = F.ceil(first / width), F.floor(end / width)
        inside, none = low < high, F.lit(None).cast("long")
        return F.array(*[F.struct(level.alias("level"), block.alias("block")) for block in (
            F.when(inside & (low % 2 == 1), low).otherwise(none),
            F.when(inside & (high % 2 == 1), high - 1).otherwise(none))])

    levels = F.sequence(F.lit(0), F.ceil(F.log2(size + 1)).cast("int"))
    return F.filter(F.flatten(F.transform(levels, at)), lambda x: x["block"].isNotNull())


def best_fair_swaps(scored: DataFrame, max_gap_pct: float = DEFAULT_MAX_GAP_PCT, scope=SCOPE) -> DataFrame:
    """For every player, the fair partner with the most score per unit of market value.

    A player's ``total`` is the summed score of all rows of their name and ``price`` the mean
    market value; only players with both above 0 take part.  Two players are a fair swap if
    their totals' gap is at most ``max_gap_pct``.  Ties go to the name that comes first.
    Without a fair partner the ``swap_`` columns and ``gap_pct`` are null.
    """
    scope = list(scope)
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in scope])
    # Dealt out by scope once; everything below is done where a scope's players lie.
    rows = scored.select(*scope, "name", "score", "market_value")
    players = (name_totals(deal_out(rows, scope, scored.count()), scope)
               .where(known & (F.col("name") != ""))
               .select(*scope, "name", F.col("_score_sum").alias("total"),
                       (F.col("_value_sum") / F.col("_value_n")).alias("price"))
               .where((F.col("total") > 0) & (F.col("price") > 0)))
    reach = (200 + max_gap_pct) / (200 - max_gap_pct) if max_gap_pct < 200 else float("inf")

    # Totals and the ends of all fair ranges in one order: a low end stands before an equal
    # total, a high end behind it, so the totals counted before an end give its place.
    points = players.select("*", F.explode(F.array(*[
        F.struct(value.alias("value"), F.lit(kind).alias("kind"), F.lit(int(kind == 1)).alias("one"))
        for kind, value in enumerate((F.col("total") / reach, F.col("total"), F.col("total") * reach))])).alias("p"))
    before = (Window.partitionBy(*scope).orderBy("p.value", "p.kind", "name")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = points.withColumns({"below": F.coalesce(F.sum("p.one").over(before), F.lit(0)),
                                 "size": F.sum("p.one").over(Window.partitionBy(*scope))})
    players = placed.groupBy(*scope, "name").agg(
        *[F.first(c).alias(c) for c in ("total", "price", "size")],
        *[F.max(F.when(F.col("p.kind") == kind, F.col("below"))).alias(c)
          for kind, c in enumerate(("first", "place", "end"))])

    # Each player stands in one block of every level and looks at those that cover their range.
    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.col("size") + 1)).cast("int"))
    own = F.transform(levels, lambda level: F.struct(
        level.alias("level"), F.floor(F.col("place") / F.pow(F.lit(2.0), level)).alias("block"), F.lit(True).alias("own")))
    others = F.transform(covering_blocks(F.col("first"), F.col("end"), F.col("size")), lambda b: F.struct(
        b["level"].alias("level"), b["block"].alias("block"), F.lit(False).alias("own")))
    looks = players.select(*scope, "name", "total", "price", F.explode(F.concat(own, others)).alias("b"))
    partner = F.struct((-F.col("total") / F.col("price")).alias("order"), "name", "total", "price")
    # The best two of a block, as a player may be the best of their own.
    in_block = Window.partitionBy(*scope, "b.level", "b.block")
    looks = looks.withColumn("partner", F.when(F.col("b.own"), partner))
    looks = looks.withColumn("best", F.min("partner").over(in_block))
    looks = looks.withColumn("second", F.min(F.when(F.col("partner.name") != F.col("best.name"), F.col("partner")))
                             .over(in_block))
    found = F.when(F.col("best.name") != F.col("name"), F.col("best")).otherwise(F.col("second"))
    return (looks.groupBy(*scope, "name")
            .agg(F.first("total").alias("total"), F.first("price").alias("price"),
                 F.min(F.when(~F.col("b.own"), found)).alias("swap"))
            .select(*scope, "name", "total", "price", F.col("swap.name").alias("swap_name"),
                    F.col("swap.total").alias("swap_total"), F.col("swap.price").alias("swap_price"),
                    F.when(F.col("swap").isNotNull(), gap_pct_expr("total", "swap.total")).alias("gap_pct")))
