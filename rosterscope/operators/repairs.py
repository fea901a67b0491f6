"""Suggests the closest known spelling for names that match nothing.

Names are compared without outer spaces and case.  Most lost names are a slip or two away
from the right one, and such pairs are found without comparing names at all: two edits leave
one third of the right name whole, near its old place in the lost one.
Only names without so close a spelling are compared with their scope's known names, block by
block, and a comparison ends as soon as it cannot beat the best one so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterscope.config import SCOPE
from rosterscope.functions import is_blank
from rosterscope.operators.sheets import unmatched_rows
from rosterscope.operators.trades import distinct_offers
from rosterscope.storage import cut

# Edits that leave a part of a name whole, and known names compared at once.
NEAR_EDITS = 2
NAMES_PER_BLOCK = 256


def folded(name: Column) -> Column:
    """A name as it is compared."""
    return F.lower(F.trim(name))


def _part_ends(length: Column) -> list[Column]:
    """Where each of a name's ``NEAR_EDITS + 1`` parts of about equal length ends."""
    return [F.floor(length * i / (NEAR_EDITS + 1)).cast("int") for i in range(NEAR_EDITS + 2)]


def known_parts(name: Column) -> Column:
    """A key for each part of a known name: its length, the part's number and its text."""
    length = F.length(name)
    ends = _part_ends(length)
    return F.array(*[F.xxhash64(length, F.lit(i), F.substr(name, start + 1, end - start))
                     for i, (start, end) in enumerate(zip(ends, ends[1:]))])


def possible_parts(name: Column) -> Column:
    """The keys that any known name at most ``NEAR_EDITS`` edits away has one of.

    So few edits leave one of its parts whole.  Of the whole parts, one has at most as many edits
    before it as there are parts before it, and at most as many behind it as there are parts
    behind it, so it has moved no further than that from either end.
    """
    keys = []
    for longer in range(-NEAR_EDITS, NEAR_EDITS + 1):
        length = F.length(name) - longer
        ends = _part_ends(length)
        for i, (start, end) in enumerate(zip(ends, ends[1:])):
            behind = NEAR_EDITS - i
            for moved in range(max(-i, longer - behind), min(i, longer + behind) + 1):
                at = start + moved
                fits = (length >= 0) & (at >= 0) & (end + moved <= F.length(name))
                keys.append(F.when(fits, F.xxhash64(length, F.lit(i), F.substr(name, at + 1, end - start))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def nearest_names(lost: DataFrame, known: DataFrame, by: list[str]) -> DataFrame:
    """Add ``suggestion`` and ``distance``: the ``known`` name fewest edits from each lost one.

    Both tables have the columns ``by`` and ``name``.  An edit inserts, deletes or replaces
    one character; outer spaces and case do not count.  Ties go to the name that comes first
    in code-point order.  Without known names in its group a name gets nulls.
    """
    known = cut(known.groupBy(*by, folded(F.col("name")).alias("known")).agg(F.min("name").alias("suggestion")))
    asked = cut(lost.select(*by, folded(F.col("name")).alias("asked")).distinct())
    best = F.min(F.struct("distance", "suggestion")).alias("best")

    # Hashes are enough to meet by, as the distance is checked.  Each name has several parts, which
    # Spark does not expect, so it must not copy them to every task.
    near = cut(asked.withColumn("part", F.explode(possible_parts(F.col("asked"))))
               .join(known.withColumn("part", F.explode(known_parts(F.col("known")))).hint("merge"), [*by, "part"])
               .withColumn("distance", F.levenshtein("asked", "known")).where(F.col("distance") <= NEAR_EDITS)
               .groupBy(*by, "asked").agg(best))

    # Blocks keep a large group's names apart; each is one row, so no pairs are written out.
    blocks = known.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / NAMES_PER_BLOCK).alias("blocks"))
    packed = (known.join(blocks, by)
              .groupBy(*by, F.pmod(F.xxhash64("known"), F.col("blocks")).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("suggestion", "known"))).alias("names")))
    far = (asked.join(near, [*by, "asked"], "left_anti").join(blocks, by)
           .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
           .join(packed, [*by, "block"]))
    # Names come in order, so a later one must be nearer to replace the best so far.
    closest = F.expr("""
        aggregate(names, named_struct('distance', 1000000000, 'suggestion', cast(null as string)), (best, n) ->
          if(abs(length(asked) - length(n.known)) >= best.distance
               or levenshtein(asked, n.known, best.distance - 1) < 0, best,
             named_struct('distance', levenshtein(asked, n.known), 'suggestion', n.suggestion)))""")
    far = (far.select(*by, "asked", closest.alias("best"))
           .select(*by, "asked", "best.distance", "best.suggestion").groupBy(*by, "asked").agg(best))

    return (lost.withColumn("asked", folded(F.col("name"))).join(near.unionByName(far), [*by, "asked"], "left")
            .select(*lost.columns, "best.suggestion", "best.distance"))


def suggest_name_repairs(quote_sheets: DataFrame, stat_sheets: DataFrame, offers: DataFrame,
                         legs: DataFrame, scored: DataFrame, scope=SCOPE) -> DataFrame:
    """The closest spelling that would match, for every name that matches nothing.

    ``source`` tells where a name was lost: ``quotes`` for price-list names without a
    statistics row, which may mean one of the statistics names without a price row, and
    ``legs`` for names picked in trades that no scored player of the league-season has.
    ``n_uses`` counts the rows or trades that the repair would bring back.
    """
    unmatched = cut(unmatched_rows(quote_sheets, stat_sheets, scope).where(~is_blank("name")))

    def named(df: DataFrame, source: str, *columns: Column) -> DataFrame:
        return df.select(*scope, F.lit(source).alias("source"), "name", *columns)

    rows = F.count(F.lit(1)).alias("n_uses")
    quotes = unmatched.where("kind = 'quotes'").groupBy(*scope, "name").agg(rows)
    players = cut(scored.where(~is_blank("name")).select(*scope, "name").distinct())
    picks = (legs.where(~is_blank("name")).select("trade_id", "name").distinct()
             .join(distinct_offers(offers).select("trade_id", *scope), "trade_id")
             .groupBy(*scope, "name").agg(rows).join(players, [*scope, "name"], "left_anti"))
    lost = cut(named(quotes, "quotes", F.col("n_uses")).unionByName(named(picks, "legs", F.col("n_uses"))))
    known = named(unmatched.where("kind = 'stats'"), "quotes").unionByName(named(players, "legs"))
    return nearest_names(lost, known, [*scope, "source"])
