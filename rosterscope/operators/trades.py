"""Trade evaluation over whole tables of offers.

An offer's legs name players on side ``A`` (the proposer gives) and ``B`` (the receiver
gives).  A leg's name resolves to every scored row of the offer's scope with exactly
that name.  Blank names (null or empty) are skipped and a name picked twice on one
side counts once.

Scored rows are first reduced to one row per (scope, name) holding the sums a side
total needs.  Legs then join that table many-to-one, so a star name that a tenth of
all legs pick is a skewed key on one side only, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.config import DEFAULT_MAX_GAP_PCT, MAX_SLOTS_PER_SIDE, SCOPE
from rosterscope.functions import is_blank, round_half_even
from rosterscope.operators.ranking import deal_out
from rosterscope.storage import cut

SIDES = ("A", "B")


def distinct_offers(offers: DataFrame) -> DataFrame:
    """One row per trade id; repeated offer rows are identical copies."""
    return offers.dropDuplicates(["trade_id"])


def name_totals(scored: DataFrame, scope=SCOPE) -> DataFrame:
    """Per (scope, name): scored rows, summed score and the market-value sum and count."""
    return (scored.where(F.col("name").isNotNull())
            .groupBy(*scope, "name")
            .agg(F.count(F.lit(1)).alias("_rows"),
                 F.sum("score").alias("_score_sum"),
                 F.sum("market_value").alias("_value_sum"),
                 F.count("market_value").alias("_value_n")))


def side_names(offers: DataFrame, legs: DataFrame, scope=SCOPE) -> DataFrame:
    """Distinct non-blank (trade, side, name) of sides A and B, with the offer's scope."""
    picked = (legs.where(~is_blank("name") & F.col("side").isin(*SIDES))
              .select("trade_id", "side", "name").distinct())
    return picked.join(distinct_offers(offers).select("trade_id", *scope), on="trade_id")


def side_summary(offers: DataFrame, legs: DataFrame, scored: DataFrame, scope=SCOPE) -> DataFrame:
    """One row per (trade, side value) of the legs, with everything trades are judged by.

    The legs are read and dealt out by trade once: repeated rows collapse per (trade,
    side, slot), slots collapse per name (all blank ones together), and names resolve
    against the per-name totals of the offer's scope in a single many-to-one join.

    Columns: ``trade_id, side``, scope (null without an offer), ``leg_rows`` (repeats
    included), ``n_slots`` (distinct non-blank slots), ``n_names``, ``n_rows``,
    ``total_score``, ``mean_value`` and ``unknown`` (a name without a scored row).
    """
    slots = (legs.select("trade_id", "side", "slot", F.when(~is_blank("name"), F.col("name")).alias("name"))
             .repartition("trade_id").groupBy("trade_id", "side", "slot")
             .agg(F.first("name").alias("name"), F.count(F.lit(1)).alias("_copies")))
    names = slots.groupBy("trade_id", "side", "name").agg(
        F.sum("_copies").alias("_copies"), F.count("name").alias("_slots"))
    offer_scope = distinct_offers(offers).select("trade_id", *scope)
    resolved = (names.join(offer_scope, "trade_id", "left")
                .join(name_totals(scored, scope), on=[*scope, "name"], how="left"))
    # Back to their trades once, without the names; sides and trades are then summed in place.
    found = resolved.select(
        "trade_id", "side", *scope, "_copies", "_slots", F.col("name").isNotNull().alias("_named"),
        "_rows", "_score_sum", "_value_sum", "_value_n").repartition("trade_id")
    return found.groupBy("trade_id", "side").agg(
        *[F.first(c).alias(c) for c in scope],
        F.sum("_copies").alias("leg_rows"), F.sum("_slots").alias("n_slots"),
        F.count_if("_named").alias("n_names"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("_score_sum"), F.lit(0.0)).alias("total_score"),
        (F.sum("_value_sum") / F.sum("_value_n")).alias("mean_value"),
        F.max(F.col("_named") & F.col("_rows").isNull()).alias("unknown"))


def trade_side_totals(offers: DataFrame, legs: DataFrame, scored: DataFrame, scope=SCOPE,
                      summary: DataFrame | None = None) -> DataFrame:
    """Per (trade, side): distinct names, resolved rows, summed score and mean value."""
    summary = side_summary(offers, legs, scored, scope) if summary is None else summary
    return (summary.where(F.col("side").isin(*SIDES) & (F.col("n_names") > 0)
                          & F.col(scope[0]).isNotNull())
            .select("trade_id", "side", *scope, "n_names", "n_rows", "total_score", "mean_value"))


def leg_facts(offers: DataFrame, legs: DataFrame, scored: DataFrame, scope=SCOPE,
              summary: DataFrame | None = None) -> DataFrame:
    """Per trade id found in offers or legs: everything that makes a trade malformed.

    Columns: ``has_offer``, scope, ``n_leg_rows`` (repeats included), ``has_a`` /
    ``has_b`` (a non-blank leg on that side), ``has_legs`` (one on any side), ``bad_side``, ``side_over_7`` and
    ``unknown_name`` (a non-blank name with no scored row in the offer's scope).
    """
    summary = side_summary(offers, legs, scored, scope) if summary is None else summary
    per_trade = summary.groupBy("trade_id").agg(
        F.sum("leg_rows").alias("n_leg_rows"),
        F.max(F.col("side").isNull() | ~F.col("side").isin(*SIDES)).alias("bad_side"),
        F.max(F.col("n_slots") > MAX_SLOTS_PER_SIDE).alias("side_over_7"),
        F.max((F.col("side") == "A") & (F.col("n_slots") > 0)).alias("has_a"),
        F.max((F.col("side") == "B") & (F.col("n_slots") > 0)).alias("has_b"),
        F.max(F.col("n_slots") > 0).alias("has_legs"),
        F.max("unknown").alias("unknown_name"))
    offer_keys = distinct_offers(offers).select("trade_id", *scope, F.lit(True).alias("has_offer"))
    facts = offer_keys.join(per_trade, "trade_id", "full_outer")
    false = F.lit(False)
    return facts.select(
        "trade_id", F.coalesce("has_offer", false).alias("has_offer"), *scope,
        F.coalesce("n_leg_rows", F.lit(0)).cast("long").alias("n_leg_rows"),
        F.coalesce("has_a", false).alias("has_a"), F.coalesce("has_b", false).alias("has_b"),
        F.coalesce("has_legs", false).alias("has_legs"),
        F.coalesce("bad_side", false).alias("bad_side"),
        F.coalesce("side_over_7", false).alias("side_over_7"),
        (F.coalesce("has_offer", false) & F.coalesce("unknown_name", false)).alias("unknown_name"))


def gap_pct_expr(a, b) -> F.Column:
    """``|a - b| / ((a + b) / 2) * 100``, and 0 when that mean is 0."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    mean = (a + b) / F.lit(2.0)
    return F.when(mean == 0, F.lit(0.0)).otherwise(F.abs(a - b) / mean * F.lit(100.0))


def evaluate_trades(offers: DataFrame, legs: DataFrame, scored: DataFrame, scope=SCOPE,
                    max_gap_pct=DEFAULT_MAX_GAP_PCT, summary: DataFrame | None = None) -> DataFrame:
    """Judge every trade with an offer and non-blank legs on both sides.

    ``valid`` is ``gap_pct <= max_gap_pct`` (inclusive, unrounded) for well-formed trades
    and null otherwise.  ``max_gap_pct`` may be a Column, for a per-row threshold.
    ``summary`` is the trades' ``side_summary``, where the caller has it already.
    """
    summary = side_summary(offers, legs, scored, scope) if summary is None else summary
    named = F.col("side").isin(*SIDES) & (F.col("n_names") > 0) & F.col(scope[0]).isNotNull()
    trades = summary.groupBy("trade_id").agg(
        *[F.max(c).alias(c) for c in scope],
        *[F.max(F.when(named & (F.col("side") == s), F.col(value))).alias(f"{name}_{s.lower()}")
          for name, value in (("total", "total_score"), ("mean_value", "mean_value")) for s in SIDES],
        F.count_if(named).alias("_n_sides"),
        (~F.max(F.col("n_slots") > MAX_SLOTS_PER_SIDE) & ~F.max("unknown")).alias("well_formed"))
    judged = trades.where(F.col("_n_sides") == len(SIDES))
    limit = max_gap_pct if isinstance(max_gap_pct, F.Column) else F.lit(float(max_gap_pct))
    return judged.withColumn("gap_pct", gap_pct_expr("total_a", "total_b")).select(
        "trade_id", *scope, "total_a", "total_b", "mean_value_a", "mean_value_b", "gap_pct",
        "well_formed", F.when(F.col("well_formed"), F.col("gap_pct") <= limit).alias("valid"))


def trade_detail(offers: DataFrame, legs: DataFrame, scored: DataFrame, judged: DataFrame,
                 scope=SCOPE) -> DataFrame:
    """Players behind each judged trade: one row per side and resolved scored row."""
    names = side_names(offers, legs, scope).join(judged.select("trade_id"), on="trade_id",
                                                 how="left_semi")
    rows = scored.select(*scope, "name", "quote_row_ord", "stat_row_ord", "role", "score",
                         "market_value", "fantasy_avg")
    return names.join(rows, on=[*scope, "name"]).select(
        "trade_id", "side", "quote_row_ord", "stat_row_ord", *scope, "name", "role",
        round_half_even("score", 2).alias("score"), "market_value", "fantasy_avg")


def quarantine(offers: DataFrame, legs: DataFrame, scored: DataFrame, scope=SCOPE,
               summary: DataFrame | None = None) -> DataFrame:
    """Trades that cannot be judged fairly, with every reason that applies (sorted)."""
    f = leg_facts(offers, legs, scored, scope, summary)
    reasons = F.array_compact(F.array(
        F.when(~F.col("has_offer"), F.lit("no_offer")),
        F.when(F.col("has_offer") & ~F.col("has_legs"), F.lit("no_legs")),
        F.when(F.col("has_a") != F.col("has_b"), F.lit("one_sided")),
        F.when(F.col("bad_side"), F.lit("bad_side")),
        F.when(F.col("side_over_7"), F.lit("side_over_7")),
        F.when(F.col("has_offer") & F.col("unknown_name"), F.lit("unknown_name")),
    ))
    return (f.select("trade_id", F.array_sort(F.array_distinct(reasons)).alias("reasons"),
                     "n_leg_rows")
            .where(F.size("reasons") > 0))


def threshold_sweep(judged: DataFrame, scope=SCOPE, step: float = 0.5, top: float = 100.0) -> DataFrame:
    """Well-formed trades accepted at every threshold 0, step, ..., top, per scope.

    Each trade lands in the bucket of the first threshold that accepts it
    (``ceil(gap / step)``); a running sum over the bucket counts gives acceptances at
    every threshold, with no trade x threshold product.
    """
    n_steps = int(round(top / step))
    ok = judged.where(F.col("well_formed"))
    first = F.greatest(F.ceil(F.col("gap_pct") / F.lit(step)), F.lit(0)).cast("int")
    hist = ok.groupBy(*scope, first.alias("_i")).agg(F.count(F.lit(1)).alias("_n"))
    scopes = ok.groupBy(*scope).agg(F.count(F.lit(1)).alias("n_trades"))
    grid = scopes.withColumn("_i", F.explode(F.sequence(F.lit(0), F.lit(n_steps))))
    w = Window.partitionBy(*scope).orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    out = (grid.join(hist, on=[*scope, "_i"], how="left")
           .withColumn("n_valid", F.sum(F.coalesce("_n", F.lit(0))).over(w).cast("long")))
    return out.select(*scope, (F.col("_i") * F.lit(step)).alias("threshold_pct"), "n_trades",
                      "n_valid", (F.col("n_valid") / F.col("n_trades")).alias("share_valid"))


def balancing_suggestions(offers: DataFrame, legs: DataFrame, scored: DataFrame,
                          judged: DataFrame, scope=SCOPE,
                          max_gap_pct: float = DEFAULT_MAX_GAP_PCT) -> DataFrame:
    """For each unfair well-formed trade, the one extra player that best closes the gap.

    Adding a candidate worth ``c`` to the light side gives a gap of
    ``|c - D| / (c + S)`` (times 200) with ``D = heavy - light`` and ``S = heavy + light``:
    it falls while ``c <= D`` and rises after.  So the best candidate is among the
    nearest values at or below ``D`` and just above it.  A trade names at most ``m``
    distinct players, so the ``m + 1`` nearest candidates on each side always include the
    best one that the trade does not already name; only those are compared.
    """
    scope = list(scope)
    light_is_a = F.col("total_a") < F.col("total_b")
    named = (legs.where(~is_blank("name") & F.col("side").isin(*SIDES))
             .groupBy("trade_id").agg(F.collect_set("name").alias("_named")))
    trades = cut(judged.where(F.col("well_formed") & ~F.col("valid")).join(named, "trade_id", "left").select(
        "trade_id", *scope, F.when(light_is_a, F.lit("A")).otherwise(F.lit("B")).alias("light_side"),
        F.least("total_a", "total_b").alias("_light"), F.greatest("total_a", "total_b").alias("_heavy"),
        F.coalesce("_named", F.array().cast("array<string>")).alias("_named")))
    m, n_trades = trades.agg(F.max(F.size("_named")), F.count(F.lit(1))).first()
    m = m or 0

    # Candidates and trades, each at its D, in one order per scope.  They are dealt out by scope
    # once; all that follows is done where they lie.
    cands = (name_totals(scored, scope).where(F.col("_score_sum") > 0)
             .select(*scope, "name", F.col("_score_sum").alias("_worth"), F.lit(True).alias("_cand")))
    listed = deal_out(trades.withColumns({"_worth": F.col("_heavy") - F.col("_light"), "_cand": F.lit(False)})
                      .unionByName(cands, allowMissingColumns=True), scope, n_trades + scored.count())

    # A candidate lists itself and the m next ones away from D; a trade takes the lists of its two
    # neighbours.  Of equal scores, the name that comes first is nearer to D on both sides.
    down, up = F.col("name").desc(), F.col("name").asc()
    option = F.when(F.col("_cand"), F.struct("name", F.col("_worth").alias("worth")))
    alike = Window.partitionBy(*scope, "_cand")
    here = Window.partitionBy(*scope)
    for side, away, towards in (
            ("_below", alike.orderBy("_worth", down).rowsBetween(-m, 0),
             here.orderBy("_worth", F.col("_cand").desc(), down)),
            ("_above", alike.orderBy("_worth", up).rowsBetween(0, m),
             here.orderBy(F.col("_worth").desc(), F.col("_cand").asc(), down))):
        nearest = F.when(F.col("_cand"), F.collect_list(option).over(away))
        listed = listed.withColumn(side, nearest)
        listed = listed.withColumn(side, F.last(side, ignorenulls=True).over(
            towards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    none = F.array().cast("array<struct<name:string,worth:double>>")
    options = F.filter(F.concat(F.coalesce("_below", none), F.coalesce("_above", none)),
                       lambda c: ~F.array_contains("_named", c["name"]))
    best = F.array_min(F.transform(options, lambda c: F.struct(
        gap_pct_expr(F.col("_light") + c["worth"], F.col("_heavy")).alias("gap"), c["name"].alias("name"),
        c["worth"].alias("worth"))))
    return (listed.where(~F.col("_cand")).withColumn("_b", best)
            .select("trade_id", "light_side", F.col("_b.name").alias("best_name"),
                    F.col("_b.worth").alias("added_score"), F.col("_b.gap").alias("new_gap_pct"),
                    (F.col("_b.gap") <= F.lit(float(max_gap_pct))).alias("new_valid")))
