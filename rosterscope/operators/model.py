"""A model of how likely a league is to accept a trade offer.

Each judged offer is one row; its label is whether the league's final ruling is
``accepted``, and null while the league has not decided.  Features are the offer's side
totals, gap and mean market values, and the acceptance rates of its league, its proposing
team and its receiving team.  Offers from the last months of a season (1 March on) are held
out: neither the model nor the rates see their labels, and no offer's own label is part of
its rates.  Boosted trees (Spark MLlib) turn the features into a probability.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.config import SCOPE
from rosterscope.storage import cut

PRIOR_WEIGHT = 20.0
RATE_FOLDS = 5
HOLDOUT_MONTH = 3
NUMERIC_FEATURES = ("total_a", "total_b", "gap_pct", "mean_value_a", "mean_value_b")
RATE_KEYS = {
    "league_rate": ["league_id"],
    "proposer_rate": ["league_id", "from_team"],
    "receiver_rate": ["league_id", "to_team"],
}


def final_rulings(rulings: DataFrame) -> DataFrame:
    """``trade_id, label`` of every ruled offer; the latest ruling stands, ties to larger id."""
    last = F.max_by("status", F.struct("ruled_at", "ruling_id"))
    return rulings.groupBy("trade_id").agg(last.alias("_s")).select(
        "trade_id", F.when(F.col("_s") == "accepted", True).when(F.col("_s") == "rejected", False)
        .alias("label"))


def examples(judged: DataFrame, offers: DataFrame, rulings: DataFrame) -> DataFrame:
    """Judged offers with their features, label (null without a final ruling) and split."""
    o = offers.dropDuplicates(["trade_id"]).select("trade_id", "from_team", "to_team", "proposed_at")
    rows = judged.join(o, "trade_id").join(final_rulings(rulings), "trade_id", "left")
    late = F.make_timestamp(F.col("season") + 1, F.lit(HOLDOUT_MONTH), F.lit(1), F.lit(0), F.lit(0),
                            F.lit(0), F.lit("UTC"))
    return rows.select(
        "trade_id", *SCOPE, "from_team", "to_team", *NUMERIC_FEATURES,
        F.coalesce(F.col("well_formed").cast("double"), F.lit(0.0)).alias("well_formed_f"),
        F.coalesce(F.col("valid").cast("double"), F.lit(0.0)).alias("valid_f"),
        "label", (F.col("proposed_at") >= late).alias("holdout"))


def with_rates(rows: DataFrame) -> DataFrame:
    """Add smoothed acceptance rates, learned from labelled rows outside the holdout.

    Those rows fall into folds, and a row's rates come from the other folds: its own label
    never counts, nor can it be told from how far its rate is off its neighbours'.  Where no
    other offer is known, the rate is the overall one.
    """
    known = ~F.col("holdout") & F.col("label").isNotNull()
    rows = rows.withColumn("_fold", F.when(known, F.pmod(F.xxhash64(F.lit("fold"), "trade_id"), F.lit(RATE_FOLDS)))
                           .otherwise(-1))
    rows = rows.withColumn("_y", F.when(known, F.col("label").cast("double")))
    prior = rows.agg(F.avg("_y")).first()[0]
    prior = 0.5 if prior is None else float(prior)
    # Dealt out by league once; all rates are found where a league's offers lie.
    rows = rows.repartition("league_id")
    for name, keys in RATE_KEYS.items():
        fold, total = Window.partitionBy(*keys, "_fold"), Window.partitionBy(*keys)
        rows = rows.withColumns({"_fp": F.sum("_y").over(fold), "_fn": F.count("_y").over(fold)})
        rows = rows.withColumns({"_p": F.sum("_y").over(total), "_n": F.count("_y").over(total)})
        given = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
        p, n, fp, fn = (F.when(given & F.col(c).isNotNull(), F.col(c)).otherwise(0) for c in ("_p", "_n", "_fp", "_fn"))
        rows = (rows.withColumn(name, (p - fp + prior * PRIOR_WEIGHT) / (n - fn + PRIOR_WEIGHT))
                .drop("_p", "_n", "_fp", "_fn"))
    return rows.drop("_fold", "_y")


def fit_and_score(rows: DataFrame, max_iter: int = 20, max_depth: int = 4) -> DataFrame:
    """Learn from labelled rows outside the holdout and give every row its ``p_accept``.

    Without labels of both kinds to learn from, every row gets the rate they show, or 0.5.
    """
    rows = with_rates(rows).fillna(0.0, subset=list(NUMERIC_FEATURES))
    lead = (F.col("total_b") - F.col("total_a")) / F.greatest(F.col("total_a") + F.col("total_b"), F.lit(1.0))
    rows = cut(rows.drop("from_team", "to_team").withColumn("_lead", lead))
    train = rows.where(~F.col("holdout") & F.col("label").isNotNull()).withColumn(
        "_y", F.col("label").cast("double")).cache()
    seen = train.agg(F.avg("_y")).first()[0]
    if seen is None or seen in (0.0, 1.0):
        scored = rows.withColumn("p_accept", F.lit(0.5 if seen is None else seen))
    else:
        vector = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "_lead", "well_formed_f", "valid_f", *RATE_KEYS],
                                 outputCol="_features")
        model = GBTClassifier(featuresCol="_features", labelCol="_y", maxIter=max_iter, maxDepth=max_depth,
                              stepSize=0.2, seed=1).fit(vector.transform(train))
        scored = model.transform(vector.transform(rows)).withColumn(
            "p_accept", vector_to_array("probability")[1])
    train.unpersist()
    return scored.select("trade_id", *SCOPE, F.col("label").cast("boolean").alias("label"), "holdout",
                         "p_accept", (F.col("p_accept") >= 0.5).alias("predicted"))


def calibration(scored: DataFrame) -> DataFrame:
    """Predicted against observed acceptance of held-out, ruled offers per league-season."""
    held = scored.where(F.col("holdout") & F.col("label").isNotNull())
    rates = held.groupBy(*SCOPE).agg(
        F.count(F.lit(1)).alias("n_offers"), F.count_if("label").alias("n_accepted"),
        F.avg("p_accept").alias("predicted_rate"))
    observed = F.col("n_accepted") / F.col("n_offers")
    return rates.select(*SCOPE, "n_offers", "n_accepted", observed.alias("observed_rate"), "predicted_rate",
                        (F.col("predicted_rate") - observed).alias("rate_gap"))
