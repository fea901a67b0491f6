"""Forecasts every player's average rating in the league's next season."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterscope.config import SCOPE
from rosterscope.storage import cut

MEASURES = ("rating", "market_value", "quote", "appearances")
FEATURES = [prefix + m for prefix in ("", "all_", "before_") for m in MEASURES]
# Keeps the fit defined where measures say the same thing.
RIDGE = 1e-3


def player_seasons(scored: DataFrame) -> DataFrame:
    """One row per league-season and name: what is known by then, and the next season's rating.

    A name's measures in its own league stand beside their means over all leagues, in the same
    season (``all_``) and in the season before (``before_``).  Measures count by their
    logarithm, so that one mistyped price cannot bend the model; what is not a finite number is
    missing.  ``next_avg`` is the best rating after an appearance; ``holdout`` marks seasons
    whose next one is the last known or still to come.
    """
    league, season = SCOPE

    def known(value: Column) -> Column:
        value = value.cast("double")
        return F.when(F.abs(value) < float("inf"), F.log1p(F.greatest(value, F.lit(0.0))))

    rating = F.max(F.when(F.col("appearances") > 0, F.col("fantasy_avg")))
    named = cut(scored.where(F.col("name").isNotNull()).groupBy(*SCOPE, "name").agg(
        rating.alias("next_avg"), known(rating).alias("rating"),
        *[known(F.max(m)).alias(m) for m in MEASURES[1:]]))
    means = named.groupBy(season, "name").agg(*[F.avg(m).alias("all_" + m) for m in MEASURES])
    before = means.select((F.col(season) + 1).alias(season), "name",
                          *[F.col("all_" + m).alias("before_" + m) for m in MEASURES])
    after = named.select(league, (F.col(season) - 1).alias(season), "name", "next_avg")
    latest = scored.agg(F.max(season).alias("latest"))
    return (named.drop("next_avg").join(after, [*SCOPE, "name"], "left").join(means, [season, "name"])
            .join(before, [season, "name"], "left").join(F.broadcast(latest))
            .select(*SCOPE, "name", "next_avg", (F.col(season) + 1 >= F.col("latest")).alias("holdout"), *FEATURES))


def forecast_ratings(scored: DataFrame) -> DataFrame:
    """``next_avg`` and its forecast for every league-season and name of the scored players.

    A linear model learns from the seasons outside the holdout.  Forecasts use nothing later than
    their own season, so a rating still to come cannot reach them.  A missing measure counts as
    the mean of the rows learned from; without any such row there is no forecast.
    """
    rows = cut(player_seasons(scored))
    learned = rows.where(~F.col("holdout") & (F.abs("next_avg") < float("inf")))
    count, *means = learned.agg(F.count(F.lit(1)), *[F.avg(c) for c in FEATURES]).first()
    result = [*SCOPE, "name", "next_avg", "holdout"]
    if not count:
        return rows.select(*result, F.lit(None).cast("double").alias("forecast_avg"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")

    def filled(df: DataFrame) -> DataFrame:
        return assembler.transform(df.fillna({c: mean or 0.0 for c, mean in zip(FEATURES, means)}))

    model = LinearRegression(labelCol="next_avg", predictionCol="forecast_avg", regParam=RIDGE,
                             solver="normal").fit(filled(learned))
    return model.transform(filled(rows)).select(*result, "forecast_avg")
