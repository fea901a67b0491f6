"""Finds the scoring weights that would have foretold a league's ratings best."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterscope.config import DEFAULT_CONFIG, SCOPE
from rosterscope.operators.scoring import PCT_COLUMNS, WEIGHT_COLUMNS, scale_expr

# Sliders move in twentieths.
STEPS = 20
# Fits this close to the best one count as equal to it.
TIE = 1e-9
# Scores that vary less than this share of what their parts do are constant but for rounding.
CONSTANT = 1e-12

INPUTS = [*PCT_COLUMNS, "bonus_norm"]
RESULT = ("league_id long, n_points long, " + ", ".join(f"{w} double" for w in WEIGHT_COLUMNS)
          + ", best_fit double, default_fit double")


def candidate_weights() -> np.ndarray:
    """All weights in twentieths that sum to 1, smallest first weights first."""
    cuts = np.array(list(combinations_with_replacement(range(STEPS + 1), len(INPUTS) - 1)))
    ends = np.hstack([np.zeros((len(cuts), 1), int), cuts, np.full((len(cuts), 1), STEPS)])
    return np.diff(ends, axis=1) / STEPS


def foretelling_points(features: DataFrame) -> DataFrame:
    """What each weight multiplies in a player's score, and the rating a season later.

    One row per league-season and name that the league also has in the season after it: the
    name's first row counts for the score, its best rating after an appearance for the rest.
    Names without either are left out.
    """
    league, season = SCOPE
    named = features.where(F.col("name").isNotNull())
    scale = scale_expr({role: F.lit(float(v)) for role, v in DEFAULT_CONFIG.scales.items()},
                       F.lit(float(DEFAULT_CONFIG.other_scale)))
    parts = F.struct(*[F.when(F.col("role").isNull(), F.lit(0.0))
                       .otherwise(F.col(c) * scale * F.col("continuity")).alias(c) for c in INPUTS])
    now = named.groupBy(*SCOPE, "name").agg(
        F.min_by(parts, F.struct("quote_row_ord", "stat_row_ord")).alias("parts"))
    after = (named.where(F.col("appearances") > 0).groupBy(*SCOPE, "name")
             .agg(F.max("fantasy_avg").alias("rating")).withColumn(season, F.col(season) - 1))
    return now.join(after, [*SCOPE, "name"]).select(league, "parts.*", "rating").dropna()


def best_weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The best candidate of each league, from the covariances of its points."""
    weights = candidate_weights()
    default = np.abs(weights - np.array(DEFAULT_CONFIG.weights)).sum(axis=1).argmin()
    for leagues in batches:
        found = []
        for row in leagues.itertuples(index=False):
            fits = np.full(len(weights), np.nan)
            if row.n_points and row.rating_varies:
                covariance = np.array(row.covariance, float).reshape(len(INPUTS), len(INPUTS))
                variance = np.einsum("wi,ij,wj->w", weights, covariance, weights)
                most = (weights @ np.sqrt(np.diag(covariance))) ** 2
                varies = variance > CONSTANT * most
                fits[varies] = (weights[varies] @ np.array(row.with_rating, float)
                                / np.sqrt(variance[varies] * row.rating_variance))
            if np.isnan(fits).all():
                found.append((row.league_id, row.n_points, *[None] * (len(INPUTS) + 2)))
                continue
            best = np.nanmax(fits)
            chosen = weights[np.argmax(fits >= best - TIE)]
            found.append((row.league_id, row.n_points, *chosen, best,
                          None if np.isnan(fits[default]) else fits[default]))
        yield pd.DataFrame(found, columns=["league_id", "n_points", *WEIGHT_COLUMNS, "best_fit", "default_fit"])


def recommend_weights(features: DataFrame) -> DataFrame:
    """Per league with two seasons in a row, the weights whose scores correlate best with ratings.

    ``features`` are all joined sheet rows with their scoring ingredients.  A score is linear in
    the weights, so its correlation with the ratings follows from the covariances of its five
    parts.  Spark gathers those per league, and no player is scored again for any of the
    10,626 candidates.  Equal fits go to the smallest first weights.  A league whose scores or
    ratings are all the same has no fit and gets no weights.
    """
    league, season = SCOPE
    scopes = features.select(*SCOPE).distinct()
    leagues = scopes.join(scopes.withColumn(season, F.col(season) - 1), list(SCOPE), "left_semi").select(league).distinct()

    def covariances(pairs) -> Column:
        return F.array(*[F.covar_pop(a, b) for a, b in pairs])

    moments = foretelling_points(features).groupBy(league).agg(
        F.count(F.lit(1)).alias("n_points"),
        covariances(product(INPUTS, INPUTS)).alias("covariance"),
        covariances((c, "rating") for c in INPUTS).alias("with_rating"),
        F.var_pop("rating").alias("rating_variance"),
        (F.min("rating") < F.max("rating")).alias("rating_varies"))
    return (leagues.join(moments, league, "left").fillna({"n_points": 0, "rating_varies": False})
            .mapInPandas(best_weights, RESULT))
