"""Player scoring: percentile ranks, role bonus, continuity, base score and final score.

The formulas are built as Spark expressions whose parameters are Columns: literals for
a fixed ``ScoringConfig``, or columns joined from each league's own settings.  Either
way the chain runs JVM-side with no Python per row.

Score of a matched row (one price row x one statistics row of a scope):

* ``pct_value``, ``pct_avg``, ``pct_quote``, ``pct_apps``: average-rank percentiles of
  market value, rating, quotation and appearances across the scope;
* ``bonus_raw``: role-weighted sum of goals, assists, penalties and cards;
* ``bonus_norm``: min-max normalised bonus within (scope, role);
* ``continuity``: ``min(appearances / 25, 1)``;
* ``base_score``: weighted sum of the four percentiles and the bonus, added left to right;
* classic ``score``: ``base_score * role scale * continuity``;
* percentile ``score``: ``250 + 750 * rank of base_score * continuity`` within (scope, role),
  625 for a role with a single row.  A row without a role scores 0 in both modes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.config import (
    BONUS_COEFFICIENTS,
    BONUS_COUNTS,
    DEFAULT_CONFIG,
    DEFAULT_MAX_GAP_PCT,
    FALLBACK_BONUS_ROLE,
    OTHER_ROLE_SCALE,
    PERCENTILE_FLOOR,
    PERCENTILE_SPAN,
    SCOPE,
    SEASON_MATCHES,
    SINGLETON_SCORE,
    WEIGHT_SUM_TOLERANCE,
    ScoringConfig,
)
from rosterscope.operators.ranking import with_minmax_norm, with_pct_ranks
from rosterscope.operators.sheets import join_current_sheets
from rosterscope.storage import cut

# Percentile columns and the measure each one ranks, in weight order.
PCT_COLUMNS = {
    "pct_value": "market_value",
    "pct_avg": "fantasy_avg",
    "pct_quote": "quote",
    "pct_apps": "appearances",
}

WEIGHT_COLUMNS = ("w_value", "w_avg", "w_quote", "w_apps", "w_bonus")
SCALE_COLUMNS = {"Por": "scale_por", "Dif": "scale_dif", "Cen": "scale_cen", "Att": "scale_att"}

SCORED_COLUMNS = ("league_id", "season", "quote_row_ord", "stat_row_ord", "name", "role", "team",
                  "quote", "market_value", "fantasy_avg", "appearances", "continuity",
                  "base_score", "score")
FEATURE_COLUMNS = ("league_id", "season", "quote_row_ord", "stat_row_ord", "name", "role",
                   "pct_value", "pct_avg", "pct_quote", "pct_apps", "bonus_raw", "bonus_norm",
                   "continuity", "base_score")


def bonus_expr(role: Column | None = None) -> Column:
    """Role-weighted event bonus; null when a count the role uses is null."""
    role = F.col("role") if role is None else role

    def terms(coefs):
        parts = [F.lit(c) * F.col(n) for c, n in zip(coefs, BONUS_COUNTS) if c is not None]
        return reduce(lambda a, b: a + b, parts)

    expr = None
    for code, coefs in BONUS_COEFFICIENTS.items():
        if code == FALLBACK_BONUS_ROLE:
            continue
        expr = (F.when(role == F.lit(code), terms(coefs)) if expr is None
                else expr.when(role == F.lit(code), terms(coefs)))
    return expr.otherwise(terms(BONUS_COEFFICIENTS[FALLBACK_BONUS_ROLE]))


def continuity_expr(appearances: Column | None = None) -> Column:
    """``min(appearances / 25, 1)``, null when appearances is null."""
    a = F.col("appearances") if appearances is None else appearances
    return F.when(a.isNotNull(), F.least(a / F.lit(float(SEASON_MATCHES)), F.lit(1.0)))


def base_score_expr(weights) -> Column:
    """Weighted sum of the four percentiles and the normalised bonus, left to right."""
    inputs = [F.col(c) for c in PCT_COLUMNS] + [F.col("bonus_norm")]
    parts = [w * x for w, x in zip(weights, inputs)]
    return reduce(lambda a, b: a + b, parts)


def scale_expr(scales: dict, other) -> Column:
    """Role scale lookup with a fallback for any other code (case-sensitive)."""
    role = F.col("role")
    expr = None
    for code, scale in scales.items():
        expr = F.when(role == F.lit(code), scale) if expr is None else expr.when(role == F.lit(code), scale)
    return expr.otherwise(other)


def _lit_weights(config: ScoringConfig):
    return [F.lit(float(w)) for w in config.weights]


def _lit_scales(config: ScoringConfig):
    return {code: F.lit(float(v)) for code, v in config.scales.items()}


def with_features(joined: DataFrame, weights=None, scope=SCOPE) -> DataFrame:
    """Add every scoring ingredient to joined sheet rows.

    ``weights`` are Columns (or floats) in weight order; the default is the standard
    0.30 / 0.25 / 0.20 / 0.15 / 0.10.  Everything is computed where the joined rows of a
    scope lie; none are shuffled again.
    """
    scope = list(scope)
    weights = _lit_weights(DEFAULT_CONFIG) if weights is None else [
        w if isinstance(w, Column) else F.lit(float(w)) for w in weights]
    df = with_pct_ranks(joined.withColumn("bonus_raw", bonus_expr()), PCT_COLUMNS, scope)
    df = with_minmax_norm(df, "bonus_raw", [*scope, "role"], "bonus_norm")
    df = df.withColumn("bonus_norm", F.when(F.col("role").isNull(), F.lit(0.0))
                       .otherwise(F.col("bonus_norm")))
    df = df.withColumn("continuity", continuity_expr())
    return df.withColumn("base_score", base_score_expr(weights))


def classic_score_expr(scales: dict, other) -> Column:
    """``base_score * scale * continuity``; 0 for a row without a role."""
    return (F.when(F.col("role").isNull(), F.lit(0.0))
            .otherwise(F.col("base_score") * scale_expr(scales, other) * F.col("continuity")))


def with_percentile_score(df: DataFrame, scope=SCOPE, only: Column | None = None) -> DataFrame:
    """Add ``_pscore``: role-percentile score on the 250..1000 scale.

    ``only`` restricts the ranking to rows where it is true (other rows get null), so
    a mixed table ranks only its percentile-mode scopes.
    """
    scope = list(scope)
    x = F.col("base_score") * F.col("continuity")
    keep = F.col("role").isNotNull() if only is None else (F.col("role").isNotNull() & only)
    df = df.withColumn("_x", F.when(keep, x))
    df = with_pct_ranks(df, {"_r": "_x"}, [*scope, "role"])
    df = df.withColumn("_role_rows", F.count_if(keep).over(Window.partitionBy(*scope, "role")))
    score = (F.when(F.col("role").isNull(), F.lit(0.0))
             .when(F.col("_role_rows") == 1, F.lit(SINGLETON_SCORE))
             .when(F.col("_x").isNotNull(),
                   F.lit(PERCENTILE_FLOOR) + F.col("_r") * F.lit(PERCENTILE_SPAN)))
    return df.withColumn("_pscore", score).drop("_x", "_r", "_role_rows")


def scoring_features(quote_sheets: DataFrame, stat_sheets: DataFrame, scope=SCOPE) -> DataFrame:
    """Every scoring ingredient per matched row of the current sheets, default weights (stored)."""
    joined = join_current_sheets(quote_sheets, stat_sheets, scope)
    return cut(with_features(joined, scope=scope).select(*FEATURE_COLUMNS))


def score_joined(joined: DataFrame, config: ScoringConfig = DEFAULT_CONFIG, scope=SCOPE) -> DataFrame:
    """Score joined sheet rows under one configuration.

    The scored rows are stored, so every report built on them starts from a
    short plan instead of re-deriving the whole scoring chain in each of its branches.
    """
    config.check_weights()
    df = with_features(joined, _lit_weights(config), scope)
    if config.mode == "classic":
        df = df.withColumn("score", classic_score_expr(_lit_scales(config), F.lit(float(config.other_scale))))
    else:
        df = with_percentile_score(df, scope).withColumnRenamed("_pscore", "score")
    return cut(df.select(*SCORED_COLUMNS))


def score_players(quote_sheets: DataFrame, stat_sheets: DataFrame,
                  config: ScoringConfig = DEFAULT_CONFIG, scope=SCOPE) -> DataFrame:
    """Score every matched player of every scope from the current uploads."""
    joined = join_current_sheets(quote_sheets, stat_sheets, scope)
    return score_joined(joined, config, scope)


# --- per-league settings -------------------------------------------------------------

def current_settings(league_settings: DataFrame, scope=SCOPE) -> DataFrame:
    """Each scope's current settings version: latest ``updated_at``, ties to larger id.

    Adds the trade threshold (10 when unset), the weight sum and the weight warning
    (sum off 1 by more than 1e-9; weights are never rescaled).
    """
    fields = ["setting_id", "mode", *WEIGHT_COLUMNS, *SCALE_COLUMNS.values(), "max_gap_pct"]
    best = F.max_by(F.struct(*fields), F.struct("updated_at", "setting_id"))
    cur = (league_settings.groupBy(*scope)
           .agg(best.alias("_s"), F.count(F.lit(1)).alias("n_versions"))
           .select(*scope, *[F.col(f"_s.{f}").alias(f) for f in fields], "n_versions"))
    wsum = reduce(lambda a, b: a + b, [F.col(c) for c in WEIGHT_COLUMNS])
    return (cur.withColumn("max_gap_pct", F.coalesce("max_gap_pct", F.lit(DEFAULT_MAX_GAP_PCT)))
            .withColumn("weight_sum", wsum)
            .withColumn("weights_warning", F.abs(F.col("weight_sum") - F.lit(1.0))
                        > F.lit(WEIGHT_SUM_TOLERANCE))
            .select(*scope, "setting_id", "mode", *WEIGHT_COLUMNS, *SCALE_COLUMNS.values(),
                    "max_gap_pct", "weight_sum", "weights_warning", "n_versions"))


def with_scope_settings(df: DataFrame, settings: DataFrame, scope=SCOPE) -> DataFrame:
    """Attach each scope's current settings to its rows; scopes without any get defaults.

    ``settings`` holds one row per scope, so this is a many-to-one join that Spark may
    broadcast when the settings table is small enough.
    """
    d = DEFAULT_CONFIG
    defaults = {
        "mode": F.lit(d.mode),
        **{c: F.lit(float(w)) for c, w in zip(WEIGHT_COLUMNS, d.weights)},
        **{col: F.lit(d.scales[code]) for code, col in SCALE_COLUMNS.items()},
        "max_gap_pct": F.lit(DEFAULT_MAX_GAP_PCT),
    }
    cols = list(defaults)
    joined = df.join(settings.select(*scope, *[F.col(c).alias(f"_cfg_{c}") for c in cols]),
                     on=list(scope), how="left")
    return joined.withColumns({c: F.coalesce(F.col(f"_cfg_{c}"), v) for c, v in defaults.items()}) \
        .drop(*[f"_cfg_{c}" for c in cols])


def score_with_settings(joined: DataFrame, settings: DataFrame, scope=SCOPE,
                        with_default: bool = False) -> DataFrame:
    """Score joined rows, each scope under its own current settings.

    Ranks and bonuses do not depend on settings, so these are attached to the finished
    features.  ``with_default`` adds ``default_score``, what the default settings give.
    """
    df = with_features(joined, scope=scope)
    if with_default:
        df = df.withColumn("default_score", classic_score_expr(
            _lit_scales(DEFAULT_CONFIG), F.lit(float(DEFAULT_CONFIG.other_scale))))
    df = with_scope_settings(df, settings, scope)
    df = df.withColumn("base_score", base_score_expr([F.col(c) for c in WEIGHT_COLUMNS]))
    scales = {code: F.col(col).cast("double") for code, col in SCALE_COLUMNS.items()}
    df = df.withColumn("_cscore", classic_score_expr(scales, F.lit(float(OTHER_ROLE_SCALE))))
    df = with_percentile_score(df, scope, only=F.col("mode") == F.lit("percentile"))
    score = F.when(F.col("mode") == F.lit("percentile"), F.col("_pscore")).otherwise(F.col("_cscore"))
    columns = dict.fromkeys([*scope, *SETTINGS_SCORED_COLUMNS, *["default_score"] * with_default])
    return cut(df.withColumn("score", score).select(*columns))


SETTINGS_SCORED_COLUMNS = ("league_id", "season", "quote_row_ord", "stat_row_ord", "name", "role",
                           "team", "mode", "market_value", "fantasy_avg", "quote", "appearances",
                           "continuity", "base_score", "score")


def score_players_with_settings(quote_sheets: DataFrame, stat_sheets: DataFrame,
                                league_settings: DataFrame, scope=SCOPE) -> DataFrame:
    """Score all scopes at once, each under its current settings (defaults if none)."""
    joined = join_current_sheets(quote_sheets, stat_sheets, scope)
    settings = current_settings(league_settings, scope)
    return score_with_settings(joined, settings, scope)


def weight_warnings(settings: DataFrame) -> DataFrame:
    """Scopes whose current weights do not sum to 1 within 1e-9."""
    return settings.where(F.col("weights_warning"))
