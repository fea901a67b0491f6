"""Finds sheets that were uploaded under the wrong season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterscope.storage import cut

# Matches this close to the best one count as equal to it.
TIE = 1e-9


def find_misfiled_sheets(quote_sheets: DataFrame, stat_sheets: DataFrame) -> DataFrame:
    """Per upload, the season whose other sheets list its players best.

    A league lists a name in a season if any of its sheets of the same kind does.  An upload's
    match with a season is the mean, over its distinct names, of the share of other leagues
    with a sheet of that kind and season that list the name.  ``misfiled`` says that another
    season matches better than the declared one, which wins ties; it is null where no other
    league has a sheet of the declared season.  Uploads without any name are left out.

    Shares come from counts per name and season, less what the upload's own league adds to
    them, so no two sheets are compared with each other.
    """
    kinds = [df.select(F.lit(kind).alias("kind"), "upload_id", "league_id", "season", "name")
             for kind, df in (("quotes", quote_sheets), ("stats", stat_sheets))]
    rows = cut(kinds[0].unionByName(kinds[1]).distinct())
    named = rows.where(F.col("name").isNotNull())

    listings = named.select("kind", "league_id", "name", F.col("season").alias("in_season")).distinct()
    listed = listings.groupBy("kind", "name", "in_season").agg(F.count(F.lit(1)).alias("leagues"))
    names = named.select("kind", "upload_id", "league_id", "name")
    per_season = ["kind", "upload_id", "in_season"]
    by_all = names.join(listed, ["kind", "name"]).groupBy(*per_season).agg(F.sum("leagues").alias("by_all"))
    by_own = (names.join(listings, ["kind", "league_id", "name"]).groupBy(*per_season)
              .agg(F.count(F.lit(1)).alias("by_own")))

    # One short list of seasons per kind, so that seasons without a common name count as well.
    present = rows.select("kind", "league_id", F.col("season").alias("in_season")).distinct()
    seasons = (present.groupBy("kind", "in_season").agg(F.count(F.lit(1)).alias("n_leagues"))
               .groupBy("kind").agg(F.collect_list(F.struct("in_season", "n_leagues")).alias("seasons")))
    uploads = named.groupBy("kind", "upload_id").agg(
        F.min("league_id").alias("league_id"), F.min("season").alias("season"),
        F.count_distinct("name").alias("n_names"))
    pairs = (uploads.join(seasons, "kind").select("*", F.inline("seasons")).drop("seasons")
             .join(present.withColumn("own", F.lit(1)), ["kind", "league_id", "in_season"], "left")
             .join(by_all, per_season, "left").join(by_own, per_season, "left"))

    zero = F.lit(0)
    others = F.col("n_leagues") - F.coalesce("own", zero)
    by_others = F.coalesce("by_all", zero) - F.coalesce("by_own", zero)
    matched = pairs.withColumn("match", F.when(others > 0, by_others / (F.col("n_names") * others)))
    best = matched.groupBy("kind", "upload_id", "league_id", "season", "n_names").agg(
        F.max(F.when(F.col("in_season") == F.col("season"), F.col("match"))).alias("own_match"),
        F.max("match").alias("best_match"),
        F.collect_list(F.struct("in_season", "match")).alias("matches"))
    tied = F.filter("matches", lambda m: m["match"] >= F.col("best_match") - TIE)
    best_season = F.when(F.col("own_match") >= F.col("best_match") - TIE, F.col("season")).otherwise(
        F.array_max(F.transform(tied, lambda m: m["in_season"])))
    return best.withColumn("best_season", best_season).select(
        "kind", "upload_id", "league_id", "season", "n_names", "own_match", "best_season", "best_match",
        F.when(F.col("own_match").isNotNull(), F.col("best_season") != F.col("season")).alias("misfiled"))
