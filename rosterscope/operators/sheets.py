"""Sheet preparation: current uploads, the price-list/statistics join and sheet checks.

A league may upload a season's sheet more than once; only the latest upload of each
(scope, kind) is current.  Rows of one upload are keyed by ``row_ord``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.config import ROLES, SCOPE
from rosterscope.functions import nan_to_null, null_safe_on
from rosterscope.sources.tables import QUOTE_COLUMNS, STAT_COLUMNS, require_columns
from rosterscope.storage import cut

QUOTE_MEASURES = ("quote", "market_value")
STAT_MEASURES = ("appearances", "fantasy_avg", "goals", "assists", "yellows", "reds",
                 "pens_saved", "pens_taken")


def upload_summary(sheets: DataFrame, scope=SCOPE) -> DataFrame:
    """One row per upload: scope, source file, load time and row count."""
    return sheets.groupBy(*scope, "upload_id").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.min("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def current_uploads(sheets: DataFrame, kind: str, scope=SCOPE) -> DataFrame:
    """The current upload of each scope: latest ``loaded_at``, ties to the larger id.

    Returns ``scope, kind, upload_id, source_file, loaded_at, n_rows, n_uploads``.  The
    per-upload summary is tiny next to the rows, so picking the winner is cheap.
    """
    ups = upload_summary(sheets, scope)
    best = F.max_by(F.struct("upload_id", "source_file", "loaded_at", "n_rows"),
                    F.struct("loaded_at", "upload_id"))
    return (ups.groupBy(*scope)
            .agg(best.alias("_cur"), F.count(F.lit(1)).alias("n_uploads"))
            .select(*scope, F.lit(kind).alias("kind"), "_cur.upload_id", "_cur.source_file",
                    "_cur.loaded_at", "_cur.n_rows", "n_uploads"))


def current_upload_ids(sheets: DataFrame, scope=SCOPE) -> DataFrame:
    """Ids of each scope's current upload, reading only scope, id and load time."""
    ups = sheets.groupBy(*scope, "upload_id").agg(F.max("loaded_at").alias("loaded_at"))
    return (ups.groupBy(*scope)
            .agg(F.max_by("upload_id", F.struct("loaded_at", "upload_id")).alias("upload_id"))
            .select("upload_id"))


def current_rows(sheets: DataFrame, scope=SCOPE) -> DataFrame:
    """Keep only the rows of each scope's current upload (a semi-join on upload id).

    One id per scope is picked and stored first: Spark then knows how few there are and
    sends them to the rows, which it would otherwise shuffle for this join alone.
    """
    return sheets.join(cut(current_upload_ids(sheets, scope)), on="upload_id", how="left_semi")


def current_sheet_uploads(quote_sheets: DataFrame, stat_sheets: DataFrame, scope=SCOPE) -> DataFrame:
    """Current upload per scope and kind (``quotes`` / ``stats``)."""
    return current_uploads(quote_sheets, "quotes", scope).unionByName(
        current_uploads(stat_sheets, "stats", scope))


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Check the price-list columns, then turn NaN measures into NULL."""
    require_columns(quotes, QUOTE_COLUMNS, "price list")
    return quotes.withColumns({c: nan_to_null(c) for c in QUOTE_MEASURES})


def clean_stats(stats: DataFrame) -> DataFrame:
    """Check the statistics columns, then turn NaN ratings into NULL."""
    require_columns(stats, STAT_COLUMNS, "statistics sheet")
    return stats.withColumn("fantasy_avg", nan_to_null("fantasy_avg"))


def join_sheets(quotes: DataFrame, stats: DataFrame, scope=SCOPE,
                match_null_keys: bool = True) -> DataFrame:
    """Inner join of price-list rows and statistics rows on exact name, per scope.

    Names match byte for byte; null names match each other unless
    ``match_null_keys=False``.  A name on m price rows and n statistics rows gives m x n
    rows.  Role comes from the statistics row and team from the price row, with no
    fallback to the other side.  Both inputs are checked before the join.
    """
    q = clean_quotes(quotes).select(
        *scope, F.col("row_ord").alias("quote_row_ord"), "name", "team", *QUOTE_MEASURES)
    s = clean_stats(stats).select(
        *scope, F.col("row_ord").alias("stat_row_ord"), F.col("name").alias("_sname"), "role",
        *STAT_MEASURES)
    cond = [q[c] == s[c] for c in scope]
    cond.append(q["name"].eqNullSafe(s["_sname"]) if match_null_keys else q["name"] == s["_sname"])
    joined = q.join(s, on=cond, how="inner")
    return joined.select(
        *[q[c] for c in scope], "quote_row_ord", "stat_row_ord", "name", "role", "team",
        "quote", "market_value", "appearances", "fantasy_avg", "goals", "assists", "yellows",
        "reds", "pens_saved", "pens_taken")


def join_current_sheets(quote_sheets: DataFrame, stat_sheets: DataFrame, scope=SCOPE) -> DataFrame:
    """``join_sheets`` over the current upload of each scope."""
    return join_sheets(current_rows(quote_sheets, scope), current_rows(stat_sheets, scope), scope)


def unmatched_rows(quote_sheets: DataFrame, stat_sheets: DataFrame, scope=SCOPE) -> DataFrame:
    """Current sheet rows that the name join drops: no equal name on the other sheet."""
    q = current_rows(quote_sheets, scope)
    s = current_rows(stat_sheets, scope)
    keys = [*scope, "name"]
    q_keys = q.select(*keys).distinct()
    s_keys = s.select(*keys).distinct()
    lost_q = q.join(s_keys, on=null_safe_on(q, s_keys, keys), how="left_anti")
    lost_s = s.join(q_keys, on=null_safe_on(s, q_keys, keys), how="left_anti")
    cols = [*scope, "kind", "upload_id", "row_ord", "name"]
    return (lost_q.withColumn("kind", F.lit("quotes")).select(*cols)
            .unionByName(lost_s.withColumn("kind", F.lit("stats")).select(*cols)))


def attribute_conflicts(quote_sheets: DataFrame, stat_sheets: DataFrame, scope=SCOPE) -> DataFrame:
    """Matched pairs whose role or team differs between the two sheets (null-aware)."""
    q = current_rows(quote_sheets, scope).select(
        *scope, F.col("row_ord").alias("quote_row_ord"), "name",
        F.col("role").alias("quote_role"), F.col("team").alias("quote_team"))
    s = current_rows(stat_sheets, scope).select(
        *scope, F.col("row_ord").alias("stat_row_ord"), F.col("name").alias("_sname"),
        F.col("role").alias("stat_role"), F.col("team").alias("stat_team"))
    cond = [q[c] == s[c] for c in scope] + [q["name"].eqNullSafe(s["_sname"])]
    j = q.join(s, on=cond, how="inner").select(
        *[q[c] for c in scope], "quote_row_ord", "stat_row_ord", "name", "quote_role",
        "stat_role", "quote_team", "stat_team")
    j = j.withColumns({
        "role_differs": ~F.col("quote_role").eqNullSafe(F.col("stat_role")),
        "team_differs": ~F.col("quote_team").eqNullSafe(F.col("stat_team")),
    })
    return j.where(F.col("role_differs") | F.col("team_differs"))


def _sheet_quality(sheets: DataFrame, kind: str, measures, zero_price) -> DataFrame:
    name = F.col("name")
    missing = None
    for m in measures:
        c = F.col(m)
        bad = c.isNull() | F.isnan(c) if dict(sheets.dtypes)[m] == "double" else c.isNull()
        missing = bad if missing is None else (missing | bad)
    repeated = (sheets.where(name.isNotNull())
                .groupBy("upload_id", "name").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1)
                .groupBy("upload_id").agg(F.sum("_n").alias("repeated_name_rows")))
    counts = sheets.groupBy("upload_id").agg(
        F.lit(kind).alias("kind"),
        F.first("league_id").alias("league_id"),
        F.first("season").alias("season"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(name.isNull()).alias("null_names"),
        F.count_if(name.isNotNull() & (name != F.trim(name))).alias("padded_names"),
        F.count_if(F.col("role").isNotNull() & ~F.col("role").isin(*ROLES)).alias("unknown_roles"),
        F.count_if(F.col("role").isNull()).alias("null_roles"),
        F.count_if(missing).alias("missing_measures"),
        (F.count_if(F.col("market_value") == 0) if zero_price else F.lit(None).cast("long"))
        .alias("zero_prices"),
    )
    return (counts.join(repeated, on="upload_id", how="left")
            .withColumn("repeated_name_rows", F.coalesce("repeated_name_rows", F.lit(0)))
            .select("upload_id", "kind", "league_id", "season", "n_rows", "null_names",
                    "padded_names", "repeated_name_rows", "unknown_roles", "null_roles",
                    "missing_measures", "zero_prices"))


def sheet_quality_report(quote_sheets: DataFrame, stat_sheets: DataFrame) -> DataFrame:
    """Per upload of either table, counts of the dirty rows that change scoring."""
    return _sheet_quality(quote_sheets, "quotes", QUOTE_MEASURES, True).unionByName(
        _sheet_quality(stat_sheets, "stats", STAT_MEASURES, False))


def repeated_sheet_names(quote_sheets: DataFrame, stat_sheets: DataFrame) -> DataFrame:
    """Names that occur on two or more rows of one upload, with the first row position."""
    def one(df, kind):
        return (df.where(F.col("name").isNotNull())
                .groupBy("upload_id", "name")
                .agg(F.first("league_id").alias("league_id"), F.first("season").alias("season"),
                     F.count(F.lit(1)).alias("n_rows"), F.min("row_ord").alias("first_row_ord"))
                .where(F.col("n_rows") >= 2)
                .withColumn("kind", F.lit(kind))
                .select("upload_id", "name", "kind", "league_id", "season", "n_rows",
                        "first_row_ord"))
    return one(quote_sheets, "quotes").unionByName(one(stat_sheets, "stats"))


def sheet_revision_diff(quote_sheets: DataFrame, scope=SCOPE) -> DataFrame:
    """Players added, removed and re-priced between a scope's last two price lists."""
    ups = upload_summary(quote_sheets, scope)
    order = Window.partitionBy(*scope).orderBy(F.col("loaded_at").desc(), F.col("upload_id").desc())
    ranked = (ups.withColumn("_r", F.row_number().over(order))
              .where(F.col("_r") <= 2)
              .select("upload_id", F.when(F.col("_r") == 1, F.lit("new")).otherwise(F.lit("old"))
                      .alias("_which")))
    rows = (quote_sheets.where(F.col("name").isNotNull())
            .join(ranked, on="upload_id", how="inner")
            .withColumns({c: nan_to_null(c) for c in QUOTE_MEASURES}))
    first = (rows.groupBy(*scope, "_which", "name")
             .agg(F.min_by(F.struct(*QUOTE_MEASURES), F.col("row_ord")).alias("_v")))
    both = ups.join(ranked, "upload_id").groupBy(*scope).agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") >= 2).select(*scope)
    new = first.where(F.col("_which") == "new").select(
        *scope, "name", F.col("_v.quote").alias("new_quote"),
        F.col("_v.market_value").alias("new_market_value"), F.lit(True).alias("_in_new"))
    old = first.where(F.col("_which") == "old").select(
        *scope, "name", F.col("_v.quote").alias("old_quote"),
        F.col("_v.market_value").alias("old_market_value"), F.lit(True).alias("_in_old"))
    diff = (new.join(old, on=[*scope, "name"], how="full_outer")
            .join(both, on=list(scope), how="left_semi"))
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(~F.col("old_quote").eqNullSafe(F.col("new_quote"))
                    | ~F.col("old_market_value").eqNullSafe(F.col("new_market_value")),
                    F.lit("repriced")))
    return (diff.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*scope, "name", "change", "old_quote", "new_quote", "old_market_value",
                    "new_market_value"))


def player_value_trend(quote_sheets: DataFrame, scope=SCOPE) -> DataFrame:
    """Market value in a season's first and last price list, per name found in either.

    Uploads between the two do not count, and a scope with a single upload has no trend.  A
    name on several rows of an upload uses the first of them.
    """
    upload = F.struct("loaded_at", "upload_id")
    ends = (upload_summary(quote_sheets, scope).groupBy(*scope)
            .agg(F.min(upload).alias("first"), F.max(upload).alias("last"))
            .where(F.col("first") != F.col("last"))
            .select(F.explode(F.array(
                F.struct("first.upload_id", F.lit(True).alias("is_first")),
                F.struct("last.upload_id", F.lit(False).alias("is_first")))).alias("e")).select("e.*"))

    def value(is_first: bool):
        rows = F.when(F.col("is_first") == is_first, F.col("row_ord"))
        return F.min_by(nan_to_null("market_value"), rows)

    return (quote_sheets.where(F.col("name").isNotNull()).join(ends, "upload_id").groupBy(*scope, "name")
            .agg(value(True).alias("first_value"), value(False).alias("last_value"))
            .withColumn("change", F.col("last_value") - F.col("first_value")))
