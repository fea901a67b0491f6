"""Incremental rescoring: replace only the league-seasons whose inputs changed.

Table layout under ``table_dir``:

* ``data/run=<run>/`` -- scored rows written by one run, partitioned by season;
* ``manifest/run=<run>/`` -- one row per live scope: the input versions it was scored
  from (current price-list upload, statistics upload, settings version) and the run
  whose rows hold its scores.

A run scores only changed scopes into a new data folder, then writes a new manifest;
the manifest is the commit point.  Readers take the newest manifest and the rows it
names, so a scope is always swapped as a whole, a vanished scope drops out, and a run
stopped before its manifest leaves the table exactly as before.  A rerun with no new
inputs commits a manifest equal to the last one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterscope.config import SCOPE
from rosterscope.operators import scoring, sheets
from rosterscope.plans.versions import latest_run, new_run, read_manifest
from rosterscope.storage import cut

VERSION_COLUMNS = ("quote_upload_id", "stat_upload_id", "setting_id")


def sheet_versions(quote_sheets: DataFrame, stat_sheets: DataFrame) -> DataFrame:
    """Per scope with both sheets: its current uploads."""
    q = sheets.current_uploads(quote_sheets, "quotes").select(
        *SCOPE, F.col("upload_id").alias("quote_upload_id"))
    s = sheets.current_uploads(stat_sheets, "stats").select(
        *SCOPE, F.col("upload_id").alias("stat_upload_id"))
    return q.join(s, list(SCOPE))


def input_versions(quote_sheets: DataFrame, stat_sheets: DataFrame,
                   league_settings: DataFrame) -> DataFrame:
    """Per scope with both sheets: its current uploads and settings version (or null)."""
    cfg = scoring.current_settings(league_settings).select(*SCOPE, "setting_id")
    return sheet_versions(quote_sheets, stat_sheets).join(cfg, list(SCOPE), "left")


def read_scored(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed table: rows of the runs named by the newest manifest."""
    run = latest_run(spark, table_dir)
    if run is None:
        raise FileNotFoundError(f"no committed manifest under {table_dir}")
    manifest = spark.read.parquet(os.path.join(table_dir, "manifest", f"run={run}"))
    data = spark.read.parquet(os.path.join(table_dir, "data"))
    live = manifest.select(*SCOPE, F.col("scored_run").alias("run"))
    return (data.join(live, [*SCOPE, "run"], "left_semi")
            .select(*scoring.SETTINGS_SCORED_COLUMNS))


def refresh(spark: SparkSession, quote_sheets: DataFrame, stat_sheets: DataFrame,
            league_settings: DataFrame, table_dir: str, run: str | None = None) -> DataFrame:
    """Rescore changed scopes into ``table_dir`` and commit; return the committed table."""
    run = run or new_run()
    versions = cut(input_versions(quote_sheets, stat_sheets, league_settings))
    previous = read_manifest(spark, table_dir)
    if previous is None:
        changed = versions
        kept = None
    else:
        prev = previous.select(*SCOPE, *[F.col(c).alias(f"_p_{c}") for c in VERSION_COLUMNS],
                               "scored_run")
        both = versions.join(prev, list(SCOPE), "left")
        same = None
        for c in VERSION_COLUMNS:
            eq = F.col(c).eqNullSafe(F.col(f"_p_{c}"))
            same = eq if same is None else (same & eq)
        same = same & F.col("scored_run").isNotNull()
        kept = both.where(same).select(*SCOPE, *VERSION_COLUMNS, "scored_run")
        changed = both.where(~same).select(*SCOPE, *VERSION_COLUMNS)
    changed = cut(changed)
    scopes = changed.select(*SCOPE)
    scored = scoring.score_players_with_settings(
        quote_sheets.join(scopes, list(SCOPE), "left_semi"),
        stat_sheets.join(scopes, list(SCOPE), "left_semi"),
        league_settings.join(scopes, list(SCOPE), "left_semi"))
    (scored.write.mode("errorifexists").partitionBy("season")
     .parquet(os.path.join(table_dir, "data", f"run={run}")))
    new_rows = changed.withColumn("scored_run", F.lit(run))
    manifest = new_rows if kept is None else kept.unionByName(new_rows)
    manifest.write.mode("errorifexists").parquet(
        os.path.join(table_dir, "manifest", f"run={run}"))
    return read_scored(spark, table_dir)
