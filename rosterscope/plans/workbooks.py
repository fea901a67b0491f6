"""Workbook jobs: parse uploaded ``.xlsx`` files, check their columns and score them.

The input is a binary-file listing (``path, modification_time, length, content``), as
``spark.read.format("binaryFile")`` gives for a landing folder, or the stored
``workbook_files`` table.  A league's path names it: ``.../league=<id>/season=<year>/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterscope.config import DEFAULT_CONFIG, SCOPE
from rosterscope.operators import scoring, sheets
from rosterscope.sources import workbooks as wb
from rosterscope.sources.tables import Tables
from rosterscope.storage import reuse


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Binary-file listing of every ``.xlsx`` under ``folder`` (recursively)."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(folder))


def ingest(files: DataFrame) -> DataFrame:
    """One row per non-blank data row of every readable workbook."""
    return wb.ingest_rows(wb.parse_workbooks(files)).select(*wb.INGEST_COLUMNS)


def check(files: DataFrame) -> DataFrame:
    """Per workbook: readable, kind, missing required headers and ok."""
    return wb.column_check(wb.parse_workbooks(files))


def score_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score each scope that has exactly one good price list and one good statistics sheet.

    Returns ``(scored, quarantine)``.  ``quarantine`` lists unreadable files and every
    file of a scope that cannot be scored, with the reason; a scope is never half-scored.
    """
    parsed = reuse(wb.parse_workbooks(files).select("*", *wb.scope_from_path("path")))
    checked = wb.column_check(parsed).select("path", "ok", "missing")
    files_ok = parsed.join(checked, "path")
    per_scope = files_ok.where(F.col("readable")).groupBy(*SCOPE).agg(
        F.count_if(F.col("kind") == "quotes").alias("_nq"),
        F.count_if(F.col("kind") == "stats").alias("_ns"),
        F.bool_and("ok").alias("_all_ok"))
    good = per_scope.where((F.col("_nq") == 1) & (F.col("_ns") == 1) & F.col("_all_ok")).select(*SCOPE)
    rows = (wb.ingest_rows(parsed.join(good, list(SCOPE), "left_semi"))
            .select("*", *wb.scope_from_path("path")))
    quotes = rows.where(F.col("kind") == "quotes")
    stats = rows.where(F.col("kind") == "stats")
    joined = sheets.join_sheets(quotes, stats, SCOPE)
    scored = scoring.score_joined(joined, DEFAULT_CONFIG)

    reason = (F.when(~F.col("readable"), F.concat(F.lit("unreadable: "), F.col("reason")))
              .when(~F.col("ok"), F.concat(F.lit("missing columns: "),
                                           F.array_join("missing", ", ")))
              .otherwise(F.lit("scope lacks exactly one good price list and statistics sheet")))
    quarantine = (files_ok.join(good.withColumn("_good", F.lit(True)), list(SCOPE), "left")
                  .where(F.col("_good").isNull())
                  .select("path", *SCOPE, reason.alias("reason")))
    return scored, quarantine


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every uploaded workbook's first sheet, mapped to scoring inputs."""
    return ingest(Tables(spark, root).workbook_files)


def workbook_column_check(spark: SparkSession, root: str) -> DataFrame:
    """Readability and missing required columns of every uploaded workbook."""
    return check(Tables(spark, root).workbook_files)


def score_uploaded_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every scope whose uploaded workbooks are complete."""
    scored, _ = score_workbooks(Tables(spark, root).workbook_files)
    return scored


def score_landing_folder(spark: SparkSession, folder: str, output: str,
                         mode: str = "errorifexists") -> DataFrame:
    """Entry point: score a folder of uploaded workbooks and write the scored table.

    Writes ``<output>/scored`` partitioned by season and ``<output>/quarantine``, then
    returns the scored table as written.  An existing output is kept unless
    ``mode="overwrite"`` is passed.
    """
    scored, quarantine = score_workbooks(read_landing_folder(spark, folder))
    scored.write.mode(mode).partitionBy("season").parquet(f"{output}/scored")
    quarantine.write.mode(mode).parquet(f"{output}/quarantine")
    return spark.read.parquet(f"{output}/scored")
