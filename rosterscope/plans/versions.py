"""Tables whose rows are replaced by committing versions, never by deleting files.

Table layout under its folder:

* ``data/run=<run>/`` -- the rows one run wrote;
* ``manifest/run=<run>/`` -- which run's rows are live: one row per league-season, or a
  single row for a table that each run writes whole.

The manifest is the commit point.  Readers take the newest one and the rows it names, so a
run that stops earlier changes nothing, a league-season is always swapped as a whole, and a
rerun over unchanged inputs gives the same table.  Older runs stay until the table's owner
removes them.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterscope.config import SCOPE

LIVE_RUN = "live_run"


def new_run() -> str:
    """A run id that sorts after all earlier ones."""
    return f"r{time.time_ns():020d}"


def latest_run(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed run of a table, or None."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(table_dir, "manifest"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    runs = [status.getPath().getName()[len("run="):] for status in fs.listStatus(path)
            if status.getPath().getName().startswith("run=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))]
    return max(runs, default=None)


def read_manifest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest manifest, or None before the first commit."""
    run = latest_run(spark, table_dir)
    return None if run is None else spark.read.parquet(os.path.join(table_dir, "manifest", f"run={run}"))


def replace_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Commit ``df`` as the whole table and return it as stored."""
    spark, run = df.sparkSession, new_run()
    df.write.parquet(os.path.join(table_dir, "data", f"run={run}"))
    spark.createDataFrame([(run,)], f"{LIVE_RUN} string").write.parquet(
        os.path.join(table_dir, "manifest", f"run={run}"))
    return read_table_version(spark, table_dir)


def read_table_version(spark: SparkSession, table_dir: str) -> DataFrame:
    """The committed rows of a table written by ``replace_table``."""
    manifest = read_manifest(spark, table_dir)
    if manifest is None:
        raise FileNotFoundError(f"no committed manifest under {table_dir}")
    return spark.read.parquet(os.path.join(table_dir, "data", f"run={manifest.first()[LIVE_RUN]}"))


def replace_scopes(df: DataFrame, table_dir: str, scopes: DataFrame | None = None) -> DataFrame:
    """Commit the rows of whole league-seasons and return the table as stored.

    ``scopes`` names the league-seasons that ``df`` was computed for: their old rows go even
    if they have no new ones, and all others stay.  Without it ``df`` is the whole table.
    """
    spark, run = df.sparkSession, new_run()
    data = os.path.join(table_dir, "data", f"run={run}")
    df.write.partitionBy("season").parquet(data)
    written = spark.read.schema(df.schema).parquet(data).select(*SCOPE).distinct()
    commit_scopes(written, table_dir, run, scopes)
    return read_scopes(spark, table_dir)


def commit_scopes(written: DataFrame, table_dir: str, run: str, scopes: DataFrame | None) -> None:
    """Make ``run``'s rows the live ones of the league-seasons in ``written``."""
    live = written.withColumn(LIVE_RUN, F.lit(run))
    previous = read_manifest(written.sparkSession, table_dir)
    if scopes is not None and previous is not None:
        live = live.unionByName(previous.join(scopes.select(*SCOPE), list(SCOPE), "left_anti"))
    live.write.parquet(os.path.join(table_dir, "manifest", f"run={run}"))


def publish_scopes(tables: dict[str, DataFrame], written: DataFrame, folder: str,
                   scopes: DataFrame | None = None) -> None:
    """Commit the rows that several tables under ``folder`` have for whole league-seasons.

    All tables share one manifest, so readers see either all of a run's tables or none of
    them.  ``written`` names the league-seasons that now have rows; ``scopes`` is as for
    ``replace_scopes``.
    """
    run = new_run()
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, name, "data", f"run={run}"))
    commit_scopes(written.select(*SCOPE).distinct(), folder, run, scopes)


def read_scopes(spark: SparkSession, table_dir: str, table: str = "") -> DataFrame:
    """The committed rows of a table written by ``replace_scopes``.

    ``table`` names one of those that ``publish_scopes`` wrote under the folder.
    """
    manifest = read_manifest(spark, table_dir)
    if manifest is None:
        raise FileNotFoundError(f"no committed manifest under {table_dir}")
    rows = spark.read.parquet(os.path.join(table_dir, table, "data")).withColumnRenamed("run", LIVE_RUN)
    return rows.join(manifest, [*SCOPE, LIVE_RUN], "left_semi").drop(LIVE_RUN)
