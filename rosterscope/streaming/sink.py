"""Keyed tables maintained by streaming jobs, without a transactional table format.

Each micro-batch writes its changed rows to ``<table>/epoch=<batch id>`` with overwrite,
so a batch replayed after a restart rewrites the same folder instead of appending a
second copy.  The table's current content is, per key, the row of the highest epoch:
that is the upsert, resolved when the table is read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

EPOCH = "epoch"


def epoch_path(table_dir: str, epoch_id: int) -> str:
    return os.path.join(table_dir, f"{EPOCH}={int(epoch_id)}")


def write_epoch(df: DataFrame, table_dir: str, epoch_id: int) -> None:
    """Write one micro-batch's rows; replaying the same batch id overwrites them."""
    df.write.mode("overwrite").parquet(epoch_path(table_dir, epoch_id))


def read_latest(spark: SparkSession, table_dir: str, key, schema=None) -> DataFrame:
    """Current table: for each key, the row written by the highest epoch."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        log = reader.parquet(table_dir)
    except Exception as exc:
        if schema is not None and "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    if EPOCH not in log.columns:
        return log
    latest = Window.partitionBy(*key).orderBy(F.col(EPOCH).desc())
    return (log.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1)
            .drop("_n", EPOCH))


def read_appended(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of an append-only epoch log (replays already overwrote their folder)."""
    log = spark.read.parquet(table_dir)
    return log.drop(EPOCH) if EPOCH in log.columns else log
