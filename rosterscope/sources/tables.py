"""Readers for the league tables, with explicit schemas and column checks.

Every table is one Parquet dataset named ``<table>.parquet`` under a root folder.
Reading with an explicit schema skips footer inference and fails early on a type
change; selecting only the columns a job needs lets Spark prune the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _TS, _B = (T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(),
                           T.TimestampType(), T.BinaryType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "quote_sheets": _schema(
        ("upload_id", _L), ("league_id", _L), ("season", _I), ("source_file", _S), ("row_ord", _L),
        ("name", _S), ("role", _S), ("team", _S), ("quote", _D), ("market_value", _D),
        ("loaded_at", _TS)),
    "stat_sheets": _schema(
        ("upload_id", _L), ("league_id", _L), ("season", _I), ("source_file", _S), ("row_ord", _L),
        ("name", _S), ("role", _S), ("team", _S), ("appearances", _L), ("fantasy_avg", _D),
        ("goals", _L), ("assists", _L), ("yellows", _L), ("reds", _L), ("pens_saved", _L),
        ("pens_taken", _L), ("loaded_at", _TS)),
    "league_settings": _schema(
        ("setting_id", _L), ("league_id", _L), ("season", _I), ("mode", _S), ("w_value", _D),
        ("w_avg", _D), ("w_quote", _D), ("w_apps", _D), ("w_bonus", _D), ("scale_por", _I),
        ("scale_dif", _I), ("scale_cen", _I), ("scale_att", _I), ("max_gap_pct", _D),
        ("updated_at", _TS)),
    "trade_offers": _schema(
        ("trade_id", _L), ("league_id", _L), ("season", _I), ("from_team", _S), ("to_team", _S),
        ("proposed_at", _TS), ("received_at", _TS)),
    "trade_legs": _schema(("trade_id", _L), ("side", _S), ("slot", _I), ("name", _S)),
    "offer_updates": _schema(
        ("update_id", _L), ("trade_id", _L), ("status", _S), ("changed_at", _TS),
        ("received_at", _TS)),
    "league_rulings": _schema(
        ("ruling_id", _L), ("trade_id", _L), ("status", _S), ("ruled_at", _TS)),
    "workbook_files": _schema(
        ("path", _S), ("modification_time", _TS), ("length", _L), ("content", _B)),
}

# Measures each sheet must carry before the two are joined, in declared order.
QUOTE_COLUMNS = ("name", "role", "team", "market_value", "quote")
STAT_COLUMNS = ("name", "role", "team", "fantasy_avg", "appearances", "goals", "assists",
                "yellows", "reds", "pens_saved", "pens_taken")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, root).quote_sheets``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def require_columns(df: DataFrame, required, what: str = "input") -> DataFrame:
    """Raise one ``ValueError`` naming every missing column, in declared order."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{what} is missing columns: {', '.join(missing)}")
    return df
