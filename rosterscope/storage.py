"""Where jobs keep intermediate and output data.

* ``reuse`` persists a DataFrame that several branches of one plan read, so it is
  computed once; lost partitions are recomputed from lineage.  Blocks go to local
  disk, so a long-lived session that runs many jobs never fills the heap with them.
* ``cut`` writes a DataFrame as a Parquet table under the shared checkpoint folder and
  returns a reader of it, with no lineage: later plans stay small, the data is
  computed once, Spark sees its real size when planning joins, and a lost executor
  costs a re-read, not a recomputation.
* ``work_dir`` is the shared folder named by ``spark.checkpoint.dir``.  Jobs that write
  tables or streaming checkpoints put them under it.  Only a local session without the
  setting gets a fresh temporary folder; a cluster session must name one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def reuse(df: DataFrame) -> DataFrame:
    """Persist ``df`` on executor disk for a plan that reads it more than once."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a table in the shared work folder and drop its lineage."""
    spark = df.sparkSession
    path = new_run_dir(spark, "intermediate")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new temporary one only locally."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    path = tempfile.mkdtemp(prefix="rosterscope-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)
