"""What the vector searches share: clean vectors, packed blocks and the merge of results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.storage import cut


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    # NaN compares as larger than infinity.
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def one_per_key(table: DataFrame) -> DataFrame:
    """``id, v, is_query`` with one row per ``id``: its smallest ``v``, a query if any row was.

    Ids are counted without their vectors; only rows of repeated ids are grouped.
    """
    repeated = cut(table.groupBy("id").count().where("count > 1").select("id"))
    if repeated.isEmpty():
        return table
    merged = table.join(repeated, "id", "left_semi").groupBy("id").agg(
        F.min("v").alias("v"), F.bool_or("is_query").alias("is_query"))
    return cut(table.join(repeated, "id", "left_anti").unionByName(merged))


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column as doubles, filled with zeros up to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``query_id, vec_id, score`` rows per query, ranked from 1.

    Higher scores come first, ties go to the smaller ``vec_id``, and a vector found more
    than once counts once.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
