"""Running totals over any number of rows, without sorting a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_RANGE = 2.0 ** 64


def hash_bucket(hashed: Column, rows: int) -> Column:
    """Bucket of a 64-bit hash, growing with it; about ``sqrt(rows)`` buckets in all.

    Rows per bucket and buckets per table then grow alike, so neither level of
    ``running_totals`` becomes the bottleneck.
    """
    buckets = max(1, math.isqrt(rows))
    share = (hashed.cast("double") / F.lit(HASH_RANGE)) + F.lit(0.5)
    return F.least(F.floor(share * buckets), F.lit(buckets - 1)).cast("long")


def running_totals(df: DataFrame, keys: list[str], bucket: Column, order: list,
                   amounts: dict[str, Column]) -> DataFrame:
    """Add, per amount, its total over the earlier rows and over all rows of the group.

    ``df`` is read twice, so pass a stored table.  ``keys`` (never null) name the groups,
    ``bucket`` must not fall as ``order`` rises, and rows are sorted only inside one
    bucket of one group; the buckets' own totals are one row each.  For each
    ``name: amount`` the result has ``name`` (earlier rows only) and ``name_total``.
    """
    names = list(amounts)
    rows = df.withColumns({"_bucket": bucket, **{f"_{n}": a for n, a in amounts.items()}})
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*keys, "_bucket").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in names])
    starts = starts.select(*keys, "_bucket", *[
        c for n in names for c in (
            F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}_start"),
            F.sum(f"_{n}").over(group).alias(f"{n}_total"))])
    inside = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.join(starts, [*keys, "_bucket"])
            .withColumns({n: F.col(f"_{n}_start")
                          + F.coalesce(F.sum(f"_{n}").over(inside), F.lit(0)) for n in names})
            .drop("_bucket", *[f"_{n}" for n in names], *[f"_{n}_start" for n in names]))
