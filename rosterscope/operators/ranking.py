"""Exact ranks, normalisation and top-k per group.

``with_pct_ranks`` and ``with_minmax_norm`` rank rows by windows within their groups, for many
groups of ordinary size.  The other rank operators also take a few groups of any size, which
they never sort in one task:

1. collapse rows to distinct values with a multiplicity ``k`` (map-side partial
   aggregation, so a hot value costs nothing);
2. cut each group's value range into ordered buckets that depend on the value alone (64
   to a power of two for numbers, a code-point prefix for strings);
3. take a running sum of ``k`` inside each (group, bucket), and a prefix sum over the
   small table of bucket totals; together they give the exact count below each value.

The buckets only decide which values share a task; the result is exact whatever they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTORY_PREFIX = 2
EXPLODE_CHUNK = 100_000
ROWS_PER_TASK = 50_000


def deal_out(df: DataFrame, by, rows: int) -> DataFrame:
    """Bring each group together, with about ``ROWS_PER_TASK`` of all ``rows`` in a task.

    For steps that make many or long rows of each one: Spark would size tasks by what it sends, and
    then have to sort on disk.
    """
    return df.repartition(2 + rows // ROWS_PER_TASK, *by)


def ordered_offsets(d: DataFrame, group, order_col: str, weight: str, coarse: Column) -> DataFrame:
    """Add ``_below`` and ``_total`` to a table with one row per (group, order value).

    ``_below`` is the summed ``weight`` of strictly smaller order values in the group and
    ``_total`` the group's summed weight.  ``coarse`` must be a non-decreasing function
    of the order value within a group; it decides which rows share a window partition.
    """
    group = list(group)
    d = d.withColumn("_c", coarse)
    inside = Window.partitionBy(*group, "_c").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    inner = d.withColumn("_below_in", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    buckets = d.groupBy(*group, "_c").agg(F.sum(weight).alias("_ck"))
    before = Window.partitionBy(*group).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        *group, "_c",
        F.coalesce(F.sum("_ck").over(before), F.lit(0)).alias("_off"),
        F.sum("_ck").over(Window.partitionBy(*group)).alias("_total"),
    )
    return (inner.join(buckets, on=[*group, "_c"])
            .withColumn("_below", F.col("_off") + F.col("_below_in"))
            .drop("_c", "_off", "_below_in"))


def value_bucket(x: Column) -> Column:
    """Bucket of a number, never falling as it grows: 64 to each power of two."""
    size = F.abs(x)
    power = F.floor(F.log2(size))
    place = (power + 1100) * 64 + F.floor((size / F.pow(F.lit(2.0), power) - 1) * 64)
    last = F.lit(1 << 20)
    place = F.when(size == float("inf"), last).otherwise(place)
    return (F.when(F.isnan(x), last + 1).when(x == 0, 0).when(x > 0, place).otherwise(-place)
            .cast("long"))


def value_rank_lookup(df: DataFrame, by, value: str) -> DataFrame:
    """Average-rank percentile of every distinct non-null numeric ``value`` per group.

    Returns ``by..., value, n_below, n_equal, n_total, pct`` with
    ``pct = (n_below + (n_equal + 1) / 2) / n_total``: the pandas ``rank(pct=True)``
    rule, where ties share their average rank and nulls leave the denominator.

    Rows are first collapsed to distinct values with their counts, with map-side
    partial aggregation, so a value held by a third of the rows costs one row; sums then
    run inside value buckets and over bucket totals.
    """
    by = list(by)
    d = (df.where(F.col(value).isNotNull())
         .groupBy(*by, value).agg(F.count(F.lit(1)).alias("n_equal")))
    out = ordered_offsets(d, by, value, "n_equal", value_bucket(F.col(value).cast("double")))
    return out.select(
        *by, value,
        F.col("_below").alias("n_below"),
        "n_equal",
        F.col("_total").alias("n_total"),
        ((F.col("_below") + (F.col("n_equal") + F.lit(1)) / F.lit(2.0)) / F.col("_total"))
        .alias("pct"),
    )


def with_pct_ranks(df: DataFrame, columns: dict, by) -> DataFrame:
    """Add exact average-rank percentiles: ``columns`` maps output name -> input column.

    Ties share their average rank and nulls leave the denominator, as in pandas
    ``rank(pct=True)``.  A null input or a null group gives a null percentile.

    Made for many groups of ordinary size, such as league-seasons: all measures are ranked
    where the rows of a group already lie, after at most one shuffle, and no row is copied
    per measure.  Groups that outgrow a task's memory are sorted on disk.
    """
    by = list(by)
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in by])
    for name, src in columns.items():
        df = df.withColumn("_value", F.col(src).cast("double"))
        ordered = Window.partitionBy(*by).orderBy(F.col("_value").asc_nulls_first())
        whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        df = df.withColumns({
            "_rank": F.rank().over(ordered),
            "_up_to": F.count("_value").over(ordered.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
            "_total": F.count("_value").over(whole),
            "_rows": F.count(F.lit(1)).over(whole)})
        below = F.col("_rank") - 1 - (F.col("_rows") - F.col("_total"))
        pct = (below + (F.col("_up_to") - below + F.lit(1)) / F.lit(2.0)) / F.col("_total")
        df = df.withColumn(name, F.when(known & F.col("_value").isNotNull(), pct))
    return df.drop("_value", "_rank", "_up_to", "_total", "_rows")


def with_minmax_norm(df: DataFrame, value: str, by, out: str) -> DataFrame:
    """``(x - min) / (max - min)`` within each group, over non-null values.

    Every row of a group gets 0 when its non-null values are all equal or absent, even
    a row whose own value is null; otherwise a null value stays null.  Rows of a null group
    get 0.
    """
    by = list(by)
    group = Window.partitionBy(*by)
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in by])
    x, lo, hi = F.col(value), F.col("_lo"), F.col("_hi")
    return (df.withColumns({"_lo": F.min(value).over(group), "_hi": F.max(value).over(group)})
            .withColumn(out, F.when(~known | hi.isNull() | (hi == lo), F.lit(0.0)).otherwise((x - lo) / (hi - lo)))
            .drop("_lo", "_hi"))


def top_k_per_group(df: DataFrame, by, order, k: int, position: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..n.

    ``row_number() <= k`` plans as a window group limit, which keeps only k rows per
    group in each task before the shuffle, so a hot group never reaches one task whole.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return (df.withColumn(position, F.row_number().over(w))
            .where(F.col(position) <= F.lit(k)))


def ordered_positions(df: DataFrame, by, value: str, position: str = "position") -> DataFrame:
    """Number every row 1..n per group by a string ``value`` ascending, nulls last.

    Rows with equal values are interchangeable, so the operator works on distinct
    values with their counts and emits each value's run of positions.  Long runs are
    split into chunks before they are expanded, so no task holds one whole run.
    """
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_k"))
    named = counts.where(F.col(value).isNotNull())
    coarse = F.substring(F.col(value), 1, DIRECTORY_PREFIX)
    ranked = ordered_offsets(named, by, value, "_k", coarse).drop("_total")
    nulls = (counts.where(F.col(value).isNull())
             .join(named.groupBy(*by).agg(F.sum("_k").alias("_below")), on=by, how="left")
             .withColumn("_below", F.coalesce(F.col("_below"), F.lit(0))))
    runs = ranked.unionByName(nulls.select(*ranked.columns))
    chunk = F.lit(EXPLODE_CHUNK)
    chunks = runs.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_k") - 1) / chunk))))
    chunks = chunks.repartition(*by, "_chunk")
    start = F.col("_below") + F.col("_chunk") * chunk + 1
    stop = F.least(F.col("_below") + F.col("_k"), F.col("_below") + (F.col("_chunk") + 1) * chunk)
    return chunks.select(*by, F.explode(F.sequence(start, stop)).alias(position), value)
