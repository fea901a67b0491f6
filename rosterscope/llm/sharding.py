"""Shards of equal size that each hold the same mixture of sources.

Rows are shuffled within their source and ranked; a row's rank as a fraction of its
source's size says how far through the source it comes.  Ordered by that fraction, all
sources run side by side at their own rates, so any equal cut of the order has every
source in proportion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterscope.llm.running import HASH_RANGE, hash_bucket, running_totals
from rosterscope.storage import cut


def stratified_shards(rows: DataFrame, shards: int, by: str = "source",
                      key: tuple[str, ...] = ("doc_id",), seed: int = 11) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (its place there, from 0) to every row.

    Shards differ by one row at most, and by a few rows in each source.  A null source is
    a source of its own; rows with equal keys are all kept, in any order among each
    other.  An empty table stays empty, and existing columns of the two names are
    replaced.  ``rows`` is stored once, so pass only the columns to keep.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    rows = cut(rows.select(
        *kept, F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit("")).alias("_source"),
        F.xxhash64(F.lit(seed), *key).alias("_shuffled")))
    total = rows.count()
    ranked = running_totals(rows, ["_source"], hash_bucket(F.col("_shuffled"), total),
                            ["_shuffled", *key], {"_rank": F.lit(1)})
    # Each source starts at its own fraction of a step, else many small ones would meet.
    begin = F.xxhash64(F.lit(seed), "_source").cast("double") / HASH_RANGE + 0.5
    through = F.least((F.col("_rank") + begin) / F.col("_rank_total"), F.lit(1.0))
    ranked = cut(ranked.withColumn("_through", through).drop("_rank", "_rank_total"))
    placed = running_totals(ranked, [], hash_bucket((F.col("_through") - 0.5) * HASH_RANGE, total),
                            ["_through", "_shuffled", *key], {"_place": F.lit(1)})
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - first)
            .select(*kept, "shard", "slot"))
