"""Mixes sources to target weights, in blocks of equally many words.

The mix consists of blocks.  They are shared out by Sainte-Laguë: each next block goes to
the source with the highest ``target / (2 * blocks so far + 1)``.  That order never takes
a block back as the mix grows, so every shard of it gets whole numbers of blocks and any
run of shards is as close to the targets as whole blocks allow.  A source's documents are
shuffled by a seed and its blocks follow one another through them, starting again at the
first document once all are used.

Only the table of sources, one row each, is worked on outside Spark's tasks.
"""

from __future__ import annotations

import heapq
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterscope.llm.running import hash_bucket, running_totals

WORD = r"[^\x20\x09-\x0D]+"
# Up to this many sources, their quotas are copied to every task.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: dict, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   repeats: float = 2.0) -> dict:
    """Words that the mix should take of each source.

    Sources in code point order, a null source last, take the weights in turn and share
    ``share`` times all words by them.  None is used over ``repeats`` times; what that
    leaves is shared by the others in the same way.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_weight, targets = share * sum(sizes.values()), sum(weight.values()), {}
    # The source that fills up first, at the lowest level of words per weight, comes first.
    for s in sorted(order, key=lambda s: repeats * sizes[s] / weight[s]):
        targets[s] = float(min(repeats * sizes[s], left * weight[s] / open_weight))
        left, open_weight = left - targets[s], open_weight - weight[s]
    return targets


def apportion(targets: list[float], blocks: int) -> list[int]:
    """Sainte-Laguë shares of ``blocks``: highest quotients first, ties to the earlier.

    All quotients that surely win are counted at once; only the last few are compared.
    """
    total = sum(map(Fraction, targets))
    if not total or not blocks:
        return [0] * len(targets)
    # At this many blocks per word each source rounds down, so none gets too many.
    rate = Fraction(max(0, blocks - len(targets))) / total
    seats = [int(Fraction(t) * rate) for t in targets]
    heap = [(-Fraction(t) / (2 * n + 1), i) for i, (t, n) in enumerate(zip(targets, seats)) if t]
    heapq.heapify(heap)
    for _ in range(blocks - sum(seats)):
        _, i = heap[0]
        seats[i] += 1
        heapq.heapreplace(heap, (-Fraction(targets[i]) / (2 * seats[i] + 1), i))
    return seats


def mix_sources(docs: DataFrame, shards: int = 1, block_words: int = 16, source: str = "source",
                size: str = "size", key: tuple[str, ...] = ("doc_id",), seed: int = 5,
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                repeats: int = 2) -> DataFrame:
    """Add what the mix takes of every document.

    ``size`` names a column with the document's number of words; ``docs`` is read several
    times, so pass a stored table.  Adds ``source_size``, ``target`` (both of the
    source), ``taken`` (words, repeats counted, never over ``repeats`` times the size)
    and ``parts``: an array of ``shard, round, first_word, words``.  Documents are taken
    whole but for those at the end of a source's share of a shard.  Documents without
    words take no part but stay in the result; a null source is one of its own; an empty
    table stays empty.  The same rows and seed always give the same mix.
    """
    spark = docs.sparkSession
    docs = docs.drop("source_size", "target", "taken", "parts")
    found = docs.groupBy(F.col(source).cast("string").alias("s")).agg(
        F.sum(size).alias("words"), F.count(F.lit(1)).alias("n")).collect()
    sizes = {r.s: r.words or 0 for r in found}
    targets = source_targets(sizes, weights, share, repeats)
    names = list(targets)
    blocks = round(sum(targets.values()) / block_words)
    # How far into its documents each source is after each shard.
    reached = np.array([apportion([targets[s] for s in names], blocks * i // shards)
                        for i in range(shards + 1)], dtype=np.int64).reshape(shards + 1, -1)
    quotas = spark.createDataFrame(
        [("" if s is None else "=" + s, sizes[s], targets[s],
          [min(n * block_words, repeats * sizes[s]) for n in reached[:, i].tolist()])
         for i, s in enumerate(names)],
        "_source string, source_size long, target double, _reached array<long>")
    if len(names) <= BROADCAST_SOURCES:
        quotas = F.broadcast(quotas)

    rows = docs.withColumns({
        "_source": F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")),
        "_shuffled": F.xxhash64(F.lit(seed), *key)})
    placed = running_totals(rows, ["_source"],
                            hash_bucket(F.col("_shuffled"), sum(r.n for r in found)),
                            ["_shuffled", *key, size], {"_start": F.col(size)}).join(quotas, "_source")
    parts = F.filter(F.flatten(F.array(*[_overlaps(shards, again, size) for again in range(repeats)])),
                     lambda part: part["words"] > 0)
    placed = placed.withColumn("parts", parts)
    taken = F.aggregate("parts", F.lit(0).cast("long"), lambda total, p: total + p["words"])
    return (placed.withColumn("taken", taken)
            .select(*docs.columns, "source_size", "target", "taken", "parts"))


def _overlaps(shards: int, again: int, size: str) -> Column:
    """Words of a document's ``again``-th use that fall into each shard."""
    start = F.col("_start") + F.lit(again) * F.col("source_size")

    def overlap(shard: Column) -> Column:
        begin = F.greatest(start, F.get("_reached", shard))
        end = F.least(start + F.col(size), F.get("_reached", shard + 1))
        return F.struct(shard.alias("shard"), F.lit(again).alias("round"),
                        (begin - start).alias("first_word"), (end - begin).alias("words"))

    return F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), overlap)


def word_count(text: Column) -> Column:
    """Number of words of a text column; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixed_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The documents of a mix, one row for each part taken, with the text cut to it.

    Texts that are taken whole stay as they are; of others the chosen words remain, with
    the white space before them.
    """
    rows = mixed.withColumn("_part", F.explode("parts"))
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    chosen = F.array_join(F.slice(words, F.col("_part.first_word").cast("int") + 1,
                                  F.col("_part.words").cast("int")), "")
    return rows.withColumn(text, F.when(F.col("_part.words") == F.col("size"), F.col(text))
                           .otherwise(chosen)).drop("_part")
