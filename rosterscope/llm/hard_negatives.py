"""Mines hard negatives: rows of another label that score just below an anchor's positives.

An anchor's positives are its best rows of the same label.  Each one opens a window of
scores, from a share of its own score up to it, and its negatives are the best rows of other
labels in there.  The windows overlap, so no window is searched by itself: the positives'
scores cut the range into slots that do not, every task keeps the best rows of each slot,
and the merged slots, read downwards from a positive's own, answer its window.

Anchors are taken in blocks of a fixed size.  A block is copied to every task and meets each
row once for the positives and once for the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.llm.combiner import Combiner
from rosterscope.llm.vectors import matrix, one_per_key, usable
from rosterscope.storage import cut

ANCHORS_PER_BLOCK = 1 << 14
# Anchors and rows whose scores are computed at once.
TILE = 1024
LONG = np.iinfo(np.int64)
RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
          "negative_score long")


def products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact; beyond a long, the nearest long."""
    reach = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if reach < 2.0 ** 53:
        return (queries @ rows.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(queries) @ whole(rows).T
    return np.clip(exact, -LONG.max, LONG.max).astype(np.int64)


def best_rows(rows: DataFrame, anchors: pa.Table, width: int, slots: int, k: int,
              choose: Callable) -> DataFrame:
    """``anchor_id, slot, id, score``: the ``k`` best rows of each anchor's slots.

    ``choose(part, scores, other)`` tells for a part of the anchors and a tile of rows which
    pairs count, as places in both, and the slot of each; ``other`` marks the rows of other
    labels.  An anchor is never its own result.
    """
    ids, labels = (anchors[c].to_numpy() for c in ("id", "label"))
    points = matrix(anchors["x"], width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Combiner(len(ids) * slots, k)
        for batch in batches:
            for at in range(0, len(batch), TILE):
                tile = batch.slice(at, TILE)
                found, kinds = (tile[c].to_numpy() for c in ("id", "label"))
                vectors = matrix(tile["x"], width)
                for start in range(0, len(ids), TILE):
                    part = slice(start, start + TILE)
                    scores = products(points[part], vectors)
                    a, r, slot = choose(part, scores, labels[part, None] != kinds)
                    others = ids[part][a] != found[r]
                    a, r, slot = a[others], r[others], slot[others]
                    best.add((start + a) * slots + slot, scores[a, r], found[r])
        group, score, other = best.best()
        yield pa.RecordBatch.from_pydict({"anchor_id": ids[group // slots], "slot": group % slots,
                                          "id": other, "score": score})

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return (rows.select("id", "label", "x")
            .mapInArrow(search, "anchor_id long, slot long, id long, score long")
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k).drop("nth"))


def mine_block(rows: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int,
               floor_pct: int) -> DataFrame:
    """Negatives of one block of anchors."""
    def same_label(part: slice, scores: np.ndarray, other: np.ndarray) -> tuple:
        a, r = np.nonzero(~other)
        return a, r, np.zeros(len(a), np.int64)

    found = cut(best_rows(rows, anchors, width, 1, positives, same_label))
    # Highest first; the lowest long stands for a positive that an anchor lacks.
    limits = np.full((len(anchors), positives), LONG.min)
    place = {a: i for i, a in enumerate(anchors["id"].to_pylist())}
    for row in found.groupBy("anchor_id").agg(F.sort_array(F.collect_list("score"), False)).collect():
        limits[place[row[0]], :len(row[1])] = row[1]
    # Each window's lower end, rounded up; an anchor needs nothing below the lowest.
    low = np.array([min([-(-floor_pct * s // 100) for s in row if s != LONG.min], default=LONG.max)
                    for row in limits.tolist()], dtype=np.int64)

    def in_slots(part: slice, scores: np.ndarray, other: np.ndarray) -> tuple:
        a, r = np.nonzero(other & (scores <= limits[part, :1]) & (scores >= low[part, None]))
        return a, r, (limits[part][a] >= scores[a, r][:, None]).sum(axis=1) - 1

    slots = best_rows(rows, anchors, width, positives, negatives, in_slots)
    # A slot's scores all lie above the next one's, so merged slots are one falling list.
    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct((-F.col("score")).alias("below"), F.col("id")))).alias("falling"))
    from_slot = F.slice(F.filter("falling", lambda x: -x["below"] <= F.col("positive_score")), 1, negatives)
    wide = "decimal(38,0)"
    return (found.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(merged, "anchor_id")
            .select("*", F.posexplode(from_slot).alias("place", "negative"))
            .select("anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"),
                    F.col("negative.id").alias("negative_id"), "positive_score",
                    (-F.col("negative.below")).alias("negative_score"))
            .where(F.col("negative_score").cast(wide) * 100 >= F.col("positive_score").cast(wide) * floor_pct))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5,
                        floor_pct: int = 80, key: str = "vec_id", vector: str = "vector",
                        label: str = "label") -> DataFrame:
    """Each anchor's negatives for each of its positives.

    Columns: ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.  ``anchors`` is a condition on ``vectors``.  A row's score is its inner
    product with the anchor; components must be whole numbers.  Higher scores come first and
    ties go to the smaller key.  A negative scores at least ``floor_pct`` percent of its
    positive and at most as much, so a positive below zero has none.

    Rows whose key, label or vector is null, whose vector is empty or holds a component that
    is null or not finite take no part; shorter vectors count as filled with zeros.  Rows that
    repeat a key count once, with the smallest of their labels.  An anchor without other rows of
    its label gives no rows, nor does an empty table.
    """
    kept = usable(F.col(vector)) & F.col(key).isNotNull() & F.col(label).isNotNull()
    row = F.struct(F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("x"))
    rows = one_per_key(cut(vectors.where(kept).select(
        F.col(key).cast("long").alias("id"), row.alias("v"),
        F.coalesce(anchors, F.lit(False)).alias("is_query")))).select("id", "v.label", "v.x", "is_query")
    total, width = rows.agg(F.count_if("is_query"), F.max(F.size("x"))).first()
    blocks = -(-total // ANCHORS_PER_BLOCK)
    found = []
    for i in range(blocks):
        block = rows.where(F.col("is_query") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == i)).toArrow()
        if len(block):
            mined = mine_block(rows, block, width, positives, negatives, floor_pct)
            found.append(mined if blocks == 1 else cut(mined))
    return reduce(DataFrame.union, found) if found else vectors.sparkSession.createDataFrame([], RESULT)
