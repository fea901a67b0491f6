"""Approximate nearest vectors through several shifted Hilbert orderings.

Vectors are projected to a few dimensions, shifted, and put in the order of a Hilbert
curve; Spark range-partitions each ordering into blocks of neighbouring keys.  A query is
compared with the blocks around its own in every ordering, and the finds are merged and
ranked by their true inner products.

How wide those windows must be depends on the data: tight clusters need one or two blocks,
vectors without structure most of them.  It is measured, not assumed: the exact neighbours
of a few sample queries show how many blocks away they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.llm.curves import hilbert_keys
from rosterscope.llm.vectors import best_per_query, matrix, one_per_key, usable
from rosterscope.storage import cut

ORDERINGS = 4
PROJECTED = 4
KEY_BITS = 15
BLOCK_VECTORS = 8192
SAMPLE_QUERIES = 64
# Vectors that every query is compared with first, only to learn a score that its k best reach:
# other blocks than those around its own send no finds below it.
FLOOR_VECTORS = 4096
# Share of the sample's true neighbours that the windows must reach.
RECALL = 0.95


def curve_keys(vectors: np.ndarray, spread: float, seed: int) -> np.ndarray:
    """Hilbert keys of every vector, one column per ordering.

    ``spread`` is the usual size of a component; projections are squeezed into the unit
    cube around it and shifted by a different random offset in each ordering.
    """
    rng, keys = np.random.default_rng(seed), []
    for _ in range(ORDERINGS):
        axes = np.linalg.qr(rng.normal(size=(max(vectors.shape[1], PROJECTED), PROJECTED)))[0]
        at = vectors @ axes[:vectors.shape[1]] / spread
        place = (0.5 + 0.5 * at / np.sqrt(1 + at * at) + rng.random(PROJECTED)) / 2
        keys.append(hilbert_keys(np.minimum(place * (1 << KEY_BITS), (1 << KEY_BITS) - 1), KEY_BITS))
    return np.stack(keys, axis=1)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner product of each row with ``query``, summed from the first component on.

    Equal vectors thus get equal scores wherever they stand, so ties are true ties.
    """
    total = np.zeros(len(vectors))
    for column, x in zip(vectors.T, query.tolist()):
        total += column * x
    return total


def build_blocks(vectors: DataFrame, width: int, total: int, spread: float, seed: int) -> DataFrame:
    """``ordering, block, ids, vectors, is_query``: each ordering in consecutive blocks."""
    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(curve_keys(matrix(pa.array(batch), width), spread, seed)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number = TaskContext.get().partitionId(), 0
        first = next(batches, None)
        if first is None:
            return
        rows = pa.Table.from_batches([first, *batches])
        for ordering in np.unique(rows["ordering"].to_numpy()).tolist():
            own = rows.filter(pc.equal(rows["ordering"], ordering))
            for at in range(0, len(own), BLOCK_VECTORS):
                chosen = own.slice(at, BLOCK_VECTORS)
                points = matrix(chosen["v"], width)
                yield pa.RecordBatch.from_pydict({
                    "ordering": pa.array([ordering], pa.int32()), "part": pa.array([part], pa.int64()),
                    "number": pa.array([number], pa.int64()), "ids": [chosen["id"].to_pylist()],
                    "is_query": [chosen["is_query"].to_pylist()],
                    "vectors": pa.array([points.tobytes()], pa.binary())})
                number += 1

    order = ["ordering", "key", F.xxhash64("id"), "id"]
    blocks = cut(vectors.select("id", "v", "is_query", F.posexplode(keys("v")).alias("ordering", "key"))
                 .repartitionByRange(-(-total * ORDERINGS // BLOCK_VECTORS), *order)
                 .sortWithinPartitions(*order).select("ordering", "id", "v", "is_query")
                 .mapInArrow(pack, "ordering int, part long, number long, ids array<long>, "
                                   "is_query array<boolean>, vectors binary"))
    numbers = blocks.select("ordering", "part", "number", (F.row_number().over(
        Window.partitionBy("ordering").orderBy("part", "number")) - 1).alias("block"))
    return blocks.join(numbers, ["ordering", "part", "number"]).drop("part", "number")


def best_in_block(ids: np.ndarray, points: np.ndarray, own: int, query: np.ndarray,
                  about: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a query's ``k`` best; ``about`` holds all scores but for rounding."""
    near = np.arange(len(ids))
    if len(ids) > k + 1:
        # Rounding may reorder near-ties, so all of them are summed again.
        least = np.partition(about, -k - 1)[-k - 1]
        near = np.flatnonzero(about >= least - 1e-12 * (1 + np.abs(about).max()))
    near = near[ids[near] != own]
    scores = inner_products(points[near], query)
    best = np.lexsort((ids[near], -scores))[:k]
    return ids[near][best], scores[best]


def search_blocks(blocks: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """``query_id, vec_id, score`` of the ``k`` best for each query in each block it meets.

    ``queries`` has ``ordering, block, q_ids, q_vectors, q_floors``: packed queries, the block
    to compare them with and the lowest score of each that can still matter.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = np.array(row["ids"]), np.array(row["q_ids"])
                points = np.frombuffer(row["vectors"]).reshape(-1, width)
                asked = np.frombuffer(row["q_vectors"]).reshape(-1, width)
                out = []
                for *query, floor, about in zip(own.tolist(), asked, row["q_floors"], asked @ points.T):
                    found, scores = best_in_block(ids, points, *query, about, k)
                    kept = scores >= floor
                    out.append((np.full(kept.sum(), query[0]), found[kept], scores[kept]))
                if out:
                    yield pa.RecordBatch.from_pydict(dict(zip(
                        ("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return (blocks.select("ordering", "block", "ids", "vectors").join(queries, ["ordering", "block"])
            .select("ids", "vectors", "q_ids", "q_vectors", "q_floors")
            .mapInArrow(search, "query_id long, vec_id long, score double"))


def home_reach(blocks: DataFrame, k: int) -> np.ndarray:
    """Blocks on either side of each block of ordering 0 that with it hold over ``k`` vectors.

    Mostly none; a block at the end of a partition can be small.
    """
    sizes = blocks.where("ordering = 0").select("block", F.size("ids").alias("n")).toPandas()
    ends = np.concatenate([[0], sizes.sort_values("block")["n"].cumsum()])
    at, homes = np.arange(len(sizes)), np.zeros(len(sizes), dtype=np.int64)
    wanted = min(k + 1, ends[-1])
    while True:
        held = ends[np.minimum(at + homes + 1, len(sizes))] - ends[np.maximum(at - homes, 0)]
        if (held >= wanted).all():
            return homes
        homes[held < wanted] += 1


def window_reach(blocks: DataFrame, vectors: DataFrame, width: int, k: int) -> int:
    """Blocks to search on either side of a query's own to reach ``RECALL``.

    The exact neighbours of at most ``SAMPLE_QUERIES`` vectors come from one pass over
    all blocks of one ordering; what counts is how near they are in their best ordering.
    """
    spark = blocks.sparkSession
    # Not the hash that orders equal keys: copies of a vector would all come from their first block.
    sample = (vectors.orderBy(F.xxhash64("id", F.lit("sample")), "id").limit(SAMPLE_QUERIES)
              .select("id", "v").toArrow())
    packed = spark.createDataFrame([(0, sample["id"].to_pylist(), bytearray(
        matrix(sample["v"], width).tobytes()), [float("-inf")] * len(sample))],
        "ordering int, q_ids array<long>, q_vectors binary, q_floors array<double>")
    everywhere = blocks.where("ordering = 0").select("ordering", "block").join(F.broadcast(packed), "ordering")
    truth = best_per_query(search_blocks(blocks, everywhere, width, k), k).toPandas()
    if truth.empty:
        return 0
    named = sorted({*truth["query_id"].tolist(), *truth["vec_id"].tolist()})
    wanted = spark.createDataFrame([(i,) for i in named], "id long")
    places = (blocks.select("ordering", "block", F.explode("ids").alias("id"))
              .join(F.broadcast(wanted), "id").toPandas()
              .drop_duplicates(["id", "ordering"]).pivot(index="id", columns="ordering", values="block"))
    away = np.abs(places.loc[truth["vec_id"]].to_numpy() - places.loc[truth["query_id"]].to_numpy())
    return int(np.quantile(away.min(axis=1), RECALL, method="higher"))


def nearest(vectors: DataFrame, queries: Column, k: int, key: str = "vec_id",
            vector: str = "vector", seed: int = 17) -> DataFrame:
    """Each query's ``k`` nearest found by inner product: ``query_id, rank, vec_id, score``.

    ``queries`` is a condition on ``vectors``; a query is never its own result.  Ties go to
    the smaller key.  Vectors that are null, zero, empty or hold a component that is null
    or not finite, and null keys, take no part; shorter ones count as filled with zeros.
    Rows that repeat a key count once, with the smallest of their vectors if they differ.
    With fewer than ``k`` other vectors all are returned; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    v = F.col(vector)
    good = usable(v) & F.exists(v, lambda x: x != 0) & F.col(key).isNotNull()
    table = one_per_key(cut(vectors.where(good).select(
        F.col(key).cast("long").alias("id"), v.cast("array<double>").alias("v"),
        F.coalesce(queries, F.lit(False)).alias("is_query"))))
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    width, mean, total = table.agg(F.max(F.size("v")), F.avg(square), F.count("*")).first()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    blocks = cut(build_blocks(table, width, total, float(np.sqrt(mean / width)), seed))
    reach, homes = window_reach(blocks, table, width, k), home_reach(blocks, k)

    first = table.orderBy(F.xxhash64("id"), "id").limit(FLOOR_VECTORS).select("id", "v").toArrow()
    first_ids, first_vectors = first["id"].to_numpy(), matrix(first["v"], width)

    def floors(ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        if len(first_ids) <= k:
            return np.full(len(ids), -np.inf)
        scores = np.where(ids[:, None] == first_ids, -np.inf, points @ first_vectors.T)
        kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        return kth - 1e-9 * (1 + np.abs(kth))

    def pick_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                asked = np.array(row["is_query"], dtype=bool)
                if asked.any():
                    ids = np.array(row["ids"])[asked]
                    points = np.frombuffer(row["vectors"]).reshape(-1, width)[asked]
                    yield pa.RecordBatch.from_pydict({
                        "ordering": pa.array([row["ordering"]], pa.int32()),
                        "from": pa.array([row["block"]], pa.int32()),
                        # All finds around a query's own block stand, so none is left with fewer than k.
                        "home": pa.array([-1 if row["ordering"] else homes[row["block"]]], pa.int32()),
                        "q_ids": [ids.tolist()], "q_floors": [floors(ids, points).tolist()],
                        "q_vectors": pa.array([points.tobytes()], pa.binary())})

    asked = blocks.select("ordering", "block", "ids", "is_query", "vectors").mapInArrow(
        pick_queries, "ordering int, from int, home int, q_ids array<long>, q_floors array<double>, "
                      "q_vectors binary")
    around = F.greatest(F.lit(reach), "home")
    at_home = F.abs(F.col("block") - F.col("from")) <= F.col("home")
    no_floors = F.transform("q_floors", lambda _: F.lit(float("-inf")))
    sent = asked.withColumn("block", F.explode(F.sequence(F.col("from") - around, F.col("from") + around))).select(
        "ordering", "block", "q_ids", "q_vectors",
        F.when(at_home, no_floors).otherwise(F.col("q_floors")).alias("q_floors"))
    return best_per_query(search_blocks(blocks, sent, width, k), k)
