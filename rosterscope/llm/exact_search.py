"""Exact top-k search by inner product through an M-tree of paged metric nodes.

One more component makes all vectors equally long; among those the largest inner product
is the smallest Euclidean distance, and the triangle inequality holds.  The tree has three
levels: routing vectors from a bounded sample, pages of a few thousand vectors under each,
and leaves in a page.  Every node keeps its covering radius and its distance to its
parent, every vector its distance to its leaf's centre.  Those stored distances bound what
a node can hold, so most distances that cannot matter are never computed.

Spark holds the pages as rows.  A block of queries goes to the routing vectors whose ball
it may need and meets their pages in a join; each query then visits a page's leaves from
the nearest on, until none can beat its k-th best.

Doubles cannot hold inner products of vectors with very large components exactly.  Those
vectors stay outside the tree: blocks of them are compared with every query in integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO
from operator import mul

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterscope.llm.vectors import best_per_query, matrix, one_per_key, usable
from rosterscope.storage import cut

PAGE_VECTORS = 4096
LEAF_VECTORS = 256
ROUTING_VECTORS = 1024
QUERIES_PER_BLOCK = 1024
# Inner products stay exact in doubles while components stay below this.
LARGEST = 1 << 20
LARGE_BLOCK_VECTORS = 1024
# Pages, or blocks of vectors, that one copy of a query block meets: no join key has more.
PAGES_PER_KEY = 16
# Room for any sum of products of two doubles.
SORTABLE_BYTES = 264
# Distances are rounded, scores are not: bounds give way by this much.
SLACK = 1e-6


def quantized(vector: Column, levels: int = 256) -> Column:
    """Each component ``x`` as ``floor(levels * x)``; null for a vector that is not usable.

    ``floor`` turns NaN and infinity into ordinary numbers, so they are looked for before.
    """
    def whole(x: Column) -> Column:
        # From 2**53 on every double is whole, and soon too large for floor's result.
        return F.when(F.abs(x) < 2.0 ** 53, F.floor(x).cast("double")).otherwise(x)

    return F.when(usable(vector), F.transform(vector, lambda x: whole(x.cast("double") * levels)))


def lengthened(vectors: np.ndarray, square: float) -> np.ndarray:
    """Vectors with the component that brings each squared length to ``square``."""
    rest = square - np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance of every row of ``a`` to every row of ``b``."""
    square = (np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def build_page(ids: np.ndarray, vectors: np.ndarray, center: np.ndarray) -> dict:
    """A page's vectors, leaf by leaf and by distance to the leaf's centre, and its leaves."""
    order = np.argsort(distances(vectors, center[None])[:, 0], kind="stable")
    ids, vectors = ids[order], vectors[order]
    heads = vectors[::LEAF_VECTORS]
    apart = distances(vectors, heads)
    leaf = apart.argmin(axis=1)
    near = apart[np.arange(len(ids)), leaf]
    order = np.lexsort((near, leaf))
    used, sizes = np.unique(leaf, return_counts=True)
    ends = np.cumsum(sizes)
    return {"ids": ids[order], "vectors": vectors[order], "near": near[order], "heads": heads[used],
            "starts": ends - sizes, "ends": ends, "radius": near[order][ends - 1],
            "parent": distances(heads[used], center[None])[:, 0]}


def stored(page: dict) -> bytes:
    """A page as bytes; ``np.load`` opens them again."""
    out = BytesIO()
    np.savez(out, **page)
    return out.getvalue()


def search_page(page: dict, query: np.ndarray, own: int, to_center: float, k: int,
                reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of a page's vectors that may be among the query's ``k`` best.

    ``reach`` is a distance within which ``k`` vectors are known to lie.
    """
    # Not nearer than the difference of two sides less the radius: no distance computed.
    open_leaves = np.flatnonzero(np.abs(to_center - page["parent"]) - page["radius"] <= reach)
    if not len(open_leaves):
        return np.zeros(0, np.int64), np.zeros(0)
    to_heads = distances(query[None], page["heads"][open_leaves])[0]
    nearest = to_heads - page["radius"][open_leaves]
    ids, scores, square = np.zeros(0, np.int64), np.zeros(0), query @ query
    length = page["vectors"][0] @ page["vectors"][0]
    for i in np.argsort(nearest).tolist():
        if nearest[i] > reach:
            break
        start, end = page["starts"][open_leaves[i]], page["ends"][open_leaves[i]]
        near = page["near"][start:end]
        first = start + np.searchsorted(near, to_heads[i] - reach)
        last = start + np.searchsorted(near, to_heads[i] + reach, "right")
        found = page["ids"][first:last]
        products = page["vectors"][first:last, :-1] @ query[:-1]
        others = found != own
        ids, scores = np.concatenate([ids, found[others]]), np.concatenate([scores, products[others]])
        if len(ids) >= k:
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            reach = min(reach, np.sqrt(max(square + length - 2 * scores[-1], 0)) + SLACK * (1 + length))
    return ids, scores


def sortable(score: int) -> bytes:
    """Bytes that sort as the whole numbers do that they stand for."""
    return (score + (1 << 8 * SORTABLE_BYTES - 1)).to_bytes(SORTABLE_BYTES, "big")


def as_double(score: int) -> float:
    """The nearest double, infinity beyond the largest."""
    try:
        return float(score)
    except OverflowError:
        return float("inf") if score > 0 else float("-inf")


def best_in_integers(ids: np.ndarray, vectors: np.ndarray, own: int, query: np.ndarray,
                     k: int) -> list[tuple[int, int]]:
    """Score and id of the query's ``k`` best, whatever the size of the components."""
    near = np.flatnonzero(ids != own)
    if len(near) > k:
        # Doubles tell which may be among the best; only those are summed in integers.
        others = vectors[near] / max(np.abs(vectors).max(), 1)
        asked = query / max(np.abs(query).max(), 1)
        about = others @ asked
        error = (len(query) + 4) * np.finfo(float).eps * (np.abs(others) @ np.abs(asked)) + 1e-300
        near = near[about + error >= np.partition(about - error, -k)[-k]]
    whole = [int(x) for x in query.tolist()]
    scores = [sum(map(mul, whole, map(int, row))) for row in vectors[near].tolist()]
    return sorted(zip(scores, ids[near].tolist()), key=lambda x: (-x[0], x[1]))[:k]


def search_large(table: DataFrame, width: int, k: int) -> DataFrame:
    """``query_id, vec_id, exact, score`` of the best pairs in which a vector is ``large``.

    ``exact`` sorts as the exact score does; ``score`` is the nearest double.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), LARGE_BLOCK_VECTORS):
                batch = whole.slice(at, LARGE_BLOCK_VECTORS)
                ids, points = batch["id"].to_numpy(), matrix(batch["v"], width)
                asked, large = (batch[n].to_numpy(zero_copy_only=False) for n in ("is_query", "large"))
                for kind in np.unique(large):
                    for role, rows in (("vectors", large == kind), ("queries", (large == kind) & asked)):
                        if rows.any():
                            yield pa.RecordBatch.from_pydict({
                                "role": [role], "large": [bool(kind)], "ids": [ids[rows].tobytes()],
                                "points": [points[rows].tobytes()]})

    blocks = cut(table.select("id", "v", "is_query", "large").mapInArrow(
        pack, "role string, large boolean, ids binary, points binary"))
    # Large queries meet all vectors, the others only large ones.
    parts = -(-blocks.where("role = 'vectors'").count() // PAGES_PER_KEY)
    met = F.when(F.col("large"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    asked = (blocks.where("role = 'queries'")
             .select(F.explode(met).alias("large"), F.col("ids").alias("q_ids"), F.col("points").alias("q"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    held = blocks.where("role = 'vectors'").withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, points = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["points"])
                points, queries = points.reshape(-1, width), np.frombuffer(row["q"]).reshape(-1, width)
                found = [(own, i, sortable(score), as_double(score))
                         for own, query in zip(np.frombuffer(row["q_ids"], np.int64).tolist(), queries)
                         for score, i in best_in_integers(ids, points, own, query, k)]
                if found:
                    yield pa.RecordBatch.from_pydict(
                        dict(zip(("query_id", "vec_id", "exact", "score"), map(list, zip(*found)))))

    return (held.join(asked, ["large", "part"])
            .select("ids", "points", "q_ids", "q")
            .mapInArrow(search, "query_id long, vec_id long, exact binary, score double"))


def top_k(vectors: DataFrame, queries: Column, k: int, key: str = "vec_id",
          vector: str = "vector") -> DataFrame:
    """Each query's ``k`` vectors of highest inner product: ``query_id, rank, vec_id, score``.

    ``queries`` is a condition on ``vectors``; a query is never its own result.  Ties go
    to the smaller key.  Vectors that are null, empty or hold a component that is null or
    not finite, and null keys, take no part; shorter ones count as filled with zeros.
    Rows that repeat a key count once, with the smallest of their vectors if they differ.
    Components must be whole numbers for ranks to be exact; scores are then exact up to
    2**53 and the nearest double above.  With fewer than ``k`` other vectors all are
    returned; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    table = one_per_key(cut(vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(queries, F.lit(False)).alias("is_query"))))
    table = table.withColumn("large", F.exists("v", lambda x: F.abs(x) >= LARGEST))
    square = F.when(~F.col("large"), F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    width, longest, total, large = table.agg(
        F.max(F.size("v")), F.max(square), F.count(square), F.count_if("large")).first()
    if not total and not large:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    score = F.col("score").cast("double")
    if total:
        found = search_tree(table.where(~F.col("large")), width, longest, total, k)
        if not large:
            return found.withColumn("score", score)
    pairs = search_large(table, width, k)
    if total:
        exact = F.udf(lambda score: sortable(score), "binary")("score")
        pairs = pairs.unionByName(found.select("query_id", "vec_id", exact.alias("exact"), score.alias("score")))
    ranked = best_per_query(pairs.select("query_id", "vec_id", F.struct("exact", "score").alias("score")), k)
    return ranked.withColumn("score", F.col("score.score"))


def search_tree(table: DataFrame, width: int, longest: float, total: int, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best among ``id, v, is_query``.

    There are ``total`` vectors of up to ``width`` components, the greatest squared length
    being ``longest``.
    """
    count = min(ROUTING_VECTORS, -(-total // PAGE_VECTORS) * 4)
    sample = table.orderBy(F.xxhash64("id"), "id").limit(ROUTING_VECTORS).select("id", "v").toArrow()
    sample_ids = sample["id"].to_numpy()
    sample_vectors = matrix(sample["v"], width)
    routing = lengthened(np.unique(sample_vectors[:count], axis=0), longest)

    @F.pandas_udf("route int, away double")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            apart = distances(lengthened(matrix(pa.array(batch), width), longest), routing)
            route = apart.argmin(axis=1)
            yield pd.DataFrame({"route": route, "away": apart[np.arange(len(route)), route]})

    routed = cut(table.withColumn("r", nearest("v")).select("id", "v", "is_query", "r.route", "r.away"))
    nodes = routed.groupBy("route").agg(F.count("*").alias("n"), F.max("away").alias("radius")).toPandas()
    pages = np.ones(len(routing), dtype=np.int64)
    pages[nodes["route"]] = -(-nodes["n"] // PAGE_VECTORS)
    radius = np.full(len(routing), -np.inf)
    radius[nodes["route"]] = nodes["radius"]

    # A routing vector with many vectors, or copies, has as many pages as they need.
    page_count = F.get(F.array(*[F.lit(int(n)) for n in pages]), F.col("route"))
    page_number = F.pmod(F.xxhash64("id"), page_count).cast("int")

    def pack_page(rows: pa.Table) -> pa.Table:
        route = rows["route"][0].as_py()
        page = build_page(rows["id"].to_numpy(), lengthened(matrix(rows["v"], width), longest),
                          routing[route])
        return pa.table({"route": pa.array([route], pa.int32()),
                         "part": pa.array([rows["page"][0].as_py() // PAGES_PER_KEY], pa.int32()),
                         "page": pa.array([stored(page)], pa.binary())})

    packed = cut(routed.select("id", "v", "route", page_number.alias("page"))
                 .groupBy("route", "page").applyInArrow(
                     pack_page, "route int, part int, page binary"))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), QUERIES_PER_BLOCK):
                batch = whole.slice(at, QUERIES_PER_BLOCK)
                ids, points = batch["id"].to_numpy(), matrix(batch["v"], width)
                scores = np.where(ids[:, None] == sample_ids, -np.inf, points @ sample_vectors.T)
                reach = np.full(len(ids), np.inf)
                if len(sample_ids) > k:
                    kth = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
                    lengths = np.einsum("ij,ij->i", points, points)
                    reach = np.sqrt(np.maximum(lengths + longest - 2 * kth, 0)) + SLACK * (1 + longest)
                apart = distances(np.column_stack([points, np.zeros(len(ids))]), routing)
                for route in np.flatnonzero(radius >= 0).tolist():
                    needed = np.flatnonzero(apart[:, route] - radius[route] <= reach)
                    if len(needed):
                        parts = [ids[needed], points[needed], apart[needed, route], reach[needed]]
                        yield pa.RecordBatch.from_pydict(
                            {"route": pa.array([route], pa.int32()),
                             **{n: pa.array([np.ascontiguousarray(p).tobytes()], pa.binary())
                                for n, p in zip(("q_ids", "q", "q_away", "q_reach"), parts)}})

    last_part = F.floor((page_count - 1) / PAGES_PER_KEY).cast("int")
    sent = (routed.where("is_query").select("id", "v").mapInArrow(
        route_queries, "route int, q_ids binary, q binary, q_away binary, q_reach binary")
            .withColumn("part", F.explode(F.sequence(F.lit(0), last_part))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                page = dict(np.load(BytesIO(row["page"])))
                own = np.frombuffer(row["q_ids"], np.int64)
                points = np.column_stack([np.frombuffer(row["q"]).reshape(-1, width), np.zeros(len(own))])
                found = [search_page(page, *query, k, reach) for *query, reach in zip(
                    points, own.tolist(), np.frombuffer(row["q_away"]), np.frombuffer(row["q_reach"]))]
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.repeat(own, [len(ids) for ids, _ in found]),
                    "vec_id": np.concatenate([ids for ids, _ in found]),
                    "score": np.concatenate([scores for _, scores in found]).astype(np.int64)})

    found = packed.join(sent, ["route", "part"]).select("page", "q_ids", "q", "q_away", "q_reach").mapInArrow(
        search, "query_id long, vec_id long, score long")
    return best_per_query(found, k)
