"""Ranks all documents for each query text by the terms they share.

Of a document, a query sees only how often it holds the queries' terms, and how long it is.
Documents that agree in both form a class: they get the same scores, so one of them is
scored for all.  A hash brings them together, and the term counts themselves tell whether
they are really alike.  Classes with the best scores are then opened again and their
documents listed by key.

Queries are taken in blocks of a fixed size, each with a vocabulary of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.llm.combiner import Combiner
from rosterscope.llm.tokens import release_encoders, text_batches
from rosterscope.storage import cut

QUERIES_PER_BLOCK = 1024
# Products of terms and classes computed at once.
TILE = 1 << 21
# Terms are runs of ASCII letters, digits and bytes beyond ASCII; only A-Z are lower-cased.
TERM_BYTES = bytes(b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)).lower()
RESULT = "item_id long, rank int, doc_id long, score long"


def terms(text: bytes) -> list[bytes]:
    """All terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


def term_bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, bag``: a text's number of terms and its counts of the vocabulary's.

    ``bag`` holds the numbers of the terms found, rising, then how often each occurs.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_encoders()
        for batch in text_batches(batches):
            lengths, bags = [], []
            for text in batch["text"]:
                words = terms(text.as_py() or b"")
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
                found = np.unique(known[known >= 0], return_counts=True)
                lengths.append(len(words))
                bags.append(np.concatenate(found).astype("<i4").tobytes())
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n": pa.array(lengths, pa.int64()),
                                              "bag": pa.array(bags, pa.binary())})

    return docs.mapInArrow(count, "doc_id long, n long, bag binary")


def opened(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which bag each entry belongs to, its term and its count."""
    parts = [np.frombuffer(b.as_buffer(), "<i4").reshape(2, -1) for b in bags]
    owner = np.repeat(np.arange(len(parts)), [p.shape[1] for p in parts])
    term, times = np.concatenate([np.zeros((2, 0), np.int64), *parts], axis=1)
    return owner, term, times


def documents_per_term(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for batch in batches:
            seen += np.bincount(opened(batch["bag"])[1], minlength=size)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"term": held, "docs": seen[held]})

    found = bags.select("bag").mapInArrow(count, "term long, docs long").groupBy("term").agg(
        F.sum("docs").alias("docs")).toArrow()
    out = np.zeros(size, np.int64)
    out[found["term"].to_numpy()] = found["docs"].to_numpy()
    return out


def rank_block(docs: DataFrame, queries: dict[int, list[bytes]], k: int) -> DataFrame:
    """``item_id, rank, doc_id, score`` for a block of queries, each with its distinct terms."""
    vocabulary = {t: i for i, t in enumerate(sorted({t for found in queries.values() for t in found}))}
    items = np.array(list(queries), dtype=np.int64)
    wanted = np.array([vocabulary[t] for found in queries.values() for t in found], dtype=np.int64)
    sizes = [len(found) for found in queries.values()]
    firsts = np.cumsum([0, *sizes[:-1]])

    bags = cut(term_bags(docs, vocabulary))
    holding, total = bags.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = np.array([floor(1000 * log((2 * holding + 2) / (2 * int(df) + 1)))
                        for df in documents_per_term(bags, len(vocabulary))], dtype=np.int64)

    # Half of a length's weight is fixed, half goes with the length over the mean.
    relative = F.expr(f"50 + cast((cast(50 * n as decimal(38,0)) * {holding}) div {total or 1} as long)")
    like = ["hash", "m", "bag"]
    nth = F.row_number().over(Window.partitionBy(*like).orderBy("doc_id"))
    classes = cut(bags.where(F.length("bag") > 0).withColumn("m", relative)
                  .withColumn("hash", F.xxhash64("bag", "m"))
                  .withColumn("nth", nth).where(F.col("nth") <= k)
                  .groupBy(*like).agg(F.sort_array(F.collect_list("doc_id")).alias("members"))
                  .select("m", "bag", "members", F.monotonically_increasing_id().alias("class")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = Combiner(len(items), k, others=2), max(1, TILE // max(len(wanted), len(weights)))
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                owner, term, times = opened(batch["bag"])
                m, times = batch["m"].to_numpy()[owner], times.astype(np.int64)
                worth = np.zeros((len(weights), len(batch)), np.int64)
                worth[term, owner] = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * m))
                scores = np.add.reduceat(worth[wanted], firsts, axis=0)
                item, row = np.nonzero((scores > 0) & (scores >= best.floor[:, None]))
                best.add(item, scores[item, row], batch["first"].to_numpy()[row], batch["class"].to_numpy()[row])
        item, points, first, number = best.best()
        yield pa.RecordBatch.from_pydict(
            {"item_id": items[item], "score": points, "first": first, "class": number})

    found = classes.select("m", "bag", "class", F.get("members", F.lit(0)).alias("first")).mapInArrow(
        score, "item_id long, score long, first long, class long")

    def leading(*order: Column) -> Column:
        return F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), *order))

    # Every class ahead of another has a document ahead of it, so k classes are enough.
    top = found.withColumn("rank", leading("first", "class")).where(F.col("rank") <= k).drop("rank")
    return (top.join(classes.select("class", "members"), "class")
            .select("item_id", "score", F.explode("members").alias("doc_id"))
            .withColumn("rank", leading("doc_id")).where(F.col("rank") <= k)
            .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id",
                   text: str = "text", query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents of highest score above 0 for each query: ``item_id, rank, doc_id, score``.

    A term of the query that is rare among the documents counts more, one that a document repeats
    counts less each time, and long documents count less.  Ties go to the smaller key.  Whole
    texts are read and all arithmetic but the logarithm is in whole numbers.

    Texts without terms, null ones too, match nothing and do not count.  Rows without a key take no
    part, documents that repeat one are documents of their own, and a repeated query key stands
    for the smallest of its texts.  Without documents or queries there are no rows.
    """
    asked = cut(queries.where(F.col(query_key).isNotNull()).groupBy(
        F.col(query_key).cast("long").alias("item_id")).agg(F.min(query_text).cast("binary").alias("text")))
    rows = docs.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    blocks, found = -(-asked.count() // QUERIES_PER_BLOCK), []
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow().to_pylist()
        distinct = {q["item_id"]: sorted(set(terms(q["text"] or b""))) for q in block}
        distinct = {item: found for item, found in distinct.items() if found}
        if distinct:
            ranked = rank_block(rows, distinct, k)
            found.append(ranked if blocks == 1 else cut(ranked))
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], RESULT)
