"""Groups near-identical documents by SimHash fingerprints a few bits apart.

Two fingerprints at most ``bits`` apart have a value in between that is within half of it
of both.  So every distinct fingerprint sends out all values within that distance, and
fingerprints that meet at a value are linked to the smallest of them.  No pair is missed,
no group is paired out, and copies of a text cost nothing: they share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterscope.llm.tokens import release_encoders, text_batches
from rosterscope.storage import cut

HASH_SEED = 42
# Bits set in each byte value, lowest first, and where each byte's counts begin.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
BYTE_STARTS = (np.arange(8) * 256).astype(np.int64)


def simhash(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text's word shingles, repeats included.

    A-Z are lower-cased, words end at ASCII white space and shingles are joined by single
    spaces; a shorter text is one shingle, a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1]
    shingles = map(joined.__getitem__, map(slice, starts.tolist(), ends[size - 1:].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts))
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_STARTS).ravel(), minlength=2048)
    ones = np.einsum("bv,vk->bk", seen.reshape(8, 256), BYTE_BITS.astype(np.int64)).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``simhash`` of a text column; a null text has no words."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_encoders()
        for texts in text_batches(batches):
            yield pd.Series([simhash(t or b"", shingle) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def fingerprint_links(prints: DataFrame, bits: int = 2) -> DataFrame:
    """``a, b`` links that connect all fingerprints at most ``bits`` apart.

    ``prints`` has one row per distinct ``fingerprint``.  Of those within ``bits // 2`` of
    a value the smallest is the hub; all others that reach the value, from up to
    ``bits - bits // 2``, are linked to it.
    """
    near, far = bits // 2, bits - bits // 2
    masks = [sum(1 << b for b in chosen) for n in range(far + 1)
             for chosen in combinations(range(64), n)]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    sent = prints.select("fingerprint", F.explode(F.array(*map(F.lit, signed))).alias("_mask"))
    sent = sent.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("_mask")).alias("_value"))
    inner = F.when(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("_value"))) <= near,
                   F.col("fingerprint"))
    hubs = sent.withColumn("_hub", F.min(inner).over(Window.partitionBy("_value")))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("_hub")))
    return (hubs.where((F.col("_hub") != F.col("fingerprint")) & (apart <= bits))
            .select(F.col("fingerprint").alias("a"), F.col("_hub").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, root``: equal roots for all nodes that ``a, b`` links connect.

    Each round, every node moves to the smallest of its neighbours and itself, and links
    move with their ends, until none is left.  Nodes are compared by a hash, so long
    chains shrink by a constant share a round.  Only linked nodes appear.
    """
    roots = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        rank = F.struct(F.xxhash64("b").alias("h"), F.col("b").alias("n"))
        moves = both.groupBy("a").agg(F.min(rank).alias("m")).select(
            F.col("a").alias("root"),
            F.when(F.col("m.h") < F.xxhash64("a"), F.col("m.n")).otherwise(F.col("a")).alias("_to"))
        moves = cut(moves)
        if roots is None:
            roots = moves.select(F.col("root").alias("node"), F.col("_to").alias("root"))
        else:
            roots = roots.join(moves, "root", "left").select(
                "node", F.coalesce("_to", "root").alias("root"))
        links = cut(links.join(moves.select(F.col("root").alias("a"), F.col("_to").alias("x")), "a")
                    .join(moves.select(F.col("root").alias("b"), F.col("_to").alias("y")), "b")
                    .where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
        if links.isEmpty():
            return roots


def near_copy_groups(docs: DataFrame, bits: int = 2, key: str = "doc_id") -> DataFrame:
    """Add ``component_id``: the smallest ``key`` reachable over links of ``bits`` bits.

    ``docs`` is a stored table with a ``fingerprint`` column.  A null key never names a
    group unless all of its keys are null.  Repeated rows stay, an empty table stays
    empty, and an existing ``component_id`` is replaced.
    """
    groups = component_table(docs, bits, key).select("fingerprint", "component_id")
    return docs.drop("component_id").join(groups, "fingerprint")


def component_table(docs: DataFrame, bits: int, key: str) -> DataFrame:
    """Per distinct fingerprint: ``root``, its smallest key ``first`` and ``component_id``."""
    prints = cut(docs.groupBy("fingerprint").agg(F.min(key).alias("first")))
    linked = components(cut(fingerprint_links(prints, bits)))
    rooted = prints.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = cut(rooted.withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return rooted.join(smallest, "root")


def drop_near_copies(docs: DataFrame, shingle: int = 3, bits: int = 2, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Keep one document of each group: that with the smallest key.

    Of equal keys in a group one row stays; null keys stand behind all others.  A text without
    words, null or empty, is a copy of all such texts.  Columns stay as they are, whatever
    their names; an empty table stays empty.  The rows are stored once with their fingerprints.
    """
    rows = cut(docs.select(F.struct(*docs.columns).alias("row"),
                           fingerprint(F.col(text), shingle).alias("fingerprint")))
    table = component_table(rows.select(F.col(f"row.{key}").alias(key), "fingerprint"), bits, key)
    first = F.struct(F.col("first").isNull().alias("n"), F.col("first"), F.col("fingerprint"))
    kept = table.groupBy("root").agg(F.min(first).alias("k")).select(
        "k.fingerprint", F.coalesce("k.first", F.lit(0)).alias("first"), F.col("k.n").alias("none"))
    own = ["fingerprint", "first", "none"]
    rows = rows.withColumns({"first": F.coalesce(F.col(f"row.{key}"), F.lit(0)),
                             "none": F.col(f"row.{key}").isNull()})
    once = F.row_number().over(Window.partitionBy(*own).orderBy(F.xxhash64(f"row.{text}")))
    return rows.join(kept, own, "left_semi").withColumn("nth", once).where("nth = 1").select("row.*")
