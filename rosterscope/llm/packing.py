"""Packs token sequences into as few training sequences of a fixed size as it can.

How many items there are of each length is all that packing needs, and there are no more
lengths than a sequence has tokens.  So the plan is made on that small table of counts:
an index of the sums of one, two and three lengths finds what exactly fills the gap
beside a long item, and each combination is used as often as its lengths last.  Every
item then finds its place by its rank among the items of its length, in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterscope.llm.running import hash_bucket, running_totals
from rosterscope.llm.tokens import ID_BYTES, token_ids
from rosterscope.storage import cut


class SumIndex:
    """Which sums of one, two or three available lengths reach a given gap.

    ``left[n]`` items of length ``n`` remain.  ``pairs`` and ``triples`` mark sums that
    were reachable when last looked at; since items only get fewer, a mark that proves
    wrong is cleared for good.
    """

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        some = (counts > 0).astype(np.int64)
        self.pairs = np.convolve(some, some)[:len(counts)] > 0
        self.triples = np.convolve(self.pairs, some)[:len(counts)] > 0

    def pair(self, total: int) -> tuple[int, ...] | None:
        if not self.pairs[total]:
            return None
        left = self.left[:total + 1]
        fits = (left > 0) & (left[::-1] > 0)
        if total % 2 == 0:
            fits[total // 2] = left[total // 2] > 1
        found = np.flatnonzero(fits)
        if len(found):
            return int(found[-1]), total - int(found[-1])
        self.pairs[total] = False
        return None

    def exact(self, total: int) -> tuple[int, ...] | None:
        """Up to three available lengths that add up to ``total``, the longest first."""
        if self.left[total]:
            return (total,)
        if found := self.pair(total):
            return found
        if self.triples[total]:
            for first in np.flatnonzero((self.left[:total + 1] > 0)
                                        & self.pairs[total::-1])[::-1].tolist():
                self.left[first] -= 1
                rest = self.pair(total - first)
                self.left[first] += 1
                if rest:
                    return first, *rest
            self.triples[total] = False
        return None

    def fill(self, gap: int) -> tuple[int, ...]:
        """What to put into a gap: an exact complement, else what leaves least of it.

        Where even three of the longest fitting items fall short, the longest goes in
        first and the rest of the gap is filled next.  Nothing fits: an empty tuple.
        """
        fitting = np.flatnonzero(self.left[:gap + 1])
        if not len(fitting):
            return ()
        longest = int(fitting[-1])
        for total in range(gap, longest, -1):
            if total > 3 * longest:
                break
            if found := self.exact(total):
                return found
        return (longest,)


@dataclass
class PackingPlan:
    """Places of items: those of ``length`` ranked from ``rank`` on go into consecutive
    sequences from ``sequence`` on, each at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        span = int(max(self.rank.max(initial=0), rank.max(initial=0))) + 1
        at = np.searchsorted(self.length * span + self.rank, length * span + rank, "right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def plan_packing(counts: np.ndarray) -> PackingPlan:
    """Pack ``counts[n]`` items of each length ``n`` into sequences of ``len(counts) - 1``."""
    size, index = len(counts) - 1, SumIndex(counts)
    used, sequences, slots = np.zeros(size + 1, dtype=np.int64), 0, []
    for longest in range(size, 0, -1):
        while index.left[longest]:
            items, gap, add = [], size, (longest,)
            while add:
                for n in add:
                    items.append(n)
                    index.left[n] -= 1
                gap -= sum(add)
                add = index.fill(gap) if gap else ()
            lengths, times = np.unique(items, return_counts=True)
            copies = 1 + int((index.left[lengths] // times).min())
            index.left[lengths] -= times * (copies - 1)
            offset = 0
            for n in items:
                slots.append((n, used[n], sequences, offset))
                used[n] += copies
                offset += n
            sequences += copies
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4).T
    return PackingPlan(*table, sequences)


def token_pieces(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 0,
                 text: str = "text") -> DataFrame:
    """One row per piece of a document: its token ids, closed by ``end_id``.

    Adds ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (binary, little-endian unsigned 32-bit) and drops the text.  Only documents
    longer than ``size`` are cut, into pieces of that size with the remainder first.  A
    null or empty text is the closing id alone; repeated rows give repeated pieces.
    """
    encoded = docs.withColumn("_ids", token_ids(F.col(text), tokenizer, end_id))
    total = (F.octet_length("_ids") / ID_BYTES).cast("long")
    first = F.pmod(total - 1, F.lit(size)) + 1
    start = F.when(F.col("piece") == 0, 0).otherwise(
        F.col("_first") + (F.col("piece") - 1) * size).cast("long")
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(size).cast("long")
    kept = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids")]
    return (encoded
            .withColumns({"_first": first, "_last": ((total - first) / size).cast("int")})
            .select(*kept, "_ids", "_first", F.explode(F.sequence(F.lit(0), "_last")).alias("piece"))
            .select(*kept, "piece", start.alias("start"), length.alias("length"), "_ids")
            .withColumn("ids", F.expr(f"substring(_ids, cast(start * {ID_BYTES} + 1 as int), "
                                      f"cast(length * {ID_BYTES} as int))"))
            .drop("_ids"))


def pack(pieces: DataFrame, size: int = 2048, key: tuple[str, ...] = ("doc_id", "piece"),
         seed: int = 7) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each row's ``length`` tokens go.

    Sequences hold at most ``size`` tokens and have no gaps between their items.  Every
    length must be between 1 and ``size``.  ``key`` only spreads the rows; repeated rows
    each get a place of their own.  An empty table stays empty.  Existing columns of the
    two names are replaced.  ``pieces`` is stored once, as several steps read it.
    """
    pieces = cut(pieces.drop("sequence_id", "offset"))
    found = pieces.groupBy("length").count().collect()
    if any(n is None or not 1 <= n <= size for n, _ in found):
        raise ValueError(f"every length must be between 1 and {size}")
    counts = np.zeros(size + 1, dtype=np.int64)
    for n, times in found:
        counts[n] = times
    plan = plan_packing(counts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    spread = F.xxhash64(F.lit(seed), *key)
    ranked = running_totals(pieces.withColumn("_spread", spread), ["length"],
                            hash_bucket(F.col("_spread"), int(counts.sum())),
                            ["_spread", *key], {"_rank": F.lit(1)})
    return (ranked.withColumn("_at", place("length", "_rank"))
            .select(*pieces.columns, "_at.sequence_id", "_at.offset"))
