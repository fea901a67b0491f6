"""Exact token totals for every context length, from one histogram of text lengths.

Encoding texts is the only costly step and happens once.  Texts then collapse to one row
per distinct encoded length, and sums over shorter and longer lengths answer how many
tokens any context length keeps, cuts off or pads, however many texts there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterscope.llm.running import running_totals
from rosterscope.llm.tokens import token_count
from rosterscope.storage import cut

# Consecutive lengths that one task sums up.
LENGTHS_PER_BUCKET = 256


def length_histogram(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``n_tokens, documents``: how many rows of ``docs`` have each encoded length.

    Null and empty texts count as length 0, repeated rows count each time, and other
    columns do not matter.  An empty table gives an empty histogram.
    """
    return (docs.select(token_count(F.col(text), tokenizer).alias("n_tokens"))
            .groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each occurring length, taken as the context length, would keep and cut.

    Returns per ``context_length``: ``documents`` of exactly that length,
    ``documents_within`` it and ``documents_longer``, ``quantile`` (the share within),
    ``tokens_within`` (of documents that fit), ``tokens_kept`` when longer documents are
    truncated, ``tokens_cut`` by that and ``tokens_total``.
    """
    h = running_totals(histogram, [], F.floor(F.col("n_tokens") / LENGTHS_PER_BUCKET),
                       ["n_tokens"], {"below": F.col("documents"),
                                      "tokens": F.col("documents") * F.col("n_tokens")})
    length = F.col("n_tokens")
    within = F.col("below") + F.col("documents")
    longer = F.col("below_total") - within
    tokens_within = F.col("tokens") + F.col("documents") * length
    kept = tokens_within + longer * length
    return h.select(
        length.alias("context_length"), "documents",
        within.alias("documents_within"), longer.alias("documents_longer"),
        (within / F.col("below_total")).alias("quantile"),
        tokens_within.alias("tokens_within"), kept.alias("tokens_kept"),
        (F.col("tokens_total") - kept).alias("tokens_cut"), "tokens_total")


def totals_at(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``context_length, documents_longer, tokens_kept`` for any chosen context lengths."""
    rows = histogram.select(
        F.explode(F.array(*[F.lit(int(x)) for x in limits])).alias("context_length"),
        "n_tokens", "documents")
    return rows.groupBy("context_length").agg(
        F.sum(F.when(F.col("n_tokens") > F.col("context_length"), F.col("documents"))
              .otherwise(0)).alias("documents_longer"),
        F.sum(F.least("n_tokens", "context_length") * F.col("documents")).alias("tokens_kept"))


def token_totals(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``context_totals`` of a table of texts; the histogram is stored in between."""
    return context_totals(cut(length_histogram(docs, tokenizer)))
