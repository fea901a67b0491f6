"""Turns a table of documents into packed training sequences.

Toxic documents go, one document of each near-copy group stays, sources are mixed to their
target weights, and the tokens of what is left are packed.  Each stage takes the documents
that the one before kept and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterscope.llm import mixing, near_copies, packing, toxicity
from rosterscope.llm.queries import tokenizer_path, toxicity_model
from rosterscope.llm.tokens import small_text_batches
from rosterscope.storage import cut


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; null and empty texts stay."""
    small_text_batches(spark)
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, sf_dir, docs))
    return docs.where(score < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; texts without words form one group."""
    small_text_batches(spark)
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix's documents: some sources' more than once, others' only in part.

    Documents without words are in no part of the mix.  ``n_chars`` is that of the text taken.
    """
    own = ("doc_id", "text", "source")
    others = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in own])
    sized = docs.select(*own, others.alias("others"), mixing.word_count(F.col("text")).alias("size"))
    taken = {**{c: F.col(c) for c in own}, "n_chars": F.length("text").cast("long")}
    return mixing.mixed_texts(mixing.mix_sources(sized)).select(
        *[taken.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece and its place in a training sequence."""
    small_text_batches(spark)
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text"), tokenizer_path()))


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies),
          ("mixture", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents, each one's result stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
