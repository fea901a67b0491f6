"""Each operator applied to the tables of a folder, with production settings.

Every function takes a session and a folder that holds ``<table>.parquet`` and returns one
row per document, vector or page, with digests in place of long texts and token arrays.
``TOKENIZER_DIR`` names the folder of tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterscope.llm import (chat, curve_search, exact_search, hard_negatives, mixing, near_copies, packing,
                             ranked_search, sharding, token_counts, token_files, toxicity, url_filter)
from rosterscope.llm.tokens import small_text_batches
from rosterscope.storage import cut, new_run_dir

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 24


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    if table == "documents":
        small_text_batches(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """What every occurring text length, as context length, keeps and cuts of all texts."""
    return token_counts.token_totals(read(spark, folder, "documents"), tokenizer_path())


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read(spark, folder, "documents").select("doc_id", "text"),
                                  tokenizer_path())
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(digests)


def as_long(score: Column) -> Column:
    """A whole double as a long; beyond the longs' range the nearest of them."""
    end = 2.0 ** 63
    return (F.when(score >= end, F.lit(2 ** 63 - 1)).when(score < -end, F.lit(-2 ** 63))
            .otherwise(score.try_cast("long")))


def search_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth quantized vector."""
    vectors = read(spark, folder, "embeddings").select(
        "vec_id", exact_search.quantized(F.col("embedding")).alias("vector"))
    found = exact_search.top_k(vectors, F.col("vec_id") % 50 == 0, 5)
    return found.withColumn("score", as_long(F.col("score")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed quarter by its id's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, folder: str, docs: DataFrame) -> toxicity.ToxicityModel:
    labels = read(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit_from_labels(docs, labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, folder, docs))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents' token ids to files, then digests what the files hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), path, tokenizer_path())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def search_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest found for every twentieth vector."""
    vectors = read(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return curve_search.nearest(vectors, F.col("vec_id") % 20 == 0, 20)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    return url_filter.judge_urls(read(spark, folder, "pages").select("page_id", "url")).drop("url")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deals all documents into 24 shards of one mixture."""
    rows = read(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.stratified_shards(rows, SHARDS, key=("doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    docs = cut(read(spark, folder, "documents").select(
        "doc_id", near_copies.fingerprint(F.col("text")).alias("fingerprint")))
    return near_copies.near_copy_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes of each document."""
    docs = cut(read(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixing.mix_sources(docs, SHARDS).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "parts")


def mine_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth of the ``vec_id, embedding, label`` rows, quantized."""
    rows = vectors.select("vec_id", "label", exact_search.quantized(F.col("embedding")).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 100 == 0)


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that best match each benchmark item."""
    return ranked_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def digest_chats(turns: DataFrame) -> DataFrame:
    """Formats ``conv_id, turn, role, text`` rows and digests what the results hold."""
    rows = turns.withColumn("content", chat.text_part(F.col("text")))
    return chat.conversation_digests(chat.format_conversations(rows))
