"""Every query's columns and types, and each pipeline stage on tables with odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterscope.llm import queries

WORDS = "river stone cloud green seven paper light under window garden".split()
FINGERPRINT = "doc_id bigint, fingerprint string, component_id bigint"
COLUMNS = {
    queries.pack_documents: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                            "sequence_id bigint, offset bigint",
    queries.search_exactly: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.score_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.write_and_read_tokens: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.search_nearby: "query_id bigint, rank int, vec_id bigint, score double",
    queries.judge_pages: "page_id bigint, host string, path string, rule string, verdict string",
    queries.shard_documents: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
                             "grown_shard int",
    queries.group_near_copies: FINGERPRINT,
    queries.mix_documents: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.rank_for_benchmark: "item_id bigint, rank int, doc_id bigint, score bigint",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Small tables with null, empty, repeated and very long texts."""
    path, rng = str(tmp_path_factory.mktemp("tables")), np.random.default_rng(6)
    texts = [" ".join(rng.choice(WORDS, 30)) for _ in range(60)]
    texts += [None, "", "  ", texts[0], texts[0], texts[1] + " end", "very long " * 30_000, "<|endoftext|> said"]
    # A made-up word stands for toxic language.
    texts += [" ".join([*rng.choice(WORDS, 8), "grumblefoo"] * 3) for _ in range(40)]
    docs = [(i, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, 1, int("grumblefoo" in (t or ""))) for i, t in enumerate(texts)],
                   "doc_id long, quality int, toxic int"),
        "embeddings": ([(i, rng.normal(size=8).tolist(), i % 3) for i in range(120)],
                       "vec_id long, embedding array<float>, label int"),
        "pages": ([(0, "http://a.org/x", ""), (1, None, None), (2, "https://www.example.org/es/1", "")],
                  "page_id long, url string, html string"),
        "benchmark": ([(0, texts[0]), (1, None)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_columns_and_types(spark, folder, query):
    out = query(spark, folder)
    kinds, found = dict(c.split(" ") for c in COLUMNS[query].split(", ")), dict(out.dtypes)
    assert {c: found.get(c) for c in kinds} == kinds
    assert out.count() > 0


@pytest.fixture(scope="module")
def documents(spark, folder):
    # Extra columns carry names that the stages use themselves.
    return spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {c: F.lit(f"own {c}") for c in ("size", "parts", "taken", "fingerprint", "row", "first", "others")})


def test_stages_keep_columns_and_clean_documents(spark, folder, documents):
    rows = {r.doc_id: r for r in documents.collect()}
    clean = corpus_pipeline.drop_toxic(spark, documents, folder)
    kept = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == documents.columns
    assert all(rows[i] == r for i, r in kept.items())
    assert set(range(66)) <= set(kept) and not any("grumblefoo" in (r.text or "") for r in kept.values())

    single = corpus_pipeline.drop_near_copies(spark, documents, folder)
    left = {r.doc_id: r for r in single.collect()}
    assert single.columns == documents.columns and all(rows[i] == r for i, r in left.items())
    assert {0, 60} <= set(left) and not {61, 62, 63, 64} & set(left)

    mixed = corpus_pipeline.mix_sources(spark, documents, folder)
    assert mixed.columns == documents.columns
    for r in mixed.collect():
        assert r.n_chars == len(r.text) and r.text.strip() in rows[r.doc_id].text
        assert r.asDict() | {"text": 0, "n_chars": 0} == rows[r.doc_id].asDict() | {"text": 0, "n_chars": 0}


def test_stages_accept_an_empty_table(spark, folder, documents):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0


def test_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    ends = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() > 0 and ends.where("n != end or n > 2048").count() == 0
