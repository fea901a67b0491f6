"""Token ids, counts, packing and token files against the tokenizer itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterscope.llm import id_codes, packing, token_counts, token_files
from rosterscope.llm.tokens import TextEncoder

LONG = "many words, again " * 3000
# Made-up texts with odd spacing, scripts and a tokenizer's special string.
TEXTS = ["Hello there, world", "", None, " ", "  two  spaces ", "tab\t end\n", "a  b", "x",
         "<|endoftext|> is text", "don't   stop\n\nnow ", "naïve 東京 🙂 café", LONG, "Hello there, world"]


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def expected(tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    return [plain.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns carry names that the operators use themselves.
    rows = [(None if i == 3 else i, t, "s", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string, length int")


def ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


def test_word_cache_gives_the_tokenizers_ids(tokenizer, expected):
    encoder = TextEncoder(tokenizer)
    for _ in range(2):
        assert [ids(x) for x in encoder.encode([t or "" for t in TEXTS])] == expected


def test_counts_answer_every_context_length(spark, docs, tokenizer, expected):
    lengths = [len(x) for x in expected]
    rows = token_counts.token_totals(docs, tokenizer).collect()
    assert {r.context_length for r in rows} == set(lengths)
    for r in rows:
        limit = r.context_length
        assert r.documents == lengths.count(limit)
        assert r.documents_longer == sum(n > limit for n in lengths)
        assert r.documents_within == len(lengths) - r.documents_longer
        assert r.tokens_within == sum(n for n in lengths if n <= limit)
        assert r.tokens_kept == sum(min(n, limit) for n in lengths)
        assert r.tokens_kept + r.tokens_cut == r.tokens_total == sum(lengths)
    histogram = token_counts.length_histogram(docs, tokenizer)
    chosen = {r.context_length: r.tokens_kept for r in token_counts.totals_at(histogram, [0, 7, 99999]).collect()}
    assert chosen == {n: sum(min(x, n) for x in lengths) for n in (0, 7, 99999)}
    assert token_counts.token_totals(docs.limit(0), tokenizer).count() == 0


def test_pieces_hold_whole_documents_and_fill_sequences(docs, tokenizer, expected):
    size = 64
    packed = packing.pack(packing.token_pieces(docs, tokenizer, size), size).collect()
    whole, places = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id is None, r.doc_id or 0, r.piece)):
        assert r.start == len(whole.setdefault(r.doc_id, [])) and r.length == len(ids(r.ids)) <= size
        assert r.length == size or r.piece == 0
        whole[r.doc_id] += ids(r.ids)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert whole == {None if i == 3 else i: x + [0] for i, x in enumerate(expected)}
    for parts in places.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    assert packing.pack(packing.token_pieces(docs.limit(0), tokenizer)).count() == 0


@pytest.mark.parametrize("lengths", [
    [5, 5, 5, 5], [10] * 3, [1] * 25, [6, 4, 7, 3, 8, 2, 5, 4, 1], [6, 6, 6], [3, 3, 3, 1] * 7, []])
def test_plan_places_each_item_once_and_wastes_little(lengths):
    counts = np.bincount(lengths, minlength=11) if lengths else np.zeros(11, dtype=np.int64)
    plan = packing.plan_packing(counts)
    spans = []
    for n in set(lengths):
        where, offset = plan.place(np.full(counts[n], n), np.arange(counts[n]))
        spans += [(s, o, o + n) for s, o in zip(where.tolist(), offset.tolist())]
    assert len(spans) == len(lengths)
    ends = {}
    for s, start, end in sorted(spans):
        assert start == ends.get(s, 0) and end <= 10
        ends[s] = end
    least = max(-(-sum(lengths) // 10), sum(n > 5 for n in lengths))
    assert len(ends) == plan.sequences == least


def test_plan_uses_pairs_and_triples_that_fill_a_gap():
    counts = np.bincount([50, 30, 20, 60, 20, 15, 5, 49], minlength=101)
    assert packing.plan_packing(counts).sequences == 3


def test_lengths_out_of_range_are_refused(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack(spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8)


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_any_id_is_read_back_alone(size):
    rng = np.random.default_rng(size)
    numbers = np.where(rng.random(size) < 0.5, rng.integers(0, 300, size), rng.integers(0, 2**32, size))
    code = id_codes.IdCode(id_codes.encode_ids(numbers))
    assert code.slice(0, size).tolist() == numbers.tolist()
    for i in range(0, size, 97):
        assert code[i] == numbers[i]
        assert code.slice(i, min(i + 40, size)).tolist() == numbers[i:i + 40].tolist()
    with pytest.raises(IndexError):
        code[size]


def test_token_files_round_trip_in_order(spark, docs, tokenizer, expected, tmp_path, monkeypatch):
    path = str(tmp_path / "files")
    token_files.write_token_files(docs, path, tokenizer)
    rows = token_files.read_token_files(spark, path).withColumn("crc", F.crc32("ids")).collect()
    rows.sort(key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *[i for i in range(len(TEXTS)) if i != 3]]
    at = 0
    for r in rows:
        want = expected[3 if r.doc_id is None else r.doc_id] + [2]
        assert (r.start, r.n_tokens, ids(r.ids)) == (at, len(want), want)
        assert r.crc == zlib.crc32(np.array(want, "<u4").tobytes())
        at += len(want)
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
