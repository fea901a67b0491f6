"""Ranked search against a plain calculation over all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from rosterscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def found_terms(text):
    return TERM.findall((text or "").translate(UPPER))


def brute_force(docs, items, k):
    bags = [(i, Counter(found_terms(t))) for i, t in docs if i is not None]
    holding = sum(bool(b) for _, b in bags)
    total = sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 50 + 50 * sum(bag.values()) * holding // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * holding + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in set(found_terms(text)) if t in bag)
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("queries_per_block", [2, 1000])
def test_ranks_equal_brute_force(spark, monkeypatch, queries_per_block):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", queries_per_block)
    monkeypatch.setattr(ranked_search, "TILE", 64)
    rng = random.Random(5)
    words = ["Alpha", "beta", "été", "ÉTÉ", "x1", "the", "the", "the", "東京", "naïve"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(150)]
    docs += [(i, "copies say x1, beta.") for i in range(500, 440, -1)]
    docs += [(600, None), (601, ""), (602, " .,- "), (None, "beta"), (603, "beta_BETA-beta\x7fbeta"),
             (604, "rare " + "word " * 5000), (3, "alpha alpha")]
    items = [(1, "the alpha BETA"), (2, "x1 and été"), (3, None), (4, "nowhere"), (5, "the"), (6, "rare 東京 naïve")]
    df = spark.createDataFrame([(*d, "s", 7) for d in docs], "doc_id long, text string, n string, m int").repartition(4)
    asked = spark.createDataFrame([*items, (None, "beta")], "item_id long, text string")
    got = sorted(map(tuple, ranked_search.rank_documents(df, asked, k=9).collect()))
    assert got == brute_force(docs, items, 9)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.rank_documents(docs, items.where("false")).columns == ["item_id", "rank", "doc_id", "score"]
