"""Sharding, mixing, near copies and the text and URL classifiers on small tables."""

from __future__ import annotations

import heapq
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterscope.llm import mixing, near_copies, sharding, toxicity, url_filter

SOURCES = ["a"] * 60 + ["b"] * 25 + [None] * 10 + ["é"] * 5


def test_shards_are_equal_and_hold_the_mixture(spark):
    rows = [(None if i == 7 else i // 2 * 2, s, i, "old") for i, s in enumerate(SOURCES)]
    df = spark.createDataFrame(rows, "doc_id long, source string, rank int, slot string")
    out = sharding.stratified_shards(df, 7).collect()
    assert sorted(r["rank"] for r in out) == list(range(100))
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard in sizes:
        assert sorted(r.slot for r in out if r.shard == shard) == list(range(sizes[shard]))
    for source, n in Counter(SOURCES).items():
        each = [sum(r.source == source for r in out if r.shard == s) for s in range(7)]
        assert max(abs(x - n / 7) for x in each) <= 2
    assert sharding.stratified_shards(df.limit(0), 7).count() == 0
    assert sharding.stratified_shards(df.limit(3), 7).count() == 3


@pytest.mark.parametrize("targets,blocks", [([5.0, 3.0, 1.0], 17), ([1.0] * 4, 6), ([0.0, 2.0], 3),
                                            ([100.0, *[0.4] * 30], 40), ([3.0], 0), ([0.0], 5)])
def test_blocks_go_to_the_highest_quotients(targets, blocks):
    seats = [0] * len(targets)
    heap = [(-t, i) for i, t in enumerate(targets) if t]
    heapq.heapify(heap)
    for _ in range(blocks if heap else 0):
        _, i = heapq.heappop(heap)
        seats[i] += 1
        heapq.heappush(heap, (-targets[i] / (2 * seats[i] + 1), i))
    assert mixing.apportion(targets, blocks) == seats


def test_targets_stop_at_twice_the_source_and_share_the_rest():
    targets = mixing.source_targets({None: 100, "b": 1000, "a": 10})
    # Weights by code point: a 3, b 1, null 2; a and null fill up, b gets what is left.
    assert targets == {"a": 20.0, None: 200.0, "b": pytest.approx(1665 - 220)}
    assert mixing.source_targets({}) == {} and mixing.source_targets({"a": 0}) == {"a": 0.0}


def test_mix_meets_targets_and_takes_whole_documents(spark):
    rng = random.Random(1)
    rows = [(i, s, " ".join(f"w{i}x{k}" for k in range(rng.choice([0, 3, 40, 200]))), 9)
            for i, s in enumerate(SOURCES * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, target int")
    docs = docs.withColumn("size", mixing.word_count(F.col("text")))
    mixed = mixing.mix_sources(docs, shards=4).cache()
    out = mixed.collect()
    assert len(out) == len(rows)
    sizes = Counter()
    for r in out:
        sizes[r.source] += r.size
        assert 0 <= r.taken <= 2 * r.size and r.taken == sum(p.words for p in r.parts)
    for source, target in mixing.source_targets(sizes).items():
        own = [r for r in out if r.source == source]
        assert {(r.source_size, r.target) for r in own} == {(sizes[source], target)}
        assert abs(sum(r.taken for r in own) - target) <= 16
        assert sum(r.taken not in (0, r.size, 2 * r.size) for r in own) <= 1
    again = {r.doc_id: r.taken for r in mixing.mix_sources(docs, shards=4).collect()}
    assert again == {r.doc_id: r.taken for r in out}
    texts = mixing.mixed_texts(mixed).groupBy("doc_id").agg(
        F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in texts} == {r.doc_id: r.taken for r in out if r.taken}
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def plain_simhash(text: str | None, size: int) -> int:
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i:i + size]), 42)
              for i in range(max(1, len(words) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(spark):
    texts = ["One two THREE four", "one", "two words", "", None, " \t\n", "É é ÀB", "a b c " * 9000,
             "nb\u00a0sp is one word", "one two three four"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for r in df.withColumn("f", near_copies.fingerprint(F.col("text"))).collect():
        assert r.f % 2 ** 64 == plain_simhash(r.text, 3)


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_groups_equal_those_of_all_pairs(spark, bits):
    rng = random.Random(bits)
    prints = [0, 2 ** 63, 2 ** 64 - 1]
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(rng.randint(1, 9)):
            for bit in rng.sample(range(64), rng.randint(1, 3)):
                at ^= 1 << bit
            prints.append(at)
    prints += [prints[5]] * 40
    rows = [(None if i == 9 else 1000 - i, p - (p >> 63 << 64), "x") for i, p in enumerate(prints)]
    root = list(range(len(rows)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= bits:
                root[find(i)] = find(j)
    groups = {}
    for i, (key, *_) in enumerate(rows):
        groups.setdefault(find(i), []).append(key)
    want = Counter((k, min((x for x in g if x is not None), default=None)) for g in groups.values() for k in g)
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long, root string")
    got = Counter((r.doc_id, r.component_id) for r in near_copies.near_copy_groups(df, bits).collect())
    assert got == want


def test_one_document_of_each_group_stays(spark):
    texts = {1: "a b c d", 2: "A b C d", 3: "quite another text here", 4: "", 5: None, 6: "a b c d"}
    rows = [(6, texts[6], "s"), *[(i, t, None) for i, t in texts.items() if i < 6],
            (1, texts[1], None), (None, "no id but a text of its own", "s"), (None, "a b c d", "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, root string")
    kept = near_copies.drop_near_copies(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id or -1 for r in kept.collect()) == [-1, 1, 3, 4]
    assert near_copies.drop_near_copies(df.limit(0)).count() == 0


def test_toxicity_is_learned_and_reaches_unseen_forms(spark):
    # Made-up words; "blorg" and its forms stand for insults.
    rng = random.Random(2)
    plain = ["".join(rng.choices(["ta", "ri", "mo", "sel", "ku", "ne"], k=rng.randint(1, 4))) for _ in range(300)]

    def text(i, insults):
        words = rng.choices(plain, k=rng.choice([30, 80, 300]))
        for k in range(0, len(words), 25):
            if insults:
                words[k] = rng.choice(insults)
        return " ".join(words)

    bad = [i % 4 == 0 for i in range(400)]
    docs = [(i, text(i, ["blorg", "blorgen", "blorgs"] if b else []), "l") for i, b in enumerate(bad)]
    df = spark.createDataFrame([*docs, (None, None, "l"), (900, "", "l")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(b)) for i, b in enumerate(bad)] + [(None, 1), (3, None), (7777, 1)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_from_labels(df, labels)
    new = spark.createDataFrame([(i, text(i, ["blorgix", "Blorged"] if i % 2 else [])) for i in range(60)],
                                "doc_id long, text string")
    scored = toxicity.score_toxicity(new, model).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in scored) >= 57
    for r in toxicity.score_toxicity(df, model).where("coalesce(text, '') = ''").collect():
        assert 0 < r.score < toxicity.THRESHOLD
    rate = toxicity.fit_from_labels(df, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(df, rate).where("predicted = 1").count() == 0
    assert toxicity.score_toxicity(df.limit(0), toxicity.fit_from_labels(df.limit(0), labels)).count() == 0


def test_ngrams_stay_within_words_and_texts():
    texts = ["one two a b three", "", "x", "four  five\tsix", "sevens"]
    grams = {(i, n, f" {word} "[k:k + n]) for i, text in enumerate(texts) for word in text.split()
             for n in toxicity.GRAM_SIZES for k in range(len(word) + 3 - n)}
    buckets, owner = toxicity.gram_buckets(texts)
    assert Counter(owner.tolist()) == Counter(i for i, _, _ in grams)
    alone = [sorted(toxicity.gram_buckets([t])[0].tolist()) for t in texts]
    assert alone == [sorted(buckets[owner == i].tolist()) for i in range(len(texts))]


def test_urls_follow_the_longest_rule_or_the_model(spark):
    cases = {"https://WWW.Example.ORG/en/12?x#y": ("www.example.org", "/en/12", "example.org/en/1", "block"),
             "http://example.org/es/a": ("example.org", "/es/a", "example.org/es/", "block"),
             "http://notexample.org/es/a": ("notexample.org", "/es/a", "org/", "allow"),
             "x://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
             "x://a.com/fr/q://z": ("a.com", "/fr/q://z", "com/fr/", "allow"),
             "http://a.org": ("a.org", "", None, None), "http://a.net?q=/fr/": ("a.net", "", None, None),
             "no address": ("", "", None, None), "": ("", "", None, None), None: ("", "", None, None)}
    df = spark.createDataFrame([(u, "h") for u in [*cases, "no address"]], "url string, host string")
    rows = url_filter.judge_urls(df).collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert url_filter.judge_urls(df.limit(0)).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(df.where("url is null")).collect()} == {"allow"}


def test_url_model_learns_what_rules_have_in_common(spark):
    urls = [f"http://s{i}.{'com' if i % 3 else 'net'}/{'de' if i % 2 else 'fr'}/{i}" for i in range(240)]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    free = [r for r in url_filter.judge_urls(df).collect() if r.rule is None]
    assert len(free) == 80
    assert sum((r.verdict == "block") == r.path.startswith("/de/") for r in free) >= 76
