"""Scores texts for toxicity with subword embeddings averaged into a linear softmax.

Every character n-gram of a word, word ends included, hashes to a vector; a text is the
mean of its n-grams' vectors, and a softmax on that mean gives the probability.  Vectors
and softmax are fitted together.  Misspelt and inflected words share most n-grams with
the words seen in training, so they score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterscope.llm.tokens import release_encoders, text_batches

GRAM_SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 22
DIMENSIONS = 4
# An n-gram has a vector if it occurs in this share of the examples, and in three at least.
GRAM_SHARE = 0.01
# Labelled texts of each class that the model is fitted on, at most, and how long each may
# be; longer ones are left out of the fit, never out of the scores.
EXAMPLES = 2500
EXAMPLE_CHARS = 20_000
THRESHOLD = 0.3
# Characters whose n-grams are held in memory at once.
BLOCK_CHARS = 1 << 18
# Adam's divisor is at least this, so n-grams that few texts share learn slowly.
FLOOR = 1e-3
# Neutral n-grams that every text is averaged with, so that a few words alone decide little.
NEUTRAL = 300
# A toxic text owes its label to a few n-grams in a hundred; this brings their mean to 1.
SCALE = 100.0


def gram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of ``texts``, and which text it belongs to.

    Case is ignored, a word said several times in a row counts once, and no n-gram spans
    two words.  A text without n-grams has no entries.
    """
    codes = [np.frombuffer(f" {' '.join(w for w, _ in groupby(t.lower().split()))} "
                           .encode("utf-32-le", "replace"), "<u4") for t in texts]
    owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    chars = np.concatenate(codes) if codes else np.zeros(0, np.uint32)
    blank = chars == 32
    found, owners = [], []
    hashed = chars.copy()
    inner = np.zeros(len(chars), dtype=bool)
    for n in range(2, max(GRAM_SIZES) + 1):
        if len(chars) < n:
            break
        # A blank may only be an n-gram's first or last character.
        inner = inner[:-1] | (blank[n - 2:-1] if n > 2 else False)
        hashed = hashed[:-1] * np.uint32(0x01000193) + chars[n - 1:] * np.uint32(0x9E3779B1)
        if n in GRAM_SIZES:
            keep = np.flatnonzero(~inner)
            mixed = (hashed[keep] ^ (hashed[keep] >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            found.append((mixed >> np.uint32(10)).astype(np.int32))
            owners.append(owner[keep])
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


def text_blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``BLOCK_CHARS`` characters, with the first one's place."""
    first, chars = 0, 0
    for i, text in enumerate(texts):
        chars += len(text)
        if chars >= BLOCK_CHARS:
            yield first, texts[first:i + 1]
            first, chars = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]


@dataclass
class ToxicityModel:
    """A fitted classifier, as each n-gram's share in the toxic logit and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic, from 0 to 1."""
        logits = np.full(len(texts), self.intercept)
        for first, block in text_blocks(texts):
            buckets, owner = gram_buckets(block)
            total = np.bincount(owner, self.weights[buckets], minlength=len(block))
            count = np.bincount(owner, minlength=len(block))
            logits[first:first + len(block)] += SCALE * total / (count + NEUTRAL)
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit(texts: list[str], toxic: list[int], base_rate: float, epochs: int = 10,
        rate: float = 0.1, seed: int = 3) -> ToxicityModel:
    """Fit vectors and softmax together on labelled texts, by Adam on the log loss.

    ``base_rate`` is the share of toxic texts where the model will be used; the examples
    may hold more of them.  Without examples of both classes every text gets that rate.
    """
    y, prior = np.asarray(toxic), min(max(base_rate, 1e-4), 1 - 1e-4)
    if len(set(y.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(prior / (1 - prior))))
    rows, seen_in = [], np.zeros(BUCKETS, dtype=np.int32)
    for _, block in text_blocks(texts):
        buckets, owner = gram_buckets(block)
        both, times = np.unique(owner.astype(np.int64) * BUCKETS + buckets, return_counts=True)
        owner, buckets = both // BUCKETS, (both % BUCKETS).astype(np.int32)
        seen_in += np.bincount(buckets, minlength=BUCKETS).astype(np.int32)
        sizes = np.bincount(owner, times, minlength=len(block))
        shares = (SCALE * times / (sizes[owner] + NEUTRAL)).astype(np.float32)
        cuts = np.searchsorted(owner, np.arange(1, len(block)))
        rows += list(zip(np.split(buckets, cuts), np.split(shares, cuts)))
    known = np.flatnonzero(seen_in >= max(3, GRAM_SHARE * len(texts)))
    place = np.full(BUCKETS, -1, dtype=np.int32)
    place[known] = np.arange(len(known))
    rows = [(place[b][place[b] >= 0], v[place[b] >= 0]) for b, v in rows]
    # A text that says nothing known is not toxic.
    silent = -(-len(rows) // 10)
    rows += [(np.zeros(0, np.int32), np.zeros(0, np.float32))] * silent
    y = np.concatenate([y, np.zeros(silent, dtype=y.dtype)])
    vectors, softmax, bias = fit_vectors(rows, y, len(known), epochs, rate, seed)
    seen = y.mean()
    shift = np.log(prior / (1 - prior)) - np.log(seen / (1 - seen))
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[known] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return ToxicityModel(weights, float(bias[1] - bias[0] + shift))


def fit_vectors(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, grams: int, epochs: int,
                rate: float, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-gram vectors, softmax weights and bias; each row has n-grams and their shares."""
    rng = np.random.default_rng(seed)
    params = [rng.normal(0, 0.01, (grams, DIMENSIONS)), rng.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)]
    batch = max(16, min(256, len(rows) // 16))
    moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in params], 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for k in range(0, len(order), batch):
            chosen = order[k:k + batch]
            vectors, softmax, bias = params
            ids = np.concatenate([rows[i][0] for i in chosen])
            shares = np.concatenate([rows[i][1] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(rows[i][0]) for i in chosen])
            means = np.stack([np.bincount(owner, shares * vectors[ids, d], len(chosen))
                              for d in range(DIMENSIONS)], axis=1)
            logits = means @ softmax + bias
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(chosen)), y[chosen]] -= 1
            wrong /= len(chosen)
            back = wrong @ softmax.T
            slopes = [np.stack([np.bincount(ids, shares * back[owner, d], grams)
                                for d in range(DIMENSIONS)], axis=1), means.T @ wrong, wrong.sum(axis=0)]
            step += 1
            for p, slope, (m, v) in zip(params, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + FLOOR)
    return params


def fit_from_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    label: str = "toxic") -> ToxicityModel:
    """Fit on at most ``EXAMPLES`` labelled documents of each class, chosen by a hash.

    A key with several labels counts as toxic if one of them says so; labels without a
    document, and null keys, texts or labels, are ignored.
    """
    known = labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(
        F.col(key).alias("_key")).agg(F.max(F.col(label).cast("int")).alias("_toxic")).cache()
    counts = {r[0]: r[1] for r in known.groupBy("_toxic").count().collect()}
    chosen = [known.where(F.col("_toxic") == c).orderBy(F.xxhash64("_key"), "_key").limit(EXAMPLES)
              for c in (0, 1)]
    rows = (docs.where(F.length(text) <= EXAMPLE_CHARS).select(F.col(key).alias("_key"), text)
            .join(F.broadcast(chosen[0].union(chosen[1])), "_key")
            .select("_key", F.col(text).alias("_text"), "_toxic").toPandas().sort_values(["_key", "_text"]))
    known.unpersist()
    return fit(rows["_text"].tolist(), rows["_toxic"].tolist(),
               counts.get(1, 0) / max(sum(counts.values()), 1))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score of a text column; a null text is empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        release_encoders()
        for texts in text_batches(batches):
            yield pd.Series(model.score(texts.fillna("").tolist()))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row.

    Whole texts are scored; null texts count as empty, which scores low; existing columns of
    the two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, toxicity_score(F.col(text), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
