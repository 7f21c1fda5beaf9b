"""Toxicity scores from a linear classifier on character n-grams.

Each n-gram's presence is scaled by its naive Bayes log-count ratio between toxic and clean texts,
and a logistic regression weighs the scaled features. Ratios come from the labelled texts; n-grams
whose shares of toxic and of clean texts could differ by chance are left out, which keeps long texts
from gathering noise. The test of two proportions lets an n-gram in that no clean text holds, even if
only a few toxic ones do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import staged

LENGTHS = (4, 5)
HASH_BITS = 20
MOST_FEATURES = 1024  # n-grams kept by ``fit``, surest first
MOST_ROWS = 20_000
CHUNK_CHARS = 4_000_000


@dataclass(frozen=True)
class Model:
    feature: np.ndarray  # by n-gram hash: the number of its feature, or -1
    weight: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        margin = np.full(len(texts), self.bias)
        rows, found = present(texts, self.feature)
        np.add.at(margin, rows, self.weight[found])
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _grams(texts: list[str]):
    """Chunks of (first text, start of each text, n-gram hashes by starting character)."""
    gap = " " * max(LENGTHS)  # no n-gram holds characters of two texts
    first = 0
    while first < len(texts):
        held, chunk = 0, []
        while first + len(chunk) < len(texts) and (not chunk or held < CHUNK_CHARS):
            chunk.append(gap + texts[first + len(chunk)].lower())
            held += len(chunk[-1])
        codes = np.frombuffer(("".join(chunk) + gap).encode("utf-32-le", "replace"), "<u4")
        starts = np.cumsum([0] + [len(c) for c in chunk[:-1]])
        for n in LENGTHS:
            h = np.full(len(codes) - n + 1, n, np.uint32)
            for i in range(n):
                h = h * np.uint32(0x01000193) + codes[i:len(codes) - n + 1 + i]
            yield first, starts, (h * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)
        first += len(chunk)


def present(texts: list[str], feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text number and feature, each once."""
    pairs = [np.zeros(0, np.int64)]
    for first, starts, hashes in _grams(texts):
        found = feature[hashes]
        at = np.flatnonzero(found >= 0)
        pairs.append((np.searchsorted(starts, at, "right") - 1 + first) * len(feature) + found[at])
    both = np.unique(np.concatenate(pairs))
    return both // len(feature), both % len(feature)


def _gram_counts(batches):
    """By n-gram hash: how many toxic and how many clean texts hold it."""
    every, counts = np.arange(1 << HASH_BITS), np.zeros((2, 1 << HASH_BITS), np.int64)
    for batch in batches:
        for label in (0, 1):
            for text in batch["text"][batch["toxic"] == label]:
                counts[label, present([text], every)[1]] += 1
    at = np.flatnonzero(counts.sum(0))
    yield pd.DataFrame({"gram": at, "clean": counts[0][at], "toxic": counts[1][at]})


def _regression(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent."""
    x1 = np.c_[x, np.ones(len(x), x.dtype)]
    w = ahead = np.zeros(x1.shape[1], x.dtype)
    v = np.ones(x1.shape[1], x.dtype)
    for _ in range(20):  # the largest eigenvalue sets the step
        v = x1.T @ (x1 @ v) / len(x)
        size = np.linalg.norm(v)
        v /= size
    for k in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x1 @ ahead, -30, 30)))
        new = ahead - (x1.T @ (p - y) / len(x) + penalty * ahead) * 3.5 / size
        ahead, w = new + (new - w) * k / (k + 3), new
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = MOST_ROWS, most_features: int = MOST_FEATURES) -> Model:
    """Learn from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    At most about ``most_rows`` labelled documents are used, drawn by a hash of their id. Labels
    other than 0 and 1 are ignored, as are null ids; a document with several labels or rows counts once for
    each pair of them. The ``most_features`` n-grams that tell the labels apart most surely become
    features. Without both labels every text scores close to the only one, or to 0 if there is none.
    """
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, most_rows / max(1, marked.count()))
    marked = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # About ``most_rows`` ids at any size, so they are broadcast and the texts stay where they are.
    rows = staged(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(marked), "doc_id").select(
        "text", "toxic"), "labelled-texts")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    feature = np.full(1 << HASH_BITS, -1, np.int32)
    if not clean or not toxic:
        return Model(feature, np.zeros(1), 30.0 if toxic else -30.0)
    counts = rows.mapInPandas(_gram_counts, "gram long, clean long, toxic long").groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    spread = F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    sure = F.abs(F.try_divide(F.col("toxic") / toxic - F.col("clean") / clean, spread))
    best = counts.select("gram", ratio.alias("ratio"), sure.alias("sure")).where("sure > 4").orderBy(
        F.desc("sure"), "gram").limit(most_features).toPandas()
    feature[best["gram"].to_numpy()] = np.arange(len(best))

    def marks(batches):
        for batch in batches:
            found = [present([t], feature)[1].tolist() for t in batch["text"]]
            yield pd.DataFrame({"found": found, "toxic": batch["toxic"]})

    sample = rows.mapInPandas(marks, "found array<int>, toxic int").toPandas()
    x = np.zeros((len(sample), len(best)), np.float32)
    for i, found in enumerate(sample["found"]):
        x[i, np.asarray(found, np.int64)] = 1
    ratios = best["ratio"].to_numpy(np.float32)
    weight, bias = _regression(x * ratios, sample["toxic"].to_numpy(np.float32))
    return Model(feature, (weight * ratios).astype(float), bias)


def with_score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` plus ``score`` between 0 and 1, from the text alone; a null text scores as an empty one.

    Equal texts have equal scores. Other columns pass through; an input column ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()), dtype="float64")

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))
