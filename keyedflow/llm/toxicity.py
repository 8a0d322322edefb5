"""Toxicity: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

Each text becomes the set of hashed single words, word beginnings, word pairs and pairs with one or
two words between them. FTRL-proximal gives each hashed feature its own learning rate, and its L1 penalty
keeps the weight of a feature at zero until the evidence outgrows it. The few weights that are not
zero are what scoring tasks receive.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.labelled import held_out, labelled_sample

# At most this many labelled documents are used for training.
MAX_TRAINING_ROWS = 12_000
# Features are hashed to this many bits.
HASH_BITS = 22

# The first bytes of a word stand for all its inflected forms.
STEM_BYTES = 4

# Letters A-Z become lower-case, other ASCII characters but digits become spaces.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)
# Odd factors that tell a pair of words from the same pair at another distance.
_PAIR_FACTORS = ((1, 0x9E3779B1), (2, 0x85EBCA77), (3, 0xC2B2AE3D))


def hashed_features(text: str, bits: int = HASH_BITS) -> np.ndarray:
    """Feature numbers of all words, word beginnings and word pairs of a text, repeats included."""
    words = text.encode("utf-8", "replace").translate(_FOLD).split()
    one = np.fromiter(map(zlib.crc32, words), dtype=np.uint64, count=len(words))
    stems = np.fromiter((zlib.crc32(w[:STEM_BYTES]) for w in words), dtype=np.uint64, count=len(words))
    parts = [one * np.uint64(0x27D4EB2F), stems * np.uint64(0xD3A2646D)]
    for gap, factor in _PAIR_FACTORS:
        if len(one) > gap:
            parts.append((one[:-gap] * np.uint64(factor) + one[gap:]) * np.uint64(0x165667B1))
    mixed = np.concatenate(parts)
    return ((mixed ^ (mixed >> np.uint64(29))) & np.uint64((1 << bits) - 1)).astype(np.int64)


@dataclass
class SparseWeights:
    """The weights that are not zero: feature numbers in ascending order, their values, the bias."""

    index: np.ndarray
    value: np.ndarray
    bias: float
    bits: int = HASH_BITS

    def score(self, texts: list[str]) -> np.ndarray:
        """The chance, 0 to 1, that each text is toxic. A feature counts once however often it occurs."""
        dense = np.zeros(1 << self.bits, dtype=np.float32)
        dense[self.index] = self.value
        odds = np.empty(len(texts))
        for i, text in enumerate(texts):
            features = hashed_features(text, self.bits)
            weighted = np.unique(features[dense[features] != 0])
            odds[i] = self.bias + dense[weighted].sum(dtype=np.float64)
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def train_ftrl(
    rows: list[np.ndarray],
    labels: np.ndarray,
    epochs: int = 5,
    alpha: float = 4.0,
    beta: float = 1.0,
    l1: float = 8.0,
    l2: float = 0.1,
    bits: int = HASH_BITS,
) -> SparseWeights:
    """One pass per epoch over sets of feature numbers, in an order drawn with a fixed seed.

    ``z`` and ``n`` hold each feature's adjusted gradient sum and squared gradient sum; a weight
    follows from them in closed form and is zero while ``|z| <= l1``.
    """
    z, n = np.zeros(1 << bits), np.zeros(1 << bits)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    bias_n = 1.0
    order = np.random.default_rng(0)

    def weights(zi: np.ndarray, ni: np.ndarray) -> np.ndarray:
        return -np.sign(zi) * np.maximum(np.abs(zi) - l1, 0) / ((beta + np.sqrt(ni)) / alpha + l2)

    for _ in range(epochs):
        for r in order.permutation(len(rows)):
            features = rows[r]
            zi, ni = z[features], n[features]
            w = weights(zi, ni)
            error = 1 / (1 + np.exp(-np.clip(bias + w.sum(), -40, 40))) - labels[r]
            z[features] = zi + error - (np.sqrt(ni + error**2) - np.sqrt(ni)) / alpha * w
            n[features] = ni + error**2
            bias_n += error**2
            bias -= alpha / np.sqrt(bias_n) * error
    index = np.flatnonzero(np.abs(z) > l1)
    return SparseWeights(index, weights(z[index], n[index]).astype(np.float32), bias, bits)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> SparseWeights:
    """Weights fitted to ``labels`` (doc_id, toxic) of documents that are not held out.

    Null labels and labels without a document are left out. With no labelled document at all, every
    score is one half.
    """

    @F.pandas_udf("binary")
    def feature_set(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(hashed_features(t)).astype("<i4").tobytes() for t in texts])

    sample = labelled_sample(docs, labels, "toxic", max_rows)
    rows = sample.select(feature_set(F.coalesce("text", F.lit(""))).alias("features"), "label").toPandas()
    features = [np.frombuffer(f, "<i4") for f in rows["features"]]
    return train_ftrl(features, rows["label"].to_numpy(dtype=float))


def toxicity_score(text: Column, model: SparseWeights) -> Column:
    """Column: the chance, 0 to 1, that a text is toxic; null and empty texts get the bias alone."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.score(texts.tolist()), dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def toxicity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
