"""Quality classifier: histogram gradient-boosted trees over statistics of a document's text.

The trees are trained on a bounded sample of labelled documents, gathered in one small frame, and
flattened into three arrays. Scoring walks all trees for a whole batch of documents at once with
numpy indexing, in the tasks that read the documents, so it needs no shuffle.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.labelled import held_out, labelled_sample

# At most this many labelled documents are used to fit the trees.
MAX_TRAINING_ROWS = 20_000
# Documents scored below this chance of being good are rejected.
GOOD_FROM = 0.3

_PUNCTUATION = [ord(c) for c in ".,;:!?'\"()-"]
_SYMBOLS = [ord(c) for c in "#*$%&|<>{}[]\\/=+_~^@`"]
_SPACED = re.compile(r"\s\S\s")


def document_statistics(text: str) -> list[float]:
    """Shares of character classes, and measures of word length, repetition and line length."""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size = max(int(counts.sum()), 1)
    letters = int(counts[65:91].sum() + counts[97:123].sum() + counts[128:].sum())
    words = text.split()
    n = max(len(words), 1)
    repeats = sum(map(operator.eq, words, words[1:]))
    lines = text.split("\n")
    return [
        np.log1p(size),
        letters / size,
        counts[65:91].sum() / max(letters, 1),
        counts[48:58].sum() / size,
        counts[_PUNCTUATION].sum() / n,
        counts[ord("!")] / n,
        counts[_SYMBOLS].sum() / n,
        counts[ord("|")] / n,
        counts[128:].sum() / size,
        size / n,
        len(set(words)) / n,
        len(set(words)) / n**0.8,
        repeats / n,
        len(_SPACED.findall(text)) / n,
        len(lines) / n,
        1 - len(set(lines)) / len(lines),
    ]


@dataclass
class TreeEnsemble:
    """Complete binary trees in arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``feature`` and ``threshold`` have a row per tree and a column per inner node; ``leaf`` has a
    column per leaf. ``base`` is the score, in log odds, before any tree.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.feature))[None, :]
        rows = np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.feature)), dtype=np.int64)
        inner = self.feature.shape[1]
        for _ in range(int(np.log2(inner + 1))):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return self.base + self.leaf[trees, node - inner].sum(axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -40, 40)))


def train_trees(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    smoothing: float = 2.0,
) -> TreeEnsemble:
    """Fits boosted trees to labels of 0 and 1 by the logistic loss, one histogram per node.

    Features are cut into at most ``bins`` quantile bins. Each level adds up gradients per node,
    feature and bin, and takes the cut with the largest gain. Without both labels in ``y`` the trees
    stay empty and every score is the smoothed share of ones.
    """
    rows, width = x.shape
    inner = 2**depth - 1
    feature = np.zeros((trees, inner), dtype=np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    share = (y.sum() + 1) / (rows + 2)
    model = TreeEnsemble(feature, threshold, leaf, float(np.log(share / (1 - share))))
    if len(np.unique(y)) < 2:
        return model
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)])
    flat = binned + np.arange(width) * bins
    odds = np.full(rows, model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-odds))
        gradient, weight = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(rows, dtype=np.int64)
        for level in range(depth):
            nodes = 2**level
            place = ((node - nodes + 1)[:, None] * (width * bins) + flat).ravel()
            shape = (nodes, width, bins)
            g = np.bincount(place, np.repeat(gradient, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            h = np.bincount(place, np.repeat(weight, width), nodes * width * bins).reshape(shape).cumsum(axis=2)
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + smoothing) + (g_all - g) ** 2 / (h_all - h + smoothing) - g_all**2 / (h_all + smoothing)
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for i, (j, cut) in enumerate(zip(*divmod(best, bins), strict=True)):
                if gain[i, j, cut] > 1e-6 and cut < len(edges[j]):
                    feature[t, nodes - 1 + i] = j
                    threshold[t, nodes - 1 + i] = edges[j][cut]
            node = 2 * node + 1 + (x[np.arange(rows), feature[t, node]] > threshold[t, node])
        place = node - inner
        g, h = np.bincount(place, gradient, inner + 1), np.bincount(place, weight, inner + 1)
        leaf[t] = rate * g / (h + smoothing)
        odds += leaf[t, place]
    return model


def statistics_column(text: Column) -> Column:
    """Column: ``document_statistics`` of each whole text, a null one counting as empty."""

    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return pd.Series([document_statistics(t) for t in texts])

    return statistics(F.coalesce(text, F.lit("")))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> TreeEnsemble:
    """Trees fitted to ``labels`` (doc_id, quality) of documents that are not held out.

    Null labels and labels without a document are left out. With no labelled document at all, every
    score is one half.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    rows = sample.select(statistics_column(F.col("text")).alias("x"), "label").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(document_statistics("")))
    return train_trees(x, rows["label"].to_numpy(dtype=float))


def quality_score(text: Column, model: TreeEnsemble) -> Column:
    """Column: the chance, 0 to 1, that a text is good; null and empty texts get a score too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([document_statistics(t) for t in texts], dtype=float)
            yield pd.Series(model.score(x) if len(x) else [], dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def keep_good(docs: DataFrame, model: TreeEnsemble, least: float = GOOD_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns unchanged."""
    return docs.filter(quality_score(F.col("text"), model) >= least)


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labels of those not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
