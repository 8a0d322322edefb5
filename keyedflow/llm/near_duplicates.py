"""Near duplicates: SimHash fingerprints within a few bits of each other, linked into groups.

Equal fingerprints are merged first. The rest is a search for all pairs within ``distance`` bits,
done with vantage-point trees. A tree parts fingerprints by their Hamming distance to a vantage
point: near ones left, far ones right. By the triangle inequality, the neighbours of a fingerprint
within radius r can only be on the other side if its own distance is within r of the border, so
only then is it sent to both sides. The leaves are the shards of the search.

Distances of random 64-bit fingerprints crowd around 32, where a radius of 3 reaches over most
borders. Each tree therefore looks at one half of the bits: if two fingerprints differ in 3 bits,
one of their halves differs in at most 1. With a tree for either half and a radius of 1, no pair is
lost and few borders are crossed. Each pair found is checked on all 64 bits.

The trees that deal out the fingerprints stay small however many there are. A leaf that holds more than can be
compared at once is parted further inside its task, by a tree grown from the leaf's own fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.components import components
from keyedflow.session import new_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Fingerprints sampled to place vantage points and borders; all fingerprints are searched.
SAMPLE = 50_000
# Fingerprints compared with each other in one go, at most about.
BLOCK = 2_000
# Fingerprints of a leaf that one task reads, at most about, on either side of the comparison.
TASK_BLOCK = 200_000


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included; 0 without a word.

    ASCII letters count as lower-case, and only ASCII white space parts words. A text of fewer words
    than a shingle is one shingle.
    """
    split = text.encode("utf-8", "replace").lower().split()
    if not split:
        return 0
    shingles = zip(*(split[i:] for i in range(words)), strict=False) if len(split) >= words else [split]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 65_536):
        part = hashes[start : start + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column: the fingerprint of each whole text as a signed 64-bit number; null counts as empty."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprint(F.coalesce(text, F.lit("")))


def _half(fingerprints: np.ndarray, half: int) -> np.ndarray:
    return (fingerprints.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32)


@dataclass
class VantagePointTree:
    """A tree over one half of the bits. A child below 0 is leaf ``-1 - child``."""

    vantage: np.ndarray
    border: np.ndarray
    near: np.ndarray
    far: np.ndarray
    leaves: int

    def shards(self, points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Arrays ``point, leaf, home``: each point's own leaf and all others within ``radius`` of it."""
        found = []
        stack = [(0 if len(self.vantage) else -1, np.arange(len(points)), np.ones(len(points), dtype=bool))]
        while stack:
            node, index, home = stack.pop()
            if not len(index):
                continue
            if node < 0:
                found.append((index, np.full(len(index), -1 - node), home))
                continue
            away = np.bitwise_count(points[index] ^ self.vantage[node]).astype(np.int64)
            inside = away <= self.border[node]
            near, far = away - radius <= self.border[node], away + radius > self.border[node]
            stack.append((int(self.near[node]), index[near], (home & inside)[near]))
            stack.append((int(self.far[node]), index[far], (home & ~inside)[far]))
        if not found:
            return np.array([], dtype=int), np.array([], dtype=int), np.array([], dtype=bool)
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def grow_tree(sample: np.ndarray, leaf_size: int, seed: int = 0) -> VantagePointTree:
    """Halves the sample at the median distance to a vantage point until leaves are small enough.

    Of a few random points, the one that spreads the distances most becomes the vantage point. A
    set that no distance can part stays one leaf.
    """
    draw = np.random.default_rng(seed)
    nodes: list[list[int]] = []
    leaves = 0
    stack = [(sample, -1, 0)]
    while stack:
        points, parent, side = stack.pop()
        child, parts = -1 - leaves, None
        if len(points) > leaf_size:
            tried = points[draw.integers(len(points), size=8)]
            away = np.bitwise_count(tried[:, None] ^ points[None, :])
            best = int(away.std(axis=1).argmax())
            border = int(np.median(away[best]))
            inside = away[best] <= border
            if inside.all():
                border, inside = border - 1, away[best] < border
            if inside.any() and not inside.all():
                child, parts = len(nodes), (points[inside], points[~inside])
                nodes.append([int(tried[best]), border, 0, 0])
        if parent >= 0:
            nodes[parent][2 + side] = child
        if parts is None:
            leaves += 1
        else:
            stack.extend(((parts[1], child, 1), (parts[0], child, 0)))
    table = np.array(nodes, dtype=np.int64).reshape(-1, 4)
    return VantagePointTree(table[:, 0].astype(np.uint32), table[:, 1], table[:, 2], table[:, 3], leaves)


def _stars(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that join what the links ``left, right`` join: from each value to its group's smallest."""
    nodes, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = place[: len(left)], place[len(left) :]
    label = np.arange(len(nodes))
    while len(a):
        smallest = label.copy()
        np.minimum.at(smallest, a, label[b])
        np.minimum.at(smallest, b, label[a])
        smallest = smallest[smallest]
        if (smallest == label).all():
            break
        label = smallest
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def _parted(
    home: np.ndarray, others: np.ndarray, half: int, radius: int, block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``home`` and ``others`` that together hold every pair within ``radius`` on one half of the bits."""
    draw = np.random.default_rng(half)
    stack = [(home, others)]
    while stack:
        mine, theirs = stack.pop()
        if len(mine) * len(theirs) > block * block:
            points = _half(mine, half)
            tried = points[draw.integers(len(points), size=8)]
            spread = np.bitwise_count(tried[:, None] ^ points[None, :block]).std(axis=1)
            vantage = tried[int(spread.argmax())]
            away = np.bitwise_count(points ^ vantage).astype(np.int64)
            border = int(np.median(away))
            border -= bool((away <= border).all())
            inside = away <= border
            # a cluster that hardly parts is compared as it is
            if len(mine) <= 16 * min(inside.sum(), (~inside).sum()):
                reach = np.bitwise_count(_half(theirs, half) ^ vantage).astype(np.int64)
                stack.append((mine[inside], theirs[reach - radius <= border]))
                stack.append((mine[~inside], theirs[reach + radius > border]))
                continue
        for i in range(0, len(mine), block):
            for j in range(0, len(theirs), block):
                yield mine[i : i + block], theirs[j : j + block]


def _linked(
    home: np.ndarray, others: np.ndarray, distance: int, half: int = 0, block: int = BLOCK
) -> pd.DataFrame:
    """Links that join the home fingerprints to all others within ``distance`` that one half of the bits can show.

    A group of n fingerprints that are linked here gives n - 1 rows, one from each to the smallest.
    """
    a = b = np.array([], dtype=np.int64)
    found, waiting = [], 0
    for mine, theirs in _parted(home, others, half, distance // 2, block):
        close = np.bitwise_count(mine.view(np.uint64)[:, None] ^ theirs.view(np.uint64)[None, :]) <= distance
        left, right = np.nonzero(close)
        apart = mine[left] != theirs[right]
        found.append(_stars(mine[left[apart]], theirs[right[apart]]))
        waiting += len(found[-1][0])
        # only once the links have doubled, so that all regrouping together stays linear
        if waiting > len(a) + block:
            a, b = _stars(*(np.concatenate(side) for side in zip((a, b), *found, strict=True)))
            found, waiting = [], 0
    a, b = _stars(*(np.concatenate(side) for side in zip((a, b), *found, strict=True)))
    return pd.DataFrame({"a": a, "b": b})


def fingerprint_links(
    fingerprints: DataFrame, distance: int = MAX_DISTANCE, block: int = BLOCK, task_block: int = TASK_BLOCK
) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that connect all within ``distance`` bits.

    ``fingerprints`` has one column of distinct numbers. Leaves of more than ``task_block`` are dealt out in
    blocks, each pair of blocks to a task of its own, so a dense cluster never meets in one task.
    """
    column = fingerprints.columns[0]
    total = fingerprints.count()
    drawn = fingerprints.orderBy(F.xxhash64(column), column).limit(SAMPLE).toPandas()[column].to_numpy(dtype=np.int64)
    radius = distance // 2
    trees = []
    for half in (0, 1):
        points = _half(drawn, half)
        tree = grow_tree(points, max(16, block * len(drawn) // max(total, 1)), seed=half)
        _, leaf, home = tree.shards(points, radius)
        share = total / max(len(drawn), 1) / task_block
        blocks = [
            np.maximum(1, np.ceil(np.bincount(leaf[kind], minlength=tree.leaves) * share)).astype(np.int64)
            for kind in (home, np.ones(len(home), dtype=bool))
        ]
        trees.append((tree, *blocks))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sends each fingerprint to the block pairs of its own leaf and of those it may have neighbours in."""
        for batch in batches:
            whole = batch.iloc[:, 0].to_numpy(dtype=np.int64)
            salt = (whole.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            for half, (tree, home_blocks, all_blocks) in enumerate(trees):
                point, leaf, home = tree.shards(_half(whole, half), radius)
                for role, rows, own, other in (
                    (True, home, home_blocks, all_blocks),
                    (False, np.ones(len(home), dtype=bool), all_blocks, home_blocks),
                ):
                    p, leaf_of = point[rows], leaf[rows]
                    copies = other[leaf_of]
                    p, leaf_of = np.repeat(p, copies), np.repeat(leaf_of, copies)
                    counter = np.arange(len(p)) - np.repeat(np.cumsum(copies) - copies, copies)
                    mine = salt[p] % own[leaf_of]
                    i, j = (mine, counter) if role else (counter, mine)
                    yield pd.DataFrame(
                        {"half": half, "leaf": leaf_of, "i": i, "j": j, "home": role, "fingerprint": whole[p]}
                    )

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        home = cell["home"].to_numpy()
        values = cell["fingerprint"].to_numpy(dtype=np.int64)
        return _linked(values[home], values[~home], distance, int(cell["half"].iloc[0]), block)

    dealt = fingerprints.mapInPandas(deal, "half int, leaf long, i long, j long, home boolean, fingerprint long")
    return dealt.groupBy("half", "leaf", "i", "j").applyInPandas(link, "a long, b long").distinct()


def _with_roots(spark: SparkSession, distinct: DataFrame, distance: int) -> DataFrame:
    """``distinct``, a row per fingerprint, with the ``root`` that all fingerprints of a group share."""
    group = components(spark, fingerprint_links(distinct.select("fingerprint"), distance))
    linked = distinct.join(group.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return linked.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    spark: SparkSession, docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest document id that can be reached over links of ``distance`` bits
    or fewer, the document's own included. Texts without a word, null ones too, share the
    fingerprint 0. A repeated row gives a row again; a null id never names a group that has another.
    """
    path = new_path(spark, "fingerprints")
    docs.select("doc_id", simhash_column(F.col("text"), words).alias("fingerprint")).write.parquet(path)
    stored = spark.read.parquet(path)
    distinct = stored.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = _with_roots(spark, distinct, distance)
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = linked.join(smallest, "root").select("fingerprint", "component_id")
    return stored.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    Rows are told apart by a number written with them, so ids may be repeated or missing; a row without
    an id is only kept if its whole group has none.
    """
    path = new_path(spark, "fingerprinted-documents")
    numbered = docs.select(F.struct("*").alias("doc"), simhash_column(F.col("text")).alias("fingerprint"))
    numbered.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), "row")
    distinct = stored.groupBy("fingerprint").agg(F.min(place).alias("first"))
    chosen = _with_roots(spark, distinct, MAX_DISTANCE).groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    return stored.join(chosen, "row", "left_semi").select("doc.*")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
