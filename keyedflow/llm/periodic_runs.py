"""Stretches of words that repeat with a fixed period, found in near-linear time by convolution.

A run with period q repeats at least three times. For the block sizes 8, 16, 32, ... it therefore holds a
whole block that occurs again q words later, where q is at most twice the block size. Each block is
compared with every place of the window after it at once: the sum of squared differences between word
numbers is a convolution, taken exactly with a number-theoretic transform, and is zero where all words
match. The distances found are seeds, which are compared word by word and extended both ways.

Texts are laid in a row with a word of its own between them, so that many share each numpy call.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A run has at least so many words, and so many times its period.
MIN_WORDS = 24
MIN_REPEATS = 3
# The smallest block. A run of MIN_WORDS words holds a whole one and its next occurrence.
BLOCK = 8

# A prime with roots of unity for lengths up to 2**27, and a generator of its units.
PRIME = 15 * 2**27 + 1
GENERATOR = 31
# Numbers transformed in one go, about.
SLAB = 1 << 18
# Characters of texts that are searched together, about; a longer text is searched alone.
GROUP_CHARS = 2_000_000


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


def _less_prime(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for ``x`` below twice the prime; a negative number wraps round to a huge one."""
    return np.minimum(x, x - np.uint64(PRIME))


def _roots(n: int, inverse: bool) -> np.ndarray:
    """The first n / 2 powers of an n-th root of unity."""
    root = pow(GENERATOR, (PRIME - 1) // n, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < n // 2:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    n = rows.shape[1]
    roots, half = _roots(n, inverse=False), n // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([_less_prime(a + b), _reduced((a + np.uint64(PRIME) - b) * roots[:: n // 2 // half])], axis=2)
        half //= 2
    return rows.reshape(-1, n)


def _back(rows: np.ndarray) -> np.ndarray:
    """Undoes :func:`_transform`."""
    n = rows.shape[1]
    roots, half = _roots(n, inverse=True), 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], _reduced(pairs[:, :, 1] * roots[:: n // 2 // half])
        rows = np.stack([_less_prime(a + b), _less_prime(a + np.uint64(PRIME) - b)], axis=2)
        half *= 2
    return _reduced(rows.reshape(-1, n) * np.uint64(pow(n, -1, PRIME)))


def occurrences(words: np.ndarray, starts: np.ndarray, block: int, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks occur again ``shift`` to ``shift + block - 1`` words later: their starts and the distances.

    ``words`` reach two blocks beyond the last window. The sums are exact modulo the prime: every
    occurrence is found, and a few others may be if the numbers are large.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    size = 2 * block
    for first in range(0, len(starts), max(1, SLAB // size)):
        begin = starts[first : first + max(1, SLAB // size), None]
        own = words[begin + np.arange(block)]
        window = words[begin + shift + np.arange(size)]
        # the product of the transforms turns one factor round, so the block goes in backwards
        turned = np.zeros((len(begin), size), np.uint64)
        turned[:, 0], turned[:, block + 1 :] = own[:, 0], own[:, :0:-1]
        product = _back(_reduced(_transform(turned) * _transform(window)))[:, :block]
        squares = np.cumsum(_reduced(window * window), axis=1)
        squares = np.concatenate([np.zeros((len(begin), 1), np.uint64), squares], axis=1)
        sums = _reduced(own * own).sum(axis=1)[:, None] + squares[:, block:size] - squares[:, :block]
        row, offset = np.nonzero(_reduced(sums) == _reduced(product + product))
        found.append((begin[row, 0], offset + shift))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _equal_until(words: np.ndarray, at: int, distance: int) -> int:
    """The first place from ``at`` on whose word differs from the one ``distance`` later."""
    width = 64
    while True:
        later = words[at + distance : at + distance + width]
        differs = np.flatnonzero(words[at : at + len(later)] != later)
        if len(differs):
            return at + int(differs[0])
        at += len(later)
        if len(later) < width:
            return at
        width *= 2


def _equal_since(words: np.ndarray, at: int, distance: int) -> int:
    """The first place of the stretch before ``at`` whose words equal those ``distance`` later."""
    width = 64
    while at:
        low = max(0, at - width)
        differs = np.flatnonzero(words[low:at] != words[low + distance : at + distance])
        if len(differs):
            return low + int(differs[-1]) + 1
        at = low
        width *= 2
    return 0


def _next_same(words: np.ndarray) -> np.ndarray:
    """How many words later each word comes again; more than there are for the last time."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    distance = np.full(len(words), len(words), np.int64)
    distance[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return distance


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in ``words``, by start and period.

    ``text`` numbers the text of each word. Words are whole numbers from 0 on, and each text ends with a
    number that occurs nowhere else.
    """
    runs: list[tuple[int, int, int]] = []
    size = np.bincount(text)[text] - 1
    longest = int(size.max(initial=0))
    again = _next_same(words)
    # for each word, the end of the runs with short periods that hold it
    covered, marked = np.zeros(len(words), np.int64), 0

    def mark(block: int) -> None:
        nonlocal marked
        while marked < len(runs) and runs[marked][2] <= block:
            start, length, _ = runs[marked]
            covered[start : start + length] = np.maximum(covered[start : start + length], start + length)
            marked += 1

    block, shift = BLOCK, 0
    while max(MIN_WORDS, MIN_REPEATS * shift) <= longest:
        mark(block)
        starts = np.arange(0, len(words), block)
        starts = starts[size[starts] >= max(MIN_WORDS, MIN_REPEATS * shift)]
        # Only blocks can start a new run whose words all come again in time, and whose window no run covers.
        starts = starts[np.maximum.reduceat(again, np.arange(0, len(words), block))[starts // block] < shift + block]
        starts = starts[covered[starts] < starts + shift + 2 * block - 1]
        padded = np.concatenate([words, np.full(shift + 2 * block, words.max() + 1)]).astype(np.uint64)
        at, distance = occurrences(padded, starts, block, shift)
        last = at + block + distance - 1
        inside = (distance > 0) & (last < len(words))
        inside[inside] = text[at[inside]] == text[last[inside]]
        at, distance = at[inside], distance[inside]
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        for period in np.unique(distance).tolist():
            # inside a run with a short period, all other periods are multiples of it
            mark(block)
            seeds = at[np.searchsorted(distance, period) : np.searchsorted(distance, period, side="right")]
            seeds = seeds[covered[seeds] < seeds + block + period]
            i = 0
            while i < len(seeds):
                end = _equal_until(words, int(seeds[i]), period)
                if end >= seeds[i] + block:
                    start = _equal_since(words, int(seeds[i]), period)
                    if end + period - start >= max(MIN_WORDS, MIN_REPEATS * period):
                        runs.append((start, end + period - start, period))
                i = max(i + 1, int(np.searchsorted(seeds, end)))
        block, shift = (block, block) if not shift else (2 * block, 2 * block)
    return np.array(sorted((s, q, n) for s, n, q in runs), np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _searched(texts: list[str]) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    """Number of words, runs, and the text without repeats, of each text."""
    split = [t.encode("utf-8", "replace").split() for t in texts]
    size = np.fromiter(map(len, split), np.int64, len(split))
    coded = pa.array([w for words in split for w in words], pa.large_binary()).dictionary_encode()
    # one number after each text that no word has
    ends = np.cumsum(size + 1)
    numbers = np.empty(int(ends[-1]), np.int64)
    between = np.zeros(len(numbers), bool)
    between[ends - 1] = True
    numbers[~between] = coded.indices.to_numpy(zero_copy_only=False)
    numbers[between] = len(coded.dictionary) + np.arange(len(ends))
    runs = find_runs(numbers, np.repeat(np.arange(len(size)), size + 1))
    begin = ends - size - 1
    place = np.searchsorted(runs[:, 0], np.append(begin, ends[-1]))
    for i, words in enumerate(split):
        own = runs[place[i] : place[i + 1]] - [begin[i], 0, 0]
        keep = np.ones(len(words), bool)
        for start, length, period in own.tolist():
            keep[start + period : start + length] = False
        kept = words if keep.all() else [w for w, k in zip(words, keep.tolist(), strict=True) if k]
        yield len(words), [tuple(r) for r in own.tolist()], b" ".join(kept).decode("utf-8")


def with_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs``.

    Words are parted by ASCII white space. ``runs`` holds ``start, length, period`` in words, by start and
    period. ``collapsed`` is the text with one space between words, without all but the first period of
    each run. A null or empty text has no words, no runs and an empty collapsed text. Repeated rows give
    repeated results; other columns are left out. No shuffle.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = batch["text"].str.len().cumsum() // GROUP_CHARS
            for _, part in batch.groupby(size.to_numpy(), sort=False):
                n_words, runs, collapsed = zip(*_searched(part["text"].tolist()), strict=True)
                named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "n_words": n_words, "runs": named, "collapsed": collapsed})

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(search, found)


def run_digests(found: DataFrame) -> DataFrame:
    """The run with the most repeats of each row of :func:`with_runs`, and digests of all runs and the collapsed text.

    Repeats are compared exactly; of equal ones the first run counts, then the one with the shortest period.
    """
    # a/b > c/d for whole numbers, without rounding
    better = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    best = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda b, r: F.when(better(b, r), r).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
