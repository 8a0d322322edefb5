"""Packing: documents laid end to end in as few sequences of a fixed length as best-fit finds.

Best-fit needs to know how many pieces there are of each length, not which ones. The plan is made
on the length histogram, which has at most one row per token of a sequence however large the
corpus is. Every piece then takes a planned slot: its rank among the pieces of its length finds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.tokenizing import shared_encoder, tokenizer_path
from keyedflow.session import new_path

SEQUENCE_TOKENS = 2048


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: all full but the first, which takes what is left over."""
    first = tokens % capacity
    return [first] * bool(first) + [capacity] * (tokens // capacity)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, cut only where they exceed ``capacity``.

    Returns ``doc_id, piece, start, length, ids``: the number of the piece in its document, the
    document's ids before it, and its ids as little-endian 32-bit numbers. A null or empty text
    gives one piece with the end id alone; a repeated row gives its pieces again.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.value.encode(batch["text"]), strict=True):
                ids, start = ids + end, 0
                for piece, length in enumerate(cut_lengths(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length, ids[4 * start : 4 * (start + length)]))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


@dataclass
class PackingPlan:
    """Runs of planned slots. Run ``i`` holds the pieces of ``length[i]`` from ``rank[i]`` on.

    They go to the sequences from ``sequence[i]`` on, one each, at ``offset[i]``. Runs are in the
    order of length and rank.
    """

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def slots(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks."""
        first = np.searchsorted(self.length, length, side="left")
        last = np.searchsorted(self.length, length, side="right")
        while (wide := last - first > 1).any():
            middle = (first + last) // 2
            later = wide & (self.rank[np.minimum(middle, len(self.rank) - 1)] <= rank)
            first, last = np.where(later, middle, first), np.where(wide & ~later, middle, last)
        return self.sequence[first] + rank - self.rank[first], self.offset[first]


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> PackingPlan:
    """Best-fit-decreasing over counts: ``histogram`` maps a length to its number of pieces.

    Sequences with the same free space are handled together, so the work depends on the number of
    lengths, not of pieces. The fullest sequences that still have room are filled first.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # free space: runs of sequences (first, how many)
    runs: list[tuple[int, int, int, int]] = []
    opened = 0
    for length in sorted((k for k, n in histogram.items() if n), reverse=True):
        placed, wanted = 0, histogram[length]

        def fill(first: int, count: int, space: int) -> tuple[int, int]:
            """Fills up to ``count`` sequences with as many pieces as fit; returns pieces and sequences used."""
            each = space // length
            left = wanted - placed
            full = min(count, left // each)
            done = 0
            for k in range(each if full else 0):
                runs.append((length, placed + done, first, capacity - space + k * length))
                done += full
            if full:
                free.setdefault(space - each * length, []).append((first, full))
            rest = left - done if full < count else 0
            for k in range(rest):
                runs.append((length, placed + done + k, first + full, capacity - space + k * length))
            if rest:
                free.setdefault(space - rest * length, []).append((first + full, 1))
            return done + rest, full + bool(rest)

        for space in sorted(s for s in free if s >= length):
            groups = free.pop(space)
            while groups and placed < wanted:
                first, count = groups.pop()
                pieces, used = fill(first, count, space)
                placed += pieces
                if used < count:
                    groups.append((first + used, count - used))
            if groups:
                free.setdefault(space, []).extend(groups)
            if placed == wanted:
                break
        if placed < wanted:
            new = -(-(wanted - placed) // (capacity // length))
            fill(opened, new, capacity)
            opened += new
    table = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4)
    return PackingPlan(*table.T, opened)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there, gapless from 0.

    ``pieces`` has a ``length`` from 1 to ``capacity`` in each row; its other columns pass through,
    except ``sequence_id`` and ``offset``, which are replaced. The pieces are written once to the
    shared folder, since their ranks must not change when a task runs again.
    """
    others = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    path = new_path(spark, "pieces")
    pieces.select(
        F.struct(*others).alias("item"), F.col("length").alias("size"), F.monotonically_increasing_id().alias("row")
    ).write.parquet(path)
    # the upper bits of a row's number tell the task that wrote it
    stored = spark.read.parquet(path).withColumn("part", F.shiftright("row", 33))
    counts = stored.groupBy("part", "size").agg(F.count("*").alias("n"))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    plan = plan_packing(histogram, capacity)

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part", "size").orderBy("row")) - 1
    ranked = stored.withColumn("within", within).join(before, ["part", "size"])

    @F.pandas_udf("sequence_id long, offset long")
    def slot(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.slots(size.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    placed = ranked.select("item", slot(F.col("size"), F.col("before") + F.col("within")).alias("slot"))
    return placed.select("item.*", "slot.sequence_id", "slot.offset")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id, ids``, with the ids of all pieces in their places.

    ``packed`` is what :func:`pack` returns for pieces with ``ids``. A group is one sequence.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))

    @F.pandas_udf("binary")
    def joined(ids: pd.Series) -> pd.Series:
        return ids.map(b"".join)

    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select("sequence_id", joined(F.col("parts.ids")).alias("ids"))


def packed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The place of every piece of ``docs`` in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(spark, digests)


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packed_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
