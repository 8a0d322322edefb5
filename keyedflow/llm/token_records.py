"""Token ids in length-delimited binary records, with a separate index for shuffled reads.

A shard is a file of records in ascending document order. Each record is framed like this, all
numbers little-endian:

    8 bytes   length of the data
    4 bytes   masked checksum of those 8 bytes
    data      8 bytes document id, then 2 or 4 bytes for each token id
    4 bytes   masked checksum of the data
    1 byte    line feed

A token id takes 2 bytes if the tokenizer has at most 65,536 of them. A checksum is a CRC-32,
rotated right by 15 bits plus a constant, so that data which hold checksums themselves still get
a fresh one. Spark's own file writer commits the shards, so they may go to any file system that
Spark writes to, and a task that runs again leaves no second copy.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.llm.tokenizing import shared_encoder, tokenizer_path
from keyedflow.session import new_path

# Text per shard in bytes. A shard is read as a whole, so it has to fit into a task's memory.
SHARD_TEXT_BYTES = 32 << 20
# Stands for a document without an id.
NO_ID = -(1 << 63)

_HEAD_BYTES = 12


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """One record. ``ids`` has the width that its shard uses."""
    data = struct.pack("<q", doc_id) + ids.tobytes()
    length = len(data).to_bytes(8, "little")
    return b"".join((length, struct.pack("<I", masked_checksum(length)), data, struct.pack("<I", masked_checksum(data)), b"\n"))


def read_frames(shard: bytes, width: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """``offset, size, doc_id, ids`` of each record of a shard; a damaged record raises ``ValueError``."""
    at = 0
    while at < len(shard):
        if at + _HEAD_BYTES > len(shard):
            raise ValueError(f"record at byte {at} is cut short")
        length, check = struct.unpack_from("<QI", shard, at)
        if check != masked_checksum(shard[at : at + 8]):
            raise ValueError(f"record at byte {at} has a damaged length")
        begin, end = at + _HEAD_BYTES, at + _HEAD_BYTES + length
        data = shard[begin:end]
        if end + 5 > len(shard) or struct.unpack_from("<I", shard, end)[0] != masked_checksum(data):
            raise ValueError(f"record at byte {at} has damaged data")
        yield at, end + 5 - at, struct.unpack_from("<q", data)[0], np.frombuffer(data, f"<u{width}", offset=8)
        at = end + 5


def write_records(docs: DataFrame, tokenizer: str, end_id: int, path: str, shard_bytes: int = SHARD_TEXT_BYTES) -> int:
    """Writes the token ids of every document, ``end_id`` after them, to shards under ``path``.

    ``docs`` has an integer ``doc_id`` and a ``text``; a null text counts as empty and a repeated
    row is written again. Rows without an id come first, in any number of shards. Returns the bytes per token id, which readers need.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    width = 2 if max(encoder.value.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            frames = []
            for doc_id, ids in zip(batch["doc_id"], encoder.value.encode(batch["text"]), strict=True):
                numbers = np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id))
                frames.append(frame(doc_id, numbers.astype(f"<u{width}"))[:-1])
            yield pd.DataFrame({"value": frames})

    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # rows without an id, or with the same one, are spread by their texts
    place = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(1 + size // shard_bytes, *place).sortWithinPartitions("doc_id")
    # the text writer puts out the bytes as they are and ends each record with the line feed
    ordered.mapInPandas(encode, "value binary").select(F.col("value").cast("string")).write.text(path)
    return width


def read_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Every record under ``path``: ``shard, offset, size, doc_id, n_before, ids``.

    ``n_before`` counts the token ids before it in its shard; ``ids`` are little-endian 32-bit
    numbers. The number in a shard's name gives its place in document order.
    """

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, content in zip(batch["shard"], batch["content"], strict=True):
                rows, before, held = [], 0, 0
                for offset, size, doc_id, ids in read_frames(content, width):
                    rows.append((name, offset, size, None if doc_id == NO_ID else doc_id, before, ids.astype("<u4").tobytes()))
                    before += len(ids)
                    held += size
                    if held > 4 << 20:
                        yield _as_frame(rows)
                        rows, held = [], 0
                yield _as_frame(rows)

    shards = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    named = shards.select(F.element_at(F.split("path", "/"), -1).alias("shard"), "content")
    return named.mapInPandas(records, "shard string, offset long, size long, doc_id long, n_before long, ids binary")


def _as_frame(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=["shard", "offset", "size", "doc_id", "n_before", "ids"])
    return table.astype({"doc_id": "Int64"})


def write_index(spark: SparkSession, path: str, width: int, index_path: str) -> DataFrame:
    """Writes and returns the index: where each record lies, its place in the token stream, a checksum.

    A reader that wants documents in shuffled order sorts the index as it likes and fetches
    ``size`` bytes at ``offset`` of ``shard``.
    """
    found = read_records(spark, path, width).select(
        "shard", "offset", "size", "doc_id", "n_before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    found.write.parquet(index_path)
    return spark.read.parquet(index_path)


def token_stream(index: DataFrame) -> DataFrame:
    """The index with ``start``: the token ids of all documents before each one, over all shards."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # names are only padded to five digits
    number = F.regexp_extract("shard", r"^part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))
    return index.join(starts, "shard").withColumn("start", F.col("shard_start") + F.col("n_before"))


def token_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token records, and each one's place and checksum as read back."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = new_path(spark, "token-records")
    width = write_records(docs, tokenizer_path("word_bpe_49k.json"), 1, f"{path}/shards")
    index = write_index(spark, f"{path}/shards", width, f"{path}/index")
    return token_stream(index).select("doc_id", "start", "n_tokens", "ids_crc32")
