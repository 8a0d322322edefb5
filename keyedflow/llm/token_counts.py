"""Token counts of whole texts, huge ones included.

Texts of ordinary length are encoded whole. A huge text is read in overlapping chunks, so that the
tokenizer never holds more than one chunk of it. Neighbouring chunks are spliced by overlap
resynchronisation: a cut inside a text disturbs the tokens next to it, but after a few words both
encodings run in step again. The splice goes where the two agree on a run of tokens, each with the
same id at the same place in the text. An overlap without such a run is widened, up to the whole
chunk before. If there is none at all, both chunks become one, and the next one is twice as long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tokenizing import TextEncoder, shared_encoder, tokenizer_path

# Characters per chunk of a huge text, and those that neighbouring chunks share at first.
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 256
# Tokens in a row that must agree. A byte-pair token depends only on its own word, so a run that
# spans several words proves that both encodings cut the text alike from there on.
STABLE_TOKENS = 8


def _encode_chunk(tokenizer, text: str, start: int, end: int) -> np.ndarray:
    """A row ``begin, end, id`` for each token of ``text[start:end]``, with its place in the text."""
    encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
    spans = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2) + start
    return np.column_stack([spans, np.array(encoded.ids, dtype=np.int64)])


def _begins_word(text: str, at: int) -> bool:
    """Whether a piece that is encoded by itself begins at ``at``, whatever stands around it.

    That is so for a word, with or without the one space before it, and for the first sign after a
    letter or digit.
    """
    before, here, after = text[max(at - 1, 0)], text[at], text[at + 1 : at + 2]
    if before.isalnum() and not here.isalnum() and not here.isspace():
        return True
    return (here == " " and bool(after) and not after.isspace()) or (before == " " and not here.isspace())


def _stable_splice(left: np.ndarray, right: np.ndarray, text: str) -> tuple[int, int] | None:
    """How many tokens to take of ``left`` and to skip of ``right``; None if they never agree.

    The splice is the start of a word with ``STABLE_TOKENS`` equal tokens on either side.
    """
    if not len(left) or not len(right):
        return None
    low = int(np.searchsorted(left[:, 0], right[0, 0]))
    tail = left[low:]
    # the usual distance between a token's number in the tail and in the right chunk
    shifts, times = np.unique(np.searchsorted(right[:, 0], tail[:, 0]) - np.arange(len(tail)), return_counts=True)
    if not len(shifts):
        return None
    shift = int(shifts[times.argmax()])
    first = max(0, -shift)
    n = min(len(tail) - first, len(right) - first - shift)
    if n < 2 * STABLE_TOKENS:
        return None
    equal = (tail[first : first + n] == right[first + shift : first + shift + n]).all(axis=1)
    in_step = np.convolve(equal, np.ones(2 * STABLE_TOKENS), "valid") == 2 * STABLE_TOKENS
    for i in np.flatnonzero(in_step) + first + STABLE_TOKENS:
        if _begins_word(text, int(tail[i, 0])):
            return low + int(i), int(i) + shift
    return None


def count_tokens(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, encoded about ``chunk`` characters at a time."""
    begin, end, total, size = 0, min(len(text), chunk), 0, chunk
    left = _encode_chunk(tokenizer, text, begin, end)
    while end < len(text):
        next_end, width, splice = min(len(text), end + size), overlap, None
        while splice is None and width < end - begin:
            right = _encode_chunk(tokenizer, text, end - width, next_end)
            splice = _stable_splice(left, right, text)
            width *= 4
        if splice is None:
            # nothing to hold on to, as in one endless word: both chunks become one
            left, size = _encode_chunk(tokenizer, text, begin, next_end), next_end - begin
        else:
            total += splice[0]
            left = right[splice[1] :]
            begin, size = int(left[0, 0]), chunk
        end = next_end
    return total + len(left)


def count_each(encode: TextEncoder, texts: list[str], chunk: int = CHUNK_CHARS) -> list[int]:
    """Token counts in order; texts of more than ``chunk`` characters go through ``count_tokens``.

    A tokenizer that normalizes its text first gives places in the changed text, which cannot be
    compared between chunks, and so gets every text whole.
    """
    huge = [encode.tokenizer.normalizer is None and len(t) > chunk for t in texts]
    whole = (len(ids) // 4 for ids in encode.encode(t for t, h in zip(texts, huge, strict=True) if not h))
    return [count_tokens(encode.tokenizer, t, chunk) if h else next(whole) for t, h in zip(texts, huge, strict=True)]


def token_count(text: Column, encoder: Broadcast[TextEncoder], chunk: int = CHUNK_CHARS) -> Column:
    """Column: the number of tokens of each whole text; 0 for a null or empty text."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(count_each(encoder.value, batch.fillna("").tolist(), chunk), dtype="int64")

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer: str, limit: int, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit``, for each row, repeated ones too.

    A null text counts as an empty one. Columns of the same names are replaced. No shuffle.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns(
        {"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": token_count(whole, encoder)}
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, tokenizer_path("byte_bpe_50k.json"), limit=512)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")
