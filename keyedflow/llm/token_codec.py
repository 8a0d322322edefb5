"""Texts to token ids and back, for whole tables.

Encoding finds the last token of every prefix of a word (:mod:`keyedflow.llm.byte_pairs`); each distinct
word is encoded once for each batch of texts. Decoding puts the tokens' texts together again, as the
tokenizer file says: with its decoder, or with spaces between the tokens if it has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tokenizing import TextEncoder, shared_encoder, tokenizer_path


class TokenDecoder:
    """Turns ids, as little-endian 32-bit numbers, back into text; special tokens are written out."""

    def __init__(self, encoder: TextEncoder):
        self._decoder = encoder.tokenizer.decoder
        vocab = encoder.tokenizer.get_vocab(with_added_tokens=True)
        # the last entry stands for all numbers that are no token
        self._texts = np.full(max(vocab.values()) + 2, None, object)
        self._texts[list(vocab.values())] = list(vocab)

    def decode(self, ids: list[bytes]) -> list[str]:
        """The text of each list of ids. A number that is no token is left out."""
        decoded = []
        for one in ids:
            tokens = self._texts[np.minimum(np.frombuffer(one, "<u4"), len(self._texts) - 1)].tolist()
            tokens = [t for t in tokens if t is not None] if None in tokens else tokens
            decoded.append(self._decoder.decode(tokens) if self._decoder else " ".join(tokens))
        return decoded


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, decoded`` for each row: the ids of the whole text, and the text they decode to.

    ``ids`` are little-endian 32-bit numbers, without added special tokens; special texts in a document
    are read as the tokenizer file says. A null text counts as an empty one, whose ids and decoded text are
    empty. A repeated row is encoded again, and other columns are left out. No shuffle.
    """
    encoder = shared_encoder(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = TokenDecoder(encoder.value)
        for batch in batches:
            ids = list(encoder.value.encode(batch["text"]))
            # decoded texts are long, so they go out a few at a time
            for start in range(0, len(ids), 512):
                part = ids[start : start + 512]
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start : start + 512].array, "ids": part, "decoded": decoder.decode(part)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(encode, f"doc_id {kind}, ids binary, decoded string")


def encoded_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text that they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    coded = encode_and_decode(docs, tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
