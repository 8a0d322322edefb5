"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed fifth of all, chosen by its id's checksum.

    A null id is never held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents that are not held out.

    The labels are chosen first, in the order of a hash of their ids, so only the documents chosen
    are read by what follows, and the same labels always give the same sample. The choice is at
    most ``max_rows`` ids long and therefore safe to broadcast.
    """
    known = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    chosen = (
        known.filter(F.col("labelled_id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("labelled_id")))
        .dropDuplicates(["labelled_id"])
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").alias("labelled_id"), "text")
    return texts.join(F.broadcast(chosen), "labelled_id").select("text", "label")
