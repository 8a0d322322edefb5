"""Record-level operators: redelivery removal, value and key mapping, filters, metrics.

These are stateless except :func:`distinct_records`, and work on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def distinct_records(df: DataFrame, offset_col: str = "log_offset") -> DataFrame:
    """One row per log offset.

    A redelivered record is an identical copy of its row at the same offset. In batch the rows
    are therefore de-duplicated whole, as a hash aggregate that drops copies inside each input
    partition before one shuffle, which spreads evenly whatever the key skew. On a stream the
    state is keyed by the offset alone, so it stays small however wide the rows are.
    """
    if df.isStreaming:
        return df.dropDuplicates([offset_col])
    return df.distinct()


def records_by_offset(df: DataFrame, offset_col: str = "log_offset") -> DataFrame:
    """One row per log offset, leaving the rows hash-partitioned by the offset, so that a
    following aggregation per record (offset plus anything else) needs no second shuffle."""
    return df.dropDuplicates([offset_col])


def map_values(df: DataFrame, fn, value_col: str = "value") -> DataFrame:
    """Replaces the value column with ``fn(value)`` and keeps the key."""
    return df.withColumn(value_col, fn(F.col(value_col)))


def select_key(df: DataFrame, key: Column, key_col: str = "key") -> DataFrame:
    """Replaces the key with an expression of the record; the planner shuffles only if a later
    grouping needs it."""
    return df.withColumn(key_col, key)


def filter_contains(df: DataFrame, text: str, value_col: str = "value") -> DataFrame:
    """Keeps records whose value contains ``text`` (a null value is dropped)."""
    return df.where(F.col(value_col).contains(text))


def filter_allowed_values(df: DataFrame, allowed, value_col: str = "value") -> DataFrame:
    """Keeps records whose value is one of ``allowed``; an empty list keeps nothing."""
    return df.where(F.col(value_col).isin(*allowed))


def flat_map_words(df: DataFrame, words: Column, word_col: str = "word", pos_col: str = "pos") -> DataFrame:
    """One row per element of the array ``words``, with its 0-based position."""
    return df.select("*", F.posexplode(words).alias(pos_col, word_col))


def record_metrics(
    offset_col: str = "log_offset",
    key_col: str = "key",
    value_col: str = "value",
    amount: Column | None = None,
) -> list[Column]:
    """Aggregate columns that describe a stretch of log: rows, null keys, null values, amount total."""
    cols = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(key_col).isNull()).alias("n_null_key"),
        F.count_if(F.col(value_col).isNull()).alias("n_null_value"),
    ]
    if amount is not None:
        cols.append(F.coalesce(F.sum(amount.cast("long")), F.lit(0)).alias("amount_total"))
    return cols


def observe_records(df: DataFrame, name: str, metrics: list[Column]) -> tuple[DataFrame, Observation | str]:
    """Watches records go by without changing them.

    In batch the metrics are read from the returned :class:`Observation` after an action; on a
    stream they arrive per micro-batch in ``StreamingQueryProgress.observedMetrics[name]``.
    """
    if df.isStreaming:
        return df.observe(name, *metrics), name
    obs = Observation(name)
    return df.observe(obs, *metrics), obs
