"""Keyed aggregates: a log read as a table, counts, sums with the last record's fields.

All aggregates here are mergeable, so Spark computes them partially before the shuffle: a key
that holds a third of all records costs one partial row per input partition, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    key_col: str,
    order_col: str,
    value_cols: list[str],
    drop_null_value: str | None = None,
) -> DataFrame:
    """The row with the greatest ``order_col`` per non-null key, as ``key, value_cols..., order``.

    With ``drop_null_value`` set, a key whose latest row has a null there is deleted (a
    tombstone); the filter runs after the aggregate so that a delete hides older values.
    Copies of a row (same order value, same content) give the same answer.
    """
    last = F.max_by(F.struct(*[F.col(c) for c in value_cols], F.col(order_col)), F.col(order_col))
    out = (
        df.where(F.col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(last.alias("_last"))
        .select(key_col, *[F.col(f"_last.{c}").alias(c) for c in value_cols + [order_col]])
    )
    if drop_null_value is not None:
        out = out.where(F.col(drop_null_value).isNotNull())
    return out


def count_by_key(df: DataFrame, key_col: str, count_col: str = "n") -> DataFrame:
    """Number of rows per key."""
    return df.groupBy(key_col).agg(F.count(F.lit(1)).alias(count_col))


def count_current_values(
    df: DataFrame, key_col: str, value_col: str, order_col: str, out_col: str, count_col: str = "n"
) -> DataFrame:
    """Counts keys per current value, keeping every value ever held with a count of 0.

    A key's current value is that of its greatest ``order_col``; a null there means that the key holds
    none. Rows are first reduced to one per key and value, so the input is read once and a key costs
    as many rows as it has had values.
    """
    held = df.groupBy(key_col, F.col(value_col).alias(out_col)).agg(F.max(order_col).alias("_last"))
    newest = F.max("_last").over(Window.partitionBy(key_col))
    marked = held.withColumn("_current", F.col("_last") == newest).where(F.col(out_col).isNotNull())
    return marked.groupBy(out_col).agg(F.count_if("_current").alias(count_col))


def sum_with_latest(
    df: DataFrame,
    key_col: str,
    order_col: str,
    amount: Column,
    carried_cols: list[str],
    sum_col: str = "balance",
) -> DataFrame:
    """Per key: the 64-bit sum of ``amount`` and the ``carried_cols`` of the greatest-order row."""
    last = F.max_by(F.struct(*[F.col(c) for c in carried_cols]), F.col(order_col))
    return (
        df.groupBy(key_col)
        .agg(F.sum(amount.cast("long")).alias(sum_col), last.alias("_last"))
        .select(key_col, *[F.col(f"_last.{c}").alias(c) for c in carried_cols], sum_col)
    )
