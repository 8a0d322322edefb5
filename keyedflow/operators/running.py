"""Per-key results in log order (histories) that stay balanced when one key is huge.

A plain running window ``partitionBy(key).orderBy(offset)`` sends every row of a key to one
task. With three colours, or a customer holding a third of all deposits, that is one task for a
third of the data. These operators work on a log cut into offset ranges, the buckets, in two levels:

1. within each (key, bucket), an ordinary window over at most one bucket of rows;
2. across buckets, a window over one small row per (key, bucket) that carries what came before.

The range shuffle that removes redelivered copies also cuts the buckets: its partitions hold about
the same number of rows each, in offset order, and :func:`store_buckets` keeps their numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.sources.tables import write_table

# Column with the number of a row's bucket.
BUCKET = "_bucket"


def one_per_offset(log: DataFrame, order_col: str = "log_offset", buckets: int | None = None) -> DataFrame:
    """One row per offset, in partitions that are ranges of the offset."""
    ranged = log.repartitionByRange(order_col) if buckets is None else log.repartitionByRange(buckets, order_col)
    return ranged.dropDuplicates([order_col])


def store_buckets(rows: DataFrame, path: str) -> DataFrame:
    """Writes rows that are partitioned by offset range, and returns them with their ``BUCKET``.

    Both levels of a history read the rows, which must not move between buckets meanwhile.
    """
    return write_table(rows.withColumn(BUCKET, F.spark_partition_id()), path)


def running_sum(df: DataFrame, key_cols: list[str], order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: the sum of ``value_col`` over rows of the same key whose order value is
    less than or equal to this row's. ``df`` comes from :func:`store_buckets`. Keys must not be null.
    """
    per_bucket = df.groupBy(*key_cols, BUCKET).agg(F.sum(value_col).alias("_bucket_total"))
    earlier = Window.partitionBy(*key_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(
        *key_cols, BUCKET, F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("_carried")
    )
    inside = Window.partitionBy(*key_cols, BUCKET).orderBy(order_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = df.withColumn("_within", F.sum(value_col).over(inside))
    return (
        within.join(carried, [*key_cols, BUCKET])
        .withColumn(out_col, (F.col("_within") + F.col("_carried")).cast("long"))
        .drop(BUCKET, "_within", "_carried")
    )


def previous_value(df: DataFrame, key_cols: list[str], order_col: str, value_col: str, out_col: str) -> DataFrame:
    """Adds ``out_col``: ``value_col`` of the same key's previous row in order, or null for the
    first. ``df`` comes from :func:`store_buckets`, and the result keeps its buckets. Rows that tie on
    the order column must be identical copies. Keys must not be null."""
    last_in_bucket = df.groupBy(*key_cols, BUCKET).agg(F.max_by(value_col, order_col).alias("_last"))
    earlier = Window.partitionBy(*key_cols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_bucket.select(
        *key_cols, BUCKET, F.last("_last", ignorenulls=True).over(earlier).alias("_carried")
    )
    inside = Window.partitionBy(*key_cols, BUCKET).orderBy(order_col)
    within = df.withColumn("_lag", F.lag(value_col).over(inside))
    first_in_bucket = F.row_number().over(inside) == 1
    return (
        within.withColumn("_first", first_in_bucket)
        .join(carried, [*key_cols, BUCKET])
        .withColumn(out_col, F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_lag")))
        .drop("_lag", "_carried", "_first")
    )
