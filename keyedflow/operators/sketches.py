"""Approximate summaries of a large column: heavy hitters and distinct counts.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., "Mergeable Summaries",
PODS 2012): each input partition counts its items exactly in pandas and keeps only its
``k = ceil(1/error)`` counters, merging batch by batch (add the counters, subtract the
``(k+1)``-th largest, keep the positive ones). A partition's summary under-counts any item by at
most ``N_p / (k+1)``, so the sum of the summaries over all partitions under-counts by at most
``error * N``. Only ``k`` rows per partition cross the shuffle instead of every distinct item.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyedflow.session import shared_dir

# Python workers receive the functions of this module by value, so they need not import the
# package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (k+1)-th largest count and keep what stays positive."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1, keep="first").iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _partition_summary(k: int, item_col: str):
    def summarize(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            items = pdf[item_col].dropna()
            total += len(items)
            merged = counts.add(items.value_counts(sort=False), fill_value=0).astype("int64")
            counts = _reduce(merged, k)
        if total == 0:
            return
        yield pd.DataFrame({"item": counts.index.astype(object), "n": counts.to_numpy(), "part_total": 0})
        yield pd.DataFrame({"item": [None], "n": [0], "part_total": [total]})

    return summarize


def frequent_items(
    df: DataFrame,
    item_col: str,
    support: float,
    error: float,
    out_item: str = "item",
    out_count: str = "n_est",
) -> DataFrame:
    """Items making up at least ``support`` of all non-null values of ``item_col``.

    Every item with count >= support*N is returned; none with count < (support-error)*N is;
    each estimate is within error*N of the true count (it never exceeds it).
    """
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    k = math.ceil(1.0 / error)
    schema = StructType(
        [
            StructField("item", StringType(), True),
            StructField("n", LongType(), False),
            StructField("part_total", LongType(), False),
        ]
    )
    summaries = df.select(item_col).mapInPandas(_partition_summary(k, item_col), schema)
    merged = summaries.groupBy("item").agg(F.sum("n").alias("n"), F.sum("part_total").alias("part_total"))
    # The merged summaries hold at most k rows per input partition. They are checkpointed to the
    # shared folder so that the total below and the filter read them instead of running the
    # scan and the summaries twice.
    shared_dir(df.sparkSession)
    merged = merged.checkpoint()
    total = merged.agg(F.sum("part_total")).first()[0] or 0
    return merged.where(F.col("item").isNotNull() & (F.col("n") >= F.lit((support - error) * total))).select(
        F.col("item").alias(out_item), F.col("n").alias(out_count)
    )


def approx_distinct(df: DataFrame, item_col: str, lg_k: int = 16, out_col: str = "n") -> DataFrame:
    """One row with an HLL sketch estimate of the number of distinct values of ``item_col``.

    Uses Spark's DataSketches HLL aggregate: each partition builds a sketch of ``2**lg_k``
    buckets, sketches merge without a shuffle of the values, and copies of a value never raise
    the estimate. Values are sketched by their hash, since the sketch itself skips empty text. With ``lg_k = 16`` the relative standard error is about 1.04 / 2**8 = 0.4%,
    so an estimate within 2% of the true count is a five-sigma event away from failing.
    """
    return df.agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(item_col), lg_k)).cast("double").alias(out_col))
