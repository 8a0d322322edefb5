"""Writing tables: keyed result tables and an append-only record log with no duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import path_exists


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Writes ``df`` as Parquet and returns the written table.

    The returned DataFrame reads the files, so later actions do not recompute ``df`` and its
    lineage ends here.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def land_log(spark: SparkSession, raw_log: DataFrame, path: str) -> DataFrame:
    """Lands a raw log dump at ``path`` as an append-only log with one row per offset.

    Landing pays the de-duplication shuffle once; jobs reading the landed log pass
    ``landed=True`` and skip it. Loading the same dump again, or retrying a failed load, adds
    nothing twice. Returns the whole landed log.
    """
    return append_new_records(spark, raw_log, path)


def append_new_records(
    spark: SparkSession,
    records: DataFrame,
    path: str,
    offset_col: str = "log_offset",
) -> DataFrame:
    """Appends one row per offset of ``records`` that the log table at ``path`` does not hold yet.

    Rows sharing an offset are copies of one record and are written once. The records are
    range-partitioned on the offset, which both groups copies for the de-duplication (no second
    shuffle) and gives each written file a narrow offset range, so Parquet statistics can skip
    files when later loads look up offsets. Re-running a load, or retrying one that failed
    part-way, adds nothing twice: offsets already stored are removed by an anti-join against the
    stored offsets within the new load's offset range. Returns the whole log table.
    """
    fresh = records.repartitionByRange(offset_col).dropDuplicates([offset_col])
    if path_exists(spark, path):
        lo, hi = records.agg(F.min(offset_col), F.max(offset_col)).first()
        if lo is None:
            return spark.read.schema(records.schema).parquet(path)
        # a load that failed may have left an empty folder, which has no schema of its own
        stored = spark.read.schema(records.schema).parquet(path).select(offset_col).where(F.col(offset_col).between(lo, hi))
        fresh = fresh.join(stored, offset_col, "left_anti")
    fresh.sortWithinPartitions(offset_col).write.mode("append").parquet(path)
    return spark.read.schema(records.schema).parquet(path)
