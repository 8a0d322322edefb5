"""A table that later batch runs merge into, one folder per merge.

A merge writes ``<dir>/version=<V>,through=<N>,<id>``, where ``N`` is the greatest log offset merged so
far and the id is new for every attempt. The table is the folder with the greatest version that was
written completely. A merge that stops part-way therefore changes nothing, and nothing is ever
overwritten. A merge that finds nothing newer than ``N`` writes nothing.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from keyedflow.session import complete_folders

_NAME = re.compile(r"version=(\d+),through=(-?\d+),\w+$")


def read_versioned(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, int | None, int]:
    """(table, greatest merged offset, version), or (None, None, 0) before the first merge."""
    found = [(int(m[1]), int(m[2]), f) for f in complete_folders(spark, f"{table_dir.rstrip('/')}/version=*") if (m := _NAME.search(f))]
    if not found:
        return None, None, 0
    version, merged_through, folder = max(found)
    return spark.read.parquet(folder), merged_through, version


def commit_version(
    spark: SparkSession, table_dir: str, table: DataFrame, version: int, merged_through: int
) -> DataFrame:
    """Writes ``table`` as ``version``, with its merged offset in the folder's name."""
    target = f"{table_dir.rstrip('/')}/version={version},through={merged_through},{uuid.uuid4().hex[:12]}"
    table.write.parquet(target)
    return spark.read.parquet(target)
