"""An update log: the changed rows of an aggregate, one folder per micro-batch.

A streaming aggregate in update mode emits, per micro-batch, the rows whose value changed. Each
micro-batch is written to ``<log>/batch_id=<N>/attempt=<T>``. A batch that Spark replays after a crash
(same id, same content) is a new attempt next to the earlier one, which readers keep until the new
one is complete: they take the newest attempt of each batch that has a ``_SUCCESS`` marker. Rows
carry totals, never increments, and per key the row of the greatest batch id counts.

A long-running stream leaves one folder per micro-batch. :func:`compact_update_log` writes a
snapshot of the last row per key through some batch ``N`` below ``<log>/_snapshots/through=<N>``;
readers then read the newest complete snapshot plus the batches after ``N``. Compaction deletes
nothing: once a snapshot exists, the batch folders up to ``N`` may be removed by whoever runs the
log.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyedflow.session import complete_folders

BATCH_COL = "batch_id"


def _new_attempt(folder: str) -> str:
    """A path that no other attempt has, and that sorts after all earlier ones."""
    return f"{folder}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _newest_attempts(spark: SparkSession, folders: str) -> dict[int, str]:
    """The newest complete attempt for each number in folders named ``<what>=<number>``."""
    attempts: dict[int, str] = {}
    for folder in sorted(complete_folders(spark, f"{folders}/attempt=*")):
        attempts[int(folder.rsplit("/", 2)[1].rsplit("=", 1)[1])] = folder
    return attempts


def publish_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Writes one micro-batch of changed rows; safe to call again for the same batch id."""
    batch.write.parquet(_new_attempt(f"{path.rstrip('/')}/{BATCH_COL}={int(batch_id)}"))


def committed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder to read for each fully written batch."""
    return _newest_attempts(spark, f"{path.rstrip('/')}/{BATCH_COL}=*")


def latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> tuple[str | None, int]:
    """(folder, N) of the newest complete snapshot, with N below ``before`` if that is given, or (None, -1)."""
    snapshots = _newest_attempts(spark, f"{path.rstrip('/')}/_snapshots/through=*")
    through = max((n for n in snapshots if before is None or n < before), default=-1)
    return snapshots.get(through), through


def _log_rows(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame | None:
    """Rows of the newest snapshot and of the committed batches after it, with their batch id."""
    snapshot, through = latest_snapshot(spark, path, before)
    folders = [f for n, f in committed_batches(spark, path).items() if n > through and (before is None or n < before)]
    full = StructType(list(schema.fields) + [StructField(BATCH_COL, LongType(), False)])
    parts = []
    if folders:
        parts.append(spark.read.schema(full).option("basePath", path).parquet(*folders).select(full.fieldNames()))
    if snapshot is not None:
        parts.append(spark.read.schema(full).parquet(snapshot))
    if not parts:
        return None
    rows = parts[0]
    for other in parts[1:]:
        rows = rows.unionByName(other)
    return rows


def read_update_log(
    spark: SparkSession,
    path: str,
    key_cols: list[str],
    schema: StructType,
    before: int | None = None,
) -> DataFrame:
    """The update log read as a table: the last published row per key.

    ``schema`` is the row schema without the batch id; it is used as is when nothing has been
    published yet. With ``before``, the table is as it was before the micro-batch of that id.
    """
    rows = _log_rows(spark, path, schema, before)
    if rows is None:
        return spark.createDataFrame([], schema)
    value_cols = [c for c in schema.fieldNames() if c not in key_cols]
    latest = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(BATCH_COL)).alias("_last")
    return rows.groupBy(*key_cols).agg(latest).select(
        *key_cols, *[F.col(f"_last.{c}").alias(c) for c in value_cols]
    ).select(*schema.fieldNames())


def compact_update_log(spark: SparkSession, path: str, key_cols: list[str], schema: StructType) -> int | None:
    """Writes the last row per key through the second newest committed batch as a snapshot.

    The newest batch is left out because a restarted stream may be replaying, and so rewriting,
    exactly that batch; batches before it are never written again. Each row keeps the id of the
    batch that published it, so a later batch still wins. Returns the batch id the snapshot runs
    through, or None when there is nothing to compact.
    """
    batches = committed_batches(spark, path)
    if not batches:
        return None
    through = max(batches) - 1
    if through <= latest_snapshot(spark, path)[1]:
        return None
    rows = _log_rows(spark, path, schema).where(F.col(BATCH_COL) <= through)
    others = [c for c in schema.fieldNames() if c not in key_cols] + [BATCH_COL]
    last = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(BATCH_COL)).alias("_last")
    snapshot = rows.groupBy(*key_cols).agg(last).select(*key_cols, *[F.col(f"_last.{c}").alias(c) for c in others])
    snapshot.write.parquet(_new_attempt(f"{path.rstrip('/')}/_snapshots/through={through}"))
    return through
