"""Session-level helpers: the shared working folder and Hadoop file-system access.

Every table, update log and streaming checkpoint a job writes goes under the folder named by
``spark.checkpoint.dir``, which on a cluster must be a file system that all executors share.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings recommended for the streaming jobs on a cluster: state lives in RocksDB (off the JVM
# heap, spilling to local disk) and is checkpointed as a changelog instead of full snapshots.
# They must be set before a query first starts, since a checkpoint records its state store.
STREAMING_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by the driver and all executors.

    A local session without ``spark.checkpoint.dir`` gets a fresh temporary folder; a cluster
    session without it is refused, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyedflow-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path under the shared folder for one job's output."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly remote) file system."""
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Writes a small marker file, replacing an earlier one."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    return spark.read.text(path, wholetext=True).first()[0]


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` that Spark has written completely, in no particular order."""
    p, fs = _fs(spark, f"{pattern}/_SUCCESS")
    return [str(s.getPath().getParent().toString()) for s in fs.globStatus(p) or []]
