"""Reading a keyed log from its start, as a batch DataFrame or as a stream.

A log lands as Parquet files in a folder (one file per dump or segment). Kafka is the other
transport; its records are mapped to the same four columns by :func:`decode_kafka_records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyedflow.functions.deposits import deposit_json
from keyedflow.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed log ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Reads a landed log as a batch DataFrame with its declared schema."""
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one of the five known logs from a data folder with its declared schema."""
    return read_log(spark, table_path(data_dir, name), SCHEMAS[name])


def read_log_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reads a folder of log segments as a stream from its earliest file.

    New segment files dropped into the folder are picked up by later micro-batches. Progress
    (which files were read) lives in the streaming query's checkpoint.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def kafka_source_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Reader options for replaying a topic from its start, reading only committed records."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "kafka.isolation.level": "read_committed",
        "failOnDataLoss": "true",
    }


# Column that orders records where their offsets do not.
LOG_ORDER = "log_order"


def order_column(log: DataFrame) -> str:
    """The column that tells which of two records of ``log`` is later."""
    return LOG_ORDER if LOG_ORDER in log.columns else "log_offset"


# Bits of log_offset that hold the Kafka offset; the partition number goes above them.
KAFKA_OFFSET_BITS = 48


def decode_kafka_records(df: DataFrame, value: Column | None = None) -> DataFrame:
    """Maps Kafka source rows to ``log_offset, ts, key, value``.

    ``value`` decodes the raw bytes (default: UTF-8 text). A Kafka offset is unique and ordered
    only within one partition, so ``log_offset`` puts the partition number above the offset's
    48 bits: it tells records apart across partitions, but orders them only within one. That is
    enough for logs whose records are keyed, since a partition holds all records of a key. Votes are
    not; for them ``log_order`` holds time, partition and offset, and the later vote counts.
    """
    decoded = value if value is not None else F.col("value").cast("string")
    log_offset = F.shiftleft(F.col("partition").cast("long"), KAFKA_OFFSET_BITS).bitwiseOR(F.col("offset"))
    return df.select(
        log_offset.alias("log_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        decoded.alias("value"),
        F.col("partition").alias("log_partition"),
        F.struct("timestamp", "partition", "offset").alias(LOG_ORDER),
    )


def encode_balances(balances: DataFrame) -> DataFrame:
    """Balance rows as topic records ``key, value``; the value is JSON in the shape of a deposit.

    The member ``amountDeposited`` holds the balance.
    """
    return balances.select("key", deposit_json(*(F.col(c) for c in ("id", "customer_name", "deposited_at", "balance"))).alias("value"))


def encode_kafka_count(key: Column, n: Column) -> list[Column]:
    """Key and value columns for writing a count to Kafka: UTF-8 key, 8-byte big-endian count."""
    return [
        key.cast("binary").alias("key"),
        F.unhex(F.lpad(F.hex(n.cast("long")), 16, "0")).alias("value"),
    ]
