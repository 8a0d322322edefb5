"""A topic staged in a shared folder: keyed records in partitions, each with its own offsets from 0.

One job writes it batch by batch and others read it, as a table or as a stream. Records have the columns of
a Kafka source, so a job that reads a staged topic reads a Kafka topic as well. All records of a key
lie in one partition. A batch that is written again after a crash gives every record the partition and
offset that it had before: a reader may meet a record twice, but never in another place.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType, TimestampType

from keyedflow.operators.running import running_sum, store_buckets
from keyedflow.session import new_path, read_text_file, write_text_file
from keyedflow.sources.update_log import BATCH_COL, committed_batches, publish_batch

STAGED_RECORDS = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)


def _ends_file(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/_ends/{batch_id}.json"


def append_to_topic(records: DataFrame, batch_id: int, path: str, partitions: int, order_col: str) -> None:
    """Appends one batch of ``key, value, timestamp, <order_col>`` to the topic, in the order of that column.

    Batch ids count up from 0 without gaps, as those of a streaming query do, and a batch that is given again
    has the same records. Order values are unique in a batch. Offsets are counted in two levels, so a
    partition that takes most records is not numbered in one task.
    """
    spark = records.sparkSession
    placed = records.select(
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        F.lit(1).alias("one"), order_col, F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "timestamp",
    )
    stored = store_buckets(placed.repartitionByRange(order_col), new_path(spark, "topic-batch"))
    before = json.loads(read_text_file(spark, _ends_file(path, batch_id - 1))) if batch_id else {}
    counted = {str(r["partition"]): r["count"] for r in stored.groupBy("partition").count().collect()}
    ends = {p: before.get(p, 0) + counted.get(p, 0) for p in before.keys() | counted.keys()}
    write_text_file(spark, _ends_file(path, batch_id), json.dumps(ends))

    starts = F.create_map(*[F.lit(x) for p, n in before.items() for x in (int(p), n)]) if before else F.lit(None).cast("map<int,long>")
    rank = running_sum(stored, ["partition"], order_col, "one", "rank")
    offset = F.col("rank") - 1 + F.coalesce(F.try_element_at(starts, F.col("partition")), F.lit(0))
    publish_batch(rank.withColumn("offset", offset).select(*STAGED_RECORDS.fieldNames()), batch_id, path)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """All records of the topic, each once."""
    folders = list(committed_batches(spark, path).values())
    if not folders:
        return spark.createDataFrame([], STAGED_RECORDS)
    return spark.read.schema(STAGED_RECORDS).parquet(*folders)


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream from its first record; records of a batch written twice may come twice."""
    reader = spark.readStream.schema(STAGED_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{path.rstrip('/')}/{BATCH_COL}=*/attempt=*")
