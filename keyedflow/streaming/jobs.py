"""Streaming versions of the word count, favourite colour, upsert count, balance and JSON
ingest jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyedflow.operators.records import distinct_records, observe_records, record_metrics
from keyedflow.plans.balances import VALUE_FIELDS, balances, counted_deposits
from keyedflow.plans.deposit_json import ACCEPTED_COLUMNS, REJECTED_COLUMNS, decode_json_log
from keyedflow.plans.votes import valid_vote_log, valid_votes
from keyedflow.plans.words import line_records, word_counts, words_per_line
from keyedflow.sources.logs import LOG_ORDER, order_column, read_log_stream
from keyedflow.sources.schemas import (
    ACCEPTED_DEPOSITS,
    BALANCES,
    COLOR_COUNTS,
    COLOR_UPSERTS,
    COLOR_VOTES,
    DEPOSIT_JSON,
    DEPOSIT_RECORDS,
    REJECTED_RECORDS,
    TEXT_LINES,
    WORD_COUNTS,
)
from keyedflow.sources.topic import append_to_topic, read_topic_stream
from keyedflow.sources.update_log import BATCH_COL, committed_batches, publish_batch
from keyedflow.streaming.ledger import BALANCE_LEDGER, WORD_LEDGER, extend_color_ledger, extend_ledger
from keyedflow.streaming.metrics import MetricsRecorder
from keyedflow.streaming.state import DELTA_SCHEMA, KEYED_SCHEMA, STATE_SCHEMA, newest_per_key_value, value_deltas

WORD_COUNT_SCHEMA = WORD_COUNTS
COLOR_COUNT_SCHEMA = COLOR_COUNTS
BALANCE_SCHEMA = BALANCES
VALID_VOTE_SCHEMA = StructType(
    [StructField("log_offset", LongType()), StructField("user", StringType()), StructField("color", StringType())]
)

ACCEPTED_SCHEMA = ACCEPTED_DEPOSITS
REJECTED_SCHEMA = REJECTED_RECORDS

DEPOSIT_METRICS = "deposit_batch_metrics"

# Partitions of a topic that a job stages for its next step.
TOPIC_PARTITIONS = 16


def _log_stream(spark: SparkSession, source: str | DataFrame, schema: StructType, max_files: int | None) -> DataFrame:
    """The input log: a folder of Parquet segments read with its declared schema, or a streaming
    DataFrame that already has the log columns (for example Kafka records mapped by
    :func:`keyedflow.sources.decode_kafka_records`)."""
    if isinstance(source, DataFrame):
        if not source.isStreaming:
            raise ValueError("source must be a streaming DataFrame or a folder path")
        order = [LOG_ORDER] if LOG_ORDER in source.columns else []
        return source.select(*[source[f.name].cast(f.dataType).alias(f.name) for f in schema.fields], *order)
    return read_log_stream(spark, source, schema, max_files)


def _start(
    df: DataFrame,
    sink,
    checkpoint_dir: str,
    available_now: bool,
    output_mode: str = "update",
    query_name: str | None = None,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(sink).start()


def _publisher(sink: str | Callable[[DataFrame, int], None]):
    """A folder becomes a Parquet update log; a function of ``(batch, batch_id)`` is used as is,
    for example to publish changed rows to a Kafka topic. Rows carry totals, so a publisher that
    delivers a retried batch twice still leaves the last value per key right."""
    if callable(sink):
        return sink

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch, batch_id, sink)

    return publish


def start_word_count(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    landed: bool = False,
) -> StreamingQuery:
    """Keeps word counts current; publishes changed ``word, n`` rows per micro-batch.

    The plan is the batch word count's: on a stream its de-duplication keeps the offsets seen as
    state, so a redelivered line counts once even when its copy arrives in a later micro-batch.
    ``landed=True`` reads a folder written by :func:`keyedflow.sources.land_log`, which holds each
    offset once across loads, and drops that state.
    """
    lines = _log_stream(spark, source, TEXT_LINES, max_files_per_trigger)
    return _start(word_counts(lines, landed), _publisher(sink), checkpoint_dir, available_now)


def start_bank_balance(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    metrics_dir: str | None = None,
    landed: bool = False,
) -> StreamingQuery:
    """Keeps balances current; publishes changed balance rows (totals) per micro-batch.

    Per micro-batch the query observes the number of records, of null keys and the amount sum
    under the name ``deposit_batch_metrics`` (see ``StreamingQueryProgress.observedMetrics``);
    with ``metrics_dir`` they are also written there, one JSON file per batch id. ``landed=True``
    reads a landed log and keeps no de-duplication state.
    """
    deposits = _log_stream(spark, source, DEPOSIT_RECORDS, max_files_per_trigger)
    records = deposits if landed else distinct_records(deposits)
    observed, _ = observe_records(
        records, DEPOSIT_METRICS, record_metrics(amount=F.col("value.amount_deposited"))
    )
    counted = observed.where(
        F.col("key").isNotNull() & F.col("value").isNotNull() & F.col("value.amount_deposited").isNotNull()
    ).select("log_offset", "key", *[F.col(f"value.{f}").alias(f) for f in VALUE_FIELDS])
    totals = balances(counted)
    if metrics_dir is None:
        return _start(totals, _publisher(sink), checkpoint_dir, available_now)
    query_name = f"bank_balance_{uuid.uuid4().hex[:8]}"
    recorder = MetricsRecorder(spark, query_name, DEPOSIT_METRICS, metrics_dir)
    spark.streams.addListener(recorder)
    return _start(totals, _publisher(sink), checkpoint_dir, available_now, query_name=query_name)


def _count_from_deltas(keyed: DataFrame) -> DataFrame:
    """``key, seq, value`` rows -> streaming counts ``color, n`` of keys per current value."""
    reduced = keyed.mapInPandas(newest_per_key_value, KEYED_SCHEMA)
    deltas = reduced.groupBy("key").applyInPandasWithState(
        value_deltas, DELTA_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return deltas.groupBy(F.col("value").alias("color")).agg(F.sum("delta").cast("long").alias("n"))


def start_color_counts_from_upserts(
    spark: SparkSession,
    source: str | DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keeps counts of keys per current value of a changelog, applying deletes."""
    upserts = _log_stream(spark, source, COLOR_UPSERTS, max_files_per_trigger)
    keyed = upserts.where(F.col("key").isNotNull()).select("key", F.col("log_offset").alias("seq"), "value")
    return _start(_count_from_deltas(keyed), _publisher(sink), checkpoint_dir, available_now)


def start_valid_vote_staging(
    spark: SparkSession,
    source: str | DataFrame,
    staging_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """First stage of the favourite colour job: validates raw votes and appends the valid ones,
    re-keyed by lower-case user, to a staging log (Parquet file sink, exactly once). Invalid
    votes are dropped here, before any state is touched."""
    votes = _log_stream(spark, source, COLOR_VOTES, max_files_per_trigger)
    valid = valid_votes(votes)
    writer = (
        valid.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", staging_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_favourite_color_counts(
    spark: SparkSession,
    staging_dir: str,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Second stage: reads the staged valid votes as a table per user and keeps colour counts,
    lowering the old colour and raising the new one when a user changes their vote."""
    reader = spark.readStream.schema(VALID_VOTE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    staged = reader.parquet(staging_dir)
    keyed = staged.select(F.col("user").alias("key"), F.col("log_offset").alias("seq"), F.col("color").alias("value"))
    return _start(_count_from_deltas(keyed), _publisher(sink), checkpoint_dir, available_now)


def start_vote_topic(
    spark: SparkSession,
    source: str | DataFrame,
    topic_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    landed: bool = False,
    partitions: int = TOPIC_PARTITIONS,
) -> StreamingQuery:
    """First step of the favourite colour job between topics: stages valid votes as records of user and colour.

    A user's votes lie in one partition of the staged topic, in the order of the log they came from. That
    log has to arrive in its order; a copy that comes later is dropped, unless ``landed`` says there are none.
    """
    votes = _log_stream(spark, source, COLOR_VOTES, max_files_per_trigger)
    order = order_column(votes)
    valid = valid_votes(votes if landed else distinct_records(votes), "ts")
    records = valid.select(F.col("user").alias("key"), F.col("color").alias("value"), F.col("ts").alias("timestamp"), order)

    def stage(batch: DataFrame, batch_id: int) -> None:
        # numbering reads the batch twice, its de-duplication should run once
        batch.persist()
        try:
            append_to_topic(batch, batch_id, topic_dir, partitions, order)
        finally:
            batch.unpersist()

    return _start(records, stage, checkpoint_dir, available_now, output_mode="append")


def start_topic_color_counts(
    spark: SparkSession,
    topic: str | DataFrame,
    sink: str | Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Second step: counts users per current colour from staged votes alone.

    ``topic`` is the folder of a staged topic or a stream with the columns of a Kafka source, keyed by user. The
    offset orders a user's votes, so a record that is delivered again changes nothing.
    """
    records = read_topic_stream(spark, topic, max_files_per_trigger) if isinstance(topic, str) else topic
    keyed = records.select(F.col("key").cast("string").alias("key"), F.col("offset").alias("seq"), F.col("value").cast("string").alias("value"))
    return _start(_count_from_deltas(keyed), _publisher(sink), checkpoint_dir, available_now)


def start_balance_history(
    spark: SparkSession,
    source: str | DataFrame,
    ledger_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    landed: bool = False,
) -> StreamingQuery:
    """Adds each deposit with its customer's new balance to a ledger (see :mod:`keyedflow.streaming.ledger`)."""
    deposits = counted_deposits(_log_stream(spark, source, DEPOSIT_RECORDS, max_files_per_trigger), landed)

    def extend(batch: DataFrame, batch_id: int) -> None:
        extend_ledger(batch.withColumnRenamed("amount_deposited", "amount"), batch_id, ledger_dir, BALANCE_LEDGER)

    return _start(deposits, extend, checkpoint_dir, available_now, output_mode="append")


def start_word_count_history(
    spark: SparkSession,
    source: str | DataFrame,
    ledger_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    landed: bool = False,
) -> StreamingQuery:
    """Adds the new running count of each word of a line to a ledger."""
    lines = line_records(_log_stream(spark, source, TEXT_LINES, max_files_per_trigger), landed)

    def extend(batch: DataFrame, batch_id: int) -> None:
        extend_ledger(words_per_line(batch, landed=True).withColumnRenamed("c", "amount"), batch_id, ledger_dir, WORD_LEDGER)

    return _start(lines, extend, checkpoint_dir, available_now, output_mode="append")


def start_color_count_history(
    spark: SparkSession,
    source: str | DataFrame,
    ledger_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    landed: bool = False,
) -> StreamingQuery:
    """Adds the new counts of the colours that a vote changes to a ledger."""
    votes = valid_vote_log(_log_stream(spark, source, COLOR_VOTES, max_files_per_trigger), landed)

    def extend(batch: DataFrame, batch_id: int) -> None:
        extend_color_ledger(batch, batch_id, ledger_dir)

    return _start(votes, extend, checkpoint_dir, available_now, output_mode="append")


def start_deposit_json_ingest(
    spark: SparkSession,
    source: str | DataFrame,
    accepted_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    landed: bool = False,
) -> StreamingQuery:
    """Decodes JSON deposits as they arrive into an append log of typed deposits and an append
    log of rejected records with their raw text. Each record is decoded once (streaming
    de-duplication on the offset, or none for a landed log with ``landed=True``); each
    micro-batch writes both logs under its batch id, so a replayed micro-batch replaces its own
    output."""
    decoded = decode_json_log(_log_stream(spark, source, DEPOSIT_JSON, max_files_per_trigger), landed)

    def write_both(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            publish_batch(batch.where(F.col("accepted")).select(*ACCEPTED_COLUMNS), batch_id, accepted_dir)
            publish_batch(batch.where(~F.col("accepted")).select(*REJECTED_COLUMNS), batch_id, rejects_dir)
        finally:
            batch.unpersist()

    return _start(decoded, write_both, checkpoint_dir, available_now, output_mode="append")


def read_append_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of an append log written per micro-batch, skipping unfinished batches."""
    folders = list(committed_batches(spark, path).values())
    if not folders:
        return spark.createDataFrame([], schema)
    full = StructType(list(schema.fields) + [StructField(BATCH_COL, LongType(), False)])
    return spark.read.schema(full).option("basePath", path).parquet(*folders).select(*schema.fieldNames())
