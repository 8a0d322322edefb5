"""The jobs as Structured Streaming queries.

Each ``start_*`` function reads a log from its earliest record (a folder of Parquet segments, or
any streaming DataFrame with the columns ``log_offset, ts, key, value``, such as a Kafka topic
mapped by :func:`keyedflow.sources.decode_kafka_records`), keeps its
state and progress in a checkpoint folder, and publishes to an update log (changed rows per
micro-batch, replay-safe) or an append log. Run them with ``available_now=True`` to process what
has landed and stop, or without it to keep running. Restarting with the same checkpoint resumes
where the last committed micro-batch ended; a micro-batch that was written but not committed is
replayed and overwrites its own output.
"""

from keyedflow.streaming.ledger import BALANCE_LEDGER, COLOR_LEDGER, WORD_LEDGER, read_ledger
from keyedflow.streaming.jobs import (
    ACCEPTED_SCHEMA,
    REJECTED_SCHEMA,
    BALANCE_SCHEMA,
    COLOR_COUNT_SCHEMA,
    WORD_COUNT_SCHEMA,
    read_append_log,
    start_balance_history,
    start_bank_balance,
    start_color_count_history,
    start_color_counts_from_upserts,
    start_deposit_json_ingest,
    start_favourite_color_counts,
    start_topic_color_counts,
    start_valid_vote_staging,
    start_vote_topic,
    start_word_count,
    start_word_count_history,
)

__all__ = [
    "BALANCE_LEDGER",
    "COLOR_LEDGER",
    "WORD_LEDGER",
    "read_ledger",
    "ACCEPTED_SCHEMA",
    "REJECTED_SCHEMA",
    "BALANCE_SCHEMA",
    "COLOR_COUNT_SCHEMA",
    "WORD_COUNT_SCHEMA",
    "read_append_log",
    "start_balance_history",
    "start_bank_balance",
    "start_color_count_history",
    "start_color_counts_from_upserts",
    "start_deposit_json_ingest",
    "start_favourite_color_counts",
    "start_topic_color_counts",
    "start_valid_vote_staging",
    "start_vote_topic",
    "start_word_count",
    "start_word_count_history",
]
