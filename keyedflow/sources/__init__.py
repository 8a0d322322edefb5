"""Reading keyed logs and writing tables, append logs and update logs."""

from keyedflow.sources.logs import (
    decode_kafka_records,
    kafka_source_options,
    read_log,
    read_log_stream,
    table_path,
)
from keyedflow.sources.schemas import (
    COLOR_UPSERTS,
    COLOR_VOTES,
    DEPOSIT_JSON,
    DEPOSIT_RECORDS,
    TEXT_LINES,
)
from keyedflow.sources.tables import append_new_records, land_log, write_table
from keyedflow.sources.update_log import compact_update_log, publish_batch, read_update_log

__all__ = [
    "COLOR_UPSERTS",
    "COLOR_VOTES",
    "DEPOSIT_JSON",
    "DEPOSIT_RECORDS",
    "TEXT_LINES",
    "append_new_records",
    "compact_update_log",
    "decode_kafka_records",
    "kafka_source_options",
    "land_log",
    "publish_batch",
    "read_log",
    "read_log_stream",
    "read_update_log",
    "table_path",
    "write_table",
]
