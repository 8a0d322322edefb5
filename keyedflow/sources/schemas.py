"""Declared schemas of the five keyed logs.

Every log has the same four top-level columns: ``log_offset`` (position in the log; larger is
later), ``ts`` (producer time, which may run behind log order), ``key`` and ``value``. Only the
value type differs. Reading with a declared schema, never an inferred one, keeps batch and stream
plans identical and lets a stream start on an empty folder.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _log_schema(value_type) -> StructType:
    return StructType(
        [
            StructField("log_offset", LongType(), True),
            StructField("ts", TimestampType(), True),
            StructField("key", StringType(), True),
            StructField("value", value_type, True),
        ]
    )


DEPOSIT_VALUE = StructType(
    [
        StructField("id", IntegerType(), True),
        StructField("customer_name", StringType(), True),
        StructField("deposited_at", StringType(), True),
        StructField("amount_deposited", IntegerType(), True),
    ]
)

TEXT_LINES = _log_schema(StringType())
COLOR_VOTES = _log_schema(StringType())
COLOR_UPSERTS = _log_schema(StringType())
DEPOSIT_JSON = _log_schema(StringType())
DEPOSIT_RECORDS = _log_schema(DEPOSIT_VALUE)

ACCEPTED_DEPOSITS = StructType(
    [
        StructField("log_offset", LongType()),
        StructField("key", StringType()),
        StructField("id", IntegerType()),
        StructField("customer_name", StringType()),
        StructField("deposited_at", StringType()),
        StructField("amount_deposited", IntegerType()),
    ]
)
REJECTED_RECORDS = StructType(
    [StructField("log_offset", LongType()), StructField("key", StringType()), StructField("value", StringType())]
)

WORD_COUNTS = StructType([StructField("word", StringType()), StructField("n", LongType())])
COLOR_COUNTS = StructType([StructField("color", StringType()), StructField("n", LongType())])

BALANCES = StructType(
    [
        StructField("key", StringType()),
        StructField("id", IntegerType()),
        StructField("customer_name", StringType()),
        StructField("deposited_at", StringType()),
        StructField("balance", LongType()),
    ]
)

TOPIC_RECORDS = StructType([StructField("key", StringType()), StructField("value", StringType())])

SCHEMAS = {
    "text_lines": TEXT_LINES,
    "color_votes": COLOR_VOTES,
    "color_upserts": COLOR_UPSERTS,
    "deposit_records": DEPOSIT_RECORDS,
    "deposit_json": DEPOSIT_JSON,
}
