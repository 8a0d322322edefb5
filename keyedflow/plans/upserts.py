"""A user-colour changelog read as a table, and regrouped into counts per colour.

Each record sets a user's colour (its key and value); a null value deletes the user, a later
value brings them back. The record with the greatest offset decides; records without a key are
ignored. Values are compared exactly, so ``Red`` and ``RED`` are different colours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.tables import count_current_values, latest_per_key
from keyedflow.sources.logs import read_table


def latest_user_colors(color_upserts: DataFrame) -> DataFrame:
    """``user, color, log_offset``: the current value per key, deleted keys left out."""
    latest = latest_per_key(color_upserts, "key", "log_offset", ["value"], drop_null_value="value")
    return latest.select(F.col("key").alias("user"), F.col("value").alias("color"), "log_offset")


def color_counts(color_upserts: DataFrame) -> DataFrame:
    """``color, n``: keys currently holding each value ever set by a keyed record, 0 included."""
    keyed = color_upserts.where(F.col("key").isNotNull())
    return count_current_values(keyed, "key", "value", "log_offset", "color")


def latest_user_colors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``color_upserts`` changelog read as a table: latest value per user, deletes applied."""
    return latest_user_colors(read_table(spark, data_dir, "color_upserts"))


def color_counts_from_upserts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per current value of the ``color_upserts`` table, values that fell to 0 included."""
    return color_counts(read_table(spark, data_dir, "color_upserts"))


# ---- the same results in DuckDB SQL ( over a view named color_upserts) -------------------------------

LATEST_USER_COLORS_SQL = """
WITH latest AS (
    SELECT key, arg_max_null(value, log_offset) AS value, max(log_offset) AS log_offset
    FROM color_upserts WHERE key IS NOT NULL GROUP BY key
)
SELECT key AS user, value AS color, log_offset FROM latest WHERE value IS NOT NULL
"""

COLOR_COUNTS_FROM_UPSERTS_SQL = """
WITH latest AS (
    SELECT key, arg_max_null(value, log_offset) AS value
    FROM color_upserts WHERE key IS NOT NULL GROUP BY key
),
seen AS (SELECT DISTINCT value FROM color_upserts WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT s.value AS color, count(l.key)::BIGINT AS n
FROM seen s LEFT JOIN latest l ON l.value = s.value
GROUP BY s.value
"""
