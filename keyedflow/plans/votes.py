"""Favourite colours from a log of ``user,colour`` votes.

A vote is valid when its text is not null, contains a comma and names an allowed colour (see
:mod:`keyedflow.functions.votes`). A user's current colour is that of their valid vote with the
greatest offset; invalid votes never change it. Counts per colour go down as well as up, and a
colour that loses its last user stays with a count of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.votes import ALLOWED_COLORS, is_valid_vote, vote_color, vote_user
from keyedflow.operators.records import (
    distinct_records,
    filter_allowed_values,
    filter_contains,
    map_values,
    select_key,
)
from keyedflow.operators.running import BUCKET, one_per_offset, previous_value, running_sum, store_buckets
from keyedflow.operators.tables import count_current_values, latest_per_key
from keyedflow.session import new_path
from keyedflow.sources.logs import order_column, read_table
from keyedflow.sources.tables import write_table


def valid_votes(color_votes: DataFrame, *keep: str) -> DataFrame:
    """``log_offset, user, color`` of every valid vote row, copies of a redelivery included.

    The columns ``keep`` come along, and so does the order of a log that has one of its own (see
    :func:`keyedflow.sources.decode_kafka_records`).

    The steps are those of the vote pipeline: keep texts with a comma, re-key by the lower-case
    user, map the value to the upper-case colour, keep allowed colours. Catalyst folds them into
    one filter and one projection, and pushes the null check into the scan. Copies do not change
    who holds which colour, so the table-like results below use this directly and skip the
    de-duplication.
    """
    others = [*keep, *({order_column(color_votes)} - {"log_offset"})]
    return (
        color_votes.select("log_offset", "value", *others)
        .transform(filter_contains, ",")
        .transform(select_key, vote_user(F.col("value")), "user")
        .transform(map_values, vote_color)
        .transform(filter_allowed_values, ALLOWED_COLORS)
        .select("log_offset", "user", F.col("value").alias("color"), *others)
    )


def valid_vote_log(color_votes: DataFrame, landed: bool = False) -> DataFrame:
    """One row per valid vote record: ``log_offset, user, color``. ``landed=True`` means the log
    was landed with :func:`keyedflow.sources.land_log` and already holds one row per offset, so
    the de-duplication shuffle is skipped."""
    votes = valid_votes(color_votes)
    return votes if landed else distinct_records(votes)


def invalid_vote_log(color_votes: DataFrame, landed: bool = False) -> DataFrame:
    """One row per invalid vote record, with its raw text: ``log_offset, value``."""
    rows = color_votes.where(~is_valid_vote(F.col("value"))).select("log_offset", "value")
    return rows if landed else distinct_records(rows)


def current_votes(color_votes: DataFrame) -> DataFrame:
    """``user, color, log_offset``: each voter's current colour and the vote that set it."""
    return latest_per_key(valid_votes(color_votes), "user", order_column(color_votes), ["color"])


def favourite_color_counts(color_votes: DataFrame) -> DataFrame:
    """``color, n``: users whose current colour it is, for every colour of some valid vote."""
    return count_current_values(valid_votes(color_votes), "user", "color", order_column(color_votes), "color")


def color_changes(votes: DataFrame) -> DataFrame:
    """``log_offset, color, delta`` from valid votes: +1 for the colour a changing vote sets and
    -1 for the colour its user left. The previous colour per user comes from the two-level
    operator, so a heavy voter does not end up in a single task."""
    with_prev = previous_value(votes, ["user"], "log_offset", "color", "prev")
    changes = with_prev.where(F.col("prev").isNull() | (F.col("prev") != F.col("color")))
    return changes.select(
        BUCKET,
        "log_offset",
        F.explode(
            F.array(
                F.struct(F.col("color").alias("color"), F.lit(1).alias("delta")),
                F.struct(F.col("prev").alias("color"), F.lit(-1).alias("delta")),
            )
        ).alias("d"),
    ).select(BUCKET, "log_offset", "d.color", "d.delta").where(F.col("color").isNotNull())


def color_count_history(deltas: DataFrame) -> DataFrame:
    """``log_offset, color, n``: after each vote that changes its user's colour, the new counts
    of the colour gained and, when the user had one, the colour left. Runs the two-level
    running sum over :func:`color_changes`, so a popular colour is not one task either."""
    return running_sum(deltas, ["color"], "log_offset", "delta", "n").select("log_offset", "color", "n")


def color_switches(votes: DataFrame) -> DataFrame:
    """``from_color, to_color, n_votes, n_users``: votes that moved a user from one colour to another.

    A user's first vote comes from the empty colour. ``votes`` are valid votes in buckets; they are
    counted per user before they are counted per pair of colours.
    """
    moved = previous_value(votes, ["user"], "log_offset", "color", "prev").where("prev IS NULL OR prev != color")
    per_user = moved.groupBy("user", F.coalesce("prev", F.lit("")).alias("from_color"), F.col("color").alias("to_color"))
    return per_user.agg(F.count("*").alias("n")).groupBy("from_color", "to_color").agg(
        F.sum("n").alias("n_votes"), F.count("*").alias("n_users")
    )


# ---- jobs ---------------------------------------------------------------------------------


def valid_votes_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, re-keyed votes, stored as a log keyed by user."""
    log = valid_vote_log(read_table(spark, data_dir, "color_votes"))
    return write_table(log.sortWithinPartitions("user", "log_offset"), new_path(spark, "valid_votes"))


def invalid_votes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid votes with their raw text, stored as a quarantine table."""
    return write_table(invalid_vote_log(read_table(spark, data_dir, "color_votes")), new_path(spark, "invalid_votes"))


def current_votes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each voter's current colour in ``color_votes`` and the offset of the vote that set it."""
    return current_votes(read_table(spark, data_dir, "color_votes"))


def favourite_color_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour counts, stored as a table keyed by colour."""
    counts = favourite_color_counts(read_table(spark, data_dir, "color_votes"))
    return write_table(counts, new_path(spark, "favourite_color_count"))


def color_count_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour count history. The valid votes and then the colour changes are written once each, so
    that both levels of each two-level operator read a table instead of repeating the plan."""
    votes = valid_votes(one_per_offset(read_table(spark, data_dir, "color_votes")))
    votes = store_buckets(votes, new_path(spark, "valid_vote_rows"))
    return color_count_history(write_table(color_changes(votes), new_path(spark, "color_changes")))


def color_switches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many votes and users moved between each two colours in ``color_votes``."""
    votes = valid_votes(one_per_offset(read_table(spark, data_dir, "color_votes")))
    return color_switches(store_buckets(votes, new_path(spark, "valid_vote_rows")))


# ---- the same results in DuckDB SQL ( over a view named color_votes) ---------------------------------

# DuckDB's lower() maps capital dotted I to a plain i; the full mapping gives i + U+0307.
_VALID_SQL = """
parsed AS (
    SELECT log_offset, value,
           lower(replace(split_part(value, ',', 1), 'İ', 'i̇')) AS user,
           upper(split_part(value, ',', 2)) AS color
    FROM color_votes
),
valid AS (
    SELECT DISTINCT ON (log_offset) log_offset, user, color FROM parsed
    WHERE value IS NOT NULL AND contains(value, ',') AND color IN ('RED', 'BLUE', 'GREEN')
)"""

VALID_VOTES_LOG_SQL = f"WITH {_VALID_SQL} SELECT log_offset, user, color FROM valid"

INVALID_VOTES_SQL = """
SELECT DISTINCT ON (log_offset) log_offset, value FROM color_votes
WHERE NOT coalesce(contains(value, ',') AND upper(split_part(value, ',', 2)) IN ('RED', 'BLUE', 'GREEN'), false)
"""

CURRENT_VOTES_SQL = f"""
WITH {_VALID_SQL}
SELECT user, arg_max(color, log_offset) AS color, max(log_offset) AS log_offset FROM valid GROUP BY user
"""

FAVOURITE_COLOR_COUNT_SQL = f"""
WITH {_VALID_SQL},
current AS (SELECT user, arg_max(color, log_offset) AS color FROM valid GROUP BY user)
SELECT c.color, count(cur.user)::BIGINT AS n
FROM (SELECT DISTINCT color FROM valid) c LEFT JOIN current cur ON cur.color = c.color
GROUP BY c.color
"""

# Counts in wire form: eight bytes, most significant first.
COLOR_COUNT_RECORDS_SQL = f"""
SELECT color AS key, unhex(printf('%016x', n)) AS value FROM ({FAVOURITE_COLOR_COUNT_SQL})
"""

COLOR_COUNT_HISTORY_SQL = f"""
WITH {_VALID_SQL},
ordered AS (SELECT log_offset, user, color, lag(color) OVER (PARTITION BY user ORDER BY log_offset) AS prev FROM valid),
changes AS (SELECT * FROM ordered WHERE prev IS NULL OR prev <> color),
deltas AS (
    SELECT log_offset, color, 1 AS delta FROM changes
    UNION ALL SELECT log_offset, prev, -1 FROM changes WHERE prev IS NOT NULL
)
SELECT log_offset, color, sum(delta) OVER (PARTITION BY color ORDER BY log_offset)::BIGINT AS n FROM deltas
"""

COLOR_SWITCHES_SQL = f"""
WITH {_VALID_SQL},
ordered AS (SELECT user, color, lag(color, 1, '') OVER (PARTITION BY user ORDER BY log_offset) AS prev FROM valid)
SELECT prev AS from_color, color AS to_color, count(*) AS n_votes, count(DISTINCT user) AS n_users
FROM ordered WHERE prev <> color GROUP BY prev, color
"""
