"""Word frequencies over a log of text lines.

A line is lower-cased and split into words (:func:`keyedflow.functions.line_words`); copies of a
redelivered line count once, a line re-sent at a new offset counts again. Counts are kept per
word, as a history in log order, as approximate heavy hitters and as an approximate number of
distinct words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.days import utc_day
from keyedflow.functions.text import line_words
from keyedflow.operators.records import distinct_records, flat_map_words, records_by_offset
from keyedflow.operators.running import one_per_offset, running_sum, store_buckets
from keyedflow.operators.sketches import approx_distinct, frequent_items
from keyedflow.operators.tables import count_by_key
from keyedflow.session import new_path
from keyedflow.sources.logs import read_table
from keyedflow.sources.schemas import WORD_COUNTS
from keyedflow.sources.tables import land_log, write_table
from keyedflow.sources.versioned import commit_version, read_versioned

FREQUENT_SUPPORT = 0.001
FREQUENT_ERROR = 0.0001
TRENDING_PER_DAY = 20


def line_records(text_lines: DataFrame, landed: bool = False) -> DataFrame:
    """One row per line record with a non-null text: ``log_offset, value``.

    The null filter runs before the de-duplication; copies are identical, so it drops all copies
    of a null line together, and Parquet skips null values at the scan. ``landed=True`` means the
    log was landed with :func:`keyedflow.sources.land_log` and already holds one row per offset,
    so the de-duplication shuffle is skipped.
    """
    rows = text_lines.select("log_offset", "value").where(F.col("value").isNotNull())
    return rows if landed else distinct_records(rows)


def word_occurrences(text_lines: DataFrame, landed: bool = False) -> DataFrame:
    """One row per word occurrence: ``log_offset, pos, word``."""
    lines = line_records(text_lines, landed)
    return flat_map_words(lines, line_words(F.col("value"))).select("log_offset", "pos", "word")


def word_counts(text_lines: DataFrame, landed: bool = False) -> DataFrame:
    """``word, n``: occurrences of each word over all line records."""
    words = line_records(text_lines, landed).select(F.explode(line_words(F.col("value"))).alias("word"))
    return count_by_key(words, "word")


def words_per_line(text_lines: DataFrame, landed: bool = False) -> DataFrame:
    """``log_offset, word, c``: occurrences of each word in each line record. The lines are
    already spread by offset after the de-duplication, so this needs no further shuffle."""
    rows = text_lines.select("log_offset", "value").where(F.col("value").isNotNull())
    lines = rows if landed else records_by_offset(rows)
    return (
        lines.select("log_offset", F.explode(line_words(F.col("value"))).alias("word"))
        .groupBy("log_offset", "word")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def word_count_history(per_line: DataFrame) -> DataFrame:
    """``word, log_offset, n``: a word's running count after each line that holds it, from
    :func:`words_per_line`. The two-level running sum keeps a frequent word from landing in one
    task."""
    return running_sum(per_line, ["word"], "log_offset", "c", "n").select("word", "log_offset", "n")


def trending_words(text_lines: DataFrame, per_day: int = TRENDING_PER_DAY) -> DataFrame:
    """``day, rank, word, n, n_before``: the words whose count rose most since the day before.

    A line belongs to the UTC day of its ``ts``; equal rises are in the order of the words. Each count
    also stands as the count before of the next day, so one grouping compares the two days, and Spark
    cuts every task's words to the leading ones before it brings a day together.
    """
    lines = distinct_records(
        text_lines.where("value IS NOT NULL").select("log_offset", utc_day(F.col("ts")).alias("day"), "value")
    )
    words = lines.select("day", F.explode(line_words(F.col("value"))).alias("word"))
    counts = words.groupBy("day", "word").agg(F.count("*").alias("n"))
    none = F.lit(0).cast("long")
    today = F.struct("day", F.col("n").alias("n"), none.alias("n_before"))
    tomorrow = F.struct(F.date_add("day", 1).alias("day"), none.alias("n"), F.col("n").alias("n_before"))
    both = counts.select("word", F.inline(F.array(today, tomorrow)))
    rising = both.groupBy("day", "word").agg(F.sum("n").alias("n"), F.sum("n_before").alias("n_before")).where("n > n_before")
    order = Window.partitionBy("day").orderBy((F.col("n_before") - F.col("n")), "word")
    ranked = rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_day)
    return ranked.select("day", "rank", "word", "n", "n_before")


def frequent_words(
    text_lines: DataFrame, support: float = FREQUENT_SUPPORT, error: float = FREQUENT_ERROR, landed: bool = False
) -> DataFrame:
    """``word, n_est``: words making up at least ``support`` of all words, counts within ``error``."""
    words = line_records(text_lines, landed).select(F.explode(line_words(F.col("value"))).alias("word"))
    return frequent_items(words, "word", support, error, out_item="word", out_count="n_est")


def distinct_word_estimate(text_lines: DataFrame) -> DataFrame:
    """``n_words``: estimated number of distinct words. Copies of a line add no new word, so
    the de-duplication shuffle is skipped."""
    words = text_lines.where(F.col("value").isNotNull()).select(
        F.explode(line_words(F.col("value"))).alias("word")
    )
    return approx_distinct(words, "word", out_col="n_words")


def merge_lines(spark: SparkSession, text_lines: DataFrame, table_dir: str) -> DataFrame:
    """Adds the words of line records newer than a stored word count table's merged offset.

    The stored table is versioned (see :mod:`keyedflow.sources.versioned`): new words are
    inserted, known words get their new occurrences added, and the greatest merged offset is
    recorded with the new version, so repeating a merge adds nothing. Returns the current table.
    """
    current, merged_through, version = read_versioned(spark, table_dir)
    newer = text_lines if merged_through is None else text_lines.where(F.col("log_offset") > merged_through)
    newest = newer.agg(F.max("log_offset")).first()[0]
    if newest is None:
        return current if current is not None else spark.createDataFrame([], WORD_COUNTS)
    delta = word_counts(newer)
    if current is None:
        merged = delta
    else:
        merged = delta.alias("d").join(current.alias("c"), "word", "full_outer").select(
            "word", (F.coalesce(F.col("c.n"), F.lit(0)) + F.coalesce(F.col("d.n"), F.lit(0))).alias("n")
        )
    through = newest if merged_through is None else max(newest, merged_through)
    return commit_version(spark, table_dir, merged, version + 1, through)


# ---- jobs ---------------------------------------------------------------------------------


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts words over ``text_lines`` and stores the counts as a table keyed by word."""
    counts = word_counts(read_table(spark, data_dir, "text_lines"))
    return write_table(counts, new_path(spark, "word_count"))


def landed_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands ``text_lines`` once as a log with one row per offset (one range shuffle that removes
    redelivered copies), then counts words on the landed log without a de-duplication of its
    own. Later jobs over the same landed log skip that shuffle too."""
    log = land_log(spark, read_table(spark, data_dir, "text_lines"), new_path(spark, "text_lines_landed"))
    return word_counts(log, landed=True)


def line_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of ``text_lines`` with its line offset and position."""
    return word_occurrences(read_table(spark, data_dir, "text_lines"))


def word_count_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count history. The shuffle that removes copies cuts the buckets; the per-line counts are
    written once and read by both levels of the running sum."""
    lines = one_per_offset(read_table(spark, data_dir, "text_lines").where(F.col("value").isNotNull()))
    return word_count_history(store_buckets(words_per_line(lines, landed=True), new_path(spark, "words_per_line")))


def word_count_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the stored word count from the first half of the offset range, merges the rest,
    then merges again (which changes nothing). The result equals a full recount."""
    log = read_table(spark, data_dir, "text_lines")
    lo, hi = log.agg(F.min("log_offset"), F.max("log_offset")).first()
    cutoff = (lo + hi) // 2 if lo is not None else 0
    table_dir = new_path(spark, "word_count_table")
    merge_lines(spark, log.where(F.col("log_offset") <= cutoff), table_dir)
    merge_lines(spark, log, table_dir)
    return merge_lines(spark, log, table_dir)


def trending_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 words of each day in ``text_lines`` that gained most on the day before."""
    return trending_words(read_table(spark, data_dir, "text_lines"))


def frequent_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all words of ``text_lines``, counts within 0.01% of the total."""
    return frequent_words(read_table(spark, data_dir, "text_lines"))


def distinct_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words of ``text_lines``, for sizing word count state."""
    return distinct_word_estimate(read_table(spark, data_dir, "text_lines"))


# ---- the same results in DuckDB SQL ( over a view named text_lines) ----------------------------------

# DuckDB's lower() uses the simple case mapping; the two rules of the full mapping that matter
# here are applied first: capital dotted I becomes i + U+0307, and a capital sigma that ends a
# word becomes a final sigma.
_WORDS_OF_LINES_SQL = r"""
line_records AS (
    SELECT DISTINCT ON (log_offset) log_offset, value
    FROM text_lines WHERE value IS NOT NULL
),
lowered AS (
    SELECT log_offset,
           lower(regexp_replace(replace(value, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS v
    FROM line_records
),
occurrences AS (
    SELECT log_offset, unnest(
        CASE WHEN v = '' THEN ['']
             WHEN NOT regexp_matches(v, '[^ \t\n\x0B\f\r]') THEN []::VARCHAR[]
             ELSE regexp_split_to_array(regexp_replace(v, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
        END) AS word
    FROM lowered
)"""

WORD_COUNT_SQL = f"""
WITH {_WORDS_OF_LINES_SQL}
SELECT word, count(*)::BIGINT AS n FROM occurrences GROUP BY word
"""

WORD_COUNT_HISTORY_SQL = f"""
WITH {_WORDS_OF_LINES_SQL},
per_line AS (SELECT word, log_offset, count(*) AS c FROM occurrences GROUP BY word, log_offset)
SELECT word, log_offset,
       sum(c) OVER (PARTITION BY word ORDER BY log_offset)::BIGINT AS n
FROM per_line
"""

LINE_TOKENS_SQL = r"""
WITH line_records AS (
    SELECT DISTINCT ON (log_offset) log_offset, value
    FROM text_lines WHERE value IS NOT NULL
),
lowered AS (
    SELECT log_offset,
           lower(regexp_replace(replace(value, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS v
    FROM line_records
),
arrays AS (
    SELECT log_offset,
        CASE WHEN v = '' THEN ['']
             WHEN NOT regexp_matches(v, '[^ \t\n\x0B\f\r]') THEN []::VARCHAR[]
             ELSE regexp_split_to_array(regexp_replace(v, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]+')
        END AS words
    FROM lowered
)
SELECT log_offset, unnest(range(0, len(words)))::INTEGER AS pos, unnest(words) AS word
FROM arrays
"""
