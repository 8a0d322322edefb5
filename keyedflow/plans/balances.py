"""Bank balances over a log of deposit records.

A deposit record is keyed by the customer name the producer used; its value holds ``id``,
``customer_name``, ``deposited_at`` (text, never parsed) and ``amount_deposited``. A customer's
balance is the 64-bit total of its deposits, and its id, name and time are those of its last
record in log order, even when that record's time is older or a field is null. Copies of a
redelivered record count once; the same content re-sent at a new offset counts again. Records
with a null key, value or amount are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.days import utc_day
from keyedflow.operators.records import distinct_records
from keyedflow.operators.running import one_per_offset, running_sum, store_buckets
from keyedflow.operators.tables import sum_with_latest
from keyedflow.session import new_path
from keyedflow.sources.logs import read_table
from keyedflow.sources.schemas import BALANCES
from keyedflow.sources.tables import append_new_records, write_table
from keyedflow.sources.versioned import commit_version, read_versioned

VALUE_FIELDS = ["id", "customer_name", "deposited_at", "amount_deposited"]
CARRIED = ["id", "customer_name", "deposited_at"]
BALANCE_COLUMNS = ["key", "id", "customer_name", "deposited_at", "balance"]


def flatten_deposits(deposit_records: DataFrame) -> DataFrame:
    """``log_offset, ts, key`` and the four value fields (null when the value is null)."""
    return deposit_records.select(
        "log_offset", "ts", "key", *[F.col(f"value.{f}").alias(f) for f in VALUE_FIELDS]
    )


def counted_deposits(deposit_records: DataFrame, landed: bool = False) -> DataFrame:
    """One row per deposit that counts: ``log_offset, key, id, customer_name, deposited_at,
    amount_deposited``. Skipped records are filtered before the de-duplication (copies are
    identical), so the shuffle carries only counted deposits. ``landed=True`` means the log was
    landed with :func:`keyedflow.sources.land_log` and already holds one row per offset, so the
    de-duplication shuffle is skipped."""
    rows = deposit_records.where(
        F.col("key").isNotNull() & F.col("value").isNotNull() & F.col("value.amount_deposited").isNotNull()
    ).select("log_offset", "key", *[F.col(f"value.{f}").alias(f) for f in VALUE_FIELDS])
    return rows if landed else distinct_records(rows)


def balances(deposits: DataFrame) -> DataFrame:
    """``key, id, customer_name, deposited_at, balance`` from counted deposits."""
    return sum_with_latest(deposits, "key", "log_offset", F.col("amount_deposited"), CARRIED)


def balance_history(deposits: DataFrame) -> DataFrame:
    """Each counted deposit with the key's balance right after it, in log order."""
    return running_sum(deposits, ["key"], "log_offset", "amount_deposited", "balance").select(
        "log_offset", "key", *CARRIED, "balance"
    )


def log_metrics(deposit_records: DataFrame) -> DataFrame:
    """One row: rows read, records, records without key, records without value, amount total.

    Rows are first reduced to one per offset (a shuffle of four narrow columns), then summed in a
    single global aggregate.
    """
    per_record = deposit_records.groupBy("log_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.col("key").isNull()).alias("no_key"),
        F.first(F.col("value").isNull()).alias("no_value"),
        F.first("value.amount_deposited").alias("amount"),
    )
    return per_record.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.count_if("no_key").cast("long").alias("n_null_key"),
        F.count_if("no_value").cast("long").alias("n_null_value"),
        F.coalesce(F.sum(F.when(~F.col("no_value"), F.col("amount").cast("long"))), F.lit(0)).alias("amount_total"),
    )


def account_statements(deposit_records: DataFrame) -> DataFrame:
    """``key, day, opening, n_records, paid_in, reversed, closing`` for each day a key has deposits.

    A record belongs to the UTC day of its ``ts``. Deposits are first added up per key and day, so
    the running total of a customer is a window over one small row per day.
    """
    amount = F.col("value.amount_deposited").cast("long").alias("amount")
    counted = distinct_records(
        deposit_records.where("key IS NOT NULL AND value.amount_deposited IS NOT NULL").select(
            "log_offset", "key", utc_day(F.col("ts")).alias("day"), amount
        )
    )
    days = counted.groupBy("key", "day").agg(
        F.count("*").alias("n_records"),
        F.sum(F.greatest("amount", F.lit(0))).alias("paid_in"),
        F.sum(F.least("amount", F.lit(0))).alias("reversed"),
    )
    until = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("paid_in") + F.col("reversed")).over(until)
    return days.withColumn("closing", closing).select(
        "key", "day", (F.col("closing") - F.col("paid_in") - F.col("reversed")).alias("opening"),
        "n_records", "paid_in", "reversed", "closing",
    )


def double_posted_deposits(deposit_records: DataFrame) -> DataFrame:
    """``log_offset, original_offset, key, amount_deposited`` of deposits sent again at a later offset.

    Two records are the same posting when key, id, names, producer time and amount are equal, nulls
    included. A redelivered copy has its original's offset, so it never makes a posting double.
    """
    posting = ["key", *VALUE_FIELDS]
    rows = flatten_deposits(deposit_records).where(
        "key IS NOT NULL AND deposited_at IS NOT NULL AND amount_deposited IS NOT NULL"
    ).select("log_offset", *posting)
    repeated = rows.groupBy(*posting).agg(
        F.min("log_offset").alias("original_offset"), F.max("log_offset").alias("last_offset")
    ).where("original_offset < last_offset")
    r, o = rows.alias("r"), repeated.alias("o")
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in posting]
    again = r.join(o, same).where("r.log_offset > o.original_offset")
    return distinct_records(again.select("r.log_offset", "o.original_offset", "r.key", "r.amount_deposited"))


# ---- incremental balance table ----------------------------------------------------------------


def merge_deposits(spark: SparkSession, deposit_records: DataFrame, table_dir: str) -> DataFrame:
    """Upserts deposits newer than the stored table's greatest merged offset into it.

    A new key is inserted; an existing key gets the new amounts added and its id, name and time
    replaced by those of its newest record. The result is written as a new version folder and
    only then recorded (see :mod:`keyedflow.sources.versioned`), so a crash leaves the previous
    version in force and a repeated run merges nothing twice. Returns the current table.
    """
    current, merged_through, version = read_versioned(spark, table_dir)
    newer = deposit_records if merged_through is None else deposit_records.where(F.col("log_offset") > merged_through)
    newest = newer.agg(F.max("log_offset")).first()[0]
    if newest is None:
        return current if current is not None else spark.createDataFrame([], BALANCES)
    delta = balances(counted_deposits(newer))
    if current is None:
        merged = delta
    else:
        d, c = delta.alias("d"), current.alias("c")
        merged = d.join(c, "key", "full_outer").select(
            "key",
            *[F.when(F.col("d.balance").isNotNull(), F.col(f"d.{f}")).otherwise(F.col(f"c.{f}")).alias(f) for f in CARRIED],
            (F.coalesce(F.col("c.balance"), F.lit(0)) + F.coalesce(F.col("d.balance"), F.lit(0))).alias("balance"),
        )
    through = newest if merged_through is None else max(newest, merged_through)
    return commit_version(spark, table_dir, merged, version + 1, through)


# ---- jobs ---------------------------------------------------------------------------------


def bank_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances per key, stored as a table keyed by key."""
    result = balances(counted_deposits(read_table(spark, data_dir, "deposit_records")))
    return write_table(result, new_path(spark, "bank_balance"))


def balance_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance history. The shuffle that removes copies cuts the buckets; the counted deposits are
    written once and read by both levels of the running sum."""
    log = one_per_offset(read_table(spark, data_dir, "deposit_records"))
    deposits = store_buckets(counted_deposits(log, landed=True), new_path(spark, "counted_deposits"))
    return balance_history(deposits)


def deposit_log_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, records, records without key or value, and the amount total of ``deposit_records``."""
    return log_metrics(read_table(spark, data_dir, "deposit_records"))


def account_statements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statements of every customer in ``deposit_records``."""
    return account_statements(read_table(spark, data_dir, "deposit_records"))


def double_posted_deposits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deposits in ``deposit_records`` that repeat an earlier one."""
    return double_posted_deposits(read_table(spark, data_dir, "deposit_records"))


def land_deposit_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the raw dump as an append-only log table with one row per record."""
    flat = flatten_deposits(read_table(spark, data_dir, "deposit_records"))
    return append_new_records(spark, flat, new_path(spark, "deposit_log"))


def bank_balance_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the balance table from the first half of the offset range, then merges the rest,
    then merges again (which changes nothing)."""
    log = read_table(spark, data_dir, "deposit_records")
    lo, hi = log.agg(F.min("log_offset"), F.max("log_offset")).first()
    cutoff = (lo + hi) // 2 if lo is not None else 0
    table_dir = new_path(spark, "balance_table")
    merge_deposits(spark, log.where(F.col("log_offset") <= cutoff), table_dir)
    merge_deposits(spark, log, table_dir)
    return merge_deposits(spark, log, table_dir)


# ---- the same results in DuckDB SQL ( over a view named deposit_records) -----------------------------

_COUNTED_SQL = """
counted AS (
    SELECT DISTINCT ON (log_offset) log_offset, key,
           struct_extract(value, 'id') AS id,
           struct_extract(value, 'customer_name') AS customer_name,
           struct_extract(value, 'deposited_at') AS deposited_at,
           struct_extract(value, 'amount_deposited') AS amount
    FROM deposit_records
    WHERE key IS NOT NULL AND value IS NOT NULL AND struct_extract(value, 'amount_deposited') IS NOT NULL
)"""

BANK_BALANCE_SQL = f"""
WITH {_COUNTED_SQL}
SELECT key, arg_max_null(id, log_offset) AS id, arg_max_null(customer_name, log_offset) AS customer_name,
       arg_max_null(deposited_at, log_offset) AS deposited_at, sum(amount)::BIGINT AS balance
FROM counted GROUP BY key
"""

BALANCE_HISTORY_SQL = f"""
WITH {_COUNTED_SQL}
SELECT log_offset, key, id, customer_name, deposited_at,
       sum(amount) OVER (PARTITION BY key ORDER BY log_offset)::BIGINT AS balance
FROM counted
"""

DEPOSIT_LOG_METRICS_SQL = """
WITH per_record AS (
    SELECT log_offset, count(*) AS copies, bool_or(key IS NULL) AS no_key, bool_or(value IS NULL) AS no_value,
           max(struct_extract(value, 'amount_deposited')) AS amount
    FROM deposit_records GROUP BY log_offset
)
SELECT sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_records,
       count(*) FILTER (WHERE no_key)::BIGINT AS n_null_key,
       count(*) FILTER (WHERE no_value)::BIGINT AS n_null_value,
       coalesce(sum(amount) FILTER (WHERE NOT no_value), 0)::BIGINT AS amount_total
FROM per_record
"""

# ts is returned as UTC wall-clock time without a zone, as Spark returns its TIMESTAMP.
LAND_DEPOSIT_LOG_SQL = """
SELECT DISTINCT ON (log_offset) log_offset, timezone('UTC', ts) AS ts, key,
       struct_extract(value, 'id') AS id,
       struct_extract(value, 'customer_name') AS customer_name,
       struct_extract(value, 'deposited_at') AS deposited_at,
       struct_extract(value, 'amount_deposited') AS amount_deposited
FROM deposit_records
"""

ACCOUNT_STATEMENTS_SQL = """
WITH records AS (
    SELECT DISTINCT ON (log_offset) key, CAST(timezone('UTC', ts) AS DATE) AS day, struct_extract(value, 'amount_deposited') AS amount
    FROM deposit_records WHERE key IS NOT NULL AND struct_extract(value, 'amount_deposited') IS NOT NULL
),
days AS (
    SELECT key, day, count(*) AS n_records, coalesce(sum(amount) FILTER (WHERE amount > 0), 0)::BIGINT AS paid_in,
           coalesce(sum(amount) FILTER (WHERE amount < 0), 0)::BIGINT AS reversed
    FROM records GROUP BY key, day
)
SELECT *, (closing - paid_in - reversed)::BIGINT AS opening
FROM (SELECT *, sum(paid_in + reversed) OVER (PARTITION BY key ORDER BY day)::BIGINT AS closing FROM days)
"""

DOUBLE_POSTED_DEPOSITS_SQL = f"""
WITH {_COUNTED_SQL},
firsts AS (
    SELECT log_offset, key, amount,
           min(log_offset) OVER (PARTITION BY key, id, customer_name, deposited_at, amount) AS original_offset
    FROM counted WHERE deposited_at IS NOT NULL
)
SELECT log_offset, original_offset, key, amount AS amount_deposited FROM firsts WHERE log_offset > original_offset
"""
