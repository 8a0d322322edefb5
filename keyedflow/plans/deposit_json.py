"""Deposits as JSON text: export in the producer's shape, strict ingest with a rejects
quarantine, and balances over the accepted records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.deposits import decode_deposit_json, deposit_json
from keyedflow.operators.records import distinct_records
from keyedflow.operators.tables import sum_with_latest
from keyedflow.plans.balances import CARRIED
from keyedflow.session import new_path, path_exists
from keyedflow.sources.logs import read_table
from keyedflow.sources.schemas import ACCEPTED_DEPOSITS, REJECTED_RECORDS
from keyedflow.sources.tables import write_table

DECODED_FIELDS = ["id", "customer_name", "deposited_at", "amount_deposited"]
ACCEPTED_COLUMNS = ["log_offset", "key", *DECODED_FIELDS]
REJECTED_COLUMNS = ["log_offset", "key", "value"]


def export_json(deposit_records: DataFrame, landed: bool = False) -> DataFrame:
    """``log_offset, key, json`` for every record with a value, null keys included."""
    rows = deposit_records.where(F.col("value").isNotNull()).select("log_offset", "key", "value")
    recs = rows if landed else distinct_records(rows)
    v = F.col("value")
    return recs.select(
        "log_offset",
        "key",
        deposit_json(v["id"], v["customer_name"], v["deposited_at"], v["amount_deposited"]).alias("json"),
    )


def decode_json_log(deposit_json_log: DataFrame, landed: bool = False) -> DataFrame:
    """One row per record: ``log_offset, key, value, accepted`` and the decoded fields.

    ``value`` (the raw text) is kept only for rejected records, which is all the quarantine needs.
    """
    rows = deposit_json_log.select("log_offset", "key", "value")
    recs = rows if landed else distinct_records(rows)
    d = decode_deposit_json(F.col("value")).alias("d")
    return recs.select("log_offset", "key", "value", d).select(
        "log_offset",
        "key",
        F.when(~F.col("d.accepted"), F.col("value")).alias("value"),
        *[F.col(f"d.{f}").alias(f) for f in DECODED_FIELDS],
        F.col("d.accepted").alias("accepted"),
    )


def write_decoded(decoded: DataFrame, path: str) -> str:
    """Writes decoded records once, split into ``accepted=true`` (typed deposits) and
    ``accepted=false`` (the quarantine with raw text)."""
    decoded.write.mode("overwrite").partitionBy("accepted").parquet(path)
    return path


def _part(spark: SparkSession, path: str, accepted: bool, columns: list[str]) -> DataFrame:
    folder = f"{path.rstrip('/')}/accepted={'true' if accepted else 'false'}"
    if not path_exists(spark, folder):
        return spark.createDataFrame([], ACCEPTED_DEPOSITS if accepted else REJECTED_RECORDS)
    return spark.read.parquet(folder).select(*columns)


def accepted_part(spark: SparkSession, path: str) -> DataFrame:
    """The typed deposits of a folder written by :func:`write_decoded`."""
    return _part(spark, path, True, ACCEPTED_COLUMNS)


def rejected_part(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine (raw text of rejected records) of a folder written by :func:`write_decoded`."""
    return _part(spark, path, False, REJECTED_COLUMNS)


def json_balances(accepted: DataFrame) -> DataFrame:
    """``key, id, customer_name, deposited_at, balance`` over accepted deposits with a key."""
    keyed = accepted.where(F.col("key").isNotNull())
    return sum_with_latest(keyed, "key", "log_offset", F.col("amount_deposited"), CARRIED)


# ---- jobs ---------------------------------------------------------------------------------


def deposit_json_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports deposits as JSON: a table of ``log_offset, key, json`` and text files of the
    JSON lines next to it (``<table>_lines``)."""
    path = new_path(spark, "deposit_json_export")
    table = write_table(export_json(read_table(spark, data_dir, "deposit_records")), path)
    table.select("json").write.mode("overwrite").text(f"{path}_lines")
    return table


def _decoded_path(spark: SparkSession, data_dir: str) -> str:
    return write_decoded(decode_json_log(read_table(spark, data_dir, "deposit_json")), new_path(spark, "deposit_json_decoded"))


def deposit_json_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed deposits; rejected records go to the quarantine part of the same folder."""
    return accepted_part(spark, _decoded_path(spark, data_dir))


def deposit_json_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of ``deposit_json``: every record that cannot be accepted, with its raw text."""
    return rejected_part(spark, _decoded_path(spark, data_dir))


def bank_balance_from_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balances from JSON deposits; rejected records are written to the quarantine first."""
    return json_balances(accepted_part(spark, _decoded_path(spark, data_dir)))


# ---- the same results in DuckDB SQL ( over a view named deposit_records) -----------------------------

DEPOSIT_JSON_EXPORT_SQL = """
SELECT DISTINCT ON (log_offset) log_offset, key,
       json_object('id', struct_extract(value, 'id'),
                   'customerName', struct_extract(value, 'customer_name'),
                   'depositedAtTime', struct_extract(value, 'deposited_at'),
                   'amountDeposited', struct_extract(value, 'amount_deposited'))::VARCHAR AS json
FROM deposit_records WHERE value IS NOT NULL
"""
