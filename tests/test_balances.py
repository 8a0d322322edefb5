import pytest
from pyspark.sql import functions as F

from keyedflow.plans import balances
from keyedflow.session import new_path
from keyedflow.sources.logs import read_table
from keyedflow.sources.tables import append_new_records

from .conftest import assert_same, data_dir, in_buckets, make_log, spark_rows

DEPOSIT = "struct<id:int, customer_name:string, deposited_at:string, amount_deposited:int>"

# Deposits covering a start from zero, a total beyond 32 bits, a repeated record, a last record
# with an older time, a null name, a null key, a null value, case-sensitive keys and a
# redelivered record (offset 2 twice).
F4 = [
    (0, "Ana", (0, "Ana", "2024-01-01T10:00:00Z", 100)),
    (1, "Ben", (0, "Ben", "2024-01-01T10:00:01Z", 2147483647)),
    (2, "Ana", (0, "Ana", "2024-01-01T10:00:00Z", 100)),
    (2, "Ana", (0, "Ana", "2024-01-01T10:00:00Z", 100)),
    (3, "Ana", (7, "Anna", "2024-01-01T09:00:00Z", -30)),
    (4, "Ben", (0, None, "2024-01-01T10:00:02Z", 1)),
    (5, None, (0, "Cy", "2024-01-01T10:00:03Z", 5)),
    (6, "Ana", None),
    (7, "ana", (0, "ana", "2024-01-01T10:00:04Z", 0)),
]


def f4(spark):
    return make_log(spark, F4, DEPOSIT)


def test_balances_fixture(spark):
    got = spark_rows(balances.balances(balances.counted_deposits(f4(spark))))
    assert got == sorted(
        [
            ("Ana", 7, "Anna", "2024-01-01T09:00:00Z", 170),
            ("Ben", 0, None, "2024-01-01T10:00:02Z", 2147483648),
            ("ana", 0, "ana", "2024-01-01T10:00:04Z", 0),
        ],
        key=repr,
    )


def test_history_fixture(spark):
    log = f4(spark)
    hist = spark_rows(balances.balance_history(in_buckets(balances.counted_deposits(log), "log_offset", 5)), ["log_offset", "balance"])
    assert hist == [(0, 100), (1, 2147483647), (2, 200), (3, 170), (4, 2147483648), (7, 0)]


def test_metrics_fixture(spark):
    row = balances.log_metrics(f4(spark)).first().asDict()
    assert row == {"n_rows": 9, "n_records": 8, "n_null_key": 1, "n_null_value": 1,
                   "amount_total": 100 + 2147483647 + 100 - 30 + 1 + 5 + 0}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_balance_queries_match_oracles(spark, duck, folder):
    log = read_table(spark, data_dir(folder), "deposit_records")
    con = duck(folder)
    assert_same(balances.balances(balances.counted_deposits(log)), con, balances.BANK_BALANCE_SQL)
    assert_same(balances.log_metrics(log), con, balances.DEPOSIT_LOG_METRICS_SQL)
    assert_same(balances.balance_history(in_buckets(balances.counted_deposits(log), "log_offset", 5)), con, balances.BALANCE_HISTORY_SQL)


@pytest.mark.parametrize("cut_fraction", [0.0, 0.37, 1.0])
def test_incremental_merge_equals_full_recount(spark, duck, cut_fraction):
    log = read_table(spark, data_dir("odd"), "deposit_records")
    lo, hi = log.agg(F.min("log_offset"), F.max("log_offset")).first()
    cutoff = int(lo + (hi - lo) * cut_fraction) - (1 if cut_fraction == 0.0 else 0)
    table_dir = new_path(spark, "balance_table_test")
    balances.merge_deposits(spark, log.where(F.col("log_offset") <= cutoff), table_dir)
    merged = balances.merge_deposits(spark, log, table_dir)
    assert_same(merged, duck("odd"), balances.BANK_BALANCE_SQL)
    again = balances.merge_deposits(spark, log, table_dir)
    assert_same(again, duck("odd"), balances.BANK_BALANCE_SQL)


def test_landing_is_idempotent(spark, duck):
    log = read_table(spark, data_dir("odd"), "deposit_records")
    path = new_path(spark, "land_test")
    flat = balances.flatten_deposits(log)
    lo, hi = log.agg(F.min("log_offset"), F.max("log_offset")).first()
    first_half = flat.where(F.col("log_offset") <= lo + (hi - lo) // 3)
    append_new_records(spark, first_half, path)
    append_new_records(spark, flat, path)
    table = append_new_records(spark, flat, path)
    assert_same(table, duck("odd"), balances.LAND_DEPOSIT_LOG_SQL)


def test_metrics_of_an_empty_log_are_zero(spark):
    value = "struct<id:int,customer_name:string,deposited_at:string,amount_deposited:int>"
    assert tuple(balances.log_metrics(make_log(spark, [], value)).first()) == (0, 0, 0, 0, 0)
