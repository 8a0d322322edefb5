"""Reports over the logs equal their DuckDB statements, in any session time zone."""

import datetime as dt

import pytest

from keyedflow.plans import balances, votes, words

from .conftest import assert_same, data_dir, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_equal_duckdb(spark, duck, folder):
    con = duck(folder)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert_same(balances.account_statements_job(spark, data_dir(folder)), con, balances.ACCOUNT_STATEMENTS_SQL)
        assert_same(balances.double_posted_deposits_job(spark, data_dir(folder)), con, balances.DOUBLE_POSTED_DEPOSITS_SQL)
        assert_same(votes.color_switches_job(spark, data_dir(folder)), con, votes.COLOR_SWITCHES_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_trending_words_compare_neighbouring_days(spark):
    days = [dt.datetime(2026, 2, d, 23, 59) for d in (2, 3, 5)]
    lines = [(1, days[0], "a a b"), (1, days[0], "a a b"), (2, days[1], "B b a c"), (3, days[2], "a"), (4, days[2], None), (5, days[2], "")]
    log = spark.createDataFrame(lines, "log_offset long, ts timestamp, value string")
    d2, d3, d5 = (d.date() for d in days)
    want = [(d2, 1, "a", 2, 0), (d2, 2, "b", 1, 0), (d3, 1, "b", 2, 1), (d3, 2, "c", 1, 0), (d5, 1, "", 1, 0), (d5, 2, "a", 1, 0)]
    assert spark_rows(words.trending_words(log)) == sorted(want, key=repr)
    assert spark_rows(words.trending_words(log, 1)) == sorted((r for r in want if r[1] == 1), key=repr)
