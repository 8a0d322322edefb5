"""Landing a raw log once, then running jobs on it without their de-duplication shuffle."""

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import balances, deposit_json, votes, words
from keyedflow.session import new_path
from keyedflow.sources.logs import read_table
from keyedflow.sources.tables import land_log

from .conftest import assert_same, data_dir, spark_rows


def landed(spark, table):
    raw = read_table(spark, data_dir("odd"), table)
    path = new_path(spark, f"landed_{table}")
    lo, hi = raw.agg(F.min("log_offset"), F.max("log_offset")).first()
    land_log(spark, raw.where(F.col("log_offset") <= (lo + hi) // 2), path)
    land_log(spark, raw, path)
    return raw, land_log(spark, raw, path)


def test_landed_logs_give_the_same_results(spark, duck):
    con = duck("odd")
    raw, text = landed(spark, "text_lines")
    assert text.count() == raw.select("log_offset").distinct().count()
    assert_same(words.word_counts(text, landed=True), con, words.WORD_COUNT_SQL)
    assert_same(words.word_occurrences(text, landed=True), con, words.LINE_TOKENS_SQL)
    _, deposits = landed(spark, "deposit_records")
    assert_same(balances.balances(balances.counted_deposits(deposits, landed=True)), con, balances.BANK_BALANCE_SQL)
    assert_same(deposit_json.export_json(deposits, landed=True), con, deposit_json.DEPOSIT_JSON_EXPORT_SQL)
    _, vote_log = landed(spark, "color_votes")
    assert_same(votes.valid_vote_log(vote_log, landed=True), con, votes.VALID_VOTES_LOG_SQL)
    assert_same(votes.invalid_vote_log(vote_log, landed=True), con, votes.INVALID_VOTES_SQL)
    raw_json, json_log = landed(spark, "deposit_json")
    assert spark_rows(deposit_json.decode_json_log(json_log, landed=True)) == spark_rows(
        deposit_json.decode_json_log(raw_json)
    )


@pytest.mark.parametrize("landed_flag,shuffles", [(False, 2), (True, 1)])
def test_landed_word_count_skips_the_deduplication_shuffle(spark, landed_flag, shuffles):
    log = read_table(spark, data_dir("sf0.001"), "text_lines")
    plan = words.word_counts(log, landed=landed_flag)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == shuffles
