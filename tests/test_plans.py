"""Checks on physical plans: pushed-down filters, pruned columns, shuffles and Python use."""

from keyedflow.plans import balances, upserts, votes, words
from keyedflow.sources.logs import read_table

from .conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_count_runs_in_the_jvm_with_two_shuffles(spark):
    p = plan(words.word_counts(read_table(spark, data_dir("sf0.001"), "text_lines")))
    assert "Python" not in p and "ArrowEval" not in p
    assert p.count("Exchange hashpartitioning") == 2
    assert "PushedFilters: [IsNotNull(value)]" in p


def test_balance_prunes_columns_and_pushes_filters(spark):
    p = plan(balances.balances(balances.counted_deposits(read_table(spark, data_dir("sf0.001"), "deposit_records"))))
    assert "ReadSchema: struct<log_offset:bigint,key:string,value:struct<" in p and "ts:" not in p
    assert "IsNotNull(key)" in p and "IsNotNull(value.amount_deposited)" in p
    assert p.count("Exchange hashpartitioning") == 2
    assert "partial_sum" in p and "partial_max_by" in p


def test_latest_and_colour_counts_skip_deduplication(spark):
    up = plan(upserts.color_counts(read_table(spark, data_dir("sf0.001"), "color_upserts")))
    fav = plan(votes.favourite_color_counts(read_table(spark, data_dir("sf0.001"), "color_votes")))
    assert "Python" not in fav
    assert "hashpartitioning(log_offset" not in fav and "hashpartitioning(log_offset" not in up
