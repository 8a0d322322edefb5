"""Histories that grow as a log arrives, against the batch histories of the whole log."""

import pytest

from keyedflow.plans import balances, votes, words
from keyedflow.session import new_path
from keyedflow.streaming import (
    BALANCE_LEDGER,
    COLOR_LEDGER,
    WORD_LEDGER,
    read_ledger,
    start_balance_history,
    start_color_count_history,
    start_word_count_history,
)

from .conftest import in_buckets, make_log, spark_rows
from .test_balances import DEPOSIT, F4
from .test_streaming import drop_last_commit, land, run
from .test_votes import F2
from .test_words import F1

JOBS = {
    "balances": (start_balance_history, BALANCE_LEDGER, F4, "deposit_records", DEPOSIT),
    "words": (start_word_count_history, WORD_LEDGER, F1, "text_lines", "string"),
    "colours": (start_color_count_history, COLOR_LEDGER, F2, "color_votes", "string"),
}


def batch_history(name, log):
    if name == "balances":
        return balances.balance_history(in_buckets(balances.counted_deposits(log), "log_offset", 2))
    if name == "words":
        return words.word_count_history(in_buckets(words.words_per_line(log), "log_offset", 2))
    return votes.color_count_history(votes.color_changes(in_buckets(votes.valid_vote_log(log), "log_offset", 2)))


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("order", ["in order", "backwards"])
def test_a_ledger_equals_the_batch_history(spark, name, order):
    start, ledger, rows, table, kind = JOBS[name]
    source, out, checkpoint = (new_path(spark, n) for n in ("source", "ledger", "checkpoint"))
    third = -(-len(rows) // 3)
    parts = [rows[i : i + third] for i in range(0, len(rows), third)]
    # the last part comes again at the end: redelivered records count once
    parts = (parts if order == "in order" else parts[::-1]) + parts[-1:]
    for n, part in enumerate(parts):
        land(spark, part, source, table, kind)
        run(start(spark, source, out, checkpoint))
        if n == 1:
            drop_last_commit(checkpoint)
    want = batch_history(name, make_log(spark, rows, kind))
    assert spark_rows(read_ledger(spark, out, ledger), want.columns) == spark_rows(want)


def test_a_late_vote_withdraws_the_change_after_it(spark):
    source, out, checkpoint = (new_path(spark, n) for n in ("source", "ledger", "checkpoint"))
    land(spark, [(1, None, "ann,red"), (5, None, "ann,blue"), (6, None, "bob,blue")], source, "color_votes")
    run(start_color_count_history(spark, source, out, checkpoint))
    land(spark, [(3, None, "ann,blue")], source, "color_votes")
    run(start_color_count_history(spark, source, out, checkpoint))
    got = spark_rows(read_ledger(spark, out, COLOR_LEDGER))
    assert got == [(1, "RED", 1), (3, "BLUE", 1), (3, "RED", 0), (6, "BLUE", 2)]


def test_colour_counts_in_wire_form(spark, duck):
    con = duck("odd")
    counts = dict(con.sql(votes.FAVOURITE_COLOR_COUNT_SQL).fetchall())
    wire = dict(con.sql(votes.COLOR_COUNT_RECORDS_SQL).fetchall())
    assert {k: int.from_bytes(v, "big") for k, v in wire.items()} == counts and counts
