import pytest

from keyedflow.plans import upserts, votes
from keyedflow.sources.logs import read_table

from .conftest import assert_same, data_dir, in_buckets, make_log, spark_rows

# Votes covering case, a changed vote, invalid and padded votes, a third field, a repeated vote,
# an empty user, trailing-comma and bare-comma votes, a redelivered record and a null value.
F2 = [
    (0, None, "Ana,red"),
    (1, None, "ben,Blue"),
    (2, None, "ANA,green"),
    (3, None, "ben,yellow"),
    (4, None, "cy"),
    (5, None, "cy, red"),
    (6, None, "cy,blue,extra"),
    (6, None, "cy,blue,extra"),
    (7, None, "cy,blue"),
    (8, None, ",green"),
    (9, None, "dee,"),
    (10, None, ","),
    (11, None, None),
]

# A changelog with deletes, a delete of an unknown key, a null key and a re-insert after delete.
F3 = [
    (0, "ana", "RED"),
    (1, "ben", "RED"),
    (2, "ana", None),
    (3, "zed", None),
    (4, None, "BLUE"),
    (5, "ben", "BLUE"),
    (6, "ana", "BLUE"),
]


def test_favourite_colour_fixture(spark):
    got = dict(spark_rows(votes.favourite_color_counts(make_log(spark, F2))))
    assert got == {"RED": 0, "BLUE": 2, "GREEN": 2}


def test_valid_and_invalid_partition_the_log(spark):
    log = make_log(spark, F2)
    valid = spark_rows(votes.valid_vote_log(log))
    invalid = spark_rows(votes.invalid_vote_log(log))
    assert valid == sorted(
        [(0, "ana", "RED"), (1, "ben", "BLUE"), (2, "ana", "GREEN"), (6, "cy", "BLUE"), (7, "cy", "BLUE"), (8, "", "GREEN")],
        key=repr,
    )
    assert sorted(o for o, _ in invalid) == [3, 4, 5, 9, 10, 11]


def test_current_votes_fixture(spark):
    got = spark_rows(votes.current_votes(make_log(spark, F2)), ["user", "color", "log_offset"])
    assert got == sorted([("ana", "GREEN", 2), ("ben", "BLUE", 1), ("cy", "BLUE", 7), ("", "GREEN", 8)], key=repr)


def test_color_history_fixture(spark):
    log = make_log(spark, F2)
    deltas = votes.color_changes(in_buckets(votes.valid_votes(log), "log_offset", 5))
    got = spark_rows(votes.color_count_history(deltas), ["log_offset", "color", "n"])
    assert got == sorted(
        [(0, "RED", 1), (1, "BLUE", 1), (2, "GREEN", 1), (2, "RED", 0), (6, "BLUE", 2), (8, "GREEN", 2)], key=repr
    )


def test_upserts_fixture(spark):
    log = make_log(spark, F3)
    assert spark_rows(upserts.latest_user_colors(log), ["user", "color"]) == [("ana", "BLUE"), ("ben", "BLUE")]
    assert dict(spark_rows(upserts.color_counts(log))) == {"RED": 0, "BLUE": 2}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vote_queries_match_oracles(spark, duck, folder):
    log = read_table(spark, data_dir(folder), "color_votes")
    con = duck(folder)
    assert_same(votes.valid_vote_log(log), con, votes.VALID_VOTES_LOG_SQL)
    assert_same(votes.invalid_vote_log(log), con, votes.INVALID_VOTES_SQL)
    assert_same(votes.current_votes(log), con, votes.CURRENT_VOTES_SQL)
    assert_same(votes.favourite_color_counts(log), con, votes.FAVOURITE_COLOR_COUNT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_color_history_matches_oracle_across_buckets(spark, duck, folder):
    log = read_table(spark, data_dir(folder), "color_votes")
    hist = votes.color_count_history(votes.color_changes(in_buckets(votes.valid_votes(log), "log_offset", 5)))
    assert_same(hist, duck(folder), votes.COLOR_COUNT_HISTORY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_queries_match_oracles(spark, duck, folder):
    log = read_table(spark, data_dir(folder), "color_upserts")
    con = duck(folder)
    assert_same(upserts.latest_user_colors(log), con, upserts.LATEST_USER_COLORS_SQL)
    assert_same(upserts.color_counts(log), con, upserts.COLOR_COUNTS_FROM_UPSERTS_SQL)


def test_counts_never_negative_and_add_up(spark):
    log = read_table(spark, data_dir("odd"), "color_votes")
    counts = dict(spark_rows(votes.favourite_color_counts(log)))
    assert all(n >= 0 for n in counts.values())
    assert sum(counts.values()) == votes.current_votes(log).count()
