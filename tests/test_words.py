import collections

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.text import line_words
from keyedflow.plans import words
from keyedflow.sources.logs import read_table

from .conftest import assert_same, data_dir, in_buckets, make_log, spark_rows

# Fixture lines covering case, leading/trailing white space, empty and blank lines, punctuation,
# copies of a redelivered record (offset 5 twice) and a null line.
F1 = [
    (0, None, "Hello hello World"),
    (1, None, " hello"),
    (2, None, "world "),
    (3, None, ""),
    (4, None, "   "),
    (5, None, "hello,\tworld\n"),
    (5, None, "hello,\tworld\n"),
    (6, None, None),
]


def test_line_words_split_rules(spark):
    df = spark.createDataFrame(
        [(" hello",), ("world ",), ("",), ("   ",), ("a\x0bb\x0cc\rd",), ("x y　z",), ("İ ΟΔΟΣ ΣΑΣ",)], "v string"
    )
    got = [r[0] for r in df.select(line_words(F.col("v"))).collect()]
    assert got == [
        ["", "hello"],
        ["world"],
        [""],
        [],
        ["a", "b", "c", "d"],
        ["x y　z"],
        ["i̇", "οδος", "σας"],
    ]


def test_word_counts_fixture(spark):
    counts = dict(spark_rows(words.word_counts(make_log(spark, F1))))
    assert counts == {"hello": 3, "world": 3, "": 2, "hello,": 1}


def test_word_occurrences_fixture(spark):
    rows = spark_rows(words.word_occurrences(make_log(spark, F1)), ["log_offset", "pos", "word"])
    assert rows == sorted(
        [(0, 0, "hello"), (0, 1, "hello"), (0, 2, "world"), (1, 0, ""), (1, 1, "hello"), (2, 0, "world"),
         (3, 0, ""), (5, 0, "hello,"), (5, 1, "world")],
        key=repr,
    )


def test_history_fixture(spark):
    log = make_log(spark, F1)
    hist = spark_rows(words.word_count_history(in_buckets(words.words_per_line(log), "log_offset", 5)), ["word", "log_offset", "n"])
    assert ("hello", 0, 2) in hist and ("hello", 1, 3) in hist and ("world", 5, 3) in hist
    assert ("", 3, 2) in hist


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_count_matches_oracle(spark, duck, folder):
    log = read_table(spark, data_dir(folder), "text_lines")
    assert_same(words.word_counts(log), duck(folder), words.WORD_COUNT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_tokens_match_oracle(spark, duck, folder):
    log = read_table(spark, data_dir(folder), "text_lines")
    assert_same(words.word_occurrences(log), duck(folder), words.LINE_TOKENS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_matches_oracle_across_buckets(spark, duck, folder):
    log = read_table(spark, data_dir(folder), "text_lines")
    assert_same(words.word_count_history(in_buckets(words.words_per_line(log), "log_offset", 5)), duck(folder), words.WORD_COUNT_HISTORY_SQL)


def test_word_count_job_writes_table(spark, duck):
    out = words.word_count_job(spark, data_dir("sf0.001"))
    assert out.inputFiles()
    assert_same(out, duck("sf0.001"), words.WORD_COUNT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_words_within_bounds(spark, duck, folder):
    exact = dict(duck(folder).sql(words.WORD_COUNT_SQL).fetchall())
    total = sum(exact.values())
    got = dict(spark_rows(words.frequent_words(read_table(spark, data_dir(folder), "text_lines"))))
    s, e = words.FREQUENT_SUPPORT, words.FREQUENT_ERROR
    for w, n in exact.items():
        if n >= s * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= (s - e) * total
        assert abs(est - exact[w]) <= e * total


def test_frequent_items_tiny_budget_still_bounded(spark):
    """With a large error the per-partition summaries are heavily pruned; the bounds still hold."""
    rows = [(w,) for w, c in [("a", 500), ("b", 300), ("c", 100)] + [(f"w{i}", 1) for i in range(100)] for _ in range(c)]
    df = spark.createDataFrame(rows, "word string").repartition(7)
    from keyedflow.operators.sketches import frequent_items

    got = dict(spark_rows(frequent_items(df, "word", 0.2, 0.1)))
    exact = collections.Counter(r[0] for r in rows)
    total = len(rows)
    assert "a" in got and "b" in got
    for w, est in got.items():
        assert exact[w] >= 0.1 * total and abs(est - exact[w]) <= 0.1 * total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_words_within_two_percent(spark, duck, folder):
    exact = duck(folder).execute(f"SELECT count(*) FROM ({words.WORD_COUNT_SQL})").fetchall()[0][0]
    est = words.distinct_word_estimate(read_table(spark, data_dir(folder), "text_lines")).first()[0]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("fraction", [0.0, 0.5, 1.0])
def test_incremental_word_count_equals_full_recount(spark, duck, fraction):
    from keyedflow.session import new_path

    log = read_table(spark, data_dir("odd"), "text_lines")
    lo, hi = log.agg(F.min("log_offset"), F.max("log_offset")).first()
    cutoff = lo - 1 + int((hi - lo + 1) * fraction)
    table_dir = new_path(spark, "word_table_test")
    words.merge_lines(spark, log.where(F.col("log_offset") <= cutoff), table_dir)
    assert_same(words.merge_lines(spark, log, table_dir), duck("odd"), words.WORD_COUNT_SQL)
    assert_same(words.merge_lines(spark, log, table_dir), duck("odd"), words.WORD_COUNT_SQL)


def test_distinct_words_count_the_empty_word(spark):
    log = make_log(spark, [(1, None, ""), (2, None, "a")])
    assert round(words.distinct_word_estimate(log).first()[0]) == 2
