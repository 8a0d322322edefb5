"""The favourite colour job between topics, the order of unkeyed records, and case mapping in any locale."""

import datetime as dt
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import votes
from keyedflow.session import new_path
from keyedflow.sources.logs import decode_kafka_records
from keyedflow.sources.topic import append_to_topic, read_topic
from keyedflow.sources.update_log import read_update_log
from keyedflow.streaming import COLOR_COUNT_SCHEMA, start_topic_color_counts, start_vote_topic

from .conftest import make_log, spark_rows
from .test_streaming import drop_last_commit, land, run, split
from .test_votes import F2


def places(spark, topic):
    return {(bytes(r["key"]), bytes(r["value"]), r["timestamp"]): (r["partition"], r["offset"]) for r in read_topic(spark, topic).collect()}


@pytest.mark.parametrize("partitions", [1, 5])
def test_counts_through_a_staged_topic_survive_crashes(spark, partitions):
    source, staged, sink = (new_path(spark, n) for n in ("src", "staged", "sink"))
    c1, c2 = new_path(spark, "c1"), new_path(spark, "c2")
    before = {}
    for rows in split(F2, 3, 7):
        land(spark, rows, source, "color_votes")
        run(start_vote_topic(spark, source, staged, c1, max_files_per_trigger=1, partitions=partitions))
        run(start_topic_color_counts(spark, staged, sink, c2))
        now = places(spark, staged)
        # records keep their places when the last batch is written again
        assert before.items() <= now.items()
        before = now
        drop_last_commit(c1)
        drop_last_commit(c2)
    run(start_vote_topic(spark, source, staged, c1, max_files_per_trigger=1, partitions=partitions))
    run(start_topic_color_counts(spark, staged, sink, c2))
    assert places(spark, staged) == before
    log = make_log(spark, F2)
    assert spark_rows(read_update_log(spark, sink, ["color"], COLOR_COUNT_SCHEMA)) == spark_rows(votes.favourite_color_counts(log))

    records = read_topic(spark, staged).withColumns({"user": F.col("key").cast("string"), "color": F.col("value").cast("string")})
    by_partition = {}
    for r in sorted(records.collect(), key=lambda r: (r["partition"], r["offset"])):
        by_partition.setdefault(r["partition"], []).append((r["user"], r["color"], r["offset"]))
    assert all([o for *_, o in rows] == list(range(len(rows))) for rows in by_partition.values())
    want = spark_rows(votes.valid_vote_log(log), ["log_offset", "user", "color"])
    for user in {u for _, u, _ in want}:
        kept = [[c for u, c, _ in rows if u == user] for rows in by_partition.values()]
        assert [c for c in kept if c] == [[c for _, u, c in sorted(want) if u == user]]


def test_an_empty_batch_leaves_the_topic_as_it_is(spark):
    topic = new_path(spark, "topic")
    rows = spark.createDataFrame([("a", "x", dt.datetime(2026, 2, 2), 5), (None, "y", None, 6)], "key string, value string, timestamp timestamp, at long")
    for batch_id, batch in enumerate((rows, rows.limit(0), rows)):
        append_to_topic(batch, batch_id, topic, 1, "at")
    assert sorted(r["offset"] for r in read_topic(spark, topic).collect()) == [0, 1, 2, 3]
    assert read_topic(spark, new_path(spark, "nothing")).count() == 0


def kafka_votes(spark):
    """Raw votes without keys: the later one of kim lies in the lower partition, at a lower offset."""
    t = dt.datetime(2026, 2, 2)
    rows = [(None, b"kim,blue", 1, 90, t), (None, b"kim,red", 0, 3, t + dt.timedelta(seconds=5)), (None, b"lee,blue", 1, 91, t)]
    return spark.createDataFrame(rows, "key binary, value binary, partition int, offset long, timestamp timestamp")


def test_a_later_vote_in_a_lower_partition_wins(spark):
    log = decode_kafka_records(kafka_votes(spark))
    assert spark_rows(votes.current_votes(log), ["user", "color"]) == [("kim", "RED"), ("lee", "BLUE")]
    assert spark_rows(votes.favourite_color_counts(log)) == [("BLUE", 1), ("RED", 1)]


def test_a_later_vote_in_a_lower_partition_wins_in_a_stream(spark):
    raw, staged, sink = (new_path(spark, n) for n in ("raw", "staged", "sink"))
    kafka_votes(spark).coalesce(1).write.parquet(raw)
    stream = decode_kafka_records(spark.readStream.schema(kafka_votes(spark).schema).parquet(raw))
    run(start_vote_topic(spark, stream, staged, new_path(spark, "c1")))
    run(start_topic_color_counts(spark, staged, sink, new_path(spark, "c2")))
    assert spark_rows(read_update_log(spark, sink, ["color"], COLOR_COUNT_SCHEMA)) == [("BLUE", 1), ("RED", 1)]


TURKISH = """
from pyspark.sql import SparkSession, functions as F
from keyedflow.functions.text import line_words
from keyedflow.functions.votes import is_valid_vote, vote_color, vote_user
options = "-Duser.language=tr -Duser.country=TR"
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.driver.extraJavaOptions", options).getOrCreate()
row = spark.createDataFrame([("DIVI é", "ÉLİS I,white")], "line string, vote string").select(
    F.lower("line"), line_words(F.col("line")), vote_user(F.col("vote")), vote_color(F.col("vote"))).first()
print(ascii(tuple(row)))
"""


def test_case_mapping_does_not_follow_the_locale():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([repo, os.environ.get("PYTHONPATH", "")]))
    out = subprocess.run([sys.executable, "-c", TURKISH], env=env, capture_output=True, text=True, timeout=300, check=True).stdout
    plain, words, user, color = eval(out.strip().splitlines()[-1])
    assert plain != "divi é"  # the JVM does have the Turkish locale
    assert (words, user, color) == (["divi", "é"], "éli̇s i", "WHITE")
