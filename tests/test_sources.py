import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from keyedflow.__main__ import main as cli_main
from keyedflow.operators.records import observe_records, record_metrics
from keyedflow.plans.words import merge_lines
from keyedflow.session import new_path
from keyedflow.sources.logs import decode_kafka_records, encode_kafka_count, kafka_source_options
from keyedflow.sources.tables import land_log
from keyedflow.sources.update_log import publish_batch, read_update_log
from keyedflow.streaming import WORD_COUNT_SCHEMA

from .conftest import data_dir, make_log, spark_rows


def test_kafka_records_map_to_log_columns(spark):
    ts = dt.datetime(2026, 2, 2, 10, 0, 0)
    raw = spark.createDataFrame(
        [(b"ana", b"ana,red", "votes", 0, 41, ts), (None, b"ben,blue", "votes", 1, 41, ts)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    got = spark_rows(decode_kafka_records(raw), ["log_offset", "key", "value", "log_partition"])
    assert got == sorted([(41, "ana", "ana,red", 0), ((1 << 48) + 41, None, "ben,blue", 1)], key=repr)
    opts = kafka_source_options("broker:9092", "votes")
    assert opts["startingOffsets"] == "earliest" and opts["kafka.isolation.level"] == "read_committed"


def test_counts_encode_as_eight_byte_big_endian(spark):
    df = spark.createDataFrame([("a", 1), ("b", 258), ("c", -1)], "w string, n long")
    rows = df.select(*encode_kafka_count(F.col("w"), F.col("n"))).collect()
    assert [bytes(r["value"]) for r in rows] == [
        (1).to_bytes(8, "big"),
        (258).to_bytes(8, "big"),
        (-1).to_bytes(8, "big", signed=True),
    ]


def test_observe_records_passes_rows_through(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, None, 7), (3, "c", None)], "log_offset long, key string, value int")
    observed, obs = observe_records(df, "m", record_metrics(amount=F.col("value")))
    assert observed.count() == 3
    assert obs.get == {"n_rows": 3, "n_null_key": 1, "n_null_value": 1, "amount_total": 12}


def unfinish(folder):
    """Makes the newest table below ``folder`` look as if its write had stopped."""
    markers = glob.glob(f"{folder.replace('file:', '')}/**/_SUCCESS", recursive=True)
    os.remove(max(markers))


def test_readers_keep_a_batch_while_its_replay_is_unfinished(spark):
    path = new_path(spark, "updates")
    publish_batch(spark.createDataFrame([("a", 5)], WORD_COUNT_SCHEMA), 0, path)
    publish_batch(spark.createDataFrame([("a", 1)], WORD_COUNT_SCHEMA), 0, path)
    unfinish(f"{path}/batch_id=0")
    assert spark_rows(read_update_log(spark, path, ["word"], WORD_COUNT_SCHEMA)) == [("a", 5)]


def test_merges_resume_after_one_that_stopped(spark):
    lines = make_log(spark, [(1, None, "a b"), (2, None, "a")])
    more = make_log(spark, [(3, None, "b c")])
    table = new_path(spark, "words")
    merge_lines(spark, lines, table)
    merge_lines(spark, more, table)
    unfinish(table)
    assert spark_rows(merge_lines(spark, more, table)) == [("a", 2), ("b", 2), ("c", 1)]
    assert spark_rows(merge_lines(spark, more, table)) == [("a", 2), ("b", 2), ("c", 1)]


def test_landing_retries_into_the_empty_folder_of_a_failed_load(spark):
    path = new_path(spark, "landed")
    os.makedirs(path.replace("file:", ""))
    log = make_log(spark, [(1, None, "a"), (1, None, "a"), (2, None, "b")]).drop("ts")
    assert land_log(spark, log, path).count() == 2


def test_update_log_reader_skips_unfinished_batches(spark):
    path = new_path(spark, "updates")
    publish_batch(spark.createDataFrame([("a", 1), ("b", 1)], WORD_COUNT_SCHEMA), 0, path)
    publish_batch(spark.createDataFrame([("a", 3)], WORD_COUNT_SCHEMA), 1, path)
    publish_batch(spark.createDataFrame([("a", 2)], WORD_COUNT_SCHEMA), 1, path)  # a replay replaces batch 1
    publish_batch(spark.createDataFrame([("b", 9)], WORD_COUNT_SCHEMA), 2, path)
    unfinish(f"{path}/batch_id=2")
    assert spark_rows(read_update_log(spark, path, ["word"], WORD_COUNT_SCHEMA)) == [("a", 2), ("b", 1)]


def test_command_line_writes_result(spark):
    out = new_path(spark, "cli_out")
    cli_main(["latest_user_colors", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).columns == ["user", "color", "log_offset"]


def test_compaction_keeps_the_last_value_per_key(spark):
    from keyedflow.sources.update_log import compact_update_log

    path = new_path(spark, "updates")
    publish_batch(spark.createDataFrame([("a", 1), ("b", 1)], WORD_COUNT_SCHEMA), 0, path)
    assert compact_update_log(spark, path, ["word"], WORD_COUNT_SCHEMA) is None
    publish_batch(spark.createDataFrame([("a", 2)], WORD_COUNT_SCHEMA), 1, path)
    publish_batch(spark.createDataFrame([("c", 4)], WORD_COUNT_SCHEMA), 2, path)
    assert compact_update_log(spark, path, ["word"], WORD_COUNT_SCHEMA) == 1
    publish_batch(spark.createDataFrame([("c", 3)], WORD_COUNT_SCHEMA), 2, path)  # replay of the newest batch
    publish_batch(spark.createDataFrame([("b", 5)], WORD_COUNT_SCHEMA), 3, path)
    assert spark_rows(read_update_log(spark, path, ["word"], WORD_COUNT_SCHEMA)) == [("a", 2), ("b", 5), ("c", 3)]
    assert compact_update_log(spark, path, ["word"], WORD_COUNT_SCHEMA) == 2
    publish_batch(spark.createDataFrame([("a", 7)], WORD_COUNT_SCHEMA), 4, path)
    assert spark_rows(read_update_log(spark, path, ["word"], WORD_COUNT_SCHEMA)) == [("a", 7), ("b", 5), ("c", 3)]


def test_kafka_json_deposits_feed_the_balance_plan(spark):
    from keyedflow.functions.deposits import deposit_value_from_json
    from keyedflow.plans import balances

    ts = dt.datetime(2026, 2, 2, 10, 0, 0)
    # made-up deposit messages for this test, one of them malformed
    raw = spark.createDataFrame(
        [
            (b"Ana", b'{"id":0,"customerName":"Ana","depositedAtTime":"t1","amountDeposited":5}', 0, 1, ts),
            (b"Ana", b'{"id":0,"customerName":"Ana","depositedAtTime":"t2","amountDeposited":7}', 0, 2, ts),
            (b"Ana", b'{"id":', 0, 3, ts),
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    deposits = decode_kafka_records(raw, value=deposit_value_from_json(F.col("value").cast("string")))
    assert spark_rows(balances.balances(balances.counted_deposits(deposits))) == [("Ana", 0, "Ana", "t2", 12)]
