import os
import time

import pytest

from keyedflow.plans import balances, deposit_json, upserts, votes, words
from keyedflow.session import new_path
from keyedflow.sources.schemas import SCHEMAS
from keyedflow.sources.update_log import read_update_log
from keyedflow.streaming import (
    ACCEPTED_SCHEMA,
    BALANCE_SCHEMA,
    COLOR_COUNT_SCHEMA,
    REJECTED_SCHEMA,
    WORD_COUNT_SCHEMA,
    read_append_log,
    start_bank_balance,
    start_color_counts_from_upserts,
    start_deposit_json_ingest,
    start_favourite_color_counts,
    start_valid_vote_staging,
    start_word_count,
)

from keyedflow.streaming.metrics import read_metrics

from .conftest import make_log, spark_rows
from .test_balances import DEPOSIT, F4
from .test_deposit_json import F5
from .test_votes import F2, F3
from .test_words import F1


def land(spark, rows, folder, table, value_type="string"):
    """Appends one segment file holding ``rows`` to a stream's source folder."""
    df = make_log(spark, rows, value_type)
    spark.createDataFrame(df.rdd, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None
    return query


def drop_last_commit(checkpoint_dir):
    """Removes the newest commit entry: as if the job crashed after writing that batch's output."""
    folder = checkpoint_dir.replace("file:", "")
    commits = os.path.join(folder, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def split(rows, *cuts):
    out, start = [], 0
    for c in cuts:
        out.append(rows[start:c])
        start = c
    out.append(rows[start:])
    return [b for b in out if b]


def favourite_stream(spark, batches):
    source, staging, sink = new_path(spark, "src"), new_path(spark, "stage"), new_path(spark, "sink")
    c1, c2 = new_path(spark, "c1"), new_path(spark, "c2")
    for b in batches:
        land(spark, b, source, "color_votes")
        run(start_valid_vote_staging(spark, source, staging, c1, max_files_per_trigger=1))
        run(start_favourite_color_counts(spark, staging, sink, c2, max_files_per_trigger=1))
    return dict(spark_rows(read_update_log(spark, sink, ["color"], COLOR_COUNT_SCHEMA)))


@pytest.mark.parametrize("cuts", [(), (2, 7), (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11)])
def test_favourite_colour_stream_equals_batch(spark, cuts):
    assert favourite_stream(spark, split(F2, *cuts)) == {"RED": 0, "BLUE": 2, "GREEN": 2}


def test_favourite_colour_stream_picks_and_abandons_within_one_batch(spark):
    rows = [(0, None, "zoe,red"), (1, None, "zoe,blue")]
    assert favourite_stream(spark, [rows]) == {"RED": 0, "BLUE": 1}


def upsert_stream(spark, batches):
    source, sink, ckpt = new_path(spark, "src"), new_path(spark, "sink"), new_path(spark, "ckpt")
    for b in batches:
        land(spark, b, source, "color_upserts")
        run(start_color_counts_from_upserts(spark, source, sink, ckpt, max_files_per_trigger=1))
    return dict(spark_rows(read_update_log(spark, sink, ["color"], COLOR_COUNT_SCHEMA)))


@pytest.mark.parametrize("order", ["one", "forward", "reversed"])
def test_upsert_count_stream(spark, order):
    batches = {"one": [F3], "forward": split(F3, 2, 5), "reversed": split(F3, 2, 5)[::-1]}[order]
    assert upsert_stream(spark, batches) == {"RED": 0, "BLUE": 2}


def test_word_count_stream_counts_redelivery_once(spark):
    rows = F1[:6] + [F1[7]]
    source, sink, ckpt = new_path(spark, "src"), new_path(spark, "sink"), new_path(spark, "ckpt")
    for b in [rows[:5], rows[5:], [F1[5]]]:
        land(spark, b, source, "text_lines")
        run(start_word_count(spark, source, sink, ckpt, max_files_per_trigger=1))
    got = dict(spark_rows(read_update_log(spark, sink, ["word"], WORD_COUNT_SCHEMA)))
    assert got == dict(spark_rows(words.word_counts(make_log(spark, F1))))


def test_balance_stream_survives_crash_and_replay(spark):
    source, sink, ckpt = new_path(spark, "src"), new_path(spark, "sink"), new_path(spark, "ckpt")
    land(spark, F4[:3], source, "deposit_records", DEPOSIT)
    land(spark, F4[3:5], source, "deposit_records", DEPOSIT)
    metrics_dir = new_path(spark, "metrics")
    q = run(start_bank_balance(spark, source, sink, ckpt, max_files_per_trigger=1, metrics_dir=metrics_dir))
    metrics = [p["observedMetrics"]["deposit_batch_metrics"] for p in q.recentProgress if p["observedMetrics"]]
    assert sum(m["n_rows"] for m in metrics) == 4
    recorded = []
    for _ in range(40):  # listener events are delivered asynchronously
        recorded = read_metrics(spark, metrics_dir).collect() if os.path.exists(metrics_dir.replace("file:", "")) else []
        if len(recorded) == 2:
            break
        time.sleep(0.25)
    assert sorted(r["batch_id"] for r in recorded) == [0, 1]
    assert sum(r["n_null_key"] for r in recorded) == 0 and sum(r["amount_total"] for r in recorded) == 100 + 2147483647 + 100 - 30
    drop_last_commit(ckpt)
    land(spark, F4[5:], source, "deposit_records", DEPOSIT)
    run(start_bank_balance(spark, source, sink, ckpt, max_files_per_trigger=1))
    got = spark_rows(read_update_log(spark, sink, ["key"], BALANCE_SCHEMA))
    want = spark_rows(balances.balances(balances.counted_deposits(make_log(spark, F4, DEPOSIT))))
    assert got == want


def test_balance_stream_on_data_equals_batch(spark):
    from .conftest import data_dir
    from keyedflow.sources.logs import read_table

    log = read_table(spark, data_dir("odd"), "deposit_records")
    source, sink, ckpt = new_path(spark, "src"), new_path(spark, "sink"), new_path(spark, "ckpt")
    log.repartitionByRange(3, "log_offset").write.parquet(source)
    run(start_bank_balance(spark, source, sink, ckpt, max_files_per_trigger=1))
    got = spark_rows(read_update_log(spark, sink, ["key"], BALANCE_SCHEMA))
    assert got == spark_rows(balances.balances(balances.counted_deposits(log)))


def test_json_ingest_stream_equals_batch(spark):
    source, acc, rej, ckpt = (new_path(spark, n) for n in ("src", "acc", "rej", "ckpt"))
    for b in split(F5, 6, 12):
        land(spark, b, source, "deposit_json")
        run(start_deposit_json_ingest(spark, source, acc, rej, ckpt, max_files_per_trigger=1))
    drop_last_commit(ckpt)
    run(start_deposit_json_ingest(spark, source, acc, rej, ckpt, max_files_per_trigger=1))
    decoded = deposit_json.decode_json_log(make_log(spark, F5))
    got_acc = spark_rows(read_append_log(spark, acc, ACCEPTED_SCHEMA))
    got_rej = spark_rows(read_append_log(spark, rej, REJECTED_SCHEMA))
    assert got_acc == spark_rows(decoded.where("accepted").select(*ACCEPTED_SCHEMA.fieldNames()))
    assert got_rej == spark_rows(decoded.where("not accepted").select(*REJECTED_SCHEMA.fieldNames()))


def test_stream_results_match_batch_on_votes_and_upserts(spark):
    from .conftest import data_dir
    from keyedflow.sources.logs import read_table

    votes_log = read_table(spark, data_dir("odd"), "color_votes")
    src = new_path(spark, "src")
    votes_log.repartitionByRange(3, "log_offset").write.parquet(src)
    staging, sink, c1, c2 = (new_path(spark, n) for n in ("stage", "sink", "c1", "c2"))
    run(start_valid_vote_staging(spark, src, staging, c1, max_files_per_trigger=1))
    run(start_favourite_color_counts(spark, staging, sink, c2, max_files_per_trigger=1))
    got = spark_rows(read_update_log(spark, sink, ["color"], COLOR_COUNT_SCHEMA))
    assert got == spark_rows(votes.favourite_color_counts(votes_log))

    up_log = read_table(spark, data_dir("odd"), "color_upserts")
    src2, sink2, c3 = (new_path(spark, n) for n in ("src", "sink", "c3"))
    up_log.repartitionByRange(3, "log_offset").write.parquet(src2)
    run(start_color_counts_from_upserts(spark, src2, sink2, c3, max_files_per_trigger=1))
    got2 = spark_rows(read_update_log(spark, sink2, ["color"], COLOR_COUNT_SCHEMA))
    assert got2 == spark_rows(upserts.color_counts(up_log))


def test_partition_pre_reduction_keeps_newest_per_key_and_value():
    import pandas as pd

    from keyedflow.streaming.state import newest_per_key_value

    hot = pd.DataFrame({"key": ["hot"] * 5000, "seq": range(5000), "value": ["RED", "BLUE"] * 2500})
    other = pd.DataFrame({"key": ["a", "a", None], "seq": [3, 9, 4], "value": [None, "GREEN", "RED"]})
    (out,) = list(newest_per_key_value(iter([hot, other, hot.assign(seq=hot.seq + 10000)])))
    got = sorted(map(tuple, out.astype(object).where(out.notna(), None).values.tolist()), key=repr)
    assert got == sorted(
        [("hot", 14999, "BLUE"), ("hot", 14998, "RED"), ("a", 3, None), ("a", 9, "GREEN"), (None, 4, "RED")], key=repr
    )


def test_metrics_recorder_detaches_after_its_query(spark):
    source, sink, ckpt = new_path(spark, "src"), new_path(spark, "sink"), new_path(spark, "ckpt")
    land(spark, F4[:3], source, "deposit_records", DEPOSIT)
    before = len(spark.streams._jsqm.listListeners())
    run(start_bank_balance(spark, source, sink, ckpt, metrics_dir=new_path(spark, "metrics")))
    for _ in range(40):
        if len(spark.streams._jsqm.listListeners()) == before:
            break
        time.sleep(0.25)
    assert len(spark.streams._jsqm.listListeners()) == before


def test_colour_and_word_streams_survive_crash_before_commit(spark):
    source, staging, sink = new_path(spark, "src"), new_path(spark, "stage"), new_path(spark, "sink")
    c1, c2 = new_path(spark, "c1"), new_path(spark, "c2")
    for i, b in enumerate(split(F2, 2, 7)):
        land(spark, b, source, "color_votes")
        run(start_valid_vote_staging(spark, source, staging, c1, max_files_per_trigger=1))
        run(start_favourite_color_counts(spark, staging, sink, c2, max_files_per_trigger=1))
        if i == 1:
            drop_last_commit(c2)
            drop_last_commit(c1)
    run(start_valid_vote_staging(spark, source, staging, c1, max_files_per_trigger=1))
    run(start_favourite_color_counts(spark, staging, sink, c2, max_files_per_trigger=1))
    assert dict(spark_rows(read_update_log(spark, sink, ["color"], COLOR_COUNT_SCHEMA))) == {"RED": 0, "BLUE": 2, "GREEN": 2}

    src, wsink, wckpt = new_path(spark, "src"), new_path(spark, "sink"), new_path(spark, "ckpt")
    for b in [F1[:4], F1[4:]]:
        land(spark, b, src, "text_lines")
        run(start_word_count(spark, src, wsink, wckpt, max_files_per_trigger=1))
        drop_last_commit(wckpt)
    run(start_word_count(spark, src, wsink, wckpt, max_files_per_trigger=1))
    got = dict(spark_rows(read_update_log(spark, wsink, ["word"], WORD_COUNT_SCHEMA)))
    assert got == dict(spark_rows(words.word_counts(make_log(spark, F1))))


def test_stream_jobs_accept_a_streaming_dataframe(spark):
    """Any streaming source with the log columns works, e.g. Kafka records once mapped."""
    from keyedflow.sources.logs import read_log_stream

    source, sink, ckpt = new_path(spark, "src"), new_path(spark, "sink"), new_path(spark, "ckpt")
    land(spark, F3, source, "color_upserts")
    stream = read_log_stream(spark, source, SCHEMAS["color_upserts"]).select("value", "key", "ts", "log_offset")
    run(start_color_counts_from_upserts(spark, stream, sink, ckpt))
    assert dict(spark_rows(read_update_log(spark, sink, ["color"], COLOR_COUNT_SCHEMA))) == {"RED": 0, "BLUE": 2}


def test_stream_publishes_through_a_function(spark):
    """A publisher function receives each micro-batch of changed rows with its id."""
    from pyspark.sql import functions as F

    from keyedflow.sources.logs import encode_kafka_count

    source, out, ckpt = new_path(spark, "src"), new_path(spark, "out"), new_path(spark, "ckpt")
    land(spark, F1[:4], source, "text_lines")
    land(spark, F1[4:], source, "text_lines")

    def publish(batch, batch_id):
        records = batch.select(*encode_kafka_count(F.col("word"), F.col("n")), F.lit(batch_id).alias("batch"))
        records.write.mode("append").parquet(out)

    run(start_word_count(spark, source, publish, ckpt, max_files_per_trigger=1))
    rows = spark.read.parquet(out).collect()
    last = {}
    for r in sorted(rows, key=lambda r: r["batch"]):
        last[bytes(r["key"]).decode()] = int.from_bytes(bytes(r["value"]), "big", signed=True)
    assert last == dict(spark_rows(words.word_counts(make_log(spark, F1))))


def test_streams_over_a_landed_log_keep_no_deduplication_state(spark):
    from keyedflow.sources.tables import land_log

    raw = make_log(spark, F4, DEPOSIT)
    landed = new_path(spark, "landed")
    land_log(spark, raw.where("log_offset <= 3"), landed)
    land_log(spark, raw, landed)
    land_log(spark, raw, landed)
    sink, ckpt = new_path(spark, "sink"), new_path(spark, "ckpt")
    q = run(start_bank_balance(spark, landed, sink, ckpt, max_files_per_trigger=1, landed=True))
    assert max(len(p["stateOperators"]) for p in q.recentProgress) == 1
    got = spark_rows(read_update_log(spark, sink, ["key"], BALANCE_SCHEMA))
    assert got == spark_rows(balances.balances(balances.counted_deposits(raw)))
