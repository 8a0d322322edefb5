"""Streams started, stopped and resumed from the command line."""

import os
import signal
import subprocess
import sys
import time

import pytest
from pyspark.sql import functions as F

from keyedflow.plans import balances, votes
from keyedflow.session import new_path
from keyedflow.sources.logs import encode_balances, encode_kafka_count
from keyedflow.sources.schemas import BALANCES, COLOR_COUNTS
from keyedflow.sources.update_log import committed_batches, read_update_log

from .conftest import make_log, spark_rows
from .test_balances import DEPOSIT, F4
from .test_streaming import land
from .test_votes import F2

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def start(*args):
    settings = "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=2 pyspark-shell"
    env = dict(os.environ, PYSPARK_SUBMIT_ARGS=settings, PYTHONPATH=os.pathsep.join([REPO, os.environ.get("PYTHONPATH", "")]))
    return subprocess.Popen([sys.executable, "-m", "keyedflow.streaming", *args], env=env, stderr=subprocess.PIPE, text=True)


def finish(process):
    _, errors = process.communicate(timeout=240)
    assert process.returncode == 0, errors[-3000:]


def wait_for(process, ready):
    for _ in range(600):
        if ready():
            return
        assert process.poll() is None, process.stderr.read()[-3000:]
        time.sleep(0.2)
    process.kill()
    raise AssertionError("the job has not published anything")


@pytest.mark.parametrize("job", ["bank_balance", "favourite_color"])
def test_a_stopped_job_goes_on_where_it_ended(spark, job):
    source, out, checkpoint, records = (new_path(spark, n).removeprefix("file:") for n in ("src", "out", "checkpoint", "records"))
    rows, table, kind = (F4, "deposit_records", DEPOSIT) if job == "bank_balance" else (F2, "color_votes", "string")
    land(spark, rows[:4], source, table, kind)
    running = start(job, source, out, checkpoint)
    wait_for(running, lambda: committed_batches(spark, out))
    running.send_signal(signal.SIGTERM)
    finish(running)
    land(spark, rows[4:], source, table, kind)
    finish(start(job, source, out, checkpoint, "--available"))

    log = make_log(spark, rows, kind)
    if job == "bank_balance":
        want, schema = balances.balances(balances.counted_deposits(log)), BALANCES
        wire = encode_balances(want)
    else:
        want, schema = votes.favourite_color_counts(log), COLOR_COUNTS
        wire = want.select(*encode_kafka_count(F.col("color"), F.col("n")))
    assert spark_rows(read_update_log(spark, out, [schema.names[0]], schema)) == spark_rows(want)

    finish(start(job, source, records, f"{checkpoint}-2", "--available", "--records", "--files", "1"))
    assert spark_rows(read_update_log(spark, records, ["key"], wire.schema)) == spark_rows(wire)
