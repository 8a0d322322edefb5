"""Command line: run a job as a stream until it is told to stop.

    python -m keyedflow.streaming bank_balance /landing/deposits /tables/balances /checkpoints/balances

The job reads the log segments in the source folder and those that arrive later, and publishes changed rows
to the output folder as an update log. SIGTERM or SIGINT ends it after the batch in work. Started again
with the same folders, it goes on where it ended. ``--available`` ends it once all that has landed is read.
``--records`` publishes topic records, a key and its value in wire form, instead of typed rows. The histories
have none: their output folder is a ledger, which grows by a row for each change.
"""

from __future__ import annotations

import argparse
import signal
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.sources.logs import encode_balances, encode_kafka_count
from keyedflow.sources.update_log import publish_batch
from keyedflow.streaming import jobs

Sink = str | Callable[[DataFrame, int], None]


def _favourite_color(spark: SparkSession, source: str, sink: Sink, checkpoint: str, **options) -> list[StreamingQuery]:
    """Both steps of the job; the second reads what the first has staged, also while that goes on."""
    staged = f"{checkpoint}/staged-votes"
    first = jobs.start_vote_topic(spark, source, staged, f"{checkpoint}/votes", **options)
    if options["available_now"]:
        first.awaitTermination()
    return [first, jobs.start_topic_color_counts(spark, staged, sink, f"{checkpoint}/counts", **options)]


# How to start each job.
STREAMS = {
    "word_count": jobs.start_word_count,
    "favourite_color": _favourite_color,
    "color_counts_from_upserts": jobs.start_color_counts_from_upserts,
    "bank_balance": jobs.start_bank_balance,
    "word_count_history": jobs.start_word_count_history,
    "color_count_history": jobs.start_color_count_history,
    "balance_history": jobs.start_balance_history,
}
# How each job's rows look as topic records.
RECORDS = {
    "word_count": lambda rows: rows.select(*encode_kafka_count(F.col("word"), F.col("n"))),
    "favourite_color": lambda rows: rows.select(*encode_kafka_count(F.col("color"), F.col("n"))),
    "color_counts_from_upserts": lambda rows: rows.select(*encode_kafka_count(F.col("color"), F.col("n"))),
    "bank_balance": encode_balances,
}


def run_until_stopped(queries: list[StreamingQuery]) -> None:
    """Waits until the queries end or a signal asks them to, and stops them between two batches.

    If one query fails, the others are stopped and its error is raised.
    """
    stopped: list[int] = []
    for name in (signal.SIGTERM, signal.SIGINT):
        signal.signal(name, lambda number, _: stopped.append(number))
    while not stopped and any(q.isActive for q in queries) and not any(q.exception() for q in queries):
        time.sleep(0.2)
    for query in queries:
        while query.isActive and query.status["isTriggerActive"]:
            time.sleep(0.02)
        query.stop()
    for query in queries:
        if query.exception():
            raise query.exception()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m keyedflow.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(STREAMS))
    parser.add_argument("source", help="folder of log segments")
    parser.add_argument("out", help="folder for the update log")
    parser.add_argument("checkpoint", help="folder for progress and state, of this job alone")
    parser.add_argument("--available", action="store_true", help="end once everything that has landed is read")
    parser.add_argument("--records", action="store_true", help="publish topic records instead of typed rows")
    parser.add_argument("--files", type=int, help="read at most so many segments in a batch")
    args = parser.parse_args(argv)
    if args.records and args.job not in RECORDS:
        parser.error(f"{args.job} has no topic records")
    spark = SparkSession.builder.appName(f"keyedflow-{args.job}-stream").getOrCreate()

    def publish_records(batch: DataFrame, batch_id: int) -> None:
        publish_batch(RECORDS[args.job](batch), batch_id, args.out)

    started = STREAMS[args.job](
        spark, args.source, publish_records if args.records else args.out, args.checkpoint,
        max_files_per_trigger=args.files, available_now=args.available,
    )
    run_until_stopped(started if isinstance(started, list) else [started])
    spark.stop()


if __name__ == "__main__":
    main()
