"""Command line: run one batch job over a data folder and write its result as Parquet.

    python -m keyedflow word_count /data/landing /data/out/word_count
    spark-submit --py-files keyedflow.zip -m keyedflow bank_balance s3://bucket/landing s3://bucket/out/balances

The data folder holds the landed logs (``text_lines.parquet``, ``color_votes.parquet``,
``color_upserts.parquet``, ``deposit_records.parquet``, ``deposit_json.parquet``).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from keyedflow.plans import balances, deposit_json, upserts, votes, words

JOBS = {
    "word_count": words.word_count_job,
    "line_tokens": words.line_tokens_job,
    "word_count_history": words.word_count_history_job,
    "word_count_incremental": words.word_count_incremental_job,
    "landed_word_count": words.landed_word_count_job,
    "trending_words": words.trending_words_job,
    "frequent_words": words.frequent_words_job,
    "distinct_words": words.distinct_words_job,
    "valid_votes": votes.valid_votes_log_job,
    "invalid_votes": votes.invalid_votes_job,
    "current_votes": votes.current_votes_job,
    "favourite_color_count": votes.favourite_color_count_job,
    "color_count_history": votes.color_count_history_job,
    "color_switches": votes.color_switches_job,
    "latest_user_colors": upserts.latest_user_colors_job,
    "color_counts_from_upserts": upserts.color_counts_from_upserts_job,
    "bank_balance": balances.bank_balance_job,
    "balance_history": balances.balance_history_job,
    "account_statements": balances.account_statements_job,
    "double_posted_deposits": balances.double_posted_deposits_job,
    "deposit_log_metrics": balances.deposit_log_metrics_job,
    "land_deposit_log": balances.land_deposit_log_job,
    "bank_balance_incremental": balances.bank_balance_incremental_job,
    "deposit_json_export": deposit_json.deposit_json_export_job,
    "deposit_json_ingest": deposit_json.deposit_json_ingest_job,
    "deposit_json_rejects": deposit_json.deposit_json_rejects_job,
    "bank_balance_from_json": deposit_json.bank_balance_from_json_job,
}


def main(argv: list[str] | None = None) -> None:
    """Parses ``job data_dir out`` and runs the job."""
    parser = argparse.ArgumentParser(prog="python -m keyedflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the landed logs")
    parser.add_argument("out", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"keyedflow-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
