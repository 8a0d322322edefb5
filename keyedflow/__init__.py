"""keyedflow: batch and streaming jobs over keyed event logs, built on Spark DataFrames.

The package reads keyed logs (text lines, colour votes, user-colour upserts, bank deposits and
deposits as JSON text), turns them into tables (latest value per key, running counts and balances,
counts that fall when a key changes its value) and keeps those tables current as streams.

Modules:
    sources    reading logs with their declared schemas, writing tables and update logs
    functions  column expressions: word splitting, vote parsing, deposit JSON encoding and decoding
    operators  DataFrame -> DataFrame building blocks: redelivery removal, latest-per-key tables,
               retracting counts, skew-safe running sums, heavy-hitter sketches
    plans      the batch jobs, each a function of (spark, data_dir)
    streaming  the same jobs as Structured Streaming queries with exactly-once update logs
"""

__version__ = "0.1.0"
