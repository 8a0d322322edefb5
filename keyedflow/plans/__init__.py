"""Batch jobs over the landed logs.

Each module has DataFrame-level functions (log in, result out) and job functions of
``(spark, data_dir)`` that read the logs from a data folder, write what the job must store and
return the result. DuckDB SQL stating the same result sits beside each query as a constant, so that the
jobs can be checked against an independent engine over the same Parquet files.
"""
