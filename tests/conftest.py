import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.running import BUCKET

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["text_lines", "color_votes", "color_upserts", "deposit_records", "deposit_json"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("keyedflow-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="keyedflow-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck():
    """DuckDB connections with the five logs of a data folder registered as views."""
    cons = {}

    def connect(folder: str):
        if folder not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir(folder)}/{t}.parquet'")
            cons[folder] = con
        return cons[folder]

    return connect


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duck_rows(con, sql, cols):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql, cols=None):
    cols = cols or df.columns
    got, want = spark_rows(df, cols), duck_rows(con, sql, cols)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want


def make_log(spark, rows, value_type="string"):
    """A log DataFrame ``log_offset, ts, key, value`` from (offset, key, value) tuples."""
    base = dt.datetime(2026, 2, 2)
    data = [(o, base + dt.timedelta(seconds=i), k, v) for i, (o, k, v) in enumerate(rows)]
    return spark.createDataFrame(data, f"log_offset long, ts timestamp, key string, value {value_type}")


def in_buckets(df, order_col, buckets):
    """``df`` cut into offset ranges, as the history operators take it."""
    ranged = df.repartitionByRange(buckets, order_col)
    return ranged.withColumn(BUCKET, F.spark_partition_id()).checkpoint()
