import random

from hypothesis import given, settings
from hypothesis import strategies as st

from keyedflow.operators.running import BUCKET, previous_value, running_sum

from .conftest import in_buckets, spark_rows


def brute_running(rows):
    out = []
    for k, o, v in rows:
        out.append((k, o, sum(v2 for k2, o2, v2 in rows if k2 == k and o2 <= o)))
    return sorted(out, key=repr)


def brute_previous(rows):
    out = []
    for k, o, v in rows:
        before = [(o2, v2) for k2, o2, v2 in rows if k2 == k and o2 < o]
        out.append((k, o, max(before)[1] if before else None))
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", ""]), st.integers(-50, 400), st.integers(-5, 9)),
        min_size=1,
        max_size=60,
        unique_by=lambda r: (r[0], r[1]),
    ),
    buckets=st.integers(1, 30),
)
def test_running_sum_equals_brute_force(spark, rows, buckets):
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = spark_rows(running_sum(in_buckets(df, "o", buckets), ["k"], "o", "v", "s"), ["k", "o", "s"])
    assert got == brute_running(rows)


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["u1", "u2"]), st.integers(0, 300), st.sampled_from(["R", "G", "B"])),
        min_size=1,
        max_size=50,
        unique_by=lambda r: (r[0], r[1]),
    ),
    buckets=st.integers(1, 20),
)
def test_previous_value_equals_brute_force(spark, rows, buckets):
    df = spark.createDataFrame(rows, "k string, o long, v string")
    got = spark_rows(previous_value(in_buckets(df, "o", buckets), ["k"], "o", "v", "p"), ["k", "o", "p"])
    assert got == brute_previous(rows)


def test_hot_key_and_dense_offsets_are_spread_over_buckets(spark):
    """A key holding most rows, in a log whose offsets bunch up after a gap, is still summed in
    buckets of about the same number of rows."""
    rnd = random.Random(7)
    offsets = list(range(1000)) + [10**9 + i for i in range(2000)]
    rows = [("hot" if rnd.random() < 0.7 else f"k{rnd.randrange(20)}", o, rnd.randrange(10)) for o in offsets]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    cut = in_buckets(df, "o", 12)
    sizes = [r[1] for r in cut.groupBy(BUCKET).count().collect()]
    assert len(sizes) >= 10 and max(sizes) <= 2 * 250
    assert spark_rows(running_sum(cut, ["k"], "o", "v", "s"), ["k", "o", "s"]) == brute_running(rows)
