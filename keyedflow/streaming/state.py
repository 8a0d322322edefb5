"""Per-key state for counts that fall when a key changes its value.

Spark does not retract the old rows of a streaming aggregate, so counting keys per current
value needs explicit deltas. For each key, a state of ``(value, seq)`` holds the current value
and the order position of the record that set it. A micro-batch turns each key's newest record
into ``-1`` for the old value and ``+1`` for the new one; a downstream streaming ``sum`` per
value then keeps the counts. Every distinct value in the batch also gets a ``0`` delta, so that a
value chosen and abandoned inside one micro-batch still publishes its count of 0.

Before the shuffle to the stateful step, :func:`newest_per_key_value` reduces each input
partition to the newest ``seq`` per (key, value). That keeps exactly what the state function
needs (the newest record per key, and every value seen), so a key that sends a third of a
micro-batch reaches its task as a few rows per input partition.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Python workers receive the functions of this module by value, so they need not import the
# package themselves.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEYED_SCHEMA = StructType(
    [
        StructField("key", StringType(), True),
        StructField("seq", LongType(), False),
        StructField("value", StringType(), True),
    ]
)
DELTA_SCHEMA = StructType([StructField("value", StringType(), True), StructField("delta", LongType(), False)])
STATE_SCHEMA = StructType([StructField("value", StringType(), True), StructField("seq", LongType(), False)])


def newest_per_key_value(batches):
    """``mapInPandas`` function: the greatest ``seq`` per (key, value) of one input partition."""
    newest, reduced_to = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        part = pdf.groupby(["key", "value"], dropna=False, sort=False)["seq"].max().reset_index()
        newest = part if newest is None else pd.concat([newest, part], ignore_index=True)
        # only once the rows have doubled, so that all regrouping together stays linear
        if len(newest) > 2 * reduced_to:
            newest = newest.groupby(["key", "value"], dropna=False, sort=False)["seq"].max().reset_index()
            reduced_to = len(newest)
    if newest is not None:
        newest = newest.groupby(["key", "value"], dropna=False, sort=False)["seq"].max().reset_index()
        out = pd.DataFrame({"seq": newest["seq"].astype("int64")})
        for c in ("key", "value"):
            col = newest[c].astype(object)
            out[c] = col.where(col.notna(), None)
        yield out[["key", "seq", "value"]]


def value_deltas(key, batches, state):
    """``applyInPandasWithState`` function over rows ``(seq, value)`` of one key.

    Only the row with the greatest ``seq`` matters, and only if it is newer than the stored one,
    so redelivered or late records and replays change nothing. A null value deletes the key; the
    state keeps its ``seq`` so that an older record cannot bring the key back.
    """
    newest_seq, newest_value = None, None
    seen: set[str] = set()
    for pdf in batches:
        if pdf.empty:
            continue
        i = pdf["seq"].to_numpy().argmax()
        seq = int(pdf["seq"].iloc[i])
        if newest_seq is None or seq > newest_seq:
            newest_seq, newest_value = seq, pdf["value"].iloc[i]
        seen.update(v for v in pdf["value"].dropna().unique())
    if newest_seq is None:
        return
    if pd.isna(newest_value):
        newest_value = None
    old_value, old_seq = state.get if state.exists else (None, None)
    rows = [(v, 0) for v in seen]
    if old_seq is None or newest_seq > old_seq:
        if newest_value != old_value:
            if old_value is not None:
                rows.append((old_value, -1))
            if newest_value is not None:
                rows.append((newest_value, 1))
        state.update((newest_value, newest_seq))
    if rows:
        yield pd.DataFrame(rows, columns=["value", "delta"])
