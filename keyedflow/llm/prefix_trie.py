"""The prefix trie of conversations: which of them begin alike, how far, and what sharing that text saves.

A node is a distinct sequence of first turns. Sorted by their turns, the conversations below a node lie side
by side, so a range of the sorted list holds whole subtrees. Only nodes that a border between two ranges
cuts through are open: the beginnings of the paths at the borders, a small trie of its own. It is
broadcast; each range finishes all its other nodes by itself and adds its part to the open ones, whose
parts are then put together.

Texts stay where they are. A turn is known by a key of 20 bytes: a digest of role and text, and the
length of the text. The text of a node is that of turn number ``depth`` of conversation ``conv_id``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import new_path

KEY_BYTES = 20
# Bytes of paths in a range, about. A range is worked on in the memory of one task.
RANGE_BYTES = 16 << 20
# The paths at all borders together are at most so long. Very long conversations make for fewer ranges.
BORDER_BYTES = 32 << 20
# A list of ids is cut into pieces of at most 2 ** PIECE_BITS ids.
PIECE_BITS = 10

_NUMBERS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_OPEN_COLUMNS = ["key", *_NUMBERS, "ends"]


def conversation_keys(turns: DataFrame) -> DataFrame:
    """``conv_id, keys``: the keys of each conversation's turns in order, as a list of hexadecimal texts.

    ``turns`` has ``conv_id, turn, role, text``. A null role or text counts as empty, a null turn number comes
    first, and turns with the same number are in the order of their keys; repeated rows are turns of their
    own. Rows without a ``conv_id`` belong to no conversation and are left out. Other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    key = F.concat(digest, F.lpad(F.hex(F.length(text).cast("long")), 8, "0"))
    keyed = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", key.alias("key")).alias("t"))
    return keyed.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select("conv_id", F.col("t.key").alias("keys"))


def _distinct_paths(conversations: DataFrame, path: str) -> DataFrame:
    """Writes one row for each distinct path, in sorted ranges: how many conversations end there, and which.

    The ids of a path are put in order in pieces, so that a path that very many share costs a task few
    rows; the digest reads the pieces one after the other.
    """
    spark = conversations.sparkSession
    paths = conversations.select("conv_id", F.unhex(F.array_join("keys", "")).alias("path"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = paths.groupBy("path", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        ids.alias("ids"), F.count("*").alias("n"), F.min("conv_id").alias("first_id")
    )
    stored = f"{path}/pieces"
    pieces.write.parquet(stored)
    pieces = spark.read.parquet(stored)
    total, longest = pieces.agg(F.sum(F.octet_length("path") + KEY_BYTES), F.max(F.octet_length("path"))).first()
    ranges = max(1, min((total or 0) // RANGE_BYTES + 1, BORDER_BYTES // ((longest or 0) + 1)))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, digest = None, None
        for batch in batches:
            done = []
            for p, ids, n, first_id in zip(batch["path"], batch["ids"], batch["n"], batch["first_id"], strict=True):
                if row is not None and row[0] == p:
                    digest.update(b"," + ids.encode())
                    row[1] += n
                    continue
                if row is not None:
                    done.append((*row, digest.digest()))
                row, digest = [p, n, first_id], hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["path", "n", "first_id", "ends"])
        if row is not None:
            yield pd.DataFrame([(*row, digest.digest())], columns=["path", "n", "first_id", "ends"])

    ordered = pieces.repartitionByRange(int(ranges), "path").sortWithinPartitions("path", "piece")
    whole = ordered.mapInPandas(digests, "path binary, n long, first_id long, ends binary")
    whole.withColumn("range", F.spark_partition_id()).write.parquet(f"{path}/paths")
    return spark.read.parquet(f"{path}/paths")


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    low, high = 0, min(len(a), len(b)) // KEY_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[: middle * KEY_BYTES] == b[: middle * KEY_BYTES] else (low, middle - 1)
    return low


def _open_depth(path: bytes, borders: list[bytes]) -> int:
    """Up to which depth the nodes of ``path`` are open, as beginnings of a border path; -1 if none is."""
    return max((min(_shared(path, b), len(b) // KEY_BYTES - 1) for b in borders), default=-1)


def _range_nodes(rows: pd.DataFrame, borders: list[bytes]) -> pd.DataFrame:
    """All nodes of a range, whose ``rows`` are in the order of their paths.

    The nodes are laid out in preorder, the parts of open ones too, which have a ``key``. What a subtree adds up
    goes from the deepest nodes to the top, one depth at a time. ``parent_key`` names an open parent.
    """
    paths = rows["path"].tolist()
    sizes = np.fromiter(map(len, paths), np.int64, len(paths)) // KEY_BYTES
    shared = np.fromiter((_shared(a, b) for a, b in zip(paths[:-1], paths[1:], strict=True)), np.int64, len(paths) - 1)
    first_new = np.concatenate([[0], shared + 1])
    opened = np.fromiter((_open_depth(p, borders) for p in paths), np.int64, len(paths))
    count = sizes - first_new + 1
    row = np.repeat(np.arange(len(paths)), count)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count) + first_new[row]
    is_open = depth <= opened[row]
    last = np.cumsum(count) - 1
    n_ends, smallest = np.zeros(len(row), np.int64), np.full(len(row), np.iinfo(np.int64).max)
    n_ends[last], smallest[last] = rows["n"], rows["first_id"]
    lengths = np.frombuffer(b"".join(p[16 + i : 20 + i] for p in paths for i in range(0, len(p), KEY_BYTES)), ">u4").astype(np.int64)
    chars = np.where(depth > 0, np.append(lengths, 0)[(np.cumsum(sizes) - sizes)[row] + depth - 1], 0)

    parent = np.full(len(row), -1)
    members, children, closed_children = n_ends.copy(), np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
    leaves, saved = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
    by_depth = np.argsort(depth, kind="stable")
    level = np.split(by_depth, np.cumsum(np.bincount(depth))[:-1])
    for d in range(len(level) - 1, -1, -1):
        nodes = level[d]
        leaves[nodes] += (children[nodes] == 0) & ~is_open[nodes]
        saved[nodes] += np.where(is_open[nodes], 0, (members[nodes] - 1) * chars[nodes])
        if d:
            above = level[d - 1][np.searchsorted(level[d - 1], nodes) - 1]
            parent[nodes] = above
            for total, part in ((members, members), (leaves, leaves), (saved, saved)):
                np.add.at(total, above, part[nodes])
            np.add.at(children, above, 1)
            np.add.at(closed_children, above, ~is_open[nodes])
            np.minimum.at(smallest, above, smallest[nodes])
    ends = np.full(len(row), None, object)
    ends[last] = rows["ends"]
    key = np.full(len(row), None, object)
    for i in np.flatnonzero(is_open).tolist():
        key[i] = hashlib.sha256(paths[row[i]][: depth[i] * KEY_BYTES]).digest()
    open_parent = (parent >= 0) & is_open[parent]
    return pd.DataFrame(
        {
            "key": key,
            "parent_key": np.where(open_parent, key[parent], None),
            "conv_id": smallest,
            "depth": depth,
            "parent_conv_id": pd.Series(smallest[parent], dtype="Int64").mask(open_parent | (parent < 0)),
            "n_convs": members,
            "n_children": closed_children,
            "n_leaves": leaves,
            "saved_tokens": saved,
            "chars": chars,
            "ends": ends,
        }
    )


def _finished(parts: list[Row]) -> list[tuple]:
    """The open nodes with what their open children add; ``parts`` has one row for each, already added up."""
    nodes = {bytes(r["key"]): r.asDict() for r in sorted(parts, key=lambda r: -r["depth"])}
    for node in nodes.values():
        # the ranges have added up what closed nodes save, also for open nodes further up
        open_saves = node.pop("open_saves", 0) + (node["n_convs"] - 1) * node["chars"]
        node["saved_tokens"] += open_saves
        above = nodes.get(node["parent_key"] and bytes(node["parent_key"]))
        if above:
            above["open_saves"] = above.get("open_saves", 0) + open_saves
            above["n_children"] += 1
            node["parent_conv_id"] = above["conv_id"]
    return [tuple(node.get(c) for c in _OPEN_COLUMNS) for node in nodes.values()]


def prefix_trie(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """A row for each distinct sequence of first turns, from the empty one that all conversations share.

    ``conversations`` has ``conv_id``, once each, and ``keys`` as :func:`conversation_keys` gives them; a
    conversation without turns belongs to the root alone. Returns

    - ``conv_id``: the smallest id of the conversations that begin so, and ``depth``, the number of turns;
    - ``parent_conv_id``: that of the node one turn shorter, null for the root;
    - ``n_convs``, ``n_children``, ``n_leaves``: conversations, next turns, and ways to go on to an end;
    - ``saved_tokens``: characters that need not be read again below the node if shared turns are read once;
    - ``ends_sha256``: a digest of the ids of the conversations that end here, in order, joined by commas.

    No conversations give no rows.
    """
    path = new_path(spark, "prefix-trie")
    paths = _distinct_paths(conversations, path)
    # one path for each border between two ranges: the first one after it
    firsts = [(r["range"], bytes(r["path"])) for r in paths.groupBy("range").agg(F.min("path").alias("path")).collect()]
    borders = spark.sparkContext.broadcast(sorted(firsts))

    def nodes_of(rows: pd.DataFrame) -> pd.DataFrame:
        known = borders.value
        at = next(i for i, (number, _) in enumerate(known) if number == rows["range"].iloc[0])
        around = [p for _, p in known[max(at, 1) : at + 2]]
        return _range_nodes(rows.sort_values("path", ignore_index=True), around)

    columns = (
        "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
        "n_children long, n_leaves long, saved_tokens long, chars long, ends binary"
    )
    paths.groupBy("range").applyInPandas(nodes_of, columns).write.parquet(f"{path}/nodes")
    nodes = spark.read.parquet(f"{path}/nodes")

    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    parts = nodes.where("key IS NOT NULL").groupBy("key", "parent_key", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"), *added
    )
    kinds = ", ".join(f"{c} {'binary' if c in ('key', 'ends') else 'long'}" for c in _OPEN_COLUMNS)
    finished = spark.createDataFrame(_finished(parts.collect()), kinds)
    above = finished.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"))
    closed = nodes.where("key IS NULL").join(F.broadcast(above), "parent_key", "left")
    closed = closed.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "open_parent"))
    digest = F.lower(F.hex(F.coalesce("ends", F.unhex(F.sha2(F.lit("").cast("binary"), 256))))).alias("ends_sha256")
    return closed.select(*_NUMBERS, digest).unionByName(finished.select(*_NUMBERS, digest))
