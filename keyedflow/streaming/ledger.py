"""Ledgers: histories of running totals that grow with every micro-batch.

A ledger is an update log with a row for each entry: its key, its place in the log, its amount and the key's
total right after it. Next to it lie the heads, the newest place and the total of each key, so a micro-batch
adds its entries to what came before without reading the ledger.

An entry that arrives late, behind others of its key, counts at its own place: the key's entries after it are
read back, added up again and published once more. Readers see the newest row of each entry. A micro-batch that is
replayed reads only what earlier ones have published, and so gives the same rows again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from keyedflow.operators.running import BUCKET, running_sum
from keyedflow.plans.votes import color_changes
from keyedflow.sources.update_log import compact_update_log, publish_batch, read_update_log

PLACE = "log_offset"
AMOUNT = "amount"
# Heads are gathered in a snapshot once in so many micro-batches.
COMPACT_EVERY = 50

VOTES = StructType([StructField(PLACE, LongType()), StructField("user", StringType()), StructField("color", StringType())])


@dataclass(frozen=True)
class Ledger:
    """A running ``total`` for each ``key``; ``schema`` has the columns that readers see."""

    key: str
    total: str
    schema: StructType

    @property
    def stored(self) -> StructType:
        return StructType([*self.schema.fields, StructField(AMOUNT, LongType())])

    @property
    def heads(self) -> StructType:
        return StructType([StructField(self.key, StringType()), StructField("newest", LongType()), StructField("closing", LongType())])


BALANCE_LEDGER = Ledger(
    "key",
    "balance",
    StructType(
        [
            StructField(PLACE, LongType()),
            StructField("key", StringType()),
            StructField("id", IntegerType()),
            StructField("customer_name", StringType()),
            StructField("deposited_at", StringType()),
            StructField("balance", LongType()),
        ]
    ),
)
WORD_LEDGER = Ledger("word", "n", StructType([StructField("word", StringType()), StructField(PLACE, LongType()), StructField("n", LongType())]))
COLOR_LEDGER = Ledger("color", "n", StructType([StructField(PLACE, LongType()), StructField("color", StringType()), StructField("n", LongType())]))


def read_ledger(spark: SparkSession, path: str, ledger: Ledger) -> DataFrame:
    """The history as it stands: one row per entry, without those that were withdrawn."""
    rows = read_update_log(spark, path, [ledger.key, PLACE], ledger.stored)
    return rows.where(F.col(AMOUNT).isNotNull()).select(*ledger.schema.fieldNames())


def _in_ranges(rows: DataFrame) -> DataFrame:
    """``rows`` in ranges of the log with their ``BUCKET``, kept, since both levels of a history read them."""
    return rows.repartitionByRange(PLACE).withColumn(BUCKET, F.spark_partition_id()).persist()


def extend_ledger(entries: DataFrame, batch_id: int, path: str, ledger: Ledger) -> None:
    """Adds the entries of one micro-batch: the ledger's columns but its total, and an ``amount``.

    An entry with the key and place of an earlier one replaces it; without an amount it withdraws it. Late
    entries cost a read of the ledger from the earliest of them on, others none.
    """
    spark, key, heads_path = entries.sparkSession, ledger.key, f"{path}/_heads"
    columns = [c for c in ledger.stored.fieldNames() if c != ledger.total]
    new = entries.withColumn(AMOUNT, F.col(AMOUNT).cast("long")).select(*columns).persist()
    heads = read_update_log(spark, heads_path, [key], ledger.heads, before=batch_id)
    touched = new.groupBy(key).agg(F.min(PLACE).alias("first")).join(heads, key, "left").persist()
    kept = [new, touched]
    try:
        rows, opening = new, touched.select(key, F.coalesce("closing", F.lit(0)).alias(AMOUNT))
        late = touched.where("first <= newest").select(key, "first")
        earliest = late.agg(F.min("first")).first()[0]
        if earliest is not None:
            published = read_update_log(spark, path, [key, PLACE], ledger.stored, before=batch_id)
            later = published.where(F.col(PLACE) >= earliest).join(late, key).where(F.col(PLACE) >= F.col("first")).select(*columns)
            rows = new.unionByName(later.join(new, [key, PLACE], "left_anti"))
            undone = later.select(key, (-F.col(AMOUNT)).alias(AMOUNT))
            opening = opening.unionByName(undone).groupBy(key).agg(F.sum(AMOUNT).alias(AMOUNT))
        ranged = _in_ranges(rows)
        kept.append(ranged)
        # what a key had before stands as an entry ahead of all others
        whole = ranged.unionByName(opening.withColumn(BUCKET, F.lit(-1)), allowMissingColumns=True)
        running = running_sum(whole, [key], PLACE, AMOUNT, ledger.total).where(F.col(PLACE).isNotNull())
        publish_batch(running.select(*ledger.stored.fieldNames()), batch_id, path)
        closing = whole.groupBy(key).agg(F.max(PLACE).alias("newest"), F.sum(AMOUNT).alias("closing"))
        publish_batch(closing, batch_id, heads_path)
    finally:
        for df in kept:
            df.unpersist()
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact_update_log(spark, heads_path, [key], ledger.heads)


def extend_color_ledger(votes: DataFrame, batch_id: int, path: str) -> None:
    """Adds the valid votes ``log_offset, user, color`` of one micro-batch to the history of colour counts.

    A vote is compared with its user's vote before it. For that the newest vote of each user is kept, and all
    votes for users whose votes arrive late: such a vote may also turn the next one into a change or undo it.
    """
    spark, votes_path, voters_path = votes.sparkSession, f"{path}/_votes", f"{path}/_voters"
    new = votes.select(*VOTES.fieldNames()).persist()
    voters = read_update_log(spark, voters_path, ["user"], VOTES, before=batch_id)
    known = voters.join(new.groupBy("user").agg(F.min(PLACE).alias("first")), "user").persist()
    kept = [new, known]
    try:
        history = known.select(*VOTES.fieldNames())
        late = known.where(F.col("first") < F.col(PLACE)).select("user")
        if not late.isEmpty():
            published = read_update_log(spark, votes_path, [PLACE], VOTES, before=batch_id)
            history = history.unionByName(published.join(late, "user", "left_semi")).distinct()
        ranged = _in_ranges(history.withColumn("known", F.lit(True)).unionByName(new.withColumn("known", F.lit(False))))
        kept.append(ranged)
        was = color_changes(ranged.where("known")).select(PLACE, "color", F.col("delta").alias("was"))
        now = color_changes(ranged).select(PLACE, "color", F.col("delta").alias(AMOUNT))
        changed = now.join(was, [PLACE, "color"], "full").where(~F.col(AMOUNT).eqNullSafe(F.col("was"))).drop("was")
        extend_ledger(changed, batch_id, path, COLOR_LEDGER)
        publish_batch(new, batch_id, votes_path)
        newest = F.max_by("color", PLACE).alias("color")
        publish_batch(ranged.groupBy("user").agg(F.max(PLACE).alias(PLACE), newest), batch_id, voters_path)
    finally:
        for df in kept:
            df.unpersist()
    if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
        compact_update_log(spark, voters_path, ["user"], VOTES)
