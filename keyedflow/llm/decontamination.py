"""Benchmark decontamination: finding passages of test items in documents, and removing them.

Items and documents are read as lower-cased words. Every run of ten consecutive words of an item is
a window. The hashes of all windows form a set that is broadcast to the tasks that read the
documents; a document window whose hash is in the set is compared word by word before it counts.
All of it is DataFrame functions, and only hits and one row per document are shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import new_path

WINDOW_WORDS = 10
# Up to so many distinct windows, of about 200 bytes each, are broadcast. With more, only the hashes of
# document windows are shuffled to find hits, which then go back to their documents to be compared.
MAX_BROADCAST_WINDOWS = 1_000_000

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A word with what stands before it, in text whose letters may still be upper-case.
_WORD_IN_TEXT = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_AFTER_LAST_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+$"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalized_words(text: Column) -> Column:
    """Column: the words of a text, ASCII letters lower-cased; none for null."""
    return F.filter(F.split(_lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), lambda w: w != "")


def _windows(size: Column) -> Column:
    """Column: ``size, at, gram_hash`` for every run of ``size`` words in the array ``w``."""
    starts = F.when(F.size("w") >= size, F.sequence(F.lit(1), F.size("w") - size + 1))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda i: F.struct(size.alias("size"), i.alias("at"), F.xxhash64(F.slice("w", i, size)).alias("gram_hash")),
    )


def benchmark_windows(benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, gram``: the windows of each item, an item of fewer words being one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normalized_words(F.col("text")).alias("w"))
    items = items.filter(F.size("w") > 0).withColumn("windows", _windows(F.least(F.size("w"), F.lit(words))))
    grams = F.transform("windows", lambda x: F.slice("w", x["at"], x["size"]))
    return items.select("item_id", F.explode(grams).alias("gram")).distinct()


def _broadcast_hits(rows: DataFrame, grams: DataFrame, sizes: list[int]) -> DataFrame:
    """``doc_id, text_hash, copies, n_words, hit_words, grams`` of ``rows`` (doc_id, text_hash, w), by a broadcast join."""
    # one entry of size 0 leads every document, so that those without a hit come through too
    no_gram = rows.sparkSession.range(1).select(F.lit(None).cast("array<string>").alias("gram"), F.lit(0).cast("long").alias("gram_hash"))
    entries = F.array(F.struct(F.lit(0).alias("size"), F.lit(0).alias("at"), F.lit(0).cast("long").alias("gram_hash")))
    entries = F.concat(entries, *(_windows(F.lit(size)) for size in sizes))
    # The entries are a column first, so that the generator hands on the words without copying them. They are
    # never empty; the outer form keeps Spark from filtering empty ones, for which it would build them again.
    looked_up = rows.withColumn("entries", entries).select("doc_id", "text_hash", "w", F.inline_outer("entries")).join(
        F.broadcast(grams.withColumn("gram_hash", F.xxhash64("gram")).unionByName(no_gram)), "gram_hash"
    )
    leads = F.col("size") == 0
    verified = looked_up.filter((leads & F.col("gram").isNull()) | (F.slice("w", F.col("at"), F.col("size")) == F.col("gram")))
    places = F.sequence(F.col("at"), F.col("at") + F.col("size") - 1)
    return verified.select(
        "doc_id", "text_hash", "gram", leads.alias("leads"), F.when(leads, F.size("w")).alias("n"), F.when(~leads, places).alias("places")
    ).groupBy("doc_id", "text_hash").agg(
        F.count_if("leads").alias("copies"),
        F.max("n").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("places")))).alias("hit_words"),
        F.collect_set("gram").alias("grams"),
    )


def _shuffled_hits(rows: DataFrame, grams: DataFrame, sizes: list[int]) -> DataFrame:
    """The same for any number of windows. Words never leave their document; windows of the benchmark come to it."""
    no_entry = F.array().cast("array<struct<size: int, at: int, gram_hash: bigint>>")
    entries = F.concat(no_entry, *(_windows(F.lit(size)) for size in sizes))
    # the outer form keeps Spark from filtering empty entries, for which it would build them again for each word
    hashes = rows.withColumn("entries", entries).select("doc_id", "text_hash", F.inline_outer("entries"))
    likely = hashes.join(grams.withColumn("gram_hash", F.xxhash64("gram")), "gram_hash").groupBy(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")
    ).agg(F.collect_set(F.struct("at", "size", "gram")).alias("likely"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    found = F.filter("likely", lambda x: F.slice("w", x["at"], x["size"]) == x["gram"])
    places = F.flatten(F.transform("found", lambda x: F.sequence(x["at"], x["at"] + x["size"] - 1)))
    verified = rows.join(likely, same, "left").withColumn("found", F.coalesce(found, F.array()))
    return verified.select(
        "doc_id", "text_hash", F.size("w").cast("long").alias("n_words"),
        F.array_sort(F.array_distinct(places)).alias("hit_words"), F.array_distinct("found.gram").alias("grams"),
    ).groupBy("doc_id", "text_hash").agg(
        F.count("*").alias("copies"), *(F.any_value(c).alias(c) for c in ("n_words", "hit_words", "grams"))
    )


def benchmark_hits(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Which words of each document lie in a window of a benchmark item, and of which items.

    Returns ``doc_id, text_hash, copies, n_words, hit_words, item_ids``, a row for each distinct pair
    of id and text, which occurs ``copies`` times in ``docs``. ``hit_words`` holds the places of the
    words hit, from 1; ``item_ids`` the items, sorted as strings. An item without an id marks
    words but is not listed. A null text has no words. An empty benchmark hits nothing.
    """
    stored = new_path(spark, "benchmark-windows")
    benchmark_windows(benchmark, words).write.parquet(stored)
    windows = spark.read.parquet(stored)
    grams = windows.select("gram").distinct()
    sizes = sorted(r[0] for r in grams.groupBy(F.size("gram")).count().collect())
    # an item's window may be of several items, so the rows are what has to fit
    few = windows.count() <= MAX_BROADCAST_WINDOWS
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalized_words(F.col("text")).alias("w"))
    path = new_path(spark, "benchmark-hits")
    (_broadcast_hits if few else _shuffled_hits)(rows, grams, sizes).write.parquet(path)
    hits = spark.read.parquet(path)

    items = (
        hits.select("doc_id", "text_hash", F.explode("grams").alias("gram"))
        .join(F.broadcast(windows) if few else windows, "gram")
        .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    listed = F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    return hits.join(items, same, "left").select("doc_id", "text_hash", "copies", "n_words", "hit_words", listed)


def _with_hits(docs: DataFrame, hits: DataFrame, how: str) -> DataFrame:
    marked = hits.filter(F.size("hit_words") > 0).select(
        F.col("doc_id").alias("__hit_id"), F.col("text_hash").alias("__hit_hash"), F.col("hit_words").alias("__hit_words")
    )
    same = docs["doc_id"].eqNullSafe(F.col("__hit_id")) & (F.xxhash64(docs["text"]) == F.col("__hit_hash"))
    return docs.join(marked, same, how)


def drop_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold any window of a benchmark item."""
    return _with_hits(docs, benchmark_hits(spark, docs, benchmark), "left_anti")


def cut_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words that lie in benchmark windows cut out of ``text``, and what stands before each.

    All other characters, columns and documents stay as they are.
    """
    parts = F.regexp_extract_all("text", F.lit(f"{_WORD_IN_TEXT}|{_AFTER_LAST_WORD}"), F.lit(0))
    kept = F.filter(parts, lambda part, i: ~F.array_contains("__hit_words", i + 1))
    joined = _with_hits(docs, benchmark_hits(spark, docs, benchmark), "left")
    text = F.when(F.col("__hit_words").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return joined.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and a digest of the items."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    hits = benchmark_hits(spark, docs, benchmark)
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    ).drop("copy")
