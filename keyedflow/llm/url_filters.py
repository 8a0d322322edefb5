"""URL filters: allow and block rules for hosts with all their subdomains, and paths below them.

A host written backwards, followed by its path, turns "this host and what starts with this path"
into a prefix, and a prefix into an interval of the sorted keys. Intervals of prefixes are nested or
apart. One sweep over rules and URLs in key order therefore keeps the open rules on a stack, and the
top one is the longest that fits. A URL takes part once for its host and once for each parent
domain; of the rules found, that of the longest host holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import shared_dir

# Rules used unless others are given: verdict, host, path.
HOUSE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
# Ends a host in a key, so that "net" is no prefix of "network". It sorts before all else.
_HOST_END = "\x00"


def url_host(url: Column) -> Column:
    """Column: what stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Column: what follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit(_HOST_END), path)


def _sweep(crossing: Sequence[tuple[str, str, str]]):
    """A ``mapInPandas`` function over rules and URLs of a task in key order.

    ``crossing`` has the rules ``key, rule, verdict`` that are open where some task's keys begin.
    """

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stack: list[tuple[str, str, str]] | None = None
        for batch in batches:
            rules, verdicts = [], []
            for key, is_url, rule, verdict in zip(batch["key"], batch["is_url"], batch["rule"], batch["verdict"], strict=True):
                if stack is None:
                    stack = sorted(r for r in crossing if key.startswith(r[0]))
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if not is_url:
                    stack.append((key, rule, verdict))
                rules.append(stack[-1][1] if stack else None)
                verdicts.append(stack[-1][2] if stack else None)
            judged = batch.assign(rule=rules, verdict=verdicts)[batch["is_url"]]
            yield judged[["row", "item", "depth", "rule", "verdict"]]

    return sweep


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (page_id, url).

    ``rules`` has ``verdict, host, path``. Of the rules that fit, the one with the longest host holds,
    then the one with the longest path; ``rule`` is its host and path, or null where none fits and
    ``default`` is the verdict. A rule that is given both ways blocks. A null URL, or one without
    ``://``, has an empty host and path. Rows are spread over tasks by key and row, so a host or URL
    with a large part of all rows is shared out among several.
    """
    shared_dir(spark)
    labels = F.reverse(F.split("host", r"\."))
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.select(F.struct("page_id", "host", "path").alias("item"), F.monotonically_increasing_id().alias("row"), labels.alias("labels"), "path")
    depths = urls.select("*", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("depth"))
    nothing = F.lit(None).cast("string")
    asked = depths.select(
        _key(F.slice("labels", F.lit(1), F.col("depth")), F.col("path")).alias("key"),
        F.lit(True).alias("is_url"), "row", "item", "depth", nothing.alias("rule"), nothing.alias("verdict"),
    )
    given = rules.groupBy(F.lower("host").alias("host"), "path").agg(F.max("verdict").alias("verdict")).select(
        _key(labels, F.col("path")).alias("key"),
        F.lit(False).alias("is_url"), F.lit(-1).cast("long").alias("row"), F.lit(None).cast(asked.schema["item"].dataType).alias("item"),
        F.lit(0).alias("depth"), F.concat("host", "path").alias("rule"), "verdict",
    )
    events = asked.unionByName(given).repartitionByRange("key", "is_url", "row").sortWithinPartitions("key", "is_url", "row")
    # the tasks' ranges must not change between finding their first keys and sweeping them
    events = events.checkpoint()

    # rules open at a task's first key are prefixes of that key: at most its length for each task
    first = events.groupBy(F.spark_partition_id()).agg(F.min("key").alias("first"))
    prefixes = first.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("first")), lambda n: F.left("first", n))).alias("key"))
    crossing = [tuple(r) for r in given.join(prefixes.distinct(), "key", "left_semi").select("key", "rule", "verdict").collect()]

    kind = asked.schema["item"].dataType.simpleString()
    found = events.mapInPandas(_sweep(crossing), f"row long, item {kind}, depth int, rule string, verdict string")
    longest = F.max(F.when(F.col("rule").isNotNull(), F.struct("depth", "rule", "verdict"))).alias("best")
    best = found.groupBy("row").agg(F.first("item").alias("item"), longest)
    return best.select("item.*", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The house rules applied to the URL of every page."""
    rules = spark.createDataFrame(HOUSE_RULES, "verdict string, host string, path string")
    return judge_urls(spark, spark.read.parquet(f"{data_dir}/pages.parquet"), rules)
