"""Operators where there is much of something: benchmark windows, shards, text without spaces."""

import random
import re
from collections import Counter

import pytest

from keyedflow.llm import decontamination, token_counts, token_records
from keyedflow.llm.tokenizing import TextEncoder, tokenizer_path
from keyedflow.session import new_path


def plain_words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items):
    """Places of the words of ``text`` that lie in windows of ten words of items, and those items."""
    words, places, found = plain_words(text), set(), set()
    for item_id, item in items:
        item_words = plain_words(item)
        size = min(10, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                places |= set(range(i + 1, i + size + 1))
                found |= {item_id} - {None}
    return len(words), sorted(places), sorted(found)


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_WINDOWS, -1])
def test_benchmark_hits_equal_plain_hits(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", broadcast_limit)
    draw = random.Random(12)
    prose = [f"w{draw.randrange(3000)}" for _ in range(20_000)]
    items = [(f"i{n}", " ".join(prose[40 * n : 40 * n + n])) for n in range(0, 60, 3)] + [(None, " ".join(prose[5000:5030])), ("x", None)]
    texts = [" ".join(prose), " ".join(prose[30:300]).upper(), "! ".join(prose[41:49]), "w1 w2", "", None, " ".join(prose[5005:5040])]
    rows = [(i if i != 3 else None, t, 5) for i, t in enumerate(texts)] + [(0, " ".join(prose), 5), (0, "another text", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.benchmark_hits(spark, docs, benchmark).collect()
    want = Counter((i, *map(str, plain_hits(t, items))) for i, t, _ in rows)
    assert Counter({(r["doc_id"], str(r["n_words"]), str(r["hit_words"]), str(r["item_ids"])): r["copies"] for r in got}) == want
    assert decontamination.benchmark_hits(spark, docs, benchmark.limit(0)).filter("size(hit_words) > 0").count() == 0


def test_shards_are_in_the_order_of_their_numbers(spark):
    rows = [("part-99999-x.txt", 1, 0, 7), ("part-100000-x.txt", 2, 0, 5), ("part-100000-x.txt", 3, 5, 1)]
    index = spark.createDataFrame(rows, "shard string, doc_id long, n_before long, n_tokens long")
    assert {r["doc_id"]: r["start"] for r in token_records.token_stream(index).collect()} == {1: 0, 2: 7, 3: 12}


def test_rows_without_an_id_or_with_the_same_one_fill_several_shards(spark):
    rows = [(i % 2 or None, f"text number {i} " * 20) for i in range(400)]
    path = new_path(spark, "records")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    width = token_records.write_records(docs, tokenizer_path("word_bpe_49k.json"), 1, path, shard_bytes=10_000)
    shards = token_records.read_records(spark, path, width).groupBy("shard", "doc_id").count().collect()
    assert sum(r["count"] for r in shards) == 400 and max(r["count"] for r in shards) < 100


def test_text_without_spaces_is_read_in_chunks(monkeypatch):
    """Encoded characters grow with the text, not with its square."""
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    draw, encoded = random.Random(3), []
    whole = token_counts._encode_chunk
    monkeypatch.setattr(token_counts, "_encode_chunk", lambda t, text, a, b: encoded.append(b - a) or whole(t, text, a, b))
    for part in ("漢字かな、交じり。", "12,345;6\n", "endless"):
        text = "".join(draw.choice(part) if part != "endless" else part for _ in range(40_000))
        encoded.clear()
        assert token_counts.count_tokens(encoder.tokenizer, text, 1_000) == len(next(encoder.encode([text]))) // 4
        assert sum(encoded) < 12 * len(text)
