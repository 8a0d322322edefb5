"""Periodic runs of words against a plain search over all periods."""

import random

from keyedflow.llm.periodic_runs import MIN_REPEATS, MIN_WORDS, run_digests, with_runs

from ..conftest import spark_rows

SCHEMA = "doc_id long, text string, runs string, start long"


def plain_runs(words):
    found = []
    for period in range(1, len(words) // MIN_REPEATS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            if end > start and len(run) >= max(MIN_WORDS, MIN_REPEATS * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Few different words, in which stretches of all lengths repeat, next to and inside each other."""
    draw = random.Random(8)
    texts = ["", None, " \n", "a", "a " * 23, "a " * 24, "a " * 25 + "b", "ab\x1ccd\xa0" * 30, "a a b " * 8 + "a a"]
    for _ in range(200):
        letters, words = "abcdefgh"[: draw.randint(1, 8)], []
        for _ in range(draw.randint(1, 5)):
            part = draw.choices(letters, k=draw.randint(1, 50))
            words += (part * draw.randint(1, 6))[: draw.randint(20, 300)]
        texts.append(draw.choice([" ", "\n", "\t  "]).join(words))
    return texts


def test_runs_equal_plain_runs(spark):
    texts = made_up_texts()
    # rows may repeat, and other columns may have the names of results
    docs = spark.createDataFrame([(i // 2, t, "clash", 5) for i, t in enumerate(texts + texts[-1:])], SCHEMA)
    want = []
    for i, text in enumerate(texts + texts[-1:]):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        want.append((i // 2, len(words), [tuple(r) for r in runs], collapsed(words, runs)))
    got = [(r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in with_runs(docs).collect()]
    assert sorted(got) == sorted(want)


def test_long_texts(spark):
    draw = random.Random(4)
    line = [f"w{draw.randrange(10**6)}" for _ in range(9_000)]
    docs = spark.createDataFrame([(1, " ".join(line * 4), "", 0), (2, "x " * 120_000, "", 0), (3, " ".join(line), "", 0)], SCHEMA)
    found = {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in with_runs(docs).collect()}
    assert found == {1: [(0, 36_000, 9_000)], 2: [(0, 120_000, 1)], 3: []}


def test_the_run_with_most_repeats_is_named(spark):
    texts = ["x y " * 15 + "end " + "p q r " * 15, "a b " * 12 + "end " + "c d " * 12, "plain words"]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    best = spark_rows(run_digests(with_runs(docs)), ["doc_id", "n_runs", "start", "length", "period", "exponent_milli"])
    assert best == [(0, 2, 0, 30, 2, 15000), (1, 2, 0, 24, 2, 12000), (2, 0, None, None, None, None)]


def test_no_documents(spark):
    assert with_runs(spark.createDataFrame([], SCHEMA)).count() == 0
