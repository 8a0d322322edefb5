"""The text operators against plain-Python versions, on small made-up texts with odd rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from keyedflow.llm import decontamination, near_duplicates, packing, quality_rules, token_counts, token_records, url_filters
from keyedflow.llm.license_scan import licence_texts, scan_licences, template_table
from keyedflow.llm.tokenizing import TextEncoder, tokenizer_path
from keyedflow.session import new_path

from ..conftest import spark_rows

WORDS = "the of a river Stone carries light ÉTÉ über 漢字 don't x2 under, old. bridges".split()


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


# Made-up documents: near copies, repeated lines, white space, special strings, null and empty texts.
BASE = prose(1, 300)
TEXTS = [
    BASE,
    BASE,
    BASE.replace("river", "lake", 1),
    prose(2, 40) + "\n" + prose(2, 40) + "\n\n" + prose(3, 5),
    "  a \n\t b <|endoftext|> c   ",
    "one",
    "",
    None,
    " \n ",
    "word " * 9000,
    "endless" * 3000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string")


@pytest.fixture(scope="module")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)


def test_encoder_equals_whole_encoding():
    alphabet = [" ", "  ", "\n", "\t", "\xa0", "a", "'s", "é", "́", "İ", "12", "!", "<|endoftext|>", "漢", "😀", "\x1c", " the"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(alphabet, k=draw.randrange(20))) for _ in range(2000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(tokenizer_path(name))
        assert list(encoder.encode(texts)) == encoder._encode_whole(texts)


def test_token_counts_of_huge_texts_equal_whole_encoding():
    encoder = TextEncoder(tokenizer_path("byte_bpe_50k.json"))
    texts = [prose(5, 2000), "word " * 900, "endless" * 400, " " * 3000, "漢字" * 900, "<|endoftext|>x " * 200]
    want = [len(ids) // 4 for ids in encoder._encode_whole(texts)]
    assert [token_counts.count_tokens(encoder.tokenizer, t, 400, 40) for t in texts] == want
    assert token_counts.count_each(encoder, texts, 1000) == want


def test_token_counts_of_odd_rows(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.with_token_counts(docs, path, 512).collect()}
    assert got[6] == got[7] == (0, 0) and got[9][0] == 45000 and len(got) == len(TEXTS)
    assert token_counts.with_token_counts(empty, path, 512).count() == 0


def test_packing_fills_sequences_without_gaps(spark, docs, empty):
    path, capacity = tokenizer_path("byte_bpe_50k.json"), 64
    packed = packing.pack(spark, packing.token_pieces(docs.union(docs), path, 0, capacity), capacity).toPandas()
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        ends = rows["length"].cumsum()
        assert list(rows["offset"]) == [0, *ends[:-1]] and ends.iloc[-1] <= capacity
    whole = TextEncoder(path)._encode_whole([t or "" for t in TEXTS])
    for doc_id, rows in packed.groupby("doc_id"):
        once = rows.drop_duplicates("piece").sort_values("piece")
        assert b"".join(once["ids"]) == whole[doc_id] + bytes(4) and len(rows) == 2 * len(once)
        assert all(n == capacity for n in once["length"][1:])
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // capacity) + 1
    assert packing.pack(spark, packing.token_pieces(empty, path, 0)).count() == 0


def test_packing_plan_gives_every_piece_a_slot_of_its_own():
    draw = random.Random(4)
    for _ in range(30):
        histogram = {draw.randint(1, 50): draw.randint(1, 200) for _ in range(draw.randint(1, 20))}
        plan = packing.plan_packing(histogram, 50)
        length = np.repeat(list(histogram), list(histogram.values()))
        rank = np.concatenate([np.arange(n) for n in histogram.values()])
        sequence, offset = plan.slots(length, rank)
        used = {(s, o + k) for s, o, n in zip(sequence, offset, length, strict=True) for k in range(n)}
        assert len(used) == length.sum() and max(o for _, o in used) < 50 and len(set(sequence)) == plan.sequences


def test_token_records_round_trip(spark, docs, empty):
    path = tokenizer_path("word_bpe_49k.json")
    for table, texts in ((docs, TEXTS), (empty, [])):
        out = new_path(spark, "records")
        width = token_records.write_records(table, path, 1, f"{out}/shards", shard_bytes=20_000)
        index = token_records.write_index(spark, f"{out}/shards", width, f"{out}/index")
        got = spark_rows(token_records.token_stream(index), ["doc_id", "start", "n_tokens", "ids_crc32"])
        want, start = [], 0
        for i, ids in enumerate(TextEncoder(path)._encode_whole([t or "" for t in texts])):
            ids += b"\1\0\0\0"
            want.append((i, start, len(ids) // 4, zlib.crc32(ids)))
            start += len(ids) // 4
        assert got == sorted(want, key=repr)


def test_damaged_records_are_refused():
    record = token_records.frame(7, np.array([1, 2], dtype="<u2"))
    assert [r[2] for r in token_records.read_frames(record * 2, 2)] == [7, 7]
    for at in (0, 9, 15, 22):  # deliberately corrupted bytes
        damaged = record[:at] + bytes([record[at] ^ 1]) + record[at + 1 :]
        with pytest.raises(ValueError):
            list(token_records.read_frames(damaged, 2))


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(spark, docs, empty):
    assert [near_duplicates.simhash(t or "") for t in TEXTS] == [plain_simhash(t) for t in TEXTS]
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(spark, docs).collect()}
    assert groups[0] == groups[1] == 0 and groups[6] == groups[7] == groups[8] == 6
    kept = near_duplicates.drop_near_duplicates(spark, docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values())) and kept.columns == docs.columns
    assert near_duplicates.near_duplicate_groups(spark, empty).count() == 0


def test_repeated_and_missing_ids_lose_no_text(spark):
    a, b, c = (prose(seed, 100) for seed in (11, 12, 13))
    rows = [(7, a), (7, b), (8, a), (None, b), (None, c), (None, c)]
    kept = near_duplicates.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert spark_rows(kept) == sorted([(7, a), (7, b), (None, c)], key=repr)


def test_vantage_point_trees_lose_no_link(spark):
    draw = random.Random(5)
    prints = {draw.getrandbits(64) for _ in range(300)}
    for p in list(prints)[:120]:
        for _ in range(3):
            p ^= 1 << draw.randrange(64)
            prints.add(p)
    values = np.array(sorted(prints), dtype=np.uint64)
    signed = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = near_duplicates.fingerprint_links(signed, block=40).collect()
    parent = {int(v): int(v) for v in values.view(np.int64)}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[root(a)] = root(b)
    for v in values:
        for w in values[np.bitwise_count(values ^ v) <= 3]:
            assert root(int(v.view(np.int64))) == root(int(w.view(np.int64)))


def test_benchmark_passages_are_found_and_removed(spark, docs, empty):
    passage = " ".join(BASE.split()[50:75]).upper()
    items = [("b", passage), ("a", passage), ("c", "one"), ("d", None), ("e", "!"), (None, prose(9, 30))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    hits = {r["doc_id"]: r for r in decontamination.benchmark_hits(spark, docs, benchmark).collect()}
    assert hits[5]["item_ids"] == ["c"] and hits[5]["hit_words"] == [1]
    assert hits[7]["n_words"] == 0 and not hits[3]["hit_words"]
    assert {i for i, r in hits.items() if r["hit_words"]} >= {5}
    left = decontamination.drop_contaminated(spark, docs, benchmark)
    assert {r["doc_id"] for r in left.collect()} == {i for i, r in hits.items() if not r["hit_words"]}
    cut = {r["doc_id"]: r["text"] for r in decontamination.cut_contaminated(spark, docs, benchmark).collect()}
    assert cut[5] == "" and cut[3] == TEXTS[3] and cut[7] is None
    assert decontamination.benchmark_hits(spark, empty, benchmark).count() == 0
    none = benchmark.limit(0)
    assert decontamination.drop_contaminated(spark, docs, none).count() == len(TEXTS)


def test_rule_counts_equal_plain_counts(spark, docs, empty):
    for r in quality_rules.quality_verdicts(spark, docs, ["*"]).collect():
        text = r["doc"]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert quality_rules.keep_usual(spark, docs).columns == docs.columns
    assert quality_rules.keep_usual(spark, empty).count() == 0


# Made-up languages: eight words that make up about 20% of a text, and many rarer ones.
LANGUAGES = {
    "en": ("the of and to in is that it".split(), [f"stone{i}" for i in range(900)]),
    "de": ("der die und das ist nicht ein zu".split(), [f"stein{i}" for i in range(900)]),
}


def text_in(lang, seed, n):
    common, others = LANGUAGES[lang]
    draw = random.Random(seed)
    return " ".join(draw.choice(common if draw.random() < 0.2 else others) for _ in range(n))


def test_texts_in_another_language_are_unusual(spark):
    rows = [(i, text_in(lang, i, 60 + 5 * i), lang) for lang in LANGUAGES for i in range(60)]
    wrong = [(1000 + n, text_in("de", n, n), "en") for n in (60, 150, 600)]
    salad = [(2000, " ".join(random.Random(7).choices(LANGUAGES["en"][1], k=300)), "en")]
    docs = spark.createDataFrame(rows + wrong + salad, "doc_id long, text string, lang string")
    verdicts = quality_rules.quality_verdicts(spark, docs, ["doc_id"]).filter("NOT kept AND NOT base_failed")
    assert sorted(r["doc"]["doc_id"] for r in verdicts.collect()) == [1060, 1150, 1600, 2000]


def test_texts_of_rare_or_unknown_languages_are_compared_too(spark):
    usual = spark.range(30_000).selectExpr("id AS doc_id", "'short text' AS text", "'en' AS lang")
    rows = [(100_000 + i, text_in("en", i, 200), "en") for i in range(60)]
    rows += [(200_000 + i, text_in("de", i, 200), lang) for i, lang in enumerate(["xx", "yy", None])]
    table = [" ".join(f"| {i * j} |" for j in range(100)) for i in range(2, 5)]  # made-up table rows
    rows += [(300_000 + i, text, lang) for i, (text, lang) in enumerate(zip(table, ["xx", "zz", None], strict=True))]
    rows += [(400_000 + i, text_in("de", i, 200), "de") for i in range(25)] + [(500_000, text_in("en", 1, 200), "de")]
    docs = usual.union(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    verdicts = quality_rules.quality_verdicts(spark, docs, ["doc_id"]).filter("NOT kept AND NOT base_failed")
    assert sorted(r["doc"]["doc_id"] for r in verdicts.collect()) == [300_000, 300_001, 300_002, 500_000]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("block", "net", "/"), ("allow", "a.net", "/x/"), ("block", "a.net", "/x/y")], "verdict string, host string, path string")
    urls = ["http://b.NET/q?z", "http://w.a.net/x/1", "http://a.net/x/y#", "http://network/", "http://net", None, "a.net/x/", "http://a.net/x/1"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    got = spark_rows(url_filters.judge_urls(spark, pages, rules), ["page_id", "host", "path", "rule", "verdict"])
    want = [
        (0, "b.net", "/q", "net/", "block"), (0, "b.net", "/q", "net/", "block"), (1, "w.a.net", "/x/1", "a.net/x/", "allow"),
        (2, "a.net", "/x/y", "a.net/x/y", "block"), (3, "network", "/", None, "allow"), (4, "net", "", None, "allow"),
        (5, "", "", None, "allow"), (6, "", "", None, "allow"), (7, "a.net", "/x/1", "a.net/x/", "allow"),
    ]
    assert got == sorted(want, key=repr)
    assert url_filters.judge_urls(spark, pages.limit(0), rules).count() == 0


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/one.txt", "text"),
        ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("a/b/c/two.txt", None),
        ("a/b/c/three.txt", "x\nLicensed under the Apache License, Version 2.0.\ny"),
        ("other.txt", "licence unknown"),
        (None, ""),
    ]
    found = scan_licences(spark, spark.createDataFrame(files, "path string, text string"), template_table(spark))
    assert spark_rows(found, ["path", "licence", "found_in"]) == sorted(
        [
            ("a/LICENSE", "MIT", "notice"), ("a/b/one.txt", "MIT", "a"), ("a/b/c/COPYING", "GPL-3.0", "notice"),
            ("a/b/c/two.txt", "GPL-3.0", "a/b/c"), ("a/b/c/three.txt", "Apache-2.0", "notice"), ("other.txt", None, None), (None, None, None),
        ],
        key=repr,
    )


def test_wrapped_notices_count_before_the_folder(spark):
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""
    gpl = """# Copyright (C) 2020 Someone
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    code = "\n".join(f"value_{i} = compute(item_{i}, {i})" for i in range(200))  # made-up source code
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a.c", f"{mpl}\n{code}"),
        ("b.py", f"{gpl}\n\n{code}"),
        ("c.py", f"# SPDX-License-Identifier: Apache-2.0\n{code}"),
        ("d.c", f"/* SPDX-License-Identifier: (GPL-2.0-only OR Zlib) */\n{code}"),
        ("e.py", f"{code}\n# Licensed under the Apache\n# License, Version 2.0.\n{code}"),
        ("f.py", code),
    ]
    found = scan_licences(spark, spark.createDataFrame(files, "path string, text string"), template_table(spark))
    assert {r["path"]: (r["licence"], r["found_in"]) for r in found.collect()} == {
        "LICENSE": ("MIT", "notice"), "a.c": ("MPL-2.0", "notice"), "b.py": ("GPL-3.0", "notice"), "c.py": ("Apache-2.0", "notice"),
        "d.c": ("(GPL-2.0-only OR Zlib)", "notice"), "e.py": ("Apache-2.0", "notice"), "f.py": ("MIT", ""),
    }


def test_close_licences_are_told_apart(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This file is licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 3.0 Unported License.": "CC-BY-ND-3.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the ISC License.": "ISC",
        "Released under the BSD 2-Clause License.": "BSD-2-Clause",
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": "AGPL-3.0",
    }
    files = [(f"notice{i}/a.txt", text, licence) for i, (text, licence) in enumerate(notices.items())]
    files += [(f"{name}/LICENSE", f"Copyright (c) 2020 Some People\n\n{text}", name) for name, text in licence_texts()]
    found = scan_licences(spark, spark.createDataFrame(files, "path string, text string, want string"), template_table(spark))
    assert {r["path"]: r["licence"] for r in found.collect()} == {path: licence for path, _, licence in files}
