"""Encoding by prefixes, and decoding, against the tokenizer library."""

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from keyedflow.llm.byte_pairs import PairEncoder, byte_letters
from keyedflow.llm.token_codec import encode_and_decode
from keyedflow.llm.tokenizing import tokenizer_path

SCHEMA = "doc_id long, text string, ids string, decoded int"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_by_merging_pairs(name):
    draw, letters = random.Random(6), byte_letters()
    words = ["".join(draw.choices("etaoinsh", k=draw.randint(1, 20))) for _ in range(5_000)]
    words += ["".join(draw.choices("ab", k=draw.randint(1, 400))) for _ in range(100)] + ["a" * 3_000, "-" * 65]
    words += ["".join(draw.choices(list(letters), k=draw.randint(1, 12))) for _ in range(2_000)]
    path = tokenizer_path(name)
    with open(path, encoding="utf-8") as f:
        encoder = PairEncoder(json.load(f)["model"])
    data = [bytes(letters[c] for c in w) for w in words]
    tokens, ends = encoder.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data]))
    got = np.split(tokens, ends[:-1])
    model = Tokenizer.from_file(path).model
    assert [g.tolist() for g in got] == [[t.id for t in model.tokenize(w)] for w in words]


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        PairEncoder({"vocab": {"a": 0}, "merges": [], "byte_fallback": True})


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_encode_and_decode_as_by_the_library(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = ["", None, " ", "One, two!", "It's ÉTÉ, İ ΣΑΣ ß", "漢字かな 12３", "a<|endoftext|>b <|startoftext|>", "long " * 60_000, "x" * 5_000, "a\x00b \x00"]
    rows = [(i if i != 3 else None, t, "clash", 1) for i, t in enumerate(texts)]
    got = encode_and_decode(spark.createDataFrame(rows + rows[:4], SCHEMA), tokenizer_path(name)).collect()
    want = []
    for i, text, *_ in rows + rows[:4]:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted(((r["doc_id"], bytes(r["ids"]), r["decoded"]) for r in got), key=repr) == sorted(want, key=repr)


def test_no_texts(spark):
    assert encode_and_decode(spark.createDataFrame([], SCHEMA), tokenizer_path("word_bpe_49k.json")).count() == 0
