"""Exact token ids of whole texts, at a fraction of the cost of encoding each text afresh.

Byte-pair tokenizers first cut a text into pieces that are encoded independently. A word that was
encoded once therefore has the same ids wherever it stands. :class:`TextEncoder` cuts many texts at
their spaces at once, encodes each distinct word once and keeps its ids. It does so only for the two
families of tokenizers whose cuts at a space are known to be exact, and leaves out the few texts
whose white space could make a difference; all others are encoded whole by the tokenizer's library.

New words are cut into their pieces here if they consist of ASCII and Latin letters, digits and signs,
for which the rules are plain, and by the library if not. The pieces of all new words are then encoded
together (:mod:`keyedflow.llm.byte_pairs`).
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from keyedflow.llm.byte_pairs import PairEncoder, byte_letters

# Words kept per Python worker, about 100 MB. Frequent words come early, so a full store stays as it is.
# Longer words are not kept.
MAX_WORDS = 500_000
MAX_WORD_CHARS = 100

# A space between other white space can belong to a longer run, which is one piece.
_INNER_SPACE = r"[\s\x0b\x1c-\x1f\x85\pZ] (?:[\s\x0b\x1c-\x1f\x85\pZ]|$)"

# Latin letters that stay single letters in lower case and in composed form.
_LATIN = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_PLAIN_WORD = re.compile(f"[!-~{_LATIN}\\t\\n\\r]*")
# Both families cut these contractions, letters, digits and signs apart, one with the space before them. Tabs and
# line ends inside a word are pieces of their own in that family, where the last one before a letter stands alone.
_SHORT = "'s|'t|'re|'ve|'m|'ll|'d"
_PIECES_WITH_SPACE = re.compile(f"{_SHORT}| ?[{_LATIN}]+| ?[0-9]+| ?[^\\s0-9{_LATIN}]+|[\\t\\n\\r]+(?!\\S)|[\\t\\n\\r]+")
_PIECES_AND_SPACES = re.compile(f"{_SHORT}|[{_LATIN}]+|[0-9]|[^\\s0-9{_LATIN}]+| ")


def _joins_space_to_word(config: dict) -> bool:
    """Byte-level BPE over the untouched text, where a word takes the one space before it."""
    pre = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space", True)
    )


# The pattern of words in that family: contractions, letters, single digits, signs.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def _drops_spaces(config: dict) -> bool:
    """BPE over words matched by a pattern that no white space can be part of."""
    pre = config.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers") or [{}]
    normalizers = (config.get("normalizer") or {}).get("normalizers", [])
    return (
        steps[0].get("type") == "Split"
        and steps[0].get("behavior") == "Removed"
        and bool(steps[0].get("invert"))
        and steps[0].get("pattern", {}).get("Regex") == _WORD_PATTERN
        and all(n.get("type") in ("NFC", "Lowercase") or n.get("pattern") == {"Regex": r"\s+"} for n in normalizers)
    )


class TextEncoder:
    """Encodes texts with a ``tokenizers`` JSON file, without added special tokens.

    Special strings inside a text are read as the file's own settings say. The ids of a text come
    as bytes, four per id, little-endian; ``np.frombuffer(ids, "<u4")`` gives the numbers.
    """

    def __init__(self, path: str):
        # executors already run one task per core
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.path = path
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.special = [t["content"] for t in config["added_tokens"]]
        plain = not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in config["added_tokens"])
        self.keeps_space = plain and _joins_space_to_word(config)
        self.by_word = self.keeps_space or (plain and _drops_spaces(config))
        self._ids: dict[str, bytes] = {}
        if self.by_word:
            self._pairs = PairEncoder(config["model"])
            self._letters = byte_letters()
            self._lowers = "Lowercase" in json.dumps(config["normalizer"])
            self._special_ids = {t["content"]: t["id"] for t in config["added_tokens"]}
            longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
            self._special_text = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def __reduce__(self):
        """Only the path travels; the file is read anew on the other side."""
        return type(self), (self.path,)

    def _encode_whole(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word, with the space before it if the tokenizer keeps that."""
        found = list(map(self._ids.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._new_word_ids([words[i] for i in new]), strict=True):
            found[i] = ids
            if len(words[i]) <= MAX_WORD_CHARS and len(self._ids) < MAX_WORDS:
                self._ids[words[i]] = ids
        return found

    def _new_word_ids(self, words: list[str]) -> list[bytes]:
        """The same for words that are not kept, all encoded together."""
        special = self._special_text.search("\n".join(words)) is not None
        # where the space before a word counts, it is cut differently from white space that follows it
        plain = [
            (w[:1] > " " or not self.keeps_space) and _PLAIN_WORD.fullmatch(w) is not None and not (special and self._special_text.search(w))
            for w in words
        ]
        known = iter(self._piece_ids(*self._plain_pieces([w for w, p in zip(words, plain, strict=True) if p])))
        rest = [self._other_pieces(w) for w, p in zip(words, plain, strict=True) if not p]
        counts = np.fromiter(map(len, rest), np.int64, len(rest))
        other = iter(self._piece_ids(pa.array([p for pieces in rest for p in pieces], pa.large_string()), counts))
        return [next(known if p else other) for p in plain]

    def _plain_pieces(self, words: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The pieces of words of Latin letters, digits and signs, and how many each word has."""
        text = " ".join(words)
        if self.keeps_space:
            pieces = pa.array(_PIECES_WITH_SPACE.findall(" " + text if words else ""), pa.large_string())
            word = np.cumsum(pc.starts_with(pieces, " ").to_numpy(zero_copy_only=False)) - 1
            return pieces, np.bincount(word, minlength=len(words))
        pieces = pa.array(_PIECES_AND_SPACES.findall(text.lower() if self._lowers else text), pa.large_string())
        space = pc.equal(pieces, " ").to_numpy(zero_copy_only=False)
        word = np.cumsum(space)[~space]
        return pieces.filter(pa.array(~space)), np.bincount(word, minlength=len(words))

    def _other_pieces(self, word: str) -> list[str]:
        """The pieces of any word, as the library cuts it; a special text has a zero before it."""
        pieces = []
        for i, part in enumerate(self._special_text.split(word)):
            if i % 2:
                pieces.append("\0" + part)
                continue
            part = " " + part if self.keeps_space else part
            normal = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                pieces.append(bytes(map(self._letters.__getitem__, piece)).decode())
        return pieces

    def _piece_ids(self, pieces: pa.Array, counts: np.ndarray) -> list[bytes]:
        """The ids of words that have so many of ``pieces`` each."""
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary
        if not len(distinct):
            return [b""] * len(counts)
        _, offsets, data = distinct.buffers()
        ends = np.frombuffer(offsets, np.int64, len(distinct) + 1)[1:]
        pool, pool_ends = self._pairs.encode(np.frombuffer(data, np.uint8, int(ends[-1])), ends)
        first, length = np.concatenate([[0], pool_ends[:-1]]), np.diff(pool_ends, prepend=0)
        for i in np.flatnonzero(pc.starts_with(distinct, "\0").to_numpy(zero_copy_only=False)).tolist():
            token = self._special_ids.get(distinct[i].as_py()[1:])
            if token is not None:
                first[i], length[i], pool = len(pool), 1, np.append(pool, np.int32(token))
        ids, edge = _gather(pool.astype("<u4"), first, length, coded.indices.to_numpy(zero_copy_only=False))
        return _slices(ids, edge[np.concatenate([[0], np.cumsum(counts)])])

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        """The ids of texts, joined from those of the words between their spaces."""
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary.to_pylist())
        pool = np.frombuffer(b"".join(ids), "<u4")
        length = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4
        joined, edge = _gather(pool, np.cumsum(length) - length, length, words.indices.to_numpy(zero_copy_only=False))
        return _slices(joined, edge[split.offsets.to_numpy() - split.offsets[0].as_py()])

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each whole text, in order; a null text has none."""
        for group in _groups(texts):
            if not self.by_word:
                yield from self._encode_whole(group)
            elif not self.keeps_space:
                yield from self._encode_words(pa.array(group, pa.large_string()))
            else:
                yield from self._encode_spaced(group)

    def _encode_spaced(self, texts: list[str]) -> list[bytes]:
        """The first word of a text has no space before it and is encoded apart from the rest."""
        column = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(column, _INNER_SPACE)
        for special in self.special:
            whole = pc.or_(whole, pc.match_substring(column, special))
        parts = [(text, "", "") if w else text.partition(" ") for text, w in zip(texts, whole.to_pylist(), strict=True)]
        heads = self._encode_whole([head for head, _, _ in parts])
        spaced = [i for i, (_, space, _) in enumerate(parts) if space]
        for i, ids in zip(spaced, self._encode_words(pa.array([parts[i][2] for i in spaced], pa.large_string())), strict=True):
            heads[i] += ids
        return heads


def _gather(pool: np.ndarray, first: np.ndarray, length: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen stretches of ``pool`` in a row, and where each of them begins; the last edge is the end."""
    count = length[chosen]
    edge = np.concatenate([[0], np.cumsum(count)])
    return pool[np.repeat(first[chosen] - edge[:-1], count) + np.arange(edge[-1])], edge


def _slices(ids: np.ndarray, border: np.ndarray) -> list[bytes]:
    """The 32-bit ids between each two borders, as bytes."""
    joined, at = ids.tobytes(), (4 * border).tolist()
    return [joined[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]


def _groups(texts: Iterable[str | None], chars: int = 6_000_000) -> Iterator[list[str]]:
    """Texts in lists of about ``chars`` characters, so that few are in work at once."""
    group, size = [], 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group


def shared_encoder(spark: SparkSession, path: str) -> Broadcast[TextEncoder]:
    """A broadcast encoder. Each Python worker has one of it, which keeps its pieces from task to task."""
    return spark.sparkContext.broadcast(TextEncoder(path))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, or in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
