"""Byte-pair encoding of many words at once, by dynamic programming over their prefixes.

Merging pairs in the order of their ranks gives the same tokens as the following. The encoding of a
prefix, cut before its last token, is the encoding of the shorter prefix. So one number for each
prefix is enough: its last token. Tokens that end there come from a suffix automaton of the
vocabulary, longest first. The last token is the only one of them that is compatible with the last
token of the prefix before it: merging the two texts together gives back just these two tokens. From
the end of a word, the stored numbers lead back over all its tokens.

All words of a batch take each step together, as numpy arrays. The work is linear in their length.
"""

from __future__ import annotations

import numpy as np

# Words of more bytes take their steps alone, since few others would share them.
LONG_WORD = 64
# Words that take their steps together, about.
BLOCK = 32_768
# States and pairs remembered from long words, at most.
MAX_MET = 500_000
# Marks the end of a word in vocabularies that tell final tokens from others.
_END = 256
_NEVER = 2**31 - 1


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable ones stand for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Table:
    """Whole numbers by 64-bit keys, looked up for whole arrays of keys at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        self._bits = np.uint64(64 - max(4, int(4 * len(keys)).bit_length()))
        size = 1 << (64 - int(self._bits))
        self._keys, self._values = np.full(size, -1, np.int64), np.full(size, missing, np.int32)
        self._missing, self._mask, self._tries = missing, size - 1, 0
        place, todo = self._place(keys), np.arange(len(keys))
        while len(todo):
            self._tries += 1
            free = self._keys[place[todo]] < 0
            self._keys[place[todo[free]]] = keys[todo[free]]
            stored = self._keys[place[todo]] == keys[todo]
            self._values[place[todo[stored]]] = values[todo[stored]]
            todo = todo[~stored]
            place[todo] = (place[todo] + 1) & self._mask

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self._bits).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or the number for missing ones."""
        place = self._place(keys)
        found = self._keys[place]
        values = np.where(found == keys, self._values[place], self._missing)
        todo = np.flatnonzero((found != keys) & (found >= 0))
        for _ in range(1, self._tries):
            place[todo] = (place[todo] + 1) & self._mask
            found = self._keys[place[todo]]
            hit = found == keys[todo]
            values[todo[hit]] = self._values[place[todo[hit]]]
            todo = todo[~hit & (found >= 0)]
        return values


class PairEncoder:
    """Encodes words with the ``model`` section of a byte-level BPE tokenizer file."""

    def __init__(self, model: dict):
        if any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")):
            raise ValueError("only plain byte-level BPE models can be encoded by prefixes")
        vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        size = max(vocab.values()) + 1
        self.left, self.right = np.zeros(size, np.int32), np.zeros(size, np.int32)
        self.rank = np.full(size, -1, np.int32)
        for rank, (a, b) in enumerate(merges):
            whole = vocab[a + b]
            if self.rank[whole] >= 0:
                raise ValueError(f"two merges give the token {a + b}")
            self.left[whole], self.right[whole], self.rank[whole] = vocab[a], vocab[b], rank
        pairs = self.left.astype(np.int64) << 32 | self.right
        merged = self.rank >= 0
        self._pair_rank = _Table(pairs[merged], self.rank[merged], missing=_NEVER)
        self._build_automaton(vocab, self._usable(size))
        self._met: dict[tuple, object] = {}

    def _usable(self, size: int) -> np.ndarray:
        """Tokens that encode to themselves; earlier merges can make others impossible."""
        tokens = np.arange(size)
        usable = (self.rank < 0) | self._compatible(self.left, self.right, merged=True)
        for t in tokens[self.rank >= 0][np.argsort(self.rank[self.rank >= 0])].tolist():
            usable[t] &= usable[self.left[t]] and usable[self.right[t]]
        return usable

    def _build_automaton(self, vocab: dict[str, int], usable: np.ndarray) -> None:
        """States are beginnings of tokens. A step goes to the longest one that the text read so far ends with."""
        letters = byte_letters()
        edges: dict[int, int] = {}
        depth, self.length = [0], np.zeros(len(usable), np.int32)
        at_state = {}
        for text, token in vocab.items():
            final = bool(self.suffix) and text.endswith(self.suffix)
            spelled = text[: len(text) - len(self.suffix)] if final else text
            if not usable[token] or not spelled or not all(c in letters for c in spelled):
                continue
            state = 0
            for symbol in [*(letters[c] for c in spelled), *[_END] * final]:
                key = state << 9 | symbol
                if key not in edges:
                    edges[key] = len(depth)
                    depth.append(depth[state] + 1)
                state = edges[key]
            at_state[state], self.length[token] = token, depth[state]
        keys = np.fromiter(edges, np.int64, len(edges))
        states = np.fromiter(edges.values(), np.int32, len(edges))
        self._edges = _Table(keys, states, missing=-1)
        # the longest proper ending of a state that is a state too
        self._shorter_state = np.zeros(len(depth), np.int32)
        # the longest token that a state ends with, and the next one that a token ends with
        self.longest = np.full(len(depth), -1, np.int32)
        self.longest[list(at_state)] = list(at_state.values())
        self.shorter = np.full(len(usable), -1, np.int32)
        level = np.array(depth)[states]
        for d in range(1, level.max() + 1):
            parent, symbol, state = keys[level == d] >> 9, keys[level == d] & 511, states[level == d]
            if d > 1:
                self._shorter_state[state] = self._step(self._shorter_state[parent], symbol)
            below = self.longest[self._shorter_state[state]] if d > 1 else np.full(len(state), -1, np.int32)
            own = self.longest[state]
            self.shorter[own[own >= 0]] = below[own >= 0]
            self.longest[state] = np.where(own >= 0, own, below)

    def _step(self, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The states after one more symbol each."""
        state = state.astype(np.int64)
        after = self._edges[state << 9 | symbol]
        todo = np.flatnonzero(after < 0)
        while len(todo):
            # nothing goes on from the start itself
            after[todo[state[todo] == 0]] = 0
            todo = todo[state[todo] > 0]
            state[todo] = self._shorter_state[state[todo]]
            after[todo] = self._edges[state[todo] << 9 | symbol[todo]]
            todo = todo[after[todo] < 0]
        return after

    def _compatible(self, a: np.ndarray, b: np.ndarray, merged: bool = False) -> np.ndarray:
        """Whether the texts of tokens ``a`` and ``b``, put together, encode to just these two.

        Goes back in time over the merges that made both. A merge across the border that comes before
        the one undone last would have happened instead. At equal ranks the left one comes first.
        ``merged`` leaves out the merge of ``a`` and ``b`` themselves.
        """
        good, todo = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), -1 if merged else _NEVER, np.int32)
        while len(todo):
            broken = self._pair_rank[a.astype(np.int64) << 32 | b] < limit
            good[todo[broken]] = False
            rank_a, rank_b = self.rank[a], self.rank[b]
            go = ~broken & ((rank_a >= 0) | (rank_b >= 0))
            todo, a, b, rank_a, rank_b = todo[go], a[go], b[go], rank_a[go], rank_b[go]
            undo_a = rank_a > rank_b
            limit = np.where(undo_a, rank_a, rank_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return good

    def encode(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of words that lie in a row in ``data``, as bytes; word ``i`` ends before ``ends[i]``.

        Returns all tokens in a row, and where those of each word end. No word may be empty.
        """
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        size = ends - starts
        order = np.argsort(-size, kind="stable")
        steps: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        count = np.zeros(len(size), np.int64)
        long = int((size > LONG_WORD).sum())
        for word in order[:long].tolist():
            tokens = self._encode_alone(data[starts[word] : ends[word]].tolist())
            count[word] = len(tokens)
            steps.append((np.full(len(tokens), word), np.arange(len(tokens))[::-1], np.array(tokens, np.int32)))
        for first in range(long, len(order), BLOCK):
            words = order[first : first + BLOCK]
            last = self._last_tokens(data, starts[words], size[words])
            at, column, back = size[words] + bool(self.suffix), np.arange(len(words)), 0
            while len(column):
                token = last[at, column]
                steps.append((words[column], np.full(len(column), back), token))
                count[words[column]] += 1
                at = at - self.length[token]
                column, at, back = column[at > 0], at[at > 0], back + 1
        token_ends = np.cumsum(count)
        tokens = np.empty(int(token_ends[-1]) if len(count) else 0, np.int32)
        for word, back, token in steps:
            tokens[token_ends[word] - 1 - back] = token
        return tokens, token_ends

    def _last_tokens(self, data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The last token of every prefix: a row for each length, a column for each word, longest words first."""
        total = size + bool(self.suffix)
        last = np.full((int(total[0]) + 1, len(size)), -1, np.int32)
        state = np.zeros(len(size), np.int32)
        for end in range(1, int(total[0]) + 1):
            n = int(np.searchsorted(-total, -end, side="right"))
            inside = size[:n] >= end
            symbol = np.where(inside, data[np.where(inside, starts[:n] + end - 1, 0)].astype(np.int64), _END)
            state[:n] = self._step(state[:n], symbol)
            todo, token = np.arange(n), self.longest[state[:n]]
            while len(todo):
                before = last[end - self.length[token], todo]
                good = before < 0
                good[~good] = self._compatible(before[~good], token[~good])
                last[end, todo[good]] = token[good]
                todo, token = todo[~good], self.shorter[token[~good]]
        return last

    def _encode_alone(self, word: list[int]) -> list[int]:
        """The same steps for one word, looking up states and pairs that were met before."""
        if len(self._met) > MAX_MET:
            self._met.clear()
        last, state = [-1], 0
        for end, symbol in enumerate(word + [_END] * bool(self.suffix), 1):
            if (state, symbol, 0) not in self._met:
                after = self._step(np.array([state]), np.array([symbol]))
                self._met[state, symbol, 0] = int(after[0]), self._endings(int(self.longest[after[0]]))
            state, endings = self._met[state, symbol, 0]
            for token, length in endings:
                before = last[end - length]
                if before < 0:
                    break
                if (before, token) not in self._met:
                    self._met[before, token] = bool(self._compatible(np.array([before]), np.array([token]))[0])
                if self._met[before, token]:
                    break
            last.append(token)
        tokens, at = [], len(last) - 1
        while at > 0:
            tokens.append(last[at])
            at -= int(self.length[last[at]])
        return tokens[::-1]

    def _endings(self, token: int) -> list[tuple[int, int]]:
        """A token and all shorter ones that it ends with, with their lengths."""
        found = []
        while token >= 0:
            found.append((token, int(self.length[token])))
            token = int(self.shorter[token])
        return found
