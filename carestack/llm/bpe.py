r"""BPE encoding by dynamic programming over prefixes, and decoding.

The BPE encoding of a word's prefix ends in exactly one token, whatever
follows. So the encoder keeps one token per prefix, the last of its encoding:

- An automaton over the vocabulary with suffix links finds all tokens that end
  at a place, the longest first.
- Such a token is the one if the prefix before it ends in a token that may
  stand next to it. Two tokens may if BPE, given both side by side, never
  merges across the border between them.
- Back-pointers from the end of the word then give its ids.

This is exact: it gives the ids that merging by rank would give, in time linear
in the word's length. The vocabulary is one with word ends: the last character
of a word carries an end mark, white space is dropped and letters are lowered.

Words repeat, so the texts of a batch are first reduced to their different stretches
between spaces, and these to their different words. Each word is encoded once for all
its places. Words of one length go through the steps side by side, as columns of
arrays; the few long ones go alone. Texts are never cut.

Defined results: null counts as empty and has no tokens; special strings of the
vocabulary in a text become their ids; repeated rows are encoded alike; an
empty table gives an empty result.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from carestack.llm.tables import whole_text

WORD_END = "</w>"
# One character for the word end inside the encoder; it isn't a byte character.
END = "￿"
REMEMBERED = 100_000
# Bytes up to which words are encoded side by side; longer ones are rare.
LONGEST_TOGETHER = 32
NEVER = 1 << 60
# Bytes of text whose words are encoded at once.
BYTES_AT_ONCE = 8_000_000
DECODED_AT_ONCE = 500


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary:
    itself if it is printable, else the next free one from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class Memory(dict):
    """What ``make`` gave for the keys met lately: the last ``REMEMBERED`` new
    ones, and of those before them what has been asked for again."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make
        self.older: dict = {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        if found is None:
            found = self.make(key)
        self[key] = found
        return found


class PairTable:
    """A number for each of many pairs of numbers, looked up for whole arrays."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = self._key(*np.array([*pairs], np.int64).reshape(-1, 2).T)
        self.shift = 64 - (8 * len(keys) + 8).bit_length()
        self.keys = np.full((1 << 64 - self.shift) + len(keys), -1)
        self.values = np.full(len(self.keys), -1, np.int32)
        at, left = self._place(keys), np.arange(len(keys))
        while len(left):
            free = left[self.keys[at[left]] == -1]
            self.keys[at[free]] = keys[free]
            left = left[self.keys[at[left]] != keys[left]]
            at[left] += 1
        self.values[at] = [*pairs.values()]

    @staticmethod
    def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a.astype(np.int64) << 32) | b

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(self.shift)).view(np.int64)

    def get(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The pairs' numbers; -1 for pairs that have none."""
        keys = self._key(a, b)
        at = self._place(keys)
        found = self.keys[at]
        left = np.flatnonzero((found != keys) & (found != -1))
        while len(left):
            at[left] += 1
            found = self.keys[at[left]]
            left = left[(found != keys[left]) & (found != -1)]
        return self.values[at]


class WordEncoder:
    """Encodes texts with a vocabulary file's JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.vocab = {self._inner(t): i for t, i in model["vocab"].items() if t not in self.special}
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = [(self.vocab[self._inner(a)], self.vocab[self._inner(b)]) for a, b in merges]
        self.rank = {pair: r for r, pair in enumerate(pairs)}
        self.halves = {self.vocab[self._inner(a + b)]: (pair, r) for (a, b), pair, r in zip(merges, pairs, range(len(pairs)))}
        self.automaton = ahocorasick.Automaton()
        for token, i in self.vocab.items():
            self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()
        self.fits = Memory(self._compatible)
        self.bytes = byte_characters()
        self._make_arrays()
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Single spaces are found too: they part the stretches.
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}") + "| ").findall
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    @staticmethod
    def _inner(token: str) -> str:
        return token[: -len(WORD_END)] + END if token.endswith(WORD_END) else token

    def _make_arrays(self) -> None:
        """The vocabulary as a tree over bytes, where a word's last byte counts
        256 more, and the merges, both for looking up whole arrays."""
        byte_of = {c: b for b, c in enumerate(self.bytes)}
        steps: dict[tuple[int, int], int] = {}
        ends = {}
        for token, i in self.vocab.items():
            units = [byte_of[c] for c in token.removesuffix(END)]
            if token.endswith(END):
                units[-1] += 256
            node = 0
            for unit in units:
                node = steps.setdefault((node, unit), len(steps) + 1)
            ends[node] = i
        self.steps, self.ranks = PairTable(steps), PairTable(self.rank)
        self.token_at = np.full(len(steps) + 1, -1, np.int32)
        self.token_at[[*ends]] = [*ends.values()]
        # Per token: its halves and the rank of the merge that makes it.
        self.made = np.full((max(self.vocab.values()) + 1, 3), -1, np.int32)
        self.made[[*self.halves]] = [(*pair, r) for pair, r in self.halves.values()]

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one edge of ``token`` while it is merged
        together, each with the rank of the merge that takes it up."""
        found, until = [], NEVER
        while True:
            found.append((token, until))
            if token not in self.halves:
                return found
            pair, until = self.halves[token]
            token = pair[side]

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether no merge crosses the border of two neighbours. One does if
        its turn comes while both its halves still stand there; of equal
        merges the leftmost goes first."""
        ends, starts = self._edge(pair[0], 1), self._edge(pair[1], 0)
        return not any((r := self.rank.get((a, b), NEVER)) < a_until and r <= b_until and r < NEVER for a, a_until in ends for b, b_until in starts)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The same for arrays of neighbours. Their merges are undone, the latest
        first, so all tokens that ever met at the border are looked at."""
        fit, at = np.ones(len(left), bool), np.arange(len(left))
        left_until = right_until = np.full(len(left), len(self.rank), np.int32)
        while len(at):
            r = self.ranks.get(left, right)
            crossed = (r >= 0) & (r < left_until) & (r <= right_until)
            fit[at[crossed]] = False
            left_made, right_made = self.made[left, 2], self.made[right, 2]
            more = np.flatnonzero(~crossed & ((left_made >= 0) | (right_made >= 0)))
            at, left, right, left_made, right_made, left_until, right_until = (x[more] for x in (at, left, right, left_made, right_made, left_until, right_until))
            undo = left_made > right_made
            left_until, right_until = np.where(undo, left_made, left_until), np.where(undo, right_until, right_made)
            left, right = np.where(undo, self.made[left, 1], left), np.where(undo, right, self.made[right, 0])
        return fit

    def encode_word(self, word: bytes) -> np.ndarray:
        """The ids of one word."""
        units = "".join(map(self.bytes.__getitem__, word)) + END
        last: list[tuple[int, int] | None] = [None] * (len(units) + 1)
        fits = self.fits
        for end, (token, length) in self.automaton.iter(units):
            end += 1
            if last[end] is None:
                before = end - length
                if before == 0 or ((left := last[before]) is not None and fits[left[0], token]):
                    last[end] = (token, length)
        ids, at = [], len(units)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return np.array(ids[::-1], np.int32)

    def encode_together(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of words of one length, a column of bytes each: their numbers of ids,
        and all their ids, word by word."""
        size, n = words.shape
        units = words.astype(np.int32)
        units[-1] += 256
        # The tokens that end at a place, those that begin first in front.
        ending: list[list[tuple[int, np.ndarray, np.ndarray]]] = [[] for _ in range(size + 1)]
        for start in range(size):
            at, node = np.arange(n), np.zeros(n, np.int32)
            for end in range(start + 1, size + 1):
                node = self.steps.get(node, units[end - 1][at])
                alive = node >= 0
                at, node = at[alive], node[alive]
                if not len(at):
                    break
                token = self.token_at[node]
                whole = token >= 0
                ending[end].append((start, at[whole], token[whole]))
        last, begin = np.full((size + 1, n), -1, np.int32), np.zeros((size + 1, n), np.int32)
        for end in range(1, size + 1):
            for start, at, token in ending[end]:
                open_ = last[end][at] < 0
                at, token = at[open_], token[open_]
                if start and len(at):
                    fit = self.compatible(last[start][at], token)
                    at, token = at[fit], token[fit]
                last[end][at], begin[end][at] = token, start
        # Back from the end of each word.
        ids, column, at = np.full((n, size), -1, np.int32), np.arange(n), np.full(n, size)
        for k in range(size - 1, -1, -1):
            ids[column, k] = last[at, column]
            at = begin[at, column]
            column, at = column[at > 0], at[at > 0]
        used = ids >= 0
        return used.sum(1), ids[used]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of different words, a list each."""
        offsets = np.frombuffer(words.buffers()[1], np.int32)[: len(words) + 1]
        data, lengths = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.diff(offsets)
        order, sizes, ids = np.argsort(lengths, kind="stable"), [], []
        for which in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            length = lengths[which[0]]
            if length <= LONGEST_TOGETHER:
                counts, found = self.encode_together(data[offsets[which] + np.arange(length)[:, None]])
                sizes.append(counts)
                ids.append(found)
            else:
                alone = [self.encode_word(data[offsets[k] : offsets[k + 1]].tobytes()) for k in which]
                sizes.append([*map(len, alone)])
                ids += alone
        return _lists(np.concatenate(sizes), pa.array(np.concatenate(ids), pa.int32())).take(pa.array(np.argsort(order)))

    def _words(self, text: str) -> list[str]:
        # Lowering a character never looks at its neighbours here, hence the sigma.
        return self.split(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """The ids of texts, a list each."""
        # No word and no special string holds a space or a line break.
        stretches = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        places = stretches.flatten().dictionary_encode()
        if not len(places):
            return _lists(np.zeros(len(texts), np.int64), pa.array([], pa.int32()))
        text = pc.binary_join(_lists(np.array([len(places.dictionary)]), places.dictionary), " ")[0].as_py()
        if self.marks is None or "<|" not in text:
            words = self._words(text)
        else:
            words = [word for k, part in enumerate(self.marks.split(text)) for word in ([part] if k % 2 else self._words(part))]
        # The space and the special strings have ids of their own, or none.
        given = {" ": []} | {mark: [i] for mark, i in self.special.items()}
        words = pa.array([*words, *given], pa.string()).dictionary_encode()
        found, ids = words.indices.to_numpy(), self.encode_words(words.dictionary)
        which = np.arange(len(ids) + len(given))
        which[found[-len(given) :]] = which[-len(given) :]
        ids = pa.concat_arrays([ids, pa.array(given.values(), ids.type)])
        found = found[: len(found) - len(given) + 1]
        gaps = np.flatnonzero(found == found[-1])
        ids = _joined(ids.take(pa.array(which[found])), np.append(0, gaps + 1))
        return _joined(ids.take(places.indices), stretches.offsets.to_numpy() - stretches.offsets[0].as_py())

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text."""
        return self.encode_all(pa.array([text], pa.string())).flatten().to_numpy()


def _lists(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    """``values`` in order as lists of these ``sizes``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _joined(lists: pa.Array, edges: np.ndarray) -> pa.Array:
    """Neighbouring lists made one, from each edge to the next."""
    return pa.ListArray.from_arrays(pa.array(lists.offsets.to_numpy()[edges], pa.int32()), lists.values)


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """A worker's encoder, which is kept from task to task."""
    return WordEncoder(tokenizer_json)


def _ended(lists: pa.Array, end: int) -> pa.Array:
    """The lists, each followed by ``end``."""
    order = np.full(2 * len(lists), len(lists))
    order[::2] = np.arange(len(lists))
    both = pa.concat_arrays([lists, pa.array([[end]], lists.type)]).take(pa.array(order))
    return _joined(both, np.arange(0, len(order) + 1, 2))


def encoded_parts(encoder: WordEncoder, texts: pa.Array, end: int | None = None) -> Iterator[pa.Array]:
    """The ids of a batch of texts, a list each, followed by ``end`` if it is
    given. They take more room than the texts, so they come in several parts."""
    at, sizes = 0, np.cumsum(pc.binary_length(texts).to_numpy())
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BYTES_AT_ONCE, "right")))
        part = texts.slice(at, upto - at)
        yield encoder.encode_all(part) if end is None else _ended(encoder.encode_all(part), end)
        at = upto


def token_ids(text: str | Column, tokenizer_json: str, end: int | None = None) -> Column:
    """The ids of a text, followed by ``end`` if it is given."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from encoded_parts(word_encoder(tokenizer_json), texts, end)

    return encode(whole_text(text))


@lru_cache(maxsize=1)
def token_names(tokenizer_json: str) -> pa.Array:
    """The token of every id, in order; null where the vocabulary has a gap."""
    spec = json.loads(tokenizer_json)
    names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return pa.array(map(names.get, range(max(names) + 1)), pa.string())


def decoded(ids: str | Column, tokenizer_json: str) -> Column:
    """The text that ``ids`` decode to: their tokens, joined by one space. The
    vocabulary has no decoder of its own, and its end marks stay."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = token_names(tokenizer_json)
        for lists in batches:
            # Decoded texts are long, so few are held at once.
            for at in range(0, len(lists), DECODED_AT_ONCE):
                part = lists.slice(at, DECODED_AT_ONCE)
                ends = pa.array(np.cumsum([0, *pc.list_value_length(part).to_pylist()]), pa.int32())
                yield pc.binary_join(pa.ListArray.from_arrays(ends, names.take(part.flatten())), " ")

    return decode(ids)
