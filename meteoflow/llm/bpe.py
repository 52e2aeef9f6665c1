"""Byte-pair encoding and decoding through an automaton over the vocabulary's tokens.

The automaton accepts exactly the token sequences that applying the merges in order would
leave. It starts as one state that loops on every single byte. Each merge (left, right) then adds
one gadget: wherever `left` was followed by `right` an arc for the joined token is added, and
`left` now leads to a copy of its old state without the `right` arc. So each token leads to one
state, each merge adds one state, and compiling takes one step per merge. Encoding a word walks
the one accepted path whose labels spell the word, longest labels first; decoding emits the labels
of the arcs.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.trie import Trie
from meteoflow.llm.words import mix, span_hashes, text_bytes, text_slices

# Kinds of characters that never share a word.
WHITE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
# Endings that are words of their own after an apostrophe.
SHORT_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")

# Words of more bytes are encoded one by one instead of all together.
LONG_WORD = 300
# Slots of a table of pairs, such as a trie's edges or merges; some ten times as many as pairs.
PAIR_SLOTS = 1 << 20
# Slots for remembered words, and how many ids of theirs are kept.
WORD_SLOTS = 1 << 18
WORD_IDS = 1 << 21


def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[[ord(c) for c in WHITE_SPACE]] = WHITE
    return kinds


def split_words(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the words of byte-level vocabularies begin in UTF-8 bytes; every byte belongs to a word.

    A word is a run of letters, of numbers or of other characters, with one space before it if there
    is one, or the white space that is left. Short endings such as `'s` are words of their own.
    `bounds` are the texts' bounds.
    """
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[chars].astype(np.int32)
    code = lead.copy()
    for size, low, mask in ((2, 0xC0, 0x1F), (3, 0xE0, 0x0F), (4, 0xF0, 0x07)):
        long = np.flatnonzero((lead >= low) & (lead < (0xE0, 0xF0, 0x100)[size - 2]))
        value = lead[long] & mask
        for k in range(1, size):
            value = value << 6 | data[chars[long] + k] & 0x3F
        code[long] = value
    kind = kinds[code]
    begins = np.zeros(len(chars) + 1, bool)
    begins[np.searchsorted(chars, bounds)] = True
    turn = begins[:-1].copy()
    turn[1:] |= kind[1:] != kind[:-1]
    start = turn.copy()
    after_white = np.flatnonzero(turn[1:] & ~begins[1:-1] & (kind[:-1] == WHITE)) + 1
    start[after_white - 1] = True
    start[after_white] = code[after_white - 1] != 32
    padded = np.concatenate((code, np.zeros(3, np.int32)))
    ends = np.concatenate((begins, np.ones(3, bool)))
    quotes = np.flatnonzero(start & turn & (code == ord("'")))
    for ending in SHORT_ENDINGS:
        hit = quotes
        for k, letter in enumerate(ending, 1):
            hit = hit[(padded[hit + k] == ord(letter)) & ~ends[hit + k]]
        start[hit + 1] = False
        after = hit + 1 + len(ending)
        start[after[after < len(start)]] = True
    return chars[start]


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabulary files write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from
    U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairTable:
    """Numbers of pairs (a, b), b below 2 ** 32, looked up for many pairs together.

    A slot of the table names the one pair that falls on it, or -1 if several do; those are searched for.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, numbers: np.ndarray, missing: int):
        pairs = a.astype(np.int64) << 32 | b
        order = np.argsort(pairs)
        self.pairs, self.numbers = np.append(-1, pairs[order]), np.append(missing, numbers[order]).astype(np.int32)
        slots, first, counts = np.unique(self._slots(pairs[order]), return_index=True, return_counts=True)
        self.table = np.zeros(PAIR_SLOTS, np.int32)
        self.table[slots] = np.where(counts > 1, -1, first + 1)

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return ((pairs >> 29 ^ pairs) * 0x9E3779B1 >> 12) & (PAIR_SLOTS - 1)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of each pair, `missing` for unknown ones."""
        pairs = a.astype(np.int64) << 32 | b
        found = self.table[self._slots(pairs)]
        several = np.flatnonzero(found < 0)
        if len(several):
            found[several] = np.minimum(np.searchsorted(self.pairs, pairs[several]), len(self.pairs) - 1)
        return np.where(self.pairs[found] == pairs, self.numbers[found], self.numbers[0])


class MergeAutomaton:
    """States and arcs over token ids, compiled from merges in order of priority.

    The state that a token leads to was copied once for each merge that the token begins, and each copy
    lacks the arc of that merge's right part. So a state is named by its token and the number of
    copies made until then, and one look-up of a merge tells whether any of those copies lost an arc.
    """

    def __init__(self, merges: list[tuple[int, int, int]], size: int):
        """`merges`: (left, right, joined) ids; `size`: ids in all."""
        left, right, joined = np.array(merges, np.int32).reshape(-1, 3).T
        number = np.arange(1, len(merges) + 1, dtype=np.int32)
        self.born, self.left, self.right = (np.zeros(size, np.int32) for _ in range(3))
        self.born[joined], self.left[joined], self.right[joined] = number, left, right
        self.merges = left, right, number
        self._prepare()

    def _prepare(self) -> None:
        self._table = self._lists = None

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def has_arc(self, last: int, token: int) -> bool:
        """The same as `has_arcs` for one pair of tokens."""
        if self._lists is None:
            left, right, number = (x.tolist() for x in self.merges)
            self._lists = dict(zip(zip(left, right), number)), self.born.tolist(), self.left.tolist(), self.right.tolist()
        merges, born, left, right = self._lists
        until = len(merges) + 1
        while merges.get((last, token), until) >= until:
            if not born[token] and not born[last]:
                return True
            if born[token] >= born[last]:
                until, token = born[token] + 1, left[token]
            else:
                until, last = born[last], right[last]
        return False

    def has_arcs(self, last: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether the state that each `last` token leads to has an arc for its token.

        A joined token was given an arc if the state had one for its left part when the token was added.
        Before a token was added, the state that it leads to was that of its right part.
        """
        if self._table is None:
            self._table = PairTable(*self.merges, missing=len(self.merges[0]) + 1)
        found = np.ones(len(last), bool)
        rows, until = np.arange(len(last)), np.full(len(last), len(self.merges[0]) + 1, np.int32)
        while len(rows):
            lost = self._table.find(last, tokens) < until
            found[rows[lost]] = False
            born, token_born = self.born[last], self.born[tokens]
            more = np.flatnonzero(~lost & ((born > 0) | (token_born > 0)))
            rows, last, tokens, born, token_born = rows[more], last[more], tokens[more], born[more], token_born[more]
            newer = token_born >= born
            until = np.where(newer, token_born + 1, born)
            last, tokens = np.where(newer, last, self.right[last]), np.where(newer, self.left[tokens], tokens)
        return found


class Tokenizer:
    """A byte-level vocabulary: encodes texts to ids and decodes ids to texts."""

    def __init__(self, spec: dict):
        """`spec`: the content of a tokenizer's JSON file."""
        letters, vocabulary = byte_letters(), spec["model"]["vocab"]
        added = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        self.labels = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
        for token, i in vocabulary.items():
            self.labels[i] = bytes(letters[c] for c in token)
        self.trie = Trie({label: i for i, label in enumerate(self.labels) if label})
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.automaton = MergeAutomaton(merges, len(self.labels))
        # The longest label on the way to each node, and the longest shorter label that begins each label.
        self.longest, nodes = self.trie.items.copy(), np.flatnonzero(self.trie.items >= 0)
        for node in np.flatnonzero(self.trie.items < 0)[1:]:
            self.longest[node] = self.longest[self.trie.parents[node]]
        self.shorter = np.full(len(self.labels), -1, np.int32)
        self.shorter[self.trie.items[nodes]] = self.longest[self.trie.parents[nodes]]
        for token, i in added.items():
            self.labels[i] = token.encode()
        self.added = added
        self.sizes = np.array([len(label) for label in self.labels], np.int32)
        self.kinds = character_kinds()
        self._prepare()

    def _prepare(self) -> None:
        self._edges = None
        self._seen = np.full(1 << 19, -1, np.int64)
        self._hashes = np.zeros(WORD_SLOTS, np.uint64)
        self._forget()

    def _forget(self) -> None:
        self._ids, self._begins, self._counts = np.zeros(0, np.int32), np.zeros(WORD_SLOTS, np.int32), np.zeros(WORD_SLOTS, np.int32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _next(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The trie's nodes below `nodes` by their letters, 0 where there is none."""
        if self._edges is None:
            self._edges = PairTable(self.trie.parents[1:], self.trie.letters[1:], np.arange(1, len(self.trie.parents)), missing=0)
        return self._edges.find(nodes, letters)

    def encode_long(self, word: np.ndarray) -> np.ndarray:
        """Ids of one long word: all labels in it are looked up together, then one walk follows the accepted path."""
        labels, at, nodes = [], np.arange(len(word)), np.zeros(len(word), np.int32)
        for depth in range(len(word)):
            nodes = self._next(nodes, word[at + depth])
            ended = np.flatnonzero(self.trie.items[nodes] >= 0)
            labels.append(np.stack((at[ended], np.full(len(ended), depth + 1), self.trie.items[nodes[ended]])))
            on = (nodes > 0) & (at + depth + 1 < len(word))
            at, nodes = at[on], nodes[on]
            if not len(at):
                break
        begins, sizes, tokens = np.concatenate(labels, axis=1)
        order = np.argsort(begins, kind="stable")
        begins = np.searchsorted(begins[order], np.arange(len(word) + 1)).tolist()
        sizes, tokens = sizes[order].tolist(), tokens[order].tolist()
        fits, last = self.automaton.has_arc, [-1] * (len(word) + 1)
        for at in range(len(word)):
            for k in range(begins[at], begins[at + 1]):
                if last[at + sizes[k]] < 0 and (not at or fits(last[at], tokens[k])):
                    last[at + sizes[k]] = tokens[k]
        ids, at = [], len(word)
        while at:
            ids.append(last[at])
            at -= int(self.sizes[last[at]])
        return np.array(ids[::-1], np.int32)

    def _longest(self, data: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest label that begins at each place and ends by its end."""
        nodes, rows, at = self._next(np.zeros(len(at), np.int32), data[at]), np.arange(len(at)), at + 1
        below = nodes
        while len(rows):
            on = np.flatnonzero((below > 0) & (at < ends))
            rows, at, ends = rows[on], at[on], ends[on]
            below = self._next(below[on], data[at])
            nodes[rows] = np.where(below > 0, below, nodes[rows])
            at = at + 1
        return self.longest[nodes]

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words of `data`, one after the other, and how many each has.

        Exactly one accepted path spells each beginning of a word. All words take a step together: each
        tries the longest label at its place, then shorter ones, and follows the arc that it finds. If there
        is none, it goes back by one label. `last` keeps the token that ends at each place of the path,
        -2 at places it went back from.
        """
        slots = np.cumsum(ends - starts + 1) - (ends - starts + 1)
        last = np.full(slots[-1] + ends[-1] - starts[-1] + 1, -1, np.int32)
        at, shift = starts, slots - starts
        before, tokens = np.full(len(at), -1, np.int32), self._longest(data, starts, ends)
        while len(at):
            stop = at + self.sizes[tokens]
            fits = last[stop + shift] == -1
            asked = np.flatnonzero(fits & (before >= 0))
            fits[asked] = self._arcs(before[asked], tokens[asked])
            last[(stop + shift)[fits]] = tokens[fits]
            at, before = np.where(fits, stop, at), np.where(fits, tokens, before)
            tokens = np.where(fits, tokens, self.shorter[tokens])
            while len(back := np.flatnonzero(tokens < 0)):
                last[at[back] + shift[back]] = -2
                tokens[back], at[back] = self.shorter[before[back]], at[back] - self.sizes[before[back]]
                before[back] = last[at[back] + shift[back]]
            on = at < ends
            at, ends, shift, before, tokens, fits = at[on], ends[on], shift[on], before[on], tokens[on], fits[on]
            tokens[fits] = self._longest(data, at[fits], ends[fits])
        return last[last >= 0], np.add.reduceat(last >= 0, slots, dtype=np.int64)

    def _arcs(self, last: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """The automaton's answers, looked up in a table of the latest answer for each slot."""
        arcs = last.astype(np.int64) << 32 | tokens
        slots = (mix(arcs.view(np.uint64)) & np.uint64(len(self._seen) - 1)).astype(np.int64)
        seen = self._seen[slots]
        new, fits = np.flatnonzero(seen >> 1 != arcs), (seen & 1).astype(bool)
        if len(new):
            fits[new] = self.automaton.has_arcs(last[new], tokens[new])
            self._seen[slots[new]] = arcs[new] << 1 | fits[new]
        return fits

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text of a column; the strings of added tokens become those tokens."""
        data, bounds = text_bytes(texts)
        cuts, fixed = [bounds], []
        for token, i in self.added.items():
            for row in np.flatnonzero(pc.match_substring(texts, token).fill_null(False)):
                raw, label, at = data[bounds[row] : bounds[row + 1]].tobytes(), token.encode(), 0
                while (at := raw.find(label, at)) >= 0:
                    fixed.append((bounds[row] + at, i))
                    at += len(label)
                    cuts.append(np.array([bounds[row] + at - len(label), bounds[row] + at]))
        if not len(data):
            return pa.ListArray.from_arrays(np.zeros(len(bounds), np.int32), pa.array([], pa.int32()))
        starts = split_words(data, np.unique(np.concatenate(cuts)), self.kinds)
        for at, i in fixed:
            starts = starts[(starts <= at) | (starts >= at + len(self.labels[i]))]
        hashes, first, which = np.unique(span_hashes(data, starts), return_index=True, return_inverse=True)
        ends, slots = np.append(starts[1:], len(data))[first], (hashes & np.uint64(WORD_SLOTS - 1)).astype(np.int64)
        begins, sizes = self._begins[slots], np.where(self._hashes[slots] == hashes, self._counts[slots], 0)
        single = {int(which[np.searchsorted(starts, at)]): np.array([i], np.int32) for at, i in fixed}
        sizes[list(single)] = 0
        new = np.flatnonzero(sizes == 0)
        long = ends[new] - starts[first[new]] > LONG_WORD
        single = {k: self.encode_long(data[starts[first[k]] : ends[k]]) for k in new[long].tolist()} | single
        short = np.setdiff1d(new, list(single), assume_unique=True)
        flat, used = [self._ids], len(self._ids)
        if len(short):
            ids, sizes[short] = self.encode_words(data, starts[first[short]], ends[short])
            begins[short] = used + np.cumsum(sizes[short]) - sizes[short]
            flat.append(ids)
            used += len(ids)
        for k, ids in single.items():
            begins[k], sizes[k] = used, len(ids)
            flat.append(ids)
            used += len(ids)
        flat = np.concatenate(flat)
        if used > WORD_IDS:
            self._forget()
        else:
            self._ids = flat
            self._hashes[slots[new]], self._begins[slots[new]], self._counts[slots[new]] = hashes[new], begins[new], sizes[new]
        offsets, counts = begins[which], sizes[which]
        total = np.concatenate(([0], np.cumsum(counts)))
        ids = flat[np.arange(total[-1]) + np.repeat(offsets - total[:-1], counts)]
        return pa.ListArray.from_arrays(total[np.searchsorted(starts, bounds)].astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that the labels of the ids spell; bytes that aren't UTF-8 become U+FFFD."""
        tokens = ids.flatten().to_numpy(zero_copy_only=False)
        sizes = self.sizes[tokens]
        ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
        labels = np.frombuffer(b"".join(self.labels), np.uint8)
        begins = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        data = labels[np.arange(ends[-1]) + np.repeat(begins[tokens] - ends[:-1], sizes)]
        bounds = ends[np.concatenate(([0], np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())))]
        texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            raw = [data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            texts = pa.array([x.decode("utf-8", "replace") for x in raw], pa.large_string())
        return texts.cast(pa.string())


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Compile a byte-level tokenizer's JSON file, read by the driver, and share it with the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(Tokenizer(json.load(file)))


def encode(text: Column, tokenizer: Broadcast) -> Column:
    """Token ids (array of int) of whole texts; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        parts = [tokenizer.value.encode(part) for part in text_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return ids_of(text)


def decode(ids: Column, tokenizer: Broadcast) -> Column:
    """Texts of token ids; null ids or none give an empty text."""

    @F.arrow_udf("string")
    def text_of(rows: pa.Array) -> pa.Array:
        parts = [tokenizer.value.decode(rows.slice(k, 500)) for k in range(0, len(rows), 500)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return text_of(ids)
