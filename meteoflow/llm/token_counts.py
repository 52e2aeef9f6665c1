"""Word-piece counts of whole texts by greedy longest match, in time linear in the text.

A word is matched with one space before it, so entries that begin with a space begin words and the
others continue them; a space that no longer entry takes is a piece of its own. The trie of all pieces gets failure links: when no entry goes on with the next byte, the link of the
node leads to where matching resumes, and the number of pieces that are finished by taking it is
stored with the node. So counts come from one walk over the bytes; no piece is ever built.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm.bpe import byte_letters
from meteoflow.llm.trie import Trie
from meteoflow.llm.words import pieces, words


class PieceCounter:
    """The automaton of a vocabulary. A byte that no entry begins with counts as one piece."""

    def __init__(self, vocabulary: list[bytes]):
        self.trie = Trie({piece: i for i, piece in enumerate(vocabulary) if piece} | {b" ": len(vocabulary)})
        self._tables = None

    def __getstate__(self) -> dict:
        return {"trie": self.trie, "_tables": None}

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(node, byte) to the next node, the pieces finished by that step, and those left at a word's end.

        Filled in order of depth: where a node has no child, it does what its failure link does.
        """
        if self._tables is None:
            trie = self.trie
            child = trie.children()
            after, done = np.zeros_like(child), np.zeros(child.shape, np.uint8)
            done[0] = child[0] == 0
            after[0] = child[0]
            link, popped = np.zeros(len(child), np.int32), np.zeros(len(child), np.uint8)
            for node in range(1, len(child)):
                above, letter = trie.parents[node], trie.letters[node]
                if trie.items[node] >= 0:
                    popped[node] = 1
                elif above:
                    link[node] = after[link[above], letter]
                    popped[node] = popped[above] + done[link[above], letter]
                below = child[node]
                after[node] = np.where(below, below, after[link[node]])
                done[node] = np.where(below, 0, popped[node] + done[link[node]])
            rest = np.zeros(len(child), np.int64)
            for node in range(1, len(child)):
                rest[node] = popped[node] + rest[link[node]]
            self._tables = after, done, rest
        return self._tables

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word, all words taking one byte at a time together."""
        after, done, rest = self.tables()
        order = np.argsort(starts - ends, kind="stable")
        at, sizes = starts[order], (ends - starts)[order]
        nodes = np.full(len(at), after[0, 32], np.int32)
        counts = np.zeros(len(at), np.int64)
        for offset in range(sizes[0] if len(sizes) else 0):
            on = int(np.searchsorted(-sizes, -offset))
            letters = data[at[:on] + offset]
            counts[:on] += done[nodes[:on], letters]
            nodes[:on] = after[nodes[:on], letters]
        out = np.empty(len(at), np.int64)
        out[order] = counts + rest[nodes]
        return out


def load_counter(spark: SparkSession, path: str) -> Broadcast:
    """Build the automaton of a byte-level tokenizer file's vocabulary and share it with the executors."""
    letters = byte_letters()
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return spark.sparkContext.broadcast(PieceCounter([bytes(letters[c] for c in token) for token in vocabulary]))


def count_pieces(documents: DataFrame, counter: Broadcast) -> DataFrame:
    """Words and word pieces of each whole text: doc_id, n_words, n_pieces.

    Words are runs of characters other than ASCII white space, each matched alone. Null and empty texts
    have none; repeated rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = words(batch.column("text"), lower=False)
            _, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
            counts = counter.value.count(found.data, found.starts[first], found.ends[first])[which]
            total = np.concatenate(([0], np.cumsum(counts)))[found.bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(found.bounds)), pa.array(np.diff(total))],
                ["doc_id", "n_words", "n_pieces"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")
