"""The documents that match short texts best, by exact inner-product search in sparse ball trees.

A document is a sparse vector of how much each term speaks for it, and a query a vector of term counts; a
document's score is their inner product. Documents are split into ever smaller balls. No document of a
ball scores more than the centre's score plus the query's length times the radius, so balls are opened in
the order of that bound until it falls below the scores already found. Bounds are rounded up;
scores are integers and exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.words import pieces, words

# Bytes that no term holds: ASCII other than letters and digits.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# Relative error that bounds allow for; double sums of this kind stay far below it.
SLACK = 1e-9
BLOCK_TERMS = 20_000
PIECE = 16 << 20


class Vectors(NamedTuple):
    """Sparse rows: the terms and values of row i lie at `bounds[i]:bounds[i + 1]`."""

    terms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.bounds)[rows]
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(bounds[-1]) + np.repeat(self.bounds[:-1][rows] - bounds[:-1], sizes)
        return Vectors(self.terms[at], self.values[at], bounds)

    def dense(self, row: int, width: int) -> np.ndarray:
        span = slice(self.bounds[row], self.bounds[row + 1])
        return np.bincount(self.terms[span], self.values[span], width)

    def times(self, other: np.ndarray) -> np.ndarray:
        """Inner products of all rows, none of which is empty, with a dense vector."""
        return np.add.reduceat(self.values * other[self.terms], self.bounds[:-1])


class BallTree:
    """Balls over sparse vectors without empty rows; the rows of a leaf lie next to each other in `rows`."""

    def __init__(self, vectors: Vectors, width: int, leaf: int = 32):
        centres, self.radii, self.below, self.spans = [], [], [], []
        order, open_ = np.arange(len(vectors.bounds) - 1), [(0, len(vectors.bounds) - 1, -1)]
        for a, b, parent in open_:  # grows while it is read
            inside = vectors.take(order[a:b])
            centre = np.bincount(inside.terms, inside.values, width) / (b - a)
            norms = np.add.reduceat(inside.values.astype(float) ** 2, inside.bounds[:-1])
            length = float(centre @ centre)
            apart = np.maximum(norms + length - 2 * inside.times(centre), 0) + SLACK * (norms + length)
            self.radii.append(math.sqrt(apart.max()))
            centres.append(centre)
            self.spans.append((a, b))
            self.below.append([])
            if parent >= 0:
                self.below[parent].append(len(centres) - 1)
            if b - a > leaf:
                one = inside.dense(int(apart.argmax()), width)
                other = inside.dense(int((norms - 2 * inside.times(one)).argmax()), width)
                nearer = inside.times(one - other) - (one @ one - other @ other) / 2
                order[a:b] = order[a:b][np.argsort(nearer, kind="stable")]
                # Balls of near rows keep radii small; a side with very few rows would make the tree deep.
                middle = a + int((nearer < 0).sum())
                middle = middle if min(middle - a, b - middle) >= (b - a) // 8 else (a + b) // 2
                open_ += [(a, middle, len(centres) - 1), (middle, b, len(centres) - 1)]
        self.rows, self.vectors, self.centres, self.radii = order, vectors.take(order), np.array(centres), np.array(self.radii)

    def search(self, terms: np.ndarray, counts: np.ndarray, names: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """`best` (scores and names, highest first, equal scores by name) with this tree's rows taken in."""
        length = math.sqrt(float(counts @ counts))
        limits = (self.centres[:, terms] @ counts + length * self.radii) * (1 + SLACK) + 1
        query = np.zeros(self.centres.shape[1], np.int64)
        query[terms] = counts
        queue = [(-limits[0], 0)]
        while queue and (len(best[0]) < top or -queue[0][0] >= best[0][-1]):
            _, ball = heappop(queue)
            for k in self.below[ball]:
                heappush(queue, (-limits[k], k))
            if not self.below[ball]:
                a, b = self.spans[ball]
                bounds = self.vectors.bounds[a : b + 1]
                part = Vectors(self.vectors.terms[bounds[0] : bounds[-1]], self.vectors.values[bounds[0] : bounds[-1]], bounds - bounds[0])
                scores = part.times(query)
                good = scores >= max(best[0][-1] if len(best[0]) == top else 1, 1)
                if good.any():
                    found = np.concatenate((best[0], scores[good])), np.concatenate((best[1], names[self.rows[a:b][good]]))
                    order = np.lexsort((found[1], -found[0]))[:top]
                    best = found[0][order], found[1][order]
        return best


def term_counts(texts: pa.Array, vocabulary: np.ndarray) -> tuple[Vectors, np.ndarray, np.ndarray]:
    """Each text's terms of a sorted vocabulary with their counts, the rows that have any, and all texts' numbers of terms."""
    found = words(texts, between=BETWEEN)
    sizes = np.diff(found.bounds)
    at = np.minimum(np.searchsorted(vocabulary, found.hashes), max(len(vocabulary) - 1, 0))
    known = vocabulary[at] == found.hashes if len(vocabulary) else np.zeros(len(at), bool)
    keys, counts = np.unique(np.repeat(np.arange(len(sizes)), sizes)[known] * len(vocabulary) + at[known], return_counts=True)
    text = keys // max(len(vocabulary), 1)
    rows, first = np.unique(text, return_index=True)
    return Vectors(keys % max(len(vocabulary), 1), counts, np.append(first, len(keys))), rows, sizes


def _search_block(documents: DataFrame, items: list[tuple[int | None, np.ndarray]], top: int) -> DataFrame:
    """The best documents for each of a bounded number of items (their ids and terms)."""
    spark = documents.sparkSession
    vocabulary = np.unique(np.concatenate([terms for _, terms in items]))
    width, shared = len(vocabulary), spark.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(width + 2, np.int64)
        for part in pieces(batches, most=PIECE):
            found, _, sizes = term_counts(part.column("text"), shared.value)
            held[:width] += np.bincount(found.terms, minlength=width)
            held[width:] += (sizes > 0).sum(), sizes.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 2)), pa.array(held)], ["term", "n"])

    counted = documents.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(width + 2, np.int64)
    held[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    texts, total = int(held[-2]), int(held[-1])
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in held[:width].tolist()], np.int64)
    queries = [np.unique(np.searchsorted(vocabulary, terms), return_counts=True) for _, terms in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for part in pieces(batches, most=PIECE):
            found, rows, sizes = term_counts(part.column("text"), shared.value)
            if not len(rows):
                continue
            long = np.repeat(75 + 25 * sizes[rows] * texts // total, np.diff(found.bounds))
            values = weights[found.terms] * (1_000_000_000 * found.values // (1000 * found.values + 12 * long))
            tree, names = BallTree(found._replace(values=values), width), part.column("doc_id").to_numpy()[rows]
            best = [tree.search(*query, names, old, top) for query, old in zip(queries, best)]
        sizes = [len(scores) for scores, _ in best]
        group = np.full(sum(sizes), TaskContext.get().partitionId() // 64)
        columns = [np.repeat(np.arange(len(best)), sizes), *(np.concatenate([x[k] for x in best]) for k in (1, 0)), group]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["item", "doc_id", "score", "part"])

    found = documents.mapInArrow(search, "item long, doc_id long, score long, part long")
    # First among the tasks of a group, so that no task ranks what all of them found.
    for keys in (["item", "part"], ["item"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
        found = found.withColumn("rank", rank).where(F.col("rank") <= top)
    names = spark.createDataFrame([(k, name) for k, (name, _) in enumerate(items)], "item long, item_id long")
    return found.join(names, "item").select("item_id", "rank", "doc_id", "score")


def best_matches(documents: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The `top` documents of the highest scores for each item: item_id, rank from 1, doc_id and score.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z lower-cased. A
    term counts more the fewer documents hold it, and the more often a document holds it for its
    length. Every occurrence in the item adds its term's score. Documents without a term of the item are not
    ranked, so an item can have fewer rows than `top` or none. Equal scores go by doc_id. Rows without a doc_id are
    left out; rows that repeat one are ranked each. Each row of `items` is searched for on its own. Items come to
    the driver in blocks of about BLOCK_TERMS terms, and each block is searched for in all documents.
    """
    known = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    block, size = 0, 0

    def block_of(item: tuple[int | None, np.ndarray]) -> int:
        nonlocal block, size
        size += len(item[1])
        if size > BLOCK_TERMS:
            block, size = block + 1, len(item[1])
        return block

    rows = items.select(F.col("item_id").cast("long"), "text").toLocalIterator()
    found = ((row.item_id, words(pa.array([row.text], pa.string()), between=BETWEEN).hashes) for row in rows)
    result = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for _, part in groupby((item for item in found if len(item[1])), block_of):
        result = result.unionByName(_search_block(known, list(part), top))
    return result
