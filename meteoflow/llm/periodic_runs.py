"""Stretches of words that repeat with a period, found as maximal pairs in each text's suffix tree.

Two places of a text make a maximal pair when the same words follow them but other words stand before
them and after what they share. If they lie closer than what they share is long, the words from the
first place to the end of the second copy repeat with their distance as period, and no neighbouring
word goes on with it: such a pair is a run already and needs no extending. The suffixes of a text are
sorted, and the tree of their common beginnings is walked from the longest ones up. Each interval of
the tree lists its places with the classes of the words to their left, and a pair is reported where two
intervals of different classes join.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.llm.words import Words, join_words, mix, pieces, words

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def sorted_suffixes(first: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All places in the order of what follows them in their text, and ranks by their first 1, 2, 4, ... words.

    `first` are ranks by the first word, which places of different texts never share; `stops` are the ends
    of the places' texts. Places that no other place equals any more are left as they are, so texts without
    long repeats take few steps.
    """
    order = np.argsort(first, kind="stable")
    ranks, step, count = [], 1, len(first)
    begins = np.flatnonzero(np.diff(first[order], prepend=-1))
    rank = np.empty(count, np.int64)
    rank[order] = np.repeat(begins, np.diff(begins, append=count))
    while True:
        ranks.append(rank.astype(np.int32))
        tied = np.flatnonzero(np.bincount(rank, minlength=count)[rank] > 1)
        if not len(tied):
            places = np.empty(count, np.int64)
            places[rank] = np.arange(count)
            return places, ranks
        after = tied + step
        keys = rank[tied] << 32 | np.where(after < stops[tied], rank[np.minimum(after, count - 1)] + 1, 0)
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        group = np.concatenate(([True], keys[1:] >> 32 != keys[:-1] >> 32))
        at = np.arange(len(keys))
        inside = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        rank = rank.copy()
        rank[tied] = (keys >> 32) + inside
        step *= 2


def shared_words(a: np.ndarray, b: np.ndarray, ranks: list[np.ndarray], stops: np.ndarray) -> np.ndarray:
    """How many words after each place of `a` equal those after the place of `b` in the same text."""
    shared, last = np.zeros(len(a), np.int64), len(stops) - 1
    for level in range(len(ranks) - 1, -1, -1):
        left, right = a + shared, b + shared
        inside = np.maximum(left, right) < stops[a]
        shared[inside & (ranks[level][np.minimum(left, last)] == ranks[level][np.minimum(right, last)])] += 1 << level
    return shared


def near_pairs(places: list[int], shared: list[int], before: list[int], times: int) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs (first place, distance, shared words) of which `times - 1` distances fit into what they share.

    `places` are neighbours in sorted order, `shared` what each shares with the next; `before` has the class
    of the word to the left of each place of the texts.
    """

    def join(few: list[int], many: list[int], depth: int) -> Iterator[tuple[int, int, int]]:
        """Pairs of places from two intervals that share `depth` words.

        Places of the same words this near to each other lie one period of these words apart, so all but the
        first of them follow the same word, and only the first can make a pair.
        """
        reach = depth // (times - 1)
        for place in few:
            k = bisect_left(many, place - reach)
            if k == len(many) or many[k] > place + reach:
                continue
            if many[k] < place:
                if before[many[k]] != before[place]:
                    yield many[k], place - many[k], depth
            elif before[many[k]] != before[place]:
                for other in many[k : bisect_right(many, place + reach)]:
                    yield place, other - place, depth

    open_: list[tuple[int, list[int]]] = []
    last = [places[0]]
    for depth, place in zip([*shared, -1], [*places[1:], -1]):
        while open_ and open_[-1][0] >= depth:
            inner, above = open_.pop()
            few, many = (above, last) if len(above) < len(last) else (last, above)
            yield from join(few, many, inner)
            if len(few) == 1 and few[0] > many[-1]:
                many.append(few[0])
            else:
                many.extend(few)
                many.sort()
            last = many
        open_.append((depth, last))
        last = [place]


def runs_of(found: Words, least: int, times: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (over all texts), length and shortest period of every run, by start and period."""
    empty = np.zeros(0, np.int64)
    if not len(found.hashes):
        return empty, empty, empty
    counts = np.diff(found.bounds)
    stops, text = np.repeat(found.bounds[1:], counts), np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    _, first = np.unique(mix(found.hashes + mix(text + np.uint64(1))), return_inverse=True)
    places, ranks = sorted_suffixes(first, stops)
    before = np.append(-1, first[:-1])
    before[found.bounds[:-1][counts > 0]] = -1

    # Only neighbours that share enough words for the shortest run, in groups that have two places near enough.
    depth = min(max(least - p, (times - 1) * p) for p in range(1, least + 1))
    level = min(depth.bit_length() - 1, len(ranks) - 1)
    rows = np.flatnonzero(ranks[level][places[1:]] == ranks[level][places[:-1]])
    shared = np.zeros(len(places), np.int64)
    shared[rows] = shared_words(places[rows], places[rows + 1], ranks, stops)
    inside = shared >= depth
    begins = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    ends = np.flatnonzero(~inside & np.append(False, inside[:-1])) + 1
    if not len(begins):
        return empty, empty, empty
    sizes = ends - begins
    members = np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    group = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((places[members], group))
    gaps = np.diff(places[members][order], append=0)
    at = np.cumsum(sizes)
    gaps[at - 1] = len(places)
    near = (times - 1) * np.minimum.reduceat(gaps, at - sizes) <= np.maximum.reduceat(shared[members], at - sizes)
    classes, pairs = before.tolist(), []
    for a, b in zip(begins[near].tolist(), ends[near].tolist()):
        pairs.extend(near_pairs(places[a:b].tolist(), shared[a : b - 1].tolist(), classes, times))
    if not pairs:
        return empty, empty, empty
    start, period, depth = np.array(pairs, np.int64).T
    # A run is also found with multiples of its period.
    order = np.lexsort((period, start + period + depth, start))
    start, period, stop = start[order], period[order], (start + period + depth)[order]
    new = np.concatenate(([True], (np.diff(start) != 0) | (np.diff(stop) != 0))) & (stop - start >= least)
    start, period, length = start[new], period[new], (stop - start)[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapse_runs(documents: DataFrame, least: int = 6, times: int = 4) -> DataFrame:
    """Documents with `runs`, their periodic runs of words, and `text` without what the runs repeat.

    A run is a longest stretch of at least `least` words that repeats with a period, `times` times or more.
    `runs` holds start (word number from 0), length and shortest period of each, by start and period. `text` has
    all words, joined by one space, but those that a run holds after its first period. A null or empty text
    has no runs and becomes empty. Every row is treated on its own, also repeated ones. The other
    columns stay as they are, except that a column named `runs` is replaced.
    """
    rest = [c for c in documents.columns if c not in ("text", "runs")]

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            found = words(part.column("text"), lower=False)
            start, length, period = runs_of(found, least, times)
            change = np.zeros(len(found.hashes) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            text = np.searchsorted(found.bounds, start, "right") - 1
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - found.bounds[text], length, period)], ["start", "length", "period"])
            bounds = np.searchsorted(start, found.bounds).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), join_words(found, np.cumsum(change)[:-1] == 0), pa.ListArray.from_arrays(bounds, runs)], ["row", "text", "runs"]
            )

    # The other columns travel in one struct, so that none of their names can clash.
    rows = documents.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("row"), "text")
    found = rows.mapInArrow(collapse, T.StructType([*rows.schema, T.StructField("runs", RUNS)]))
    return found.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c != "runs"], "runs")
