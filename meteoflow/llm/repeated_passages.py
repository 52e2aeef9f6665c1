"""Removal of passages that occur more than once in a corpus, word by word.

Documents are dealt into shards. First the passages are confirmed: each shard names its distinct windows of
words by hash, windows are counted over all shards, and each shard learns which of its own recur. Then
every shard compiles these passages into an Aho-Corasick automaton, whose letters are words, and
streams all its documents through it to locate every occurrence. Texts move once, and only hashes are compared
between shards, so a passage that many documents hold counts once for each shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.llm.words import Words, join_words, windows, words

SHARD_BYTES = 1 << 20
GROUP_BYTES = 8 << 20


def locate(found: Words, places: np.ndarray, size: int) -> np.ndarray:
    """The numbers of all words with which a window may begin that is like one of those at `places`.

    Every window of `size` words holds a whole block of half as many, wherever the blocks begin. The
    automaton looks for the blocks of the passages that the windows at `places` (ascending) make up, and each
    hit gives the windows that hold it.
    """
    if not len(places):
        return places
    block = (size + 1) // 2
    _, letters = np.unique(found.hashes, return_inverse=True)
    # Words share a letter if a shard has more of them than there are characters; the windows' hashes decide.
    text = (letters % 0x10FFFF + 1).astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
    begins = places[np.diff(places, prepend=-2) > 1].tolist()
    ends = places[np.diff(places, append=len(letters) + 2) > 1].tolist()
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for begin, end in zip(begins, ends):
        for at in range(begin, end + size - block + 1, block):
            automaton.add_word(text[at : at + block])
    automaton.make_automaton()
    hits = np.fromiter((end for end, _ in automaton.iter(text)), np.int64) - block + 1
    change = np.zeros(len(letters) + 1, np.int64)
    np.add.at(change, np.maximum(hits - size + block, 0), 1)
    np.add.at(change, hits + 1, -1)
    return np.flatnonzero(np.cumsum(change)[:-1])


def drop_repeated_passages(documents: DataFrame, size: int = 35) -> DataFrame:
    """Documents without the words of any `size` consecutive ones that also begin anywhere else.

    Windows are judged on the input, so all occurrences go, the first included, also within one document. `text`
    has the words that are left, unchanged and joined by one space; `n_words` counts the words before and
    `n_removed` those that went. A null or empty text has no words and becomes empty. Rows that repeat
    are documents of their own and lose what they share. Other columns stay as they are, except that
    columns named `n_words` and `n_removed` are replaced. A task holds about SHARD_BYTES of texts, or one
    longer text.
    """
    rest = [c for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    total = documents.agg(F.sum(F.octet_length("text").cast("long"))).head()[0] or 0
    shards, groups = total // SHARD_BYTES + 1, total // GROUP_BYTES + 1
    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard")
    # The other columns travel in one struct, so that none of their names can clash.
    rows = documents.select(shard, "text", F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("row"))

    def distinct(hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Distinct windows by group and hash, the place and number of each, its group, and which one every window is."""
        kinds, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        group = (kinds % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        return kinds[order], first[order], counts[order], group[order], number[which]

    def name(table: pa.Table) -> pa.Table:
        hashes, _ = windows(words(table.column("text").combine_chunks(), lower=False), size)
        kinds, _, _, group, _ = distinct(hashes)
        first = np.flatnonzero(np.diff(group, prepend=-1))
        lists = pa.ListArray.from_arrays(np.append(first, len(group)).astype(np.int32), pa.array(kinds.view(np.int64)))
        own = pa.array(np.full(len(first), table.column("shard")[0].as_py()), pa.int64())
        return pa.table({"shard": own, "part": pa.array(group[first], pa.int64()), "hashes": lists})

    def confirm(table: pa.Table) -> pa.Table:
        """For each shard, a bit for every hash that it named: whether another shard has it too."""
        lists = table.column("hashes").combine_chunks()
        _, which, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        bits, bounds = counts[which] > 1, np.cumsum(np.append(0, lists.value_lengths().to_numpy()))
        marks = [np.packbits(bits[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
        return pa.table({"shard": table.column("shard"), "part": table.column("part"), "marks": pa.array(marks, pa.binary())})

    def cut(table: pa.Table, marks: pa.Table) -> pa.Table:
        found = words(table.column("text").combine_chunks(), lower=False)
        hashes, starts = windows(found, size)
        _, first, counts, group, which = distinct(hashes)
        recurs, sizes = counts > 1, np.bincount(group, minlength=groups)
        ends = np.cumsum(sizes)
        for part, raw in zip(marks.column("part").to_pylist(), marks.column("marks").to_pylist()):
            a, b = ends[part] - sizes[part], ends[part]
            recurs[a:b] |= np.unpackbits(np.frombuffer(raw, np.uint8), count=b - a).astype(bool)
        held = np.full(len(found.hashes), -1, np.int64)
        held[starts] = which
        at = locate(found, np.sort(starts[first[recurs]]), size)
        at = at[held[at] >= 0]
        at = at[recurs[held[at]]]
        change = np.zeros(len(found.hashes) + 1, np.int64)
        change[at] += 1
        change[at + size] -= 1
        gone = np.cumsum(change) > 0
        removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[found.bounds])
        return pa.table({
            "row": table.column("row"), "text": join_words(found, ~gone[:-1]), "n_words": pa.array(np.diff(found.bounds), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()),
        })

    named = rows.groupBy("shard").applyInArrow(name, "shard long, part long, hashes array<long>")
    marks = named.groupBy("part").applyInArrow(confirm, "shard long, part long, marks binary")
    schema = T.StructType([rows.schema["row"], rows.schema["text"], *(T.StructField(c, T.LongType()) for c in ("n_words", "n_removed"))])
    kept = rows.groupBy("shard").cogroup(marks.groupBy("shard")).applyInArrow(cut, schema)
    columns = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c in rest or c == "text"]
    return kept.select(*columns, "n_words", "n_removed")
