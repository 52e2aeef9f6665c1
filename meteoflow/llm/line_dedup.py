"""Removal of lines that repeat across documents, by an index of minimal perfect hashes.

Every distinct line is a 128-bit hash. The hashes are spread over shards; each shard gets a minimal
perfect hash, which gives its lines the numbers from 0 without storing them, and arrays that those
numbers index: a compact fingerprint, the number of documents and the first document. Documents
send their lines' hashes to the arrays; lines themselves never move and are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.llm.words import mix
from meteoflow.session import run_folder

WHITE = b" \t\n\x0b\x0c\r"


def line_keys(text: bytes, least: int) -> list[bytes | None]:
    """The hash of each line's key, or None for keys of under `least` code points.

    A key is the line with ASCII white space stripped at both ends and A-Z lower-cased.
    """
    out: list[bytes | None] = []
    for line in text.lower().split(b"\n"):
        line = line.strip(WHITE)
        long = len(line) >= least and (len(line) >= 4 * least or len(line.decode()) >= least)
        out.append(xxhash.xxh3_128_digest(line) if long else None)
    return out


def _positions(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(high + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) ^ mix(low)) % np.uint64(size)


class MinimalPerfectHash:
    """Numbers n distinct 128-bit keys from 0 to n - 1.

    Keys that have a place of their own in a level's bitmap stay there, the others go on to the next
    level; a key's number is the count of set places before its own.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.levels: list[np.ndarray] = []
        while len(high):
            size = 2 * len(high) + 1
            places = _positions(high, low, len(self.levels), size).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            self.levels.append(alone)
            high, low = high[~alone[places]], low[~alone[places]]
        self.before = [np.cumsum(level) - level for level in self.levels]
        self.first = np.concatenate(([0], np.cumsum([level.sum() for level in self.levels]))).astype(np.int64)

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Numbers of keys; a key that isn't in the set gets -1 or the number of another."""
        out, rows = np.full(len(high), -1, np.int64), np.arange(len(high))
        for k, level in enumerate(self.levels):
            places = _positions(high[rows], low[rows], k, len(level)).astype(np.int64)
            here = level[places]
            out[rows[here]] = self.first[k] + self.before[k][places[here]]
            rows = rows[~here]
        return out


def _probe(key: tuple, lines: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Index a shard's distinct lines and look up the lines that documents hold in it."""
    high, low = (counts[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    index = MinimalPerfectHash(high, low)
    at = index.numbers(high, low)
    prints, documents, first = np.empty(len(at), np.uint32), np.empty(len(at), np.int64), np.empty(len(at), np.int64)
    prints[at], documents[at], first[at] = low >> np.uint64(32), counts["documents"], counts["first_doc"]
    high, low = (lines[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    at = index.numbers(high, low)
    repeated = (at >= 0) & (prints[at] == low >> np.uint64(32)) & (documents[at] > 1) & (first[at] != lines["doc_id"].to_numpy())
    return lines.loc[repeated, ["doc_id", "high"]]


def repeated_lines(documents: DataFrame, least: int = 10, shard_lines: int = 500_000) -> DataFrame:
    """For each document that must lose lines: doc_id and `drops`, the first halves of those lines' hashes.

    A line's first document, the one with the smallest doc_id, keeps it. A shard holds about
    `shard_lines` distinct lines; a shard that documents ask for more often than that, as one does that
    holds a very common line, is copied, and each copy answers a part of the documents.
    """
    spark = documents.sparkSession

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [{k for k in line_keys((x or "").encode(), least) if k} for x in part.column("text").to_pylist()]
                keys = np.frombuffer(b"".join(k for keys in found for k in keys), np.int64).reshape(-1, 2)
                ids = np.repeat(part.column("doc_id").to_numpy(), [len(keys) for keys in found])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["doc_id", "high", "low"])

    folder = run_folder(spark, "line-dedup")
    known = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    known.mapInArrow(lines_of, "doc_id long, high long, low long").write.parquet(folder)
    read = lambda: spark.read.schema("doc_id long, high long, low long").parquet(folder)
    shards = read().count() // shard_lines + 1

    def with_copies(rows: DataFrame) -> DataFrame:
        """Each row's shard and in how many copies it is held."""
        shard = F.pmod(F.col("high"), F.lit(shards))
        copies = read().groupBy(shard.alias("shard")).agg(F.ceil(F.count("*") / (2 * shard_lines)).alias("copies"))
        return rows.withColumn("shard", shard).join(copies, "shard")

    counts = read().groupBy("high", "low").agg(F.count("*").alias("documents"), F.min("doc_id").alias("first_doc"))
    asked = with_copies(read()).withColumn("copy", F.pmod(F.xxhash64("doc_id"), "copies"))
    held = with_copies(counts).withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    drops = asked.groupBy("shard", "copy").cogroup(held.groupBy("shard", "copy")).applyInPandas(_probe, "doc_id long, high long")
    return drops.groupBy("doc_id").agg(F.collect_set("high").alias("drops"))


def drop_repeated_lines(documents: DataFrame, least: int = 10, shard_lines: int = 500_000, counts: bool = True) -> DataFrame:
    """Documents without the lines that an earlier document holds, with `n_lines` and `n_dropped` if `counts` is true.

    A line whose key has at least `least` code points and is found in two or more documents stays only
    in the one with the smallest doc_id, where all its occurrences stay. The other lines keep their
    order. A null or empty text is one empty line, and a null stays null if nothing is dropped. Rows
    with a null doc_id keep all their lines. Rows that repeat a doc_id count as one document. Other
    columns are kept as they are, except that the counts replace columns of their names. See
    `repeated_lines` for `shard_lines`.
    """
    columns = documents.columns

    @F.arrow_udf("struct<text: string, n_lines: long, n_dropped: long>")
    def cut(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, before, gone = [], [], []
        for text, drop in zip(texts, drops):
            text = text.as_py()
            lines = (text or "").split("\n")
            before.append(len(lines))
            if drop.is_valid:
                known = set(drop.values.to_pylist())
                keys = line_keys(text.encode(), least)
                lines = [x for x, key in zip(lines, keys) if key is None or int.from_bytes(key[:8], "little", signed=True) not in known]
                text = "\n".join(lines)
            kept.append(text)
            gone.append(before[-1] - len(lines))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.string()), pa.array(before, pa.int64()), pa.array(gone, pa.int64())], ["text", "n_lines", "n_dropped"]
        )

    # The documents' own columns travel in one struct, so that none of their names can clash.
    added = ["n_lines", "n_dropped"] if counts else []
    rest = [c for c in columns if c not in ("text", *added)]
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"))
    found = rows.join(repeated_lines(rows, least, shard_lines), "doc_id", "left").withColumn("cut", cut("text", "drops"))
    kept = [F.col("cut.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns if c in rest or c == "text"]
    return found.select(*kept, *[f"cut.{c}" for c in added])
