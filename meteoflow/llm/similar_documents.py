"""Documents that share most of their word n-grams, joined on the few that are rarest.

Two documents link when the Jaccard similarity of their sets of n-grams reaches a threshold. Then even
a small part of each set, taken in any fixed order, must overlap, so documents are joined on such
parts alone: first on those lowest by hash, which leaves the documents that may have a partner and
tells how common each of their n-grams is, and then on the rarest of those. Filters on length, on
place in the order and on the rest of the sets remove most pairs before their sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.llm.columns import without_documents
from meteoflow.llm.words import pieces, shingles, words
from meteoflow.session import checkpoint_root, run_folder

# Document ids that are few enough to send to every executor.
BROADCAST_ROWS = 2_000_000


def prefix_size(size: int | Column, percent: int) -> int | Column:
    """N-grams of a set of which one at least is shared with any partner, whatever their order."""
    if isinstance(size, Column):
        return size - F.ceil(size * percent / 100) + 1
    return size - -(-size * percent // 100) + 1


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    hashes, bounds = shingles(words(texts), size)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets link. Counts by range of hashes bound their overlap before it is computed."""
    both = len(a) + len(b)
    most_apart = both * (100 - percent) / (100 + percent)
    ranges = [np.bincount((x >> np.uint64(58)).astype(np.int64), minlength=64) for x in (a, b)]
    if np.abs(ranges[0] - ranges[1]).sum() > most_apart + 1e-6:
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (both - shared)


def connected(edges: DataFrame) -> DataFrame:
    """Each node of the edges (a, b) with `component`, the smallest node that can be reached from it.

    Nodes take the smallest label around them and then the label of their label, until none changes.
    """
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        near = edges.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        offered = labels.join(near, F.col("node") == F.col("a")).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        jump = labels.select(F.col("node").alias("new"), F.col("component").alias("jump"))
        after = offered.join(jump, "new", "left").select("node", "old", F.least("new", "jump").alias("component")).checkpoint()
        labels = after.drop("old")
        if after.where("component != old").isEmpty():
            return labels


def link_similar(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """For every document: doc_id, n_shingles and component_id.

    A document's set holds its distinct runs of `size` words; fewer words make one run. Documents link when
    their overlap is `percent` of their union or more; component_id is the smallest doc_id that links lead
    to, its own included. Texts without words link with nothing. Documents with equal sets are treated
    as one and joined once. Rows with a null doc_id have a null component_id; rows that repeat a doc_id are
    one document whose links are those of all its texts.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            sets = _sets(part.column("text"), size)
            lowest = [x[: 2 * prefix_size(len(x), percent) - 1] if len(x) else x for x in sets]
            copies = pa.array([xxhash.xxh3_64_intdigest(x.tobytes()) for x in sets], pa.uint64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), copies.view(pa.int64()), _lists(lowest)],
                ["doc_id", "n", "copy", "lowest"],
            )

    schema, folder = "doc_id long, n long, copy long, lowest array<long>", run_folder(spark, "similar-documents")
    rows.mapInArrow(sign, schema).write.parquet(folder)
    signed = spark.read.schema(schema).parquet(folder)
    known = signed.where("doc_id is not null and n > 0")
    classes = known.groupBy("copy", "n").agg(F.min("doc_id").alias("node"))

    # Sets that share as many of their lowest n-grams with others as the smallest possible partner needs.
    alike = Window.partitionBy("gram")
    lowest = known.select("copy", F.explode("lowest").alias("gram"))
    shared = lowest.withColumns({"first": F.min("copy").over(alike), "last": F.max("copy").over(alike)}).where("first != last")
    shared = shared.select("copy", "gram").distinct().groupBy("copy").agg(F.count("*").alias("shared"))
    least = prefix_size(F.ceil(F.col("n") * percent / 100), percent)
    ids = classes.join(shared, "copy").where(F.col("shared") >= least).select(F.col("node").alias("doc_id")).checkpoint()
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(_sets(part.column("text"), size))], ["node", "grams"])

    sets = rows.join(ids, "doc_id").mapInArrow(collect, "node long, grams array<long>").checkpoint()

    # Their rarest n-grams, of which partners share one. Those in one set only come first; they join nothing.
    grams = sets.select("node", F.size("grams").cast("long").alias("n"), F.explode("grams").alias("gram"))
    common = grams.withColumn("common", F.count("*").over(alike)).where("common > 1")
    ranked = common.groupBy("node", "n").agg(F.array_sort(F.collect_set(F.struct("common", "gram"))).alias("ranked"))
    ranked = ranked.select("node", "n", (F.col("n") - F.size("ranked")).alias("alone"), F.posexplode("ranked").alias("at", "g"))
    place = F.col("alone") + F.col("at")
    keys = ranked.where(place < prefix_size(F.col("n"), percent)).select(F.col("g.gram").alias("gram"), "node", "n", (F.col("n") - place).alias("rest"))
    keys = keys.checkpoint()

    def pairs(a: str, b: str) -> Column:
        """Filters on length and on place: what is left of both sets must hold the overlap that they need."""
        sizes, rest = (F.col(f"{a}.n"), F.col(f"{b}.n")), F.least(f"{a}.rest", f"{b}.rest")
        return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & ((100 + percent) * rest >= percent * (sizes[0] + sizes[1]))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = lambda name, row: batch.column(name)[row].values.to_numpy().view(np.uint64)
            linked = [similar(read("left", row), read("right", row), percent) for row in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def verify(found: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("node").alias(n), F.col("grams").alias(g)) for n, g in (("a", "left"), ("b", "right")))
        once = found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return once.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long").checkpoint()

    # Each n-gram's documents are first compared with the one that has the fewest rarer n-grams, which is
    # the source of a group of edited copies; then only documents that are still apart with each other.
    hubs = keys.groupBy("gram").agg(F.max(F.struct("rest", F.col("node") * -1, "node", "n")).alias("hub")).select("gram", "hub.*")
    star = keys.alias("x").join(hubs.alias("y"), "gram").where("x.node != y.node").where(pairs("x", "y"))
    edges = verify(star.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    parts = keys.join(connected(edges), "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = parts.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("gram")
    parts = parts.join(split, "gram")
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
    cross = parts.alias("x").join(parts.alias("y"), apart & pairs("x", "y"))
    edges = edges.unionByName(verify(cross.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))))

    labelled = classes.join(connected(edges), "node", "left").select("copy", "n", F.coalesce("component", "node").alias("component"))
    out = signed.select("doc_id", "n", "copy").join(labelled, ["copy", "n"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))


def keep_one_of_similar(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, the one with the smallest doc_id, with all its columns.

    Rows without a doc_id stay, and so do all rows that repeat the doc_id kept.
    """
    return without_documents(documents, link_similar(documents, size, percent).where("component_id != doc_id").select("doc_id"))
