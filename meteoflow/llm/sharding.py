"""A reproducible shuffle into shards whose result can be computed row by row.

Every row gets a number, and a keyed permutation of the numbers (a Feistel network over a grid of
just enough cells) gives the row's place in the shuffled order. The place alone tells the shard and
the slot in it, so any row can be found without reading a shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 4


def shuffled_place(number: Column, total: int, seed: int = 0) -> Column:
    """The place, from 0 to total - 1, that the permutation gives to a row number in that range.

    Numbers are cells of a grid with `total` cells or slightly more. Each round shifts a cell's row by a
    hash of its column, then its column by a hash of its row, which can be undone and so never puts
    two cells in one place. A place beyond the range is permuted again until it lies within. Such a walk
    meets no place twice, so it takes at most one step for each cell beyond the range, plus one.
    """
    height = max(1, math.isqrt(max(total, 1) - 1) + 1)
    width = max(1, -(-total // height))
    keys = F.array(*[F.lit(seed * ROUNDS + i).cast("long") for i in range(ROUNDS)])

    def turn(cell: Column, key: Column) -> Column:
        row = F.pmod(cell["row"] + F.pmod(F.xxhash64(cell["column"], key, F.lit("row")), F.lit(height)), F.lit(height))
        column = F.pmod(cell["column"] + F.pmod(F.xxhash64(row, key, F.lit("column")), F.lit(width)), F.lit(width))
        return F.struct(row.cast("long").alias("row"), column.cast("long").alias("column"))

    def permute(value: Column) -> Column:
        column = F.pmod(value, F.lit(width)).cast("long")
        cell = F.struct(F.round((value - column) / width).cast("long").alias("row"), column.alias("column"))
        return F.aggregate(keys, cell, turn, lambda end: end["row"] * width + end["column"])

    place = permute(number.cast("long"))
    walk = F.aggregate(F.sequence(F.lit(0), F.lit(height * width - total)), place, lambda at, _: F.when(at < total, at).otherwise(permute(at)))
    return F.when(place < total, place).otherwise(walk)


def number_rows(documents: DataFrame, total: int) -> DataFrame:
    """Add `row_number` from 0 to total - 1, the same in every run whatever the partitions.

    Rows are counted within about sqrt(total) groups by hash of the doc_id, in order of doc_id, size and
    checksum, and each group begins where the one before it ends.
    """
    groups = math.isqrt(total) + 1
    grouped = documents.withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    sizes = grouped.groupBy("_group").agg(F.count("*").alias("_rows"))
    before = sizes.select("_group", (F.sum("_rows").over(Window.orderBy("_group")) - F.col("_rows")).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_group").orderBy("doc_id", "size", "text_crc32"))
    numbered = grouped.withColumn("_inside", inside).join(before, "_group")
    return numbered.withColumn("row_number", F.col("_before") + F.col("_inside") - 1).drop("_group", "_inside", "_before")


def assign_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Put all documents into `shards` shards: doc_id, size, text_crc32, row_number, shard and slot.

    The shards' row counts differ by one at most and their slots run from 0 without gaps. A row's size is the
    UTF-8 bytes of its text plus 8; a null text has none. Rows that repeat a doc_id, or have none, get
    numbers of their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    total = rows.count()
    place = number_rows(rows, total).withColumn("_place", shuffled_place(F.col("row_number"), total, seed))
    return place.select(
        "doc_id", "size", "text_crc32", "row_number",
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.expr(f"_place div {shards}").alias("slot"),
    )
