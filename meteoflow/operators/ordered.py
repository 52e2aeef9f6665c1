"""Ordered computations that stay parallel when one key holds a large share of the rows.

A window partitioned only by place or target sends all of a hot key's rows to one task.
Here rows are cut into chunks along the ordering column (a day, a range of sequence
numbers); windows run per (key, chunk) and a small per-chunk summary carries what earlier
chunks contribute into each chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_max(
    df: DataFrame, keys: list[str], order: str, value: Column, chunk: Column, out: str
) -> DataFrame:
    """Add `out`: the largest non-null `value` over earlier rows (smaller `order`) of the same keys.

    `chunk` must not decrease as `order` grows within a key. Rows are expected to be unique
    in (keys, order). `df` is read twice (rows and chunk summary); materialize it first
    when it is expensive to compute.
    """
    staged = df.withColumn("_chunk", chunk).withColumn("_value", value)
    within = Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.withColumn("_within", F.max("_value").over(within))
    summary = staged.groupBy(*keys, "_chunk").agg(F.max("_value").alias("_chunk_max"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*keys, "_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    joined = staged.join(carry, [*keys, "_chunk"], "left")
    return joined.withColumn(out, F.greatest("_within", "_carry")).drop("_chunk", "_value", "_within", "_carry")
