"""Date-partitioned Parquet tables addressed by path.

The serving table is a Parquet dataset partitioned by `date` (`date=yyyy-MM-dd` folders), so
a load or a backfill touches only the dates it holds and readers prune by date. Parquet
keeps no key: the loads enforce (localtime, location) and the column rules themselves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.schemas import SERVING_COLUMNS, SERVING_SCHEMA


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a `date=`-partitioned dataset with a fixed schema (no type inference on folders)."""
    return spark.read.schema(schema).parquet(root)


def table_exists(spark: SparkSession, root: str) -> bool:
    """Whether a dataset has been written at `root` (a listing only; no file footer is read)."""
    probe = T.StructType([T.StructField("_probe", T.StringType())])
    try:
        spark.read.schema(probe).parquet(root).schema
        return True
    except AnalysisException:
        return False


def write_partitioned(df: DataFrame, root: str, mode: str = "append", partition: str = "date",
                      rebalance: bool = True) -> None:
    """Write one folder per partition value.

    `rebalance` spreads rows by the partition column first so each date is written by few
    tasks (few files), while adaptive execution splits a dominant date into several tasks.
    """
    out = df
    if rebalance:
        out = out.hint("rebalance", partition)
    out.write.mode(mode).partitionBy(partition).parquet(root)


def ensure_serving_table(spark: SparkSession, root: str) -> DataFrame:
    """Create the empty serving table at `root` if absent; an existing table is left as it is."""
    if not table_exists(spark, root):
        # An empty file in one date's folder carries the columns, so that a plain read knows them.
        spark.createDataFrame([], SERVING_SCHEMA).drop("date").coalesce(1).write.parquet(f"{root}/date=1970-01-01")
    return read_serving(spark, root)


def read_serving(spark: SparkSession, root: str) -> DataFrame:
    return read_partitioned(spark, root, SERVING_SCHEMA).select(*SERVING_COLUMNS)


def append_serving(df: DataFrame, root: str, more: tuple[str, ...] = ()) -> None:
    """Append rows to the serving table, matching columns by name; `more` names columns stored beside the table's own."""
    write_partitioned(df.select(*SERVING_COLUMNS, *more), root, mode="append")


def insert_by_name(df: DataFrame, root: str) -> None:
    """Insert rows into the serving table by column name, whatever their order in `df`.

    Columns missing from `df` or unknown to the table are an error. A null key part is
    refused before anything is written.
    """
    missing = [c for c in SERVING_COLUMNS if c not in df.columns]
    extra = [c for c in df.columns if c not in SERVING_COLUMNS]
    if missing or extra:
        raise ValueError(f"columns missing {missing}, unknown {extra}")
    checked = df.select(
        *[F.col(c).cast(SERVING_SCHEMA[c].dataType).alias(c) for c in SERVING_COLUMNS]
    ).withColumn(
        "location", F.when(F.col("location").isNotNull(), F.col("location")).otherwise(
            F.raise_error(F.lit("null key part: location")))
    ).withColumn(
        "localtime", F.when(F.col("localtime").isNotNull(), F.col("localtime")).otherwise(
            F.raise_error(F.lit("null key part: localtime")).cast("timestamp_ntz"))
    )
    append_serving(checked, root)


def overwrite_date_partitions(df: DataFrame, root: str) -> None:
    """Replace the partitions of the dates present in `df`; every other date stays untouched."""
    (
        df.select(*SERVING_COLUMNS)
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(root)
    )


def clear_date_partition(spark: SparkSession, root: str, date: str, schema: T.StructType) -> None:
    """Replace one date's partition with no rows (an overwrite with an empty frame)."""
    no_date = T.StructType([f for f in schema.fields if f.name != "date"])
    spark.createDataFrame([], no_date).write.mode("overwrite").parquet(f"{root.rstrip('/')}/date={date}")


def overwrite_keyed_partition(df: DataFrame, root: str, column: str, value: str) -> None:
    """Write `df` as the partition `column=value` of the dataset at `root`, replacing an earlier attempt.

    Used for quarantine output keyed by run or batch id, so a replay overwrites instead of doubling.
    """
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{column}={value}")
