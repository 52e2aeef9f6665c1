"""Many scheduled polling runs, carried out together.

Run after run, a key goes to the first run that reports it and, within that run, to the lowest target. So one
pass finds the same table as one load after another: every request gets an arrival number that grows by run and
then by target, and the load keeps the lowest number of each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.plans.load import Stage, incremental_load, land_raw_responses
from meteoflow.schemas import SERVING_COLUMNS, SERVING_SCHEMA
from meteoflow.session import run_folder
from meteoflow.sinks.parquet import ensure_serving_table, read_partitioned, table_exists
from meteoflow.sources.existing_zone import with_starts
from meteoflow.sources.raw_zone import parquet_files, scan_raw_files

TARGET_BITS = 31
OWN_NUMBERS = 1 << 30


def with_target_number(targets: DataFrame) -> DataFrame:
    """Add `target_number`, which grows with target_id and has at most TARGET_BITS bits, whatever the size of the ids.

    Ids below OWN_NUMBERS are their own numbers. Larger ones are counted on from there in their order, inactive targets
    included, so that a target keeps its number as long as new ones get higher ids.
    """
    large = targets.where(F.col("target_id") >= OWN_NUMBERS).select("target_id", F.lit(1).alias("n")).distinct()
    if large.isEmpty():
        return targets.withColumn("target_number", F.col("target_id"))
    places = with_starts(large, ["target_id"], run_folder(targets.sparkSession, "target-numbers")).select("target_id", "start")
    number = F.coalesce(F.col("start") + OWN_NUMBERS, F.col("target_id"))
    return targets.join(places, "target_id", "left").select(*targets.columns, number.alias("target_number"))


def arrival_number(run_at: Column, target_number: Column) -> Column:
    """Number of a request that grows by run (to the second) and target; a negative or missing target id is an error."""
    number = F.shiftleft(F.unix_seconds(run_at), TARGET_BITS) + target_number
    return F.when(target_number.between(0, (1 << TARGET_BITS) - 1), number).otherwise(F.raise_error(F.lit("target id out of range")).cast("long"))


def every_run(targets: DataFrame, recorded: DataFrame) -> DataFrame:
    """A request (target_id, target_number, q, run_at) for every active target in every run of the recorded replies."""
    runs = [row.run_at for row in recorded.select(F.unix_micros("run_at").alias("run_at")).distinct().collect()]
    times = F.transform(F.lit(runs).cast("array<long>"), F.timestamp_micros)
    return with_target_number(targets).where("active").select("target_id", "target_number", "q", F.explode(times).alias("run_at"))


def answered(requests: DataFrame, recorded: DataFrame) -> DataFrame:
    """Add status, body and error to requests, from the replies recorded for their run and text.

    The reply with the lowest reply_id counts if there are several. Without one the request fails like one that
    gets no answer.
    """
    answers = recorded.groupBy("run_at", "q").agg(F.min(F.struct("reply_id", "status", "body", "error")).alias("answer"))
    error = F.when(F.col("answer").isNull(), "no reply recorded").otherwise(F.col("answer.error"))
    found = requests.join(answers, ["run_at", "q"], "left")
    return found.select(*requests.columns, "answer.status", "answer.body", error.alias("error"))


def request_all(targets: DataFrame, recorded: DataFrame) -> DataFrame:
    """The replies to requests for every active target in every run, with arrival numbers; see `answered`."""
    return answered(every_run(targets, recorded), recorded).select(
        arrival_number(F.col("run_at"), F.col("target_number")).alias("seq"), "target_id", "q",
        F.col("run_at").alias("requested_at"), "status", "body", "error",
    )


def scheduled_poll_runs(
    replies: DataFrame, serving_root: str, raw_root: str, ledger_root: str, quarantine_root: str, on_stage: Stage | None = None
) -> DataFrame:
    """Land the replies of many runs and load their new keys; returns the serving table with `run_at`, the run that loaded each row.

    `replies` have arrival numbers as `request_all` gives them. Failed replies go to the quarantine and never stop a run.
    Repeating runs, or going on with later ones, changes no stored row.
    """
    spark = replies.sparkSession
    land_raw_responses(replies, raw_root, f"{quarantine_root}/replies")
    ensure_serving_table(spark, serving_root)
    if table_exists(spark, raw_root):
        incremental_load(parquet_files(spark, raw_root), lambda paths: scan_raw_files(spark, raw_root, paths), None, serving_root,
                         ledger_root, f"{quarantine_root}/constraints", on_stage=on_stage, lineage=("seq",))
    stored = read_partitioned(spark, serving_root, T.StructType([*SERVING_SCHEMA, T.StructField("seq", T.LongType())]))
    return stored.select(*SERVING_COLUMNS, F.timestamp_seconds(F.shiftright("seq", TARGET_BITS)).alias("run_at"))
