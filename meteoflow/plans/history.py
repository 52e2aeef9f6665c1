"""The first load of a large raw zone, in batches that can be stopped and taken up again.

Files are dealt into batches by the month they were last changed in. This plan is stored before anything is written, so a load
that starts again goes on with the same batches. A batch is recorded after its rows are written; keys of an
unrecorded batch that are stored already are skipped, so stopping within a batch changes nothing in the result. No file
path passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.timefmt import utc_date
from meteoflow.operators.files import discover_files
from meteoflow.plans.load import Stage, load_new_keys
from meteoflow.schemas import SERVING_COLUMNS, SERVING_SCHEMA
from meteoflow.session import checkpoint_root
from meteoflow.sinks.parquet import append_serving, ensure_serving_table, overwrite_keyed_partition, read_partitioned, table_exists

PLAN_SCHEMA = "path string, name string, batch date"


def load_history_in_batches(
    files: DataFrame, raw: DataFrame, serving_root: str, ledger_root: str, plan_root: str, quarantine_root: str, on_stage: Stage | None = None
) -> DataFrame:
    """Load all files of a raw zone by month; returns the serving table with `batch`, the month that loaded each row.

    Each batch adds the keys that aren't stored yet, with the values of the first-arrived row. Files that come after the plan was stored
    are left to the incremental load, which finds the loaded ones in the ledger. `on_stage` is called with 'planned', and with
    'computed', 'written' and 'recorded' for each batch.
    """
    spark, stage = files.sparkSession, on_stage or (lambda _: None)
    checkpoint_root(spark)
    ensure_serving_table(spark, serving_root)
    stored = f"{plan_root}/stored"
    if not table_exists(spark, stored) or spark.read.schema("files long").parquet(stored).isEmpty():
        month = F.trunc(utc_date(F.col("modified_at")), "month")
        plan = discover_files(files).join(files.select("path", month.alias("batch")), "path")
        plan.select("path", "name", "batch").write.mode("overwrite").parquet(f"{plan_root}/files")
        # The plan counts once this row is there, so never half of it.
        spark.range(1).select(F.col("id").alias("files")).write.mode("overwrite").parquet(stored)
        stage("planned")
    plan = spark.read.schema(PLAN_SCHEMA).parquet(f"{plan_root}/files")
    open_ = plan.select("batch").distinct()
    if table_exists(spark, ledger_root):
        done = spark.read.schema("run_id date").parquet(ledger_root).select(F.col("run_id").alias("batch")).distinct()
        open_ = open_.join(done, "batch", "left_anti")
    for batch in sorted(row.batch for row in open_.collect()):
        held = plan.where(F.col("batch") == F.lit(batch))
        rows = raw.join(held.select(F.col("path").alias("source_file")), "source_file", "left_semi")
        new, breaches, cached = load_new_keys(rows, serving_root)
        stage("computed")
        overwrite_keyed_partition(breaches.select("seq", "source_file", *SERVING_COLUMNS, "reasons"), quarantine_root, "run_id", str(batch))
        cached.unpersist()
        append_serving(new.withColumn("batch", F.lit(batch)), serving_root, ("batch",))
        stage("written")
        overwrite_keyed_partition(held.select(F.col("name").alias("file_path")).distinct(), ledger_root, "run_id", str(batch))
        stage("recorded")
    table = read_partitioned(spark, serving_root, T.StructType([*SERVING_SCHEMA, T.StructField("batch", T.DateType())]))
    return table.select(*SERVING_COLUMNS, "batch")
