"""Strict loads: a file's rows are stored whole or not at all, as if files were loaded one after another.

Whether a file is refused can depend on files before it, and those on others. Files are decided in rounds, all in
parallel: a file is loaded once it is the earliest undecided one for each of its keys, and every other file with one
of these keys is refused. Files that share no key with an undecided one are decided at once, so the rounds
deal with contested keys only and number no more than files depend on each other in a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.operators.files import unprocessed_files
from meteoflow.operators.observations import constraint_reasons, new_keys_only, serving_rows
from meteoflow.plans.load import effective_ledger, fingerprint, read_ledger
from meteoflow.schemas import SERVING_COLUMNS, SERVING_KEY
from meteoflow.session import checkpoint_root
from meteoflow.sinks.parquet import append_serving, ensure_serving_table, overwrite_keyed_partition, read_serving, table_exists

DECISIONS_SCHEMA = "path string, name string, rows long, loaded boolean, reason string, run_id string"


def refused_for_earlier_files(claims: DataFrame) -> DataFrame:
    """The files (`turn`) that hold a key which an earlier loaded file holds.

    `claims` has one row per file and key: `turn`, by which files take their turns, and the key's columns.
    """
    contested = claims.groupBy(*SERVING_KEY).agg(F.count("*").alias("files")).where("files > 1").drop("files")
    undecided = claims.join(contested, SERVING_KEY, "left_semi").checkpoint()
    refused = undecided.select("turn").limit(0)
    while not undecided.isEmpty():
        first = undecided.groupBy(*SERVING_KEY).agg(F.min("turn").alias("first"))
        wins = undecided.join(first, SERVING_KEY).groupBy("turn").agg(F.bool_and(F.col("turn") == F.col("first")).alias("wins"))
        loaded = wins.where("wins").select("turn").checkpoint()
        taken = undecided.join(loaded, "turn", "left_semi").select(*SERVING_KEY)
        late = undecided.join(taken, SERVING_KEY, "left_semi").join(loaded, "turn", "left_anti").select("turn").distinct().checkpoint()
        refused = refused.unionByName(late)
        undecided = undecided.join(loaded.unionByName(late), "turn", "left_anti").checkpoint()
    return refused


def decide_files(files: DataFrame, rows: DataFrame, serving: DataFrame) -> DataFrame:
    """path, name, rows, loaded and reason of each file, taken by modified_at, then path.

    `rows` are serving rows with `source_file`. The first reason that applies counts: 'breach' of a
    constraint, 'repeated_key' within the file, 'stored_key' in the table or in an earlier loaded file.
    """
    turn = F.struct("modified_at", "path").alias("turn")
    held = files.select("path", turn).join(rows.withColumnRenamed("source_file", "path"), "path")
    keys = held.groupBy("turn", *SERVING_KEY).agg(F.count("*").alias("times"), F.max(F.size(constraint_reasons())).alias("breaches")).checkpoint()
    stored = serving.select(*SERVING_KEY).withColumn("stored", F.lit(True))
    reason = F.when(F.max("breaches") > 0, "breach").when(F.max("times") > 1, "repeated_key").when(F.max("stored"), "stored_key")
    own = keys.join(stored, SERVING_KEY, "left").groupBy("turn").agg(F.sum("times").alias("rows"), reason.alias("reason")).checkpoint()
    open_ = keys.join(own.where("reason is null"), "turn", "left_semi")
    late = refused_for_earlier_files(open_.select("turn", *SERVING_KEY)).withColumn("late", F.lit("stored_key"))
    decided = files.select("path", "name", turn).join(own, "turn", "left").join(late, "turn", "left")
    decided = decided.select("path", "name", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("reason", "late").alias("reason"))
    return decided.withColumn("loaded", F.col("reason").isNull())


def strict_file_load(
    files: DataFrame, raw: DataFrame, ledger: DataFrame | None, serving_root: str, ledger_root: str, decisions_root: str,
    on_stage: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load the raw files that no ledger names, each whole or not at all; returns path, rows, loaded and reason of each.

    Only loaded files are recorded in the ledger, so a refused one is tried again by the next load. The decisions are
    stored before the first write; a load that was stopped after that is finished first, by the same decisions.
    `on_stage` is called with 'decided', 'written' and 'recorded'.
    """
    spark, stage = files.sparkSession, on_stage or (lambda _: None)
    checkpoint_root(spark)
    ensure_serving_table(spark, serving_root)

    def decisions() -> DataFrame:
        return spark.read.schema(DECISIONS_SCHEMA).parquet(decisions_root)

    def finish(run_id: str) -> None:
        loaded = decisions().where((F.col("run_id") == run_id) & F.col("loaded"))
        rows = serving_rows(raw.join(loaded.select(F.col("path").alias("source_file")), "source_file", "left_semi"))
        # Keys that a stopped attempt has stored already are left out.
        append_serving(new_keys_only(rows.select(*SERVING_COLUMNS), read_serving(spark, serving_root)).checkpoint(), serving_root)
        stage("written")
        overwrite_keyed_partition(loaded.select(F.col("name").alias("file_path")).distinct(), ledger_root, "run_id", run_id)
        stage("recorded")

    if table_exists(spark, decisions_root):
        runs = decisions().select("run_id").distinct()
        if table_exists(spark, ledger_root):
            done = spark.read.schema("file_path string, run_id string").parquet(ledger_root)
            runs = runs.join(done.select("run_id").distinct(), "run_id", "left_anti")
        for row in runs.join(decisions().where("loaded"), "run_id", "left_semi").collect():
            finish(row.run_id)
    candidates = unprocessed_files(files, effective_ledger(spark, ledger, ledger_root)).join(files.select("path", "modified_at"), "path").checkpoint()
    run_id = f"{read_ledger(spark, ledger_root).count()}-{fingerprint(candidates, 'path')}"
    rows = serving_rows(raw.join(candidates.select(F.col("path").alias("source_file")), "source_file", "left_semi"))
    overwrite_keyed_partition(decide_files(candidates, rows, read_serving(spark, serving_root)), decisions_root, "run_id", run_id)
    stage("decided")
    finish(run_id)
    return decisions().where(F.col("run_id") == run_id).select("path", "rows", "loaded", "reason")
