"""Loads that are safe to rerun and to resume after a failure.

Order of effects in a load: compute the new rows and materialize them (they are computed
against the serving table they will be appended to), write the quarantine for this run
(overwriting an earlier attempt of the same run), append to the serving table, and only
then record the handled files in the ledger. A stop at any point leaves a state from which
the next run finishes the work: files not yet recorded are read again and keys already
stored are skipped, so no key is lost and none is written twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.names import base_name
from meteoflow.operators.files import ledger_names, ledger_set, unprocessed_files
from meteoflow.operators.observations import first_per_key, serving_rows, split_constraints, stored_keys_near
from meteoflow.operators.replies import classify_replies, landed_rows, quarantined_replies
from meteoflow.schemas import LANDED_SCHEMA, SERVING_COLUMNS, SERVING_KEY, SERVING_SCHEMA
from meteoflow.session import checkpoint_root
from meteoflow.sinks.parquet import (
    append_serving,
    clear_date_partition,
    ensure_serving_table,
    overwrite_date_partitions,
    overwrite_keyed_partition,
    read_partitioned,
    read_serving,
    table_exists,
    write_partitioned,
)
from meteoflow.sources.raw_zone import parquet_files, scan_raw_files

Stage = Callable[[str], None]
LEDGER_SCHEMA = T.StructType([T.StructField("file_path", T.StringType())])


def _noop(_: str) -> None:
    return None


def fingerprint(df: DataFrame, column: str) -> str:
    """Order-free id of the set of values in `column`, so a retried run keeps its id."""
    row = df.agg(F.count(column).alias("n"), F.sum(F.xxhash64(column).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{abs(int(row['h'] or 0)) % (1 << 62):x}"


def land_raw_responses(replies: DataFrame, raw_root: str, quarantine_root: str, run_id: str | None = None) -> DataFrame:
    """Append accepted replies to the raw zone by local date; quarantine the rest with a reason.

    Replies already landed (same date and seq) are skipped, so a rerun adds no row twice. Replies that
    have the `reason` of `classify_replies` already are not classified again. Returns the rows appended by this call.
    """
    spark = replies.sparkSession
    checkpoint_root(spark)
    run_id = run_id or fingerprint(replies, "seq")
    classified = classify_replies(replies).persist(StorageLevel.MEMORY_AND_DISK)
    landed = landed_rows(classified)
    if table_exists(spark, raw_root):
        # Only the date partitions this run writes can hold its replies: prune to them.
        dates = [r["date"] for r in landed.select("date").distinct().collect()]
        present = read_partitioned(spark, raw_root, LANDED_SCHEMA).where(F.col("date").isin(dates))
        landed = landed.join(present.select("date", "seq"), ["date", "seq"], "left_anti")
    landed = landed.select(*LANDED_SCHEMA.fieldNames()).checkpoint()
    overwrite_keyed_partition(quarantined_replies(classified), quarantine_root, "run_id", run_id)
    write_partitioned(landed, raw_root, mode="append")
    classified.unpersist()
    return landed


def read_ledger(spark: SparkSession, ledger_root: str) -> DataFrame:
    """Names recorded by earlier loads under `ledger_root` (empty when none)."""
    if not table_exists(spark, ledger_root):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_root).select("file_path")


def effective_ledger(spark: SparkSession, ledger: DataFrame | None, ledger_root: str) -> DataFrame:
    """Given ledger lines plus the names this library recorded, as `line_no, file_path`."""
    own = read_ledger(spark, ledger_root).select(F.lit(0).cast("bigint").alias("line_no"), "file_path")
    if ledger is None:
        return own
    return ledger_names(ledger).unionByName(own)


def load_new_keys(rows: DataFrame, serving_root: str, lineage: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(new serving rows, constraint breaches, cached rows) of raw rows against the serving table.

    Breaches are left out; among the rest one row per key with the lowest seq's values;
    keys already stored are dropped. The new rows are checkpointed so the append that
    follows does not read the table it writes. The serving rows are cached once for both
    branches; the caller unpersists the third frame when the breaches are written. `lineage`
    names columns of the arrival order that the new rows keep.
    """
    spark = rows.sparkSession
    tagged = serving_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    valid, breaches = split_constraints(tagged)
    firsts = first_per_key(valid, keep_order_cols=False, lineage=lineage).checkpoint()
    stored = stored_keys_near(firsts, read_serving(spark, serving_root))
    new = firsts.join(stored, SERVING_KEY, "left_anti").select(*SERVING_COLUMNS, *lineage).checkpoint()
    return new, breaches, tagged


def incremental_load(
    files: DataFrame,
    raw: DataFrame | Callable[[list[str]], DataFrame],
    ledger: DataFrame | None,
    serving_root: str,
    ledger_root: str,
    quarantine_root: str,
    run_id: str | None = None,
    on_stage: Stage | None = None,
    lineage: tuple[str, ...] = (),
) -> DataFrame:
    """Load every raw file the ledger does not name into the serving table; return the appended rows.

    `files` lists the raw zone (path, ...). `raw` is either its rows with `source_file`, or
    a reader of a list of paths: then only the candidate files are read, and the scan
    stays proportional to the new files rather than to the whole zone. `ledger` holds
    earlier ledger lines (line_no, file_path) and `ledger_root` the names this library
    recorded. `on_stage` is called with 'computed', 'quarantined', 'written' and
    'recorded' as the load goes on. `lineage` names columns of the arrival order that are stored
    with the rows. A first load of a large zone goes by `plans.history` instead.
    """
    spark = files.sparkSession
    checkpoint_root(spark)
    stage = on_stage or _noop
    ensure_serving_table(spark, serving_root)
    candidates = unprocessed_files(files, effective_ledger(spark, ledger, ledger_root)).checkpoint()
    if callable(raw):
        # The paths of this run's new files: metadata bounded by what arrived since the last run.
        paths = sorted(r["path"] for r in candidates.select("path").collect())
        run_id = run_id or f"{len(paths)}-{hashlib.sha1(chr(10).join(paths).encode()).hexdigest()[:16]}"
        rows = raw(paths) if paths else None
    else:
        run_id = run_id or fingerprint(candidates, "path")
        rows = raw.join(candidates.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    if rows is None:
        for name in ("computed", "quarantined", "written"):
            stage(name)
        overwrite_keyed_partition(candidates.select(F.col("name").alias("file_path")).distinct(), ledger_root,
                                  "run_id", run_id)
        stage("recorded")
        return spark.createDataFrame([], SERVING_SCHEMA)
    new, breaches, cached = load_new_keys(rows, serving_root, lineage)
    stage("computed")
    overwrite_keyed_partition(
        breaches.select("seq", "source_file", *SERVING_COLUMNS, "reasons"), quarantine_root, "run_id", run_id
    )
    cached.unpersist()
    stage("quarantined")
    append_serving(new, serving_root, lineage)
    stage("written")
    overwrite_keyed_partition(candidates.select(F.col("name").alias("file_path")).distinct(), ledger_root, "run_id",
                              run_id)
    stage("recorded")
    return new


def recover_lost_rows(raw: DataFrame, ledger: DataFrame, serving_root: str) -> DataFrame:
    """Append the valid rows that the serving table lacks although the ledger lists their file.

    Rows get lost when a load stops after its file was recorded, or when two files share a base
    name. Returns the appended rows with the `source_file` of each; a second call appends nothing.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    listed = ledger_set(ledger).select(F.col("file_path").alias("_name"))
    handled = raw.join(listed, base_name(F.col("source_file")) == F.col("_name"), "left_semi")
    valid, _ = split_constraints(serving_rows(handled))
    firsts = first_per_key(valid, keep_order_cols=False, lineage=("source_file",)).checkpoint()
    stored = stored_keys_near(firsts, read_serving(spark, serving_root))
    lost = firsts.join(stored, SERVING_KEY, "left_anti").select(*SERVING_COLUMNS, "source_file").checkpoint()
    append_serving(lost, serving_root)
    return lost


def backfill_date_range(raw: DataFrame, serving_root: str, start: str, end: str) -> DataFrame:
    """Rebuild the serving partitions of local dates `start`..`end` from the whole raw zone.

    Ledger and arrival time play no part. Each date in the range is replaced whole; a date
    that has stored rows but no rebuilt row is emptied. Other dates, and rows without one, are
    untouched, and a rebuilt row whose key they hold is left out. Returns the rebuilt rows.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    in_range = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    valid, _ = split_constraints(serving_rows(raw.where(in_range)))
    firsts = first_per_key(valid, keep_order_cols=False).checkpoint()
    elsewhere = stored_keys_near(firsts, read_serving(spark, serving_root).where(~F.coalesce(in_range, F.lit(False))))
    rebuilt = firsts.join(elsewhere, SERVING_KEY, "left_anti").select(*SERVING_COLUMNS).checkpoint()
    stored_dates = read_serving(spark, serving_root).where(in_range).select("date").distinct()
    emptied = [r["date"].isoformat() for r in stored_dates.join(rebuilt.select("date").distinct(), "date",
                                                                 "left_anti").collect()]
    overwrite_date_partitions(rebuilt, serving_root)
    for day in emptied:
        clear_date_partition(spark, serving_root, day, SERVING_SCHEMA)
    return rebuilt


def daily_weather_run(
    replies: DataFrame,
    serving_root: str,
    raw_root: str,
    ledger_root: str,
    quarantine_root: str,
    on_stage: Stage | None = None,
) -> DataFrame:
    """One scheduled run: land the replies, ensure the serving table, load the new keys.

    A failed reply never stops the run; repeating it appends nothing. Returns the rows
    appended to the serving table.
    """
    spark = replies.sparkSession
    land_raw_responses(replies, raw_root, f"{quarantine_root}/replies")
    ensure_serving_table(spark, serving_root)
    if not table_exists(spark, raw_root):
        return spark.createDataFrame([], SERVING_SCHEMA)
    files = parquet_files(spark, raw_root)
    return incremental_load(files, lambda paths: scan_raw_files(spark, raw_root, paths), None, serving_root,
                            ledger_root, f"{quarantine_root}/constraints", on_stage=on_stage)
