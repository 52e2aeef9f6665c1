"""Streaming queries over the raw zone and the reply log.

All queries run with a checkpoint and `trigger(availableNow=True)`: they process every
file present, in micro-batches, then stop, and the next start resumes where the checkpoint
left off. No watermark is set, so late files are always taken in.

Running results are kept as changelogs: each micro-batch writes the groups it changed into
its own `batch_id=` partition, replacing an earlier attempt of the same batch, and the
current result is the latest row per group. A replayed batch therefore never doubles output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.timefmt import hour_of, parse_local_minute
from meteoflow.operators.observations import first_per_key, serving_rows, split_constraints, stored_keys_near
from meteoflow.operators.replies import reply_outcomes
from meteoflow.schemas import LANDED_SCHEMA, SERVING_COLUMNS, SERVING_KEY, TABLE_SCHEMAS
from meteoflow.sinks.parquet import append_serving, ensure_serving_table, overwrite_keyed_partition, read_serving
from meteoflow.sources.tables import table_path


# Files are read however old they are beside the newest one; by default a stream skips those a week older.
ANY_AGE = "36500d"


def table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table of `folder`, a directory of part files or files named `<table>*.parquet`, read as a file stream with its fixed schema."""
    path = table_path(folder, table)
    whole = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    is_folder = whole.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(whole)
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("maxFileAge", ANY_AGE)
    reader = reader.option("pathGlobFilter", "*.parquet" if is_folder else f"{table}*.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path if is_folder else folder)


def raw_zone_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """A landed raw zone (`date=` folders) read as a file stream, with lineage from file metadata.

    The stream's checkpoint keeps the log of files already read, so each run lists the zone
    but reads only files it has not seen, late files for old dates included.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).option("pathGlobFilter", "*.parquet").option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    rows = reader.parquet(root)
    return rows.select(
        *LANDED_SCHEMA.fieldNames(),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def run_to_end(query) -> None:
    """Wait for an availableNow query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _changelog_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_keyed_partition(batch, root, "batch_id", str(batch_id))

    return write


def latest_per_key(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current result of a changelog: for each key, its row from the latest batch."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(full).parquet(root)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("r"))
    return latest.select(*keys, *[F.col(f"r.{v}").alias(v) for v in values])


def stream_raw_to_serving(raw_stream: DataFrame, serving_root: str, checkpoint: str, quarantine_root: str) -> None:
    """Load raw rows into the serving table as files arrive, each key once across restarts.

    Per micro-batch: serving rows with parsed localtime; constraint breaches go to the
    quarantine under the batch id; among the rest the first row to arrive per key
    (earliest landed_at, then lowest seq); keys already stored are dropped; the rest is
    appended. Stored keys never change, and a replayed batch finds its keys stored.
    """
    spark = raw_stream.sparkSession
    ensure_serving_table(spark, serving_root)

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = serving_rows(batch, keep=("seq", "source_file", "landed_at"))
        valid, breaches = split_constraints(rows)
        overwrite_keyed_partition(breaches, quarantine_root, "batch_id", str(batch_id))
        firsts = first_per_key(valid, order=["landed_at", "seq", "source_file"], keep_order_cols=False).checkpoint()
        stored = stored_keys_near(firsts, read_serving(spark, serving_root))
        new = firsts.join(stored, SERVING_KEY, "left_anti").select(*SERVING_COLUMNS).checkpoint()
        append_serving(new, serving_root)

    q = (
        raw_stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)


HOURLY_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()), T.StructField("hour", T.TimestampNTZType()),
    T.StructField("polls", T.LongType()), T.StructField("avg_c", T.DoubleType()),
])


def streaming_hourly_means(raw_stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Hourly mean temperature per place, one poll per seq across the whole stream; late files update old hours."""
    polls = (
        raw_stream.select(
            "seq", F.col("location_name").alias("location"),
            parse_local_minute(F.col("location_localtime")).alias("localtime"), "current_temp_c",
        )
        .where(F.col("location").isNotNull() & F.col("localtime").isNotNull())
        .dropDuplicates(["seq"])
    )
    hourly = polls.groupBy("location", hour_of(F.col("localtime")).alias("hour")).agg(
        F.count("*").alias("polls"), F.avg("current_temp_c").alias("avg_c")
    )
    q = (
        hourly.writeStream.outputMode("update").foreachBatch(_changelog_writer(out_root))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_to_end(q)


OUTCOME_SCHEMA = T.StructType([T.StructField("outcome", T.StringType()), T.StructField("replies", T.LongType())])


def streaming_quarantine_counts(reply_stream: DataFrame, out_root: str, quarantine_root: str, checkpoint: str) -> None:
    """Running counts of replies per outcome, and the rejected replies with their reason.

    Two queries share the source: a stateful count per outcome (changelog) and an
    exactly-once file sink of the rejected replies.
    """
    outcomes = reply_outcomes(reply_stream)
    counts = outcomes.groupBy("outcome").agg(F.count("*").alias("replies"))
    q1 = (
        counts.writeStream.outputMode("update").foreachBatch(_changelog_writer(out_root))
        .option("checkpointLocation", f"{checkpoint}/counts").trigger(availableNow=True).start()
    )
    rejected = outcomes.where(F.col("reason").isNotNull()).select(
        "seq", "target_id", "q", "requested_at", "status", "body", "error", "reason"
    )
    q2 = (
        rejected.writeStream.format("parquet").option("path", quarantine_root)
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start()
    )
    run_to_end(q1)
    run_to_end(q2)


LATEST_SCHEMA = T.StructType([
    T.StructField("location", T.StringType()), T.StructField("localtime_epoch", T.LongType()),
    T.StructField("localtime", T.StringType()), T.StructField("temp_c", T.DoubleType()),
    T.StructField("condition", T.StringType()), T.StructField("seq", T.LongType()),
])


def streaming_latest_conditions(raw_stream: DataFrame, out_root: str, checkpoint: str) -> None:
    """Each place's latest reported conditions: greatest reply epoch, ties by lowest seq.

    The state per place is one struct kept by the streaming aggregate, so a late file can
    never replace a newer reading.
    """
    rows = raw_stream.where(F.col("location_name").isNotNull() & F.col("location_localtime_epoch").isNotNull())
    best = F.max(F.struct(
        F.col("location_localtime_epoch").alias("localtime_epoch"), (-F.col("seq")).alias("neg_seq"),
        F.col("location_localtime").alias("localtime"), F.col("current_temp_c").alias("temp_c"),
        F.col("current_condition_text").alias("condition"), F.col("seq"),
    )).alias("b")
    latest = rows.groupBy(F.col("location_name").alias("location")).agg(best).select(
        "location", "b.localtime_epoch", "b.localtime", "b.temp_c", "b.condition", "b.seq"
    )
    q = (
        latest.writeStream.outputMode("update").foreachBatch(_changelog_writer(out_root))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    run_to_end(q)
