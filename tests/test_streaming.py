"""Streaming queries equal their batch result for any split of the input into files and batches."""

import os
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from meteoflow.operators import observations as obs
from meteoflow.operators import replies as reply_ops
from meteoflow.functions.timefmt import hour_of, parse_local_minute
from meteoflow.schemas import SERVING_COLUMNS
from meteoflow.sinks import parquet as sinks
from meteoflow.sources import tables
from meteoflow.streaming import queries as sq
from tests.support import diff_rows, spark_rows


def split_into_files(df, folder, table, order, pieces):
    """Write `df` as `pieces` files named `<table>-<i>.parquet` in `order`, one landing after another."""
    ranked = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(*order)))
    for i in range(1, pieces + 1):
        part = ranked.where(F.col("_piece") == i).drop("_piece")
        out = f"{folder}/staging-{table}-{i}"
        part.coalesce(1).write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        os.rename(f"{out}/{name}", f"{folder}/{table}-{i:03d}.parquet")


def test_stream_to_serving_equals_batch_and_survives_restart(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    raw = tables.raw_snapshots(spark, folder)
    src = f"{scratch}/src"
    os.makedirs(src)
    split_into_files(raw, src, "raw_snapshots", ["landed_at", "seq"], 4)
    serving = f"{scratch}/serving"
    sinks.write_partitioned(tables.weather_readings(spark, folder), serving)
    for _ in range(2):  # the second start resumes from the checkpoint and adds nothing
        stream = sq.table_stream(spark, src, "raw_snapshots", max_files=1)
        sq.stream_raw_to_serving(stream, serving, f"{scratch}/ck", f"{scratch}/q")
    got = spark_rows(sinks.read_serving(spark, serving))
    valid, _ = obs.split_constraints(obs.serving_rows(raw))
    firsts = obs.first_per_key(valid, order=["landed_at", "seq", "source_file"], keep_order_cols=False)
    stored = tables.weather_readings(spark, folder)
    want = stored.unionByName(obs.new_keys_only(firsts.select(*SERVING_COLUMNS), stored))
    assert diff_rows(got, spark_rows(want)) is None


def test_running_reports_equal_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    src = f"{scratch}/src"
    os.makedirs(src)
    split_into_files(tables.raw_snapshots(spark, folder), src, "raw_snapshots", ["landed_at", "seq"], 3)
    split_into_files(tables.api_responses(spark, folder), src, "api_responses", ["seq"], 3)

    sq.streaming_latest_conditions(sq.table_stream(spark, src, "raw_snapshots", 1), f"{scratch}/l", f"{scratch}/lck")
    latest = sq.latest_per_key(spark, f"{scratch}/l", ["location"], sq.LATEST_SCHEMA)
    raw = tables.raw_snapshots(spark, folder).where("location_name is not null and location_localtime_epoch is not null")
    best = raw.groupBy(F.col("location_name").alias("location")).agg(F.max(F.struct(
        "location_localtime_epoch", (-F.col("seq")).alias("n"), "location_localtime", "current_temp_c",
        "current_condition_text", "seq")).alias("b")).select("location", "b.location_localtime_epoch",
                                                            "b.location_localtime", "b.current_temp_c",
                                                            "b.current_condition_text", "b.seq")
    assert diff_rows(spark_rows(latest), spark_rows(best)) is None

    sq.streaming_quarantine_counts(sq.table_stream(spark, src, "api_responses", 1), f"{scratch}/c", f"{scratch}/cq",
                                   f"{scratch}/cck")
    counts = sq.latest_per_key(spark, f"{scratch}/c", ["outcome"], sq.OUTCOME_SCHEMA)
    batch = reply_ops.reply_outcomes(tables.api_responses(spark, folder)).groupBy("outcome").agg(
        F.count("*").alias("replies"))
    assert diff_rows(spark_rows(counts), spark_rows(batch)) is None
    rejected = spark.read.parquet(f"{scratch}/cq")
    assert rejected.count() == tables.api_responses(spark, folder).count() - dict(
        (r["outcome"], r["replies"]) for r in counts.collect()).get("accepted", 0)

    sq.streaming_hourly_means(sq.table_stream(spark, src, "raw_snapshots", 1), f"{scratch}/h", f"{scratch}/hck")
    hourly = sq.latest_per_key(spark, f"{scratch}/h", ["location", "hour"], sq.HOURLY_SCHEMA)
    polls = (
        tables.raw_snapshots(spark, folder)
        .select("seq", F.col("location_name").alias("location"),
                parse_local_minute(F.col("location_localtime")).alias("lt"), "current_temp_c")
        .where("location is not null and lt is not null")
        .dropDuplicates(["seq"])
    )
    batch_hourly = polls.groupBy("location", hour_of(F.col("lt")).alias("hour")).agg(
        F.count("*").alias("polls"), F.avg("current_temp_c").alias("avg_c"))
    assert diff_rows(spark_rows(hourly), spark_rows(batch_hourly)) is None


def test_landed_zone_streams_into_serving_in_waves(spark, scratch):
    from meteoflow.plans import load as plans
    from tests.test_loads import reply_rows

    raw_root, serving = f"{scratch}/raw", f"{scratch}/serving"
    first = reply_rows(spark, [(1, "a", "2024-03-01 10:00", 1.0), (2, "b", "2024-03-01 10:00", 2.0),
                               (3, "a", "2024-03-01 10:00", 3.0)])
    late = reply_rows(spark, [(4, "a", "2024-02-01 08:00", 4.0), (5, "b", "2024-03-01 10:00", 9.0)])
    for wave in (first, late):
        plans.land_raw_responses(wave, raw_root, f"{scratch}/q")
        sq.stream_raw_to_serving(sq.raw_zone_stream(spark, raw_root, max_files=1), serving, f"{scratch}/ck",
                                 f"{scratch}/sq")
    got = sorted((r["location"], r["localtime"].isoformat(), r["temperature_c"])
                 for r in sinks.read_serving(spark, serving).collect())
    assert got == [("a", "2024-02-01T08:00:00", 4.0), ("a", "2024-03-01T10:00:00", 1.0),
                   ("b", "2024-03-01T10:00:00", 2.0)]


def test_streams_read_old_files_and_directory_tables(spark, tmp_path):
    """A table kept as a directory is read whole, also a part file far older than the newest."""
    table = tmp_path / "poll_targets.parquet"
    rows = spark.createDataFrame([(i, "1,2") for i in range(4)], "target_id long, q string").repartition(2)
    rows.write.parquet(str(table))
    old = sorted(table.glob("part-*.parquet"))[0]
    os.utime(old, (time.time() - 40 * 86400,) * 2)
    stream = sq.table_stream(spark, str(tmp_path), "poll_targets").select("target_id")
    query = stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True)
    sq.run_to_end(query.start(str(tmp_path / "out")))
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
