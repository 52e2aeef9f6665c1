"""Loads and sinks: reruns add nothing, late files load, other dates survive, keys stay unique."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meteoflow.plans import load as plans
from meteoflow.schemas import LANDED_SCHEMA, REPLIES_SCHEMA, SERVING_KEY, SERVING_SCHEMA
from meteoflow.sinks import parquet as sinks
from meteoflow.sources import tables
from tests.test_functions import good_body


def reply_rows(spark, specs):
    """Replies made up for the test: (seq, name, local time text, temp_c) or a raw body."""
    rows = []
    for seq, name, lt, temp in specs:
        body = good_body(**{"location.name": name, "location.localtime": lt, "current.temp_c": temp})
        rows.append((seq, 1, "1.0,2.0", dt.datetime(2024, 3, 1, 12, 0), 200, body, None))
    return spark.createDataFrame(rows, REPLIES_SCHEMA)


def keys(df):
    return sorted((r["localtime"], r["location"]) for r in df.select(*SERVING_KEY).collect())


def test_daily_run_loads_once_and_rerun_appends_nothing(spark, scratch):
    replies = reply_rows(spark, [(1, "a", "2024-02-29 23:59", 1.0), (2, "a", "2024-03-01 0:00", 2.0),
                                 (3, "b", "2024-03-01 0:00", 3.0), (4, "a", "2024-03-01 0:00", 9.0)])
    bad = spark.createDataFrame([(5, 1, "q", dt.datetime(2024, 3, 1), None, None, "timeout")], REPLIES_SCHEMA)
    roots = [f"{scratch}/{n}" for n in ("serving", "raw", "ledger", "quarantine")]
    first = plans.daily_weather_run(replies.unionByName(bad), *roots)
    assert sorted((r["location"], r["temperature_c"]) for r in first.collect()) == [("a", 1.0), ("a", 2.0), ("b", 3.0)]
    raw = sinks.read_partitioned(spark, roots[1], LANDED_SCHEMA)
    assert sorted(r["date"] for r in raw.select("date").distinct().collect()) == [dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    again = plans.daily_weather_run(replies.unionByName(bad), *roots)
    assert again.count() == 0
    assert raw.count() == 4
    assert sinks.read_serving(spark, roots[0]).count() == 3


def test_backfill_replaces_only_its_range(spark, scratch, data_dir):
    folder = f"{data_dir}/sf0.001"
    root = f"{scratch}/serving"
    stored = tables.weather_readings(spark, folder)
    sinks.write_partitioned(stored, root)
    # One stored row in the range on a date that the raw zone does not hold; it must go.
    ghost = spark.createDataFrame(
        [("ghost", None, None, None, None, dt.datetime(2025, 1, 20, 3, 0), 1.0, None, None, None, dt.date(2025, 1, 20))],
        SERVING_SCHEMA,
    )
    raw = tables.raw_snapshots(spark, folder).where(F.col("date") != F.lit("2025-01-20").cast("date"))
    sinks.append_serving(ghost, root)
    plans.backfill_date_range(raw, root, "2025-01-01", "2025-01-31")
    after = sinks.read_serving(spark, root)
    outside = F.col("date").between(F.lit("2025-01-01").cast("date"), F.lit("2025-01-31").cast("date"))
    assert keys(after.where(~outside)) == keys(stored.where(~outside))
    assert after.where(F.col("location") == "ghost").count() == 0
    assert after.groupBy(*SERVING_KEY).count().where("count > 1").count() == 0


def test_overwrite_insert_and_ensure(spark, scratch, data_dir):
    folder = f"{data_dir}/sf0.001"
    stored = tables.weather_readings(spark, folder)
    root = f"{scratch}/serving"
    sinks.ensure_serving_table(spark, root)
    assert sinks.read_serving(spark, root).count() == 0
    sinks.insert_by_name(stored.select(*reversed(stored.columns)), root)
    sinks.ensure_serving_table(spark, root)
    assert sinks.read_serving(spark, root).count() == stored.count()
    day = F.col("date") == F.lit("2025-01-15").cast("date")
    frame = stored.where(day).withColumn("temperature_c", F.col("temperature_c") + 100.0)
    sinks.overwrite_date_partitions(frame, root)
    sinks.overwrite_date_partitions(frame, root)
    after = sinks.read_serving(spark, root)
    assert after.count() == stored.count()
    assert sorted(r[0] for r in after.where(day).select("temperature_c").collect() if r[0] is not None) == sorted(
        r[0] + 100.0 for r in stored.where(day).select("temperature_c").collect() if r[0] is not None)
    null_key = spark.createDataFrame([tuple([None] * 11)], SERVING_SCHEMA)
    with pytest.raises(Exception, match="null key part"):
        sinks.insert_by_name(null_key, f"{scratch}/other")
