"""Streaming jobs: the given tables read as file streams, run to the end of the available files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.jobs.loads import _COLS, stage_serving_table
from meteoflow.jobs.sqlparts import REASONS_LIST, REPLY_OUTCOMES, SERVING_ROWS, local_minute
from meteoflow.session import run_folder
from meteoflow.sinks.parquet import read_serving
from meteoflow.streaming import queries as sq


def stream_raw_to_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw zone into a copy of the serving table; return the final table."""
    run = run_folder(spark, "stream_raw_to_serving")
    stage_serving_table(spark, folder, f"{run}/serving")
    stream = sq.table_stream(spark, folder, "raw_snapshots")
    sq.stream_raw_to_serving(stream, f"{run}/serving", f"{run}/checkpoint", f"{run}/quarantine")
    return read_serving(spark, f"{run}/serving")


STREAM_RAW_TO_SERVING_SQL = f"""
SELECT {_COLS} FROM weather_readings
UNION ALL
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY "localtime", location ORDER BY landed_at, seq, source_file) AS rn
  FROM ({SERVING_ROWS}) WHERE len({REASONS_LIST}) = 0) f
WHERE rn = 1
  AND NOT EXISTS (SELECT 1 FROM weather_readings w WHERE w."localtime" = f."localtime" AND w.location = f.location)"""


def streaming_hourly_means(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean temperature per place, maintained from the raw zone read as a stream."""
    run = run_folder(spark, "streaming_hourly_means")
    sq.streaming_hourly_means(sq.table_stream(spark, folder, "raw_snapshots"), f"{run}/out", f"{run}/checkpoint")
    return sq.latest_per_key(spark, f"{run}/out", ["location", "hour"], sq.HOURLY_SCHEMA)


STREAMING_HOURLY_MEANS_SQL = f"""
SELECT location_name AS location, date_trunc('hour', lt) AS hour, count(*) AS polls, avg(current_temp_c) AS avg_c
FROM (SELECT *, {local_minute('location_localtime')} AS lt FROM (SELECT DISTINCT ON (seq) * FROM raw_snapshots))
WHERE location_name IS NOT NULL AND lt IS NOT NULL GROUP BY 1, 2"""


def streaming_quarantine_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of replies per outcome from the reply log read as a stream."""
    run = run_folder(spark, "streaming_quarantine_counts")
    sq.streaming_quarantine_counts(
        sq.table_stream(spark, folder, "api_responses"), f"{run}/out", f"{run}/quarantine", f"{run}/checkpoint"
    )
    return sq.latest_per_key(spark, f"{run}/out", ["outcome"], sq.OUTCOME_SCHEMA)


STREAMING_QUARANTINE_COUNTS_SQL = f"SELECT outcome, count(*) AS replies FROM ({REPLY_OUTCOMES}) GROUP BY outcome"


def streaming_latest_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's latest reported conditions, maintained from the raw zone read as a stream."""
    run = run_folder(spark, "streaming_latest_conditions")
    sq.streaming_latest_conditions(sq.table_stream(spark, folder, "raw_snapshots"), f"{run}/out",
                                   f"{run}/checkpoint")
    return sq.latest_per_key(spark, f"{run}/out", ["location"], sq.LATEST_SCHEMA)


STREAMING_LATEST_CONDITIONS_SQL = """
SELECT location_name AS location, location_localtime_epoch AS localtime_epoch, location_localtime AS "localtime",
       current_temp_c AS temp_c, current_condition_text AS condition, seq
FROM (SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY location_localtime_epoch DESC, seq) AS rn
      FROM raw_snapshots WHERE location_name IS NOT NULL AND location_localtime_epoch IS NOT NULL)
WHERE rn = 1"""
