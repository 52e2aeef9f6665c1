"""Read the pipeline's tables from a folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its fixed schema; a column that the files lack is an error and not a column of nulls."""
    schema, path = TABLE_SCHEMAS[name], table_path(folder, name)
    if missing := set(schema.fieldNames()) - set(spark.read.parquet(path).columns):
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


def poll_targets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "poll_targets")


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "api_responses")


def raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_snapshots")


def raw_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_files")


def processed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "processed_ledger")


def weather_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_readings")


def recorded_replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "recorded_replies")
