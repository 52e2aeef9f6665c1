"""The raw zone's file listing and the processed-files ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.names import base_name, date_folder, is_parquet_name, ledger_name


def discover_files(files: DataFrame) -> DataFrame:
    """path, name of every Parquet data file, at any depth; stray and temporary files are skipped."""
    named = files.select("path", base_name(F.col("path")).alias("name"))
    return named.where(is_parquet_name(F.col("name")))


def stray_files(files: DataFrame) -> DataFrame:
    """path, name, size_bytes of files that are not Parquet data files."""
    named = files.select("path", base_name(F.col("path")).alias("name"), "size_bytes")
    return named.where(~is_parquet_name(F.col("name")))


def ledger_names(ledger: DataFrame) -> DataFrame:
    """Ledger lines as clean names: file_path without trailing carriage returns, line_no kept."""
    return ledger.select("line_no", ledger_name(F.col("file_path")).alias("file_path"))


def ledger_set(ledger: DataFrame) -> DataFrame:
    """The distinct names a ledger records."""
    return ledger_names(ledger).select("file_path").distinct()


def unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Parquet files whose base name the ledger does not record; one name covers every folder."""
    names = ledger_set(ledger).withColumnRenamed("file_path", "name")
    return discover_files(files).join(names, "name", "left_anti").select("path", "name")


def update_ledger(ledger: DataFrame, handled_names: DataFrame) -> DataFrame:
    """The ledger as a set after adding `handled_names` (a `name` column); idempotent."""
    added = handled_names.select(F.col("name").alias("file_path"))
    return ledger_set(ledger).unionByName(added).distinct()


def load_backlog(files: DataFrame, ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Per date folder: files the next load will read (not in the ledger), their bytes and rows."""
    pending = unprocessed_files(files, ledger).join(files.select("path", "size_bytes"), "path")
    pending = pending.withColumn("date", date_folder(F.col("path")))
    rows_per_file = raw.groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("rows"))
    return pending.join(rows_per_file, "path", "left").groupBy("date").agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
    )


def ledger_repeats(ledger: DataFrame) -> DataFrame:
    """Names written on two or more lines, with their line count and first and last line."""
    return (
        ledger_names(ledger)
        .groupBy("file_path")
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
        .where(F.col("lines") > 1)
    )


def ledger_orphans(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Ledger names that match no Parquet file present, with their line count."""
    present = discover_files(files).select(F.col("name").alias("file_path")).distinct()
    counts = ledger_names(ledger).groupBy("file_path").agg(F.count("*").alias("lines"))
    return counts.join(present, "file_path", "left_anti")


def base_name_collisions(files: DataFrame) -> DataFrame:
    """Parquet base names present in two or more folders, with the sorted list of paths.

    A base name occurs once per writer folder at most a few times, so the path list per
    name stays small.
    """
    return (
        discover_files(files)
        .groupBy("name")
        .agg(F.count("*").alias("files"), F.array_sort(F.collect_list("path")).alias("paths"))
        .where(F.col("files") > 1)
    )


def files_per_date(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Per date folder: data files, bytes, rows landed from them and files without rows."""
    data = (
        files.where(is_parquet_name(base_name(F.col("path"))))
        .select("path", "size_bytes", date_folder(F.col("path")).alias("date"))
        .where(F.col("date").isNotNull())
    )
    rows_per_file = raw.groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("rows"))
    joined = data.join(rows_per_file, "path", "left")
    return joined.groupBy("date").agg(
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.count_if(F.col("rows").isNull()).alias("empty_files"),
    )
