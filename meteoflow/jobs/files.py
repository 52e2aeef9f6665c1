"""Jobs over the raw zone's file listing (`raw_files`) and the ledger (`processed_ledger`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.operators import files as ops
from meteoflow.sources import tables

_BASE = "regexp_extract(path, '[^/]*$')"
_DATA_FILES = f"(SELECT path, {_BASE} AS name, size_bytes FROM raw_files WHERE ends_with({_BASE}, '.parquet'))"
LEDGER = "(SELECT line_no, regexp_replace(file_path, '\\r+$', '') AS file_path FROM processed_ledger)"


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet data files of the raw zone at any depth."""
    return ops.discover_files(tables.raw_files(spark, folder))


DISCOVER_FILES_SQL = f"SELECT path, name FROM {_DATA_FILES}"


def stray_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-zone files that are not Parquet data files."""
    return ops.stray_files(tables.raw_files(spark, folder))


STRAY_FILES_SQL = f"""
SELECT path, {_BASE} AS name, size_bytes FROM raw_files WHERE NOT ends_with({_BASE}, '.parquet')"""


def unprocessed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet files whose base name the ledger does not record."""
    return ops.unprocessed_files(tables.raw_files(spark, folder), tables.processed_ledger(spark, folder))


UNPROCESSED_FILES_SQL = f"""
SELECT path, name FROM {_DATA_FILES} f
WHERE NOT EXISTS (SELECT 1 FROM {LEDGER} l WHERE l.file_path = f.name)"""


def update_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger as a set after adding the base names of the unprocessed files."""
    files, ledger = tables.raw_files(spark, folder), tables.processed_ledger(spark, folder)
    return ops.update_ledger(ledger, ops.unprocessed_files(files, ledger))


UPDATE_LEDGER_SQL = f"""
SELECT file_path FROM {LEDGER}
UNION
SELECT name FROM ({UNPROCESSED_FILES_SQL})"""


def load_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Per date folder, what the next incremental load will read: files, bytes and rows."""
    return ops.load_backlog(tables.raw_files(spark, folder), tables.processed_ledger(spark, folder),
                            tables.raw_snapshots(spark, folder))


LOAD_BACKLOG_SQL = f"""
WITH p AS (SELECT u.path, f.size_bytes,
                  try_cast(list_filter(string_split(u.path, '/'),
                           lambda s: regexp_full_match(s, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                                     AND try_cast(s AS DATE) IS NOT NULL)[1] AS DATE) AS date
           FROM ({UNPROCESSED_FILES_SQL}) u JOIN raw_files f ON f.path = u.path),
r AS (SELECT source_file, count(*) AS n FROM raw_snapshots GROUP BY source_file)
SELECT date, count(*) AS files, sum(size_bytes) AS bytes, coalesce(sum(r.n), 0) AS rows
FROM p LEFT JOIN r ON r.source_file = p.path GROUP BY date"""


def ledger_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger names written on more than one line."""
    return ops.ledger_repeats(tables.processed_ledger(spark, folder))


LEDGER_REPEATS_SQL = f"""
SELECT file_path, count(*) AS lines, min(line_no) AS first_line, max(line_no) AS last_line
FROM {LEDGER} GROUP BY file_path HAVING count(*) > 1"""


def ledger_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger names that match no Parquet file present."""
    return ops.ledger_orphans(tables.processed_ledger(spark, folder), tables.raw_files(spark, folder))


LEDGER_ORPHANS_SQL = f"""
SELECT file_path, count(*) AS lines FROM {LEDGER} l
WHERE NOT EXISTS (SELECT 1 FROM {_DATA_FILES} f WHERE f.name = l.file_path)
GROUP BY file_path"""


def base_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet base names present in more than one folder."""
    return ops.base_name_collisions(tables.raw_files(spark, folder))


BASE_NAME_COLLISIONS_SQL = f"""
SELECT name, count(*) AS files, list_sort(list(path)) AS paths
FROM {_DATA_FILES} GROUP BY name HAVING count(*) > 1"""


def files_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Per date folder: files, bytes, rows landed and empty files."""
    return ops.files_per_date(tables.raw_files(spark, folder), tables.raw_snapshots(spark, folder))


FILES_PER_DATE_SQL = f"""
WITH f AS (
  SELECT path, size_bytes,
         try_cast(list_filter(string_split(path, '/'),
                  lambda s: regexp_full_match(s, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_cast(s AS DATE) IS NOT NULL)[1]
                  AS DATE) AS date
  FROM {_DATA_FILES}),
r AS (SELECT source_file, count(*) AS n FROM raw_snapshots GROUP BY source_file)
SELECT date, count(*) AS files, sum(size_bytes) AS bytes, coalesce(sum(r.n), 0) AS rows,
       count(*) FILTER (WHERE r.n IS NULL) AS empty_files
FROM f LEFT JOIN r ON r.source_file = f.path
WHERE date IS NOT NULL GROUP BY date"""
