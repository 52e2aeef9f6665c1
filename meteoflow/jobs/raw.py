"""Jobs over the raw zone (`raw_snapshots`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.jobs.sqlparts import REASONS_LIST, SERVING_ROWS, local_minute
from meteoflow.operators import observations as obs
from meteoflow.operators import places, raw_reports
from meteoflow.schemas import LEAF_COLUMNS, RAW_SCHEMA
from meteoflow.session import run_folder
from meteoflow.sinks.parquet import read_partitioned, write_partitioned
from meteoflow.sources import tables


def scan_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw row with the fixed raw schema, repeats kept."""
    return tables.raw_snapshots(spark, folder).select(*RAW_SCHEMA.fieldNames())


SCAN_RAW_ZONE_SQL = f"SELECT seq, {', '.join(LEAF_COLUMNS)}, date, source_file, landed_at FROM raw_snapshots"


def project_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The 11 serving columns of every raw row, localtime still text."""
    return obs.project_observations(tables.raw_snapshots(spark, folder))


PROJECT_OBSERVATIONS_SQL = """
SELECT location_name AS location, location_region AS region, location_country AS country,
       location_lat AS lat, location_lon AS lon, location_localtime AS "localtime",
       current_temp_c AS temperature_c, current_temp_f AS temperature_f,
       current_feelslike_c AS feelslike_c, current_feelslike_f AS feelslike_f, date
FROM raw_snapshots"""


def parse_localtime(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw row's local time text and its zone-free timestamp (null unless a valid minute)."""
    return obs.parse_localtime(tables.raw_snapshots(spark, folder))


PARSE_LOCALTIME_SQL = f"""
SELECT seq, source_file, location_localtime AS localtime_text,
       {local_minute('location_localtime')} AS "localtime"
FROM raw_snapshots"""


def snapshot_path(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw row's snapshot file path, built from its date and local time text."""
    return obs.snapshot_paths(tables.raw_snapshots(spark, folder))


SNAPSHOT_PATH_SQL = """
SELECT seq, source_file,
       strftime(date, '%Y-%m-%d') || '/' || replace(replace(location_localtime, ' ', '_'), ':', '-') || '.parquet' AS path
FROM raw_snapshots"""


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the serving table would refuse, with every reason."""
    return obs.check_constraints(tables.raw_snapshots(spark, folder))


CHECK_CONSTRAINTS_SQL = f"""
SELECT seq, source_file, reasons FROM (
  SELECT seq, source_file, {REASONS_LIST} AS reasons FROM ({SERVING_ROWS}))
WHERE len(reasons) > 0"""


def constraint_breaches_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows the serving table would refuse, per local date and rule."""
    return obs.constraint_breaches_daily(tables.raw_snapshots(spark, folder))


CONSTRAINT_BREACHES_DAILY_SQL = f"""
SELECT date, reason, count(*) AS rows, count(DISTINCT source_file) AS files
FROM (SELECT date, source_file, unnest({REASONS_LIST}) AS reason FROM ({SERVING_ROWS}))
GROUP BY date, reason"""


def dedupe_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """One serving row per (localtime, location) from the first-arrived poll, with its seq."""
    return obs.dedupe_snapshots(tables.raw_snapshots(spark, folder))


DEDUPE_SNAPSHOTS_SQL = f"""
SELECT location, region, country, lat, lon, "localtime", temperature_c, temperature_f,
       feelslike_c, feelslike_f, date, seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY "localtime", location ORDER BY seq, landed_at, source_file) AS rn
  FROM ({SERVING_ROWS}) WHERE location IS NOT NULL AND "localtime" IS NOT NULL)
WHERE rn = 1"""


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Serving keys carried by several polls, and whether they disagree."""
    return obs.duplicate_keys(tables.raw_snapshots(spark, folder))


DUPLICATE_KEYS_SQL = f"""
SELECT "localtime", location, count(*) AS polls, min(seq) AS min_seq, max(seq) AS max_seq,
       count(DISTINCT struct_pack(region, country, lat, lon, temperature_c, temperature_f,
                                  feelslike_c, feelslike_f)) > 1 AS conflicting
FROM (SELECT DISTINCT ON ("localtime", location, seq) *
      FROM ({SERVING_ROWS}) WHERE location IS NOT NULL AND "localtime" IS NOT NULL
      ORDER BY "localtime", location, seq, landed_at, source_file)
GROUP BY "localtime", location HAVING count(*) > 1"""


def distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Local dates of the raw zone with row and file counts."""
    return raw_reports.distinct_dates(tables.raw_snapshots(spark, folder))


DISTINCT_DATES_SQL = """
SELECT date, count(*) AS rows, count(DISTINCT source_file) AS files
FROM raw_snapshots WHERE date IS NOT NULL GROUP BY date"""


def first_per_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each local date's first-arrived row and its local time text."""
    return raw_reports.first_per_date(tables.raw_snapshots(spark, folder))


FIRST_PER_DATE_SQL = """
SELECT date, min(seq) AS first_seq,
       arg_min_null(location_localtime, (seq, landed_at, source_file)) AS first_localtime
FROM raw_snapshots WHERE date IS NOT NULL GROUP BY date"""

# The date that `filter_by_date` returns.
FILTER_DATE = "2025-02-10"


def filter_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of one local date."""
    return raw_reports.filter_by_date(tables.raw_snapshots(spark, folder), FILTER_DATE)


FILTER_BY_DATE_SQL = f"""
SELECT seq, source_file, location_name, location_localtime AS localtime_text, current_temp_c AS temp_c
FROM raw_snapshots WHERE date = DATE '{FILTER_DATE}'"""


def approx_distinct_places_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct places per local date."""
    return raw_reports.approx_distinct_places_daily(tables.raw_snapshots(spark, folder))


def day_night_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and local date, day polls against night polls."""
    return raw_reports.day_night_temperature(tables.raw_snapshots(spark, folder))


_POLLS = "(SELECT DISTINCT ON (seq) * FROM raw_snapshots ORDER BY seq, landed_at, source_file)"

DAY_NIGHT_TEMPERATURE_SQL = f"""
SELECT location_name AS location, date,
       count(*) FILTER (WHERE current_is_day = 1) AS day_polls,
       count(*) FILTER (WHERE current_is_day = 0) AS night_polls,
       avg(current_temp_c) FILTER (WHERE current_is_day = 1) AS day_avg_c,
       avg(current_temp_c) FILTER (WHERE current_is_day = 0) AS night_avg_c
FROM {_POLLS} WHERE location_name IS NOT NULL AND date IS NOT NULL
GROUP BY location_name, date"""


def condition_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Polls per place and normalized condition text."""
    return raw_reports.condition_frequency(tables.raw_snapshots(spark, folder))


CONDITION_FREQUENCY_SQL = f"""
SELECT location_name AS location, lower(regexp_replace(current_condition_text, '^\\s+|\\s+$', '', 'g')) AS condition,
       count(*) AS polls
FROM {_POLLS} GROUP BY 1, 2"""


def wind_direction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Polls and mean wind speed per place and wind direction."""
    return raw_reports.wind_direction_counts(tables.raw_snapshots(spark, folder))


WIND_DIRECTION_COUNTS_SQL = f"""
SELECT location_name AS location, current_wind_dir AS wind_dir, count(*) AS polls, avg(current_wind_kph) AS avg_kph
FROM {_POLLS} WHERE location_name IS NOT NULL GROUP BY 1, 2"""


def unit_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, polls whose copied imperial values disagree with conversion."""
    return raw_reports.unit_mismatch(tables.raw_snapshots(spark, folder))


UNIT_MISMATCH_SQL = f"""
SELECT location_name AS location, count(*) AS polls,
       count(*) FILTER (WHERE abs(current_temp_f - (current_temp_c * 1.8 + 32)) > 0.06) AS temp_f_off,
       count(*) FILTER (WHERE abs(current_feelslike_f - (current_feelslike_c * 1.8 + 32)) > 0.06) AS feelslike_f_off,
       count(*) FILTER (WHERE abs(current_wind_mph - current_wind_kph / 1.609344) > 0.06) AS wind_mph_off
FROM {_POLLS} GROUP BY 1"""


def utc_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets between each place's wall clock and UTC."""
    return raw_reports.utc_offsets(tables.raw_snapshots(spark, folder))


_CLOCK_POLLS = f"""
  (SELECT *, {local_minute('location_localtime')} AS lt FROM {_POLLS})
  WHERE location_name IS NOT NULL AND location_localtime_epoch IS NOT NULL AND lt IS NOT NULL"""

UTC_OFFSETS_SQL = f"""
SELECT location_name AS location, location_tz_id AS tz_id,
       CAST((epoch(lt)::BIGINT - (location_localtime_epoch - location_localtime_epoch % 60)) // 60 AS BIGINT)
         AS offset_minutes,
       count(*) AS polls, min(location_localtime_epoch) AS first_epoch, max(location_localtime_epoch) AS last_epoch
FROM {_CLOCK_POLLS} GROUP BY 1, 2, 3"""


def ambiguous_local_times(spark: SparkSession, folder: str) -> DataFrame:
    """Serving keys whose local minute happened twice for one place."""
    return raw_reports.ambiguous_local_times(tables.raw_snapshots(spark, folder))


AMBIGUOUS_LOCAL_TIMES_SQL = f"""
SELECT lt AS "localtime", location_name AS location, count(*) AS polls,
       min(location_localtime_epoch) AS min_epoch, max(location_localtime_epoch) AS max_epoch
FROM {_CLOCK_POLLS} GROUP BY 1, 2
HAVING max(location_localtime_epoch) - min(location_localtime_epoch) >= 3600"""


def stale_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Measurement times reported by several polls of one place."""
    return raw_reports.stale_measurements(tables.raw_snapshots(spark, folder))


STALE_MEASUREMENTS_SQL = f"""
SELECT location_name AS location, current_last_updated_epoch AS last_updated_epoch, count(*) AS polls,
       count(DISTINCT current_temp_c) AS temps, min(location_localtime_epoch) AS first_reply_epoch,
       max(location_localtime_epoch) AS last_reply_epoch
FROM {_POLLS} WHERE location_name IS NOT NULL AND current_last_updated_epoch IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Raw files that landed more than a day after the newest poll they hold."""
    return raw_reports.late_arrivals(tables.raw_snapshots(spark, folder))


LATE_ARRIVALS_SQL = """
SELECT source_file, min(date) AS date, count(*) AS rows, min(late) AS min_lateness_hours,
       max(late) AS max_lateness_hours
FROM (SELECT *, (epoch_us(landed_at) / 1e6 - location_localtime_epoch) / 3600.0 AS late
      FROM raw_snapshots WHERE location_localtime_epoch IS NOT NULL)
GROUP BY source_file HAVING min(late) > 24"""


def same_name_places(spark: SparkSession, folder: str) -> DataFrame:
    """Names resolved to more than one coordinate pair."""
    return places.same_name_places(tables.raw_snapshots(spark, folder))


SAME_NAME_PLACES_SQL = f"""
SELECT location_name AS location, count(DISTINCT (location_lat, location_lon)) AS coordinates,
       count(DISTINCT location_country) AS countries, count(*) AS polls
FROM {_POLLS} WHERE location_name IS NOT NULL AND location_lat IS NOT NULL AND location_lon IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (location_lat, location_lon)) >= 2"""


def place_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names differing only by case, surrounding space or Unicode composition."""
    return places.place_name_variants(tables.raw_snapshots(spark, folder))


def merge_nearby_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places within 2 km of each other, clustered transitively."""
    return places.merge_nearby_places(tables.raw_snapshots(spark, folder))


def write_raw_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Append every raw row into a new date-partitioned location, read it back and account per date."""
    root = run_folder(spark, "write_raw_partitioned") + "/raw"
    raw = tables.raw_snapshots(spark, folder)
    write_partitioned(raw, root, mode="append")
    back = read_partitioned(spark, root, RAW_SCHEMA)
    return back.groupBy("date").agg(F.count("*").alias("rows"), F.count_distinct("seq").alias("polls"))


WRITE_RAW_PARTITIONED_SQL = """
SELECT date, count(*) AS rows, count(DISTINCT seq) AS polls FROM raw_snapshots GROUP BY date"""
