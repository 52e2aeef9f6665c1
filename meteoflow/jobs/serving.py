"""Jobs over the serving table (`weather_readings`), some against the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.jobs.sqlparts import REASONS_LIST, SERVING_ROWS, hourly_grid
from meteoflow.operators import observations as obs
from meteoflow.operators import serving_reports as rep
from meteoflow.operators.forecast import forecast_next_hour
from meteoflow.operators.places import neighbour_temperatures
from meteoflow.sources import tables

_COLS = ('location, region, country, lat, lon, "localtime", temperature_c, temperature_f, feelslike_c, '
         'feelslike_f, date')


def new_keys_only(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose (localtime, location) is not stored yet."""
    batch = obs.keyed_rows(tables.raw_snapshots(spark, folder)).select("seq", "source_file", "location", "localtime")
    return obs.new_keys_only(batch, tables.weather_readings(spark, folder))


NEW_KEYS_ONLY_SQL = f"""
SELECT seq, source_file, location, "localtime" FROM ({SERVING_ROWS}) b
WHERE location IS NOT NULL AND "localtime" IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM weather_readings w WHERE w.location = b.location AND w."localtime" = b."localtime")"""


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw keys already stored, and whether raw values differ from the stored ones."""
    return obs.key_conflicts(tables.raw_snapshots(spark, folder), tables.weather_readings(spark, folder))


KEY_CONFLICTS_SQL = f"""
SELECT b."localtime", b.location, count(DISTINCT b.seq) AS batch_polls,
       bool_or(b.temperature_c IS DISTINCT FROM w.temperature_c OR b.temperature_f IS DISTINCT FROM w.temperature_f
               OR b.feelslike_c IS DISTINCT FROM w.feelslike_c OR b.feelslike_f IS DISTINCT FROM w.feelslike_f)
         AS differing
FROM ({SERVING_ROWS}) b JOIN weather_readings w ON w.location = b.location AND w."localtime" = b."localtime"
GROUP BY 1, 2"""


def reconcile_raw_serving(spark: SparkSession, folder: str) -> DataFrame:
    """Per local date, loadable raw keys against stored keys."""
    raw = tables.raw_snapshots(spark, folder)
    valid, _ = obs.split_constraints(obs.serving_rows(raw))
    return rep.reconcile_raw_serving(valid, tables.weather_readings(spark, folder))


RECONCILE_RAW_SERVING_SQL = f"""
WITH r AS (SELECT DISTINCT "localtime", location FROM ({SERVING_ROWS}) WHERE len({REASONS_LIST}) = 0),
s AS (SELECT DISTINCT "localtime", location FROM weather_readings),
k AS (SELECT coalesce(r."localtime", s."localtime") AS lt, r.location IS NOT NULL AS in_raw,
             s.location IS NOT NULL AS in_stored
      FROM r FULL OUTER JOIN s ON r."localtime" = s."localtime" AND r.location = s.location)
SELECT CAST(lt AS DATE) AS date, count(*) FILTER (WHERE in_raw) AS raw_keys,
       count(*) FILTER (WHERE in_stored) AS stored_keys,
       count(*) FILTER (WHERE in_raw AND NOT in_stored) AS raw_only,
       count(*) FILTER (WHERE in_stored AND NOT in_raw) AS stored_only
FROM k GROUP BY 1"""


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 serving rows in key order."""
    return rep.preview_rows(tables.weather_readings(spark, folder), 20)


PREVIEW_ROWS_SQL = f'SELECT {_COLS} FROM weather_readings ORDER BY "localtime", location LIMIT 20'


def latest_reading_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's most recent stored reading."""
    return rep.latest_reading_per_location(tables.weather_readings(spark, folder))


LATEST_READING_PER_LOCATION_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY "localtime" DESC) AS rn FROM weather_readings)
WHERE rn = 1"""


def daily_temperature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and local date: readings, min, max and means."""
    return rep.daily_temperature_summary(tables.weather_readings(spark, folder))


DAILY_TEMPERATURE_SUMMARY_SQL = """
SELECT location, date, count(*) AS readings, min(temperature_c) AS min_c, max(temperature_c) AS max_c,
       avg(temperature_c) AS avg_c, avg(feelslike_c) AS avg_feelslike_c
FROM weather_readings GROUP BY location, date"""


def hourly_temperature_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and wall-clock hour: readings, mean, min and max."""
    return rep.hourly_temperature_rollup(tables.weather_readings(spark, folder))


HOURLY_TEMPERATURE_ROLLUP_SQL = """
SELECT location, date_trunc('hour', "localtime") AS hour, count(*) AS readings, avg(temperature_c) AS avg_c,
       min(temperature_c) AS min_c, max(temperature_c) AS max_c
FROM weather_readings GROUP BY 1, 2"""


def rolling_24h_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its place's mean over the preceding 24 hours."""
    return rep.rolling_24h_mean(tables.weather_readings(spark, folder))


ROLLING_24H_MEAN_SQL = """
SELECT a.location, a."localtime", a.temperature_c, avg(b.temperature_c) AS mean_24h, count(*) AS readings_24h
FROM weather_readings a JOIN weather_readings b
  ON b.location = a.location AND b."localtime" > a."localtime" - INTERVAL 24 HOUR AND b."localtime" <= a."localtime"
GROUP BY a.location, a."localtime", a.temperature_c"""


def monthly_country_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and month: hottest and coldest readings with place and time."""
    return rep.monthly_country_extremes(tables.weather_readings(spark, folder))


MONTHLY_COUNTRY_EXTREMES_SQL = """
WITH r AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM weather_readings
           WHERE country IS NOT NULL AND temperature_c IS NOT NULL),
hi AS (SELECT country, month, temperature_c AS max_c, location AS max_location, "localtime" AS max_localtime,
              row_number() OVER (PARTITION BY country, month ORDER BY temperature_c DESC, location, "localtime") AS rn
       FROM r),
lo AS (SELECT country, month, temperature_c AS min_c, location AS min_location, "localtime" AS min_localtime,
              row_number() OVER (PARTITION BY country, month ORDER BY temperature_c, location, "localtime") AS rn
       FROM r)
SELECT hi.country, hi.month, max_c, max_location, max_localtime, min_c, min_location, min_localtime
FROM hi JOIN lo ON hi.country = lo.country AND hi.month IS NOT DISTINCT FROM lo.month
WHERE hi.rn = 1 AND lo.rn = 1"""


def top_hottest_places(spark: SparkSession, folder: str) -> DataFrame:
    """Per local date, the ten places with the highest daily maximum."""
    return rep.top_hottest_places(tables.weather_readings(spark, folder), 10)


TOP_HOTTEST_PLACES_SQL = """
SELECT date, CAST(rank AS INTEGER) AS rank, location, max_c FROM (
  SELECT date, location, max_c, row_number() OVER (PARTITION BY date ORDER BY max_c DESC, location) AS rank
  FROM (SELECT date, location, max(temperature_c) AS max_c FROM weather_readings
        WHERE temperature_c IS NOT NULL GROUP BY date, location))
WHERE rank <= 10"""


def feelslike_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per country and local date, felt minus measured temperature."""
    return rep.feelslike_gap(tables.weather_readings(spark, folder))


FEELSLIKE_GAP_SQL = """
SELECT country, date, count(*) AS readings, avg(feelslike_c - temperature_c) AS avg_gap_c,
       max(feelslike_c - temperature_c) AS max_gap_c, min(feelslike_c - temperature_c) AS min_gap_c
FROM weather_readings WHERE feelslike_c IS NOT NULL AND temperature_c IS NOT NULL GROUP BY country, date"""


def temperature_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Heat waves and cold spells of each place."""
    return rep.temperature_spells(tables.weather_readings(spark, folder))


TEMPERATURE_SPELLS_SQL = """
WITH days AS (SELECT location, date, max(temperature_c) AS high, min(temperature_c) AS low FROM weather_readings
              WHERE date IS NOT NULL AND temperature_c IS NOT NULL GROUP BY ALL),
sorted AS (SELECT location, count(*) AS n, list_sort(list(high)) AS highs, list_sort(list(low)) AS lows FROM days GROUP BY location),
extreme AS (
  SELECT location, date, 'hot' AS kind, high AS peak FROM days JOIN sorted USING (location) WHERE high > highs[(9 * n + 9) // 10]
  UNION ALL SELECT location, date, 'cold', low FROM days JOIN sorted USING (location) WHERE low < lows[(n + 9) // 10]),
numbered AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY location, kind ORDER BY date) AS INTEGER) AS spell FROM extreme)
SELECT location, kind, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
       CASE kind WHEN 'hot' THEN max(peak) ELSE min(peak) END AS peak_c
FROM numbered GROUP BY location, kind, spell HAVING count(*) >= 3"""


def serving_table_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of each declared rule of the serving table."""
    return rep.serving_table_audit(tables.weather_readings(spark, folder))


SERVING_TABLE_AUDIT_SQL = """
SELECT 'duplicate_key' AS rule, count(*) - count(DISTINCT ("localtime", location)) AS breaches FROM weather_readings
UNION ALL SELECT 'null_key', count(*) FILTER (WHERE location IS NULL OR "localtime" IS NULL) FROM weather_readings
UNION ALL SELECT 'long_text', count(*) FILTER (WHERE length(rtrim(location)) > 50 OR length(rtrim(region)) > 50
                                              OR length(rtrim(country)) > 50) FROM weather_readings
UNION ALL SELECT 'date_mismatch', count(*) FILTER (WHERE date IS NULL OR date <> CAST("localtime" AS DATE))
          FROM weather_readings
UNION ALL SELECT 'fahrenheit_off', count(*) FILTER (WHERE abs(temperature_f - (temperature_c * 1.8 + 32)) > 0.06)
          FROM weather_readings"""


def poll_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than six hours between consecutive readings of a place."""
    return rep.poll_gaps(tables.weather_readings(spark, folder), 6.0)


POLL_GAPS_SQL = """
SELECT location, prev AS gap_start, "localtime" AS gap_end,
       (epoch_us("localtime") - epoch_us(prev)) / 3600000000.0 AS gap_hours
FROM (SELECT location, "localtime", lag("localtime") OVER (PARTITION BY location ORDER BY "localtime") AS prev
      FROM weather_readings)
WHERE prev IS NOT NULL AND (epoch_us("localtime") - epoch_us(prev)) / 3600000000.0 > 6"""


def hourly_grid_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's complete hourly grid with the last temperature carried forward."""
    return rep.hourly_grid_fill(tables.weather_readings(spark, folder))


HOURLY_GRID_FILL_SQL = hourly_grid("weather_readings", "location")


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far from their place's usual temperature for that hour of day."""
    return rep.temperature_anomalies(tables.weather_readings(spark, folder))


TEMPERATURE_ANOMALIES_SQL = """
WITH r AS (SELECT *, hour("localtime") AS hod FROM weather_readings WHERE temperature_c IS NOT NULL),
s AS (SELECT location, hod, count(*) AS n, avg(temperature_c) AS mu, stddev_pop(temperature_c) AS sd
      FROM r GROUP BY location, hod HAVING count(*) >= 10 AND stddev_pop(temperature_c) > 0)
SELECT location, "localtime", temperature_c, z FROM (
  SELECT r.location, r."localtime", r.temperature_c, (r.temperature_c - s.mu) / s.sd AS z
  FROM r JOIN s ON r.location = s.location AND r.hod = s.hod)
WHERE abs(z) > 3"""


def neighbour_temperature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's daily mean temperature beside that of the places within 50 km."""
    return neighbour_temperatures(tables.weather_readings(spark, folder))


NEIGHBOUR_TEMPERATURE_CHECK_SQL = """
WITH d AS (SELECT location, lat, lon, date, avg(temperature_c) AS avg_c FROM weather_readings
           WHERE lat IS NOT NULL AND lon IS NOT NULL AND date IS NOT NULL AND temperature_c IS NOT NULL
           GROUP BY location, lat, lon, date)
SELECT a.location, a.lat, a.lon, a.date, a.avg_c, count(b.avg_c) AS neighbours, avg(b.avg_c) AS neighbour_avg_c
FROM d a LEFT JOIN d b ON a.date = b.date AND (a.location <> b.location OR a.lat <> b.lat OR a.lon <> b.lon)
  AND 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(b.lat - a.lat) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 50
GROUP BY a.location, a.lat, a.lon, a.date, a.avg_c"""


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per country, approximate 10th, 50th and 90th temperature percentiles."""
    return rep.approx_temperature_quantiles(tables.weather_readings(spark, folder))


def forecast_next_hour_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Per place, the temperature forecast for the hour after its latest reading."""
    return forecast_next_hour(tables.weather_readings(spark, folder))
