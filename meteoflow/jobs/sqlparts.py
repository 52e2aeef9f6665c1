"""DuckDB SQL fragments shared by the checking SQL of the jobs."""

from __future__ import annotations

from meteoflow.schemas import REPLY_LEAVES


def local_minute(col: str) -> str:
    """DuckDB expression: text of one valid local minute -> TIMESTAMP, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} ([01]?\\d|2[0-3]):[0-5]\\d') "
        f"THEN try_cast(substr({col}, 1, 10) || ' ' || lpad(split_part(substr({col}, 12), ':', 1), 2, '0') "
        f"|| ':' || split_part(substr({col}, 12), ':', 2) AS TIMESTAMP) END"
    )


def date_of_text(col: str) -> str:
    """DuckDB expression: date of the first ten characters when they form a valid date."""
    return (
        f"CASE WHEN regexp_full_match(substr({col}, 1, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}') "
        f"THEN try_cast(substr({col}, 1, 10) AS DATE) END"
    )


SERVING_ROWS = f"""
  SELECT seq, source_file, location_name AS location, location_region AS region,
         location_country AS country, location_lat AS lat, location_lon AS lon,
         {local_minute('location_localtime')} AS "localtime",
         current_temp_c AS temperature_c, current_temp_f AS temperature_f,
         current_feelslike_c AS feelslike_c, current_feelslike_f AS feelslike_f, date, landed_at, location_localtime_epoch
  FROM raw_snapshots"""

REASONS_LIST = """list_filter([
    CASE WHEN location IS NULL THEN 'null_location' END,
    CASE WHEN "localtime" IS NULL THEN 'null_localtime' END,
    CASE WHEN length(rtrim(location)) > 50 THEN 'location_too_long' END,
    CASE WHEN length(rtrim(region)) > 50 THEN 'region_too_long' END,
    CASE WHEN length(rtrim(country)) > 50 THEN 'country_too_long' END], lambda x: x IS NOT NULL)"""

_ACCEPT = {
    "string": "('VARCHAR', 'NULL')",
    "double": "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')",
    "bigint": "('BIGINT', 'UBIGINT', 'NULL')",
}
_BAD_TYPE = " OR ".join(
    f"coalesce(json_type(j, '$.{p}'), 'NULL') NOT IN {_ACCEPT[t]}" for p, t in REPLY_LEAVES
)

# api_responses with `j` (the body when it is valid JSON) and `reason` (NULL when accepted).
REPLY_OUTCOMES = f"""
  SELECT *, coalesce(reason, 'accepted') AS outcome FROM (
    SELECT *,
      CASE
        WHEN status IS NULL THEN 'transport'
        WHEN body IS NULL OR regexp_full_match(body, '\\s*') THEN 'empty_body'
        WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'not_json_object'
        WHEN coalesce(json_type(j, '$.location'), '') <> 'OBJECT' THEN 'error_message'
        WHEN coalesce(json_type(j, '$.location.localtime'), '') <> 'VARCHAR' THEN 'missing_localtime'
        WHEN {date_of_text("(j ->> '$.location.localtime')")} IS NULL THEN 'bad_localtime'
        WHEN {_BAD_TYPE} THEN 'bad_type'
      END AS reason
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM api_responses))"""


def utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def hourly_grid(readings: str, key: str) -> str:
    """DuckDB query: every hour between a key's first and last reading, with the latest temperature."""
    return f"""
WITH readings AS (SELECT {key}, "localtime", temperature_c FROM {readings}),
span AS (SELECT {key}, date_trunc('hour', min("localtime")) AS h0, date_trunc('hour', max("localtime")) AS h1
         FROM readings GROUP BY {key}),
grid AS (SELECT {key}, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour FROM span),
seen AS (SELECT DISTINCT {key}, date_trunc('hour', "localtime") AS hour FROM readings),
temps AS (SELECT * FROM readings WHERE temperature_c IS NOT NULL),
g AS (SELECT {key}, hour, hour + INTERVAL 1 HOUR AS hour_end FROM grid)
SELECT g.{key}, g.hour, t.temperature_c, s.{key} IS NOT NULL AS observed
FROM g ASOF LEFT JOIN temps t ON g.{key} = t.{key} AND g.hour_end > t."localtime"
LEFT JOIN seen s ON s.{key} = g.{key} AND s.hour = g.hour"""
