"""Schemas of the reply, the raw zone and the serving table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 39 leaves of a current-conditions reply as (dotted path, Spark type), in reply order.
REPLY_LEAVES: list[tuple[str, str]] = [
    ("location.name", "string"),
    ("location.region", "string"),
    ("location.country", "string"),
    ("location.lat", "double"),
    ("location.lon", "double"),
    ("location.tz_id", "string"),
    ("location.localtime_epoch", "bigint"),
    ("location.localtime", "string"),
    ("current.last_updated_epoch", "bigint"),
    ("current.last_updated", "string"),
    ("current.temp_c", "double"),
    ("current.temp_f", "double"),
    ("current.is_day", "bigint"),
    ("current.condition.text", "string"),
    ("current.condition.icon", "string"),
    ("current.condition.code", "bigint"),
    ("current.wind_mph", "double"),
    ("current.wind_kph", "double"),
    ("current.wind_degree", "bigint"),
    ("current.wind_dir", "string"),
    ("current.pressure_mb", "double"),
    ("current.pressure_in", "double"),
    ("current.precip_mm", "double"),
    ("current.precip_in", "double"),
    ("current.humidity", "bigint"),
    ("current.cloud", "bigint"),
    ("current.feelslike_c", "double"),
    ("current.feelslike_f", "double"),
    ("current.windchill_c", "double"),
    ("current.windchill_f", "double"),
    ("current.heatindex_c", "double"),
    ("current.heatindex_f", "double"),
    ("current.dewpoint_c", "double"),
    ("current.dewpoint_f", "double"),
    ("current.vis_km", "double"),
    ("current.vis_miles", "double"),
    ("current.uv", "double"),
    ("current.gust_mph", "double"),
    ("current.gust_kph", "double"),
]

_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType()}


def flat_name(path: str) -> str:
    """Raw-zone column name of a reply leaf: one '_' per nesting step."""
    return path.replace(".", "_")


LEAF_COLUMNS: list[str] = [flat_name(p) for p, _ in REPLY_LEAVES]

RAW_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(flat_name(p), _TYPES[t]) for p, t in REPLY_LEAVES]
    + [
        T.StructField("date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Columns the raw zone stores in its files; source_file and landed_at come from file metadata.
LANDED_SCHEMA = T.StructType([f for f in RAW_SCHEMA.fields if f.name not in ("source_file", "landed_at")])

SERVING_SCHEMA = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("localtime", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("temperature_f", T.DoubleType()),
        T.StructField("feelslike_c", T.DoubleType()),
        T.StructField("feelslike_f", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)
SERVING_COLUMNS: list[str] = SERVING_SCHEMA.fieldNames()
SERVING_KEY: list[str] = ["localtime", "location"]
HISTORY_SCHEMA = T.StructType([*SERVING_SCHEMA.fields, T.StructField("utc_minute", T.TimestampType())])

# Serving column <- raw-zone column; values are copied, never recomputed.
SERVING_FROM_RAW: dict[str, str] = {
    "location": "location_name",
    "region": "location_region",
    "country": "location_country",
    "lat": "location_lat",
    "lon": "location_lon",
    "localtime": "location_localtime",
    "temperature_c": "current_temp_c",
    "temperature_f": "current_temp_f",
    "feelslike_c": "current_feelslike_c",
    "feelslike_f": "current_feelslike_f",
    "date": "date",
}

# Longest text the serving table accepts in location, region and country.
MAX_TEXT = 50

TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("target_id", T.LongType()),
        T.StructField("q", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

REPLIES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("target_id", T.LongType()),
        T.StructField("q", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("file_path", T.StringType())]
)

RECORDED_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("run_at", T.TimestampType()),
        *[f for f in REPLIES_SCHEMA if f.name in ("q", "status", "body", "error")],
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "poll_targets": TARGETS_SCHEMA,
    "api_responses": REPLIES_SCHEMA,
    "raw_snapshots": RAW_SCHEMA,
    "raw_files": FILES_SCHEMA,
    "processed_ledger": LEDGER_SCHEMA,
    "weather_readings": SERVING_SCHEMA,
    "recorded_replies": RECORDED_SCHEMA,
}
