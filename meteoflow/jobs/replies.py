"""Jobs over the reply log (`api_responses`) and the polling targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoflow.jobs.sqlparts import REPLY_OUTCOMES, date_of_text, hourly_grid, local_minute, utc_day
from meteoflow.operators import replies as ops
from meteoflow.operators import reply_reports as rep
from meteoflow.operators.serving_reports import hourly_grid_fill
from meteoflow.plans import all_fields
from meteoflow.plans.load import land_raw_responses as land
from meteoflow.schemas import LANDED_SCHEMA, REPLIES_SCHEMA, REPLY_LEAVES, flat_name
from meteoflow.session import run_folder
from meteoflow.sinks.parquet import read_partitioned
from meteoflow.sources import fetch, tables

_ACCEPTED = f"(SELECT * FROM ({REPLY_OUTCOMES}) WHERE reason IS NULL)"
_SQL_TYPES = {"string": "VARCHAR", "double": "DOUBLE", "bigint": "BIGINT"}
# The widest type of a leaf's values, from the JSON type `l.type` of each.
_WIDEST = """CASE WHEN bool_and(l.type IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(l.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(l.type = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(l.type = 'ARRAY') THEN 'array' ELSE 'string' END"""
_LEAVES_SQL = ", ".join(
    f"CAST(j ->> '$.{p}' AS {_SQL_TYPES[t]}) AS {flat_name(p)}" for p, t in REPLY_LEAVES
)


def split_bad_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Every reply, accepted or not, with exactly one reason when rejected."""
    return ops.split_bad_responses(tables.api_responses(spark, folder))


SPLIT_BAD_RESPONSES_SQL = f"SELECT seq, reason IS NULL AS accepted, reason FROM ({REPLY_OUTCOMES})"


def normalize_json(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted replies decoded with the fixed schema: seq and the 39 leaves under dotted names."""
    return ops.normalize_json(tables.api_responses(spark, folder))


_DOTTED_LEAVES_SQL = ", ".join(
    f"CAST(j ->> '$.{p}' AS {_SQL_TYPES[t]}) AS \"{p}\"" for p, t in REPLY_LEAVES
)
NORMALIZE_JSON_SQL = f"SELECT seq, {_DOTTED_LEAVES_SQL} FROM {_ACCEPTED}"


def sanitize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded accepted replies with every '.' in a column name turned into '_'."""
    return ops.sanitize_columns(ops.normalize_json(tables.api_responses(spark, folder)))


SANITIZE_COLUMNS_SQL = f"SELECT seq, {_LEAVES_SQL} FROM {_ACCEPTED}"


def derive_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each object reply's local date, derived leniently from its local time text."""
    return ops.derive_date(tables.api_responses(spark, folder))


DERIVE_DATE_SQL = """
SELECT seq, t AS localtime_text,
       CASE WHEN regexp_full_match(t, '\\d{4}-\\d{2}-\\d{2}( ([01]?\\d|2[0-3]):[0-5]\\d(:[0-5]\\d)?)?')
            THEN try_cast(substr(t, 1, 10) AS DATE) END AS date
FROM (SELECT seq, body ->> '$.location.localtime' AS t FROM api_responses
      WHERE json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.location.localtime') = 'VARCHAR')"""


def land_raw_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Land accepted replies as typed raw rows by local date in a new raw zone; read them back."""
    run = run_folder(spark, "land_raw_responses")
    land(tables.api_responses(spark, folder), f"{run}/raw", f"{run}/quarantine")
    return read_partitioned(spark, f"{run}/raw", LANDED_SCHEMA).select(*LANDED_SCHEMA.fieldNames())


LAND_RAW_RESPONSES_SQL = f"""
SELECT seq, {_LEAVES_SQL}, {date_of_text("(j ->> '$.location.localtime')")} AS date FROM {_ACCEPTED}"""


def land_all_reply_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Land accepted replies with every field they hold, also those outside the reply schema; return the landed values."""
    run = run_folder(spark, "land_all_reply_fields")
    all_fields.land_all_fields(tables.api_responses(spark, folder), f"{run}/raw", f"{run}/quarantine")
    return all_fields.field_values(*all_fields.read_all_fields(spark, f"{run}/raw"))


_DECLARED = ", ".join(f"('{p}', '{t}')" for p, t in REPLY_LEAVES)
LAND_ALL_REPLY_FIELDS_SQL = f"""
WITH t AS (SELECT a.seq, jt.id, jt.parent, jt.type, jt.fullkey, jt.value FROM {_ACCEPTED} a, json_tree(a.j) AS jt),
leaves AS (
  SELECT c.seq, substr(c.fullkey, 3) AS path, c.type, c.value FROM t c JOIN t p ON p.seq = c.seq AND p.id = c.parent
  WHERE p.type = 'OBJECT' AND c.type NOT IN ('OBJECT', 'NULL')),
types AS (SELECT path, coalesce(any_value(d.type), {_WIDEST}) AS kind
          FROM leaves l LEFT JOIN (VALUES {_DECLARED}) d(path, type) USING (path) GROUP BY path)
SELECT seq, path, kind AS type, CASE WHEN kind IN ('bigint', 'double') THEN CAST(value AS DOUBLE) END AS number,
       CASE WHEN kind NOT IN ('bigint', 'double') THEN value ->> '$' END AS text
FROM leaves JOIN types USING (path)"""


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected replies per UTC request date and reason."""
    return rep.quarantine_report(tables.api_responses(spark, folder))


QUARANTINE_REPORT_SQL = f"""
SELECT {utc_day('requested_at')} AS request_date, reason, count(*) AS replies, count(DISTINCT target_id) AS targets
FROM ({REPLY_OUTCOMES}) WHERE reason IS NOT NULL GROUP BY 1, 2"""


def poll_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per target, UTC day and outcome."""
    return rep.poll_outcomes_daily(tables.api_responses(spark, folder))


POLL_OUTCOMES_DAILY_SQL = f"""
SELECT target_id, {utc_day('requested_at')} AS day, outcome, count(*) AS requests
FROM ({REPLY_OUTCOMES}) GROUP BY 1, 2, 3"""


def error_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Error replies per UTC day, status and message."""
    return rep.error_messages(tables.api_responses(spark, folder))


ERROR_MESSAGES_SQL = f"""
SELECT {utc_day('requested_at')} AS day, status, body ->> '$.message' AS message, count(*) AS replies
FROM api_responses
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.location'), '') <> 'OBJECT'
  AND json_type(body, '$.message') = 'VARCHAR'
GROUP BY 1, 2, 3"""


def infer_response_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Every leaf path of the reply bodies with its widest type."""
    return rep.infer_response_schema(tables.api_responses(spark, folder))


def _leaves_sql(where: str) -> str:
    return f"""
  WITH b AS (SELECT seq, body AS j FROM api_responses WHERE json_valid(body) AND json_type(body) = 'OBJECT' {where}),
  t AS (SELECT b.seq, jt.id, jt.parent, jt.type, jt.fullkey FROM b, json_tree(b.j) AS jt)
  SELECT c.seq, substr(c.fullkey, 3) AS path, c.type
  FROM t c JOIN t p ON p.seq = c.seq AND p.id = c.parent
  WHERE p.type = 'OBJECT' AND c.type <> 'OBJECT'"""


INFER_RESPONSE_SCHEMA_SQL = f"""
SELECT path,
       {_WIDEST} AS type,
       count(*) AS bodies
FROM ({_leaves_sql('')}) l WHERE type <> 'NULL' GROUP BY path"""


def json_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per leaf path: missing, mistyped, present and unexpected leaves."""
    return rep.json_field_drift(tables.api_responses(spark, folder))


_ACCEPT = {
    "string": "('VARCHAR', 'NULL')",
    "double": "('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')",
    "bigint": "('BIGINT', 'UBIGINT', 'NULL')",
}
_WITH_LOCATION = "AND json_type(body, '$.location') = 'OBJECT'"
_EXPECTED_DRIFT = "\nUNION ALL ".join(
    f"SELECT '{p}' AS path, true AS expected, "
    f"count(*) FILTER (WHERE coalesce(json_type(body, '$.{p}'), 'NULL') = 'NULL') AS missing, "
    f"count(*) FILTER (WHERE coalesce(json_type(body, '$.{p}'), 'NULL') NOT IN {_ACCEPT[t]}) AS wrong_type, "
    f"count(*) FILTER (WHERE coalesce(json_type(body, '$.{p}'), 'NULL') <> 'NULL') AS present "
    f"FROM api_responses WHERE json_valid(body) AND json_type(body) = 'OBJECT' {_WITH_LOCATION}"
    for p, t in REPLY_LEAVES
)
_KNOWN = ", ".join(f"'{p}'" for p, _ in REPLY_LEAVES)
JSON_FIELD_DRIFT_SQL = f"""
{_EXPECTED_DRIFT}
UNION ALL
SELECT path, false AS expected, 0 AS missing, 0 AS wrong_type, count(*) FILTER (WHERE type <> 'NULL') AS present
FROM ({_leaves_sql(_WITH_LOCATION)}) WHERE path NOT IN ({_KNOWN}) GROUP BY path"""


def outage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive failed requests per target."""
    return rep.outage_sessions(tables.api_responses(spark, folder))


OUTAGE_SESSIONS_SQL = f"""
WITH m AS (
  SELECT seq, target_id, requested_at, reason,
         max(CASE WHEN reason IS NULL THEN seq END) OVER (
           PARTITION BY target_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_ok
  FROM ({REPLY_OUTCOMES}))
SELECT target_id, min(seq) AS start_seq, max(seq) AS end_seq, count(*) AS failures,
       min(requested_at) AS first_at, max(requested_at) AS last_at, list_sort(list(DISTINCT reason)) AS reasons
FROM m WHERE reason IS NOT NULL GROUP BY target_id, coalesce(last_ok, -1)"""


def coordinate_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per target, distance between requested and resolved coordinates."""
    return rep.coordinate_drift(tables.api_responses(spark, folder))


_Q = rep.COORDINATE_QUERY.replace("'", "''")
COORDINATE_DRIFT_SQL = f"""
WITH a AS (
  SELECT seq, target_id, q,
         CAST(regexp_extract(q, '{_Q}', 1) AS DOUBLE) AS qlat, CAST(regexp_extract(q, '{_Q}', 2) AS DOUBLE) AS qlon,
         CAST(j ->> '$.location.lat' AS DOUBLE) AS lat, CAST(j ->> '$.location.lon' AS DOUBLE) AS lon,
         j ->> '$.location.name' AS name
  FROM {_ACCEPTED} WHERE regexp_matches(q, '{_Q}')),
d AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(least(1.0,
           pow(sin((radians(lat) - radians(qlat)) / 2), 2)
           + cos(radians(qlat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(qlon)) / 2), 2)))) AS km
  FROM a WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT target_id, arg_min(q, seq) AS q, count(*) AS replies, max(km) AS max_km, count(DISTINCT name) AS places
FROM d GROUP BY target_id"""


def target_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per polling target: active flag against requests and usable replies."""
    return rep.target_coverage(tables.poll_targets(spark, folder), tables.api_responses(spark, folder))


TARGET_COVERAGE_SQL = f"""
SELECT t.target_id, t.active, coalesce(o.requests, 0) AS requests, coalesce(o.accepted, 0) AS accepted,
       o.last_accepted_at
FROM poll_targets t LEFT JOIN (
  SELECT target_id, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS accepted,
         max(requested_at) FILTER (WHERE reason IS NULL) AS last_accepted_at
  FROM ({REPLY_OUTCOMES}) GROUP BY target_id) o ON o.target_id = t.target_id"""


def hourly_grid_fill_by_target(spark: SparkSession, folder: str) -> DataFrame:
    """Complete hourly temperatures of each polling target, whatever the name that its place resolved to."""
    return hourly_grid_fill(ops.target_readings(tables.api_responses(spark, folder)), "target_id")


HOURLY_GRID_FILL_BY_TARGET_SQL = hourly_grid(f"""(
  SELECT target_id, "localtime", temperature_c FROM (
    SELECT target_id, seq, {local_minute("(j ->> '$.location.localtime')")} AS "localtime",
           CAST(j ->> '$.current.temp_c' AS DOUBLE) AS temperature_c
    FROM {_ACCEPTED})
  WHERE "localtime" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY target_id, "localtime" ORDER BY seq) = 1)""", "target_id")


def _transport(spark: SparkSession) -> fetch.Transport:
    """HTTP transport from `spark.meteoflow.weather.url` and `.key`; without a URL every request fails as transport."""
    url = spark.conf.get("spark.meteoflow.weather.url", None)
    if not url:
        return fetch.unconfigured_transport
    return fetch.http_transport(url, spark.conf.get("spark.meteoflow.weather.key", None))


def _parallel_requests(spark: SparkSession) -> int:
    """How many requests run at a time, from `spark.meteoflow.weather.parallel` (default 8)."""
    return int(spark.conf.get("spark.meteoflow.weather.parallel", "8"))


def fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Request current conditions for every target; the replies are written once to a reply log and read back."""
    run = run_folder(spark, "fetch_responses")
    requests = fetch.requests_for_targets(tables.poll_targets(spark, folder), active_only=False)
    fetch.fetch_responses(requests, _transport(spark), _parallel_requests(spark)).write.parquet(f"{run}/replies")
    return spark.read.schema(REPLIES_SCHEMA).parquet(f"{run}/replies")


def extract_current_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Poll every active target, land accepted replies in a raw zone by local date; return the landed rows."""
    run = run_folder(spark, "extract_current_conditions")
    requests = fetch.requests_for_targets(tables.poll_targets(spark, folder), active_only=True)
    fetch.fetch_responses(requests, _transport(spark), _parallel_requests(spark)).write.parquet(f"{run}/replies")
    replies = spark.read.schema(REPLIES_SCHEMA).parquet(f"{run}/replies")
    land(replies, f"{run}/raw", f"{run}/quarantine")
    return read_partitioned(spark, f"{run}/raw", LANDED_SCHEMA).select(*LANDED_SCHEMA.fieldNames())
