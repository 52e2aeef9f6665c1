"""Column functions and row operators on small rows built here, odd rows included."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import lenient_local_date, parse_local_minute, snapshot_path
from meteoflow.operators import observations as obs
from meteoflow.operators import replies as ops
from meteoflow.schemas import RAW_SCHEMA, REPLIES_SCHEMA, REPLY_LEAVES


def one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_local_minute(spark):
    values = ["2024-03-01 9:05", "2024-03-01 09:05", "2024-02-30 09:05", "2024-03-01 09:05:07", "2024-03-01",
              " 2024-03-01 09:05", "2024-03-01  09:05", "2024-03-01 24:00", "2024-03-01 23:60", None]
    got = one_col(spark, values, parse_local_minute)
    assert got == [dt.datetime(2024, 3, 1, 9, 5), dt.datetime(2024, 3, 1, 9, 5)] + [None] * 8


def test_parse_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this date does not exist in New York; the wall clock is kept as written.
        assert one_col(spark, ["2024-03-10 02:30"], parse_local_minute) == [dt.datetime(2024, 3, 10, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_lenient_local_date(spark):
    values = ["2025-03-01", "2025-03-01 9:05", "2025-03-01 09:05:07", "2024-02-30 09:05", "2025-03-01T09:05",
              "2025-03-01 25:00", None]
    got = one_col(spark, values, lenient_local_date)
    assert got == [dt.date(2025, 3, 1)] * 3 + [None] * 4


def test_snapshot_path(spark):
    df = spark.createDataFrame(
        [(dt.date(2025, 2, 10), "2025-02-10 13:17"), (dt.date(2025, 2, 10), "2025-02-10 9:05"), (None, "x")],
        "d date, t string",
    )
    got = [r[0] for r in df.select(snapshot_path(F.col("d"), F.col("t"))).collect()]
    assert got == ["2025-02-10/2025-02-10_13-17.parquet", "2025-02-10/2025-02-10_9-05.parquet", None]


def good_body(**changes):
    """A reply body made up for the test, with the reply schema's 39 leaves."""
    doc = {"location": {}, "current": {"condition": {}}}
    for path, t in REPLY_LEAVES:
        parts = path.split(".")
        node = doc
        for p in parts[:-1]:
            node = node.setdefault(p, {})
        node[parts[-1]] = {"string": "x", "double": 1.5, "bigint": 3}[t]
    doc["location"]["localtime"] = "2024-03-01 9:05"
    for path, value in changes.items():
        parts = path.split(".")
        node = doc
        for p in parts[:-1]:
            node = node[p]
        if value is KeyError:
            del node[parts[-1]]
        else:
            node[parts[-1]] = value
    return json.dumps(doc)


def test_rejection_reasons(spark):
    # Replies made up for the test, one per rejection reason and some that pass.
    rows = [
        (1, None, None, "transport"),
        (2, 200, "  \n", "empty_body"),
        (3, 200, '{"location": {"name": "x"', "not_json_object"),
        (4, 502, "<html>bad gateway</html>", "not_json_object"),
        (5, 200, "[" + good_body() + "]", "not_json_object"),
        (6, 403, '{"message": "bad key"}', "error_message"),
        (7, 200, good_body(**{"location.localtime": KeyError}), "missing_localtime"),
        (8, 200, good_body(**{"location.localtime": 5}), "missing_localtime"),
        (9, 200, good_body(**{"location.localtime": "2024-02-30 10:00"}), "bad_localtime"),
        (10, 200, good_body(**{"current.temp_c": "hot"}), "bad_type"),
        (11, 200, good_body(**{"current.humidity": 3.5}), "bad_type"),
        (12, 200, good_body(**{"current.temp_c": 30}), None),
        (13, 200, good_body(**{"location.region": None, "current.unknown_field": {"a": 1}}), None),
        (14, 500, good_body(), None),
    ]
    df = spark.createDataFrame(
        [(seq, 1, "q", dt.datetime(2024, 1, 1), status, body, None) for seq, status, body, _ in rows], REPLIES_SCHEMA
    )
    got = {r["seq"]: r["reason"] for r in ops.split_bad_responses(df).collect()}
    assert got == {seq: reason for seq, _, _, reason in rows}


def test_normalize_keeps_values_and_widens_integers(spark):
    body = good_body(**{"current.temp_c": 30, "location.name": "Zänve Fimi ", "location.region": ""})
    df = spark.createDataFrame([(1, 1, "q", dt.datetime(2024, 1, 1), 200, body, None)], REPLIES_SCHEMA)
    row = ops.sanitize_columns(ops.normalize_json(df)).first()
    assert row["current_temp_c"] == 30.0 and row["location_name"] == "Zänve Fimi " and row["location_region"] == ""


def test_sanitize_refuses_colliding_names(spark):
    df = spark.createDataFrame([(1, 2)], "`a.b` int, a_b int")
    with pytest.raises(ValueError, match="a.b"):
        ops.sanitize_columns(df)


def raw_rows(spark, rows):
    """Raw-zone rows built from dicts; unspecified columns are null."""
    names = RAW_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)


def test_check_constraints(spark):
    base = {"source_file": "f", "date": dt.date(2024, 1, 1), "location_localtime": "2024-01-01 10:00"}
    rows = [
        dict(base, seq=1, location_name="a" * 50),
        dict(base, seq=2, location_name="a" * 51),
        dict(base, seq=3, location_name="a" * 50 + "   "),
        dict(base, seq=4, location_name=None),
        dict(base, seq=5, location_name="b", location_region=None),
        dict(base, seq=6, location_name="c", location_localtime="2024-01-01", location_country="x" * 60),
    ]
    got = {r["seq"]: r["reasons"] for r in obs.check_constraints(raw_rows(spark, rows)).collect()}
    assert got == {2: ["location_too_long"], 4: ["null_location"], 6: ["null_localtime", "country_too_long"]}


def test_dedupe_keeps_lowest_seq_and_separates_places(spark):
    base = {"source_file": "f", "date": dt.date(2024, 1, 1), "location_localtime": "2024-01-01 10:00"}
    rows = [
        dict(base, seq=7, location_name="a", current_temp_c=2.0),
        dict(base, seq=5, location_name="a", current_temp_c=1.0),
        dict(base, seq=6, location_name="b", current_temp_c=3.0),
        dict(base, seq=8, location_name="a", location_localtime="2024-01-01 10:00:00", current_temp_c=9.0),
    ]
    got = {(r["location"], r["seq"], r["temperature_c"]) for r in obs.dedupe_snapshots(raw_rows(spark, rows)).collect()}
    assert got == {("a", 5, 1.0), ("b", 6, 3.0)}
    dup = obs.duplicate_keys(raw_rows(spark, rows)).collect()
    assert [(r["location"], r["polls"], r["min_seq"], r["max_seq"], r["conflicting"]) for r in dup] == [
        ("a", 2, 5, 7, True)
    ]


def test_only_bodies_of_exactly_one_json_value_parse(spark):
    from meteoflow.functions.reply import parse_body

    # Broken bodies, made up for the test.
    broken = ['{"a": 1}]', '{"a": 1}] trailing', '{"a": 1},0]', '{"a": 1},0] trailing', '{"a": 1},', "]", "[", ","]
    bodies = ['{"a": 1}', ' {"a": 1}\n', *broken, '{"a": 1} trailing', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', '{"a": ', "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = {r.i for r in rows.where(parse_body(F.col("body")).isNotNull()).collect()}
    assert got == {0, 1}


def test_local_times_end_where_the_text_ends(spark):
    from meteoflow.functions.timefmt import lenient_local_date, parse_local_minute

    row = spark.createDataFrame([("2025-01-02 09:05\n",)], "t string").select(parse_local_minute(F.col("t")), lenient_local_date(F.col("t"))).first()
    assert tuple(row) == (None, None)


def test_replies_with_text_after_the_object_are_rejected(spark):
    from meteoflow.operators.replies import derive_date, split_bad_responses

    # Broken bodies, made up for the test.
    body = '{"location": {"localtime": "2025-01-02 9:05"}, "current": {}}'
    bodies = [body, body + "]", body + "] more", body + ",0] more", f"[{body}]"]
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "seq long, status int, body string")
    assert {r.seq: r.reason for r in split_bad_responses(rows).collect()} == {0: None} | dict.fromkeys(range(1, 5), "not_json_object")
    assert [r.seq for r in derive_date(rows).collect()] == [0]
