"""Fetching with an injected transport, and the physical plans of the core steps."""

import datetime as dt

from pyspark.sql import functions as F

from meteoflow.jobs.replies import hourly_grid_fill_by_target
from meteoflow.operators import observations as obs
from meteoflow.operators import serving_reports as rep
from meteoflow.operators.replies import classify_replies
from meteoflow.sources import fetch, tables


def fake_transport(q):
    """A stand-in for the weather service, made up for the test."""
    if q.startswith("down"):
        raise ConnectionError("no route to host")
    if q.startswith("slow"):
        return None, None, "timed out"
    return 200, '{"q": "%s"}' % q, None


def test_fetch_returns_one_row_per_request_failures_included(spark):
    targets = spark.createDataFrame(
        [(1, "1.0,2.0", None, True, dt.datetime(2024, 1, 1)), (2, "down", None, True, dt.datetime(2024, 1, 1)),
         (3, "slow", None, True, dt.datetime(2024, 1, 1)), (4, "off", None, False, dt.datetime(2024, 1, 1))],
        "target_id bigint, q string, label string, active boolean, created_at timestamp",
    )
    got = fetch.fetch_responses(fetch.requests_for_targets(targets), fake_transport, partitions=3).collect()
    by_target = {r["target_id"]: r for r in got}
    assert sorted(by_target) == [1, 2, 3]
    assert by_target[1]["status"] == 200 and by_target[1]["error"] is None
    assert by_target[2]["status"] is None and "no route" in by_target[2]["error"]
    assert by_target[3]["error"] == "timed out"
    assert all(r["requested_at"] is not None for r in got)


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_steps_run_without_python(spark, data_dir):
    raw = tables.raw_snapshots(spark, f"{data_dir}/sf0.01")
    serving = tables.weather_readings(spark, f"{data_dir}/sf0.01")
    for df in (obs.dedupe_snapshots(raw), obs.check_constraints(raw), rep.rolling_24h_mean(serving),
               rep.poll_gaps(serving), obs.new_keys_only(obs.keyed_rows(raw), serving)):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_first_per_key_combines_before_the_shuffle(spark, data_dir):
    raw = tables.raw_snapshots(spark, f"{data_dir}/sf0.01")
    text = plan_text(obs.dedupe_snapshots(raw))
    assert "partial_min" in text and "Window" not in text


def test_grids_by_target_parse_each_reply_once(spark, data_dir):
    text = plan_text(hourly_grid_fill_by_target(spark, f"{data_dir}/sf0.001"))
    assert text.count("parseJson") == text.count("FileScan") == 1 and "Join" not in text


def test_classified_replies_are_not_classified_again(spark, data_dir):
    replies = tables.api_responses(spark, f"{data_dir}/sf0.001")
    once = classify_replies(replies)
    twice = classify_replies(once.drop("_v").checkpoint())
    assert "schemaOfVariant" in plan_text(once) and "schemaOfVariant" not in plan_text(twice)
    rows = lambda df: sorted(df.select("seq", "reason", F.col("_v").cast("string")).collect(), key=lambda r: r.seq)
    assert twice.columns == [*[c for c in once.columns if c not in ("_v", "reason")], "reason", "_v"] and rows(twice) == rows(once)


def weather_stand_in(q):
    """A stand-in weather service made up for the test: one good reply per coordinate pair."""
    from tests.test_functions import good_body

    if "," not in q:
        return 403, '{"message": "unknown place"}', None
    lat, lon = (float(x) for x in q.split(","))
    return 200, good_body(**{"location.name": f"p{lat:g}", "location.lat": lat, "location.lon": lon}), None


def test_extract_lands_one_row_per_good_reply(spark, scratch):
    from meteoflow.plans.load import land_raw_responses
    from meteoflow.schemas import LANDED_SCHEMA
    from meteoflow.sinks.parquet import read_partitioned

    targets = spark.createDataFrame(
        [(i, f"{i}.5,{i}.25" if i % 3 else "Somewhere", None, True, dt.datetime(2024, 1, 1)) for i in range(1, 31)],
        "target_id bigint, q string, label string, active boolean, created_at timestamp",
    )
    replies = fetch.fetch_responses(fetch.requests_for_targets(targets), weather_stand_in, partitions=4)
    replies.write.parquet(f"{scratch}/replies")
    landed = land_raw_responses(spark.read.parquet(f"{scratch}/replies"), f"{scratch}/raw", f"{scratch}/q")
    assert landed.count() == 20
    back = read_partitioned(spark, f"{scratch}/raw", LANDED_SCHEMA)
    assert sorted(r["location_lat"] for r in back.collect()) == sorted(i + 0.5 for i in range(1, 31) if i % 3)
    assert spark.read.parquet(f"{scratch}/q").count() == 10


def test_ordered_reports_split_a_hot_place_by_day(spark):
    from meteoflow.schemas import SERVING_SCHEMA

    # One place holds more than half of all readings, spread over ten days.
    start = dt.datetime(2025, 1, 1)
    rows = [("hot", start + dt.timedelta(minutes=7 * i), float(i % 30)) for i in range(2000)]
    rows += [(f"p{j}", start + dt.timedelta(hours=5 * i), 1.0) for j in range(20) for i in range(40)]
    names = SERVING_SCHEMA.fieldNames()
    df = spark.createDataFrame(
        [tuple({"location": n, "localtime": t, "temperature_c": c, "date": t.date()}.get(f) for f in names)
         for n, t, c in rows], SERVING_SCHEMA)
    for out in (rep.rolling_24h_mean(df), rep.poll_gaps(df)):
        text = plan_text(out)
        windows = [line for line in text.splitlines() if "Window [" in line]
        assert windows and all("location" in w and ("bucket" in w or "_chunk" in w) for w in windows[:1])
    # Every place polls at least every five hours, so no gap exceeds six.
    assert rep.poll_gaps(df).count() == 0
    hot = rep.rolling_24h_mean(df).where("location = 'hot'").orderBy("localtime").collect()
    # A reading every 7 minutes: a full day holds 206 of them (24 h / 7 min, both ends open/closed).
    assert max(r["readings_24h"] for r in hot) == len([i for i in range(2000) if 7 * i < 24 * 60])
