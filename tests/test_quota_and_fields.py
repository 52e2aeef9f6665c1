"""Polling within a rate limit against a plain loop, and raw zones whose columns follow the replies."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from meteoflow.plans import all_fields
from meteoflow.plans.quota import poll_within_quota
from meteoflow.schemas import REPLIES_SCHEMA
from tests.test_functions import good_body

START = datetime(2025, 3, 1, 0, 0, 7, tzinfo=timezone.utc)


def test_requests_stay_within_the_quota(spark, scratch):
    # Made up for the test: two runs a second apart, a third in their backlog, a fourth much later.
    runs = [START + timedelta(seconds=s) for s in (0, 1, 200, 90_000)]
    targets = spark.createDataFrame([(i, f"place {i % 20}", i % 7 != 0) for i in range(1, 30)], "target_id long, q string, active boolean")
    good, bad = good_body(), '{"message": "quota used up"}'
    answer = {(r, q): (r * 20 + q) % 3 for r in range(4) for q in range(20) if (r, q) != (1, 4)}
    rows = [(100 * r + q, runs[r], f"place {q}", 200 if kind else 429, good if kind else bad, None) for (r, q), kind in answer.items()]
    rows += [(10_000 + i, *row[1:4], "", None) for i, row in enumerate(rows)]  # later copies don't count
    recorded = spark.createDataFrame(rows, "reply_id long, run_at timestamp, q string, status int, body string, error string")
    result = poll_within_quota(targets, recorded, f"{scratch}/raw", f"{scratch}/quarantine")
    got = result.select("*", (F.unix_micros("sent_at") / 1e6).alias("at"), (F.unix_micros("run_at") / 1e6).alias("run")).collect()

    want, failed = set(), 0
    reason = lambda r, q: "transport" if (r, q) not in answer else None if answer[r, q] else "error_message"
    for r in range(4):
        for i in range(1, 30):
            if i % 7:
                want.add((runs[r].timestamp(), i, 1, reason(r, i % 20)))
                if reason(r, i % 20):
                    want.add((runs[r].timestamp(), i, 2, reason(r + 1, i % 20)))
                    failed += reason(r + 1, i % 20) is not None
    assert {(x.run, x.target_id, x.attempt, x.reason) for x in got} == want and len(got) == len(want)

    times = sorted(x.at for x in got)
    assert all(b - a >= 60 for a, b in zip(times, times[10:]))
    first = {(x.run, x.target_id): x.at for x in got if x.attempt == 1}
    assert all(x.at - first[x.run, x.target_id] >= 60 for x in got if x.attempt == 2)
    so_far = Counter(x.run for x in got)
    for x in got:
        assert 0 <= x.at - x.run <= 60 * (5 + sum(n for run, n in so_far.items() if run <= x.run) / 5)
    assert spark.read.parquet(f"{scratch}/quarantine").count() == failed
    assert spark.read.parquet(f"{scratch}/raw").count() == 4 * 25 - failed


def test_requests_of_targets_with_large_ids(spark, scratch):
    # Made up for the test: ids beyond 31 bits; the second target's request fails twice.
    ids = [5_000_000_000, 1 << 60]
    targets = spark.createDataFrame([(i, f"place {k}", True) for k, i in enumerate(ids)], "target_id long, q string, active boolean")
    recorded = spark.createDataFrame([(1, START, "place 0", 200, good_body(), None)], "reply_id long, run_at timestamp, q string, status int, body string, error string")
    result = poll_within_quota(targets, recorded, f"{scratch}/raw", f"{scratch}/quarantine")
    assert sorted((r.target_id, r.attempt, r.reason) for r in result.collect() if r.target_id == ids[1]) == [(ids[1], 1, "transport"), (ids[1], 2, "transport")]
    assert result.count() == 3 and spark.read.parquet(f"{scratch}/raw").count() == 1


def reply(number, **more):
    body = json.loads(good_body())
    body["current"] |= more
    return (number, 1, "x", START, 200, json.dumps(body), None)


def values(spark, root, *paths):
    rows = all_fields.field_values(*all_fields.read_all_fields(spark, root)).where(F.col("path").isin([f"current.{p}" for p in paths])).collect()
    return {(r.seq, r.path[8:]): (r.type, r.number if r.text is None else r.text) for r in rows}


def test_columns_follow_the_replies(spark, scratch):
    root = f"{scratch}/raw"
    land = lambda *rows: all_fields.land_all_fields(spark.createDataFrame(rows, REPLIES_SCHEMA), root, f"{scratch}/quarantine")
    land(reply(1), reply(2, rain=3, mixed=30.0, tags=[1.0, " a", None]))
    assert values(spark, root, "rain", "mixed") == {(2, "rain"): ("bigint", 3.0), (2, "mixed"): ("double", 30.0)}
    # A later landing widens a type, adds names that differ in case only, and keys that no path can express.
    land(reply(2, rain=9), reply(3, rain=0.5, Rain=True, mixed="x", **{"it's?": 7, "gone": None}), (4, 1, "x", START, None, None, "no answer"))
    assert values(spark, root, "rain", "Rain", "mixed", "tags", "it's?", "gone") == {
        (2, "rain"): ("double", 3.0), (3, "rain"): ("double", 0.5), (3, "Rain"): ("boolean", "true"),
        (2, "mixed"): ("string", "30.0"), (3, "mixed"): ("string", "x"), (2, "tags"): ("array", '[1.0," a",null]'), (3, "it's?"): ("bigint", 7.0),
    }
    land(reply(1), reply(2), reply(3))
    assert all_fields.read_all_fields(spark, root)[0].select("seq").orderBy("seq").collect() == [(1,), (2,), (3,)]
    assert spark.read.parquet(f"{scratch}/quarantine").select("seq", "reason").collect() == [(4, "transport")]


def test_two_fields_of_one_path_are_refused(spark, scratch):
    rows = [reply(1, wind={"x": 1}), reply(2, **{"wind.x": 2})]
    with pytest.raises(ValueError, match="current.wind.x"):
        all_fields.land_all_fields(spark.createDataFrame(rows, REPLIES_SCHEMA), f"{scratch}/raw", f"{scratch}/quarantine")
