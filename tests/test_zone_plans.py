"""Imports, compaction and loads of whole raw zones: against plain loops, and stopped at every point."""

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meteoflow.plans import history, polls, strict
from meteoflow.schemas import RAW_SCHEMA, REPLY_LEAVES
from meteoflow.sinks.parquet import read_partitioned, read_serving
from tests.test_functions import good_body


class Stop(Exception):
    """Raised by a stage hook to stop a plan on purpose."""


def stopping_at(number):
    """A hook that stops the plan when it is called for the `number`th time."""
    left = [number]

    def hook(_):
        left[0] -= 1
        if left[0] < 0:
            raise Stop

    return hook


def raw_rows(spark, rows):
    """Raw rows made up for the test from (seq, source_file, minute, place, temperature); a null place breaks a rule."""
    start, out = dt.datetime(2025, 1, 30, 22, 0), []
    for seq, file, minute, place, temperature in rows:
        time = start + dt.timedelta(minutes=minute)
        values = dict.fromkeys(RAW_SCHEMA.fieldNames())
        values |= {"seq": seq, "source_file": file, "location_name": place, "current_temp_c": float(temperature), "date": time.date()}
        values |= {"location_localtime": f"{time:%Y-%m-%d %H:%M}", "landed_at": dt.datetime(2025, 2, 1)}
        out.append(tuple(values.values()))
    return spark.createDataFrame(out, RAW_SCHEMA)


def write_existing_file(root, path, changed, temperatures, leave_out=()):
    """A file as another extract writes it: dotted names, the temperature typed by its values."""
    types = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64()}
    columns = {name: pa.nulls(len(temperatures), types[kind]) for name, kind in REPLY_LEAVES if name not in leave_out}
    columns |= {"current.temp_c": pa.array(temperatures), "date": pa.array([dt.date(2025, 1, 31)] * len(temperatures))}
    os.makedirs(os.path.dirname(root + path), exist_ok=True)
    pq.write_table(pa.table(columns), root + path)
    os.utime(root + path, (changed, changed))


def test_strict_load_equals_a_file_by_file_loop(spark, scratch):
    rng, files, rows = random.Random(9), [], []
    for number in range(90):
        path = f"/z/{rng.randrange(10**6)}-{number}.parquet"
        files.append((path, dt.datetime(2025, 2, 1) + dt.timedelta(minutes=rng.randrange(60))))
        # A chain in which each file shares a key with the next, and a key that many files share.
        keys = [(number, "chain"), (number + 1, "chain")] if number < 12 else [(rng.randrange(400), rng.choice("ab")) for _ in range(rng.randrange(7))]
        keys += [(0, "hot")] * (number % 5 == 0) + [(1, None)] * (number % 17 == 3) + keys[:1] * (number % 19 == 4)
        rows += [(len(rows) + i, path, minute, place, number) for i, (minute, place) in enumerate(keys)]
    listing = spark.createDataFrame(files, "path string, modified_at timestamp")
    raw, roots = raw_rows(spark, rows), [f"{scratch}/{n}" for n in ("serving", "ledger", "decisions")]
    stored, want, held = set(), {}, defaultdict(list)
    for _, path, minute, place, _ in rows:
        held[path].append((minute, place))
    for path, _ in sorted(files, key=lambda f: (f[1], f[0])):
        keys = held[path]
        reason = "breach" if any(p is None for _, p in keys) else "repeated_key" if len({*keys}) < len(keys) else "stored_key" if stored & {*keys} else None
        stored |= set() if reason else {*keys}
        want[path] = (len(keys), reason is None, reason)
    for point in (0, 1):
        with pytest.raises(Stop):
            strict.strict_file_load(listing, raw, None, *roots, on_stage=stopping_at(point))
    again = strict.strict_file_load(listing, raw, None, *roots)
    assert {(r.path, r.reason) for r in again.collect()} == {(p, why) for p, (_, _, why) in want.items() if why}
    first = spark.read.parquet(roots[2]).where("loaded").select("path", "rows").collect()
    assert {(r.path, r.rows) for r in first} == {(p, n) for p, (n, loaded, _) in want.items() if loaded}
    assert read_serving(spark, roots[0]).count() == len(stored)


@pytest.mark.parametrize("stop", [0, 1, 2, 3, 4, 5, None])
def test_history_stopped_anywhere_ends_in_the_same_table(spark, scratch, stop):
    files = [("/a/x.parquet", dt.datetime(2025, 1, 9)), ("/b/x.parquet", dt.datetime(2025, 2, 9)), ("/c.tmp", dt.datetime(2025, 1, 1))]
    rows = [(5, "/a/x.parquet", 0, "p", 5), (4, "/a/x.parquet", 0, "p", 4), (1, "/b/x.parquet", 0, "p", 1), (2, "/b/x.parquet", 1, "p", 2), (3, "/c.tmp", 9, "p", 3)]
    listing = spark.createDataFrame(files, "path string, modified_at timestamp")
    roots = [f"{scratch}/{n}" for n in ("serving", "ledger", "plan", "quarantine")]
    if stop is not None:
        with pytest.raises(Stop):
            history.load_history_in_batches(listing, raw_rows(spark, rows), *roots, on_stage=stopping_at(stop))
    for _ in range(2):
        table = history.load_history_in_batches(listing, raw_rows(spark, rows), *roots)
        assert sorted((r.temperature_c, r.batch.month) for r in table.collect()) == [(2.0, 2), (4.0, 1)]


def test_polling_runs_equal_one_load_after_another(spark, scratch):
    rng, times = random.Random(3), [dt.datetime(2025, 1, day, 0, 0, day) for day in (1, 2, 3, 4)]
    targets = [(i, f"q{i % 4}", i != 5) for i in range(7)]
    recorded, said = [], {}
    for time in times:
        for q in range(3):
            # Replies made up for the test; several places report one local minute.
            place, minute, temperature = rng.choice("xyz"), rng.randrange(3), rng.randrange(40)
            body = good_body(**{"location.name": place, "location.localtime": f"2025-01-01 10:0{minute}", "current.temp_c": temperature})
            failed = rng.random() < 0.2
            recorded.append((len(recorded), time, f"q{q}", None if failed else 200, None if failed else body, "timeout" if failed else None))
            said[time, f"q{q}"] = None if failed else (place, minute, float(temperature))
    want = {}
    for time in times:
        for _, q, active in targets:
            if active and (reply := said.get((time, q))):
                want.setdefault(reply[:2], (reply[2], time))
    frame = lambda rows: polls.request_all(
        spark.createDataFrame(targets, "target_id long, q string, active boolean"),
        spark.createDataFrame(rows, "reply_id long, run_at timestamp, q string, status int, body string, error string"),
    )
    roots = [f"{scratch}/{n}" for n in ("serving", "raw", "ledger", "quarantine")]
    assert frame(recorded).count() == len(times) * 6
    for rows in (recorded[:6], recorded, recorded):
        table = polls.scheduled_poll_runs(frame(rows), *roots).collect()
    assert {(r.location, r.localtime.minute): (r.temperature_c, r.run_at) for r in table} == want and len(table) == len(want)


def test_runs_of_targets_with_large_ids(spark, scratch):
    # Made up for the test: two targets beyond 31 bits and one within report the same minute of one place.
    time, ids = dt.datetime(2025, 1, 1, 0, 0, 7), [1 << 60, 5_000_000_000, 7]
    targets = spark.createDataFrame([(i, f"q{k}", k < 2) for k, i in enumerate(ids)], "target_id long, q string, active boolean")
    rows = [(k, time, f"q{k}", 200, good_body(**{"current.temp_c": float(k)}), None) for k in range(3)]
    recorded = spark.createDataFrame(rows, "reply_id long, run_at timestamp, q string, status int, body string, error string")
    table = polls.scheduled_poll_runs(polls.request_all(targets, recorded), *[f"{scratch}/{n}" for n in ("serving", "raw", "ledger", "quarantine")])
    assert [(r.temperature_c, r.run_at) for r in table.collect()] == [(1.0, time)]
