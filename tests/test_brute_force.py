"""Queries without SQL, or with ordered logic, checked against brute force on built rows."""

import datetime as dt
import math
import random
import unicodedata

from pyspark.sql import functions as F

from meteoflow.functions.geo import EARTH_RADIUS_KM
from meteoflow.operators import places
from meteoflow.operators import serving_reports as rep
from meteoflow.operators.ordered import previous_max
from meteoflow.schemas import SERVING_SCHEMA


def serving_frame(spark, rows):
    names = SERVING_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SERVING_SCHEMA)


def readings(seed=1, places_=("hot", "b", "c"), n=600):
    """Readings of a few places, one of them holding most rows, at uneven times."""
    rnd = random.Random(seed)
    out, seen = [], set()
    start = dt.datetime(2024, 12, 30, 0, 0)
    for _ in range(n):
        loc = "hot" if rnd.random() < 0.6 else rnd.choice(places_[1:])
        t = start + dt.timedelta(minutes=rnd.choice([1, 7, 30, 60, 420, 1440]) * rnd.randint(0, 40))
        if (loc, t) in seen:
            continue
        seen.add((loc, t))
        temp = None if rnd.random() < 0.1 else round(rnd.uniform(-5, 30), 1)
        out.append({"location": loc, "localtime": t, "temperature_c": temp, "date": t.date()})
    return out


def test_previous_max_matches_brute_force(spark):
    rows = readings(seed=2)
    df = serving_frame(spark, rows).withColumn("v", F.when(F.col("temperature_c") > 10, F.col("temperature_c")))
    got = previous_max(df, ["location"], "localtime", F.col("v"), F.to_date("localtime"), "prev").collect()
    got = {(r["location"], r["localtime"]): r["prev"] for r in got}
    for r in rows:
        earlier = [x["temperature_c"] for x in rows if x["location"] == r["location"] and x["localtime"] < r["localtime"]
                   and x["temperature_c"] is not None and x["temperature_c"] > 10]
        assert got[(r["location"], r["localtime"])] == (max(earlier) if earlier else None)


def test_poll_gaps_and_rolling_mean_match_brute_force(spark):
    rows = readings(seed=3)
    df = serving_frame(spark, rows)
    gaps = {(r["location"], r["gap_end"]): r["gap_hours"] for r in rep.poll_gaps(df, 6.0).collect()}
    want = {}
    for loc in {r["location"] for r in rows}:
        times = sorted(r["localtime"] for r in rows if r["location"] == loc)
        for a, b in zip(times, times[1:]):
            if (b - a).total_seconds() / 3600 > 6:
                want[(loc, b)] = (b - a).total_seconds() / 3600
    assert gaps.keys() == want.keys() and all(math.isclose(gaps[k], want[k]) for k in want)

    got = {(r["location"], r["localtime"]): (r["mean_24h"], r["readings_24h"]) for r in rep.rolling_24h_mean(df).collect()}
    assert len(got) == len(rows)
    for r in rows:
        window = [x for x in rows if x["location"] == r["location"]
                  and r["localtime"] - dt.timedelta(hours=24) < x["localtime"] <= r["localtime"]]
        temps = [x["temperature_c"] for x in window if x["temperature_c"] is not None]
        mean, n = got[(r["location"], r["localtime"])]
        assert n == len(window)
        assert (mean is None and not temps) or math.isclose(mean, sum(temps) / len(temps), abs_tol=1e-9)


def test_hourly_grids_of_odd_readings(spark):
    at = lambda hour, minute=0: dt.datetime(2025, 3, 30, hour, minute)
    rows = [("a", None, 9.0), ("a", at(1, 10), None), ("a", at(3), 7.0), ("a", at(3, 5), None), ("a", at(5), 8.0), ("b", None, 1.0),
            (None, at(1), 5.0), (None, at(2, 59), 6.0)]
    df = serving_frame(spark, [{"location": a, "localtime": t, "temperature_c": c} for a, t, c in rows * 2])
    got = {(r.location, r.hour.hour, r.temperature_c, r.observed) for r in rep.hourly_grid_fill(df).collect()}
    assert rep.hourly_grid_fill(df).count() == 7
    assert got == {("a", 1, None, True), ("a", 2, None, False), ("a", 3, 7.0, True), ("a", 4, 7.0, False), ("a", 5, 8.0, True),
                   (None, 1, None, False), (None, 2, None, False)}


def haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def test_merge_nearby_places_matches_union_find(spark):
    rnd = random.Random(5)
    pts = []
    for i in range(60):
        # Chains of places about 1.5 km apart, clusters near the date line and a pole, and loners.
        base = rnd.choice([(10.0, 20.0), (0.0, 179.99), (89.99, 10.0), (-33.0, 151.0)])
        pts.append((f"p{i % 17}", round(base[0] + rnd.uniform(-0.05, 0.05), 4), round(base[1] + rnd.uniform(-0.05, 0.05), 4)))
    pts = sorted(set(pts))
    raw = spark.createDataFrame([(i, n, la, lo) for i, (n, la, lo) in enumerate(pts)],
                                "seq bigint, location_name string, location_lat double, location_lon double")
    got = {(r["location"], r["lat"], r["lon"]): (r["cluster"], r["cluster_places"])
           for r in places.merge_nearby_places(raw).collect()}
    parent = list(range(len(pts)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(pts)):
        for j in range(i + 1, len(pts)):
            if haversine(pts[i][1:], pts[j][1:]) <= 2.0:
                parent[find(i)] = find(j)
    groups = {}
    for i, p in enumerate(pts):
        groups.setdefault(find(i), []).append(p)
    want = {p: (min(q[0] for q in g), len(g)) for g in groups.values() for p in g}
    assert got == want


def test_place_name_variants_matches_python(spark):
    # Place names made up for the test: case, space and composition variants of one name.
    names = ["Zänve Fimi", "Zänve Fimi", " zänve fimi ", "Zanve Fimi", "Other", "OTHER", "ﬁeld", "field", None]
    rows = [(i, n) for i, n in enumerate(names)] + [(100, "Other")]
    raw = spark.createDataFrame(rows, "seq bigint, location_name string")
    got = {r["normal_name"]: (list(r["variants"]), r["polls"]) for r in places.place_name_variants(raw).collect()}
    forms = {}
    for seq, n in rows:
        if n is not None:
            forms.setdefault(unicodedata.normalize("NFKC", n).strip().lower(), set()).add((n, seq))
    want = {}
    for k, v in forms.items():
        variants = sorted({n for n, _ in v})
        if len(variants) >= 2:
            want[k] = (variants, len({s for _, s in v}))
    assert got == want


def test_forecast_beats_persistence_on_held_out_hours(spark, data_dir):
    from meteoflow.operators import forecast
    from meteoflow.sources import tables

    serving = tables.weather_readings(spark, f"{data_dir}/sf0.1")
    pairs = forecast.training_pairs(serving)
    cutoff = dt.datetime(2025, 3, 1)
    model = forecast.fit_next_hour_model(pairs.where(F.col("hour") < F.lit(cutoff).cast("timestamp_ntz")))
    test = model.transform(pairs.where(F.col("hour") >= F.lit(cutoff).cast("timestamp_ntz")))
    err = test.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("label"), 2))).alias("model"),
        F.sqrt(F.avg(F.pow(F.col("temp_now") - F.col("label"), 2))).alias("persistence"),
        F.count("*").alias("n"),
    ).first()
    assert err["n"] > 100
    assert err["model"] <= err["persistence"] * 1.02
    out = forecast.forecast_next_hour(serving, model).collect()
    assert out and all(r["forecast_c"] is not None for r in out)


def test_merge_nearby_places_follows_a_long_chain(spark):
    # 120 places 1.5 km apart along a meridian: one cluster whose ends are 178 km apart.
    step = 1.5 / (EARTH_RADIUS_KM * math.pi / 180)
    pts = [(f"s{i:03d}", round(10 + i * step, 6), 20.0) for i in range(120)] + [("far", 12.5, 20.0)]
    raw = spark.createDataFrame([(i, n, la, lo) for i, (n, la, lo) in enumerate(pts)],
                                "seq bigint, location_name string, location_lat double, location_lon double")
    got = {r["location"]: (r["cluster"], r["cluster_places"]) for r in places.merge_nearby_places(raw).collect()}
    assert all(got[f"s{i:03d}"] == ("s000", 120) for i in range(120))
    assert got["far"] == ("far", 1)
