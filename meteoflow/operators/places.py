"""Place identity: names resolved to several coordinates, name variants and nearby places."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.geo import EARTH_RADIUS_KM, haversine_km
from meteoflow.functions.names import name_normal_form
from meteoflow.operators.raw_reports import distinct_polls
from meteoflow.session import checkpoint_root


def same_name_places(raw: DataFrame) -> DataFrame:
    """Names resolved to two or more coordinate pairs, which the serving key merges into one place."""
    polls = distinct_polls(raw, "location_name", "location_lat", "location_lon", "location_country").where(
        F.col("location_name").isNotNull() & F.col("location_lat").isNotNull() & F.col("location_lon").isNotNull()
    )
    out = polls.groupBy(F.col("location_name").alias("location")).agg(
        F.count_distinct("location_lat", "location_lon").alias("coordinates"),
        F.count_distinct("location_country").alias("countries"),
        F.count("*").alias("polls"),
    )
    return out.where(F.col("coordinates") >= 2)


def place_name_variants(raw: DataFrame) -> DataFrame:
    """Names that differ only by case, surrounding white space or Unicode composition.

    The normal form runs on distinct names only; polls are then counted per normal form by
    joining it back on the exact name.
    """
    names = raw.where(F.col("location_name").isNotNull()).select("location_name").distinct()
    forms = names.withColumn("normal_name", name_normal_form(F.col("location_name")))
    grouped = forms.groupBy("normal_name").agg(
        F.array_sort(F.collect_list("location_name")).alias("variants"), F.count("*").alias("n")
    ).where(F.col("n") >= 2)
    variant_names = forms.join(grouped.select("normal_name"), "normal_name", "left_semi")
    polls = (
        raw.select("seq", "location_name")
        .join(variant_names, "location_name")
        .groupBy("normal_name")
        .agg(F.count_distinct("seq").alias("polls"))
    )
    return grouped.join(polls, "normal_name").select("normal_name", "variants", "polls")


def _unit_vector(lat: F.Column, lon: F.Column) -> list[F.Column]:
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def merge_nearby_places(raw: DataFrame, within_km: float = 2.0) -> DataFrame:
    """Cluster places (name, lat, lon) within `within_km` of each other, transitively.

    Places fall into cells of a 3-D grid over the unit sphere (poles and the date line
    need no special case). A cell's diagonal is the chord of `within_km`, so the places
    of one cell are all within range and link through the cell's smallest place; pairs
    in neighbouring cells come from an equi-join on cell ids (no cross join) and the exact
    haversine test keeps the links. Components come from min-label
    propagation with pointer jumping (a place also takes the label of its label), so
    the number of rounds grows with the logarithm of the longest chain; each round is
    joins and an aggregate, lineage is cut with a reliable checkpoint, and the loop ends
    when no label changes.
    """
    spark = raw.sparkSession
    checkpoint_root(spark)
    places = (
        raw.select(F.col("location_name").alias("location"), F.col("location_lat").alias("lat"),
                   F.col("location_lon").alias("lon"))
        .where(F.col("location").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .distinct()
        .withColumn("id", F.struct("location", "lat", "lon"))
    )
    # Cells of a 3-D grid over the unit sphere whose diagonal is the chord of `within_km`:
    # every two places in one cell are within range, so a cell is linked through its
    # smallest place (no pairs inside a cell), and pairs are only tested across cells at
    # most two steps apart on each axis.
    chord = 2.0 * math.sin(within_km / (2.0 * EARTH_RADIUS_KM))
    edge = chord / math.sqrt(3.0) * (1.0 - 1e-9)
    reach = math.ceil(chord / edge)
    xyz = _unit_vector(F.col("lat"), F.col("lon"))
    cells = places.select("id", "lat", "lon", *[F.floor(c / edge).cast("long").alias(f"c{i}") for i, c in enumerate(xyz)])
    heads = cells.groupBy("c0", "c1", "c2").agg(F.min("id").alias("head"))
    inside = cells.join(heads, ["c0", "c1", "c2"]).where(F.col("id") != F.col("head")).select(
        F.col("head").alias("a"), F.col("id").alias("b"))
    steps = range(-reach, reach + 1)
    # Offsets to the neighbouring cells, the cell itself excluded.
    neighbours = F.array(*[
        F.struct(F.lit(a).alias("d0"), F.lit(b).alias("d1"), F.lit(c).alias("d2"))
        for a in steps for b in steps for c in steps if (a, b, c) != (0, 0, 0)
    ])
    probes = cells.select("*", F.explode(neighbours).alias("d")).select(
        F.col("id").alias("a"), F.col("lat").alias("alat"), F.col("lon").alias("alon"),
        *[(F.col(f"c{i}") + F.col(f"d.d{i}")).alias(f"c{i}") for i in range(3)],
    )
    across = (
        probes.join(cells.withColumnRenamed("id", "b"), ["c0", "c1", "c2"])
        .where(F.col("a") < F.col("b"))
        .where(haversine_km(F.col("alat"), F.col("alon"), F.col("lat"), F.col("lon")) <= within_km)
        .select("a", "b")
    )
    links = inside.unionByName(across)
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = places.select("id", F.col("id").alias("label")).checkpoint()
    while True:
        offers = edges.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("label").alias("offer")
        )
        offered = labels.join(offers, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumps = offered.select(F.col("id").alias("label"), F.col("label").alias("jump"))
        updated = (
            offered.join(jumps, "label", "left")
            .select("id", "old", F.least("label", F.coalesce("jump", "label")).alias("label"))
        ).checkpoint()
        changed = updated.where(F.col("label") != F.col("old")).limit(1).count()
        labels = updated.drop("old")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_places"))
    return labels.join(sizes, "label").select(
        F.col("id.location").alias("location"), F.col("id.lat").alias("lat"), F.col("id.lon").alias("lon"),
        F.col("label.location").alias("cluster"), "cluster_places",
    )


def neighbour_temperatures(serving: DataFrame, within_km: float = 50.0) -> DataFrame:
    """Daily mean temperature of each station and of the other stations within `within_km` on that date.

    A station is a distinct (location, lat, lon). Stations fall into cells of a 3-D grid over the unit
    sphere, as wide as the chord of `within_km`, so neighbours lie in the same or an adjacent cell.
    Readings are averaged by station and date before they meet their neighbours'.
    """
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("date").isNotNull() & F.col("temperature_c").isNotNull()
    station = F.struct("location", "lat", "lon").alias("station")
    daily = serving.where(known).groupBy(station, "date").agg(F.avg("temperature_c").alias("avg_c"))
    edge = 2.0 * math.sin(within_km / (2.0 * EARTH_RADIUS_KM)) * (1.0 + 1e-9)
    at = [F.floor(c / edge) for c in _unit_vector(F.col("station.lat"), F.col("station.lon"))]
    cells = daily.select("station").distinct().select("station", *[c.alias(f"c{i}") for i, c in enumerate(at)])
    probes = cells.withColumnRenamed("station", "other")
    for i in range(3):
        probes = probes.withColumn(f"c{i}", F.explode(F.sequence(F.col(f"c{i}") - 1, F.col(f"c{i}") + 1)))
    distance = haversine_km(F.col("station.lat"), F.col("station.lon"), F.col("other.lat"), F.col("other.lon"))
    near = cells.join(probes, ["c0", "c1", "c2"]).where((F.col("station") != F.col("other")) & (distance <= within_km))
    others = daily.select(F.col("station").alias("other"), "date", F.col("avg_c").alias("other_c"))
    around = near.select("station", "other").join(others, "other").groupBy("station", "date").agg(
        F.count("*").alias("neighbours"), F.avg("other_c").alias("neighbour_avg_c")
    )
    return daily.join(around, ["station", "date"], "left").select(
        "station.*", "date", "avg_c", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "neighbour_avg_c"
    )
