"""Reports over the serving table: boards, daily and hourly rollups, windows and audits.

Aggregates use `groupBy` with partial aggregation; ordered steps run per (place, day) or per
place over hourly rows, never over all of a place's raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import hour_of, ntz_from_micros, ntz_micros
from meteoflow.operators.ordered import previous_max
from meteoflow.schemas import MAX_TEXT, SERVING_COLUMNS, SERVING_KEY

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def latest_reading_per_location(serving: DataFrame) -> DataFrame:
    """Each place's most recent stored reading, all 11 columns."""
    others = [c for c in SERVING_COLUMNS if c not in ("localtime", "location")]
    latest = serving.groupBy("location").agg(F.max(F.struct("localtime", *others)).alias("r"))
    return latest.select(*[F.col("location") if c == "location" else F.col(f"r.{c}").alias(c) for c in SERVING_COLUMNS])


def daily_temperature_summary(serving: DataFrame) -> DataFrame:
    """Per place and local date: readings, min, max and mean temperature, mean felt temperature."""
    t = F.col("temperature_c")
    return serving.groupBy("location", "date").agg(
        F.count("*").alias("readings"),
        F.min(t).alias("min_c"),
        F.max(t).alias("max_c"),
        F.avg(t).alias("avg_c"),
        F.avg("feelslike_c").alias("avg_feelslike_c"),
    )


def hourly_temperature_rollup(serving: DataFrame) -> DataFrame:
    """Per place and wall-clock hour: readings and mean, min and max temperature."""
    t = F.col("temperature_c")
    return serving.groupBy("location", hour_of(F.col("localtime")).alias("hour")).agg(
        F.count("*").alias("readings"), F.avg(t).alias("avg_c"), F.min(t).alias("min_c"), F.max(t).alias("max_c")
    )


def rolling_24h_mean(serving: DataFrame) -> DataFrame:
    """Every reading with its place's mean temperature and reading count over (t - 24 h, t].

    Each reading is also copied into the next local day as context, so the range window
    runs per (place, day) with at most two days of rows, whatever a place's volume.
    """
    rows = serving.select("location", "localtime", "temperature_c").withColumn("_us", ntz_micros(F.col("localtime")))
    day = F.to_date(F.col("localtime"))
    staged = rows.select(
        "*", F.explode(F.array(
            F.struct(day.alias("bucket"), F.lit(True).alias("own")),
            F.struct(F.date_add(day, 1).alias("bucket"), F.lit(False).alias("own")),
        )).alias("b")
    ).select("location", "localtime", "temperature_c", "_us", "b.bucket", "b.own")
    w = Window.partitionBy("location", "bucket").orderBy("_us").rangeBetween(-_DAY_US + 1, 0)
    out = staged.select(
        "location", "localtime", "temperature_c", "own",
        F.avg("temperature_c").over(w).alias("mean_24h"),
        F.count("*").over(w).alias("readings_24h"),
    )
    return out.where("own").drop("own")


def monthly_country_extremes(serving: DataFrame) -> DataFrame:
    """Per country and month: hottest and coldest readings and where and when they happened.

    Ties go to the smallest location, then the earliest localtime.
    """
    rows = serving.where(F.col("country").isNotNull() & F.col("temperature_c").isNotNull())
    month = F.trunc(F.col("date"), "month").alias("month")
    agg = rows.groupBy("country", month).agg(
        F.min(F.struct((-F.col("temperature_c")).alias("t"), "location", "localtime")).alias("hi"),
        F.min(F.struct(F.col("temperature_c").alias("t"), "location", "localtime")).alias("lo"),
    )
    return agg.select(
        "country", "month",
        (-F.col("hi.t")).alias("max_c"), F.col("hi.location").alias("max_location"),
        F.col("hi.localtime").alias("max_localtime"),
        F.col("lo.t").alias("min_c"), F.col("lo.location").alias("min_location"),
        F.col("lo.localtime").alias("min_localtime"),
    )


def top_hottest_places(serving: DataFrame, k: int = 10) -> DataFrame:
    """Per local date, the `k` places with the highest daily maximum (ties by location).

    Spark applies the rank limit per partition before the shuffle (window group limit).
    """
    daily = (
        serving.where(F.col("temperature_c").isNotNull())
        .groupBy("date", "location")
        .agg(F.max("temperature_c").alias("max_c"))
    )
    w = Window.partitionBy("date").orderBy(F.col("max_c").desc(), F.col("location").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("date", "rank", "location", "max_c")


def feelslike_gap(serving: DataFrame) -> DataFrame:
    """Per country and local date: mean, max and min of felt minus measured temperature."""
    rows = serving.where(F.col("feelslike_c").isNotNull() & F.col("temperature_c").isNotNull())
    gap = F.col("feelslike_c") - F.col("temperature_c")
    return rows.groupBy("country", "date").agg(
        F.count("*").alias("readings"), F.avg(gap).alias("avg_gap_c"), F.max(gap).alias("max_gap_c"),
        F.min(gap).alias("min_gap_c"),
    )


# Largest difference between a copied Fahrenheit value and the converted Celsius one.
FAHRENHEIT_TOLERANCE = 0.06
AUDIT_RULES = ["duplicate_key", "null_key", "long_text", "date_mismatch", "fahrenheit_off"]


def serving_table_audit(serving: DataFrame) -> DataFrame:
    """Breaches of each declared rule of the serving table; all five rules always listed."""
    def long(c: str):
        return F.length(F.rtrim(F.col(c))) > MAX_TEXT

    c, f = F.col("temperature_c"), F.col("temperature_f")
    counts = serving.agg(
        (F.count("*") - F.count_distinct(F.struct(*SERVING_KEY))).alias("duplicate_key"),
        F.count_if(F.col("location").isNull() | F.col("localtime").isNull()).alias("null_key"),
        F.count_if(long("location") | long("region") | long("country")).alias("long_text"),
        F.count_if(F.col("date").isNull() | (F.col("date") != F.to_date(F.col("localtime")))).alias("date_mismatch"),
        F.count_if(c.isNotNull() & f.isNotNull() & (F.abs(f - (c * 1.8 + 32)) > FAHRENHEIT_TOLERANCE)).alias(
            "fahrenheit_off"
        ),
    )
    pairs = ", ".join(f"'{r}', {r}" for r in AUDIT_RULES)
    return counts.selectExpr(f"stack({len(AUDIT_RULES)}, {pairs}) as (rule, breaches)")


def poll_gaps(serving: DataFrame, hours: float = 6.0) -> DataFrame:
    """Consecutive readings of a place more than `hours` apart, with the gap in hours."""
    rows = serving.select("location", "localtime").withColumn("_us", ntz_micros(F.col("localtime")))
    prev = previous_max(rows, ["location"], "_us", F.col("_us"), F.to_date(F.col("localtime")), "_prev_us")
    gaps = prev.where(F.col("_prev_us").isNotNull()).withColumn(
        "gap_hours", (F.col("_us") - F.col("_prev_us")) / float(_HOUR_US)
    )
    return gaps.where(F.col("gap_hours") > hours).select(
        "location", ntz_from_micros(F.col("_prev_us")).alias("gap_start"), F.col("localtime").alias("gap_end"),
        "gap_hours",
    )


def hourly_grid_fill(readings: DataFrame, key: str = "location") -> DataFrame:
    """Every wall-clock hour between a key's first and last reading, last temperature carried forward.

    Readings are first reduced to one row per (key, hour). Each of these rows then fills the hours up to the
    key's next one, so the readings are computed once and the windows hold only hours that have a reading.
    Readings without a key span a grid, but fill none of its hours.
    """
    t, localtime = F.col("temperature_c"), F.col("localtime")
    hourly = readings.groupBy(key, hour_of(localtime).alias("from")).agg(
        F.max(F.when(t.isNotNull() & localtime.isNotNull(), F.struct(localtime, t))).alias("last"),
    )
    ordered = Window.partitionBy(key).orderBy("from")
    upto = F.lead("from").over(ordered) - F.expr("INTERVAL 1 HOUR")
    carried = F.last("last.temperature_c", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    stretches = hourly.select(key, "from", F.coalesce(upto, "from").alias("upto"), carried.alias("carried"))
    # Readings without a local time have no hours, so their row ends here.
    hours = F.explode(F.sequence("from", "upto", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    keyed = F.col(key).isNotNull()
    return stretches.select(key, "from", "carried", hours).select(
        key, "hour", F.when(keyed, F.col("carried")).alias("temperature_c"), (keyed & (F.col("hour") == F.col("from"))).alias("observed")
    )


def temperature_anomalies(serving: DataFrame, z_limit: float = 3.0, min_rows: int = 10) -> DataFrame:
    """Readings more than `z_limit` population standard deviations from their place's mean for that hour of day."""
    rows = serving.where(F.col("temperature_c").isNotNull()).withColumn("hod", F.hour("localtime"))
    stats = rows.groupBy("location", "hod").agg(
        F.count("*").alias("n"), F.avg("temperature_c").alias("mu"), F.stddev_pop("temperature_c").alias("sd")
    ).where((F.col("n") >= min_rows) & (F.col("sd") > 0))
    scored = rows.join(stats, ["location", "hod"]).withColumn("z", (F.col("temperature_c") - F.col("mu")) / F.col("sd"))
    return scored.where(F.abs("z") > z_limit).select("location", "localtime", "temperature_c", "z")


def temperature_spells(serving: DataFrame, share: int = 10, least_days: int = 3) -> DataFrame:
    """Heat waves and cold spells: runs of at least `least_days` dates that are all hot, or all cold, for their place.

    A date is hot if its maximum is above all but the top `share` percent of the place's daily maxima, and cold if its
    minimum is below the lowest `share` percent of the daily minima. A date without readings ends a spell.
    """
    dated = serving.where(F.col("date").isNotNull() & F.col("temperature_c").isNotNull())
    days = dated.groupBy("location", "date").agg(F.max("temperature_c").alias("high"), F.min("temperature_c").alias("low"))
    # From here on a place has one row for each date.
    place = Window.partitionBy("location")
    upto = lambda column: F.count("*").over(place.orderBy(column).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = days.select("*", upto("high").alias("n_high"), upto("low").alias("n_low"), F.count("*").over(place).alias("n"))
    # The percentile is the least value that enough of the place's values don't exceed, counted in whole numbers.
    hot_limit = F.min(F.when(F.col("n_high") * 100 >= F.col("n") * (100 - share), F.col("high"))).over(place)
    cold_limit = F.min(F.when(F.col("n_low") * 100 >= F.col("n") * share, F.col("low"))).over(place)
    hot = F.when(F.col("high") > F.col("hot_limit"), F.struct(F.lit("hot").alias("kind"), F.col("high").alias("peak")))
    cold = F.when(F.col("low") < F.col("cold_limit"), F.struct(F.lit("cold").alias("kind"), F.col("low").alias("peak")))
    extreme = ranked.select("location", "date", "high", "low", hot_limit.alias("hot_limit"), cold_limit.alias("cold_limit")).select(
        "location", "date", F.inline(F.array_compact(F.array(hot, cold))))
    # Consecutive dates differ from their row number by the same amount.
    number = F.row_number().over(Window.partitionBy("location", "kind").orderBy("date"))
    spells = extreme.withColumn("spell", F.date_sub("date", number)).groupBy("location", "kind", "spell").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("days"),
        F.when(F.col("kind") == "hot", F.max("peak")).otherwise(F.min("peak")).alias("peak_c"),
    )
    return spells.where(F.col("days") >= least_days).drop("spell")


def approx_temperature_quantiles(serving: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country: readings and approximate 10th, 50th and 90th percentiles of temperature.

    Rank error is at most readings / `accuracy`; each result is a value of the group.
    """
    q = F.percentile_approx("temperature_c", [0.1, 0.5, 0.9], accuracy)
    agg = serving.where(F.col("temperature_c").isNotNull()).groupBy("country").agg(
        F.count("*").alias("readings"), q.alias("q")
    )
    return agg.select("country", "readings", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                      F.col("q")[2].alias("p90"))


def preview_rows(serving: DataFrame, n: int = 20) -> DataFrame:
    """The first `n` rows in key order (top-k, no full sort)."""
    return serving.orderBy("localtime", "location").limit(n).select(*SERVING_COLUMNS)


def reconcile_raw_serving(raw_keys: DataFrame, serving: DataFrame) -> DataFrame:
    """Per local date, distinct keys loadable from the raw zone against keys stored."""
    r = raw_keys.select(*SERVING_KEY).distinct().withColumn("in_raw", F.lit(True))
    s = serving.select(*SERVING_KEY).distinct().withColumn("in_stored", F.lit(True))
    both = r.join(s, SERVING_KEY, "full_outer")
    in_raw, in_stored = F.coalesce("in_raw", F.lit(False)), F.coalesce("in_stored", F.lit(False))
    return both.groupBy(F.to_date(F.col("localtime")).alias("date")).agg(
        F.count_if(in_raw).alias("raw_keys"),
        F.count_if(in_stored).alias("stored_keys"),
        F.count_if(in_raw & ~in_stored).alias("raw_only"),
        F.count_if(in_stored & ~in_raw).alias("stored_only"),
    )
