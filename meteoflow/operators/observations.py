"""Raw-zone rows to serving rows, constraints and one row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import parse_local_minute, snapshot_path
from meteoflow.schemas import MAX_TEXT, SERVING_COLUMNS, SERVING_FROM_RAW, SERVING_KEY

# Constraint reasons of the serving table, in the order they are reported.
CONSTRAINT_REASONS = ["null_location", "null_localtime", "location_too_long", "region_too_long", "country_too_long"]


def project_observations(raw: DataFrame) -> DataFrame:
    """Keep and rename the 11 serving columns; values copied, localtime still text.

    A missing source column is an analysis error, never a null column.
    """
    missing = [src for src in SERVING_FROM_RAW.values() if src not in raw.columns]
    if missing:
        raise ValueError(f"raw rows lack columns {missing}")
    return raw.select(*[F.col(src).alias(dst) for dst, src in SERVING_FROM_RAW.items()])


def parse_localtime(raw: DataFrame) -> DataFrame:
    """seq, source_file, localtime_text and the parsed zone-free localtime."""
    return raw.select(
        "seq",
        "source_file",
        F.col("location_localtime").alias("localtime_text"),
        parse_local_minute(F.col("location_localtime")).alias("localtime"),
    )


def snapshot_paths(raw: DataFrame) -> DataFrame:
    """seq, source_file and the snapshot path `<date>/<local time>.parquet` of each raw row."""
    return raw.select("seq", "source_file", snapshot_path(F.col("date"), F.col("location_localtime")).alias("path"))


# Order that picks one row among rows of a key: the first-arrived poll (lowest seq) and,
# among copies of that poll in several files, the copy that landed first.
ARRIVAL_ORDER = ["seq", "landed_at", "source_file"]


def serving_rows(raw: DataFrame, keep: tuple[str, ...] = ("seq", "source_file", "landed_at")) -> DataFrame:
    """Raw rows as serving rows with parsed localtime, keeping lineage columns `keep`."""
    cols = [F.col(src).alias(dst) for dst, src in SERVING_FROM_RAW.items() if dst != "localtime"]
    cols.insert(5, parse_local_minute(F.col("location_localtime")).alias("localtime"))
    return raw.select(*cols, *[F.col(k) for k in keep if k in raw.columns])


def _too_long(c: Column) -> Column:
    return F.length(F.rtrim(c)) > MAX_TEXT


def constraint_reasons() -> Column:
    """Array of the serving-table rules a serving row breaks, in report order (empty when none)."""
    checks = [
        F.when(F.col("location").isNull(), F.lit("null_location")),
        F.when(F.col("localtime").isNull(), F.lit("null_localtime")),
        F.when(_too_long(F.col("location")), F.lit("location_too_long")),
        F.when(_too_long(F.col("region")), F.lit("region_too_long")),
        F.when(_too_long(F.col("country")), F.lit("country_too_long")),
    ]
    return F.array_compact(F.array(*checks))


def check_constraints(raw: DataFrame) -> DataFrame:
    """seq, source_file, reasons for every raw row the serving table would refuse."""
    rows = serving_rows(raw).withColumn("reasons", constraint_reasons())
    return rows.where(F.size("reasons") > 0).select("seq", "source_file", "reasons")


def constraint_breaches_daily(raw: DataFrame) -> DataFrame:
    """Per raw local date and rule: rows the serving table would refuse, and the files they came from."""
    breaches = serving_rows(raw).withColumn("reasons", constraint_reasons()).where(F.size("reasons") > 0)
    return breaches.select("date", "source_file", F.explode("reasons").alias("reason")).groupBy("date", "reason").agg(
        F.count("*").alias("rows"), F.count_distinct("source_file").alias("files")
    )


def split_constraints(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid serving rows, breaches with `reasons`) of serving rows."""
    tagged = rows.withColumn("reasons", constraint_reasons())
    return tagged.where(F.size("reasons") == 0).drop("reasons"), tagged.where(F.size("reasons") > 0)


def first_per_key(
    rows: DataFrame, order: list[str] | None = None, keep_order_cols: bool = True, lineage: tuple[str, ...] = ()
) -> DataFrame:
    """One row per (localtime, location): the values of the row that sorts first by `order`.

    An aggregate of `min(struct(order..., values...))` instead of a ranking window: it
    combines partially before the shuffle, so a hot key never gathers all its rows in one
    task. `order` defaults to `ARRIVAL_ORDER` (the columns of it that `rows` holds); `lineage`
    names columns of the order to return as well.
    """
    order = order or [c for c in ARRIVAL_ORDER if c in rows.columns]
    values = [c for c in SERVING_COLUMNS if c not in SERVING_KEY]
    best = F.min(F.struct(*[F.col(o) for o in order], *[F.col(v) for v in values])).alias("_best")
    out = rows.groupBy(*SERVING_KEY).agg(best)
    cols = [F.col(f"_best.{c}").alias(c) if c not in SERVING_KEY else F.col(c) for c in SERVING_COLUMNS]
    if keep_order_cols:
        cols += [F.col(f"_best.{o}").alias(o) for o in order[:1]]
    return out.select(*cols, *[F.col(f"_best.{c}").alias(c) for c in lineage])


def unmerged_history(raw: DataFrame) -> DataFrame:
    """Valid serving rows with `utc_minute`, one per place (name and coordinates), local minute and UTC minute.

    The serving key merges towns of one name, and polls an hour apart when clocks go back; here each
    keeps its row. The first-arrived row of a key counts.
    """
    key, epoch = ["location", "lat", "lon", "localtime", "utc_minute"], F.col("location_localtime_epoch")
    timed = raw.withColumn("utc_minute", F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(60))))
    valid, _ = split_constraints(serving_rows(timed, (*ARRIVAL_ORDER, "utc_minute")))
    values = [c for c in SERVING_COLUMNS if c not in key]
    first = valid.groupBy(*key).agg(F.min(F.struct(*ARRIVAL_ORDER, *values)).alias("first"))
    return first.select(*[f"first.{c}" if c in values else c for c in SERVING_COLUMNS], "utc_minute")


def keyed_rows(raw: DataFrame) -> DataFrame:
    """Serving rows with both key parts present."""
    return serving_rows(raw).where(F.col("location").isNotNull() & F.col("localtime").isNotNull())


def dedupe_snapshots(raw: DataFrame) -> DataFrame:
    """One row per (localtime, location) with the lowest-seq poll's values and that seq."""
    return first_per_key(keyed_rows(raw))


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Keys carried by two or more distinct polls, with whether the polls disagree.

    Copies of a poll (same seq) are merged first. Disagreement is min(values) != max(values)
    over the polls with null-safe equality, which needs O(1) state per key.
    """
    values = ["region", "country", "lat", "lon", "temperature_c", "temperature_f", "feelslike_c", "feelslike_f"]
    first_copy = F.min(F.struct("landed_at", "source_file", F.struct(*values).alias("v")))
    polls = keyed_rows(raw).groupBy(*SERVING_KEY, "seq").agg(first_copy.getField("v").alias("v"))
    per_key = polls.groupBy(*SERVING_KEY).agg(
        F.count("*").alias("polls"),
        F.min("seq").alias("min_seq"),
        F.max("seq").alias("max_seq"),
        F.min("v").alias("lo"),
        F.max("v").alias("hi"),
    )
    return per_key.where(F.col("polls") > 1).select(
        *SERVING_KEY, "polls", "min_seq", "max_seq", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("conflicting")
    )


def stored_keys(serving: DataFrame) -> DataFrame:
    return serving.select(*SERVING_KEY)


def stored_keys_near(batch: DataFrame, serving: DataFrame) -> DataFrame:
    """Stored keys whose localtime lies within the batch's localtime range.

    Exact for matching keys (the key holds localtime), and the range predicate reaches
    the scan: Parquet skips row groups by their statistics, JDBC gets a WHERE clause.
    A batch without keys needs no stored key at all.
    """
    bounds = batch.agg(F.min("localtime").alias("lo"), F.max("localtime").alias("hi")).first()
    keys = stored_keys(serving)
    if bounds["lo"] is None:
        return keys.limit(0)
    lo, hi = (F.lit(bounds[b].isoformat(sep=" ")).cast("timestamp_ntz") for b in ("lo", "hi"))
    return keys.where(F.col("localtime").between(lo, hi))


def new_keys_only(batch: DataFrame, serving: DataFrame) -> DataFrame:
    """Batch rows whose (localtime, location) is not stored yet; repeats inside the batch stay."""
    return batch.join(stored_keys(serving), SERVING_KEY, "left_anti").select(*batch.columns)


def key_conflicts(raw: DataFrame, serving: DataFrame) -> DataFrame:
    """Raw keys already stored, with the number of batch polls and whether any differs from the stored row."""
    temps = ["temperature_c", "temperature_f", "feelslike_c", "feelslike_f"]
    batch = keyed_rows(raw).select(*SERVING_KEY, "seq", *temps)
    stored = serving.select(*SERVING_KEY, *[F.col(t).alias(f"s_{t}") for t in temps])
    joined = batch.join(stored, SERVING_KEY, "inner")
    differs = None
    for t in temps:
        d = ~F.col(t).eqNullSafe(F.col(f"s_{t}"))
        differs = d if differs is None else (differs | d)
    return joined.groupBy(*SERVING_KEY).agg(
        F.count_distinct("seq").alias("batch_polls"), F.max(differs).alias("differing")
    )
