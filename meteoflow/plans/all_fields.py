"""A raw zone that keeps every field the service sends, each as a typed column.

The columns follow the replies: each landing takes its schema from the replies it lands, so a field that the
service adds gets a column from its first reply on. Landings of the same schema share a folder, and a small record
beside the folders names the columns of each. Reading joins them: rows landed before a field appeared have null there,
and a field whose type changed has the narrowest type that holds all its values.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoflow.functions.reply import kind_of_schema
from meteoflow.functions.timefmt import date_of_text
from meteoflow.operators.replies import classify_replies, quarantined_replies
from meteoflow.operators.reply_reports import count_shapes, leaf_types, shape_node_counts
from meteoflow.plans.load import fingerprint
from meteoflow.schemas import REPLY_LEAVES
from meteoflow.session import checkpoint_root
from meteoflow.sinks.parquet import overwrite_keyed_partition, table_exists, write_partitioned

RECORD = "path string, type string, name string, version string"


class Field(NamedTuple):
    """A leaf of the replies: its dotted path, the keys that lead to it, and its type ('array' and 'string' are text)."""

    path: str
    keys: tuple[str, ...]
    type: str


def stored_type(kind: str) -> str:
    return kind if kind in ("bigint", "double", "boolean") else "string"


def wider(a: str, b: str) -> str:
    """The type that holds the values of both."""
    return a if a == b else "double" if {a, b} == {"bigint", "double"} else "string"


def column_names(paths: Iterable[str]) -> dict[str, str]:
    """A column name for each path: the path itself, numbered where names differ in case only or meet `seq` or `date`."""
    taken, names = {"seq", "date"}, {}
    for path in sorted(paths):
        name, number = path, 1
        while name.lower() in taken:
            number += 1
            name = f"{path}~{number}"
        taken.add(name.lower())
        names[path] = name
    return names


def quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def reply_fields(accepted: DataFrame) -> list[Field]:
    """All leaves of accepted replies (`classify_replies` rows), with the declared leaves whether seen or not.

    Raises ValueError if a key that holds a dot and a nested leaf give one path.
    """
    declared = dict(REPLY_LEAVES)
    fields = {path: Field(path, tuple(path.split(".")), kind) for path, kind in REPLY_LEAVES}
    # One row for each column of the table to be written.
    for row in leaf_types(shape_node_counts(count_shapes(accepted))).collect():
        ways = {tuple(keys) for keys in row["keys"]} | ({fields[row["path"]].keys} if row["path"] in declared else set())
        if len(ways) > 1:
            raise ValueError(f"several fields have the path {row['path']!r}: {sorted(ways)}")
        fields.setdefault(row["path"], Field(row["path"], ways.pop(), row["type"]))
    return sorted(fields.values())


def field_value(field: Field) -> Column:
    """The value of a field in the parsed body `_v`, null where it is absent, JSON null or an object."""
    named = all(re.fullmatch(r"[^'?]+", key) for key in field.keys)
    path = "$" + "".join(f"['{key}']" for key in field.keys)
    if named:
        value = F.try_variant_get("_v", path, "variant")
    else:
        # Keys that a path can't express are looked up one by one.
        value = reduce(lambda at, key: F.try_variant_get(at, "$", "map<string,variant>")[key], field.keys, F.col("_v"))
    if stored_type(field.type) != "string" or field.path in dict(REPLY_LEAVES):
        return F.try_variant_get(value, "$", stored_type(field.type))
    kind, text = kind_of_schema(F.schema_of_variant(value)), F.try_variant_get(value, "$", "string")
    # The body's own text keeps 30.0 apart from 30, which parsed values don't.
    as_sent = F.coalesce(F.get_json_object("body", path), text) if named else text
    return F.when(kind == "string", text).when(~kind.isin("absent", "null", "object"), as_sent)


def _versions(spark: SparkSession, root: str) -> dict[str, list]:
    """The recorded columns of each schema under `root`."""
    if not table_exists(spark, f"{root}/fields"):
        return {}
    found: dict[str, list] = {}
    for row in spark.read.schema(RECORD).parquet(f"{root}/fields").collect():
        found.setdefault(row["version"], []).append(row)
    return {version: rows for version, rows in sorted(found.items()) if table_exists(spark, f"{root}/rows/{version}")}


def _rows(spark: SparkSession, root: str, version: str, columns: list) -> DataFrame:
    types = [T.StructField(c["name"], T.StructType.fromDDL(f"c {stored_type(c['type'])}")[0].dataType) for c in columns]
    schema = T.StructType([T.StructField("seq", T.LongType()), *types, T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(f"{root}/rows/{version}")


def land_all_fields(replies: DataFrame, root: str, quarantine_root: str) -> None:
    """Append accepted replies with all their fields to the zone at `root`, by local date; quarantine the others.

    Replies already landed there (same date and seq) are skipped, so a repeated or resumed landing adds no row twice.
    """
    spark = replies.sparkSession
    checkpoint_root(spark)
    classified = classify_replies(replies).persist(StorageLevel.MEMORY_AND_DISK)
    overwrite_keyed_partition(quarantined_replies(classified), quarantine_root, "run_id", fingerprint(replies, "seq"))
    accepted = classified.where(F.col("reason").isNull())
    fields = reply_fields(accepted)
    names = column_names(field.path for field in fields)
    day = date_of_text(F.try_variant_get("_v", "$.location.localtime", "string"))
    landed = accepted.select("seq", *[field_value(f).alias(names[f.path]) for f in fields], day.alias("date"))
    stored = [_rows(spark, root, version, columns).select("date", "seq") for version, columns in _versions(spark, root).items()]
    if stored:
        landed = landed.join(reduce(DataFrame.union, stored), ["date", "seq"], "left_anti").checkpoint()
    record = [(f.path, f.type, names[f.path]) for f in fields]
    version = "v" + hashlib.sha256(repr(record).encode()).hexdigest()[:16]
    # The record goes first: rows without one couldn't be read, while a record without rows is passed over.
    overwrite_keyed_partition(spark.createDataFrame(record, "path string, type string, name string").coalesce(1), f"{root}/fields", "version", version)
    write_partitioned(landed, f"{root}/rows/{version}")
    classified.unpersist()


def read_all_fields(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, tuple[str, str]]]:
    """The whole zone as one table (seq, a column for each field, date), and the path and type of each column."""
    versions = _versions(spark, root)
    types: dict[str, str] = {}
    for column in (c for columns in versions.values() for c in columns):
        types[column["path"]] = wider(types.get(column["path"], column["type"]), column["type"])
    names, parts = column_names(types), []
    for version, columns in versions.items():
        own = {c["path"]: quoted(c["name"]) for c in columns}
        values = [own.get(path, F.lit(None)).cast(stored_type(types[path])).alias(names[path]) for path in names]
        parts.append(_rows(spark, root, version, columns).select("seq", *values, "date"))
    table = reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], "seq long, date date")
    return table, {names[path]: (path, types[path]) for path in names}


def field_values(table: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row for each non-null field of a row: seq, path, type, and the value as `number` or `text`."""
    entries = []
    for name, (path, kind) in columns.items():
        number, value = kind in ("bigint", "double"), quoted(name)
        entry = F.struct(
            F.lit(path).alias("path"), F.lit(kind).alias("type"),
            (value if number else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if number else value).cast("string").alias("text"),
        )
        entries.append(F.when(value.isNotNull(), entry))
    empty = F.array().cast("array<struct<path:string,type:string,number:double,text:string>>")
    return table.select("seq", F.inline(F.array_compact(F.array(*entries)) if entries else empty))
