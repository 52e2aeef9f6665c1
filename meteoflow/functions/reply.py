"""Reply bodies: parse once to VARIANT, classify, and extract typed leaves.

`try_parse_json` keeps the JSON type of every value: integer literals become integer
types, literals with a '.' become DECIMAL and exponents DOUBLE. `schema_of_variant` names
that type, so the fixed reply schema is checked without a second parse and without Python
on the row path. The type text of the reply, its location object and each leaf is
computed once into its own column (`reply_schema_columns`); the checks are then plain
string comparisons that stay inside generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions.timefmt import date_of_text
from meteoflow.schemas import REPLY_LEAVES

# Rejection reasons, in the order they are tested; the first that applies wins.
REASONS = [
    "transport",
    "empty_body",
    "not_json_object",
    "error_message",
    "missing_localtime",
    "bad_localtime",
    "bad_type",
]

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Columns added by `with_reply_schemas`: type text of the reply, of its location object
# and of each of the 39 leaves (null when absent).
ROOT_SCHEMA, LOCATION_SCHEMA = "_s_root", "_s_location"
LEAF_SCHEMAS = [f"_s{i}" for i in range(len(REPLY_LEAVES))]
SCHEMA_COLUMNS = [ROOT_SCHEMA, LOCATION_SCHEMA, *LEAF_SCHEMAS]
_LOCALTIME_SCHEMA = LEAF_SCHEMAS[[p for p, _ in REPLY_LEAVES].index("location.localtime")]


def parse_body(body: Column) -> Column:
    """Body text -> VARIANT, null when the text is not exactly one JSON value.

    Parsing stops after the first value, so the body is parsed as the first element of an array whose second
    is the body's own hash, which no body can bring along: it comes second only if the body ends where its value
    does. The array around the result binds it, which keeps the body from being parsed for each use.
    """
    mark = F.xxhash64(body)
    whole = F.array(F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark.cast("string"), F.lit("]"))))
    ends = lambda values: F.try_variant_get(values, "$[1]", "bigint") == mark
    return F.transform(whole, lambda values: F.when(ends(values), F.try_variant_get(values, "$[0]", "variant")))[0]


def json_path(path: str) -> str:
    return "$." + path if path else "$"


def value_at(v: Column, path: str) -> Column:
    """VARIANT at a dotted path; SQL null when the path is absent."""
    return F.try_variant_get(v, json_path(path), "variant")


def kind_of_schema(s: Column) -> Column:
    """JSON kind from a `schema_of_variant` text (null text: the value is absent).

    One of 'absent', 'null', 'string', 'integer' (integer literal), 'decimal' (any other
    number), 'boolean', 'array', 'object'.
    """
    return (
        F.when(s.isNull(), F.lit("absent"))
        .when(s == "VOID", F.lit("null"))
        .when(s == "STRING", F.lit("string"))
        .when(s.isin(*_INTEGER_TYPES), F.lit("integer"))
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), F.lit("decimal"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("string"))
    )


def json_kind(value: Column) -> Column:
    """JSON kind of a VARIANT value (see `kind_of_schema`)."""
    return kind_of_schema(F.schema_of_variant(value))


def is_object(v: Column, path: str = "") -> Column:
    """True when the value at `path` is a JSON object (false when absent or another kind)."""
    return F.coalesce(F.schema_of_variant(value_at(v, path)).startswith("OBJECT"), F.lit(False))


def kind_fits(kind: Column, spark_type: str) -> Column:
    """Whether a JSON kind is acceptable for a leaf of the fixed reply schema."""
    if spark_type == "string":
        return kind == "string"
    if spark_type == "double":
        return kind.isin("integer", "decimal")
    return kind == "integer"


# Type texts each schema type accepts, absent (read as VOID) and JSON null included.
_ACCEPTED_TEXT = {
    "string": r"^(VOID|STRING)$",
    "double": r"^(VOID|TINYINT|SMALLINT|INT|BIGINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$",
    "bigint": r"^(VOID|TINYINT|SMALLINT|INT|BIGINT)$",
}


def schema_fits(s: Column, spark_type: str) -> Column:
    """Whether a leaf's type text is acceptable for its schema type; absent and JSON null are.

    The text is referenced once, so the check stays cheap even where the optimizer
    substitutes the expression that computes it.
    """
    return F.coalesce(s, F.lit("VOID")).rlike(_ACCEPTED_TEXT[spark_type])


def reply_schema_columns(v: Column, body: Column) -> list[Column]:
    """Type texts of the reply, its location object and each of the 39 leaves.

    A body that parsed is an object exactly when its first non-blank character is '{',
    which is far cheaper than naming the type of the whole document.
    """
    return [
        F.when(v.isNotNull() & body.rlike(r"^\s*\{"), F.lit("OBJECT")).otherwise(F.lit(None)).alias(ROOT_SCHEMA),
        F.schema_of_variant(value_at(v, "location")).alias(LOCATION_SCHEMA),
        *[F.schema_of_variant(value_at(v, p)).alias(n) for (p, _), n in zip(REPLY_LEAVES, LEAF_SCHEMAS)],
    ]


def with_reply_schemas(parsed: DataFrame) -> DataFrame:
    """Add the `reply_schema_columns` of `_v` to a frame that holds it."""
    return parsed.select("*", *reply_schema_columns(F.col("_v"), F.col("body")))


def drop_reply_schemas(df: DataFrame) -> DataFrame:
    return df.drop(ROOT_SCHEMA, LOCATION_SCHEMA, *LEAF_SCHEMAS)


def leaf_kind(i: int) -> Column:
    """JSON kind of leaf `i` (needs `with_reply_schemas`)."""
    return kind_of_schema(F.col(LEAF_SCHEMAS[i]))


def any_leaf_wrong_type() -> Column:
    """Whether any leaf holds a JSON kind its schema type refuses (needs `with_reply_schemas`)."""
    fits = [schema_fits(F.col(n), t) for (_, t), n in zip(REPLY_LEAVES, LEAF_SCHEMAS)]
    return ~reduce(lambda a, b: a & b, fits)


def rejection_reason(status: Column, body: Column, v: Column) -> Column:
    """First reason a reply cannot become an observation, or null when it is accepted.

    Needs `_v` = `parse_body(body)` and the columns of `with_reply_schemas`.
    """
    root, location = F.col(ROOT_SCHEMA), F.col(LOCATION_SCHEMA)
    localtime_text = F.try_variant_get(v, "$.location.localtime", "string")
    return (
        F.when(status.isNull(), F.lit("transport"))
        .when(body.isNull() | body.rlike(r"^\s*$"), F.lit("empty_body"))
        .when(~F.coalesce(root, F.lit("")).startswith("OBJECT"), F.lit("not_json_object"))
        .when(~F.coalesce(location, F.lit("")).startswith("OBJECT"), F.lit("error_message"))
        .when(F.coalesce(F.col(_LOCALTIME_SCHEMA), F.lit("")) != "STRING", F.lit("missing_localtime"))
        .when(date_of_text(localtime_text).isNull(), F.lit("bad_localtime"))
        .when(any_leaf_wrong_type(), F.lit("bad_type"))
    )


def typed_leaf(v: Column, path: str, spark_type: str) -> Column:
    """Leaf value cast to its schema type; null when absent, JSON null or not castable."""
    return F.try_variant_get(v, json_path(path), spark_type)
