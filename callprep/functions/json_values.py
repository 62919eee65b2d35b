"""Spark-side access to canonical JSON text.

Columns handled here hold compact JSON produced by :mod:`json_repair` (or any
valid JSON without duplicate keys).  Values are passed around as *exact JSON
text*: strings keep their quotes, objects keep key order and numbers keep their
spelling, so ``1.0`` stays a float and ``"7"`` stays distinct from ``7``.

Spark's ``from_json`` into ``map<string,string>`` keeps key order and raw
nested text but unquotes strings; parsing the same text into
``map<string,variant>`` tells which values were strings.  Zipping the two
gives exact JSON for every entry without leaving the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBJECT, ARRAY, STRING, BOOLEAN, NULL, NUMBER = (
    "object", "array", "string", "boolean", "null", "number",
)


# First character of strings that stand for numbers whose spelling Spark's JSON functions would change.
# It is one of the code points that Unicode sets aside for use inside programs.
NUMBER_MARK = "\ufdd0"


def as_written(c: Column) -> Column:
    """JSON text with marked numbers as numbers again."""
    plain = F.regexp_replace(c, f'"{NUMBER_MARK}(-?[0-9][0-9.eE+-]*)"', "$1")
    return F.when(c.contains(NUMBER_MARK), plain).otherwise(c)


def kind(c: Column) -> Column:
    """JSON type of a JSON text, from its first character; NULL for NULL."""
    first = F.substring(c, 1, 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(first == "{", OBJECT)
        .when(first == "[", ARRAY)
        .when(is_string(c), STRING)
        .when(first.isin("t", "f"), BOOLEAN)
        .when(first == "n", NULL)
        .otherwise(NUMBER)
    )


# Compact JSON texts are told apart by their first character alone; these
# tests keep generated code small where a value's kind is checked many times.

def is_object(c: Column) -> Column:
    return c.startswith("{")


def is_array(c: Column) -> Column:
    return c.startswith("[")


def is_string(c: Column) -> Column:
    return c.startswith('"') & ~c.startswith(f'"{NUMBER_MARK}')


def is_truthy(c: Column) -> Column:
    """Python truthiness of a JSON value: not null, false, 0, "", [] or {}."""
    return (
        F.when(c.isNull(), F.lit(False))
        .when(c.isin("{}", "[]", '""', "false", "null"), F.lit(False))
        .when(c.startswith("{") | c.startswith("[") | is_string(c) | c.startswith("t"), F.lit(True))
        .otherwise(F.coalesce(F.translate(c, f'"{NUMBER_MARK}', "").try_cast("double") != 0, F.lit(True)))
    )


def first_truthy(values: list[Column]) -> Column:
    """Python's ``a or b or c`` over JSON values; NULL when none is truthy."""
    if not values:
        return F.lit(None).cast("string")
    return F.coalesce(*[F.when(is_truthy(v), v) for v in values])


def quote(s: Column) -> Column:
    """JSON string literal for a text value."""
    wrapped = F.to_json(F.array(s))
    return F.when(s.isNotNull(), F.substring(wrapped, F.lit(2), F.length(wrapped) - 2))


def unquote(c: Column) -> Column:
    """Text of a JSON string literal."""
    return F.get(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>"), 0)


def as_text(c: Column) -> Column:
    """A JSON value as text: strings unquoted, anything else as its JSON."""
    return F.when(is_string(c), unquote(c)).otherwise(as_written(c))


def _exact(raw: Column, typed: Column) -> Column:
    return (
        F.when(F.is_variant_null(typed), F.lit("null"))
        .when(F.schema_of_variant(typed) == "STRING", F.to_json(typed))
        .otherwise(raw)
    )


def entries(c: Column) -> Column:
    """``array<struct<key, value>>`` of an object's entries in order, values as
    exact JSON; NULL when ``c`` is not an object."""
    zipped = F.arrays_zip(
        F.map_entries(F.from_json(c, "map<string,string>")),
        F.map_values(F.from_json(c, "map<string,variant>")),
    )
    return F.transform(
        zipped,
        lambda z: F.struct(
            z["0"]["key"].alias("key"),
            _exact(z["0"]["value"], z["1"]).alias("value"),
        ),
    )


def object_map(c: Column) -> Column:
    """``map<string,string>`` of an object's entries as exact JSON values."""
    return F.map_from_entries(entries(c))


def items(c: Column) -> Column:
    """``array<string>`` of an array's elements as exact JSON; NULL for non-arrays."""
    zipped = F.arrays_zip(
        F.from_json(c, "array<string>"), F.from_json(c, "array<variant>")
    )
    return F.transform(zipped, lambda z: _exact(z["0"], z["1"]))


def first_item(c: Column) -> Column:
    """First element of a non-empty JSON array as exact JSON."""
    return F.get(items(c), 0)


def _finite(c: Column, kind: T.DataType) -> Column:
    """A typed value with NaN and infinities as NULL, at every depth."""
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)
    if isinstance(kind, T.ArrayType):
        return F.transform(c, lambda x: _finite(x, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.transform_values(c, lambda _, x: _finite(x, kind.valueType))
    if isinstance(kind, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_finite(c[f.name], f.dataType).alias(f.name) for f in kind]))
    return c


def is_nested(kind: T.DataType) -> bool:
    return isinstance(kind, (T.ArrayType, T.MapType, T.StructType))


def from_typed(c: Column, kind: T.DataType) -> Column:
    """Compact JSON of a nested cell of type ``kind``; null fields are written, NaN and infinities are null."""
    floats = any(x in kind.simpleString() for x in ("double", "float"))
    return F.to_json(_finite(c, kind) if floats else c, {"ignoreNullFields": "false"})


def flat_cells(df: DataFrame) -> DataFrame:
    """``df`` with every nested column as JSON text."""
    return df.select(*[from_typed(F.col(f.name), f.dataType).alias(f.name) if is_nested(f.dataType) else F.col(f.name)
                       for f in df.schema])


def build_object(pairs: list[tuple[str, Column]]) -> Column:
    """Compact JSON object from (key, exact JSON value) pairs, in order."""
    parts = []
    for i, (key, value) in enumerate(pairs):
        parts.append(F.lit(("," if i else "{") + '"' + key + '":'))
        parts.append(value)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def entries_to_object(es: Column) -> Column:
    """Compact JSON object from an ``array<struct<key, value>>`` of entries."""
    return F.concat(
        F.lit("{"),
        F.array_join(F.transform(es, lambda e: F.concat(quote(e["key"]), F.lit(":"), e["value"])), ","),
        F.lit("}"),
    )


def array_of(elements: Column) -> Column:
    """Compact JSON array from an ``array<string>`` of exact JSON values."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))
