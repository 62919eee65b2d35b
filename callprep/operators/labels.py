"""Tool labels: the stratum every sampler and report groups by."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import py_strip

UNKNOWN_LABEL = "__UNKNOWN__"
DEFAULT_TOOL_KEY = "tool_name"
_SIMPLE_KEY = re.compile(r"^[A-Za-z0-9_\-]+$")


def strict_json_variant(text: Column) -> Column:
    """VARIANT of ``text`` when it is exactly one strict JSON value, else NULL.

    ``try_parse_json`` stops after the first value and ignores what follows,
    so the text is parsed inside ``[text,0]`` and ``[text,1]``: only a single
    complete value leaves the sentinel in the second slot of both arrays.
    Duplicate keys keep the last value under the session setting applied by
    :func:`callprep.session.prepare`.
    """
    v0 = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    v1 = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",1]")))
    single = (F.try_variant_get(v0, "$[1]", "int") == 0) & (F.try_variant_get(v1, "$[1]", "int") == 1)
    return F.when(single, F.try_variant_get(v0, "$[0]", "variant"))


def _string_at(value: Column, path: str) -> Column:
    node = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def tool_label(gold_call: Column, tool_key: str = DEFAULT_TOOL_KEY) -> Column:
    """Name of the tool a JSON gold call invokes, else ``__UNKNOWN__``.

    Takes the object, or the first element of an array when that is an
    object, and returns the first JSON string among ``tool_key`` and
    ``name``.  The empty string is a valid label; numbers, Python literals,
    NaN, trailing text, blanks and NULL give ``__UNKNOWN__``.
    """
    if not _SIMPLE_KEY.match(tool_key):
        raise ValueError(f"unsupported tool key {tool_key!r}")
    value = strict_json_variant(gold_call)
    keys = [tool_key, "name"] if tool_key != "name" else ["name"]
    paths = [f'$["{k}"]' for k in keys] + [f'$[0]["{k}"]' for k in keys]
    return F.coalesce(*[_string_at(value, p) for p in paths], F.lit(UNKNOWN_LABEL))


def with_label(df: DataFrame, gold_col: str = "gold_call", tool_key: str = DEFAULT_TOOL_KEY,
               out: str = "label") -> DataFrame:
    """Add the tool label of ``gold_col`` as column ``out``."""
    return df.withColumn(out, tool_label(F.col(gold_col), tool_key))


def label_name_collisions(labelled: DataFrame, label: str = "label") -> DataFrame:
    """``(key, label, n)`` for labels that differ only in case or outer white space.

    Sampling treats such labels as separate strata; listing them shows where a
    tool is split across spellings.  ``key`` is the lower-cased, stripped label.
    """
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("n"))
    keyed = counts.withColumn("key", F.lower(py_strip(F.col(label))))
    spellings = Window.partitionBy("key")
    return (
        keyed.withColumn("_spellings", F.count(F.lit(1)).over(spellings))
        .filter(F.col("_spellings") > 1)
        .select("key", label, "n")
    )
