"""The tools a record offers or a chat transcript calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_values as J


def _text(value: Column, path: str) -> Column:
    """The text at ``path``; NULL where there is none or another kind of value."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))


def offered_names(tools: Column) -> Column:
    """Distinct text names of the objects in a JSON array; empty where it offers none."""
    listed = F.try_variant_get(F.try_parse_json(tools), "$", "array<variant>")
    names = F.transform(listed, lambda tool: _text(tool, "$.name"))
    return F.coalesce(F.array_distinct(F.filter(names, lambda name: name.isNotNull())), F.array().cast("array<string>"))


def called_names(messages: Column) -> Column:
    """Distinct non-empty names of all tools that a typed transcript's assistant turns call, in any of their calls."""
    def names_of(turn: Column) -> Column:
        return F.coalesce(F.transform(turn["tool_calls"], lambda call: call["function"]["name"]), F.array().cast("array<string>"))

    names = F.flatten(F.transform(F.filter(messages, lambda turn: turn["role"] == "assistant"), names_of))
    return F.coalesce(F.array_distinct(F.filter(names, lambda name: name != "")), F.array().cast("array<string>"))


def tool_definitions(records: DataFrame) -> DataFrame:
    """``(tool, description, definition)`` of every tool with a non-empty text name that any record offers.

    Of differing descriptions the smallest counts, and of the JSON definitions with it the smallest.
    """
    listed = records.select(F.explode(J.items(F.col("tools"))).alias("definition")).distinct()
    parsed = F.try_parse_json("definition")
    named = listed.select("definition", _text(parsed, "$.name").alias("tool"), _text(parsed, "$.description").alias("description"))
    order = F.struct(F.isnull("description"), "description", "definition")
    return named.where(F.col("tool") != "").groupBy("tool").agg(
        F.min("description").alias("description"), F.min_by("definition", order).alias("definition"))


def word_runs(text: Column) -> Column:
    """Runs of letters and digits, lower-cased, repeats kept; ``get_user_id`` has three."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def words(text: Column) -> Column:
    """Distinct runs of letters and digits, lower-cased."""
    return F.array_distinct(word_runs(text))
