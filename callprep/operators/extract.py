"""Extract query, tool list and gold call from raw records of many shapes.

Raw tables name the same thing differently from row to row, so each field is
looked up through an ordered list of alias columns; the first usable value
wins.  Cells are parsed leniently (JSON or Python literal) once, then every
rule below is a Spark expression over canonical JSON text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import json_values as J
from ..functions.json_repair import (
    repair_json,
    repair_json_value,
    repair_messages,
    strict_json_value,
)
from ..functions.text import first_non_blank, first_truthy_text, is_truthy_text, non_blank

# Column names that may carry each field, in priority order.
QUERY_ALIASES = ["query", "prompt", "question", "input", "instruction", "user_query", "inputs", "task"]
TOOLS_ALIASES = [
    "tools", "tool_definitions", "tool_defs", "tools_json", "tool_schema",
    "function_definitions", "available_tools", "tool_list",
]
ANSWER_ALIASES = [
    "answers", "answer", "calls", "tool_calls", "gold_calls", "gold_actions",
    "target", "gold", "gold_call",
]
# Flat records: the called tool's name and its arguments as separate columns.
FLAT_NAME_COLUMNS = ["tool_name", "function_name", "name"]
FLAT_ARGUMENT_COLUMNS = ["arguments", "args", "parameters"]
# Keys of a call object holding the tool name and the arguments.
CALL_NAME_KEYS = ["tool_name", "name", "function_name"]
CALL_ARGUMENT_KEYS = ["arguments", "args", "parameters"]

MESSAGES_COLUMN = "messages"
EMPTY_OBJECT = "{}"


def _present(df: DataFrame, names: list[str], *, strings_only: bool = False) -> list[str]:
    """Alias columns that exist in ``df`` (names are matched case-sensitively)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    found = [n for n in names if n in types]
    if strings_only:
        found = [n for n in found if isinstance(types[n], T.StringType)]
    return found


PARSED_PREFIX = "__json_"


def json_cell(df: DataFrame, name: str) -> Column:
    """A raw cell as canonical JSON: text parsed leniently, nested values serialized.

    Uses the column added by :func:`with_parsed_cells` when there is one.
    """
    if PARSED_PREFIX + name in df.columns:
        return F.col(PARSED_PREFIX + name)
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.StringType):
        return repair_json(F.col(name), marked=True)
    if J.is_nested(dtype):
        return J.from_typed(F.col(name), dtype)
    return F.lit(None).cast("string")


def with_parsed_cells(df: DataFrame) -> DataFrame:
    """Parse every alias text column (and a text transcript) leniently in one step.

    All cells go through one batch of the Python parser per partition instead
    of one batch per extraction rule, which keeps the number of Python round
    trips per row at two (lenient cells, then strict argument texts).  The
    added ``__json_<name>`` columns are picked up by the extraction rules.
    """
    names = _present(df, TOOLS_ALIASES + ANSWER_ALIASES + FLAT_ARGUMENT_COLUMNS, strings_only=True)
    cells = {PARSED_PREFIX + n: repair_json(F.col(n), marked=True) for n in names}
    if MESSAGES_COLUMN in df.columns and isinstance(df.schema[MESSAGES_COLUMN].dataType, T.StringType):
        cells[PARSED_PREFIX + MESSAGES_COLUMN] = repair_messages(F.col(MESSAGES_COLUMN), marked=True)
    return df.withColumns(cells) if cells else df


def parsed_columns(df: DataFrame) -> list[str]:
    """The columns added by :func:`with_parsed_cells`."""
    return [c for c in df.columns if c.startswith(PARSED_PREFIX)]


def wrap_raw(value: Column) -> Column:
    """``{"_raw": value}`` for arguments that are not an object."""
    return J.build_object([("_raw", value)])


class _Temp:
    """Names for intermediate columns of one staged extraction, dropped at the end."""

    def __init__(self, out: str):
        self.prefix = f"__{out}_"
        self.names: list[str] = []

    def __call__(self, name: str) -> str:
        full = self.prefix + name
        self.names.append(full)
        return full


# ---------------------------------------------------------------- query

def query_from_aliases(df: DataFrame) -> Column:
    """First alias column holding non-blank text, stripped of Python white space.

    Only text columns count; a numeric column is skipped, not cast.
    """
    return first_non_blank([F.col(n) for n in _present(df, QUERY_ALIASES, strings_only=True)])


# ---------------------------------------------------------------- tools

def tools_from_map(tools: Column) -> Column:
    """Reshape ``{name: spec}`` JSON into a list of named specs.

    Each entry becomes ``{"name": key, ...spec}``; a spec's own ``name`` keeps
    the first position but overrides the key, and a spec that is not an object
    contributes only the name.  ``{}`` gives ``[]``.  ``tools`` should be a
    column reference: it is used more than once.
    """
    staged = F.transform(
        J.entries(tools),
        lambda e: F.struct(
            e["key"].alias("key"),
            F.when(J.is_object(e["value"]), J.entries(e["value"])).alias("fields"),
        ),
    )

    def spec(s: Column) -> Column:
        own_name = F.get(F.filter(s["fields"], lambda x: x["key"] == "name"), 0)["value"]
        rest = F.transform(
            F.filter(s["fields"], lambda x: x["key"] != "name"),
            lambda x: F.concat(J.quote(x["key"]), F.lit(":"), x["value"]),
        )
        head = F.concat(F.lit('{"name":'), F.coalesce(own_name, J.quote(s["key"])))
        return F.when(
            F.size(rest) > 0, F.concat(head, F.lit(","), F.array_join(rest, ","), F.lit("}"))
        ).otherwise(F.concat(head, F.lit("}")))

    return J.as_written(J.array_of(F.transform(staged, spec)))


def _flat_name(df: DataFrame, number: Callable[[Column], Column]) -> Column:
    """The first truthy flat name column; where that holds a number, ``number`` of it."""
    chosen = F.lit(None).cast("string")
    for n in reversed(_present(df, FLAT_NAME_COLUMNS)):
        c, dtype = F.col(n), df.schema[n].dataType
        if isinstance(dtype, T.StringType):
            chosen = F.when(is_truthy_text(c), c).otherwise(chosen)
        elif isinstance(dtype, T.NumericType):
            chosen = F.when(c != 0, number(c)).otherwise(chosen)
    return chosen


def tools_from_name(df: DataFrame) -> Column:
    """``[{"name": n}]`` from the first truthy flat name column, stripped.

    White space alone is truthy and wins, then strips to nothing, giving NULL.
    A number other than 0 wins, too, but names no tool.
    """
    name = non_blank(_flat_name(df, lambda _: F.lit(None).cast("string")))
    return F.when(name.isNotNull(), F.concat(F.lit('[{"name":'), J.quote(name), F.lit("}]")))


def with_tools_from_aliases(df: DataFrame, out: str = "tools") -> DataFrame:
    """Add the tool list from the first alias column holding a JSON array or object.

    An array is returned unchanged even when empty; an object is reshaped by
    :func:`tools_from_map`; otherwise fall back to :func:`tools_from_name`.
    """
    tmp = _Temp(out)
    cells = {tmp(f"cell{i}"): json_cell(df, n) for i, n in enumerate(_present(df, TOOLS_ALIASES))}
    staged = df.withColumns(cells) if cells else df
    chosen = tmp("chosen")
    staged = staged.withColumn(chosen, F.coalesce(
        *[F.when((J.is_array(F.col(c)) | J.is_object(F.col(c))), F.col(c)) for c in cells],
        F.lit(None).cast("string"),
    ))
    c = F.col(chosen)
    staged = staged.withColumn(out, F.when(J.is_array(c), J.as_written(c))
                               .when(J.is_object(c), tools_from_map(c))
                               .otherwise(tools_from_name(df)))
    return staged.drop(*tmp.names)


# ---------------------------------------------------------------- calls

def with_normalized_call(df: DataFrame, call: str, out: str) -> DataFrame:
    """Add ``out``: the JSON call object in column ``call`` as ``{"name", "arguments"}``.

    The name is the first truthy of ``tool_name``, ``name``, ``function_name``
    rendered as text.  Arguments are the first truthy of ``arguments``,
    ``args``, ``parameters`` (default ``{}``): an object is kept, text holding
    a strict JSON object is parsed, anything else is wrapped as ``{"_raw": v}``.
    NULL when the value is not an object or has no truthy name.
    """
    return with_normalized_calls(df, [(call, out)])


def with_normalized_calls(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """:func:`with_normalized_call` for several ``(call, out)`` columns at once.

    Each stage is one projection over all calls, so the strict parses of
    argument texts share a single Python batch.
    """
    tmp = _Temp("calls")
    names = [(tmp(f"fields{i}"), tmp(f"name{i}"), tmp(f"args{i}"), tmp(f"parsed{i}")) for i in range(len(pairs))]
    staged = df.withColumns({f: J.object_map(F.col(call)) for (call, _), (f, _, _, _) in zip(pairs, names)})
    stage2 = {}
    for f, name, args, _ in names:
        m = F.col(f)
        stage2[name] = J.first_truthy([F.try_element_at(m, F.lit(k)) for k in CALL_NAME_KEYS])
        stage2[args] = J.first_truthy([F.try_element_at(m, F.lit(k)) for k in CALL_ARGUMENT_KEYS])
    staged = staged.withColumns(stage2)
    staged = staged.withColumns({
        parsed: strict_json_value(F.when(J.is_string(F.col(args)), J.unquote(F.col(args))), marked=True)
        for _, _, args, parsed in names
    })
    outputs = {}
    for (_, out), (_, name, args, parsed) in zip(pairs, names):
        a, p = F.col(args), F.col(parsed)
        arguments = (
            F.when(a.isNull(), F.lit(EMPTY_OBJECT))
            .when(J.is_object(a), a)
            .when(J.is_string(a),
                  F.when(J.is_object(p), p).when(p.isNotNull(), wrap_raw(p)).otherwise(wrap_raw(a)))
            .otherwise(wrap_raw(a))
        )
        outputs[out] = F.when(
            F.col(name).isNotNull(),
            J.as_written(J.build_object([("name", J.quote(J.as_text(F.col(name)))), ("arguments", arguments)])),
        )
    return staged.withColumns(outputs).drop(*tmp.names)


def offered_call(answer: Column) -> Column:
    """The call an answer cell offers: first element of a non-empty array, or the object.

    ``answer`` should be a column reference.
    """
    return F.when(J.is_array(answer), J.first_item(answer)).when(J.is_object(answer), answer)


def with_gold_from_answers(df: DataFrame, out: str = "gold_call", calls_out: str | None = None) -> DataFrame:
    """Add the gold call from the first answer column whose offered call normalizes.

    Only the first call of a list is examined; an unusable one moves on to
    the next column, not to the next call.  ``{"function": ...}`` wrappers are
    not unwrapped.  With ``calls_out``, also add how many calls the chosen
    answer held (its list length, or 1 for a single call object).
    """
    tmp = _Temp(out)
    present = _present(df, ANSWER_ALIASES)
    cells = {tmp(f"cell{i}"): json_cell(df, n) for i, n in enumerate(present)}
    staged = df.withColumns(cells) if cells else df
    offered = {tmp(f"offered{i}"): offered_call(F.col(c)) for i, c in enumerate(cells)}
    staged = staged.withColumns(offered) if offered else staged
    pairs = [(o, tmp(f"call{i}")) for i, o in enumerate(offered)]
    if pairs:
        staged = with_normalized_calls(staged, pairs)
    staged = staged.withColumn(out, F.coalesce(*[F.col(c) for _, c in pairs], F.lit(None).cast("string")))
    if calls_out:
        held = [
            F.when(F.col(call).isNotNull(),
                   F.when(J.is_array(F.col(cell)), F.size(F.from_json(F.col(cell), "array<string>")))
                   .otherwise(F.lit(1)))
            for cell, (_, call) in zip(cells, pairs)
        ]
        staged = staged.withColumn(calls_out, F.coalesce(*held, F.lit(None).cast("int")).cast("long"))
    return staged.drop(*tmp.names)


def with_gold_from_fields(df: DataFrame, out: str = "gold_call", only_if: Column | None = None) -> DataFrame:
    """Add the gold call built from flat tool-name and argument columns.

    Name: first truthy of ``tool_name``, ``function_name``, ``name``, kept as
    is, numbers as text.  Arguments: first truthy of ``arguments``, ``args``,
    ``parameters``, text parsed leniently and nested values taken as they are;
    falsy or unparsable gives ``{}``, a truthy non-object gives ``{"_raw": value}``.  ``only_if`` limits the work to rows that still
    need this fallback.
    """
    tmp = _Temp(out)
    name, parsed = tmp("name"), tmp("parsed")
    candidate = _flat_name(df, lambda c: c.cast("string"))
    arg_text = first_truthy_text([F.col(n) for n in _present(df, FLAT_ARGUMENT_COLUMNS, strings_only=True)])
    staged = df.withColumn(name, candidate if only_if is None else F.when(only_if, candidate))
    types = {n: df.schema[n].dataType for n in _present(df, FLAT_ARGUMENT_COLUMNS)}
    types = {n: t for n, t in types.items() if isinstance(t, T.StringType) or J.is_nested(t)}
    if all(PARSED_PREFIX + n in df.columns or J.is_nested(t) for n, t in types.items()) or any(map(J.is_nested, types.values())):
        # the first truthy cell as JSON (NULL and JSON null both give {})
        chosen = F.lit(None).cast("string")
        for n, t in reversed(types.items()):
            truthy = is_truthy_text(F.col(n)) if isinstance(t, T.StringType) else J.is_truthy(json_cell(df, n))
            chosen = F.when(truthy, json_cell(df, n)).otherwise(chosen)
        staged = staged.withColumn(parsed, F.when(F.col(name).isNotNull(), chosen))
    else:
        staged = staged.withColumn(parsed, repair_json_value(F.when(F.col(name).isNotNull(), arg_text), marked=True))
    p = F.col(parsed)
    arguments = (
        F.when(J.is_object(p), p)
        .when(J.is_truthy(p), wrap_raw(p))
        .otherwise(F.lit(EMPTY_OBJECT))
    )
    staged = staged.withColumn(out, F.when(
        F.col(name).isNotNull(), J.as_written(J.build_object([("name", J.quote(F.col(name))), ("arguments", arguments)]))
    ))
    return staged.drop(*tmp.names)


# ---------------------------------------------------------------- messages

MESSAGE_VIEW = "array<struct<role:string,content:string,name:string,args:string>>"


def _typed_message_view(messages: Column) -> Column:
    """Typed transcript turns as JSON fields of their first tool call."""
    return F.transform(
        messages,
        lambda m: F.struct(
            J.quote(m["role"]).alias("role"),
            J.quote(m["content"]).alias("content"),
            J.quote(F.get(m["tool_calls"], 0)["function"]["name"]).alias("name"),
            J.quote(F.get(m["tool_calls"], 0)["function"]["arguments"]).alias("args"),
        ),
    )


def _json_message_view(messages_json: Column) -> Column:
    """Transcript turns from a canonical JSON array, fields as exact JSON.

    Each step is its own ``transform`` so that every nested object is parsed
    once per message.
    """
    maps = F.transform(J.items(messages_json), lambda t: F.when(J.is_object(t), J.object_map(t)))
    first_call = F.transform(
        maps,
        lambda mm: F.struct(
            F.try_element_at(mm, F.lit("role")).alias("role"),
            F.try_element_at(mm, F.lit("content")).alias("content"),
            F.when(J.is_array(F.try_element_at(mm, F.lit("tool_calls"))),
                   J.first_item(F.try_element_at(mm, F.lit("tool_calls")))).alias("call"),
        ),
    )
    function = F.transform(
        first_call,
        lambda s: F.struct(
            s["role"].alias("role"),
            s["content"].alias("content"),
            F.when(J.is_object(s["call"]),
                   F.try_element_at(J.object_map(s["call"]), F.lit("function"))).alias("function"),
        ),
    )
    parsed = F.transform(
        function,
        lambda s: F.struct(
            s["role"].alias("role"),
            s["content"].alias("content"),
            F.when(J.is_object(s["function"]), J.object_map(s["function"])).alias("fm"),
        ),
    )
    return F.transform(
        parsed,
        lambda s: F.struct(
            s["role"].alias("role"),
            s["content"].alias("content"),
            F.try_element_at(s["fm"], F.lit("name")).alias("name"),
            F.try_element_at(s["fm"], F.lit("arguments")).alias("args"),
        ),
    )


def with_message_view(df: DataFrame, out: str = "view", name: str = MESSAGES_COLUMN) -> DataFrame:
    """Add per-turn ``role``, ``content`` and first-call ``name``/``args`` as exact JSON.

    Typed transcripts are read directly; text transcripts are repaired first
    (text ``tool_calls`` parsed too).
    """
    dtype = df.schema[name].dataType
    if PARSED_PREFIX + name in df.columns:
        return df.withColumn(out, _json_message_view(F.col(PARSED_PREFIX + name)))
    if isinstance(dtype, T.StringType):
        tmp = _Temp(out)
        repaired = tmp("json")
        staged = df.withColumn(repaired, repair_messages(F.col(name), marked=True))
        return staged.withColumn(out, _json_message_view(F.col(repaired))).drop(*tmp.names)
    if _is_standard_typed(dtype):
        return df.withColumn(out, _typed_message_view(F.col(name)))
    tmp = _Temp(out)
    as_json = tmp("json")
    staged = df.withColumn(as_json, J.from_typed(F.col(name), dtype))
    return staged.withColumn(out, _json_message_view(F.col(as_json))).drop(*tmp.names)


def _is_standard_typed(dtype: T.DataType) -> bool:
    try:
        element = dtype.elementType
        fn = element["tool_calls"].dataType.elementType["function"].dataType
        return all(isinstance(element[f].dataType, T.StringType) for f in ("role", "content")) and all(
            isinstance(fn[f].dataType, T.StringType) for f in ("name", "arguments")
        )
    except (AttributeError, KeyError, TypeError):
        return False


def query_from_messages(view: Column) -> Column:
    """Stripped content of the first turn whose role is exactly ``user`` and whose
    content is non-blank text; blank user turns are passed over."""
    def usable(v: Column) -> Column:
        return (v["role"] == '"user"') & (J.is_string(v["content"])) & non_blank(
            J.unquote(v["content"])
        ).isNotNull()

    first = F.get(F.filter(view, usable), 0)
    return non_blank(J.unquote(first["content"]))


def with_gold_from_messages(df: DataFrame, view: str, out: str = "gold_call",
                            only_if: Column | None = None) -> DataFrame:
    """Add the gold call of the last assistant turn whose first tool call has a truthy name.

    ``view`` names a :func:`message_view` column.  The name is kept as its JSON
    value (not cast).  Text arguments are parsed leniently, falsy or
    unparsable ones give ``{}``; a truthy non-object is kept as it is.
    """
    tmp = _Temp(out)
    last, parsed = tmp("last"), tmp("parsed")
    chosen = F.try_element_at(
        F.filter(F.col(view), lambda v: (v["role"] == '"assistant"') & J.is_truthy(v["name"])), F.lit(-1)
    )
    staged = df.withColumn(last, chosen if only_if is None else F.when(only_if, chosen))
    args = F.col(last)["args"]
    staged = staged.withColumn(parsed, repair_json_value(F.when(J.is_string(args), J.unquote(args)), marked=True))
    p = F.col(parsed)
    arguments = (
        F.when(J.is_string(args), F.when(J.is_truthy(p), p).otherwise(F.lit(EMPTY_OBJECT)))
        .when(J.is_truthy(args), args)
        .otherwise(F.lit(EMPTY_OBJECT))
    )
    staged = staged.withColumn(out, F.when(
        F.col(last).isNotNull(), J.as_written(J.build_object([("name", F.col(last)["name"]), ("arguments", arguments)]))
    ))
    return staged.drop(*tmp.names)
