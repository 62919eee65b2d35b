"""Check gold calls against the definitions of the tools they call."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type

NOT_OFFERED, UNKNOWN, MISSING, TYPE = "not_offered", "unknown", "missing", "type"

# The value types that tool definitions name, and the Python types their JSON values load as.
# bool is an int in Python, so types are compared exactly.
VALUE_TYPES = {"str": (str,), "int": (int,), "float": (int, float), "bool": (bool,)}


def _load(text: str):
    """JSON with every number as 0 or 0.0: only its kind matters, and no number is too long to read."""
    return json.loads(text, parse_int=lambda _: 0, parse_float=lambda _: 0.0)


def misfits(value, kind, path: str) -> list[str]:
    """Paths of the values that don't fit the type ``kind``: ``path`` itself, or elements such as ``path[0][2]``."""
    found, open_ = [], [(value, kind, path)]
    while open_:
        value, kind, path = open_.pop()
        if not isinstance(kind, str):
            continue
        if kind.startswith("List[") and kind.endswith("]"):
            if isinstance(value, list):
                open_ += [(v, kind[5:-1], f"{path}[{i}]") for i, v in enumerate(value)]
            else:
                found.append(path)
        elif kind in VALUE_TYPES and type(value) not in VALUE_TYPES[kind]:
            found.append(path)
    return found


def broken_rules(tools: str, call: dict) -> list[tuple[str, str]]:
    """``(path, rule)`` for everything in a call that its tool's definition doesn't allow."""
    offered = _load(tools)
    offered = offered if isinstance(offered, list) else []
    tool = next((t for t in offered if isinstance(t, dict) and t.get("name") == call["name"]), None)
    if tool is None:
        return [("", NOT_OFFERED)]
    parameters, arguments = tool.get("parameters"), call["arguments"]
    described = isinstance(parameters, dict) and all(isinstance(p, dict) for p in parameters.values())
    if not described or not isinstance(arguments, dict):
        return []
    found = [(name, UNKNOWN) for name in arguments if name not in parameters]
    for name, parameter in parameters.items():
        if name in arguments:
            found += [(path, TYPE) for path in misfits(arguments[name], parameter.get("type"), name)]
        elif "default" not in parameter:
            found.append((name, MISSING))
    return list(dict.fromkeys(found))


VIOLATIONS = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("tool", "path", "rule")]))


@arrow_udf(VIOLATIONS)
def _violations(tools: pa.Array, gold_calls: pa.Array) -> pa.Array:
    calls = map(_load, gold_calls.to_pylist())
    return pa.array([[{"tool": call["name"] if isinstance(call["name"], str) else None, "path": path, "rule": rule} for path, rule in broken_rules(offered, call)]
                     for offered, call in zip(tools.to_pylist(), calls)], to_arrow_type(VIOLATIONS))


def call_violations(tools: Column, gold_call: Column) -> Column:
    """``array<struct<tool, path, rule>>`` of what is wrong with a normalized gold call; empty for a valid one.

    The call is checked against the first offered tool of exactly its name:

    * ``not_offered``: there is none; the path is empty;
    * ``unknown``: an argument that is no parameter;
    * ``missing``: a parameter without an argument and without a default;
    * ``type``: a value that doesn't fit its parameter's type.  ``List[...]`` types are checked
      element by element at any depth; types other than those of ``VALUE_TYPES`` take anything.

    Tools that don't describe each parameter by an object, and calls whose arguments are no object,
    are checked by name only.  ``tool`` is null where a call's name is no text.
    """
    return _violations.asNondeterministic()(tools, gold_call)
