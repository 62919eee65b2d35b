"""Lenient parsing of JSON or Python-literal text into canonical JSON.

Raw cells hold JSON, Python literals (single quotes, ``True``/``None``,
trailing commas, tuples) written by Python tools, or junk.  Spark cannot parse
Python literals, so this is the one step that runs in Python: an
Arrow UDF that turns each cell into compact JSON text (key order and number
spelling kept, non-ASCII unescaped) or NULL.  Everything downstream of it is
evaluated by Spark's own JSON and variant functions.
"""

from __future__ import annotations

import ast
import json
import math
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from .json_values import NUMBER_MARK, as_written
from .text import py_strip

# Ship this module's code with the UDFs so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_JSON = "null"


JSON_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
LINE_END = re.compile(rb"\r\n|\r|\n")
# Strings without escapes, and what may stand between them in a Python literal that is JSON but for its spelling.
PLAIN_STRING = re.compile(r"""('[^'\\]*'|"[^"\\]*")""")
BETWEEN_STRINGS = re.compile(r"(?:[][{}:, \t\r\n0-9.eE+-]|True|False|None)*+")
# Python reads no literals nested deeper than this.
PYTHON_DEPTH = 200


class Spelled:
    """A number that Python would write differently, such as ``1.10``, ``1e2``, ``-0`` or ``1e400``.

    Spark's JSON functions would write it differently, too, so it travels through
    them as a string marked by ``NUMBER_MARK``.
    """

    def __init__(self, text: str):
        self.text = text


def _number(text: str) -> float | Spelled:
    value = float(text)
    return value if repr(value) == text else Spelled(text)


def _whole_number(text: str) -> int | Spelled:
    return Spelled(text) if text == "-0" or len(text) > 4000 else int(text)


def _no_constant(_: str):
    raise ValueError("NaN and Infinity are not JSON")


class Decoder(json.JSONDecoder):
    """A decoder that keeps the spelling of numbers and can be sent to tasks."""

    def __init__(self, constant, whole_number=None):
        self.arguments = constant, whole_number
        super().__init__(parse_constant=constant, parse_float=_number, parse_int=whole_number)

    def __reduce__(self):
        return Decoder, self.arguments


# For usual texts, and for those whose whole numbers may be spelled unlike Python's.
LENIENT, STRICT = [(Decoder(constant), Decoder(constant, _whole_number)) for constant in (lambda _: None, _no_constant)]
ENCODER = json.JSONEncoder(ensure_ascii=False, separators=(",", ":"), allow_nan=False)


def _parse_json(text: str, decoders: tuple[Decoder, Decoder]):
    # whole numbers only differ from Python's spelling in these rare cases, and the hook for them is slow
    return decoders["-0" in text or len(text) > 4000].decode(text)


def _key(key) -> str:
    """The text of an object key as JSON spells it: Python literals may hold numbers, True or None."""
    if isinstance(key, str):
        return key
    if isinstance(key, Spelled):
        return key.text
    if key is None or isinstance(key, (bool, int, float)):
        return json.dumps(key)
    raise ValueError(f"{type(key).__name__} is not an object key")


def _as_json(text: str) -> str | None:
    """A Python literal respelled as JSON, or None if it takes more than other quotes and names.

    The result is JSON only if the text is a Python literal of the same value.
    """
    parts = PLAIN_STRING.split(text)
    between = "'".join(parts[::2])
    if between.count("[") + between.count("{") >= PYTHON_DEPTH or not all(map(BETWEEN_STRINGS.fullmatch, parts[::2])):
        return None
    parts[::2] = between.replace("True", "true").replace("False", "false").replace("None", "null").split("'")
    parts[1::2] = [s if s[0] == '"' else '"' + s[1:-1].replace('"', '\\"') + '"' for s in parts[1::2]]
    return "".join(parts)


def _parse_python(text: str):
    """The value of one Python literal made of what JSON can express, or raise."""
    respelled = _as_json(text)
    if respelled is not None:
        try:
            return _parse_json(respelled, STRICT)
        except ValueError:
            pass
    return _parse_syntax(text)


def _parse_syntax(text: str):
    """The value of a Python literal of any spelling, from its syntax tree."""
    data = text.encode()
    lines = [0, *(end.end() for end in LINE_END.finditer(data))]

    def number(node: ast.Constant, sign: str):
        if isinstance(node.value, float):
            start, end = (lines[line - 1] + at for line, at in ((node.lineno, node.col_offset), (node.end_lineno, node.end_col_offset)))
            written = sign + data[start:end].decode()
            if JSON_NUMBER.fullmatch(written):
                return _number(written)
            return float(sign + repr(node.value)) if math.isfinite(node.value) else None
        return Spelled("-0") if sign and node.value == 0 else -node.value if sign else node.value

    def value(node: ast.expr):
        if isinstance(node, ast.Constant):
            if node.value is None or isinstance(node.value, (bool, str)):
                return node.value
            if isinstance(node.value, (int, float)):
                return number(node, "")
        elif isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.USub, ast.UAdd)):
            inner = node.operand
            if isinstance(inner, ast.Constant) and type(inner.value) in (int, float):
                return number(inner, "-" if isinstance(node.op, ast.USub) else "")
        elif isinstance(node, (ast.List, ast.Tuple)):
            return [value(x) for x in node.elts]
        elif isinstance(node, ast.Dict) and None not in node.keys:
            # keys that become equal, such as 1 and '1', keep the last value
            return {_key(value(k)): value(v) for k, v in zip(node.keys, node.values)}
        raise ValueError("not a JSON value")

    body = ast.parse(text, mode="eval").body
    if isinstance(body, ast.Tuple):
        raise ValueError("a top-level tuple is not a list")
    return value(body)


def _write(value) -> str:
    """Compact JSON of a value that may hold :class:`Spelled` numbers."""
    if isinstance(value, Spelled):
        return f'"{NUMBER_MARK}{value.text}"'
    if isinstance(value, list):
        return f"[{','.join(map(_write, value))}]"
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_write(v)}" for k, v in value.items()) + "}"
    return json.dumps(value, ensure_ascii=False)


def _dump(value) -> str:
    try:
        text = ENCODER.encode(value)
    except TypeError:
        text = _write(value)
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        # lone surrogates from \ud800-style escapes: write them escaped again
        text = "".join(f"\\u{ord(c):04x}" if "\ud800" <= c <= "\udfff" else c for c in text)
    return text


def lenient_value(text):
    """Parse text as JSON (NaN/Infinity -> null), else as one Python literal.

    Returns the parsed value, or raises when the text is neither.  A top-level
    tuple, sets, bytes and other non-JSON literals raise.  Numbers keep their
    spelling where JSON allows it.
    """
    try:
        return _parse_json(text, LENIENT)
    except (ValueError, RecursionError):
        return _parse_python(text)


def repair_text(text) -> str | None:
    """Canonical JSON for a stripped cell; 'null' for JSON null; None if unparsable."""
    if text is None or text == "":
        return None
    try:
        return _dump(lenient_value(text))
    except Exception:
        return None


def strict_text(text) -> str | None:
    """Canonical JSON when the text is exactly one strict JSON value, else None.

    Surrounding JSON white space is allowed; NaN, Infinity, Python syntax and
    trailing text are not.  Duplicate keys keep the last value.
    """
    if text is None:
        return None
    try:
        return _dump(_parse_json(text, STRICT))
    except Exception:
        return None


def repair_messages_text(text) -> str | None:
    """Canonical JSON for a transcript: an array whose messages' text ``tool_calls``
    are parsed leniently in turn (NULL when they fail); None for non-arrays."""
    if text is None or text == "":
        return None
    try:
        messages = lenient_value(text)
    except Exception:
        return None
    if not isinstance(messages, list):
        return None
    for message in messages:
        if isinstance(message, dict) and isinstance(message.get("tool_calls"), str):
            inner = message["tool_calls"].strip()
            try:
                message["tool_calls"] = lenient_value(inner) if inner else None
            except Exception:
                message["tool_calls"] = None
    try:
        return _dump(messages)
    except Exception:
        return None


# The UDFs are declared non-deterministic only to keep the optimizer from
# inlining their results into every later expression that reads them: the
# JSON rules below reference a parsed cell many times, and inlining would
# copy the whole upstream expression into each reference.

@arrow_udf(StringType())
def _repair(texts: pa.Array) -> pa.Array:
    return pa.array(map(repair_text, texts.to_pylist()), pa.string())


@arrow_udf(StringType())
def _strict(texts: pa.Array) -> pa.Array:
    return pa.array(map(strict_text, texts.to_pylist()), pa.string())


@arrow_udf(StringType())
def _messages(texts: pa.Array) -> pa.Array:
    return pa.array(map(repair_messages_text, texts.to_pylist()), pa.string())


_repair_udf = _repair.asNondeterministic()
_strict_udf = _strict.asNondeterministic()
_messages_udf = _messages.asNondeterministic()


# Each of these functions returns final JSON text; with ``marked``, numbers stay marked for further steps.

def _finished(c: Column, marked: bool) -> Column:
    return c if marked else as_written(c)


def repair_json_value(col: Column, marked: bool = False) -> Column:
    """Lenient parse of a text column; canonical JSON, 'null' for a JSON null.

    Blank cells never reach Python: they are NULL before the UDF.
    """
    stripped = F.nullif(py_strip(col.cast("string")), F.lit(""))
    return _finished(_repair_udf(stripped), marked)


def repair_json(col: Column, marked: bool = False) -> Column:
    """Lenient parse; canonical JSON text or NULL (JSON null included)."""
    return F.nullif(repair_json_value(col, marked), F.lit(NULL_JSON))


def strict_json_value(col: Column, marked: bool = False) -> Column:
    """Canonical JSON when the text is one strict JSON value ('null' included)."""
    return _finished(_strict_udf(col.cast("string")), marked)


def repair_messages(col: Column, marked: bool = False) -> Column:
    """Canonical JSON array of messages with text ``tool_calls`` parsed, or NULL."""
    stripped = F.nullif(py_strip(col.cast("string")), F.lit(""))
    return _finished(_messages_udf(stripped), marked)
