"""Hand-built odd cells for the parsing and labelling rules."""

from __future__ import annotations

import time

import pytest
from callprep import session
from callprep.functions import json_repair as J
from callprep.functions.json_repair import repair_json
from callprep.plans.normalize import normalize_all, normalize_records, normalize_rejects, serialize_records
from pyspark.sql import functions as F

# made-up cells covering the spellings the rules must tell apart
REPAIR_CASES = [
    ('{"a": 1, "a": 2}', '{"a":2}'),
    ("{'a': True, 'b': None, 'c': (1, (2, 3)),}", '{"a":true,"b":null,"c":[1,[2,3]]}'),
    ('[1.0, NaN, Infinity, -Infinity]', "[1.0,null,null,null]"),
    ("(1, 2)", None),
    ("{1, 2}", None),
    ("b'x'", None),
    ('{"a": 1} trailing', None),
    ("null", None),
    ("  　\t", None),
    ("  [\"café\", \"東京\", \"\U0001F600\"]\r\n", '["café","東京","\U0001F600"]'),
    ("'just text'", '"just text"'),
    ("oops", None),
    ("1e2", "1e2"),
    ("[1.10, 1e2, -0, 1e400, 1E+5, 0.0, -0.0, 12]", "[1.10,1e2,-0,1e400,1E+5,0.0,-0.0,12]"),
    ("{'a': 1.10, 'b': [1e2, -0, 1e400, -1.50, +2.0], 3: -7,}", '{"a":1.10,"b":[1e2,-0,1e400,-1.50,2.0],"3":-7}'),
    ("['é', 2.50,\n 0x10, 1_000, .5, 1.]", '["é",2.50,16,1000,0.5,1.0]'),
    ("{1.10: 'x', True: None}", '{"1.10":"x","true":null}'),
    ('["\\ud800é", 1.0]', '["\\ud800é",1.0]'),
    ("[set()]", None),
    ("{**{}}", None),
    ("f'x'", None),
    ("1j", None),
    ("[]", "[]"),
]


@pytest.mark.parametrize("text,want", REPAIR_CASES)
def test_repair_json(spark, text, want):
    session.prepare(spark)
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(repair_json(F.col("t"))).first()[0]
    assert got == want


# made-up records whose numbers are not spelled as Python would
def test_numbers_stay_as_written_through_normalization(spark):
    session.prepare(spark)
    call = '{"name": 1.10, "arguments": {"x": 1e400, "y": [1.10, -0, {"z": 1e2}]}}'
    want = '{"name":"1.10","arguments":{"x":1e400,"y":[1.10,-0,{"z":1e2}]}}'
    tools = '[{"name": "t", "default": 2.50}]'
    raw = spark.createDataFrame([(1, "q", tools, call), (2, "q", tools, f"[{call}]")], "record_id long, query string, tools string, answers string")
    for r in normalize_records(raw).collect():
        assert (r["tools"], r["gold_call"]) == ('[{"name":"t","default":2.50}]', want)
    stored = spark.createDataFrame([(1, "q", tools, call)], "record_id long, query string, tools string, gold_call string")
    assert serialize_records(stored).first()["gold_call"] == '{"name":1.10,"arguments":{"x":1e400,"y":[1.10,-0,{"z":1e2}]}}'


LABEL_CASES = [
    ('{"name": "a", "name": "b"}', "b"),
    ('{"tool_name": "t", "name": "n"}', "t"),
    ('{"tool_name": 5, "name": "n"}', "n"),
    ('{"name": 5}', "__UNKNOWN__"),
    ('{"name": ""}', ""),
    ('[{"name": "first"}, {"name": "second"}]', "first"),
    ('["x", {"name": "second"}]', "__UNKNOWN__"),
    ("{'name': 'py'}", "__UNKNOWN__"),
    ('{"name": "a", "arguments": {"x": NaN}}', "__UNKNOWN__"),
    ('{"name": "a"} junk', "__UNKNOWN__"),
    ('{"name": "a"}, 0', "__UNKNOWN__"),
    ('{"name": "a"}]', "__UNKNOWN__"),
    ('  {"name": " spaced "}  ', " spaced "),
    ("", "__UNKNOWN__"),
    (None, "__UNKNOWN__"),
    ("[]", "__UNKNOWN__"),
    ('"name"', "__UNKNOWN__"),
]


def _raw(spark, rows):
    from callprep.sources.readers import RAW_SCHEMA

    names = [f.name for f in RAW_SCHEMA.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMA)


# made-up raw records: each row exercises one spelling of answers, tools or flat fields
RAW_ROWS = [
    {"record_id": 1, "answers": '[{"name": 5, "arguments": "{\\"q\\": 1}"}]'},
    {"record_id": 2, "answers": "[{'tool_name': True, 'args': '[1]'}]"},
    {"record_id": 3, "answers": '{"name": "n", "arguments": "NaN"}'},
    {"record_id": 4, "answers": '[{"name": null}, {"name": "second"}]', "calls": '{"name": "from_calls"}'},
    {"record_id": 5, "answers": '[{"function": {"name": "wrapped"}}]'},
    {"record_id": 6, "answers": '{"name": "n", "arguments": 0, "parameters": {"p": 1}}'},
    {"record_id": 7, "tool_name": "  flat ", "arguments": "oops"},
    {"record_id": 8, "tool_name": "flat", "arguments": "[1]"},
    {"record_id": 9, "tool_name": "flat", "arguments": "{'a': 1}"},
    {"record_id": 10, "tools": '{"b": {"name": "own", "x": 1}, "c": 3}'},
    {"record_id": 11, "tools": "{}", "tool_defs": '[{"name": "d"}]'},
    {"record_id": 12, "tools": '"text"', "tool_defs": "[]"},
    {"record_id": 13, "tools": "not json", "tool_name": " \t "},
    {"record_id": 14, "tools": None, "tool_name": "　named　"},
    {"record_id": 15, "answers": "[{'name': 'x', 1: 'a', '1': 'b'}]"},
    {"record_id": 16, "answers": "[{'name': 'x', 'args': {None: 1, 'null': 2, True: 3, 'true': 4}}]"},
]


# gold call from the answer columns, gold call from the flat columns, tool list
EXPECTED = {
    1: ('{"name":"5","arguments":{"q":1}}', None, None),
    2: ('{"name":"true","arguments":{"_raw":[1]}}', None, None),
    3: ('{"name":"n","arguments":{"_raw":"NaN"}}', None, None),
    4: ('{"name":"from_calls","arguments":{}}', None, None),
    5: (None, None, None),
    6: ('{"name":"n","arguments":{"p":1}}', None, None),
    7: (None, '{"name":"  flat ","arguments":{}}', '[{"name":"flat"}]'),
    8: (None, '{"name":"flat","arguments":{"_raw":[1]}}', '[{"name":"flat"}]'),
    9: (None, '{"name":"flat","arguments":{"a":1}}', '[{"name":"flat"}]'),
    10: (None, None, '[{"name":"own","x":1},{"name":"c"}]'),
    11: (None, None, "[]"),
    12: (None, None, "[]"),
    13: (None, '{"name":" \\t ","arguments":{}}', None),
    14: (None, '{"name":"\u3000named\u3000","arguments":{}}', '[{"name":"named"}]'),
    15: ('{"name":"x","arguments":{}}', None, None),
    16: ('{"name":"x","arguments":{"null":2,"true":4}}', None, None),
}


def test_gold_and_tools_rules(spark):
    from callprep.operators import extract as X

    session.prepare(spark)
    df = _raw(spark, RAW_ROWS)
    got = {r["record_id"]: (r["g"], r["f"], r["t"]) for r in
           X.with_tools_from_aliases(X.with_gold_from_fields(X.with_gold_from_answers(df, "g"), "f"), "t")
           .select("record_id", "g", "f", "t").collect()}
    assert got == EXPECTED


def test_long_inner_white_space_is_stripped_in_linear_time(spark):
    from callprep.functions.text import py_strip

    text = F.concat(F.lit(" \t a"), F.repeat(F.lit(" "), 1_000_000), F.lit("b\n "))
    begun = time.monotonic()
    got = spark.range(1).select(F.length(py_strip(text))).first()[0]
    assert got == 1_000_002
    assert time.monotonic() - begun < 10


def test_strip_takes_every_white_space_of_python_and_looks_at_the_ends_only(spark):
    from callprep.functions.text import py_strip

    spaces = "".join(c for c in map(chr, range(0x10000)) if c.isspace())
    texts = [spaces, "", f"{spaces}a{spaces}é{spaces}", "\u200ba\u200b", *(f"{c}x {c}y{c}" for c in spaces)]
    stripped = py_strip(F.col("text"))
    got = spark.createDataFrame([(t,) for t in texts], "text string").select("text", stripped.alias("got")).collect()
    assert [r["got"] for r in got] == [r["text"].strip() for r in got] and len(got) == len(texts)
    assert "regexp" not in str(stripped)  # a pattern would be tried at every character


def test_filtering_normalized_records_does_not_repeat_the_extraction(spark):
    session.prepare(spark)
    raw = spark.createDataFrame([], "record_id long, query string, tools string, answers string, calls string, tool_name string, arguments string")
    plans = [str(df._jdf.queryExecution().optimizedPlan()) for df in (normalize_all(raw), normalize_records(raw), normalize_rejects(raw))]
    parses = [plan.count("from_json") for plan in plans]
    assert parses[0] and parses == parses[:1] * 3


def test_plain_python_literals_are_read_without_a_syntax_tree(monkeypatch):
    plain = [text for text, want in REPAIR_CASES if want and "'" in text] + [
        "[{'name': 'say \"hi\"', \"it's\": [True, False, None, -1.50, 1e400]}]", "{'True': 'None, [', 'é': ''}"]
    read = {text: J._write(J._parse_syntax(text)) for text in plain}
    assert {text: J._write(J._parse_python(text)) for text in plain} == read
    monkeypatch.setattr(J, "_parse_syntax", None)
    for text in plain[-2:]:
        assert J._write(J._parse_python(text)) == read[text]
    for text in ("[true, 'a']", "['a' 'b']", "'''a'''", "[NaN, 'a']", "['a\\n']", f"{'[' * 200}'a'{']' * 200}"):
        with pytest.raises(TypeError):  # not that plain
            J._parse_python(text)
