"""Call checks, covering order and grown splits, on built rows and whole tables."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from conftest import rows_of, tables
from pyspark.sql import functions as F
from callprep import jobs
from callprep.operators.call_checks import call_violations
from callprep.operators.cover import covering_order

# a made-up tool definition
LOOKUP = {"name": "lookup", "parameters": {
    "city": {"type": "str"}, "days": {"type": "int", "default": 3}, "limit": {"type": "float", "default": 1},
    "fast": {"type": "bool", "default": True}, "grid": {"type": "List[List[int]]", "default": []},
    "any": {"type": "Path", "default": None}, "free": {"default": 0}}}


def violations(spark, tools: str, call: str) -> list[tuple]:
    records = spark.createDataFrame([(tools, call)], "tools string, gold_call string")
    return [tuple(v) for v in records.select(call_violations(F.col("tools"), F.col("gold_call"))).first()[0]]


@pytest.mark.parametrize("arguments, expected", [
    ('{"city":"Bern"}', set()),
    ("{}", {("city", "missing")}),
    ('{"city":null}', {("city", "type")}),
    ('{"city":"","town":1}', {("town", "unknown")}),
    ('{"city":"a","days":1.0}', {("days", "type")}),
    ('{"city":"a","days":1e2}', {("days", "type")}),
    ('{"city":"a","days":-0,"limit":1e400}', set()),
    ('{"city":"a","days":%s}' % ("9" * 5000), set()),
    ('{"city":"a","days":true,"limit":false,"fast":0}', {("days", "type"), ("limit", "type"), ("fast", "type")}),
    ('{"city":"a","grid":[[1,2],[],[3,"4",null],5]}', {("grid[2][1]", "type"), ("grid[2][2]", "type"), ("grid[3]", "type")}),
    ('{"city":"a","grid":{"0":[1]}}', {("grid", "type")}),
    ('{"city":"a","any":[null],"free":null}', set()),
])
def test_violations_of_one_call(spark, arguments, expected):
    offered = json.dumps([3, {"name": "other"}, LOOKUP, {"name": "lookup", "parameters": {}}])
    call = '{"name":"lookup","arguments":%s}' % arguments
    assert sorted(violations(spark, offered, call)) == sorted(("lookup", *v) for v in expected)


@pytest.mark.parametrize("tools, expected", [
    ("[]", [("", "not_offered")]), ('{"name":"lookup"}', [("", "not_offered")]), ('[{"name":"Lookup"}]', [("", "not_offered")]),
    ('[{"name":"lookup"}]', []), ('[{"name":"lookup","parameters":{"type":"object","properties":{}}}]', []),
    ('[{"name":"lookup","parameters":{}}]', [("x", "unknown")]),
])
def test_calls_of_tools_without_usable_parameters(spark, tools, expected):
    assert violations(spark, tools, '{"name":"lookup","arguments":{"x":1}}') == [("lookup", *v) for v in expected]


def test_calls_of_unusual_shape(spark):
    offered = json.dumps([LOOKUP])
    assert violations(spark, offered, '{"name":"lookup","arguments":7}') == []
    assert violations(spark, offered, '{"name":7,"arguments":{}}') == [(None, "", "not_offered")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_invalid_calls_and_valid_records_make_up_the_table(spark, scale):
    folder = tables(scale)
    found = jobs.invalid_calls(spark, folder)
    keys = [tuple(r) for r in found.select("record_id", "path", "rule").collect()]
    assert len(keys) == len(set(keys)) > 0
    valid = spark.read.parquet(jobs.output_dir(spark, folder, "checked_calls", "valid"))
    records = jobs.normalize_records(spark, folder).select("record_id").distinct().count()
    assert valid.columns == ["query", "tools", "gold_call"] and valid.count() + len({k[0] for k in keys}) == records
    per_rule = spark.read.parquet(jobs.output_dir(spark, folder, "checked_calls", "violations_per_rule")).collect()
    assert {r["rule"]: r["violations"] for r in per_rule} == Counter(k[2] for k in keys)


def plain_order(sets: dict[int, set[str]], count: int) -> list[tuple[int, int, int]]:
    """The greedy order, comparing all rows left for every pick."""
    left, out, covered, round_ = {i: s for i, s in sets.items() if s}, [], set(), 1
    while left:
        i = min(left, key=lambda k: (-len(left[k] - covered), k))
        gain = len(left[i] - covered)
        if not gain:
            covered, round_ = set(), round_ + 1
            continue
        covered |= left.pop(i)
        out.append((i, round_, gain))
    return (out + [(i, 0, 0) for i in sorted(sets) if not sets[i]])[:count]


@pytest.mark.parametrize("held, count", [(1000, 1000), (25, 1000), (3, 60), (1000, 7), (25, 0)])
def test_covering_order_equals_plain_greedy(spark, held, count):
    rng = random.Random(5)
    # a third of the rows hold the same single item
    sets = {i: {"hot"} if i % 3 == 0 else {f"t{int(rng.paretovariate(0.7)) % 40}" for _ in range(rng.randint(0, 6))} for i in range(90)}
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "record_id long, items array<string>")
    assert covering_order(rows, count, held=held) == plain_order(sets, count)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_covering_transcripts(spark, scale):
    folder = tables(scale)
    got = jobs.covering_transcripts(spark, folder).orderBy("position").collect()
    sets = {r["record_id"]: {c["function"]["name"] for m in r["messages"] or [] if m and m["role"] == "assistant"
                             for c in m["tool_calls"] or [] if c and c["function"] and c["function"]["name"]}
            for r in rows_of(folder, "chat_records")}
    assert [tuple(r) for r in got] == [(n, *x) for n, x in enumerate(plain_order(sets, 5000), 1)]
    written = spark.read.parquet(jobs.output_dir(spark, folder, "covering", "outputs"))
    assert {r["size"]: r["count"] for r in written.groupBy("size").count().collect()} == {
        s: min(s, len(sets)) for s in (50, 200, 1000, 5000)}
    coverage = spark.read.parquet(jobs.output_dir(spark, folder, "covering", "coverage")).collect()
    every = set().union(*sets.values())
    for r in coverage:
        shown = set().union(*[sets[x["record_id"]] for x in got[:r["size"]]])
        assert (r["tools"], r["share"]) == (len(shown), len(shown) / len(every))


def test_grown_snapshot_split(spark):
    folder = tables("sf0.1")
    got = jobs.grown_snapshot_split(spark, folder)
    n = Counter((r["was"], r["split"]) for r in got.collect())
    assert n["test", "test"] + n["new", "test"] + n["train_pool", "test"] == n["test", "test"] + n["test", "train_pool"] == 2000
    changes = spark.read.parquet(jobs.output_dir(spark, folder, "grown_split", "changes")).first()
    assert tuple(changes) == (n["test", "test"], n["test", "train_pool"], 2000 - n["test", "test"])
    with pytest.raises(ValueError):
        jobs.grown_snapshot_split(spark, tables("sf0.001"))
