"""Tools that are easily mistaken for the right one, against scoring every tool for every request."""

from __future__ import annotations

import json
import math
import re
from collections import Counter

import pytest
from conftest import tables
from pyspark.sql import functions as F

from callprep import jobs, session
from callprep.operators.distractors import closest_tools, with_more_tools, word_weights
from callprep.operators.tool_lists import tool_definitions, words


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def plain_ranking(catalogue: dict[str, str], requests: dict[int, tuple[str, set[str]]], count: int) -> dict[tuple[int, int], tuple[str, float]]:
    """Every tool scored for every request."""
    docs = {tool: Counter(plain_words(f"{tool} {text}")) for tool, text in catalogue.items()}
    held = Counter(word for doc in docs.values() for word in doc)
    mean = sum(doc.total() for doc in docs.values()) / len(docs)
    out = {}
    for i, (text, known) in requests.items():
        scores = {}
        for tool, doc in docs.items():
            scores[tool] = round(sum(
                math.log(1 + (len(docs) - held[w] + 0.5) / (held[w] + 0.5)) * 2.2 * doc[w]
                / (doc[w] + 1.2 * (0.25 + 0.75 * doc.total() / mean)) for w in set(plain_words(text)) if doc[w]), 6)
        best = sorted((t for t in scores if scores[t] > 0 and t not in known), key=lambda t: (-scores[t], t.encode()))
        out |= {(i, n): (t, scores[t]) for n, t in enumerate(best[:count], 1)}
    return out


def same_ranking(got: list, expected: dict) -> bool:
    found = {(r["record_id"], r["rank"]): (r["tool"], r["score"]) for r in got}
    return len(found) == len(got) and found.keys() == expected.keys() and all(
        found[k][0] == expected[k][0] and abs(found[k][1] - expected[k][1]) < 2e-6 for k in found)


# made-up tools: two of equal words, one without a word, one that repeats a word, one in another script
TOOLS = {"get_weather": "Weather of a city", "weather_get": "city of a Weather", "___": "", "find": "find find find",
         "Ticket": "Book a ticket for a train", "天气": "查 天气", "menu": "The menu of a restaurant in a city"}


@pytest.mark.parametrize("held", [1, 9, 500_000])
def test_closest_tools_equal_scoring_all(spark, held):
    session.prepare(spark)
    requests = {1: ("weather in the CITY", set()), 2: ("Find a train ticket", {"Ticket"}), 3: ("", set()), 4: ("nothing known", set()),
                5: ("天气 city city", {"get_weather", "not there"}), 6: ("a a a of the " * 500, {*TOOLS} - {"menu"})}
    catalogue = spark.createDataFrame([(t, d or None) for t, d in TOOLS.items()], "tool string, description string")
    asked = spark.createDataFrame([(i, q, [*k]) for i, (q, k) in requests.items()], "record_id long, query string, known array<string>")
    got = closest_tools(asked.withColumn("words", words(F.col("query"))), word_weights(catalogue), count=3, held=held).collect()
    assert same_ranking(got, plain_ranking(TOOLS, requests, 3))


def test_definitions_and_longer_lists(spark):
    session.prepare(spark)
    lists = ['[{"name":"b","description":"z"},{"name":"a","x":1.0},3,{"name":""},{"name":4},"b"]', '[{"name":"b","description":"Z"}]', "[]", '{"name":"c"}']
    records = spark.createDataFrame(list(enumerate(lists)), "record_id long, tools string")
    definitions = tool_definitions(records)
    assert {tuple(r) for r in definitions.select("tool", "description", "definition").collect()} == {
        ("a", None, '{"name":"a","x":1.0}'), ("b", "Z", '{"name":"b","description":"Z"}')}
    added = spark.createDataFrame([(1, 1, "a"), (2, 2, "a"), (2, 1, "b")], "record_id long, rank long, tool string")
    longer = {r["record_id"]: r["tools"] for r in with_more_tools(records, added, definitions).collect()}
    assert longer == {0: lists[0], 3: lists[3], 1: '[{"name":"b","description":"Z"},{"name":"a","x":1.0}]',
                      2: '[{"name":"b","description":"Z"},{"name":"a","x":1.0}]'}


def test_hard_distractors(spark):
    folder = tables("sf0.001")
    got = jobs.hard_distractors(spark, folder).collect()
    records = {r["record_id"]: r for r in jobs.normalize_records(spark, folder).collect()}
    offered = {i: [t for t in json.loads(r["tools"]) if isinstance(t, dict) and isinstance(t.get("name"), str) and t["name"]]
               for i, r in records.items()}
    catalogue: dict[str, str] = {}
    for tool in (t for listed in offered.values() for t in listed):
        text = tool.get("description")
        known = catalogue.get(tool["name"])
        catalogue[tool["name"]] = min(x for x in (text, known) if x) if text or known else ""
    requests = {i: (r["query"], {t["name"] for t in offered[i]} | {json.loads(r["gold_call"])["name"]}) for i, r in records.items()}
    assert same_ranking(got, plain_ranking(catalogue, requests, 5))
    written = spark.read.parquet(jobs.output_dir(spark, folder, "distractors", "records")).collect()
    added = Counter(r["record_id"] for r in got)
    assert len(written) == len(records)
    assert all(len(json.loads(r["tools"])) == len(json.loads(records[r["record_id"]]["tools"])) + added[r["record_id"]] for r in written)
