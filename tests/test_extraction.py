"""Extraction and normalization: worked examples of each rule and laws over whole tables."""

from __future__ import annotations

import ast
import json
from collections import Counter

import pytest
from conftest import rows_of, tables
from callprep import jobs

FOLDERS = ["sf0.01", "odd"]


def test_label_name_collisions_on_built_rows(spark):
    from callprep.operators.labels import label_name_collisions, with_label

    # made-up gold calls: one tool under three spellings, one alone, one unparsable
    calls = ['{"name":"get_weather"}', '{"name":"Get_Weather"}', '{"name":" get_weather\\t"}',
             '{"name":"get_weather"}', '{"name":"search"}', "not json"]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(calls)], "record_id long, gold_call string")
    got = {tuple(r) for r in label_name_collisions(with_label(df)).collect()}
    assert got == {("get_weather", "get_weather", 2), ("get_weather", "Get_Weather", 1),
                   ("get_weather", " get_weather\t", 1)}


# made-up raw columns: what is asked for, and what comes out
def test_query_is_the_first_alias_with_text(spark):
    from callprep.operators import extract as X

    df = spark.createDataFrame([(1, " \t", "book it \n", "no"), (2, None, None, " last"), (3, "", None, " ")],
                               "record_id long, query string, prompt string, question string")
    got = {r[0]: r[1] for r in df.select("record_id", X.query_from_aliases(df)).collect()}
    assert got == {1: "book it", 2: "last", 3: None}


# made-up chat turns
CHATS = [
    ([("User", "not this role", None), ("user", "  ", None), ("user", " find a flight ", None),
      ("assistant", None, [("search", '{"to": "Oslo"}')]), ("assistant", "done", [])],
     "find a flight", {"name": "search", "arguments": {"to": "Oslo"}}),
    ([("user", "hi", None), ("assistant", None, [("first", "{}")]), ("assistant", None, [("second", "oops"), ("third", "{}")])],
     "hi", {"name": "second", "arguments": {}}),
    ([("user", "hi", None), ("assistant", None, [("first", "{'a': 1}")]), ("assistant", None, [(None, "{}")])],
     "hi", {"name": "first", "arguments": {"a": 1}}),
    ([("assistant", "hello", None)], None, None),
]


def test_chat_query_and_call(spark, tmp_path):
    kind = "array<struct<role string, content string, tool_calls array<struct<function struct<name string, arguments string>>>>>"
    rows = [(i, [(r, c, None if t is None else [((n, a),) for n, a in t]) for r, c, t in turns], "[]")
            for i, (turns, _, _) in enumerate(CHATS)]
    spark.createDataFrame(rows, f"record_id long, messages {kind}, tools string").write.parquet(f"{tmp_path}/chat_records.parquet")
    queries = {r[0]: r[1] for r in jobs.query_from_messages(spark, str(tmp_path)).collect()}
    calls = {r[0]: r[1] and json.loads(r[1]) for r in jobs.gold_from_messages(spark, str(tmp_path)).collect()}
    for i, (_, query, call) in enumerate(CHATS):
        assert (queries[i], calls[i]) == (query, call)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", ["normalize_records", "normalize_chat_records", "normalize_chat_exports"])
def test_normalized_records_are_complete(spark, folder, job):
    rows = getattr(jobs, job)(spark, tables(folder)).collect()
    assert rows
    for r in rows:
        call = json.loads(r["gold_call"])
        assert r["query"] and r["query"] == r["query"].strip()
        assert isinstance(json.loads(r["tools"]), list)
        assert list(call) == ["name", "arguments"] and call["name"]
        if job == "normalize_records":
            assert isinstance(call["name"], str) and isinstance(call["arguments"], dict)


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_raw_row_is_kept_or_rejected(spark, folder):
    d = tables(folder)
    raw = Counter(r["record_id"] for r in rows_of(d, "fc_records"))
    kept = Counter(r["record_id"] for r in jobs.normalize_records(spark, d).collect())
    rejects = jobs.normalize_rejects(spark, d).collect()
    assert kept + Counter(r["record_id"] for r in rejects) == raw
    assert all(r["no_query"] or r["no_tools"] or r["no_call"] for r in rejects)
    held = spark.read.parquet(jobs.output_dir(spark, d, "quarantine", "normalize_rejects")).collect()
    assert Counter(r["raw"]["record_id"] for r in held) == Counter(r["record_id"] for r in rejects)
    y = jobs.normalize_yield(spark, d).first()
    assert (y["loaded"], y["kept"], y["dropped"]) == (raw.total(), kept.total(), len(rejects))
    assert sum(r["records"] for r in jobs.parallel_call_counts(spark, d).collect()) == kept.total()
