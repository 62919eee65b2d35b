"""CSV files, chat transcripts, few-shot prompts, tools of several names, and samples drawn from a stream."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from conftest import tables
from pyspark.sql import functions as F
from callprep import jobs, session
from callprep.operators.chats import chat_messages
from callprep.operators.few_shot import closest_examples
from callprep.operators.labels import with_label
from callprep.operators.tool_aliases import same_tools
from callprep.plans import split as SP
from callprep.sources import readers as IO
from callprep.sources import writers as W
from callprep.streaming.jobs import stratified_sample_stream


def test_guessed_types(spark, tmp_path):
    # made-up cells: one column each of numbers, fractions, booleans, dates, mixed cells and nothing
    rows = [("1", "1.5", "true", "2026-03-01", "7", None, ' a\r\n"b", '), (None, "2", None, None, "NA", "", ""), ("-3", None, "false", "2026-03-02", "true", None, "\\n,")]
    names = ["whole", "part", "flag", "day", "mixed", "none", "text"]
    W.write_csv(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), str(tmp_path / "cells"))
    got = IO.read_csv_guessing_types(spark, str(tmp_path / "cells"))
    assert [t for _, t in got.dtypes] == ["int", "double", "boolean", "string", "string", "string", "string"]
    assert set(map(tuple, got.collect())) == {
        (1, 1.5, True, "2026-03-01", "7", None, ' a\r\n"b", '), (None, 2.0, None, None, "NA", None, None), (-3, None, False, "2026-03-02", "true", None, "\\n,")}


def test_chats_keep_names_and_numbers(spark):
    session.prepare(spark)
    call = '{"name":"a\\\\\\",\\"arguments\\":é","arguments":{"z":1.10,"a":[1e400,-0,"\\n\\""],"arguments":{}}}'
    messages = spark.createDataFrame([(' say "hi"\n天气', call)], "q string, g string").select(chat_messages(F.col("q"), F.col("g"))).first()[0]
    user, assistant = json.loads(messages)
    function = assistant["tool_calls"][0]["function"]
    assert user == {"role": "user", "content": ' say "hi"\n天气'} and assistant["content"] is None
    assert f'{{"name":{json.dumps(function["name"], ensure_ascii=False)},"arguments":{function["arguments"]}}}' == call


def plain_closest(requests: dict, examples: dict, shots: int) -> set:
    """Every example compared with every request."""
    grams = lambda t: {t.lower()[i:i + 3] for i in range(len(t.lower()) - 2)} or {t.lower()}
    out = set()
    for i, text in requests.items():
        for size in {s for _, held in examples.values() for s in held}:
            scored = sorted((-len(grams(text) & grams(q)) / len(grams(text) | grams(q)), k) for k, (q, held) in examples.items() if size in held)
            out |= {(size, i, rank, k, -s) for rank, (s, k) in enumerate(scored[:shots], 1)}
    return out


@pytest.mark.parametrize("held", [20, 10_000_000])
def test_closest_examples_equal_comparing_all(spark, held):
    requests = {1: "Weather in Oslo", 2: "ab", 3: "天气 天气", 4: "zzzz", 5: "x" * 5000}
    examples = {9: ("weather in oslo", [2, 9]), 3: ("WEATHER in Rome", [9]), 4: ("AB", [9]), 5: ("abc", [2, 9]), 6: ("天气 天", [9]), 7: ("weather in oslo", [9]), 8: ("xxx", [9])}
    got = closest_examples(spark.createDataFrame([*requests.items()], "i long, query string"),
                           spark.createDataFrame([(k, *v) for k, v in examples.items()], "i long, query string, sizes array<long>"), "i", 3, held)
    assert got.columns == ["size", "i", "rank", "example_i", "similarity"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_closest(requests, examples, 3)


def test_few_shot_prompts(spark):
    folder = tables("sf0.01")
    found = jobs.few_shot_prompts(spark, folder).collect()
    by_request = defaultdict(dict)
    for r in found:
        by_request[r["_row_id"], r["rank"]][r["size"]] = r["similarity"]
    assert len(by_request) == 2000 * 5
    for by_size in by_request.values():
        ordered = [by_size[size] for size in sorted(by_size)]
        assert len(ordered) == len({r["size"] for r in found}) and ordered == sorted(ordered)
    prompts = spark.read.parquet(jobs.output_dir(spark, folder, "few_shot", "prompts"))
    assert prompts.count() == len(found) / 5
    text = prompts.first()["prompt"]
    assert text.count("\nCall: {") >= 5 and text.endswith("\nCall:")


def test_same_tools(spark):
    # made-up definitions: b is a with reordered parameters and other wording, c has another type, d another description
    def tool(name, parameters, description="Weather of a city."):
        return name, description, json.dumps({"name": name, "description": description, "parameters": parameters})

    city, day = {"type": "str", "description": "City."}, {"type": "int", "default": 1}
    rows = [tool("a", {"city": city, "day": day}), tool("b", {"day": {"default": 1, "type": "int"}, "city": {"type": "str"}}, "weather of a CITY"),
            tool("c", {"city": city, "day": {"type": "str", "default": 1}}), tool("d", {"city": city, "day": day}, "Rain"),
            tool("e", {"description": city}), tool("f", {}), tool("g", None), tool("h", {}, None), tool("i", {}, None)]
    got = same_tools(spark.createDataFrame(rows, "tool string, description string, definition string"))
    assert {tuple(r) for r in got.collect()} == {("a", "a", 2), ("b", "a", 2), ("f", "f", 2), ("g", "f", 2)}


def test_streamed_sample_equals_batch_draw(spark, tmp_path):
    records = spark.read.parquet(f"{tables('sf0.01')}/call_records.parquet")
    session.prepare(spark)
    source, places = tmp_path / "arriving", [str(tmp_path / name) for name in ("output", "state")]
    for part, rows in enumerate(records.randomSplit([1.0, 2.0], 3)):
        rows.coalesce(2).write.mode("append").parquet(str(source))
        # the second run goes on from the first one's state
        streamed = stratified_sample_stream(spark, str(source), records.schema, *places, k=60, max_files_per_trigger=1)
        batch = SP.stratified_sample(with_label(spark.read.parquet(str(source))), 60)
        assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect())), part
