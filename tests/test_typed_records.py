"""Snapshots stored with nested types normalize like their JSON text; splits are counted on ids and labels."""

import json
import os

from callprep import jobs, session
from callprep.functions.json_values import flat_cells
from callprep.plans import normalize, split

# made-up record: a null argument stays, NaN becomes null, and a number can name the called tool
CALL = "struct<city:string,lat:double>"
SCHEMA = f"record_id long, query string, tools array<struct<name:string>>, answers array<struct<name:string,arguments:{CALL}>>, " \
         f"tool_name long, function_name string, arguments {CALL}"


def test_typed_cells(spark):
    session.prepare(spark)
    raw = spark.createDataFrame([
        (1, " q ", [("a",)], [("a", ("Oslo", None))], None, None, None),
        (2, "q", [], [("", None)], 1000, "f", (None, float("nan"))),
        (3, "q", None, None, 0, " f ", None),
        (4, "q", None, None, 7, "f", None),
    ], SCHEMA)
    got = {r["record_id"]: (r["query"], json.loads(r["tools"]), json.loads(r["gold_call"]))
           for r in normalize.normalize_records(raw).collect()}
    assert got == {
        1: ("q", [{"name": "a"}], {"name": "a", "arguments": {"city": "Oslo", "lat": None}}),
        2: ("q", [], {"name": "1000", "arguments": {"city": None, "lat": None}}),
        3: ("q", [{"name": "f"}], {"name": " f ", "arguments": {}}),
    }


def test_typed_table_equals_its_json_text(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    typed = spark.read.parquet(f"{folder}/typed_records.parquet")
    rows = lambda df: sorted((r["record_id"], r["query"], repr(json.loads(r["tools"])), repr(json.loads(r["gold_call"])))
                             for r in df.collect())
    got = rows(jobs.normalize_typed_records(spark, folder))
    assert got and got == rows(normalize.normalize_records(flat_cells(typed)))
    saved = jobs.ingest_typed_snapshot(spark, folder)
    assert saved.count() == typed.count()
    nested = {r["record_id"]: r["answers"] for r in typed.select("record_id", "answers").collect()}
    for r in saved.select("record_id", "answers").collect():
        want = nested[r["record_id"]]
        assert (r["answers"] and json.loads(r["answers"])) == (want if want is None else [x.asDict(True) for x in want])


def test_split_labels_are_those_of_the_whole_split(spark):
    session.prepare(spark)
    records = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "call_records.parquet"))
    whole = split.train_test_split(records, 100).select("record_id", "label", "split")
    assert sorted(split.split_labels(records, 100).collect()) == sorted(whole.collect())
