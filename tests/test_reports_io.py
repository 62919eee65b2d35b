"""Report layout, readers and writers, profiles and streams."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from conftest import rows_of, tables
from pyspark.sql import functions as F
from callprep import jobs, session
from callprep.sources import readers as IO
from callprep.sources import writers as W

SPLIT_GOLDEN = """# Split Statistics
Total samples: 10

## Per-split overview

- test: 4
- train_pool: 6

## Tool distribution

### full

| tool | count | share |
|---|---:|---:|
| a | 5 | 0.500000 |
| b | 3 | 0.300000 |
| c | 2 | 0.200000 |

### test

| tool | count | share |
|---|---:|---:|
| a | 2 | 0.500000 |
| b | 1 | 0.250000 |
| c | 1 | 0.250000 |

### train_pool

| tool | count | share |
|---|---:|---:|
| a | 3 | 0.500000 |
| b | 2 | 0.333333 |
| c | 1 | 0.166667 |

## Tool coverage

- full tools: 3
- test tools: 3 (100.00% of full)
- train_pool tools: 3 (100.00% of full)

"""

SUBSET_GOLDEN = """# Subset Coverage Statistics

- train_pool size: **6**
- train_pool unique tools: **3**

## train_2

- size: **2**
- unique tools: **2**
- tool coverage vs train_pool: **66.67%**

| tool | count | share |
|---|---:|---:|
| a | 1 | 0.500000 |
| b | 1 | 0.500000 |

"""


def _lines(df) -> str:
    rows = sorted(df.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == list(range(1, len(rows) + 1))
    return "".join(r["line"] + "\n" for r in rows)


@pytest.fixture(scope="module")
def ten_records(spark):
    labels = ["a"] * 5 + ["b"] * 3 + ["c"] * 2
    return spark.createDataFrame(
        [(i, f"q{i}", "[]", f'{{"name":"{t}","arguments":{{}}}}') for i, t in enumerate(labels)],
        "record_id long, query string, tools string, gold_call string",
    )


def test_read_checked_fails_clearly(spark):
    folder = tables("sf0.01")
    df = jobs.read_checked(spark, folder)
    assert df.count() == len(rows_of(folder, "call_records"))
    with pytest.raises(FileNotFoundError):
        IO.read_checked(spark, f"{folder}/missing.parquet")
    with pytest.raises(ValueError, match="gold_call"):
        IO.read_checked(spark, f"{folder}/fc_records.parquet")


def test_load_source_falls_back_only_when_missing(spark):
    folder = tables("sf0.01")
    primary = f"{folder}/fc_records.parquet"
    assert IO.load_source(spark, primary, "/nonexistent/x").count() == 3000
    assert IO.load_source(spark, "/nonexistent/x", primary).count() == 3000
    with pytest.raises(FileNotFoundError):
        IO.load_source(spark, "/nonexistent/x", "/nonexistent/y")


def _raw_multiset(rows):
    return Counter(tuple(sorted(r.items())) for r in rows)


def test_csv_files_stay_small_enough_to_read_in_parallel(spark, tmp_path):
    W.write_csv(spark.range(0, 120_000, numPartitions=1), str(tmp_path / "cells"))
    assert len(list((tmp_path / "cells").glob("*.csv"))) == 3
    assert IO.read_records(spark, str(tmp_path / "cells"), "csv").distinct().count() == 120_000


def test_parser_memory_is_bounded_by_small_batches(spark):
    session.prepare(spark)
    batch_rows = F.pandas_udf(lambda cells: pd.Series([len(cells)] * len(cells)), "long")
    assert spark.range(0, 5000, numPartitions=1).select(batch_rows("id").alias("n")).agg(F.max("n")).first()[0] <= 1000


def test_csv_and_snapshot_round_trip(spark):
    folder = tables("odd")
    original = [r.asDict() for r in spark.read.parquet(f"{folder}/fc_records.parquet").collect()]
    back = [r.asDict() for r in jobs.write_csv(spark, folder).collect()]
    # an empty text may come back as null
    norm = lambda rows: _raw_multiset([{k: (None if v == "" else v) for k, v in r.items()} for r in rows])
    assert norm(back) == norm(original)
    snap = [r.asDict() for r in jobs.ingest_snapshot(spark, folder).collect()]
    assert _raw_multiset(snap) == _raw_multiset(original)


def test_duplicate_ids_and_profile(spark):
    folder = tables("odd")
    rows = rows_of(folder, "fc_records")
    ids = Counter(r["record_id"] for r in rows)
    got = {r["record_id"]: r["n"] for r in jobs.duplicate_id_check(spark, folder).collect()}
    assert got == {i: n for i, n in ids.items() if n > 1 or i is None}
    profile = {r["column"]: r for r in jobs.raw_column_profile(spark, folder).collect()}
    for col in rows[0]:
        vals = [r[col] for r in rows]
        filled = [v for v in vals if v is not None]
        blankless = [v for v in filled if not isinstance(v, str) or v.strip()]
        p = profile[col]
        assert (p["rows"], p["non_null"], p["non_blank"]) == (len(vals), len(filled), len(blankless))


def test_shard_yield(spark):
    folder = tables("odd")
    loaded, kept = Counter(), Counter()
    whole = {r["record_id"] for r in jobs.normalize_records(spark, folder).select("record_id").collect()}
    for r in rows_of(folder, "fc_records"):
        loaded[r["shard"]] += 1
        if r["record_id"] in whole:
            kept[r["shard"]] += 1
    got = {r["shard"]: r for r in jobs.shard_yield(spark, folder).collect()}
    assert set(got) == set(loaded)
    for s, r in got.items():
        assert (r["loaded"], r["kept"]) == (loaded[s], kept[s])
        assert r["kept_share"] == kept[s] / loaded[s]


def test_drop_incomplete(spark):
    folder = tables("odd")
    rows = rows_of(folder, "call_records")
    got = Counter(tuple(r) for r in jobs.drop_incomplete(spark, folder).collect())
    assert got == Counter((r["record_id"], r["query"], r["tools"], r["gold_call"]) for r in rows
                          if r["query"] is not None and r["tools"] is not None and r["gold_call"] is not None)


def test_stream_normalize_matches_batch_and_reruns_once(spark):
    folder = tables("sf0.01")
    batch = Counter(tuple(r) for r in jobs.normalize_records(spark, folder).collect())
    first = Counter(tuple(r) for r in jobs.stream_normalize_records(spark, folder).collect())
    again = Counter(tuple(r) for r in jobs.stream_normalize_records(spark, folder).collect())
    assert first == batch
    assert again == batch


def test_streams_read_a_table_stored_as_a_folder_and_keep_sources_apart(spark):
    scratch = tempfile.mkdtemp(prefix="callprep-tables-")
    records = spark.read.parquet(f"{tables('sf0.01')}/call_records.parquet")
    for part, rows in enumerate(records.randomSplit([0.5, 0.5], seed=3)):
        rows.repartition(3).write.parquet(f"{scratch}/{part}/call_records.parquet")
    held = []
    for part in range(2):
        folder = f"{scratch}/{part}"
        held.append((jobs.stream_label_counts(spark, folder), jobs.label_counts(spark, folder)))
        split = jobs.streaming_test_split(spark, folder)
        assert split.count() == spark.read.parquet(f"{folder}/call_records.parquet").count()
        assert {r["split"] for r in split.select("split").distinct().collect()} <= {"test", "train_pool"}
    for stream, batch in held:
        assert {tuple(r) for r in stream.collect()} == {tuple(r) for r in batch.select("label", "n").collect()}
