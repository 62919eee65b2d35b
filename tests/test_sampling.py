"""Allocation, seeded sampling, splits and nested subsets: exact counts and laws."""

from __future__ import annotations

import pytest
from conftest import tables
from pyspark.sql import functions as F
from callprep import jobs
from callprep.operators import allocation as A
from callprep.operators import sampling as S
from callprep.operators.labels import with_label
from callprep.plans import split as SP
from callprep.plans import subsets as SB


def test_allocate_quotas_fails_above_total(spark):
    with pytest.raises(ValueError):
        jobs.allocate_quotas(spark, tables("sf0.01"))


def test_nested_quotas_paradox(spark):
    """Counts 6, 6, 2 with sizes 10 and 11 take 4, 4, 2 then 5, 5, 2."""
    counts = spark.createDataFrame([("a", 6), ("b", 6), ("c", 2)], "label string, n long")
    rows = A.nested_quotas(A.allocate_clamped(counts, [10, 11])).collect()
    taken = {(r["size"], r["label"]): r["taken"] for r in rows}
    assert [taken[(10, c)] for c in "abc"] == [4, 4, 2]
    assert [taken[(11, c)] for c in "abc"] == [5, 5, 2]


def test_class_shuffle_buckets_hot_labels(spark):
    """Cutting big labels into hash buckets gives the same order as ranking them whole."""
    folder = tables("sf0.01")
    labelled = with_label(spark.read.parquet(f"{folder}/call_records.parquet"))
    whole = S.shuffle_ranks(labelled).collect()
    cut = S.shuffle_ranks(labelled, rows_per_bucket=7).collect()
    assert sorted(map(tuple, whole)) == sorted(map(tuple, cut))


@pytest.mark.parametrize("limit", [3, 900, 1000])
def test_large_draws_rank_in_buckets(spark, limit):
    """Cutting a draw into buckets takes the same rows in the same order as ranking it whole."""
    rows = spark.range(1100).select(F.col("id").alias("record_id"), F.when(F.col("id") < 1000, "hot").otherwise("rare").alias("label"))
    limits = spark.createDataFrame([("hot", 1000, limit), ("rare", 100, 2)], "label string, n long, limit long")
    whole = S.draw_prefixes(rows, limits, max_total=limit + 2).collect()
    cut = S.draw_prefixes(rows, limits, max_total=limit + 2, rows_per_bucket=7).collect()
    assert len(whole) == limit + 2 and sorted(map(tuple, whole)) == sorted(map(tuple, cut))


def test_train_test_split_rejects_bad_input(spark):
    with pytest.raises(ValueError):
        jobs.train_test_split(spark, tables("sf0.01"))
    records = spark.createDataFrame(
        [(1, "q", "[]", '{"name":"a"}'), (1, "q", "[]", '{"name":"b"}'), (2, "q", "[]", '{"name":"a"}')],
        "record_id long, query string, tools string, gold_call string",
    )
    with pytest.raises(ValueError):
        SP.train_test_split(records, 1, 2025)
    with pytest.raises(ValueError):
        SP.train_test_split(records.drop("tools"), 1, 2025)
    with_null = spark.createDataFrame(
        [(None, "q", "[]", '{"name":"a"}'), (1, "q", "[]", '{"name":"b"}'), (2, "q", "[]", '{"name":"a"}')],
        "record_id long, query string, tools string, gold_call string",
    )
    with pytest.raises(ValueError, match="unique and non-null"):
        SP.train_test_split(with_null, 1, 2025)


def test_assign_row_id(spark):
    from callprep.operators.rowid import assign_row_id

    rows = jobs.assign_row_id_job(spark, tables("sf0.01"))
    df = spark.read.parquet(f"{tables('sf0.01')}/call_records.parquet").select("record_id")
    ids = assign_row_id(df.repartition(5), ["record_id"]).collect()
    ordered = sorted(ids, key=lambda r: r["record_id"])
    assert [r["_row_id"] for r in ordered] == list(range(len(ordered)))
    assert sorted(map(tuple, rows.select("_row_id", "record_id").collect())) == sorted(map(tuple, ids))


def test_assign_row_id_spreads_a_hot_key(spark):
    from callprep.operators.rowid import assign_row_id

    # one id held by a third of the rows, as repeated raw copies would be
    rows = [(7, "copy")] * 400 + [(i, f"r{i}") for i in range(800)]
    df = spark.createDataFrame(rows, "record_id long, text string").repartition(6)
    numbered = assign_row_id(df, ["record_id"]).collect()
    assert sorted(r["_row_id"] for r in numbered) == list(range(1200))
    ordered = sorted(numbered, key=lambda r: r["_row_id"])
    assert [r["record_id"] for r in ordered] == sorted(r[0] for r in rows)
    # keep the range partitions as they are; adaptive execution would merge tiny ones
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = assign_row_id(df, ["record_id"]).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(parts) < 400


def test_normalized_split_numbers_every_normalized_row(spark):
    folder = tables("sf0.1")
    kept = jobs.normalize_records(spark, folder).count()
    split = jobs.normalized_split(spark, folder)
    stats = split.agg(F.count(F.lit(1)).alias("n"), F.min("_row_id").alias("lo"), F.max("_row_id").alias("hi"),
                      F.count_distinct("_row_id").alias("ids"), F.count_if(F.col("split") == "test").alias("test")).first()
    assert (stats["n"], stats["lo"], stats["hi"], stats["ids"], stats["test"]) == (kept, 0, kept - 1, kept, 2000)
