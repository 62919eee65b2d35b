"""Streaming counterparts of the batch jobs.

Each stream reads files as they arrive, keeps its progress in a checkpoint
folder, and can be stopped and restarted without losing or repeating rows.
``trigger(availableNow=True)`` processes what has arrived and stops, which
suits scheduled runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.allocation import allocate_quotas
from ..operators.labels import with_label
from ..operators.sampling import SPLIT_STAGE, order_hash, ranked, uniform_of
from ..operators.stats import TEST, TRAIN_POOL
from ..plans.normalize import NORMALIZED, normalize_records


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Parquet files arriving in folder ``path`` (optionally only names matching
    ``file_pattern``) as a stream."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def running_label_counts(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
                         output: str, tool_key: str = "tool_name",
                         max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Per-label record counts kept as streaming state, published to ``output``.

    The counts live in the checkpoint's state store, so a restarted stream
    continues from the committed batches and never counts a file twice.  Each
    micro-batch carries the complete table (one row per label) and overwrites
    ``output``, so a batch replayed after a failure rewrites the same result.
    """
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_pattern)
    counts = with_label(stream, tool_key=tool_key).groupBy("label").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    _run(
        counts.writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return spark.read.parquet(output).select("label", F.col("n").cast("long"))


def append_normalized(spark: SparkSession, source: str, schema: T.StructType, output: str,
                      checkpoint: str, keep: list[str] | None = None,
                      max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Normalize arriving raw records and append them to ``output``.

    The file sink commits each batch once, so a restart neither loses nor
    duplicates rows.  No watermark is set: late and out-of-order rows are
    normalized like any other, because nothing here waits on event time.
    """
    keep = keep if keep is not None else ["record_id"]
    stream = read_stream(spark, source, schema, max_files_per_trigger, file_pattern)
    _run(
        normalize_records(stream, keep).writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint)
    )
    return spark.read.schema(
        T.StructType([schema[c] for c in keep] + [T.StructField(c, T.StringType()) for c in NORMALIZED])
    ).parquet(output)


def assign_split_stream(spark: SparkSession, source: str, schema: T.StructType, output: str,
                        checkpoint: str, test_fraction: float, seed: int = 2025,
                        id_col: str = "record_id", tool_key: str = "tool_name",
                        max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Assign arriving records to ``test`` or ``train_pool`` as they arrive.

    Exact per-label quotas need the final counts, which a stream never has;
    instead each record goes to test when its seeded hash falls below
    ``test_fraction``.  Every label is then sampled at the same rate, so the
    test set is stratified in expectation, and a record's split depends only
    on the seed and its id, never on arrival order or batching.
    """
    stream = with_label(read_stream(spark, source, schema, max_files_per_trigger, file_pattern), tool_key=tool_key)
    u = uniform_of(order_hash(seed, SPLIT_STAGE, id_col))
    assigned = stream.select(
        id_col, "label",
        F.when(u < F.lit(float(test_fraction)), F.lit(TEST)).otherwise(F.lit(TRAIN_POOL)).alias("split"),
    )
    _run(
        assigned.writeStream.format("parquet").outputMode("append")
        .option("path", output).option("checkpointLocation", checkpoint)
    )
    return spark.read.schema(
        T.StructType([schema[id_col], T.StructField("label", T.StringType()),
                      T.StructField("split", T.StringType())])
    ).parquet(output)


def stratified_sample_stream(spark: SparkSession, source: str, schema: T.StructType, output: str,
                             checkpoint: str, k: int, seed: int = 2025, id_col: str = "record_id",
                             tool_key: str = "tool_name", max_files_per_trigger: int | None = None,
                             file_pattern: str | None = None) -> DataFrame:
    """``(id, label, rank)`` of exactly ``k`` of all records that have arrived, each label by its quota.

    The rows are those of a batch draw from the same records.  State holds, per label and
    range of hashes, how many records came and the ``k`` of them that come first in the
    seeded order; no label can ever need more.  The ranges spread a frequent label over tasks.
    Each batch writes the state it changed to a folder of its own, and the newest counts, so
    a batch that is run again changes nothing.
    """
    id_type = schema[id_col].dataType.simpleString()
    held = f"n long, hashes array<string>, ids array<{id_type}>"

    def keep_first(key: tuple[str, str], frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        n, hashes, ids = state.get if state.exists else (0, [], [])
        first = list(zip(hashes, ids))
        for frame in frames:
            n += len(frame)
            first = sorted(first + list(zip(frame["hash"].tolist(), frame["id"].tolist())))[:k]
        hashes, ids = [h for h, _ in first], [i for _, i in first]
        state.update((n, hashes, ids))
        yield pd.DataFrame({"label": [key[0]], "part": [key[1]], "n": [n], "hashes": [hashes], "ids": [ids]})

    stream = with_label(read_stream(spark, source, schema, max_files_per_trigger, file_pattern), tool_key=tool_key)
    keys = stream.select("label", order_hash(seed, SPLIT_STAGE, id_col).alias("hash"), F.col(id_col).alias("id"))
    reservoirs = keys.withColumn("part", F.substring("hash", 1, 1)).groupBy("label", "part").applyInPandasWithState(
        keep_first, f"label string, part string, {held}", held, "update", "NoTimeout")

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/epoch={epoch}")

    _run(reservoirs.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint))
    newest = spark.read.parquet(output).groupBy("label", "part").agg(
        F.max_by(F.struct("n", "hashes", "ids"), "epoch").alias("held")).select("label", "held.*")
    quotas = allocate_quotas(newest.groupBy("label").agg(F.sum("n").alias("n")), k).select("label", "quota")
    rows = newest.select("label", F.explode(F.arrays_zip("hashes", "ids")).alias("row")).select(
        F.col("row.ids").alias(id_col), "label", F.col("row.hashes").alias("_h"), uniform_of(F.col("row.hashes")).alias("_u"))
    places = ranked(rows, "label", id_col)
    return places.join(quotas, "label").where(F.col("rank") <= F.col("quota")).select(id_col, "label", "rank")
