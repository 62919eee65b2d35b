"""Reading raw and normalized records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("query", "tools", "gold_call")

# Normalized records exactly as stored.
STORED_CALL_RECORDS_SQL = """
SELECT record_id, query, tools, gold_call
FROM call_records
"""

# Declared schema of a raw function-calling snapshot.
RAW_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("shard", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("instruction", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("tools", T.StringType()),
    T.StructField("tool_defs", T.StringType()),
    T.StructField("answers", T.StringType()),
    T.StructField("calls", T.StringType()),
    T.StructField("tool_name", T.StringType()),
    T.StructField("arguments", T.StringType()),
])

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_records(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: T.StructType | None = None, infer: bool = False) -> DataFrame:
    """Read a table, failing with a clear error when ``path`` does not exist; ``infer`` guesses the types of CSV columns."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.options(inferSchema=str(infer).lower(), **CSV_OPTIONS)
    return reader.format(fmt).load(path)


def read_csv_guessing_types(spark: SparkSession, path: str) -> DataFrame:
    """CSV whose columns hold numbers or booleans if all their filled cells do, and text otherwise.

    Dates stay text as written.  Empty cells are null; ``NA`` and the like are text.
    """
    guessed = read_records(spark, path, "csv", infer=True).schema
    plain = (T.NumericType, T.BooleanType)
    schema = T.StructType([f if isinstance(f.dataType, plain) else T.StructField(f.name, T.StringType()) for f in guessed])
    cells = read_records(spark, path, "csv", schema)
    return cells.withColumns({f.name: F.nullif(cells[f"`{f.name}`"], F.lit("")) for f in schema
                              if isinstance(f.dataType, T.StringType)})


def load_source(spark: SparkSession, primary: str, fallback: str, fmt: str = "parquet",
                schema: T.StructType | None = None) -> DataFrame:
    """Raw records from ``primary``, or from ``fallback`` when ``primary`` does not exist.

    An existing but empty primary is used as it is.  Fails when neither exists.
    """
    for path in (primary, fallback):
        if path and path_exists(spark, path):
            df = read_records(spark, path, fmt, schema)
            log.info("loading raw records from %s; columns: %s", path, df.columns)
            return df
    raise FileNotFoundError(f"no raw records at {primary} or {fallback}")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows round-robin over at least ``min_partitions`` partitions
    (default: the cluster's default parallelism) when the scan yields fewer.

    Parsing raw records is CPU-bound, so a table stored as a few large row
    groups would otherwise keep most cores idle.  Large inputs already scan
    into many partitions and pass through untouched, so no shuffle is added
    where it would not pay.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def check_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> DataFrame:
    """Fail unless every required column exists (exact, case-sensitive names)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns {missing}; need {list(required)}")
    return df


def read_checked(spark: SparkSession, path: str, fmt: str = "parquet",
                 required=REQUIRED_COLUMNS) -> DataFrame:
    """Normalized records as stored, checked for the required columns.

    CSV is read without type inference, so text such as ``NA`` stays text and
    only empty cells are missing.
    """
    df = read_records(spark, path, fmt)
    return check_columns(df, required)
