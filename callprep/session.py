"""Session settings and the shared work folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "callprep.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings the JSON helpers and samplers rely on:
# - duplicate object keys keep the last value, as Python's json module does;
# - adaptive execution re-plans joins and coalesces small shuffle partitions;
# - cells go to the Python parser in small batches, so its memory depends neither
#   on the number of rows nor much on their length.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings this library depends on to ``spark``."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    value = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; in local mode one is created when unset.

    On a cluster the folder must be set (``spark.checkpoint.dir``) to shared
    storage, so an unset folder is an error there.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder on shared storage")
    local = tempfile.mkdtemp(prefix="callprep-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back.

    This cuts the lineage, so a lost executor costs a re-read and never a
    recomputation, and what follows sees one fixed result.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/callprep-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared output root for job outputs.

    The root is ``callprep.output.dir`` when set, else ``<spark.checkpoint.dir>/callprep``.
    Both must name storage every executor can reach.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        base = ensure_checkpoint_dir(spark)
        root = base.rstrip("/") + "/callprep"
    return "/".join([root.rstrip("/"), *parts])
