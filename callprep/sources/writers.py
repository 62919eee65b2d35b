"""Writing tables, CSV exports and text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .readers import CSV_OPTIONS

NORMALIZED_COLUMNS = ["query", "tools", "gold_call"]

# CSV with line breaks inside values can't be split, so one task reads each file whole.
CSV_ROWS_PER_FILE = 50_000


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing what is there (a rerun replaces partial output)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """UTF-8 CSV folder with a header and every value quoted, replacing what is there.

    Quoting every value keeps outer spaces, line breaks, commas and quotes;
    doubled quotes escape quotes, so backslashes stay literal; timestamps keep
    microseconds.  No file holds more than ``CSV_ROWS_PER_FILE`` rows.
    """
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}
    writer = df.write.mode("overwrite").options(quoteAll="true", maxRecordsPerFile=CSV_ROWS_PER_FILE, **options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_partitions(df: DataFrame, path: str, by: str) -> None:
    """One three-column output per value of ``by`` (``by=<value>`` folders)."""
    write_table(df.select(by, *NORMALIZED_COLUMNS), path, partition_by=[by])


def write_report(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` rows as one UTF-8 text file, in line order."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(path)
