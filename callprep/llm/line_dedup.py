"""Removal of lines that other documents hold too, such as menus, licences and signatures.

Lines are compared by a normalised key.  The keys are exploded and hashed, and the
distinct documents of each hash are counted.  Lines whose key is held by too many
documents are dropped everywhere but in the first of them, and what is left of a
document is put together again by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACES, stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """``line`` without outer white space and with A to Z in lower case."""
    stripped = F.btrim(line, F.lit(SPACES))
    # lower() is fast, and right where every character is one byte
    plain = F.octet_length(stripped) == F.length(stripped)
    return F.when(plain, F.lower(stripped)).otherwise(F.translate(stripped, CAPITALS, CAPITALS.lower()))


def drop_repeated_lines(docs: DataFrame, min_length: int = 10, min_docs: int = 2) -> DataFrame:
    """``docs`` with ``kept``, ``n_lines`` and ``n_dropped`` in place of ``text``.

    ``text`` is split at line feeds.  Lines whose key has at least ``min_length``
    characters and occurs in at least ``min_docs`` documents stay only in the
    document with the smallest ``doc_id`` among them, there as often as it holds
    them.  ``n_lines`` counts the lines before dropping; ``kept`` joins the others by
    line feeds.  A null text is one empty line.  Rows with the same ``doc_id`` are
    one document; so are those without, which come after all others.  Columns of
    ``docs`` named like a new one are replaced.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    # rows are told apart by id and text, so that equal rows share one fate
    row = [F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id").alias("doc"), F.xxhash64("text").alias("version")]
    keys = (docs.select(*row, F.posexplode(lines).alias("at", "line")).withColumn("key", line_key(F.col("line")))
            .where(F.length("key") >= min_length)
            .select("doc", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    keys = stored(keys)
    repeated = stored(keys.groupBy("h1", "h2").agg(F.count_distinct("doc").alias("n"), F.min("doc").alias("first"))
                      .where(F.col("n") >= min_docs).drop("n"))
    dropped = (keys.join(repeated, ["h1", "h2"]).where(F.col("doc") != F.col("first"))
               .groupBy("doc", "version").agg(F.sort_array(F.collect_set("at")).alias("dropped")))
    joined = docs.withColumns({"_doc": row[0], "_version": row[1]}).join(
        dropped, F.col("_doc").eqNullSafe(F.col("doc")) & (F.col("_version") == F.col("version")), "left")
    # what stays lies between one dropped line and the next
    gone = F.coalesce("dropped", F.array().cast("array<int>"))
    ends = F.concat(gone, F.array(F.size("_lines")))
    starts = F.concat(F.array(F.lit(0)), F.transform(gone, lambda x: x + 1))
    stretches = F.zip_with(starts, ends, lambda a, b: F.slice("_lines", a + 1, b - a))
    new = {"kept": F.array_join(F.flatten(stretches), "\n"), "n_lines": F.size("_lines").cast("long"),
           "n_dropped": F.size(gone).cast("long")}
    others = [c for c in docs.columns if c not in ("text", *new)]
    return joined.withColumn("_lines", lines).select(*others, *[value.alias(name) for name, value in new.items()])
