"""What the corpus operators share: words, table access, stored intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import prepare, stored

# A word is anything between these: space, tab, line breaks and form feed.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(spaced(text), " "), "")


def without(text: Column, characters: str, instead: str = "") -> Column:
    """``text`` with each of ``characters`` replaced; a plain scan, much faster than a pattern."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(instead))
    return text


def spaced(text: Column) -> Column:
    """``text`` (null: empty) with every white space character as a plain space."""
    return without(F.coalesce(text, F.lit("")), SPACES[1:], " ")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]
