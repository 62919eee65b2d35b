"""Find tools that are one and the same under different names."""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from .tool_lists import word_runs

# Keys that describe a parameter to a reader and don't change what it takes.
PROSE = ("description", "title", "examples")


def shape(parameters):
    """A parameter tree without descriptions.  Parameters named like one of these keys stay, as they are no texts."""
    if isinstance(parameters, dict):
        return {k: shape(v) for k, v in parameters.items() if k not in PROSE or isinstance(v, dict)}
    return [shape(v) for v in parameters] if isinstance(parameters, list) else parameters


@pandas_udf(T.StringType())
def signature(definitions: pd.Series) -> pd.Series:
    """Digest of a tool's parameters: the same in any order and wording, another for other names, types or defaults."""
    trees = [json.loads(text).get("parameters") or {} for text in definitions]
    return pd.Series([hashlib.sha256(json.dumps(shape(tree), sort_keys=True).encode()).hexdigest() for tree in trees])


def same_tools(definitions: DataFrame) -> DataFrame:
    """``(tool, same_as, names)`` for every tool that has a twin: the first name of the group, and how many there are.

    ``definitions`` holds ``tool``, ``description`` and ``definition`` (JSON), one row per tool.  Twins have equal
    parameter trees and descriptions of the same words.  Tools without a description have no twins.
    """
    told = F.array_join(word_runs(F.col("description")), " ")
    marked = definitions.select("tool", told.alias("told"), signature("definition").alias("signature")).where(F.col("told") != "")
    groups = marked.groupBy("signature", "told").agg(F.min("tool").alias("same_as"), F.count(F.lit(1)).alias("names"))
    return marked.join(groups.where(F.col("names") > 1), ["signature", "told"]).select("tool", "same_as", "names")
