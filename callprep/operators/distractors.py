"""Find the tools that a request could most easily be mistaken to ask for.

Tools are ranked for each request by BM25 over the words of their names and
descriptions.  Spark counts the words and weighs them; the weights are then sent to the
requests in blocks of bounded size, so no request is joined with every tool that
shares a common word with it, and the catalogue may be of any size.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import session
from .tool_lists import word_runs

# How soon repeating a word stops to count, and how much long documents are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
# Word weights sent to every executor at a time, some 20 MB.
HELD_WEIGHTS = 500_000

Index = tuple[list[str], dict[str, tuple[np.ndarray, np.ndarray]]]


def word_weights(tools: DataFrame) -> DataFrame:
    """``(tool, word, weight)``: what each word of a tool's name or description adds to its score.

    ``tools`` holds ``tool``, once each, and ``description``, which may be null.
    """
    docs = session.stored(tools.select("tool", word_runs(F.concat_ws(" ", "tool", "description")).alias("words")))
    total, mean = docs.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    counts = docs.select("tool", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy(
        "tool", "length", "word").agg(F.count(F.lit(1)).alias("tf"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (F.lit(total) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean))
    return counts.join(spread, "word").select(
        "tool", "word", (rarity * (SATURATION + 1) * F.col("tf") / (F.col("tf") + held_back)).alias("weight"))


def _index(weights: pa.Table) -> Index:
    """Tool names in order, and for each word the places and weights of the tools that hold it."""
    tools, places = np.unique(np.array(weights["tool"].to_pylist(), object), return_inverse=True)
    coded = weights["word"].combine_chunks().dictionary_encode()
    words = coded.indices.to_numpy()
    order = np.argsort(words, kind="stable")
    edges = np.searchsorted(words[order], np.arange(len(coded.dictionary) + 1))
    values = weights["weight"].to_numpy()
    return tools.tolist(), {word: (places[order[i:j]], values[order[i:j]])
                            for word, i, j in zip(coded.dictionary.to_pylist(), edges, edges[1:])}


def _ranker(index: Broadcast[Index], count: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools, held = index.value
        place = {tool: k for k, tool in enumerate(tools)}
        for frame in frames:
            found = []
            for i, words, known in frame.itertuples(index=False):
                hits = [held[w] for w in words if w in held]
                if not hits:
                    continue
                scores = np.bincount(np.concatenate([p for p, _ in hits]), np.concatenate([w for _, w in hits]), len(tools))
                scores[[place[t] for t in known if t in place]] = 0
                scores = np.round(scores, 6)
                least = np.partition(scores, -count)[-count] if len(scores) > count else 0
                best = np.flatnonzero((scores >= least) & (scores > 0))
                best = best[np.argsort(-scores[best], kind="stable")][:count]
                found += [(i, tools[k], float(scores[k])) for k in best]
            yield pd.DataFrame(found, columns=["id", "tool", "score"])

    return rank


def closest_tools(requests: DataFrame, weights: DataFrame, id_col: str = "record_id", count: int = 5,
                  held: int = HELD_WEIGHTS) -> DataFrame:
    """``(id, rank, tool, score)``: the ``count`` tools of highest score above 0 for each request.

    ``requests`` holds a unique id, the request's distinct ``words`` and the ``known`` tools that
    don't count.  Scores are rounded to six places; ties go to the smaller name.  Each block of
    ``held`` weights gives its best tools, and the best of all blocks are the result.
    """
    spark = requests.sparkSession
    blocks = max(1, -(-weights.count() // held))
    placed = session.stored(weights.withColumn("block", F.pmod(F.xxhash64("tool"), F.lit(blocks))))
    asked = requests.select(F.col(id_col).alias("id"), "words", "known")
    schema = f"id {asked.schema['id'].dataType.simpleString()}, tool string, score double"
    best = [asked.mapInPandas(_ranker(spark.sparkContext.broadcast(_index(placed.where(F.col("block") == block).toArrow())), count), schema)
            for block in range(blocks)]
    order = Window.partitionBy("id").orderBy(F.col("score").desc(), "tool")
    ranked = functools.reduce(DataFrame.unionByName, best).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= count).select(F.col("id").alias(id_col), "rank", "tool", "score")


def with_more_tools(records: DataFrame, added: DataFrame, definitions: DataFrame, id_col: str = "record_id") -> DataFrame:
    """``records`` with the definitions of the ``added`` tools at the end of their JSON tool lists, by rank."""
    ranked = F.sort_array(F.collect_list(F.struct("rank", "definition")))
    more = added.join(definitions, "tool").groupBy(id_col).agg(
        F.array_join(F.transform(ranked, lambda x: x["definition"]), ",").alias("_more"))
    offered = F.substring("tools", F.lit(2), F.length("tools") - 2)
    longer = F.concat(F.lit("["), F.concat_ws(",", F.nullif(offered, F.lit("")), "_more"), F.lit("]"))
    return records.join(more, id_col, "left").withColumn(
        "tools", F.when(F.col("_more").isNotNull(), longer).otherwise(F.col("tools"))).drop("_more")
