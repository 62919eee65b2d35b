"""Solved examples that resemble a request, and prompts made of them.

Requests are compared by the Jaccard similarity of their sets of three-character
sequences.  Examples are sent to the requests in blocks of bounded size, each as an
index from sequence to examples, so a request only meets examples it shares one with.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import session

Examples = tuple[np.ndarray, np.ndarray, dict[int, np.ndarray], dict[str, np.ndarray]]

SEQUENCE = 3
# Characters of examples sent to every executor at a time.
HELD_CHARACTERS = 10_000_000


def sequences(text: str) -> set[str]:
    """The three-character sequences of a lower-cased text; a shorter text is one sequence."""
    text = text.lower()
    return {text[i:i + SEQUENCE] for i in range(max(1, len(text) - SEQUENCE + 1))}


def indexed(rows: pd.DataFrame) -> Examples:
    """``id, query, sizes`` in order of the ids: ids, numbers of sequences, the places of each subset's
    examples, and the places of the examples that hold a sequence."""
    rows = rows.sort_values("id")
    sets = [sequences(text) for text in rows["query"]]
    held: dict[str, list[int]] = {}
    for place, found in enumerate(sets):
        for sequence in found:
            held.setdefault(sequence, []).append(place)
    sizes = sorted({size for of_row in rows["sizes"] for size in of_row})
    return (rows["id"].to_numpy(), np.array([len(s) for s in sets]),
            {size: np.flatnonzero([size in of_row for of_row in rows["sizes"]]) for size in sizes},
            {sequence: np.array(places, np.int32) for sequence, places in held.items()})


def closest(text: str, examples: Examples, shots: int) -> Iterator[tuple[int, int, float]]:
    """``size, example, similarity`` of the ``shots`` best examples of each size; ties go to smaller ids."""
    ids, lengths, subsets, places = examples
    own = sequences(text)
    hits = [places[s] for s in own if s in places]
    shared = np.bincount(np.concatenate(hits) if hits else np.zeros(0, np.int32), minlength=len(ids))
    similarity = shared / (len(own) + lengths - shared)
    for size, members in subsets.items():
        of_size = similarity[members]
        least = np.partition(of_size, -shots)[-shots] if len(members) > shots else 0
        best = np.flatnonzero(of_size >= least)
        for k in best[np.argsort(-of_size[best], kind="stable")][:shots]:
            yield size, ids[members[k]], float(of_size[k])


def _finder(block: Broadcast[Examples], shots: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(size, i, example, similarity) for i, text in frame.itertuples(index=False)
                    for size, example, similarity in closest(text, block.value, shots)]
            yield pd.DataFrame(rows, columns=["size", "id", "example", "similarity"])

    return find


def closest_examples(requests: DataFrame, examples: DataFrame, id_col: str, shots: int = 5,
                     held: int = HELD_CHARACTERS) -> DataFrame:
    """``(size, id, rank, example_<id>, similarity)``: each request's ``shots`` best examples per subset size.

    ``requests`` holds a unique id and ``query``; ``examples`` also holds ``sizes``, the sizes of the subsets
    that an example belongs to.  Ties go to the smaller id; a smaller subset gives all its members.
    """
    spark = requests.sparkSession
    characters = examples.agg(F.sum(F.length("query"))).first()[0] or 0
    blocks = max(1, -(-characters // held))
    placed = session.stored(examples.select(F.col(id_col).alias("id"), "query", "sizes", F.pmod(F.xxhash64(id_col), F.lit(blocks)).alias("block")))
    asked = requests.select(F.col(id_col).alias("id"), "query")
    asked = asked.repartition(spark.sparkContext.defaultParallelism)
    kind = asked.schema["id"].dataType.simpleString()
    found = [asked.mapInPandas(_finder(spark.sparkContext.broadcast(indexed(placed.where(F.col("block") == block).toPandas())), shots),
                               f"size long, id {kind}, example {kind}, similarity double") for block in range(blocks)]
    order = Window.partitionBy("size", "id").orderBy(F.desc("similarity"), "example")
    ranked = functools.reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order).cast("long"))
    name = f"example_{id_col.lstrip('_')}"
    return ranked.where(F.col("rank") <= shots).select("size", F.col("id").alias(id_col), "rank", F.col("example").alias(name), "similarity")


def prompts(requests: DataFrame, found: DataFrame, examples: DataFrame, id_col: str) -> DataFrame:
    """``(size, id, prompt)``: the examples found with their calls, then the request with its tools and no call."""
    name = f"example_{id_col.lstrip('_')}"
    solved = F.concat(F.lit("Request: "), "query", F.lit("\nCall: "), "gold_call", F.lit("\n\n"))
    shown = found.join(examples.select(F.col(id_col).alias(name), solved.alias("solved")), name).groupBy("size", id_col).agg(
        F.sort_array(F.collect_list(F.struct("rank", "solved"))).alias("shown"))
    asked = F.concat(F.lit("Tools: "), "tools", F.lit("\nRequest: "), "query", F.lit("\nCall:"))
    return shown.join(requests, id_col).select(
        "size", id_col, F.concat(F.array_join(F.transform("shown", lambda x: x["solved"]), ""), asked).alias("prompt"))
