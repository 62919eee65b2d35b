"""All pairs of near embeddings, found by traversing cover trees against each other.

A cover tree nests its vectors in levels of halving radii.  Two nodes whose
centres are farther apart than their radii and the threshold together hold no
near pair, and two nodes that lie within the threshold as a whole hold only near
pairs.  So most pairs are settled by node, and the result is exact.

On unit vectors a cosine threshold is a Euclidean distance.  The top of the tree
is laid out once per label from a bounded number of centres; node pairs that can
hold near pairs become tasks of bounded size, each of which grows the lower
levels and traverses them.  Tasks return one row per vector, never pairs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .components import components

CENTRES_PER_LABEL = 8
MAX_CENTRES = 4096
TASK_ROWS = 1024
LEAF = 32
SLACK = 1e-9


@dataclass
class Node:
    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def grow(vectors: np.ndarray, members: np.ndarray, reach: float = 2.0) -> Node:
    """A cover tree over ``vectors[members]``; children cover what lies within half of ``reach``."""
    centre = vectors[members[0]]
    away = distances(vectors[members], centre[None])[:, 0]
    node = Node(centre, float(away.max()), members)
    if len(members) <= LEAF or node.radius < SLACK:
        return node
    while reach / 2 >= node.radius:
        reach /= 2
    left = members
    while len(left):
        near = distances(vectors[left], vectors[left[0]][None])[:, 0] <= reach / 2
        near[0] = True
        node.children.append(grow(vectors, left[near], reach / 2))
        left = left[~near]
    node.centres = np.array([c.centre for c in node.children])
    node.radii = np.array([c.radius for c in node.children])
    return node


class Links:
    """Links found so far: how many each vector has, and which vectors they connect."""

    def __init__(self, size: int):
        self.count = np.zeros(size, np.int64)
        self.parent = list(range(size))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def connect(self, members: np.ndarray) -> None:
        first = self.root(int(members[0]))
        for x in members[1:].tolist():
            self.parent[self.root(x)] = first


def traverse(a: Node, b: Node, vectors: np.ndarray, near: float, cosine: float, links: Links) -> None:
    """Record every link between the vectors of two different nodes, or within one if ``a is b``."""
    todo = [(a, b)]
    while todo:
        a, b = todo.pop()
        apart = 0.0 if a is b else float(distances(a.centre[None], b.centre[None])[0, 0])
        if apart > a.radius + b.radius + near + SLACK:
            continue
        if apart + a.radius + b.radius < near - SLACK:
            links.count[a.members] += len(b.members) - (a is b)
            if a is not b:
                links.count[b.members] += len(a.members)
            links.connect(a.members if a is b else np.concatenate((a.members, b.members)))
        elif not a.children and not b.children:
            linked = vectors[a.members] @ vectors[b.members].T >= cosine
            if a is b:
                np.fill_diagonal(linked, False)
            else:
                links.count[b.members] += linked.sum(axis=0)
            links.count[a.members] += linked.sum(axis=1)
            for i in np.flatnonzero(linked.any(axis=1)):
                links.connect(np.concatenate(([a.members[i]], b.members[linked[i]])))
        elif a is b:
            close = distances(a.centres, a.centres) <= a.radii[:, None] + a.radii + near + SLACK
            todo += [(a.children[i], a.children[j]) for i, j in np.argwhere(np.triu(close)).tolist()]
        else:
            if not a.children or b.children and b.radius > a.radius:
                a, b = b, a
            close = distances(a.centres, b.centre[None])[:, 0] <= a.radii + b.radius + near + SLACK
            todo += [(a.children[i], b) for i in np.flatnonzero(close).tolist()]


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 1)


def near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors``.

    ``vectors`` needs a unique ``vec_id``, ``embedding`` and ``label``.  Two
    vectors of one label and length are linked when their cosine, in double
    precision, is at least ``cosine``, which is above 0.  Vectors that are null,
    empty or zero or hold nulls, NaN or infinities, and those without a label,
    are linked with nothing.  The vector with the smallest id of a component is
    kept.  Other columns are ignored.
    """
    near = float(np.sqrt(2 - 2 * cosine))
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x * x))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & (F.size("embedding") > 0) & ~bad)
    unit = stored(usable.select("vec_id", F.concat_ws(":", F.col("label").cast("string"), F.size("embedding")).alias("part"),
                                numbers.alias("v"), norm.alias("norm")).where("norm > 0")
                  .select("vec_id", "part", F.transform("v", lambda x: x / F.col("norm")).alias("v")))

    # the top of each label's tree: a bounded number of centres in all
    by_hash = Window.partitionBy("part").orderBy(F.xxhash64("vec_id"), "vec_id")
    picked = (unit.select("part", "vec_id").withColumn("k", F.row_number().over(by_hash)).where(F.col("k") <= CENTRES_PER_LABEL)
              .orderBy("k", "part").limit(MAX_CENTRES).join(unit, ["part", "vec_id"]).orderBy("part", "k"))
    centres: dict[str, np.ndarray] = defaultdict(list)
    for r in picked.select("part", "v").collect():
        centres[r["part"]].append(r["v"])
    centres = {p: np.array(c) for p, c in centres.items()}

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.array(batch.column(1).to_pylist(), object)
            node, away = np.zeros(len(parts), np.int64), np.full(len(parts), 2.0)
            for p in set(parts) & set(centres):
                own = np.flatnonzero(parts == p)
                d = distances(_matrix(batch.column(2).take(pa.array(own))), centres[p])
                node[own], away[own] = d.argmin(axis=1), d.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(node), pa.array(away)],
                                             ["vec_id", "part", "v", "node", "away"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    placed = stored(unit.mapInArrow(nearest, f"vec_id {id_type}, part string, v array<double>, node long, away double"))
    # labels beyond the bound on centres have a single node each, of unknown centre
    nodes = placed.groupBy("part", "node").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("n"))
    both = nodes.alias("a").join(nodes.alias("b"), "part").where("a.node <= b.node").select(
        "part", F.col("a.node").alias("i"), F.col("b.node").alias("j"), F.col("a.radius").alias("ri"),
        F.col("b.radius").alias("rj"), F.ceil(F.col("a.n") / TASK_ROWS).alias("ni"), F.ceil(F.col("b.n") / TASK_ROWS).alias("nj"))
    gap = {(p, i, j): float(d) for p, c in centres.items() for (i, j), d in np.ndenumerate(distances(c, c))}
    gaps = vectors.sparkSession.createDataFrame([(*k, d) for k, d in gap.items()] or [("", 0, 0, 0.0)],
                                                "part string, i long, j long, gap double")
    pairs = stored(both.join(gaps, ["part", "i", "j"], "left").where(
        F.coalesce("gap", F.lit(0.0)) <= F.col("ri") + F.col("rj") + near + SLACK))

    # each node is cut into blocks; a row goes to the tasks of its block with every block it may link with
    sides = pairs.select("part", F.col("i").alias("node"), "i", "j", "ni", "nj", F.lit(0).alias("side")).unionByName(
        pairs.where("i < j").select("part", F.col("j").alias("node"), "i", "j", "ni", "nj", F.lit(1).alias("side")))
    block = F.pmod(F.xxhash64("vec_id", F.lit(7)), F.when(F.col("side") == 0, F.col("ni")).otherwise(F.col("nj")))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("side") == 0, F.col("nj")).otherwise(F.col("ni")) - 1)
    sent = (placed.join(sides, ["part", "node"]).withColumn("own", block).withColumn("other", F.explode(others))
            .withColumns({"x": F.when((F.col("i") == F.col("j")), F.least("own", "other")).when(F.col("side") == 0, F.col("own")).otherwise(F.col("other")),
                          "y": F.when((F.col("i") == F.col("j")), F.greatest("own", "other")).when(F.col("side") == 0, F.col("other")).otherwise(F.col("own"))})
            .withColumn("right", (F.col("i") == F.col("j")) & (F.col("own") > F.col("other")) | (F.col("side") == 1)))

    def join_task(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors_, right = _matrix(table["v"].chunk(0)), table["right"].to_numpy()
        links = Links(len(vectors_))
        left, right = np.flatnonzero(~right), np.flatnonzero(right)
        _, _, _, x, y = (k.as_py() for k in key)
        if key[1] == key[2] and x == y:
            tree = grow(vectors_, left)
            traverse(tree, tree, vectors_, near, cosine, links)
        elif len(left) and len(right):
            traverse(grow(vectors_, left), grow(vectors_, right), vectors_, near, cosine, links)
        some = np.flatnonzero(links.count)
        ids = table["vec_id"]
        return pa.table({"vec_id": ids.take(pa.array(some)), "n": pa.array(links.count[some]),
                         "root": ids.take(pa.array([links.root(int(i)) for i in some], pa.int64()))})

    found = stored(sent.select("part", "i", "j", "x", "y", "vec_id", "v", "right").groupBy("part", "i", "j", "x", "y")
                   .applyInArrow(join_task, f"vec_id {id_type}, n long, root {id_type}"))
    named = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    own = F.coalesce("component", "vec_id")
    return (vectors.select("vec_id").join(counts, "vec_id", "left").join(named.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept")))
