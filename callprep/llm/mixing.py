"""Mix sources to target weights with pivotal dependent rounding.

A source that shall give a share of its words, or up to three times its words,
wants a fractional number of copies of each document.  The whole part is taken
from every document.  The fractional parts are rounded dependently: two
documents meet, words move at random from one's fraction to the other's until
one fraction is 0 or 1, and the other goes on to meet the next.  Each document's
expected copies stay as wanted, and the words of the source stay constant until
the last document is left.

Documents meet in groups of bounded size; what a group leaves over meets in the
groups of the next level, a tree as deep as the logarithm of the largest source.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.rowid import assign_row_id
from .common import bound, stored, words_of

GROUP = 256
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, n_docs, target`` for rows of ``source, size``.

    Sources in order of their code points, null last, take the weights in turn
    and share the words of all sources.  No target exceeds ``max_copies`` times
    its source; the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    placed = assign_row_id(totals.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "place")
    turn = F.array(*map(F.lit, weights))[(F.col("place") % len(weights)).cast("int")]
    weighted = stored(placed.withColumns({"weight": turn, "most": F.col("source_size") * max_copies}))
    full = F.lit(0.0)
    level, before = 0.0, -1.0
    while level != before:  # words a unit of weight; it only rises, as sources reach their most
        full = F.col("most") <= F.col("weight") * F.lit(level)
        left, share = weighted.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, F.col("most"))), F.lit(0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, max(level, left / share) if share else level
    return weighted.select("source", "source_size", "n_docs", F.least(
        F.col("most").cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def _meet(a: Column, b: Column, seed: int) -> Column:
    """Move words between two fractions until one is whole: ``one`` is whole, ``rest`` is the other."""
    up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])
    down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    chance = F.pmod(F.xxhash64(a["doc_id"], b["doc_id"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)

    def settle(x: Column) -> Column:
        to_a = chance * (x["up"] + x["down"]) < x["down"]
        a_whole = F.when(to_a, (1 - a["part"]) * a["size"] <= x["up"]).otherwise(a["part"] * a["size"] <= x["down"])
        moved = F.when(to_a, x["up"]).otherwise(-x["down"])
        whole = lambda doc, taken: F.struct(doc["doc_id"].alias("doc_id"), taken.alias("taken"))
        still = lambda doc, part: F.struct(
            doc["doc_id"].alias("doc_id"), doc["size"].alias("size"),
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), part)).alias("part"))
        return F.when(a_whole, F.struct(whole(a, to_a).alias("one"), still(b, b["part"] - moved / b["size"]).alias("rest"))
                      ).otherwise(F.struct(whole(b, ~to_a).alias("one"), still(a, a["part"] + moved / a["size"]).alias("rest")))

    return bound(F.struct(up.alias("up"), down.alias("down")), settle)


def _round_groups(parts: DataFrame, id_type: str, seed: int) -> DataFrame:
    """One row per group: the documents rounded up (``up``) and the one left over (``rest``)."""
    # large documents meet first, so that what is left over tends to be small
    queue = F.sort_array(F.collect_list(F.struct(F.col("size"), F.col("doc_id"), F.col("part"))), asc=False)
    docs = parts.groupBy("source", "n_groups", "group").agg(queue.alias("queue"))
    first = F.struct(F.col("queue")[0]["doc_id"].alias("doc_id"), F.col("queue")[0]["size"].alias("size"),
                     F.col("queue")[0]["part"].alias("part"))
    start = F.struct(F.array().cast(f"array<{id_type}>").alias("up"), first.alias("rest"))

    def step(state: Column, doc: Column) -> Column:
        return bound(_meet(state["rest"], doc, seed), lambda m: F.struct(
            F.when(m["one"]["taken"], F.concat(state["up"], F.array(m["one"]["doc_id"]))).otherwise(state["up"]).alias("up"),
            m["rest"].alias("rest")))

    rounded = F.aggregate(F.slice("queue", 2, F.size("queue")), start, step)
    return docs.select("source", "n_groups", rounded.alias("r")).select("source", "n_groups", "r.up", "r.rest")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 2025) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for each document.

    ``docs`` needs a unique ``doc_id``, ``text`` and ``source``; other columns are
    ignored.  ``size`` counts words, 0 for a null text.  ``taken`` is ``copies``
    times ``size``.  Documents without words are taken 0 times.  The same input
    and seed give the same mix.  An empty table gives an empty result.
    """
    sized = stored(docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")))
    if sized.isEmpty():
        return sized.selectExpr("*", "0L source_size", "0D target", "0L copies", "0L taken")
    targets = source_targets(sized, weights, max_copies)
    # one row per source; Spark broadcasts it while it is small
    both = sized.alias("d").join(targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "d.doc_id", "d.source", "d.size", "t.source_size", "t.target", "t.n_docs",
        F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0)).alias("wanted"))
    wanted = stored(both)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    part = F.col("wanted") - F.floor("wanted")
    parts = wanted.where(part > 0).select(
        "source", "doc_id", F.col("size").cast("double").alias("size"), part.alias("part"),
        F.ceil(F.col("n_docs") / GROUP).alias("n_groups"))
    chosen = None
    while True:
        spread = parts.withColumn("group", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("n_groups")))
        level = stored(_round_groups(spread, id_type, seed))
        up = level.select(F.explode("up").alias("doc_id"))
        chosen = up if chosen is None else chosen.unionByName(up)
        last = level.where("n_groups = 1").where(F.col("rest.part") >= 0.5).select("rest.doc_id")
        chosen = chosen.unionByName(last)
        parts = level.where("n_groups > 1").select(
            "source", "rest.doc_id", "rest.size", "rest.part", F.ceil(F.col("n_groups") / GROUP).alias("n_groups"))
        if parts.isEmpty():
            break
    copies = F.floor("wanted") + F.when(F.col("extra").isNotNull(), 1).otherwise(0)
    return (wanted.join(chosen.withColumn("extra", F.lit(1)), "doc_id", "left")
            .withColumn("copies", copies.cast("long")).withColumn("taken", F.col("copies") * F.col("size"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "taken"))
