"""Learning which of the offered tools a request calls, and how this improves with more examples.

Every offered tool of a record is a candidate.  Four features say how well it
fits: how much of its name the request spells out, how often it was called
before, in which share of the records that offered it, and how often the words of
the request led to it.  The last three come from the training records alone; for
those records themselves, their own call is taken out first.  A logistic regression
weighs the features, and the likeliest candidate is the answer.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.tool_lists import offered_names, words

FEATURES = ["named", "called", "call_rate", "word_support"]


def _with_words(records: DataFrame) -> DataFrame:
    return records.withColumns({"words": words(F.col("query")), "offered": offered_names(F.col("tools"))})


def _candidates(records: DataFrame, learned: bool) -> DataFrame:
    """One row per record and offered tool; ``own`` is 1 where a training record itself calls the tool."""
    own = (F.col("tool") == F.col("label")).cast("int") if learned else F.lit(0)
    return records.withColumn("tool", F.explode("offered")).withColumns({"own": own, "seen": F.lit(int(learned))})


def _features(candidates: DataFrame, train: DataFrame, id_col: str) -> DataFrame:
    """``candidates`` with ``FEATURES``, counted over ``train`` per size, without what a record says about itself."""
    calls = train.groupBy("size", F.col("label").alias("tool")).agg(F.count(F.lit(1)).alias("calls"))
    offers = train.select("size", F.explode("offered").alias("tool")).groupBy("size", "tool").agg(F.count(F.lit(1)).alias("offers"))
    said = train.select("size", "label", F.explode("words").alias("word"))
    led_to = said.groupBy("size", "word", F.col("label").alias("tool")).agg(F.count(F.lit(1)).alias("led"))
    heard = said.groupBy("size", "word").agg(F.count(F.lit(1)).alias("heard"))
    # only words that led to a candidate count; how often each was heard follows from the same table
    support = (candidates.select("size", id_col, "tool", "own", "seen", F.explode("words").alias("word"))
               .join(led_to.join(heard, ["size", "word"]), ["size", "word", "tool"])
               .groupBy("size", id_col, "tool")
               .agg(F.sum((F.col("led") - F.col("own")) / F.greatest(F.col("heard") - F.col("seen"), F.lit(1))).alias("support")))
    name = words(F.col("tool"))
    none = F.lit(0)
    before = F.coalesce("calls", none) - F.col("own")
    return (candidates.join(calls, ["size", "tool"], "left").join(offers, ["size", "tool"], "left")
            .join(support, ["size", id_col, "tool"], "left").withColumns({
                "named": F.size(F.array_intersect("words", name)) / F.greatest(F.size(name), F.lit(1)),
                "called": F.log1p(before),
                "call_rate": before / F.greatest(F.coalesce("offers", none) - F.col("seen"), F.lit(1)),
                "word_support": F.coalesce("support", F.lit(0.0)) / F.greatest(F.size("words"), F.lit(1))}))


def answers(train: DataFrame, test: DataFrame, id_col: str) -> DataFrame:
    """``(size, id, predicted)`` for each test record and each training size.

    ``train`` holds ``size``, ``id_col``, ``query``, ``tools`` and ``label`` of the
    members of every subset, ``test`` only ``id_col``, ``query`` and ``tools``.  One model
    is learned per size, from that subset alone.  A record that offers no tool gets
    the tool its subset calls most often.  ``id_col`` is unique in ``test`` and within a size.
    """
    train = _with_words(train.select("size", id_col, "query", "tools", "label")).checkpoint()
    usual = train.groupBy("size", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("size").agg(
        F.max_by("label", F.struct("n", "label")).alias("usual"))
    asked = _with_words(test.select(id_col, "query", "tools")).crossJoin(F.broadcast(usual)).checkpoint()  # one row per size
    learned = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        _features(_candidates(train, True), train, id_col)).select("size", "own", "features").checkpoint()
    # the likeliest candidate is the one with the greatest weighted sum
    score = F.lit(0.0)
    for size in sorted(r["size"] for r in learned.select("size").distinct().collect()):
        model = LogisticRegression(labelCol="own", regParam=1e-3).fit(learned.where(F.col("size") == size))
        weighted = sum(F.col(name) * float(weight) for name, weight in zip(FEATURES, model.coefficients))
        score = F.when(F.col("size") == size, weighted).otherwise(score)
    best = _features(_candidates(asked, False), train, id_col).groupBy("size", id_col).agg(
        F.max(F.struct(score.alias("score"), "tool")).alias("best"))
    return asked.join(best, ["size", id_col], "left").select("size", id_col, F.coalesce("best.tool", "usual").alias("predicted"))


def right_answers(curve: DataFrame) -> DataFrame:
    """``(size, records, right, share)``: how many records of a learning curve were answered with their label."""
    right = F.count_if(F.col("predicted") == F.col("label"))
    return curve.groupBy("size").agg(F.count(F.lit(1)).alias("records"), right.alias("right")).withColumn(
        "share", F.col("right") / F.col("records"))
