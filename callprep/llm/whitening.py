"""Whitening of embeddings with distributed block matrices.

Centred vectors are the rows of an MLlib ``BlockMatrix``.  Its transpose times itself
is their scatter matrix, which is as small as a vector is long and is decomposed on
the driver.  A second product with the scaled eigenvectors turns every vector into
uncorrelated components of variance one.

Entries are first rounded down to whole steps, so that sums are exact and do not
depend on the order in which a cluster adds them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

BLOCK_ENTRIES = 1 << 20
POSITION_BITS = 33  # monotonically_increasing_id keeps the place within a partition in these
SCHEMA = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def numbered(df: DataFrame) -> DataFrame:
    """``df`` stored with a column ``row`` that counts from 0 without gaps."""
    tagged = stored(df.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", POSITION_BITS)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(part.alias("part")).count().select(
        "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    # one row per partition
    return tagged.join(F.broadcast(offsets), part == F.col("part")).withColumn(
        "row", F.col("offset") + F.col("_id").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))).drop("_id", "part", "offset")


def block_matrix(rows: DataFrame, n_rows: int, width: int) -> BlockMatrix:
    """``rows`` (``row``, ``v`` of ``width`` doubles) in blocks of whole rows; rows that are missing are zero."""
    vectors = MLUtils.convertVectorColumnsFromML(
        rows.select(F.col("row").alias("index"), array_to_vector("v").alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n_rows, width).toBlockMatrix(max(1, min(n_rows, BLOCK_ENTRIES // width)), width)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself."""
    # The result is a single block.  Unless the dimension in between is split, one task would be sent every row;
    # the Python method has no argument for that.
    splits = max(1, -(-matrix.numRows() // matrix.rowsPerBlock))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, min(splits, 1000))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def projected(matrix: BlockMatrix, onto: np.ndarray) -> DataFrame:
    """``row, v`` of ``matrix`` times the small matrix ``onto``."""
    spark_context = matrix.blocks.context
    small = Matrices.dense(*onto.shape, onto.ravel(order="F").tolist())
    product = matrix.multiply(BlockMatrix(spark_context.parallelize([((0, 0), small)], 1), *onto.shape)).toIndexedRowMatrix()
    rows = callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("row"), vector_to_array("vector").alias("v"))


def minus(vector: str, mean: Sequence[float]):
    return F.zip_with(vector, F.lit(list(map(float, mean))), lambda x, m: x - m)


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """``vec_id`` and the columns of ``SCHEMA`` for each vector and component.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Null
    and empty vectors, those holding nulls, NaN or infinities, and those of another
    length than most are left out.  Entries become whole multiples of 1/``steps``,
    rounded down.  Mean and covariance are those of the ``n`` distinct vectors, so
    copies don't weigh more.  Repeated rows are returned as often as they occur.

    ``component`` counts from 1 in order of falling variance, ``explained`` is its share
    of all variance.  ``deviation`` is the sum of squares of n times the vector minus the
    sum of all, in steps.  ``identity_error`` tells how far the covariance of the
    whitened vectors is from the identity.  A component without variance is 0
    everywhere, and the error is then 1.
    """
    spark = vectors.sparkSession
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.where((F.size("embedding") > 0) & ~bad)
    usual = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if usual is None:
        return usable.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, SCHEMA.split(", "))])
    width = usual["width"]
    steps_of = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long"))
    rows = numbered(usable.where(F.size("embedding") == width).select("vec_id", steps_of.alias("x")))

    # one row stands for all copies of a vector
    distinct = stored(rows.groupBy("x").agg(F.min("row").alias("row")))
    n = distinct.count()
    entries = distinct.select(F.posexplode("x").alias("at", "entry"))
    sums = [int(r["total"]) for r in entries.groupBy("at").agg(F.sum(F.col("entry").cast("decimal(20,0)")).alias("total")).orderBy("at").collect()]
    mean = [s / n for s in sums]
    centred = scatter(block_matrix(distinct.select("row", minus("x", mean).alias("v")), usual["count"], width)) / n
    variance, axes = np.linalg.eigh((centred + centred.T) / 2)
    top = np.argsort(-variance, kind="stable")[:components]
    total = float(variance.sum())
    scale = [v ** -0.5 if v > total * 1e-12 else 0.0 for v in variance[top].tolist()]
    white = stored(projected(block_matrix(rows.select("row", minus("x", mean).alias("v")), usual["count"], width), axes[:, top] * scale))

    fitted = stored(white.join(distinct.select("row"), "row", "left_semi"))
    means = fitted.select([F.avg(F.col("v")[k]) for k in range(len(top))]).first()
    spread = scatter(block_matrix(fitted.select("row", minus("v", means).alias("v")), usual["count"], len(top))) / n
    error = float(np.abs(spread - np.eye(len(top))).max())

    whole = "decimal(38,0)"
    away = F.zip_with("x", F.array(*[F.lit(s).cast(whole) for s in sums]), lambda x, s: (x * F.lit(n)).cast(whole) - s)
    deviation = F.aggregate(away, F.lit(0).cast(whole), lambda a, d: (a + d * d).cast(whole))
    shares = F.lit([float(v) / total if total else 0.0 for v in variance[top]])
    each = rows.select("vec_id", "row", deviation.alias("deviation")).join(white, "row").select(
        "vec_id", "deviation", F.posexplode("v").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
