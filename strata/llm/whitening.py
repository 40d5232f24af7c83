"""Whitening of embedding vectors: their principal components, each scaled to unit variance.

The centred vectors become the rows of a distributed matrix in blocks. Its transpose times
itself is the scatter matrix, as small as the vectors are long, whose eigenvectors are found
on the driver. The same blocks times the whitening matrix give every row its coordinates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.columns import free_name, saved
from strata.llm.numbering import number_rows

#: A block holds about so many numbers (8 MB).
BLOCK_NUMBERS = 2**20


class Whitening(NamedTuple):
    """What was learnt from ``n`` distinct vectors: their sums by dimension, the variances of
    the components, each one's share of the total, and the largest entry by which the
    covariance of the whitened vectors differs from the identity."""

    n: int
    sums: list[int]
    variances: list[float]
    shares: list[float]
    identity_error: float


def finite(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite entries; false for null."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) != float("inf")))
    return F.coalesce(good, F.lit(False))


def _blocks(rows: DataFrame, sums: list[int], n: int, total: int) -> BlockMatrix:
    """The centred vectors of ``rows`` (at, vector), each at its own row of the matrix.
    Numbers between 0 and ``total`` that no row has stand for zeros."""
    width = len(sums)
    mean = F.lit([s / n for s in sums])
    centred = F.zip_with("vector", mean, lambda x, m: x - m)
    rows = MLUtils.convertVectorColumnsFromML(rows.select(F.col("at").alias("index"), array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(rows, total, width).toBlockMatrix(max(1, BLOCK_NUMBERS // width), width)


def _product(spark: SparkSession, a: BlockMatrix, b: BlockMatrix) -> BlockMatrix:
    """a times b. The shared dimension is cut into as many parts as the session has cores,
    which Python's own ``multiply`` has no argument for: without it, one task would get all
    blocks of a long dimension."""
    left, right = (x._java_matrix_wrapper._java_model for x in (a, b))
    return BlockMatrix(left.multiply(right, max(1, min(a.numColBlocks, 4 * spark.sparkContext.defaultParallelism))), a.rowsPerBlock, b.colsPerBlock)


def _projected(spark: SparkSession, blocks: BlockMatrix, matrix: np.ndarray) -> DataFrame:
    """(at, whitened) for every row of ``blocks``: its product with ``matrix``."""
    width, n = matrix.shape
    one = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, n, matrix.reshape(-1, order="F")))], 1)
    found = _product(spark, blocks, BlockMatrix(one, width, n)).toIndexedRowMatrix()
    rows = callMLlibFunc("getIndexedRows", found._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("at"), vector_to_array("vector").alias("whitened"))


def whiten(df: DataFrame, vector_col: str, components: int = 4) -> tuple[DataFrame, Whitening | None]:
    """The rows of ``df`` with ``whitened`` (array of doubles): the coordinates along the
    ``components`` directions of most variance, largest first, each divided by its standard
    deviation. Means and variances are those of the distinct vectors, however often one repeats.

    ``vector_col`` holds arrays of whole numbers (long). Rows whose vector is null, empty or
    has null entries are left out, and so are those of another length than most have.
    Directions without variance are left out, so ``whitened`` may be shorter. When none is
    left (an empty table, or a single distinct vector), the result has no rows and no
    ``Whitening``.
    """
    spark, at, size = df.sparkSession, free_name(df, "at"), F.size(vector_col)
    df = df.drop("whitened").where(F.coalesce((size > 0) & F.forall(vector_col, lambda x: x.isNotNull()), F.lit(False)))
    lengths = df.groupBy(size.alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "width").first()
    none = df.withColumn("whitened", F.lit(None).cast("array<double>")).limit(0)
    if lengths is None:
        return none, None
    rows, total = number_rows(df.where(size == lengths["width"]), [vector_col], at)
    rows = saved(rows)
    vectors = saved(rows.groupBy(F.col(vector_col).alias("vector")).agg(F.min(at).alias("at")))
    sums = vectors.select(F.posexplode("vector").alias("place", "x")).groupBy("place").agg(F.sum("x").alias("s"), F.count("x").alias("n")).orderBy("place").collect()
    sums, n = [r["s"] for r in sums], sums[0]["n"]

    centred = _blocks(vectors, sums, n, total)
    variance = _product(spark, centred.transpose(), centred).toLocalMatrix().toArray() / n
    values, directions = np.linalg.eigh((variance + variance.T) / 2)
    values, directions = values[::-1], directions[:, ::-1]
    some = values[:components] > max(values[0], 0) * len(values) * np.finfo(float).eps
    if not some.any():
        return none, None
    values, matrix = values[:components][some], (directions[:, :components][:, some] / np.sqrt(values[:components][some]))

    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    entries = [F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]
    found = _projected(spark, centred, matrix).join(vectors.select("at"), "at", "left_semi").agg(*(e.alias(f"c{k}") for k, e in enumerate(entries))).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True))

    numbered = rows.select(F.col(at).alias("at"), F.col(vector_col).alias("vector"))
    whitened = _projected(spark, _blocks(numbered, sums, n, total), matrix).withColumnRenamed("at", at)
    shares = values / np.trace(variance)
    return rows.join(whitened, at).drop(at), Whitening(n, sums, values.tolist(), shares.tolist(), float(error))
