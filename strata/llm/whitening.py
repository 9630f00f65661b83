"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are read as fixed-point numbers, so that copies, sums and distances
are exact however the rows are spread. The centred rows become a block
matrix; its product with its own transpose is the scatter matrix, whose
eigenvectors are found on the driver (it has one row per dimension), and a
second product projects every row.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.numbering import number_rows
from strata.llm.store import materialize

#: Rows in one block, and row blocks that one task multiplies into a partial scatter matrix.
ROWS_PER_BLOCK = 1024
BLOCKS_PER_TASK = 8
_RESULT = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def _usable(vector: Column) -> Column:
    """True when there is a vector and every component is a finite number."""
    return F.coalesce(F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))), F.lit(False))


def _block_matrix(rows: DataFrame, count: int, dims: int) -> BlockMatrix:
    """Rows (index, array of doubles) as a matrix of blocks; indices that are missing are rows of zeros."""
    vectors = rows.select("index", array_to_vector("centred").alias("vector"))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), count, dims)
    return indexed.toBlockMatrix(ROWS_PER_BLOCK, dims)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The product of a tall matrix's transpose with the matrix, added up from parts of its height."""
    height = -(-matrix.numRows() // ROWS_PER_BLOCK)
    # The Python method lacks the number of parts, without which one task would multiply everything.
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, -(-height // BLOCKS_PER_TASK))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns that project onto the leading components at variance one, and each one's share of all variance.

    Directions without variance have a column of NaN.
    """
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    total = np.trace(covariance)
    flat = values <= total * len(covariance) * np.finfo(float).eps
    scale = np.sqrt(np.where(flat, np.nan, values))
    return vectors / scale, np.where(flat, 0.0, values) / (total or 1.0)


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per usable input row: its id and the columns below.

    Each component c of a vector is read as floor(steps * c). The model is
    fitted to every distinct vector once; all covariances divide by their
    number ``n``. ``whitened`` holds the leading ``components`` (or as many as
    there are dimensions) and ``explained`` their shares of the variance;
    ``deviation`` is the exact squared distance from the mean times n squared,
    null if it doesn't fit a long; ``identity_error`` is the largest deviation
    of the whitened covariance from the identity.

    Rows whose vector is null or has a null, NaN or infinite component are left
    out; all others stay, repeated rows and null ids too. Shorter vectors count
    as ending in zeros. Where the vectors don't vary, whitened values are null
    and explain nothing. An empty table gives an empty result.
    """
    fixed = F.transform(vector_col, lambda c: F.floor(c.cast("double") * steps))
    rows = number_rows(vectors.filter(_usable(F.col(vector_col))).select(F.col(id_col).alias("id"), fixed.alias("x")), "index")
    count, dims = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not dims:
        return vectors.sparkSession.createDataFrame([], f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, {_RESULT}")
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("x"))))
    distinct = materialize(rows.groupBy("x").agg(F.min("index").alias("index")), "distinct-vectors")
    n = distinct.count()
    totals = dict(distinct.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())
    sums = F.array(*[F.lit(totals[i]).cast("long") for i in range(dims)])
    mean = F.array(*[F.lit(totals[i] / n) for i in range(dims)])

    centred = F.transform("x", lambda v, i: v.cast("double") - mean[i]).alias("centred")
    covariance = _scatter(_block_matrix(distinct.select("index", centred), count, dims)) / n
    projection, explained = whitening_matrix(covariance, components)
    spark, width = vectors.sparkSession, projection.shape[1]
    weights = BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), Matrices.dense(dims, width, np.nan_to_num(projection).ravel(order="F").tolist()))], 1), dims, width)
    projected = _block_matrix(rows.select("index", centred), count, dims).multiply(weights).toIndexedRowMatrix().rows
    projected = materialize(projected.map(lambda r: (r.index, r.vector.toArray().tolist())).toDF(
        "index long, whitened array<double>"), "whitened")

    varied = [i for i in range(width) if explained[i] > 0]
    pairs = [(i, j) for i in varied for j in varied if i <= j]
    error = None
    if pairs:
        found = projected.join(distinct.select("index"), "index").agg(
            *[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))

    def squared(total: Column, v: Column) -> Column:
        return F.try_add(total, F.try_multiply(v, v))

    away = F.transform("x", lambda v, i: F.try_subtract(F.try_multiply(v, F.lit(n).cast("long")), sums[i]))
    return rows.join(projected, "index").select(
        F.col("id").alias(id_col), F.lit(n).cast("long").alias("n"),
        F.aggregate(away, F.lit(0).cast("long"), squared).alias("deviation"),
        F.array(*[F.col("whitened")[i] if i in varied else F.lit(None).cast("double") for i in range(width)]).alias("whitened"),
        F.array(*[F.lit(float(e)) for e in explained]).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))
