"""Whitening of embeddings by distributed block matrices.

The vectors are put on a whole-number grid, so that their sums are exact and do
not depend on the order of addition.  Centred, they are the rows of a matrix
that Spark's MLlib cuts into blocks over all tasks.  The matrix transposed and
multiplied by itself is the scatter, with one row and column per dimension; its
eigenvectors, a small local task, give the whitening matrix.  A second block
multiplication projects all rows on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewlake.functions.paging import global_position
from brewlake.functions.storage import materialize

#: Rows and columns in a block.
BLOCK = 1024
#: Shares of the variance below this are rounding errors.
NO_VARIANCE = 1e-12


def on_grid(vector: Column, steps: int = 1024, offset: int = 100_000) -> Column:
    """Each entry as a whole number: ``floor(steps * entry) + offset``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + offset)


def complete(vector: Column) -> Column:
    """Whether a vector is not null and holds only finite numbers."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _blocks(rows: DataFrame) -> BlockMatrix:
    """``(at, values)`` as a matrix; ``at`` numbers the rows from 0."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("at", array_to_vector("values").alias("values")), "values")
    return IndexedRowMatrix(vectors).toBlockMatrix(BLOCK, BLOCK)


def _covariance(matrix: BlockMatrix, n: int) -> np.ndarray:
    """Columns against columns of a centred matrix of ``n`` rows."""
    # Python's multiply lacks the number of parts that the sum over all rows is cut into.
    parts = min(matrix.numRowBlocks, matrix.blocks.getNumPartitions())
    by_itself = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(by_itself, BLOCK, BLOCK).toLocalMatrix().toArray() / n


def _projected(matrix: BlockMatrix, onto: np.ndarray) -> DataFrame:
    """``(at, values)``: every row of the matrix multiplied by ``onto``."""
    sc = matrix.blocks.context
    local = DenseMatrix(*onto.shape, onto.ravel(order="F"))
    product = matrix.multiply(BlockMatrix(sc.parallelize([((0, 0), local)], 1), BLOCK, BLOCK))
    # As a DataFrame, so that the rows stay inside the JVM.
    rows = callMLlibFunc("getIndexedRows", product.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return MLUtils.convertVectorColumnsToML(rows, "vector").select(F.col("index").alias("at"), vector_to_array("vector").alias("values"))


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` of every complete vector.

    ``vectors`` has ``vec_id`` and ``embedding``.  Components are numbered from
    1 by falling variance.  ``deviation`` is the exact sum over the dimensions of
    ``(n * x - sum of all x) ** 2``, with x on the grid; ``whitened`` the centred
    vector's coordinate on the component in standard deviations; ``explained``
    the component's share of the variance; ``identity_error`` how far the
    whitened coordinates are from being uncorrelated with variance 1.

    Vectors that are null, or hold null or non-finite entries, have no rows, nor
    have those whose length is not that of most vectors.  Repeated rows count
    each.  Components without variance have ``whitened`` null.  A table without
    complete vectors gives no rows.  Other columns are ignored.
    """
    found = vectors.where(complete(F.col("embedding"))).select("vec_id", on_grid(F.col("embedding")).alias("x"))
    sizes = found.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    size, n = sizes.orderBy(F.desc("n"), F.desc("size")).first() or (0, 0)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)

    rows = materialize(global_position(found.where(F.size("x") == size), [F.col("vec_id").asc_nulls_first(), F.col("x")], "at"))
    sums = rows.agg(*[F.sum(F.get("x", F.lit(i)).cast("decimal(38,0)")) for i in range(size)]).first()
    total = F.array(*[F.lit(s).cast("decimal(38,0)") for s in sums])
    apart = F.zip_with("x", total, lambda x, s: x * F.lit(n) - s)
    rows = rows.select("vec_id", (F.col("at") - 1).alias("at"), apart.alias("apart"))
    centred = _blocks(rows.select("at", F.transform("apart", lambda a: a.cast("double") / n).alias("values")))

    variances, directions = np.linalg.eigh(_covariance(centred, n))
    order = np.argsort(-variances, kind="stable")[:components]
    explained = variances[order] / max(variances.sum(), np.finfo(float).tiny)
    varied = explained > NO_VARIANCE
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, variances[order], 1)), 0)
    whitened = materialize(_projected(centred, directions[:, order] * scale))
    spread = _covariance(_blocks(whitened), n)
    error = float(np.abs(spread - np.diag(varied.astype(float))).max())

    squares = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"), lambda s, a: (s + a * a).cast("decimal(38,0)"))
    parts = F.array(
        *(
            F.struct(
                F.lit(i + 1).alias("component"),
                (F.get("values", F.lit(i)) if varied[i] else F.lit(None).cast("double")).alias("whitened"),
                F.lit(float(explained[i])).alias("explained"),
            )
            for i in range(len(order))
        )
    )
    return rows.join(whitened, "at").select(
        "vec_id", F.lit(n).cast("long").alias("n"), squares.try_cast("long").alias("deviation"), F.inline(parts)
    ).select("vec_id", "component", "n", "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
