"""Whitening of embedding vectors with distributed block matrices.

The vectors are counted in steps of a 256th, so that means and deviations are
exact.  Every distinct vector counts once for the covariance.  Its centred rows
lie in blocks of a distributed matrix, whose product with its own transpose is
the scatter; only that small square matrix is decomposed on the driver.
Another product projects all rows on the components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cambio.llm.storage import stored

STEPS = 256
#: Numbers in a block of the distributed matrices, 2 MB.
BLOCK_CELLS = 1 << 18
_RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _whole_numbers(embedding: Column) -> Column:
    return F.transform(embedding, lambda c: F.floor(F.lit(STEPS) * c.cast("double")))


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows, written once, with a column ``row`` that counts from 0 without gaps."""
    held = stored(rows.withColumn("at", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("at", 33)
    # One row for every part of the table that a task has written.
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = held.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    numbered = held.join(F.broadcast(starts), part == F.col("part"))
    return numbered.withColumn("row", F.col("start") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "start", "at")


#: Blocks as a distributed matrix takes them.
_BLOCKS = StructType().add("at", StructType().add("row", LongType()).add("column", LongType())).add("cells", MatrixUDT())


def _blocks(rows: DataFrame, means: np.ndarray) -> BlockMatrix:
    """The centred vectors ``x`` as rows of a distributed matrix, at the places ``row``."""
    width = len(means)
    height = max(1, BLOCK_CELLS // width)

    def centred(key: tuple[pa.Scalar], part: pa.Table) -> pa.Table:
        cells = np.zeros((height, width))
        x = part.column("x").combine_chunks().flatten().to_numpy().reshape(-1, width)
        cells[part.column("row").to_numpy() % height] = x - means
        return pa.table({"block": [key[0].as_py()], "cells": pa.array([cells.ravel()])})

    block = F.call_function("div", F.col("row"), F.lit(height)).alias("block")
    numbers = rows.select("row", "x").groupBy(block).applyInArrow(centred, "block long, cells array<double>")
    # Stored in the form that matrices are stored in, the blocks are read as matrices without passing through Python.
    none = F.lit(None).cast("array<int>")
    form = [F.lit(1).cast("tinyint"), F.lit(height), F.lit(width), none, none, F.col("cells"), F.lit(True)]
    matrix = F.struct(*[value.alias(name) for name, value in zip(MatrixUDT.sqlType().names, form, strict=True)])
    at = F.struct(F.col("block").alias("row"), F.lit(0).cast("long").alias("column"))
    written = stored(numbers.select(at.alias("at"), matrix.alias("cells")), "vector-blocks")
    matrices = rows.sparkSession.read.schema(_BLOCKS).parquet(*written.inputFiles())
    return BlockMatrix(callMLlibFunc("createBlockMatrix", matrices, height, width, 0, 0), height, width)


def _scatter(blocks: BlockMatrix, tasks: int) -> np.ndarray:
    """The product of the transpose and the matrix itself, summed up from ``tasks`` parts."""
    # The Python method has no parameter for the parts and would multiply all blocks in one task.
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def _deviation(x: Column, n: int, sums: list[int], largest: int) -> Column:
    """The sum of (n * x - sum)^2 over all dimensions, in whole numbers; NULL if beyond 64 bits."""
    narrow = len(sums) * (n * largest + max(map(abs, sums))) ** 2 < 1 << 63
    kind = "bigint" if narrow else "decimal(38,0)"
    terms = F.zip_with(x, F.lit([str(s) for s in sums]).cast(f"array<{kind}>"), lambda v, s: F.lit(n).cast(kind) * v.cast(kind) - s)
    zero = F.lit(0).cast(kind)
    return F.aggregate(terms, zero, lambda total, d: (total + d * d).cast(kind)).try_cast("bigint")


def whitened(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Every vector on the first principal components, scaled to unit variance: one row per vector and component.

    ``vectors`` needs ``vec_id`` and ``embedding``; others are ignored.  Vectors
    that are missing, empty or hold a missing or non-finite number take no
    part; neither do those of another length than most have.  ``component``
    counts from 1 by falling variance, ``n`` is the number of distinct
    vectors, ``deviation`` the whole-number distance from their mean,
    ``explained`` the component's share of the variance, and
    ``identity_error`` how far the result's covariance is from the identity.
    ``whitened`` is NULL for a component without any variance.  Rows that
    repeat a vec_id or a vector each give their own result.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    usable = vectors.where("size(embedding) > 0").where(finite)
    lengths = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return spark.createDataFrame([], _RESULT)
    usable = usable.where(F.size("embedding") == lengths.length)
    rows = _numbered(usable.select(F.col("vec_id").cast("long").alias("vec_id"), _whole_numbers(F.col("embedding")).alias("x")))
    distinct = stored(rows.groupBy("x").agg(F.min("row").alias("row")), "distinct-vectors")

    exact = F.sum(F.col("col").cast("decimal(20,0)"))
    sums = distinct.select(F.posexplode("x")).groupBy("pos").agg(exact.alias("sum"), F.max(F.abs("col")).alias("largest"))
    sums = sums.orderBy("pos").collect()  # one row per dimension
    n, totals, largest = distinct.count(), [int(r["sum"]) for r in sums], max(r.largest for r in sums)
    means = np.array([s / n for s in totals])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    variances, axes = np.linalg.eigh(_scatter(_blocks(distinct, means), tasks) / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    k = min(components, len(means))
    varied = variances[:k] > variances[0] * len(means) * np.finfo(float).eps
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, variances[:k], 1)), 0)
    weights = DenseMatrix(len(means), k, (axes[:, :k] * scale).ravel("F"))
    matrix = BlockMatrix(spark.sparkContext.parallelize([((0, 0), weights)], 1), len(means), k)
    projected = _blocks(rows, means).multiply(matrix).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    found = found.select(F.col("index").alias("row"), vector_to_array("vector").alias("values"))
    found = stored(found, "whitened-vectors")

    # The covariance of the result itself, over the distinct vectors; only used components are compared.
    products = [F.sum(F.get("values", i) * F.get("values", j)) / n - int(i == j) for i in range(k) for j in range(i + 1) if varied[i] and varied[j]]
    errors = found.join(distinct.select("row"), "row", "left_semi").agg(*products).first() if products else [0.0]
    explained = variances[:k] / max(variances.sum(), np.finfo(float).tiny)
    parts = F.array(*[
        F.struct(F.lit(i + 1).alias("component"), (F.get("values", i) if varied[i] else F.lit(None).cast("double")).alias("whitened"),
                 F.lit(float(explained[i])).alias("explained"))
        for i in range(k)
    ])
    held = rows.select("row", "vec_id", _deviation(F.col("x"), n, totals, largest).alias("deviation"))
    return held.join(found.select("row", F.explode(parts).alias("part")), "row").select(
        "vec_id", "part.component", F.lit(n).cast("long").alias("n"), "deviation", "part.whitened", "part.explained",
        F.lit(float(max(map(abs, errors)))).alias("identity_error"),
    )
