"""Whitening of embeddings: directions of the data with variance one and no correlation.

Entries become whole numbers on a grid, so sums and deviations are exact. The centred rows are
numbered and laid out as BlockMatrix of Spark MLlib. Its transpose times itself is the scatter
matrix, which is only as large as the dimensions squared. Its eigenvectors are found on Spark's
driver and form a second matrix, by which the rows are multiplied. The same product of the
result then shows how far its covariance is from the identity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaffsieve.session import stored

GRID, OFFSET = 64, 1_000_000
#: Beyond this, places on the grid are not exact as doubles.
FARTHEST = 2 ** 53
#: A block holds so many numbers (4 MB) and at most so many columns; a task multiplies so many blocks.
BLOCK, BLOCK_COLUMNS, BLOCKS_A_TASK = 1 << 19, 1024, 8
#: MLlib numbers the rows of a matrix with 31 bits; larger tables become several matrices.
MATRIX_ROWS = 1 << 30


class Whitened(NamedTuple):
    """``rows`` with ``deviation`` and ``whitened``, how many there are, and what holds for each direction."""

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def on_grid(vectors: DataFrame, column: str) -> DataFrame:
    """The usable rows, ``column`` replaced by ``x``: its entries as whole numbers.

    Usable are vectors of the most frequent length (the largest of equally frequent ones), all
    of whose entries are finite and less than 2^53 grid steps from 0.
    """
    scaled = vectors.withColumn("x", F.transform(column, lambda c: c.cast("double") * GRID)).drop(column).filter(
        (F.size("x") > 0) & F.forall("x", lambda c: F.coalesce(F.abs(c) < FARTHEST, F.lit(False))))
    length = scaled.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return (scaled.filter(F.size("x") == (length["length"] if length else 0))
            .withColumn("x", F.transform("x", lambda c: F.floor(c) + OFFSET)))


def numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """``rows`` as a stored table with ``row_number`` from 0 without gaps, and how many there are.

    Spark's ids count the rows of each written part from 0; the parts before it are added.
    """
    rows = stored(rows.withColumn("row_number", F.monotonically_increasing_id()), "whitening-rows")
    part = F.shiftrightunsigned("row_number", 33)
    starts, total = [], 0
    for r in rows.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((r["part"], total - (r["part"] << 33)))
        total += r["count"]
    shift = rows.sparkSession.createDataFrame(starts, "part long, shift long")  # a row for each written part
    return (rows.withColumn("part", part).join(F.broadcast(shift), "part")
            .withColumn("row_number", F.col("row_number") + F.col("shift")).drop("part", "shift")), total


def centred(rows: DataFrame, n: int) -> tuple[DataFrame, int]:
    """``rows`` with ``deviation`` and ``x`` less its mean, and the number of dimensions.

    ``deviation`` is the exact sum of ``(n * x - S)^2`` over the dimensions, S being the sum of
    all x there, or null if that exceeds a long.
    """
    sums = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s")).orderBy("at").collect()
    means = F.array(*[F.struct(F.lit(r["s"] // n).alias("whole"), F.lit(r["s"] % n).alias("rest")) for r in sums]).cast(
        "array<struct<whole:long,rest:long>>")
    parts = F.zip_with("x", means, lambda x, m: F.struct((x - m["whole"]).alias("x"), m["rest"].alias("rest")))
    times_n = F.transform("x", lambda p: F.try_subtract(F.try_multiply(p["x"], F.lit(n)), p["rest"]))
    return (rows.withColumn("x", parts)
            .withColumn("deviation", F.aggregate(times_n, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d))))
            .withColumn("x", F.transform("x", lambda p: p["x"] - p["rest"] / n))), len(sums)


def block_matrices(rows: DataFrame, n: int, dimensions: int, most_rows: int) -> list[BlockMatrix]:
    """``x`` of all rows by ``row_number``, as one matrix for each ``most_rows`` rows."""
    columns = min(dimensions, BLOCK_COLUMNS)
    matrices = []
    for start in range(0, n, most_rows):
        size = min(most_rows, n - start)
        own = rows.filter(F.col("row_number").between(start, start + size - 1)).select(
            (F.col("row_number") - start).alias("index"), array_to_vector("x").alias("vector"))
        matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(own, "vector"), size, dimensions)
        matrices.append(matrix.toBlockMatrix(BLOCK // columns, columns))
    return matrices


def covariance(matrices: list[BlockMatrix], n: int) -> np.ndarray:
    """The transpose of each matrix times itself, summed and divided by ``n``."""
    total = 0
    for matrix in matrices:
        # Python's multiply() lacks the number of splits, without which one task would get all blocks
        splits = -(-matrix.numRows() // (matrix.rowsPerBlock * BLOCKS_A_TASK))
        product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
        total = total + BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()
    return total / n


def whiten(vectors: DataFrame, column: str = "embedding", directions: int = 32, matrix_rows: int = MATRIX_ROWS) -> Whitened:
    """The usable rows of ``vectors`` along the ``directions`` of largest variance.

    ``whitened`` replaces ``column``: the centred row projected on each direction, in units of
    the standard deviation there. Directions without variance have no such unit and are left
    out, so there may be fewer; for an empty table or equal vectors there are none. Rows whose
    vector is null or not usable (see ``on_grid``) are dropped, repeated ones count each time.
    Other columns stay, but those named x, row_number, part, shift, deviation or whitened are
    replaced or dropped.
    """
    taken = {"x", "row_number", "part", "shift", "deviation", "whitened"} - {column.lower()}
    rows, n = numbered(on_grid(vectors.drop(*[c for c in vectors.columns if c.lower() in taken]), column))
    rows, dimensions = centred(rows, max(n, 1))
    matrices = block_matrices(rows, n, dimensions, matrix_rows)
    values, axes = np.linalg.eigh(covariance(matrices, n)) if n else (np.zeros(0), np.zeros((0, 0)))
    values, axes = values[::-1], axes[:, ::-1]
    used = min(directions, int((values > dimensions * np.finfo(float).eps * max(values, default=0)).sum()))
    if not used:
        return Whitened(rows.drop("x", "row_number").withColumn("whitened", F.array().cast("array<double>")), n, [], 0.0)
    scaled = axes[:, :used] / np.sqrt(values[:used])
    height = matrices[0].colsPerBlock
    blocks = [((i // height, 0), DenseMatrix(len(b), used, b.ravel(order="F")))
              for i in range(0, dimensions, height) for b in [scaled[i:i + height]]]
    projection = BlockMatrix(rows.sparkSession.sparkContext.parallelize(blocks, 1), height, used)
    products = [m.multiply(projection) for m in matrices]
    error = float(np.abs(covariance(products, n) - np.eye(used)).max())
    out = None
    for i, product in enumerate(products):
        indexed = product.toIndexedRowMatrix()
        own = callMLlibFunc("getIndexedRows", indexed._java_matrix_wrapper._java_model).select(
            (F.col("index") + i * matrix_rows).alias("row_number"), vector_to_array("vector").alias("whitened"))
        out = own if out is None else out.unionByName(own)
    return Whitened(rows.drop("x").join(out, "row_number").drop("row_number"), n,
                    (values[:used] / values.sum()).tolist(), error)


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every usable row of ``embeddings``, one row each."""
    found = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"))
    explained = F.array(*[F.lit(e) for e in found.explained]).cast("array<double>")
    return found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(found.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(found.identity_error).alias("identity_error"))
