"""Embedding vectors turned into independent components of equal spread.

Centred rows are packed into the blocks of a distributed matrix. Its transpose times
itself is the scatter matrix, whose size doesn't depend on the number of rows; the
eigenvectors of that small matrix are found on Spark's driver, and a second block
multiplication projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.common import quoted, stored

#: Vectors are whole numbers of this part of one.
STEPS = 64
#: Rows of a block, components that are kept, and the largest entry in steps.
BLOCK_ROWS, COMPONENTS, LARGEST = 1024, 32, 1 << 53


def usable_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``key`` and ``steps``: vectors with finite entries only, in steps of 1/64, rounded down.

    Null and empty vectors and those with a null, infinite or undefined entry are left
    out, and so are vectors of another length than most have (of equally frequent
    lengths, the greatest counts). Entries beyond 2^53 steps count as that.
    """
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("vector", lambda c: F.floor(F.greatest(
        F.lit(float(-LARGEST)), F.least(F.lit(float(LARGEST)), c * STEPS))))
    rows = (rows.select(F.col(quoted(key)).alias("key"), F.col(quoted(vector)).cast("array<double>").alias("vector"))
            .where(F.coalesce(finite, F.lit(False)) & (F.size("vector") > 0)).select("key", steps.alias("steps")))
    rows = stored(rows, "vectors")
    usual = rows.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("steps") == (usual["size"] if usual else 0))


def _sums(rows: DataFrame, size: int) -> tuple[int, list[int]]:
    """Number of rows and the exact sum of each dimension."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["steps"].to_numpy())
                # High and low halves are summed apart, so that no sum overflows.
                yield pd.DataFrame({"at": np.arange(size), "n": len(x), "high": (x >> 32).sum(0),
                                    "low": (x & 0xFFFFFFFF).sum(0)})

    parts = rows.select("steps").mapInPandas(add, "at int, n long, high long, low long")
    found = parts.groupBy("at").agg(F.sum("n"), F.sum("high"), F.sum("low")).orderBy("at").collect()
    return found[0][1], [(r[2] << 32) + r[3] for r in found]


def _deviation(x: np.ndarray, n: int, whole: np.ndarray, rest: np.ndarray) -> list[int | None]:
    """Sum over dimensions of (n * x - sum)^2, exactly; None beyond 64 bits."""
    near = float(n) * (x - whole) - rest
    if (near ** 2).sum(1).max() < 2.0 ** 62:
        return ((n * (x - whole) - rest) ** 2).sum(1).tolist()
    exact = ((n * (x - whole).astype(object) - rest.astype(object)) ** 2).sum(1)
    return [int(d) if d < 1 << 63 else None for d in exact]


def _matrix(rows: DataFrame, column: str, places: int, size: int, mean: np.ndarray | None = None) -> BlockMatrix:
    """Rows as a block matrix. ``at`` is a row's place among ``places``; free places hold
    zeros. ``mean`` is subtracted from each row. Executors keep the blocks for later steps."""
    shift = np.zeros(size) if mean is None else mean

    def pack(rows: Iterator) -> Iterator:
        block, values = None, None
        for at, vector in rows:
            if at // BLOCK_ROWS != block:
                if values is not None:
                    yield (block, 0), DenseMatrix(BLOCK_ROWS, size, values.ravel("F"))
                block, values = at // BLOCK_ROWS, np.zeros((BLOCK_ROWS, size))
            values[at % BLOCK_ROWS] = vector - shift
        if values is not None:
            yield (block, 0), DenseMatrix(BLOCK_ROWS, size, values.ravel("F"))

    blocks = rows.select("at", column).rdd.mapPartitions(pack)
    return BlockMatrix(blocks, BLOCK_ROWS, size, places, size).persist(StorageLevel.MEMORY_AND_DISK)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix. The rows are dealt to as many tasks as the matrix has
    partitions, each of which adds up its own product."""
    java = matrix._java_matrix_wrapper._java_model
    splits = max(1, min(matrix.numRowBlocks, matrix.blocks.getNumPartitions()))
    return np.array(java.transpose().multiply(java, splits).toLocalMatrix().toArray()).reshape(
        matrix.numCols(), matrix.numCols())


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector: its ``whitened`` components, most spread first.

    Also ``n``, the number of usable vectors, ``deviation``, the exact squared distance
    from their mean times n squared, in steps (null beyond 64 bits), ``explained``, each
    component's share of the variance, and ``identity_error``, by how much the
    covariance of the whitened vectors misses the identity. The mean and covariance
    are those of all usable vectors, see :func:`usable_vectors`; repeated rows count
    each time. Directions without any variance have no component, so there may be
    fewer than ``components``.
    """
    spark = rows.sparkSession
    schema = f"{quoted(key)} {rows.schema[key].dataType.simpleString()}, n long, deviation long, " \
             "whitened array<double>, explained array<double>, identity_error double"
    vectors = usable_vectors(rows, key, vector)
    first = vectors.select(F.size("steps")).first()
    if first is None:
        return spark.createDataFrame([], schema)
    size = first[0]
    n, sums = _sums(vectors, size)
    whole, rest = (np.array(x, np.int64) for x in zip(*(divmod(s, n) for s in sums)))

    def centre(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["steps"].to_numpy())
                yield pd.DataFrame({"key": batch["key"], "part": batch["part"], "deviation": pd.array(
                    _deviation(x, n, whole, rest), "Int64"), "centred": list((x - whole) - rest / n)})

    kind = rows.schema[key].dataType.simpleString()
    centred = vectors.select("key", F.spark_partition_id().alias("part"), "steps").mapInPandas(
        centre, f"key {kind}, part int, deviation long, centred array<double>")
    centred = stored(centred.withColumn("place", F.monotonically_increasing_id() % (1 << 33)), "centred")
    # Each task's rows begin a block of their own, after the blocks of earlier tasks.
    sizes = centred.groupBy("part").agg(F.max("place")).orderBy("part").collect()
    starts = np.cumsum([0] + [r[1] // BLOCK_ROWS + 1 for r in sizes]) * BLOCK_ROWS
    places = int(starts[-1])
    starts = spark.createDataFrame([(r[0], int(s)) for r, s in zip(sizes, starts)], "part int, start long")
    centred = centred.join(F.broadcast(starts), "part").withColumn("at", F.col("start") + F.col("place"))

    matrix = _matrix(centred, "centred", places, size)
    covariance = _scatter(matrix) / n
    spread, directions = np.linalg.eigh(covariance)
    order = [i for i in np.argsort(-spread)[:components] if spread[i] > spread.max() * size * 1e-15]
    if not order:
        return spark.createDataFrame([], schema)
    weights = directions[:, order] / np.sqrt(spread[order])
    small = spark.sparkContext.parallelize([((0, 0), DenseMatrix(size, len(order), weights.ravel("F")))], 1)
    projected = matrix.multiply(BlockMatrix(small, size, len(order)))

    def unpack(block) -> Iterator[tuple[int, list[float]]]:
        (row, _), values = block
        return ((row * BLOCK_ROWS + i, x) for i, x in enumerate(values.toArray().tolist()))

    whitened = stored(spark.createDataFrame(projected.blocks.flatMap(unpack), "at long, whitened array<double>",
                                            verifySchema=False), "whitened")
    # Places without a row hold zeros, which change neither this sum nor the scatter.
    mean = np.array(whitened.select(*(F.sum(F.col("whitened")[i]) for i in range(len(order)))).first()) / n
    again = _scatter(_matrix(whitened, "whitened", places, len(order), mean)) / n
    error = float(np.abs(again - np.eye(len(order))).max())
    shares = F.array(*(F.lit(float(s)) for s in spread[order] / np.trace(covariance)))
    return whitened.join(centred.select("at", "key", "deviation"), "at").select(
        F.col("key").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        shares.alias("explained"), F.lit(error).alias("identity_error"))
