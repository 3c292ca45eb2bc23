"""Whitening of embeddings with distributed block matrices.

Every distinct vector counts once in the fit. Rows are centred and packed into blocks of equal height. The
scatter matrix is the product of the transposed matrix with itself. It is as wide as the vectors, so its eigenvectors
are computed on the driver. Multiplying all rows' blocks by eigenvectors over the roots of their
eigenvalues gives components without correlation and with variance one.

A product sends all blocks of one result to one task. Blocks are therefore laid out on a square grid, where every
task gets a few: the scatter comes as partial sums, and rows as results of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.llm.nearest_vectors import finite_vector
from treelab.plans.workspace import run_dir, write_table

COMPONENTS = 16
BLOCK_ROWS = 1024
#: Eigenvalues below this share of the largest are rounding errors.
LEAST_SHARE = 1e-10


@dataclass
class Whitening:
    """What was fitted: number of distinct vectors, sums of each dimension, the projection (dimensions by
    components), each component's share of the variance, and how far the components are from white."""
    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_rows(column: pa.Array, dims: int) -> np.ndarray:
    """An Arrow column of whole-number lists as rows; shorter ones are continued by zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims), np.int64)
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over dimensions of (n x - S)^2 of every row, exact; null beyond 64 bits."""
    rough = ((n * x.astype(float) - np.array(sums, float)) ** 2).sum(axis=1)
    if not len(x) or rough.max() < 2**61 and n * float(np.abs(x).max()) < 2**62:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = [sum((n * int(value) - s) ** 2 for value, s in zip(row, sums, strict=True)) for row in x]
    return [value if value < 2**63 else None for value in exact]


def _pack(n: int, sums: list[int], parts: int):
    """Centred rows as blocks, column by column, the last one of each partition filled up with zeros."""
    mean = np.array([s / n for s in sums])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                x = whole_rows(part.column(1), len(sums))
                block = np.zeros((BLOCK_ROWS, len(sums)))
                block[:len(x)] = x - mean
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                     pa.array([deviations(x, n, sums)], pa.list_(pa.int64())), pa.array([block.tobytes("F")], pa.binary())],
                    ["block", "ids", "deviations", "centred"])
                number += parts
    return pack


def _block_matrix(blocks: DataFrame, place, height: int, width: int, grid: tuple[int, int]) -> BlockMatrix:
    """The blocks as a matrix, each at the place (row, column) that place gives it from its number."""
    cells = blocks.select("block", "centred").rdd.map(lambda r: (place(r[0]), DenseMatrix(height, width, np.frombuffer(r[1]))))
    return BlockMatrix(cells, height, width, grid[0] * height, grid[1] * width)


def scatter(blocks: DataFrame, dims: int) -> np.ndarray:
    """The sum over all rows of the product of a row with itself."""
    last = blocks.agg(F.max("block")).first()[0]
    side = math.isqrt(last) + 1
    left = _block_matrix(blocks, lambda b: (b, b % side), BLOCK_ROWS, dims, (last + 1, side))
    right = _block_matrix(blocks, lambda b: (b, b // side), BLOCK_ROWS, dims, (last + 1, side))
    parts = left.transpose().multiply(right).blocks.map(lambda b: b[1].toArray())
    return parts.treeReduce(lambda one, two: one + two)


def project(blocks: DataFrame, projection: np.ndarray) -> DataFrame:
    """(block, projected): every block times the projection, row by row."""
    dims, width = projection.shape
    last = blocks.agg(F.max("block")).first()[0]
    side = math.isqrt(last) + 1
    rows = _block_matrix(blocks, lambda b: (b // side, b % side), BLOCK_ROWS, dims, (side, side))
    weights = blocks.sparkSession.sparkContext.parallelize(range(side)).map(
        lambda k: ((k, k), DenseMatrix(dims, width, projection.ravel("F"))))
    product = rows.multiply(BlockMatrix(weights, dims, width, side * dims, side * width))
    cells = product.blocks.map(lambda b: (b[0][0] * side + b[0][1], bytearray(b[1].toArray().tobytes())))
    return blocks.sparkSession.createDataFrame(cells, "block bigint, projected binary")


def _moments(mean: np.ndarray, projection: np.ndarray):
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((projection.shape[1], projection.shape[1]))
        for batch in batches:
            white = (whole_rows(batch.column(0), len(mean)) - mean) @ projection
            total += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["cell", "value"])
    return moments


def fit(vectors: DataFrame, folder: str, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct values of the column x, lists of whole numbers. None without any."""
    distinct = write_table(vectors.select("x").distinct(), f"{folder}/distinct")
    found = distinct.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("dims")).first()
    n, dims = found["n"], found["dims"]
    if not n or not dims:
        return None
    sums = distinct.select(F.posexplode("x").alias("at", "value")).groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("s"))
    sums = [int(row["s"]) for row in sums.orderBy("at").collect()]
    blocks = write_table(_blocks(distinct.select(F.lit(None).cast("bigint").alias("id"), "x"), n, sums), f"{folder}/fit_blocks")
    covariance = scatter(blocks, dims) / n
    values, vectors_of = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:components]
    order = order[values[order] > max(values.max(), 0) * LEAST_SHARE]
    projection = vectors_of[:, order] / np.sqrt(values[order])
    cells = distinct.mapInArrow(_moments(np.array([s / n for s in sums]), projection), "cell int, value double")
    cells = {row["cell"]: row["value"] for row in cells.groupBy("cell").agg(F.sum("value").alias("value")).collect()}
    white = np.array([cells[k] for k in range(len(order) ** 2)]).reshape(len(order), len(order)) / n
    error = float(np.abs(white - np.eye(len(order))).max()) if len(order) else 0.0
    return Whitening(n, sums, projection, values[order] / np.trace(covariance) if len(order) else values[order], error)


def _blocks(rows: DataFrame, n: int, sums: list[int]) -> DataFrame:
    parts = max(1, rows.rdd.getNumPartitions())
    return rows.mapInArrow(_pack(n, sums, parts), "block bigint, ids array<bigint>, deviations array<bigint>, centred binary")


def _unpack(width: int):
    """One row for each row of a block and component."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, far, cells in zip(*batch.columns, strict=True):
                ids, far = ids.values, far.values
                white = np.frombuffer(cells.as_py()).reshape(-1, width)[:len(ids)]
                rows = pa.array(np.repeat(np.arange(len(ids)), width))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(rows), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(ids))), far.take(rows), pa.array(white.ravel())],
                    ["id", "component", "deviation", "whitened"])
    return unpack


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening | None]:
    """(id, component, deviation, whitened) for every vector and component, and the fit.

    vectors: an id (a whole number, may be null or repeated) and a list of whole numbers, as the first two columns;
    others are ignored. Rows whose vector is null or holds a null are left out; a shorter vector counts as
    continued by zeros. Components are numbered from 1 by falling variance. Those without variance are left out, so
    that fewer than two distinct vectors, or an empty table, give an empty result. deviation is the exact sum over
    dimensions of (n x - S)^2, with n and S of the fit, and null where that passes 64 bits.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "whitening")
    key, vector = (F.col(f"`{c}`") for c in vectors.columns[:2])
    rows = vectors.select(key.cast("bigint").alias("id"), vector.cast("array<bigint>").alias("x"))
    rows = write_table(rows.where(F.col("x").isNotNull() & finite_vector(F.col("x").cast("array<double>"))), f"{folder}/rows")
    fitted = fit(rows, folder, components)
    schema = "id bigint, component int, deviation bigint, whitened double"
    if fitted is None or not fitted.projection.size:
        return spark.createDataFrame([], schema), fitted
    blocks = write_table(_blocks(rows, fitted.n, fitted.sums), f"{folder}/blocks")
    projected = write_table(project(blocks, fitted.projection), f"{folder}/projected")
    joined = blocks.join(projected, "block").select("ids", "deviations", "projected")
    return joined.mapInArrow(_unpack(fitted.projection.shape[1]), schema), fitted
