"""Exact search for the vectors nearest to each query by inner product, filtered by segment statistics.

Vectors are cut into segments of equal width. For two segments with means m, m' and standard
deviations s, s', the squared distance is at least width * ((m - m')^2 + (s - s')^2), so the inner product
is at most width * (m m' + s s'). Summed over all segments, that bound needs two numbers a segment.
Wide segments come first. Pairs that could still reach the k best of their query go on to
narrower segments, and only those left at the end are multiplied in full.

Queries are taken in blocks of bounded size. Each block is broadcast and meets every vector where it lies,
so vectors are never shuffled. A block's finds are written before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelab.plans.workspace import run_dir, write_table

NEIGHBOURS = 5
WIDTHS = (16, 4, 2)
QUERY_BLOCK = 8192
PAIRS_AT_ONCE = 1 << 22
LARGEST, SMALLEST = 2**63 - 1, -2**63


def finite_vector(vector: Column) -> Column:
    """Whether a vector is there and all its components are numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def segment_statistics(vectors: np.ndarray, width: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the product of two rows bounds
    the inner product of their vectors from above."""
    cut = vectors.reshape(len(vectors), vectors.shape[1] // width, width)
    return np.concatenate([cut.mean(axis=2), cut.std(axis=2)], axis=1) * np.sqrt(width)


def exact_products(one: np.ndarray, two: np.ndarray, paired: bool) -> np.ndarray:
    """Inner products of whole-number vectors as 64-bit integers, row by row or all against all.
    What lies beyond 64 bits becomes the largest or smallest such number."""
    if not one.size or not two.size or np.abs(one).max() * np.abs(two).max() * one.shape[1] < 2**53:
        return (np.einsum("ij,ij->i", one, two) if paired else one @ two.T).astype(np.int64)
    one, two = (np.array([[int(x) for x in row] for row in side], object) for side in (one, two))
    exact = (one * two).sum(axis=1) if paired else one @ two.T
    return np.clip(exact, SMALLEST, LARGEST).astype(np.int64)


def survivors(queries: np.ndarray, query_stats: list[np.ndarray], least: np.ndarray, vectors: np.ndarray,
              widths: tuple[int, ...] = WIDTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, vector numbers and exact products of all pairs that reach their query's least."""
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0))
    limit = least - slack
    alive = np.ones((len(queries), len(vectors)), bool)
    for width, stats in zip(widths, query_stats, strict=True):
        mine = segment_statistics(vectors, width)
        if alive.mean() > 1 / 16:
            alive &= stats @ mine.T >= limit[:, None]
        else:
            q, v = np.nonzero(alive)
            alive[q, v] = np.einsum("ij,ij->i", stats[q], mine[v]) >= limit[q]
    q, v = np.nonzero(alive)
    if len(q) > alive.size / 16:
        found = exact_products(queries, vectors, False)[q, v]
    else:
        found = exact_products(queries[q], vectors[v], True)
    reached = found >= least[q]
    return q[reached], v[reached], found[reached]


def best_of_each(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores of each query, ties to the smaller id, sorted by query and rank."""
    order = np.lexsort((ids, ~scores, query))  # ~ turns the order round without overflow
    grouped = query[order]
    return order[np.arange(len(order)) - np.searchsorted(grouped, grouped) < k]


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """An Arrow column of number lists as rows of equal length, shorter ones continued by zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _search(shared, k: int, dims: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, query_ids, queries = shared.value
        stats = [segment_statistics(queries, w) for w in WIDTHS]
        least = np.full(len(queries), -np.inf)
        query, ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        step = max(1, PAIRS_AT_ONCE // max(len(queries), 1))
        for batch in batches:
            every, names = _matrix(batch.column(1), dims), batch.column(0).to_numpy()
            for at in range(0, len(every), step):
                q, v, found = survivors(queries, stats, least, every[at:at + step])
                other = names[at + v] != query_ids[q]
                query = np.concatenate([query, q[other]])
                ids = np.concatenate([ids, names[at + v[other]]])
                scores = np.concatenate([scores, found[other]])
                best = best_of_each(query, ids, scores, k)
                query, ids, scores = query[best], ids[best], scores[best]
                full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
                least[full] = scores[np.searchsorted(query, full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(numbers[query]), pa.array(query_ids[query]), pa.array(ids), pa.array(scores)],
                                         ["query_no", "query_id", "id", "score"])
    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, id, score): the k vectors with the highest inner product for every query.

    Both tables hold an id (a whole number) and a vector of whole numbers, as their first two columns; others
    are ignored. Ties go to the smaller id. A vector with the query's own id is not its neighbour. Rows
    without an id, without a vector, or with a component that is null or not finite take no part. A
    shorter vector counts as continued by zeros. Vectors that repeat are rows of their own, and so are
    queries: one that occurs twice gives its result twice. Without other vectors a query has no rows.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "nearest_vectors")

    def usable(df: DataFrame) -> DataFrame:
        key, vector = (F.col(f"`{c}`") for c in df.columns[:2])
        rows = df.select(key.cast("bigint").alias("id"), vector.cast("array<double>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & finite_vector(F.col("vector")))

    asked = write_table(usable(queries).withColumn("query_no", F.monotonically_increasing_id()), f"{folder}/queries")
    every = usable(vectors)
    longest = F.max(F.size("vector")).alias("n")
    dims = max(row["n"] or 1 for row in every.agg(longest).union(asked.agg(longest)).collect())
    dims = -(-dims // WIDTHS[0]) * WIDTHS[0]
    blocks = max(1, -(-asked.count() // query_block))
    for block in range(blocks):
        mine = asked.where(F.pmod(F.xxhash64("query_no"), F.lit(blocks)) == block).select("query_no", "id", "vector").toArrow()
        mine = mine.combine_chunks().to_batches()
        parts = (mine[0].column(0).to_numpy(), mine[0].column(1).to_numpy(), _matrix(mine[0].column(2), dims)) if mine else (
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, dims)))
        shared = spark.sparkContext.broadcast(parts)
        write_table(every.mapInArrow(_search(shared, k, dims), "query_no bigint, query_id bigint, id bigint, score bigint"),
                    f"{folder}/found/block={block}")
        shared.destroy()
    order = Window.partitionBy("query_no").orderBy(F.desc("score"), "id")
    ranked = spark.read.parquet(f"{folder}/found").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
